"""Linear models of the target, fitted from sufficient statistics (sums of cross-products).

These sums are all that least squares needs, and they are additive across sets of rows. A single pass
over the data therefore serves every month of a walk-forward test and every candidate of a tuning run,
whereas fitting each separately would scan the data once per model.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from boardtape.models.inputs import FEATURE_EXPRESSIONS
from boardtape.tables import BASELINE_MODEL

# A term is a product of features; the empty product is the intercept.
Term = tuple[str, ...]
INTERCEPT: Term = ()
LINEAR_TERMS: list[Term] = [INTERCEPT, *((name,) for name in FEATURE_EXPRESSIONS)]

# Relative tolerance below which variances and singular values are treated as floating-point noise.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearModel:
    coefficients: dict[Term, float]
    train_rows: int

    def prediction(self) -> Column:
        """Return the prediction expression, which requires the feature columns."""
        products = (
            " * ".join([f"{value!r}D", *term])
            for term, value in self.coefficients.items()
        )
        return expr(" + ".join(products))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per ``term``."""
        rows = [
            ("*".join(term) or "intercept", value, self.train_rows)
            for term, value in self.coefficients.items()
        ]
        return BASELINE_MODEL.frame(spark, rows if self.train_rows else [])

    @classmethod
    def from_frame(cls, df: DataFrame) -> "LinearModel":
        rows = df.collect()
        coefficients = {
            (
                INTERCEPT if row.term == "intercept" else tuple(row.term.split("*"))
            ): row.coefficient
            for row in rows
        }
        return (
            cls(coefficients, rows[0].train_rows) if rows else cls({INTERCEPT: 0.0}, 0)
        )


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of ``terms`` and the target over a set of rows, with the target in the last position."""

    terms: Sequence[Term]
    sums: np.ndarray

    @classmethod
    def of_nothing(cls, terms: Sequence[Term]) -> "Moments":
        return cls(terms, np.zeros((len(terms) + 1, len(terms) + 1)))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.terms, self.sums + other.sums)

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    def mean(self, term: Term) -> float:
        return float(self.sums[0, self.terms.index(term)]) / max(self.rows, 1)

    def fit(
        self, terms: Sequence[Term] = LINEAR_TERMS, penalty: float = 0.0
    ) -> LinearModel:
        """Fit least squares on a subset of the terms, with a ridge ``penalty`` on the standardised coefficients.

        Zero-variance terms get a coefficient of 0, and perfectly collinear terms share their coefficient.
        """
        second_moments = self.sums / max(self.rows, 1)
        means = second_moments[0]
        covariance = second_moments - np.outer(means, means)
        has_variance = covariance.diagonal() > _EPSILON * second_moments.diagonal()
        active = [i for i in map(self.terms.index, terms) if has_variance[i]]
        stddevs = np.sqrt(covariance.diagonal()[active])
        correlations = covariance[np.ix_(active, active)] / np.outer(stddevs, stddevs)
        standardised_weights, *_ = np.linalg.lstsq(
            correlations + penalty * np.eye(len(active)),
            covariance[active, -1] / stddevs,
            rcond=_EPSILON,
        )
        weights = np.zeros(len(self.terms))
        weights[active] = standardised_weights / stddevs
        weights[0] = means[-1] - weights @ means[:-1]
        return LinearModel(
            {term: float(weights[self.terms.index(term)]) for term in terms}, self.rows
        )

    def mean_squared_error(self, model: LinearModel) -> float:
        """Return the MSE of the model's unclipped predictions on the aggregated rows."""
        residual_weights = np.array(
            [*(model.coefficients.get(term, 0.0) for term in self.terms), -1.0]
        )
        return (
            max(float(residual_weights @ self.sums @ residual_weights), 0.0) / self.rows
        )


def compute_moments(
    df: DataFrame, terms: Sequence[Term] = LINEAR_TERMS, group: Column | None = None
) -> defaultdict[int, Moments]:
    """Compute moments per low-cardinality integer ``group``, or for all rows as group 0.

    ``terms`` must start with the intercept. Each task pre-aggregates its own batches, so the shuffle
    and the result hold one small matrix per group regardless of the row count.
    """
    factor_indices = [
        [list(FEATURE_EXPRESSIONS).index(name) for name in term] for term in terms
    ] + [[len(FEATURE_EXPRESSIONS)]]

    def sum_cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for key, group_pdf in batch.groupby("group"):
                values = group_pdf.to_numpy(dtype=float)
                design = np.column_stack(
                    [values[:, indices].prod(axis=1) for indices in factor_indices]
                )
                sums[key] = sums.get(key, 0) + design.T @ design
        for key, matrix in sums.items():
            yield pd.DataFrame(
                {"group": key, "cell": range(matrix.size), "sum": matrix.ravel()}
            )

    cell_sums = (
        df.select(
            *FEATURE_EXPRESSIONS,
            "target",
            (lit(0) if group is None else group).alias("group"),
        )
        .mapInPandas(sum_cross_products, "group bigint, cell bigint, sum double")
        .groupBy("group", "cell")
        .sum("sum")
    )
    moments_by_group = defaultdict(lambda: Moments.of_nothing(terms))
    for key, cell, total in cell_sums.collect():
        moments_by_group[key].sums.flat[cell] = total
    return moments_by_group
