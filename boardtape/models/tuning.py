"""Tune the target model on the nested splits, and explain its predictions with Shapley values."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, least, lit

from boardtape.models.inputs import FEATURE_EXPRESSIONS, with_features
from boardtape.models.least_squares import (
    LINEAR_TERMS,
    LinearModel,
    Moments,
    compute_moments,
)
from boardtape.operators.prices import TICKER_DATE_KEY
from boardtape.operators.splits import FEATURE_COLUMNS
from boardtape.operators.target import MAX_TARGET

# The grid search tries every term set with every ridge penalty, simplest first.
CANDIDATE_TERMS = {
    "linear": LINEAR_TERMS,
    "curved": [*LINEAR_TERMS, *((name, name) for name in FEATURE_EXPRESSIONS)],
    "interacting": [
        *LINEAR_TERMS,
        *combinations_with_replacement(FEATURE_EXPRESSIONS, 2),
    ],
}
PENALTIES = (0.0, 0.001, 0.1)

MARKET_FEATURES = ["ohlc", "dollar_volume"]


@dataclass(frozen=True)
class TuningResult:
    """The refitted best model, its training moments, and each candidate's result on the inner test set."""

    model: LinearModel
    training: Moments
    candidates: list[tuple[str, float, float | None, bool]]


def clipped_prediction(model: LinearModel) -> Column:
    """Return the model's prediction, clipped to the range of the target."""
    return least(greatest(model.prediction(), lit(0.0)), lit(MAX_TARGET))


def tune_model(splits_df: DataFrame) -> TuningResult:
    """Fit the candidates on the development set, select the best on the inner test set, and refit on both.

    ``splits_df`` holds labelled rows with split flags and is scanned twice. Validation rows are not used.
    """
    train_df = with_features(splits_df.filter("working_train"))
    moments_by_split = compute_moments(
        train_df,
        CANDIDATE_TERMS["interacting"],
        col("model_development_train").cast("int"),
    )
    inner_test_moments = moments_by_split[0]
    dev_moments = moments_by_split[1]

    param_grid = [
        (term_set, penalty) for term_set in CANDIDATE_TERMS for penalty in PENALTIES
    ]
    models = [
        dev_moments.fit(CANDIDATE_TERMS[term_set], penalty)
        for term_set, penalty in param_grid
    ]
    errors = (
        train_df.filter("NOT model_development_train")
        .agg(
            *(avg((clipped_prediction(model) - col("target")) ** 2) for model in models)
        )
        .first()
    )
    best_index = errors.index(min(errors)) if inner_test_moments.rows else 0

    train_moments = dev_moments + inner_test_moments
    term_set, penalty = param_grid[best_index]
    candidates = [
        (*params, errors[i], i == best_index) for i, params in enumerate(param_grid)
    ]
    return TuningResult(
        train_moments.fit(CANDIDATE_TERMS[term_set], penalty), train_moments, candidates
    )


def compute_training_moments(splits_df: DataFrame) -> Moments:
    """Compute the moments of the rows on which ``tune_model`` refits the best model."""
    return compute_moments(
        with_features(splits_df.filter("working_train")), CANDIDATE_TERMS["interacting"]
    )[0]


def explain_predictions(
    df: DataFrame, model: LinearModel, background: Moments
) -> DataFrame:
    """Decompose each prediction into a ``base_value``, one effect per feature, and any ``clipping``.

    The effects are exact Shapley values against the ``background`` data. For a model of degree two or
    less they have a closed form in the background means, so no sampling or repeated scoring is needed.
    ``market_effect`` sums the price and volume effects, and ``sentiment_effect`` sums the other four.
    """
    effects = {
        f"{feature}_effect": _shapley_value(name, model, background)
        for feature, name in zip(FEATURE_COLUMNS, FEATURE_EXPRESSIONS, strict=True)
    }
    market_columns = [f"{feature}_effect" for feature in MARKET_FEATURES]
    base_value = sum(
        value * background.mean(term) for term, value in model.coefficients.items()
    )
    return (
        with_features(df)
        .withColumns(
            {
                "prediction": clipped_prediction(model),
                "base_value": lit(base_value),
                **effects,
            }
        )
        .selectExpr(
            *TICKER_DATE_KEY,
            "prediction",
            "base_value",
            *effects,
            f"{' + '.join(market_columns)} AS market_effect",
            f"{' + '.join(name for name in effects if name not in market_columns)} AS sentiment_effect",
        )
        .withColumn(
            "clipping",
            expr("prediction - base_value - market_effect - sentiment_effect"),
        )
    )


def _shapley_value(feature: str, model: LinearModel, background: Moments) -> Column:
    def mean_sql(*factors: str) -> str:
        return f"({background.mean(factors)!r}D)"

    contributions = []
    for term, coefficient in model.coefficients.items():
        if feature not in term:
            continue
        contribution = f"{' * '.join(term)} - {mean_sql(*term)}"
        for other in set(term) - {feature}:
            # Average this feature's marginal contribution over both orderings of the two features.
            contribution = f"({contribution} + {feature} * {mean_sql(other)} - {mean_sql(feature)} * {other}) / 2"
        contributions.append(f"{coefficient!r}D * ({contribution})")
    return expr(" + ".join(contributions) or "0D")
