"""Deterministic training, test and validation splits.

Rows are assigned by hashing their key, so no shuffle is needed, and neither reruns nor new rows can
move a validation row into the training set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from boardtape.functions.numbers import in_hash_sample
from boardtape.operators.prices import TICKER_DATE_KEY

FEATURE_COLUMNS = [
    "ohlc",
    "dollar_volume",
    "posts",
    "sentiment_polarity",
    "sentiment_subjectivity",
    "daily_ranking",
]

# Fraction of labelled rows in the working sample, and fraction of those in the development sample.
SPLIT_FRACTIONS = (0.75, 0.75)


def select_labelled_rows(daily: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, features and target of rows with a non-null target, omitting the forward averages."""
    return daily.filter("target IS NOT NULL").select(
        *extra_columns, *TICKER_DATE_KEY, *FEATURE_COLUMNS, "target"
    )


def nested_sample_flags(
    keys: list[str] = TICKER_DATE_KEY, fractions: tuple[float, float] = SPLIT_FRACTIONS
) -> tuple[Column, Column]:
    """Return membership flags for the working sample and its development subsample."""
    in_working = in_hash_sample(keys, fractions[0], "working")
    return in_working, in_working & in_hash_sample(keys, fractions[1], "development")


def add_split_flags(
    df: DataFrame,
    keys: list[str] = TICKER_DATE_KEY,
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
    disjoint: bool = False,
) -> DataFrame:
    """Add the four split flags. Unless ``disjoint`` is set, the test flag also includes validation rows."""
    in_working, in_development = nested_sample_flags(keys, fractions)
    return df.withColumns(
        {
            "working_train": in_working,
            "working_validation": ~in_working,
            "model_development_train": in_development,
            "model_development_test": (
                in_working & ~in_development if disjoint else ~in_development
            ),
        }
    )


def split_name_column() -> Column:
    """Return each row's disjoint split (``train``, ``test`` or ``validation``), using the same hash samples."""
    in_working, in_development = nested_sample_flags()
    return (
        when(in_development, "train").when(in_working, "test").otherwise("validation")
    )
