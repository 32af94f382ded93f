"""The six model features, scaled for a linear model and free of nulls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# One expression per feature, in the same order as splits.FEATURES.
FEATURE_EXPRESSIONS = {
    "log_price": "ln(ohlc)",
    "log_volume": "ln(1 + greatest(dollar_volume, 0))",
    "log_posts": "ln(1 + posts)",
    "polarity": "sentiment_polarity",
    "subjectivity": "sentiment_subjectivity",
    "inverse_rank": "coalesce(1 / daily_ranking, 0)",
}


def with_features(df: DataFrame) -> DataFrame:
    """Add the model feature columns to rows of the daily table, which must have a positive price."""
    return df.withColumns(
        {name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()}
    )
