"""Detection of ticker-days that suggest organised stock promotion.

Each day is compared with the ticker's own trailing 30-day baseline, so consistently busy or
positive boards are not flagged, and there is no look-ahead bias.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    col,
    datediff,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from boardtape.functions.dates import utc_date
from boardtape.functions.numbers import price_ratio
from boardtape.operators.keyed import union_batches
from boardtape.operators.networks import ticker_mentions
from boardtape.operators.prices import TICKER_DATE_KEY, ticker_window
from boardtape.operators.sentiment import (
    BASELINE_DAYS,
    preaggregate_messages,
    trailing_days_window,
    drop_null_keys,
)


@dataclass(frozen=True)
class PromotionThresholds:
    """Minimum value for each signal, and the number of signals required in addition to a post surge.

    The defaults balance false negatives and false positives against external reports of promotions.
    Requiring two additional signals improves precision somewhat but greatly reduces recall.
    """

    posts: int = 3
    post_surge: float = 2.0
    tone_lift: float = 0.2
    mention_surge: float = 1.5
    volume_ratio: float = 2.0
    price_ratio: float = 1.25
    further_signals: int = 1


def compute_activity_anomalies(
    messages: DataFrame, texts: DataFrame, symbols: DataFrame, bars: DataFrame
) -> DataFrame:
    """Measure how far posts, polarity, cross-board mentions and trading deviate from each ticker's baseline.

    A surge is the excess over the baseline daily count in Poisson standard deviations, damped for
    low-activity tickers. A ticker's first 30 days have no full baseline and are excluded.
    """
    dated_messages = messages.withColumn("date", utc_date("message_date"))
    mentions = ticker_mentions(
        texts, dated_messages, symbols, "date"
    ).withColumnRenamed("to_ticker", "ticker")
    metric_columns = [
        "posts",
        "polarity_sum",
        "polarity_count",
        "mentions",
        "ohlc",
        "dollar_volume",
    ]
    daily = (
        drop_null_keys(
            union_batches(preaggregate_messages(messages, symbols), mentions, bars)
        )
        .groupBy(*TICKER_DATE_KEY)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .fillna(0, ["posts", "mentions"])
    )
    baseline_window = trailing_days_window()

    def surge_score(column: str) -> Column:
        baseline = zeroifnull(F.sum(column).over(baseline_window)) / BASELINE_DAYS
        return (col(column) - baseline) / sqrt(baseline + 1)

    def ratio_to_baseline(column: str) -> Column:
        return price_ratio(col(column), avg(column).over(baseline_window))

    polarity = try_divide("polarity_sum", "polarity_count")
    baseline_polarity = try_divide(
        F.sum("polarity_sum").over(baseline_window),
        F.sum("polarity_count").over(baseline_window),
    )
    anomaly_scores = daily.select(
        *TICKER_DATE_KEY,
        "posts",
        "mentions",
        surge_score("posts").alias("post_surge"),
        (polarity - zeroifnull(baseline_polarity)).alias("tone_lift"),
        surge_score("mentions").alias("mention_surge"),
        ratio_to_baseline("dollar_volume").alias("volume_ratio"),
        ratio_to_baseline("ohlc").alias("price_ratio"),
        datediff("date", F.min("date").over(ticker_window())).alias("age"),
    )
    return anomaly_scores.filter(col("age") >= BASELINE_DAYS).drop("age")


def flag_promotions(
    activity: DataFrame, thresholds: PromotionThresholds = PromotionThresholds()
) -> DataFrame:
    """Return the ticker-days with a post surge and enough additional signals, listed in ``signals``."""
    conditions = {
        # Means of a few low-precision scores can differ by exactly the threshold, so round off floating-point error.
        "tone": F.round("tone_lift", 9) >= thresholds.tone_lift,
        "mentions": col("mention_surge") >= thresholds.mention_surge,
        "volume": col("volume_ratio") >= thresholds.volume_ratio,
        "price": col("price_ratio") >= thresholds.price_ratio,
    }
    signals = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return (
        activity.filter(
            (col("posts") >= thresholds.posts)
            & (col("post_surge") >= thresholds.post_surge)
        )
        .withColumns(
            {"signal_count": size(signals), "signals": array_join(signals, ",")}
        )
        .filter(col("signal_count") >= thresholds.further_signals)
    )
