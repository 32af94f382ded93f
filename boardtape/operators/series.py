"""Per-ticker time series: trailing indicators, weekly summaries and price runs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    row_number,
    stddev_samp,
    trunc,
    when,
    zeroifnull,
)

from boardtape.functions.numbers import price_ratio
from boardtape.operators.prices import TICKER_DATE_KEY, ticker_window
from boardtape.operators.sentiment import mean_score_columns, sum_partial_aggregates
from boardtape.operators.target import is_price_run


def add_ema(
    daily: DataFrame, input_col: str, output_col: str, weight: float
) -> DataFrame:
    """Add a per-ticker exponential moving average of ``input_col``, seeded with its first value.

    The recurrence is computed as a running sum of values divided by the cumulative decay, then
    multiplied by it again. To avoid overflow, the sum restarts in fixed-size blocks, each carrying
    over the final value of the previous block.
    """
    decay = 1 - weight
    block_size = int(200 / -math.log10(decay))
    position = row_number().over(ticker_window()) - 1
    cumulative_decay = F.pow(lit(decay), col("_position") % block_size + 1)
    row_weight = when(col("_position") == 0, 1.0).otherwise(weight)
    block_window = Window.partitionBy(
        "ticker", expr(f"_position DIV {block_size}")
    ).orderBy("date")
    block_end_value = when(col("_position") % block_size == block_size - 1, col("_own"))
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    carryover = zeroifnull(
        last(block_end_value, ignorenulls=True).over(preceding_window)
    )
    return (
        daily.withColumn("_position", position)
        .withColumn(
            "_own",
            cumulative_decay
            * F.sum(row_weight * col(input_col) / cumulative_decay).over(block_window),
        )
        .withColumn(output_col, col("_own") + cumulative_decay * carryover)
        .drop("_position", "_own")
    )


def compute_trailing_indicators(features: DataFrame) -> DataFrame:
    """Compute trailing returns, volatility, post counts and smoothed polarity per bar, without look-ahead."""
    window, price = ticker_window(), col("ohlc")
    returns = {
        f"return_{n}": price_ratio(price, lag(price, n).over(window)) - 1
        for n in (1, 5)
    }
    smoothed = add_ema(features, "sentiment_polarity", "smooth_polarity", weight=0.25)
    return smoothed.withColumns(returns).select(
        *TICKER_DATE_KEY,
        *returns,
        stddev_samp("return_1").over(window.rowsBetween(-19, 0)).alias("volatility_20"),
        F.sum("posts").over(window.rowsBetween(-4, 0)).alias("posts_5"),
        "smooth_polarity",
    )


def weekly_summary(bars: DataFrame, partial_aggs: DataFrame) -> DataFrame:
    """Build one bar per ticker and traded week, with posts and polarity from all seven days."""
    ticker_week_key = ["ticker", trunc("date", "week").alias("week_start")]
    weekly_bars = bars.groupBy(*ticker_week_key).agg(
        count("*").alias("bars"),
        expr("min_by(open, date) FILTER (WHERE open IS NOT NULL)").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr("max_by(close, date) FILTER (WHERE close IS NOT NULL)").alias("close"),
        F.sum("volume").alias("volume"),
    )
    weekly_posts = partial_aggs.groupBy(*ticker_week_key).agg(*sum_partial_aggregates())
    polarity, _ = mean_score_columns()
    return weekly_bars.join(weekly_posts, ["ticker", "week_start"], "left").select(
        *weekly_bars.columns, zeroifnull("posts").alias("posts"), polarity
    )


def price_run_episodes(daily: DataFrame) -> DataFrame:
    """Return one row per sequence of a ticker's consecutive bars whose target indicates a price run."""
    episode_id = count_if(~col("running")).over(ticker_window())
    return (
        daily.withColumn("running", coalesce(is_price_run(), lit(False)))
        .withColumn("episode", episode_id)
        .filter("running")
        .groupBy("ticker", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            F.max("target").alias("peak_target"),
            F.sum("posts").alias("posts"),
            F.min("daily_ranking").alias("best_ranking"),
        )
        .drop("episode")
    )
