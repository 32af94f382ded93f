"""Price adjustment for reverse splits, whose price jumps would otherwise count as gains."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, product, when

from boardtape.operators.keyed import get_max_row_per_key, union_batches
from boardtape.operators.prices import (
    PRICE_COLUMNS,
    TWO_WEEK_BARS,
    ticker_window,
    add_forward_averages,
)
from boardtape.operators.target import (
    MIN_PRICE,
    label_bars,
    is_target_eligible,
    target_score,
)


def get_confirmed_splits(actions: DataFrame, end_date: date) -> DataFrame:
    """Return the ``split_ratio`` per ticker and effective ``date`` up to ``end_date``, if the latest notice confirms it."""
    split_notices = actions.filter("action_type = 'reverse_split'").filter(
        col("effective_date") <= lit(end_date)
    )
    return (
        get_max_row_per_key(
            split_notices, ["ticker", "effective_date"], ["recorded_at", "action_id"]
        )
        .filter("status = 'confirmed' AND split_ratio > 1")
        .selectExpr("ticker", "effective_date AS date", "split_ratio")
    )


def adjust_bars(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Return split-adjusted daily bars with forward averages, ``old_target`` and the corrected ``target``.

    ``split_factor`` is the product of the split ratios that took effect after the bar. The target's
    minimum price still applies to the unadjusted price. All windows share one shuffle by ticker.
    """
    latest_first_window = Window.partitionBy("ticker").orderBy(
        desc("date"), "split_ratio"
    )
    factor = col("split_factor")
    bars_with_factor = (
        union_batches(bars, splits)
        .withColumn(
            "split_factor",
            coalesce(product("split_ratio").over(latest_first_window), lit(1.0)),
        )
        .filter("split_ratio IS NULL")
    )
    adjusted_prices = {name: col(name) * factor for name in (*PRICE_COLUMNS, "ohlc")}
    adjusted_bars = add_forward_averages(
        label_bars(bars_with_factor)
        .withColumnRenamed("target", "old_target")
        .withColumns({**adjusted_prices, "volume": col("volume") / factor})
    )
    # Keep the old target if the forward window has no split, so rounding cannot push a day across a threshold.
    is_unaffected = factor == F.min(factor).over(
        ticker_window().rowsBetween(0, TWO_WEEK_BARS)
    )
    is_eligible = is_target_eligible(min_price=MIN_PRICE * factor)
    target = when(is_unaffected, col("old_target")).when(is_eligible, target_score())
    return adjusted_bars.withColumn("target", target).drop("split_ratio", "first_date")
