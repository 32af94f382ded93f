"""Aggregate reports on the message log: volume, funnel drop-off and fetch latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    lit,
    percentile_approx,
    posexplode,
    trunc,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from boardtape.functions.dates import utc_date, utc_month
from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import share_shuffle
from boardtape.operators.ordered import (
    BLOCK_COLUMN,
    with_blockwise_running_totals,
    range_partition_into_blocks,
)
from boardtape.operators.prices import TICKER_DATE_KEY, get_trading_days
from boardtape.settings import OTC_EXCHANGE
from boardtape.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def filter_board_posts(messages: DataFrame) -> DataFrame:
    """Keep messages with a posting time and a non-empty board code, whether or not the board is registered."""
    return messages.filter("message_date IS NOT NULL AND board_code != ''")


def message_funnel(
    messages: DataFrame, symbols: DataFrame, history: DataFrame
) -> DataFrame:
    """Count each month's messages by outcome: used, or the first reason for exclusion from the daily table."""
    exclusion_reason = (
        when(col("board_code").isNull(), "no_board")
        .when(col("symbol_id").isNull(), "unknown_board")
        .when(col("ticker").isNull(), "unresolved")
        .when(~col("exchange").eqNullSafe(OTC_EXCHANGE), "other_exchange")
        .when(col("date").isNull(), "no_date")
    )
    outcome = expr("coalesce(loss, IF(traded, 'used', 'no_bar'))")
    return (
        messages.groupBy("board_code", utc_date("message_date").alias("date"))
        .agg(count("*").alias("posts"))
        .join(symbols, "board_code", "left")
        .groupBy(*TICKER_DATE_KEY, exclusion_reason.alias("loss"))
        .agg(F.sum("posts").alias("posts"))
        .join(
            get_trading_days(history).withColumn("traded", lit(True)),
            TICKER_DATE_KEY,
            "left",
        )
        .groupBy(trunc("date", "month").alias("month_start"), outcome.alias("outcome"))
        .agg(F.sum("posts").alias("message_count"))
    )


def activity_totals(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate posts, boards and mean polarity by exchange and month, with subtotals and a grand total."""
    per_board = share_shuffle(
        messages.filter("message_date IS NOT NULL")
        .groupBy("board_code", utc_month("message_date").alias("month_start"))
        .agg(
            count("*").alias("posts"),
            F.sum("sentiment_polarity").alias("polarity_sum"),
            count("sentiment_polarity").alias("polarity_count"),
        )
    ).join(symbols.select("board_code", "exchange"), "board_code")
    metrics = [
        zeroifnull(F.sum("posts")).alias("posts"),
        count_distinct("board_code").alias("boards"),
        try_divide(F.sum("polarity_sum"), F.sum("polarity_count")).alias(
            "mean_polarity"
        ),
    ]
    grains = {
        "exchange_month": ["exchange", "month_start"],
        "exchange": ["exchange"],
        "month": ["month_start"],
    }
    grain = get(lit(list(grains)), grouping_id().cast("int")).alias("grain")
    grouped = per_board.groupingSets(list(grains.values()), "exchange", "month_start")
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no posts.
    grand_total = per_board.agg(lit("total").alias("grain"), *metrics)
    return union_batches(grouped.agg(grain, *metrics), grand_total).select(
        "grain", "exchange", "month_start", "posts", "boards", "mean_polarity"
    )


def estimate_active_boards(messages: DataFrame) -> DataFrame:
    """Count daily posts and estimate the distinct boards active that day and over the trailing 30 days.

    Only one fixed-size HLL sketch per day is shuffled; the 30-day estimate is a union of those sketches.
    """
    daily_sketches = (
        filter_board_posts(messages)
        .groupBy(utc_date("message_date").alias("day"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("board_code", SKETCH_BITS).alias("boards"),
        )
    )
    is_same_day = col("day") == col("date")
    return (
        daily_sketches.withColumn(
            "date", explode(expr("transform(sequence(0, 29), n -> day + n)"))
        )
        .groupBy("date")
        .agg(
            F.max(when(is_same_day, col("posts"))).alias("posts"),
            F.max(when(is_same_day, hll_sketch_estimate("boards"))).alias("boards_1d"),
            hll_sketch_estimate(hll_union_agg("boards")).alias("boards_30d"),
        )
        .filter("posts IS NOT NULL")
    )


def find_busiest_boards(
    messages: DataFrame, share_denominator: int = 1_000
) -> DataFrame:
    """Find the boards that account for at least ``1 / share_denominator`` of a month's posts.

    Aggregating by board and month reduces the data so much that a heavy-hitters sketch would save
    little, so ``estimated_posts`` is an exact count.
    """
    board_counts = share_shuffle(
        filter_board_posts(messages)
        .groupBy(utc_month("message_date").alias("month_start"), "board_code")
        .agg(count("*").alias("estimated_posts"))
    )
    monthly_totals = board_counts.groupBy("month_start").agg(
        F.sum("estimated_posts").alias("month_posts")
    )
    return board_counts.join(broadcast(monthly_totals), "month_start").filter(
        col("estimated_posts") * share_denominator >= col("month_posts")
    )


def compute_fetch_delays(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of post-to-fetch latency, in seconds, for each posting date."""
    delay_seconds = (unix_micros("updated_date") - unix_micros("message_date")) / 1e6
    estimates = percentile_approx(
        delay_seconds, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        messages.dropna(subset=["message_date", "updated_date"])
        .groupBy(utc_date("message_date").alias("date"))
        .agg(count("*").alias("message_count"), estimates.alias("estimates"))
        .selectExpr(
            "date",
            "message_count",
            *(f"estimates[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)),
        )
    )


def fetch_backlog(messages: DataFrame) -> DataFrame:
    """Compute daily counts of ``posted``, ``fetched`` and queued ``undated`` messages, and the running ``backlog``.

    Pending messages usually have no date. Their queue date is imputed from the nearest lower id with a
    posting date, falling back to the first day; it is null if no message has a date. The final backlog
    therefore equals the number of pending messages. A fetched message whose fetch time is missing or precedes
    its posting time counts as fetched on its posting date, and one without a posting time is excluded.
    """
    posted_on = utc_date("message_date")
    fetched_on = when(
        col("status").isNotNull(), greatest(posted_on, utc_date("updated_date"))
    )
    dated_events = (
        messages.filter("message_date IS NOT NULL")
        .select(posexplode(array(posted_on, fetched_on)).alias("fetched", "date"))
        .filter("date IS NOT NULL")
        .withColumn("posted", 1 - col("fetched"))
    )
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in ("posted", "fetched", "undated")
    ]
    event_counts = materialize(
        union_batches(dated_events, _impute_queue_dates(messages))
        .groupBy("date")
        .agg(*sums)
    )
    date_spine = event_counts.selectExpr(
        "sequence(min(date), max(date)) AS days"
    ).selectExpr("explode(days) AS date")
    daily_counts = (
        union_batches(event_counts, date_spine)
        .withColumn("date", coalesce("date", event_counts.agg(F.min("date")).scalar()))
        .groupBy("date")
        .agg(*sums)
        .withColumn("growth", expr("posted + undated - fetched"))
    )
    return with_blockwise_running_totals(
        daily_counts, [], "date", ["growth"]
    ).selectExpr(
        "date", "posted", "fetched", "undated", "growth_ahead + growth AS backlog"
    )


def _impute_queue_dates(messages: DataFrame) -> DataFrame:
    """Return one row per ``undated`` pending message, with its ``date`` forward-filled in message id order."""
    dated_or_pending = messages.filter("message_date IS NOT NULL OR status IS NULL")
    blocks = range_partition_into_blocks(
        dated_or_pending.select("message_id", utc_date("message_date").alias("day")),
        "message_id",
    )
    preceding_blocks_window = Window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_dates = (
        blocks.groupBy(BLOCK_COLUMN)
        .agg(
            expr("max_by(day, message_id) FILTER (WHERE day IS NOT NULL)").alias(
                "last_day"
            )
        )
        .select(
            BLOCK_COLUMN,
            last("last_day", ignorenulls=True)
            .over(preceding_blocks_window)
            .alias("inherited"),
        )
    )
    filled_date = last("day", ignorenulls=True).over(
        Window.partitionBy(BLOCK_COLUMN).orderBy("message_id")
    )
    return (
        blocks.withColumn("nearest", filled_date)
        .filter("day IS NULL")
        .join(carryover_dates, BLOCK_COLUMN)
        .selectExpr("coalesce(nearest, inherited) AS date", "1 AS undated")
    )
