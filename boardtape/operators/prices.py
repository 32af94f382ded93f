"""Daily price bars, forward averages and incremental load logic.

Data is shuffled by ticker only after ``deduplicate_bars`` or ``deduplicate_skewed_tickers``. After that,
a ticker's row count is bounded by its date range, regardless of input skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    date_sub,
    datediff,
    desc,
    expr,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from boardtape.operators.keyed import get_max_row_per_key, union_batches
from boardtape.operators.layout import share_shuffle
from boardtape.sources.scratch import materialize

TICKER_DATE_KEY = ["ticker", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_METRIC_COLUMNS = ["ohlc", "dollar_volume"]
FORWARD_AVERAGE_COLUMNS = ["one_wk_avg", "two_wk_avg", "two_wk_vol"]

# Deduplication keeps the bar with the highest values in these columns, compared in order.
BAR_TIEBREAK_COLUMNS = ["volume", "close", "open", "high", "low"]

ONE_WEEK_BARS = 5
TWO_WEEK_BARS = 10
LOOKBACK_DAYS = 12

# A ticker is skewed if its bar count exceeds the days in its date range by more than this.
MAX_SURPLUS_BARS = 1_000


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the highest-volume bar for each ticker and date."""
    return get_max_row_per_key(
        bars.select(*TICKER_DATE_KEY, *OHLCV_COLUMNS),
        TICKER_DATE_KEY,
        BAR_TIEBREAK_COLUMNS,
    )


def deduplicate_skewed_tickers(bars: DataFrame) -> DataFrame:
    """Apply ``deduplicate_bars`` to skewed tickers only, passing other bars through without a shuffle."""
    bars = bars.select(*TICKER_DATE_KEY, *OHLCV_COLUMNS)
    surplus_bars = col("bars") - zeroifnull(datediff("latest_date", "first_date") + 1)
    skewed_tickers = broadcast(
        compute_date_ranges(bars)
        .filter(surplus_bars > MAX_SURPLUS_BARS)
        .selectExpr("ticker AS crowded")
    )
    skewed_bars, other_bars = (
        bars.join(skewed_tickers, expr("ticker <=> crowded"), how)
        for how in ("left_semi", "left_anti")
    )
    return other_bars.unionByName(deduplicate_bars(skewed_bars))


def build_history_with_averages(history: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Combine the history with the ``select_incremental_bars`` output, adding metrics and forward averages.

    Deduplication and averaging share a single shuffle by ticker.
    """
    return add_forward_averages(
        build_daily_bars(
            deduplicate_skewed_tickers(history)
            .unionByName(new_bars)
            .repartition("ticker")
        )
    )


def drop_exact_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping conflicting bars for the same ticker and date."""
    return bars.select(*TICKER_DATE_KEY, *OHLCV_COLUMNS).distinct()


def get_trading_days(bars: DataFrame) -> DataFrame:
    """Return the distinct ticker and date pairs that have a bar."""
    return bars.select(*TICKER_DATE_KEY).distinct()


def bar_metrics(bars: DataFrame) -> DataFrame:
    """Add ``ohlc`` (the mean of the four prices) and ``dollar_volume`` (that mean times volume)."""
    price_sum = expr(" + ".join(PRICE_COLUMNS))
    return bars.withColumns(
        {"ohlc": price_sum / 4, "dollar_volume": price_sum * col("volume") / 4}
    )


def build_daily_bars(history: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, then add bar metrics."""
    return bar_metrics(deduplicate_bars(history))


def add_forward_averages(bars: DataFrame) -> DataFrame:
    """Add the mean price over the ticker's next 5 and 10 bars, and the forward mean dollar volume.

    The volume average includes the current bar. Window frames count bars, not calendar days, and
    shrink at the end of the series.
    """

    def rolling_mean(column: str, start: int, end: int) -> Column:
        return avg(column).over(ticker_window().rowsBetween(start, end))

    return bars.withColumns(
        {
            "one_wk_avg": rolling_mean("ohlc", 1, ONE_WEEK_BARS),
            "two_wk_avg": rolling_mean("ohlc", 1, TWO_WEEK_BARS),
            "two_wk_vol": rolling_mean("dollar_volume", 0, TWO_WEEK_BARS),
        }
    )


def compute_date_ranges(
    bars: DataFrame, *extra_keys: Column, greatest: Sequence[str] = ()
) -> DataFrame:
    """Return each ticker's ``first_date``, ``latest_date`` and row count (``bars``).

    Also groups by any ``extra_keys`` and includes the maximum of each column in ``greatest``.
    """
    return bars.groupBy("ticker", *extra_keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("latest_date"),
        count("*").alias("bars"),
        *(F.max(name).alias(name) for name in greatest),
    )


def nan_to_null(feed: DataFrame) -> DataFrame:
    """Replace NaN prices with null, since Spark sorts NaN above every number."""
    return feed.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in PRICE_COLUMNS}
    )


def select_incremental_bars(
    feed: DataFrame,
    history: DataFrame,
    universe: DataFrame,
    run_date: date,
    closed_only: bool = False,
) -> DataFrame:
    """Select the deduplicated bars that a daily load appends for the tickers in ``universe``.

    Existing tickers get the dates after their latest stored date and before ``run_date``. New tickers
    get all dates, including the incomplete current day unless ``closed_only`` is set.
    """
    incoming_bars = deduplicate_bars(nan_to_null(feed).filter("date IS NOT NULL"))
    latest_dates = compute_date_ranges(history).select("ticker", "latest_date")
    is_new = col("latest_date").isNull()
    is_closed = col("date") < lit(run_date)
    return (
        incoming_bars.join(universe, "ticker", "left_semi")
        .join(latest_dates, "ticker", "left")
        .filter(is_new | (col("date") > col("latest_date")))
        .filter(is_closed if closed_only else is_closed | is_new)
        .drop("latest_date")
    )


def exclude_stored_bars(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Return the bars whose ticker and date are not in ``history``, regardless of their age.

    Each task packs a ticker's stored dates into 64-bit bitmaps to minimise the shuffled data.
    """
    word_index = expr("shiftright(unix_date(date), 6)")
    bit_mask = expr("shiftleft(1L, unix_date(date) & 63)")
    bitmaps = history.groupBy(
        col("ticker").alias("_ticker"), word_index.alias("_word")
    ).agg(bit_or(bit_mask).alias("_days"))
    keys_match = (col("ticker") == col("_ticker")) & (word_index == col("_word"))
    return bars.join(
        bitmaps, keys_match & (bit_mask.bitwiseAND(col("_days")) != 0), "left_anti"
    )


def get_tail_bars(bars: DataFrame, counted_by: str | None = None) -> DataFrame:
    """Return each ticker's last ten bars, whose forward averages change when a bar is appended.

    Spark applies the limit in each task before the shuffle, so little of the history is shuffled.
    For pre-aggregated rows, ``counted_by`` names the bar count column, and a row is kept if it
    covers any of the last ten bars.
    """
    latest_first_window = Window.partitionBy("ticker").orderBy(desc("date"))
    if counted_by:
        recency_rank = F.sum(counted_by).over(latest_first_window) - col(counted_by) + 1
    else:
        recency_rank = row_number().over(latest_first_window)
    return (
        bars.withColumn("_age", recency_rank)
        .filter(col("_age") <= TWO_WEEK_BARS)
        .drop("_age")
    )


def compute_price_upserts(stored_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the rows to upsert when appending ``new_bars``, with ``action`` and recomputed averages.

    Both inputs must be unique by ticker and date and have the same columns, including bar metrics.
    """
    new_bars = share_shuffle(new_bars)
    bars_to_update = get_tail_bars(stored_bars).join(
        new_bars.select("ticker").distinct(), "ticker", "left_semi"
    )
    return add_forward_averages(
        bars_to_update.withColumn("action", lit("update")).unionByName(
            new_bars.withColumn("action", lit("insert"))
        )
    )


def recompute_affected_bars(
    history: DataFrame, new_bars: DataFrame, late_data_tickers: DataFrame
) -> DataFrame:
    """Return the new bars and the stored bars whose averages change, with recomputed averages.

    Only the tail of each series is recomputed, unless the ticker has a bar without averages or is in
    ``late_data_tickers`` (past bars added in this load or an earlier one). ``action`` marks each row
    as an ``insert`` or an ``update``.
    """
    unaveraged_tickers = history.filter("two_wk_vol IS NULL").select("ticker")
    full_refresh_tickers = materialize(
        unaveraged_tickers.union(late_data_tickers.select("ticker")).distinct()
    )
    stored_bars = history.select(
        *new_bars.columns, struct(*FORWARD_AVERAGE_COLUMNS).alias("old")
    )
    bars_to_recompute = union_batches(
        stored_bars.join(full_refresh_tickers, "ticker", "left_semi"),
        get_tail_bars(stored_bars).join(full_refresh_tickers, "ticker", "left_anti"),
        new_bars,
    )
    bars = get_max_row_per_key(
        bars_to_recompute, TICKER_DATE_KEY, BAR_TIEBREAK_COLUMNS, count_as="copies"
    )
    return (
        add_forward_averages(bar_metrics(bars))
        .filter(
            (col("copies") > 1)
            | ~struct(*FORWARD_AVERAGE_COLUMNS).eqNullSafe(col("old"))
        )
        .withColumn(
            "action", expr("IF(old IS NULL AND copies = 1, 'insert', 'update')")
        )
        .drop("old", "copies")
    )


def get_averaging_progress(history: DataFrame) -> DataFrame:
    """Return whether each ticker has any averaged bar (``backfilled``) and its ``first_unaveraged`` date."""
    return history.groupBy("ticker").agg(
        bool_or("averaged").alias("backfilled"),
        F.min(when(~col("averaged"), col("date"))).alias("first_unaveraged"),
    )


def get_recompute_cutoff(
    progress: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return a single-row ``cutoff``: the earliest unaveraged date of any backfilled ticker minus the lookback."""
    earliest_unaveraged = F.min(when(col("backfilled"), col("first_unaveraged")))
    return progress.agg(date_sub(earliest_unaveraged, lookback_days).alias("cutoff"))


def recompute_scope(
    history: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the ticker-days to recompute: those after the global cutoff, and all days of never-averaged tickers."""
    progress = share_shuffle(get_averaging_progress(history))
    return (
        get_trading_days(history)
        .join(progress.select("ticker", "backfilled"), "ticker")
        .withColumn("cutoff", get_recompute_cutoff(progress, lookback_days).scalar())
        .filter("NOT backfilled OR date > cutoff")
    )
