"""Data quality reports for the stored prices and the price feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from boardtape.operators import prices, target
from boardtape.operators.keyed import get_max_row_per_key
from boardtape.operators.layout import share_shuffle
from boardtape.operators.prices import (
    OHLCV_COLUMNS,
    TICKER_DATE_KEY,
    TWO_WEEK_BARS,
    ticker_window,
)
from boardtape.operators.symbols import filter_listed_symbols

# Conditions that mark a single bar as invalid. least() and greatest() skip nulls.
BAR_FAULT_CONDITIONS = {
    "missing": " OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS),
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "negative_volume": "volume < 0",
    "out_of_range": "high < greatest(open, low, close) OR low > least(open, high, close)",
}


def summarize_date_coverage(history: DataFrame) -> DataFrame:
    """Return each ticker's date range, trading day count and lag behind the table's latest date."""
    date_ranges = prices.compute_date_ranges(prices.get_trading_days(history))
    max_date = history.agg(F.max("date")).scalar()
    return date_ranges.withColumn("days_behind", datediff(max_date, "latest_date"))


def find_bar_faults(history: DataFrame) -> DataFrame:
    """Return one row per ticker, date and ``fault``, with the affected row count as ``bad_rows``."""
    fault_counts = history.groupBy(*TICKER_DATE_KEY).agg(
        expr("IF(count(*) > 1, count(*), 0) AS conflict"),
        *(
            expr(f"count_if({condition}) AS {fault}")
            for fault, condition in BAR_FAULT_CONDITIONS.items()
        ),
    )
    fault_columns = ["conflict", *BAR_FAULT_CONDITIONS]
    return (
        fault_counts.filter(greatest(*fault_columns) > 0)
        .unpivot(TICKER_DATE_KEY, fault_columns, "fault", "bad_rows")
        .filter("bad_rows > 0")
    )


def price_gaps(history: DataFrame) -> DataFrame:
    """Find gaps in each ticker's history and count the missing days on which other tickers traded."""
    trading_days = share_shuffle(prices.get_trading_days(history))
    # The calendar has one row per date, so it is small enough to broadcast.
    calendar = trading_days.agg(sort_array(collect_set("date")).alias("dates")).select(
        posexplode("dates").alias("day_number", "date")
    )
    missing_days = col("day_number") - lag("day_number").over(ticker_window()) - 1
    return (
        trading_days.join(broadcast(calendar), "date")
        .select(
            "ticker",
            lag("date").over(ticker_window()).alias("date_before"),
            col("date").alias("date_after"),
            missing_days.cast("bigint").alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def classify_feed(
    feed: DataFrame, history: DataFrame, universe: DataFrame, run_date: date
) -> DataFrame:
    """Count each ticker's feed rows and days by their ``outcome`` in a load of completed trading days."""
    stored_days = share_shuffle(prices.get_trading_days(history))
    outcome = (
        when(col("wanted").isNull(), "outside_universe")
        .when(col("date").isNull(), "no_date")
        .when(col("date") >= lit(run_date), "unfinished")
        .when(col("stored"), "stored")
        .when(col("date") < col("latest_date"), "late")
        .otherwise("fresh")
    )
    return (
        feed.groupBy(*TICKER_DATE_KEY)
        .agg(count("*").alias("copies"))
        .join(stored_days.withColumn("stored", lit(True)), TICKER_DATE_KEY, "left")
        .join(prices.compute_date_ranges(stored_days), "ticker", "left")
        .join(universe.selectExpr("ticker", "true AS wanted"), "ticker", "left")
        .groupBy("ticker", outcome.alias("outcome"))
        .agg(F.sum("copies").alias("feed_rows"), count("date").alias("feed_days"))
    )


def feed_revisions(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per ``field`` that differs between a stored bar and the latest feed bar for that day."""

    def pack_ohlcv(bars: DataFrame, alias: str) -> DataFrame:
        return bars.select(*TICKER_DATE_KEY, struct(*OHLCV_COLUMNS).alias(alias))

    order_by = ["fetched_at", *prices.BAR_TIEBREAK_COLUMNS]
    latest_bars = get_max_row_per_key(
        prices.nan_to_null(feed), TICKER_DATE_KEY, order_by
    )
    # Compare volumes as integers, before they are cast to double for the report.
    stack_args = ", ".join(
        f"'{name}', stored.{name} <=> feed.{name}, double(stored.{name}), double(feed.{name})"
        for name in OHLCV_COLUMNS
    )
    return (
        pack_ohlcv(latest_bars, "feed")
        .join(pack_ohlcv(prices.deduplicate_bars(history), "stored"), TICKER_DATE_KEY)
        .selectExpr(
            *TICKER_DATE_KEY,
            f"stack({len(OHLCV_COLUMNS)}, {stack_args}) AS (field, same, stored_value, feed_value)",
        )
        .filter("NOT same")
        .drop("same")
    )


def recovered_tickers(
    symbols: DataFrame, failures: DataFrame, feed: DataFrame
) -> DataFrame:
    """Find listed tickers that a failure has disabled, or will disable, but that have received bars since."""
    disabled_counts = (
        filter_listed_symbols(symbols)
        .groupBy("ticker")
        .agg(count_if(~col("price_data_available")).alias("retired_boards"))
    )
    latest_failures = failures.groupBy("ticker").agg(
        F.max("failed_at").alias("last_failure")
    )
    latest_deliveries = (
        prices.nan_to_null(feed)
        .filter("date IS NOT NULL AND close > 0")
        .groupBy("ticker")
        .agg(
            F.max("fetched_at").alias("last_delivery"),
            F.max("date").alias("newest_bar"),
        )
    )
    return (
        disabled_counts.join(latest_failures, "ticker", "left")
        .join(latest_deliveries, "ticker")
        .filter("coalesce(last_delivery > last_failure, retired_boards > 0)")
    )


def label_funnel(bars: DataFrame) -> DataFrame:
    """Count each ticker's daily bars by the first eligibility rule they fail, or as ``labelled`` if none."""
    rules = {**target.eligibility_rules(), "no_week": col("one_wk_avg").isNotNull()}
    failure_reasons = [when(rule, None).otherwise(name) for name, rule in rules.items()]
    return (
        target.label_bars(bars)
        .withColumn("outcome", coalesce(*failure_reasons, lit("labelled")))
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            *(
                expr(f"count_if(outcome = '{name}') AS {name}")
                for name in (*rules, "labelled")
            ),
        )
    )


def find_suspect_jumps(bars: DataFrame, min_ratio: float = 8) -> DataFrame:
    """Find bars opening at ``min_ratio`` times the previous close or more, and the earlier targets they affect."""
    lookback_window = ticker_window().rowsBetween(-TWO_WEEK_BARS, -1)
    last_close = col("last_close")
    return (
        target.label_bars(bars)
        .select(
            *TICKER_DATE_KEY,
            "open",
            lag("close").over(ticker_window()).alias("last_close"),
            count("target").over(lookback_window).alias("labels_affected"),
            F.max("target").over(lookback_window).alias("max_target"),
        )
        .filter((last_close > 0) & (col("open") >= min_ratio * last_close))
        .selectExpr(
            *TICKER_DATE_KEY,
            "open / last_close AS jump",
            "labels_affected",
            "max_target",
        )
    )
