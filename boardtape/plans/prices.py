"""Entry points for the ticker universe, price ingestion and forward averages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardtape.jobs import prices as jobs
from boardtape.operators import prices, symbols
from boardtape.operators.prices import (
    FORWARD_AVERAGE_COLUMNS,
    BAR_METRIC_COLUMNS,
    OHLCV_COLUMNS,
    TICKER_DATE_KEY,
)
from boardtape.settings import RUN_TIME
from boardtape.sources.warehouse import Warehouse, read_table
from boardtape.tables import PRICE_BARS, PRICE_HISTORY, STAGED_BARS, SYMBOLS


def ticker_universe(spark: SparkSession, folder: str) -> DataFrame:
    """List the OTC tickers to fetch prices for, with their shard assignments."""
    return symbols.ticker_universe(read_table(spark, folder, SYMBOLS))


def stage_feed_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    shards: Sequence[int] = range(symbols.NUM_SHARDS),
) -> DataFrame:
    """Stage feed bars for the given shards of the ticker universe and return all staged bars."""
    warehouse = Warehouse.for_run(spark, source, target)
    jobs.stage_feed_shards(warehouse, shards)
    return warehouse.read(STAGED_BARS)


def refresh_price_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the daily feed, update forward averages and flag tickers with failed fetches as unavailable.

    Returns the full price history.
    """
    warehouse = Warehouse.for_run(spark, source, target)
    jobs.refresh_price_history(warehouse, run_time)
    return warehouse.read(PRICE_HISTORY).drop("averaged")


def price_history_upserts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the daily feed into the price history and return only the inserted or updated rows."""
    upserts = jobs.apply_price_upserts(
        Warehouse.for_run(spark, source, target), run_time
    )
    return upserts.select(
        *TICKER_DATE_KEY, "action", *BAR_METRIC_COLUMNS, *FORWARD_AVERAGE_COLUMNS
    )


def flag_unavailable_tickers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Exclude tickers with a failed price fetch from future loads and return all boards."""
    return jobs.flag_unavailable_tickers(Warehouse.for_run(spark, source, target))


def read_price_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse downloaded CSV files into typed bars and quarantine invalid lines."""
    return jobs.read_price_files(Warehouse.for_run(spark, source, target))


def backfill_price_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill gaps in the price history from downloaded files and return the inserted bars."""
    return jobs.backfill_price_files(Warehouse.for_run(spark, source, target))


def adjust_reverse_splits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Store bars adjusted for confirmed reverse splits, along with the targets those splits had inflated."""
    return jobs.adjust_reverse_splits(
        Warehouse.for_run(spark, source, target), run_time
    )


def bar_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return one bar per ticker and day, with its mean price and dollar volume."""
    return prices.build_daily_bars(read_table(spark, folder, PRICE_BARS))


def forward_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the one- and two-week forward price and volume averages for all bars."""
    return prices.add_forward_averages(bar_metrics(spark, folder).drop(*OHLCV_COLUMNS))


def recompute_scope(spark: SparkSession, folder: str) -> DataFrame:
    """List the bars whose averages would be recomputed under a table-wide 12-day lookback."""
    return prices.recompute_scope(read_table(spark, folder, PRICE_BARS))
