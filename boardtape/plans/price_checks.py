"""Entry points for data quality checks on stored prices and the price feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardtape.functions.dates import to_utc_date
from boardtape.operators import price_checks
from boardtape.operators.prices import build_daily_bars
from boardtape.operators.symbols import ticker_universe
from boardtape.settings import RUN_TIME
from boardtape.sources.warehouse import read_table, read_tables
from boardtape.tables import FETCH_FAILURES, PRICE_BARS, PRICE_FEED, SYMBOLS


def ticker_date_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range of each ticker's prices, to identify tickers with stale data."""
    return price_checks.summarize_date_coverage(read_table(spark, folder, PRICE_BARS))


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the ticker-days with conflicting, incomplete or invalid bars."""
    return price_checks.find_bar_faults(read_table(spark, folder, PRICE_BARS))


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each ticker's missing trading days, which make its averaging windows span too long a period."""
    return price_checks.price_gaps(read_table(spark, folder, PRICE_BARS))


def classify_feed_bars(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count each ticker's new feed bars, and its skipped bars by reason."""
    feed, history, symbols = read_tables(spark, folder, PRICE_FEED, PRICE_BARS, SYMBOLS)
    return price_checks.classify_feed(
        feed, history, ticker_universe(symbols), to_utc_date(run_time)
    )


def feed_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed corrections to stored bars, which an insert-only load never applies."""
    return price_checks.feed_revisions(
        *read_tables(spark, folder, PRICE_FEED, PRICE_BARS)
    )


def recovered_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """List unavailable tickers that have prices again, since one failed fetch excludes a ticker permanently."""
    return price_checks.recovered_tickers(
        *read_tables(spark, folder, SYMBOLS, FETCH_FAILURES, PRICE_FEED)
    )


def label_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each ticker's labelled days, and its unlabelled days by exclusion rule."""
    return price_checks.label_funnel(
        build_daily_bars(read_table(spark, folder, PRICE_BARS))
    )


def suspect_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overnight jumps that suggest an unadjusted reverse split, and the targets they distort."""
    return price_checks.find_suspect_jumps(
        build_daily_bars(read_table(spark, folder, PRICE_BARS))
    )
