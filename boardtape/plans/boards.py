"""Entry points for board registration, ticker resolution and ticker history checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardtape.jobs import message_log as message_jobs
from boardtape.jobs import pages as page_jobs
from boardtape.operators import networks, pages, symbols
from boardtape.operators.layout import repartition_if_small
from boardtape.settings import RUN_TIME
from boardtape.sources.warehouse import Warehouse, read_table, read_tables
from boardtape.tables import MESSAGES, PAGE_CAPTURES, SYMBOLS


def register_boards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert new boards referenced by fetched messages and return the inserted rows."""
    return message_jobs.register_boards(
        Warehouse.for_run(spark, source, target), run_time
    )


def unresolved_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page fetch queue for boards without a ticker, newest board first."""
    return symbols.unresolved_boards(read_table(spark, folder, SYMBOLS))


def read_board_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the quote link and its listing from each board page capture."""
    captures = repartition_if_small(
        read_table(spark, folder, PAGE_CAPTURES), "capture_id"
    )
    return pages.extract_quote_links(pages.filter_board_captures(captures))


def resolve_tickers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update unresolved boards with the listing from their latest page capture and return all boards."""
    return page_jobs.resolve_tickers(Warehouse.for_run(spark, source, target), run_time)


def board_ticker_history(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the validity periods of each board's exchange and ticker from its page captures."""
    return pages.build_link_periods(read_board_pages(spark, folder))


def stale_ticker_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find boards with a stale stored listing and count their misattributed posts."""
    boards, messages = read_tables(spark, folder, SYMBOLS, MESSAGES)
    return pages.find_stale_links(boards, board_ticker_history(spark, folder), messages)


def issuer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group boards by issuer across renames and shared tickers, with post counts per group."""
    return networks.find_issuer_groups(*read_tables(spark, folder, SYMBOLS, MESSAGES))
