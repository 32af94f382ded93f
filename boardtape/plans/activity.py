"""Reports on message board activity and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession

from boardtape.operators import activity
from boardtape.sources.warehouse import read_table, read_tables
from boardtape.tables import MESSAGES, PRICE_BARS, SYMBOLS


def message_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many messages reach the daily table each month, and at which stage the rest are dropped."""
    return activity.message_funnel(
        *read_tables(spark, folder, MESSAGES, SYMBOLS, PRICE_BARS)
    )


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate posts, active boards and sentiment by exchange and month, with subtotals."""
    return activity.activity_totals(*read_tables(spark, folder, MESSAGES, SYMBOLS))


def approx_active_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active boards per day and over the trailing 30 days."""
    return activity.estimate_active_boards(read_table(spark, folder, MESSAGES))


def approx_busiest_boards(spark: SparkSession, folder: str) -> DataFrame:
    """List the boards that account for at least 0.1% of a month's posts."""
    return activity.find_busiest_boards(read_table(spark, folder, MESSAGES))


def approx_fetch_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate message fetch latency per day, to help choose a stream's allowed lateness."""
    return activity.compute_fetch_delays(read_table(spark, folder, MESSAGES))


def fetch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages posted but not yet fetched at the end of each day, to monitor ingestion lag."""
    return activity.fetch_backlog(read_table(spark, folder, MESSAGES))
