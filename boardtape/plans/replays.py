"""Entry points that replay stored tables through each stream in micro-batches and return the final state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardtape import tables
from boardtape.jobs.message_log import extend_message_log
from boardtape.jobs.prices import update_averages
from boardtape.operators.bursts import filter_bursts
from boardtape.settings import RUN_TIME
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.bursts import follow_posting_runs
from boardtape.streaming.message_log import follow_frontier, follow_messages
from boardtape.streaming.pages import follow_notices
from boardtape.streaming.prices import follow_prices
from boardtape.streaming.replay import (
    DEFAULT_DELIVERIES,
    batch_by_day,
    batch_out_of_order,
    batch_by_time_range,
    replay,
)
from boardtape.streaming.scoring import publish_scored_messages
from boardtape.streaming.sentiment import (
    follow_buzz,
    follow_daily_sentiment,
    publish_closed_days,
)


def stream_prices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the price feed in one batch per fetch date and return the resulting price history."""
    warehouse = Warehouse.for_run(spark, source, target)
    replay(
        warehouse,
        follow_prices,
        batch_by_day(warehouse, tables.PRICE_FEED, "fetched_at"),
    )
    update_averages(warehouse)
    return warehouse.read(tables.PRICE_HISTORY).drop("averaged")


def stream_frontier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Track the message ID high-water mark from probes and return its changes per 10-minute window."""
    warehouse = Warehouse.for_run(spark, source, target)
    probe_batches = batch_by_time_range(
        warehouse, tables.ID_PROBES, "probed_at", deliveries
    )
    replay(warehouse, follow_frontier, probe_batches)
    return warehouse.read(tables.FRONTIER_MOVES)


def stream_messages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Extend the message log once, apply payloads in fetch order and return the updated log."""
    warehouse = Warehouse.for_run(spark, source, target)
    warehouse.run_once(
        "extend_message_log", run_time, lambda: extend_message_log(warehouse)
    )
    payload_batches = batch_by_time_range(
        warehouse, tables.MESSAGE_PAYLOADS, "fetched_at", deliveries
    )
    replay(warehouse, follow_messages, payload_batches)
    return warehouse.read(tables.MESSAGES)


def stream_daily_sentiment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally update each ticker's daily post count, sentiment and rank, with no lateness limit."""
    warehouse = Warehouse.for_run(spark, source, target)
    replay(
        warehouse,
        follow_daily_sentiment,
        batch_out_of_order(warehouse, tables.MESSAGES, deliveries),
    )
    return warehouse.read(tables.DAILY_SENTIMENT)


def stream_closed_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Finalize each ticker-day after a one-day grace period and quarantine messages that arrive later."""
    warehouse = Warehouse.for_run(spark, source, target)
    message_batches = batch_by_time_range(
        warehouse, tables.MESSAGES, "updated_date", deliveries
    )
    replay(warehouse, publish_closed_days, message_batches)
    return warehouse.read(tables.CLOSED_DAYS)


def stream_sliding_buzz(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Detect heavily discussed tickers in 24-hour sliding windows, to capture activity that spans midnight."""
    warehouse = Warehouse.for_run(spark, source, target)
    replay(
        warehouse,
        follow_buzz,
        batch_out_of_order(warehouse, tables.MESSAGES, deliveries),
    )
    return warehouse.read(tables.SLIDING_BUZZ)


def stream_board_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Detect bursts on each board: sessions of three or more posts with no gap over 30 minutes."""
    warehouse = Warehouse.for_run(spark, source, target)
    replay(
        warehouse,
        follow_posting_runs,
        batch_out_of_order(warehouse, tables.MESSAGES, deliveries),
    )
    return filter_bursts(warehouse.read(tables.POSTING_RUNS))


def stream_page_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit one alert per notice change on a watched page, rather than one per mismatched capture."""
    warehouse = Warehouse.for_run(spark, source, target)
    capture_batches = batch_by_time_range(
        warehouse, tables.PAGE_CAPTURES, "fetched_at", deliveries
    )
    replay(warehouse, follow_notices, capture_batches)
    return warehouse.read(tables.NOTICE_CHANGES)


def stream_scored_messages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Join messages to their texts regardless of arrival order and publish the scored messages."""
    warehouse = Warehouse.for_run(spark, source, target)
    message_batches = batch_out_of_order(warehouse, tables.MESSAGES, deliveries)
    text_batches = batch_out_of_order(warehouse, tables.MESSAGE_TEXTS, deliveries)
    replay(warehouse, publish_scored_messages, message_batches, text_batches)
    return warehouse.read(tables.SCORED_MESSAGES)
