"""Incrementally update the price history from a stream of feed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from boardtape.functions.dates import utc_date
from boardtape.jobs.prices import load_delivery_part
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import start_stream


def follow_prices(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load each day's delivery as the daily batch job would have on that day.

    A new bar updates the previous ten, which streaming windows do not support, so the history table
    serves as the state. A backlog from an outage is loaded in date order, and a delivery may be split
    across micro-batches at any point.
    """
    fetch_date = utc_date("fetched_at")

    def load_deliveries(batch_df: DataFrame) -> None:
        for (day,) in sorted(batch_df.select(fetch_date).distinct().collect()):
            load_delivery_part(warehouse, batch_df.filter(fetch_date == lit(day)), day)

    return start_stream(feed, warehouse, "follow_prices", load_deliveries, every)
