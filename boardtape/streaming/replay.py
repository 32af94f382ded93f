"""Replay stored tables through a stream to backfill its state before it goes live."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod, unix_seconds, xxhash64, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from boardtape.functions.dates import DAY, period_index
from boardtape.sources.folders import Folder, TemporaryFolder
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import read_parquet_stream, get_stream_checkpoint_dir
from boardtape.tables import Table

DEFAULT_DELIVERIES = 3


@dataclass(frozen=True)
class Archive:
    """A table's rows to replay, with a ``delivery`` expression that assigns each row a batch number."""

    table: Table
    rows: DataFrame
    delivery: Column


def batch_by_day(warehouse: Warehouse, table: Table, timestamp_col: str) -> Archive:
    """Split the table into one batch per UTC day."""
    return Archive(table, warehouse.read(table), period_index(timestamp_col, DAY))


def batch_by_time_range(
    warehouse: Warehouse, table: Table, timestamp_col: str, num_batches: int
) -> Archive:
    """Split the table into time ranges of equal length, dropping rows with a null timestamp."""
    df = warehouse.read(table).dropna(subset=timestamp_col)
    seconds = unix_seconds(timestamp_col)
    min_seconds, max_seconds = df.agg(
        zeroifnull(F.min(seconds)), zeroifnull(F.max(seconds))
    ).first()
    return Archive(
        table,
        df,
        floor((seconds - min_seconds) * num_batches / (max_seconds - min_seconds + 1)),
    )


def batch_out_of_order(warehouse: Warehouse, table: Table, num_batches: int) -> Archive:
    """Assign rows to batches by a hash of ``message_id``, salted per table, regardless of event time."""
    batch_number = pmod(xxhash64(lit(table.name), "message_id"), lit(num_batches))
    return Archive(table, warehouse.read(table), batch_number)


def replay(
    warehouse: Warehouse, start_query: Callable[..., StreamingQuery], *sources: Archive
) -> None:
    """Feed the sources to ``start_query`` one batch at a time. Calling again resumes an interrupted replay.

    Each source is staged once, in parallel, so a batch can contain any number of files. The query
    restarts from its checkpoint for each batch, so it never reads a partial one.
    """
    spark = warehouse.spark
    stream_dir = get_stream_checkpoint_dir(warehouse, start_query.__name__)
    staging_root = TemporaryFolder(spark, stream_dir)
    transfers, input_streams = [], []
    for source in sources:
        staging_dir = Folder(spark, f"{staging_root.path}/{source.table.name}")
        input_dir = Folder(spark, f"{stream_dir}/inbox/{source.table.name}").create()
        batched_df = source.rows.withColumn("delivery", source.delivery)
        batched_df.write.partitionBy("delivery").parquet(staging_dir.path)
        transfers.append(
            (staging_dir, input_dir, set(staging_dir.names()) - set(input_dir.names()))
        )
        input_streams.append(read_parquet_stream(spark, input_dir.path, source.table))

    if any(input_dir.names() for _, input_dir, _ in transfers):
        start_query(*input_streams, warehouse).awaitTermination()
    pending_batches = set().union(*(batch_names for _, _, batch_names in transfers))
    for batch_name in sorted(
        pending_batches, key=lambda name: int(name.removeprefix("delivery="))
    ):
        for staging_dir, input_dir, batch_names in transfers:
            if batch_name in batch_names:
                staging_dir.hand_over(batch_name, input_dir, batch_name)
        start_query(*input_streams, warehouse).awaitTermination()
    staging_root.remove()
