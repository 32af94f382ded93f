"""Run streaming queries that write to a warehouse, applying each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardtape.sources.scratch import is_local, materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, **options: object
) -> DataFrame:
    """Stream the Parquet files under ``folder`` and its subfolders, using the table's schema."""
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(str(folder))


def get_stream_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint directory, stored with the tables because the two must stay in sync."""
    return f"{warehouse.root}/streams/{name}"


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame], None],
    every: str | None = None,
    aggregated: bool = False,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; without one, process the available data and stop.

    Each batch's writes are committed atomically with its batch ID, so a batch that Spark retries after
    a failure is a no-op. ``aggregated`` streams use update mode, so batches contain only changed rows.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        def process_batch() -> None:
            # Evaluate a streaming aggregation's output only once, because doing so commits its state.
            apply_batch(
                materialize(batch_df, warehouse.spark) if aggregated else batch_df
            )

        if warehouse.run_once(name, batch_id, process_batch):
            return
        if batch_id < warehouse.marks[name]:
            raise RuntimeError(f"the checkpoint of {name} is older than its tables")
        if aggregated:
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update" if aggregated else "append")
        .foreachBatch(apply_batch_once)
        .option(
            "checkpointLocation",
            f"{get_stream_checkpoint_dir(warehouse, name)}/checkpoint",
        )
        .trigger(**trigger)
    )
    with _state_store_defaults(stream_df.sparkSession) if aggregated else nullcontext():
        return writer.start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for any unset state store settings while a stream starts.

    Spark's own defaults keep all state on the JVM heap, in 200 state stores even on a single machine.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
