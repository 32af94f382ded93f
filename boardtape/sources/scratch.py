"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boardtape.sources.folders import TemporaryFolder

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="boardtape-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lives until the enclosing ``scratch_scope`` exits or, without one, Spark stops."""
    folder = _current_scope.get() or _get_session_folder(
        spark, get_checkpoint_dir(spark)
    )
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Long-running jobs need this to avoid leaking storage."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back in ``read_session``, which defaults to its own session.

    This truncates the lineage and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_scoped(
    transform: Callable[..., DataFrame], df: DataFrame, *args: object
) -> DataFrame:
    """Materialize ``transform(df, *args)`` and delete the intermediate scratch data it created."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        result_df = transform(df, *args)
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
