"""Partitioning, shuffle and skew helpers that affect execution but never the result."""

from math import isqrt
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

MIN_HOT_KEY_ROWS = 50
HOT_KEY_SALTS = 1_024


def share_shuffle(rows: DataFrame) -> DataFrame:
    """Let several branches of one query plan reuse the same shuffle of ``rows``.

    Spark only reuses an exchange if all branches need the same columns and rows; otherwise each rescans
    the input. Observing every column blocks column pruning and predicate pushdown past this point.
    """
    return rows.observe(
        f"shared_{uuid4().hex}", *(count(name) for name in rows.columns)
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input smaller than one file split per core, so expensive per-row work uses all cores.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_size_bytes(rows)
        >= parallelism * _get_sql_conf(rows).filesMaxPartitionBytes()
    ):
        return rows
    return rows.repartition(parallelism, key)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast threshold."""
    return (
        _estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's default number of shuffle partitions."""
    return _get_sql_conf(rows).defaultNumShufflePartitions()


def surrogate_row_id(rows: DataFrame) -> list[str | Column]:
    """Build a ``row_id`` for a scan without one. The partition id separates exact duplicates by file split."""
    return [*rows.columns, spark_partition_id()]


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    row_id: str | list[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to a dimension, handling skew from hot or null join keys.

    A dimension small enough to broadcast is joined directly. Otherwise hot keys are salted with a hash
    of the ``row_id`` columns, and only those keys are replicated in the dimension. Any other key has
    less than a quarter of an average partition's rows. Key frequencies cannot be computed up front
    for a stream, so all of its keys are salted, with fewer salt values.
    """
    if fits_broadcast(dimension):
        return rows.join(dimension, keys, how)
    max_splits = 4 * get_shuffle_partitions(rows)
    if rows.isStreaming:
        num_salts = lit(isqrt(max_splits))
    else:
        key_counts = (
            rows.groupBy(*keys)
            .agg(count("*").alias("_hot"))
            .filter(col("_hot") >= MIN_HOT_KEY_ROWS)
        )
        hot_keys = broadcast(key_counts.orderBy(desc("_hot"), *keys).limit(max_splits))
        rows, dimension = (
            side.join(hot_keys, keys, "left") for side in (rows, dimension)
        )
        is_skewed = " OR ".join(
            ["_hot IS NOT NULL", *(f"{key} IS NULL" for key in keys)]
        )
        num_salts = expr(f"IF({is_skewed}, {min(max_splits, HOT_KEY_SALTS)}, 1)")
    hash_columns = [row_id] if isinstance(row_id, str) else row_id
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*hash_columns), num_salts))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_dimension, [*keys, "_salt"], how).drop(
        "_salt", "_hot"
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
