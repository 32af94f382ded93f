"""Key-based DataFrame operations: deduplication, updates, surrogate ids and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, struct

from boardtape.operators.layout import lookup


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the maximum row per key by the ``order_by`` columns, with nulls ranked lowest.

    If given, ``count_as`` names an added column with each key's row count. Map-side partial
    aggregation keeps heavily skewed keys cheap.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_best"),
        count("*").alias("_rows"),
    )
    columns = [name if name in keys else f"_best.{name}" for name in df.columns]
    return max_rows.selectExpr(
        *columns, *([f"_rows AS {count_as}"] if count_as else [])
    )


def update_rows(
    df: DataFrame, updates: DataFrame, keys: list[str], row_id: str | None = None
) -> DataFrame:
    """Overwrite the columns present in ``updates``, including with null, on rows with a matching key.

    ``updates`` must be unique by key, so that the row count is preserved. If the keys of ``df`` may be
    skewed, pass a ``row_id`` column to salt the join by.
    """
    update_columns = [name for name in updates.columns if name not in keys]
    update_structs = updates.select(*keys, struct(*update_columns).alias("_new"))
    joined = (
        lookup(df, update_structs, keys, row_id, "left")
        if row_id
        else df.join(update_structs, keys, "left")
    )
    return joined.selectExpr(
        *(
            (
                f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in update_columns
                else name
            )
            for name in df.columns
        )
    )


def assign_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], above: int = 0
) -> DataFrame:
    """Add a unique id greater than ``above``, without a shuffle. Ids may not be consecutive.

    Sorting each partition by the unique ``keys`` keeps the ids deterministic across task retries.
    """
    ids = monotonically_increasing_id() + (above + 1)
    return df.sortWithinPartitions(*keys).select(ids.alias(id_column), "*")


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum value of an id column, or 0 if there is none."""
    return df.agg(F.max(id_column)).first()[0] or 0


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
