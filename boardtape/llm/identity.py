"""Surrogate keys and deduplication for documents whose ids may be null or duplicated."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, row_number, struct, xxhash64


def temp_column_name(prefix: str) -> str:
    """Return a unique column name that won't collide with any input column."""
    return f"{prefix}_{uuid4().hex}"


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null struct key that is equal for duplicate rows and sorts by ``id``, nulls last."""
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(*content_columns, *(isnull(name) for name in content_columns)).alias(
            "digest"
        ),
    )


def with_document_key(
    documents: DataFrame, key_column: str, id_column: str, *content_columns: str
) -> DataFrame:
    """Add the ``document_key`` as ``key_column``, cast to the type it has when read back from storage.

    Stored fields are all nullable. A join key of any other type would need a cast, which reshuffles the texts.
    """
    keyed_df = documents.withColumn(
        key_column, document_key(id_column, *content_columns)
    )
    return keyed_df.withColumn(
        key_column,
        col(key_column).cast(keyed_df.schema[key_column].dataType.toNullable()),
    )


def deduplicate_by_key(df: DataFrame, key_column: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops duplicates within each task before the shuffle."""
    row_number_column = temp_column_name("turn")
    numbered_df = df.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    return numbered_df.filter(col(row_number_column) == 1).drop(row_number_column)
