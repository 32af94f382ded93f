"""Shared helpers for the two vector searches: input validation, matrix conversion and top-k ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct

from boardtape.sources.scratch import materialize


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, condition: str
) -> DataFrame:
    """Materialize the ``id``, ``vector`` and squared norm (``square``) of the rows that satisfy ``condition``.

    ``square`` is null if the vector is null or contains a null. Rows with a null id are dropped, and
    duplicate ids keep the lexicographically greatest vector.
    """
    squared_norm = expr(
        "aggregate(vector, 0D, (total, x) -> total + double(x) * double(x))"
    )
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid = vectors.withColumn("square", squared_norm).filter(
        f"id IS NOT NULL AND ({condition})"
    )
    deduplicated = valid.groupBy("id").agg(
        F.max(struct("vector", "square")).alias("kept")
    )
    return materialize(deduplicated.select("id", "kept.*"))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding shorter ones to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def top_k_indices_per_group(
    group_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, ordered by group, descending score, then ascending id."""
    order = np.lexsort((-ids, scores, -group_ids))[::-1]
    sorted_groups = group_ids[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def rank_top_k(hits: DataFrame, k: int, id_column: str) -> DataFrame:
    """Return the top ``k`` hits per query. Spark keeps only ``k`` rows per query in each task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")
