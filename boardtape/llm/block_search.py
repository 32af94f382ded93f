"""Exact top-k search by integer inner product, with block-max pruning.

Follows Mallia, Suel and Tonellotto (2024), treating each vector dimension as a term. Documents with
adjacent ids form a block, which stores each term's minimum and maximum weight. Summed over a query's
terms, these give an upper bound on every score in the block. A query visits blocks in descending order
of upper bound, and terminates early once the bound falls below its k-th best score.

Spark partitions documents and queries into tiles of bounded size, and each task searches one pair of tiles.
Pruning is effective when vectors are sparse or adjacent ids have similar vectors. On dense random vectors
the bounds are loose, every block is scored, and the cost is O(queries * documents).
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, transform, when

from boardtape.llm.vectors import (
    to_padded_matrix,
    top_k_indices_per_group,
    rank_top_k,
    select_valid_vectors,
)

MAX_WEIGHTS_PER_TILE = 1 << 22
_MIN_TILE_ROWS = 2_048
_QUERY_BATCH_SIZE = 1_024
_MAX_BLOCKS_PER_ROUND = 64
_SENTINEL_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if the result does not fit in a 64-bit integer."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def top_k_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_size: int = 32,
    exclude_self: bool = True,
    tile_weights: int = MAX_WEIGHTS_PER_TILE,
    id_column: str = "vec_id",
    vector_column: str = "weights",
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query, as ``query_id``, ``rank``, id and ``score``.

    Both inputs need an integer id and an array of integer weights, which may be negative. Each task holds
    about ``tile_weights`` weights from each input.

    Ties are broken by the smaller id. A row is dropped if its id is null, its vector is null or contains
    null, or its squared norm overflows 64 bits. Shorter and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be at least 1")
    documents, queries = (
        select_valid_vectors(df, id_column, vector_column, "square < pow(2, 63)")
        for df in (documents, queries)
    )
    all_vectors = documents.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    document_count, query_count, dim, max_squared_norm = all_vectors.selectExpr(
        "count_if(NOT asks)",
        "count_if(asks)",
        "greatest(max(size(vector)), 1)",
        "zeroifnull(max(square))",
    ).first()
    # Prefer float64: multiplication is much faster, and exact as long as no sum can exceed 2^53.
    dtype = (
        np.float64
        if max_squared_norm * dim < 2**53
        else np.int64 if max_squared_norm * dim < 2**63 else object
    )
    rows_per_tile = max(tile_weights // dim, block_size)
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(document_count / rows_per_tile),
        min(parallelism, document_count // _MIN_TILE_ROWS),
        1,
    )
    num_batches = max(ceil(query_count / rows_per_tile), 1)

    def search_tile(document_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if document_tile.num_rows:
            document_tile = document_tile.sort_by("id")
            index = BlockIndex(
                document_tile["id"].to_numpy(),
                to_padded_matrix(document_tile["vector"], dim, dtype),
                block_size,
            )
            for batch in query_tile.to_batches(_QUERY_BATCH_SIZE):
                query_ids = batch["id"].to_numpy()
                hits = index.search(
                    to_padded_matrix(batch["vector"], dim, dtype),
                    k,
                    query_ids if exclude_self else None,
                )
                results.append(
                    np.stack([query_ids[hits.queries], hits.ids, hits.scores])
                )
        return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])

    tiled_documents = documents.selectExpr(
        f"int(pmod(xxhash64(id DIV {block_size}), {num_shards})) AS shard",
        f"explode(sequence(0, {num_batches - 1})) AS batch",
        "id",
        "vector",
    )
    tiled_queries = queries.selectExpr(
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"int(pmod(xxhash64(id), {num_batches})) AS batch",
        "id",
        "vector",
    )
    tiles = tiled_documents.groupBy("shard", "batch").cogroup(
        tiled_queries.groupBy("shard", "batch")
    )
    return rank_top_k(
        tiles.applyInArrow(search_tile, "query_id long, id long, score long"),
        k,
        id_column,
    )


class SearchResult(NamedTuple):
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    blocks_scored: int


class BlockIndex:
    """Block-max index over documents sorted by id, with min/max term weights and a forward index per block."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        padded = np.pad(weights, ((0, -len(ids) % block_size), (0, 0)), mode="edge")
        self._forward = padded.reshape(-1, block_size, weights.shape[1])
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self._ids, self._block_size = ids, block_size

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> SearchResult:
        """Return the top ``k`` documents for each row of ``queries``, skipping that row's id in ``exclude_ids``.

        Queries are processed together in rounds of increasing size, so that a block is scored with one
        matrix multiplication per round.
        """
        # For a negative query weight, the upper bound comes from the term's minimum weight.
        upper_bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), _SENTINEL_SCORE)
        positions = np.full((len(queries), k), len(self._ids))
        blocks_visited = blocks_scored = 0
        while True:
            round_blocks = block_order[
                :,
                blocks_visited : blocks_visited
                + min(blocks_visited + 1, _MAX_BLOCKS_PER_ROUND),
            ]
            round_bounds = np.take_along_axis(upper_bounds, round_blocks, axis=1)
            query_idx, round_offsets = np.nonzero(
                _outranks_kth(
                    round_bounds,
                    round_blocks * self._block_size,
                    scores[:, -1],
                    positions[:, -1],
                )
            )
            if not len(query_idx):
                query_idx, ranks = np.nonzero(positions < len(self._ids))
                return SearchResult(
                    query_idx,
                    self._ids[positions[query_idx, ranks]],
                    scores[query_idx, ranks],
                    blocks_scored,
                )
            blocks_visited = blocks_visited + round_blocks.shape[1]
            blocks_scored = blocks_scored + len(query_idx)

            query_idx, new_scores, new_positions = self._score(
                queries, query_idx, round_blocks[query_idx, round_offsets]
            )
            is_candidate = _outranks_kth(
                new_scores,
                new_positions,
                scores[query_idx, -1],
                positions[query_idx, -1],
            )
            pair_idx, doc_offsets = np.nonzero(
                is_candidate & (new_positions < len(self._ids))
            )
            candidates = np.stack(
                [
                    query_idx[pair_idx],
                    new_scores[pair_idx, doc_offsets],
                    new_positions[pair_idx, doc_offsets],
                ]
            )
            if exclude_ids is not None:
                candidates = candidates[
                    :, exclude_ids[candidates[0]] != self._ids[candidates[2]]
                ]
            current_top_k = np.stack(
                [
                    np.repeat(np.arange(len(queries)), k),
                    scores.ravel(),
                    positions.ravel(),
                ]
            )
            merged = np.hstack([current_top_k, candidates])
            _, scores, positions = merged[
                :, top_k_indices_per_group(*merged, k)
            ].reshape(3, -1, k)

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, blocks: np.ndarray
    ) -> tuple:
        """Score (query, block) pairs, returning each pair's query index, document scores and document positions."""
        sort_order = np.argsort(blocks)
        query_idx = query_idx[sort_order]
        blocks = blocks[sort_order]
        unique_blocks, group_starts = np.unique(blocks, return_index=True)
        groups = zip(unique_blocks, np.split(query_idx, group_starts[1:]), strict=True)
        scores = np.concatenate(
            [queries[group] @ self._forward[block].T for block, group in groups]
        )
        positions = blocks[:, None] * self._block_size + np.arange(self._block_size)
        return query_idx, scores.astype(np.int64), positions


def _outranks_kth(
    scores: np.ndarray,
    positions: np.ndarray,
    kth_score: np.ndarray,
    kth_position: np.ndarray,
) -> np.ndarray:
    """Return a mask of the entries that outrank their row's k-th best, breaking ties by lower position."""
    return (scores > kth_score[:, None]) | (
        (scores == kth_score[:, None]) & (positions < kth_position[:, None])
    )
