"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Each curve has its own random projection and shift, and sorts all vectors by their Hilbert key; see Liao,
Lopez and Leutenegger (2001). Nearby vectors tend to be close on at least one curve. Each query is scored
against a window of rows around its position on every curve, and the top candidates from all windows are
merged and ranked by exact score.

The required window size depends on the data, so it is calibrated: one scan finds the exact neighbours of
a bounded sample of queries, and the smallest window that reaches the target recall is used. For clustered
vectors the window stays about the size of a cluster. For high-dimensional noise no ordering preserves
locality, so the window remains a fixed fraction of the rows.

Each curve needs its own sorted copy of the vectors. Curves are therefore processed in rounds ("waves"),
down to one per round for a large table, and only each query's running top-k is carried between rounds.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from boardtape.llm.vectors import (
    to_padded_matrix,
    top_k_indices_per_group,
    rank_top_k,
    select_valid_vectors,
)
from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import lookup
from boardtape.operators.ordered import with_blockwise_running_totals
from boardtape.sources.scratch import materialize, materialize_scoped

MAX_VALUES_PER_PAGE = 1 << 21
MAX_VALUES_PER_ROUND = 1 << 28
_QUERY_BATCH_SIZE = 64
# Each axis of a curve spans this many standard deviations of the projected vectors.
_AXIS_SPAN = 8
_HITS_SCHEMA = "query_id long, id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 32,
    projection_dim: int = 12,
    recall: float = 0.95,
    window_size: int | None = None,
    sample_rows: int = 4_096,
    sample_queries: int = 256,
    exclude_self: bool = True,
    page_values: int = MAX_VALUES_PER_PAGE,
    wave_values: int = MAX_VALUES_PER_ROUND,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, id, exact ``score`` and ``window``.

    Every row is indexed on all ``curves``, each using a projection to ``projection_dim`` dimensions scaled
    on ``sample_rows`` vectors. A query scans ``window_size`` rows on either side of its position. If unset,
    the size is calibrated so that ``sample_queries`` queries reach ``recall`` against brute force. A task
    holds ``page_values`` vector components from consecutive rows, and a round shuffles ``wave_values``
    components or one copy of the table, whichever is larger. Neither setting affects the result.

    Ties are broken by the smaller id, and a query with at most ``k`` candidates returns them all. A row is
    dropped if its id is null, or its vector is null, empty or zero or contains null or non-finite values.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, curves) < 1 or not 2 <= projection_dim <= 63 or not 0 < recall <= 1:
        raise ValueError(
            "k and curves must be at least 1, axes from 2 to 63, and recall in (0, 1]"
        )
    vectors, queries = (
        select_valid_vectors(
            df, id_column, vector_column, "square > 0 AND square < double('inf')"
        )
        for df in (vectors, queries)
    )
    num_vectors, dim, max_squared_norm = (
        vectors.unionByName(queries.drop("square"), allowMissingColumns=True)
        .selectExpr("count(square)", "greatest(max(size(vector)), 1)", "max(square)")
        .first()
    )
    if not num_vectors:
        empty_hits_df = vectors.selectExpr("id AS query_id", "id", "square AS score")
        return rank_top_k(empty_hits_df, k, id_column).withColumn(
            "window", lit(0).cast("long")
        )

    sample = to_padded_matrix(_sample_vectors(vectors, sample_rows)["vector"], dim)
    curve_groups = Curves.fit(
        sample, np.sqrt(max_squared_norm), curves, projection_dim, seed
    ).in_groups(max(wave_values // (num_vectors * dim), 1))
    position_dfs = [
        materialize_scoped(_compute_curve_positions, vectors, queries, group)
        for group in curve_groups
    ]
    scorer = _TopKScorer(k, dim, exclude_self)
    if window_size is None:
        window_size = _calibrate_window(
            recall,
            _find_exact_neighbours(
                vectors, _sample_vectors(queries, sample_queries), scorer
            ),
            position_dfs,
        )
    window_size = max(window_size, k + 1)
    top_k_df = None
    for positions_df in position_dfs:
        hits_df = _search_windows(
            vectors,
            queries,
            positions_df,
            num_vectors,
            window_size,
            max(page_values // dim, 1),
            scorer,
        )
        if top_k_df is not None:
            hits_df = hits_df.union(materialize(top_k_df.drop("rank")))
        top_k_df = rank_top_k(hits_df.distinct(), k, id_column)
    return top_k_df.withColumn("window", lit(window_size).cast("long"))


@dataclass(frozen=True)
class Curves:
    """Maps vectors into the unit cube of each curve: ``augmented @ projection + shift``."""

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        radius: float,
        curves: int,
        projection_dim: int,
        seed: int,
    ) -> "Curves":
        rng = np.random.default_rng(seed)
        augmented = _augment_to_unit_norm(sample / radius)
        shape = (curves, augmented.shape[1], min(projection_dim, augmented.shape[1]))
        bases = np.linalg.qr(rng.normal(size=shape)).Q
        projected = augmented @ bases
        spans = (
            _AXIS_SPAN * np.maximum(projected.std(axis=1).mean(axis=1), 1e-9)[:, None]
        )
        centres = 0.5 + rng.uniform(-0.5, 0.5, (curves, shape[2])) / _AXIS_SPAN
        return cls(
            radius, bases / spans[:, None], centres - projected.mean(axis=1) / spans
        )

    def in_groups(self, size: int) -> Iterator["Curves"]:
        for start in range(0, len(self.shifts), size):
            yield Curves(
                self.radius,
                self.projections[start : start + size],
                self.shifts[start : start + size],
            )

    def keys(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Return one row of Hilbert keys per curve. Queries are normalised, as only their direction matters."""
        norms = (
            np.linalg.norm(vectors, axis=1, keepdims=True) if is_query else self.radius
        )
        coordinates = (
            _augment_to_unit_norm(vectors / norms) @ self.projections
            + self.shifts[:, None]
        )
        bits = min(63 // coordinates.shape[2], 16)
        cells = np.clip(coordinates * 2**bits, 0, 2**bits - 1).astype(np.uint16)
        return compute_hilbert_keys(cells.reshape(-1, cells.shape[2]), bits).reshape(
            cells.shape[:2]
        )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = axes.dtype.type((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), axes.dtype)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class _TopKScorer:
    k: int
    width: int
    skip_own_id: bool

    def best(
        self,
        vector_table: pa.Table,
        query_table: pa.Table,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Table:
        """Return each query's top-k from ``vector_table[starts[i]:stops[i]]``. Both arrays must be ascending."""
        ids = vector_table["id"].to_numpy()
        vectors = to_padded_matrix(vector_table["vector"], self.width)
        query_ids = query_table["id"].to_numpy()
        queries = to_padded_matrix(query_table["vector"], self.width)
        # Matrix multiplication may round equal sums differently, so candidates within this tolerance of
        # the k-th best score are rescored with a fixed summation order.
        tolerance = (
            1e-15
            * self.width
            * np.abs(vectors).max(initial=0)
            * np.abs(queries).sum(axis=1)
        )
        hits = [(query_ids[:0], ids[:0], np.zeros(0))]
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            start, stop = starts[batch][0], stops[batch][-1]
            if start >= stop:
                continue
            row_range = np.arange(start, stop)
            is_candidate = (row_range >= starts[batch, None]) & (
                row_range < stops[batch, None]
            )
            if self.skip_own_id:
                is_candidate &= ids[start:stop] != query_ids[batch, None]
            approx_scores = np.where(
                is_candidate, queries[batch] @ vectors[start:stop].T, -np.inf
            )
            kth = max(len(row_range) - self.k, 0)
            thresholds = (
                np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[batch]
            )
            query_rows, vector_rows = np.nonzero(
                is_candidate & (approx_scores >= thresholds[:, None])
            )
            query_rows, vector_rows = query_rows + batch_start, vector_rows + start
            exact_scores = sum(
                queries[query_rows, axis] * vectors[vector_rows, axis]
                for axis in range(self.width)
            )
            top_k = top_k_indices_per_group(
                query_rows, exact_scores, ids[vector_rows], self.k
            )
            hits.append(
                (
                    query_ids[query_rows[top_k]],
                    ids[vector_rows[top_k]],
                    exact_scores[top_k],
                )
            )
        columns = [np.concatenate(chunks) for chunks in zip(*hits, strict=True)]
        return pa.table(columns, names=["query_id", "id", "score"])


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a component that gives vectors of norm <= 1 unit norm, so the nearest has the largest inner product."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
    )


def _sample_vectors(df: DataFrame, size: int) -> pa.Table:
    return df.select("id", "vector").orderBy(xxhash64("id"), "id").limit(size).toArrow()


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, curves: Curves
) -> DataFrame:
    """Compute ``places`` for each vector and query ``id``: the number of vectors preceding it on each curve."""

    def compute_curve_keys(df: DataFrame, is_query: bool) -> DataFrame:
        def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_padded_matrix(
                    batch["vector"], curves.projections.shape[1] - 1
                )
                for curve_id, keys in enumerate(curves.keys(matrix, is_query)):
                    curve_ids = np.full(len(keys), curve_id, np.int32)
                    yield pa.record_batch(
                        {"curve": curve_ids, "key": keys, "id": batch["id"]}
                    )

        keys_df = df.select("id", "vector").mapInArrow(
            add_keys, "curve int, key long, id long"
        )
        return keys_df.withColumn("held", lit(int(not is_query)))

    # Include the id in the sort key so that range partitioning can split a run of identical vectors.
    combined_df = compute_curve_keys(vectors, False).union(
        compute_curve_keys(queries, True)
    )
    sort_keys_df = combined_df.select(
        "curve", struct("key", "held", "id").alias("order"), "held"
    )
    running_totals_df = with_blockwise_running_totals(
        sort_keys_df, ["curve"], "order", ["held"]
    )
    positions_by_curve = sort_array(collect_list(struct("curve", "held_ahead")))
    return running_totals_df.groupBy("order.id", "held").agg(
        positions_by_curve["held_ahead"].alias("places")
    )


def _find_exact_neighbours(
    vectors: DataFrame, query_table: pa.Table, scorer: _TopKScorer
) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.zeros(query_table.num_rows, np.int64)
        for batch in batches:
            yield from scorer.best(
                pa.table(batch), query_table, starts, starts + batch.num_rows
            ).to_batches()

    return rank_top_k(
        vectors.select("id", "vector").mapInArrow(score_batches, _HITS_SCHEMA),
        scorer.k,
        "id",
    )


def _calibrate_window(
    recall: float, neighbours_df: DataFrame, position_dfs: list[DataFrame]
) -> int:
    """Return the smallest window that finds a ``recall`` fraction of the exact neighbours on at least one curve."""
    positions_df = union_batches(
        *(
            df.withColumn("wave", lit(round_id))
            for round_id, df in enumerate(position_dfs)
        )
    )
    query_positions_df = positions_df.filter("held = 0").selectExpr(
        "wave", "id AS query_id", "places AS origins"
    )
    # Both broadcast tables have at most k rows per sampled query and round.
    query_neighbours_df = query_positions_df.join(broadcast(neighbours_df), "query_id")
    pairs_df = positions_df.filter("held = 1").join(
        broadcast(query_neighbours_df), ["wave", "id"]
    )
    min_window_expr = "array_min(zip_with(places, origins, (place, origin) -> greatest(place - origin + 1, origin - place)))"
    min_windows_df = pairs_df.groupBy("query_id", "id").agg(
        expr(f"min({min_window_expr}) AS reach")
    )
    return int(
        min_windows_df.selectExpr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY reach)"
        ).first()[0]
        or 0
    )


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    positions_df: DataFrame,
    num_vectors: int,
    window_size: int,
    rows_per_page: int,
    scorer: _TopKScorer,
) -> DataFrame:
    """Return each query's top-k from every page of consecutive rows that overlaps one of its windows."""

    def join_positions(df: DataFrame, is_indexed: int) -> DataFrame:
        joined_df = df.join(positions_df.filter(col("held") == is_indexed), "id")
        return joined_df.select(
            "id", "vector", posexplode("places").alias("curve", "place")
        )

    def search_page(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        vector_table = vector_table.sort_by("place")
        query_table = query_table.sort_by("place")
        query_positions = query_table["place"].to_numpy()
        starts, stops = np.searchsorted(
            vector_table["place"].to_numpy(),
            [query_positions - window_size, query_positions + window_size],
        )
        return scorer.best(vector_table, query_table, starts, stops)

    window_start = f"greatest(place - {window_size}, 0)"
    window_end = f"least(place + {window_size}, {num_vectors}) - 1"
    overlapping_pages = expr(
        f"explode(sequence(({window_start}) DIV {rows_per_page}, ({window_end}) DIV {rows_per_page}))"
    )
    # Identical queries share a position, which causes skew. Replicate hot pages and salt their queries.
    query_positions_df = positions_df.filter("held = 0").select(
        posexplode("places").alias("curve", "place")
    )
    num_salts = ceil(count("*") / rows_per_page).alias("shares")
    pages_df = materialize(
        query_positions_df.select("curve", overlapping_pages.alias("page"))
        .groupBy("curve", "page")
        .agg(num_salts)
    )
    group_keys = ["curve", "page", "share"]
    replicated_vectors_df = (
        join_positions(vectors, 1)
        .withColumn("page", expr(f"place DIV {rows_per_page}"))
        .join(pages_df, ["curve", "page"])
        .selectExpr(
            "curve",
            "page",
            "explode(sequence(0L, shares - 1)) AS share",
            "place",
            "id",
            "vector",
        )
    )
    salted_queries_df = (
        join_positions(queries, 0)
        .withColumn("page", overlapping_pages)
        .transform(lookup, pages_df, ["curve", "page"], "id")
        .selectExpr(
            "curve",
            "page",
            "pmod(xxhash64(id), shares) AS share",
            "place",
            "id",
            "vector",
        )
    )
    return (
        replicated_vectors_df.groupBy(*group_keys)
        .cogroup(salted_queries_df.groupBy(*group_keys))
        .applyInArrow(search_page, _HITS_SCHEMA)
    )
