"""Near-duplicate detection with SimHash fingerprints, bucketed by per-segment popcounts.

The popcounts of a fingerprint's segments map it to a point on an integer grid. Flipping a bit moves
that point by one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Points at most ``d`` steps apart share a cell within ``ceil(d / 2)``
steps of both. Each distinct fingerprint is therefore replicated to every cell in that radius, and
fingerprints that share a cell are compared exactly. There are no false negatives.

With 32 segments and a distance of 2, a fingerprint is replicated to 49 cells on average, and two
unrelated fingerprints collide with a probability below one in ten billion.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, combinations_with_replacement, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from xxhash import xxh64_intdigest

from boardtape.llm.identity import (
    deduplicate_by_key,
    temp_column_name,
    with_document_key,
)
from boardtape.llm.workers import map_texts
from boardtape.operators.graphs import connected_components
from boardtape.operators.layout import lookup
from boardtape.sources.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000
_VISITS_AT_ONCE = 250_000
_EDGE_BATCH_SIZE = 500_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is
    identified by its smallest id. The cost rises steeply with every second bit of ``max_distance``;
    using fewer ``segments`` then reduces replication but produces more false candidate pairs.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated. Every row is returned, including duplicates; ``component_id`` is null only if all ids in
    the component are null. Other columns are ignored, and empty input gives empty output.
    """
    grid = PopcountGrid(segments, max_distance)
    fingerprint_col = fingerprint(documents.sparkSession, text_column, shingle_words)
    fingerprinted = materialize(
        documents.select(
            col(id_column).alias("id"), fingerprint_col.alias("fingerprint")
        )
    )
    # Deduplicate fingerprints so that exact copies of a text enter the join only once.
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    parents = connected_components(
        _build_edges(distinct_fingerprints, grid)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(parents, "fingerprint", "left").withColumn(
        "root", coalesce("parent", "fingerprint")
    )
    components = materialize(
        with_roots.groupBy("root")
        .agg(
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
        .filter("component_size > 1")
    )
    members = lookup(
        with_roots.select("fingerprint", "root"), components, ["root"], "fingerprint"
    ).drop("root")
    return lookup(
        fingerprinted, materialize(members), ["fingerprint"], "id", "left"
    ).select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("component_id", "id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id (nulls last) is kept, and appears once even if it is duplicated.
    """
    key_column = temp_column_name("key")
    keyed = with_document_key(documents, key_column, id_column, text_column)
    groups = find_near_duplicate_groups(
        keyed, shingle_words, max_distance, segments, key_column, text_column
    )
    duplicate_keys = (
        groups.filter(col(key_column) != col("component_id"))
        .select(key_column)
        .distinct()
    )
    return (
        deduplicate_by_key(keyed, key_column)
        .join(duplicate_keys, key_column, "left_anti")
        .drop(key_column)
    )


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = 3
) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are joined with single
    spaces. Repeated shingles count each time, and a text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(doc, shingle_words) for doc in encoded), "<i8"
            )
        )

    return map_texts(spark, text, lambda: compute_fingerprints, "long")


@dataclass(frozen=True)
class PopcountGrid:
    """The two stages of the range join: assigning fingerprints to cells and matching them within each cell."""

    segments: int
    max_distance: int

    def __post_init__(self):
        if self.segments not in (2, 4, 8, 16, 32) or self.max_distance < 0:
            raise ValueError(
                "there must be 2, 4, 8, 16 or 32 segments, and a distance of at least 0"
            )

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a matrix of popcounts with one row per fingerprint and one column per segment."""
        segments = fingerprints.view(np.uint64)[:, None] >> self._shifts().astype(
            np.uint64
        )
        return np.bitwise_count(
            segments & np.uint64(2 ** (64 // self.segments) - 1)
        ).astype(np.int8)

    def visits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pair each ``fingerprint`` with every ``cell`` in its radius; a cell id packs its popcounts into 64 bits."""
        offsets = self._moves()
        strides = 1 << self._shifts()
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = self.points(fingerprints)
            base_cells = points @ strides
            for offset in offsets:
                axes = np.flatnonzero(offset)
                shifted = points[:, axes] + offset[axes]
                in_bounds = ((shifted >= 0) & (shifted <= 64 // self.segments)).all(
                    axis=1
                )
                cells = base_cells[in_bounds] + offset @ strides
                yield pa.record_batch(
                    {"cell": cells, "fingerprint": fingerprints[in_bounds]}
                )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a forest with the same connected components as the verified pairs. Input must be sorted by cell."""
        for cells, members in _rebatch_by_cell(batches):
            has_collision = (cells == np.roll(cells, 1)) | (cells == np.roll(cells, -1))
            cells, (nodes, members) = cells[has_collision], np.unique(
                members[has_collision], return_inverse=True
            )
            points = self.points(nodes)
            roots = np.arange(len(nodes))
            indices = np.arange(len(cells))
            for gap in count(1):
                indices = indices[indices + gap < len(cells)]
                indices = indices[cells[indices] == cells[indices + gap]]
                if not len(indices):
                    break
                pairs = members[np.stack([indices, indices + gap])]
                pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
                manhattan = np.abs(points[pairs[0]] - points[pairs[1]]).sum(axis=1)
                pairs = pairs[:, manhattan <= self.max_distance]
                hamming = np.bitwise_count(
                    (nodes[pairs[0]] ^ nodes[pairs[1]]).view(np.uint64)
                )
                roots = _union_components(roots, pairs[:, hamming <= self.max_distance])
            yield _build_star_edges(nodes, roots)

    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, 64 // self.segments)

    def _moves(self) -> np.ndarray:
        """Return all grid offsets within Manhattan distance ``ceil(max_distance / 2)``."""
        unit_vectors = np.eye(self.segments, dtype=np.int64)
        zero = np.zeros(self.segments, np.int64)
        paths = combinations_with_replacement(
            [zero, *unit_vectors, *-unit_vectors], (self.max_distance + 1) // 2
        )
        return np.unique([sum(path, zero) for path in paths], axis=0)


def _build_edges(fingerprints: DataFrame, grid: PopcountGrid) -> DataFrame:
    assignments = fingerprints.select("fingerprint").mapInArrow(
        grid.visits, "cell long, fingerprint long"
    )
    by_cell = assignments.repartition("cell").sortWithinPartitions(
        "cell", "fingerprint"
    )
    # The forest a task produces depends on which cells are in its partition, so materialize the edges immediately.
    edges = materialize(by_cell.mapInArrow(grid.links, "node long, parent long"))
    # The more paths each task compresses in memory, the fewer iterations connected components needs.
    return edges.coalesce(edges.count() // _EDGE_BATCH_SIZE + 1).mapInArrow(
        _compress_paths, edges.schema
    )


def _compress_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process edges in bounded chunks, pointing each node at the smallest node connected to it in the chunk."""
    for edges in _rebatch(batches, _EDGE_BATCH_SIZE):
        nodes, pairs = np.unique(edges, return_inverse=True)
        yield _build_star_edges(
            nodes, _union_components(np.arange(len(nodes)), pairs.reshape(2, -1))
        )


def _build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.fromiter(hashes, "<u8", len(hashes)).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[np.ndarray]:
    """Combine batches into chunks of about ``target_rows`` rows, each shaped ``(columns, rows)``."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield np.hstack(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted cell assignments as arrays of cells and fingerprints, never splitting a cell across chunks."""
    carryover = np.zeros((2, 0), np.int64)
    for chunk in _rebatch(batches, _VISITS_AT_ONCE):
        assignments = np.hstack([carryover, chunk])
        in_last_cell = assignments[0] == assignments[0, -1:]
        yield assignments[:, ~in_last_cell]
        carryover = assignments[:, in_last_cell]
    yield carryover


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the edges in ``pairs``, shaped ``(2, n)``, and return the smallest node in each node's component."""
    while ((pair_roots := roots[pairs])[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
