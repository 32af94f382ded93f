"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a sequence of one long document costs more than one of many short
documents, and a training step waits for its slowest sequence. Pieces are therefore placed greedily in
descending order of cost, each in the lowest-cost sequence with enough capacity.

The algorithm is sequential, so documents are hash-partitioned into pools of a few thousand, and each
pool is tokenized and packed independently. Texts are shuffled once and token ids are never shuffled.
"""

from collections import Counter
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from boardtape.llm.byte_pairs import WordEncoder, read_tokenizer_json
from boardtape.llm.words import WordCache, get_bytes_and_offsets
from boardtape.llm.workers import cache_per_worker, sanitise_text, iter_text_slices
from boardtape.sources.scratch import materialize

POOL_BYTES = 3 << 20
# Added to each row's text size, so that pools of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64
_MAX_ROWS_PER_ID_PER_POOL = 16

_PIECE_SCHEMA = (
    "copy long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of ``n`` tokens: ``linear * n + quadratic * n * n``.

    A transformer layer of width d takes about 24 d^2 operations per token and 4 d per pair of tokens.
    The defaults match that ratio at a width of 1,024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1_024)

    def __call__(self, num_tokens):
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1_024,
    eos_id: int = 0,
    cost: AttentionCost | None = None,
    split_to_fit: bool = True,
    pool_bytes: int = POOL_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each text is encoded with a BPE ``tokenizers`` file and terminated with ``eos_id``, for a total of
    ``doc_tokens`` tokens. A piece holds ``length`` tokens from ``start`` as little-endian 32-bit ``ids``, and
    is placed at ``offset`` in ``sequence_id``. See ``pack_balanced`` for how documents are split.

    A null or empty text encodes to just ``eos_id``, and a long text spans as many sequences as needed. Every
    row is packed, including those with null or duplicate ids; ``copy`` distinguishes rows that share an id.
    Ties are broken by lowest id, so the result is independent of input partitioning and order, unless an id
    is skewed enough to require salting. Other columns are ignored, and empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    cost = cost or AttentionCost()
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _DocumentEncoder(tokenizer_json, eos_id)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in ("id", "serial", "text")])
        token_ids, doc_offsets = get_encoder()(pool["text"].combine_chunks())
        sizes = np.diff(doc_offsets)
        pieces = sorted(pack_balanced(sizes.tolist(), capacity, cost, split_to_fit))
        doc_index, start, length, seq_index, offset = np.array(pieces).T
        # Sorted by document and start, the pieces are consecutive slices of the pool's token ids.
        byte_offsets = pa.array(
            np.append(0, np.cumsum(length)) * token_ids.itemsize, pa.int32()
        )
        buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(token_ids)]
        return pa.table(
            {
                "id": pool["id"].take(doc_index),
                "copy": _number_duplicates(pool)[doc_index],
                "start": start,
                "length": length,
                "doc_tokens": sizes[doc_index],
                "sequence_id": (pool["pool"][0].as_py() << 32) + seq_index,
                "offset": offset,
                "cost": cost(length.astype(float)),
                "ids": pa.Array.from_buffers(pa.binary(), len(pieces), buffers),
            }
        )

    texts_df = documents.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    pools = (
        _assign_pools(texts_df, pool_bytes)
        .withColumn("text", sanitise_text("text"))
        .groupBy("pool")
    )
    return pools.applyInArrow(pack_pool, schema).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ordered piece ``lengths`` and total ``cost``."""
    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("cost").alias("cost"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def pack_balanced(
    sizes: list[int], capacity: int, cost: AttentionCost, split_to_fit: bool = True
) -> list[Piece]:
    """Pack documents of the given sizes, longest first, each into the lowest-cost sequence that fits it.

    Documents are first split at every multiple of ``capacity``, and the minimum number of sequences needed
    for all tokens is allocated. A piece that fits nowhere fills the sequence with the most free space and
    its remainder is requeued, so total padding is less than one sequence. If ``split_to_fit`` is false, the
    piece starts a new sequence instead.
    """
    pending = [
        (-min(capacity, size - start), doc_index, start)
        for doc_index, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    heapify(pending)
    seq_lengths = [0] * -(-sum(sizes) // capacity)
    # Piece lengths never increase, so a sequence that fits the current piece also fits any later one.
    length_heap = [(0, 0.0, seq_index) for seq_index in range(len(seq_lengths))]
    candidate_heap = []
    pieces = []
    while pending:
        negated_length, doc_index, start = heappop(pending)
        length = -negated_length
        while length_heap and length_heap[0][0] + length <= capacity:
            heappush(candidate_heap, heappop(length_heap)[1:])
        if candidate_heap:
            seq_cost, seq_index = heappop(candidate_heap)
        elif split_to_fit:
            seq_length, seq_cost, seq_index = heappop(length_heap)
            length = capacity - seq_length
            heappush(pending, (negated_length + length, doc_index, start + length))
        else:
            seq_cost, seq_index = 0.0, len(seq_lengths)
            seq_lengths.append(0)
        pieces.append(
            Piece(doc_index, start, length, seq_index, seq_lengths[seq_index])
        )
        seq_lengths[seq_index] += length
        heappush(
            length_heap, (seq_lengths[seq_index], seq_cost + cost(length), seq_index)
        )
    return pieces


class _DocumentEncoder:
    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = WordEncoder(tokenizer_json)
        self._memo = WordCache(self._encode_words, pa.large_binary())
        self._end_id = eos_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and the document offsets."""
        token_ids, sizes = [], [[0]]
        for batch in iter_text_slices(texts):
            words = self._tokenizer.cut(batch)
            data, byte_offsets = get_bytes_and_offsets(self._memo(words))
            doc_offsets = byte_offsets[words.bounds] // 4
            token_ids.append(np.insert(data.view("<u4"), doc_offsets[1:], self._end_id))
            sizes.append(np.diff(doc_offsets) + 1)
        return np.concatenate(token_ids), np.cumsum(np.concatenate(sizes))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        token_ids, offsets = self._tokenizer.encode(words)
        packed = token_ids.astype("<u4").tobytes()
        return [packed[start:stop] for start, stop in pairwise((4 * offsets).tolist())]


def _assign_pools(texts_df: DataFrame, pool_bytes: int) -> DataFrame:
    """Add a ``pool`` id, averaging ``pool_bytes`` per pool, and a ``serial`` salt that spreads skewed ids."""
    row_bytes = zeroifnull(octet_length("text")).cast("long") + _ROW_OVERHEAD_BYTES
    id_stats_df = texts_df.groupBy("id").agg(
        F.sum(row_bytes).alias("bytes"), count("*").alias("rows")
    )
    total_bytes, max_rows_per_id = id_stats_df.agg(
        zeroifnull(F.sum("bytes")), zeroifnull(F.max("rows"))
    ).first()
    if max_rows_per_id > _MAX_ROWS_PER_ID_PER_POOL:
        # Duplicate rows differ only by position. Materialize the salt so that task retries see the same values.
        texts_df = materialize(
            texts_df.withColumn("serial", monotonically_increasing_id())
        )
    else:
        texts_df = texts_df.withColumn("serial", lit(0).cast("long"))
    return texts_df.withColumn(
        "pool", pmod(xxhash64("id", "serial"), lit(total_bytes // pool_bytes + 1))
    )


def _number_duplicates(pool: pa.Table) -> np.ndarray:
    seen, copy_numbers = Counter(), []
    for doc_id, salt in zip(
        pool["id"].to_pylist(), pool["serial"].to_pylist(), strict=True
    ):
        copy_numbers.append(salt + seen[doc_id, salt])
        seen[doc_id, salt] += 1
    return np.array(copy_numbers, np.int64)
