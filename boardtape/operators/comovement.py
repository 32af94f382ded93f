"""Find pairs of tickers whose closing prices rise and fall on the same days.

An all-pairs comparison is too expensive, so candidates come from random-hyperplane locality-sensitive
hashing (LSH; Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002) and are then
verified exactly. Key length grows with the ticker count, which keeps random collisions below one per
ticker and band; the number of bands is derived from the accepted false negative rate.
"""

import math
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sort_array,
    struct,
)

from boardtape.operators.layout import lookup, share_shuffle, repartition_if_small
from boardtape.operators.prices import ticker_window
from boardtape.sources.scratch import materialize, materialize_scoped

# Buckets with more tickers than this are salted across several tasks to limit skew.
TILE_SIZE = 256
# Bands are processed in batches of about this many bucket entries to bound the shuffle size.
ENTRIES_AT_ONCE = 50_000_000


def build_move_bitmaps(bars: DataFrame) -> DataFrame:
    """Count each ticker's price ``moves`` and encode them as a bitmap ``pattern``.

    For each ``word`` of 64 calendar days, the pattern holds one bitmap of the days on which the
    close ``moved`` and another of the days on which it ``rose``.
    """
    day_bit = "shiftleft(1L, unix_date(date) & 63)"
    return (
        bars.filter("close > 0")
        .withColumn("last_close", lag("close").over(ticker_window()))
        .filter("close != last_close")
        .groupBy("ticker", expr("shiftright(unix_date(date), 6) AS word"))
        .agg(
            expr(f"bit_or({day_bit}) AS moved"),
            expr(f"bit_or(IF(close > last_close, {day_bit}, 0L)) AS rose"),
        )
        .groupBy("ticker")
        .agg(
            F.sum(bit_count("moved")).alias("moves"),
            sort_array(collect_list(struct("word", "moved", "rose"))).alias("pattern"),
        )
    )


def find_comoving_tickers(
    bars: DataFrame,
    min_similarity: float = 0.75,
    min_moves: int = 60,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Find ticker pairs whose up and down moves have a cosine ``similarity`` of at least ``min_similarity``.

    A pair exactly at the threshold is missed with probability ``false_negative_rate``, more similar pairs far
    less often. Tickers with identical moves are deduplicated for the search, with the first as their ``leader``.
    """
    patterns = materialize(build_move_bitmaps(bars).filter(col("moves") >= min_moves))
    leaders = materialize(
        patterns.groupBy("pattern", "moves").agg(F.min("ticker").alias("leader"))
    )
    leader_count = leaders.count()
    bits, bands = _choose_lsh_params(leader_count, min_similarity, false_negative_rate)
    pairs = leaders.selectExpr(
        "leader AS leader_a",
        "leader AS leader_b",
        "moves AS agreement",
        "1D AS similarity",
    )
    for band_batch in batched(range(bands), ENTRIES_AT_ONCE // (leader_count + 1) + 1):
        pairs = pairs.union(
            materialize_scoped(
                _find_new_pairs, leaders, pairs, bits, band_batch, min_similarity
            )
        )
    members = materialize(
        lookup(patterns, leaders, ["pattern", "moves"], "ticker").select(
            "leader", "ticker"
        )
    )
    left_expanded = materialize(pairs.join(members.toDF("leader_a", "one"), "leader_a"))
    return (
        lookup(
            repartition_if_small(left_expanded, "one"),
            members.toDF("leader_b", "other"),
            ["leader_b"],
            "one",
        )
        .filter("leader_a != leader_b OR one < other")
        .selectExpr(
            "least(one, other) AS ticker_a",
            "greatest(one, other) AS ticker_b",
            "agreement",
            "similarity",
        )
    )


def _choose_lsh_params(
    ticker_count: int, similarity: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of bits per bucket key and the number of bands."""
    bits = max(ticker_count.bit_length(), 8)
    collision_probability = (1 - math.acos(similarity) / math.pi) ** bits
    if collision_probability == 1:
        return bits, 1
    return bits, math.ceil(
        math.log(false_negative_rate) / math.log1p(-collision_probability)
    )


def _find_new_pairs(
    leaders: DataFrame,
    known: DataFrame,
    bits: int,
    bands: Sequence[int],
    min_similarity: float,
) -> DataFrame:
    """Return the pairs from these bands that are not already ``known`` and pass the exact similarity check."""

    def suffix_columns(suffix: str) -> DataFrame:
        return leaders.toDF(*(f"{name}_{suffix}" for name in leaders.columns))

    return (
        _find_candidate_pairs(leaders, bits, bands, min_similarity)
        .join(known, ["leader_a", "leader_b"], "left_anti")
        .join(suffix_columns("a"), "leader_a")
        .join(suffix_columns("b"), "leader_b")
        .withColumn("agreement", _move_dot_product(col("pattern_a"), col("pattern_b")))
        .withColumn("similarity", expr("agreement / sqrt(moves_a * moves_b)"))
        .filter(col("similarity") >= min_similarity)
        .select(known.columns)
    )


def _find_candidate_pairs(
    leaders: DataFrame, bits: int, bands: Sequence[int], min_similarity: float
) -> DataFrame:
    """Return the distinct pairs that share a bucket in any of the bands and could reach ``min_similarity``.

    The smaller of two tickers' move counts is an upper bound on their agreement, which is used to prune pairs.
    """
    buckets = explode(_lsh_bucket_keys(col("pattern"), bits, bands)).alias("bucket")
    entries = materialize(
        repartition_if_small(leaders, "leader").select("leader", "moves", buckets)
    )
    tile_counts = (
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", ceil(col("count") / TILE_SIZE).alias("tiles"))
    )
    colliding_entries = share_shuffle(entries.join(tile_counts, "bucket"))
    salted = colliding_entries.selectExpr(
        "bucket",
        "pmod(hash(leader), tiles) AS tile",
        "leader AS leader_a",
        "moves AS moves_a",
    )
    replicated = colliding_entries.selectExpr(
        "bucket",
        "explode(sequence(0, tiles - 1)) AS tile",
        "leader AS leader_b",
        "moves AS moves_b",
    )
    return (
        salted.join(replicated.hint("shuffle_hash"), ["bucket", "tile"])
        .filter("leader_a < leader_b")
        .filter(
            expr("least(moves_a, moves_b) / sqrt(moves_a * moves_b)") >= min_similarity
        )
        .select("leader_a", "leader_b")
        .distinct()
    )


def _lsh_bucket_keys(pattern: Column, bits: int, bands: Sequence[int]) -> Column:
    """Return one key per band, packing the band index with the sign bits of the move vector's projections."""

    def unpack_bitmaps(bitmaps: pa.Array) -> np.ndarray:
        return (
            np.unpackbits(bitmaps.to_numpy().view(np.uint8))
            .reshape(-1, 64)
            .astype(np.float32)
        )

    @arrow_udf("array<bigint>")
    def bucket_keys(patterns: pa.Array) -> pa.Array:
        word, moved, rose = patterns.flatten().flatten()
        row_indices = np.repeat(
            np.arange(len(patterns)), patterns.value_lengths().to_numpy()
        )
        words, word_indices = np.unique(word.to_numpy(), return_inverse=True)
        moves = np.zeros((len(patterns), len(words), 64), np.float32)
        moves[row_indices, word_indices] = 2 * unpack_bitmaps(rose) - unpack_bitmaps(
            moved
        )
        moves = moves.reshape(len(patterns), -1)
        keys = np.empty((len(patterns), len(bands)), np.int64)
        for i, band in enumerate(bands):
            # Seed by word and band so that every task generates the same hyperplanes for the same days.
            rngs = [
                np.random.default_rng([int(word_id) % 2**32, band]) for word_id in words
            ]
            hyperplanes = np.vstack(
                [rng.standard_normal((64, bits), np.float32) for rng in rngs]
            )
            keys[:, i] = (band << bits) + (moves @ hyperplanes > 0) @ (
                1 << np.arange(bits)
            )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), len(bands)).cast(
            pa.list_(pa.int64())
        )

    return bucket_keys(pattern)


def _move_dot_product(pattern_a: Column, pattern_b: Column) -> Column:
    """Return the number of days with same-direction moves minus the number with opposite moves."""

    def index_by_word(pattern: Column) -> Column:
        return map_from_arrays(pattern["word"], pattern)

    def word_dot_product(_: Column, left: Column, right: Column) -> Column:
        both_moved = left["moved"].bitwiseAND(right["moved"])
        opposite_moves = both_moved.bitwiseAND(left["rose"].bitwiseXOR(right["rose"]))
        return coalesce(bit_count(both_moved) - 2 * bit_count(opposite_moves), lit(0))

    word_products = map_values(
        map_zip_with(
            index_by_word(pattern_a), index_by_word(pattern_b), word_dot_product
        )
    )
    return aggregate(word_products, lit(0).cast("bigint"), lambda acc, x: acc + x)
