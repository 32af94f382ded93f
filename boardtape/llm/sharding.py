"""Assign documents to shards by consistent hashing with a Maglev lookup table.

The table follows Eisenbud et al., "Maglev" (2016). Shards own almost equal numbers of slots, and
adding or removing a shard reassigns few documents other than those that it gains or loses.
"""

from collections.abc import Collection
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

LOOKUP_TABLE_SIZE = 65_537
# The table is broadcast, so its size is capped regardless of data volume.
MAX_LOOKUP_TABLE_SIZE = 1 << 22


def build_maglev_table(
    shards: Collection[int], size: int = LOOKUP_TABLE_SIZE
) -> list[int]:
    """Build a lookup table that maps each of ``size`` slots to a shard.

    Each shard's preference list is ``offset, offset + skip, ...``, where both values are hashes of the
    shard id. Since ``size`` is prime, the list covers every slot. Shards claim their most preferred free
    slot in round-robin order.
    """
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_LOOKUP_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_LOOKUP_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shards) <= size:
        raise ValueError(f"there must be from 1 to {size} shards, not {len(shards)}")
    probe_slots = {
        shard: xxh64_intdigest(b"offset %d" % shard) % size for shard in shards
    }
    skips = {
        shard: xxh64_intdigest(b"skip %d" % shard) % (size - 1) + 1 for shard in shards
    }
    slot_to_shard = [None] * size
    for shard in islice(cycle(shards), size):
        slot, skip = probe_slots[shard], skips[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + skip) % size
        slot_to_shard[slot], probe_slots[shard] = shard, slot
    return slot_to_shard


def assign_shards(
    documents: DataFrame,
    shards: int | Collection[int],
    key: str = "doc_id",
    table_size: int = LOOKUP_TABLE_SIZE,
) -> DataFrame:
    """Add each row's lookup table ``slot`` and its ``shard``, without a shuffle.

    ``shards`` is the shard count, or the active shard ids if some have been removed. Keep ``table_size``
    fixed and at least 100 times the shard count. Assignment depends only on ``key`` cast to a string, so
    duplicate keys share a shard, as do null keys. Other columns pass through, including null or long values.
    Existing ``slot`` and ``shard`` columns are replaced, and empty input produces empty output.
    """
    slot_to_shard = build_maglev_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    lookup_df = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "slot": pa.array(range(table_size), pa.int32()),
                "shard": pa.array(slot_to_shard, pa.int32()),
            }
        )
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size)).cast("int")
    return (
        documents.withColumn("slot", slot)
        .drop("shard")
        .join(broadcast(lookup_df), "slot", "left")
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    shards: int | Collection[int],
    key: str = "doc_id",
    table_size: int = LOOKUP_TABLE_SIZE,
) -> None:
    """Write the rows to a new directory as Parquet, partitioned by ``shard``.

    A shard that is too large for one task, for example because of a hot key, is split across several tasks.
    """
    sharded_df = assign_shards(documents, shards, key, table_size).drop("slot")
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
