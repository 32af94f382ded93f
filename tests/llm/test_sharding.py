from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from boardtape.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, get_physical_plan
from tests.support import to_records, values


def test_maglev_table_is_filled_round_robin_by_preference_list():
    size, shards = 101, [0, 3, 7]
    offsets = {shard: xxh64_intdigest(f"offset {shard}") % size for shard in shards}
    skips = {
        shard: xxh64_intdigest(f"skip {shard}") % (size - 1) + 1 for shard in shards
    }
    shard_by_slot = {}
    for turn in range(size):
        shard = shards[turn % len(shards)]
        preferred_slots = (
            (offsets[shard] + step * skips[shard]) % size for step in range(size)
        )
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = shard
    assert build_maglev_table(shards, size) == [
        shard_by_slot[slot] for slot in range(size)
    ]


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_maglev_table(range(100))
    after = build_maglev_table(set(range(100)) - {42})
    assert set(Counter(before).values()) == {655, 656}
    assert sum(
        old not in (new, 42) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(range(3), 100), (range(8), 7), ([], 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_assigns_edge_case_rows_by_key_without_shuffle(spark):
    sharded = assign_shards(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True), 5, table_size=503
    )
    assert "hashpartitioning" not in get_physical_plan(sharded)
    table = build_maglev_table(range(5), 503)
    rows = to_records(sharded.select("doc_id", "slot", "shard", "key"))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        digest = (
            42 if row["doc_id"] is None else xxh64_intdigest(str(row["doc_id"]), 42)
        )
        slot = (digest - (digest >> 63 << 64)) % 503
        assert (row["slot"], row["shard"], row["key"]) == (slot, table[slot], "extra")


def test_write_shards_preserves_all_rows(spark, tmp_path):
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    write_shards(documents, str(tmp_path / "shards"), 3, table_size=307)
    actual = spark.read.parquet(str(tmp_path / "shards"))
    expected = assign_shards(documents, 3, table_size=307)
    assert values(actual, "doc_id", "text", "shard") == values(
        expected, "doc_id", "text", "shard"
    )


def test_empty_corpus_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 3, table_size=307).isEmpty()
