import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from boardtape.llm import queries, simhash
from boardtape.llm.simhash import (
    PopcountGrid,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    prose,
)
from tests.support import read_input, values

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_components(fingerprints, distance=2):
    items = fingerprints.items()
    edges = [
        (a, b)
        for a, x in items
        for b, y in items
        if a < b and ((x ^ y) % 2**64).bit_count() <= distance
    ]
    return label_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    ("segments", "distance"),
    [(32, 2), (32, 0), (16, 1), (8, 2), (8, 3), (4, 5), (2, 2)],
)
def test_grid_components_match_all_pairs_comparison(monkeypatch, segments, distance):
    monkeypatch.setattr(simhash, "_VISITS_AT_ONCE", 500)
    rng = random.Random(distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(300):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = np.unique(np.array(hashes, np.uint64).view(np.int64))
    grid = PopcountGrid(segments, distance)
    visits = pa.Table.from_batches(
        grid.visits([pa.record_batch({"fingerprint": fingerprints})])
    ).sort_by("cell")
    edges = pa.Table.from_batches(grid.links(visits.to_batches(70))).to_pylist()
    actual = label_connected_components(
        fingerprints.tolist(), [(edge["node"], edge["parent"]) for edge in edges]
    )
    assert actual == reference_components(
        {value: value for value in fingerprints.tolist()}, distance
    )


def test_groups_transitive_near_duplicates_and_exact_duplicates(spark, as_if_large):
    words = prose(0, 700).split()
    texts = [" ".join(words[start : start + 600]) for start in range(60)] + [
        prose(1)
    ] * 60
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [make_document(*pair) for pair in enumerate(texts)])
    )
    expected = reference_components(
        {doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)}
    )
    assert len(set(expected.values())) < 30
    assert values(groups_df, "doc_id", "component_id") == sorted(expected.items())


def test_fingerprints_and_groups_edge_case_documents(spark):
    actual = values(
        find_near_duplicate_groups(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
        )
    )
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in EDGE_CASE_DOCUMENTS
    }
    expected_groups = {1: (1, 3), 2: (1, 3), 3: (1, 3), 9: (9, 3), 10: (9, 3)}
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    for doc_id, fingerprint, *group in actual:
        assert (fingerprint % 2**64, tuple(group)) == (
            fingerprints[doc_id],
            expected_groups.get(doc_id, (doc_id, 1)),
        )


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, make_document(None, "one")], clashing=True
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [doc_id for doc_id, in values(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        8,
        9,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_simhash_query_matches_brute_force(spark, tiny):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_input(tiny, "documents")
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", min_id)
        for n, min_id in reference_components(fingerprints).items()
    ]
    components_df = queries.simhash_components(spark, tiny)
    assert values(components_df, "doc_id", "fingerprint", "component_id") == sorted(
        expected
    )
