import duckdb
import numpy as np
import pyarrow as pa
import pytest

from boardtape.llm import queries
from boardtape.llm.block_search import BlockIndex, quantise, top_k_search
from tests.llm.corpus import brute_force_top_k, make_vectors_df
from tests.support import assert_same_rows, values


def make_weights_df(spark, rows):
    return make_vectors_df(spark, list(rows), "weights", pa.int64())


@pytest.mark.parametrize(("block_size", "k"), [(1, 3), (4, 1), (7, 20), (64, 500)])
def test_index_matches_brute_force_with_many_ties(block_size, k):
    weights = np.random.default_rng(k).integers(-2, 3, (300, 3))
    ids = np.arange(300) * 3 - 50
    hits = BlockIndex(ids, weights.astype(float), block_size).search(
        weights[:25].astype(float), k, ids[:25]
    )
    vectors = dict(zip(ids.tolist(), weights.tolist(), strict=True))
    expected = brute_force_top_k(
        vectors, {vec_id: vectors[vec_id] for vec_id in ids[:25].tolist()}, k
    )
    assert list(zip(ids[hits.queries], hits.ids, hits.scores, strict=True)) == [
        (q, v, s) for q, _, v, s in expected
    ]


def test_prunes_most_blocks_when_adjacent_documents_share_terms():
    weights = np.zeros((3_200, 100))
    for topic in range(25):
        weights[128 * topic : 128 * (topic + 1), 4 * topic : 4 * topic + 4] = (
            np.random.default_rng(topic).integers(1, 50, (128, 4))
        )
    hits = BlockIndex(np.arange(3_200), weights, 32).search(weights[::100], 10)
    assert hits.blocks_scored <= 32 * 7
    assert (
        hits.scores.tolist()
        == (-np.sort(-weights[::100] @ weights.T)[:, :10]).ravel().tolist()
    )


def test_handles_many_tiles_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: [3, -1, 2, 2] if n % 3 == 0 else rng.integers(-3, 4, 4).tolist()
        for n in range(240)
    }
    query_vectors = {n: vectors[n] for n in range(0, 240, 4)}
    actual = top_k_search(
        *(make_weights_df(spark, side.items()) for side in (vectors, query_vectors)),
        5,
        4,
        tile_weights=128,
    )
    assert values(actual) == brute_force_top_k(vectors, query_vectors, 5)


def test_handles_edge_cases_and_scores_beyond_double_precision(spark):
    valid = {
        1: [2**31 + 1, 1],
        2: [2**31 - 1, 2],
        3: [2**31 - 1, 3],
        4: [],
        5: [0, 0],
        6: [-7],
        7: [1, 9],
    }
    invalid = [
        (7, [1, 9]),
        (7, [1, 2]),
        (8, None),
        (9, [1, None]),
        (None, [5, 5]),
        (10, [2**40, 0]),
    ]
    df = make_weights_df(spark, [*valid.items(), *invalid])
    assert values(top_k_search(df, df)) == brute_force_top_k(valid, valid, 20)


def test_quantise_rounds_down_and_returns_null_for_invalid_values(spark):
    df = make_vectors_df(
        spark,
        [(1, [-0.001, 0.5, float("nan"), float("-inf"), None, 1e30])],
        "x",
        pa.float32(),
    )
    assert values(df.select(quantise("x", 64))) == [([-1, 32, None, None, None, None],)]


def test_empty_corpus_returns_no_rows(spark):
    assert top_k_search(
        make_weights_df(spark, []), make_weights_df(spark, [(1, [1])])
    ).isEmpty()


def test_top_integer_products_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE embeddings AS FROM '{sample}/embeddings.parquet'")
    expected = pa.table(connection.sql(queries.TOP_INTEGER_PRODUCTS_SQL))
    actual = queries.top_integer_products(spark, sample).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
