from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from boardtape.llm import queries
from boardtape.llm.curve_search import compute_hilbert_keys, find_nearest_neighbours
from tests.llm.corpus import brute_force_top_k, make_vectors_df
from tests.support import read_input, values

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_embeddings_df(spark, rows):
    return make_vectors_df(spark, list(rows), "embedding", pa.float64())


def compute_recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    actual, expected = (
        {(query, vec_id, score) for query, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2), (8, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint16)
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_narrow_window_meets_recall_on_clustered_data_including_unsampled_queries(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 24))[np.arange(3_000) % 100] + 0.2 * rng.normal(
        size=(3_000, 24)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    query_vectors = {n: vectors[n] for n in range(0, 3_000, 61)}
    input_dfs = (
        make_embeddings_df(spark, side.items()) for side in (vectors, query_vectors)
    )
    actual = values(
        find_nearest_neighbours(
            *input_dfs, k=10, curves=6, sample_queries=15, page_values=24 * 500
        )
    )
    assert actual[0][-1] < 40
    assert (
        compute_recall(
            [row[:4] for row in actual], brute_force_top_k(vectors, query_vectors, 10)
        )
        >= 0.9
    )


def test_handles_duplicate_vectors_and_varying_norms_with_small_pages(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: [0.3, 9.1, -7.7] if n % 3 == 0 else (rng.normal(size=3) * n / 30).tolist()
        for n in range(90)
    }
    df = make_embeddings_df(spark, vectors.items())
    actual = find_nearest_neighbours(
        df, df, k=4, curves=2, recall=1.0, page_values=3 * 20
    )
    assert values(actual, *RESULT_COLUMNS) == brute_force_top_k(vectors, vectors, 4)


def test_batching_curves_matches_single_pass(spark):
    df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(300, 6)).tolist())
    )
    search_params = {"k": 5, "curves": 3, "recall": 0.8, "sample_queries": 30}
    single_pass = values(find_nearest_neighbours(df, df, **search_params))
    assert 6 < single_pass[0][-1] < 100
    assert (
        values(
            find_nearest_neighbours(df, df, wave_values=2 * 300 * 6, **search_params)
        )
        == single_pass
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-0.5], 4: [1e-20, 1e20]}
    invalid = [
        [0.0, 0.0],
        [],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    df = make_embeddings_df(
        spark, [*valid.items(), (2, [1.0, 2.0]), (None, [1.0]), *enumerate(invalid, 5)]
    )
    assert values(
        find_nearest_neighbours(df, df, curves=2), *RESULT_COLUMNS
    ) == brute_force_top_k(valid, valid, 20)


@pytest.mark.parametrize(("held", "asking"), [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_corpus_or_queries_returns_no_rows(spark, held, asking):
    actual = find_nearest_neighbours(
        make_embeddings_df(spark, held), make_embeddings_df(spark, asking), curves=2
    )
    assert values(actual, *RESULT_COLUMNS) == []


def test_embedding_neighbours_reaches_90_percent_recall(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_input(sample, "embeddings")
    }
    expected = brute_force_top_k(
        vectors, {n: vector for n, vector in vectors.items() if n % 20 == 0}, 20
    )
    actual = values(queries.embedding_neighbours(spark, sample), *RESULT_COLUMNS)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.9
