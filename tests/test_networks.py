import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from boardtape.operators import comovement
from boardtape.operators.graphs import connected_components, pagerank
from boardtape.plans.sentiment import ticker_attention_rank
from boardtape.plans.studies import comoving_tickers
from boardtape.tables import PRICE_BARS
from tests.support import assert_same_rows, iso_date, frame, run_reference_sql, values


def exact_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, destination, weight in edges:
        weights[nodes.index(source), nodes.index(destination)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def brute_force_similar_pairs(bars: pd.DataFrame) -> list[dict]:
    priced = bars[bars.close > 0].sort_values("date")
    priced = priced.assign(move=np.sign(priced.groupby("ticker").close.diff()))
    moves = priced.pivot(index="ticker", columns="date", values="move").fillna(0)
    moves = moves[moves.abs().sum(axis=1) >= 60]
    agreement = moves @ moves.T
    similarity = agreement / np.sqrt(np.outer(np.diag(agreement), np.diag(agreement)))
    return [
        {
            "ticker_a": a,
            "ticker_b": b,
            "agreement": int(agreement.loc[a, b]),
            "similarity": value,
        }
        for (a, b), value in similarity.rename_axis(None).stack().items()
        if a < b and value >= 0.75
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, as_if_large):
    chain = random.Random(1).sample(range(100), 100)
    star = [(1000, leaf) for leaf in range(200, 400)]
    edges = (
        [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
        + star
        + star[:5]
    )
    components_df = connected_components(
        spark.createDataFrame(pd.DataFrame(edges), "node long, parent long")
    )
    assert values(components_df) == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 400), 1000)
    ]


def test_attention_rank_matches_exact_pagerank_when_hubs_are_split(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("boardtape.operators.graphs.BUNDLE_SIZE", 4)
    edges = [
        tuple(row.values())
        for row in run_reference_sql(sample, "ticker_mentions").to_pylist()
    ]
    scores = dict(values(ticker_attention_rank(spark, sample)))
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-7)


def test_pagerank_converges_with_cycle_and_dangling_node(spark):
    edges = [("a", "b", 1), ("b", "a", 5), ("c", "a", 1), ("c", "d", 3)]
    edges_df = spark.createDataFrame(
        pd.DataFrame(edges), "source string, destination string, weight long"
    )
    assert dict(values(pagerank(edges_df, tolerance=1e-3))) == pytest.approx(
        exact_pagerank(edges), abs=1e-3
    )


def test_comoving_tickers_match_brute_force(spark, sample):
    expected = brute_force_similar_pairs(
        run_reference_sql(sample, "bar_metrics").to_pandas()
    )
    assert expected
    assert_same_rows(comoving_tickers(spark, sample), expected)


def test_comoving_tickers_with_many_duplicate_and_near_duplicate_series(
    spark, as_if_large, monkeypatch
):
    rng = np.random.default_rng(3)
    base_moves = rng.choice([-1, 1], 150)
    series = {f"copy{n}": base_moves for n in range(20)}
    series |= {
        f"near{n}": base_moves * rng.choice([1, -1, 0], 150, p=[0.93, 0.03, 0.04])
        for n in range(12)
    }
    series |= {f"other{n}": rng.choice([-1, 0, 1], 150) for n in range(20)}
    series |= {
        "mirror": -base_moves,
        "short": base_moves[:60],
        "partial": base_moves[:100],
    }
    bars = [
        {
            "ticker": ticker,
            "date": iso_date("1969-10-01") + timedelta(day_offset),
            "close": float(close),
        }
        for ticker, moves in series.items()
        for day_offset, close in enumerate(200 + moves.cumsum())
    ]
    monkeypatch.setattr(comovement, "TILE_SIZE", 3)
    monkeypatch.setattr(comovement, "ENTRIES_AT_ONCE", 1_000)
    pairs_df = comovement.find_comoving_tickers(frame(spark, PRICE_BARS, bars))
    assert_same_rows(pairs_df, brute_force_similar_pairs(pd.DataFrame(bars)))
