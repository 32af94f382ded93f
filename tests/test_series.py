from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from boardtape.operators.series import add_ema
from boardtape.operators.studies import compute_event_study
from boardtape.plans.studies import detect_promotions, trailing_indicators
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    utc_datetime,
    iso_date,
    read_input,
    values,
    write_inputs,
)


@pytest.mark.parametrize("weight", [0.25, 0.99])
def test_ema_matches_pandas_ewm_on_long_series(spark, weight):
    series_df = spark.range(6000).selectExpr(
        "'a' AS ticker", "DATE '2000-01-01' + int(id) AS date", "cos(id) x"
    )
    smoothed = [
        value
        for _, value in values(
            add_ema(series_df, "x", "smooth", weight), "date", "smooth"
        )
    ]
    expected = pd.Series(np.cos(np.arange(6000))).ewm(alpha=weight, adjust=False).mean()
    assert smoothed == pytest.approx(list(expected), abs=1e-12)


def test_trailing_indicators_have_no_lookahead(spark, odd, tmp_path):
    tables = make_edge_case_tables()
    tables["price_history"] = [
        bar for bar in tables["price_history"] if bar["date"] < iso_date("2021-11-01")
    ]
    truncated_df = trailing_indicators(spark, write_inputs(tmp_path, **tables))
    assert_same_rows(
        truncated_df, trailing_indicators(spark, odd).where("date < '2021-11-01'")
    )


def test_events_can_share_base_bar_at_most_one_week_later(spark):
    bars_df = spark.sql(
        """VALUES ('a', DATE '2021-03-08', 1D), ('a', DATE '2021-03-09', 0D), ('a', DATE '2021-03-10', 2D),
        ('b', DATE '2021-03-08', 1D), ('b', DATE '2021-03-09', 5D), ('b', DATE '2021-03-10', 55D)
        AS bars(ticker, date, ohlc)"""
    )
    events_df = spark.sql(
        """VALUES ('a', DATE '2021-02-28'), ('a', DATE '2021-03-01'), ('a', DATE '2021-03-08'),
        ('b', DATE '2021-03-07'), ('b', DATE '2021-03-09'), ('b', DATE '2021-03-11')
        AS events(ticker, date)"""
    )
    assert values(compute_event_study(events_df, bars_df, range(2))) == [
        (0, 4, 0, 0),
        (1, 4, 4, 2.5),
    ]


def test_promotion_requires_post_spike_and_additional_signals(spark, tmp_path):
    # Each tuple holds the baseline daily post count, then the post count, polarity and volume on day 40.
    scenarios = {
        "pumped": (1, 20, 0.75, 900),
        "loud": (20, 20, 0.75, 900),
        "newsy": (1, 20, 0.0, 100),
    }
    messages, bars = [], []
    for ticker, (baseline_posts, *spike_values) in scenarios.items():
        for day_offset in range(45):
            post_count, polarity, volume = (
                spike_values if day_offset == 40 else (baseline_posts, 0.0, 100)
            )
            posted_at = utc_datetime("2021-01-01") + timedelta(day_offset)
            post = {
                "board_code": ticker,
                "message_date": posted_at,
                "sentiment_polarity": polarity,
            }
            messages += [
                post | {"message_id": len(messages) + i} for i in range(post_count)
            ]
            prices = dict.fromkeys(("open", "high", "low", "close"), 1.0)
            bars.append(
                {"ticker": ticker, "date": posted_at.date(), "volume": volume, **prices}
            )
    symbols = [
        {"board_code": ticker, "ticker": ticker, "exchange": "usotc"}
        for ticker in scenarios
    ]
    input_dir = write_inputs(
        tmp_path, messages=messages, price_history=bars, symbols=symbols
    )
    flagged_df = detect_promotions(spark, input_dir)
    assert values(flagged_df, "ticker", "date", "signals") == [
        ("pumped", iso_date("2021-02-10"), "tone,volume")
    ]


def test_promotion_detection_meets_precision_and_recall_thresholds(spark, sample):
    flagged_days = set(values(detect_promotions(spark, sample), "ticker", "date"))
    periods = []
    for report in read_input(sample, "known_promotions"):
        if report["first_date"] and report["last_date"]:
            dates = pd.date_range(
                *sorted([report["first_date"], report["last_date"]])
            ).date
            periods.append({(report["ticker"].lower(), date) for date in dates})
    # The base rate is low: only about 5% of ticker-days fall in a reported period.
    assert len(flagged_days & set().union(*periods)) > 0.4 * len(flagged_days)
    assert sum(bool(flagged_days & period) for period in periods) > 0.3 * len(periods)
