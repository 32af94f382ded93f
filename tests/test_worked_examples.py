"""Test reports against hand-computed results on small input tables that include boundary values."""

from datetime import timedelta
from math import sqrt

import pytest

from tests.support import (
    assert_same_rows,
    utc_datetime,
    iso_date,
    run_concurrently,
    write_inputs,
)


def date_at_offset(number: int):
    """Return the date ``number`` days after Monday, 4 January 2021. Day 61 is Saturday, 6 March."""
    return iso_date("2021-01-04") + timedelta(days=number)


def during(number: int, hours: float = 12):
    return utc_datetime("2021-01-04") + timedelta(days=number, hours=hours)


def make_price_bar(ticker: str, number: int | None, price: float, **overrides) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close"], price)
    date = None if number is None else date_at_offset(number)
    return {
        "ticker": ticker,
        "date": date,
        **prices,
        "volume": 1000,
        "averaged": True,
    } | overrides


def rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# Ticker "a" trades at 1 through day 62 and at 8 on days 63 and 64. The forward averages are 17/3 on day 61 and
# 8 on day 62, so both days get the maximum target of 1.5. Day 63 has target 0; all other days are unlabeled.
PRICE_HISTORY_ROWS = [
    make_price_bar("a", n, 1 if n < 63 else 8, averaged=n < 64) for n in range(65)
] + [
    make_price_bar("b", 0, 2, averaged=False),
    make_price_bar("b", 0, 2, averaged=False, volume=-1, high=1),
    make_price_bar("b", 3, 0, averaged=False, volume=None),
]
# The posts and their texts are synthetic test data.
MESSAGE_ROWS = [
    *[("A", during(61), 0.5, during(61, 23.99))] * 3,
    ("A", during(61), 1.0, during(62, 0)),
    ("A", during(61, 18), None, None),
    ("A", during(62), -0.5, during(62)),
    ("B", during(1), 0.25, during(1)),
    ("B", during(61), 0.0, during(61)),
    ("N", during(1), None, None),
    ("U1", None, None, None),
    ("A", None, None, None),
    ("a", during(1), None, None),
    (None, during(1), None, None),
]
MESSAGE_TEXTS = [
    "Good, GOOD bad $B $b",
    "good $b.x $a",
    "not good $B9",
    "good-good",
    None,
    "to the moon good $zz",
]
INPUT_TABLES = {
    "price_history": PRICE_HISTORY_ROWS,
    "messages": rows_to_dicts(
        "message_id board_code message_date sentiment_polarity updated_date",
        [(message_id, *post) for message_id, post in enumerate(MESSAGE_ROWS)],
    ),
    "message_texts": rows_to_dicts("message_id body", list(enumerate(MESSAGE_TEXTS))),
    "symbols": rows_to_dicts(
        "symbol_id board_code exchange ticker price_data_available created_date",
        [
            (1, "A0", "usotc", "a", None, None),
            (6, "A", "usotc", "a", True, None),
            (2, "B", "usotc", "b", False, None),
            (3, "N", "USOTC", "", True, None),
            *(
                (n + 7, f"U{n}", None, None, True, created_at)
                for n, created_at in enumerate([None, *map(during, (5, 5, 4))])
            ),
        ],
    ),
    "lexicon": rows_to_dicts(
        "word polarity subjectivity",
        [
            ("good", 0.5, 0.5),
            ("Good", 1.0, 1.0),
            ("bad", -0.75, 0.0),
            ("to the moon", 1.0, 1.0),
        ],
    ),
    "price_feed": [
        make_price_bar("a", 64, 7, fetched_at=during(70)),
        make_price_bar("a", 64, 8, fetched_at=during(71), close=float("nan")),
        *(
            make_price_bar("a", day, 8, fetched_at=during(71))
            for day in (None, -1, 344, 345)
        ),
        make_price_bar("b", 70, 1, fetched_at=during(71)),
    ],
    "fetch_failures": rows_to_dicts(
        "ticker failed_at", [("a", during(71)), ("b", during(70))]
    ),
}
for live in (0, 4, 6):
    INPUT_TABLES["messages"][live]["status"] = "Active"

JANUARY = iso_date("2021-01-01")
MARCH = iso_date("2021-03-01")
EXPECTED_OUTPUTS = {
    "score_sentiment": [
        (0, 3, 0.25, 0.5),
        *(
            (message_id, count, 0.75, 0.75)
            for message_id, count in ((1, 1), (2, 1), (3, 2), (5, 1))
        ),
        (4, 0, 0.0, 0.0),
    ],
    "ticker_universe": [("a", 6, 2)],
    "recompute_scope": [
        *(
            ("a", date_at_offset(day), True, date_at_offset(52))
            for day in range(53, 65)
        ),
        *(("b", date_at_offset(day), False, date_at_offset(52)) for day in (0, 3)),
    ],
    "unresolved_boards": [
        (f"U{n}", f"https://boards.example/U{n}", created_at, rank)
        for n, (created_at, rank) in enumerate(
            [(None, 1), (during(5), 2), (during(5), 2), (during(4), 4)]
        )
    ],
    "ticker_date_spans": [
        ("a", date_at_offset(0), date_at_offset(64), 65, 0),
        ("b", date_at_offset(0), date_at_offset(3), 2, 61),
    ],
    "bar_quality_report": [
        ("b", date_at_offset(0), "conflict", 2),
        ("b", date_at_offset(0), "negative_volume", 1),
        ("b", date_at_offset(0), "out_of_range", 1),
        ("b", date_at_offset(3), "missing", 1),
        ("b", date_at_offset(3), "nonpositive_price", 1),
    ],
    "price_gaps": [("b", date_at_offset(0), date_at_offset(3), 2)],
    "classify_feed_bars": [
        ("a", "stored", 2, 1),
        ("a", "no_date", 1, 0),
        *(("a", outcome, 1, 1) for outcome in ("late", "fresh", "unfinished")),
        ("b", "outside_universe", 1, 1),
    ],
    "feed_revisions": [("a", date_at_offset(64), "close", 8.0, None)],
    "recovered_tickers": [("b", 1, during(70), during(71), date_at_offset(70))],
    "label_funnel": [("a", 65, 61, 0, 1, 0, 0, 3), ("b", 2, 2, 0, 0, 0, 0, 0)],
    "suspect_price_jumps": [("a", date_at_offset(63), 8.0, 2, 1.5)],
    "sentiment_as_known": [
        ("a", date_at_offset(61), 5, 0.625, 1, 3, 0.5, 1),
        ("a", date_at_offset(62), 1, -0.5, 1, 1, -0.5, 1),
        ("b", date_at_offset(1), 1, 0.25, 1, 1, 0.25, 1),
        ("b", date_at_offset(61), 1, 0.0, 2, 1, 0.0, 2),
    ],
    "top_discussed_tickers": [
        (date_at_offset(1), "b", 1, 1, None, 1),
        (date_at_offset(61), "a", 5, 1, None, 1),
        (date_at_offset(61), "b", 1, 2, None, 1),
        (date_at_offset(62), "a", 1, 1, 1, 2),
    ],
    "post_spikes": [("a", date_at_offset(61), 5, 0, 0.625)],
    "next_bar_sentiment": [
        *(("a", date_at_offset(day), 0.0, 0.0, 0, 0) for day in (*range(61), 63, 64)),
        ("a", date_at_offset(61), 0.625, 0.0, 5, 0),
        ("a", date_at_offset(62), -0.5, 0.0, 1, 0),
        ("b", date_at_offset(0), 0.0, 0.0, 0, 0),
        ("b", date_at_offset(3), 0.25, 0.0, 1, 1),
    ],
    "lexicon_coverage": [("good", 5, 0.4, 0.75)],
    "ticker_mentions": [("a", "b", 2)],
    "message_funnel": [
        *(
            (JANUARY, outcome, 1)
            for outcome in ("no_board", "unknown_board", "other_exchange", "no_bar")
        ),
        (MARCH, "used", 6),
        (MARCH, "no_bar", 1),
        (None, "unresolved", 1),
        (None, "no_date", 1),
    ],
    "activity_totals": [
        ("exchange_month", "usotc", JANUARY, 1, 1, 0.25),
        ("exchange_month", "usotc", MARCH, 7, 2, 2 / 6),
        ("exchange_month", "USOTC", JANUARY, 1, 1, None),
        ("exchange", "usotc", None, 8, 2, 2.25 / 7),
        ("exchange", "USOTC", None, 1, 1, None),
        ("month", None, JANUARY, 2, 2, 0.25),
        ("month", None, MARCH, 7, 2, 2 / 6),
        ("total", None, None, 9, 3, 2.25 / 7),
    ],
    "approx_busiest_boards": [
        *((JANUARY, board, 1, 3) for board in "BNa"),
        (MARCH, "A", 6, 7),
        (MARCH, "B", 1, 7),
    ],
    "fetch_backlog": [
        (date_at_offset(1), 4, 1, 2, 5),
        *((date_at_offset(day), 0, 0, 0, 5) for day in range(2, 61)),
        (date_at_offset(61), 6, 2, 0, 9),
        (date_at_offset(62), 1, 0, 0, 10),
    ],
    "weekly_summary": [
        *(
            ("a", date_at_offset(7 * week), 7, 1.0, 1.0, 1.0, 1.0, 7000, 0, None)
            for week in range(8)
        ),
        ("a", date_at_offset(56), 7, 1.0, 1.0, 1.0, 1.0, 7000, 6, 0.4),
        ("a", date_at_offset(63), 2, 8.0, 8.0, 8.0, 8.0, 2000, 0, None),
        ("b", date_at_offset(0), 2, 2.0, 2.0, 0.0, 0.0, 1000, 1, 0.25),
    ],
    "price_run_episodes": [("a", date_at_offset(61), date_at_offset(62), 2, 1.5, 6, 1)],
    "target_by_rank": [
        ("1", "positive", 1, 1.5, 1.0, 1.5),
        ("1", "negative", 1, 1.5, 1.0, 1.5),
        ("none", "neutral", 1, 0.0, 0.0, 0.0),
    ],
    "feature_target_correlation": [
        ("ohlc", 3, -1.0, -1.0),
        ("dollar_volume", 3, -1.0, -1.0),
        ("posts", 3, 3 / sqrt(21), sqrt(3) / 2),
        ("sentiment_polarity", 3, 1 / sqrt(244), 0.0),
        ("sentiment_subjectivity", 3, None, None),
        ("daily_ranking", 2, None, None),
    ],
    "stream_sliding_buzz": [("a", during(61, hour), 5, 0.625) for hour in (0, 6, 12)],
    "stream_scored_messages": [
        (0, "a", during(61), 0.25, 0.5),
        (4, "a", during(61, 18), 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_inputs(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)
    return run_concurrently(spark, input_dir, [*EXPECTED_OUTPUTS, "posts_lead_lag"])


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_report_matches_expected_output(results, name):
    actual = results[name].result()
    assert_same_rows(
        actual, rows_to_dicts(" ".join(actual.schema.names), EXPECTED_OUTPUTS[name])
    )


def test_post_count_peak_leads_price_increase_by_two_bars(results):
    rows_by_offset = {
        row["bar_offset"]: row for row in results["posts_lead_lag"].result().to_pylist()
    }
    assert [rows_by_offset[offset]["pairs"] for offset in (-5, -1, 0, 1, 2, 5)] == [
        59,
        63,
        64,
        64,
        63,
        60,
    ]
    assert rows_by_offset[2]["correlation"] == pytest.approx(
        (63 * 5 - 6) / sqrt((63 * 26 - 36) * 62)
    )
    assert rows_by_offset[5]["correlation"] is None
