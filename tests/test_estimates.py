"""Test that approximate reports stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from boardtape.operators.activity import estimate_active_boards
from boardtape.plans.activity import approx_active_boards, approx_fetch_delay
from boardtape.plans.studies import approx_feature_quantiles
from tests.support import read_input, to_records, run_reference_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(
    sorted_values: list, estimate: float, quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_active_board_estimates_are_within_tolerance(spark, folder):
    codes_by_date = defaultdict(list)
    for row in read_input(folder, "messages"):
        if row["message_date"] and row["board_code"]:
            codes_by_date[row["message_date"].date()].append(row["board_code"])
    rows = to_records(approx_active_boards(spark, folder))
    assert {row["date"]: row["posts"] for row in rows} == {
        date: len(codes) for date, codes in codes_by_date.items()
    }
    for row in rows:
        for days in (1, 30):
            exact_count = len(
                {
                    code
                    for days_ago in range(days)
                    for code in codes_by_date[row["date"] - timedelta(days_ago)]
                }
            )
            assert abs(row[f"boards_{days}d"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_active_board_estimates_at_cardinality_beyond_exact_sketch_range(spark):
    messages_df = spark.range(300_000).selectExpr(
        "string(id) AS board_code", "timestamp_seconds(id % 3 * 86400) AS message_date"
    )
    rows = to_records(estimate_active_boards(messages_df).orderBy("date"))
    assert [row["boards_1d"] for row in rows] == pytest.approx([100_000] * 3, rel=0.03)
    assert [row["boards_30d"] for row in rows] == pytest.approx(
        [100_000, 200_000, 300_000], rel=0.03
    )


def test_fetch_delay_percentiles_are_within_rank_error(spark, folder):
    delays_by_date = defaultdict(list)
    for row in read_input(folder, "messages"):
        if row["message_date"] and row["updated_date"]:
            delay = row["updated_date"] - row["message_date"]
            delays_by_date[row["message_date"].date()].append(delay.total_seconds())
    rows = to_records(approx_fetch_delay(spark, folder))
    expected_counts = {date: len(delays) for date, delays in delays_by_date.items()}
    assert {row["date"]: row["message_count"] for row in rows} == expected_counts
    for row in rows:
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert_near_rank(
                sorted(delays_by_date[row["date"]]), estimate, percentile / 100, 0.002
            )


def test_feature_quantiles_are_within_rank_error(spark, folder):
    labelled_rows = [
        row
        for row in to_records(run_reference_sql(folder, "daily_rows"))
        if row["target"] is not None
    ]
    rows = to_records(approx_feature_quantiles(spark, folder))
    assert len({(row["feature"], row["percentile"]) for row in rows}) == len(rows) == 42
    for row in rows:
        feature_values = [daily_row[row["feature"]] for daily_row in labelled_rows]
        sorted_values = sorted(
            round(value, 10) for value in feature_values if value is not None
        )
        assert row["value_count"] == len(sorted_values)
        assert_near_rank(
            sorted_values, round(row["estimate"], 10), row["percentile"] / 100, 0.002
        )
