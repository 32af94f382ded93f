"""Test how every entry point handles empty input tables."""

import pytest

from boardtape.plans.catalog import get_entry_points
from tests.support import run_concurrently

# Reports that return a fixed number of rows regardless of the input.
FIXED_ROW_COUNTS = {
    "activity_totals": 1,
    "approx_feature_quantiles": 42,
    "feature_target_correlation": 6,
    "posts_lead_lag": 11,
}


@pytest.fixture(scope="module")
def results(spark, empty):
    return run_concurrently(spark, empty, get_entry_points())


def test_standalone_scoring_raises_on_missing_dependencies(results):
    with pytest.raises(ValueError, match="lacks board_date and baseline_model"):
        results["score_daily_table"].result()


@pytest.mark.parametrize(
    "name", [name for name in get_entry_points() if name != "score_daily_table"]
)
def test_entry_point_handles_empty_tables(results, name):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
