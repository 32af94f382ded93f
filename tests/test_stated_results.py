"""Check that each entry point with a reference SQL query returns the same result as that query."""

import pytest

from boardtape.plans.catalog import load_sql_statements
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    run_concurrently,
    run_reference_sql,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def run(request, spark):
    """Run the entry points, using the large-data config for the edge-case tables to cover both kinds of plan."""
    input_dir = request.getfixturevalue(request.param)
    with configured(spark, LARGE_DATA_CONF if request.param == "odd" else {}):
        return input_dir, run_concurrently(spark, input_dir, load_sql_statements())


@pytest.mark.parametrize("name", load_sql_statements())
def test_result_matches_reference_sql(run, name):
    input_dir, futures = run
    actual = futures[name].result()
    expected = run_reference_sql(input_dir, name)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
