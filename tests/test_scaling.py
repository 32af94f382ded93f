"""Check that physical plans and partitioning scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, spark_partition_id

from boardtape.jobs.prices import stage_feed_shards
from boardtape.operators.activity import message_funnel
from boardtape.operators.layout import lookup
from boardtape.operators.ordered import (
    with_blockwise_running_totals,
    range_partition_into_blocks,
    with_adjacent_row,
)
from boardtape.operators.sentiment import daily_ranking
from boardtape.operators.symbols import resolve_tickers
from boardtape.plans import boards, sentiment
from boardtape.plans.catalog import get_entry_points
from boardtape.settings import RUN_TIME
from boardtape.sources.warehouse import Warehouse, read_table, read_tables
from boardtape.tables import MESSAGES, PAGE_CAPTURES, PRICE_BARS, PRICE_FEED, SYMBOLS
from tests.support import assert_same_rows, configured, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def max_shuffle_skew(df) -> float:
    """Return the highest max-to-mean partition size ratio among shuffles larger than 200 kB."""

    def iter_partition_sizes(node):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_partition_sizes(node.plan())
        for i in range(node.children().size()):
            yield from iter_partition_sizes(node.children().apply(i))

    df.toArrow()
    sizes_per_shuffle = iter_partition_sizes(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )
    return max(
        max(sizes) * len(sizes) / sum(sizes)
        for sizes in sizes_per_shuffle
        if sum(sizes) > 200_000
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END AS key"
    )


def test_lookup_distributes_hot_and_null_keys_evenly(spark, skewed):
    lookup_df = spark.range(1_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup(skewed, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    partition_sizes = [
        size
        for (size,) in values(joined_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 30_000 / 5


def test_blockwise_windows_match_native_windows(skewed):
    df = skewed.fillna(-1)
    ordered_window = Window.partitionBy("key").orderBy("id")
    totals = {
        "id_ahead": F.sum("id").over(ordered_window) - col("id"),
        "id_total": F.sum("id").over(Window.partitionBy("key")),
    }
    assert_same_rows(
        with_blockwise_running_totals(df, ["key"], "id", ["id"]), df.withColumns(totals)
    )

    partitioned_df = range_partition_into_blocks(df, "key", "id")
    for following, offset_fn in ((False, lag), (True, lead)):
        actual_df = with_adjacent_row(
            partitioned_df, ["key"], ["id"], ["id"], following
        )
        expected_df = df.select(
            "id", offset_fn("id").over(ordered_window).alias("other")
        )
        assert_same_rows(
            actual_df.selectExpr("id", "neighbour.id AS other"), expected_df
        )


def test_url_filter_is_pushed_down_and_pages_are_parsed_once(spark, tiny):
    plan = get_final_plan(
        boards.read_board_pages(spark, tiny).filter("ticker IS NOT NULL")
    )
    assert plan.count("ArrowEvalPython") == 1 and "StringStartsWith(url" in plan


def test_ticker_mentions_does_not_shuffle_message_bodies(spark, tiny):
    plan = get_final_plan(sentiment.ticker_mentions(spark, tiny))
    plan_above_explode = plan.split("Generate explode(array_distinct")[0]
    assert "Exchange" in plan_above_explode and "body" not in plan_above_explode


@pytest.mark.parametrize(
    "name",
    ["unresolved_boards", "price_gaps", "recompute_scope", "target_by_rank"],
)
def test_global_aggregates_avoid_unpartitioned_windows_and_cross_joins(
    spark, tiny, name
):
    plan = get_final_plan(get_entry_points()[name](spark, tiny))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert not re.search(
        r"Window .*\n(.*(Sort|QueryStage|ShuffleRead).*\n)*.*SinglePartition", plan
    )


def test_daily_ranking_distributes_single_post_tickers_across_partitions(spark):
    daily_df = spark.range(30_000).selectExpr(
        "string(id) ticker", "DATE '2021-03-01' date", "1 + id DIV 29990 posts"
    )
    ranked_df = daily_ranking(daily_df)
    assert values(ranked_df.groupBy("posts", "daily_ranking").count()) == [
        (1, 11, 29_990),
        (2, 1, 10),
    ]
    partition_sizes_df = ranked_df.groupBy(spark_partition_id()).agg(
        count("daily_ranking").alias("rows")
    )
    assert max(values(partition_sizes_df, "rows")) < (30_000 / 2,)


def test_pages_are_parsed_before_shuffle_when_ids_cannot_be_broadcast(spark, tiny):
    plan = get_final_plan(
        resolve_tickers(*read_tables(spark, tiny, SYMBOLS, PAGE_CAPTURES), RUN_TIME)
    )
    plan_above_udf, plan_below_udf = plan.split("ArrowEvalPython")
    assert (
        "html" not in plan_above_udf
        and "Exchange" not in plan_below_udf.split("FileScan")[0]
    )


def test_feed_staging_distributes_heavily_duplicated_bar_across_partitions(
    spark, tmp_path, monkeypatch
):
    symbols_df = spark.range(2_000).selectExpr(
        "id symbol_id",
        "string(id) ticker",
        "'usotc' exchange",
        "'active' status",
        "true price_data_available",
    )
    feed_df = spark.range(0, 30_000, 1, 40).selectExpr(
        "string(IF(id % 3 = 0, 7, id % 2000)) ticker", "1D close"
    )
    for table, df in ((SYMBOLS, symbols_df), (PRICE_FEED, feed_df)):
        table.conform(df).write.parquet(f"{tmp_path}/{table.name}.parquet")
    warehouse = Warehouse(spark, str(tmp_path))
    staged_dfs = []
    monkeypatch.setattr(
        warehouse, "replace", lambda table, df, shards: staged_dfs.append(df)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stage_feed_shards(warehouse)
        partition_sizes = [
            size
            for (size,) in values(
                staged_dfs[0].groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 5


def test_message_funnel_avoids_skew_from_unknown_boards_on_one_date(spark):
    messages_df = spark.range(60_000).selectExpr(
        "string(id) board_code", "TIMESTAMP '2021-03-01 12:00:00Z' message_date"
    )
    boards_df = spark.range(30_000).selectExpr(
        "id symbol_id",
        "string(id) board_code",
        "string(id) ticker",
        "'usotc' exchange",
        "DATE '2021-03-01' date",
    )
    funnel_df = message_funnel(
        MESSAGES.conform(messages_df),
        SYMBOLS.conform(boards_df),
        PRICE_BARS.conform(boards_df),
    )
    assert max_shuffle_skew(funnel_df) < 1.2
    assert values(funnel_df, "outcome", "message_count") == [
        ("unknown_board", 30_000),
        ("used", 30_000),
    ]
