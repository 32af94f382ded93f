"""Check that jobs do not shuffle large tables more often than necessary."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from boardtape.jobs.daily_table import build_board_date, score_stored_days
from boardtape.jobs.models import fit_and_store_baseline
from boardtape.jobs.prices import backfill_price_files, update_averages
from boardtape.operators import daily_table, prices
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import (
    BOARD_DATE,
    DAILY_SCORES,
    MESSAGES,
    PRICE_BARS,
    PRICE_HISTORY,
    SYMBOLS,
)
from tests.support import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_shuffled_rows(df) -> int:
    """Return the total number of rows written by all shuffles in the plan."""
    return sum_shuffle_metric(df, "shuffleRecordsWritten")


def sum_shuffle_metric(df, metric: str) -> int:
    """Execute the DataFrame and sum a metric over all Exchange nodes in its plan."""

    def iter_metric_values(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_metric_values(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_metric_values(node.plan())
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    df.toArrow()
    return sum(iter_metric_values(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def shuffled_for(monkeypatch) -> Counter:
    """Track the number of rows shuffled to write each table."""
    original_store = Warehouse._store
    shuffled_row_counts = Counter()

    def count_and_store(self, table, df, label=""):
        shuffled_row_counts[table] += count_shuffled_rows(df)
        return original_store(self, table, df, label)

    monkeypatch.setattr(Warehouse, "_store", count_and_store)
    return shuffled_row_counts


def make_warehouse(spark, root_dir, inputs) -> Warehouse:
    for table, df in inputs.items():
        table.conform(df).write.parquet(f"{root_dir}/{table.name}.parquet")
    return Warehouse(spark, str(root_dir))


def test_initial_merge_shuffles_only_fetched_message_ids(spark, tmp_path, shuffled_for):
    messages_df = spark.range(20_000).selectExpr(
        "id message_id", "IF(id < 100, NULL, 'Active') status"
    )
    updates_df = spark.range(50).selectExpr("id message_id", "'Deleted' status")
    warehouse = make_warehouse(spark, tmp_path, {MESSAGES: messages_df})
    warehouse.merge(
        MESSAGES, updates_df, superseded=messages_df.filter("message_id < 50")
    )
    assert_same_rows(
        warehouse.read(MESSAGES),
        MESSAGES.conform(messages_df.filter("message_id >= 50").union(updates_df)),
    )
    assert values(warehouse.read(MESSAGES, [1]), "message_id") == [
        (message_id,) for message_id in range(50, 100)
    ]
    assert shuffled_for[MESSAGES] < 1_000


def test_initial_merge_drops_superseded_key_from_all_partitions(spark, tmp_path):
    messages_df = spark.sql(
        "VALUES (1, NULL), (1, 'Active'), (2, 'Active') AS log(message_id, status)"
    )
    warehouse = make_warehouse(spark, tmp_path, {MESSAGES: messages_df})
    pending_df = messages_df.filter("status IS NULL")
    warehouse.merge(MESSAGES, pending_df.fillna("Deleted"), superseded=pending_df)
    assert values(warehouse.read(MESSAGES), "message_id", "status") == [
        (1, "Deleted"),
        (2, "Active"),
    ]


def make_market_data(spark, days_apart: int = 1) -> dict:
    """Build input tables with 100 bars for each of 40 tickers and 10 posts about one ticker."""
    date_expr = f"date_from_unix_date(int(id DIV 40) * {days_apart}) date"
    price_exprs = [f"1 + id % 7 {name}" for name in prices.PRICE_COLUMNS]
    message_exprs = [
        "'board' board_code",
        "timestamp_seconds(id * 50000) message_date",
        "id / 10 sentiment_polarity",
    ]
    inputs = {
        PRICE_BARS: spark.range(4_000).selectExpr(
            "id % 40 ticker", date_expr, *price_exprs, "1000 + id volume"
        ),
        MESSAGES: spark.range(10).selectExpr("id message_id", *message_exprs),
        SYMBOLS: spark.range(1).selectExpr(
            "'board' board_code", "'7' ticker", "'usotc' exchange"
        ),
    }
    return {table: table.conform(df) for table, df in inputs.items()}


def test_sentiment_and_target_are_added_to_averaged_bars_in_one_shuffle(spark):
    bars_df, messages_df, symbols_df = make_market_data(spark).values()
    averaged_df = spark.createDataFrame(
        prices.add_forward_averages(prices.build_daily_bars(bars_df)).toArrow()
    )
    daily_df = daily_table.build_daily_rows_from_averages(
        averaged_df, messages_df, symbols_df
    )
    assert_same_rows(daily_df, daily_table.daily_rows(bars_df, messages_df, symbols_df))
    post_counts_df = daily_df.filter("posts > 0").selectExpr(
        "ticker", "unix_date(date)", "posts"
    )
    assert values(post_counts_df) == [
        ("7", day, posts) for day, posts in enumerate([2, 2, 2, 1, 2, 1])
    ]
    assert count_shuffled_rows(daily_df) < 4_400


def test_scores_are_written_without_shuffle(spark, tmp_path, shuffled_for):
    warehouse = make_warehouse(spark, tmp_path, make_market_data(spark))
    build_board_date(warehouse)
    fit_and_store_baseline(warehouse)
    assert score_stored_days(warehouse).count() == 4_000
    assert shuffled_for[DAILY_SCORES] == 0


def test_initial_price_load_shuffles_each_bar_once(spark, tmp_path, shuffled_for):
    bars_df = make_market_data(spark)[PRICE_BARS].drop("averaged")
    duplicates_df = bars_df.filter("ticker = '7'").withColumn("volume", lit(1))
    warehouse = make_warehouse(
        spark, tmp_path, {PRICE_BARS: bars_df.union(duplicates_df)}
    )
    update_averages(warehouse)
    assert_same_rows(
        warehouse.read(PRICE_HISTORY).drop("averaged"),
        prices.add_forward_averages(prices.bar_metrics(bars_df)),
    )
    assert shuffled_for[PRICE_HISTORY] < 5_000


@pytest.mark.parametrize("ticker", ["'7'", "NULL"])
def test_skewed_ticker_deduplication_matches_standard_deduplication(spark, ticker):
    bars_df = make_market_data(spark)[PRICE_BARS]
    hot_key_df = spark.range(5_000).selectExpr(
        f"{ticker} ticker", "DATE '1970-06-01' date", "id volume"
    )
    history_df = bars_df.union(PRICE_BARS.conform(hot_key_df))
    assert_same_rows(
        prices.deduplicate_skewed_tickers(history_df),
        prices.deduplicate_bars(history_df),
    )


def test_daily_table_is_written_without_extra_shuffle(spark, tmp_path, shuffled_for):
    warehouse = make_warehouse(spark, tmp_path, make_market_data(spark))
    update_averages(warehouse)
    assert len(set(values(build_board_date(warehouse), "idx"))) == 4_000
    assert warehouse.read(BOARD_DATE, [197002]).count() == 28 * 40
    assert shuffled_for[BOARD_DATE] < 4_400


def test_long_history_is_written_to_few_files_per_partition(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, make_market_data(spark, days_apart=20))
    update_averages(warehouse)
    build_board_date(warehouse)
    for table in (PRICE_HISTORY, BOARD_DATE):
        assert len(warehouse.read(table, [197002]).inputFiles()) in (1, table.writers)


def test_backfill_shuffles_downloaded_bars_once_and_stored_dates_as_bitmaps(
    spark, tmp_path, shuffled_for
):
    bars_df = make_market_data(spark)[PRICE_BARS].coalesce(1)
    files_df = bars_df.selectExpr(
        "volume file_id", "ticker", "repeat(date || ',1,1,1,1,5' || char(10), 2) body"
    )
    warehouse = make_warehouse(
        spark,
        tmp_path,
        {PRICE_BARS: bars_df.filter("ticker != '7' OR unix_date(date) != 64")},
    )
    inserted_df = backfill_price_files(warehouse, files_df)
    assert values(inserted_df.selectExpr("ticker", "unix_date(date)", "volume")) == [
        ("7", 64, 5)
    ]
    assert shuffled_for[PRICE_HISTORY] < 8_400


def test_exclude_stored_bars_handles_bitmap_boundaries(spark):
    def make_bars(keys):
        df = spark.createDataFrame(keys, "ticker string, day int")
        return df.selectExpr("ticker", "date_from_unix_date(day) date")

    stored_keys = [("a", day) for day in (-65, -64, -1, 0, 63, 64)]
    new_keys = [("a", day) for day in (-129, -63, -2, 1, 31, 32, 62, 65, 127, 128)] + [
        ("A", 0),
        ("b", 63),
    ]
    null_keys = [(None, 0), ("a", None), (None, None)]
    actual_df = prices.exclude_stored_bars(
        make_bars(stored_keys + new_keys * 2 + null_keys),
        make_bars(stored_keys * 2 + null_keys),
    )
    assert_same_rows(actual_df, make_bars(new_keys * 2 + null_keys))


def test_average_columns_are_pruned_before_daily_table_shuffle(spark):
    bars_df, messages_df, symbols_df = make_market_data(spark).values()
    averaged_df = spark.createDataFrame(
        prices.add_forward_averages(prices.build_daily_bars(bars_df)).toArrow()
    )
    # A row takes 88 bytes without the three average columns, and 112 with them.
    assert (
        sum_shuffle_metric(
            daily_table.build_daily_rows_from_averages(
                averaged_df, messages_df, symbols_df
            ),
            "dataSize",
        )
        < 4_000 * 96
    )


def test_messages_table_uses_zstd_unless_session_sets_codec(spark, target):
    session = spark.newSession()

    def write_and_get_codecs() -> set[str]:
        stored_df = Warehouse(session, target).replace(
            MESSAGES, session.range(10).toDF("message_id")
        )
        return {path.split(".")[-2] for path in stored_df.inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codecs() == {"snappy"}


@pytest.mark.parametrize("file_bytes", [100_000, 10_000_000])
def test_compaction_avoids_shuffle_and_preserves_edge_case_rows(
    spark, target, shuffled_for, file_bytes
):
    messages_df = spark.range(20_000).selectExpr(
        "id DIV 2 message_id",
        "elt(int(id % 3) + 1, NULL, '', ' Ä') board_code",
        "sin(id) sentiment_polarity",
    )
    warehouse = Warehouse(spark, target)
    warehouse.clear(MESSAGES)
    for batch_df in (messages_df, messages_df.limit(0), messages_df):
        warehouse.append(MESSAGES, batch_df)
    initial_file_count = len(warehouse.read(MESSAGES).inputFiles())
    shuffled_for.clear()
    warehouse.compact(MESSAGES, file_bytes=file_bytes)
    assert shuffled_for[MESSAGES] == 0
    assert len(warehouse.read(MESSAGES).inputFiles()) < initial_file_count
    assert_same_rows(
        warehouse.read(MESSAGES), MESSAGES.conform(messages_df.union(messages_df))
    )
