from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from boardtape import tables
from boardtape.jobs.message_log import extend_message_log
from boardtape.operators.parameters import stored_frontier
from boardtape.plans import replays
from boardtape.sources.warehouse import Warehouse, read_table
from boardtape.streaming.bursts import follow_posting_runs
from boardtape.streaming.message_log import follow_frontier, follow_messages
from boardtape.streaming.pages import follow_notices
from boardtape.streaming.prices import follow_prices
from boardtape.streaming.runner import read_parquet_stream
from boardtape.streaming.sentiment import follow_daily_sentiment, publish_closed_days
from tests import brute_force
from tests.stops import stopping_at_step
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    utc_datetime,
    configured,
    iso_date,
    read_input,
    values,
    write_inputs,
)
from tests.task_totals import task_totals

STREAMS_WITH_REFERENCE_SQL = [
    "stream_daily_sentiment",
    "stream_closed_days",
    "stream_sliding_buzz",
    "stream_board_bursts",
    "stream_scored_messages",
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes one input batch and runs a stream from its checkpoint until it terminates."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_batch(stream, warehouse, table, rows, **options):
        pq.write_table(
            make_arrow_table(table, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        stream(
            read_parquet_stream(spark, source_dir, table), warehouse, **options
        ).awaitTermination()

    return run_batch


@pytest.fixture
def one_board(spark, tmp_path, target) -> Warehouse:
    board = {"symbol_id": 1, "board_code": "A", "exchange": "usotc", "ticker": "a"}
    probe = {"message_id": 100, "status": "Active"}
    return Warehouse(
        spark,
        target,
        write_inputs(tmp_path / "inputs", symbols=[board], id_probes=[probe]),
    )


def make_post(message_id: int, posted_at: str, fetched_at: str | None = None) -> dict:
    timestamps = {
        "message_date": utc_datetime(posted_at),
        "updated_date": utc_datetime(fetched_at or posted_at),
    }
    return {"message_id": message_id, "board_code": "A", **timestamps}


def make_payload(message_id: int, fetched_at: str) -> dict:
    return {
        "message_id": message_id,
        "fetched_at": utc_datetime(fetched_at),
        "payload": '{"status": "Active"}',
    }


def test_price_backlog_is_loaded_one_day_at_a_time(spark, odd, target, deliver):
    warehouse = Warehouse(spark, target, odd)
    deliver(follow_prices, warehouse, tables.PRICE_FEED, read_input(odd, "price_feed"))
    assert_same_rows(
        warehouse.read(tables.PRICE_HISTORY).drop("averaged"),
        brute_force.expected_streamed_history(odd),
    )


def test_time_slot_split_across_batches_advances_frontier_once(one_board, deliver):
    def make_probe(message_id: int, minute: int) -> dict:
        return {
            "message_id": message_id,
            "status": "Active",
            "probed_at": utc_datetime(f"2021-12-15 10:{minute:02}"),
        }

    for batch in (
        [make_probe(150, 0)],
        [make_probe(1000, 5), make_probe(2100, 6)],
        [make_probe(199, 9), make_probe(1100, 10)],
    ):
        deliver(follow_frontier, one_board, tables.ID_PROBES, batch)
    assert values(one_board.read(tables.FRONTIER_MOVES)) == [
        (utc_datetime("2021-12-15 10:00"), 0, 1000),
        (utc_datetime("2021-12-15 10:10"), 1000, 1100),
    ]
    assert stored_frontier(one_board.read(tables.JOB_PARAMETERS)) == 1100


def test_payload_is_buffered_until_its_stub_exists(one_board, deliver):
    deliver(
        follow_messages,
        one_board,
        tables.MESSAGE_PAYLOADS,
        [make_payload(7, "2021-12-14")],
    )
    assert one_board.read(tables.MESSAGES).isEmpty()
    extend_message_log(one_board)
    deliver(
        follow_messages,
        one_board,
        tables.MESSAGE_PAYLOADS,
        [make_payload(500, "2021-12-15")],
    )
    active_df = one_board.read(tables.MESSAGES).filter("status = 'Active'")
    assert values(active_df, "message_id", "updated_date") == [
        (7, utc_datetime("2021-12-14"))
    ]
    assert values(one_board.read(tables.WAITING_PAYLOADS), "message_id") == [(500,)]


def test_buffered_payloads_are_rescanned_only_in_partitions_with_new_stubs(
    spark, one_board, deliver
):
    def deliver_and_get_scanned_partitions(*message_ids: int) -> set[str]:
        batch = [make_payload(message_id, "2021-12-14") for message_id in message_ids]
        with patch.object(
            Warehouse, "_scan", autospec=True, side_effect=Warehouse._scan
        ) as scan_spy:
            deliver(follow_messages, one_board, tables.MESSAGE_PAYLOADS, batch)
        scanned_paths = [
            call.args[2]
            for call in scan_spy.call_args_list
            if call.args[1] == tables.WAITING_PAYLOADS
        ]
        return {path.rpartition("=")[2] for paths in scanned_paths for path in paths}

    assert deliver_and_get_scanned_partitions(7, 300_000_007) == {"0", "3"}
    assert deliver_and_get_scanned_partitions(500_000_007) == {"5"}
    one_board.append(
        tables.MESSAGES, spark.range(300_000_007, 300_000_009).toDF("message_id")
    )
    assert deliver_and_get_scanned_partitions(300_000_008) == {"3"}
    assert values(one_board.read(tables.MESSAGES), "status") == [
        ("Active",),
        ("Active",),
    ]
    assert values(one_board.read(tables.WAITING_PAYLOADS), "message_id") == [
        (7,),
        (500_000_007,),
    ]


def test_late_posts_do_not_update_closed_day(spark, one_board, target, deliver):
    batches = [
        [
            make_post(1, "2021-03-01 10:00"),
            make_post(2, "2021-03-01 11:00", "2021-03-02 23:59:59.999999"),
        ],
        [
            make_post(3, "2021-03-01 12:00", "2021-03-03"),
            make_post(4, "2021-03-02 12:00", "2021-03-03"),
        ],
        [make_post(5, "2021-03-01 13:00")],
    ]
    snapshots = []
    for batch in batches:
        deliver(publish_closed_days, one_board, tables.MESSAGES, batch)
        snapshots.append(
            values(read_table(spark, target, tables.CLOSED_DAYS), "date", "posts")
        )
    assert snapshots == [
        [],
        [(iso_date("2021-03-01"), 2)],
        [(iso_date("2021-03-01"), 2)],
    ]
    assert values(one_board.read(tables.LATE_MESSAGES), "message_id", "ticker") == [
        (3, "a"),
        (5, "a"),
    ]


def test_stream_fails_when_checkpoint_is_older_than_tables(one_board, deliver):
    one_board.run_once("follow_posting_runs", 5, list)
    with pytest.raises(Exception, match="older than its tables"):
        deliver(
            follow_posting_runs,
            one_board,
            tables.MESSAGES,
            [make_post(1, "2021-03-01")],
        )


def test_concurrent_streams_can_share_warehouse(spark, one_board, tmp_path):
    source_dir = tmp_path / "live"
    source_dir.mkdir()
    queries = [
        stream(
            read_parquet_stream(spark, source_dir, tables.MESSAGES),
            one_board,
            every="100 milliseconds",
        )
        for stream in (follow_daily_sentiment, follow_posting_runs)
    ]
    try:
        for message_id in (1, 2):
            pq.write_table(
                make_arrow_table(
                    tables.MESSAGES, [make_post(message_id, "2021-03-01")]
                ),
                source_dir / ".draft",
            )
            (source_dir / ".draft").rename(source_dir / f"{message_id}.parquet")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for table in (tables.DAILY_SENTIMENT, tables.POSTING_RUNS):
        assert values(one_board.read(table), "posts") == [(2,)]


def test_late_post_rewrites_only_its_date_partition(one_board, deliver):
    deliver(
        follow_daily_sentiment,
        one_board,
        tables.MESSAGES,
        [make_post(1, "2021-03-01"), make_post(2, "2021-03-02")],
    )
    files_before = set(one_board.read(tables.DAILY_SENTIMENT).inputFiles())
    deliver(
        follow_daily_sentiment, one_board, tables.MESSAGES, [make_post(3, "2021-03-01")]
    )
    sentiment_df = one_board.read(tables.DAILY_SENTIMENT)
    assert values(sentiment_df, "date", "posts") == [
        (iso_date("2021-03-01"), 2),
        (iso_date("2021-03-02"), 1),
    ]
    assert (
        len(files_before) == 2
        and len(files_before & set(sentiment_df.inputFiles())) == 1
    )


def test_posts_beyond_allowed_lateness_are_dropped(one_board, deliver):
    batches = [
        [make_post(1, "2021-03-01"), make_post(2, "2021-03-10")],
        [make_post(3, "2021-03-01"), make_post(4, "2021-03-09 12:00")],
    ]
    for batch in batches:
        deliver(
            follow_daily_sentiment, one_board, tables.MESSAGES, batch, lateness="1 day"
        )
    assert values(one_board.read(tables.DAILY_SENTIMENT), "date", "posts") == [
        (iso_date("2021-03-01"), 1),
        (iso_date("2021-03-09"), 1),
        (iso_date("2021-03-10"), 1),
    ]


def test_late_post_merges_sessions_across_partitions(one_board, deliver):
    isolated_posts = [
        make_post(1, "2021-03-03 23:30"),
        make_post(2, "2021-03-04 00:30"),
        make_post(3, "2021-03-04 01:00:00.000001"),
    ]
    deliver(follow_posting_runs, one_board, tables.MESSAGES, isolated_posts)
    assert len(one_board.partitions(tables.POSTING_RUNS)) == 2
    deliver(
        follow_posting_runs, one_board, tables.MESSAGES, [make_post(4, "2021-03-04")]
    )
    assert values(
        one_board.read(tables.POSTING_RUNS), "first_post", "last_post", "posts"
    ) == [
        (isolated_posts[0]["message_date"], isolated_posts[1]["message_date"], 3),
        (isolated_posts[2]["message_date"], isolated_posts[2]["message_date"], 1),
    ]


def make_periodic_posts(
    interval_minutes: int, start: str, count: int, board_code: str | None = "A"
) -> list[dict]:
    timestamps = (
        utc_datetime(start) + timedelta(minutes=interval_minutes * i)
        for i in range(count)
    )
    return [
        {"message_id": i, "board_code": board_code, "message_date": ts}
        for i, ts in enumerate(timestamps)
    ]


def test_large_batch_scans_stored_sessions_once(
    spark, as_if_large, one_board, deliver, tmp_path
):
    deliver(
        follow_posting_runs,
        one_board,
        tables.MESSAGES,
        make_periodic_posts(40, "2021-03-05", 1_000),
    )
    with task_totals(spark, tmp_path / "log") as metrics:
        deliver(
            follow_posting_runs,
            one_board,
            tables.MESSAGES,
            make_periodic_posts(400, "2021-03-05 00:20", 100),
        )
    assert metrics["read"] < 1_500 and metrics["shuffled"] < 2_200
    assert (
        values(one_board.read(tables.POSTING_RUNS), "posts")
        == [(1,)] * 800 + [(3,)] * 100
    )


def test_small_batch_sorts_only_affected_sessions(spark, one_board, deliver, tmp_path):
    deliver(
        follow_posting_runs,
        one_board,
        tables.MESSAGES,
        make_periodic_posts(40, "2021-03-05", 1_000),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        with task_totals(spark, tmp_path / "log") as metrics:
            deliver(
                follow_posting_runs,
                one_board,
                tables.MESSAGES,
                [make_post(1, "2021-03-05 00:20")],
            )
    assert metrics["shuffled"] < 1_100
    assert values(one_board.read(tables.POSTING_RUNS), "posts") == [(1,)] * 998 + [(3,)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "4k"])
def test_late_duplicate_posts_extend_multi_month_session_and_invalid_posts_are_ignored(
    spark, one_board, deliver, broadcast_limit
):
    long_session_posts = make_periodic_posts(30, "2021-03-10", 3_000)
    isolated_posts = make_periodic_posts(40, "2021-03-05", 4_000, "B")
    unrelated_posts = make_periodic_posts(30, "2021-06-01 23:30", 3, "C")
    deliver(
        follow_posting_runs,
        one_board,
        tables.MESSAGES,
        long_session_posts + isolated_posts + unrelated_posts,
    )
    _, second_partition, _, last_partition = sorted(
        one_board.partitions(tables.POSTING_RUNS)
    )
    unaffected_files = set(
        one_board.read(
            tables.POSTING_RUNS, [second_partition, last_partition]
        ).inputFiles()
    )

    invalid_posts = [
        {"board_code": "A"},
        *make_periodic_posts(1, "2021-03-10", 3, None),
        *make_periodic_posts(1, "2021-03-10", 3, ""),
    ]
    late_posts = make_periodic_posts(30, "2021-03-09 23:30", 3) * 2
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch in (invalid_posts, late_posts + invalid_posts):
            deliver(follow_posting_runs, one_board, tables.MESSAGES, batch)
    sessions_df = one_board.read(tables.POSTING_RUNS)
    assert values(sessions_df) == [
        (
            "A",
            late_posts[0]["message_date"],
            long_session_posts[-1]["message_date"],
            3_006,
        ),
        *(("B", row["message_date"], row["message_date"], 1) for row in isolated_posts),
        (
            "C",
            unrelated_posts[0]["message_date"],
            unrelated_posts[-1]["message_date"],
            3,
        ),
    ]
    assert unaffected_files < set(sessions_df.inputFiles())


def test_price_stream_handles_arbitrary_batch_boundaries_and_restarts(
    spark, tmp_path, target
):
    def make_bar(ticker: str, day: str, volume: int = 1) -> dict:
        prices = dict.fromkeys(["open", "high", "low", "close"], float(day) * volume)
        time_fields = {
            "date": iso_date(f"2021-12-{day}"),
            "fetched_at": utc_datetime("2021-12-14 19:00"),
        }
        return {"ticker": ticker, "volume": volume, **prices, **time_fields}

    batches = [
        [make_bar("old", "13"), make_bar("new", "13", 5)],
        [
            make_bar("old", "13", 2),
            make_bar("old", "09"),
            make_bar("old", "08", 9),
            make_bar("new", "14"),
            make_bar("new", "13"),
        ],
        [make_bar("old", "10"), make_bar("old", "14"), make_bar("new", "01")],
    ]
    boards = [
        {"symbol_id": i, "ticker": ticker} for i, ticker in enumerate(["old", "new"])
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        price_history=[make_bar("old", "08")],
        price_feed=[row for batch in batches for row in batch],
        symbols=[
            board | {"exchange": "usotc", "price_data_available": True}
            for board in boards
        ],
    )
    (source_dir := tmp_path / "inbox").mkdir()
    for batch_index, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(tables.PRICE_FEED, batch),
            source_dir / f"{batch_index}.parquet",
        )
    feed_df = read_parquet_stream(
        spark, source_dir, tables.PRICE_FEED, maxBytesPerTrigger=1
    )
    warehouse = Warehouse(spark, target, input_dir)
    with stopping_at_step(2):
        follow_prices(feed_df, warehouse).awaitTermination()
    follow_prices(feed_df, warehouse).awaitTermination()
    assert warehouse.marks["follow_prices"] == 2
    assert_same_rows(
        warehouse.read(tables.PRICE_HISTORY).drop("averaged"),
        brute_force.expected_streamed_history(input_dir),
    )


def test_join_state_retains_only_unpublished_messages(spark, odd, target):
    published_ids = set(
        values(
            replays.stream_scored_messages(spark, odd, target, deliveries=2),
            "message_id",
        )
    )
    pending_ids = set(
        values(read_table(spark, target, tables.MESSAGE_HALVES), "message_id")
    )
    assert published_ids and pending_ids and not published_ids & pending_ids


@pytest.mark.parametrize(
    ("stream", "table", "state", "row"),
    [
        (
            follow_notices,
            tables.PAGE_CAPTURES,
            tables.LAST_NOTICES,
            {"url": "https://venues.example/a"},
        ),
        (
            follow_messages,
            tables.MESSAGE_PAYLOADS,
            tables.WAITING_PAYLOADS,
            {"payload": '{"status": ""}'},
        ),
    ],
)
def test_batch_does_not_rewrite_unchanged_state_files(
    one_board, deliver, stream, table, state, row
):
    state_files = []
    for batch_number in (1, 2):
        batch_fields = {
            "capture_id": batch_number,
            "message_id": batch_number,
            "fetched_at": utc_datetime(f"2021-12-0{batch_number}"),
        }
        deliver(stream, one_board, table, [row | batch_fields])
        state_files.append(set(one_board.read(state).inputFiles()))
    assert state_files[0] and state_files[0] <= state_files[1]
