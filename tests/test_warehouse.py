import shutil
from pathlib import Path

import pytest

from boardtape.sources.warehouse import Warehouse
from boardtape.tables import CLOSED_DAYS, MESSAGES, PENDING_IDS, SYMBOLS
from tests.stops import SimulatedCrash, stopping_at_step
from tests.support import iso_date, frame, values, write_inputs
from tests.task_totals import task_totals


@pytest.fixture
def warehouse(spark, tmp_path, target) -> Warehouse:
    return Warehouse(
        spark, target, write_inputs(tmp_path / "inputs", messages=[{"message_id": 1}])
    )


def make_closed_days_df(spark, *rows: tuple):
    return frame(
        spark,
        CLOSED_DAYS,
        [{"ticker": t, "date": iso_date(d), "posts": n} for t, d, n in rows],
    )


def test_step_writes_are_atomic(spark, warehouse, target):
    with pytest.raises(SimulatedCrash), warehouse.step():
        warehouse.append(MESSAGES, spark.range(2, 3).toDF("message_id"))
        warehouse.replace(PENDING_IDS, warehouse.read(MESSAGES))
        warehouse.marks["note"] = 1
        assert values(warehouse.read(PENDING_IDS)) == [(1,), (2,)]
        assert not Warehouse(spark, target).holds(PENDING_IDS)
        raise SimulatedCrash
    assert values(warehouse.read(MESSAGES), "message_id") == [(1,)]
    assert warehouse.read(PENDING_IDS).isEmpty() and not warehouse.marks


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(warehouse):
    first_df = warehouse.replace(MESSAGES, warehouse.read(MESSAGES))
    second_df = warehouse.replace(
        MESSAGES, first_df.selectExpr("message_id + 1 AS message_id")
    )
    assert values(first_df.union(second_df), "message_id", "status") == [
        (1, None),
        (2, None),
    ]


def test_warehouse_can_be_source_for_dry_run_or_in_place_run(spark, warehouse, target):
    warehouse.append(MESSAGES, spark.range(2, 3).toDF("message_id"))
    dry_run_warehouse = Warehouse.for_run(spark, target, None)
    dry_run_warehouse.append(MESSAGES, spark.range(3, 4).toDF("message_id"))
    assert values(dry_run_warehouse.read(MESSAGES), "message_id") == [(1,), (2,), (3,)]

    in_place_warehouse = Warehouse.for_run(spark, target, target)
    assert values(in_place_warehouse.read(MESSAGES), "message_id") == [(1,), (2,)]
    assert (
        dry_run_warehouse.read(SYMBOLS).isEmpty()
        and in_place_warehouse.read(SYMBOLS).isEmpty()
    )


def test_copied_warehouse_reads_its_own_files(spark, warehouse, target):
    warehouse.replace(MESSAGES, warehouse.read(MESSAGES))
    copied_warehouse = Warehouse(spark, shutil.copytree(target, f"{target} copy"))
    assert values(copied_warehouse.read(MESSAGES), "message_id") == [(1,)]
    assert all(
        folder.startswith(copied_warehouse.root)
        for folder in copied_warehouse.live_folders()
    )


def test_merge_matches_null_keys_and_does_not_rewrite_other_partitions(
    spark, warehouse
):
    warehouse.replace(
        CLOSED_DAYS,
        make_closed_days_df(spark, ("a", "2021-01-31", 1), (None, "2021-02-01", 2)),
    )
    january_files = warehouse.read(CLOSED_DAYS, [202101]).inputFiles()
    warehouse.merge(
        CLOSED_DAYS,
        make_closed_days_df(spark, (None, "2021-02-01", None), ("b", "2021-03-01", 3)),
    )
    assert values(warehouse.read(CLOSED_DAYS), "ticker", "posts") == [
        (None, None),
        ("a", 1),
        ("b", 3),
    ]
    assert warehouse.read(CLOSED_DAYS, [202101]).inputFiles() == january_files


def test_compaction_preserves_rows_and_reduces_folder_count(spark, warehouse):
    for i in range(2):
        warehouse.append(MESSAGES, spark.range(5 + i, 6 + i).toDF("message_id"))
        warehouse.append(PENDING_IDS, spark.range(i, i + 1).toDF("message_id"))
    for table in (MESSAGES, PENDING_IDS):
        rows_before = values(warehouse.read(table))
        warehouse.compact(table, max_folders=1)
        assert values(warehouse.read(table)) == rows_before
    assert len(warehouse.live_folders()) == 2


def test_run_once_is_idempotent_across_many_commits(spark, warehouse, target):
    executed_runs = []
    for run_id in (*range(13), 12, 3):
        Warehouse(spark, target).run_once(
            "job", run_id, lambda run_id=run_id: executed_runs.append(run_id)
        )
    assert executed_runs == list(range(13))
    assert not warehouse.run_once("job", 12, executed_runs.clear)


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse, target):
    with pytest.raises(FileExistsError), warehouse.step():
        warehouse.marks["loser"] = 1
        Warehouse(spark, target).run_once("winner", 1, list)
    assert warehouse.marks == {"winner": 1}


def test_appends_keep_folder_count_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr("boardtape.sources.warehouse.MAX_SMALL_FOLDERS", 2)
    warehouse.append(PENDING_IDS, spark.range(0).toDF("message_id"))
    assert warehouse.live_folders() == []
    for message_id in range(6):
        warehouse.append(
            PENDING_IDS, spark.range(message_id, message_id + 1).toDF("message_id")
        )
        assert len(warehouse.live_folders()) <= 2
    assert values(warehouse.read(PENDING_IDS)) == [
        (message_id,) for message_id in range(6)
    ]


def test_compaction_respects_target_file_size_and_is_crash_safe_and_idempotent(
    spark, warehouse, target
):
    for start in range(0, 30_000, 10_000):
        warehouse.append(
            PENDING_IDS, spark.range(start, start + 10_000, 1, 4).toDF("message_id")
        )
    with stopping_at_step(1):
        warehouse.compact(PENDING_IDS, file_bytes=50_000)
    file_lists = []
    for _ in range(2):
        warehouse.compact(PENDING_IDS, file_bytes=50_000)
        file_lists.append(sorted(warehouse.read(PENDING_IDS).inputFiles()))
    warehouse.remove_replaced()
    assert file_lists[0] == file_lists[1] and 1 < len(file_lists[0]) < 6
    assert len(list(Path(target).rglob("*.parquet"))) == len(file_lists[0])
    assert values(warehouse.read(PENDING_IDS)) == [
        (message_id,) for message_id in range(30_000)
    ]


def test_compaction_bin_packs_uneven_files_and_preserves_session_config(
    spark, warehouse
):
    id_expr = "xxhash64(id) AS message_id"
    warehouse.append(PENDING_IDS, spark.range(0, 60_000, 1, 20).selectExpr(id_expr))
    warehouse.append(PENDING_IDS, spark.range(0, 60, 1, 60).selectExpr(id_expr))
    rows_before = values(warehouse.read(PENDING_IDS))
    conf_before = spark.conf.getAll
    warehouse.compact(PENDING_IDS, file_bytes=100_000)
    files_df = (
        warehouse.read(PENDING_IDS)
        .select("_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    file_sizes = [size for _, size in values(files_df)]
    assert 5 <= len(file_sizes) <= 7 and max(file_sizes) <= 100_000
    assert values(warehouse.read(PENDING_IDS)) == rows_before
    assert spark.conf.getAll == conf_before


def test_message_log_append_does_not_shuffle_or_sort(spark, warehouse, tmp_path):
    messages_df = spark.range(99_999_000, 100_001_000, 1, 3).selectExpr(
        "id message_id", "IF(id % 5 = 0, NULL, '') status"
    )
    warehouse.clear(MESSAGES)
    conf_before = spark.conf.getAll
    with task_totals(spark, tmp_path / "log") as metrics:
        warehouse.append(MESSAGES, messages_df)
    assert metrics == {"read": 2_000, "shuffled": 0, "memory": 0}
    assert [
        warehouse.read(MESSAGES, [partition]).count() for partition in range(4)
    ] == [800, 200, 800, 200]
    assert spark.conf.getAll == conf_before


def test_append_and_compaction_preserve_duplicate_and_blank_rows_across_partitions(
    spark, warehouse
):
    blank_rows = [
        {
            "message_id": id_bucket * 100_000_000,
            "status": blank_value,
            "board_code": blank_value,
        }
        for id_bucket in range(-1, 5)
        for blank_value in (None, "")
    ]
    warehouse.clear(MESSAGES)
    for rows in (blank_rows * 2, [], blank_rows):
        warehouse.append(MESSAGES, frame(spark, MESSAGES, rows).coalesce(1))
    warehouse.compact(MESSAGES)
    assert values(warehouse.read(MESSAGES)) == values(
        frame(spark, MESSAGES, blank_rows * 3)
    )
    assert len(warehouse.read(MESSAGES).inputFiles()) == len(blank_rows)
