import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import quote, urlparse

import pytest
from boardtape.settings import QUOTE_LINK_ID
from boardtape.sources import landed
from boardtape.sources.database import Database
from boardtape.sources.payloads import parse_payloads
from boardtape.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from boardtape.sources.warehouse import read_table
from boardtape.tables import MESSAGES, PENDING_IDS, SYMBOLS
from tests.support import utc_datetime, iso_date, frame, values


def write_landing_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_unconfigured_session(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_read_bars_derives_ticker_from_partition_directory(spark, tmp_path):
    # Synthetic CSV download with a footer line.
    csv_text = "Date,Open,High,Low,Close,Volume\r\n2021-01-04,1,NaN,1,2,10\r\nQuotes are delayed"
    for ticker in ("007", "ab.c", "unasked"):
        write_landing_file(tmp_path / f"ticker={ticker}" / "bars.csv", csv_text)
    universe_df = frame(
        spark, SYMBOLS, [{"ticker": "007"}, {"ticker": "007"}, {"ticker": "ab.c"}]
    )
    assert values(
        landed.read_bars(spark, tmp_path, universe_df).drop("fetched_at")
    ) == [
        (ticker, iso_date("2021-01-04"), 1, None, 1, 2, 10)
        for ticker in ("007", "ab.c")
    ]


def test_read_payloads_preserves_nulls_and_malformed_lines(spark, tmp_path):
    # Synthetic records; the last one is truncated on write.
    responses = [
        {"status": None},
        '{"board_code": "A"}',
        "<html>busy</html>",
        {"status": "Active"},
    ]
    lines = [
        json.dumps(
            {
                "message_id": message_id,
                "fetched_at": "2021-12-15T10:00:00",
                "payload": response,
            }
        )
        for message_id, response in enumerate(responses)
    ]
    write_landing_file(tmp_path / "hour" / "part.jsonl", "\n".join(lines)[:-5])
    payloads_df = parse_payloads(landed.read_payloads(spark, tmp_path))
    assert values(payloads_df, "message_id", "outcome", "keys") == [
        (None, "malformed", []),
        (0, "usable", ["status"]),
        (1, "usable", ["board_code"]),
        (2, "malformed", []),
    ]
    assert values(payloads_df.filter("message_id = 0"), "fetched_at") == [
        (utc_datetime("2021-12-15 10:00"),)
    ]


def test_read_pages_decodes_url_from_file_name(spark, tmp_path):
    url = "https://boards.example/Café's 100%+Oil-A-1"
    for batch in ("monday", "tuesday"):
        write_landing_file(
            tmp_path / batch / f"{quote(url, safe='')}.html", f"<p>\n{batch}"
        )
    pages_df = landed.read_pages(spark, tmp_path)
    assert values(pages_df, "url", "html") == [
        (url, "<p>\nmonday"),
        (url, "<p>\ntuesday"),
    ]
    assert len(set(values(pages_df, "capture_id"))) == 2


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_unconfigured_session("yarn"))
    with pytest.raises(ValueError, match="spark.boardtape.jdbc.url"):
        Database.from_session(make_unconfigured_session("yarn"))


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(3)))
        assert scoped_path.exists() and scoped_path.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_task_retry_does_not_append_duplicate_rows(spark, monkeypatch):
    database = Database.from_session(spark, connections=2)
    original_save = Database._save
    duplicated_tables = []

    def save_first_batch_twice(self, table, df):
        original_save(self, table, df)
        if not duplicated_tables and not df.isEmpty():
            duplicated_tables.append(table)
            original_save(self, table, df)

    monkeypatch.setattr(Database, "_save", save_first_batch_twice)
    database.append(PENDING_IDS, spark.range(3).toDF("message_id"))
    assert duplicated_tables and values(database.read(PENDING_IDS)) == [
        (0,),
        (1,),
        (2,),
    ]
