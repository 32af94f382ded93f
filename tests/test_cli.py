import pytest

from boardtape.cli import build_parser, main
from boardtape.plans.catalog import get_entry_points
from tests.support import utc_datetime, values


def test_command_forwards_options_and_writes_output(spark, odd, tmp_path, target):
    output_path = str(tmp_path / "result")
    main(
        [
            "register_boards",
            odd,
            "--target",
            target,
            "--run-time",
            "2022-02-03T04:05",
            "--output",
            output_path,
        ]
    )
    assert set(values(spark.read.parquet(output_path), "created_date")) == {
        (utc_datetime("2022-02-03 04:05"),)
    }


def test_help_lists_every_entry_point():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_entry_points())
