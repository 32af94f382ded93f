"""Command-line interface: one subcommand per entry point, with its parameters exposed as options."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from boardtape.plans.catalog import get_entry_points
from boardtape.session import build_session


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENT_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": utc_time},
    Sequence[int]: {"type": int, "nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads},
}

# Required because omitting one would silently write the default timestamp to stored rows.
_REQUIRED_OPTIONS = ("run_time", "since")

_HELP = {
    "target": "the warehouse to update; without one, a trial run that keeps nothing",
    "run_time": "the time that this run stands for: ISO, in UTC unless it names an offset",
    "since": "when the stored table was last brought up to date: ISO, in UTC unless it names an offset",
    "url": "the database's JDBC address",
    "options": "further options of Spark's JDBC source, as a JSON object",
    "landing": "the folder of fetched files; default: landing, inside the source",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boardtape")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, entry_point in get_entry_points().items():
        description = inspect.getdoc(entry_point).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, path_param, *option_params = inspect.signature(
            entry_point
        ).parameters.values()
        subparser.add_argument(path_param.name, help="where the tables are")
        for param in option_params:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                default=param.default,
                required=param.name in _REQUIRED_OPTIONS,
                help=_HELP.get(param.name, "default: %(default)s"),
                **_ARGUMENT_KWARGS_BY_TYPE.get(param.annotation, {}),
            )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing some rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    entry_point = get_entry_points()[options.pop("command")]
    output_path = options.pop("output")
    result = entry_point(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
