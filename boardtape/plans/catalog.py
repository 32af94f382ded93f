"""Registry of entry points and their equivalent SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from boardtape.plans import (
    activity,
    boards,
    daily_table,
    message_log,
    models,
    pages,
    price_checks,
    prices,
    replays,
    sentiment,
    studies,
)

TOPIC_MODULES = (
    daily_table,
    message_log,
    boards,
    prices,
    pages,
    price_checks,
    sentiment,
    activity,
    studies,
    models,
    replays,
)

_SQL_FOLDER = files("boardtape.plans") / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points keyed by name, in topic module order."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB query for each entry point that has one. The queries assume a UTC session."""
    sql_names = {file.name.removesuffix(".sql") for file in _SQL_FOLDER.iterdir()}
    return {
        name: load_sql_statement(name)
        for name in get_entry_points()
        if name in sql_names
    }


def load_sql_statement(name: str) -> str:
    """Load a SQL file, recursively expanding each ``{{other}}`` include into a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_statement(match[1])})", template
    )
