"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from boardtape.plans.catalog import get_entry_points, load_sql_statement
from boardtape.tables import INPUT_TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable automatic broadcast joins and partition coalescing so small tables get the same query plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def iso_date(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows using the table's schema. Omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_inputs(input_dir: Path, **table_rows: Iterable[dict]) -> str:
    """Write every input table to ``input_dir`` as Parquet. Tables with no rows provided are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, table_rows.pop(table.name, [])),
            input_dir / f"{table.name}.parquet",
        )
    assert not table_rows, f"unknown tables {list(table_rows)}"
    return str(input_dir)


def read_input(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables loaded from ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM '{input_dir}/{table.name}.parquet'"
        )
    return connection


def run_reference_sql(input_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``input_dir``."""
    return pa.table(connect_duckdb(input_dir).sql(load_sql_statement(query_name)))


def to_records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    records = to_records(df.select(*columns) if columns else df)
    tuples = (tuple(row.values()) for row in records)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that column names and rows match, ignoring order and allowing for floating-point error."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0])
    sorted_actual, sorted_expected = (
        sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected, strict=True):
        if actual_row != expected_row and not all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"in {columns}:\n   got {actual_row}\nwanted {expected_row}"
            )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, input_dir: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run the named entry points in a thread pool. Each is mostly idle on small tables, so they can share cores."""
    entry_points = get_entry_points()
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(
                lambda n: entry_points[n](spark, input_dir).toArrow(), name
            )
            for name in names
        }


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    float_values = [round(value, 7) for value in row if isinstance(value, float)]
    exact_values = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_values, float_values


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
