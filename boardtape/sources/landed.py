"""Read raw fetcher output from a landing folder into the ingestion table schemas.

A landing folder has the optional subfolders ``price_files``, ``message_payloads`` and ``page_captures``.
Each holds ``.json`` or ``.jsonl`` files with one row of that table per line. Price files may also be
stored there as ``ticker=<ticker>/*.csv``, and pages as ``<percent-encoded URL>.html``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    regexp_replace,
    try_url_decode,
    url_decode,
)

from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import lookup, surrogate_row_id
from boardtape.sources.folders import Folder
from boardtape.sources.price_files import parse_price_lines
from boardtape.tables import (
    MESSAGE_PAYLOADS,
    PAGE_CAPTURES,
    PRICE_FEED,
    PRICE_FILES,
    UNREADABLE_LINES,
    Table,
)

_FETCHED_AT_EXPR = "_metadata.file_modification_time AS fetched_at"
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_modification_time)"


class LandingTables(NamedTuple):
    price_files: DataFrame
    payloads: DataFrame
    captures: DataFrame
    unreadable_lines: DataFrame


def read_landing(spark: SparkSession, folder: str) -> LandingTables:
    """Read the three tables in a landing folder, plus any malformed lines with their source file paths."""
    raw_readers = {
        PRICE_FILES: read_downloads,
        MESSAGE_PAYLOADS: None,
        PAGE_CAPTURES: read_pages,
    }
    table_dfs = []
    malformed_dfs = [UNREADABLE_LINES.frame(spark)]
    for table, read_raw in raw_readers.items():
        if not Folder(spark, folder).has(table.name):
            table_dfs.append(table.frame(spark))
            continue
        lines = _read_json_lines(spark, f"{folder}/{table.name}", table)
        valid_df = lines.filter("readable").select("record.*").drop("damage")
        table_dfs.append(
            valid_df.unionByName(read_raw(spark, f"{folder}/{table.name}"))
            if read_raw
            else valid_df
        )
        malformed_dfs.append(lines.filter("NOT readable").select("file", "line"))
    return LandingTables(*table_dfs, union_batches(*malformed_dfs))


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV file in the ``ticker=<ticker>`` partition folders."""
    files = spark.read.text(
        str(folder), wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    ticker_expr = "url_decode(replace(regexp_extract(_metadata.file_path, '/ticker=([^/]*)/', 1), '+', '%2B'))"
    downloads = files.filter("contains(_metadata.file_path, '/ticker=')")
    return downloads.selectExpr(
        f"{_FILE_ID_EXPR} AS file_id",
        f"{ticker_expr} AS ticker",
        _FETCHED_AT_EXPR,
        "value AS body",
    )


def read_bars(
    spark: SparkSession, folder: str, universe: DataFrame | None = None
) -> DataFrame:
    """Parse the valid lines of CSV files in ``ticker=<ticker>`` partition folders into a price feed.

    If ``universe`` is given, only its tickers are kept. Use ``read_downloads`` to retain invalid lines.
    """
    lines = spark.read.schema("value string, ticker string").text(str(folder))
    bars = parse_price_lines(
        lines.selectExpr("ticker", "value AS line", _FETCHED_AT_EXPR)
    ).filter("valid")
    if universe is not None:
        bars = lookup(
            bars,
            universe.select("ticker").distinct(),
            ["ticker"],
            surrogate_row_id(bars),
        )
    return PRICE_FEED.conform(bars)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read message payloads from JSON Lines files with ``message_id``, ``fetched_at`` and ``payload`` fields.

    The payload may be an object or a string. A malformed line is returned as a payload with a null
    ``message_id``, so it is quarantined downstream with the other malformed payloads.
    """
    return _read_json_lines(spark, str(folder), MESSAGE_PAYLOADS).selectExpr(
        "IF(readable, record.message_id, NULL) AS message_id",
        "record.fetched_at",
        "IF(readable, record.payload, line) AS payload",
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read page captures from HTML files named after their percent-encoded URLs."""
    files = spark.read.text(
        str(folder), wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    # Spark reports the file name as part of a URI, so it is double-encoded.
    encoded_url = url_decode(regexp_replace("_metadata.file_name", r"\.html$", ""))
    captures = files.select(
        expr(_FILE_ID_EXPR).alias("capture_id"),
        try_url_decode(encoded_url).alias("url"),
        expr(_FETCHED_AT_EXPR),
        col("value").alias("html"),
    )
    return PAGE_CAPTURES.conform(captures)


def _read_json_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Return each non-blank ``line`` with its source ``file``, parsed ``record`` and ``readable`` flag.

    A record is readable if it is not corrupt and has no nulls outside its last (content) column.
    """
    files = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{json,jsonl}"
    )
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "damage"}
    not_null_condition = " AND ".join(
        f"one.{name} IS NOT NULL" for name in table.columns[:-1]
    )
    # Using exists() on a one-element array parses each line once for all conditions, even after predicate pushdown.
    is_readable = expr(
        f"exists(array(record), one -> one.damage IS NULL AND {not_null_condition})"
    )
    return (
        files.filter("trim(value) != ''")
        .selectExpr("_metadata.file_path AS file", "value AS line")
        .withColumn(
            "record", from_json("line", f"{table.schema}, damage string", options)
        )
        .withColumn("readable", is_readable)
    )
