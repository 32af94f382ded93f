"""Operators for the symbols table: board discovery, ticker resolution and price availability."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    unix_micros,
)

from boardtape.functions.text import parse_board_code
from boardtape.operators.keyed import (
    assign_ids,
    get_max_row_per_key,
    get_max_id,
    update_rows,
)
from boardtape.operators.layout import fits_broadcast, lookup
from boardtape.operators.ordered import with_blockwise_running_totals
from boardtape.operators.pages import filter_board_captures, extract_quote_links
from boardtape.settings import BOARD_URL_PREFIX, OTC_EXCHANGE, QUOTE_LINK_ID
from boardtape.sources.scratch import materialize
from boardtape.tables import SYMBOLS

NUM_SHARDS = 4


def filter_listed_symbols(
    symbols: DataFrame, exchange: str = OTC_EXCHANGE, priced_only: bool = False
) -> DataFrame:
    """Filter boards to one exchange, and optionally to those with price data available."""
    listed = symbols.filter(col("exchange") == exchange)
    return listed.filter("price_data_available") if priced_only else listed


def ticker_universe(symbols: DataFrame, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Return the tickers to load prices for, sharded by each ticker's lowest ``symbol_id``."""
    return (
        filter_listed_symbols(symbols, priced_only=True)
        .filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(F.min("symbol_id").alias("symbol_id"))
        .withColumn("shard", pmod("symbol_id", lit(num_shards)).cast("int"))
    )


def flag_unavailable(symbols: DataFrame, failures: DataFrame) -> DataFrame:
    """Clear ``price_data_available`` on every board of a ticker whose fetch failed."""
    failed_tickers = (
        failures.select("ticker")
        .distinct()
        .withColumn("price_data_available", lit(False))
    )
    return update_rows(symbols, failed_tickers, ["ticker"], row_id="symbol_id")


def parse_board_codes(boards: DataFrame) -> DataFrame:
    """Add the ``symbol``, ``board_id`` and ``name`` parsed from ``board_code``."""
    return boards.withColumns(parse_board_code(col("board_code")))


def new_boards(symbols: DataFrame, observed_boards: DataFrame) -> DataFrame:
    """Build a symbols row with a null ticker for each new ``board_code``, dated by its earliest ``seen_at``."""
    new_boards = (
        observed_boards.filter("board_code != ''")
        .groupBy("board_code")
        .agg(F.min("seen_at").alias("created_date"))
        .join(symbols, "board_code", "left_anti")
        .withColumns({"status": lit("active"), "price_data_available": lit(True)})
    )
    boards_with_ids = assign_ids(
        new_boards, "symbol_id", ["board_code"], above=get_max_id(symbols, "symbol_id")
    )
    return SYMBOLS.conform(parse_board_codes(boards_with_ids))


def unresolved_boards(
    symbols: DataFrame, url_prefix: str = BOARD_URL_PREFIX
) -> DataFrame:
    """Rank the boards without a ticker by ``created_date`` descending, nulls first."""
    nulls_first_sentinel = -(2**63)
    boards = symbols.filter("ticker IS NULL").select(
        "board_code",
        concat(lit(url_prefix), "board_code").alias("url"),
        "created_date",
        coalesce(-unix_micros("created_date"), lit(nulls_first_sentinel)).alias("age"),
    )
    age_counts = with_blockwise_running_totals(
        boards.groupBy("age").agg(count("*").alias("boards")), [], "age", ["boards"]
    )
    ranks = age_counts.selectExpr("age", "boards_ahead + 1 AS queue_rank")
    return lookup(boards, ranks, ["age"], "board_code").drop("age")


def resolve_tickers(
    symbols: DataFrame,
    captures: DataFrame,
    run_time: datetime,
    url_prefix: str = BOARD_URL_PREFIX,
    element_id: str = QUOTE_LINK_ID,
) -> DataFrame:
    """Fill in missing tickers from the quote link on each board's latest captured page, if present.

    Captures are selected without their HTML, so it is never shuffled. If the selected IDs are small
    enough to broadcast, only those pages are parsed. Otherwise, all pages are parsed before the join.
    """
    pages = filter_board_captures(captures, url_prefix)
    latest_captures = get_max_row_per_key(
        pages.drop("html"), ["board_code"], ["fetched_at", "capture_id"]
    )
    unresolved = symbols.filter("ticker IS NULL")
    capture_ids = materialize(
        latest_captures.join(unresolved, "board_code", "left_semi").select("capture_id")
    )
    if fits_broadcast(capture_ids):
        links = extract_quote_links(
            pages.join(broadcast(capture_ids), "capture_id", "left_semi"), element_id
        )
    else:
        links = extract_quote_links(pages, element_id).join(capture_ids, "capture_id")
    resolved = links.filter("ticker IS NOT NULL").select(
        "board_code", "exchange", "ticker", lit(run_time).alias("modified_date")
    )
    return update_rows(symbols, resolved, ["board_code"])
