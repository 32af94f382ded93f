"""Dry run of the daily cycle that processes fetched data without modifying any table."""

from datetime import datetime

from pyspark.sql import DataFrame

from boardtape.functions.dates import to_utc_date
from boardtape.jobs.message_log import plan_next_extension, get_parsed_payloads
from boardtape.operators.daily_table import daily_rows
from boardtape.operators.keyed import union_batches, update_rows
from boardtape.operators.message_log import apply_patches, latest_patches, named_boards
from boardtape.operators.prices import select_incremental_bars
from boardtape.operators.symbols import new_boards, resolve_tickers, ticker_universe
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import DAILY_SOURCES, PAGE_CAPTURES, PRICE_FEED


def preview_daily_table(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return the daily table that ``run_daily_cycle`` would produce, without row ids."""
    history, messages, symbols = map(warehouse.read, DAILY_SOURCES)
    _, stubs = plan_next_extension(warehouse)
    messages = messages.unionByName(stubs)

    patches = materialize(
        latest_patches(messages, get_parsed_payloads(warehouse), run_time)
    )
    messages = update_rows(messages, apply_patches(patches), ["message_id"])
    symbols = symbols.unionByName(new_boards(symbols, named_boards(patches)))
    symbols = materialize(
        resolve_tickers(symbols, warehouse.read(PAGE_CAPTURES), run_time)
    )

    new_bars = select_incremental_bars(
        warehouse.read(PRICE_FEED),
        history,
        ticker_universe(symbols),
        to_utc_date(run_time),
    )
    return daily_rows(union_batches(history, new_bars), messages, symbols)
