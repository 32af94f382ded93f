"""Job that ingests a landing directory of fetched files and rebuilds the daily table."""

from datetime import datetime

from pyspark.sql import DataFrame

from boardtape.jobs.daily_table import build_board_date
from boardtape.jobs.message_log import enrich_messages
from boardtape.jobs.pages import resolve_tickers
from boardtape.jobs.prices import backfill_price_files, update_averages
from boardtape.sources.landed import read_landing
from boardtape.sources.scratch import scratch_scope
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import UNREADABLE_LINES


def load_landing(
    warehouse: Warehouse, landing_dir: str, run_time: datetime
) -> DataFrame:
    """Ingest payloads, page captures and price files in order, then rebuild the daily table, all atomically.

    Unreadable records are quarantined with their origin. Reloading the same files is idempotent.
    """
    landing = read_landing(warehouse.spark, landing_dir)
    with scratch_scope(warehouse.spark), warehouse.step():
        warehouse.append_unseen(UNREADABLE_LINES, landing.unreadable_lines)
        enrich_messages(warehouse, run_time, landing.payloads)
        resolve_tickers(warehouse, run_time, landing.captures)
        backfill_price_files(warehouse, landing.price_files)
        update_averages(warehouse)
        return build_board_date(warehouse)
