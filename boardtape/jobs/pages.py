"""Jobs that process captured web pages."""

from datetime import datetime

from pyspark.sql import DataFrame

from boardtape.operators import pages, symbols
from boardtape.operators.layout import repartition_if_small
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import PAGE_ALERTS, PAGE_CAPTURES, SYMBOLS


def resolve_tickers(
    warehouse: Warehouse, run_time: datetime, captures: DataFrame | None = None
) -> DataFrame:
    """Update unresolved boards with the exchange and ticker linked from their captured pages."""
    with warehouse.step():
        boards, captures = warehouse.read(SYMBOLS), captures or warehouse.read(
            PAGE_CAPTURES
        )
        return warehouse.replace(
            SYMBOLS, symbols.resolve_tickers(boards, captures, run_time)
        )


def check_watched_pages(warehouse: Warehouse) -> DataFrame:
    """Overwrite the alerts table with one row per capture whose notice differs from the expected one."""
    with warehouse.step():
        notices = pages.extract_page_notices(
            repartition_if_small(warehouse.read(PAGE_CAPTURES), "capture_id")
        )
        return warehouse.replace(PAGE_ALERTS, pages.page_alerts(notices))
