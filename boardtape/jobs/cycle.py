"""Daily pipeline orchestration, from raw fetched data to the training set."""

from datetime import datetime
from functools import partial

from boardtape import tables
from boardtape.jobs.daily_table import build_board_date, build_training_set
from boardtape.jobs.message_log import enrich_messages, extend_message_log
from boardtape.jobs.pages import resolve_tickers
from boardtape.jobs.prices import refresh_price_history
from boardtape.sources.warehouse import Warehouse

REQUIRED_TABLES = (
    tables.MESSAGES,
    tables.ID_PROBES,
    tables.JOB_PARAMETERS,
    tables.MESSAGE_PAYLOADS,
    tables.SYMBOLS,
    tables.PAGE_CAPTURES,
    tables.PRICE_BARS,
    tables.PRICE_FEED,
    tables.FETCH_FAILURES,
)


def run_daily_cycle(warehouse: Warehouse, run_time: datetime) -> list[str]:
    """Run the six jobs in order, skipping any completed for ``run_time``, and return the names of those run.

    Each job's tables and completion marker are committed atomically, so retrying after a failure at any
    point resumes the cycle without applying any job twice.
    """
    warehouse.check_columns(*REQUIRED_TABLES)
    jobs = {
        "extend_message_log": partial(extend_message_log, warehouse),
        "enrich_messages": partial(enrich_messages, warehouse, run_time),
        "resolve_tickers": partial(resolve_tickers, warehouse, run_time),
        "refresh_price_history": partial(refresh_price_history, warehouse, run_time),
        "build_board_date": partial(build_board_date, warehouse),
        "build_training_set": partial(build_training_set, warehouse),
    }
    return [
        name for name, job in jobs.items() if warehouse.run_once(name, run_time, job)
    ]
