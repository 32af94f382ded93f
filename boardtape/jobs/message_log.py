"""Jobs that extend and enrich the message log."""

from datetime import datetime

from pyspark.sql import DataFrame

from boardtape.operators import (
    frontier,
    lexicon,
    message_log,
    parameters,
    prices,
    symbols,
)
from boardtape.operators.keyed import get_max_id
from boardtape.operators.layout import repartition_if_small
from boardtape.sources.payloads import parse_payloads
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import (
    ID_PROBES,
    JOB_PARAMETERS,
    LEXICON,
    MESSAGE_PAYLOADS,
    MESSAGE_TEXTS,
    MESSAGES,
    PENDING_IDS,
    PRICE_BARS,
    REJECTED_PAYLOADS,
    SYMBOLS,
)


def extend_message_log(warehouse: Warehouse) -> None:
    """Advance the frontier once, store it, and append stub rows for the message ids up to it."""
    with warehouse.step():
        next_frontier, stubs = plan_next_extension(warehouse)
        store_frontier(warehouse, next_frontier)
        warehouse.append(MESSAGES, stubs)


def plan_next_extension(warehouse: Warehouse) -> tuple[int, DataFrame]:
    """Return the next frontier and the stub rows to append for it."""
    current_frontier = parameters.stored_frontier(warehouse.read(JOB_PARAMETERS))
    next_frontier = (
        frontier.advance_frontier(warehouse.read(ID_PROBES), current_frontier)
        .first()
        .frontier
    )
    last_id = get_max_id(warehouse.read(MESSAGES), "message_id")
    return next_frontier, message_log.message_stubs(
        warehouse.spark, last_id, next_frontier
    )


def catch_up_message_log(warehouse: Warehouse) -> DataFrame:
    """Apply the equivalent of repeated ``extend_message_log`` runs in one write, and report those runs."""
    with warehouse.step():
        current_frontier = parameters.stored_frontier(warehouse.read(JOB_PARAMETERS))
        frontier_path = frontier.compute_frontier_path(
            warehouse.read(ID_PROBES), current_frontier
        )
        final_frontier = (
            current_frontier
            if frontier_path.isEmpty()
            else get_max_id(frontier_path, "frontier")
        )
        last_id = get_max_id(warehouse.read(MESSAGES), "message_id")
        store_frontier(warehouse, final_frontier)
        stubs = message_log.message_stubs(
            warehouse.spark, last_id, final_frontier, limit=None
        )
        warehouse.append(MESSAGES, stubs)
    return frontier.catch_up_runs(frontier_path, current_frontier, last_id)


def store_frontier(warehouse: Warehouse, message_id: int) -> None:
    """Upsert the frontier (the highest known message id) into the job parameters table."""
    with warehouse.step():
        job_params = warehouse.read(JOB_PARAMETERS)
        warehouse.replace(
            JOB_PARAMETERS, parameters.upsert_frontier(job_params, message_id)
        )


def update_job_parameters(warehouse: Warehouse) -> DataFrame:
    """Update the message frontier and price cutoff parameters, without inserting missing rows."""
    with warehouse.step():
        job_params = warehouse.read(JOB_PARAMETERS)
        next_frontier = frontier.advance_frontier(
            warehouse.read(ID_PROBES), parameters.stored_frontier(job_params)
        )
        cutoff = prices.get_recompute_cutoff(
            prices.get_averaging_progress(warehouse.read(PRICE_BARS))
        )
        job_params = parameters.update_parameter(
            job_params, parameters.FRONTIER_PARAMETER, next_frontier.toDF("value_int")
        )
        job_params = parameters.update_parameter(
            job_params, parameters.CUTOFF_PARAMETER, cutoff.toDF("value_date")
        )
        return warehouse.replace(JOB_PARAMETERS, job_params)


def queue_pending_messages(warehouse: Warehouse) -> DataFrame:
    """Overwrite the fetch queue with the currently pending message ids."""
    with warehouse.step():
        return warehouse.replace(
            PENDING_IDS, message_log.pending_messages(warehouse.read(MESSAGES))
        )


def enrich_messages(
    warehouse: Warehouse, run_time: datetime, delivered: DataFrame | None = None
) -> None:
    """Patch pending messages from their payloads, and register any new boards they reference."""
    with warehouse.step():
        queue_pending_messages(warehouse)
        payloads = get_parsed_payloads(warehouse, delivered)
        warehouse.append_unseen(
            REJECTED_PAYLOADS, payloads.filter("outcome = 'malformed'")
        )
        patches = materialize(
            message_log.latest_patches(warehouse.read(MESSAGES), payloads, run_time)
        )
        append_new_boards(warehouse, message_log.named_boards(patches))
        warehouse.merge(
            MESSAGES, message_log.apply_patches(patches), superseded=patches
        )


def register_boards(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Register the same boards as ``enrich_messages`` without patching messages, and return the new rows."""
    with warehouse.step():
        payloads = get_parsed_payloads(warehouse)
        patches = message_log.latest_patches(
            warehouse.read(MESSAGES), payloads, run_time
        )
        return append_new_boards(warehouse, message_log.named_boards(patches))


def append_new_boards(warehouse: Warehouse, observed_boards: DataFrame) -> DataFrame:
    """Append the observed boards that are missing from the symbols table, and return the new rows."""
    with warehouse.step():
        return warehouse.append(
            SYMBOLS, symbols.new_boards(warehouse.read(SYMBOLS), observed_boards)
        )


def fill_missing_sentiment(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Backfill missing sentiment scores from the message text, and return the updated rows."""
    with warehouse.step():
        inputs = map(warehouse.read, (MESSAGES, MESSAGE_TEXTS, LEXICON))
        scored_messages = materialize(lexicon.fill_missing_scores(*inputs, run_time))
        warehouse.merge(MESSAGES, scored_messages)
    return scored_messages


def get_parsed_payloads(
    warehouse: Warehouse, delivered: DataFrame | None = None
) -> DataFrame:
    """Parse the ``delivered`` payloads (default: the stored ones), materializing them to avoid reparsing."""
    return materialize(
        parse_payloads(
            repartition_if_small(
                delivered or warehouse.read(MESSAGE_PAYLOADS), "payload"
            )
        )
    )
