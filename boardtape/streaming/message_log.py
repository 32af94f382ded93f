"""Incrementally update the frontier and the message log from streams of probes and payloads."""

from datetime import UTC

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from boardtape.jobs.message_log import append_new_boards, store_frontier
from boardtape.operators import message_log
from boardtape.operators.frontier import compute_slot_moves
from boardtape.operators.keyed import get_max_id
from boardtape.operators.layout import lookup
from boardtape.operators.parameters import stored_frontier
from boardtape.settings import ACTIVE_MESSAGE_STATUS
from boardtape.sources.payloads import parse_payloads
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import start_stream
from boardtape.tables import (
    FRONTIER_MOVES,
    ID_PROBES,
    JOB_PARAMETERS,
    MESSAGES,
    REJECTED_PAYLOADS,
    WAITING_PAYLOADS,
    get_pending_partition,
)

# Key in ``Warehouse.marks`` for the pending-partition versions that buffered payloads were last checked against.
_QUEUE_VERSIONS_KEY = "waiting_payload_queues"


def follow_frontier(
    probes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Advance the stored frontier at most once per ten-minute slot, and log each move.

    Probes arrive in time order, but a batch may end mid-slot. The latest move is therefore always
    recomputed from its old frontier, with its new frontier added as a synthetic probe.
    """

    def advance_frontier(batch_df: DataFrame) -> None:
        frontier = stored_frontier(warehouse.read(JOB_PARAMETERS))
        latest_move = warehouse.read(FRONTIER_MOVES).orderBy(desc("slot_start")).first()
        if latest_move and latest_move.new_frontier == frontier:
            frontier = latest_move.old_frontier
            slot_start = latest_move.slot_start.astimezone(UTC)
            synthetic_probe_df = ID_PROBES.frame(
                warehouse.spark,
                [(latest_move.new_frontier, ACTIVE_MESSAGE_STATUS, slot_start)],
            )
            batch_df = batch_df.filter(col("probed_at") >= lit(slot_start)).unionByName(
                synthetic_probe_df
            )
        moves_df = materialize(compute_slot_moves(batch_df, frontier), warehouse.spark)
        if not moves_df.isEmpty():
            warehouse.merge(FRONTIER_MOVES, moves_df)
            store_frontier(warehouse, get_max_id(moves_df, "new_frontier"))

    active_probes_df = probes.filter(col("status") == ACTIVE_MESSAGE_STATUS)
    return start_stream(
        active_probes_df, warehouse, "follow_frontier", advance_frontier, every
    )


def follow_messages(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply payloads, which arrive in fetch order, to the pending messages.

    A message accepts payloads until one sets its status. A payload that arrives before its message's
    stub is buffered unchanged until a batch finds that stub. Malformed payloads are quarantined.
    Buffered payloads are re-read only for ID ranges whose pending messages another job has written.
    """

    def apply_payloads(batch_df: DataFrame) -> None:
        ready_df = _get_ready_payloads(warehouse)
        parsed_df = materialize(parse_payloads(batch_df.unionByName(ready_df)))
        warehouse.append(REJECTED_PAYLOADS, parsed_df.filter("outcome = 'malformed'"))

        usable_df = parsed_df.filter("outcome = 'usable'")
        pending_or_fetched_df = usable_df.selectExpr(
            "message_id", "explode(array(NULL, '')) AS status"
        )
        candidates_df = warehouse.read_around(MESSAGES, pending_or_fetched_df)
        target_messages_df = materialize(
            message_log.addressees(candidates_df, usable_df)
        )
        classified_df = message_log.with_fate(usable_df, target_messages_df)
        ready_ids_df = ready_df.select("message_id").distinct()
        warehouse.merge(
            WAITING_PAYLOADS,
            classified_df.filter("fate = 'waiting'"),
            superseded=ready_ids_df,
        )

        applied_df = classified_df.filter("fate = 'applied'")
        append_new_boards(
            warehouse, applied_df.selectExpr("board_code", "fetched_at AS seen_at")
        )
        pending_df = target_messages_df.filter("pending")
        patched_df = message_log.apply_patches(
            message_log.accumulated_patches(pending_df, applied_df)
        )
        warehouse.merge(MESSAGES, patched_df, superseded=pending_df)
        warehouse.marks[_QUEUE_VERSIONS_KEY] = _get_queue_versions(warehouse)

    return start_stream(payloads, warehouse, "follow_messages", apply_payloads, every)


def _get_ready_payloads(warehouse: Warehouse) -> DataFrame:
    """Return the buffered payloads whose message stub has arrived since the last batch."""
    last_versions = warehouse.marks.get(_QUEUE_VERSIONS_KEY, {})
    changed_ranges = [
        int(id_range)
        for id_range, version in _get_queue_versions(warehouse).items()
        if last_versions.get(id_range) != version
    ]
    buffered_df = warehouse.read(WAITING_PAYLOADS, changed_ranges)
    if not changed_ranges:
        return buffered_df
    queue_df = warehouse.read(
        MESSAGES, [get_pending_partition(id_range) for id_range in changed_ranges]
    )
    stubs_df = message_log.pending_messages(queue_df).select("message_id")
    return materialize(
        lookup(buffered_df, stubs_df, ["message_id"], message_log.PAYLOAD_ORDER)
    )


def _get_queue_versions(warehouse: Warehouse) -> dict[str, str]:
    """Map each ID range with buffered payloads to the version of its pending-message partition."""
    return {
        str(id_range): warehouse.version(
            MESSAGES, partitions=[get_pending_partition(id_range)]
        )
        for id_range in warehouse.partitions(WAITING_PAYLOADS)
    }
