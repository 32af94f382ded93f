"""Track the frontier: the newest message id known to exist, found by probing the ids ahead of it.

Each move advances to the highest live id within the probe bands, so it depends on the previous move.
Every move is shorter than ``MAX_LOOKAHEAD``, which lets tasks process separate id ranges in parallel.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from boardtape.functions.dates import period_index
from boardtape.operators.message_log import STUBS_PER_RUN
from boardtape.settings import ACTIVE_MESSAGE_STATUS
from boardtape.sources.scratch import materialize
from boardtape.tables import CATCH_UP_RUNS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each probe band covers the offsets [distance, 2 * distance) ahead of the frontier.
BAND_DISTANCES = (100, 1_000, 10_000)
MAX_LOOKAHEAD = 2 * max(BAND_DISTANCES)
SLOT_DURATION = timedelta(minutes=10)

# The number of bits in a Spark bitmap.
_IDS_PER_BITMAP = 1 << 15
_MOVES_AT_ONCE = 100_000
_POINTER_SCHEMA = "stop long, goal long, moves long"


def in_probe_band(message_id: Column, frontier: Column | int) -> Column:
    """Return whether the id falls in one of the probe bands ahead of the frontier."""
    offset = message_id - frontier
    return reduce(
        or_, (offset.between(distance, 2 * distance - 1) for distance in BAND_DISTANCES)
    )


def advance_frontier(probes: DataFrame, current_frontier: int) -> DataFrame:
    """Return one row with the ``frontier`` after one move, unchanged if no live id is in a probe band."""
    hits = _filter_live_probes_ahead(probes, current_frontier).filter(
        in_probe_band(col("message_id"), current_frontier)
    )
    return hits.agg(
        coalesce(F.max("message_id"), lit(current_frontier)).alias("frontier")
    )


def compute_frontier_path(
    probes: DataFrame, current_frontier: int, fan_in: int = 64
) -> DataFrame:
    """Return the ``frontier`` after each 1-based ``run_number``, until it can advance no further.

    Every live id points to the destination of a move from it, and the path follows those pointers. No task
    holds more than ``(fan_in + 1) * MAX_LOOKAHEAD`` ids, and the number of passes is logarithmic in the id range.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    offsets = _filter_live_probes_ahead(probes, current_frontier).select(
        (col("message_id") - current_frontier).alias("stop")
    )
    nodes = materialize(offsets.distinct().union(probes.sparkSession.range(1)))
    node_count, max_offset = nodes.agg(count("*"), F.max("stop")).first()
    max_reachable = min(max_offset, node_count * MAX_LOOKAHEAD)
    block_size = fan_in * MAX_LOOKAHEAD
    # An id near the start of a block is also reachable from the previous block, so it goes to both.
    block_expr = f"explode(sequence(greatest(stop - {MAX_LOOKAHEAD}, 0) DIV {block_size}, stop DIV {block_size})) AS block"

    def build_pointers(block_key: tuple, table: pa.Table) -> pa.Table:
        live_offsets = np.sort(table["stop"].to_numpy())
        sources = live_offsets[live_offsets // block_size == block_key[0].as_py()]
        targets = _next_frontiers(sources, live_offsets)
        return pa.table(
            {
                "stop": sources,
                "goal": targets,
                "moves": (targets != sources).astype(np.int64),
            }
        )

    by_block = (
        nodes.filter(col("stop") <= max_reachable)
        .selectExpr("stop", block_expr)
        .groupBy("block")
    )
    visited = _traverse_pointers(
        by_block.applyInArrow(build_pointers, _POINTER_SCHEMA),
        block_size,
        max_reachable,
        fan_in,
    ).filter("done > 0")
    return materialize(
        visited.select(
            col("done").alias("run_number"),
            (col("stop") + current_frontier).alias("frontier"),
        )
    )


def compute_slot_moves(probes: DataFrame, current_frontier: int) -> DataFrame:
    """Return the frontier moves, allowing one per ten-minute slot based on that slot's probes.

    The probes are aggregated in parallel into one bitmap per slot and id range. A single pass then scans
    the bitmaps in time order and decodes only the one or two per slot that overlap the lookahead range.
    """
    offset = col("message_id") - current_frontier
    bitmaps = (
        _filter_live_probes_ahead(probes, current_frontier)
        .groupBy(
            period_index("probed_at", SLOT_DURATION).alias("slot"),
            bitmap_bucket_number(offset).alias("bucket"),
        )
        .agg(bitmap_construct_agg(bitmap_bit_position(offset)).alias("bits"))
        .select(
            "slot",
            ((col("bucket") - 1) * _IDS_PER_BITMAP + current_frontier + 1).alias(
                "first_id"
            ),
            "bits",
        )
    )

    def scan_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for moves in batched(_iter_slot_moves(rows, current_frontier), _MOVES_AT_ONCE):
            yield pa.record_batch(
                list(np.array(moves, np.int64).T),
                ["slot", "old_frontier", "new_frontier"],
            )

    sorted_bitmaps = bitmaps.repartition(1).sortWithinPartitions("slot", "first_id")
    return sorted_bitmaps.mapInArrow(
        scan_bitmaps, "slot long, old_frontier long, new_frontier long"
    ).selectExpr(
        f"timestamp_seconds(slot * {SLOT_DURATION.seconds}) AS slot_start",
        "old_frontier",
        "new_frontier",
    )


def catch_up_runs(path: DataFrame, current_frontier: int, last_id: int) -> DataFrame:
    """Return the frontier and stub id range of each catch-up run as the frontier follows ``path``.

    The log grows by ``STUBS_PER_RUN`` ids per run, capped by the frontier. Its last id is therefore a running
    minimum over full-rate projections from the initial position and from each run's frontier.
    """
    move_count, final_frontier = path.agg(
        count("*"), coalesce(F.max("frontier"), lit(current_frontier))
    ).first()
    cumulative_capacity = col("run_number") * STUBS_PER_RUN
    origin = least(
        greatest("frontier", lit(last_id)) - cumulative_capacity, lit(last_id)
    )
    runs = path.withColumns(
        {"origin": origin, "block": expr(f"run_number DIV {_MOVES_AT_ONCE}")}
    )
    block_minimums = runs.groupBy("block").agg(F.min("origin").alias("origin"))
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_runs = (
        Window.partitionBy("block")
        .orderBy("run_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_minimums = block_minimums.select(
        "block", F.min("origin").over(preceding_blocks).alias("carried")
    )
    running_min = least(F.min("origin").over(preceding_runs), "carried", lit(last_id))
    advancing_runs = runs.join(preceding_minimums, "block").select(
        "run_number", "frontier", running_min + cumulative_capacity - STUBS_PER_RUN + 1
    )

    log_end = (
        block_minimums.agg(least(F.min("origin"), lit(last_id))).first()[0]
        + move_count * STUBS_PER_RUN
    )
    backlog_runs = path.sparkSession.range(
        log_end + 1, final_frontier + 1, STUBS_PER_RUN
    ).selectExpr(
        f"{move_count + 1} + (id - {log_end + 1}) DIV {STUBS_PER_RUN}",
        str(final_frontier),
        "id",
    )
    has_stubs = col("first_stub") <= col("frontier")
    stub_columns = {
        "first_stub": when(has_stubs, col("first_stub")),
        "last_stub": when(
            has_stubs, least(col("first_stub") + (STUBS_PER_RUN - 1), "frontier")
        ),
    }
    return CATCH_UP_RUNS.conform(
        advancing_runs.union(backlog_runs)
        .toDF("run_number", "frontier", "first_stub")
        .withColumns(stub_columns)
    )


def _filter_live_probes_ahead(probes: DataFrame, frontier: int) -> DataFrame:
    return probes.filter(
        (col("status") == ACTIVE_MESSAGE_STATUS) & (col("message_id") > frontier)
    )


def _next_frontiers(frontiers: np.ndarray, live_ids: np.ndarray) -> np.ndarray:
    """Advance each frontier by one move. ``live_ids`` must be ascending and start at or below every frontier."""
    targets = frontiers
    for distance in BAND_DISTANCES:
        candidates = live_ids[np.searchsorted(live_ids, frontiers + 2 * distance) - 1]
        targets = np.where(candidates >= frontiers + distance, candidates, targets)
    return targets


def _iter_slot_moves(
    bitmaps: Iterable[tuple[int, int, bytes]], frontier: int
) -> Iterator[tuple[int, int, int]]:
    for slot, slot_bitmaps in groupby(bitmaps, itemgetter(0)):
        frontier_array = np.array([frontier])
        nearby_ids = [
            first_id
            + np.flatnonzero(
                np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
            )
            for _, first_id, bits in slot_bitmaps
            if frontier - _IDS_PER_BITMAP < first_id < frontier + MAX_LOOKAHEAD
        ]
        next_frontier = _next_frontiers(
            frontier_array, np.sort(np.concatenate([frontier_array, *nearby_ids]))
        ).item()
        if next_frontier != frontier:
            yield slot, frontier, next_frontier
        frontier = next_frontier


def _traverse_pointers(
    pointers: DataFrame, block_size: int, max_reachable: int, fan_in: int
) -> DataFrame:
    """Return each ``stop`` on the path from 0, with the number of moves needed to reach it as ``done``.

    The path can only enter a block within its first ``MAX_LOOKAHEAD`` ids. Pointer jumping links those ids to
    their block exits, and recursing on the result with larger blocks gives each block's entry point.
    """

    def group_by_block(df: DataFrame):
        return df.withColumn("block", expr(f"stop DIV {block_size}")).groupBy("block")

    def compress_paths(table: pa.Table) -> pa.Table:
        sources, targets, moves, next_index = _index_pointers(table)
        while (unresolved := np.flatnonzero(next_index >= 0)).size:
            successors = next_index[unresolved]
            targets[unresolved], moves[unresolved], next_index[unresolved] = (
                targets[successors],
                moves[unresolved] + moves[successors],
                next_index[successors],
            )
        return pa.table({"stop": sources, "goal": targets, "moves": moves}).filter(
            sources % block_size < MAX_LOOKAHEAD
        )

    if max_reachable < block_size:
        entries = pointers.sparkSession.range(1).selectExpr("id AS stop", "0L AS done")
    else:
        pointers = materialize(pointers)
        entries = _traverse_pointers(
            group_by_block(pointers).applyInArrow(compress_paths, _POINTER_SCHEMA),
            block_size * fan_in,
            max_reachable,
            fan_in,
        )
        entries = materialize(entries)
    return (
        group_by_block(pointers)
        .cogroup(group_by_block(entries))
        .applyInArrow(_traverse_block, "stop long, done long")
    )


def _traverse_block(pointers: pa.Table, entries: pa.Table) -> pa.Table:
    """Follow the path through one block from its entry point, returning no rows if it has none."""
    if not entries.num_rows:
        return entries.select(["stop", "done"])
    sources, _, moves, next_index = _index_pointers(pointers)
    path_indices = [np.searchsorted(sources, entries["stop"][0].as_py())]
    while next_index[path_indices[-1]] >= 0:
        path_indices.append(next_index[path_indices[-1]])
    cumulative_moves = (
        entries["done"][0].as_py()
        + np.cumsum(moves[path_indices])
        - moves[path_indices]
    )
    return pa.table({"stop": sources[path_indices], "done": cumulative_moves})


def _index_pointers(pointers: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a block's sorted pointer arrays and each target's index, -1 for a self-loop or a block exit."""
    pointers = pointers.sort_by("stop")
    sources, targets, moves = (
        pointers[name].to_numpy().copy() for name in ("stop", "goal", "moves")
    )
    return (
        sources,
        targets,
        moves,
        np.where(
            (targets != sources) & np.isin(targets, sources),
            np.searchsorted(sources, targets),
            -1,
        ),
    )
