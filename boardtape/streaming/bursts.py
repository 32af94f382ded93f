"""Incrementally sessionize a stream of messages into posting runs (sessions of rapid posting)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from boardtape.operators.activity import filter_board_posts
from boardtape.operators.bursts import (
    MAX_SESSION_GAP,
    assign_session_ids,
    build_posting_spans,
    merge_session_spans,
)
from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import fits_broadcast
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import start_stream
from boardtape.tables import POSTING_RUNS, thirty_day_period_expr


def follow_posting_runs(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each board's posting sessions. Arbitrarily late messages can extend or merge them.

    Spark's session windows would send all of a board's posts to one task, and can update a closed
    session only by re-emitting every session. Here each batch rewrites only the affected partitions.
    """

    def update_sessions(batch_df: DataFrame) -> None:
        new_spans_df = materialize(build_posting_spans(batch_df))
        bounds_df = _compute_merge_bounds(new_spans_df).selectExpr(
            "explode(array(since, until)) AS last_post"
        )
        nearby_partitions = warehouse.partitions_of(POSTING_RUNS, bounds_df) or []
        # Sessions are partitioned by their last post, so one in a later partition can still overlap the batch.
        later_partitions = [
            part
            for part in warehouse.partitions(POSTING_RUNS) - set(nearby_partitions)
            if nearby_partitions and part > min(nearby_partitions)
        ]
        nearby_df = warehouse.read(POSTING_RUNS, nearby_partitions)
        later_df = warehouse.read(POSTING_RUNS, later_partitions)
        if fits_broadcast(new_spans_df) and not fits_broadcast(nearby_df):
            # A small batch can look up its affected sessions without shuffling the large partitions.
            affected_df = materialize(
                _sessionize_affected_spans(
                    nearby_df.unionByName(later_df), new_spans_df
                )
            )
            warehouse.merge(
                POSTING_RUNS,
                merge_session_spans(affected_df),
                superseded=affected_df.filter("NOT is_new"),
            )
        else:
            # Otherwise the lookup costs more than re-sessionizing the nearby partitions in one pass.
            cross_partition_df = (
                materialize(_find_cross_partition_runs(later_df, new_spans_df))
                if later_partitions
                else later_df
            )
            sessions_df = merge_session_spans(
                assign_session_ids(
                    union_batches(nearby_df, cross_partition_df, new_spans_df)
                )
            )
            warehouse.drop_partitions(POSTING_RUNS, nearby_partitions)
            warehouse.merge(POSTING_RUNS, sessions_df, superseded=cross_partition_df)

    posts_df = filter_board_posts(messages).select("board_code", "message_date")
    return start_stream(
        posts_df, warehouse, "follow_posting_runs", update_sessions, every
    )


def _compute_merge_bounds(spans_df: DataFrame) -> DataFrame:
    """Return the time range, ``since`` to ``until``, in which each span merges with a session on its board."""
    since = col("first_post") - MAX_SESSION_GAP
    until = col("last_post") + MAX_SESSION_GAP
    return spans_df.select("board_code", since.alias("since"), until.alias("until"))


def _sessionize_affected_spans(
    stored_df: DataFrame, new_spans_df: DataFrame
) -> DataFrame:
    """Return the new spans (``is_new``) and the stored sessions they merge with, with session IDs in ``run``."""
    bounds_df = (
        _compute_merge_bounds(new_spans_df)
        .groupBy("board_code")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    candidates_df = (
        stored_df.join(bounds_df, "board_code")
        .filter("last_post >= since AND first_post <= until")
        .select(*POSTING_RUNS.columns, lit(False).alias("is_new"))
    )
    spans_df = candidates_df.unionByName(new_spans_df.withColumn("is_new", lit(True)))
    has_new_posts = bool_or("is_new").over(Window.partitionBy("board_code", "run"))
    return (
        assign_session_ids(spans_df).withColumn("gains", has_new_posts).filter("gains")
    )


def _find_cross_partition_runs(
    stored_df: DataFrame, new_spans_df: DataFrame
) -> DataFrame:
    """Return the stored sessions that start before their own partition and merge with a new span."""
    cross_partition_df = stored_df.filter(
        f"{thirty_day_period_expr('first_post')} < {POSTING_RUNS.partition}"
    ).alias("run")
    join_condition = expr(
        "run.board_code = span.board_code AND last_post >= since AND first_post <= until"
    )
    return cross_partition_df.join(
        _compute_merge_bounds(new_spans_df).alias("span"), join_condition, "left_semi"
    )
