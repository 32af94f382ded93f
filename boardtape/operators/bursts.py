"""Incremental sessionisation of each board's posts, used to detect bursts of rapid posting."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, unix_micros, when

from boardtape.functions.dates import period_index

MAX_SESSION_GAP = timedelta(minutes=30)
MIN_BURST_POSTS = 3


def build_posting_spans(
    posts: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Pre-aggregate posts into one span per board and time bucket of length ``max_gap``.

    Posts in the same bucket always belong to the same session, so nothing is lost, and the number of
    buckets bounds the row count of even the busiest board.
    """
    return (
        posts.groupBy(
            "board_code", period_index("message_date", max_gap).alias("period")
        )
        .agg(
            F.min("message_date").alias("first_post"),
            F.max("message_date").alias("last_post"),
            count("*").alias("posts"),
        )
        .drop("period")
    )


def assign_session_ids(
    spans: DataFrame, max_gap: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Add a per-board session id, ``run``, that increments after each gap longer than ``max_gap``."""
    board_window = Window.partitionBy("board_code").orderBy("first_post")
    previous_end = F.max("last_post").over(
        board_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_post") - unix_micros(previous_end)
    return (
        spans.withColumn("_opens", gap_micros > max_gap // timedelta(microseconds=1))
        .withColumn("run", count_if("_opens").over(board_window))
        .drop("_opens")
    )


def merge_session_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one row per board and session (``run``).

    A session's spans are consecutive in the sort order used to assign session ids. Running totals reuse that
    sort, whereas a groupBy would build a hash table with an entry for almost every span.
    """
    board_window = Window.partitionBy("board_code").orderBy("first_post")
    running_window = board_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_start, is_end = (
        col("run") != shift("run", 1, -1).over(board_window) for shift in (lag, lead)
    )
    running_aggregates = {
        "_began": F.max(when(col("_opens"), col("first_post"))).over(running_window),
        "last_post": F.max("last_post").over(running_window),
        "_posts_so_far": F.sum("posts").over(running_window),
    }
    return (
        spans.withColumns({"_opens": is_start, "_closes": is_end})
        .withColumns(running_aggregates)
        .filter("_closes")
        .withColumn(
            "posts",
            col("_posts_so_far") - lag("_posts_so_far", 1, 0).over(board_window),
        )
        .selectExpr("board_code", "_began AS first_post", "last_post", "posts")
    )


def filter_bursts(sessions: DataFrame, min_posts: int = MIN_BURST_POSTS) -> DataFrame:
    """Keep sessions with at least ``min_posts`` posts."""
    return sessions.filter(col("posts") >= min_posts)
