"""Point-in-time classification of web captures against blocklists and allowlists, using only DataFrame operations.

Domain ownership changes, so the current list says little about a page fetched years ago. Each list is
therefore a changelog of timestamped entries with these columns:

- ``list_name``: the list the entry belongs to; each list has its own history.
- ``pattern``: a domain, which also matches its subdomains, and an optional path, which also matches its subpaths.
- ``action``: ``block``, ``allow``, or ``remove`` to delete the pattern from the list.
- ``listed_at`` and ``expires_at``: when the entry takes effect and when it expires; null means unbounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    expr,
    isnull,
    last,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    try_url_decode,
)

from boardtape.llm.identity import temp_column_name
from boardtape.operators.layout import lookup
from boardtape.operators.ordered import (
    BLOCK_COLUMN,
    range_partition_into_blocks,
    with_adjacent_row,
)
from boardtape.sources.scratch import materialize

# In ascending priority, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#\\@]*+@)*+"
    r"(\[[0-9A-Fa-f:.]++\]|[\p{L}\p{M}\p{N}._-]++)(?::\d*+)?+(?=[/?#\\]|$)([^?#]*+)"
)
_RULE_KEY = ["rule", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the non-overlapping block and allow intervals for each ``list_name`` and ``rule``.

    A rule is a normalised pattern. Intervals are half-open, ``[valid_from, valid_to)``, and end at the
    next entry or on expiry; a null bound is unbounded. Entries with an invalid pattern or action are
    ignored, a null list name is treated as an empty string, and duplicate entries count once.
    """
    parsed = _with_url_parts(
        entries.select("list_name", "pattern", "action", "listed_at", "expires_at"),
        "pattern",
    )
    expiry = col("expires_at").cast("timestamp")
    priority = array_position(lit(ACTIONS), col("action"))
    entry = struct(priority, isnull(expiry), expiry.alias("expires_at"), "action")
    changes = (
        parsed.filter(col("action").isin(ACTIONS) & (size("labels") > 0))
        .groupBy(
            _format_rule("labels", "segments").alias("rule"),
            coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
            size("labels").alias("label_count"),
            size("segments").alias("depth"),
            col("listed_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    blocks = range_partition_into_blocks(changes, *_RULE_KEY, "valid_from")
    return (
        with_adjacent_row(
            blocks, _RULE_KEY, ["valid_from"], ["valid_from"], following=True
        )
        .withColumn("valid_to", least("neighbour.valid_from", "entry.expires_at"))
        .select(
            *_RULE_KEY, "label_count", "depth", "entry.action", "valid_from", "valid_to"
        )
        .filter("action != 'remove' AND coalesce(valid_from < valid_to, true)")
    )


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "capture_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return each capture's id, URL, fetch time and ``verdict``, with the matching rule and its validity interval.

    Among the rules active at fetch time, the longest domain takes precedence, then the longest path; ties
    go to ``block``, then to the list name that sorts last. The verdict is ``invalid`` for a null, empty or
    unparseable URL, ``undated`` for a valid URL with a null time, and otherwise ``blocked``, ``allowed``
    or ``unlisted``. Scheme, user info, port, query and host case are ignored, and paths of any length are
    compared by whole, percent-decoded segments.

    Rows are deduplicated on id, URL and time, with a null id treated like any other value. Other columns
    are ignored. With no entries, every valid, dated capture is unlisted; with no captures, the result is empty.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_labels, max_depth = intervals.agg(F.max("label_count"), F.max("depth")).first()
    distinct_captures = captures.select(
        _capture_struct(id_column, url_column, time_column).alias("capture")
    ).distinct()
    parsed = materialize(_with_url_parts(distinct_captures, "capture.url"))

    # Explode each capture into every rule that could match it, capped at the longest domain and path in the lists.
    candidates = (
        parsed.filter("size(labels) > 0 AND capture.at IS NOT NULL")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels or 1}))) AS tail"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_depth or 0}))) AS head",
        )
        .select(
            "capture",
            _format_rule(
                "slice(labels, -tail, tail)", "slice(segments, 1, head)"
            ).alias("rule"),
        )
    )
    listed = lookup(
        candidates,
        materialize(intervals.select(*_RULE_KEY).distinct()),
        ["rule"],
        "capture",
    )
    match_fields = (
        "period.label_count",
        "period.depth",
        "period.action",
        "list_name",
        "rule",
        "period",
    )
    matches = _join_active_intervals(listed, intervals).select(
        "capture", struct(*match_fields).alias("match")
    )

    all_captures = parsed.selectExpr("capture", "size(labels) > 0 AS readable")
    with_best_match = all_captures.join(
        matches.groupBy("capture").agg(F.max("match").alias("match")), "capture", "left"
    )
    verdict = expr(
        "CASE WHEN NOT readable THEN 'invalid' WHEN capture.at IS NULL THEN 'undated' "
        "WHEN match.action = 'block' THEN 'blocked' WHEN match.action = 'allow' THEN 'allowed' "
        "ELSE 'unlisted' END"
    )
    return with_best_match.select(
        col("capture.id").alias(id_column),
        col("capture.url").alias(url_column),
        col("capture.at").alias(time_column),
        verdict.alias("verdict"),
        "match.list_name",
        "match.rule",
        "match.period.valid_from",
        "match.period.valid_to",
    )


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "capture_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Drop the rows that ``classify_captures`` marks as blocked, preserving duplicates and all columns."""
    join_key = temp_column_name("capture")
    capture = _capture_struct(id_column, url_column, time_column)
    verdicts = classify_captures(captures, entries, id_column, url_column, time_column)
    blocked = materialize(
        verdicts.filter("verdict = 'blocked'").select(capture.alias(join_key))
    )
    return (
        captures.withColumn(join_key, capture)
        .join(blocked, join_key, "left_anti")
        .drop(join_key)
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the latest ``period`` of its rule, keeping it only if that period is still active.

    Intervals and candidates are sorted into one timeline per rule and range-partitioned into evenly sized
    blocks. This spreads a skewed domain across many tasks. The last period from preceding blocks is
    carried forward into each block.
    """
    period = struct("valid_from", "valid_to", "action", "label_count", "depth")
    interval_starts = intervals.select(
        *_RULE_KEY, col("valid_from").alias("at"), period.alias("period")
    )
    timeline = interval_starts.unionByName(
        candidates.withColumn("at", col("capture.at")), allowMissingColumns=True
    )
    # Nulls sort first, so an interval row precedes any captures with the same timestamp as its start.
    blocks = range_partition_into_blocks(timeline, *_RULE_KEY, "at", "capture")
    preceding_blocks = (
        Window.partitionBy(*_RULE_KEY)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_periods = (
        blocks.groupBy(*_RULE_KEY, BLOCK_COLUMN)
        .agg(F.max("period").alias("latest"))
        .select(
            *_RULE_KEY,
            BLOCK_COLUMN,
            F.max("latest").over(preceding_blocks).alias("inherited"),
        )
    )
    running_window = (
        Window.partitionBy(*_RULE_KEY, BLOCK_COLUMN)
        .orderBy("at", "capture")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(carried_periods, [*_RULE_KEY, BLOCK_COLUMN])
        .withColumn(
            "period",
            coalesce(
                last("period", ignorenulls=True).over(running_window), "inherited"
            ),
        )
        .filter(
            "capture IS NOT NULL AND period IS NOT NULL AND coalesce(at < period.valid_to, true)"
        )
    )


def _capture_struct(id_column: str, url_column: str, time_column: str) -> Column:
    return struct(
        col(id_column).alias("id"),
        col(url_column).cast("string").alias("url"),
        col(time_column).cast("timestamp").alias("at"),
    )


def _with_url_parts(df: DataFrame, url_column: str) -> DataFrame:
    """Add the host's ``labels`` and the path's ``segments``; both are empty for an unparseable URL."""
    url = btrim(coalesce(col(url_column).cast("string"), lit("")), lit(" \t\r\n"))
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return df.withColumns(
        {
            "labels": array_remove(split(lower(host), r"\."), ""),
            "segments": array_remove(split(decoded_path, r"[/\\]"), ""),
        }
    )


def _format_rule(labels_expr: str, segments_expr: str) -> Column:
    return expr(f"concat_ws('/', concat_ws('.', {labels_expr}), {segments_expr})")
