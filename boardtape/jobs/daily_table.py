"""Jobs that write the daily table and the training set derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from boardtape.functions.dates import to_utc_date
from boardtape.jobs.prices import averages_are_current
from boardtape.models.inputs import with_features
from boardtape.models.least_squares import LinearModel
from boardtape.operators import daily_table
from boardtape.operators.keyed import assign_ids, get_max_id
from boardtape.operators.prices import TICKER_DATE_KEY
from boardtape.operators.splits import select_labelled_rows, add_split_flags
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse, spans_many_partitions
from boardtape.tables import (
    BASELINE_MODEL,
    BOARD_DATE,
    COMBINED_DATA,
    DAILY_SCORES,
    DAILY_SOURCES,
    PRICE_HISTORY,
    SERIES_ENDS,
)

# Version of the source tables used by the last full rebuild of the daily table.
_SOURCE_VERSIONS_KEY = "board_date_sources"
# Initialized, along with SERIES_ENDS, by the first incremental update after a rebuild.
_MAX_IDX_KEY = "board_date_highest_idx"


def build_board_date(
    warehouse: Warehouse, known_before: datetime | None = None
) -> DataFrame:
    """Fully rebuild the daily table, optionally as of the point in time ``known_before``."""
    with warehouse.step():
        history, messages, symbols = map(warehouse.read, DAILY_SOURCES)
        if known_before:
            fetched_at = col("updated_date")
            history = history.filter(col("date") < lit(to_utc_date(known_before)))
            messages = messages.filter(
                fetched_at.isNull() | (fetched_at < lit(known_before))
            )
        if averages_are_current(warehouse) and not known_before:
            daily_rows = daily_table.build_daily_rows_from_averages(
                warehouse.read(PRICE_HISTORY), messages, symbols
            )
        else:
            daily_rows = daily_table.daily_rows(history, messages, symbols)
        warehouse.marks[_SOURCE_VERSIONS_KEY] = (
            "" if known_before else warehouse.version(*DAILY_SOURCES)
        )
        warehouse.marks.pop(_MAX_IDX_KEY, None)
        rows_with_ids = assign_ids(daily_rows, "idx", TICKER_DATE_KEY)
        return warehouse.replace(
            BOARD_DATE, rows_with_ids, gather=spans_many_partitions(BOARD_DATE, history)
        )


def board_date_is_current(warehouse: Warehouse) -> bool:
    """Return whether the stored daily table was fully built from the current source versions."""
    return _SOURCE_VERSIONS_KEY in warehouse.marks and warehouse.marks[
        _SOURCE_VERSIONS_KEY
    ] == warehouse.version(*DAILY_SOURCES)


def get_current_daily_rows(warehouse: Warehouse) -> DataFrame:
    """Return the daily table without row ids, recomputing it if the stored table is stale."""
    if board_date_is_current(warehouse):
        return warehouse.read(BOARD_DATE).drop("idx")
    return daily_table.daily_rows(*map(warehouse.read, DAILY_SOURCES))


def update_board_date(warehouse: Warehouse, since: datetime) -> None:
    """Incrementally upsert new bars, and messages fetched from ``since`` onward, into the daily table.

    Only the affected monthly partitions are read, and existing rows keep their ``idx``. Backfilled bars
    and changes to a board's ticker are not detected; they require a full rebuild with ``build_board_date``.
    """
    with warehouse.step():
        if _MAX_IDX_KEY not in warehouse.marks:
            initial_bounds = materialize(
                daily_table.series_ends(warehouse.read(BOARD_DATE), greatest=["idx"])
            )
            warehouse.replace(SERIES_ENDS, initial_bounds)
            warehouse.marks[_MAX_IDX_KEY] = get_max_id(initial_bounds, "idx")
        history, messages, symbols, bounds = map(
            warehouse.read, (*DAILY_SOURCES, SERIES_ENDS)
        )
        new_bars = materialize(daily_table.get_bars_after_bounds(history, bounds))
        tail_months_expr = "explode(sequence(trunc(tail_date, 'month'), latest_date, INTERVAL 1 MONTH)) AS date"
        tail_months = bounds.join(new_bars, "ticker", "left_semi").selectExpr(
            tail_months_expr
        )
        repriced = materialize(
            daily_table.extend_price_series(
                warehouse.read_around(BOARD_DATE, tail_months), new_bars, bounds
            )
        )

        rank_dates = daily_table.get_days_to_rank(new_bars, messages, since)
        rank_dates_df = warehouse.spark.range(1).select(
            explode(lit(rank_dates).cast("array<date>")).alias("date")
        )
        existing = warehouse.read_around(
            BOARD_DATE, repriced.select("date").union(rank_dates_df)
        )
        upserts = materialize(
            daily_table.build_daily_upserts(
                existing, repriced, messages, symbols, rank_dates
            )
        )
        updates = upserts.filter("idx IS NOT NULL")
        inserts = upserts.filter("idx IS NULL").drop("idx")
        inserts_with_ids = materialize(
            assign_ids(
                inserts, "idx", TICKER_DATE_KEY, above=warehouse.marks[_MAX_IDX_KEY]
            )
        )
        warehouse.merge(
            BOARD_DATE, updates.unionByName(inserts_with_ids), superseded=updates
        )

        # The repriced rows cover only the tail of each series, but carry the full series' start date.
        new_bounds = daily_table.series_ends(
            repriced.withColumnRenamed("first_date", "began"), greatest=["began"]
        )
        updated_tickers = new_bars.select("ticker").distinct()
        warehouse.merge(
            SERIES_ENDS,
            new_bounds.withColumn("first_date", col("began")),
            superseded=updated_tickers,
        )
        warehouse.marks[_MAX_IDX_KEY] = max(
            warehouse.marks[_MAX_IDX_KEY], get_max_id(inserts_with_ids, "idx")
        )


def build_training_set(warehouse: Warehouse) -> DataFrame:
    """Overwrite the training set and return its rows, plus the ticker and date columns that are not stored."""
    with warehouse.step():
        examples = add_split_flags(
            select_labelled_rows(warehouse.read(BOARD_DATE), "idx")
        )
        warehouse.replace(COMBINED_DATA, examples)
    return examples


def score_stored_days(warehouse: Warehouse) -> DataFrame:
    """Score every priced row of the daily table with the stored baseline, and overwrite the daily scores."""
    with warehouse.step():
        if missing_tables := [
            table.name
            for table in (BOARD_DATE, BASELINE_MODEL)
            if not warehouse.holds(table)
        ]:
            raise ValueError(
                f"nothing to score with: the warehouse lacks {' and '.join(missing_tables)}"
            )
        model = LinearModel.from_frame(warehouse.read(BASELINE_MODEL))
        priced_rows = (
            warehouse.read(BOARD_DATE)
            .filter("ohlc > 0")
            .filter(lit(model.train_rows > 0))
        )
        scores = with_features(priced_rows).withColumn("score", model.prediction())
        # No repartition is needed: each file of the daily table already holds a single month.
        return warehouse.replace(DAILY_SCORES, scores, gather=False)
