"""Jobs that load bars into the price history and maintain its forward averages."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from boardtape.functions.dates import to_utc_date
from boardtape.operators import prices, reverse_splits
from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import lookup, repartition_if_small, surrogate_row_id
from boardtape.operators.symbols import NUM_SHARDS, flag_unavailable, ticker_universe
from boardtape.sources.price_files import FIELD_TYPES, parse_price_files
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse, spans_many_partitions
from boardtape.tables import (
    ADJUSTED_BARS,
    BACKFILLED_TICKERS,
    CORPORATE_ACTIONS,
    FETCH_FAILURES,
    OPEN_DELIVERY,
    PRICE_FEED,
    PRICE_FILES,
    PRICE_HISTORY,
    REJECTED_PRICE_LINES,
    STAGED_BARS,
    SYMBOLS,
)

# Unset before the initial load, and False between a backfill and the next load.
_AVERAGES_CURRENT_KEY = "price_averages_current"
_DELIVERY_DAY_KEY = "price_delivery_day"


def refresh_price_history(warehouse: Warehouse, run_time: datetime) -> None:
    """Load the price feed, then exclude tickers with a failed fetch from future loads."""
    with warehouse.step():
        load_feed(warehouse, warehouse.read(PRICE_FEED), to_utc_date(run_time))
        flag_unavailable_tickers(warehouse)


def load_feed(warehouse: Warehouse, feed: DataFrame, run_date: date) -> None:
    """Add the feed's new bars to the price history and update the averages."""
    with warehouse.step():
        _add_bars(warehouse, _get_fresh_bars(warehouse, feed, run_date))


def load_delivery_part(
    warehouse: Warehouse, batch: DataFrame, fetch_date: date
) -> None:
    """Load one batch of a daily delivery; loading all its batches in any order equals a single load.

    Every batch is filtered against the per-ticker watermarks from before the delivery began. If two
    batches contain a bar with the same key, the greater bar is kept. A late-arriving batch from an older
    delivery is loaded independently.
    """
    with warehouse.step():
        open_delivery_date = date.fromisoformat(
            warehouse.marks.get(_DELIVERY_DAY_KEY, date.min.isoformat())
        )
        if fetch_date < open_delivery_date:
            load_feed(warehouse, batch, fetch_date)
            return
        if fetch_date > open_delivery_date:
            warehouse.clear(OPEN_DELIVERY)
            warehouse.marks[_DELIVERY_DAY_KEY] = fetch_date.isoformat()
        tickers = batch.select("ticker").distinct()
        seen_tickers = warehouse.read(OPEN_DELIVERY)
        watermarks = prices.compute_date_ranges(
            warehouse.read(PRICE_HISTORY)
        ).selectExpr("ticker", "latest_date AS date")
        warehouse.append(
            OPEN_DELIVERY,
            tickers.join(seen_tickers, "ticker", "left_anti").join(
                watermarks, "ticker", "left"
            ),
        )
        universe = ticker_universe(warehouse.read(SYMBOLS))
        new_bars = prices.select_incremental_bars(
            batch, warehouse.read(OPEN_DELIVERY), universe, fetch_date
        )
        _add_bars(
            warehouse, new_bars, tickers.join(seen_tickers, "ticker", "left_semi")
        )


def averages_are_current(warehouse: Warehouse) -> bool:
    """Return whether the stored history has one bar per ticker and date, each with up-to-date averages."""
    return bool(warehouse.marks.get(_AVERAGES_CURRENT_KEY))


def update_averages(warehouse: Warehouse) -> None:
    """Recompute the derived columns if no load has run yet, or none has run since the last backfill."""
    if not averages_are_current(warehouse):
        with warehouse.step():
            _add_bars(warehouse, PRICE_FEED.frame(warehouse.spark).drop("fetched_at"))


def apply_price_upserts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Upsert each ticker's new bars and the ten preceding bars, leaving all other rows unchanged."""
    with warehouse.step():
        existing_bars = prices.build_daily_bars(warehouse.read(PRICE_HISTORY))
        new_bars = _get_fresh_bars(
            warehouse, warehouse.read(PRICE_FEED), to_utc_date(run_time)
        )
        return _merge_upserts(
            warehouse,
            prices.compute_price_upserts(existing_bars, prices.bar_metrics(new_bars)),
        )


def flag_unavailable_tickers(warehouse: Warehouse) -> DataFrame:
    """Flag tickers with a failed fetch as having no price data."""
    with warehouse.step():
        boards = warehouse.read(SYMBOLS)
        failures = warehouse.read(FETCH_FAILURES)
        return warehouse.replace(SYMBOLS, flag_unavailable(boards, failures))


def stage_feed_shards(
    warehouse: Warehouse, shards: Collection[int] = range(NUM_SHARDS)
) -> None:
    """Overwrite the staged bars of the given shards in a single pass, leaving other shards unchanged."""
    with warehouse.step():
        universe = ticker_universe(warehouse.read(SYMBOLS)).filter(
            col("shard").isin(*shards)
        )
        feed = prices.bar_metrics(prices.nan_to_null(warehouse.read(PRICE_FEED)))
        warehouse.replace(
            STAGED_BARS,
            lookup(feed, universe, ["ticker"], surrogate_row_id(feed)),
            shards,
        )


def read_price_files(warehouse: Warehouse, files: DataFrame | None = None) -> DataFrame:
    """Parse the given or stored price files, quarantine invalid lines, and return the valid bars."""
    with warehouse.step():
        lines = parse_price_files(
            repartition_if_small(files or warehouse.read(PRICE_FILES), "file_id")
        )
        lines = materialize(lines.withColumn("line", expr("IF(valid, NULL, line)")))
        warehouse.append_unseen(REJECTED_PRICE_LINES, lines.filter("NOT valid"))
    return lines.filter("valid").select("file_id", "ticker", *FIELD_TYPES)


def backfill_price_files(
    warehouse: Warehouse, files: DataFrame | None = None
) -> DataFrame:
    """Append downloaded bars for dates missing from the history; the next load computes their averages."""
    with warehouse.step():
        candidate_bars = prices.exclude_stored_bars(
            read_price_files(warehouse, files), warehouse.read(PRICE_HISTORY)
        )
        missing_bars = prices.bar_metrics(
            prices.drop_exact_duplicate_bars(candidate_bars)
        )
        appended_bars = warehouse.append(
            PRICE_HISTORY, missing_bars.withColumn("averaged", lit(False))
        )
        if _AVERAGES_CURRENT_KEY in warehouse.marks:
            warehouse.append(
                BACKFILLED_TICKERS, appended_bars.select("ticker").distinct()
            )
            warehouse.marks[_AVERAGES_CURRENT_KEY] = False
    return appended_bars.select(*missing_bars.columns)


def adjust_reverse_splits(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Rebuild the split-adjusted bars table from the unadjusted history, which is left unchanged."""
    with warehouse.step():
        bars = prices.build_daily_bars(warehouse.read(PRICE_HISTORY))
        splits = reverse_splits.get_confirmed_splits(
            warehouse.read(CORPORATE_ACTIONS), to_utc_date(run_time)
        )
        return warehouse.replace(
            ADJUSTED_BARS, reverse_splits.adjust_bars(bars, splits)
        )


def _get_fresh_bars(warehouse: Warehouse, feed: DataFrame, run_date: date) -> DataFrame:
    universe = ticker_universe(warehouse.read(SYMBOLS))
    return prices.select_incremental_bars(
        feed, warehouse.read(PRICE_HISTORY), universe, run_date
    )


def _add_bars(
    warehouse: Warehouse, new_bars: DataFrame, *tickers_to_recompute: DataFrame
) -> None:
    """Add bars to the history. The initial load computes every row; later loads rewrite only changed months."""
    history = warehouse.read(PRICE_HISTORY)
    if _AVERAGES_CURRENT_KEY in warehouse.marks:
        tickers = union_batches(
            warehouse.read(BACKFILLED_TICKERS), *tickers_to_recompute
        )
        _merge_upserts(
            warehouse, prices.recompute_affected_bars(history, new_bars, tickers)
        )
        warehouse.clear(BACKFILLED_TICKERS)
    else:
        new_bars = materialize(new_bars)
        should_repartition = spans_many_partitions(
            PRICE_HISTORY, union_batches(history, new_bars)
        )
        warehouse.replace(
            PRICE_HISTORY,
            _flag_averaged(prices.build_history_with_averages(history, new_bars)),
            gather=should_repartition,
        )
    warehouse.marks[_AVERAGES_CURRENT_KEY] = True


def _merge_upserts(warehouse: Warehouse, upserts: DataFrame) -> DataFrame:
    upserts = materialize(upserts)
    warehouse.merge(
        PRICE_HISTORY, _flag_averaged(upserts), upserts.filter("action = 'update'")
    )
    return upserts


def _flag_averaged(bars: DataFrame) -> DataFrame:
    return bars.withColumn("averaged", col("one_wk_avg").isNotNull())
