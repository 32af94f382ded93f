"""Build and update the daily table: sentiment, rank, prices and target per ticker and trading day."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, struct, trunc, when

from boardtape.functions.dates import utc_date
from boardtape.functions.numbers import differs_beyond_tolerance
from boardtape.operators import prices, sentiment
from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import lookup
from boardtape.operators.prices import (
    FORWARD_AVERAGE_COLUMNS,
    BAR_METRIC_COLUMNS,
    TICKER_DATE_KEY,
)
from boardtape.operators.target import (
    add_target,
    compute_eligible_targets,
    label_bars,
    add_first_date,
)

SENTIMENT_COLUMNS = [*sentiment.SCORE_COLUMNS, "posts", "daily_ranking"]
PRICE_COLUMNS = [*BAR_METRIC_COLUMNS, *FORWARD_AVERAGE_COLUMNS, "target"]

FEATURE_VIEW = "daily_features"
TARGET_VIEW = "daily_targets"


def join_daily_sentiment(bars: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Left-join sentiment onto bars that are unique by ticker and date. Days without posts score 0 and have no rank.

    The inputs are unioned and sorted per ticker, so each bar reads its sentiment from the preceding row. Unlike
    a join on ticker and date, this leaves the data partitioned by ticker for downstream window functions.
    """
    bar_columns = [name for name in bars.columns if name not in TICKER_DATE_KEY]
    window = Window.partitionBy("ticker").orderBy("date", "_is_bar")
    is_same_day = lag("date").over(window) == col("date")
    sentiment_exprs = {
        name: when(is_same_day, lag(name).over(window))
        for name in daily_sentiment.columns
        if name not in TICKER_DATE_KEY
    }
    return (
        union_batches(
            bars.withColumn("_is_bar", lit(True)),
            sentiment.drop_null_keys(daily_sentiment),
        )
        .withColumns(sentiment_exprs)
        .filter("_is_bar")
        .fillna(0, [*sentiment.SCORE_COLUMNS, "posts"])
        .select(*daily_sentiment.columns, *bar_columns)
    )


def build_bar_features(
    history: DataFrame, messages: DataFrame, symbols: DataFrame, ranked: bool = True
) -> DataFrame:
    """Build the model features for each ticker and trading day.

    Ranks are computed before joining to the bars, so tickers without a bar still count in the ranking.
    """
    bars = prices.build_daily_bars(history).select(
        *TICKER_DATE_KEY, *BAR_METRIC_COLUMNS
    )
    daily_sentiment = sentiment.daily_sentiment(messages, symbols)
    return join_daily_sentiment(
        bars, sentiment.daily_ranking(daily_sentiment) if ranked else daily_sentiment
    )


def daily_rows(
    history: DataFrame, messages: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Build the daily table without its row ids."""
    return label_bars(build_bar_features(history, messages, symbols)).drop("first_date")


def build_daily_rows_from_averages(
    averaged_history: DataFrame, messages: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Like ``daily_rows``, for a history with one bar per day and current averages, shuffling it only once.

    The averages would make up half of that shuffle, so they are dropped and recomputed from the metrics after it.
    """
    bars = averaged_history.filter("ticker IS NOT NULL").select(
        *TICKER_DATE_KEY, *BAR_METRIC_COLUMNS
    )
    features = join_daily_sentiment(
        bars, sentiment.daily_ranking(sentiment.daily_sentiment(messages, symbols))
    )
    return label_bars(features).drop("first_date")


def register_feature_view(
    history: DataFrame, messages: DataFrame, symbols: DataFrame
) -> None:
    """Create or replace the temporary view of daily features and forward averages."""
    features = prices.add_forward_averages(
        build_bar_features(history, messages, symbols)
    )
    features.createOrReplaceTempView(FEATURE_VIEW)


def register_target_view(history: DataFrame) -> None:
    """Create or replace the temporary view of targets for eligible days."""
    compute_eligible_targets(prices.build_daily_bars(history)).createOrReplaceTempView(
        TARGET_VIEW
    )


def series_ends(df: DataFrame, greatest: Sequence[str] = ()) -> DataFrame:
    """Return each ticker's ``first_date``, ``latest_date``, ``tail_date`` and maximum of each ``greatest`` column.

    ``tail_date`` is the ticker's first date in the month where its last ten bars begin. Stored rows are read by
    month, so a single pass that counts bars per ticker and month is enough to locate them later.
    """
    monthly_ranges = prices.compute_date_ranges(
        df, trunc("date", "month").alias("date"), greatest=greatest
    )
    # Use the same ordering as ``get_tail_bars`` so that both windows share one sort.
    latest_first_window = Window.partitionBy("ticker").orderBy(desc("date"))
    full_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ticker_aggregates = {
        name: F.max(name).over(full_window) for name in ("latest_date", *greatest)
    }
    ticker_aggregates["first_date"] = F.min("first_date").over(full_window)
    monthly_ranges = (
        monthly_ranges.filter("ticker IS NOT NULL")
        .withColumn("tail_date", col("first_date"))
        .withColumns(ticker_aggregates)
    )
    tail_months = prices.get_tail_bars(monthly_ranges, counted_by="bars")
    return tail_months.groupBy("ticker", *ticker_aggregates).agg(
        F.min("tail_date").alias("tail_date")
    )


def get_bars_after_bounds(history: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the daily bars after each ticker's ``latest_date``, and all bars of tickers missing from ``bounds``."""
    history_with_bounds = lookup(history, bounds, ["ticker"], "date", "left")
    return prices.build_daily_bars(
        history_with_bounds.filter("latest_date IS NULL OR date > latest_date")
    )


def extend_price_series(
    stored: DataFrame, new_bars: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Compute the price columns and ``first_date`` for ``new_bars`` and the ten stored bars that precede them."""
    columns = [*TICKER_DATE_KEY, *BAR_METRIC_COLUMNS]
    upserts = prices.compute_price_upserts(
        stored.select(*columns), new_bars.select(*columns)
    )
    first_date = coalesce("first_date", F.min("date").over(prices.ticker_window()))
    labelled = add_target(
        upserts.join(bounds, "ticker", "left").withColumn("first_date", first_date)
    )
    return labelled.select(*TICKER_DATE_KEY, *PRICE_COLUMNS, "first_date")


def get_days_to_rank(
    new_bars: DataFrame, messages: DataFrame, since: datetime
) -> list[date]:
    """Return the dates of the new bars and the posting dates of messages fetched at or after ``since``."""
    new_messages = messages.filter(col("updated_date") >= lit(since))
    dates = union_batches(
        new_bars.select("date"),
        new_messages.select(utc_date("message_date").alias("date")),
    )
    return [row.date for row in dates.dropna().distinct().collect()]


def build_daily_upserts(
    stored: DataFrame,
    price_updates: DataFrame,
    messages: DataFrame,
    symbols: DataFrame,
    days: list[date],
) -> DataFrame:
    """Return the upserts for the stored daily table: changed rows, plus new rows with a null ``idx``.

    Prices come from ``price_updates``. Sentiment is recomputed only for ``days``, but for all tickers on
    those days, since one late-arriving post can change every other ticker's rank.
    """
    daily_sentiment = sentiment.daily_ranking(
        sentiment.daily_sentiment(_filter_by_post_date(messages, days), symbols)
    )
    old_rows = stored.select(*TICKER_DATE_KEY, struct("*").alias("old"))
    new_prices = price_updates.select(
        *TICKER_DATE_KEY, struct(*PRICE_COLUMNS).alias("new")
    )
    joined = old_rows.join(new_prices, TICKER_DATE_KEY, "full").withColumn(
        "ranked", col("date").isin(days)
    )
    is_unchanged = " AND ".join(
        f"{name} <=> old.{name}" for name in SENTIMENT_COLUMNS + PRICE_COLUMNS
    )
    return (
        join_daily_sentiment(
            joined.filter("ranked OR new IS NOT NULL"), daily_sentiment
        )
        .selectExpr(
            *TICKER_DATE_KEY,
            "old",
            *(
                f"IF(ranked, {name}, old.{name}) AS {name}"
                for name in SENTIMENT_COLUMNS
            ),
            *(
                f"IF(new IS NULL, old.{name}, new.{name}) AS {name}"
                for name in PRICE_COLUMNS
            ),
        )
        .filter(f"NOT ({is_unchanged})")
        .select("old.idx", *TICKER_DATE_KEY, *SENTIMENT_COLUMNS, *PRICE_COLUMNS)
    )


def diff_daily_tables(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the rows inserted in ``new`` and those whose posts, rank, polarity or target differ from ``old``."""
    tracked_columns = {
        "posts": "posts",
        "ranking": "daily_ranking",
        "polarity": "sentiment_polarity",
        "target": "target",
    }

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renamed = (
            f"{column} AS {prefix}_{name}" for name, column in tracked_columns.items()
        )
        return df.selectExpr(*TICKER_DATE_KEY, *renamed)

    change_flags = [
        differs_beyond_tolerance(col(f"old_{name}"), col(f"new_{name}"), tolerance)
        for name in tracked_columns
    ]
    return (
        prefix_columns(new, "new")
        .join(prefix_columns(old, "old"), TICKER_DATE_KEY, "left")
        .filter(F.greatest(*change_flags))
        .selectExpr(
            *TICKER_DATE_KEY,
            "IF(old_posts IS NULL, 'insert', 'update') AS action",
            *(
                f"{prefix}_{name}"
                for name in tracked_columns
                for prefix in ("old", "new")
            ),
        )
    )


def _filter_by_post_date(messages: DataFrame, days: list[date]) -> DataFrame:
    if not days:
        return messages.limit(0)
    # The timestamp lower bound is pushed down for file skipping; the filter on the derived date cannot be.
    min_timestamp = datetime.combine(min(days), time(), UTC)
    posted_at = col("message_date")
    return messages.filter(
        (posted_at >= lit(min_timestamp)) & utc_date(posted_at).isin(days)
    )
