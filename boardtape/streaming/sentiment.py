"""Posts and sentiment per ticker, kept current from a stream of messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from boardtape.functions.dates import DAY, utc_date
from boardtape.operators import sentiment
from boardtape.operators.prices import TICKER_DATE_KEY
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import start_stream
from boardtape.tables import (
    CLOSED_DAYS,
    DAILY_SENTIMENT,
    LATE_MESSAGES,
    OPEN_DAYS,
    SLIDING_BUZZ,
    SYMBOLS,
)

_FETCH_WATERMARK_KEY = "closed_days_fetch_clock"


def aggregate_windowed_sentiment(
    messages: DataFrame, symbols: DataFrame, window: Column, lateness: str | None
) -> DataFrame:
    """A running aggregate of posts and mean scores per ticker and ``window`` of posting time.

    With a ``lateness``, older windows leave the state and their stragglers are dropped. Without
    one every message counts, and the state keeps one small row per ticker and window.
    """
    dated = messages.filter("message_date IS NOT NULL")
    if lateness:
        dated = dated.withWatermark("message_date", lateness)
    return (
        sentiment.join_messages_to_tickers(dated, symbols)
        .groupBy("ticker", window)
        .agg(
            *(avg(name).alias(name) for name in sentiment.SCORE_COLUMNS),
            count("*").alias("posts")
        )
    )


def follow_daily_sentiment(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Keep the stored daily sentiment current, ranking and rewriting just the days that a batch touches."""

    def store(updated: DataFrame) -> None:
        days = warehouse.partitions_of(DAILY_SENTIMENT, updated)
        stored = warehouse.read(DAILY_SENTIMENT, days)
        same_row = stored["ticker"].eqNullSafe(updated["ticker"]) & (
            stored["date"] == updated["date"]
        )
        rivals = stored.join(updated, same_row, "left_anti").drop("daily_ranking")
        warehouse.replace(
            DAILY_SENTIMENT, sentiment.daily_ranking(rivals.unionByName(updated)), days
        )

    by_day = F.window("message_date", "1 day")
    totals = aggregate_windowed_sentiment(
        messages, warehouse.read(SYMBOLS), by_day, lateness
    )
    daily = totals.withColumn("date", utc_date("window.start")).drop("window")
    return start_stream(
        daily, warehouse, "follow_daily_sentiment", store, every, aggregated=True
    )


def follow_buzz(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: str | None = None,
    min_posts: int = 5,
) -> StreamingQuery:
    """Store the tickers with at least ``min_posts`` in 24-hour periods that start every 6 hours."""
    periods = F.window("message_date", "24 hours", "6 hours")
    resolved = warehouse.read(SYMBOLS).filter("ticker IS NOT NULL")
    buzz = (
        aggregate_windowed_sentiment(messages, resolved, periods, lateness)
        .filter(col("posts") >= min_posts)
        .selectExpr(
            "ticker", "window.start AS period_start", "posts", "sentiment_polarity"
        )
    )

    def store(updated: DataFrame) -> None:
        warehouse.merge(SLIDING_BUZZ, updated)

    return start_stream(buzz, warehouse, "follow_buzz", store, every, aggregated=True)


def publish_closed_days(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    grace: timedelta = DAY,
) -> StreamingQuery:
    """Append each ticker-day once, when the fetch time has passed the day's end by ``grace``.

    A watermark cannot do this: days follow the posting time but close by the fetch time, and late
    messages must be kept. The only state is the tallies of the days still open.
    """

    def closing_time(day: Column) -> Column:
        return (unix_date(day) + 1) * DAY.total_seconds() + grace.total_seconds()

    def publish(batch: DataFrame) -> None:
        # A message that turns up after its day was published is late whenever it was fetched.
        arrival = greatest(
            unix_seconds("updated_date"), lit(warehouse.marks.get(_FETCH_WATERMARK_KEY))
        )
        clock = batch.agg(F.max(arrival)).first()[0]
        if clock is None:
            return
        is_late = arrival >= closing_time(utc_date("message_date"))
        resolved = warehouse.read(SYMBOLS).filter("ticker IS NOT NULL")
        warehouse.append(
            LATE_MESSAGES,
            sentiment.join_messages_to_tickers(batch.filter(is_late), resolved),
        )

        tallies = materialize(
            sentiment.preaggregate_messages(batch.filter(~is_late), resolved)
            .unionByName(warehouse.read(OPEN_DAYS))
            .groupBy(*TICKER_DATE_KEY)
            .agg(*sentiment.sum_partial_aggregates())
        )
        is_closed = closing_time(col("date")) <= clock
        warehouse.append(
            CLOSED_DAYS,
            tallies.filter(is_closed).select("*", *sentiment.mean_score_columns()),
        )
        warehouse.replace(OPEN_DAYS, tallies.filter(~is_closed))
        warehouse.marks[_FETCH_WATERMARK_KEY] = clock

    fetched = messages.filter("updated_date IS NOT NULL")
    return start_stream(fetched, warehouse, "publish_closed_days", publish, every)
