"""Post counts and sentiment per ticker and day.

Messages are pre-aggregated to daily sums and counts before any shuffle, so busy boards do not
cause skew. These partial aggregates are additive across boards, days and batches; means are
computed last.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from boardtape.functions.dates import utc_date
from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import (
    fits_broadcast,
    lookup,
    share_shuffle,
    get_shuffle_partitions,
)
from boardtape.operators.prices import TICKER_DATE_KEY, ticker_window
from boardtape.operators.symbols import filter_listed_symbols

SCORE_COLUMNS = ["sentiment_polarity", "sentiment_subjectivity"]
PARTIAL_AGG_COLUMNS = [
    "posts",
    "polarity_sum",
    "polarity_count",
    "subjectivity_sum",
    "subjectivity_count",
]
BASELINE_DAYS = 30


def sum_partial_aggregates() -> list[Column]:
    """Return the sum expressions that merge partial aggregates."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS]


def mean_score_columns() -> list[Column]:
    """Return mean polarity and subjectivity from partial aggregates, or null if there are no scores."""
    return [
        try_divide(f"{score}_sum", f"{score}_count").alias(f"sentiment_{score}")
        for score in ("polarity", "subjectivity")
    ]


def get_board_tickers(symbols: DataFrame) -> DataFrame:
    """Return the board-to-ticker mapping for over-the-counter (OTC) boards, the only ones in scope."""
    return filter_listed_symbols(symbols).select("board_code", "ticker")


def join_messages_to_tickers(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each OTC board message with its board's ticker."""
    return lookup(messages, get_board_tickers(symbols), ["board_code"], "message_id")


def preaggregate_messages(
    messages: DataFrame, symbols: DataFrame, *by: str
) -> DataFrame:
    """Convert OTC board messages to partial aggregates, to be summed by ticker, UTC date and ``by`` columns."""
    partial_aggs = messages.withColumn("date", utc_date("message_date")).selectExpr(
        "board_code",
        "date",
        *by,
        "1L AS posts",
        "sentiment_polarity AS polarity_sum",
        "bigint(sentiment_polarity IS NOT NULL) AS polarity_count",
        "sentiment_subjectivity AS subjectivity_sum",
        "bigint(sentiment_subjectivity IS NOT NULL) AS subjectivity_count",
    )
    board_tickers = get_board_tickers(symbols)
    if not fits_broadcast(board_tickers):
        partial_aggs = partial_aggs.groupBy("board_code", "date", *by).agg(
            *sum_partial_aggregates()
        )
    return partial_aggs.join(board_tickers, "board_code").drop("board_code")


def aggregate_daily_totals(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Sum the partial aggregates per ticker and UTC date, keeping groups with null keys."""
    return (
        preaggregate_messages(messages, symbols)
        .groupBy(*TICKER_DATE_KEY)
        .agg(*sum_partial_aggregates())
    )


def daily_sentiment(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute mean scores and ``posts`` per ticker and UTC date, across all of the ticker's boards."""
    return aggregate_daily_totals(messages, symbols).select(
        *TICKER_DATE_KEY, *mean_score_columns(), "posts"
    )


def daily_ranking(
    daily: DataFrame, by: str = "posts", name: str = "daily_ranking"
) -> DataFrame:
    """Rank each day's tickers by a count column, descending; ties share a rank and leave gaps.

    A day can have any number of tickers but few distinct counts (under the square root of twice its
    posts). The distinct counts are therefore ranked and joined back, so no task sorts a whole day.
    Only small counts can be shared by many tickers, so the join uses more salts for smaller counts.
    """
    num_salts = min(get_shuffle_partitions(daily), 64)
    salt = expr(f"pmod(hash(ticker), int(ceil({num_salts} / greatest({by}, 1))))")
    daily = share_shuffle(daily).withColumn("_salt", salt)
    higher_counts_window = (
        Window.partitionBy("_date")
        .orderBy(desc("_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        daily.groupBy(col("date").alias("_date"), col(by).alias("_count"))
        .agg(
            count("*").alias("tickers"),
            expr("bit_or(shiftleft(1L, _salt))").alias("salts_in_use"),
        )
        .withColumn(name, zeroifnull(F.sum("tickers").over(higher_counts_window)) + 1)
        .withColumn("_copy", explode(sequence(lit(0), lit(num_salts - 1))))
        .filter("getbit(salts_in_use, _copy) = 1")
        .select("_date", "_count", "_copy", name)
    )
    join_condition = expr(f"date <=> _date AND {by} = _count AND _salt = _copy")
    return daily.join(ranks, join_condition, "left").drop(
        "_date", "_count", "_salt", "_copy"
    )


def drop_null_keys(daily: DataFrame) -> DataFrame:
    """Drop rows with a null ticker or date."""
    return daily.filter("ticker IS NOT NULL AND date IS NOT NULL")


def trailing_days_window(days: int = BASELINE_DAYS) -> WindowSpec:
    """Return a per-ticker window over the previous ``days`` calendar days, excluding the current day."""
    return (
        Window.partitionBy("ticker").orderBy(unix_date("date")).rangeBetween(-days, -1)
    )


def sentiment_as_known(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute each ticker-day's final metrics alongside those from messages fetched by the end of that day."""
    is_on_time = utc_date("updated_date") <= utc_date("message_date")
    daily = (
        preaggregate_messages(
            messages.withColumn("in_time", is_on_time), symbols, "in_time"
        )
        .groupBy(*TICKER_DATE_KEY)
        .agg(
            F.sum("posts").alias("posts"),
            try_divide(F.sum("polarity_sum"), F.sum("polarity_count")).alias(
                "polarity"
            ),
            expr("sum(IF(in_time, posts, 0))").alias("known_posts"),
            expr("sum(polarity_sum) FILTER (WHERE in_time)").alias("known_sum"),
            expr("sum(polarity_count) FILTER (WHERE in_time)").alias("known_count"),
        )
    )
    ranked = daily_ranking(daily_ranking(daily), by="known_posts", name="known_ranking")
    return drop_null_keys(ranked).selectExpr(
        *TICKER_DATE_KEY,
        "posts",
        "polarity AS sentiment_polarity",
        "daily_ranking",
        "known_posts",
        "try_divide(known_sum, known_count) AS known_polarity",
        "IF(known_posts > 0, known_ranking, NULL) AS known_ranking",
    )


def get_top_discussed(ranked: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top tickers, with the previous day's rank and their consecutive days in the top N."""
    window = ticker_window()
    is_consecutive_day = datediff("date", lag("date").over(window)) == 1
    previous_rank = when(is_consecutive_day, lag("daily_ranking").over(window))
    continues_streak = coalesce(col("previous_ranking") <= top_n, lit(False))
    streak_start = F.max(when(~continues_streak, col("date"))).over(window)
    return (
        drop_null_keys(ranked)
        .select(
            "date",
            "ticker",
            "posts",
            "daily_ranking",
            previous_rank.alias("previous_ranking"),
        )
        .filter(col("daily_ranking") <= top_n)
        .withColumn("streak_days", (datediff("date", streak_start) + 1).cast("bigint"))
    )


def post_spikes(daily: DataFrame, min_posts: int = 5, factor: int = 4) -> DataFrame:
    """Return the ticker-days with at least ``factor`` times the mean daily posts of the previous 30 days."""
    prior_posts = zeroifnull(F.sum("posts").over(trailing_days_window()))
    posts = col("posts")
    return (
        drop_null_keys(daily)
        .select(
            *TICKER_DATE_KEY,
            posts,
            prior_posts.alias("prior_posts"),
            "sentiment_polarity",
        )
        .filter(
            (posts >= min_posts)
            & (BASELINE_DAYS * posts >= factor * col("prior_posts"))
        )
    )


def asof_join_next_bar(daily: DataFrame, bars: DataFrame) -> DataFrame:
    """Union both inputs, adding ``is_bar`` and the ticker's next ``bar_date`` on or after each row's date.

    This is an as-of join implemented as one sort per ticker. Rows after the last bar are dropped.
    """
    combined = union_batches(
        daily.withColumn("is_bar", lit(False)), bars.withColumn("is_bar", lit(True))
    )
    latest_first_window = Window.partitionBy("ticker").orderBy(desc("date"))
    bar_date = F.min(when(col("is_bar"), col("date"))).over(latest_first_window)
    return combined.withColumn("bar_date", bar_date).filter("bar_date IS NOT NULL")


def next_bar_sentiment(partial_aggs: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute sentiment per bar, including ``carried_posts`` from non-trading days since the previous bar."""
    carried_posts = expr("sum(posts) FILTER (WHERE date < bar_date)").alias(
        "carried_posts"
    )
    return (
        asof_join_next_bar(drop_null_keys(partial_aggs), trading_days)
        .groupBy("ticker", "bar_date")
        .agg(*sum_partial_aggregates(), carried_posts)
        .select(
            "ticker",
            col("bar_date").alias("date"),
            *mean_score_columns(),
            "posts",
            "carried_posts",
        )
        .fillna(0)
    )
