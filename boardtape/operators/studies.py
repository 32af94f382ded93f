"""Statistical analyses of the relationship between message board activity and prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lag,
    lit,
    ln,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from boardtape.functions.numbers import correlation, price_ratio
from boardtape.operators.activity import PERCENTILE_ACCURACY
from boardtape.operators.layout import lookup
from boardtape.operators.ordered import with_blockwise_running_totals
from boardtape.operators.prices import TICKER_DATE_KEY, ticker_window
from boardtape.operators.sentiment import asof_join_next_bar
from boardtape.operators.splits import FEATURE_COLUMNS
from boardtape.operators.target import is_price_run
from boardtape.sources.scratch import materialize


def target_by_rank(labelled: DataFrame) -> DataFrame:
    """Compute the mean target, price run rate and lift over the overall mean, by rank band and tone."""
    rank = col("daily_ranking")
    polarity = col("sentiment_polarity")
    rank_band = (
        when(rank.isNull(), "none")
        .when(rank == 1, "1")
        .when(rank <= 10, "2-10")
        .when(rank <= 100, "11-100")
        .otherwise("101+")
    )
    tone = (
        when(polarity < 0, "negative")
        .when(polarity > 0, "positive")
        .otherwise("neutral")
    )
    group_stats = labelled.groupBy(
        rank_band.alias("rank_band"), tone.alias("tone")
    ).agg(
        count("*").alias("ticker_days"),
        avg("target").alias("mean_target"),
        avg(is_price_run().cast("int")).alias("run_share"),
    )
    # There are at most fifteen groups, so it is safe to collect them into the global aggregate row.
    return (
        group_stats.selectExpr(
            "collect_list(struct(*)) AS cells",
            "sum(mean_target * ticker_days) / sum(ticker_days) AS overall",
        )
        .selectExpr("inline(cells)", "overall")
        .selectExpr(*group_stats.columns, "try_divide(mean_target, overall) AS lift")
    )


def compute_feature_quantiles(
    labelled: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each feature and the target in one pass, using mergeable sketches."""
    columns = [*FEATURE_COLUMNS, "target"]
    probabilities = [percentile / 100 for percentile in percentiles]
    profiles = [
        struct(
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), probabilities, PERCENTILE_ACCURACY
            ).alias("at"),
        ).alias(name)
        for name in columns
    ]
    return (
        labelled.agg(*profiles)
        .unpivot([], columns, "feature", "profile")
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .selectExpr(
            "feature",
            "percentile",
            "profile.value_count",
            "profile.at[place] AS estimate",
        )
    )


def compute_feature_correlations(labelled: DataFrame) -> DataFrame:
    """Compute the exact Pearson and Spearman correlations of each feature with the target."""
    numeric_df = materialize(
        labelled.selectExpr("target", *(f"double({name})" for name in FEATURE_COLUMNS))
    )
    pearson = (
        numeric_df.unpivot("target", FEATURE_COLUMNS, "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(count("*").alias("pairs"), correlation("value", "target").alias("pearson"))
    )
    return _fill_missing_keys(pearson, "feature", FEATURE_COLUMNS).join(
        _compute_spearman_correlations(numeric_df), "feature", "left"
    )


def _compute_spearman_correlations(numeric_df: DataFrame) -> DataFrame:
    """Compute Spearman's coefficient per feature, sorting only distinct values rather than all rows.

    The target is ranked once per feature, among the rows where that feature is not null. These ranks are
    then summed per distinct feature value, which avoids joining the feature's ranks back to the rows.
    """

    def centred_rank_sql(count_col: str) -> str:
        return f"{count_col}_ahead + ({count_col} - {count_col}_total) / 2"

    target_counts = numeric_df.groupBy("target").agg(
        *(count(name).alias(name) for name in FEATURE_COLUMNS)
    )
    target_ranks = with_blockwise_running_totals(
        target_counts, [], "target", FEATURE_COLUMNS
    ).selectExpr(
        "target", *(f"{centred_rank_sql(name)} AS {name}_y" for name in FEATURE_COLUMNS)
    )
    stack_args = ", ".join(f"'{name}', {name}, {name}_y" for name in FEATURE_COLUMNS)
    value_stats = (
        lookup(
            numeric_df.withColumn("row", F.hash(*FEATURE_COLUMNS)),
            target_ranks,
            ["target"],
            "row",
        )
        .selectExpr(
            f"stack({len(FEATURE_COLUMNS)}, {stack_args}) AS (feature, value, y)"
        )
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            count("*").alias("copies"),
            F.sum("y").alias("y_sum"),
            expr("sum(y * y) AS y_squares"),
        )
    )
    return (
        with_blockwise_running_totals(value_stats, ["feature"], "value", ["copies"])
        .withColumn("x", expr(centred_rank_sql("copies")))
        .groupBy("feature")
        .agg(
            expr(
                "try_divide(sum(x * y_sum), sqrt(sum(copies * x * x) * sum(y_squares))) AS spearman"
            )
        )
    )


def posts_lead_lag(features: DataFrame, offsets: range = range(-5, 6)) -> DataFrame:
    """Correlate each bar's post count with the log return ``bar_offset`` bars later."""
    price = col("ohlc")
    log_return = ln(price_ratio(price, lag(price).over(ticker_window())))
    correlations = (
        features.withColumn("log_return", log_return)
        .select("posts", _values_at_offsets("log_return", offsets).alias("nearby"))
        .select("posts", inline("nearby"))
        .filter("value IS NOT NULL")
        .groupBy("bar_offset")
        .agg(
            count("*").alias("pairs"),
            correlation("posts", "value").alias("correlation"),
        )
    )
    return _fill_missing_keys(correlations, "bar_offset", offsets)


def compute_event_study(
    events: DataFrame,
    bars: DataFrame,
    offsets: range = range(-5, 11),
    max_wait_days: int = 7,
) -> DataFrame:
    """Compute the mean and exact median return at each ``bar_offset`` from an event's first priced bar."""
    priced_bars = bars.filter("ohlc > 0").select(*TICKER_DATE_KEY, "ohlc")
    is_matched_event = ~col("is_bar") & (datediff("bar_date", "date") <= max_wait_days)
    returns = (
        asof_join_next_bar(events.select(*TICKER_DATE_KEY), priced_bars)
        .groupBy("ticker", "bar_date")
        .agg(F.max("ohlc").alias("ohlc"), count_if(is_matched_event).alias("events"))
        .withColumnRenamed("bar_date", "date")
        .withColumn("nearby", _values_at_offsets("ohlc", offsets))
        .filter("events > 0")
        .selectExpr("ohlc", "events", "inline(nearby)")
        .filter("value IS NOT NULL")
        .selectExpr("bar_offset", "events", "value / ohlc - 1 AS gain")
    )
    return_counts = returns.groupBy("bar_offset", "gain").agg(
        F.sum("events").alias("copies")
    )
    # Match the one or two distinct returns whose cumulative counts span the median position.
    median_condition = "copies_ahead <= copies_total DIV 2 AND copies_ahead + copies > (copies_total - 1) DIV 2"
    return (
        with_blockwise_running_totals(return_counts, ["bar_offset"], "gain", ["copies"])
        .groupBy("bar_offset")
        .agg(
            F.sum("copies").alias("event_count"),
            expr("sum(gain * copies) / sum(copies)").alias("mean_return"),
            expr(f"avg(gain) FILTER (WHERE {median_condition})").alias("median_return"),
        )
    )


def _values_at_offsets(column: str, offsets: range) -> Column:
    """Return an array of structs with the column's ``value`` at each ``bar_offset`` from the ticker's current bar."""
    struct_exprs = (
        f"struct({offset} AS bar_offset,"
        f" lead({column}, {offset}) OVER (PARTITION BY ticker ORDER BY date) AS value)"
        for offset in offsets
    )
    return expr(f"array({', '.join(struct_exprs)})")


def _fill_missing_keys(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Add a row with zero ``pairs`` for each expected key value missing from ``df``."""
    expected_keys = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key)
    )
    return expected_keys.join(df, key, "left").fillna(0, ["pairs"])
