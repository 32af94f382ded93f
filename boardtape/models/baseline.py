"""Baseline linear regression on the target, with walk-forward validation and a daily watchlist."""

import math
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from boardtape.models.inputs import with_features
from boardtape.models.least_squares import (
    INTERCEPT,
    LINEAR_TERMS,
    LinearModel,
    Moments,
    compute_moments,
)
from boardtape.operators.prices import TWO_WEEK_BARS, ticker_window
from boardtape.operators.splits import select_labelled_rows
from boardtape.operators.target import is_price_run
from boardtape.tables import MONTHLY_ERRORS


def fit_baseline(daily: DataFrame) -> LinearModel:
    """Fit ordinary least squares on all labelled rows of the daily table."""
    return compute_moments(with_features(select_labelled_rows(daily)))[0].fit()


def iter_walk_forward_folds(
    daily: DataFrame, min_train_rows: int = 300
) -> Iterator[tuple[date, Moments, Moments]]:
    """Yield the start date, training moments and test moments of each monthly fold.

    Training uses only labels that were final before the month started, and testing uses the month's own
    rows. A label is final once ten more bars have followed. All folds are computed in a single pass.
    """
    final_on = lead("date", TWO_WEEK_BARS).over(ticker_window())
    labelled = with_features(
        select_labelled_rows(daily.withColumn("final_on", final_on), "final_on")
    )
    # A row has up to two keys: its own month for testing, and the negated month in which its label becomes
    # final, after which it joins the training set.
    fold_keys = array_compact(array(_month_index("date"), -_month_index("final_on")))
    moments_by_month = compute_moments(labelled, group=explode(fold_keys))

    train_moments = Moments.of_nothing(LINEAR_TERMS)
    for month in sorted({abs(key) for key in moments_by_month}):
        if moments_by_month[month].rows and train_moments.rows >= min_train_rows:
            yield date(month // 12, month % 12 + 1, 1), train_moments, moments_by_month[
                month
            ]
        train_moments += moments_by_month[-month]


def compute_walk_forward_errors(daily: DataFrame) -> DataFrame:
    """Return the monthly out-of-sample RMSE of the model and of an intercept-only model that predicts the mean."""
    errors = []
    for month, train_moments, test_moments in iter_walk_forward_folds(daily):
        models = train_moments.fit(), train_moments.fit([INTERCEPT])
        rmse = [math.sqrt(test_moments.mean_squared_error(model)) for model in models]
        errors.append((month, train_moments.rows, test_moments.rows, *rmse))
    return MONTHLY_ERRORS.frame(daily.sparkSession, errors)


def build_watchlist(daily: DataFrame, model: LinearModel, size: int = 50) -> DataFrame:
    """Return the top-scoring tickers with a positive price on the latest date, or no rows if the model is untrained."""
    latest_rows = daily.filter(col("date") == daily.agg(F.max("date")).scalar()).filter(
        "ohlc > 0"
    )
    return (
        with_features(latest_rows)
        .select("ticker", "date", "posts", model.prediction().alias("score"))
        .orderBy(desc("score"), "ticker")
        .limit(size if model.train_rows else 0)
    )


def backtest_watchlist(daily: DataFrame, size: int = 50) -> DataFrame:
    """Compare the daily watchlists with all tickers by month, using the model available at each month's start.

    Metrics cover only ticker-days with a non-null target. ``daily`` is scanned three times.
    """
    month = col("month_start")
    scores = [
        when(month == start, train_moments.fit().prediction())
        for start, train_moments, _ in iter_walk_forward_folds(daily)
    ]
    scored = (
        with_features(daily.filter("ohlc > 0"))
        .withColumn("month_start", trunc("date", "month"))
        .withColumn("score", coalesce(*scores, lit(None).cast("double")))
        .filter("score IS NOT NULL")
    )
    # Each task keeps only its top rows per date before the shuffle, so no date's rows are sorted in full.
    rank = row_number().over(
        Window.partitionBy("date").orderBy(desc("score"), "ticker")
    )
    picks = scored.withColumn("place", rank).filter(col("place") <= size)

    def aggregate_monthly_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(month).agg(
            count("target").alias(f"{prefix}_days"),
            avg("target").alias(f"{prefix}_mean_target"),
            avg(is_price_run().cast("int")).alias(f"{prefix}_run_share"),
        )

    return aggregate_monthly_metrics(picks, "picked").join(
        aggregate_monthly_metrics(scored, "market"), "month_start"
    )


def _month_index(date_column: str) -> Column:
    return year(date_column) * 12 + F.month(date_column) - 1
