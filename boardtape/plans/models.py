"""Entry points for model training, evaluation and scoring."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from boardtape.jobs import daily_table as jobs
from boardtape.jobs.cycle import run_daily_cycle
from boardtape.jobs.daily_table import get_current_daily_rows
from boardtape.jobs.models import (
    load_model_if_current,
    fit_and_store_baseline,
    tune_and_store_model,
)
from boardtape.models import (
    baseline,
    run_classifier,
    text_polarity,
    ticker_kinds,
    tuning,
)
from boardtape.models.inputs import with_features
from boardtape.models.saved import save_model
from boardtape.operators.layout import repartition_if_small
from boardtape.operators.prices import FORWARD_AVERAGE_COLUMNS, TICKER_DATE_KEY
from boardtape.operators.splits import select_labelled_rows, add_split_flags
from boardtape.settings import PRICE_TEST_START, RUN_TIME, TEXT_TEST_START
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import BASELINE_MODEL, MESSAGE_TEXTS, MESSAGES, TUNED_MODEL


def fit_linear_target(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit the baseline linear model of the target and store its coefficients for scoring."""
    return fit_and_store_baseline(Warehouse.for_run(spark, source, target))


def score_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored daily table with the stored baseline model. Raises if either is missing."""
    return jobs.score_stored_days(Warehouse(spark, folder))


def score_stored_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily cycle and score the result, fitting a baseline model first if none is stored."""
    warehouse = Warehouse.for_run(spark, source, target)
    if not warehouse.holds(BASELINE_MODEL):
        fit_and_store_baseline(warehouse)
    run_daily_cycle(warehouse, run_time)
    return jobs.score_stored_days(warehouse)


def walk_forward_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Run monthly walk-forward validation of the baseline, training only on data available at the time."""
    return baseline.compute_walk_forward_errors(
        get_current_daily_rows(Warehouse(spark, folder))
    )


def latest_watchlist(spark: SparkSession, folder: str, size: int = 50) -> DataFrame:
    """Return the tickers with the highest baseline predictions on the latest trading day.

    Reuses the stored baseline if its source tables are unchanged; otherwise fits a new one.
    """
    warehouse = Warehouse(spark, folder)
    daily_df = _materialize_if_needed(
        warehouse, get_current_daily_rows(warehouse).drop(*FORWARD_AVERAGE_COLUMNS)
    )
    return baseline.build_watchlist(
        daily_df,
        load_model_if_current(warehouse, BASELINE_MODEL)
        or baseline.fit_baseline(daily_df),
        size,
    )


def backtest_watchlist(spark: SparkSession, folder: str, size: int = 50) -> DataFrame:
    """Backtest the watchlist by month, comparing its hit rate with random selection."""
    warehouse = Warehouse(spark, folder)
    return baseline.backtest_watchlist(
        _materialize_if_needed(
            warehouse, get_current_daily_rows(warehouse).drop(*FORWARD_AVERAGE_COLUMNS)
        ),
        size,
    )


def tune_target_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Tune the target model, store the best candidate and return predictions for all labelled days.

    Rows flagged ``working_validation`` are held out of training and tuning for use in evaluation.
    """
    warehouse = Warehouse.for_run(spark, source, target)
    examples = _load_examples(warehouse)
    prediction = tuning.clipped_prediction(
        tune_and_store_model(warehouse, examples)
    ).alias("prediction")
    return with_features(examples).select(
        *TICKER_DATE_KEY, "working_validation", "target", prediction
    )


def explain_target_model(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the tuned model's predictions into feature contributions to assess the effect of sentiment.

    Reuses the stored model if its source tables are unchanged; otherwise tunes a new one.
    """
    warehouse = Warehouse(spark, folder)
    examples = _load_examples(warehouse)
    if stored_model := load_model_if_current(warehouse, TUNED_MODEL):
        return tuning.explain_predictions(
            examples, stored_model, tuning.compute_training_moments(examples)
        )
    tuning_result = tuning.tune_model(examples)
    return tuning.explain_predictions(
        examples, tuning_result.model, tuning_result.training
    )


def classify_price_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: date = PRICE_TEST_START,
) -> DataFrame:
    """Train and save a classifier for days that precede a price run, then score the test period."""
    warehouse = Warehouse.for_run(spark, source, target)
    examples = materialize(
        run_classifier.split_train_test(get_current_daily_rows(warehouse), test_from)
    )
    model = run_classifier.fit_classifier(examples.filter("for_training"))
    if model:
        model = save_model(warehouse, "run_classifier", model)
    return run_classifier.predict_run_probabilities(
        examples.filter("NOT for_training"), model
    )


def learn_text_sentiment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: datetime = TEXT_TEST_START,
) -> DataFrame:
    """Train and save a model on the stored polarity of older texts, then score all texts."""
    warehouse = Warehouse.for_run(spark, source, target)
    texts = warehouse.read(MESSAGE_TEXTS)
    messages = warehouse.read(MESSAGES)
    examples = repartition_if_small(
        materialize(text_polarity.assign_splits(texts, messages, test_from)),
        "message_id",
    )
    model = text_polarity.fit_polarity(examples.filter("role = 'train'"))
    if model:
        model = save_model(warehouse, "text_polarity", model)
    return text_polarity.predict_polarity(examples, model)


def cluster_tickers(spark: SparkSession, folder: str, kinds: int = 5) -> DataFrame:
    """Group tickers into ``kinds`` clusters by price, liquidity, attention and tendency to rise."""
    labelled_df = select_labelled_rows(get_current_daily_rows(Warehouse(spark, folder)))
    return ticker_kinds.cluster_tickers(
        ticker_kinds.build_ticker_profiles(labelled_df), kinds
    )


def _load_examples(warehouse: Warehouse) -> DataFrame:
    return add_split_flags(
        _materialize_if_needed(
            warehouse, select_labelled_rows(get_current_daily_rows(warehouse))
        )
    )


def _materialize_if_needed(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Materialize daily rows for reuse, unless the stored table is current and so already cheap to re-read."""
    return df if jobs.board_date_is_current(warehouse) else materialize(df)
