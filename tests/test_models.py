from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from boardtape.models import run_classifier, text_polarity, tuning
from boardtape.models.inputs import FEATURE_EXPRESSIONS, with_features
from boardtape.models.least_squares import LinearModel, compute_moments
from boardtape.models.saved import detach_model, load_model
from boardtape.operators.splits import (
    FEATURE_COLUMNS,
    select_labelled_rows,
    add_split_flags,
)
from boardtape.plans import models as plans
from boardtape.settings import PRICE_TEST_START, TEXT_TEST_START
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import (
    BASELINE_MODEL,
    MESSAGE_TEXTS,
    MODEL_CANDIDATES,
    SYMBOLS,
    TUNED_MODEL,
)
from tests.support import (
    assert_same_rows,
    frame,
    read_input,
    to_records,
    run_reference_sql,
    values,
)

KEY_COLUMNS = ["ticker", "date"]


@pytest.fixture(scope="module")
def daily(sample) -> pd.DataFrame:
    pdf = run_reference_sql(sample, "daily_rows").to_pandas().sort_values(KEY_COLUMNS)
    return pdf.assign(final_on=pd.to_datetime(pdf.groupby("ticker")["date"].shift(-10)))


@pytest.fixture(scope="module")
def labelled(daily) -> pd.DataFrame:
    return daily.dropna(subset="target")


@pytest.fixture(scope="module")
def daily_frame(spark, sample):
    return spark.createDataFrame(run_reference_sql(sample, "daily_rows"))


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(pdf)),
            np.log(pdf.ohlc),
            np.log1p(pdf.dollar_volume.fillna(0).clip(lower=0)),
            np.log1p(pdf.posts),
            pdf.sentiment_polarity,
            pdf.sentiment_subjectivity,
            (1 / pdf.daily_ranking).fillna(0),
        ]
    )


def fit_least_squares(pdf: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(pdf), pdf.target)[0]


def mean_squared_error(errors) -> float:
    return float(np.mean(np.square(errors)))


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_baseline_matches_least_squares_fit(spark, sample, target, labelled):
    expected = [
        {"term": term, "coefficient": value, "train_rows": len(labelled)}
        for term, value in zip(
            ["intercept", *FEATURE_EXPRESSIONS],
            fit_least_squares(labelled),
            strict=True,
        )
    ]
    assert_same_rows(plans.fit_linear_target(spark, sample, target), expected, 1e-8)
    assert_same_rows(Warehouse(spark, target).read(BASELINE_MODEL), expected, 1e-8)


def test_fit_handles_constant_and_collinear_features(spark):
    expressions = ["id", "2 * id", "0.1", "0", "id % 3", "id % 3"]
    columns = [
        f"double({expr}) AS {name}"
        for name, expr in zip(FEATURE_EXPRESSIONS, expressions, strict=True)
    ]
    df = spark.range(50).selectExpr(*columns, "double(1 + 3 * id - id % 3) AS target")
    model = compute_moments(df)[0].fit()
    assert df.agg(F.max(F.abs(model.prediction() - col("target")))).first()[0] < 1e-9


def test_walk_forward_trains_on_labels_finalized_before_each_month(
    spark, sample, labelled
):
    expected = []
    for month, test in labelled.groupby(
        labelled.date.map(lambda date: date.replace(day=1))
    ):
        train = labelled[labelled.final_on < pd.Timestamp(month)]
        if len(train) >= 300:
            expected.append(
                {
                    "month_start": month,
                    "train_rows": len(train),
                    "test_rows": len(test),
                    "rmse": mean_squared_error(
                        build_design_matrix(test) @ fit_least_squares(train)
                        - test.target
                    )
                    ** 0.5,
                    "baseline_rmse": mean_squared_error(
                        train.target.mean() - test.target
                    )
                    ** 0.5,
                }
            )
    assert_same_rows(plans.walk_forward_errors(spark, sample), expected, 1e-8)


def test_watchlist_contains_top_scores_for_latest_date(spark, sample, daily, labelled):
    latest = daily[(daily.date == daily.date.max()) & (daily.ohlc > 0)]
    top_scores = latest.assign(
        score=build_design_matrix(latest) @ fit_least_squares(labelled)
    ).nlargest(50, "score")
    expected = top_scores[[*KEY_COLUMNS, "posts", "score"]].to_dict("records")
    assert_same_rows(plans.latest_watchlist(spark, sample), expected, 1e-7)


@pytest.mark.parametrize(
    ("fit", "use", "stored", "column"),
    [
        (plans.fit_linear_target, plans.latest_watchlist, BASELINE_MODEL, "score"),
        (
            plans.tune_target_model,
            plans.explain_target_model,
            TUNED_MODEL,
            "prediction",
        ),
    ],
)
def test_stored_model_is_reused_until_source_tables_change(
    spark, tiny, target, fit, use, stored, column
):
    fit(spark, tiny, target)
    refit_records = to_records(use(spark, tiny))
    assert_same_rows(use(spark, target), refit_records, 1e-6)
    warehouse = Warehouse(spark, target)
    warehouse.replace(stored, LinearModel({(): 0.125}, 1).to_frame(spark))
    assert set(values(use(spark, target), column)) == {(0.125,)}
    warehouse.replace(SYMBOLS, warehouse.read(SYMBOLS))
    assert_same_rows(use(spark, target), refit_records, 1e-6)


def test_backtest_selects_daily_picks_with_point_in_time_model(
    spark, sample, daily, labelled
):
    priced, expected = daily[daily.ohlc > 0], []
    for month, month_pdf in priced.groupby(
        priced.date.map(lambda date: date.replace(day=1))
    ):
        train = labelled[labelled.final_on < pd.Timestamp(month)]
        if len(train) >= 300:
            scored = month_pdf.assign(
                score=build_design_matrix(month_pdf) @ fit_least_squares(train)
            )
            picks = (
                scored.sort_values(["score", "ticker"], ascending=[False, True])
                .groupby("date")
                .head(5)
            )
            expected.append({"month_start": month})
            for group, targets in (
                ("picked", picks.target.dropna()),
                ("market", month_pdf.target.dropna()),
            ):
                expected[-1] |= {
                    f"{group}_days": len(targets),
                    f"{group}_mean_target": targets.mean(),
                    f"{group}_run_share": (targets.round(6) >= 0.25).mean(),
                }
    assert_same_rows(plans.backtest_watchlist(spark, sample, size=5), expected)


def test_tuned_model_generalizes_to_validation_set_and_reloads(
    spark, sample, target, labelled, daily_frame
):
    predictions_df = plans.tune_target_model(spark, sample, target)
    pdf = labelled.merge(
        table(predictions_df.drop("target")), on=KEY_COLUMNS, validate="1:1"
    )
    validation = pdf[pdf.working_validation]
    train = pdf[~pdf.working_validation]
    assert len(pdf) == len(labelled) and pdf.prediction.between(0, 1.5).all()
    baseline_mse = mean_squared_error(
        build_design_matrix(validation) @ fit_least_squares(train) - validation.target
    )
    assert (
        mean_squared_error(validation.prediction - validation.target)
        <= 1.03 * baseline_mse
    )

    warehouse = Warehouse(spark, target)
    chosen_flags = [
        chosen
        for _, chosen in values(
            warehouse.read(MODEL_CANDIDATES), "inner_test_mse", "chosen"
        )
    ]
    assert chosen_flags == [True] + [False] * 8
    prediction_col = tuning.clipped_prediction(
        LinearModel.from_frame(warehouse.read(TUNED_MODEL))
    )
    rescored_df = with_features(select_labelled_rows(daily_frame)).select(
        *KEY_COLUMNS, prediction_col.alias("prediction")
    )
    assert_same_rows(rescored_df, predictions_df.select(*KEY_COLUMNS, "prediction"))


def test_validation_rows_do_not_leak_into_tuning(daily_frame):
    split_df = add_split_flags(select_labelled_rows(daily_frame))
    corrupted_df = split_df.withColumn(
        "target", F.expr("IF(working_validation, 1.5, target)")
    )
    assert tuning.tune_model(corrupted_df).model.coefficients == pytest.approx(
        tuning.tune_model(split_df).model.coefficients
    )


def test_feature_effects_match_brute_force_shapley_values(daily_frame):
    df = (
        select_labelled_rows(daily_frame)
        .where("posts > 0")
        .orderBy(xxhash64(*KEY_COLUMNS))
        .limit(20)
    )
    terms = tuning.CANDIDATE_TERMS["interacting"]
    model = LinearModel({term: (-1) ** i / (i + 3) for i, term in enumerate(terms)}, 20)
    explained = table(
        tuning.explain_predictions(
            df, model, compute_moments(with_features(df), terms)[0]
        )
    ).iloc[0]
    background = table(with_features(df))
    columns = {name: background[name].to_numpy() for name in FEATURE_EXPRESSIONS}

    def compute_coalition_value(coalition) -> float:
        inputs = columns | {name: columns[name][0] * np.ones(20) for name in coalition}
        return sum(
            coefficient * np.prod([inputs[name] for name in term], axis=0).mean()
            for term, coefficient in model.coefficients.items()
        )

    orders = list(permutations(FEATURE_EXPRESSIONS))
    coalition_values = {
        coalition: compute_coalition_value(coalition)
        for coalition in {frozenset(order[:n]) for order in orders for n in range(7)}
    }
    for feature, name in zip(FEATURE_COLUMNS, FEATURE_EXPRESSIONS, strict=True):
        coalitions = [frozenset(order[: order.index(name)]) for order in orders]
        shapley_value = np.mean(
            [
                coalition_values[coalition | {name}] - coalition_values[coalition]
                for coalition in coalitions
            ]
        )
        assert explained[f"{feature}_effect"] == pytest.approx(shapley_value)


def test_feature_effects_sum_to_unclipped_predictions(spark, sample, labelled):
    explained = table(plans.explain_target_model(spark, sample))
    unclipped = explained[explained.prediction.between(0, 1.5, inclusive="neither")]
    total = unclipped.base_value + sum(
        unclipped[f"{feature}_effect"] for feature in FEATURE_COLUMNS
    )
    assert len(explained) == len(labelled)
    assert np.allclose(total, unclipped.prediction) and np.allclose(
        unclipped.clipping, 0
    )


def test_classifier_holdout_auc_is_comparable_to_post_count_baseline(
    spark, sample, target, labelled, daily_frame
):
    scored_df = plans.classify_price_runs(spark, sample, target)
    test = labelled[labelled.date >= PRICE_TEST_START]
    pdf = test.merge(table(scored_df), on=KEY_COLUMNS, how="outer", validate="1:1")
    assert len(pdf) == len(test) and pdf.probability.between(0, 1).all()
    assert (pdf.is_run == (pdf.target.round(6) >= 0.25)).all()
    assert roc_auc(pdf.probability, pdf.is_run) >= roc_auc(pdf.posts, pdf.is_run) - 0.03

    split_df = run_classifier.split_train_test(daily_frame, PRICE_TEST_START)
    assert (
        split_df.where("for_training").count()
        == (labelled.final_on < pd.Timestamp(PRICE_TEST_START)).sum()
    )
    reloaded_model = load_model(
        Warehouse(spark, target), "run_classifier", LogisticRegressionModel
    )
    assert_same_rows(
        run_classifier.predict_run_probabilities(
            split_df.where("NOT for_training"), reloaded_model
        ),
        scored_df,
    )


def test_classifier_scores_after_session_has_used_observations(spark, tiny):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert table(plans.classify_price_runs(spark, tiny)).probability.notna().all()


@pytest.mark.parametrize("is_run", [False, True])
def test_classifier_handles_single_class(daily_frame, is_run):
    df = select_labelled_rows(daily_frame).withColumn("is_run", lit(is_run))
    model = run_classifier.fit_classifier(df)
    assert (
        model.predictProbability(Vectors.dense([1.0] * len(FEATURE_EXPRESSIONS)))[1]
        == is_run
    )


def test_text_model_approximates_stored_polarity_on_test_set(spark, sample, target):
    predictions_df = plans.learn_text_sentiment(spark, sample, target)
    pdf = table(predictions_df).merge(
        pd.DataFrame(read_input(sample, "messages")), on="message_id", how="left"
    )
    assert len(pdf) == sum(
        text["body"] is not None for text in read_input(sample, "message_texts")
    )
    roles = np.where(pdf.message_date < TEXT_TEST_START, "train", "test")
    roles = np.where(pdf.sentiment_polarity.isna(), "unscored", roles)
    assert (pdf.role == roles).all() and pdf.predicted_polarity.between(-1, 1).all()
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    baseline_mse = mean_squared_error(
        train.stored_polarity.mean() - test.stored_polarity
    )
    assert (
        mean_squared_error(test.predicted_polarity - test.stored_polarity)
        <= 0.6 * baseline_mse
    )

    reloaded_model = load_model(
        Warehouse(spark, target), "text_polarity", LinearRegressionModel
    )
    texts_df = Warehouse(spark, sample).read(MESSAGE_TEXTS).dropna()
    uppercase_predictions_df = text_polarity.predict_polarity(
        texts_df.withColumn("body", F.upper("body")), reloaded_model
    )
    assert_same_rows(
        uppercase_predictions_df,
        predictions_df.select("message_id", "predicted_polarity"),
    )
    unseen_df = frame(spark, MESSAGE_TEXTS, [{"body": ""}, {"body": "qqqq ??"}])
    unseen_predictions = to_records(
        text_polarity.predict_polarity(unseen_df, reloaded_model)
    )
    assert all(-1 <= row["predicted_polarity"] <= 1 for row in unseen_predictions)


def test_text_model_handles_constant_label(spark):
    texts_df = spark.range(3).selectExpr(
        "string(id) AS body", "0.25D AS stored_polarity"
    )
    predictions_df = text_polarity.predict_polarity(
        texts_df, text_polarity.fit_polarity(texts_df)
    )
    assert set(values(predictions_df, "predicted_polarity")) == {(0.25,)}


def test_clusters_converge_with_low_inertia(spark, sample, labelled):
    pdf = table(plans.cluster_tickers(spark, sample)).set_index("ticker").sort_index()
    daily_features = pd.DataFrame(
        np.column_stack([build_design_matrix(labelled)[:, 1:4], labelled.target])
    )
    features_by_ticker = daily_features.groupby(labelled.ticker.values)
    cluster_ids = pdf.pop("cluster_id")
    assert np.allclose(pdf, features_by_ticker.mean()[features_by_ticker.size() >= 20])

    points = (pdf - pdf.mean()) / pdf.std(ddof=0)
    centroids = points.groupby(cluster_ids).mean()
    squared_distances = np.square(
        points.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        <= 0.6 * points.size
    )


def test_text_model_is_case_insensitive_when_case_mapping_changes_word_length(spark):
    texts_df = spark.sql(
        "VALUES ('straße', 0.9D), ('İyi', -0.8D), ('flat', 0D) AS texts(body, stored_polarity)"
    )
    model = detach_model(spark, text_polarity.fit_polarity(texts_df, slots=1_024))
    case_variants = [
        texts_df.withColumn("body", case_fn("body"))
        for case_fn in (col, F.upper, F.lower)
    ]
    original, upper, lower = (
        values(text_polarity.predict_polarity(df, model)) for df in case_variants
    )
    assert (
        original == upper == lower and original[0][1] < original[1][1] < original[2][1]
    )
