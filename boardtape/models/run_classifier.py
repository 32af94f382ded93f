"""Binary classifier for the probability that a ticker-day precedes a price run (a strong rise)."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lead, lit

from boardtape.models.inputs import FEATURE_EXPRESSIONS, with_features
from boardtape.operators.prices import TICKER_DATE_KEY, TWO_WEEK_BARS, ticker_window
from boardtape.operators.splits import select_labelled_rows
from boardtape.operators.target import is_price_run


def split_train_test(daily: DataFrame, test_start_date: date) -> DataFrame:
    """Return the labelled training and test rows, with ``for_training`` and ``is_run`` flags.

    Rows just before the cutoff are dropped, since their labels would leak data from the test period.
    """
    cutoff = lit(test_start_date)
    label_ends_before_cutoff = (
        lead("date", TWO_WEEK_BARS).over(ticker_window()) < cutoff
    )
    flagged = daily.withColumn(
        "for_training", coalesce(label_ends_before_cutoff, lit(False))
    )
    return (
        select_labelled_rows(flagged, "for_training")
        .filter(col("for_training") | (col("date") >= cutoff))
        .withColumn("is_run", is_price_run())
    )


def fit_classifier(train_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``is_run`` on the six features, or return None if there are no rows."""
    if train_df.isEmpty():
        return None
    examples = _with_feature_vector(train_df).withColumn(
        "label", col("is_run").cast("double")
    )
    return LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=50, tol=1e-4
    ).fit(examples)


def predict_run_probabilities(
    df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Predict the ``probability`` of a price run for each row, defaulting to 0.5 if ``model`` is None."""
    if model is None:
        return df.select(*TICKER_DATE_KEY, "is_run", lit(0.5).alias("probability"))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(_with_feature_vector(df)).select(
        *TICKER_DATE_KEY, "is_run", probability
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return with_features(df).withColumn(
        "features", array_to_vector(array(*FEATURE_EXPRESSIONS))
    )
