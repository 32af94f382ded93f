"""Surrogate model for the external sentiment scorer, trained on its stored scores."""

import warnings
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, lower, stddev_pop, upper, when

from boardtape.functions.numbers import in_hash_sample
from boardtape.functions.text import extract_distinct_words
from boardtape.models.saved import detach_model

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_BUCKETS = 1 << 16
# Candidate ridge penalties, each expressed as an equivalent number of training examples.
PENALTIES = (1, 4)
# A loose convergence tolerance is enough to compare the candidates.
_TUNING_TOLERANCE = 0.05


def assign_splits(
    texts: DataFrame, messages: DataFrame, test_start: datetime
) -> DataFrame:
    """Return each text with its ``stored_polarity`` and its split (``role``): train, test or unscored."""
    role = (
        when(col("sentiment_polarity").isNull(), "unscored")
        .when(col("message_date") < lit(test_start), "train")
        .otherwise("test")
    )
    stored_polarity = col("sentiment_polarity").alias("stored_polarity")
    return (
        texts.filter("body IS NOT NULL")
        .join(messages, "message_id", "left")
        .select("message_id", role.alias("role"), stored_polarity, "body")
    )


def fit_polarity(
    train_df: DataFrame,
    slots: int = NUM_HASH_BUCKETS,
    penalties: Sequence[float] = PENALTIES,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> LinearRegressionModel | None:
    """Fit a ridge regression of ``stored_polarity`` on words hashed into ``slots`` buckets.

    The penalty is selected on a 20% holdout of the training texts. Fitting stops once the improvement is
    below ``tolerance``, and warns if it reaches ``max_iterations``. Returns None if there are no rows.
    """
    row_count, label_stddev = train_df.agg(
        count("*"), stddev_pop("stored_polarity")
    ).first()
    if not row_count:
        return None

    def fit_ridge(
        examples: DataFrame, penalty: float, tolerance: float
    ) -> LinearRegressionModel:
        # Spark divides the loss by the row count and the penalty by the label's standard deviation. Undoing
        # both makes the regularisation weaker for words that appear in more examples.
        model = LinearRegression(
            labelCol="stored_polarity",
            regParam=penalty * label_stddev / row_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=max_iterations,
            tol=tolerance,
        ).fit(examples)
        if model.summary.totalIterations >= max_iterations:
            warnings.warn(
                f"the text model had not settled after {max_iterations} iterations",
                stacklevel=2,
            )
        return model

    is_holdout = in_hash_sample(["body"], 0.2, "polarity")
    holdout_df = train_df.filter(is_holdout)
    fit_df = _with_feature_vector(train_df.filter(~is_holdout), slots)
    can_tune = (
        not holdout_df.isEmpty()
        and fit_df.agg(stddev_pop("stored_polarity")).first()[0]
    )

    def compute_holdout_mse(penalty: float) -> float:
        predictions = predict_polarity(
            holdout_df,
            detach_model(
                train_df.sparkSession, fit_ridge(fit_df, penalty, _TUNING_TOLERANCE)
            ),
        )
        return predictions.selectExpr(
            "avg(pow(predicted_polarity - stored_polarity, 2))"
        ).first()[0]

    penalty = min(penalties, key=compute_holdout_mse) if can_tune else penalties[0]
    return fit_ridge(_with_feature_vector(train_df, slots), penalty, tolerance)


def predict_polarity(
    texts: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Replace ``body`` with ``predicted_polarity``, defaulting to 0 (neutral) if ``model`` is None."""
    passthrough_columns = [name for name in texts.columns if name != "body"]
    if model is None:
        return texts.selectExpr(*passthrough_columns, "0D AS predicted_polarity")
    predictions = model.transform(_with_feature_vector(texts, model.numFeatures))
    return predictions.selectExpr(
        *passthrough_columns, "least(greatest(prediction, -1), 1) AS predicted_polarity"
    )


def _with_feature_vector(texts: DataFrame, slots: int) -> DataFrame:
    # Normalise case before tokenising, since case conversion changes the length of some letters, e.g. U+00DF.
    tokenised = texts.withColumn("words", extract_distinct_words(upper(lower("body"))))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=slots, binary=True
    )
    return Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(tokenised)
    )
