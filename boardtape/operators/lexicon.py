"""Lexicon-based sentiment scoring for raw text."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    zeroifnull,
)

from boardtape.functions.text import extract_distinct_words, extract_words
from boardtape.operators.layout import lookup
from boardtape.operators.sentiment import SCORE_COLUMNS
from boardtape.settings import ACTIVE_MESSAGE_STATUS


def aggregate_word_scores(lexicon: DataFrame) -> DataFrame:
    """Average the polarity and subjectivity of each lowercased word across its senses."""
    return lexicon.groupBy(lower("word").alias("word")).agg(
        avg("polarity").alias("polarity"), avg("subjectivity").alias("subjectivity")
    )


def score_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``matched_words`` count and their mean scores, all 0 if nothing matches.

    With a broadcast lexicon, words are matched and aggregated map-side, before any shuffle.
    """
    passthrough_columns = [name for name in texts.columns if name != "body"]
    tokens = texts.select(
        *passthrough_columns, explode_outer(extract_words("body")).alias("word")
    ).withColumn("word", lower("word"))
    return (
        lookup(tokens, aggregate_word_scores(lexicon), ["word"], "message_id", "left")
        .groupBy(*passthrough_columns)
        .agg(
            count("polarity").alias("matched_words"),
            zeroifnull(avg("polarity")).alias("sentiment_polarity"),
            zeroifnull(avg("subjectivity")).alias("sentiment_subjectivity"),
        )
    )


def fill_missing_scores(
    messages: DataFrame, texts: DataFrame, lexicon: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the active messages that have text but lack a score, with the missing scores backfilled."""
    unscored = (
        messages.filter(col("status") == ACTIVE_MESSAGE_STATUS)
        .filter("sentiment_polarity IS NULL OR sentiment_subjectivity IS NULL")
        .withColumnsRenamed({name: f"stored_{name}" for name in SCORE_COLUMNS})
        .join(texts.filter("body IS NOT NULL"), "message_id")
    )
    filled_scores = {name: coalesce(f"stored_{name}", name) for name in SCORE_COLUMNS}
    return (
        score_sentiment(unscored, lexicon)
        .withColumns({**filled_scores, "updated_date": lit(run_time)})
        .select(*messages.columns)
    )


def lexicon_coverage(
    texts: DataFrame, messages: DataFrame, lexicon: DataFrame, min_messages: int = 5
) -> DataFrame:
    """Return each frequent word with the mean stored polarity of its messages and its lexicon polarity."""
    return (
        texts.join(messages.filter("sentiment_polarity IS NOT NULL"), "message_id")
        .select(
            explode(extract_distinct_words("body")).alias("word"), "sentiment_polarity"
        )
        .groupBy("word")
        .agg(
            count("*").alias("message_count"),
            avg("sentiment_polarity").alias("mean_polarity"),
        )
        .filter(col("message_count") >= min_messages)
        .join(
            aggregate_word_scores(lexicon).selectExpr(
                "word", "polarity AS lexicon_polarity"
            ),
            "word",
            "left",
        )
    )
