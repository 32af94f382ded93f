"""Entry points for ticker sentiment and post volume."""

from pyspark.sql import DataFrame, SparkSession

from boardtape.operators import lexicon, networks, sentiment
from boardtape.operators.layout import repartition_if_small
from boardtape.operators.prices import get_trading_days
from boardtape.sources.warehouse import read_tables
from boardtape.tables import DAILY_SOURCES, LEXICON, MESSAGE_TEXTS, MESSAGES, SYMBOLS


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily post count, sentiment and rank of each OTC ticker."""
    return sentiment.daily_ranking(_load_unranked_sentiment(spark, folder))


def sentiment_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Compare final daily sentiment with its point-in-time value at end of day, to expose look-ahead bias."""
    return sentiment.sentiment_as_known(*read_tables(spark, folder, MESSAGES, SYMBOLS))


def top_discussed_tickers(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """List each day's most discussed tickers, with their previous-day rank and streak length."""
    return sentiment.get_top_discussed(daily_sentiment(spark, folder), places)


def post_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a ticker's post count is several times its baseline."""
    return sentiment.post_spikes(_load_unranked_sentiment(spark, folder))


def next_bar_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute posts from non-trading days to the next bar. The daily table drops these posts."""
    history, messages, symbols = read_tables(spark, folder, *DAILY_SOURCES)
    daily_totals = sentiment.aggregate_daily_totals(messages, symbols)
    return sentiment.next_bar_sentiment(daily_totals, get_trading_days(history))


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message text for polarity and subjectivity using the lexicon."""
    texts, lexicon_df = read_tables(spark, folder, MESSAGE_TEXTS, LEXICON)
    return lexicon.score_sentiment(
        repartition_if_small(texts, "message_id"), lexicon_df
    )


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the lexicon with the stored scores and report frequent out-of-vocabulary words."""
    texts, messages, lexicon_df = read_tables(
        spark, folder, MESSAGE_TEXTS, MESSAGES, LEXICON
    )
    return lexicon.lexicon_coverage(
        repartition_if_small(texts, "message_id"), messages, lexicon_df
    )


def ticker_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages on each ticker's boards that mention another ticker by cashtag."""
    return networks.ticker_mentions(
        *read_tables(spark, folder, MESSAGE_TEXTS, MESSAGES, SYMBOLS)
    )


def ticker_attention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score tickers by PageRank over the graph of cross-ticker mentions."""
    return networks.compute_mention_pagerank(ticker_mentions(spark, folder))


def _load_unranked_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.daily_sentiment(*read_tables(spark, folder, MESSAGES, SYMBOLS))
