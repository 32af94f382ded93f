"""Entry points that combine posts and prices: additional features and analyses of predictive power."""

from pyspark.sql import DataFrame, SparkSession

from boardtape.jobs.daily_table import get_current_daily_rows
from boardtape.operators import comovement, promotions, sentiment, series, studies
from boardtape.operators.daily_table import build_bar_features
from boardtape.operators.prices import build_daily_bars
from boardtape.operators.splits import select_labelled_rows
from boardtape.sources.warehouse import Warehouse, read_table, read_tables
from boardtape.tables import DAILY_SOURCES, MESSAGE_TEXTS, PRICE_BARS


def trailing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing return, volatility and post activity for each bar, without look-ahead."""
    return series.compute_trailing_indicators(_load_unranked_features(spark, folder))


def weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each ticker's bars and posts by week, with weeks starting on Monday."""
    history, messages, symbols = read_tables(spark, folder, *DAILY_SOURCES)
    return series.weekly_summary(
        build_daily_bars(history), sentiment.preaggregate_messages(messages, symbols)
    )


def price_run_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive high-target days into episodes, with each episode's peak and post count."""
    return series.price_run_episodes(_load_daily_table(spark, folder))


def target_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the target by post rank and sentiment to test whether either predicts price gains."""
    return studies.target_by_rank(
        select_labelled_rows(_load_daily_table(spark, folder))
    )


def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each model feature and the target."""
    return studies.compute_feature_correlations(
        select_labelled_rows(_load_daily_table(spark, folder))
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the model features and target."""
    return studies.compute_feature_quantiles(
        select_labelled_rows(_load_daily_table(spark, folder))
    )


def posts_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether posts lead or lag price moves, at offsets of up to five bars in each direction."""
    return studies.posts_lead_lag(_load_unranked_features(spark, folder))


def spike_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the typical price path from five bars before a post spike to ten bars after it."""
    history, messages, symbols = read_tables(spark, folder, *DAILY_SOURCES)
    spikes = sentiment.post_spikes(sentiment.daily_sentiment(messages, symbols))
    return studies.compute_event_study(spikes, build_daily_bars(history))


def detect_promotions(
    spark: SparkSession,
    folder: str,
    further_signals: int = promotions.PromotionThresholds.further_signals,
) -> DataFrame:
    """Flag post surges that coincide with anomalous sentiment, cross-ticker mentions, volume or price."""
    history, messages, symbols, texts = read_tables(
        spark, folder, *DAILY_SOURCES, MESSAGE_TEXTS
    )
    anomalies = promotions.compute_activity_anomalies(
        messages, texts, symbols, build_daily_bars(history)
    )
    return promotions.flag_promotions(
        anomalies, promotions.PromotionThresholds(further_signals=further_signals)
    )


def comoving_tickers(
    spark: SparkSession, folder: str, min_similarity: float = 0.75
) -> DataFrame:
    """Find ticker pairs with similar daily price moves, a possible sign of joint promotion."""
    bars = build_daily_bars(read_table(spark, folder, PRICE_BARS))
    return comovement.find_comoving_tickers(bars, min_similarity)


def _load_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    return get_current_daily_rows(Warehouse(spark, folder))


def _load_unranked_features(spark: SparkSession, folder: str) -> DataFrame:
    return build_bar_features(*read_tables(spark, folder, *DAILY_SOURCES), ranked=False)
