"""The prediction target, which scores each ticker-day's forward price gain, and its eligibility rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from boardtape.functions.numbers import ramp_score
from boardtape.operators.prices import (
    TICKER_DATE_KEY,
    ticker_window,
    add_forward_averages,
)

# An eligible day must exceed all three: days since the first bar, forward price and forward dollar volume.
MIN_AGE_DAYS = 60
MIN_PRICE = 0.00015
MIN_DOLLAR_VOLUME = 500

# Price multiples that give the maximum one-week and two-week scores, and the weights of those scores.
ONE_WEEK_MULTIPLE = 5
TWO_WEEK_MULTIPLE = 3
TARGET_WEIGHTS = (1.0, 0.5)
MAX_TARGET = sum(TARGET_WEIGHTS)

PRICE_RUN_THRESHOLD = 0.25


def add_first_date(bars: DataFrame) -> DataFrame:
    """Add the date of the ticker's first bar."""
    return bars.withColumn("first_date", F.min("date").over(ticker_window()))


def eligibility_rules(
    min_age_days: int = MIN_AGE_DAYS,
    min_price: float | Column = MIN_PRICE,
    min_volume: float = MIN_DOLLAR_VOLUME,
) -> dict[str, Column]:
    """Return the conditions a day must meet to get a target, keyed by failure reason.

    New listings are highly volatile, and inactive or illiquid ones cannot be sold at the quoted price.
    """
    return {
        "too_young": datediff("date", "first_date") > min_age_days,
        "no_price": col("ohlc") > 0,
        "inactive": col("two_wk_avg") > min_price,
        "thin": col("two_wk_vol") > min_volume,
    }


def is_target_eligible(**thresholds: float | Column) -> Column:
    """Return whether a day passes all ``eligibility_rules``; null counts as failing."""
    is_old_enough, has_price, is_active, is_liquid = eligibility_rules(
        **thresholds
    ).values()
    return is_old_enough & has_price & is_active & is_liquid


def target_score(weights: tuple[float, float] = TARGET_WEIGHTS) -> Column:
    """Return the weighted sum of the one-week and two-week gain scores, from 0 to the sum of the weights."""
    price = col("ohlc")
    one_week_score = ramp_score(col("one_wk_avg"), price, ONE_WEEK_MULTIPLE)
    two_week_score = ramp_score(col("two_wk_avg"), price, TWO_WEEK_MULTIPLE)
    return one_week_score * weights[0] + two_week_score * weights[1]


def add_target(daily: DataFrame) -> DataFrame:
    """Add ``target``, null for ineligible rows. Requires the forward averages and ``first_date``."""
    return daily.withColumn("target", when(is_target_eligible(), target_score()))


def label_bars(bars: DataFrame) -> DataFrame:
    """Add forward averages, ``first_date`` and ``target`` to daily bars, in one pass per ticker."""
    return add_target(add_first_date(add_forward_averages(bars)))


def compute_eligible_targets(bars: DataFrame) -> DataFrame:
    """Return the ticker, date and target of eligible daily bars only."""
    eligible_bars = add_first_date(add_forward_averages(bars)).filter(
        is_target_eligible()
    )
    return eligible_bars.select(*TICKER_DATE_KEY, target_score().alias("target"))


def is_price_run() -> Column:
    """Return whether the target reaches the price run threshold, rounded to six decimals to ignore noise."""
    return F.round("target", 6) >= PRICE_RUN_THRESHOLD
