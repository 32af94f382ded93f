from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, col, expr

from boardtape.jobs import daily_table as jobs
from boardtape.operators import daily_table, prices, splits
from boardtape.operators.target import add_target, target_score
from boardtape.sources.warehouse import Warehouse
from boardtape.tables import BOARD_DATE, MESSAGES, PRICE_BARS, SYMBOLS
from tests.support import (
    utc_datetime,
    iso_date,
    frame,
    to_records,
    values,
    write_inputs,
)
from tests.task_totals import task_totals


def make_flat_bar(ticker: str, date, price: float, volume: int = 100) -> dict:
    return {
        "ticker": ticker,
        "date": date,
        "volume": volume,
        **dict.fromkeys(prices.PRICE_COLUMNS, price),
    }


def assert_unique_positive_ids(df) -> None:
    ids = [idx for (idx,) in values(df, "idx")]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_forward_averages_use_row_based_windows_per_ticker(spark):
    bars = [
        make_flat_bar(ticker, iso_date("2021-01-01") + timedelta(days=n * n), n * scale)
        for ticker, scale in (("a", 1.0), ("b", 50.0))
        for n in range(1, 13)
    ]
    averages_df = prices.add_forward_averages(
        prices.build_daily_bars(frame(spark, PRICE_BARS, bars))
    )
    assert values(
        averages_df.filter("ticker = 'a' AND ohlc IN (1, 8, 11, 12)"),
        "ohlc",
        *prices.FORWARD_AVERAGE_COLUMNS,
    ) == [
        (1, 4, 6.5, 600),
        (8, 10.5, 10.5, 1000),
        (11, 12, 12, 1150),
        (12, None, None, 1200),
    ]


def test_target_score_halves_only_the_two_week_gain(spark):
    cases = [
        (0.5, 0.5, 0),
        (1, 1, 0),
        (3, 2, 0.75),
        (5, 3, 1.5),
        (6, 4, 1.5),
        (0.5, 4, 0.5),
        ("NULL", 2, "NULL"),
    ]
    values_sql = ", ".join(
        f"(1D, {one_wk_avg}, {two_wk_avg}, double({expected}))"
        for one_wk_avg, two_wk_avg, expected in cases
    )
    daily_df = spark.sql(
        f"VALUES {values_sql} AS days(ohlc, one_wk_avg, two_wk_avg, wanted)"
    )
    assert all(
        actual == expected
        for actual, expected in daily_df.select(target_score(), "wanted").collect()
    )


def test_eligibility_thresholds_are_exclusive(spark):
    daily_df = spark.sql(
        """SELECT *, DATE '2021-01-01' AS first_date, 1D AS one_wk_avg FROM VALUES
        ('passes', DATE '2021-03-03', 1D, 1D, 501D),
        ('sixty days old', DATE '2021-03-02', 1, 1, 501),
        ('no price', DATE '2021-03-03', 0, 1, 501),
        ('at the price floor', DATE '2021-03-03', 1, 0.00015, 501),
        ('no later price', DATE '2021-03-03', 1, NULL, 501),
        ('at the volume floor', DATE '2021-03-03', 1, 1, 500)
        AS days(name, date, ohlc, two_wk_avg, two_wk_vol)"""
    )
    assert values(add_target(daily_df).filter("target IS NOT NULL"), "name") == [
        ("passes",)
    ]


def test_daily_ranking_counts_tickers_without_price_bars(spark):
    exchange_by_board = {
        "a1": "usotc",
        "a2": "usotc",
        "b1": "usotc",
        "c1": "usotc",
        "e1": "nasdaq",
    }
    scores_by_board = {
        "a1": [1, None],
        "a2": [0],
        "b1": [0, 0, 0],
        "c1": [-1],
        "e1": [1, 1, 1, 1],
    }
    features_df = daily_table.build_bar_features(
        frame(
            spark,
            PRICE_BARS,
            [make_flat_bar(ticker, iso_date("2021-03-01"), 1) for ticker in "acde"],
        ),
        frame(
            spark,
            MESSAGES,
            [
                {
                    "board_code": code,
                    "message_date": utc_datetime("2021-03-01 23:59:59"),
                    "sentiment_polarity": score,
                }
                for code, scores in scores_by_board.items()
                for score in scores
            ],
        ),
        frame(
            spark,
            SYMBOLS,
            [
                {"board_code": c, "ticker": c[0], "exchange": e}
                for c, e in exchange_by_board.items()
            ],
        ),
    )
    assert values(
        features_df, "ticker", "sentiment_polarity", "posts", "daily_ranking"
    ) == [
        ("a", 0.5, 3, 1),
        ("c", -1, 1, 3),
        ("d", 0, 0, None),
        ("e", 0, 0, None),
    ]


def test_split_assignment_is_deterministic_by_key_and_unbiased(spark):
    df = spark.range(40_000).selectExpr(
        "string(id % 20) AS ticker", "DATE '2015-01-01' + int(id DIV 20) AS date"
    )
    flagged_df = splits.add_split_flags(df)
    subset_df = splits.add_split_flags(df.filter("ticker < '2'").repartition(7))
    assert set(values(subset_df)) < set(values(flagged_df))
    for group_expr in ("ticker", "year(date)", "dayofweek(date)"):
        train_fractions_df = flagged_df.groupBy(expr(group_expr)).agg(
            avg(col("working_train").cast("int"))
        )
        assert all(
            abs(fraction - 0.75) < 0.05 for _, fraction in train_fractions_df.collect()
        )


def test_disjoint_flags_exclude_validation_rows_from_test_set(spark):
    flagged_df = splits.add_split_flags(spark.range(1000), keys=["id"], disjoint=True)
    assert flagged_df.filter("model_development_test AND working_validation").isEmpty()
    assert 140 < flagged_df.filter("model_development_test").count() < 240


def test_materialized_table_is_reused_until_sources_change(spark, tmp_path, target):
    bars = [make_flat_bar(ticker, iso_date("2021-03-01"), 1) for ticker in "abc"]
    warehouse = Warehouse(
        spark, target, write_inputs(tmp_path / "inputs", price_history=bars[:1])
    )
    assert (
        jobs.build_board_date(warehouse).inputFiles()
        == jobs.get_current_daily_rows(warehouse).inputFiles()
    )
    write_inputs(tmp_path / "inputs", price_history=bars[:2])
    assert jobs.get_current_daily_rows(warehouse).count() == 2
    jobs.build_board_date(warehouse)
    warehouse.append(PRICE_BARS, frame(spark, PRICE_BARS, bars[2:]))
    assert jobs.get_current_daily_rows(warehouse).count() == 3


def test_series_bounds_scan_input_once(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "string(id % 3) AS ticker", "DATE '2021-01-01' + int(id DIV 3) AS date"
    )
    with task_totals(spark, tmp_path / "log") as totals:
        assert len(to_records(daily_table.series_ends(df))) == 3
    assert totals["read"] == 600


def test_series_bounds_find_month_of_tenth_latest_bar(spark):
    january = [iso_date("2021-01-30"), iso_date("2021-01-31")]
    march = [iso_date("2021-03-02") + timedelta(days=n) for n in range(10)]
    dates_by_ticker = {
        "nine": january + march[:9],
        "ten": january + march,
        "young": march[:1],
        None: march,
    }
    rows = [
        {"ticker": ticker, "date": date, "idx": 100 * ticker_index - date_index}
        for ticker_index, (ticker, dates) in enumerate(dates_by_ticker.items(), 1)
        for date_index, date in enumerate(dates)
    ]
    bounds_df = daily_table.series_ends(
        frame(spark, BOARD_DATE, rows), greatest=["idx"]
    )
    assert values(
        bounds_df, "ticker", "first_date", "tail_date", "latest_date", "idx"
    ) == [
        ("nine", january[0], january[0], march[8], 100),
        ("ten", january[0], march[0], march[9], 200),
        ("young", march[0], march[0], march[0], 300),
    ]
    assert daily_table.series_ends(frame(spark, BOARD_DATE, [])).isEmpty()
