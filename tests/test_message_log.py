import random

import pytest

from boardtape.operators.frontier import (
    SLOT_DURATION,
    advance_frontier,
    catch_up_runs,
    compute_frontier_path,
    compute_slot_moves,
)
from boardtape.operators.symbols import parse_board_codes
from boardtape.plans.boards import register_boards
from boardtape.sources.payloads import parse_payloads
from boardtape.sources.warehouse import read_table
from boardtape.tables import (
    ID_PROBES,
    JOB_PARAMETERS,
    MESSAGE_PAYLOADS,
    MESSAGES,
    SYMBOLS,
)
from tests.support import (
    assert_same_rows,
    utc_datetime,
    frame,
    read_input,
    run_reference_sql,
    values,
)


def expected_frontier(frontier: int, active_ids) -> int:
    in_band_ids = (
        n
        for n in active_ids
        for band_start in (100, 1_000, 10_000)
        if band_start <= n - frontier < 2 * band_start
    )
    return max(in_band_ids, default=frontier)


def parse_payload_column(spark, texts, column: str) -> dict:
    payloads_df = frame(spark, MESSAGE_PAYLOADS, [{"payload": text} for text in texts])
    return dict(values(parse_payloads(payloads_df), "payload", column))


@pytest.mark.parametrize(
    ("live", "expected"),
    [([150, 1500], 1500), ([50, 200, 2000, 20000], 0), ([100], 100), ([19999], 19999)],
)
def test_frontier_advances_only_within_probe_bands(spark, live, expected):
    probes = [{"message_id": n, "status": "Active"} for n in live]
    probes.append({"message_id": 1999, "status": "active"})
    assert values(advance_frontier(frame(spark, ID_PROBES, probes), 0)) == [(expected,)]


def test_frontier_path_covers_long_outage_in_multiple_passes(spark):
    probes_df = spark.range(1_000_000).selectExpr(
        "id AS message_id", "'Active' AS status"
    )
    assert values(compute_frontier_path(probes_df, 0, fan_in=4)) == [
        (move, 19_999 * move) for move in range(1, 51)
    ]


@pytest.mark.parametrize(
    ("fan_in", "last_id"), [(3, 2**33 - 400_000), (64, 2**33 + 150_000)]
)
def test_catch_up_plan_matches_sequential_runs(spark, monkeypatch, fan_in, last_id):
    monkeypatch.setattr("boardtape.operators.frontier._MOVES_AT_ONCE", 7)
    frontier = start = 2**33
    small_step_ids = range(start + 150, start + 6_000, 150)
    active_ids = {
        *small_step_ids,
        *random.Random(1).sample(range(start + 24_000, start + 600_000), 900),
        2**62,
    }
    log_end, expected = last_id, []
    while (
        next_frontier := expected_frontier(frontier, active_ids)
    ) != frontier or log_end < frontier:
        frontier = next_frontier
        batch_end = min(next_frontier, log_end + 10_000)
        expected.append(
            (
                len(expected) + 1,
                frontier,
                *((log_end + 1, batch_end) if batch_end > log_end else (None, None)),
            )
        )
        log_end = max(log_end, batch_end)
    probes_df = frame(
        spark,
        ID_PROBES,
        [{"message_id": n, "status": "Active"} for n in [*active_ids, *small_step_ids]],
    )
    assert len(expected) > 30
    assert (
        values(
            catch_up_runs(
                compute_frontier_path(probes_df, start, fan_in), start, last_id
            )
        )
        == expected
    )


def test_thousand_slots_run_in_at_most_four_spark_jobs(spark):
    rng, frontier, probes, expected = random.Random(2), 500, [], []
    for slot in range(1_000):
        slot_start = utc_datetime("2021-01-01") + slot * SLOT_DURATION
        active_ids = [
            frontier
            + rng.choice([-5, 99, 100, 199, 200, 1_999, 2_000, 19_999, 20_000, 70_000])
            for _ in range(3)
        ]
        probes += [
            {
                "message_id": n,
                "status": "Active",
                "probed_at": slot_start + SLOT_DURATION * 0.999,
            }
            for n in active_ids
        ]
        if (next_frontier := expected_frontier(frontier, active_ids)) != frontier:
            expected.append((slot_start, frontier, next_frontier))
        frontier = next_frontier
    sc = spark.sparkContext
    sc.setJobGroup("slots", "folding the slots")
    try:
        assert (
            values(compute_slot_moves(frame(spark, ID_PROBES, probes), 500)) == expected
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("slots")) <= 4


def test_payload_must_be_a_single_valid_json_object(spark):
    # Synthetic responses, most of them intentionally malformed.
    expected_outcomes = {
        '\n {"status": null}\n': "usable",
        '{"st\\u0061tus": "Active"}': "usable",
        "{}": "empty",
        '{"Status": "Active", "quoted": {"status": "Active"}}': "empty",
        '{"status": "Active"} trailing': "malformed",
        '{"status": "Active"}]': "malformed",
        '{"status": "Active"},{"seal": "0"}]': "malformed",
        '{"status": "Active"},{}': "malformed",
        '{"status": "Active",}': "malformed",
        '{"status": "Act': "malformed",
        "{'status': 'Active'}": "malformed",
        '[{"status": "Active"}]': "malformed",
        '"{}"': "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
    }
    assert (
        parse_payload_column(spark, expected_outcomes, "outcome") == expected_outcomes
    )


def test_unparseable_payload_values_become_null(spark):
    scores = {"1": 1, "-2.5E-1": -0.25, '"0.5"': 0.5}
    scores |= dict.fromkeys(
        ["1e999", '"NaN"', '"Infinity"', '"1d"', '"0x1p0"', '""', "true", "[1]", "null"]
    )
    expected = {
        f'{{"sentiment_polarity": {text}}}': value for text, value in scores.items()
    }
    assert parse_payload_column(spark, expected, "sentiment_polarity") == expected

    timestamps = {
        "2020-02-29 23:59:59": utc_datetime("2020-02-29 23:59:59"),
        "2021-09-26 02:30:00": utc_datetime("2021-09-26 02:30"),
    }
    invalid_timestamps = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01T00:00:00",
        "2021-01-01",
    ]
    timestamps |= dict.fromkeys(invalid_timestamps)
    expected = {
        f'{{"message_date": "{text}"}}': value for text, value in timestamps.items()
    }
    assert parse_payload_column(spark, expected, "message_date") == expected


def test_register_boards_is_idempotent_and_assigns_new_ids(spark, sample, target):
    inserted_df = register_boards(spark, sample, target)
    assert_same_rows(
        inserted_df.drop("symbol_id"), run_reference_sql(sample, "new_boards")
    )
    existing_ids = [row["symbol_id"] for row in read_input(sample, "symbols")]
    assert min(values(inserted_df, "symbol_id"))[0] > max(existing_ids)
    assert register_boards(spark, sample, target).isEmpty()
    assert (
        len(set(values(read_table(spark, target, SYMBOLS), "symbol_id")))
        == len(existing_ids) + inserted_df.count()
    )


def test_board_codes_are_split_on_last_hyphens(spark):
    expected = {
        ("Acme-Corp-ACME-123", "ACME", "123", "Acme Corp"),
        ("ACME-123", "ACME", "123", "ACME 123"),
        ("X-A-1-Y-A-1", "A", "1", "X Y"),
        ("Bob's-Oil-B.*-7", "B.*", "7", "Bob's Oil"),
        ("Open--", "", "", "Open"),
        ("Lounge", None, None, None),
    }
    boards_df = parse_board_codes(
        frame(spark, SYMBOLS, [{"board_code": row[0]} for row in expected])
    )
    assert (
        set(values(boards_df, "board_code", "symbol", "board_id", "name")) == expected
    )
