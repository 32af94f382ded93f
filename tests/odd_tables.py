"""Small edge-case input tables. All values, including the malformed ones, are synthetic.

The data is skewed: one board, ticker, message and URL each account for a large share of their table.
Values cover nulls, ties, duplicates, midnight timestamps, band boundaries and near-miss spellings.
"""

import json
import random
from datetime import timedelta

from boardtape.settings import (
    BOARD_URL_PREFIX,
    EXPECTED_NOTICE,
    NOTICE_CLASS,
    QUOTE_LINK_ID,
    WATCHED_URL_PREFIX,
)
from tests.support import utc_datetime, iso_date

LAST_ID = 2**33 + 63
FRONTIER = LAST_ID + 40
TICKERS = ["hot", "aaa", "bbb", "ccc.b", "ddd", "HOT", ""]
BOARDS = [
    ("Hot-Stock-HOT-1", "usotc", "hot"),
    ("Hot-Stock-Two-HOT-2", "usotc", "hot"),
    ("Bob's-100%-Oil-AAA-3", "usotc", "aaa"),
    ("Café--BBB-4", "usotc", "bbb"),
    ("Renamed-CCC-4", "usotc", "ccc.b"),
    ("Shouting-DDD-5", "USOTC", "ddd"),
    ("Elsewhere-AAA-6", "nasdaq", "aaa"),
    ("Blank-7", "usotc", ""),
    ("No-Prices-NOP-8", "usotc", "nop"),
    ("Listed-Today-NEW-9", "usotc", "new"),
    ("Unresolved-UNR-10", "usotc", None),
    ("Lounge", None, None),
    ("Trailing-", None, None),
    ("No-Exchange-BBB-11", None, "bbb"),
]
NEW_CODES = ["Fresh-Co-FRSH-20", "ACME-123", "X-A-1-Y-A-1", "Chat", "-", "a.*-(b-$1"]
BOARD_CODES = [code for code, _, _ in BOARDS]
UNMATCHED_BOARD_CODES = [None, "", " Lounge ", "lounge"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    messages = _make_messages(rng)
    return {
        "messages": messages,
        "symbols": _make_symbols(rng),
        "message_payloads": _make_payloads(rng, messages),
        "message_texts": _make_texts(rng, messages),
        "id_probes": _make_probes(rng),
        "price_history": _make_history(rng),
        "price_feed": _make_feed(rng),
        "price_files": _make_price_files(),
        "page_captures": _make_captures(rng),
        "pages": [{"page_id": 1, "html": "<P CLASS=ad>buy<b>now"}, {"page_id": 2}],
        "fetch_failures": [
            {"ticker": ticker, "failed_at": utc_datetime("2021-12-14")}
            for ticker in ("aaa", "aaa", "BBB", "zzz")
        ],
        "corporate_actions": [
            {
                "action_id": action_id,
                "ticker": rng.choice(TICKERS),
                "action_type": rng.choice(["reverse_split"] * 4 + ["dividend", None]),
                "effective_date": _maybe_null(
                    rng,
                    iso_date("2021-12-16") - timedelta(days=rng.choice([0, 1, 20, 40])),
                ),
                "split_ratio": rng.choice([2.0, 8.0, 16.0, 1.0, 0.5, None]),
                "status": rng.choice(
                    ["confirmed"] * 5 + ["Confirmed", "cancelled", None]
                ),
                "recorded_at": utc_datetime("2021-10-01")
                + timedelta(days=rng.randrange(2)),
            }
            for action_id in range(60)
        ],
        "job_parameters": [
            {
                "name": "max_post_number",
                "value_int": FRONTIER,
                "value_date": iso_date("2020-01-01"),
            },
            {"name": "ticker_recent_date", "value_int": 5},
            {"name": "MAX_POST_NUMBER", "value_int": 1},
        ],
        "lexicon": [
            {"word": word, "polarity": polarity, "subjectivity": abs(polarity)}
            for word, polarity in [
                ("good", 0.5),
                ("good", 0.5),
                ("Good", 1.0),
                ("bad", -0.75),
                ("génial", 0.25),
                ("to the moon", 1.0),
                ("10x", 0.125),
                ("", 1.0),
            ]
        ],
    }


def _maybe_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _make_messages(rng) -> list[dict]:
    def make_message(message_id: int) -> dict:
        posted_at = utc_datetime("2021-12-15") - timedelta(
            days=rng.choice([rng.randrange(130), 1, 2, 20, 21, 45]),
            minutes=30 * rng.randrange(8),
            microseconds=rng.choice([0, 0, 1]),
        )
        fetch_delay = timedelta(hours=rng.choice([0, 0, 0.5, 1, 24, 25, 48, 700, -60]))
        return {
            "message_id": message_id,
            "status": rng.choice(["Active"] * 5 + [None, None, "active", "Error", ""]),
            "board_code": rng.choice(
                BOARD_CODES[:1] * 8
                + BOARD_CODES
                + UNMATCHED_BOARD_CODES
                + NEW_CODES[:1]
            ),
            "message_date": _maybe_null(rng, posted_at, 0.05),
            "sentiment_polarity": _maybe_null(rng, rng.randint(-8, 8) / 8),
            "sentiment_subjectivity": _maybe_null(rng, rng.randint(0, 8) / 8),
            "updated_date": _maybe_null(
                rng, min(posted_at + fetch_delay, utc_datetime("2021-12-15"))
            ),
        }

    ids = [
        LAST_ID - offset for offset in range(1500) if offset == 0 or rng.random() < 0.9
    ]
    return [make_message(message_id) for message_id in (*ids, -65, -64, -1, 0, 64)]


def _make_symbols(rng) -> list[dict]:
    return [
        {
            "symbol_id": 3 * index + 1,
            "board_code": code,
            "board_id": code.rpartition("-")[2] if "-" in code else None,
            "status": rng.choice(["active", "inactive"]),
            "exchange": exchange,
            "ticker": ticker,
            "price_data_available": {0: False, 4: None}.get(index, True),
            "created_date": [
                None,
                utc_datetime("2021-01-01"),
                utc_datetime("2021-01-01"),
                utc_datetime("2021-05-01"),
            ][index % 4],
        }
        for index, (code, exchange, ticker) in enumerate(BOARDS)
    ]


def _make_payloads(rng, messages) -> list[dict]:
    fields = {
        "status": ["Active", "Deleted", None, " Active"],
        "board_code": BOARD_CODES + NEW_CODES * 3 + UNMATCHED_BOARD_CODES,
        "message_date": [
            "2021-11-02 23:59:59",
            "2021-12-01 00:00:00",
            "2021-02-30 01:00:00",
            "",
            None,
        ],
        "sentiment_polarity": [0.5, -1, "0.25", "NaN", "0,5", None],
        "sentiment_subjectivity": [0.125, "1e-1", "n/a"],
        "Status": ["Pinned"],
        "quoted": [{"status": "Deleted"}],
    }
    pending_ids = [row["message_id"] for row in messages if row["status"] is None][:40]
    ids = (
        pending_ids
        + pending_ids[:1] * 25
        + [LAST_ID + 1, LAST_ID + 2, LAST_ID + 50_000, LAST_ID, 12345]
    )

    def make_payload() -> str | None:
        text = json.dumps(
            {
                key: rng.choice(options)
                for key, options in fields.items()
                if rng.random() < 0.5
            }
        )
        return rng.choice(
            [text] * 15 + [text[:-1], text + "}", "{}", "[]", "null", "", None]
        )

    rows = [
        {
            "message_id": rng.choice(ids),
            "fetched_at": utc_datetime("2021-12-13")
            + timedelta(hours=8 * rng.randrange(8)),
            "payload": make_payload(),
        }
        for _ in range(300)
    ]
    return rows + rows[:20]


def _make_texts(rng, messages) -> list[dict]:
    tokens = "good GOOD bad Génial genial 10x to the moon don't 株価 🚀".split()
    tokens += "$HOT $aaa. $ccc.B $$bbb9 $zzz $".split()

    def make_body() -> str | None:
        return _maybe_null(
            rng, rng.choice(" \t\n _").join(rng.choices(tokens, k=rng.randrange(7)))
        )

    ids = [row["message_id"] for row in rng.sample(messages, 500)] + [999]
    return [{"message_id": message_id, "body": make_body()} for message_id in ids]


def _make_probes(rng) -> list[dict]:
    boundary_offsets = [
        99,
        100,
        199,
        200,
        999,
        1000,
        1999,
        2000,
        9999,
        10000,
        19999,
        20000,
    ]
    rows = [
        {
            "message_id": FRONTIER + offset,
            "status": rng.choice(["Active"] * 5 + ["active", "Deleted", None]),
            "probed_at": utc_datetime("2021-12-15 10:00")
            + timedelta(minutes=5 * (offset // 7000 + rng.randrange(3))),
        }
        for offset in boundary_offsets
        + [rng.randrange(-20_000, 600_000) for _ in range(900)]
    ]
    return rows + rows[:30]


def _make_bar(rng, ticker: str, date, base_price: float) -> dict:
    prices = {
        name: base_price * rng.randint(12, 20) / 16
        for name in ("open", "high", "low", "close")
    }
    if rng.random() < 0.1:
        prices[rng.choice(list(prices))] = rng.choice([None, 0.0, -4 * base_price])
    volume = rng.choice([None, -5, 0, 100, 100, 9000, 2**33])
    return {"ticker": ticker, "date": date, **prices, "volume": volume}


def _make_history(rng) -> list[dict]:
    rows = []
    for ticker, base_price in zip(
        TICKERS, (1.0, 0.25, 2**-14, 4.0, 0.5, 1.0, 2.0), strict=True
    ):
        for days_ago in range(
            {"HOT": 1, "": 4}.get(ticker, 125), 40 if ticker == "ddd" else -1, -1
        ):
            date = iso_date("2021-12-08") - timedelta(days=days_ago)
            base_price *= rng.choice([1] * 20 + [0.25, 0.5, 0.5, 2, 16])
            if date.weekday() < 5 and rng.random() < 0.93:
                averaged = ticker != "aaa" and days_ago > 1
                num_bars = 3 if ticker == "hot" else 1
                rows += [
                    _make_bar(rng, ticker, date, base_price) | {"averaged": averaged}
                    for _ in range(num_bars)
                ]
    return rows


def _make_feed(rng) -> list[dict]:
    rows = []
    for fetched_at in (
        utc_datetime("2021-12-13 19:00"),
        utc_datetime("2021-12-14 00:00"),
        utc_datetime("2021-12-15 19:00"),
    ):
        for ticker in (
            "hot",
            "hot",
            "hot",
            "aaa",
            "ccc.b",
            "HOT",
            "",
            "new",
            "unasked",
        ):
            for days_ago in rng.sample(range(9), 6):
                bar = _make_bar(
                    rng,
                    ticker,
                    _maybe_null(rng, fetched_at.date() - timedelta(days=days_ago)),
                    1.0,
                )
                rows.append(
                    bar
                    | {"fetched_at": fetched_at}
                    | rng.choice([{}] * 8 + [{"close": float("nan")}])
                )
    return rows + rows[:10]


def _make_price_files() -> list[dict]:
    header = "Date,Open,High,Low,Close,Volume"
    bodies = [
        f"{header}\r\n2021-12-04,1,2,0.5,1.5,100\r\n\r\n{header}\r\n2021-12-07,1,1,1,1,1\r\nTotal,1,1,1,1,1",
        "2021-12-04,1.0,2,0.50,1.5,100\n2021-12-04,1,2,0.5,1.5,7",
        "2020-02-29,,NaN,-1,007,\n2021-02-29,1,1,1,1,1",
        "2021-01-04,1,1,1,1,9223372036854775807\n2021-01-05,1,1,1,1,9223372036854775808",
        "2021-01-06,1,1,1,1,1.0\n2021-1-7,1,1,1,1,1\n2021-01-08,1e3,1,1,1,1",
        "2021-01-09,.5,1,1,1,1\n2021-01-10, 1,1,1,1,1\n2021-01-11,1,1",
        "2021-01-12,1,1,1,1,1,\n2021-01-13,N/A,1,1,1,1.2K\n2021-01-14,1,1,1,1,1\r",
        "<html>Session expired</html>",
        "",
        None,
    ]
    return [
        {
            "file_id": file_id,
            "ticker": "hot",
            "fetched_at": utc_datetime("2021-12-10"),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def _make_captures(rng) -> list[dict]:
    def make_link_html(path: str) -> str:
        return f'<div><a id="{QUOTE_LINK_ID}" href="https://quotes.example/market/{path}">quote</a></div>'

    def make_notice_html(text: str) -> str:
        return f'<div><p class="wide {NOTICE_CLASS}">{text}</div>after'

    listings = [
        make_link_html("USOTC/HOT/quote"),
        make_link_html("USOTC/UNASKED/quote"),
        make_link_html("NASDAQ/HOT"),
    ]
    board_pages = listings * 3 + [
        make_link_html("/"),
        make_link_html("USOTC"),
        f"<!-- {listings[0]} -->",
        "",
        None,
    ]
    watched_pages = [make_notice_html(EXPECTED_NOTICE)] * 3 + [
        make_notice_html("On sale &amp; more"),
        make_notice_html(""),
        "503",
        None,
    ]
    board_urls = [
        BOARD_URL_PREFIX + code
        for code in BOARD_CODES[:1] * 8 + BOARD_CODES + NEW_CODES
    ]
    watched_urls = [WATCHED_URL_PREFIX + path for path in ("a", "a", "a", "A", "b")]
    unrelated_source = (["https://other.example/"], listings)
    sources = [(board_urls, board_pages)] * 3 + [
        (watched_urls, watched_pages),
        unrelated_source,
    ]
    return [
        {
            "capture_id": capture_id,
            "url": rng.choice(urls),
            "fetched_at": utc_datetime("2021-11-01")
            + timedelta(10 * rng.randrange(3), minutes=20 * rng.randrange(6)),
            "html": rng.choice(pages),
        }
        for capture_id, (urls, pages) in enumerate(rng.choices(sources, k=240))
    ]
