"""Row-by-row reference implementations for validating Spark jobs that cannot be expressed in SQL."""

import re
from datetime import UTC, datetime
from html import unescape
from itertools import groupby
from operator import itemgetter

import duckdb
import pyarrow as pa

from boardtape import settings
from boardtape.plans.catalog import load_sql_statement
from boardtape.tables import SYMBOLS
from tests.support import connect_duckdb, read_input, run_reference_sql

HIDDEN_HTML_PATTERN = re.compile(
    r"<!--.*?(-->|\Z)|<(script|style)\b.*?(</\2>|\Z)", re.S | re.I
)
TAG_PATTERN = re.compile(r"""<(/?)([a-z]\w*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.I)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")


def find_element(html: str | None, predicate) -> tuple[dict, str] | None:
    """Parse the whole page and return the attributes and text of the first element matching ``predicate``."""
    elements, open_elements = [], []
    tokens = TAG_PATTERN.split(HIDDEN_HTML_PATTERN.sub("", html or ""))
    for closing, tag, markup, text in zip(
        *(tokens[start::4] for start in (1, 2, 3, 4)), strict=True
    ):
        tag = tag.lower()
        open_tags = [element["name"] for element in open_elements]
        if not closing:
            attributes = {
                key.lower(): unescape("".join(value))
                for key, *value in ATTRIBUTE_PATTERN.findall(markup)
            }
            elements.append({"name": tag, "attributes": attributes, "text": ""})
            if tag not in ("br", "meta", "img", "hr"):
                open_elements.append(elements[-1])
        elif tag in open_tags:
            del open_elements[-1 - open_tags[::-1].index(tag) :]
        for element in open_elements:
            element["text"] += unescape(text)
    return next(
        (
            (node["attributes"], node["text"])
            for node in elements
            if predicate(node["attributes"])
        ),
        None,
    )


def find_text_by_class(html: str | None, class_name: str) -> str | None:
    element = find_element(
        html, lambda attributes: class_name in attributes.get("class", "").split()
    )
    return element and element[1]


def read_captures_with_prefix(data_dir: str, prefix: str) -> list[dict]:
    captures = sorted(
        read_input(data_dir, "page_captures"),
        key=itemgetter("fetched_at", "capture_id"),
    )
    return [capture for capture in captures if capture["url"].startswith(prefix)]


def expected_board_pages(data_dir: str) -> list[dict]:
    """Return the parsed board page captures, ordered by fetch time."""
    pages = read_captures_with_prefix(data_dir, settings.BOARD_URL_PREFIX)
    for page in pages:
        link = find_element(
            page.pop("html"),
            lambda attributes: attributes.get("id") == settings.QUOTE_LINK_ID,
        )
        href = link and link[0].get("href")
        url_parts = (href or "").lower().split("/")
        exchange, ticker = url_parts[4:6] if len(url_parts) >= 6 else (None, None)
        board_code = page.pop("url").removeprefix(settings.BOARD_URL_PREFIX)
        page.update(
            board_code=board_code,
            found=bool(link),
            href=href,
            exchange=exchange,
            ticker=ticker,
        )
    return pages


def expected_resolved_symbols(data_dir: str, symbols: list[dict]) -> list[dict]:
    latest_pages = {page["board_code"]: page for page in expected_board_pages(data_dir)}
    for row in symbols:
        page = latest_pages.get(row["board_code"])
        if row["ticker"] is None and page and page["ticker"] is not None:
            row.update(
                exchange=page["exchange"],
                ticker=page["ticker"],
                modified_date=settings.RUN_TIME,
            )
    return symbols


def expected_link_periods(data_dir: str) -> list[dict]:
    linked_pages = [
        page for page in expected_board_pages(data_dir) if page["ticker"] is not None
    ]
    periods, open_periods = [], {}
    for (code, fetched_at), page in {
        (row["board_code"], row["fetched_at"]): row for row in linked_pages
    }.items():
        listing = {
            "board_code": code,
            "exchange": page["exchange"],
            "ticker": page["ticker"],
        }
        if not listing.items() <= open_periods.setdefault(code, {}).items():
            open_periods[code]["valid_to"] = fetched_at
            open_periods[code] = listing | {
                "valid_from": fetched_at,
                "valid_to": None,
                "captures": 0,
            }
            periods.append(open_periods[code])
        open_periods[code]["captures"] += 1
    return periods


def expected_notices(data_dir: str) -> list[dict]:
    """Return the watched page captures with their notice text, ordered by fetch time."""
    captures = read_captures_with_prefix(data_dir, settings.WATCHED_URL_PREFIX)
    for capture in captures:
        capture["notice"] = find_text_by_class(
            capture.pop("html"), settings.NOTICE_CLASS
        )
    return captures


def notice_changes(data_dir: str) -> list[dict]:
    last_notices, changes = {}, []
    for capture in expected_notices(data_dir):
        previous = last_notices.get(capture["url"], settings.EXPECTED_NOTICE)
        if capture["notice"] != previous:
            changes.append(capture | {"previous_notice": previous})
        last_notices[capture["url"]] = capture["notice"]
    return changes


def frontier_moves(data_dir: str) -> list[dict]:
    (frontier,) = run_reference_sql(data_dir, "stored_frontier")["frontier"].to_pylist()
    probes = sorted(read_input(data_dir, "id_probes"), key=itemgetter("probed_at"))
    moves = []
    for slot, slot_probes in groupby(
        probes, lambda probe: probe["probed_at"].timestamp() // 600
    ):
        offsets = [
            probe["message_id"] - frontier
            for probe in slot_probes
            if probe["status"] == "Active"
        ]
        if hits := [
            n
            for n in offsets
            if 100 <= n < 200 or 1000 <= n < 2000 or 10000 <= n < 20000
        ]:
            start = datetime.fromtimestamp(slot * 600, UTC)
            moves.append(
                dict(
                    slot_start=start,
                    old_frontier=frontier,
                    new_frontier=frontier + max(hits),
                )
            )
            frontier += max(hits)
    return moves


def expected_streamed_history(data_dir: str) -> pa.Table:
    """Return the price history after running the daily load once per fetch date."""
    connection = connect_duckdb(data_dir)
    connection.execute("CREATE TABLE deliveries AS FROM price_feed")
    for (day,) in connection.execute(
        "SELECT DISTINCT fetched_at::DATE FROM deliveries ORDER BY 1"
    ).fetchall():
        _store(
            connection,
            "price_feed",
            f"FROM deliveries WHERE fetched_at::DATE = '{day}'",
        )
        load_sql = load_sql_statement("refresh_price_history").replace(
            "2021-12-15", str(day)
        )
        _store(connection, "price_history", load_sql)
    return pa.table(connection.sql("FROM price_history"))


def _store(connection: duckdb.DuckDBPyConnection, table: str, statement: str) -> None:
    connection.execute(f"CREATE OR REPLACE TABLE {table} AS {statement}")
