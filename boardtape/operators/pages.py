"""Parse captured web pages for each board's ticker and each watched page's notice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, substr, when

from boardtape.functions.dates import HOUR, period_index
from boardtape.functions.markup import extract_first_element
from boardtape.functions.text import parse_quote_link
from boardtape.operators.keyed import get_max_row_per_key
from boardtape.operators.layout import lookup, share_shuffle
from boardtape.operators.ordered import (
    BLOCK_COLUMN,
    with_adjacent_row,
    with_running_totals,
)
from boardtape.settings import (
    BOARD_URL_PREFIX,
    EXPECTED_NOTICE,
    NOTICE_CLASS,
    QUOTE_LINK_ID,
    WATCHED_URL_PREFIX,
)
from boardtape.sources.scratch import materialize

CAPTURE_ORDER = ["fetched_at", "capture_id"]


def extract_page_value(
    pages: DataFrame, output_column: str, **selector: str
) -> DataFrame:
    """Replace ``html`` with a ``found`` flag and the ``extract_first_element`` value as ``output_column``."""
    passthrough_columns = [column for column in pages.columns if column != "html"]
    parsed = pages.withColumn("element", extract_first_element("html", **selector))
    return parsed.select(
        *passthrough_columns, "element.found", col("element.value").alias(output_column)
    )


def filter_board_captures(
    captures: DataFrame, url_prefix: str = BOARD_URL_PREFIX
) -> DataFrame:
    """Return the captures of board pages, with the URL after the prefix as ``board_code``."""
    return captures.filter(col("url").startswith(url_prefix)).select(
        "capture_id",
        substr("url", lit(len(url_prefix) + 1)).alias("board_code"),
        "fetched_at",
        "html",
    )


def extract_quote_links(pages: DataFrame, element_id: str = QUOTE_LINK_ID) -> DataFrame:
    """Extract each page's quote link as ``href`` and parse its ``exchange`` and ``ticker``."""
    links = extract_page_value(pages, "href", element_id=element_id, attribute="href")
    return links.withColumns(parse_quote_link(col("href")))


def build_link_periods(links: DataFrame) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each board's linked exchange and ticker.

    Pages without a parseable link are ignored. Each period ends when the next begins, and the
    current period has a null ``valid_to``.
    """
    board_key = ["board_code"]
    listing_columns = ["exchange", "ticker"]
    valid_links = links.filter("ticker IS NOT NULL").select(
        *board_key, *CAPTURE_ORDER, *listing_columns
    )
    deduplicated = materialize(
        get_max_row_per_key(
            valid_links, [*board_key, "fetched_at"], ["capture_id"]
        ).withColumn(BLOCK_COLUMN, period_index("fetched_at", HOUR))
    )
    numbered = with_running_totals(
        deduplicated.withColumn("seen", lit(1)), board_key, "fetched_at", ["seen"]
    )
    period_starts = share_shuffle(
        with_adjacent_row(numbered, board_key, ["fetched_at"], listing_columns)
        .filter(~struct(*listing_columns).eqNullSafe(col("neighbour")))
        .drop("neighbour")
    )
    periods = with_adjacent_row(
        period_starts,
        board_key,
        ["fetched_at"],
        ["fetched_at", "seen_ahead"],
        following=True,
    )
    return periods.select(
        *board_key,
        col("fetched_at").alias("valid_from"),
        col("neighbour.fetched_at").alias("valid_to"),
        *listing_columns,
        (coalesce("neighbour.seen_ahead", "seen_total") - col("seen_ahead")).alias(
            "captures"
        ),
    )


def find_stale_links(
    symbols: DataFrame, periods: DataFrame, messages: DataFrame
) -> DataFrame:
    """Find resolved boards whose page now links to a different listing, and count posts since the change."""
    current_links = periods.filter("valid_to IS NULL").selectExpr(
        "board_code", "exchange AS page_exchange", "ticker AS page_ticker", "valid_from"
    )
    stale_links = materialize(
        symbols.filter("ticker IS NOT NULL")
        .select("board_code", "exchange", "ticker")
        .join(current_links, "board_code")
        .filter("NOT (exchange <=> page_exchange AND ticker = page_ticker)")
    )
    post_counts = (
        lookup(
            messages,
            stale_links.select("board_code", "valid_from"),
            ["board_code"],
            "message_id",
        )
        .filter("message_date >= valid_from")
        .groupBy("board_code")
        .agg(count("*").alias("posts_since"))
    )
    return stale_links.join(post_counts, "board_code", "left").fillna(
        0, ["posts_since"]
    )


def extract_page_notices(
    captures: DataFrame,
    url_prefix: str = WATCHED_URL_PREFIX,
    css_class: str = NOTICE_CLASS,
) -> DataFrame:
    """Extract the ``notice`` from each capture of a watched page, or null if it is missing."""
    watched_captures = captures.filter(col("url").startswith(url_prefix))
    return extract_page_value(watched_captures, "notice", css_class=css_class).drop(
        "found"
    )


def page_alerts(
    notices: DataFrame, expected_notice: str = EXPECTED_NOTICE
) -> DataFrame:
    """Return the captures whose notice is ``missing`` or has ``changed`` from the exact expected text."""
    notice = col("notice")
    reason = when(notice.isNull(), "missing").otherwise("changed")
    return notices.filter(~notice.eqNullSafe(expected_notice)).select(
        "capture_id", "url", "fetched_at", reason.alias("reason"), notice
    )


def notice_changes(
    notices: DataFrame,
    stored_notices: DataFrame,
    expected_notice: str = EXPECTED_NOTICE,
) -> DataFrame:
    """Return the captures whose notice differs from the previous capture of the same URL.

    A URL's earliest capture is compared with its row in ``stored_notices``, falling back to the
    expected text. ``notices`` is read twice.
    """
    hourly_blocks = notices.withColumn(BLOCK_COLUMN, period_index("fetched_at", HOUR))
    with_previous = with_adjacent_row(hourly_blocks, ["url"], CAPTURE_ORDER, ["notice"])
    stored_state = stored_notices.select("url", struct("notice").alias("memory"))
    previous = coalesce(
        "neighbour", "memory", struct(lit(expected_notice).alias("notice"))
    )
    return (
        lookup(with_previous, stored_state, ["url"], "capture_id", "left")
        .select(
            "capture_id",
            "url",
            "fetched_at",
            previous["notice"].alias("previous_notice"),
            "notice",
        )
        .filter("NOT notice <=> previous_notice")
    )
