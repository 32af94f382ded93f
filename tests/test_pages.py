import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardtape.functions.markup import find_first_element
from boardtape.plans import boards, pages
from boardtape.settings import EXPECTED_NOTICE
from boardtape.sources.warehouse import read_table
from boardtape.tables import PAGE_ALERTS
from tests import brute_force
from tests.support import assert_same_rows, read_input


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


# Synthetic HTML, much of it deliberately malformed.
@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="x ad\ty"> a <b>b</b>&amp;&nbsp;</div>c', " a b& "),
        ("<DIV CLASS=ad></div>", ""),
        ("<div class='ad'><div>a</div>b<br>c</div>d", "abc"),
        ("<ul><li class=ad>a<i>b</ul>c", "ab"),
        ("<p class=ad>a</b>b &copy", "ab ©"),
        ("<p class=ad>a<!-- b --><script>'</p>'</script><style>c</style>d</p>", "ad"),
        ("<p class=ad>1 < 2<a hre", "1 < 2"),
        ("<p class=ad>a<![if x]>b<![other]>c", "abc"),
        pytest.param(
            f"<p class=ad>&#{'9' * 5000};",
            "\N{REPLACEMENT CHARACTER}",
            id="endless entity",
        ),
        pytest.param(f"<p class=ad>&#{'0' * 5000}65;", "A", id="padded entity"),
        ('<div class="ad"/>a<br/>b</div>c', "ab"),
        ("<script src=x /><p class=ad>a</p></script>", None),
        ("<img class=ad>a", ""),
        ('<p title="a > b" class="&#97;d">x</p><p class=ad>y</p>', "x"),
        ('<p class="Ad add" data-class="ad" class="ad">a</p>', None),
        ('<p class="x&nbsp;ad">a</p>', None),
        ("<!-- cut off <b> <p class=ad>a</p>", None),
        ("<script><p class=ad>a</p>", None),
        (None, None),
    ],
)
def test_find_first_element_by_class_returns_text(html, text):
    assert find_first_element(html, None, "ad", None) == (text is not None, text)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<a data-id=q href=no><A HREF='a&#47;b&amp;c' ID = q>", (True, "a/b&c")),
        ("<span id=q></span><a id=q href=later>", (True, None)),
        ("<a id=q href>", (True, "")),
        ("<a id=Q href=x><a id=q2 href=x>", (False, None)),
    ],
)
def test_find_first_element_by_id_returns_attribute(html, expected):
    assert find_first_element(html, "q", None, "href") == expected


@settings(database=None, derandomize=True, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!?[]&#;-='\" xp9", "<p class=ad>", "</p>", "<script>", "<![", "<!--"]
        )
    )
)
def test_find_first_element_handles_arbitrary_markup(fragments):
    found, text = find_first_element("".join(fragments), None, "ad", None)
    assert found == (text is not None)


def test_element_is_extracted_from_every_page(spark, folder):
    expected = read_input(folder, "pages")
    for page in expected:
        text = brute_force.find_text_by_class(page.pop("html"), "ad")
        page.update(found=text is not None, element_text=text)
    assert_same_rows(pages.extract_page_element(spark, folder), expected)


def test_read_board_pages_extracts_listings(spark, folder):
    assert_same_rows(
        boards.read_board_pages(spark, folder), brute_force.expected_board_pages(folder)
    )


def test_resolve_tickers_uses_latest_page_and_is_idempotent(spark, folder, target):
    expected = brute_force.expected_resolved_symbols(
        folder, read_input(folder, "symbols")
    )
    assert expected != read_input(folder, "symbols")
    for _ in range(2):
        assert_same_rows(boards.resolve_tickers(spark, folder, target), expected)


def test_ticker_history_starts_new_period_on_each_link_change(spark, folder):
    assert_same_rows(
        boards.board_ticker_history(spark, folder),
        brute_force.expected_link_periods(folder),
    )


def test_stale_links_count_posts_since_link_change(spark, folder):
    current_periods = {
        period["board_code"]: period
        for period in brute_force.expected_link_periods(folder)
    }
    dated_messages = [
        row for row in read_input(folder, "messages") if row["message_date"]
    ]
    expected = [
        {
            **{name: board[name] for name in ("board_code", "exchange", "ticker")},
            "page_exchange": page["exchange"],
            "page_ticker": page["ticker"],
            "valid_from": page["valid_from"],
            "posts_since": sum(
                row["board_code"] == board["board_code"]
                and row["message_date"] >= page["valid_from"]
                for row in dated_messages
            ),
        }
        for board in read_input(folder, "symbols")
        if board["ticker"] is not None
        and (page := current_periods.get(board["board_code"]))
        and (page["exchange"], page["ticker"]) != (board["exchange"], board["ticker"])
    ]
    assert expected
    assert_same_rows(boards.stale_ticker_links(spark, folder), expected)


def test_alert_is_stored_for_each_missing_or_changed_notice(spark, folder, target):
    expected = [
        capture | {"reason": "missing" if capture["notice"] is None else "changed"}
        for capture in brute_force.expected_notices(folder)
        if capture["notice"] != EXPECTED_NOTICE
    ]
    assert_same_rows(pages.check_watched_pages(spark, folder, target), expected)
    assert_same_rows(read_table(spark, target, PAGE_ALERTS), expected)
