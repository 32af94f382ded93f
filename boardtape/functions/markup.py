"""HTML element extraction, needed because Spark's XML functions cannot parse real-world HTML."""

import re
import sys
from contextlib import suppress
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLASS_NAME = re.compile(r"[^ \t\n\r\f]+")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z!?/]")
# Python raises on numeric character references with thousands of digits, even if most are leading zeros.
_ENTITY_LEADING_ZEROS = re.compile(r"&#0{8,}(?=[0-9])")
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")


def extract_first_element(
    html: Column | str,
    *,
    element_id: str | None = None,
    css_class: str | None = None,
    attribute: str | None = None,
) -> Column:
    """Return a struct of ``found`` and ``value`` for the first element with the given id or class.

    ``value`` is the element's ``attribute``, or its full untrimmed text if no attribute is given.
    Entities are decoded. Comments, scripts and styles are skipped.
    """
    if (element_id is None) == (css_class is None):
        raise ValueError("give exactly one of element_id and css_class")

    @arrow_udf("found boolean, value string")
    def search_pages(pages: pa.Array) -> pa.Array:
        results = [
            find_first_element(page.as_py(), element_id, css_class, attribute)
            for page in pages
        ]
        return pa.array(results, pa.struct({"found": pa.bool_(), "value": pa.string()}))

    # Mark the UDF nondeterministic to block filter pushdown, which would parse every page twice.
    return search_pages.asNondeterministic()(make_valid_utf8(html))


def find_first_element(
    html: str | None,
    element_id: str | None,
    css_class: str | None,
    attribute: str | None,
) -> tuple[bool, str | None]:
    """Return ``(found, value)`` for a single page; see ``extract_first_element``."""
    selector = element_id or css_class
    html = _OVERLONG_ENTITY.sub(
        "\N{REPLACEMENT CHARACTER}", _ENTITY_LEADING_ZEROS.sub("&#", html or "")
    )
    if selector not in html and selector not in unescape(html):
        return False, None
    parser = _ElementParser(element_id, css_class, wants_text=attribute is None)
    with suppress(_StopParsing):
        parser.feed(html)
        if not _TRUNCATED_MARKUP.match(parser.rawdata):
            parser.close()
    if parser.attributes is None:
        return False, None
    return True, (
        "".join(parser.text) if attribute is None else parser.attributes.get(attribute)
    )


class _StopParsing(Exception):
    """Raised to stop parsing early once the target element has been read."""


class _ElementParser(HTMLParser):
    def __init__(self, element_id: str | None, css_class: str | None, wants_text: bool):
        super().__init__()
        self.attributes: dict[str, str] | None = None
        self.text: list[str] = []
        self._element_id = element_id
        self._css_class = css_class
        self._wants_text = wants_text
        self._open_tags: list[str] = []
        self._element_depth = -1

    def handle_starttag(self, tag, attrs):
        if self.attributes is None and attrs:
            attributes = {name: value or "" for name, value in reversed(attrs)}
            if self._matches(attributes):
                self.attributes = attributes
                self._element_depth = len(self._open_tags)
                if tag in _VOID_TAGS or not self._wants_text:
                    raise _StopParsing
        if tag not in _VOID_TAGS:
            self._open_tags.append(tag)

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the slash in "<div/>", so the element stays open.
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        # An end tag implicitly closes any unclosed descendants. Unmatched end tags are ignored.
        if tag in self._open_tags:
            while self._open_tags.pop() != tag:
                pass
            if len(self._open_tags) <= self._element_depth:
                raise _StopParsing

    def handle_data(self, data):
        if self.attributes is not None and self._open_tags[-1] not in (
            "script",
            "style",
        ):
            self.text.append(data)

    def parse_marked_section(self, i, report=1):
        # Treat "<![" as a comment, as browsers do; the base class can raise on it.
        return self.parse_bogus_comment(i, report)

    def _matches(self, attributes: dict[str, str]) -> bool:
        if self._element_id is not None:
            return attributes.get("id") == self._element_id
        return self._css_class in _CLASS_NAME.findall(attributes.get("class", ""))
