"""Column expressions for parsing words, cashtags, board codes and quote links."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_CASHTAG_PATTERN = r"\$([A-Za-z]++(?:\.[A-Za-z]++)*+)"


def extract_words(text: Column | str) -> Column:
    """Tokenize text into runs of Unicode letters and numbers, preserving case."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def extract_distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased words in the text."""
    return array_distinct(transform(extract_words(text), lower))


def extract_cashtags(text: Column | str) -> Column:
    """Return the distinct lowercased tickers mentioned as cashtags, such as ``$ABC`` or ``$abc.b``."""
    tags = regexp_extract_all(text, lit(_CASHTAG_PATTERN), 1)
    return array_distinct(transform(tags, lower))


def parse_board_code(code: Column) -> dict[str, Column]:
    """Parse ``Company-Name-SYMBOL-123`` into name, symbol and board id; all null if there is no hyphen."""
    tokens = when(code.contains("-"), split(code, "-"))
    symbol = try_element_at(tokens, lit(-2))
    board_id = try_element_at(tokens, lit(-1))
    suffix = concat(lit("-"), symbol, lit("-"), board_id)
    name = translate(replace(code, suffix), "-", " ")
    return {"symbol": symbol, "board_id": board_id, "name": name}


def parse_quote_link(link: Column) -> dict[str, Column]:
    """Parse exchange and ticker from ``https://host/market/EXCHANGE/TICKER``; both null if segments are missing."""
    segments = split(link, "/")
    valid_segments = when(size(segments) >= 6, segments)
    return {
        "exchange": lower(get(valid_segments, 4)),
        "ticker": lower(get(valid_segments, 5)),
    }
