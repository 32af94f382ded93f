"""Parse fetched message payloads: sparse JSON objects whose keys name the columns to update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_keys,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

PAYLOAD_FIELDS = (
    "status",
    "board_code",
    "message_date",
    "sentiment_polarity",
    "sentiment_subjectivity",
)

_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_NAIVE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed columns, the known ``keys`` it contains, and an ``outcome``.

    The outcome is ``malformed`` unless the payload is exactly one complete JSON object, ``empty`` for
    an object with no known key, and ``usable`` otherwise. Unparseable values become null. Use ``keys``
    to distinguish an explicit null from an omitted field.
    """
    known_keys = lit(sorted(PAYLOAD_FIELDS))
    record = col("record")
    return (
        payloads_df.withColumn("record", _parse_json_object(col("payload")))
        .withColumn(
            "keys", coalesce(array_intersect(known_keys, map_keys(record)), array())
        )
        .withColumns(
            {
                "outcome": when(record.isNull(), "malformed")
                .when(size("keys") == 0, "empty")
                .otherwise("usable"),
                "status": record["status"],
                "board_code": record["board_code"],
                "message_date": _parse_utc_timestamp(record["message_date"]),
                "sentiment_polarity": _parse_finite_number(
                    record["sentiment_polarity"]
                ),
                "sentiment_subjectivity": _parse_finite_number(
                    record["sentiment_subjectivity"]
                ),
            }
        )
        .drop("record")
    )


def _parse_json_object(text: Column) -> Column:
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the text in
    # an array ending in a checksum sentinel: extra content either fails to parse or displaces the sentinel.
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"seal":"'), checksum, lit('"}]'))
    objects = try_variant_get(
        try_parse_json(wrapped_json), "$", "array<map<string,string>>"
    )
    # Filter a single-element array to validate the result without parsing the text twice.
    validated = F.filter(array(objects), lambda pair: get(pair, 1)["seal"] == checksum)
    return get(get(validated, 0), 0)


def _parse_utc_timestamp(text: Column) -> Column:
    return when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(
        text.rlike(_JSON_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )
