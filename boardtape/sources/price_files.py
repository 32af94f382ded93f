"""Parse downloaded CSV files of daily OHLCV bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode, split, when

CSV_HEADER = "Date,Open,High,Low,Close,Volume"
FIELD_TYPES = {
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}

# Spark's casts also accept "1e3", " 5" or "2021-1", which indicate a corrupt line in these files.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PRICE_PATTERN = r"(-?\d+(\.\d+)?|NaN|)"
_VOLUME_PATTERN = r"(-?\d+|NaN|)"
_BAR_LINE_PATTERN = rf"\A{_DATE_PATTERN}(,{_PRICE_PATTERN}){{4}},{_VOLUME_PATTERN}\z"


def parse_price_files(files_df: DataFrame) -> DataFrame:
    """Split each ``body`` into lines with a 1-based ``line_number`` and apply ``parse_price_lines``."""
    lines_df = files_df.select(
        "*", posexplode(split("body", r"\r?\n")).alias("line_number", "line")
    )
    return parse_price_lines(
        lines_df.drop("body").withColumn("line_number", col("line_number") + 1)
    )


def parse_price_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed bar columns and a ``valid`` flag, dropping blank lines and headers.

    A valid line has a calendar date, four plain decimal prices and a 64-bit volume. Empty or ``NaN``
    numbers are allowed and become null.
    """
    raw_cols = {name: get("fields", index) for index, name in enumerate(FIELD_TYPES)}
    has_value = {name: ~raw_col.isin("", "NaN") for name, raw_col in raw_cols.items()}
    typed_cols = {
        name: when(has_value[name], raw_cols[name].try_cast(dtype))
        for name, dtype in FIELD_TYPES.items()
    }
    return (
        lines_df.filter(~col("line").isin("", CSV_HEADER))
        .withColumn(
            "fields", when(col("line").rlike(_BAR_LINE_PATTERN), split("line", ","))
        )
        .withColumns(typed_cols)
        .withColumn(
            "valid",
            col("date").isNotNull()
            & (col("volume").isNotNull() | ~has_value["volume"]),
        )
        .drop("fields")
    )
