"""Definitions of every table the library reads or writes. Schemas are declared here and never inferred."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``key`` is the merge key. ``partition`` is an integer SQL expression that assigns each row to a
    partition directory; a merge rewrites only the affected partitions. ``writers`` is the number of
    write tasks per partition, even for small partitions. ``wide_partitions`` marks partitioning coarse
    enough that each task's rows fall into only a few partitions, so appends can skip a shuffle.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    writers: int = 2
    wide_partitions: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast ``rows`` to this table's schema, filling missing columns with null."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def frame(self, spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
        """Create a small DataFrame from Python tuples, such as progress markers or coefficients."""
        rows = list(rows)
        values = {
            name: [row[index] for row in rows]
            for index, name in enumerate(self.columns)
        }
        return spark.createDataFrame(pa.table(values), self.schema)


def _month_expr(date: str) -> str:
    return f"year({date}) * 100 + month({date})"


def thirty_day_period_expr(timestamp: str) -> str:
    """Return a SQL expression for the index of the 30-day period containing ``timestamp``."""
    return f"unix_seconds({timestamp}) DIV {30 * 24 * 3600}"


_ID_RANGE_EXPR = "message_id DIV 100000000"
_OHLCV_DDL = "open double, high double, low double, close double, volume bigint"
_BAR_METRICS_DDL = "ohlc double, dollar_volume double"
_AVERAGES_DDL = "one_wk_avg double, two_wk_avg double, two_wk_vol double"
_SCORES_DDL = "sentiment_polarity double, sentiment_subjectivity double"
_TICKER_DATE_KEY = ("ticker", "date")

# Base tables that the jobs read and update.
MESSAGES = Table(
    "messages",
    "message_id bigint, status string, board_code string, message_date timestamp, "
    f"{_SCORES_DDL}, updated_date timestamp",
    ("message_id",),
    # Pending rows are partitioned separately, so updating them never rewrites the fetched rows.
    f"({_ID_RANGE_EXPR}) * 2 + int(status IS NULL)",
    writers=16,
    wide_partitions=True,
)
SYMBOLS = Table(
    "symbols",
    "symbol_id bigint, symbol string, name string, board_code string, board_id string, "
    "status string, exchange string, ticker string, price_data_available boolean, "
    "created_date timestamp, modified_date timestamp",
    ("symbol_id",),
)
JOB_PARAMETERS = Table(
    "job_parameters", "name string, value_int bigint, value_date date", ("name",)
)
# Two schemas for the same table: the raw bars, and the bars plus the columns derived by the price load.
# The derived columns read as null until the first load populates them.
PRICE_BARS = Table(
    "price_history", f"ticker string, date date, {_OHLCV_DDL}, averaged boolean"
)
PRICE_HISTORY = Table(
    "price_history",
    f"{PRICE_BARS.schema}, {_BAR_METRICS_DDL}, {_AVERAGES_DDL}",
    _TICKER_DATE_KEY,
    _month_expr("date"),
)

# Raw inputs from the fetchers.
MESSAGE_PAYLOADS = Table(
    "message_payloads", "message_id bigint, fetched_at timestamp, payload string"
)
MESSAGE_TEXTS = Table("message_texts", "message_id bigint, body string")
ID_PROBES = Table("id_probes", "message_id bigint, status string, probed_at timestamp")
PRICE_FEED = Table(
    "price_feed", f"ticker string, date date, {_OHLCV_DDL}, fetched_at timestamp"
)
PRICE_FILES = Table(
    "price_files", "file_id bigint, ticker string, fetched_at timestamp, body string"
)
FETCH_FAILURES = Table(
    "fetch_failures", "ticker string, failed_at timestamp, error string"
)
PAGE_CAPTURES = Table(
    "page_captures", "capture_id bigint, url string, fetched_at timestamp, html string"
)
CORPORATE_ACTIONS = Table(
    "corporate_actions",
    "action_id bigint, ticker string, action_type string, effective_date date, split_ratio double, "
    "status string, recorded_at timestamp",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
LEXICON = Table("lexicon", "word string, polarity double, subjectivity double")

INPUT_TABLES = (
    MESSAGES,
    SYMBOLS,
    JOB_PARAMETERS,
    PRICE_BARS,
    MESSAGE_PAYLOADS,
    MESSAGE_TEXTS,
    ID_PROBES,
    PRICE_FEED,
    PRICE_FILES,
    FETCH_FAILURES,
    PAGE_CAPTURES,
    CORPORATE_ACTIONS,
    PAGES,
    LEXICON,
)
DAILY_SOURCES = (PRICE_BARS, MESSAGES, SYMBOLS)

# Batch job outputs.
BOARD_DATE = Table(
    "board_date",
    f"idx bigint, ticker string, date date, {_SCORES_DDL}, posts bigint, daily_ranking bigint, "
    f"{_BAR_METRICS_DDL}, {_AVERAGES_DDL}, target double",
    _TICKER_DATE_KEY,
    _month_expr("date"),
)
COMBINED_DATA = Table(
    "combined_data",
    f"idx bigint, {_BAR_METRICS_DDL}, posts bigint, {_SCORES_DDL}, daily_ranking bigint, target double, "
    "working_train boolean, working_validation boolean, "
    "model_development_train boolean, model_development_test boolean",
    ("idx",),
)
# Each ticker's first and latest date in the daily table, and the month in which its last ten rows start.
SERIES_ENDS = Table(
    "series_ends",
    "ticker string, first_date date, tail_date date, latest_date date",
    ("ticker",),
)
ADJUSTED_BARS = Table(
    "adjusted_bars",
    "ticker string, date date, split_factor double, open double, high double, low double, close double, "
    f"volume double, {_BAR_METRICS_DDL}, {_AVERAGES_DDL}, old_target double, target double",
    _TICKER_DATE_KEY,
    _month_expr("date"),
)
# Tickers backfilled with older bars since their averages were last computed.
BACKFILLED_TICKERS = Table("backfilled_tickers", "ticker string")
PENDING_IDS = Table("pending_ids", "message_id bigint")
STAGED_BARS = Table(
    "staged_bars",
    f"shard int, {PRICE_FEED.schema}, {_BAR_METRICS_DDL}",
    _TICKER_DATE_KEY,
    "shard",
    writers=8,
)
PAGE_ALERTS = Table(
    "page_alerts",
    "capture_id bigint, url string, fetched_at timestamp, reason string, notice string",
)
CATCH_UP_RUNS = Table(
    "catch_up_runs",
    "run_number int, frontier bigint, first_stub bigint, last_stub bigint",
)
REJECTED_PAYLOADS = Table("rejected_payloads", MESSAGE_PAYLOADS.schema)
REJECTED_PRICE_LINES = Table(
    "rejected_price_lines",
    "file_id bigint, ticker string, line_number int, line string",
)
UNREADABLE_LINES = Table("unreadable_lines", "file string, line string")

# Model training outputs.
BASELINE_MODEL = Table(
    "baseline_model", "term string, coefficient double, train_rows bigint"
)
TUNED_MODEL = Table("tuned_model", BASELINE_MODEL.schema)
MODEL_CANDIDATES = Table(
    "model_candidates",
    "shape string, penalty double, inner_test_mse double, chosen boolean",
)
DAILY_SCORES = Table(
    "daily_scores",
    "ticker string, date date, target double, score double",
    _TICKER_DATE_KEY,
    _month_expr("date"),
)
MONTHLY_ERRORS = Table(
    "monthly_errors",
    "month_start date, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
)

# Streaming outputs, and state persisted between micro-batches.
FRONTIER_MOVES = Table(
    "frontier_moves",
    "slot_start timestamp, old_frontier bigint, new_frontier bigint",
    ("slot_start",),
)
# Tickers in the latest price delivery, each with its latest stored date prior to that delivery.
OPEN_DELIVERY = Table("open_delivery", "ticker string, date date")
WAITING_PAYLOADS = Table(
    "waiting_payloads", MESSAGE_PAYLOADS.schema, ("message_id",), _ID_RANGE_EXPR
)
DAILY_SENTIMENT = Table(
    "daily_sentiment",
    f"ticker string, date date, {_SCORES_DDL}, posts bigint, daily_ranking bigint",
    _TICKER_DATE_KEY,
    "unix_date(date)",
    writers=1,
)
OPEN_DAYS = Table(
    "open_days",
    "ticker string, date date, posts bigint, polarity_sum double, polarity_count bigint, "
    "subjectivity_sum double, subjectivity_count bigint",
)
CLOSED_DAYS = Table(
    "closed_days",
    f"ticker string, date date, {_SCORES_DDL}, posts bigint",
    _TICKER_DATE_KEY,
    _month_expr("date"),
)
LATE_MESSAGES = Table("late_messages", f"{MESSAGES.schema}, ticker string")
SLIDING_BUZZ = Table(
    "sliding_buzz",
    "ticker string, period_start timestamp, posts bigint, sentiment_polarity double",
    ("ticker", "period_start"),
    thirty_day_period_expr("period_start"),
)
POSTING_RUNS = Table(
    "posting_runs",
    "board_code string, first_post timestamp, last_post timestamp, posts bigint",
    ("board_code", "last_post"),
    thirty_day_period_expr("last_post"),
)
LAST_NOTICES = Table(
    "last_notices",
    "capture_id bigint, url string, fetched_at timestamp, notice string",
    ("url",),
    "pmod(hash(url), 16)",
)
NOTICE_CHANGES = Table(
    "notice_changes",
    "capture_id bigint, url string, fetched_at timestamp, previous_notice string, notice string",
)
MESSAGE_HALVES = Table(
    "message_halves",
    f"message_id bigint, board_code string, message_date timestamp, {_SCORES_DDL}, is_text boolean",
    ("message_id",),
    _ID_RANGE_EXPR,
    writers=16,
)
SCORED_MESSAGES = Table(
    "scored_messages",
    f"message_id bigint, ticker string, message_date timestamp, {_SCORES_DDL}",
)


def get_pending_partition(id_range: int) -> int:
    """Return the ``MESSAGES`` partition that holds the pending rows of an ID range."""
    return id_range * 2 + 1


def get_table_by_name(name: str) -> Table:
    """Look up a table by name, returning the definition with the most columns if there are several."""
    matches = [
        table
        for table in globals().values()
        if isinstance(table, Table) and table.name == name
    ]
    if not matches:
        raise ValueError(f"there is no table named {name}")
    return max(matches, key=lambda table: len(table.columns))
