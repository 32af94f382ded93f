"""Detect notice changes on monitored pages from a stream of captures."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boardtape.operators.keyed import get_max_row_per_key
from boardtape.operators.pages import (
    CAPTURE_ORDER,
    notice_changes,
    extract_page_notices,
)
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import start_stream
from boardtape.tables import LAST_NOTICES, NOTICE_CHANGES


def follow_notices(
    captures: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append an alert whenever a page's notice changes. Assumes that captures arrive in order."""

    def record_notice_changes(batch_df: DataFrame) -> None:
        notices_df = materialize(batch_df)
        last_notices_df = warehouse.read_around(LAST_NOTICES, notices_df)
        changes_df = warehouse.append(
            NOTICE_CHANGES, notice_changes(notices_df, last_notices_df)
        )
        warehouse.merge(
            LAST_NOTICES, get_max_row_per_key(changes_df, ["url"], CAPTURE_ORDER)
        )

    return start_stream(
        extract_page_notices(captures),
        warehouse,
        "follow_notices",
        record_notice_changes,
        every,
    )
