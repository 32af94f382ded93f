"""Join separate streams of message records and texts, and publish them with sentiment scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from boardtape.operators.keyed import union_batches
from boardtape.operators.layout import lookup
from boardtape.operators.lexicon import score_sentiment
from boardtape.operators.sentiment import SCORE_COLUMNS
from boardtape.settings import ACTIVE_MESSAGE_STATUS
from boardtape.sources.scratch import materialize
from boardtape.sources.warehouse import Warehouse
from boardtape.streaming.runner import start_stream
from boardtape.tables import LEXICON, MESSAGE_HALVES, SCORED_MESSAGES, SYMBOLS


def publish_scored_messages(
    messages: DataFrame,
    texts: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each active message, enriched with its ticker, once both its record and text have arrived.

    Either side can be arbitrarily late, and a stream-stream join without a watermark would keep every
    text in state indefinitely. Instead, texts are scored on arrival and only narrow, unmatched rows
    are buffered, in a table where each batch touches only the partitions for its own ID ranges.
    """

    def score_and_join(batch_df: DataFrame) -> None:
        bodies_df = batch_df.filter("is_text").select("message_id", "is_text", "body")
        scored_df = score_sentiment(bodies_df, warehouse.read(LEXICON))
        incoming_df = materialize(
            MESSAGE_HALVES.conform(
                union_batches(batch_df.filter("NOT is_text"), scored_df)
            )
        )
        buffered_df = warehouse.read_around(MESSAGE_HALVES, incoming_df)
        matched_df = materialize(
            buffered_df.join(incoming_df, "message_id", "left_semi")
        )
        joined_df = materialize(
            _join_texts_to_messages(matched_df.unionByName(incoming_df))
        )
        warehouse.merge(
            MESSAGE_HALVES,
            incoming_df.join(joined_df, "message_id", "left_anti"),
            superseded=matched_df,
        )
        tickers_df = warehouse.read(SYMBOLS).select("board_code", "ticker")
        enriched_df = lookup(
            joined_df, tickers_df, ["board_code"], "message_id", "left"
        )
        warehouse.append(SCORED_MESSAGES, enriched_df)

    active_messages_df = messages.filter(col("status") == ACTIVE_MESSAGE_STATUS)
    combined_df = union_batches(
        active_messages_df.selectExpr(
            "message_id", "board_code", "message_date", "false AS is_text"
        ),
        texts.selectExpr("message_id", "body", "true AS is_text"),
    )
    return start_stream(
        combined_df, warehouse, "publish_scored_messages", score_and_join, every
    )


def _join_texts_to_messages(combined_df: DataFrame) -> DataFrame:
    scores_df = combined_df.filter("is_text").select("message_id", *SCORE_COLUMNS)
    return (
        combined_df.filter("NOT is_text")
        .drop(*SCORE_COLUMNS)
        .join(scores_df, "message_id")
    )
