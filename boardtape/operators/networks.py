"""Graph analysis of boards and tickers, linked by shared issuers and cashtag mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, zeroifnull

from boardtape.functions.text import extract_cashtags
from boardtape.operators.graphs import connected_components, pagerank
from boardtape.operators.layout import lookup, share_shuffle
from boardtape.sources.scratch import materialize


def find_issuer_groups(symbols: DataFrame, messages: DataFrame) -> DataFrame:
    """Group boards transitively by shared ticker or board id, and add each group's board and post counts.

    Each board links only to the minimum ``symbol_id`` sharing a value, so the edge count grows linearly.
    """
    match_keys = ["kind", "value"]
    identifiers = symbols.unpivot(
        "symbol_id", ["ticker", "board_id"], *match_keys
    ).filter("value != ''")
    min_symbol_ids = identifiers.groupBy(*match_keys).agg(
        F.min("symbol_id").alias("parent")
    )
    edges = (
        lookup(identifiers, min_symbol_ids, match_keys, "symbol_id")
        .filter("parent < symbol_id")
        .selectExpr("symbol_id AS node", "parent")
    )
    components = connected_components(edges).withColumnRenamed("node", "symbol_id")
    post_counts = messages.groupBy("board_code").agg(count("*").alias("posts"))
    members = materialize(
        symbols.join(components, "symbol_id", "left")
        .join(post_counts, "board_code", "left")
        .selectExpr(
            "symbol_id",
            "board_code",
            "coalesce(parent, symbol_id) AS group_id",
            "posts",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_boards"),
        zeroifnull(F.sum("posts")).alias("group_posts"),
    )
    return lookup(members, group_totals, ["group_id"], "symbol_id").select(
        "symbol_id", "board_code", "group_id", "group_boards", "group_posts"
    )


def ticker_mentions(
    texts: DataFrame, messages: DataFrame, symbols: DataFrame, *group_by: str
) -> DataFrame:
    """Count the messages on ``from_ticker``'s boards that contain the cashtag of another known ticker.

    Cashtags are extracted before any join to avoid shuffling message text. ``group_by`` lists
    additional message columns to group by.
    """
    cashtags = texts.filter(col("body").contains("$")).select(
        "message_id", explode(extract_cashtags("body")).alias("to_ticker")
    )
    board_mentions = share_shuffle(
        cashtags.join(messages, "message_id")
        .groupBy("board_code", "to_ticker", *group_by)
        .agg(count("*").alias("mentions"))
    )
    known_tickers = symbols.selectExpr("ticker AS to_ticker").distinct()
    known_mentions = lookup(board_mentions, known_tickers, ["to_ticker"], "board_code")
    return (
        lookup(
            known_mentions,
            symbols.selectExpr("board_code", "ticker AS from_ticker"),
            ["board_code"],
            "to_ticker",
        )
        .filter("from_ticker != to_ticker")
        .groupBy("from_ticker", "to_ticker", *group_by)
        .agg(F.sum("mentions").alias("mentions"))
    )


def compute_mention_pagerank(mentions: DataFrame) -> DataFrame:
    """Compute each ticker's PageRank ``score`` in the mention graph, weighted by mention count."""
    edges = mentions.selectExpr(
        "from_ticker AS source", "to_ticker AS destination", "mentions AS weight"
    )
    return pagerank(materialize(edges)).withColumnRenamed("node", "ticker")
