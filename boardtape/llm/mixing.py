"""Block-level mixing of sources to target weights, using only DataFrame operations.

Each source's words are concatenated and split into fixed-size blocks. Every output shard samples how many
of its slots each source fills. A source's slots are numbered across the shards, and a pseudorandom
permutation maps each number to a block, so blocks are sampled without replacement within an epoch. Only
then are slots and blocks joined, on source and block index; no step collects a source into a single task.

Per-shard counts are multinomial, conditioned on each source's total: they are sampled without replacement
from all required blocks. Independent draws would miss small targets and could exceed the epoch limit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from boardtape.llm.identity import (
    document_key,
    deduplicate_by_key,
    temp_column_name,
    with_document_key,
)
from boardtape.operators.layout import lookup, get_shuffle_partitions
from boardtape.operators.ordered import with_blockwise_running_totals
from boardtape.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_WORD_WITH_SPACE_PATTERN = rf"{_WORD_PATTERN}[\x20\x09-\x0D]*+"
_SWAP_ROUNDS = 48
_DRAWS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class MixturePlan:
    """An assignment of document word spans to output slots. Documents are identified by ``document_key``.

    ``sizes`` holds each ``document``, its ``stream`` and its ``size`` in words. ``sources`` holds each
    ``stream``'s ``source``, ``source_size``, ``weight`` and ``target``. ``spans`` holds, for each ``shard``
    and ``slot``, the ``length`` words from ``start`` of a ``document`` that are placed at ``offset`` in the
    slot, and the ``epoch``: the number of full passes already made over the source.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame
    id_column: str
    text_column: str
    source_column: str

    def usage(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, source ``target``, words ``taken`` and source."""
        taken_df = self.spans.groupBy("document").agg(F.sum("length").alias("taken"))
        usage_df = self.sizes.join(taken_df, "document", "left")
        return lookup(usage_df, self.sources, ["stream"], "document").select(
            col("document.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            col("source").alias(self.source_column),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Apply the plan to ``documents``, returning one row per document and epoch in which it is sampled.

        A partially sampled row keeps only the sampled words as its text, each with its trailing whitespace.
        All other columns are unchanged.
        """
        key_col = temp_column_name("key")
        spans_col = temp_column_name("parts")
        sorted_spans = sort_array(collect_list(struct("start", "length")))
        by_epoch = self.spans.groupBy(col("document").alias(key_col), "epoch", "size")
        sampled_df = by_epoch.agg(
            when(F.sum("length") < col("size"), sorted_spans).alias(spans_col)
        ).select(key_col, spans_col)

        def extract_spans(words: Column) -> Column:
            slices = transform(
                spans_col,
                lambda span: F.slice(words, span["start"] + 1, span["length"]),
            )
            return array_join(flatten(slices), "")

        # Wrap the words in a one-element array so the text is split once rather than once per span.
        words = array(
            regexp_extract_all(self.text_column, lit(_WORD_WITH_SPACE_PATTERN), 0)
        )
        text = when(isnull(spans_col), col(self.text_column)).otherwise(
            transform(words, extract_spans)[0]
        )
        keyed_df = with_document_key(
            documents, key_col, self.id_column, self.text_column, self.source_column
        )
        return (
            deduplicate_by_key(keyed_df, key_col)
            .join(sampled_df, key_col)
            .withColumn(self.text_column, text)
            .drop(key_col, spans_col)
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    sample_fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixturePlan:
    """Plan a mixture of ``sample_fraction`` times the corpus word count, in shards of ``shard_blocks`` blocks.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight. Each source contributes its target
    rounded to a whole word, so its last block may be truncated. The plan depends on the rows and ``seed``,
    not on partitioning or row order.

    Words are delimited by ASCII whitespace. Null and empty texts have no words and are never sampled, while
    a long text spans multiple blocks. Null is a valid source and id. Rows with the same id, source and text
    are deduplicated. Other columns are ignored, and empty input produces an empty mixture.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, sample_fraction) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "give weights and a share of at least 0, and epochs and lengths of at least 1"
        )
    source = col(source_column).cast("string")
    # "stream" is a non-null join key for the source that preserves its sort order.
    word_counts_df = documents.select(
        document_key(id_column, text_column, source_column).alias("document"),
        coalesce(concat(lit("+"), source), lit("-")).alias("stream"),
        zeroifnull(regexp_count(text_column, lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    sizes_df = materialize(word_counts_df.distinct())
    sources_df = materialize(
        _compute_source_targets(sizes_df, weights, sample_fraction, max_epochs)
    )
    shard_counts_df = _draw_shard_counts(sources_df, block_words, shard_blocks, seed)
    # Force a sort-merge join: both sides grow with the corpus, so neither is safe to broadcast.
    slots_df = materialize(
        _assign_blocks_to_slots(shard_counts_df, block_words, seed)
    ).hint("merge")
    spans_df = (
        _pack_blocks(sizes_df, block_words)
        .join(slots_df, ["stream", "block"])
        .withColumn("length", least("length", col("words") - col("offset")).cast("int"))
        .filter("length > 0")
        .select(
            "shard",
            "slot",
            "offset",
            "stream",
            "epoch",
            "block",
            "document",
            "size",
            "start",
            "length",
        )
    )
    return MixturePlan(
        sizes_df, sources_df, spans_df, id_column, text_column, source_column
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_source_targets(
    sizes_df: DataFrame,
    weights: Mapping | Sequence,
    sample_fraction: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's target word count. The unpartitioned windows process only one row per source."""
    totals_df = sizes_df.groupBy("stream").agg(F.sum("size").alias("source_size"))
    sources_df = totals_df.withColumn(
        "source", expr("IF(stream = '-', NULL, substr(stream, 2))")
    )
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    else:
        weight_index = (row_number().over(Window.orderBy("stream")) - 1) % len(weights)
        weight = lit([float(value) for value in weights])[weight_index]
    sources_df = sources_df.withColumns(
        {"weight": weight, "most": col("source_size") * max_epochs}
    )

    # Water-filling: sources reach their cap in order of cap / weight. Assuming that only the sources before
    # a given one are capped gives a candidate level (words per unit of weight); the true level is the maximum.
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide("most", "weight").asc_nulls_last(), "stream")
    capped_words = zeroifnull(
        F.sum("most").over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.orderBy(
        try_divide("most", "weight").desc_nulls_first(), desc("stream")
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(sample_fraction) - capped_words
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_words, F.sum("weight").over(desc_window))
    )
    target = least(
        col("most"), zeroifnull(F.max("level").over(global_window)) * col("weight")
    )
    return levels_df.select(
        "stream", "source", "source_size", "weight", target.alias("target")
    )


def _draw_shard_counts(
    sources_df: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the number of ``slots`` each source fills per ``shard``, keeping its size and word quota (``due``)."""
    quotas_df = (
        sources_df.selectExpr("stream", "source_size", "bigint(round(target)) AS due")
        .filter("due > 0")
        .withColumn(
            "tickets",
            expr("due DIV source_size") * _num_blocks("source_size", block_words)
            + _num_blocks("due % source_size", block_words),
        )
        .withColumn(
            "first_ticket",
            F.sum("tickets").over(Window.orderBy("stream")) - col("tickets"),
        )
        .withColumn("urn", F.sum("tickets").over(Window.partitionBy()))
    )
    # Generate one row ("ticket") per required block. Explode in two steps to spread a large source across tasks.
    draws_df = (
        quotas_df.withColumn(
            "low", expr(f"explode(sequence(0L, tickets - 1, {_DRAWS_PER_ROW}))")
        )
        .repartition(get_shuffle_partitions(sources_df), "stream", "low")
        .withColumn(
            "ticket",
            expr(f"explode(sequence(low, least(low + {_DRAWS_PER_ROW}, tickets) - 1))"),
        )
        .withColumn(
            "turn", permute(col("first_ticket") + col("ticket"), col("urn"), lit(seed))
        )
    )
    shard = expr(f"turn DIV {shard_blocks}").alias("shard")
    return draws_df.groupBy("stream", "source_size", "due", shard).agg(
        count("*").alias("slots")
    )


def _assign_blocks_to_slots(
    shard_counts_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a ``block`` to each ``shard`` and ``slot``, with the number of ``words`` to take from it."""
    blocks_per_epoch = _num_blocks("source_size", block_words)
    draws_df = (
        with_blockwise_running_totals(
            materialize(shard_counts_df), ["stream"], "shard", ["slots"]
        )
        .repartition(get_shuffle_partitions(shard_counts_df), "shard")
        .withColumn(
            "draw", expr("explode(sequence(slots_ahead, slots_ahead + slots - 1))")
        )
        .withColumns(
            {
                "per_epoch": blocks_per_epoch,
                "full": expr(f"source_size DIV {block_words}"),
            }
        )
        .withColumns(
            {"epoch": expr("draw DIV per_epoch"), "index": expr("draw % per_epoch")}
        )
    )
    # Keep a source's partial block last in every epoch, so the word count before any draw is known.
    permuted_index = permute(
        col("index"), col("full"), xxhash64(lit(seed), "stream", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "draw", "stream"), "stream", "draw"
    )
    return draws_df.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        "epoch",
        when(col("index") < col("full"), permuted_index)
        .otherwise(col("index"))
        .alias("block"),
        expr(
            f"least(due - epoch * source_size - index * {block_words}, {block_words})"
        ).alias("words"),
    )


def _pack_blocks(sizes_df: DataFrame, block_words: int) -> DataFrame:
    """Return each document's span (``start``, ``length``, ``offset``) in every ``block`` that it overlaps."""
    return (
        with_blockwise_running_totals(
            sizes_df.filter("size > 0"), ["stream"], "document", ["size"]
        )
        .selectExpr("*", "size_ahead AS low", "size_ahead + size AS high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(low, block * {block_words}) AS first")
        .selectExpr(
            "stream",
            "block",
            "document",
            "size",
            "int(first - low) AS start",
            f"least(high, (block + 1) * {block_words}) - first AS length",
            f"int(first % {block_words}) AS offset",
        )
    )


def _num_blocks(word_count_expr: str, block_words: int) -> Column:
    return expr(f"({word_count_expr} + {block_words - 1}) DIV {block_words}")
