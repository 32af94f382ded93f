"""Entry points that each run one operator, with production settings, on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from boardtape.llm.block_search import quantise, top_k_search
from boardtape.llm.byte_pairs import get_tokenizer_path
from boardtape.llm.curve_search import find_nearest_neighbours
from boardtape.llm.mixing import mix_sources
from boardtape.llm.packing import pack_documents
from boardtape.llm.quality import fit_quality_model, score_quality
from boardtape.llm.sharding import assign_shards
from boardtape.llm.simhash import find_near_duplicate_groups
from boardtape.llm.token_counts import count_tokens
from boardtape.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from boardtape.operators.layout import repartition_if_small

NUM_SHARDS = 256
NUM_NEIGHBOURS = 20
# Rows whose id is a multiple of this are used as search queries.
QUERY_ID_STRIDE = 20
QUANTISATION_SCALE = 64
MIN_QUALITY = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048

# DuckDB equivalent of ``top_integer_products``.
TOP_INTEGER_PRODUCTS_SQL = f"""
WITH levels AS (
    SELECT vec_id, [floor({QUANTISATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM levels q JOIN levels c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_ID_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and its slot in the lookup table."""
    return assign_shards(_read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id", "shard", "slot"
    )


def top_integer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k inner products of each query with the other quantised embeddings."""
    weights = quantise("embedding", QUANTISATION_SCALE).alias("weights")
    vectors = _read_table(spark, data_dir, "embeddings").select("vec_id", weights)
    return top_k_search(vectors, _select_queries(vectors), NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag, using a model trained on the unlabelled corpus."""
    documents = read_documents(spark, data_dir)
    scored_df = score_quality(documents, fit_quality_model(documents))
    return scored_df.selectExpr(
        "doc_id", "quality_score AS score", f"quality_score >= {MIN_QUALITY} AS keep"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate nearest neighbours by inner product, with exact scores."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, _select_queries(vectors), NUM_NEIGHBOURS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    documents = _read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that a weighted source mixture samples from each document."""
    return mix_sources(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        documents, fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning them if there are too few input files to use all cores."""
    documents = _read_table(spark, data_dir, "documents")
    has_few_files = len(documents.inputFiles()) < spark.sparkContext.defaultParallelism
    return repartition_if_small(documents, "doc_id") if has_few_files else documents


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels; the remaining quarter is held out for evaluation."""
    return _read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _select_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
