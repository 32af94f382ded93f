"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Every stage accepts nulls, empty and very long texts, duplicate rows, extra
columns and empty input; see the underlying operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from boardtape.llm import queries
from boardtape.llm.byte_pairs import get_tokenizer_path
from boardtape.llm.mixing import mix_sources
from boardtape.llm.packing import pack_documents
from boardtape.llm.quality import drop_low_quality, fit_quality_model
from boardtape.llm.simhash import drop_near_duplicates
from boardtape.llm.toxicity import drop_toxic, fit_toxicity_model
from boardtape.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents and those with no words, using a classifier trained on ``docs``."""
    return drop_low_quality(docs, fit_quality_model(docs), queries.MIN_QUALITY)


def keep_civil_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents, including obfuscated ones, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, queries.read_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source contributes its target share of the word count.

    A document appears once per time it is sampled, with its original ID. If only some of its blocks are
    sampled, its text is reduced to those blocks and ``n_chars`` is updated to match.
    """
    mixed = mix_sources(
        docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS
    ).apply(docs)
    return mixed.withColumn("n_chars", length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the token ID chunks packed into training sequences."""
    chunks = pack_documents(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), queries.SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", keep_civil_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
