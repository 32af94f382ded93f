"""Small test corpora. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id key slot shard size stream document digest pattern toxic pool serial start fingerprint component_id "
    "n_tokens quality_score toxicity restored vector square score rank a.b"
).split()

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu ran sel tor".split()
)
_FUNCTION_WORDS = "the of and to in a is it".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, with stop words making up about a third of the text."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(6, 16))
        sentence_words = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.33
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
        words -= length
    return " ".join(sentences)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "source": source,
        "n_chars": None if text is None else len(text),
    }


EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c", None),
    make_document(4, "One"),
    make_document(5, "Two  WORDS\n"),
    make_document(6, prose(6, 30_000), "books"),
    make_document(7, "x" * 100_000),
    make_document(
        8,
        "Ünï\u0301code İß ΣΑΣ 漢字、かな 🙂\N{NO-BREAK SPACE} it's <|endoftext|> 42\0",
        "",
    ),
    make_document(9, prose(9)),
    make_document(9, prose(9)),
    make_document(10, prose(9), None),
    make_document(None, prose(11)),
    make_document(-(2**63), prose(12), "Zines"),
]


def make_documents_df(
    spark: SparkSession, rows: list[dict], clashing: bool = False
) -> DataFrame:
    return _make_df(spark, pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), clashing)


def make_vectors_df(
    spark: SparkSession, rows: list[tuple], column: str, element_type: pa.DataType
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), column: pa.list_(element_type)})
    return _make_df(
        spark,
        pa.Table.from_pylist([{"vec_id": a, column: b} for a, b in rows], schema),
        True,
    )


def brute_force_top_k(
    vectors: dict[int, list], queries: dict[int, list], k: int
) -> list[tuple]:
    """Return the exact top k as (query_id, rank, vec_id, score), summing each dot product left to right."""
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: np.cumsum(
                [0, *(a * b for a, b in zip(query, vector, strict=False))]
            ).item(-1)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        results += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    return sorted(results)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the physical plan that include ``column``."""

    def count_exchanges(node) -> int:
        child_exchanges = sum(
            count_exchanges(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_exchanges + (
            node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def _make_df(spark: SparkSession, table: pa.Table, clashing: bool) -> DataFrame:
    for name in CONFLICTING_COLUMNS * clashing:
        table = table.append_column(
            name, pa.array(["extra"] * table.num_rows, pa.string())
        )
    return spark.createDataFrame(table).coalesce(2)
