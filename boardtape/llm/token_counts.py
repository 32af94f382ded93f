"""Exact token counts: the number of symbols left after ``byte_pairs`` applies BPE merges to a text's pre-tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boardtape.llm.byte_pairs import WordEncoder, read_tokenizer_json
from boardtape.llm.words import WordCache, sum_segments
from boardtape.llm.workers import map_texts


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text according to a BPE ``tokenizers`` file.

    No special tokens are added, but one that appears literally in a text counts as a single token. Null
    and empty texts count as 0, and long texts are never truncated. Rows are counted independently without
    a shuffle, so duplicates are preserved and empty input gives empty output. An existing ``n_tokens``
    column is replaced.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    counts = map_texts(
        documents.sparkSession,
        text_column,
        lambda: TokenCounter(tokenizer_json),
        "long",
    )
    return documents.withColumn("n_tokens", counts)


class TokenCounter:
    """Counts tokens per text, caching the count for each distinct word."""

    def __init__(self, tokenizer_json: str):
        self._encoder = WordEncoder(tokenizer_json)
        self._memo = WordCache(self._count_words, pa.int64())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._encoder.cut(texts)
        return pa.array(sum_segments(self._memo(words).to_numpy(), words.bounds))

    def _count_words(self, words: list[str]) -> list[int]:
        _, bounds = self._encoder.encode(words)
        return np.diff(bounds).tolist()
