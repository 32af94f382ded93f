"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Text is modelled as the output of a noisy channel that replaces letters with homoglyphs, inserts
punctuation or spaces between them, and repeats them. Each observed character therefore has a few candidate
decodings, which form a lattice. The Viterbi algorithm finds the lowest-cost path under the channel model
combined with a character language model of the corpus. Costs are negative natural log probabilities.

The model's context resets at word boundaries, so words are decoded independently, once per distinct word.
A space can be treated as noise wherever it separates single characters, as in ``w o r d``.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardtape.llm.words import WordCache, Words, get_bytes_and_offsets
from boardtape.llm.workers import map_texts, sanitise_text, iter_text_slices

NGRAM_ORDER = 5
# N-grams are hashed into this many buckets, which bounds the model size regardless of corpus size.
NGRAM_BUCKETS = 1 << 21

# The letters each leetspeak character can represent, and the separators inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
SEPARATORS = " .-_*,/~·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

_LOOK_ALIKE_COST, _SEPARATOR_COST = 2.0, 2.0
_DOUBLED_COST, _STRETCHED_COST = 4.0, 0.7
_LITERAL_MARK_COST, _LITERAL_DIGIT_COST = 1.0, 3.0

_START, _END = "^", "$"
# The pseudo-count given to the lower-order estimate, and the alphabet size assumed for unigram smoothing.
_SMOOTHING, _ALPHABET = 5.0, 100
_WORD_BATCH_SIZE = 10_000
_SHORT_SPAN_LENGTH = 16

_LETTER = r"[^\W\d_]"
_HAS_LETTER = re.compile(_LETTER)
_HAS_AMBIGUITY = re.compile(
    rf"[{re.escape(''.join(HOMOGLYPHS))}]|({_LETTER})(?:\1|[{re.escape(SEPARATORS)}]++{_LETTER})"
)
_STRIP_CHARS = "".join(
    char for char in string.whitespace + string.punctuation if char not in HOMOGLYPHS
)
_IS_CHAR_START_BYTE = np.array(
    [byte >= 0xC0 or bytes([byte]).isalnum() for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class CharacterModel:
    """Hashed counts of within-word n-grams of order 1 to ``NGRAM_ORDER``, and the total character count."""

    counts: np.ndarray
    characters: float


def fit_character_model(
    documents: DataFrame, text_column: str = "text"
) -> CharacterModel:
    """Count the character n-grams of every alphabetic word in the corpus, after lowercasing.

    Each task pre-aggregates its counts, so it shuffles at most ``NGRAM_BUCKETS`` rows.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra bucket at the end holds the total character count.
        counts = np.zeros(NGRAM_BUCKETS + 1, np.int64)
        for batch in batches:
            for word_batch in _count_words(batch["text"]).to_batches(_WORD_BATCH_SIZE):
                words = word_batch["word"].to_numpy(zero_copy_only=False)
                word_counts = word_batch["times"].to_numpy()
                for word_indices, buckets in hash_char_ngrams(
                    words, range(1, NGRAM_ORDER + 1)
                ):
                    np.add.at(counts, buckets, word_counts[word_indices])
                counts[-1] += word_counts @ (
                    pc.utf8_length(word_batch["word"]).to_numpy() + 1
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonzero_buckets.astype(np.int32), "times": counts[nonzero_buckets]}
        )

    texts_df = documents.select(sanitise_text(text_column).alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_ngrams, "slot int, times long")
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros(NGRAM_BUCKETS + 1, np.float32)
    counts[totals["slot"].to_numpy()] = totals["times"].to_numpy()
    return CharacterModel(counts[:-1], float(counts[-1]))


def deobfuscate_texts(
    documents: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the most likely original text, lowercased. Requires no shuffle.

    Null text becomes an empty string. All rows are kept, and an existing ``restored`` column is overwritten.
    """

    def build_restorer():
        decoder = ViterbiDecoder(model)
        cache = WordCache(lambda spans: map(decoder.restore, spans), pa.large_string())

        def restore_batch(texts: pa.Array) -> pa.Array:
            spans = split_spans(texts)
            data, offsets = get_bytes_and_offsets(cache(spans))
            return (
                Words(data, offsets[spans.bounds], np.arange(len(texts) + 1))
                .strings()
                .cast(pa.string())
            )

        return restore_batch

    return documents.withColumn(
        "restored",
        map_texts(documents.sparkSession, text_column, build_restorer, "string"),
    )


def split_spans(texts: pa.Array) -> Words:
    """Split texts into independently decoded spans: words, and runs of space-separated characters."""
    words = Words.of(texts)
    if not len(words):
        return words
    char_counts = np.add.reduceat(
        _IS_CHAR_START_BYTE[words.data], words.edges[:-1], dtype=np.int32
    )
    return words.glued(char_counts <= 1)


def bare(spans: pa.Array) -> pa.Array:
    """Lowercase the spans and trim surrounding whitespace and punctuation, except for homoglyphs."""
    return pc.utf8_lower(pc.ascii_trim(spans, _STRIP_CHARS))


def hash_char_ngrams(
    words: Iterable[str], orders: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the word index and hash bucket of every n-gram, including word boundary markers."""
    padded_words = [f"{_START}{word}{_END}" for word in words]
    code_points = np.frombuffer("".join(padded_words).encode("utf-32-le"), np.uint32)
    word_indices = np.repeat(
        np.arange(len(padded_words)), np.fromiter(map(len, padded_words), np.int64)
    )
    buckets = np.ones(len(code_points), np.int64)
    for offset in range(min(orders.stop - 1, len(code_points))):
        num_ngrams = len(code_points) - offset
        buckets = _extend_hash(buckets[-num_ngrams:], code_points[:num_ngrams])
        if offset + 1 in orders:
            within_word = word_indices[offset:] == word_indices[:num_ngrams]
            yield word_indices[offset:][within_word], buckets[within_word]


class ViterbiDecoder:
    """Viterbi search over a span's lattice. Paths whose cost exceeds the best by over ``beam`` are pruned."""

    def __init__(self, model: CharacterModel, beam: float = 16.0):
        self._counts = memoryview(model.counts)
        self._characters = model.characters
        self._beam = beam
        self.advance = lru_cache(maxsize=1 << 16)(self._advance)
        self._decode_short = lru_cache(maxsize=1 << 16)(self._decode)

    def restore(self, span: str) -> str:
        """Return the span's lowest-cost decoding, lowercased. Spans without letters, like numbers, are unchanged."""
        span = span.lower()
        first_ambiguity = _HAS_AMBIGUITY.search(span)
        if not first_ambiguity or not _HAS_LETTER.search(span):
            return span
        # The unambiguous prefix costs the same on every path, so it only determines the initial context.
        prefix = span[: first_ambiguity.start()]
        context = _START
        for character in prefix[-NGRAM_ORDER:]:
            context = (
                (context + character)[1 - NGRAM_ORDER :]
                if character.isalpha()
                else _START
            )
        suffix = span[len(prefix) :]
        return prefix + (
            self._decode_short if len(suffix) <= _SHORT_SPAN_LENGTH else self._decode
        )(context, suffix)

    def _decode(self, context: str, span: str) -> str:
        paths = {context: (0.0, None)}
        for position in range(len(span)):
            paths = self._step(paths, span, position)
        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self.advance(context, " ")[0],
            )
        ]
        decoded_chars = []
        while backpointer:
            backpointer, candidate = backpointer
            decoded_chars.append(candidate)
        return "".join(reversed(decoded_chars))

    def _step(self, paths: dict, span: str, position: int) -> dict:
        """Extend the paths by one character and return the best ``(cost, backpointer)`` for each context."""
        next_paths, cutoff = {}, inf
        for context, (cost, backpointer) in paths.items():
            for candidate, channel_cost in get_lattice_edges(span, position, context):
                model_cost, next_context = self.advance(context, candidate)
                total_cost = cost + channel_cost + model_cost
                if total_cost < cutoff and (
                    next_context not in next_paths
                    or total_cost < next_paths[next_context][0]
                ):
                    next_paths[next_context] = total_cost, (backpointer, candidate)
                    cutoff = min(cutoff, total_cost + self._beam)
        return {
            context: path for context, path in next_paths.items() if path[0] < cutoff
        }

    def _advance(self, context: str, candidate: str) -> tuple[float, str]:
        """Return a candidate's language model cost and the next context. Any non-letter ends the word."""
        if not candidate:
            return 0.0, context
        if candidate.isalpha():
            return (
                self._surprise(context, candidate),
                (context + candidate)[1 - NGRAM_ORDER :],
            )
        return (0.0 if context == _START else self._surprise(context, _END)), _START

    def _surprise(self, context: str, character: str) -> float:
        """Return the negative log probability, interpolating each order with the one below, weighted by counts."""
        ngram_hash = _extend_hash(1, ord(character))
        context_hash = 1
        probability = (self._counts[ngram_hash] + 1) / (self._characters + _ALPHABET)
        for code_point in map(ord, reversed(context)):
            ngram_hash = _extend_hash(ngram_hash, code_point)
            context_hash = _extend_hash(context_hash, code_point)
            context_count = self._counts[context_hash]
            probability = (
                min(self._counts[ngram_hash], context_count) + _SMOOTHING * probability
            ) / (context_count + _SMOOTHING)
        return -log(probability)


def get_lattice_edges(
    span: str, position: int, context: str
) -> list[tuple[str, float]]:
    """Return the ``(candidate, channel cost)`` edges for the character at ``position``, given ``context``."""
    character = span[position]
    if character.isalpha():
        letters, edges = character, [(character, 0.0)]
    else:
        letters = HOMOGLYPHS.get(character, "")
        literal_cost = (
            _LITERAL_DIGIT_COST if character.isdigit() else _LITERAL_MARK_COST
        )
        edges = [
            (character, literal_cost),
            *((letter, _LOOK_ALIKE_COST) for letter in letters),
        ]
        if character in SEPARATORS and context != _START:
            edges.append(("", _SEPARATOR_COST))
    if context[-1] in letters:
        is_elongated = character * 3 in span[max(position - 2, 0) : position + 2]
        edges.append(("", _STRETCHED_COST if is_elongated else _DOUBLED_COST))
    return edges


def _extend_hash(bucket, code_point):
    """Return an n-gram's hash bucket after prepending one character. Accepts scalars or arrays."""
    return (bucket * 1_299_709 + code_point) & (NGRAM_BUCKETS - 1)


def _count_words(texts: pa.Array) -> pa.Table:
    """Return each alphabetic ``word``, stripped of surrounding punctuation, with its count in ``times``."""
    partial_counts = []
    for text_slice in iter_text_slices(texts):
        raw_words, counts = pc.value_counts(Words.of(text_slice).strings()).flatten()
        words = bare(pc.ascii_rtrim(raw_words, "!"))
        partial_counts.append(
            pa.table({"word": words, "times": counts}).filter(pc.utf8_is_alpha(words))
        )
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("times", "sum")])
    )
    return totals.rename_columns({"times_sum": "times"})
