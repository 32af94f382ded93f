"""A weakly supervised quality classifier that needs no manual labels.

Several overlapping heuristic labelling functions each vote a document good or bad, or abstain. From their
agreement across the corpus, expectation-maximisation estimates each function's accuracy on good and on
bad documents, as in Dawid and Skene (1979). This gives every document a probability of being good. These
soft labels train a linear model on hashed word and word-shape features, which generalises to documents
on which the labelling functions abstain.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from boardtape.llm.fitting import SparseRows, logit, minimise_lbfgs, sigmoid
from boardtape.llm.words import WordCache, Words, sum_segments
from boardtape.llm.workers import map_texts
from boardtape.sources.scratch import materialize

# Bit flags for word properties. A word's shape is the bitmask of its flags.
_SHAPE_FLAGS = [1 << bit for bit in range(10)]
(
    PLAIN,
    SHORT,
    LONG,
    SHOUTED,
    NUMERIC,
    LETTERLESS,
    SYMBOL,
    MARK_RUN,
    SENTENCE_END,
    REPEATED,
) = _SHAPE_FLAGS
_NUM_SHAPES = 1 << len(_SHAPE_FLAGS)

_PLAIN_WORD = regex.compile(
    r"""[\p{Ps}\p{Pi}"'¿¡]*+[\p{L}\p{M}]++(?:[-'’，。、：；！？][\p{L}\p{M}]++)*+"""
    r"""[\p{Pe}\p{Pf}"']*+(?:\.\.\.|\p{Terminal_Punctuation})?[\p{Pe}\p{Pf}"']*+"""
)
_IRREGULAR_WORD_PATTERNS = {
    NUMERIC: regex.compile(r"\p{N}"),
    LETTERLESS: regex.compile(r"^\P{L}++$"),
    SYMBOL: regex.compile(r"[\p{S}#%&*@\\_]"),
    MARK_RUN: regex.compile(r"([^\w.])\1"),
}

# Ratios are unreliable below this word count, so no labeller votes bad and scores shrink towards the base rate.
SHORT_TEXT_WORDS = 20
# Votes are aggregated by pattern, and n labelling functions produce up to 3 ** n patterns.
MAX_LABELLING_FUNCTIONS = 12
# Prior: a labelling function accepts most good texts and detects half of the bad ones.
_PRIOR_ACCURACIES = np.array([[0.98], [0.5]])
_PRIOR_VOTES = 10
_MAX_ITERATIONS = 10_000


class WordProfile:
    """The words in a batch of texts, each represented by the hash of its lowercase form and a shape bitmask."""

    def __init__(self, texts: pa.Array, cache: WordCache):
        words = Words.of(texts)
        encoded = cache(words).to_numpy()
        is_word = encoded >= 0
        self.sizes = sum_segments(is_word, words.bounds)
        self.bounds = np.append(0, np.cumsum(self.sizes))
        self.owners = np.repeat(np.arange(len(texts)), self.sizes)
        encoded = encoded[is_word]
        self.hashes = encoded >> len(_SHAPE_FLAGS)
        self.shapes = (encoded & _NUM_SHAPES - 1).astype(np.int32)
        self.follows = np.diff(self.owners, prepend=-1) == 0
        is_repeat = self.follows & (np.diff(self.hashes, prepend=-1) == 0)
        self.shapes[is_repeat] = (
            self.shapes[is_repeat] & ~(PLAIN | SHORT | SENTENCE_END) | REPEATED
        )

    def share(self, flag: int) -> np.ndarray:
        """Return the fraction of each text's words that have ``flag`` set."""
        return sum_segments(self.shapes & flag > 0, self.bounds) / np.maximum(
            self.sizes, 1
        )

    def variety(self) -> np.ndarray:
        """Return each text's distinct word count relative to the count Heaps' law predicts for its length."""
        pairs = np.sort(self.owners << 32 | self.hashes)
        return (
            sum_segments(np.diff(pairs, prepend=-1) > 0, self.bounds)
            / np.maximum(self.sizes, 1) ** 0.75
        )

    def features(self, num_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hash buckets of all words, shapes, shape bigrams and individual flags."""
        shape_bigrams = (
            np.where(self.follows, np.roll(self.shapes, 1), 0) * _NUM_SHAPES
            + self.shapes
        )
        for namespace, values in enumerate([self.hashes, self.shapes, shape_bigrams]):
            yield self.owners, _hash_to_buckets(namespace, values, num_buckets)
        for flag, bucket in zip(
            _SHAPE_FLAGS,
            _hash_to_buckets(3, np.array(_SHAPE_FLAGS), num_buckets),
            strict=True,
        ):
            text_indices = self.owners[self.shapes & flag > 0]
            yield text_indices, np.full(len(text_indices), bucket)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes bad if ``measure`` is outside ``tolerated`` and good if it is within ``typical``."""

    name: str
    measure: Callable[[WordProfile], np.ndarray]
    tolerated: tuple[float, float]
    typical: tuple[float, float]

    def votes(self, profile: WordProfile) -> np.ndarray:
        """Return one vote per text: 1 for good, -1 for bad or 0 to abstain."""
        value = self.measure(profile)
        is_good = (value >= self.typical[0]) & (value <= self.typical[1])
        is_bad = (value < self.tolerated[0]) | (value > self.tolerated[1])
        return (is_good & (profile.sizes > 0)).astype(np.int64) - (
            is_bad & (profile.sizes >= SHORT_TEXT_WORDS)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain_words", lambda profile: profile.share(PLAIN), (0.65, 1), (0.85, 1)
    ),
    LabellingFunction(
        "function_words", lambda profile: profile.share(SHORT), (0.03, 1), (0.15, 0.65)
    ),
    LabellingFunction(
        "sentence_length",
        lambda profile: profile.share(SENTENCE_END),
        (0, 0.5),
        (0.03, 0.25),
    ),
    LabellingFunction("variety", WordProfile.variety, (0.5, np.inf), (1, np.inf)),
    LabellingFunction(
        "stutter", lambda profile: profile.share(REPEATED), (0, 0.25), (0, 0.05)
    ),
    LabellingFunction(
        "shouting", lambda profile: profile.share(SHOUTED), (0, 0.4), (0, 0.1)
    ),
    LabellingFunction(
        "symbols", lambda profile: profile.share(SYMBOL), (0, 0.2), (0, 0.05)
    ),
    LabellingFunction(
        "mark_runs", lambda profile: profile.share(MARK_RUN), (0, 0.2), (0, 0.05)
    ),
    LabellingFunction(
        "letterless_words",
        lambda profile: profile.share(LETTERLESS),
        (0, 0.3),
        (0, 0.1),
    ),
    LabellingFunction(
        "long_words", lambda profile: profile.share(LONG), (0, 0.2), (0, 0.05)
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """Each labeller's ``accuracies`` on good and bad texts, the good-class prior, and hashed feature weights."""

    accuracies: dict[str, list[float]]
    good_share: float
    weights: np.ndarray

    def scores(self, profile: WordProfile) -> pa.Array:
        weight_sums = sum(
            np.bincount(text_indices, self.weights[buckets], len(profile.sizes))
            for text_indices, buckets in profile.features(len(self.weights))
        )
        probabilities = sigmoid(
            logit(self.good_share) + weight_sums / (profile.sizes + SHORT_TEXT_WORDS)
        )
        return pa.array(np.where(profile.sizes > 0, probabilities, 0.0))


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_per_class: int = 2_000,
    num_buckets: int = 1 << 18,
    l2_penalty: float = 0.05,
    text_column: str = "text",
) -> QualityModel:
    """Estimate labeller accuracies on all texts, then train the classifier on a stratified sample.

    The sample holds at most ``sample_per_class`` texts from each predicted class, selected by hash. Texts
    are deduplicated throughout, so heavy duplication cannot bias the model. Texts on which all labellers
    abstain are excluded from training; if none remain, every text with at least one word scores 0.5.
    """
    if not 1 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    place_values = 3 ** np.arange(len(labellers))

    def encode_votes(profile: WordProfile) -> pa.Array:
        return pa.array(
            np.column_stack([labeller.votes(profile) + 1 for labeller in labellers])
            @ place_values
        )

    def decode_votes(patterns: pa.ChunkedArray) -> np.ndarray:
        return patterns.to_numpy()[:, None] // place_values % 3 - 1

    texts_df = documents.select(
        xxhash64(text_column).alias("digest"), col(text_column).alias("text")
    )
    votes_df = texts_df.select(
        "digest",
        _map_word_profiles(texts_df, "text", encode_votes, "long").alias("pattern"),
    )
    votes_df = materialize(votes_df.distinct()).filter(
        col("pattern") != int(place_values.sum())
    )
    counts = votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    accuracies, good_prior = estimate_accuracies(
        decode_votes(counts["pattern"]), counts["count"].to_numpy()
    )

    good_patterns = counts["pattern"].filter(
        compute_posteriors(decode_votes(counts["pattern"]), accuracies, good_prior)
        >= 0.5
    )
    is_good = col("pattern").isin(good_patterns.to_pylist())
    strata = [
        votes_df.filter(condition).orderBy("digest").limit(sample_per_class)
        for condition in (is_good, ~is_good)
    ]
    sample_df = texts_df.join(
        broadcast(strata[0].union(strata[1])), "digest"
    ).dropDuplicates(["digest"])
    schema = "struct<slots: array<int>, shares: array<float>>"
    features = _map_word_profiles(
        sample_df,
        "text",
        lambda profile: _build_feature_rows(profile, num_buckets),
        schema,
    )
    sample = (
        sample_df.select("digest", "pattern", features.alias("features"))
        .toArrow()
        .sort_by("digest")
    )

    labels = compute_posteriors(decode_votes(sample["pattern"]), accuracies, good_prior)
    weights = _fit_logistic(
        sample["features"].combine_chunks(),
        labels,
        logit(good_prior),
        num_buckets,
        l2_penalty,
    )
    names = [labeller.name for labeller in labellers]
    return QualityModel(
        dict(zip(names, accuracies.T.tolist(), strict=True)), good_prior, weights
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that the whole text is good, without a shuffle.

    Null, empty and blank texts score 0, and identical texts get the same score. All rows are kept regardless
    of their other columns, and an existing ``quality_score`` is replaced. Empty input produces empty output.
    """
    return documents.withColumn(
        "quality_score",
        _map_word_profiles(documents, text_column, model.scores, "double"),
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_quality`` scores at least ``min_score``, leaving all columns unchanged."""
    return documents.filter(
        _map_word_profiles(documents, text_column, model.scores, "double") >= min_score
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> tuple[np.ndarray, float]:
    """Estimate labeller accuracies (one row for good texts, one for bad) and the good-class prior with EM.

    Row ``i`` of ``votes`` is a vote pattern shared by ``counts[i]`` texts. A labeller that detects only one
    kind of defect is often wrong on bad texts, but each is constrained to be no worse than chance overall,
    which prevents label switching.
    """
    accuracies = np.full((2, votes.shape[1]), _PRIOR_ACCURACIES)
    good_prior = 0.5
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * compute_posteriors(votes, accuracies, good_prior)
        correct_votes = np.array(
            [good_counts @ (votes > 0), (counts - good_counts) @ (votes < 0)]
        )
        total_votes = np.array([good_counts, counts - good_counts]) @ (votes != 0)
        prev_params = np.append(accuracies, good_prior)
        accuracies = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACIES) / (
            total_votes + _PRIOR_VOTES
        )
        accuracies[1] = np.maximum(accuracies[1], 1 - accuracies[0])
        good_prior = float((good_counts.sum() + 1) / (counts.sum() + 2))
        if np.abs(np.append(accuracies, good_prior) - prev_params).max() < tolerance:
            break
    return accuracies, good_prior


def compute_posteriors(
    votes: np.ndarray, accuracies: np.ndarray, good_prior: float
) -> np.ndarray:
    """Return the probability that a text is good for each row of votes, assuming independent labeller errors."""
    tpr, tnr = accuracies
    good_vote_weights = np.log(tpr / (1 - tnr))
    bad_vote_weights = np.log(tnr / (1 - tpr))
    return sigmoid(
        logit(good_prior)
        + (votes > 0) @ good_vote_weights
        - (votes < 0) @ bad_vote_weights
    )


def _map_word_profiles(
    documents: DataFrame,
    text_column: str,
    func: Callable[[WordProfile], pa.Array],
    return_type: str,
):
    def build_mapper():
        cache = WordCache(lambda words: map(_encode_word, words), pa.int64())
        return lambda texts: func(WordProfile(texts, cache))

    return map_texts(documents.sparkSession, text_column, build_mapper, return_type)


def _encode_word(word: str) -> int:
    """Pack the word's hash and shape into one integer, or return -1 if it is only whitespace."""
    word = word.strip()
    if not word:
        return -1
    lower = word.lower()
    # Caseless scripts often have no spaces either, so their word length is not meaningful.
    length = len(word) if lower != word.upper() else 1
    shape = SHOUTED * (length > 2 and word.isupper()) | SENTENCE_END * (
        word[-1] in ".!?。！？"
    )
    if length > 30:
        shape |= LONG
    elif word.isalpha() or _PLAIN_WORD.fullmatch(word):
        shape |= PLAIN * (not shape & SHOUTED) | SHORT * (length <= 3)
    else:
        shape |= sum(
            flag
            for flag, pattern in _IRREGULAR_WORD_PATTERNS.items()
            if pattern.search(word)
        )
    return crc32(lower.encode()) * _NUM_SHAPES + shape


def _hash_to_buckets(
    namespace: int, values: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Map 32-bit values to buckets using Fibonacci (golden-ratio multiplicative) hashing."""
    hashes = (values.astype(np.uint64) + np.uint64(namespace << 32)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def _build_feature_rows(profile: WordProfile, num_buckets: int) -> pa.Array:
    keys = np.concatenate(
        [
            text_indices * num_buckets + buckets
            for text_indices, buckets in profile.features(num_buckets)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices = keys // num_buckets
    offsets = pa.array(
        np.searchsorted(text_indices, np.arange(len(profile.sizes) + 1)), pa.int32()
    )
    frequencies = (counts / (profile.sizes[text_indices] + SHORT_TEXT_WORDS)).astype(
        np.float32
    )
    arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in ((keys % num_buckets).astype(np.int32), frequencies)
    ]
    return pa.StructArray.from_arrays(arrays, ["slots", "shares"])


def _fit_logistic(
    features: pa.StructArray,
    labels: np.ndarray,
    bias: float,
    num_buckets: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels, with a fixed bias."""
    weights = np.zeros(num_buckets)
    if not len(labels):
        return weights
    buckets, frequencies = features.flatten()
    matrix = SparseRows(
        buckets.offsets.to_numpy(),
        buckets.values.to_numpy(),
        frequencies.values.to_numpy(),
        num_buckets,
    )
    matrix, active_columns = matrix.without_empty_columns()

    def loss_and_gradient(coef: np.ndarray) -> tuple[float, np.ndarray]:
        logits = bias + matrix.times(coef)
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_penalty / 2 * np.square(coef).sum()
        return (
            loss,
            matrix.transposed_times(sigmoid(logits) - labels) + l2_penalty * coef,
        )

    weights[active_columns] = minimise_lbfgs(
        loss_and_gradient, np.zeros(len(active_columns))
    )
    return weights
