"""Toxicity scoring that first reverses the obfuscation used to evade word lists.

Each text is normalised by ``deobfuscation``. A word's evidence is the highest log ratio of toxic to clean
document frequency among the word itself and its character n-grams. A few abusive words make a text toxic
regardless of how many harmless ones surround them, so evidence is not averaged. Instead, a logistic
regression uses the count and density of words above each of several evidence thresholds.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from boardtape.llm.deobfuscation import (
    NGRAM_ORDER,
    CharacterModel,
    ViterbiDecoder,
    bare,
    split_spans,
    fit_character_model,
    hash_char_ngrams,
)
from boardtape.llm.fitting import minimise_lbfgs, sigmoid
from boardtape.llm.words import WordCache, get_bytes_and_offsets, sum_segments
from boardtape.llm.workers import map_texts
from boardtape.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3
EVIDENCE_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 4.0)
# Smoothing pseudo-count, split between the classes at the base rate, which shrinks the evidence of rare features.
_PRIOR_COUNT = 8
_SHORT_TEXT_WORDS = 50
_NUM_FOLDS = 8
_NON_TOXIC_LOGIT = -10.0
_WORD_BATCH_SIZE = 20_000
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}]+")


@dataclass(frozen=True)
class ToxicityModel:
    """The corpus's character model, the ``evidence`` per hash bucket, and the logistic regression ``weights``."""

    characters: CharacterModel
    evidence: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 2_000,
    slots: int = 1 << 20,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all documents, and the scorer on a sample of the labelled ones.

    The sample has at most ``sample_per_class`` documents per class, selected by a hash of the id and
    reweighted to the true class balance. Labels with a null id or value are ignored. Duplicate ids count
    once, using the lexicographically greatest text, and are toxic if any of their labels is. If either
    class has no examples, every text scores close to 0.
    """
    char_model = fit_character_model(documents, text_column)
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    id_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    )
    id_labels = id_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    id_labels = materialize(
        id_labels.join(texts.select("id").distinct(), "id", "left_semi")
    )
    toxic_count, clean_count = id_labels.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not (toxic_count and clean_count):
        default_weights = np.append(
            np.zeros(2 * len(EVIDENCE_THRESHOLDS)), _NON_TOXIC_LOGIT
        )
        return ToxicityModel(char_model, np.zeros(1, np.float32), default_weights)

    class_samples = [
        id_labels.filter(condition)
        .orderBy(xxhash64("id"), "id")
        .limit(sample_per_class)
        for condition in ("toxic", "NOT toxic")
    ]
    sampled_texts = texts.join(
        broadcast(class_samples[0].union(class_samples[1])), "id"
    )
    sampled_texts = sampled_texts.groupBy("id", "toxic").agg(
        F.max("text").alias("text")
    )
    bag_schema = "struct<words: array<string>, times: array<int>>"
    bag_of_words = map_texts(
        documents.sparkSession, "text", lambda: _WordCounter(char_model), bag_schema
    )
    sample = (
        sampled_texts.select("id", "toxic", bag_of_words.alias("bag"))
        .toArrow()
        .sort_by("id")
    )

    clean_weight = max(clean_count / sample_per_class, 1) / max(
        toxic_count / sample_per_class, 1
    )
    bags = sample["bag"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    return ToxicityModel(
        char_model, *_train_scorer(bags, is_toxic, clean_weight, slots, penalty)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the full deobfuscated text is toxic, without a shuffle.

    The score depends only on the text, so identical texts get identical scores. Null and empty texts
    score the same as any text with no suspicious words. All rows are preserved, and an existing
    ``toxicity`` column is replaced. Empty input gives empty output.
    """
    return documents.withColumn(
        "toxicity", _toxicity_column(documents, model, text_column)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with all columns unchanged."""
    return documents.filter(_toxicity_column(documents, model, text_column) < threshold)


def _toxicity_column(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    return map_texts(
        documents.sparkSession, text_column, lambda: _ToxicityScorer(model), "double"
    )


class _SubwordFeatures:
    """Hashed features for each word: the word itself, plus character n-grams that related words share."""

    def __init__(self, words: Iterable[str], slots: int):
        buckets = [np.zeros(0, np.int32)]
        sizes = [np.zeros(0, np.int64)]
        for batch in batched(words, _WORD_BATCH_SIZE):
            word_features = np.arange(len(batch)), np.fromiter(
                map(crc32, map(str.encode, batch)), np.int64
            )
            ngram_features = hash_char_ngrams(batch, range(4, NGRAM_ORDER + 1))
            word_indices, hashes = map(
                np.concatenate, zip(word_features, *ngram_features, strict=True)
            )
            buckets.append(
                (hashes[np.argsort(word_indices, kind="stable")] % slots).astype(
                    np.int32
                )
            )
            sizes.append(np.bincount(word_indices))
        self._hashed = np.concatenate(buckets)
        self._sizes = np.concatenate(sizes)
        self._slots = slots

    def sightings(self, word_counts: np.ndarray) -> np.ndarray:
        """Aggregate per-word counts into counts per hash bucket."""
        counts = np.zeros(self._slots, np.float32)
        np.add.at(
            counts, self._hashed, np.repeat(word_counts.astype(np.float32), self._sizes)
        )
        return counts

    def strongest(self, evidence: np.ndarray) -> np.ndarray:
        """Return the maximum evidence over each word's features."""
        return np.maximum.reduceat(
            evidence[self._hashed], np.cumsum(self._sizes) - self._sizes
        )


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._memo = _build_deobfuscation_cache(
            model.characters, self._word_evidence, pa.large_binary()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        spans = split_spans(texts)
        data, offsets = get_bytes_and_offsets(self._memo(spans))
        evidence = data.view(np.float32)
        features = _build_text_features(
            evidence, np.ones(len(evidence), np.int8), offsets[spans.bounds] // 4
        )
        return pa.array(sigmoid((features * self._model.weights).sum(axis=1)))

    def _word_evidence(self, spans: list[list[str]]) -> list[bytes]:
        """Return the evidence for each span's words as packed float32 values."""
        subwords = _SubwordFeatures(
            chain.from_iterable(spans), len(self._model.evidence)
        )
        packed = subwords.strongest(self._model.evidence).tobytes()
        return [
            packed[start:stop]
            for start, stop in pairwise((4 * np.cumsum([0, *map(len, spans)])).tolist())
        ]


class _WordCounter:
    """Builds a bag of words per text: the distinct deobfuscated ``words`` and their counts (``times``)."""

    def __init__(self, char_model: CharacterModel):
        self._memo = _build_deobfuscation_cache(char_model, list, pa.list_(pa.string()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        spans = split_spans(texts)
        span_words = self._memo(spans)
        encoded = span_words.flatten().dictionary_encode()
        text_ids = np.repeat(
            np.arange(len(texts)),
            sum_segments(span_words.value_lengths().to_numpy(), spans.bounds),
        )
        pairs, counts = np.unique(
            text_ids << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        bounds = pa.array(
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), pa.int32()
        )
        columns = encoded.dictionary.take(pairs & 0xFFFFFFFF), pa.array(
            counts, pa.int32()
        )
        list_arrays = [pa.ListArray.from_arrays(bounds, values) for values in columns]
        return pa.StructArray.from_arrays(list_arrays, ["words", "times"])


def _build_deobfuscation_cache(
    char_model: CharacterModel,
    postprocess: Callable[[list], list],
    result_type: pa.DataType,
) -> WordCache:
    """Build a cache that deobfuscates spans and applies ``postprocess`` to the resulting words."""
    decoder = ViterbiDecoder(char_model)

    def deobfuscate(spans: list[str]) -> list:
        restored = map(decoder.restore, spans)
        return postprocess(
            [
                [span] if span.isalpha() else _WORD_PATTERN.findall(span)
                for span in restored
            ]
        )

    return WordCache(deobfuscate, result_type, bare)


def _build_text_features(
    evidence: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each text's log-scaled count and smoothed percentage of words above each threshold, plus a bias term."""
    hits = np.column_stack(
        [
            sum_segments(counts * (evidence > threshold), bounds)
            for threshold in EVIDENCE_THRESHOLDS
        ]
    )
    percentages = (
        100 * hits / (sum_segments(counts, bounds)[:, None] + _SHORT_TEXT_WORDS)
    )
    return np.column_stack([np.log1p(hits), np.log1p(percentages), np.ones(len(hits))])


def _compute_log_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    toxic_prior = _PRIOR_COUNT * toxic_share
    clean_prior = _PRIOR_COUNT * (1 - toxic_share)
    return np.log((1 + toxic_counts / toxic_prior) / (1 + clean_counts / clean_prior))


def _train_scorer(
    bags: pa.StructArray,
    is_toxic: np.ndarray,
    clean_weight: float,
    slots: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the evidence per hash bucket and the logistic regression weights."""
    words, counts = bags.flatten()
    bounds = words.offsets.to_numpy()
    counts = counts.values.to_numpy()
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    subwords = _SubwordFeatures(vocabulary.to_numpy(zero_copy_only=False), slots)

    def compute_evidence(train_mask: np.ndarray) -> np.ndarray:
        ids_by_class = (
            word_ids[np.repeat(train_mask & in_class, np.diff(bounds))]
            for in_class in (is_toxic, ~is_toxic)
        )
        return _compute_log_ratios(
            *(
                subwords.sightings(np.bincount(ids, minlength=len(vocabulary)))
                for ids in ids_by_class
            )
        )

    # Use out-of-fold evidence to avoid target leakage: if a text's own label contributed to its
    # features, the regression would give the evidence too much weight.
    folds = np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % _NUM_FOLDS
    features = np.zeros((len(is_toxic), 2 * len(EVIDENCE_THRESHOLDS) + 1))
    for fold in range(_NUM_FOLDS):
        out_of_fold_evidence = subwords.strongest(compute_evidence(folds != fold))[
            word_ids
        ]
        features[folds == fold] = _build_text_features(
            out_of_fold_evidence, counts, bounds
        )[folds == fold]
    weights = _fit_logistic(
        features, is_toxic, np.where(is_toxic, 1.0, clean_weight), penalty
    )
    return compute_evidence(np.ones(len(is_toxic), bool)), weights


def _fit_logistic(
    features: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression.

    All weights except the last (the bias) are parameterised as squares to keep them non-negative, so a
    suspicious word never lowers a score.
    """

    def to_weights(params: np.ndarray) -> np.ndarray:
        return np.append(np.square(params[:-1]), params[-1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = to_weights(params)
        logits = features @ weights
        penalised = np.append(weights[:-1], 0)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + penalty / 2 * penalised @ penalised
        )
        gradient = (
            sample_weights * (sigmoid(logits) - is_toxic)
        ) @ features + penalty * penalised
        return loss, gradient * np.append(2 * params[:-1], 1)

    return to_weights(
        minimise_lbfgs(
            loss_and_gradient, np.append(np.full(features.shape[1] - 1, 0.7), -3), 1e-7
        )
    )
