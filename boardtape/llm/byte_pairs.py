"""Vectorised byte-pair encoding (BPE) of word batches, producing the same ids as ``tokenizers``.

The pre-tokens of a batch are concatenated into one ragged array. Each pass merges the lowest-ranked pair
of every pre-token, so a batch takes about as many passes as its longest pre-token has merges.
"""

import json
import os
import re
import string
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from boardtape.llm.words import Words

_SENTINEL_RANK = np.iinfo(np.int32).max
# Sentinel symbols that match no merge rule: the pre-token terminator and the unknown-character marker.
_END, _UNKNOWN = -1, -2

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = re.compile(f" [{_LATIN_LETTERS}]+")
_TRAILING_PUNCTUATION = ".,;:!?%$&*#)"
_PROBE_TEXT = "".join(
    f"{left}{separator}{right}"
    for left in (
        "word",
        "12",
        "?!",
        "it's",
        "é",
        *(f"word{punct}{punct}" for punct in _TRAILING_PUNCTUATION),
    )
    for separator in ("", " ", "  ", "\n", "\n\n", " \n ", "\r\n", "\t", ".")
    for right in ("Word", "34", "(", "'s")
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read and validate a BPE tokenizer's JSON. It is serialised with the tasks, so executors don't need the file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if config["model"]["type"] != "BPE":
        raise ValueError(
            f"only byte-pair models are supported, not {config['model']['type']}"
        )
    unsupported = {
        name for name in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(name)
    }
    unsupported |= {
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    }
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )
    return tokenizer_json


class MergeRules:
    """The merge rules of a BPE model, stored as NumPy lookup arrays."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        left, right, self._merged = rules.T
        ranks = np.arange(len(rules), dtype=np.int32)
        keys = _encode_pair_keys(left, right)
        sort_order = np.lexsort((-ranks, keys))
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[sort_order], np.int32(_SENTINEL_RANK))

        # Training never yields a rule whose output is an input to an earlier rule. In an edited vocabulary
        # that earlier rule may consume an adjacent symbol first, so such a rule merges one position per pass.
        first_use_rank = np.full(max(vocab.values()) + 1, _SENTINEL_RANK)
        np.minimum.at(first_use_rank, np.concatenate([left, right]), np.tile(ranks, 2))
        self._all_at_once = first_use_rank[self._merged] > ranks

        self._inner, self._final = np.full((2, sys.maxunicode + 1), _UNKNOWN, np.int32)
        for token, token_id in vocab.items():
            if len(token) == 1:
                self._inner[ord(token)] = token_id
            if token and token[1:] == suffix:
                self._final[ord(token[0])] = token_id

    def merge(self, pre_tokens: list[str]) -> pa.ListArray:
        """Apply merge rules until none matches, and return the token ids of each pre-token."""
        symbols, lengths = self._spell(pre_tokens)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        pending = np.arange(len(lengths))
        finished = [(pending[:0], lengths[:0], symbols[:0])]
        while len(pending):
            min_ranks = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            can_merge = min_ranks != _SENTINEL_RANK
            if not can_merge.all():
                keep_mask = np.repeat(can_merge, lengths)
                finished.append(
                    (pending[~can_merge], lengths[~can_merge], symbols[~keep_mask])
                )
                symbols = symbols[keep_mask]
                ranks = ranks[keep_mask]
                pending = pending[can_merge]
                lengths = lengths[can_merge]
                min_ranks = min_ranks[can_merge]
            positions, pre_token_indices = self._merge_places(ranks, lengths, min_ranks)
            symbols[positions] = self._merged[ranks[positions]]
            symbols = np.delete(symbols, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            lengths = lengths - np.bincount(pre_token_indices, minlength=len(lengths))
            positions = positions - np.arange(len(positions))
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        original_indices, lengths, symbols = map(
            np.concatenate, zip(*finished, strict=True)
        )
        offsets = pa.array(np.append(0, np.cumsum(lengths - 1)), pa.int32())
        return pa.ListArray.from_arrays(offsets, symbols[symbols != _END]).take(
            np.argsort(original_indices)
        )

    def _spell(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the ragged array of each pre-token's known character ids plus ``_END``, and the row lengths."""
        code_points = np.frombuffer(
            "\0".join([*pre_tokens, ""]).encode("utf-32-le"), np.uint32
        )
        ends = np.cumsum(np.fromiter(map(len, pre_tokens), np.int64) + 1) - 1
        symbols = self._inner[code_points]
        symbols[ends - 1] = self._final[code_points[ends - 1]]
        symbols[ends] = _END
        symbols = symbols[symbols != _UNKNOWN]
        return symbols, np.diff(np.flatnonzero(symbols == _END), prepend=-1)

    def _merge_places(
        self, ranks: np.ndarray, lengths: np.ndarray, min_ranks: np.ndarray
    ) -> tuple:
        """Return the positions and pre-token indices of the lowest-ranked pairs, resolving overlaps left to right."""
        positions = np.flatnonzero(ranks == np.repeat(min_ranks, lengths))
        run_starts = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        positions = positions[(positions - run_starts) & 1 == 0]
        pre_token_indices = np.searchsorted(np.cumsum(lengths), positions, side="right")
        should_merge = self._all_at_once[ranks[positions]] | (
            np.diff(pre_token_indices, prepend=-1) > 0
        )
        return positions[should_merge], pre_token_indices[should_merge]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(_encode_pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], _SENTINEL_RANK
        )[pairs.indices.to_numpy()]


class WordEncoder:
    """Encodes words as token ids. The tokenizer only normalises and pre-tokenizes; ``MergeRules`` merges.

    There are two fast paths, each enabled only if it matches the tokenizer's output on a probe text:
    splitting texts into words first, and translating Latin-letter words character by character.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._rules = MergeRules(config["model"])
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        probe = " ".join([_PROBE_TEXT, *self._added_ids, "end"])
        words = Words.of(pa.array([probe]), _TRAILING_PUNCTUATION).strings().to_pylist()
        self._by_word = self._pre_tokens(probe) == [
            token for word in words for token in self._pre_tokens(word)
        ]
        self._images = {
            ord(letter): "".join(self._split(letter)) for letter in f" {_LATIN_LETTERS}"
        }
        probe = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        self._by_letter = self._split(probe) == [
            probe.translate(self._images)
        ] and not any(set(token) <= set(probe) for token in self._added_ids)

    def cut(self, texts: pa.Array) -> Words:
        """Split texts into words, or keep them whole if tokenization depends on context across word boundaries."""
        words = Words.of(texts, _TRAILING_PUNCTUATION)
        return words if self._by_word else words.glued(np.ones(len(words), bool))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-word offsets."""
        pre_tokens, word_offsets = [], [0]
        for word in words:
            if self._by_letter and _LATIN_WORD.fullmatch(word):
                pre_tokens.append(word.translate(self._images))
            else:
                pre_tokens += self._pre_tokens(word)
            word_offsets.append(len(pre_tokens))
        is_added = np.array([isinstance(token, int) for token in pre_tokens], bool)
        added_ids = [pre_tokens[index] for index in np.flatnonzero(is_added)]
        merged = self._rules.merge(
            [token if isinstance(token, str) else "" for token in pre_tokens]
        )
        pre_token_offsets = merged.offsets.to_numpy()
        token_ids = np.insert(
            merged.values.to_numpy(), pre_token_offsets[:-1][is_added], added_ids
        )
        return (
            token_ids,
            (pre_token_offsets + np.append(0, np.cumsum(is_added)))[word_offsets],
        )

    def _pre_tokens(self, text: str) -> list[str | int]:
        """Split the text into pre-tokens, replacing any special tokens with their ids."""
        pre_tokens = []
        for segment in self._added.split(text):
            pre_tokens += (
                [self._added_ids[segment]]
                if segment in self._added_ids
                else self._split(segment)
            )
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        if text and self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if text and self._splitter is not None:
            return [token for token, _ in self._splitter.pre_tokenize_str(text)]
        return [text] if text else []


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
