"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tagtide.llm.arrays import (
    SortedHashIndex,
    combine_hashes,
    factorize_hashes,
    lengths_to_offsets,
    segment_sums,
    mix64,
)

_BEGIN, _SPACE = 0, 0x20
# Probability mass for unseen characters is spread uniformly over this many, more than Unicode has letters.
_ALPHABET_SIZE = 2**18
# Costs are fixed-point integers with this many units per bit, so a text's sum does not depend on batching.
_UNITS_PER_BIT = 4096
_WINDOW_CHARACTERS = 2**20


def _fold_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for codes in ngrams.T:
        hashes = combine_hashes(hashes, mix64(codes + np.uint64(1)))
    return hashes


class NormalizedTexts:
    """A batch of texts normalized to lowercase words of Unicode letters and marks, each followed by one space."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        strings = [text + " " for text in texts.to_pylist()]
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(text) for text in strings])
        unique_codes = np.flatnonzero(np.bincount(codes)).tolist()
        fold_table = np.zeros(unique_codes[-1] + 1, np.uint32)
        is_letter = np.zeros(unique_codes[-1] + 1, bool)
        fold_table[unique_codes] = [_fold_code_point(code) for code in unique_codes]
        is_letter[unique_codes] = [chr(code).isalpha() for code in unique_codes]
        self.has_letter = np.logical_or.reduceat(is_letter[codes], offsets[:-1])

        codes = fold_table[codes]
        in_word = codes != _SPACE
        keep_mask = in_word | np.roll(in_word, 1)
        self.lengths = segment_sums(keep_mask, offsets)
        self._order = order
        self._codes = np.insert(
            codes[keep_mask],
            np.repeat(lengths_to_offsets(self.lengths), order - 1),
            _BEGIN,
        )
        self._offsets = lengths_to_offsets(self.lengths + order - 1)

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams, the n-gram index at each position and the text offsets per bounded window.

        N-grams that end in the ``_BEGIN`` padding symbol occur only between two texts.
        """
        for start in range(0, self._offsets[-1], _WINDOW_CHARACTERS):
            codes = self._codes[start : start + _WINDOW_CHARACTERS + self._order - 1]
            hashes = unigram_hashes = mix64(
                np.arange(1, codes.max() + 2, dtype=np.uint64)
            )[codes]
            for length in range(1, self._order):
                hashes = combine_hashes(hashes[:-1], unigram_hashes[length:])
            encoded = pa.array(hashes).dictionary_encode()
            ids = encoded.indices.to_numpy().astype(np.intp)
            positions = np.empty(len(encoded.dictionary), np.intp)
            positions[ids] = np.arange(len(ids))
            yield sliding_window_view(codes, self._order)[positions], ids, np.clip(
                self._offsets - start, 0, len(ids)
            )

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's distinct n-grams, as rows of code points, and their counts in that window."""
        for ngrams, ids, _ in self.windows():
            in_text = ngrams[:, -1] != _BEGIN
            yield ngrams[in_text], np.bincount(ids)[in_text]

    def cross_entropies(self, models: Sequence["CharacterModel"]) -> np.ndarray:
        """Return cross-entropies in bits per character, with one row per text and one column per model."""
        total_costs = np.zeros((len(self.lengths), len(models)), np.int64)
        for ngrams, ids, offsets in self.windows():
            keys = [
                (_hashes(ngrams[:, i:-1]), _hashes(ngrams[:, i:]))
                for i in reversed(range(self._order))
            ]
            for model_idx, model in enumerate(models):
                costs = np.rint(
                    -np.log2(model.probabilities(keys)) * _UNITS_PER_BIT
                ).astype(np.int64)
                costs[ngrams[:, -1] == _BEGIN] = 0
                total_costs[:, model_idx] += segment_sums(costs[ids], offsets)
        return total_costs / (_UNITS_PER_BIT * np.maximum(self.lengths, 1)[:, None])


class _HashLookup:
    """A lookup table keyed by sorted hashes, with a default value for missing keys."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float) -> None:
        self._hashes = SortedHashIndex(hashes)
        self._values = np.append(values, default).astype(np.float32)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[self._hashes.find(hashes)]


@dataclass(frozen=True)
class CharacterModel:
    """Context interpolation weights and discounted n-gram probabilities for each order, starting with unigrams."""

    levels: tuple[tuple[_HashLookup, _HashLookup], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the distinct highest-order n-grams, as rows of code points, and their counts."""
        levels = []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_ids, _ = factorize_hashes(_hashes(ngrams[:, :-1]))
            totals = np.bincount(context_ids, counts)
            weights = _HashLookup(
                contexts, discount * np.bincount(context_ids) / totals, default=1
            )
            hashes, _, order = factorize_hashes(_hashes(ngrams))
            levels.append(
                (
                    weights,
                    _HashLookup(
                        hashes,
                        ((counts - discount) / totals[context_ids])[order],
                        default=0,
                    ),
                )
            )
            # Lower orders use continuation counts: the number of distinct characters seen before the n-gram.
            _, suffix_ids, representative_rows = factorize_hashes(
                _hashes(ngrams[:, 1:])
            )
            ngrams = ngrams[representative_rows, 1:]
            counts = np.bincount(suffix_ids)
        return cls(tuple(reversed(levels)))

    def probabilities(
        self, keys: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character, given context and n-gram hashes for each order."""
        probs = np.float64(1 / _ALPHABET_SIZE)
        for (weights, discounted_probs), (context_hashes, ngram_hashes) in zip(
            self.levels, keys
        ):
            probs = discounted_probs[ngram_hashes] + weights[context_hashes] * probs
        return probs
