"""Shingle sets and adaptive prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Shingles are ordered globally by ascending frequency. If a set of n shingles must share m of them with another
set, then their first k shared shingles lie within its first n - m + k. A longer prefix costs more lookups,
but lets the join require k matches instead of one before it verifies a candidate pair.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
    hash_words,
)
from tagtide.llm.blocks import TextBlocks

# When verifying a pair, this many shingles cost about as much as one match in the join.
_SHINGLES_PER_MATCH_COST = 16
# Frequencies are only used to order shingles and overestimates are harmless, so short fingerprints are sufficient.
_FINGERPRINT_BITS = 32

_SCHEMA = (
    "key binary, copies long, first_id long, node long, size long, "
    "matches long, rarity double, prefix array<long>, shared array<long>, n_shared long"
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes and their offsets. Short non-empty texts yield one shingle."""
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    shingles = word_hashes
    for length in range(1, width):
        shingles = combine_hashes(shingles[:-1], word_hashes[length:])
    bounds = pairwise(lengths_to_offsets(lengths + padding).tolist())
    sorted_hashes = (
        np.sort(shingles[start : max(start, stop - width + 1)])
        for start, stop in bounds
    )
    shingle_sets = [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(hashes) for hashes in shingle_sets]
    )


def choose_required_matches(
    frequencies: np.ndarray, shortest: int, size: int, most: int
) -> int:
    """Return the required prefix match count, up to ``most``, with the lowest estimated cost.

    ``frequencies`` holds the set's shingle frequencies in ascending order. A shingle that occurs in f sets
    produces f - 1 join matches. Each candidate accounts for at least the required number of matches, and must
    have one within the minimum prefix of length ``shortest``.
    """
    join_matches = np.cumsum(frequencies - 1)[shortest - 1 : shortest - 1 + most]
    num_candidates = np.minimum(
        join_matches[0], join_matches / np.arange(1, len(join_matches) + 1)
    )
    return (
        int(np.argmin(join_matches + num_candidates * size / _SHINGLES_PER_MATCH_COST))
        + 1
    )


def build_prefix_sets(
    blocks: TextBlocks, width: int, threshold: Fraction, max_matches: int
) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id and the ``size`` of its shingle set.

    Shingles unique to one text cannot match, so they are excluded from ``shared`` and ``prefix``. Both columns
    are null if a text has too few shared shingles to reach ``threshold``. ``rarity`` is the mean inverse shingle
    frequency, which is lowest for the most representative text among its near-duplicates.
    """

    def count_shingles(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            build_shingle_sets(texts["text"].combine_chunks(), width)[0],
            return_counts=True,
        )

    def build_prefixes(texts: pa.Table, global_counts: np.ndarray) -> pa.Table:
        hashes, offsets = build_shingle_sets(texts["text"].combine_chunks(), width)
        frequencies = global_counts[np.unique(hashes, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        n_shared = segment_sums(frequencies > 1, offsets)
        required_matches = np.zeros(len(texts), np.int64)
        rarity = np.zeros(len(texts))
        prefixes = [None] * len(texts)
        shared = [None] * len(texts)
        can_match = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )
        for row in np.flatnonzero(can_match):
            row_slice = slice(offsets[row], offsets[row + 1])
            size = int(sizes[row])
            order = np.argsort(frequencies[row_slice], kind="stable")[
                size - n_shared[row] :
            ]
            min_prefix_length = len(order) - math.ceil(threshold * size) + 1
            required_matches[row] = choose_required_matches(
                frequencies[row_slice][order], min_prefix_length, size, max_matches
            )
            rarity[row] = np.mean(1 / frequencies[row_slice])
            shared[row] = hashes[row_slice][order].view(np.int64)
            prefixes[row] = shared[row][: min_prefix_length + required_matches[row] - 1]
        return pa.table(
            {
                **{name: texts[name] for name in ("key", "copies", "first_id")},
                "node": (texts["block"][0].as_py() << 32) + np.arange(len(texts)),
                "size": sizes,
                "matches": required_matches,
                "rarity": rarity,
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "n_shared": n_shared,
            }
        )

    return blocks.apply(
        blocks.count(count_shingles, _FINGERPRINT_BITS), build_prefixes, _SCHEMA
    )
