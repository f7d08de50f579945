"""NumPy and Arrow helpers for work on a whole batch of texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text that is worked on at once. A batch is larger only by its last text, which is never cut.
BATCH_BYTES = 2 * 1024 * 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_SPACE = 0x20
# Maps A-Z to a-z, and the ASCII white space to a space.
_CASE_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjoining runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values, 0 for an empty one. The runs must cover all values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value of a sorted array differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=starts[1:])
    return starts


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Cut an array of texts into stretches of about ``max_bytes``."""
    if len(texts):
        starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
            :-1
        ]
        cuts = np.flatnonzero(run_start_mask(starts // max_bytes)).tolist()
        yield from (slice(start, stop) for start, stop in pairwise([*cuts, len(texts)]))


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column has about ``max_bytes``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_bytes(batch["text"], max_bytes)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings one after the other, and their offsets. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``. The bytes are not copied."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of some lists one after the other, and their offsets. A null list counts as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``flat_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more item, from well-mixed hashes of both. The empty sequence is 0."""
    return (sequences ^ (sequences >> 29)) * _GOLDEN_RATIO + items


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of some texts, with A-Z in lower case, and the offsets of the texts' words."""
    data, offsets = flatten_bytes(texts)
    folded = (
        np.insert(data, offsets, _SPACE).tobytes().translate(_CASE_FOLD_TABLE)
        + b" " * 8
    )
    edges = np.flatnonzero(np.diff(np.frombuffer(folded, np.uint8) != _SPACE)) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # Words are read eight bytes at a time, all at once, until only a few long ones are left.
    eight_bytes = np.ndarray(len(folded) - 7, "<u8", folded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
    unread = np.arange(len(starts))
    for done in range(0, _LONG_WORD_BYTES, 8):
        left = lengths[unread] - done
        chunks = (
            eight_bytes[starts[unread] + done] & _PREFIX_BYTE_MASKS[np.minimum(left, 8)]
        )
        hashes[unread] = mix64(hashes[unread] ^ chunks)
        unread = unread[left > 8]
    for word in unread:
        hashes[word] = xxhash.xxh3_64_intdigest(
            folded[starts[word] : starts[word] + lengths[word]]
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some hashes in order, and the place that each came from.

    Sorting plain numbers is several times faster than sorting places. So each hash carries its place in
    its low bits, and the few that differ only there are put right afterwards.
    """
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    placed = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
    placed.sort()
    order = (placed & low_bits).view(np.int64)
    ordered = hashes.take(order)
    if np.all(ordered[:-1] <= ordered[1:]):
        return ordered, order
    mended = np.argsort(ordered, kind="stable")
    return ordered[mended], order[mended]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes, each hash's place among them, and where each of them occurs once."""
    ordered, order = sort_hashes(hashes)
    starts = run_start_mask(ordered)
    groups = np.empty(len(hashes), np.int32)
    groups[order] = np.cumsum(starts, dtype=np.int32) - 1
    return ordered.compress(starts), groups, order.compress(starts)


class SortedHashIndex:
    """A sorted array of distinct 64-bit hashes. A search starts at the place that the leading bits point to."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._starts = lengths_to_offsets(
            np.bincount(self._slots(hashes), minlength=2**bits)
        ).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted hash, or -1."""
        places = self._starts.take(self._slots(wanted)).astype(np.intp)
        behind = np.flatnonzero(self._hashes.take(places) < wanted)
        while len(behind):
            places[behind] += 1
            behind = behind[self._hashes[places[behind]] < wanted[behind]]
        return np.where(self._hashes[places] == wanted, places, -1)
