"""Utilities for ragged arrays, stored in Arrow's layout: a flat values array plus offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def iter_bounded_ranges(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, end) ranges of sequences with at most `max_elements` elements.

    A sequence that exceeds the limit is yielded as a range of its own.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_mask(
    data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte set in `start_mask`; return the segments and byte offsets."""
    is_boundary = np.append(start_mask, True)
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.binary(), len(segment_offsets) - 1, buffers),
        segment_offsets,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace; return the words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, combining its (position, byte) hashes."""
    data, offsets = get_utf8_buffers(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return splitmix64(
        sum_sequences(splitmix64((positions * 256 + data).view(np.uint64)), offsets)
    )


class WordCache:
    """Memoize a per-word function so that it runs once per distinct word in a batch.

    Results for the first `capacity` distinct words, which in practice include the frequent ones,
    are also cached across batches.
    """

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute_fn
        self._capacity = capacity
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = sum(map(len, self._words))
        encoded = pa.concat_arrays([*self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, self._compute(encoded.dictionary[num_cached:])]
        )
        self._words = [encoded.dictionary[: self._capacity]]
        self._results = [results[: self._capacity]]
        return results.take(encoded.indices[num_cached:])


class ScalarWordCache:
    """Cache a scalar for each of the first `capacity` words. Batches must be deduplicated.

    `WordCache` scans all of its entries on every batch. This cache binary-searches sorted hashes
    and verifies each match, so it can hold many more words than a batch contains.
    """

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute = compute_fn
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._numbers = np.zeros(0)
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> np.ndarray:
        hashes = word_hashes(words)
        hash_order = np.argsort(hashes)
        values = np.zeros(len(words))
        is_miss = np.ones(len(words), bool)
        if len(self._words):
            slots = np.empty(len(words), np.int32)
            hash_indices = np.searchsorted(self._hashes, hashes[hash_order])
            slots[hash_order] = self._places.take(hash_indices, mode="clip")
            is_miss = pc.not_equal(self._words.take(slots), words).to_numpy(
                zero_copy_only=False
            )
            values = self._numbers[slots]
        misses = np.flatnonzero(is_miss)
        values[misses] = self._compute(words.take(misses)).to_numpy()
        if len(to_cache := misses[: self._capacity - len(self._words)]):
            self._keep(words.take(to_cache), hashes[to_cache], values[to_cache])
        return values

    def _keep(self, words: pa.Array, hashes: np.ndarray, values: np.ndarray) -> None:
        hash_order = np.argsort(hashes)
        insert_indices = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, insert_indices, hashes[hash_order])
        self._places = np.insert(
            self._places, insert_indices, len(self._words) + hash_order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._numbers = np.append(self._numbers, values)
