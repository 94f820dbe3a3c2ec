"""b-bit MinHash: LSH band keys to find candidate pairs, and signatures to estimate similarity."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    lit,
    make_valid_utf8,
    size,
    when,
    xxhash64,
    zip_with,
)

from adgauge.llm.batches import with_arrow_columns
from adgauge.llm.expressions import (
    bind_once,
    estimate_bbit_jaccard,
    count_differing_fields,
    split_lowercase_words,
    text_or_empty,
    windows,
)
from adgauge.llm.ragged import (
    iter_bounded_ranges,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
    splitmix64,
    split_words,
    sum_sequences,
    word_hashes,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, parities array<bigint>,"
    " buckets array<bigint>"
)
PARITY_BITS = 2048

# Sized so that a chunk of shingles stays in the CPU cache while all permutations are applied.
_SHINGLE_CHUNK_SIZE = 65_536

_SHINGLE_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate similarity threshold and LSH settings for candidate generation.

    With the defaults, the probability that a pair shares no band is 1 in 130,000 at exactly 80
    percent similarity and 1 in 700 million at 85 percent. Signatures prune a candidate only if the
    estimate is more than `safety_deviations` standard deviations below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    band_rows: int = 8
    bits: int = 2
    safety_deviations: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole longs"
            )

    @property
    def permutations(self) -> int:
        """The number of MinHash values per document."""
        return self.bands * self.band_rows

    def shingles(self) -> Column:
        """Return the shingle set of `text`: a 64-bit hash per distinct `shingle_words`-word n-gram.

        Shorter texts yield a single shingle. Null or blank text yields the empty set.
        """

        def hash_ngrams(words: Column) -> Column:
            distinct_hashes = array_distinct(
                windows(words, self.shingle_words, xxhash64)
            )
            return when(size(words) > 0, distinct_hashes).otherwise(array())

        return bind_once(split_lowercase_words(text_or_empty()), hash_ngrams)

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Add the `SKETCH_SCHEMA` columns. Rows share a `digest` iff their shingle sets are equal.

        The sets match those of `shingles` but use a different hash, computed per Arrow batch.
        """
        text = make_valid_utf8(text_or_empty())
        return with_arrow_columns(docs, SKETCH_SCHEMA, self._sketch_texts, text)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signatures, correcting for collisions."""
        mismatch_counts = zip_with(
            left, right, lambda a, b: count_differing_fields(a, b, self.bits)
        )
        n_mismatches = aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x)
        return estimate_bbit_jaccard(1 - n_mismatches / self.permutations, self.bits)

    def may_be_linked(self, left: Column, right: Column) -> Column:
        """Check whether a pair of sketch structs passes the prefilter for exact comparison.

        The estimate cannot separate pairs just below the threshold from true matches, and pages
        built from the same template all form such pairs. The parity bitmaps prune most of them with
        no false negatives: two sets differ in at least as many shingles as parity bits (Sandes,
        Teodoro and Melo, 2017).
        """
        indices = range(PARITY_BITS // 64)
        hamming_distance = sum(
            bit_count(left.parities[i].bitwiseXOR(right.parities[i])) for i in indices
        )
        total_size = left["n_shingles"] + right["n_shingles"]
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        min_estimate = threshold - self.safety_deviations * stddev
        estimate = self.estimate(left["signature"], right["signature"])
        return self._suffices((total_size - hamming_distance) / 2, total_size) & (
            estimate >= min_estimate
        )

    def are_linked(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two shingle sets reaches `min_percent`."""
        intersection_size = size(array_intersect(left, right)).cast("bigint")
        return self._suffices(
            intersection_size, size(left).cast("bigint") + size(right)
        )

    def _suffices(self, intersection_size: Column, total_size: Column) -> Column:
        return (
            100 + self.min_percent
        ) * intersection_size >= self.min_percent * total_size

    def _sketch_texts(self, texts: pa.Array) -> tuple:
        hashes, offsets = _deduplicate_hashes(
            *_hash_shingles(texts, self.shingle_words)
        )
        digests = np.column_stack(
            [sum_sequences(hashes, offsets), sum_sequences(splitmix64(hashes), offsets)]
        )

        salts = np.arange(self.permutations, dtype=np.uint64) << np.uint64(32)
        minima = splitmix64(self._minima(hashes.astype(np.uint32), offsets) + salts)
        buckets = minima.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = minima.reshape(len(texts), -1, len(shifts)) & np.uint64(
            2**self.bits - 1
        )
        signatures = (low_bits << shifts).sum(axis=2)
        digest_bytes = [digest.tobytes() for digest in digests]
        matrices = (signatures, _compute_parity_bits(hashes, offsets), buckets)
        return np.diff(offsets), digest_bytes, *map(_to_int64_list_array, matrices)

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each permutation (multiplication by an odd number)."""
        rng = np.random.default_rng(self.seed)
        factors = rng.integers(
            2**32, size=self.permutations, dtype=np.uint32
        ) | np.uint32(1)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        bounds = np.unique(offsets)
        minima = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for start, end in iter_bounded_ranges(bounds, _SHINGLE_CHUNK_SIZE):
            chunk, chunk_offsets = (
                hashes[bounds[start] : bounds[end]],
                bounds[start:end] - bounds[start],
            )
            chunk_minima = [
                np.minimum.reduceat(chunk * factor, chunk_offsets) for factor in factors
            ]
            minima[non_empty_rows[start:end]] = np.transpose(chunk_minima)
        return minima


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and per-text offsets. A short text forms a single shingle."""
    words, word_offsets = split_words(texts)
    encoded = words.dictionary_encode()
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that a short text's window does not overlap the next text.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes(encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    n_windows = np.maximum(n_words - shingle_words + 1, n_words > 0)
    window_starts = concat_ranges(starts[:-1], n_windows)
    hashes = padded[window_starts]
    for i in range(1, shingle_words):
        hashes *= _SHINGLE_HASH_MULTIPLIER
        hashes += padded[i:][window_starts]
    return splitmix64(hashes), lengths_to_offsets(n_windows)


def _deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each sequence and return the hashes and new offsets. Sorts the input in place."""
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_parity_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a bitmap of `PARITY_BITS` bits per set, in which each shingle toggles one bit."""
    bit_positions = ((hashes >> np.uint64(32)) % np.uint64(PARITY_BITS)).astype(
        np.int64
    )
    bitmaps = np.zeros((len(offsets) - 1) * PARITY_BITS // 64, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        (offsets_to_sequence_ids(offsets) * PARITY_BITS + bit_positions) >> 6,
        1 << (bit_positions & 63),
    )
    return bitmaps.reshape(len(offsets) - 1, -1)


def _to_int64_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
