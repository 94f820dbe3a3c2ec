"""Document fingerprinting with one-permutation MinHash, implemented as column expressions.

Each shingle is hashed once and assigned to a bin by the leading bits of its hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the
minimum of the first non-empty bin in its own random probe order. Only a few low-order bits per bin
are stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from adgauge.llm.expressions import (
    bind_once,
    estimate_bbit_jaccard,
    count_differing_fields,
    split_lowercase_words,
    windows,
    with_column_evaluated_once,
)

_GROUP_BITS = 32
_GROUP_HEX_DIGITS = _GROUP_BITS // 4
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class OnePermutationHash:
    """Fingerprint scheme with `bins` bins of `bits` bits each, encoded as a hex string."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < _GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(f"bins must be a power of two, and at least {_GROUP_BITS}")
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, ignoring whitespace and ASCII case.

        A text with fewer than `shingle_words` words is treated as a single shingle. Null, empty
        and blank texts therefore share one fingerprint, distinct from that of any other text.
        """
        tokens = split_lowercase_words(coalesce(text, lit("")))
        hashes = bind_once(
            tokens, lambda items: windows(items, self.shingle_words, xxhash64)
        )
        minima = bind_once(sort_array(hashes), self._first_of_each_bin)
        return bind_once(bind_once(minima, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""

        def decode_group(fingerprint: Column, group_idx: Column) -> Column:
            digits = substring(
                fingerprint, group_idx * _GROUP_HEX_DIGITS + 1, _GROUP_HEX_DIGITS
            )
            return conv(digits, 16, 10).cast("bigint")

        def add_mismatches(acc: Column, group_idx: Column) -> Column:
            groups = array(
                decode_group(left, group_idx), decode_group(right, group_idx)
            )
            return acc + bind_once(
                groups, lambda pair: count_differing_fields(pair[0], pair[1], self.bits)
            )

        n_mismatches = aggregate(self._group_numbers(), lit(0), add_mismatches)
        return estimate_bbit_jaccard(1 - n_mismatches / self.bins, self.bits)

    def _bin(self, shingle_hash: Column) -> Column:
        leading_bits = shiftright(shingle_hash, 65 - self.bins.bit_length())
        return leading_bits.cast("int") + self.bins // 2

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(get(sorted_hashes, i - 1))
            ),
        )

    def _densify(self, minima: Column) -> Column:
        """Return one value per bin, given the minima of the non-empty bins in ascending order."""

        def pad_empty_bins(minimum: Column, i: Column) -> Column:
            prev_bin = coalesce(self._bin(get(minima, i - 1)), lit(-1))
            padding = array_repeat(
                lit(None).cast("bigint"), self._bin(minimum) - prev_bin - 1
            )
            return concat(padding, array(minimum))

        def fill_bin(bin_values: Column, bin_idx: Column) -> Column:
            probes = (
                get(bin_values, F.hash(bin_idx, lit(attempt)).bitwiseAND(self.bins - 1))
                for attempt in range(_DIRECT_PROBES)
            )
            # If all probes miss, few bins are non-empty, so ranking them is faster than probing.
            ranked = transform(
                minima,
                lambda value: struct(
                    xxhash64(bin_idx, self._bin(value)), value.alias("value")
                ),
            )
            fill_value = coalesce(*probes, array_min(ranked)["value"])
            # Salt with the bin index so a random collision does not recur in every bin copying it.
            return coalesce(get(bin_values, bin_idx), xxhash64(fill_value, bin_idx))

        bin_indices = sequence(lit(0), lit(self.bins - 1))
        return bind_once(
            flatten(transform(minima, pad_empty_bins)),
            lambda bin_values: transform(
                bin_indices, lambda i: fill_bin(bin_values, i)
            ),
        )

    def _pack(self, values: Column) -> Column:
        bins_per_group = _GROUP_BITS // self.bits

        def encode_group(group_idx: Column) -> Column:
            members = (
                get(values, group_idx * bins_per_group + i)
                for i in range(bins_per_group)
            )
            packed = sum(
                shiftleft(value.bitwiseAND(2**self.bits - 1), i * self.bits)
                for i, value in enumerate(members)
            )
            return lpad(F.hex(packed), _GROUP_HEX_DIGITS, "0")

        return lower(array_join(transform(self._group_numbers(), encode_group), ""))

    def _group_numbers(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _GROUP_BITS - 1))


def add_fingerprints(
    docs: DataFrame,
    scheme: OnePermutationHash = OnePermutationHash(),
    text_column: str = "text",
    result_column: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each row's full text, without a shuffle.

    Identical texts, including duplicate rows, get the same fingerprint. Null is treated as empty.
    """
    return with_column_evaluated_once(
        docs, result_column, scheme.fingerprint(col(text_column))
    )
