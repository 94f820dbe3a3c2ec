"""Count word n-grams in a corpus and sum n-gram weights per document.

A text is tokenized into ASCII-lowercased words followed by one end token. Contexts before the first
token are padded with start tokens. Each n-gram is identified by a 64-bit hash key.

The weights remain a sharded table of arbitrary size that is joined to the documents' n-grams. A
fixed-size broadcast `SlotIndex` reduces the size and skew of that join in two ways: the most
frequent n-grams, which would be hot keys, are resolved map-side, and Bloom filters drop n-grams
that are not in the table.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from adgauge.llm.batches import map_arrow_batches, with_arrow_columns
from adgauge.llm.expressions import text_or_empty, make_temp_column_name
from adgauge.llm.ragged import (
    lengths_to_offsets,
    splitmix64,
    sum_sequences,
    get_utf8_buffers,
)
from adgauge.operators.skew import HotKeys
from adgauge.storage.workspace import materialize, releasing_intermediates

# 2^21 slots of 24 bytes each cap the broadcast at 50 MB.
MAX_SLOT_BITS = 21

# Key shards are joined sequentially, so only one shard's shuffle data is on disk at a time.
JOIN_SHARDS = 3

_START, _END, _EMPTY_CONTEXT = splitmix64(np.arange(3, dtype=np.uint64))
_BLOOM_FILTER_SHIFTS = (0, 6, 12)
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_COUNT_BUFFER_TOKENS = 4_000_000


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hash keys and each text's offset into it."""
    content, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    padded = np.append(
        np.insert(content, offsets, ord(" ")), np.full(8, ord(" "), np.uint8)
    )
    is_whitespace = (padded == ord(" ")) | (
        padded - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )

    # Hash words eight bytes at a time, using a strided view with a uint64 at every byte offset.
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    keys = (ends - starts).astype(np.uint64) * _START
    active = np.arange(len(keys))
    positions = starts
    bytes_left = ends - starts
    while len(active):
        keys[active] = splitmix64(
            keys[active]
            ^ uint64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
        )
        unfinished = np.flatnonzero(bytes_left > 8)
        active = active[unfinished]
        positions = positions[unfinished] + 8
        bytes_left = bytes_left[unfinished] - 8
    text_indices = np.arange(len(offsets))
    word_offsets = np.searchsorted(starts, offsets + text_indices)
    return np.insert(keys, word_offsets[1:], _END), word_offsets + text_indices


def get_start_context_keys(order: int) -> np.ndarray:
    """Return the context keys for a text's first token, from 0 to `order - 1` start tokens."""
    keys = np.full(order, _EMPTY_CONTEXT)
    for length in range(1, order):
        keys[length : length + 1] = splitmix64(keys[length - 1 : length]) + _START
    return keys


def extract_ngram_occurrences(docs: DataFrame, order: int) -> DataFrame:
    """Return one row per token with `key_n` and `context_n` for each n up to `order`.

    `key_n` identifies the n-gram ending at the token, and `context_n` identifies its context.
    """
    schema = ", ".join(
        f"key_{n} bigint, context_{n} bigint" for n in range(1, order + 1)
    )
    return map_arrow_batches(
        docs.select(text_or_empty()), schema, partial(_iter_occurrence_batches, order)
    )


def count_token_frequencies(docs: DataFrame) -> DataFrame:
    """Return the `frequency` of each token `key`, pre-aggregating in each task before the shuffle."""
    partial_counts = map_arrow_batches(
        docs.select(text_or_empty()), "key bigint, count bigint", _count_tokens
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("frequency"))


def sum_ngram_weights(
    docs: DataFrame, weights: DataFrame, order: int, count_col: str, total: str
) -> DataFrame:
    """Replace `text` with `n_tokens` and the count and total weight of its n-grams in `weights`.

    `count_col` and `total` name the output columns, which aggregate over all n up to `order`.
    `weights` is a materialized table with a `weight` and a `frequency` per `key`. Null texts are
    treated as empty, and all rows are preserved.
    """
    row_id_col = f"{make_temp_column_name(docs)}_row"
    pending_col = f"{make_temp_column_name(docs)}_keys"
    schema = f"n_tokens bigint, {count_col} bigint, {total} double, {pending_col} array<bigint>"
    batch_fn = partial(SlotIndex(weights).look_up, order)
    looked_up = with_arrow_columns(docs, schema, batch_fn, text_or_empty()).drop("text")
    docs_with_row_id = materialize(
        looked_up.withColumn(row_id_col, monotonically_increasing_id())
    )

    pending_keys = docs_with_row_id.select(
        row_id_col, explode(pending_col).alias("key")
    )
    shard_totals = _lookup_weights_by_shard(
        pending_keys, weights.select("key", "weight"), row_id_col
    )
    pending_totals = struct(
        F.sum("count").alias(count_col), F.sum("weight").alias(total)
    )
    joined = docs_with_row_id.drop(pending_col).join(
        shard_totals.groupBy(row_id_col).agg(pending_totals.alias(pending_col)),
        row_id_col,
        "left",
    )
    totals = {
        name: col(name) + zeroifnull(col(pending_col)[name])
        for name in (count_col, total)
    }
    return joined.withColumns(totals).drop(row_id_col, pending_col)


class SlotIndex:
    """Index that caches the most frequent key and a Bloom filter of all keys per hash prefix."""

    @releasing_intermediates
    def __init__(self, weights: DataFrame):
        slot_bits = max(1, min(MAX_SLOT_BITS, weights.count().bit_length()))
        self._shift = np.uint64(64 - slot_bits)
        bloom_mask = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
        # Pack (frequency, key) into one integer so that Spark can aggregate without sorting.
        rank = f"shiftleft(least(frequency, {2**20 - 1}), 43) | (key & {2**43 - 1})"
        occupied_slots = weights.groupBy(shiftrightunsigned("key", 64 - slot_bits)).agg(
            *map(
                expr,
                (
                    f"max_by(key, {rank})",
                    f"max_by(weight, {rank})",
                    f"bit_or({bloom_mask})",
                ),
            )
        )
        slot_ids, *fields = (
            column.to_numpy()
            for column in materialize(occupied_slots).toArrow().columns
        )
        self._slots = np.zeros((2**slot_bits, len(fields)), np.uint64)
        for i, field in enumerate(fields):
            self._slots[slot_ids, i] = field.view(np.uint64)

    def look_up(self, order: int, texts: pa.Array) -> tuple:
        """Return each text's token count, cache hit count, cached weight sum and keys to join."""
        tokens, offsets = compute_token_keys(texts)
        keys = np.column_stack(
            [keys for keys, _ in _iter_ngram_keys(tokens, offsets, order)]
        ).ravel()
        cached_keys, weights, bloom_filters = self._slots.take(
            (keys >> self._shift).view("i8"), axis=0
        ).T
        is_cached = cached_keys == keys
        is_pending = ~is_cached
        for shift in _BLOOM_FILTER_SHIFTS:
            is_pending &= (bloom_filters >> (keys >> shift & 63) & 1).astype(bool)
        ngram_offsets = offsets * order
        pending_offsets = lengths_to_offsets(
            sum_sequences(is_pending, ngram_offsets)
        ).astype(np.int32)
        return (
            np.diff(offsets),
            sum_sequences(is_cached, ngram_offsets),
            sum_sequences(weights.view(np.float64) * is_cached, ngram_offsets),
            pa.ListArray.from_arrays(pending_offsets, keys[is_pending].view(np.int64)),
        )


def _lookup_weights_by_shard(
    pending_keys: DataFrame, weights: DataFrame, row_id_col: str
) -> DataFrame:
    """Return the `count` and total `weight` of the keys found in `weights`, per row id and shard."""
    hot_keys = HotKeys(pending_keys, ["key"])
    shard_totals = []
    aggregates = (count("*").alias("count"), F.sum("weight").alias("weight"))
    for shard in range(JOIN_SHARDS):
        in_shard = pmod("key", lit(JOIN_SHARDS)) == shard
        joined = hot_keys.join(pending_keys.filter(in_shard), weights.filter(in_shard))
        shard_totals.append(materialize(joined.groupBy(row_id_col).agg(*aggregates)))
    return reduce(DataFrame.union, shard_totals)


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield the keys and context keys of the n-grams ending at each token, for n up to `order`."""
    keys = tokens
    for context_length, start_context in enumerate(get_start_context_keys(order)):
        contexts = (
            np.roll(keys, 1) if context_length else np.full(len(tokens), start_context)
        )
        contexts[offsets[:-1]] = start_context
        keys = splitmix64(contexts) + tokens if context_length else tokens
        yield keys, contexts


def _iter_occurrence_batches(order: int, batches: Iterator[list]) -> Iterator[list]:
    for (texts,) in batches:
        yield [
            keys.view(np.int64)
            for pair in _iter_ngram_keys(*compute_token_keys(texts), order)
            for keys in pair
        ]


def _count_tokens(batches: Iterator[list]) -> Iterator[tuple]:
    buffer = np.empty(0, np.int64)
    for (texts,) in batches:
        buffer = np.append(buffer, compute_token_keys(texts)[0].view(np.int64))
        if len(buffer) >= _COUNT_BUFFER_TOKENS:
            yield np.unique(buffer, return_counts=True)
            buffer = buffer[:0]
    yield np.unique(buffer, return_counts=True)
