"""Tests for the per-word scalar cache."""

import numpy as np
import pyarrow as pa

from adgauge.llm import ragged

BATCHES = [
    [],
    [""],
    ["ab", "", "é"],
    ["four", "ab", "seven"],
    ["seven", "four", "", "é"],
    [],
]


def computed_words() -> list[str]:
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.float64())

    cache = ragged.ScalarWordCache(compute_lengths, capacity=4)
    for batch in BATCHES:
        assert cache(pa.array(batch, pa.string())).tolist() == list(map(len, batch))
    return cache_misses


def test_recomputes_only_words_beyond_cache_capacity():
    assert computed_words() == ["", "ab", "é", "four", "seven", "seven"]


def test_returns_correct_values_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        ragged, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    assert len(computed_words()) > 6
