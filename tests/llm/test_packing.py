"""Tests for sequence packing: token coverage, contiguous offsets and the genetic algorithm."""

import math
import time
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from adgauge.llm.grouping_ga import GeneticOperators
from adgauge.llm.packing import (
    EvolutionConfig,
    _emit_migrants,
    _places,
    _group_by_island,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from adgauge.llm.queries import document_packing
from adgauge.llm.subwords import get_tokenizer_path
from adgauge.storage.workspace import materialize
from tests.builders import make_df, collect_sorted_rows
from tests.llm import corpus


def validate_and_count_sequences(rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(corpus.prose(5 + n % 90, seed=n) for n in range(300)),
    ]
    pieces_df = split_into_pieces(corpus.documents(spark, texts), capacity=128)
    packed_df = materialize(
        pack_pieces(pieces_df, 128, EvolutionConfig(pieces_per_shard=100))
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    rows = packed_df.sort("doc_id", "piece").collect()
    restored = defaultdict(list)
    assert validate_and_count_sequences(rows, 128) == len(sequences)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 128
        )
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert list(restored.values()) == [
        [*reference_tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_splits_only_documents_exceeding_capacity(spark):
    docs = corpus.documents(spark, [" a" * n_tokens for n_tokens in (3, 4, 7)])
    lengths = collect_sorted_rows(
        split_into_pieces(docs, capacity=4), "doc_id", "piece", "length"
    )
    assert lengths == [(0, 0, 4), (1, 0, 1), (1, 1, 4), (2, 0, 4), (2, 1, 4)]


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    rows = document_packing(spark, sample_dir).collect()
    assert (
        validate_and_count_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_genetic_algorithm_beats_best_fit_on_triplet_instance():
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, 40)
    medium = rng.integers(250, (1000 - large) // 2)
    operators = GeneticOperators(
        np.concatenate([large, medium, 1000 - large - medium]), 1000, rng
    )
    initial_population = operators.founders(6)
    best = operators.evolve(initial_population, children=1500)[0]
    assert np.bincount(best, operators.sizes).max() <= 1000
    assert best.max() + 1 <= 41 < initial_population[0].max() + 1


def test_crossover_inherits_full_bins_and_preserves_unaffected_bins():
    operators = GeneticOperators(
        np.array([6, 4, 5, 3, 9]), 10, np.random.default_rng(0)
    )
    child = operators.crossover(
        host=np.array([0, 1, 1, 0, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert sorted(np.flatnonzero(child == b).tolist() for b in set(child)) == [
        [0, 1],
        [2, 3],
        [4],
    ]


def test_each_elite_migrates_to_next_island_in_shard(spark):
    rows = [
        (0, island, [1], [best, b"rest"])
        for island, best in enumerate([b"a", b"b", b"c"])
    ]
    schema = "shard int, island int, sizes array<int>, population array<binary>"
    islands_df = make_df(spark, rows, schema)
    migrated = collect_sorted_rows(
        _group_by_island(_emit_migrants(islands_df, 3), tasks=2), "island", "population"
    )
    elites = [[b"a", b"c"], [b"a", b"b"], [b"b", b"c"]]
    assert [sorted(population) for _, population in migrated] == [
        [*pair, b"rest"] for pair in elites
    ]


def test_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(
        spark, "pieces", "length", "offset", "shard", "item"
    )
    rows = pack_pieces(split_into_pieces(docs)).collect()
    assert len(rows) == 5 and validate_and_count_sequences(rows, 2048) == 1
    edge_case_rows = [(length, "x", "y") for length in (None, 0, 5, 5, 11)]
    lengths_df = make_df(
        spark, edge_case_rows, "length int, offset string, item string"
    )
    placements = collect_sorted_rows(
        pack_pieces(lengths_df, capacity=10), "length", "offset", "item"
    )
    assert placements == [
        (None, None, "y"),
        (0, None, "y"),
        (5, 0, "y"),
        (5, 5, "y"),
        (11, None, "y"),
    ]


def test_decoding_placements_is_not_quadratic_in_item_count(spark):
    n_items = 600_000
    packing = (np.arange(n_items) // 2).astype("<i4").tobytes()
    members_sql = (
        f"transform(sequence(0L, {n_items - 1}), n -> struct(3L AS length, n AS item))"
    )
    solution_df = make_df(spark, [(0, packing)], "shard int, packing binary")
    solution_df = materialize(solution_df.selectExpr("*", f"{members_sql} AS members"))
    start_time = time.monotonic()
    paired_df = _places(solution_df).filter(
        "sequence_id = item - item % 2 AND offset = 3 * (item % 2)"
    )
    assert paired_df.count() == n_items
    assert time.monotonic() - start_time < 30
