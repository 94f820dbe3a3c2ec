"""Tests for subword sampling: distribution, reproducibility and round-trip decoding."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adgauge.llm.piece_lattice import PieceLattice
from adgauge.llm.piece_sampling import decode_pieces, sample_pieces
from adgauge.llm.subwords import get_tokenizer_path
from tests.builders import make_df
from tests.llm import corpus

MODEL = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
LATTICE = PieceLattice(get_tokenizer_path("piece_bpe_32k.model"), alpha=0.15)


def all_segmentations(text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := MODEL.piece_to_id(text[:end])) != MODEL.unk_id():
            yield from ((piece_id, *rest) for rest in all_segmentations(text[end:]))


@pytest.mark.parametrize("text", ["other", "it is", "été,  a"])
def test_samples_follow_distribution_over_all_segmentations(text):
    n_samples = 60_000
    segmentations = all_segmentations(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(LATTICE.log_weights[list(ids)].sum()) for ids in segmentations
    }
    sampled = LATTICE.sample(pa.array([text] * n_samples), np.arange(n_samples))
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert set(observed) <= set(weights)
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


@given(st.lists(st.none() | st.text() | st.text(" \n▁aeht"), min_size=1))
@settings(deadline=None, database=None)
def test_sampling_round_trips_and_is_independent_of_batch(texts):
    seeds = np.arange(len(texts))
    ids = LATTICE.sample(pa.array(texts, pa.string()), seeds)
    assert LATTICE.decode(ids).to_pylist() == texts
    assert LATTICE.sample(pa.array(texts[-1:], pa.string()), seeds[-1:])[0] == ids[-1]


def test_edge_case_texts_round_trip_and_match_sentencepiece(spark):
    encoded_df = sample_pieces(
        corpus.documents(spark, corpus.EDGE_CASE_TEXTS), verify=True
    )
    for row in decode_pieces(encoded_df).collect():
        assert row.lossless and row.decoded_text == row.text
        assert (row.piece_ids is None) == (row.text is None)
        assert row.text is None or MODEL.decode(row.piece_ids) == row.text


def test_samples_depend_on_seed_and_key_but_not_partitioning(spark):
    docs = corpus.documents(spark, [corpus.prose(200, seed=5)] * 6)

    def collect_samples(df, seed):
        return [
            tuple(row.piece_ids)
            for row in corpus.collect_by_doc_id(sample_pieces(df, seed=seed))
        ]

    assert collect_samples(docs, 0) == collect_samples(docs.repartition(3), 0)
    assert len({*collect_samples(docs, 0), *collect_samples(docs, 1)}) == 12


def test_decode_handles_control_and_invalid_ids(spark):
    id_lists = [
        [1, MODEL.piece_to_id("▁a"), 2],
        [None, -1, 10**6],
        [MODEL.piece_to_id("<0xC3>")],
        [],
    ]
    decoded_df = decode_pieces(
        make_df(spark, enumerate(id_lists), "doc_id int, piece_ids array<int>")
    )
    assert [row.decoded_text for row in corpus.collect_by_doc_id(decoded_df)] == [
        "a",
        "���",
        "�",
        "",
    ]


def test_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(
        spark, "piece_ids", "decoded_text", "input_0"
    )
    corpus.assert_rows_and_extras_pass_through(decode_pieces(sample_pieces(docs)))
