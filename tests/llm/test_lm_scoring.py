"""Tests for the attention model: parity with a reference implementation, gradients and training."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adgauge.llm import attention
from adgauge.llm.attention import ModelConfig, AttentionModel
from adgauge.llm.lm_scoring import (
    LanguageModel,
    TrainingConfig,
    _train_partition,
    add_model_scores,
    add_subword_ids,
    add_unigram_scores,
    train_language_model,
)
from adgauge.llm.ragged import lengths_to_offsets
from adgauge.llm.subwords import ByteBpeTokenizer
from adgauge.llm.tables import DOCUMENTS, is_held_out
from adgauge.storage.workspace import materialize
from tests.llm import corpus

SMALL_ARCHITECTURE = ModelConfig(
    width=4, context=3, stride=5, own_symbols=9, shared_symbols=2, classes=3
)
NETWORK = AttentionModel(np.arange(14.0) ** 2, SMALL_ARCHITECTURE)
PARAMETERS = np.random.default_rng(0).normal(0, 0.6, len(NETWORK.initial_parameters(0)))


@pytest.fixture
def true_exponential(monkeypatch):
    monkeypatch.setattr(attention, "_exponential", np.exp)
    monkeypatch.setattr(
        attention, "_exponential_of_product", lambda a, b: np.exp(a @ b)
    )


def reference_token_log_probs(ids, parameters=PARAMETERS, network=NETWORK):
    windows, _ = network.windows(np.array(ids), np.array([0, len(ids)]))
    log_probs = network.log_probabilities(parameters, windows).ravel()
    assert not log_probs[len(ids) :].any()
    return log_probs[: len(ids)] + network.alphabet.log_shares[ids]


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


@pytest.mark.usefixtures("true_exponential")
def test_windowed_scores_match_reference_attention():
    ids = np.random.default_rng(1).integers(14, size=23)
    alphabet = NETWORK.alphabet
    weights = NETWORK._parts(PARAMETERS)
    symbols = alphabet.symbols[ids].tolist()
    for i, actual in enumerate(reference_token_log_probs(ids)):
        context = weights["embedding"][
            :, symbols[:i][-SMALL_ARCHITECTURE.context - 1 :] or [alphabet.padding]
        ]
        scores = (
            weights["query"] @ context[:, -1] @ context
            + weights["distance"][-context.shape[1] :, 0]
        )
        state = np.append(
            context[:, -1] + weights["output"] @ context @ softmax(scores), 1
        )
        target_class = alphabet.classes[symbols[i]]
        start, end = alphabet.class_bounds[target_class : target_class + 2]
        in_class_prob = softmax(weights["member"][start:end] @ state)[
            symbols[i] - start
        ]
        expected = np.log(
            softmax(weights["class"] @ state)[target_class] * in_class_prob
        )
        assert actual == pytest.approx(expected + alphabet.log_shares[ids[i]])


@pytest.mark.parametrize("history", [[], [3], [13, 2, 7, 7, 0], [5] * 9])
def test_next_token_probabilities_are_normalized_and_causal(history):
    log_probs = np.array(
        [reference_token_log_probs([*history, token]) for token in range(14)]
    )
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :-1], log_probs[0, :-1])


@pytest.mark.usefixtures("true_exponential")
def test_gradient_matches_finite_differences():
    ids = np.random.default_rng(2).integers(14, size=40)
    windows, _ = NETWORK.windows(ids, lengths_to_offsets([1, 22, 17]))
    gradient = np.zeros_like(PARAMETERS)
    NETWORK.log_probabilities(PARAMETERS, windows, gradient)
    for derivative, step in zip(gradient, np.eye(len(PARAMETERS)) * 1e-6):
        perturbed = (PARAMETERS - step, PARAMETERS + step)
        minus, plus = (
            NETWORK.log_probabilities(vector, windows).sum() for vector in perturbed
        )
        assert derivative == pytest.approx((minus - plus) / 2e-6, abs=1e-5)


@pytest.mark.parametrize("scale", [3, 6, 100])
def test_extreme_weights_give_finite_scores_and_gradients(scale):
    windows, _ = NETWORK.windows(
        np.random.default_rng(4).integers(14, size=900), lengths_to_offsets([900])
    )
    parameters = (scale * PARAMETERS).astype(np.float32)
    gradient = np.zeros_like(parameters)
    log_probs = NETWORK.log_probabilities(parameters, windows, gradient)
    assert (
        np.isfinite(log_probs).all()
        and (log_probs <= 0).all()
        and np.isfinite(gradient).all()
    )


def test_attention_learns_dependencies_beyond_previous_token():
    # Each text repeats three random tokens, so prediction requires attending three positions back.
    texts = np.tile(np.random.default_rng(3).integers(6, size=(6000, 3)), 10)
    network = AttentionModel(np.ones(6), ModelConfig(classes=2))
    untrained = LanguageModel(network, network.initial_parameters(0))
    totals = _train_partition(
        untrained,
        TrainingConfig(),
        [(texts.ravel(), lengths_to_offsets([30] * len(texts)))],
    )
    parameters = (totals[:-2] / totals[-1]).astype(np.float32)
    assert reference_token_log_probs([0, 4, 2] * 10, parameters, network)[
        3:
    ].mean() > np.log(0.7)


def test_training_improves_held_out_prose_scores_more_than_scrambled(spark, sample_dir):
    tokenizer = ByteBpeTokenizer()
    docs = DOCUMENTS.read(spark, sample_dir)
    encoded_df = materialize(
        add_subword_ids(docs.filter(~is_held_out(10)).repartition(3), tokenizer)
    )
    model = train_language_model(encoded_df, tokenizer.vocabulary_size)
    unigram_baseline = LanguageModel(model.network, model.network.initial_parameters(0))
    held_out = [row.text for row in docs.filter(is_held_out(10)).collect()]
    scrambled = ["".join(random.Random(0).sample(text, len(text))) for text in held_out]

    def mean_score(texts, language_model):
        ids_df = add_subword_ids(corpus.documents(spark, texts), tokenizer)
        scored_df = add_model_scores(ids_df, language_model)
        return scored_df.select(F.sum("score") / F.sum("n_subwords")).first()[0]

    threshold = 0.8 * mean_score(held_out, unigram_baseline)
    assert mean_score(held_out, model) > threshold > mean_score(scrambled, model)


def test_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark, "score", "subword_ids", "n_known")
    tokenizer = ByteBpeTokenizer()
    encoded_df = materialize(add_subword_ids(docs, tokenizer))
    scored_df = add_model_scores(
        encoded_df, train_language_model(encoded_df, tokenizer.vocabulary_size)
    )
    result = add_unigram_scores(scored_df, docs)
    corpus.assert_rows_and_extras_pass_through(
        result.withColumn("score", F.round("score", 3))
    )
    null_row = result.filter("source IS NULL AND doc_id IS NULL").first()
    assert (null_row.n_tokens, null_row.n_known, null_row.n_subwords) == (1, 1, 1)
    assert all(-1000 < row.score < 0 for row in result.collect())
