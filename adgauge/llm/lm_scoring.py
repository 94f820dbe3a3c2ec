"""Train the attention model on a full corpus and score documents with it.

Training makes one pass over every token using federated averaging (McMahan et al., 2017): in each
round, all tasks start from the same parameters and train on their own partition, and Spark averages
the results. Failed tasks are simply retried. Only the parameters and the per-subword counts, both
of fixed size, are collected and broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, lit, log10, zeroifnull

from adgauge.llm.attention import ModelConfig, AttentionModel
from adgauge.llm.batches import map_arrow_batches, with_arrow_columns
from adgauge.llm.expressions import text_or_empty
from adgauge.llm.ngram_join import sum_ngram_weights, count_token_frequencies
from adgauge.llm.ragged import sum_sequences, get_utf8_buffers
from adgauge.llm.subwords import ByteBpeTokenizer
from adgauge.storage.workspace import materialize

_TOKEN_ID_DTYPE = np.dtype("<u2")
_SCORING_BATCH_TOKENS = 16_384


@dataclass(frozen=True)
class TrainingConfig:
    """Round boundaries, as cumulative fractions of the documents, and the Adam schedule.

    The batch size grows and the learning rate decays with the step count. Weight decay keeps the
    logits small, which is where the network's approximation of the exponential is accurate.
    """

    round_ends: tuple[float, ...] = (0.05, 0.4, 1.0)
    learning_rate: float = 0.04
    decay_steps: int = 200
    weight_decay: float = 0.07
    first_batch_tokens: int = 512
    batch_growth_tokens: int = 8
    max_batch_tokens: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network, its parameters, and the number of training steps completed."""

    network: AttentionModel
    parameters: np.ndarray
    steps: int = 0


def add_subword_ids(docs: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Add `subword_ids`: the token ids of the full ASCII-lowercased text, followed by an EOS id.

    Ids are packed as 16-bit integers. Null text is treated as empty and yields only the EOS id.
    """
    if tokenizer.vocabulary_size > np.iinfo(_TOKEN_ID_DTYPE).max:
        raise ValueError("the vocabulary and an end id must fit into 16 bits")
    kernel = partial(_encode_batch, tokenizer)
    return with_arrow_columns(docs, "subword_ids binary", kernel, text_or_empty())


def train_language_model(
    encoded_df: DataFrame,
    vocabulary_size: int,
    model_config: ModelConfig = ModelConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language model on the `subword_ids` column of a materialized DataFrame.

    The input is scanned once to count tokens and once per round. Rows are not deduplicated, and
    null ids are skipped. With empty input, the subword distribution is roughly uniform. The result
    depends on how the input is partitioned.
    """
    ids_df = encoded_df.select("subword_ids")
    counts = _sum_partition_vectors(
        ids_df, partial(_count_ids, vocabulary_size + 1), vocabulary_size + 1
    )
    network = AttentionModel(counts, model_config)
    model = LanguageModel(network, network.initial_parameters(training_config.seed))
    normalized_hash = crc32("subword_ids") / 2**32
    for start, end in pairwise((0.0, *training_config.round_ends)):
        round_df = ids_df.filter((normalized_hash >= start) & (normalized_hash < end))
        totals = _sum_partition_vectors(
            round_df,
            partial(_train_partition, model, training_config),
            len(model.parameters) + 2,
        )
        if n_windows := totals[-1]:
            mean = totals / n_windows
            model = replace(
                model, parameters=mean[:-2].astype(np.float32), steps=round(mean[-2])
            )
    return model


def add_model_scores(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_subwords` and `score`, the total log10 probability of each row's `subword_ids`.

    Each token is scored once, conditioned on the preceding tokens in its window. Rows are scored
    independently, so duplicates get the same score and there is no shuffle. Null ids yield zero
    tokens and a score of 0.
    """
    kernel = partial(_score_batch, model)
    schema = "n_subwords bigint, score double"
    return with_arrow_columns(encoded_df, schema, kernel, col("subword_ids"))


def add_unigram_scores(
    docs: DataFrame, train_docs: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Replace `text` with `base_score`, its log10 probability under a unigram baseline.

    `n_tokens` counts its words plus the end token, `n_known` counts those seen in training, and
    `train_tokens` is the total number of training tokens. Null is treated as empty in both inputs.
    """
    log_gain = log10(1 + col("frequency") / smoothing)
    weights = materialize(
        count_token_frequencies(train_docs).withColumn("weight", log_gain)
    )
    total_tokens, n_distinct = weights.select(
        zeroifnull(F.sum("frequency")), count("*")
    ).first()
    oov_log_prob = math.log10(smoothing / (total_tokens + smoothing * (n_distinct + 1)))
    summed_df = sum_ngram_weights(docs, weights, 1, "n_known", "base_score")
    base_score = col("base_score") + col("n_tokens") * oov_log_prob
    train_tokens = lit(total_tokens).cast("bigint")
    return summed_df.withColumns(
        {"train_tokens": train_tokens, "base_score": base_score}
    )


def _sum_partition_vectors(
    ids_df: DataFrame, partition_fn: partial, size: int
) -> np.ndarray:
    """Sum one vector per partition, using a shuffle so it scales to any number of partitions."""
    entries_df = map_arrow_batches(
        ids_df, "at bigint, value double", partial(_iter_nonzero_entries, partition_fn)
    )
    totals = entries_df.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["at"].to_numpy(), totals["value"].to_numpy(), size)


def _iter_nonzero_entries(
    partition_fn: partial, batches: Iterator[list]
) -> Iterator[tuple]:
    vector = partition_fn(_unpack_ids(packed_ids) for (packed_ids,) in batches)
    yield np.flatnonzero(vector), vector[vector != 0]


def _encode_batch(tokenizer: ByteBpeTokenizer, texts: pa.Array) -> tuple:
    ids, offsets = tokenizer.encode_texts(pc.ascii_lower(texts))
    ids_with_eos = np.insert(
        ids.astype(_TOKEN_ID_DTYPE), offsets[1:], tokenizer.vocabulary_size
    )
    bounds = (offsets + np.arange(len(offsets))).tolist()
    return ([ids_with_eos[start:end].tobytes() for start, end in pairwise(bounds)],)


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_utf8_buffers(packed_ids)
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _count_ids(size: int, batches: Iterator[tuple]) -> np.ndarray:
    return sum((np.bincount(ids, minlength=size) for ids, _ in batches), np.zeros(size))


def _train_partition(
    model: LanguageModel, config: TrainingConfig, batches: Iterator[tuple]
) -> np.ndarray:
    """Train on one partition and return `[*parameters, steps, 1]` weighted by its window count."""
    network, parameters, rng = (
        model.network,
        model.parameters.copy(),
        np.random.default_rng(0),
    )
    gradient, first_moment, second_moment = (
        np.zeros_like(parameters) for _ in range(3)
    )
    step = n_windows = 0
    for ids, offsets in batches:
        windows = network.windows(ids, offsets)[0]
        remaining = rng.permutation(len(windows))
        n_windows += len(remaining)
        while len(remaining):
            step += 1
            global_step = model.steps + step
            batch_tokens = (
                config.first_batch_tokens + global_step * config.batch_growth_tokens
            )
            batch_size = math.ceil(
                min(batch_tokens, config.max_batch_tokens) / network.shape.stride
            )
            batch_indices = remaining[:batch_size]
            remaining = remaining[batch_size:]
            network.log_probabilities(
                parameters, windows.take(batch_indices, axis=0), gradient
            )
            gradient /= batch_size
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            lr = config.learning_rate / (1 + global_step / config.decay_steps)
            bias_correction = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameters *= 1 - lr * config.weight_decay
            parameters -= (
                lr * bias_correction * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
    return np.append(parameters, [model.steps + step, 1]) * n_windows


def _score_batch(model: LanguageModel, packed_ids: pa.Array) -> tuple:
    network, (ids, offsets) = model.network, _unpack_ids(packed_ids)
    windows, window_offsets = network.windows(ids, offsets)
    window_log_probs = np.zeros(len(windows))
    batch_size = math.ceil(_SCORING_BATCH_TOKENS / network.shape.stride)
    for start in range(0, len(window_log_probs), batch_size):
        batch = slice(start, start + batch_size)
        window_log_probs[batch] = network.log_probabilities(
            model.parameters, windows[batch]
        ).sum(axis=1)
    log_probs = sum_sequences(window_log_probs, window_offsets) + sum_sequences(
        network.alphabet.log_shares[ids], offsets
    )
    return np.diff(offsets), log_probs / math.log(10)
