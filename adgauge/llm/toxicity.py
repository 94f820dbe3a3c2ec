"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their words. It
is approximated with the Nystrom method, using the words most associated with toxic texts as
landmarks. A sentence's margin is then a bias plus one score per word, which each worker computes
once per distinct word. A document's score is derived from its density of toxic words.

Scoring is robust to common obfuscations: non-letter characters are stripped from words, spaced-out
letters are also read as one word, and the kernel tolerates inserted and missing letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, count_if, min_by, struct

from adgauge.llm.batches import with_arrow_columns
from adgauge.llm.expressions import text_or_empty
from adgauge.llm.linear_models import decision_values, fit_sigmoid, fit_svm, sigmoid
from adgauge.llm.minhash import MinHashConfig
from adgauge.llm.ragged import (
    ScalarWordCache,
    iter_bounded_ranges,
    offsets_to_sequence_ids,
    concat_ranges,
    split_words,
    sum_sequences,
)
from adgauge.llm.string_kernel import SubsequenceKernel
from adgauge.llm.tables import sample_labelled_documents

# Longer sentences are split into chunks, and longer words into overlapping windows.
SENTENCE_WORDS = 32
WINDOW_LETTERS = 20

_MIN_SPACED_LETTERS = 4
_WORDS_PER_BATCH = 10_000

# Minimum log-likelihood ratio for a landmark: absolute, and as a fraction of the highest ratio. The
# relative threshold grows with the sample size, as does the number of spuriously significant words.
_MIN_LOG_LIKELIHOOD_RATIO = 3.0
_MIN_LOG_LIKELIHOOD_RATIO_SHARE = 1 / 40


@dataclass(frozen=True)
class ToxicityConfig:
    """Kernel and SVM hyperparameters, and size limits for the training sample."""

    max_texts_per_label: int = 1500
    max_chars: int = 10_000_000
    landmarks: int = 160
    subsequence_length: int = 3
    decay: float = 0.85
    degree: int = 8
    cost: float = 1.0
    toxic_weight: float = 4.0
    disguise_weight: float = 0.1


class Sentences(NamedTuple):
    """Tokenized texts: word indices into `vocabulary`, with sentence and text offsets."""

    vocabulary: pa.Array
    words: np.ndarray
    first_words: np.ndarray
    first_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenize on whitespace, end sentences at `.`, `!` or `?`; lowercase and keep letters."""
        tokens, offsets = split_words(texts)
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        is_sentence_end = pc.match_substring_regex(
            encoded.dictionary, "[.!?]$"
        ).to_numpy(zero_copy_only=False)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"\PL+", ""
        )
        normalized, word_ids = _merge_spaced_letters(normalized, token_ids)
        reencoded = normalized.dictionary_encode()

        boundaries = np.union1d(offsets, np.flatnonzero(is_sentence_end[token_ids]) + 1)
        chunk_counts = -(-np.diff(boundaries) // SENTENCE_WORDS)
        starts = np.repeat(
            boundaries[:-1], chunk_counts
        ) + SENTENCE_WORDS * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        first_words = np.append(starts, len(word_ids))
        first_sentences = np.searchsorted(first_words, offsets)
        return cls(
            reencoded.dictionary,
            reencoded.indices.to_numpy()[word_ids],
            first_words,
            first_sentences,
        )

    def followed_by(self, words: list[str]) -> "Sentences":
        """Return a copy with each of `words` appended as a one-word sentence outside any text."""
        indices = np.arange(len(words))
        return self._replace(
            vocabulary=pa.concat_arrays(
                [self.vocabulary, pa.array(words, pa.string())]
            ),
            words=np.append(self.words, len(self.vocabulary) + indices),
            first_words=np.append(self.first_words, len(self.words) + 1 + indices),
        )


@dataclass
class ToxicityModel:
    """A fitted model: landmark coefficients, sentence bias and document-level calibration."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float
    slopes: tuple[float, ...] = (0.0, 0.0)
    intercept: float = -np.inf

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and its number of sentences that the SVM classifies as toxic."""
        sentences = Sentences.of(texts)
        word_scores = self._remembered(sentences.vocabulary)
        margins = self.bias + sum_sequences(
            word_scores[sentences.words], sentences.first_words
        )
        scores = sigmoid(
            _compute_calibration_features(sentences, word_scores) @ self.slopes
            + self.intercept
        )
        has_words = np.diff(sentences.first_sentences) > 0
        return scores * has_words, sum_sequences(margins > 0, sentences.first_sentences)

    def word_values(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's contribution to the margin of its sentence."""
        blocks = _iter_kernel_blocks(self.kernel, vocabulary)
        return pa.array(
            np.concatenate(
                [(block * self.coefficients).sum(axis=1) for block in blocks]
            )
        )

    @cached_property
    def _remembered(self) -> ScalarWordCache:
        return ScalarWordCache(self.word_values, capacity=1_000_000)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the texts whose `doc_id` has a `label` of 1 or 0.

    Texts may be single sentences or documents. Every sentence of a clean text is labelled clean.
    Sentences of a toxic text are labelled toxic if they contain a landmark and excluded otherwise.
    Null texts and labels are ignored. If no word discriminates between the two classes, the model
    scores every text 0.
    """
    sample = sample_labelled_documents(
        docs, labels, config.max_texts_per_label, config.max_chars
    )
    # Deduplicate on the minimum shingle, which near-duplicates usually share. Left in, they would
    # make any of their words look significant.
    first_doc = min_by(struct("doc_id", "text", "label"), "doc_id").alias("first")
    keyed = sample.withColumn("smallest", array_min(MinHashConfig().shingles()))
    deduplicated = (
        keyed.groupBy("smallest")
        .agg(first_doc)
        .select("first.*")
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = deduplicated["label"].to_numpy() == 1
    model = _fit_model(
        Sentences.of(deduplicated["text"].combine_chunks()), is_toxic, config
    )

    # Correct the intercept, since the minority class is overrepresented in the sample.
    clean_count, toxic_count = labels.select(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    sampled_odds = (np.count_nonzero(is_toxic) + 1) / (np.count_nonzero(~is_toxic) + 1)
    model.intercept += np.log((toxic_count + 1) / (clean_count + 1) / sampled_odds)
    return model


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `score` in [0, 1], `predicted` (1 if >= 0.5) and `n_toxic_sentences`.

    The score depends only on the text, so duplicates score the same. Null and blank texts score 0.
    No shuffle is required.
    """
    schema = "score double, n_toxic_sentences bigint"
    scored = with_arrow_columns(docs, schema, model.score, text_or_empty())
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit_model(
    sentences: Sentences, is_toxic: np.ndarray, config: ToxicityConfig
) -> ToxicityModel:
    landmark_ids = _select_landmarks(sentences, is_toxic, config.landmarks)
    landmark_words = sentences.vocabulary.take(landmark_ids).to_pylist()
    kernel = SubsequenceKernel(
        landmark_words, config.subsequence_length, config.decay, config.degree
    )
    if not landmark_words:
        return ToxicityModel(kernel, np.zeros(0), bias=-1.0)

    in_toxic_text = is_toxic[offsets_to_sequence_ids(sentences.first_sentences)]
    has_landmark = (
        sum_sequences(np.isin(sentences.words, landmark_ids), sentences.first_words) > 0
    )
    obfuscations, obfuscation_weights = _generate_obfuscations(
        landmark_words, np.bincount(sentences.words)[landmark_ids]
    )
    labels = np.append(in_toxic_text, np.ones(len(obfuscations), bool))
    sample_weights = np.append(
        ~in_toxic_text | has_landmark, config.disguise_weight * obfuscation_weights
    )
    costs = config.cost * sample_weights * np.where(labels, config.toxic_weight, 1)

    whitening = kernel.whitening().astype(np.float32)
    examples = sentences.followed_by(obfuscations)
    word_features = _compute_word_features(examples.vocabulary, kernel, whitening)
    svm_weights, bias = fit_svm(
        _compute_sentence_features(examples, word_features), labels, costs
    )
    calibration = fit_sigmoid(
        _compute_calibration_features(
            sentences, decision_values(word_features, svm_weights, 0)
        ),
        is_toxic,
    )
    return ToxicityModel(kernel, whitening @ svm_weights, bias, *calibration)


def _merge_spaced_letters(
    vocabulary: pa.Array, token_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token of each long enough run of single letters with the joined run."""
    is_single_letter = (pc.utf8_length(vocabulary).to_numpy() == 1)[token_ids]
    runs = np.flatnonzero(
        np.diff(is_single_letter, prepend=False, append=False)
    ).reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPACED_LETTERS]
    merged_words = [
        "".join(vocabulary.take(token_ids[start:end]).to_pylist())
        for start, end in runs
    ]
    word_ids = token_ids.copy()
    word_ids[runs[:, 0]] = len(vocabulary) + np.arange(len(runs))
    return pa.concat_arrays([vocabulary, pa.array(merged_words, pa.string())]), word_ids


def _select_landmarks(
    sentences: Sentences, is_toxic: np.ndarray, max_landmarks: int
) -> np.ndarray:
    """Return the IDs of words found mostly in toxic texts, ranked by log-likelihood ratio."""
    vocab_size = max(len(sentences.vocabulary), 1)
    text_ids = offsets_to_sequence_ids(sentences.first_words[sentences.first_sentences])
    text_ids, word_ids = np.divmod(
        np.unique_counts(text_ids * vocab_size + sentences.words).values, vocab_size
    )
    toxic_counts = np.bincount(word_ids, is_toxic[text_ids], vocab_size)
    total_counts = np.bincount(word_ids, minlength=vocab_size)
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    toxic_rate = (toxic_counts + base_rate / 10) / (total_counts + 1 / 10)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + (
        total_counts - toxic_counts
    ) * np.log((1 - toxic_rate) / (1 - base_rate))
    llr *= 1 - toxic_rate < (1 - base_rate) / 2
    ranked = np.argsort(-llr, kind="stable")[:max_landmarks]
    return ranked[
        llr[ranked]
        >= max(_MIN_LOG_LIKELIHOOD_RATIO, _MIN_LOG_LIKELIHOOD_RATIO_SHARE * llr.max())
    ]


def _generate_obfuscations(
    words: list[str], frequencies: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return variants with `*` inserted at each inner position, and their share of the frequency."""
    variants = [
        f"{word[:pos]}*{word[pos:]}" for word in words for pos in range(1, len(word))
    ]
    variant_counts = np.array([len(word) - 1 for word in words])
    return variants, np.repeat(
        frequencies / np.maximum(variant_counts, 1), variant_counts
    )


def _iter_kernel_blocks(
    kernel: SubsequenceKernel, vocabulary: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the words' kernel values in batches of rows, summing long words over their windows."""
    stride = WINDOW_LETTERS // 2
    for batch_start in range(0, max(len(vocabulary), 1), _WORDS_PER_BATCH):
        words = vocabulary[batch_start : batch_start + _WORDS_PER_BATCH].to_pylist()
        values = kernel([word[:WINDOW_LETTERS] for word in words])
        for row, word in enumerate(words):
            if len(word) > WINDOW_LETTERS:
                starts = range(stride, len(word) - stride, stride)
                remaining_windows = pa.array(
                    [word[pos : pos + WINDOW_LETTERS] for pos in starts]
                )
                values[row] += sum(
                    block.sum(axis=0)
                    for block in _iter_kernel_blocks(kernel, remaining_windows)
                )
        yield values


def _compute_word_features(
    vocabulary: pa.Array, kernel: SubsequenceKernel, whitening: np.ndarray
) -> np.ndarray:
    """Return each word's Nystrom features, in float16 as they take much of the training memory."""
    features = np.empty((len(vocabulary), whitening.shape[1]), np.float16)
    for batch_index, block in enumerate(_iter_kernel_blocks(kernel, vocabulary)):
        features[batch_index * _WORDS_PER_BATCH :][: len(block)] = block @ whitening
    return features


def _compute_sentence_features(
    sentences: Sentences, word_features: np.ndarray
) -> np.ndarray:
    features = np.empty(
        (len(sentences.first_words) - 1, word_features.shape[1]), np.float16
    )
    for start, end in iter_bounded_ranges(sentences.first_words, _WORDS_PER_BATCH):
        offsets = sentences.first_words[start : end + 1]
        rows = word_features[sentences.words[offsets[0] : offsets[-1]]].astype(
            np.float32
        )
        features[start:end] = sum_sequences(rows, offsets - offsets[0])
    return features


def _compute_calibration_features(
    sentences: Sentences, word_scores: np.ndarray
) -> np.ndarray:
    """Return each text's log-scaled toxic word count and log-scaled length.

    A word counts fully if its score spans the whole SVM margin, which has width 2. Words that only
    weakly resemble toxic ones contribute nothing, however many there are.
    """
    text_offsets = sentences.first_words[sentences.first_sentences]
    toxic_word_counts = sum_sequences(
        np.interp(word_scores, [0.2, 2], [0, 1])[sentences.words], text_offsets
    )
    return np.log(
        np.column_stack([toxic_word_counts + 0.1, np.diff(text_offsets) / 100 + 1])
    )
