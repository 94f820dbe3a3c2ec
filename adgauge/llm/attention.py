"""A small causal self-attention language model in NumPy, with forward and backward passes.

The model has one attention layer with a learned relative position bias, a residual connection, and
a class-factored softmax (Goodman, 2001). Keys and values are the raw embeddings: with a single
head, their projections can be absorbed into the query and output projections.

The causal mask is banded: a position attends to itself and the previous `context` positions, but
not past the start of its text. Only the band's diagonals are computed. The batch dimension is the
last axis, so every operation runs over long contiguous rows.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adgauge.llm.ragged import lengths_to_offsets, concat_ranges

_NUM_SQUARINGS = 6
_LOGIT_LIMIT = 24.0
_TINY = np.finfo(np.float32).tiny


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Each window predicts `stride` new tokens and overlaps by `context`."""

    width: int = 8
    context: int = 5
    stride: int = 32
    own_symbols: int = 960
    shared_symbols: int = 64
    classes: int = 24


class SymbolVocabulary:
    """The model's input and output vocabulary, built from subword counts.

    Each frequent subword gets its own symbol. The rest are bucketed into shared symbols, whose
    probability is split in proportion to the counts. Classes are symbol ranges with equal sums of
    square-root counts, which minimizes the cost of the softmax.
    """

    def __init__(self, counts: np.ndarray, config: ModelConfig):
        smoothed = counts + 0.1
        ranks = np.argsort(np.argsort(-smoothed, kind="stable"))
        shared_ids = (
            config.own_symbols + (ranks - config.own_symbols) % config.shared_symbols
        )
        self.symbols = np.where(ranks < config.own_symbols, ranks, shared_ids).astype(
            np.int16
        )
        self.counts = np.bincount(self.symbols, smoothed)
        self.log_shares = np.log(smoothed / self.counts[self.symbols])
        self.padding = len(self.counts)

        sqrt_cumsum = np.cumsum(np.sqrt(self.counts))
        starts = np.searchsorted(
            sqrt_cumsum, np.linspace(0, sqrt_cumsum[-1], config.classes, endpoint=False)
        )
        self.class_bounds = np.append(np.unique(starts), self.padding)
        symbol_ids = np.arange(self.padding + 1)
        self.classes = (
            np.searchsorted(self.class_bounds, symbol_ids, "right") - 1
        ).astype("u1")


class AttentionModel:
    """The model's forward and backward passes. Parameters are a flat vector owned by the caller."""

    def __init__(self, counts: np.ndarray, config: ModelConfig):
        self.shape = config
        self.alphabet = SymbolVocabulary(counts, config)
        width = config.width
        n_symbols = self.alphabet.padding
        self._layout = {
            "embedding": (width, n_symbols + 1),
            "query": (width, width),
            "output": (width, width),
            "distance": (config.context + 1, 1),
            "class": (len(self.alphabet.class_bounds) - 1, width + 1),
            "member": (n_symbols, width + 1),
        }
        self._bounds = lengths_to_offsets(
            [np.prod(shape) for shape in self._layout.values()]
        ).tolist()

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return small random weights, with biases initialized to the unigram distribution."""
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._bounds[-1])
            .astype(np.float32)
        )
        weights = self._parts(parameters)
        vocab = self.alphabet
        class_counts = np.add.reduceat(vocab.counts, vocab.class_bounds[:-1])
        class_means = class_counts / np.diff(vocab.class_bounds)
        weights["class"][:, -1] = np.log(class_counts / class_counts.mean())
        weights["member"][:, -1] = np.log(
            vocab.counts / class_means[vocab.classes[:-1]]
        )
        return parameters

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping symbol windows, one per row, and the row offset of each text.

        Every token appears in the last `stride` positions of exactly one window, where it is
        predicted from the preceding tokens. Texts are padded on both sides.
        """
        prefix_len = self.shape.context + 1
        stride = self.shape.stride
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        bounds = lengths_to_offsets(prefix_len + n_windows * stride)
        padded = np.full(
            bounds[-1] + prefix_len + stride, self.alphabet.padding, np.int16
        )
        padded[concat_ranges(bounds[:-1] + prefix_len, lengths)] = (
            self.alphabet.symbols[ids]
        )
        starts = np.repeat(bounds[:-1], n_windows) + stride * concat_ranges(
            0 * n_windows, n_windows
        )
        return sliding_window_view(padded, prefix_len + stride)[
            starts
        ], lengths_to_offsets(n_windows)

    def log_probabilities(
        self,
        parameters: np.ndarray,
        windows: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each target symbol, or 0 for padding.

        If `gradient` is given, it is overwritten with the gradient of the negative log-likelihood.
        """
        weights = self._parts(parameters)
        grads = None
        if gradient is not None:
            gradient.fill(0)
            grads = self._parts(gradient)
        time_major = windows.T.astype(np.intp, order="C")
        inputs = time_major[:-1].ravel()
        targets = time_major[-self.shape.stride :]

        def band_view(array: np.ndarray) -> np.ndarray:
            """Return a view of each query position's context, from the farthest position to itself."""
            return sliding_window_view(array, targets.size, axis=-1)[
                ..., :: len(windows), :
            ]

        embedded = weights["embedding"].take(inputs, axis=1, mode="clip")
        context = band_view(embedded)
        queries = weights["query"] @ context[:, -1]
        attention = _exponential(
            np.einsum("dn,dkn->kn", queries, context) + weights["distance"]
        )
        attention[:-1] *= band_view(
            (inputs != self.alphabet.padding).astype(attention.dtype)
        )[:-1]
        attention *= 1 / attention.sum(axis=0)
        attended = np.einsum("kn,dkn->dn", attention, context)
        states = weights["output"] @ attended
        states += context[:, -1]
        log_probs, d_states = self._predict(weights, grads, states, targets.ravel())
        if grads is None:
            return log_probs.reshape(targets.shape).T

        grads["output"][:] = d_states @ attended.T
        d_attended = weights["output"].T @ d_states
        d_scores = np.einsum("dn,dkn->kn", d_attended, context)
        d_scores -= np.einsum("kn,kn->n", d_scores, attention)
        d_scores *= attention
        grads["distance"][:] = d_scores.sum(axis=1, keepdims=True)
        d_queries = np.einsum("kn,dkn->dn", d_scores, context)
        grads["query"][:] = d_queries @ context[:, -1].T
        d_embedded = _sum_over_attending_positions(
            (attention, d_scores), (d_attended, queries), len(inputs)
        )
        d_embedded[:, -targets.size :] += weights["query"].T @ d_queries
        d_embedded[:, -targets.size :] += d_states
        for grad_row, d_row in zip(grads["embedding"], d_embedded):
            np.add.at(grad_row, inputs, d_row)
        return log_probs.reshape(targets.shape).T

    def _predict(
        self, weights: dict, grads: dict | None, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the class-factored softmax, and its backward pass if `grads` is given.

        Targets are sorted by class into blocks small enough to fit in the CPU cache. One matrix
        product per block computes the logits of all classes and of that class's members.
        """
        classes = self.alphabet.classes.take(targets)
        class_bounds = self.alphabet.class_bounds
        n_classes = len(class_bounds) - 1
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes.take(order), np.arange(n_classes + 1, dtype="u1")
        )
        sizes = np.diff(bounds)
        non_pad_idx = order[: bounds[-1]]
        states_with_bias = np.ones((len(states) + 1, len(non_pad_idx)), states.dtype)
        states.take(non_pad_idx, axis=1, mode="clip", out=states_with_bias[:-1])

        # Flat index of each target's member logit within its block.
        base_idx = (n_classes - class_bounds[:-1]) * sizes - bounds[:-1]
        target_idx = targets.take(non_pad_idx) * sizes.repeat(sizes) + base_idx.repeat(
            sizes
        )
        target_idx += np.arange(len(non_pad_idx))
        numerators, normalizers = np.empty((2, 2, len(non_pad_idx)), states.dtype)
        d_sorted = np.zeros((len(order), len(states)), states.dtype) if grads else None
        for class_id in np.flatnonzero(sizes).tolist():
            members = slice(*class_bounds[class_id:][:2])
            block = slice(*bounds[class_id:][:2])
            layer = np.concatenate([weights["class"], weights["member"][members]])
            values = _exponential_of_product(layer, states_with_bias[:, block])
            levels = values[:n_classes], values[n_classes:]
            for level, normalizer in zip(levels, normalizers[:, block]):
                np.add.reduce(level, out=normalizer, initial=_TINY)
            numerators[0, block], numerators[1, block] = values[class_id], values.take(
                target_idx[block]
            )
            if grads:
                for level, inv_normalizer in zip(levels, 1 / normalizers[:, block]):
                    level *= inv_normalizer
                values[class_id] -= 1
                values.reshape(-1)[target_idx[block]] = (
                    numerators[1, block] * inv_normalizer - 1
                )
                d_layer = values @ states_with_bias[:, block].T
                grads["class"] += d_layer[:n_classes]
                grads["member"][members] = d_layer[n_classes:]
                np.matmul(values.T, layer[:, :-1], out=d_sorted[block])

        log_probs = np.zeros(len(order))
        probs = np.maximum(numerators / normalizers, _TINY)
        log_probs[non_pad_idx] = np.log(probs[0].astype(float) * probs[1])
        if not grads:
            return log_probs, None
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs, d_sorted.take(inverse_order, axis=0, mode="clip").T

    def _parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        segments = zip(self._layout.items(), pairwise(self._bounds))
        return {
            name: vector[start:end].reshape(shape)
            for (name, shape), (start, end) in segments
        }


def _sum_over_attending_positions(
    by_distance: tuple, by_feature: tuple, n_inputs: int
) -> np.ndarray:
    """For each input position, sum `by_distance * by_feature` over the queries that attend to it."""
    (span, n_queries), width = by_distance[0].shape, len(by_feature[0])
    margin = n_inputs - n_queries
    step = margin // max(span - 1, 1)
    factors = np.zeros((len(by_distance), span, n_inputs), by_distance[0].dtype)
    features = np.zeros((len(by_feature), width, n_inputs + margin), factors.dtype)
    for term, (diagonals, rows) in enumerate(zip(by_distance, by_feature)):
        features[term, :, margin:n_inputs] = rows
        for i, diagonal in enumerate(diagonals):
            factors[term, span - 1 - i, i * step :][:n_queries] = diagonal
    shifted = sliding_window_view(features, n_inputs, axis=-1)[..., :: max(step, 1), :]
    return np.einsum("tkn,tdkn->dn", factors, shifted)


def _exponential(logits: np.ndarray) -> np.ndarray:
    """Approximate exp(x) as (1 + x / 64)^64, which is several times faster.

    Each softmax normalizes by the sum of these same values, so its probabilities still sum to one.
    """
    bases = logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
    bases *= 2.0**-_NUM_SQUARINGS
    bases += 1
    return _square_repeatedly(bases)


def _exponential_of_product(
    layer: np.ndarray, states_with_bias: np.ndarray
) -> np.ndarray:
    """Fuse `_exponential` with a layer: scale the smaller weight matrix and clip only on overflow."""
    scaled = layer * 2.0**-_NUM_SQUARINGS
    scaled[:, -1] += 1
    try:
        with np.errstate(over="raise"):
            return _square_repeatedly(scaled @ states_with_bias)
    except FloatingPointError:
        return _exponential(layer @ states_with_bias)


def _square_repeatedly(values: np.ndarray) -> np.ndarray:
    for _ in range(_NUM_SQUARINGS):
        np.square(values, out=values)
    return values
