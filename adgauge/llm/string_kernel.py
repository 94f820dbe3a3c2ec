"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks."""

from functools import cache, reduce
from itertools import combinations

import numpy as np

from adgauge.llm.ragged import lengths_to_offsets, concat_ranges

_SUBSEQUENCES_PER_BATCH = 100_000
_EIGENVALUE_FLOOR = 1e-6


class SubsequenceKernel:
    """Cosine similarity over subsequences of `length` characters, raised to the power `degree`.

    Each occurrence is down-weighted by a factor of `decay` per skipped character, which makes the
    kernel robust to insertions and deletions. Words are padded with start and end markers that
    count as characters. The cost per word is O(n ** `length`) for a word of n characters.
    """

    def __init__(self, landmarks: list[str], length: int, decay: float, degree: int):
        self.landmarks = landmarks
        self._length = length
        self._decay = decay
        self._degree = degree
        self._alphabet = np.unique(list(map(ord, "".join(landmarks) + "^$")))

        # Build a trie of the landmarks' subsequences. State 0 is the dead state and 1 is the root.
        states: dict[tuple, int] = {(): 1}
        postings: dict[tuple[int, int], float] = {}
        for landmark_id, landmark in enumerate(landmarks):
            code_points = _to_padded_code_points([landmark])
            positions, weights = _enumerate_subsequences(
                code_points.shape[1], length, decay
            )
            subsequences = self._in_alphabet(code_points)[0, positions].tolist()
            for subsequence, weight in zip(
                subsequences, weights / self._norms(code_points)
            ):
                for end in range(1, length + 1):
                    state = states.setdefault(tuple(subsequence[:end]), len(states) + 1)
                postings[state, landmark_id] = (
                    postings.get((state, landmark_id), 0) + weight
                )
        self._next_state = np.zeros(
            (len(states) + 1, len(self._alphabet) + 1), np.int32
        )
        for prefix, state in list(states.items())[1:]:
            self._next_state[states[prefix[:-1]], prefix[-1]] = state
        sorted_keys = sorted(postings)
        final_states, self._posted_landmarks = (
            np.array(sorted_keys, int).reshape(-1, 2).T.copy()
        )
        self._posted_weights = np.array([postings[key] for key in sorted_keys])
        self._n_postings = np.bincount(final_states, minlength=len(states) + 1)
        self._first_posting = lengths_to_offsets(self._n_postings)

    def __call__(self, words: list[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        word_lengths = np.fromiter(map(len, words), int, len(words))
        for word_length in np.unique(
            word_lengths[word_lengths + 2 >= self._length]
        ).tolist():
            rows = np.flatnonzero(word_lengths == word_length)
            num_subsequences = len(rows) * len(
                _enumerate_subsequences(word_length + 2, self._length, self._decay)[1]
            )
            for batch in np.array_split(
                rows, min(len(rows), 1 + num_subsequences // _SUBSEQUENCES_PER_BATCH)
            ):
                code_points = _to_padded_code_points(
                    [words[row] for row in batch.tolist()]
                )
                values[batch] = (
                    self._products(code_points) / self._norms(code_points)[:, None]
                )
        return reduce(np.multiply, [values] * self._degree)

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel values to Nystrom features (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(self(self.landmarks).astype(float))
        above_floor = eigenvalues > _EIGENVALUE_FLOOR
        return eigenvectors[:, above_floor] / np.sqrt(eigenvalues[above_floor])

    def _products(self, code_points: np.ndarray) -> np.ndarray:
        positions, weights = _enumerate_subsequences(
            code_points.shape[1], self._length, self._decay
        )
        char_ids = self._in_alphabet(code_points)
        states = 1
        for position in positions.T:
            states = self._next_state.take(
                states * self._next_state.shape[1] + char_ids[:, position]
            )
        rows, subsequence_ids = np.nonzero(states)
        states = states[rows, subsequence_ids]
        counts = self._n_postings[states]
        num_landmarks = len(self.landmarks)
        postings = concat_ranges(self._first_posting[states], counts)
        flat_indices = (
            np.repeat(rows * num_landmarks, counts) + self._posted_landmarks[postings]
        )
        terms = (
            np.repeat(weights[subsequence_ids], counts) * self._posted_weights[postings]
        )
        return np.bincount(
            flat_indices, terms, len(code_points) * num_landmarks
        ).reshape(len(code_points), num_landmarks)

    def _norms(self, code_points: np.ndarray) -> np.ndarray:
        """Return sqrt(K(w, w)) for each word, by dynamic programming over subsequence length."""
        gaps = -np.subtract.outer(*[np.arange(code_points.shape[1])] * 2) - 1
        gap_weights = np.where(gaps >= 0, self._decay ** abs(gaps), 0).astype(
            np.float32
        )
        match_weights = char_matches = (
            code_points[:, :, None] == code_points[:, None, :]
        ).astype(np.float32)
        for _ in range(1, self._length):
            match_weights = char_matches * (gap_weights.T @ match_weights @ gap_weights)
        return np.sqrt(match_weights.sum(axis=(1, 2)))

    def _in_alphabet(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its 1-based alphabet index, or 0 if no landmark contains it."""
        indices = np.searchsorted(self._alphabet, code_points, "right")
        return np.where(self._alphabet[indices - 1] == code_points, indices, 0).astype(
            np.int32
        )


def _to_padded_code_points(equal_length_words: list[str]) -> np.ndarray:
    joined = "^" + "$^".join(equal_length_words) + "$"
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(
        len(equal_length_words), -1
    )


@cache
def _enumerate_subsequences(
    num_chars: int, length: int, decay: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and weights of all `length`-character subsequences in `num_chars`."""
    positions = np.array(list(combinations(range(num_chars), length)), int).reshape(
        -1, length
    )
    return positions, decay ** (positions[:, -1] - positions[:, 0] + 1 - length)
