"""Sample SentencePiece segmentations by forward filtering and backward sampling (Kudo, 2018).

The lattice has a node after every byte and an edge for every matching piece. All pieces ending at a
node are suffixes of the longest one, so each node stores only that piece, and the vocabulary links
each piece to its longest proper suffix. The lattice splits into independent segments wherever no
piece spans two adjacent bytes. The forward pass runs once per batch for each distinct segment
(usually a word), and sampling is vectorized across segments.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from adgauge.llm.ragged import (
    split_at_mask,
    flatten,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    splitmix64,
    sum_sequences,
    get_utf8_buffers,
)

_SPACE_MARK = "▁"
_NOT_FOUND = -1


class _SuffixTrie:
    """Trie of reversed pieces. Edges are stored in a bitmap and indexed by popcount rank."""

    def __init__(self, pieces: dict[bytes, int]):
        edges: dict[int, int] = {}
        terminal_nodes = {}
        for surface, piece in pieces.items():
            node = 0
            for byte in reversed(surface):
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes[node] = piece
        self._piece = np.full(len(edges) + 1, _NOT_FOUND, np.int32)
        self._piece[list(terminal_nodes)] = list(terminal_nodes.values())
        keys, self._child = np.array(sorted(edges.items())).T.copy()
        self._bits = np.zeros(8 * len(self._piece), np.int64)
        np.bitwise_or.at(self._bits, keys >> 5, 1 << (keys & 31))
        self._edges_through = np.cumsum(np.bitwise_count(self._bits), dtype=np.int64)

    def longest_matches(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte that does not cross a sequence boundary."""
        # No piece contains 0xFF, so it is a sentinel that stops traversal at a sequence's start.
        delimited = np.insert(content, offsets[:-1], 0xFF)
        matches = np.full(len(delimited), _NOT_FOUND, np.int32)
        ends = np.flatnonzero(delimited != 0xFF)
        nodes, depth = np.zeros(len(ends), np.int64), 0
        while len(ends):
            keys = nodes * 256 + delimited[ends - depth]
            blocks = keys >> 5
            bits = self._bits[blocks] >> (keys & 31)
            active = np.flatnonzero(bits & 1)
            ends, depth = ends[active], depth + 1
            nodes = self._child[
                self._edges_through[blocks[active]] - np.bitwise_count(bits[active])
            ]
            pieces = self._piece[nodes]
            matched = np.flatnonzero(pieces != _NOT_FOUND)
            matches[ends[matched]] = pieces[matched]
        return matches[delimited != 0xFF]


class PieceLattice:
    """Distribution over segmentations for a SentencePiece vocabulary with byte fallback.

    A segmentation's probability is proportional to the product of its pieces' probabilities raised
    to the power `alpha`: 0 samples uniformly, and large values approach the Viterbi segmentation.
    Unigram models provide piece probabilities directly. BPE models provide only ranks, which are
    converted to probabilities using Zipf's law.

    Texts are not normalized, and anything outside the vocabulary falls back to byte pieces. This
    includes the SentencePiece whitespace marker itself, so decoding is always lossless.
    """

    def __init__(self, model_path: str, alpha: float):
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        if not all(map(model.is_byte, self._byte_pieces.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        ids = range(model.get_piece_size())
        self._surfaces = [_get_surface_bytes(model, piece) for piece in ids]
        self._unknown = model.unk_id()
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._ordinary = {
            self._surfaces[p]: p
            for p in ids
            if not any(check(p) for check in special_checks)
        }
        self._lengths = np.array(list(map(len, self._surfaces)))
        self._shorter = np.array(
            [self._longest_suffix(surface) for surface in self._surfaces]
        )
        self.log_weights = alpha * _scores_to_log_probs(
            np.array(list(map(model.get_score, ids)))
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample one segmentation per text, determined only by the text and its 64-bit seed."""
        texts = texts.cast(pa.string())
        content, offsets = get_utf8_buffers(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.ones(len(content), bool)
        is_boundary[1:] = ~self._spanned[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        segments, segment_offsets = split_at_mask(content, offsets, is_boundary)
        dict_encoded = segments.dictionary_encode()
        distinct_content, distinct_offsets = get_utf8_buffers(dict_encoded.dictionary)
        longest_pieces, log_forward = self._filter_forwards(
            distinct_content, distinct_offsets
        )

        # Each random draw is a hash of the text's seed and the byte position within the text.
        stream_seeds = splitmix64(seeds.view(np.uint64)) - offsets[:-1].astype(
            np.uint64
        )
        stream_seeds = stream_seeds[
            offsets_to_sequence_ids(np.searchsorted(segment_offsets, offsets))
        ]
        dict_indices = dict_encoded.indices.to_numpy()
        nodes = distinct_offsets[dict_indices + 1] + dict_indices
        positions = segment_offsets[1:].astype(np.int64)
        sampled = np.full(len(content), _NOT_FOUND, np.int32)
        while len(nodes):
            draws = (
                splitmix64(stream_seeds + positions.view(np.uint64)) >> np.uint64(11)
            ) * 2.0**-53
            sampled[positions - 1] = pieces = self._choose(
                nodes, draws, longest_pieces, log_forward
            )
            lengths = self._lengths[pieces]
            nodes = nodes - lengths
            positions = positions - lengths
            active = np.flatnonzero(longest_pieces[nodes] != _NOT_FOUND)
            nodes = nodes[active]
            positions = positions[active]
            stream_seeds = stream_seeds[active]
        is_piece = sampled != _NOT_FOUND
        id_offsets = lengths_to_offsets(sum_sequences(is_piece, offsets)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            id_offsets, sampled[is_piece], mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of piece ids to text. Unknown ids and invalid UTF-8 become U+FFFD."""
        ids, offsets = flatten(id_lists)
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        )
        content, piece_offsets = get_utf8_buffers(
            self._surface_array.take(valid_ids.astype(np.int32))
        )
        text_offsets = piece_offsets[offsets].tolist()
        texts = [
            str(content[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        stripped = pa.array([text.removeprefix(" ") for text in texts], pa.string())
        return pc.if_else(id_lists.is_null(), None, stripped)

    def _filter_forwards(self, content: np.ndarray, offsets: np.ndarray) -> tuple:
        """Return each node's longest piece and the log of the total weight of paths reaching it."""
        matches = self._trie.longest_matches(content, offsets)
        matches = np.where(matches == _NOT_FOUND, self._byte_pieces[content], matches)
        longest_pieces = np.insert(matches, offsets, _NOT_FOUND).astype(np.int64)
        log_forward = np.zeros(len(longest_pieces))
        frontier = np.flatnonzero(longest_pieces[:-1] == _NOT_FOUND) + 1
        while len(frontier):
            pieces = longest_pieces[frontier]
            log_totals = self._through(frontier, pieces, log_forward)
            pending = np.arange(len(frontier))
            pieces = self._shorter[pieces]
            while len(active := np.flatnonzero(pieces != _NOT_FOUND)):
                pending, pieces = pending[active], pieces[active]
                path_log_weights = self._through(frontier[pending], pieces, log_forward)
                log_totals[pending] = np.logaddexp(
                    log_totals[pending], path_log_weights
                )
                pieces = self._shorter[pieces]
            log_forward[frontier] = log_totals
            frontier = frontier[longest_pieces[frontier + 1] != _NOT_FOUND] + 1
        return longest_pieces, log_forward

    def _choose(
        self,
        nodes: np.ndarray,
        draws: np.ndarray,
        longest_pieces: np.ndarray,
        log_forward: np.ndarray,
    ) -> np.ndarray:
        """Sample each node's incoming piece in proportion to the weight of the paths through it."""
        sampled = longest_pieces[nodes]
        pending, pieces = np.arange(len(nodes)), sampled
        while len(pending):
            draws = draws - np.exp(
                self._through(nodes, pieces, log_forward) - log_forward[nodes]
            )
            pieces = self._shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NOT_FOUND))
            pending = pending[active]
            nodes = nodes[active]
            draws = draws[active]
            pieces = pieces[active]
            sampled[pending] = pieces
        return sampled

    def _through(
        self, nodes: np.ndarray, pieces: np.ndarray, log_forward: np.ndarray
    ) -> np.ndarray:
        return log_forward[nodes - self._lengths[pieces]] + self.log_weights[pieces]

    def _longest_suffix(self, surface: bytes) -> int:
        suffixes = (surface[start:] for start in range(1, len(surface)))
        return next(
            (self._ordinary[suffix] for suffix in suffixes if suffix in self._ordinary),
            _NOT_FOUND,
        )

    @cached_property
    def _trie(self) -> _SuffixTrie:
        return _SuffixTrie(self._ordinary)

    @cached_property
    def _spanned(self) -> np.ndarray:
        """Lookup table of whether each byte bigram occurs within any piece."""
        is_spanned = np.zeros(2**16, bool)
        is_spanned[
            [a << 8 | b for piece in self._ordinary for a, b in zip(piece, piece[1:])]
        ] = True
        return is_spanned

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())


def _get_surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id):
        return b""
    return (
        "�" if model.is_unknown(piece_id) else piece.replace(_SPACE_MARK, " ")
    ).encode()


def _scores_to_log_probs(scores: np.ndarray) -> np.ndarray:
    are_ranks = np.array_equal(scores, scores.round())
    if not are_ranks:
        return scores
    inverse_ranks = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(inverse_ranks / inverse_ranks.sum())
