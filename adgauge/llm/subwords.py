"""Batched byte-level BPE tokenization."""

import json
import os
import re
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from adgauge.llm.ragged import (
    WordCache,
    split_at_mask,
    flatten,
    lengths_to_offsets,
    get_utf8_buffers,
)

# The byte-level BPE pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by a non-whitespace character always starts a pre-token, regardless of context.
# The segments between these boundaries can therefore be encoded independently.
SEGMENT_START_PATTERN = re.compile(r"(?= \S)")

_IS_WHITESPACE_LEAD_BYTE = np.zeros(256, bool)
_IS_WHITESPACE_LEAD_BYTE[
    [chr(c).encode()[0] for c in range(0x3001) if chr(c).isspace()]
] = True

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_TIKTOKEN_LENGTH = 100_000


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments of whole pre-tokens; return the segments and per-text offsets."""
    data, offsets = get_utf8_buffers(texts)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    start_mask = np.zeros(len(data), bool)
    start_mask[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]
    start_mask[offsets[offsets > 0] - 1] = False
    segments, segment_offsets = split_at_mask(data, offsets, start_mask)
    return segments.view(pa.string()), np.searchsorted(segment_offsets, offsets)


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer that matches `tokenizers` with `add_special_tokens=False`.

    Each distinct segment is encoded once using tiktoken, which is faster, with the same vocabulary.
    The tokenizer file is read at construction and serialized with this object.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or get_tokenizer_path("byte_bpe_50k.json")
        ).read_text("utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                "expected byte-level BPE with ids in the order of its merges"
            )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_token = re.compile(
            "|".join(map(re.escape, added_tokens)) or r"[^\s\S]"
        )
        self.vocabulary_size = (
            max((config["model"]["vocab"] | added_tokens).values()) + 1
        )

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a single text."""
        if len(text) > _MAX_TIKTOKEN_LENGTH or self._added_token.search(text):
            return self._general.encode(text, add_special_tokens=False).ids
        return self._quick.encode_ordinary(text)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no tokens."""
        segments, text_offsets = split_segments(texts)
        ids, token_offsets = flatten(self.encode_segments(segments))
        return ids, token_offsets[text_offsets]

    @cached_property
    def encode_segments(self) -> WordCache:
        """A memoized function that maps an array of segments to lists of token ids."""
        return WordCache(self._encode_new, capacity=120_000)

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments.

        Segments that start a pre-token whatever precedes them are joined and encoded in one call.
        """
        is_joinable = pc.and_not(
            pc.match_substring_regex(segments, r"^ [\pL\pN]"),
            pc.or_(
                pc.greater(pc.binary_length(segments), _MAX_TIKTOKEN_LENGTH),
                pc.match_substring_regex(segments, self._added_token.pattern),
            ),
        )
        data, byte_offsets = get_utf8_buffers(segments.filter(is_joinable))
        ids = self._quick.encode_to_numpy(str(data, "utf-8")).astype(np.int32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        ).astype(np.int32)
        joined_ids = pa.ListArray.from_arrays(token_offsets, ids)
        fallback_ids = map(
            self.encode, segments.filter(pc.invert(is_joinable)).to_pylist()
        )
        restore_order = pc.rank(is_joinable, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays(
            [pa.array(fallback_ids, joined_ids.type), joined_ids]
        ).take(restore_order)

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        # The tokenizer file represents non-printable bytes as code points starting at U+0100.
        non_printable = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or chr(byte) == " "
        ]
        byte_decoder = dict(enumerate(non_printable, 256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._vocabulary()
        }
        return tiktoken.Encoding(
            "bpe", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens, ids = zip(*self._vocabulary())
        return np.bincount(ids, list(map(len, tokens))).astype(np.int32)

    def _vocabulary(self) -> Iterable[tuple[str, int]]:
        return json.loads(self._definition)["model"]["vocab"].items()


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    uses_standard_split = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return uses_standard_split and merge_ids == sorted(merge_ids)
