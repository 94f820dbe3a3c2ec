"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a segment tree whose leaves are short runs of whole pre-tokens. Every node stores
the character and token counts of its subtree. An edit locates the affected leaves by character
offset, re-encodes them, and updates their ancestors. The trees are serialized to a plain binary
column that can be stored alongside the texts. No shuffle is required.
"""

from functools import partial
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adgauge.llm.batches import with_arrow_columns
from adgauge.llm.expressions import text_or_empty
from adgauge.llm.subwords import SEGMENT_START_PATTERN, ByteBpeTokenizer, split_segments

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"
SEGMENTS_PER_LEAF = 8

# Whether a position is a segment boundary depends on the two characters starting there.
_BOUNDARY_CONTEXT = 2


class CountTree:
    """A segment tree of character and token counts.

    Nodes are stored in heap order: node 1 is the root, and node n has children 2n and 2n + 1.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._first_leaf = len(nodes) // 2

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from (characters, tokens) rows, padded to a power of two with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<i4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            nodes[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the nodes as little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self._nodes.item(1, 1)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing `position`, clamped to the text."""
        position = max(min(position, self._nodes.item(1, 0) - 1), 0)
        node, start = 1, 0
        while node < self._first_leaf:
            left_chars = self._nodes.item(2 * node, 0)
            go_right = position >= start + left_chars
            node = 2 * node + go_right
            start = start + go_right * left_chars
        return node - self._first_leaf, start, start + self._nodes.item(node, 0)

    def replace_leaves(
        self, start: int, end: int, leaves: list[tuple[int, int]]
    ) -> None:
        """Replace the range [start, end) with `leaves`, rebuilding the tree if they do not fit."""
        if len(leaves) > end - start:
            old_leaves = self._nodes[self._first_leaf :]
            spliced = np.concatenate([old_leaves[:start], leaves, old_leaves[end:]])
            rebuilt = CountTree.of_leaves(spliced[spliced[:, 0] > 0])
            self._nodes, self._first_leaf = rebuilt._nodes, rebuilt._first_leaf
            return
        levels = np.arange(self._first_leaf.bit_length())
        for leaf, counts in zip_longest(range(start, end), leaves, fillvalue=(0, 0)):
            node = self._first_leaf + leaf
            self._nodes[node >> levels] += counts - self._nodes[node]


def build_count_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the byte-level BPE token count of each full text, and its `count_tree`.

    A null text is treated as empty and has no tokens. Rows are independent, so duplicates get
    identical results.
    """
    batch_fn = partial(_build_tree_batch, ByteBpeTokenizer(tokenizer_path))
    return with_arrow_columns(
        docs, "n_tokens bigint, count_tree binary", batch_fn, text_or_empty()
    )


def apply_edits(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply each row's `edits` to its `text`, `count_tree` and `n_tokens`; add `reencoded_chars`.

    `edits` has the type `EDITS_TYPE`. Edits are applied in order: each replaces `length` code
    points at the zero-based offset `start` in the result of the previous edit. Ranges are clamped
    to the text. A null list, edit or start is a no-op, and a null length, replacement or text is
    treated as empty. A null tree is rebuilt from scratch.
    """
    schema = "text string, n_tokens bigint, count_tree binary, reencoded_chars bigint"
    inputs = (text_or_empty(), col("count_tree"), col("edits"))
    return with_arrow_columns(
        docs,
        schema,
        partial(_apply_edit_batch, ByteBpeTokenizer(tokenizer_path)),
        *inputs
    )


def _build_tree_batch(tokenizer: ByteBpeTokenizer, texts: pa.Array) -> tuple:
    segments, offsets = split_segments(texts)
    token_counts = pc.list_value_length(tokenizer.encode_segments(segments))
    counts = np.column_stack(
        [pc.utf8_length(segments).to_numpy(), token_counts.to_numpy()]
    )
    trees = [
        CountTree.of_leaves(
            np.add.reduceat(
                counts[start:end], np.arange(0, end - start, SEGMENTS_PER_LEAF)
            )
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return [tree.n_tokens for tree in trees], [tree.to_bytes() for tree in trees]


def _apply_edit_batch(
    tokenizer: ByteBpeTokenizer, texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
) -> tuple:
    results = []
    for text, tree_bytes, edits in zip(
        texts.to_pylist(), trees.to_pylist(), edit_lists.to_pylist()
    ):
        tree = (
            CountTree.from_bytes(tree_bytes)
            if tree_bytes
            else _build_count_tree(tokenizer, text)
        )
        reencoded_chars = 0 if tree_bytes else len(text)
        for edit in edits or ():
            if edit is None or edit["start"] is None:
                continue
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            replacement = edit["replacement"] or ""
            first_leaf, region_start, _ = tree.locate(start - _BOUNDARY_CONTEXT)
            last_leaf, _, region_end = tree.locate(end - 1)
            region = text[region_start:start] + replacement + text[end:region_end]
            tree.replace_leaves(
                first_leaf,
                last_leaf + 1,
                _build_leaves(tokenizer, region, last_leaf + 1 - first_leaf),
            )
            text = text[:start] + replacement + text[end:]
            reencoded_chars = reencoded_chars + len(region)
        results.append((text, tree.n_tokens, tree.to_bytes(), reencoded_chars))
    return tuple(zip(*results))


def _build_count_tree(tokenizer: ByteBpeTokenizer, text: str) -> CountTree:
    return CountTree.of_leaves(np.array(_build_leaves(tokenizer, text, 1)))


def _build_leaves(
    tokenizer: ByteBpeTokenizer, region: str, available_leaves: int
) -> list[tuple[int, int]]:
    """Split a region into leaves and return the (characters, tokens) counts of each.

    Uses at most `available_leaves` leaves, unless that would take more than twice
    `SEGMENTS_PER_LEAF` segments per leaf, in which case the default leaf size is used.
    """
    segments = SEGMENT_START_PATTERN.split(region)
    leaf_size = -(-len(segments) // available_leaves)
    if leaf_size > 2 * SEGMENTS_PER_LEAF:
        leaf_size = SEGMENTS_PER_LEAF
    leaf_texts = (
        "".join(segments[i : i + leaf_size]) for i in range(0, len(segments), leaf_size)
    )
    return [(len(text), len(tokenizer.encode(text))) for text in leaf_texts]
