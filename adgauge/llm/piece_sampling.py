"""Sampled SentencePiece encoding for subword regularization, with lossless decoding."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from adgauge.llm.batches import with_arrow_columns
from adgauge.llm.piece_lattice import PieceLattice
from adgauge.llm.subwords import get_tokenizer_path

DEFAULT_ALPHA = 0.5


def sample_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    alpha: float = DEFAULT_ALPHA,
    seed: int = 0,
    key_col: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add `piece_ids`, a segmentation of each full text sampled from its piece lattice.

    Sampling depends only on `seed`, the row's `key_col` value and the text, so it is deterministic
    across partitionings and task retries; use a different seed for each epoch. Duplicate rows get
    the same ids, and a null key is treated like any other value. An empty text yields an empty list
    and a null text yields null.

    If `verify` is set, also add `lossless`, which is true when the ids decode to the original text.
    """
    schema = "piece_ids array<int>" + ", lossless boolean" * verify
    batch_fn = partial(_encode_batch, _load_lattice(model_path, alpha), verify)
    row_seed = xxhash64(lit(seed), key_col)
    return with_arrow_columns(
        docs, schema, batch_fn, col("text").cast("string"), row_seed
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `piece_ids` into `decoded_text`, which is null for a null list.

    Control pieces are skipped. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    batch_fn = partial(_decode_batch, _load_lattice(model_path, DEFAULT_ALPHA))
    return with_arrow_columns(
        encoded, "decoded_text string", batch_fn, col("piece_ids")
    )


def _load_lattice(model_path: str | None, alpha: float) -> PieceLattice:
    return PieceLattice(model_path or get_tokenizer_path("piece_bpe_32k.model"), alpha)


def _encode_batch(
    lattice: PieceLattice, verify: bool, texts: pa.Array, seeds: pa.Array
) -> tuple:
    ids = lattice.sample(texts, seeds.to_numpy())
    return (
        (ids, pc.equal(lattice.decode(ids), texts).fill_null(True))
        if verify
        else (ids,)
    )


def _decode_batch(lattice: PieceLattice, ids: pa.Array) -> tuple:
    return (lattice.decode(ids),)
