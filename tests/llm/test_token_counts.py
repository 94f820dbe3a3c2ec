"""Tests for batched BPE and incremental token counts against full re-encoding with `tokenizers`."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from adgauge.llm import token_counts
from adgauge.llm.subwords import ByteBpeTokenizer, get_tokenizer_path
from adgauge.llm.token_counts import EDITS_TYPE, apply_edits, build_count_trees
from adgauge.storage.workspace import materialize
from tests.llm import corpus

REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
BATCHED_TOKENIZER = ByteBpeTokenizer()

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " a",
    " the",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'",
    "s",
    "ll",
    "7",
    ".",
    "é",
    "😀",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=150
).map("".join)
EDITS = st.fixed_dictionaries(
    {
        "start": st.integers(0, 400),
        "length": st.integers(0, 3) | st.integers(0, 200),
        "replacement": TEXTS,
    }
)


def ids_of(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def with_edits(docs, *edits):
    return docs.withColumn("edits", expr(f"array({', '.join(edits)})").cast(EDITS_TYPE))


@given(
    st.lists(
        TEXTS | st.text(st.characters(max_codepoint=0x2FF)) | st.none(), min_size=1
    )
)
@settings(deadline=None, database=None)
def test_batch_encoding_matches_reference_tokenizer(texts):
    ids, offsets = BATCHED_TOKENIZER.encode_texts(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_encodes_very_long_whitespace_run():
    text = f"a {'\n' * 1_100_000} b"
    assert BATCHED_TOKENIZER.encode_texts(pa.array([text]))[0].tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(get_tokenizer_path("word_bpe_49k.json"))


@given(TEXTS, st.lists(EDITS, max_size=12))
@settings(deadline=None, database=None, max_examples=200)
def test_token_count_is_correct_after_each_edit(text, edits):
    text += " word" * 40
    _, trees = token_counts._build_tree_batch(BATCHED_TOKENIZER, pa.array([text]))
    for edit in edits:
        start = edit["start"]
        end = edit["start"] + edit["length"]
        expected = text[:start] + edit["replacement"] + text[end:]
        arrays = map(pa.array, ([text], trees, [[edit]]))
        (text,), (count,), trees, _ = token_counts._apply_edit_batch(
            BATCHED_TOKENIZER, *arrays
        )
        assert (text, count) == (expected, len(ids_of(expected)))


def test_small_edits_at_every_offset_around_leaf_boundaries():
    text = "it  is a b\n c d 'e f g\n h i j k l m n o\n p q r"
    edits = [
        [{"start": start, "length": length, "replacement": replacement}]
        for start in range(len(text) + 1)
        for length in (0, 1, 2)
        for replacement in ("", " ", "\n", " ", "s", "'")
    ]
    texts = pa.array([text] * len(edits))
    trees = pa.array(token_counts._build_tree_batch(BATCHED_TOKENIZER, texts)[1])
    edited_texts, counts, _, _ = token_counts._apply_edit_batch(
        BATCHED_TOKENIZER, texts, trees, pa.array(edits)
    )
    assert list(counts) == [len(ids_of(new_text)) for new_text in edited_texts]


def test_materialized_trees_apply_edits_incrementally(spark):
    trees_df = materialize(
        build_count_trees(corpus.documents(spark, corpus.EDGE_CASE_TEXTS))
    )
    assert all(row.n_tokens == len(ids_of(row.text)) for row in trees_df.collect())
    edited_df = materialize(
        apply_edits(with_edits(trees_df, "(99999, 3, ' new')", "(-5, 7, 'A')"))
    )
    rows = corpus.collect_by_doc_id(
        apply_edits(with_edits(edited_df, "NULL", "(NULL, 1, 'x')", "(1, NULL, NULL)"))
    )
    for text, row in zip((text or "" for text in corpus.EDGE_CASE_TEXTS), rows):
        assert row.text == "A" + f"{text[:99999]} new{text[100002:]}"[2:]
        assert row.n_tokens == len(ids_of(row.text))
    assert corpus.collect_by_doc_id(edited_df)[-1].reencoded_chars < 300


def test_handles_edge_case_rows_and_null_trees(spark):
    docs = corpus.make_edge_case_documents(
        spark, "n_tokens", "count_tree", "reencoded_chars"
    )
    trees_df = build_count_trees(docs).withColumn("edits", lit(None).cast(EDITS_TYPE))
    tree_or_null = expr("if(doc_id = 2, count_tree, NULL)")
    result = apply_edits(trees_df.withColumn("count_tree", tree_or_null))
    corpus.assert_rows_and_extras_pass_through(result)
    assert all(row.n_tokens == len(ids_of(row.text)) for row in result.collect())
    assert (
        apply_edits(
            with_edits(build_count_trees(corpus.documents(spark, [])))
        ).collect()
        == []
    )
