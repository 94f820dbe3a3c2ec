"""End-to-end tests for the corpus pipeline, with a synthetic document injected for each stage."""

import hashlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from adgauge.llm.secret_scan import REDACTION_PLACEHOLDER
from adgauge.llm.subwords import get_tokenizer_path
from adgauge.llm.tables import DOCUMENTS, LABELS
from tests.builders import make_df
from tests.llm import corpus

# The credential and the insults appended to one text are synthetic test data.
SECRET = hashlib.sha1(b"planted").hexdigest()
CLEAN, WITH_MENU, LEAKING, ORIGINAL, RUDE = (
    corpus.prose(120, seed) for seed in range(10, 15)
)
INJECTED_DOCUMENTS = {
    -1: (CLEAN, CLEAN),
    -2: (f"Home | Shop | Help\n{WITH_MENU}", WITH_MENU),
    -3: (" | ".join(corpus.generate_words(50, seed=15)), None),
    -4: (f"{RUDE} Stupid clown. Worthless idiot. Pathetic loser. Moron.", None),
    -5: (f"{ORIGINAL} The end.", None),
    -6: (ORIGINAL, None),
    -7: (ORIGINAL, ORIGINAL),
    -8: (
        f'{LEAKING} token = "{SECRET}"',
        f'{LEAKING} token = "{REDACTION_PLACEHOLDER}"',
    ),
    -9: (None, None),
}


def test_packed_sequences_reflect_every_stage(spark, sample_dir, tmp_path, monkeypatch):
    rows = [
        (doc_id, text, "en", "web", 0)
        for doc_id, (text, _) in INJECTED_DOCUMENTS.items()
    ]
    docs = DOCUMENTS.read(spark, sample_dir).union(
        make_df(spark, rows, DOCUMENTS.schema)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    LABELS.read(spark, sample_dir).write.parquet(f"{tmp_path}/labels.parquet")

    def with_schema_check(stage):
        def wrapper(session, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            return stage(session, input_df, data_dir)

        return wrapper

    stages = [
        (name, with_schema_check(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode
    texts = {
        p.doc_id: decode(np.frombuffer(p.ids, "<u4")[:-1])
        for p in pieces
        if p.doc_id < 0
    }
    assert texts == {
        doc_id: text for doc_id, (_, text) in INJECTED_DOCUMENTS.items() if text
    }
    assert len({piece.doc_id for piece in pieces}) > 0.6 * docs.count()


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir):
    conflicting_columns = ("kept", "predicted", "cleaned_text", "redacted_text", "ids")
    docs = corpus.make_edge_case_documents(spark, *conflicting_columns)
    expected_row_counts = {"quality_rules": 3, "near_duplicates": 4}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sample_dir)
        assert len(result.collect()) == expected_row_counts.get(name, 5)
        assert name == "packing" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert stage(spark, corpus.documents(spark, []), sample_dir).collect() == []
