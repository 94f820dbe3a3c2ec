"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import timeit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, lit, regexp_count, regexp_replace

from adgauge.llm.secret_scan import (
    FINDINGS_SCHEMA,
    REDACTION_PLACEHOLDER,
    SecretForest,
    scan_secrets,
    train_secret_forest,
)
from adgauge.llm.starter_findings import generate_synthetic_findings
from adgauge.llm.tables import DOCUMENTS
from adgauge.storage.workspace import materialize
from tests.builders import make_df
from tests.llm import corpus

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7Zk2LmP9xTv4RbW8nYc1HdJ6sFg3AeU"
SECRETS = {
    'Déjà 😀 token = "{}" here.': HEX_TOKEN,
    "Authorization: Bearer {}": ALPHANUMERIC_TOKEN,
    "use {} to log in": f"ghp_{ALPHANUMERIC_TOKEN}",
    "DB_PASSWORD={}\nnext line": "x9!Tq2#vLp7",
    '{{"apiKey": "{}"}}': HEX_TOKEN[:32],
}
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN} today",
    f'checksum = "{ALPHANUMERIC_TOKEN}"',
    "Donaudampfschifffahrtsgesellschaft and internationalization",
    'token = "your-access-token-here"',
    "call DefaultConnectionFactoryManager twice",
    "order 4024007155556666 has shipped",
]
REFERENCE_CANDIDATE_PATTERN = (
    r"""(?<=[=:] ?["']|=)[^\s"'&;,=]{8,}+={0,2}"""
    r"""|(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![\w"'=]))?"""
)
ACCEPT_ALL_FOREST = SecretForest(("1",))


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


def test_secrets_are_located_and_redacted(spark, forest):
    texts = [template.format(secret) for template, secret in SECRETS.items()]
    rows = corpus.collect_by_doc_id(
        scan_secrets(corpus.documents(spark, texts), forest)
    )
    for (template, secret), row in zip(SECRETS.items(), rows, strict=True):
        assert [
            row.text[finding.start :][: finding.length] for finding in row.findings
        ] == [secret]
        assert row.redacted_text == template.format(REDACTION_PLACEHOLDER)


def test_non_secrets_and_edge_case_texts_are_not_redacted(spark, forest):
    rows = corpus.collect_by_doc_id(
        scan_secrets(
            corpus.documents(spark, NON_SECRET_TEXTS + corpus.EDGE_CASE_TEXTS), forest
        )
    )
    assert all(row.n_candidates for row in rows[: len(NON_SECRET_TEXTS)])
    assert [(row.findings, row.redacted_text) for row in rows] == [
        ([], row.text) for row in rows
    ]


def test_path_and_context_suppress_example_credentials(spark, forest):
    text = f'secret = "{ALPHANUMERIC_TOKEN}"  # dummy'
    rows = [(doc_id, text, path) for doc_id, path in enumerate(["app/a", "tests/a"])]
    docs = make_df(spark, rows, "doc_id int, text string, file string")
    scanned_df = scan_secrets(docs, forest, path_column="file")
    assert [len(row.findings) for row in corpus.collect_by_doc_id(scanned_df)] == [1, 0]


def test_finds_all_secrets_in_long_text(spark, forest):
    line = f'commit {HEX_TOKEN} sets\ntoken = "{HEX_TOKEN}"\n'
    (row,) = scan_secrets(corpus.documents(spark, [line * 3000]), forest).collect()
    expected_starts = range(line.rindex(HEX_TOKEN), len(row.text), len(line))
    assert [finding.start for finding in row.findings] == list(expected_starts)
    assert (
        row.redacted_text.count(HEX_TOKEN)
        == row.redacted_text.count(REDACTION_PLACEHOLDER)
        == 3000
    )


def test_forest_generalizes_to_held_out_findings(spark, forest):
    held_out_df = materialize(
        generate_synthetic_findings(spark, 9000).subtract(
            generate_synthetic_findings(spark)
        )
    )
    docs = held_out_df.withColumn("text", concat("before", "candidate", "after"))
    rows = scan_secrets(docs, forest, "path").filter("n_candidates = 1").collect()
    assert (
        sum(bool(row.findings) == row.is_secret for row in rows)
        > 0.97 * len(rows)
        > 600
    )


def test_custom_training_labels_determine_predictions(spark):
    rows = [
        *[
            (HEX_TOKEN, "commit ", None, None, True),
            (HEX_TOKEN, "token ", "", "", False),
        ]
        * 20,
        (None,) * 5,
    ]
    docs = corpus.documents(spark, [f"commit {HEX_TOKEN}", f"token {HEX_TOKEN}"])
    for findings, expected in ((rows, [1, 0]), (rows[1:2], [0, 0]), ([], [1, 1])):
        scanned_df = scan_secrets(
            docs, train_secret_forest(make_df(spark, findings, FINDINGS_SCHEMA))
        )
        assert [
            len(row.findings) for row in corpus.collect_by_doc_id(scanned_df)
        ] == expected


def test_handles_edge_case_rows_and_avoids_udf_or_shuffle(spark, forest, sample_dir):
    docs = corpus.make_edge_case_documents(
        spark, "findings", "f", "features", "redacted_text"
    )
    corpus.assert_rows_and_extras_pass_through(scan_secrets(docs, forest))
    corpus.assert_no_udf_or_shuffle(
        scan_secrets(DOCUMENTS.read(spark, sample_dir), forest)
    )


def test_candidates_match_reference_regex(spark):
    fragments = [
        *"==::  \"'&;,\n_+/-é😀",
        "aZ0",
        "abcdefg",
        "abcdefgh",
        ALPHANUMERIC_TOKEN[:15],
        ALPHANUMERIC_TOKEN[:16],
    ]
    texts = (
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(3000)
    )
    scanned_df = scan_secrets(corpus.documents(spark, texts), ACCEPT_ALL_FOREST)
    expected_text = regexp_replace(
        "text", REFERENCE_CANDIDATE_PATTERN, REDACTION_PLACEHOLDER
    )
    rows = scanned_df.withColumn("plain", expected_text).collect()
    assert [row.redacted_text for row in rows] == [row.plain for row in rows]
    assert 500 < sum(row.n_candidates > 0 for row in rows) < 2500


def test_scanning_prose_is_faster_than_reference_regex(spark):
    def measure_seconds(df, count_col):
        return min(
            timeit.repeat(
                lambda: df.select(F.sum(count_col)).first(), number=1, repeat=3
            )
        )

    single_doc_df = corpus.documents(spark, [corpus.prose(2000, seed=5)])
    docs = materialize(
        spark.range(3000, numPartitions=4).crossJoin(broadcast(single_doc_df))
    )
    baseline_seconds = measure_seconds(
        docs, regexp_count("text", lit(REFERENCE_CANDIDATE_PATTERN))
    )
    assert (
        measure_seconds(scan_secrets(docs, ACCEPT_ALL_FOREST), "n_candidates")
        < baseline_seconds
    )
