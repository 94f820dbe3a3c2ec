"""Small test corpora and shared assertions. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adgauge.llm.tables import DOCUMENTS
from tests.builders import make_df

SYLLABLES = "ba ko mi tu re sa lo ne vi da pe gu".split()
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate `count` words of text, with eight words per sentence and five sentences per line."""
    separators = {0: ".\n", 8: ". ", 16: ". ", 24: ". ", 32: ". "}
    words = generate_words(count, seed)
    text = "".join(
        word + separators.get(i % 40, " ") for i, word in enumerate(words, 1)
    )
    return text.strip(". \n") + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  two  Words\n\n",
    "ÉCOLE école İstanbul Straße 中文没有空格。 😀😀 é \x00 nul",
    "no break   em 　　x \u0085 \x1c it's they'll ▁mark <|endoftext|> <s> 12 345",
    "same " * 50,
    "same " * 50,
    "x" * 20_000,
    prose(40_000, seed=1),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS.schema)


def make_edge_case_documents(spark: SparkSession, *conflicting_cols: str) -> DataFrame:
    """Build five documents, including two duplicates, one with a null ID and one entirely null.

    Extra columns, including `conflicting_cols`, test for name collisions with output columns.
    """
    duplicate_row = (1, prose(30, seed=2), None, None, None)
    unique_row = (2, prose(30, seed=3), "en", "web", 0)
    null_id_row = (None, "No id.", "", "", 6)
    rows = [duplicate_row, duplicate_row, unique_row, null_id_row, (None,) * 5]
    extra_cols = {
        name: lit("extra")
        for name in ("my.note", "key", "value", "_work", *conflicting_cols)
    }
    return make_df(spark, rows, DOCUMENTS.schema).withColumns(extra_cols)


def assert_rows_and_extras_pass_through(df: DataFrame) -> None:
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert sorted((row.doc_id for row in rows), key=str) == [1, 1, 2, None, None]
    assert {
        row[name] for row in rows for name in ("my.note", "key", "value", "_work")
    } == {"extra"}
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second


def collect_by_doc_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = reference_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_udf_or_shuffle(df: DataFrame) -> None:
    assert not re.search("Python|Arrow|Pandas|UDF|Exchange", executed_plan(df))
