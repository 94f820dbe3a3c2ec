"""Synthetic labelled findings to bootstrap the secret classifier until a team has enough labels.

Values are generated by rule from hashes of row ids. None of them is a real credential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    expr,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    reverse,
    sha2,
    substring,
    translate,
    trim,
    unhex,
    upper,
    when,
)

from adgauge.llm import secret_scan as scan

_NUM_PARTITIONS = 4


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Generate `FINDINGS_SCHEMA` rows that combine each candidate type with each context type.

    A key with a known prefix is a secret in any context. Other random strings are secrets unless
    they follow a keyword such as "checksum". Hexadecimal and short values are secrets only after a
    credential keyword. Words and numbers are never secrets, nor is any candidate whose path and
    context both mark it as an example.
    """
    random_base64 = base64(
        unhex(substring(sha2(col("id").cast("string"), 512), 1, 108))
    )
    alphanumeric = translate(random_base64, "+/", "")
    hexadecimal = sha2(col("id").cast("string"), 256)
    lowercase = lower(regexp_replace(random_base64, "[^A-Za-z]", ""))
    words = array(*(_random_choice(f"word {i}", scan.COMMON_WORDS) for i in range(5)))
    phrase = array_join(F.slice(words, 1, 2 + _random_int("words", 4)), " ")
    key_body = _random_upper(_random_truncate(alphanumeric, 16, 40))
    candidates = {
        "prefixed": concat(_random_choice("prefix", scan.KEY_PREFIXES), key_body),
        "random": _random_truncate(
            _random_choice("alphabet", [random_base64, alphanumeric]), 24, 64
        ),
        "hexadecimal": _random_upper(
            left(hexadecimal, _random_choice("digits", [24, 32, 40, 64]))
        ),
        "short": concat(
            _random_truncate(alphanumeric, 9, 14),
            _random_choice("mark", ["", "!", "#7", "$"]),
        ),
        "number": _random_truncate(regexp_replace(hexadecimal, "[a-f]", ""), 8, 24),
        "word": _random_choice(
            "case",
            [f(_random_truncate(lowercase, 8, 36)) for f in (lower, initcap, upper)],
        ),
        "name": _random_upper(
            replace(phrase, lit(" "), _random_choice("joint", list("_-/")))
        ),
        "camel case": replace(initcap(phrase), lit(" ")),
    }
    filler = concat(_random_truncate(reverse(lowercase), 2, 12), lit(" "))
    assignment = _random_choice(
        "assignment", [' = "', "=", ": ", '": "', " ", " is ", "='"]
    )
    contexts = {
        "credential": concat(
            filler, _random_choice("credential", scan.CREDENTIAL_WORDS), assignment
        ),
        "harmless": concat(
            filler, _random_choice("harmless", scan.NON_SECRET_WORDS), assignment
        ),
        "setting": concat(trim(filler), assignment),
        "prose": filler,
    }
    df = spark.range(0, num_rows, numPartitions=_NUM_PARTITIONS).withColumns(
        {
            "kind": _random_choice("kind", list(candidates)),
            "setting": _random_choice("setting", list(contexts)),
            "called_sample": _random_int("called sample", 4) == 0,
            "among_samples": _random_int("among samples", 4) == 0,
        }
    )
    trailing_text = when(
        col("called_sample"), _random_choice("remark", scan.SAMPLE_WORDS)
    ).otherwise(filler)
    folder = when(
        col("among_samples"), _random_choice("folder", scan.SAMPLE_FOLDERS)
    ).otherwise("src")
    return df.select(
        _case_when("kind", candidates).alias("candidate"),
        _case_when("setting", contexts).alias("before"),
        concat(lit(" "), trailing_text).alias("after"),
        concat(folder, lit("/"), trim(filler)).alias("path"),
        expr(
            "NOT (called_sample AND among_samples) AND (kind = 'prefixed'"
            " OR kind = 'random' AND setting != 'harmless'"
            " OR kind IN ('hexadecimal', 'short') AND setting = 'credential') AS is_secret"
        ),
    )


def _random_int(salt: str, upper_bound: int) -> Column:
    return pmod(F.hash("id", lit(salt)), lit(upper_bound))


def _random_choice(salt: str, choices: list | tuple) -> Column:
    return array(*map(lit, choices))[_random_int(salt, len(choices))]


def _case_when(column: str, cases: dict[str, Column]) -> Column:
    return coalesce(*(when(col(column) == key, value) for key, value in cases.items()))


def _random_truncate(text: Column, min_length: int, max_length: int) -> Column:
    return left(
        text,
        min_length + _random_int(f"up to {max_length}", max_length - min_length + 1),
    )


def _random_upper(text: Column) -> Column:
    return when(_random_int("upper", 4) == 0, upper(text)).otherwise(text)
