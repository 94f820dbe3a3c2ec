"""Detect and redact secrets with a broad regex and a random forest that filters false positives.

The forest is trained on labelled findings and compiled into a single SQL expression. The scan
therefore uses only row-level built-in functions, with no shuffle and no Python on the executors.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from adgauge.llm.expressions import (
    bind_once,
    text_or_empty,
    make_temp_column_name,
    with_column_evaluated_once,
    with_struct_fields,
)
from adgauge.storage.workspace import materialize, releasing_intermediates

# A labelled finding, with its left and right context and its source path.
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

# Avoid ranges: Java matches listed characters with one table lookup but tests ranges sequentially.
_KEY_CHAR_CLASS = f"[{ascii_letters}{digits}_+/-]"

# Matches the value of an assignment, or any long run of key characters. The conditions shared by
# both alternatives come first, so that most positions in a text are rejected by a single check.
CANDIDATE_PATTERN = (
    rf"(?<!{_KEY_CHAR_CLASS})(?=\S{{8}})"
    r"""(?:(?<=[=:] ?["']|=)[^\s"'&;,=]{8,}+={0,2}"""
    rf"""|{_KEY_CHAR_CLASS}{{16,}}+(?:={{1,2}}(?![\w"'=]))?)"""
)
REDACTION_PLACEHOLDER = "[SECRET]"

# Words that are common in identifiers and placeholders but not in random keys.
COMMON_WORDS = """
    access account admin api app application auth buffer cache change changeme client code config
    connection context controller data database default document dummy element error event example
    factory file handler here index insert internal key list local manager max message method model
    name object password path placeholder private project public redacted replace request response
    sample secret server service session settings size source string system test timeout token type
    update user util value version xxxx your
""".split()

# Key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Context keywords and path components that make a candidate more or less likely to be a secret.
CREDENTIAL_WORDS = (
    "apikey",
    "auth",
    "bearer",
    "credential",
    "key",
    "password",
    "secret",
    "token",
)
NON_SECRET_WORDS = (
    "base64",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "md5",
    "sha256",
)
SAMPLE_WORDS = ("dummy", "example", "fake", "placeholder", "sample")
SAMPLE_FOLDERS = ("docs", "examples", "fixtures", "test", "tests")

_CONTEXT_CHARS = 24


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions that map a feature struct `f` to 0 or 1."""

    trees: tuple[str, ...]

    def scores(self, features_column: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature struct in an array."""
        votes = " + ".join(self.trees)
        return expr(f"transform({features_column}, f -> ({votes}) / {len(self.trees)})")


@releasing_intermediates
def train_secret_forest(
    findings: DataFrame, num_trees: int = 25, max_depth: int = 9, seed: int = 0
) -> SecretForest:
    """Train the forest on all `FINDINGS_SCHEMA` rows that have a candidate and a label.

    Null context is treated as empty. With no training rows, the returned model classifies every
    candidate as a secret.
    """
    labelled_df = materialize(findings).filter(
        (F.length("candidate") > 0) & isnotnull("is_secret")
    )
    if labelled_df.isEmpty():
        return SecretForest(("1",))
    features = _extract_features(
        *map(text_or_empty, ("candidate", "before", "after", "path"))
    )
    features_df = labelled_df.select(
        inline(array(features)), col("is_secret").cast("int").alias("label")
    )
    feature_names = features_df.columns[:-1]
    train_df = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        materialize(features_df)
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    trees = classifier.fit(train_df).trees
    return SecretForest(
        tuple(
            _tree_to_sql(tree._call_java("rootNode"), feature_names) for tree in trees
        )
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `n_candidates`, the `findings` that score at least `threshold`, and `redacted_text`.

    Each finding has a zero-based `start` and a `length`, both in code points, and a `score`; it
    does not include the secret itself. Texts are scanned in full and rows are independent, so
    duplicates get identical results. A null text has no findings and stays null. A null path is
    treated as empty.
    """
    parts_column = f"{make_temp_column_name(docs)}_parts"
    scores_column = f"{make_temp_column_name(docs)}_scores"
    split_text = _split_at_candidates(text_or_empty())
    featurized = bind_once(
        split_text,
        lambda parts: _add_candidate_features(parts, text_or_empty(path_column)),
    )
    df = with_column_evaluated_once(docs, parts_column, featurized)
    df = with_column_evaluated_once(
        df, scores_column, forest.scores(f"{parts_column}.features")
    )
    return with_struct_fields(
        df, _build_scan_result(col(parts_column), col(scores_column), threshold)
    ).drop(parts_column, scores_column)


def _split_at_candidates(text: Column) -> Column:
    """Split a text into `candidates` and the `gaps` around them.

    A text with no candidates is scanned only once.
    """

    def with_gaps(candidates: Column) -> Column:
        unsplit = array(make_valid_utf8(text))
        gaps = when(size(candidates) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            unsplit
        )
        return struct(candidates.alias("candidates"), gaps.alias("gaps"))

    return bind_once(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), with_gaps)


def _add_candidate_features(parts: Column, path: Column) -> Column:
    gaps = parts["gaps"]
    features = transform(
        parts["candidates"],
        lambda candidate, i: _extract_features(candidate, gaps[i], gaps[i + 1], path),
    )
    return parts.withField("features", features)


def _extract_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    length = F.length(candidate)
    before = substring_index(F.right(before, lit(_CONTEXT_CHARS)), "\n", -1)
    after = substring_index(F.left(after, lit(_CONTEXT_CHARS)), "\n", 1)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(candidate, pattern, "")) / length

    def contains_any_word(text: Column, words: tuple[str, ...]) -> Column:
        camel_case_split = regexp_replace(text, "([a-z])([A-Z])", "$1 $2")
        return camel_case_split.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        )

    num_runs = regexp_count(candidate, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = {
        "length": length,
        "transitions": (num_runs - 1) / length,
        "digit_share": match_ratio("[0-9]"),
        "hex_share": match_ratio("[0-9a-fA-F-]"),
        "dictionary_share": match_ratio(
            f"(?i){'|'.join(sorted(COMMON_WORDS, key=len, reverse=True))}"
        ),
        "key_prefix": candidate.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        "sample_path": contains_any_word(path, SAMPLE_FOLDERS),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "credential_word": contains_any_word(before, CREDENTIAL_WORDS),
        "harmless_word": contains_any_word(before, NON_SECRET_WORDS),
        "sample_word": contains_any_word(concat_ws(" ", before, after), SAMPLE_WORDS),
    }
    return struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )


def _tree_to_sql(node, feature_names: list[str]) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return str(int(node.prediction()))
    split = node.split()
    left = _tree_to_sql(node.leftChild(), feature_names)
    right = _tree_to_sql(node.rightChild(), feature_names)
    return f"if(f.{feature_names[split.featureIndex()]} <= {split.threshold()}d, {left}, {right})"


def _build_scan_result(parts: Column, scores: Column, threshold: float) -> Column:
    candidates = parts["candidates"]
    gaps = parts["gaps"]

    def build_finding(end: Column, i: Column) -> Column:
        length = F.length(candidates[i])
        span_fields = (end - length).alias("start"), length.alias("length")
        return struct(*span_fields, scores[i].alias("score"))

    def append_candidate(gap: Column, i: Column) -> Column:
        replacement = when(
            get(scores, i) >= threshold, REDACTION_PLACEHOLDER
        ).otherwise(get(candidates, i))
        return concat_ws("", gap, replacement)

    chunk_lengths = transform(
        candidates, lambda candidate, i: F.length(gaps[i]) + F.length(candidate)
    )
    all_findings = transform(bind_once(chunk_lengths, _prefix_sums), build_finding)
    redacted = array_join(transform(gaps, append_candidate), "")
    return struct(
        size(candidates).cast("bigint").alias("n_candidates"),
        F.filter(all_findings, lambda finding: finding["score"] >= threshold).alias(
            "findings"
        ),
        when(isnotnull("text"), redacted).alias("redacted_text"),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling (a Hillis-Steele scan).

    Appending one running total at a time would copy the array for every element.
    """
    strides = lit([2**exponent for exponent in range(31)])
    return aggregate(
        F.filter(strides, lambda stride: stride < size(values)),
        values,
        lambda acc, stride: transform(
            acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0))
        ),
    )
