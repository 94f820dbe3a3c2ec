"""Column expressions for words and shingles, and helpers that prevent repeated evaluation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that avoids collisions by being longer than all others."""
    return "_" * max(map(len, df.columns)) + "work"


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated once per row.

    The `explode` generator stops the optimizer from inlining the expression into later operators.
    """
    return df.withColumn(name, explode(array(value)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = make_temp_column_name(df)
    struct_df = with_column_evaluated_once(df, temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.fieldNames()
    return struct_df.withColumns(
        {name: struct_df[temp_col][name] for name in field_names}
    ).drop(temp_col)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lowercase_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return words(translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))


def windows(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `width` elements in an array bound by `bind_once`.

    An array shorter than `width` yields one window, padded with nulls.
    """
    starts = sequence(lit(0), greatest(size(items) - width, lit(0)))
    return transform(
        starts, lambda start: combine(*(get(items, start + i) for i in range(width)))
    )


def count_differing_fields(left: Column, right: Column, bits: int) -> Column:
    """Count the `bits`-wide fields that differ between two bit-packed longs."""
    diff = folded = left.bitwiseXOR(right)
    for shift in range(1, bits):
        folded = folded.bitwiseOR(shiftrightunsigned(diff, shift))
    low_bit_mask = sum(1 << offset for offset in range(0, 64, bits)) if bits > 1 else -1
    return bit_count(folded.bitwiseAND(lit(low_bit_mask).cast("bigint")))


def estimate_bbit_jaccard(match_rate: Column, bits: int) -> Column:
    """Estimate Jaccard similarity from the b-bit MinHash match rate (Li and König, 2010).

    Corrects for different MinHash values sharing their low bits with probability 1 / 2^bits.
    """
    collision_prob = 2.0**-bits
    estimate = (match_rate - collision_prob) / (1 - collision_prob)
    return bind_once(estimate, lambda value: when(value < 0, 0.0).otherwise(value))
