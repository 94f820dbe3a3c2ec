"""Hot key detection and salted joins for skewed data.

Large groups are split into slices. There are at most `SLICES_PER_PARTITION` slices per shuffle
partition regardless of row count, which bounds the data sampled, collected or broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MIN_SLICE_ROWS_KEY = "spark.adgauge.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


class SliceSample(NamedTuple):
    """A uniform sample in which `per_slice` rows represent one slice."""

    rows: DataFrame
    per_slice: int


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. Collisions only affect how groups are distributed."""
    return xxhash64(lit(0), *keys)


def sample_slices(df: DataFrame) -> SliceSample | None:
    """Sample `df` to detect large groups, or return None if all rows fit in one slice."""
    conf = df.sparkSession.conf
    max_slices = SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS)))
    row_count = df.count()
    if row_count <= min_slice_rows:
        return None
    slice_rows = max(min_slice_rows, math.ceil(row_count / max_slices))
    per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return SliceSample(df.sample(per_slice / slice_rows, seed=0), per_slice)


class HotKeys:
    """Values of `keys` with more than one slice of rows, detected once and reused across joins.

    Spark's AQE splits a skewed join only if both sides come directly from a shuffle. That excludes
    the most common case, in which rows are joined to an aggregate over the same key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hashes_by_salts: dict[int, list[int]] = defaultdict(list)
        if sample := sample_slices(df):
            counts = sample.rows.groupBy(group_hash(keys)).count()
            for key_hash, count in counts.filter(
                col("count") > sample.per_slice
            ).collect():
                num_salts = 2 ** math.ceil(math.log2(count / sample.per_slice))
                self._hashes_by_salts[num_salts].append(key_hash)

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner or left join on the keys, salting hot keys to spread them across tasks.

        Rows of `df` are salted by content hash, so they should be distinct. Matching rows of
        `other` are replicated for each salt value. `also_on` lists additional join keys.
        """
        keys = [*self._keys, *also_on]
        if not self._hashes_by_salts:
            return df.join(other, keys, how)
        salted_df = df.withColumn("_salt", self.salt())
        replicated_df = other.withColumn(
            "_salt", explode(sequence(lit(0), self._salts() - 1))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")

    def salt(self) -> Column:
        """Return the row's salt, derived from its content hash, or 0 if its key is not hot."""
        return pmod(F.hash("*"), self._salts())

    def _salts(self) -> Column:
        key_hash = group_hash(self._keys)
        tiers = self._hashes_by_salts.items()
        return coalesce(
            *(when(key_hash.isin(hashes), n) for n, hashes in tiers), lit(1)
        )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a single `HotKeys` join. `df` is read two extra times, so it should be cheap to scan."""
    return HotKeys(df, keys).join(df, other, how)
