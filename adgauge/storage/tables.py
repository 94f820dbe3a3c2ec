"""Table writers for full writes and for incremental writes in numbered, idempotent steps.

Spark retries interrupted micro-batches, and schedulers retry failed loads. Writing the same step
number twice therefore has the same effect as writing it once. Each table supports a single
writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from adgauge.storage.files import Folder

RETAINED_VERSIONS = 3
_COMMIT_MARKER = "_commit.json"
_PUBLISH_MARKER = "_published.json"


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not already exist, and return the stored table."""
    df.write.parquet(path)
    return _read_back(df, path)


def replace_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as table `name`, overwriting a previous run's output, and return the stored table."""
    path = _claim_table_path(df.sparkSession, output_dir, name)
    _overwrite(df, path, partition_by)
    return _read_back(df, path)


def replace_text_file(lines: DataFrame, output_dir: str, name: str) -> None:
    """Write a text column as a single file in directory `name`, overwriting a previous run's output.

    Uses `repartition` so that only the write runs in a single task. `coalesce` would collapse the
    upstream computation into that task too.
    """
    _overwrite(
        lines.repartition(1),
        _claim_table_path(lines.sparkSession, output_dir, name),
        file_format="text",
    )


def _claim_table_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Mark a table path as safe to overwrite and return it. Raise if it exists without a marker."""
    directory = Folder(spark, output_dir)
    marker = f"_{name}.table.json"
    path = f"{output_dir}/{name}"
    if not directory.holds(marker):
        if directory.holds(name):
            raise FileExistsError(
                f"{path} was not written by this job and will not be replaced"
            )
        directory.write_note(marker, {})
    return path


def _read_back(df: DataFrame, path: str) -> DataFrame:
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(quoted_columns)


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.save(path, file_format, "overwrite", list(partition_by) or None)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_by
    )


@dataclass
class _Table:
    """Base class for a table with a path and an explicit schema. Reads as empty until first written."""

    spark: SparkSession
    path: str
    schema: str

    file_format: ClassVar[str] = "parquet"

    def __post_init__(self) -> None:
        self._columns = StructType.fromDDL(self.schema).fieldNames()
        self._folder = Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._scan(self.path) if self._folder.exists() else self._empty()

    def _scan(self, path: str | list[str]) -> DataFrame:
        return self.spark.read.load(path, self.file_format, self.schema).selectExpr(
            self._columns
        )

    def _empty(self) -> DataFrame:
        # LIMIT 0 lets the optimizer treat this as an empty relation and prune the whole branch.
        empty_df = self.spark.sql(
            f"SELECT CAST(NULL AS struct<{self.schema}>) AS row LIMIT 0"
        )
        return empty_df.select("row.*")


@dataclass
class AppendTable(_Table):
    """An append-only table with one `batch=N` partition per step.

    If `starts_over` is set, step 0 overwrites all data from previous runs.
    """

    starts_over: bool = False

    def append(self, df: DataFrame, step: int) -> DataFrame:
        """Write a step's rows, overwriting any previous attempt, and return the stored rows."""
        partition = f"batch={step}"
        df = df.selectExpr(self._columns)
        if self.starts_over and step == 0:
            batch_df = df.withColumn("batch", lit(step))
            _overwrite(batch_df, self.path, ["batch"], self.file_format)
        else:
            _overwrite(df, f"{self.path}/{partition}", file_format=self.file_format)
        return (
            self._scan(f"{self.path}/{partition}")
            if self._folder.holds(partition)
            else self._empty()
        )


class AppendTextTable(AppendTable):
    """An `AppendTable` with a single string column, stored as plain text."""

    file_format = "text"


@dataclass
class DatePartitionedAppendTable(_Table):
    """A date-partitioned table in which each step adds a `batch=N` subpartition to its dates."""

    date_column: str

    def append(self, df: DataFrame, step: int) -> None:
        """Write a step's rows, overwriting any previous attempt for the same dates."""
        batch_df = df.selectExpr(*self._columns, f"{step} AS batch")
        _overwrite_partitions(batch_df, self.path, [self.date_column, "batch"])


class VersionedTable(_Table):
    """A table in which each step writes a full snapshot to a `version=N` directory.

    A version becomes visible and immutable once its commit marker exists, so readers never see a
    partial write. Versions older than the latest `RETAINED_VERSIONS` are deleted, including across
    job restarts within a process. Versions created by a previous process are kept as history.
    """

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the highest committed version, considering only those below `before` if given."""
        for version in self._versions():
            if (before is None or version < before) and self._is_committed(version):
                return version
        return None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding step `before` if given."""
        version = self.latest_version(before)
        return (
            self._empty()
            if version is None
            else self._scan(f"{self.path}/version={version}")
        )

    def note(self) -> dict:
        """Return the commit metadata of the latest version."""
        return self._note_of(self.latest_version())

    def next_version(self) -> int:
        """Return the next version number, for writers without a streaming batch ID."""
        version = self.latest_version()
        return 0 if version is None else version + 1

    def commit(
        self, df: DataFrame, version: int, metadata: dict | None = None
    ) -> DataFrame:
        """Write and commit a version unless it is already committed, and return its rows."""
        version_dir = f"version={version}"
        if not self._is_committed(version):
            self._folder.make_subfolder(version_dir)
            _overwrite(df.selectExpr(self._columns), f"{self.path}/{version_dir}")
            self._folder.write_note(f"{version_dir}/{_COMMIT_MARKER}", metadata or {})
        for expired_version in self._superseded():
            self._folder.discard_own(f"version={expired_version}")
        return self._scan(f"{self.path}/{version_dir}")

    def _superseded(self) -> list[int]:
        return self._versions()[RETAINED_VERSIONS:]

    def _note_of(self, version: int | None) -> dict:
        if version is None:
            return {}
        return self._folder.read_note(f"version={version}/{_COMMIT_MARKER}")

    def _versions(self) -> list[int]:
        version_dirs = [
            name for name in self._folder.names() if name.startswith("version=")
        ]
        return sorted(
            (int(name.removeprefix("version=")) for name in version_dirs), reverse=True
        )

    def _is_committed(self, version: int) -> bool:
        return self._folder.holds(f"version={version}/{_COMMIT_MARKER}")


@dataclass
class MergeOnReadTable(VersionedTable):
    """A table in which each step writes only its changed rows, tagged with a `step` column.

    Reads return the latest row per key, ordered by `step` and then `order`. Small versions are
    compacted into a later one once their combined size reaches a quarter of the preceding version.
    This keeps both the number of versions per read and the number of rewrites per row logarithmic.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()

    def __post_init__(self) -> None:
        self.schema += ", step bigint"
        super().__post_init__()

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, considering only steps preceding `before` if given.

        `among` holds a subset of the key columns and filters rows by semi join before deduplication.
        """
        paths = [
            f"{self.path}/version={version}" for version in self._in_effect(before)
        ]
        df = self._scan(paths) if paths else self._empty()
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi")
        return self._newest(df).drop("step")

    def commit(
        self, df: DataFrame, version: int, metadata: dict | None = None
    ) -> DataFrame:
        """Commit a step's changed rows unless already committed, and return the stored changes."""
        base_versions = self._in_effect(version)
        num_retained = len(base_versions) - self._ripe_for_folding(base_versions)
        df = df.withColumn("step", lit(version).cast("bigint")).select(self._columns)
        if paths_to_compact := [
            f"{self.path}/version={v}" for v in base_versions[num_retained:]
        ]:
            df = df.unionByName(self._newest(self._scan(paths_to_compact)))
        committed_df = super().commit(
            df, version, {**(metadata or {}), "builds_on": base_versions[:num_retained]}
        )
        return committed_df.filter(col("step") == version).drop("step")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self.keys]
        latest_row = max_by(struct(*value_columns), struct("step", *self.order)).alias(
            "newest"
        )
        return (
            df.groupBy(*self.keys)
            .agg(latest_row)
            .select(*self.keys, "newest.*")[self._columns]
        )

    def _in_effect(self, before: int | None) -> list[int]:
        version = self.latest_version(before)
        return (
            [] if version is None else [*self._note_of(version)["builds_on"], version]
        )

    def _ripe_for_folding(self, versions: list[int]) -> int:
        sizes = [
            self._folder.size(f"version={version}") for version in reversed(versions)
        ]
        num_to_compact = 1
        while (
            num_to_compact < len(sizes)
            and 4 * sum(sizes[:num_to_compact]) >= sizes[num_to_compact]
        ):
            num_to_compact += 1
        return num_to_compact if num_to_compact > 1 else 0

    def _superseded(self) -> list[int]:
        # The latest step may still be retried, so also retain the versions that it would read.
        required_versions = {
            *self._in_effect(None),
            *self._in_effect(self.latest_version()),
        }
        return [
            version for version in self._versions() if version not in required_versions
        ]


@dataclass
class UpsertTable(_Table):
    """A date-partitioned table in which each step rewrites only the affected partitions.

    The merged partitions are first committed under `_staged` and then published to the table.
    A step interrupted in between is recovered from the staged rows and is never merged twice.
    """

    date_column: str

    def __post_init__(self) -> None:
        super().__post_init__()
        self._staged = VersionedTable(self.spark, f"{self.path}/_staged", self.schema)

    def note(self) -> dict:
        """Return the commit metadata of the latest step."""
        return self._staged.note()

    def next_step(self) -> int:
        """Return the next step number, for writers without a streaming batch ID."""
        return self._staged.next_version()

    def upsert(
        self,
        changes_df: DataFrame,
        step: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        metadata: dict | None = None,
    ) -> DataFrame:
        """Overwrite the date partitions in `changes_df` with `merge_fn(existing_df, changes_df)`.

        `existing_df` holds the stored rows of those partitions. Returns their new rows.
        `changes_df` is evaluated twice.
        """
        self.finish()
        affected_dates = [
            row[0] for row in changes_df.select(self.date_column).distinct().collect()
        ]
        if not affected_dates:
            return self._empty()
        existing_df = self.read().filter(col(self.date_column).isin(affected_dates))
        merged_df = merge_fn(existing_df, changes_df).hint(
            "rebalance", self.date_column
        )
        staged_df = self._staged.commit(merged_df, step, metadata)
        self.finish()
        return staged_df

    def finish(self) -> None:
        """Publish the latest staged step unless it is already published."""
        step = self._staged.latest_version()
        publish_marker = f"_staged/version={step}/{_PUBLISH_MARKER}"
        if step is None or self._folder.holds(publish_marker):
            return
        _overwrite_partitions(self._staged.read(), self.path, [self.date_column])
        self._folder.write_note(publish_marker, {})
