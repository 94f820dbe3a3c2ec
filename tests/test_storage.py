"""Tests that table writes are idempotent, recover from interruptions and delete only files they own."""

import datetime
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from adgauge.models.audience_effects import adjusted_scores
from adgauge.storage.files import Folder
from adgauge.storage.tables import (
    AppendTable,
    MergeOnReadTable,
    UpsertTable,
    VersionedTable,
)
from adgauge.storage.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    releasing_intermediates,
    scratch_folder,
    get_scratch_dir,
)
from tests.builders import make_events_df, example_events, make_df, collect_sorted_rows
from tests.failures import fail_after_writes

MONDAY = datetime.date(2024, 3, 4)
TUESDAY = datetime.date(2024, 3, 5)


def test_retried_append_overwrites_previous_attempt(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.append(spark.range(1), 0)
    table.append(spark.range(5, 9), 1)
    table.append(spark.range(5, 6), 1)
    assert collect_sorted_rows(table.read()) == [(0,), (5,)]


def test_version_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", "id bigint")
    table.commit(spark.range(1), 0, {"load": "first"})
    assert fail_after_writes(1, lambda: table.commit(spark.range(2), 1))
    assert (table.read().count(), table.note(), table.next_version()) == (
        1,
        {"load": "first"},
        1,
    )
    table.commit(spark.range(3), 1)
    table.commit(spark.range(4), 1)
    assert (table.read().count(), table.read(before=1).count()) == (3, 1)


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, tmp_path_factory):
    other_writer_dir = tmp_path_factory.mktemp("other-process")
    VersionedTable(spark, str(other_writer_dir), "id bigint").commit(spark.range(1), 0)
    shutil.copytree(other_writer_dir, tmp_path, dirs_exist_ok=True)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 6):
        table.commit(spark.range(1), version)
    assert sorted(Folder(spark, str(tmp_path)).names()) == [
        f"version={n}" for n in (0, 3, 4, 5)
    ]


def test_merge_on_read_compacts_small_deltas_without_rewriting_base(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.commit(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    base_files = set(tmp_path.glob("version=0/*"))
    for version in range(1, 8):
        delta_df = make_df(spark, [(version % 3, version)], "id bigint, value bigint")
        assert fail_after_writes(
            1 + version % 2, lambda: table.commit(delta_df, version)
        )
        assert collect_sorted_rows(table.commit(delta_df, version)) == [
            (version % 3, version)
        ]
        assert len(list(tmp_path.glob("version=*"))) <= 4
    assert set(tmp_path.glob("version=0/*")) == base_files
    assert table.read().count() == 50_000
    assert collect_sorted_rows(table.read(among=spark.range(3))) == [
        (0, 6),
        (1, 7),
        (2, 5),
    ]
    assert collect_sorted_rows(table.read(before=7, among=spark.range(3))) == [
        (0, 6),
        (1, 4),
        (2, 5),
    ]


def test_call_releases_its_own_intermediates_unless_result_reads_them(spark):
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    input_df = materialize(spark.range(3))
    existing_tables = set(scratch_dir.names())

    @releasing_intermediates
    def double_ids_twice(df):
        return materialize(
            materialize(df.selectExpr("2 * id AS id")).selectExpr("2 * id AS id")
        )

    assert collect_sorted_rows(double_ids_twice(input_df)) == [(0,), (4,), (8,)]
    assert (
        len(set(scratch_dir.names()) - existing_tables) == 1 and input_df.count() == 3
    )


@pytest.mark.parametrize("sweeps", [2, 5])
def test_retained_table_count_does_not_grow_with_iterations(spark, sweeps):
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    existing_tables = set(scratch_dir.names())
    assert adjusted_scores(make_events_df(spark, example_events()), sweeps).count() == 3
    assert len(set(scratch_dir.names()) - existing_tables) == 2


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_upsert_is_idempotent_and_preserves_other_partitions(spark, tmp_path, writes):
    schema = "day date, n bigint"
    table = UpsertTable(spark, f"{tmp_path}/table", schema, "day")

    def upsert_counts(rows, batch_id):
        def merge(existing_df, updates_df):
            return (
                existing_df.unionByName(updates_df)
                .groupBy("day")
                .agg(F.sum("n").alias("n"))
            )

        table.upsert(make_df(spark, rows, schema), batch_id, merge)

    upsert_counts([(MONDAY, 1), (TUESDAY, 2)], 0)
    monday_files = set(tmp_path.glob(f"table/day={MONDAY}/*"))
    assert fail_after_writes(writes, lambda: upsert_counts([(TUESDAY, 10)], 1))
    upsert_counts([(TUESDAY, 10)], 1)
    assert collect_sorted_rows(spark.read.parquet(table.path), "day", "n") == [
        (MONDAY, 1),
        (TUESDAY, 12),
    ]
    assert set(tmp_path.glob(f"table/day={MONDAY}/*")) == monday_files


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    directory = Folder(spark, f"{tmp_path}/new")
    directory.write_note("_note.json", {"text": "café"})
    with pytest.raises(FileExistsError):
        directory.write_note("_note.json", {})
    assert directory.read_note("_note.json") == {"text": "café"}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_scratch_path(spark, "any")
    assert new_scratch_path(spark, "any") != new_scratch_path(spark, "any")


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "any") as path:
        spark.range(1).write.parquet(f"{path}/table")
    assert not Folder(spark, path).exists()
    assert Folder(spark, get_scratch_dir(spark)).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
