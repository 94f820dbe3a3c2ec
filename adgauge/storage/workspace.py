"""Shared scratch directory for intermediate results that must survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adgauge.storage.files import Folder
from adgauge.storage.tables import create_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables created by the innermost `releasing_intermediates` call, each mapped to the parent
# directory handle that is allowed to delete it.
_INTERMEDIATE_TABLES: ContextVar[dict[str, Folder]] = ContextVar("own_tables")


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{_unique_name(prefix)}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a subdirectory of the scratch directory, yield its path, and delete it on exit."""
    scratch_dir = get_scratch_dir(spark)
    subdir = _unique_name(prefix)
    parent = Folder(spark, scratch_dir)
    parent.make_subfolder(subdir)
    try:
        yield f"{scratch_dir}/{subdir}"
    finally:
        parent.discard_own(subdir)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the scratch directory once, so that all later reads see the same rows.

    Unlike a checkpoint, a Parquet table is compressed, supports column pruning, and gives the
    optimizer accurate size statistics for choosing broadcast joins.
    """
    scratch_dir = get_scratch_dir(df.sparkSession)
    subdir = _unique_name("table")
    parent = Folder(df.sparkSession, scratch_dir)
    parent.make_subfolder(subdir)
    _INTERMEDIATE_TABLES.get({})[subdir] = parent
    with _shuffle_cleanup_enabled(df.sparkSession):
        return create_table(df, f"{scratch_dir}/{subdir}/rows")


def releasing_intermediates(func: Callable) -> Callable:
    """Decorate a function to delete the tables it materializes, except those its result reads."""

    @functools.wraps(func)
    def wrapper(*args, **kwargs):
        outer_tables = _INTERMEDIATE_TABLES.get({})
        result = None
        token = _INTERMEDIATE_TABLES.set({})
        try:
            result = func(*args, **kwargs)
            return result
        finally:
            inner_tables = _INTERMEDIATE_TABLES.get()
            _INTERMEDIATE_TABLES.reset(token)
            _release_unused_tables(
                inner_tables, [result] if isinstance(result, DataFrame) else []
            )
            outer_tables.update(inner_tables)

    return wrapper


def release_intermediates_except(*retained_dfs: DataFrame) -> None:
    """Delete the current `releasing_intermediates` call's tables not read by `retained_dfs`."""
    _release_unused_tables(_INTERMEDIATE_TABLES.get(), retained_dfs)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _release_unused_tables(
    tables: dict[str, Folder], retained_dfs: Sequence[DataFrame]
) -> None:
    if not tables:
        return
    referenced = {
        part
        for df in retained_dfs
        for path in df.inputFiles()
        for part in path.split("/")
    }
    for name in tables.keys() - referenced:
        tables.pop(name).discard_own(name)


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="adgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
