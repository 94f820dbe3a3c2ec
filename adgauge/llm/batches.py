"""Helpers for running NumPy kernels on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adgauge.llm.expressions import (
    make_temp_column_name,
    with_column_evaluated_once,
    with_struct_fields,
)
from adgauge.llm.ragged import iter_bounded_ranges, lengths_to_offsets
from adgauge.storage.files import Folder
from adgauge.storage.workspace import new_scratch_path

# Target size of a kernel's input batch, in text bytes or list elements. Spark's own batches are
# bounded by row count. A single row that exceeds this size is never split.
BATCH_SIZE = 4_000_000

_PACKAGE_DIR = Path(__file__).parents[1]
_PACKAGE_ZIP_NAME = f"{_PACKAGE_DIR.name}.zip"


def with_arrow_columns(
    df: DataFrame, schema: str, kernel: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `kernel` to Arrow arrays of `inputs`.

    Only the input columns are sent to Python. The kernel is broadcast, so any lazily initialized
    state is reused for the lifetime of the worker.
    """
    ship_package(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)
    result_type = StructType.fromDDL(schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for arrays in _iter_bounded_slices(batch.flatten()):
                yield _to_record_batch(
                    broadcast_kernel.value(*arrays), result_type
                ).to_struct_array()

    aliased_inputs = (column.alias(f"input_{i}") for i, column in enumerate(inputs))
    temp_col = make_temp_column_name(df)
    input_df = with_column_evaluated_once(df, temp_col, struct(*aliased_inputs))
    return with_struct_fields(
        input_df, arrow_udf(apply_kernel, result_type)(temp_col)
    ).drop(temp_col)


def map_arrow_batches(
    df: DataFrame, schema: str, kernel: Callable[[Iterator[list]], Iterator[Sequence]]
) -> DataFrame:
    """Apply `kernel` to each partition, passed as an iterator of columnar batches."""
    ship_package(df.sparkSession)
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(kernel)
    result_type = StructType.fromDDL(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            arrays
            for batch in batches
            for arrays in _iter_bounded_slices(batch.columns)
        )
        for columns in broadcast_kernel.value(slices):
            yield _to_record_batch(columns, result_type)

    return df.mapInArrow(apply_kernel, result_type)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, in case it is installed only on the driver."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(f"/{_PACKAGE_ZIP_NAME}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    staging_dir = new_scratch_path(spark, "code")
    Folder(spark, staging_dir).write_file(_PACKAGE_ZIP_NAME, buffer.getvalue())
    sc.addPyFile(f"{staging_dir}/{_PACKAGE_ZIP_NAME}")


def _iter_bounded_slices(arrays: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield aligned slices, sized to about `BATCH_SIZE` bytes or elements of the first array."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(arrays[0].type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(arrays[0]).fill_null(0).to_numpy())
    for start, end in iter_bounded_ranges(offsets, BATCH_SIZE):
        yield [array[start:end] for array in arrays]


def _to_record_batch(columns: Sequence, result_type: StructType) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=to_arrow_schema(result_type))
