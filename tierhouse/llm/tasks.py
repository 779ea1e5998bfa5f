"""Run NumPy code inside Spark tasks on chunks of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tierhouse.sources.folders import Folder
from tierhouse.sources.scratch import generate_unique_suffix, get_checkpoint_dir

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 1024**2

# Size of the Arrow batches Spark sends to a worker. An executor holds several off-heap copies of each batch.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 1024**2

Columns = Mapping[str, np.ndarray | pa.Array | list]

_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_name = f"{package_dir.name}-{generate_unique_suffix()}.zip"
    spark.sparkContext.addPyFile(
        Folder(spark, get_checkpoint_dir(spark)).create_file(
            archive_name, zip_buffer.getvalue()
        )
    )
    _contexts_with_library.add(spark.sparkContext)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size if the session has not configured one."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def vectorized_column(
    spark: SparkSession, func: Callable[..., Columns], schema: str, *input_cols: Column
) -> Column:
    """Build a struct column by running `func` as a vectorized UDF, with one Arrow array per input column.

    If the first input is string or binary, each call receives about `CHUNK_BYTES` of it. Values are never split.
    """
    _prepare_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        outputs = [
            func(*(values[start:end] for values in arrays))
            for start, end in _chunk_ranges(arrays[0])
        ]
        result = pa.concat_arrays(
            [
                _to_record_batch(output, arrow_type).to_struct_array()
                for output in outputs
            ]
        )
        _release_memory()
        return result

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_chunks, spark_schema).asNondeterministic()(*input_cols)


def map_chunks(
    df: DataFrame,
    chunk_column: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of `df` that each hold about `chunk_bytes` of data in `chunk_column`."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch[start:end]
            for batch in batches
            for start, end in _chunk_ranges(batch[chunk_column], chunk_bytes)
        )

    return _map_arrow_batches(df, split_batches, func, schema)


def map_groups(
    df: DataFrame,
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, keyed by the bigint column `group`.

    One call can receive thousands of small groups, each sorted by `order_by`. The caller must first split
    any group that is too large for a single task.
    """
    return _map_arrow_batches(
        df.repartition("group").sortWithinPartitions("group", *order_by),
        _rebatch_by_group,
        func,
        schema,
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size, excluding the last element, is at most `limit`."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [0, *(np.flatnonzero(np.diff(starts // limit)) + 1).tolist(), len(sizes)]
    )


def _chunk_ranges(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterable[tuple[int, int]]:
    if values.type not in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
    ):
        return [(0, len(values))]
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), chunk_bytes)


def _map_arrow_batches(
    df: DataFrame, rebatch: Callable, func: Callable, schema: str
) -> DataFrame:
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batch for batch in batches if len(batch)):
            for result in func(chunk):
                yield _to_record_batch(result, arrow_type)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers outlive tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align batches to group boundaries by buffering each batch's last group until it is complete."""
    buffered, buffered_group = [], None
    for batch in batches:
        groups = batch["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if groups[-1] != buffered_group and (buffered or last_group_start):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_group = groups[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _to_record_batch(columns: Columns, struct_type: pa.StructType) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in struct_type
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(struct_type))
