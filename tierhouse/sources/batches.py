"""Partition rows into one folder per batch number in a single pass."""

from pyspark.sql import DataFrame, DataFrameWriter

from tierhouse.functions.names import column
from tierhouse.sources.folders import Folder

_BATCH_PARTITION_COL = "batch_folder"


def create_batch_writer(df: DataFrame, batch_column: str) -> DataFrameWriter:
    """Return a writer partitioned by a copy of `batch_column`, so the data files retain the original column."""
    return df.withColumn(_BATCH_PARTITION_COL, column(batch_column)).write.partitionBy(
        _BATCH_PARTITION_COL
    )


def list_batch_folders(output_dir: Folder) -> list[tuple[int, Folder]]:
    """List the batch partitions written to `output_dir` via `create_batch_writer`, in ascending order."""
    try:
        batches = sorted(
            int(name.partition("=")[2])
            for name in output_dir.matches(f"{_BATCH_PARTITION_COL}=*")
        )
    except ValueError as error:
        raise ValueError(
            "every row needs a batch number that is a whole number and not null"
        ) from error
    return [
        (batch, output_dir / f"{_BATCH_PARTITION_COL}={batch}") for batch in batches
    ]
