"""Raw tables of the retail chain, each stored as a Parquet file or folder named `<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, inferring the schema from its files.

    Batch reads avoid an explicit schema, because the Parquet reader would fill a missing column
    with nulls when the job should fail.
    """
    return spark.read.parquet(raw_path(data_dir, name))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows and a schema such as `id bigint, name string`.

    The rows are converted through Arrow and embedded in the query plan, so reading them needs no
    Python worker and Spark has accurate size statistics.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    columns = {name: [record[name] for record in records] for name in struct.names}
    return spark.createDataFrame(pa.table(columns), struct)
