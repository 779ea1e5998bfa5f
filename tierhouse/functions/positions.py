"""Position-based salting to distribute duplicate rows across tasks."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deterministic_salt(df: DataFrame) -> Column:
    """Return a non-negative salt derived from a row's position rather than its values.

    Unlike a random salt, it is stable across task retries, so rows cannot be duplicated or lost.
    The salt is the partition ID plus, for Parquet sources, the row index within the file.
    The index matters because duplicates compress so well that one file can hold a very large number of them.
    """
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        return F.spark_partition_id()
    return F.spark_partition_id() + F.coalesce(row_index, F.lit(0))
