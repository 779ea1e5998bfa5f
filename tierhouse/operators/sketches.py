"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns

# 2^14 HyperLogLog registers: at most 16 KB per sketch, nearly exact for small counts and with a
# standard error of 0.8% for large ones, so an error of 5% is six standard errors away.
DISTINCT_PRECISION = 14

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the total row count.
_FREQUENT_ERROR_FACTOR = 3.5

# Partial sketches are first merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Build a storable HyperLogLog `sketch` of the non-null ids in each group. Duplicate rows do not affect it."""
    partial_df = df.groupBy(*columns(keys), _merge_group()).agg(
        F.hll_sketch_agg(column(id_column), DISTINCT_PRECISION).alias("sketch")
    )
    return partial_df.groupBy(columns(keys)).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_from_sketches(sketches: Column) -> Column:
    """Return an aggregate expression that estimates the distinct count of the union of the sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def approx_distinct(
    df: DataFrame, keys: Sequence[str], id_column: str, output_column: str
) -> DataFrame:
    """Estimate the number of distinct non-null ids per group. The estimate is 0 only if there are none."""
    sketches_df = build_distinct_sketches(df, keys, id_column)
    return sketches_df.select(
        *columns(keys), F.hll_sketch_estimate("sketch").alias(output_column)
    )


def find_frequent_values(
    df: DataFrame, column_name: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return a column's non-null values that occur in at least `min_share` of the rows, with `approx_rows`.

    No value with a share below `min_share - tolerance` is returned, and each count is accurate to within
    `tolerance` times the total row count. Runs in one pass, with memory independent of cardinality.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("expected 0 < tolerance < min_share <= 1")
    num_counters = F.lit(math.ceil(_FREQUENT_ERROR_FACTOR / (tolerance / 2)))
    top_k = F.lit(math.ceil(1 / (min_share - tolerance)) + 1)

    partial_df = df.groupBy(_merge_group()).agg(
        F.call_function(
            "approx_top_k_accumulate",
            column(column_name),
            F.greatest(num_counters, top_k),
        ).alias("sketch"),
        F.count("*").alias("nb_rows"),
    )
    # Group by a constant so that an empty table, which has no sketch to read, yields no row.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch")).alias("sketch"),
        F.sum("nb_rows").alias("nb_rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    candidates_df = merged_df.select("nb_rows", F.inline(top_items))
    return candidates_df.filter(
        F.col("item").isNotNull()
        & (F.col("count") >= F.col("nb_rows") * (min_share - tolerance / 2))
    ).select(F.col("item").alias(column_name), F.col("count").alias("approx_rows"))


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
