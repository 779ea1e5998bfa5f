"""Deduplicate change feeds and diff versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns, all_not_null
from tierhouse.operators.conform import align_to_schema
from tierhouse.operators.joins import lookup_join


def get_latest_per_key(
    changes_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Rows that tie on `order_by` must be exact duplicates. Uses an aggregation rather than a window, so
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in changes_df.columns if name not in keys]
    latest = F.max_by(F.struct(columns(value_columns)), F.struct(columns(order_by)))
    latest_df = changes_df.groupBy(columns(keys)).agg(latest.alias("_latest"))
    return latest_df.select(*columns(keys), "_latest.*").select(
        columns(changes_df.columns)
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `status`, `nb_old_rows` and `nb_new_rows` of each key, ignoring keys that contain nulls.

    A key is `added`, `removed`, `unchanged` if all its rows in both versions are equal (null-safe), or
    otherwise `changed`. Identical rows are aggregated first, so duplicate keys are supported.
    """
    new_df = align_to_schema(new_df, old_df.schema).withColumn("_is_new", F.lit(True))
    combined_df = (
        old_df.withColumn("_is_new", F.lit(False))
        .union(new_df)
        .filter(all_not_null(keys))
    )
    versions_df = combined_df.groupBy(columns(old_df.columns)).agg(
        F.count_if(~F.col("_is_new")).alias("_old"), F.count_if("_is_new").alias("_new")
    )
    counts_df = versions_df.groupBy(columns(keys)).agg(
        F.sum("_old").alias("nb_old_rows"),
        F.sum("_new").alias("nb_new_rows"),
        F.count("*").alias("_versions"),
    )
    status = (
        F.when(F.col("nb_old_rows") == 0, "added")
        .when(F.col("nb_new_rows") == 0, "removed")
        .when(F.col("_versions") == 1, "unchanged")
        .otherwise("changed")
    )
    return counts_df.select(
        *columns(keys), status.alias("status"), "nb_old_rows", "nb_new_rows"
    )


def get_changed_fields(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each field of a target row that its matching source row would change.

    The output has the keys, `column_name`, and `old_value` and `new_value` as strings. As with an
    upsert, the source must have one row per key.
    """
    value_columns = [name for name in target_df.columns if name not in keys]
    incoming_df = align_to_schema(source_df, target_df.schema).select(
        *columns(keys), F.struct(columns(value_columns)).alias("_new")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).cast("string").alias("old_value"),
            F.col("_new")[name].cast("string").alias("new_value"),
            column(name).eqNullSafe(F.col("_new")[name]).alias("_same"),
        )
        for name in value_columns
    ]
    joined_df = lookup_join(target_df, incoming_df, keys, "inner")
    return (
        joined_df.select(*columns(keys), F.inline(F.array(comparisons)))
        .filter(~F.col("_same"))
        .drop("_same")
    )
