"""Compute global row numbers, ranks and running totals without moving all data to a single partition.

An unpartitioned window would run in one task. Instead, rows are range-partitioned and sorted, and
each partition's local results are offset by the cumulative total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierhouse.functions.names import column, columns
from tierhouse.functions.positions import deterministic_salt
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import checkpoint_dataframe

_ORIGIN = "_origin"
_RANGE = "_range"
_SLOT = "_slot"
_OFFSET = "_offset"


def preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows ordered by all columns, nulls last, independent of file layout.

    Each task keeps only its top rows, avoiding a full sort. If the first column is an integer id, it is
    scanned alone to find a cut-off, which lets Parquet skip most of the data in the other columns.
    """
    if isinstance(df.schema[0].dataType, IntegralType):
        id_col = column(df.columns[0])
        lowest_ids = (
            df.select(id_col)
            .filter(id_col.isNotNull())
            .orderBy(id_col)
            .limit(num_rows)
            .collect()
        )
        if lowest_ids and len(lowest_ids) == num_rows:
            df = df.filter(id_col <= lowest_ids[-1][0])
    return df.orderBy([col.asc_nulls_last() for col in columns(df.columns)]).limit(
        num_rows
    )


def skew_safe_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort like `orderBy`, adding a salt to spread large groups of tied rows across tasks."""
    return (
        df.withColumn(_ORIGIN, deterministic_salt(df))
        .orderBy(*order_by, _ORIGIN)
        .drop(_ORIGIN)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort by `order_by` and prepend a 1-based row number. Tied rows get consecutive numbers."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offset_df = _with_offsets(sorted_df, _compute_partition_offsets(sorted_df))
    return offset_df.select(
        (F.col(_SLOT) + F.col(_OFFSET)).alias(output_col), *columns(df.columns)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column `value_col`, ordered by `order_by`, including the current row."""
    amount = F.coalesce(column(value_col), F.lit(0))
    sorted_df = _range_partition_and_sort(df, order_by)
    totals = sorted(sorted_df.groupBy(_RANGE).agg(F.sum(amount)).collect())
    offsets = dict(
        zip(
            (part_id for part_id, _ in totals),
            accumulate((total for _, total in totals), initial=0),
        )
    )
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_SLOT)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum(amount).over(window) + F.col(_OFFSET)
    return _with_offsets(sorted_df, offsets).select(
        *columns(df.columns), running_total.alias(output_col)
    )


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add a 1-based rank by descending `score_col`, nulls last. Ties share a rank and leave gaps."""
    score_counts = df.groupBy(column(score_col)).agg(F.count("*").alias("_ties"))
    cumulative = with_running_total(
        score_counts, [column(score_col).desc_nulls_last()], "_ties", "_so_far"
    )
    ranks = cumulative.select(
        column(score_col), (F.col("_so_far") - F.col("_ties") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, [score_col], "left", nulls_match=True)


class SkewSafeWindow:
    """Per-key window operations that support keys too large for a single task.

    The window runs over a key's rows within each range partition. At most one key spans each partition
    boundary, and values are carried across partitions only for those keys.
    """

    def __init__(self, df: DataFrame, key: str, order_col: str):
        """`key` must be non-null, and `order_col` must be unique within each key."""
        self.rows = _range_partition_and_sort(df, columns([key, order_col]))
        self._key = key
        bounds = sorted(
            self.rows.groupBy(_RANGE)
            .agg(F.min(column(key)), F.max(column(key)))
            .collect()
        )
        self._split_keys = list(
            {last for (_, _, last), (_, first, _) in pairwise(bounds) if last == first}
        )

    def with_preceding(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the previous non-null `value` within each key. `df` must be derived from `self.rows`."""
        return self._with_nearest(df, value, output_col, 1)

    def with_following(
        self, df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the next non-null `value` within each key. `df` must be derived from `self.rows`."""
        return self._with_nearest(df, value, output_col, -1)

    def with_positions(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a global 1-based row number, by key and order column. `df` must be derived from `self.rows`."""
        offset_df = _with_offsets(df, _compute_partition_offsets(self.rows))
        return offset_df.withColumn(output_col, F.col(_SLOT) + F.col(_OFFSET)).drop(
            _OFFSET
        )

    def _with_nearest(
        self, df: DataFrame, value: Column, output_col: str, direction: int
    ) -> DataFrame:
        key = column(self._key)
        sort_key = F.col(_SLOT) * direction

        def previous_non_null(
            expr: Column, partition_by: list, order_by: Column
        ) -> Column:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.last(expr, ignorenulls=True).over(window)

        result = df.withColumn(
            output_col, previous_non_null(value, [key, _RANGE], sort_key)
        )
        if not self._split_keys:
            return result
        split_key_groups = df.filter(key.isin(self._split_keys)).groupBy(key, _RANGE)
        boundary_values = split_key_groups.agg(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias("_end")
        )
        carry_over = previous_non_null(
            F.col("_end"), [key], F.col(_RANGE) * direction
        ).alias("_handed_on")
        # Safe to broadcast: at most two rows per partition, regardless of input size.
        result = result.join(
            F.broadcast(boundary_values.select(key, _RANGE, carry_over)),
            [self._key, _RANGE],
            "left",
        )
        return result.withColumn(
            output_col, F.coalesce(column(output_col), "_handed_on")
        ).drop("_handed_on")


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort the rows, then add the partition id and a row id that is consecutive within each partition.

    Checkpointing fixes the partition boundaries, which Spark would otherwise resample for each action.
    """
    id_cols = {_RANGE: F.spark_partition_id(), _SLOT: F.monotonically_increasing_id()}
    return checkpoint_dataframe(skew_safe_sort(df, order_by).withColumns(id_cols))


def _compute_partition_offsets(sorted_df: DataFrame) -> dict[int, int]:
    """Return the offset per partition that converts its row ids to global row numbers."""
    stats = sorted(sorted_df.groupBy(_RANGE).agg(F.count("*"), F.min(_SLOT)).collect())
    starts = accumulate((row_count for _, row_count, _ in stats), initial=1)
    return {
        part_id: start - min_row_id
        for (part_id, _, min_row_id), start in zip(stats, starts)
    }


def _with_offsets(sorted_df: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Broadcast-join the offsets. There is only one per shuffle partition, regardless of input size."""
    lookup = create_dataframe(
        sorted_df.sparkSession, offsets.items(), f"{_RANGE} int, {_OFFSET} bigint"
    )
    return sorted_df.join(F.broadcast(lookup), _RANGE)
