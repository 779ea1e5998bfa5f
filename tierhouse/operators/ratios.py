"""Ratios of distinct counts between two tables that share grouping columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.functions.numbers import rounded_ratio


@dataclass(frozen=True)
class DistinctCount:
    """A numerator or denominator: the count of distinct non-null `id_column` values in `rows`, aliased as `name`.

    `also_by` lists extra grouping columns for this side only. Nulls in them form their own group.
    """

    rows: DataFrame
    id_column: str
    name: str
    also_by: Sequence[str] = ()

    def per(self, keys: Sequence[str]) -> DataFrame:
        distinct_count = F.count_distinct(column(self.id_column)).alias(self.name)
        return self.rows.groupBy(columns([*self.also_by, *keys])).agg(distinct_count)


def ratio_of_distinct(
    numerator: DistinctCount,
    denominator: DistinctCount,
    on: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return both distinct counts and their ratio for each value of `on` present on both sides.

    Joining before counting would produce a Cartesian product within each key. Aggregating each side
    first gives the same result and joins only one row per group. Skewed groups are also safe,
    since Spark distributes a distinct count by id.
    """
    return with_ratio(numerator.per(on), denominator.per(on), on, output_col)


def with_ratio(
    numerators: DataFrame, denominators: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Join two aggregates and add the ratio of their counts. Each must have grouping columns followed by one count."""
    *left_groups, num_col = numerators.columns
    *right_groups, denom_col = denominators.columns
    groups = dict.fromkeys([*left_groups, *right_groups])
    ratio = rounded_ratio(column(num_col), column(denom_col))
    return numerators.join(denominators, list(on)).select(
        *columns([*groups, num_col, denom_col]), ratio.alias(output_col)
    )
