"""Use Parquet predicate pushdown to skip data in a large table that cannot match a small batch's keys."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import fits_broadcast

# Batch keys are grouped into about 2^12 buckets, which are merged into at most `_MOST_RANGES` ranges.
_CELL_BITS, _MOST_RANGES = 12, 32


def prune_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, which must be one column of distinct values and is read several times."""
    (key,) = keys_df.columns
    return lookup_join(prune_by_ranges(df, keys_df, key), keys_df, [key], "left_semi")


def prune_by_ranges(df: DataFrame, batch: DataFrame, key_col: str) -> DataFrame:
    """Filter `df` to rows where `key_col` is null or within a few ranges covering all of the batch's values.

    Never drops a row that could match. Effective when the column mostly increases over time or files are sorted
    by it. Integer ranges are split at their largest gaps, so one very old key does not force a scan of all later data.
    """
    if fits_broadcast(df):
        return df
    key = column(key_col)
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    bounds = [(min_key, max_key)]
    if isinstance(min_key, int):
        bucket = F.shiftright(
            key, max((max_key - min_key).bit_length() - _CELL_BITS, 0)
        )
        bucket_stats = (
            batch.filter(key.isNotNull()).groupBy(bucket).agg(F.min(key), F.max(key))
        )
        bounds = sorted((low, high) for _, low, high in bucket_stats.collect())

    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _MOST_RANGES - 1]), len(bounds)]
    ranges = [
        key.between(F.lit(bounds[start][0]), F.lit(bounds[end - 1][1]))
        for start, end in pairwise(split_points)
    ]
    return df.filter(reduce(or_, ranges, key.isNull()))
