"""Merge DataFrames into tables by key, following SQL MERGE semantics.

- Rows match on equal keys. Null keys never match.
- Source columns are resolved by name. Missing columns raise an error; extra ones are ignored.
- Target rows with duplicate keys are all updated, without deduplication.
- Unmatched source rows are all inserted, including duplicates.
- Rows are never deleted.

A merge reads its source more than once, so the source must be deterministic. Pass an expensive
source through `staged`, which also gives Spark accurate size statistics.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.errors import MergeConflictError
from tierhouse.functions.names import column, columns
from tierhouse.operators.conform import align_to_schema
from tierhouse.operators.joins import (
    select_distinct_keys,
    equi_join,
    filter_unmatched,
    lookup_join,
)
from tierhouse.operators.pruning import prune_by_ranges
from tierhouse.sources.scratch import StagingArea, fits_broadcast, ensure_size_stats
from tierhouse.sources.tables import Progress, Table

logger = logging.getLogger(__name__)

_ACTION_COL = "_merge_action"
_INCOMING_COL = "_incoming"
_IN_TARGET_COL = "_in_target"
_KEPT, _UPDATED, _INSERTED = range(3)


@dataclass(frozen=True)
class MergeStats:
    """Row counts for a single merge, collected during the write."""

    updated: int
    inserted: int

    @property
    def affected(self) -> int:
        return self.updated + self.inserted


def insert_missing(
    target: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    progress: Progress | None = None,
    nulls_match: bool = False,
    growing_key: str | None = None,
) -> MergeStats:
    """Run an insert-only merge: append source rows whose key is not in the target.

    Reads only the target's key columns and writes only new rows. `growing_key` names a key column
    that mostly increases over time, such as a log sequence number. The scan is then limited to the
    source's ranges of that column, so Parquet can skip older files. `progress` is committed with the rows.
    """
    target_df = target.snapshot()
    source = align_to_schema(source, target_df.schema)
    if growing_key:
        target_df = prune_by_ranges(target_df, source, growing_key)

    observation = Observation()
    with StagingArea(target.spark) as staging:
        existing_keys = ensure_size_stats(
            get_existing_keys(target_df, source, keys, nulls_match), staging
        )
        inserts = lookup_join(source, existing_keys, keys, "left_anti", nulls_match)
        target.append(
            inserts.observe(observation, F.count("*").alias("inserted")), progress
        )
    return _log_merge_stats(target, MergeStats(updated=0, **observation.get))


def upsert(
    target: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    progress: Progress | None = None,
    newer_by: Sequence[str] = (),
    unique_source: bool = False,
) -> MergeStats:
    """Update matched rows with all source values, including nulls, and insert unmatched rows.

    Raises `MergeConflictError` before writing if multiple source rows match one target row. Set
    `unique_source` to skip that check when the source is already deduplicated by key. With
    `newer_by`, a row is updated only if the source row is greater in those columns, with nulls
    ordered first. `progress` is committed with the rows.
    """
    observation = Observation()
    updated_count = F.count_if(F.col(_ACTION_COL) == _UPDATED).alias("updated")
    inserted_count = F.count_if(F.col(_ACTION_COL) == _INSERTED).alias("inserted")

    def apply_merge(target_df: DataFrame) -> DataFrame:
        merged = _merge_with_actions(target_df, source, keys, newer_by, unique_source)
        return merged.observe(observation, updated_count, inserted_count).drop(
            _ACTION_COL
        )

    target.rewrite(apply_merge, progress)
    return _log_merge_stats(target, MergeStats(**observation.get))


def compute_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    newer_by: Sequence[str] = (),
    unique_source: bool = False,
    unique_target: bool = False,
) -> DataFrame:
    """Return the result of an `upsert` into `target` without writing it.

    `unique_target` declares that the target has no duplicate keys. Together with `unique_source` this rules
    out skew, so inputs too large to broadcast are merged with a single join that reads each side once.
    """
    if unique_source and unique_target:
        source = align_to_schema(source, target.schema)
        if not fits_broadcast(source) and not fits_broadcast(
            get_existing_keys(target, source, keys)
        ):
            return _merge_with_full_join(target, source, keys, newer_by)
    return _merge_with_actions(target, source, keys, newer_by, unique_source).drop(
        _ACTION_COL
    )


def find_upsert_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that would fail an upsert: those present in the target and duplicated in the source.

    Includes `nb_source_rows`, `nb_versions` (distinct source rows over the target's columns) and `nb_target_rows`.
    """
    versions = _count_rows_per_key(
        align_to_schema(source, target.schema), target.columns, "_copies"
    )
    duplicates = (
        versions.groupBy(columns(keys))
        .agg(
            F.sum("_copies").alias("nb_source_rows"), F.count("*").alias("nb_versions")
        )
        .filter(F.col("nb_source_rows") > 1)
    )
    return duplicates.join(
        _count_rows_per_key(target, keys, "nb_target_rows"), list(keys)
    )


def get_existing_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the target's distinct keys, limited to those in the source if they are too large to broadcast.

    An anti join cannot broadcast its left side, so without this filter even a tiny source would
    cause all keys of a large target to be shuffled.
    """
    target_keys = select_distinct_keys(target, keys)
    if fits_broadcast(target_keys):
        return target_keys
    return equi_join(
        target_keys, select_distinct_keys(source, keys), keys, "left_semi", nulls_match
    )


def _merge_with_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str],
    unique_source: bool,
) -> DataFrame:
    """Return the merged rows, each tagged as kept, updated or inserted.

    Uses a left join plus an anti join, because a full outer join cannot be broadcast or salted.
    This avoids shuffling the target for a small source and prevents stragglers caused by hot keys.
    """
    source = align_to_schema(source, target.schema)
    duplicates = (
        None if unique_source else _check_duplicate_source_keys(target, source, keys)
    )
    existing_keys = get_existing_keys(target, source, keys)
    if duplicates is None:
        updates = source
        inserts = equi_join(source, existing_keys, keys, "left_anti")
    else:
        updates = filter_unmatched(source, duplicates, keys)
        inserts = lookup_join(source, existing_keys, keys, "left_anti")
    if not fits_broadcast(source) and fits_broadcast(existing_keys):
        # Pre-filter a large initial load to avoid shuffling all of it to join with a small target.
        updates = equi_join(updates, existing_keys, keys, "left_semi")

    should_update = _update_condition(newer_by)
    updated_target = lookup_join(
        target, _pack_source_rows(updates, keys), keys, "left"
    ).select(
        *_select_incoming_if(should_update, target.columns),
        F.when(should_update, _UPDATED).otherwise(_KEPT).alias(_ACTION_COL),
    )
    return updated_target.union(inserts.withColumn(_ACTION_COL, F.lit(_INSERTED)))


def _merge_with_full_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], newer_by: Sequence[str]
) -> DataFrame:
    """Merge with a full outer join. Target rows are flagged because a null key does not imply a new row."""
    joined = equi_join(
        target.withColumn(_IN_TARGET_COL, F.lit(True)),
        _pack_source_rows(source, keys),
        keys,
        "full",
    )
    return joined.select(
        _select_incoming_if(
            F.isnull(_IN_TARGET_COL) | _update_condition(newer_by), target.columns
        )
    )


def _pack_source_rows(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    return source.select(*columns(keys), F.struct("*").alias(_INCOMING_COL))


def _update_condition(newer_by: Sequence[str]) -> Column:
    incoming = F.col(_INCOMING_COL)
    should_update = incoming.isNotNull()
    if newer_by:
        should_update &= F.struct(
            [incoming[name].alias(name) for name in newer_by]
        ) > F.struct(columns(newer_by))
    return should_update


def _select_incoming_if(condition: Column, names: Sequence[str]) -> list[Column]:
    return [
        F.when(condition, F.col(_INCOMING_COL)[name])
        .otherwise(column(name))
        .alias(name)
        for name in names
    ]


def _check_duplicate_source_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the duplicate source keys, or None. Raise `MergeConflictError` if any exist in the target.

    Reads only the source's key columns, and reads the target's only if duplicates are found.
    """
    duplicates = (
        _count_rows_per_key(source, keys, "_copies")
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    if duplicates.isEmpty():
        return None
    conflict = equi_join(
        duplicates, select_distinct_keys(target, keys), keys, "left_semi"
    ).first()
    if conflict is not None:
        raise MergeConflictError(
            f"several source rows match the target's key {conflict.asDict()}"
        )
    return duplicates


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return df.groupBy(columns(keys)).agg(F.count("*").alias(output_col))


def _log_merge_stats(target: Table, stats: MergeStats) -> MergeStats:
    logger.info(
        "merged into %s: %d rows updated, %d inserted",
        target.name,
        stats.updated,
        stats.inserted,
    )
    return stats
