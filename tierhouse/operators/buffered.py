"""Merge-on-read upserts that avoid rewriting a large table for every batch.

Each batch's latest rows are appended to a separate changes table, so the write cost scales with the batch
size. A SQL view applies those changes to the base table. They are periodically merged into it in one rewrite.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame

from tierhouse.functions.names import quoted
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.compaction import compact_if_due
from tierhouse.operators.conform import align_to_schema
from tierhouse.operators.joins import (
    SKEW_JOIN_HINT,
    select_distinct_keys,
    build_hot_key_condition,
    filter_unmatched,
)
from tierhouse.operators.merge import upsert, compute_upsert
from tierhouse.operators.pruning import prune_by_keys
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import (
    StagingArea,
    estimate_size_bytes,
    materialize,
    ensure_size_stats,
)
from tierhouse.sources.tables import Progress, Table

# Merging once the changes reach this fraction of the base size limits write amplification to a small factor.
FOLD_SHARE = 0.5


class BufferedTable:
    """A merge-on-read table made of a `base` table, its pending `changes` and a `view` that combines them.

    For each key, the change with the greatest `order` takes precedence. If the base also has those columns,
    only a newer change overwrites a base row; otherwise any change does. Applying changes is idempotent, so
    a failure between the two writes of `fold` is safe.

    Set `repeats_keys` if the base was initialised from raw rows and may contain duplicate keys.
    """

    def __init__(
        self,
        base: Table,
        changes: Table,
        view: str,
        keys: Sequence[str],
        order: Sequence[str],
        repeats_keys: bool = False,
    ):
        self.base = base
        self.changes = changes
        self.view = view
        self.keys = keys
        self.order = order
        self._repeats_keys = repeats_keys
        self._view_has_changes: bool | None = None

    @classmethod
    def named(
        cls,
        layer: Callable[[str], Table],
        name: str,
        keys: Sequence[str],
        order: Sequence[str],
        **options,
    ) -> Self:
        """Build a table with view `name` over `<name>_base` and `<name>_changes`, in a layer such as `lake.silver`."""
        return cls(
            layer(f"{name}_base"),
            layer(f"{name}_changes"),
            layer(name).name,
            keys,
            order,
            **options,
        )

    def progress(self) -> Progress:
        return self.changes.progress() or self.base.progress()

    def read(self, excerpt: KeySubset | None = None) -> DataFrame:
        """Return the rows with all pending changes applied. SQL users get the same result from `view`.

        If `excerpt` is given, return only the rows matching its condition.
        """
        df = self.base.read()
        self._define_view()
        if self._is_waiting():
            df = self._merged(
                excerpt.base_rows if excerpt else df, self.changes.snapshot()
            )
        return df.filter(excerpt.condition) if excerpt else df

    def read_keys(self, keys_df: DataFrame, staging: StagingArea) -> DataFrame:
        """Like `read`, but merge and return only the rows matching `keys_df`, the distinct values of one key column."""
        base_df = prune_by_keys(self.base.read(), keys_df)
        self._define_view()
        if not self._is_waiting():
            return base_df
        changes_df = ensure_size_stats(
            prune_by_keys(self.changes.snapshot(), keys_df), staging
        )
        return self._merged(ensure_size_stats(base_df, staging), changes_df)

    def versions(self, excerpt: KeySubset | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones. No join is needed, so filters push down to Parquet.

        If `excerpt` is given, base rows outside it are excluded.
        """
        base_df = excerpt.base_rows if excerpt else self.base.snapshot()
        return (
            base_df.union(align_to_schema(self.changes.snapshot(), base_df.schema))
            if self.changes.exists()
            else base_df
        )

    def excerpt(self, condition: Column) -> KeySubset:
        """Return a subset that lets several reads of the rows matching `condition` share one base table scan."""
        if self._repeats_keys or len(self.keys) > 1:
            raise ValueError(
                "an excerpt needs one key column, which the base does not repeat"
            )
        return KeySubset(self, condition)

    def expose(self, name: str, select_exprs: Sequence[str], condition: str) -> None:
        """Create a SQL view of `select_exprs` over the rows matching `condition`, in the same schema as `view`."""
        self._define_view()
        query = f"SELECT {', '.join(select_exprs)} FROM {self.view} WHERE {condition}"
        self.base.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view.rpartition('.')[0]}.{quoted(name)} AS {query}"
        )

    def upsert(self, updates_df: DataFrame, progress: Progress | None = None) -> None:
        """Atomically upsert rows whose keys must be unique and non-null. The initial load becomes the base."""
        if not self.base.exists():
            self.base.replace(updates_df, progress)
        elif not self._is_waiting() and (base_df := self.base.snapshot()).isEmpty():
            self.base.replace(align_to_schema(updates_df, base_df.schema), progress)
        elif self.changes.exists():
            compact_if_due(self.changes.append(updates_df, progress), self.keys)
        else:
            self.changes.replace(updates_df, progress)
        self._define_view()

    def upsert_batches(
        self, updates_df: DataFrame, batch_column: str, progress: Mapping[int, Progress]
    ) -> None:
        """Upsert one row per batch and key, committing each batch atomically. See `Table.append_batches`."""
        self.changes.create_if_missing(
            lambda: create_dataframe(self.base.spark, [], updates_df.schema)
        )
        self._define_view()
        self.changes.append_batches(updates_df, batch_column, progress)

    def fold(self) -> Table:
        """Merge the pending changes into the base, clear them and return the base table."""
        if self._is_waiting():
            newer_by = self._newer_by(self.base.snapshot())
            upsert(
                self.base,
                self._winners(),
                self.keys,
                progress=self.progress(),
                newer_by=newer_by,
                unique_source=True,
            )
            self.changes.replace(
                create_dataframe(self.base.spark, [], self.changes.snapshot().schema)
            )
        return self.base

    def fold_if_due(self) -> None:
        if not self.changes.exists():
            return
        if estimate_size_bytes(
            self.changes.snapshot()
        ) >= FOLD_SHARE * estimate_size_bytes(self.base.snapshot()):
            self.fold()

    def _is_waiting(self) -> bool:
        return self.changes.exists() and (
            bool(self.changes.progress()) or not self.changes.snapshot().isEmpty()
        )

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(changes_df, self.keys, self.order)
        newer_by = self._newer_by(base_df)
        has_unique_keys = not self._repeats_keys
        return compute_upsert(
            base_df,
            latest_df,
            self.keys,
            newer_by=newer_by,
            unique_source=True,
            unique_target=has_unique_keys,
        )

    def _winners(self) -> DataFrame:
        return get_latest_per_key(self.changes.snapshot(), self.keys, self.order)

    def _newer_by(self, base_df: DataFrame) -> Sequence[str]:
        return self.order if set(self.order) <= set(base_df.columns) else ()

    def _define_view(self) -> None:
        """Create or replace the view if needed. It references tables by name, so later writes need no redefinition."""
        has_changes = self.changes.exists()
        if self._view_has_changes == has_changes:
            return
        base_df = self.base.read()
        query = (
            self._merging_query(base_df)
            if has_changes
            else f"SELECT * FROM {self.base.name}"
        )
        self.base.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {query}")
        self._view_has_changes = has_changes

    def _merging_query(self, base_df: DataFrame) -> str:
        """Build the SQL query that applies the latest change per key to the base.

        Changes for hot keys (one row each, at most 200) are broadcast, so their base rows are never shuffled.
        Upserts never add rows to an existing key, so no other key can become hot during the view's lifetime.
        """

        def qualify_columns(names: Sequence[str], alias: str) -> str:
            return ", ".join(f"{alias}.{quoted(name)}" for name in names)

        # Keep the keys as top-level columns so key filters push down to the files of both tables.
        value_columns = [
            name for name in self.changes.read().columns if name not in self.keys
        ]
        join_condition = " AND ".join(
            f"old.{quoted(key)} = new.{quoted(key)}" for key in self.keys
        )
        update_condition = f"new.{quoted(self.keys[0])} IS NOT NULL"
        if self._newer_by(base_df):
            update_condition += f" AND struct({qualify_columns(self.order, 'new')}) > struct({qualify_columns(self.order, 'old')})"
        select_list = ", ".join(
            (
                f"old.{name}"
                if name in map(quoted, self.keys)
                else f"IF({update_condition}, new.{name}, old.{name}) AS {name}"
            )
            for name in map(quoted, base_df.columns)
        )

        def build_update_query(condition: str, hint: str = "") -> str:
            return f"""SELECT {hint} {select_list} FROM (SELECT * FROM {self.base.name} WHERE {condition}) AS old
                LEFT JOIN (SELECT * FROM winners WHERE {condition}) AS new ON {join_condition}"""

        update_query = build_update_query("TRUE")
        existing_keys_sql = self.base.name
        if self._repeats_keys and (
            is_hot := build_hot_key_condition(base_df, self.keys)
        ):
            update_query = f"{build_update_query(f'NOT {is_hot}')} UNION ALL {build_update_query(is_hot, '/*+ BROADCAST(new) */')}"
            existing_keys_sql = f"(SELECT DISTINCT {qualify_columns(self.keys, 'base')} FROM {self.base.name} AS base)"
        return f"""
            WITH winners AS (
              SELECT {SKEW_JOIN_HINT} {qualify_columns(self.keys, "grouped")}, {qualify_columns(value_columns, "winner")} FROM (
                SELECT {qualify_columns(self.keys, "change")},
                  max_by(struct({qualify_columns(value_columns, "change")}), struct({qualify_columns(self.order, "change")})) AS winner
                FROM {self.changes.name} AS change GROUP BY {qualify_columns(self.keys, "change")}) AS grouped)
            {update_query}
            UNION ALL
            SELECT {qualify_columns(base_df.columns, "new")} FROM winners AS new ANTI JOIN {existing_keys_sql} AS old ON {join_condition}"""


class KeySubset:
    """The keys of a `BufferedTable` with any stored row, current or superseded, that matches `condition`.

    Filters on merged rows cannot be pushed down, so every read of these keys would scan and shuffle the entire
    base. Instead, `base_rows` is materialized on first use and retained until `release_scratch`.
    The subset becomes stale after an upsert of any other key, or after any upsert that follows a `fold`.
    """

    def __init__(self, table: BufferedTable, condition: Column):
        self._table, self.condition = table, condition

    @cached_property
    def base_rows(self) -> DataFrame:
        base_df = self._table.base.snapshot()
        changes = self._table.changes
        keys = self._table.keys
        matching_df = materialize(base_df.filter(self.condition))
        if not changes.exists():
            return matching_df
        # A change that matches the condition may be superseded by a base row that does not.
        missing_keys_df = filter_unmatched(
            select_distinct_keys(changes.snapshot().filter(self.condition), keys),
            matching_df,
            keys,
        )
        return matching_df.union(
            materialize(prune_by_keys(base_df, materialize(missing_keys_df)))
        )
