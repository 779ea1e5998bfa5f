"""Replay a backlog of numbered batches into a table.

A table commits the applied batch numbers and their checksums together with the data, so interrupted runs
resume and reruns are idempotent. Late batches (arriving after a higher batch number) and revised batches
(redelivered with different rows) are never skipped: they are applied if the result still matches a full replay,
and otherwise rejected with an error that identifies them. Applied batches may be removed from the backlog.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.errors import LateBatchError
from tierhouse.functions.names import column, columns, all_not_null
from tierhouse.operators.arrivals import Backlog, Source, filter_by_batches
from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.compaction import compact_batches_if_due, compact_if_due
from tierhouse.operators.conform import align_to_schema, require_columns
from tierhouse.operators.joins import equi_join, lookup_join
from tierhouse.operators.merge import get_existing_keys, upsert, compute_upsert
from tierhouse.operators.pruning import prune_by_ranges
from tierhouse.sources.scratch import StagingArea, ensure_size_stats, staged
from tierhouse.sources.tables import Progress, Table

_MIN_BATCH_NO = -(2**63)


class ReplayedTable(BufferedTable):
    """A buffered table whose base has no batch column. The `origins` table tracks the keys written by each batch."""

    def __init__(
        self,
        base: Table,
        changes: Table,
        origins: Table,
        view: str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        super().__init__(base, changes, view, keys, order_by, repeats_keys=True)
        self.origins = origins

    def upsert(self, updates_df: DataFrame, progress: Progress | None = None) -> None:
        """Upsert directly into the base table, or buffer the updates if earlier changes are still pending."""
        if self._is_waiting():
            super().upsert(updates_df, progress)
            return
        with staged(updates_df) as staged_df:
            self._note_origins(staged_df)
            upsert(
                self.base, staged_df, self.keys, progress=progress, unique_source=True
            )

    def fold(self) -> Table:
        if self._is_waiting():
            self._note_origins(self.changes.snapshot())
        return super().fold()

    def _note_origins(self, changes_df: DataFrame) -> None:
        """Record each batch's keys before writing the base; duplicate or extra entries cannot cause incorrect rows."""
        origin_columns = [self.order[0], *self.keys]
        if self.base.progress():
            compact_if_due(
                self.origins.append(changes_df.select(columns(origin_columns))),
                origin_columns,
            )
        else:
            self.origins.replace(changes_df.select(columns(origin_columns)))


def upsert_each_batch(target: BufferedTable, source: Source, batch_column: str) -> None:
    """Upsert the latest record per key from each pending batch, in batch order. Rows with a null key are ignored.

    The target's `order` must begin with `batch_column`, and unless it is a `ReplayedTable`, its base must
    store those columns. All batches are computed in a single pass.
    """
    backlog = Backlog(target.base.spark, source, batch_column, target.progress())
    if backlog.late:
        _upsert_pending_batches(target, backlog)
    elif backlog.pending:
        pending_df = backlog.of(backlog.pending).filter(all_not_null(target.keys))
        latest_df = get_latest_per_key(
            pending_df, [batch_column, *target.keys], target.order
        )
        target.upsert_batches(latest_df, batch_column, backlog.step_by_step())


def upsert_all_batches(
    target: BufferedTable, source: Source, batch_column: str
) -> None:
    """Produce the same result as `upsert_each_batch` in one upsert, writing only the latest record per key."""
    backlog = Backlog(target.base.spark, source, batch_column, target.progress())
    if backlog.pending:
        _upsert_pending_batches(target, backlog)


def insert_missing_each_batch(
    target: Table, source: Source, keys: Sequence[str], batch_column: str
) -> None:
    """Apply one insert-only merge per pending batch. `batch_column` must be a column of the table.

    A row is inserted unless its key existed before its batch. This is computed for all batches at once,
    so the target's keys are scanned only once. Existing rows are never updated, so a late batch is
    rejected if a higher batch has already inserted one of its keys.

    The scan is pruned to the batches' ranges of the first key column. Accumulated appends are
    compacted in key order, which keeps those ranges in few files.
    """
    backlog = Backlog(target.spark, source, batch_column, target.progress())
    if not backlog.pending:
        return
    target_df = target.snapshot()
    batch_no = column(batch_column)
    _reject_late_batches(backlog.revised, "has other rows than when it was loaded")
    if backlog.late:
        later_keys_df = (
            target_df.filter(batch_no > backlog.late[0])
            .groupBy(columns(keys))
            .agg(F.max(batch_no).alias("_stored"))
        )
        overlap_df = equi_join(
            backlog.of(backlog.late).select(*columns(keys), batch_no).distinct(),
            later_keys_df,
            keys,
            "inner",
        )
        conflicts = (
            overlap_df.filter(batch_no < F.col("_stored"))
            .select(batch_no)
            .distinct()
            .collect()
        )
        _reject_late_batches(
            [batch for (batch,) in conflicts],
            "came after a higher batch that has some of its keys",
        )

    # Existing keys get a sentinel batch number lower than any other. Most keys occur in only one batch
    # and are filtered out here, which keeps the lookup side small for the join with the full rows.
    pending_df = align_to_schema(backlog.of(backlog.pending), target_df.schema)
    pruned_df = prune_by_ranges(target_df, pending_df, keys[0])
    existing_keys_df = get_existing_keys(pruned_df, pending_df, keys).withColumn(
        "_batch", F.lit(_MIN_BATCH_NO)
    )
    key_batches_df = pending_df.select(
        *columns(keys), batch_no.cast("bigint").alias("_batch")
    ).union(existing_keys_df)
    batch_ranges_df = key_batches_df.groupBy(columns(keys)).agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last")
    )

    with StagingArea(target.spark) as staging:
        repeated_keys_df = ensure_size_stats(
            batch_ranges_df.filter(F.col("_first") < F.col("_last")).drop("_last"),
            staging,
        )
        is_new = F.isnull("_first") | (batch_no == F.col("_first"))
        inserts_df = (
            lookup_join(pending_df, repeated_keys_df, keys, "left")
            .filter(is_new)
            .drop("_first")
        )
        target.append_batches(inserts_df, batch_column, backlog.step_by_step())
    compact_batches_if_due(target, keys)


def _upsert_pending_batches(target: BufferedTable, backlog: Backlog) -> None:
    batches_to_apply = {*backlog.pending, *_get_batches_to_reapply(target, backlog)}
    latest_df = get_latest_per_key(
        backlog.of(batches_to_apply).filter(all_not_null(target.keys)),
        target.keys,
        target.order,
    )
    if not backlog.revised:
        target.upsert(latest_df, backlog.after_all())
        return

    def replace_revised_batches(target_df: DataFrame) -> DataFrame:
        retained_df = target_df.filter(
            ~column(backlog.batch_column).isin(backlog.revised)
        )
        return compute_upsert(
            retained_df,
            latest_df,
            target.keys,
            newer_by=target.order,
            unique_source=True,
        )

    with staged(latest_df) as latest_df:
        if _can_upsert_revised_batches(target, backlog, latest_df):
            target.upsert(latest_df, backlog.after_all())
        else:
            target.fold().rewrite(replace_revised_batches, backlog.after_all())


def _get_batches_to_reapply(target: BufferedTable, backlog: Backlog) -> set[int]:
    """Return the applied batches that follow a late one, if the target does not store batch numbers per row."""
    if not backlog.late:
        return set()
    if not isinstance(target, ReplayedTable):
        require_columns(target.base.snapshot(), target.order)
        return set()
    later_batches = {batch for batch in backlog.applied if batch > backlog.late[0]}
    available = (
        backlog.of(later_batches)
        .select(column(backlog.batch_column))
        .distinct()
        .collect()
    )
    missing = sorted(later_batches - {batch for (batch,) in available})
    _reject_late_batches(
        backlog.late if missing else [],
        f"came late, and the backlog no longer has the later batches {missing}",
    )
    return later_batches


def _can_upsert_revised_batches(
    target: BufferedTable, backlog: Backlog, latest_df: DataFrame
) -> bool:
    """Return whether upserting `latest_df` overwrites every row from the revised batches' original delivery.

    A revised batch is rejected if a key it originally wrote is now missing from both it and all later
    batches, because the row it overwrote cannot be recovered.
    """
    if isinstance(target, ReplayedTable):
        target.fold()
        written_df = target.origins.snapshot()
    else:
        written_df = target.read()
    batch_no = column(backlog.batch_column)
    sort_key = F.struct(columns(c for c in target.order if c in written_df.columns))
    incoming_df = latest_df.select(*columns(target.keys), sort_key.alias("_successor"))
    joined_df = equi_join(
        filter_by_batches(written_df, backlog.batch_column, backlog.revised),
        incoming_df,
        target.keys,
        "left",
    )
    new_sort_key = F.col("_successor")
    is_key_missing = new_sort_key.isNull() | (
        new_sort_key[backlog.batch_column] < batch_no
    )
    checks = (
        joined_df.groupBy(batch_no)
        .agg(F.bool_or(is_key_missing), F.bool_and(new_sort_key >= sort_key))
        .collect()
    )
    _reject_late_batches(
        [batch for batch, has_missing_keys, _ in checks if has_missing_keys],
        "no longer has all the keys that it wrote",
    )
    return all(is_overwritten for _, _, is_overwritten in checks)


def _reject_late_batches(batches: Collection[int], reason: str) -> None:
    if batches:
        raise LateBatchError(
            f"batch {', '.join(map(str, sorted(batches)))} {reason}; nothing was stored"
        )
