"""Detect new data in a source of numbered batches, regardless of arrival order.

A table commits each batch's checksum atomically with its rows. A batch is pending while its checksum
differs from the recorded one, which detects late batches, late-arriving rows in old batches and replaced
rows. Ingested batches can safely be removed from the source.

For path sources, the latest modification time and a checksum of the file listing are also recorded. As long as
those files keep their names, sizes and modification times, only batches with rows in newer files are read.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.operators.compaction import compact_batches_if_due
from tierhouse.operators.conform import align_to_schema
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.scratch import staged
from tierhouse.sources.tables import Progress, Table, get_batch_progress

# A DataFrame or a path to Parquet files.
Source = DataFrame | str

_NEWEST_FILE, _FILES = "newest_file", "files"


class Backlog:
    """Compares a source's `rows` with a table's `recorded` progress to find unprocessed batches.

    `pending` lists the batches to ingest, in order. Of those, `late` batches are numbered at or below the
    highest `applied` batch, and `revised` batches were already applied with different rows.
    """

    def __init__(
        self, spark: SparkSession, source: Source, batch_column: str, recorded: Progress
    ):
        self.batch_column = batch_column
        self.recorded = recorded
        self.applied = get_batch_progress(recorded)
        if isinstance(source, str):
            # List files before reading, so a file that arrives in between is checked again on the next run.
            listing = _list_files(spark, source)
            self.rows = spark.read.parquet(source)
            self._files, self.offered = self._files_and_checksums(listing)
        else:
            self.rows = source
            self._files = {}
            self.offered = batch_checksums(source, batch_column)
        self.pending = get_pending_batches(self.offered, recorded)
        self.late = [
            batch
            for batch in self.pending
            if self.applied and batch <= max(self.applied)
        ]
        self.revised = [batch for batch in self.pending if batch in self.applied]

    def of(self, batches: Collection[int]) -> DataFrame:
        return filter_by_batches(self.rows, self.batch_column, batches)

    def after_all(self) -> Progress:
        """Return the progress to record once all pending batches are ingested."""
        return {**self.recorded, **self.offered, **self._files}

    def step_by_step(self) -> dict[int, Progress]:
        """Map each pending batch to the progress to record after it. Only the last batch updates the file state."""
        progress_by_batch, progress = {}, self.recorded
        for batch in self.pending:
            progress = {**progress, batch: self.offered[batch]}
            progress_by_batch[batch] = (
                self.after_all() if batch == self.pending[-1] else progress
            )
        return progress_by_batch

    def _files_and_checksums(
        self, listing: DataFrame
    ) -> tuple[Progress, dict[int, int]]:
        """Return the file state and batch checksums.

        An initial load hashes all rows regardless of the listing, so it computes both concurrently.
        """
        compare_listing = partial(_compare_file_listing, listing, self.recorded)
        if _FILES not in self.recorded:
            hash_all = partial(batch_checksums, self.rows, self.batch_column)
            (file_state, _), checksums = run_concurrently(
                listing.sparkSession, compare_listing, hash_all
            )
            return file_state, checksums
        file_state, is_append_only = compare_listing()
        candidate_df = (
            self._touched_after(self.recorded[_NEWEST_FILE])
            if is_append_only
            else self.rows
        )
        return file_state, batch_checksums(candidate_df, self.batch_column)

    def _touched_after(self, watermark_ms: int) -> DataFrame:
        batch_col = column(self.batch_column)
        is_newer = self.rows.metadataColumn("_metadata")[
            "file_modification_time"
        ] > F.timestamp_millis(F.lit(watermark_ms))
        affected_batches = [
            batch
            for (batch,) in self.rows.filter(is_newer)
            .select(batch_col)
            .distinct()
            .collect()
        ]
        return self.rows if None in affected_batches else self.of(affected_batches)


def batch_checksums(rows: DataFrame, batch_column: str) -> dict[int, int]:
    """Sum the row hashes of each batch. The checksum ignores row order but is sensitive to duplicates."""
    fields = columns(sorted(rows.columns))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*fields, *[field.isNull() for field in fields])
    hashed_df = rows.select(column(batch_column).alias("batch"), row_hash.alias("hash"))
    # Sum each 16-bit part separately: much faster than summing decimals, and cannot overflow up to 2^47 rows.
    hash_parts = [
        *(F.shiftright("hash", bits).bitwiseAND(0xFFFF) for bits in (0, 16, 32)),
        F.shiftright("hash", 48),
    ]
    batch_sums = hashed_df.groupBy("batch").agg(*map(F.sum, hash_parts)).collect()
    checksums = {
        batch: sum(total << 16 * i for i, total in enumerate(totals))
        for batch, *totals in batch_sums
    }
    if None in checksums:
        raise ValueError("every row needs a batch number that is not null")
    return checksums


def compute_rows_checksum(rows: DataFrame) -> int:
    """Return the checksum of all rows, treated as a single batch."""
    return batch_checksums(rows.withColumn("_batch", F.lit(0)), "_batch").get(0, 0)


def compute_files_checksum(spark: SparkSession, *paths: str) -> int:
    """Return a checksum that changes when a file under `paths` is added, removed or rewritten. Reads metadata only."""
    return _list_files(spark, *paths).agg(F.bit_xor("entry")).first()[0] or 0


def get_pending_batches(source_progress: Progress, recorded: Progress) -> list[int]:
    return sorted(
        batch
        for batch, checksum in get_batch_progress(source_progress).items()
        if checksum != recorded.get(batch)
    )


def filter_by_batches(
    rows: DataFrame, batch_column: str, batches: Collection[int]
) -> DataFrame:
    return rows.filter(column(batch_column).isin(list(batches)))


def ingest_new_rows(target: Table, source: Source, batch_column: str) -> Table:
    """Atomically append the source rows missing from `target`, without transforming them.

    New batches are copied as is. Only previously ingested batches whose checksum differs are compared with
    the stored rows, and a duplicate row is appended once per additional copy. A batch's recorded checksum
    changes whenever rows are appended to it, so downstream layers can find their pending batches from the progress.
    Accumulated appends are compacted in batch order, so reading one batch still skips the others.
    """

    def append_and_compact(rows: DataFrame, progress: Progress) -> Table:
        return compact_batches_if_due(target.append(rows, progress), [batch_column])

    backlog = Backlog(target.spark, source, batch_column, target.progress())
    if not target.exists():
        return target.replace(backlog.rows, backlog.after_all())
    if not backlog.pending:
        return target
    target_df = target.snapshot()
    new_batches = set(backlog.pending) - set(backlog.revised)
    new_df, revised_df = (
        align_to_schema(backlog.of(batches), target_df.schema)
        for batches in (new_batches, backlog.revised)
    )
    if not backlog.revised:
        return append_and_compact(new_df, backlog.after_all())

    with staged(
        revised_df.exceptAll(
            filter_by_batches(target_df, batch_column, backlog.revised)
        )
    ) as late_df:
        late_checksums = batch_checksums(late_df, batch_column)
        updated_checksums = {
            batch: backlog.applied[batch] + late_checksums.get(batch, 0)
            for batch in backlog.revised
        }
        return (
            append_and_compact(
                new_df.union(late_df), {**backlog.after_all(), **updated_checksums}
            )
            if late_checksums or new_batches
            else target
        )


def _list_files(spark: SparkSession, *paths: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    modified_ms = F.unix_millis("modificationTime")
    entries_df = files_df.select(
        modified_ms.alias("modified"),
        F.xxhash64("path", "length", modified_ms).alias("entry"),
    )
    # Coalesce because Spark sizes partitions as if it had to read the file contents.
    return entries_df.coalesce(spark.sparkContext.defaultParallelism)


def _compare_file_listing(
    listing: DataFrame, recorded: Progress
) -> tuple[Progress, bool]:
    """Return the file state to record, and whether the files up to the recorded watermark are unchanged."""
    is_old = F.col("modified") <= F.lit(recorded.get(_NEWEST_FILE))
    aggregates = (
        F.max("modified"),
        F.bit_xor("entry"),
        F.bit_xor(F.when(is_old, F.col("entry"))),
    )
    watermark_ms, all_files_checksum, old_files_checksum = listing.agg(
        *aggregates
    ).first()
    return {
        _NEWEST_FILE: watermark_ms,
        _FILES: all_files_checksum,
    }, _FILES in recorded and old_files_checksum == recorded[_FILES]
