"""Compact frequently appended tables to limit folder and file counts with low write amplification.

Every few appends are rewritten as one part, together with any earlier parts that are not significantly larger.
Each part is therefore at least twice the size of the next, so both the number of parts and the number of times
a row is rewritten grow logarithmically with the table size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierhouse.functions.names import columns
from tierhouse.functions.positions import deterministic_salt
from tierhouse.sources.scratch import estimate_size_bytes
from tierhouse.sources.tables import ROWS_PER_FILE, Table

MOST_LOOSE_APPENDS = 8
TARGET_FILE_BYTES = 128 * 1024**2

_GROWTH_FACTOR = 2
_TIE_BREAK_COL = "_tie_break"


def compact_if_due(table: Table, sort_columns: Sequence[str]) -> Table:
    """Compact the table once enough appends have accumulated.

    Call from the table's single writer after an append. Rows and progress are preserved, even on failure.

    The new files are range-partitioned by `sort_columns`, so key lookups can still skip most of them. Rows that
    tie on those columns are salted across as many files as needed.
    """
    if table.loose_appends() < MOST_LOOSE_APPENDS:
        return table
    retained_sizes = [estimate_size_bytes(part) for part in table.settled_parts()]
    total_bytes = estimate_size_bytes(table.snapshot())
    while retained_sizes and retained_sizes[-1] < _GROWTH_FACTOR * (
        total_bytes - sum(retained_sizes)
    ):
        retained_sizes.pop()

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        num_files = math.ceil(
            max(
                estimate_size_bytes(df) / TARGET_FILE_BYTES,
                df.count() / ROWS_PER_FILE,
                1,
            )
        )
        partitioned_df = df.withColumn(
            _TIE_BREAK_COL, deterministic_salt(df)
        ).repartitionByRange(num_files, *columns(sort_columns), _TIE_BREAK_COL)
        return partitioned_df.drop(_TIE_BREAK_COL).sortWithinPartitions(
            columns(sort_columns)
        )

    return table.rewrite(repartition_and_sort, keep=len(retained_sizes))


def compact_batches_if_due(table: Table, sort_columns: Sequence[str]) -> Table:
    """Like `compact_if_due` with twice the threshold, as numbered batches are larger and rarer than micro-batches."""
    return (
        compact_if_due(table, sort_columns)
        if table.loose_appends() >= 2 * MOST_LOOSE_APPENDS
        else table
    )
