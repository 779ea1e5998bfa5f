"""Incrementally maintain aggregates over a current-state table using signed deltas.

Each load of a `BufferedTable` tags its rows with a load number, and superseded rows are retained until the next
compaction. Totals as of an earlier load can therefore be updated by subtracting the rows that were current then
and adding their replacements, only for the keys changed since. The load number is committed with the totals,
so a failure between the two table writes neither loses nor double-counts a delta.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.operators.buffered import BufferedTable, KeySubset
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.joins import select_distinct_keys
from tierhouse.operators.pruning import prune_by_keys
from tierhouse.sources.scratch import staged
from tierhouse.sources.tables import Progress, Table

LOAD, SIGN = "load_no", "sign"


@dataclass(frozen=True)
class TotalsSpec:
    """Aggregates per `by` group: a row `count`, and `sums`, which maps each output name to an integer column.

    Each sum has a `<name>_terms` count of its non-null inputs, used to detect when it should revert to null.
    """

    by: Sequence[str]
    count: str
    sums: Mapping[str, str]

    def of(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(column(value)).alias(name) for name, value in self.sums.items()]
        term_counts = [
            F.count(column(value)).alias(_term_count_name(name))
            for name, value in self.sums.items()
        ]
        return df.groupBy(columns(self.by)).agg(
            F.count("*").alias(self.count), *sums, *term_counts
        )

    def updated(self, totals: DataFrame, signed_df: DataFrame) -> DataFrame:
        """Add rows with `sign` 1 to `totals` and subtract those with -1. Empty groups are dropped."""
        sign = F.col(SIGN)
        deltas = {
            self.count: sign,
            # Use decimals: an intermediate sum can overflow 64 bits even if the initial and final values fit.
            **{
                name: column(value).cast("decimal(19,0)") * sign
                for name, value in self.sums.items()
            },
            **{
                _term_count_name(name): column(value).isNotNull().cast("int") * sign
                for name, value in self.sums.items()
            },
        }
        unioned = totals.unionByName(
            signed_df.withColumns(deltas).select(columns([*self.by, *deltas]))
        )
        summed = unioned.groupBy(columns(self.by)).agg(
            *[F.sum(column(n)).cast("bigint").alias(n) for n in deltas]
        )
        nullable_sums = {
            name: F.when(column(_term_count_name(name)) > 0, column(name))
            for name in self.sums
        }
        return summed.filter(column(self.count) > 0).withColumns(nullable_sums)

    def shown(self, totals: DataFrame) -> DataFrame:
        """Return the totals without the internal `<name>_terms` columns."""
        return totals.drop(*map(_term_count_name, self.sums))


def upsert_load(table: BufferedTable, latest_df: DataFrame, progress: Progress) -> None:
    """Upsert rows tagged with the table's next `load_no`. The table's `order` must end with that column."""
    load_no = table.progress().get(LOAD, 0) + 1
    table.upsert(
        latest_df.withColumn(LOAD, F.lit(load_no)), {**progress, LOAD: load_no}
    )


def update_totals(
    target: Table,
    spec: TotalsSpec,
    source: BufferedTable,
    transform: Callable[[DataFrame], DataFrame],
    *,
    fixed: DataFrame | None = None,
    basis: int = 0,
    excerpt: KeySubset | None = None,
) -> Table:
    """Refresh `target` with the `spec` totals of `transform(current source rows)`. Call before compacting the source.

    `transform` must preserve the `sign` column. It may combine rows with the same sign and first key column,
    since it receives either all of them or none. `fixed` holds static rows that also have that key and are
    aggregated with the source. `basis` is a checksum of `fixed` and any other inputs to `transform`. An `excerpt`
    of the source avoids scanning its base table, and must contain every key loaded since the last refresh.

    A full recompute happens only on the first run, if `basis` changed, or if unprocessed loads were compacted.
    """
    committed = target.progress()
    latest = {LOAD: source.progress()[LOAD], "basis": basis}
    if committed == latest:
        return target
    if (
        committed.get("basis") != basis
        or not source.base.progress()[LOAD] <= committed[LOAD] < latest[LOAD]
    ):
        df = (
            source.read()
            if fixed is None
            else source.read().unionByName(fixed, allowMissingColumns=True)
        )
        return target.replace(spec.of(transform(df.withColumn(SIGN, F.lit(1)))), latest)

    is_processed = F.col(LOAD) <= committed[LOAD]
    with staged(
        select_distinct_keys(
            source.changes.snapshot().filter(~is_processed), source.keys[:1]
        )
    ) as changed_keys:
        versions = _build_signed_rows(
            source.versions(excerpt), changed_keys, is_processed
        )
        df = get_latest_per_key(versions, [*source.keys, SIGN], source.order)
        if fixed is not None:
            df = df.unionByName(
                _build_signed_rows(fixed, changed_keys, F.lit(True)),
                allowMissingColumns=True,
            )
        return target.rewrite(
            lambda existing: spec.updated(existing, transform(df)), latest
        )


def _build_signed_rows(df: DataFrame, keys_df: DataFrame, is_old: Column) -> DataFrame:
    """Emit rows matching `keys_df` with sign 1 (new state), and old rows again with sign -1 (previous state)."""
    return prune_by_keys(df, keys_df).withColumn(
        SIGN, F.explode(F.when(is_old, F.lit([1, -1])).otherwise(F.lit([1])))
    )


def _term_count_name(name: str) -> str:
    return f"{name}_terms"
