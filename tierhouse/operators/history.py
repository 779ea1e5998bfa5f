"""Build SCD Type 2 history from a change log, with support for late-arriving changes.

A timeline stores every deduplicated change, including no-ops, because a late change inserted just before
a no-op can make it open a new version. A merge therefore only needs to insert and update rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns, all_not_null
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.ordering import SkewSafeWindow

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
OPENS = "opens_version"


def compute_scd2_updates(
    timeline: DataFrame | None,
    changes: DataFrame,
    key: str,
    time_col: str,
    seq_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert into `timeline`, one per key and `valid_from`, or all rows if it is None.

    The output has the key, `seq_col`, `tracked_cols`, `valid_from`, `valid_to` and `opens_version`. Changes
    with a null key or timestamp are dropped, and ties on both are resolved by the highest `seq_col`. A change
    opens a version if it is the first for its key or its tracked columns differ from the previous change
    (null-safe comparison). Only those rows have a `valid_to`. Already merged changes produce no output.
    """
    change = F.struct(columns([seq_col, *tracked_cols])).alias("_change")
    state = F.struct(column(seq_col), OPENS, VALID_TO)
    df = changes.filter(all_not_null([key, time_col])).select(
        column(key), column(time_col).alias(VALID_FROM), change
    )
    agg_exprs = [F.max("_change").alias("_change")]
    if timeline is not None:
        existing = _get_affected_versions(timeline, df, key).select(
            column(key), VALID_FROM, change, state.alias("_stored")
        )
        df = df.unionByName(existing, allowMissingColumns=True)
        agg_exprs.append(F.max("_stored").alias("_stored"))
    deduplicated = (
        df.groupBy(column(key), VALID_FROM)
        .agg(*agg_exprs)
        .select("*", "_change.*")
        .drop("_change")
    )

    window = SkewSafeWindow(deduplicated, key, VALID_FROM)
    tracked_values = F.struct(columns(tracked_cols))
    flagged = window.with_preceding(window.rows, tracked_values, "_before")
    flagged = flagged.withColumn(
        OPENS, ~tracked_values.eqNullSafe(F.col("_before"))
    ).drop("_before")
    updates = window.with_following(
        flagged, F.when(F.col(OPENS), F.col(VALID_FROM)), VALID_TO
    )
    updates = updates.withColumn(VALID_TO, F.when(F.col(OPENS), F.col(VALID_TO)))
    if timeline is not None:
        updates = updates.filter(~state.eqNullSafe(F.col("_stored")))
    return updates.select(
        *columns([key, seq_col, *tracked_cols]), VALID_FROM, VALID_TO, OPENS
    )


def _get_affected_versions(
    timeline: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return each changed key's rows from its earliest new change onward, plus the version active just before."""
    since = F.col("_since")
    earliest = changes.groupBy(column(key)).agg(F.min(VALID_FROM).alias("_since"))
    overlaps_changes = F.col(OPENS) & (F.isnull(VALID_TO) | (F.col(VALID_TO) >= since))
    return lookup_join(timeline, earliest, [key], "inner").filter(
        (F.col(VALID_FROM) >= since) | overlaps_changes
    )
