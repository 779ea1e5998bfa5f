"""SCD Type 2 client history: every version of each client, with its validity period."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.arrivals import Backlog
from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.deltas import LOAD, upsert_load
from tierhouse.operators.history import (
    OPENS,
    VALID_FROM,
    VALID_TO,
    compute_scd2_updates,
)
from tierhouse.operators.joins import select_distinct_keys
from tierhouse.plans.clients.terms import DETAIL_COLUMNS, FEED, CLIENT_KEY
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import raw_path
from tierhouse.sources.scratch import StagingArea

_VERSION_COLUMNS = (
    "client_id",
    "change_id",
    *DETAIL_COLUMNS,
    VALID_FROM,
    VALID_TO,
    f"{VALID_TO} IS NULL AS is_current",
)


def clients_history_merge(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Merge newly arrived changes into silver `client_history`, and return every version of every client.

    A version is valid from the change that opened it until the next change to name, email or city;
    `valid_to` is exclusive, and null for the current version. Changes with a null client id or timestamp are
    dropped, and timestamp ties go to the last change logged. Late changes are applied in event-time order, even
    if that splits, shifts or removes versions, so batches and rows may arrive in any order.

    `client_history` is a view over the `client_timeline` table, which also retains no-op changes.
    Each load commits atomically with its progress. It merges only the existing rows of the affected
    clients, and writes only the rows that change.
    """
    lake = lake or Lakehouse.scratch(spark)
    timeline = BufferedTable.named(
        lake.silver, "client_timeline", ["client_id", VALID_FROM], [LOAD]
    )
    backlog = Backlog(spark, raw_path(data_dir, FEED), "batch_no", timeline.progress())
    if backlog.pending or not backlog.recorded:
        changes_df = backlog.of(backlog.pending)
        with StagingArea(spark) as staging:
            existing_df = (
                timeline.read_keys(
                    staging.store(select_distinct_keys(changes_df, CLIENT_KEY)), staging
                )
                if backlog.recorded
                else None
            )
            updates_df = compute_scd2_updates(
                existing_df,
                changes_df,
                "client_id",
                "changed_at",
                "change_id",
                DETAIL_COLUMNS,
            )
            upsert_load(timeline, updates_df, backlog.after_all())
    timeline.fold_if_due()
    timeline.expose("client_history", _VERSION_COLUMNS, OPENS)
    return timeline.read().filter(OPENS).selectExpr(*_VERSION_COLUMNS)
