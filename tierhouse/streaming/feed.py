"""Streaming jobs for the client change feed, which has at-least-once, unordered delivery.

Both jobs detect new changes by comparing against their target table. They need no streaming state
and remain correct even if the checkpoint is lost and the entire feed is replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.compaction import compact_if_due
from tierhouse.operators.merge import insert_missing
from tierhouse.plans.clients.terms import (
    CHANGE_ORDER,
    CLIENTS,
    DETAIL_COLUMNS,
    FEED,
    CLIENT_KEY,
)
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.scratch import staged
from tierhouse.streaming.runner import (
    BOUNDED_BATCH_CONFIG,
    StreamConfig,
    for_each_batch,
    read_raw_stream,
)


def stream_feed_insert_only(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    pace: StreamConfig = BOUNDED_BATCH_CONFIG,
) -> DataFrame:
    """Ingest the change feed into bronze `client_feed`, deduplicating on `change_id` however late duplicates arrive.

    The stream compacts its own appends, so it can run indefinitely without slowing down or needing a second writer.
    """
    lake = lake or Lakehouse.scratch(spark)
    feed = read_raw_stream(spark, data_dir, FEED, pace)
    bronze = lake.bronze(FEED).create_if_missing(
        lambda: create_dataframe(spark, [], feed.schema)
    )

    def insert_new_changes(batch_df: DataFrame) -> None:
        with staged(batch_df.dropDuplicates(["change_id"])) as staged_df:
            insert_missing(bronze, staged_df, ["change_id"], growing_key="change_id")
        compact_if_due(bronze, ["change_id"])

    for_each_batch(
        feed, insert_new_changes, lake.stream_checkpoint(FEED), pace, [bronze]
    )
    return bronze.read()


def stream_clients_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    pace: StreamConfig = BOUNDED_BATCH_CONFIG,
) -> DataFrame:
    """Upsert changes into silver `live_clients` without letting late-arriving changes overwrite newer ones.

    Each row stores the timestamp and ID of its source change and is updated only by a later change.
    Both are null in the initial rows, so any change updates them. `live_clients` is a view: each
    micro-batch buffers only its newer changes, and the base table is rewritten once enough accumulate.
    """
    lake = lake or Lakehouse.scratch(spark)
    feed = read_raw_stream(spark, data_dir, FEED, pace)
    changes = feed.filter(F.isnotnull("client_id")).select(
        *CLIENT_KEY, *DETAIL_COLUMNS, *CHANGE_ORDER
    )
    null_order_columns = {
        name: F.lit(None).cast(feed.schema[name].dataType) for name in CHANGE_ORDER
    }
    clients = BufferedTable.named(
        lake.silver, "live_clients", CLIENT_KEY, CHANGE_ORDER, repeats_keys=True
    )
    clients.base.create_if_missing(
        lambda: read_raw(spark, data_dir, CLIENTS).withColumns(null_order_columns)
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        clients.fold_if_due()
        clients.upsert(get_latest_per_key(batch_df, CLIENT_KEY, CHANGE_ORDER))

    for_each_batch(
        changes,
        upsert_batch,
        lake.stream_checkpoint("live_clients"),
        pace,
        [clients.base, clients.changes],
    )
    return clients.read().drop(*CHANGE_ORDER)
