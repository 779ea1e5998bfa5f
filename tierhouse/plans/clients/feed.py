"""Jobs for the raw client change feed, which can contain duplicates, late-arriving rows and null ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.merge import insert_missing, upsert, find_upsert_conflicts
from tierhouse.operators.ordering import with_running_total
from tierhouse.operators.replay import upsert_all_batches, upsert_each_batch
from tierhouse.plans.clients.terms import (
    CHANGE_ORDER,
    CLIENTS,
    DETAIL_COLUMNS,
    FEED,
    CLIENT_KEY,
    get_clients_replay_table,
    prepare_clients_table,
)
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import create_dataframe, raw_path, read_raw
from tierhouse.sources.scratch import staged


def feed_upsert_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing clients with multiple feed rows, which would make an upsert of the raw feed fail."""
    return find_upsert_conflicts(
        read_raw(spark, data_dir, CLIENTS), read_raw(spark, data_dir, FEED), CLIENT_KEY
    )


def feed_upsert_latest(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert each client's latest change in one merge, and overwrite silver `feed_quarantine` with null-id rows."""
    lake = lake or Lakehouse.scratch(spark)
    feed_df = read_raw(spark, data_dir, FEED)
    rejected_df = feed_df.filter(F.isnull("client_id")).hint("rebalance")
    quarantine = lake.silver("feed_quarantine")
    clients, _ = run_concurrently(
        spark,
        lambda: prepare_clients_table(lake, data_dir),
        lambda: quarantine.replace(rejected_df),
    )
    with staged(
        get_latest_per_key(
            feed_df.filter(F.isnotnull("client_id")), CLIENT_KEY, CHANGE_ORDER
        )
    ) as latest_df:
        upsert(clients, latest_df, CLIENT_KEY, unique_source=True)
    return clients.read()


def feed_upsert_replay(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Apply the backlog as one upsert per batch, in order; a rerun resumes with the pending batches.

    Within a batch a client's latest change wins, but a later batch overwrites an earlier one even with
    an older change. Each batch writes only its latest record per client and is immediately visible in the
    silver view `merge_clients_current`. A final rewrite merges all batches into `merge_clients` itself.

    A batch redelivered with different rows is reapplied, unless it is missing a client it originally wrote.
    That raises `LateBatchError`; use `start_over` to replay the full backlog on a fresh copy of the raw clients.
    """
    clients = get_clients_replay_table(
        lake or Lakehouse.scratch(spark), data_dir, start_over
    )
    upsert_each_batch(clients, raw_path(data_dir, FEED), "batch_no")
    return clients.fold().read()


def feed_upsert_catch_up(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Produce the same table as `feed_upsert_replay` in one step, skipping intermediate states.

    Both jobs record progress in the same format, so either can resume where the other stopped.
    """
    clients = get_clients_replay_table(
        lake or Lakehouse.scratch(spark), data_dir, start_over
    )
    upsert_all_batches(clients, raw_path(data_dir, FEED), "batch_no")
    return clients.fold().read()


def feed_replay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update, insert and target row counts that upserting each backlog batch would produce.

    No merge is run. A new client is inserted by their first batch and has one row from then on,
    while an existing client keeps their initial row count. The window holds one row per batch.
    """
    clients_df = read_raw(spark, data_dir, CLIENTS)
    client_batches_df = (
        read_raw(spark, data_dir, FEED).select("client_id", "batch_no").distinct()
    )
    target_counts_df = clients_df.groupBy("client_id").agg(
        F.count("*").alias("stored_rows")
    )
    is_first_batch = F.col("batch_no") == F.min("batch_no").over(
        Window.partitionBy("client_id")
    )
    rows_before = F.coalesce("stored_rows", F.when(is_first_batch, 0).otherwise(1))
    joined_df = client_batches_df.join(target_counts_df, "client_id", "left").select(
        "batch_no", F.when(F.isnotnull("client_id"), rows_before).alias("rows_before")
    )
    batch_stats_df = joined_df.groupBy("batch_no").agg(
        F.coalesce(F.sum("rows_before"), F.lit(0)).alias("updated"),
        F.count_if(F.col("rows_before") == 0).alias("inserted"),
    )
    return with_running_total(
        batch_stats_df, [F.col("batch_no")], "inserted", "inserted_so_far"
    ).select(
        "batch_no",
        (F.col("updated") + F.col("inserted")).alias("num_affected_rows"),
        F.col("updated").alias("num_updated_rows"),
        F.lit(0).cast("bigint").alias("num_deleted_rows"),
        F.col("inserted").alias("num_inserted_rows"),
        (F.col("inserted_so_far") + clients_df.count()).alias("nb_target_rows"),
    )


def feed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective changes of each batch's upsert: one row per batch and added or changed client.

    No merge is run. A client's latest record in a batch is compared with the one from their previous batch,
    or with the target rows for their first batch. The window holds at most one row per batch.
    """
    details = F.struct(*DETAIL_COLUMNS)
    clients_df = read_raw(spark, data_dir, CLIENTS)
    feed_df = read_raw(spark, data_dir, FEED)
    # All of a client's target rows equal an incoming record if and only if their min and max both do.
    target_bounds_df = clients_df.groupBy("client_id").agg(
        F.min(details).alias("lowest"), F.max(details).alias("highest")
    )
    latest_df = get_latest_per_key(
        feed_df.filter(F.isnotnull("client_id")),
        ["batch_no", *CLIENT_KEY],
        CHANGE_ORDER,
    )
    joined_df = latest_df.join(target_bounds_df, "client_id", "left").withColumn(
        "previous",
        F.lag(details).over(Window.partitionBy("client_id").orderBy("batch_no")),
    )
    previous = F.col("previous")
    status = (
        F.when(previous.isNotNull(), F.when(previous != details, "changed"))
        .when(F.isnull("lowest"), "added")
        .when((F.col("lowest") != details) | (F.col("highest") != details), "changed")
    )
    change_log_df = joined_df.select(
        "batch_no", "client_id", status.alias("status"), "change_id", *DETAIL_COLUMNS
    )
    return change_log_df.filter(F.isnotnull("status"))


def feed_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients left with stale details after a batch-order replay because an older change arrived late.

    `feed_upsert_replay` and `feed_upsert_latest` give different results for these clients. Each row
    identifies the change that the replay keeps and the newer one that it overwrote.
    """
    change = F.struct(
        "change_id", "batch_no", F.struct(*DETAIL_COLUMNS).alias("details")
    )
    feed_df = read_raw(spark, data_dir, FEED).filter(F.isnotnull("client_id"))
    comparison_df = feed_df.groupBy("client_id").agg(
        F.max_by(change, F.struct("batch_no", *CHANGE_ORDER)).alias("kept"),
        F.max_by(change, F.struct(*CHANGE_ORDER)).alias("latest"),
    )
    return comparison_df.filter(
        F.col("kept.details") != F.col("latest.details")
    ).select(
        "client_id",
        F.col("kept.change_id").alias("kept_change_id"),
        F.col("kept.batch_no").alias("kept_batch_no"),
        F.col("latest.change_id").alias("latest_change_id"),
        F.col("latest.batch_no").alias("latest_batch_no"),
    )


def feed_insert_only_rerun(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run an insert-only merge of the raw feed twice on a fresh copy of the clients, and report each run.

    This shows that retries are not idempotent: null ids never match, so every run inserts those rows again.
    """
    clients = (
        (lake or Lakehouse.scratch(spark))
        .silver("retried_clients")
        .replace(read_raw(spark, data_dir, CLIENTS))
    )
    feed_df = read_raw(spark, data_dir, FEED)

    def count_rows_and_null_ids() -> tuple[int, int]:
        return tuple(
            clients.read().agg(F.count("*"), F.count_if(F.isnull("client_id"))).first()
        )

    report = []
    _, null_ids_before = count_rows_and_null_ids()
    for run_no in (1, 2):
        stats = insert_missing(clients, feed_df, CLIENT_KEY)
        row_count, null_ids_after = count_rows_and_null_ids()
        report.append(
            (run_no, stats.inserted, null_ids_after - null_ids_before, row_count)
        )
        null_ids_before = null_ids_after
    schema = "run_no int, num_inserted_rows bigint, nb_null_id_rows bigint, nb_target_rows bigint"
    return create_dataframe(spark, report, schema)
