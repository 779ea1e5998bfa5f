"""Jobs that merge one prepared batch into a target table.

The target is initialized from its raw table only if it does not exist yet, so in a persistent
lakehouse each run builds on the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.joins import (
    filter_matched,
    filter_unmatched,
    lookup_join,
    preserve_skew_join,
)
from tierhouse.operators.merge import insert_missing, upsert
from tierhouse.operators.ordering import skew_safe_sort
from tierhouse.plans.clients.terms import (
    CLIENTS,
    CLIENT_KEY,
    UPDATES,
    prepare_clients_table,
)
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.scratch import staged
from tierhouse.sources.tables import Table


def clients_merge_insert_only(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Insert the batch's new clients, leaving existing ones unchanged; return the table sorted by client id."""
    clients, updates = _load_target_and_batch(
        lake or Lakehouse.scratch(spark), data_dir
    )
    insert_missing(clients, updates.snapshot(), CLIENT_KEY)
    return skew_safe_sort(clients.read(), [F.asc("client_id")])


def clients_merge_upsert(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert the batch into the client table; return the table sorted by client id.

    The updated and inserted row counts are logged, as for every merge.
    """
    clients, updates = _load_target_and_batch(
        lake or Lakehouse.scratch(spark), data_dir
    )
    upsert(clients, updates.snapshot(), CLIENT_KEY)
    return skew_safe_sort(clients.read(), [F.asc("client_id")])


def clients_upsert_statistics(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert the batch and return the merge metrics. A matched row counts as updated even if it is unchanged."""
    clients, updates = _load_target_and_batch(
        lake or Lakehouse.scratch(spark), data_dir
    )
    stats = upsert(clients, updates.snapshot(), CLIENT_KEY)
    schema = "num_affected_rows bigint, num_updated_rows bigint, num_deleted_rows bigint, num_inserted_rows bigint"
    return create_dataframe(
        spark, [(stats.affected, stats.updated, 0, stats.inserted)], schema
    )


def clients_merge_reset_cycle(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Run both merge types from the same initial state, and report target statistics after each stage.

    The stages are load, insert-only merge, reset and upsert. `nb_rows_as_source` distinguishes the
    merges: it counts the target rows that equal their source row. The target is silver `trial_clients`,
    so a reset does not affect other jobs' merges.
    """
    lake = lake or Lakehouse.scratch(spark)
    clients = lake.silver("trial_clients")
    updates = lake.bronze(UPDATES)
    initial_df = read_raw(spark, data_dir, CLIENTS)
    batch_df = read_raw(spark, data_dir, UPDATES)

    def load_tables() -> None:
        run_concurrently(
            spark,
            lambda: clients.replace(initial_df),
            lambda: updates.replace(batch_df),
        )

    stages = {
        "loaded": load_tables,
        "insert_only": lambda: insert_missing(clients, updates.snapshot(), CLIENT_KEY),
        "reset": load_tables,
        "upsert": lambda: upsert(clients, updates.snapshot(), CLIENT_KEY),
    }
    report = []
    for stage, run_stage in stages.items():
        run_stage()
        report.append((stage, *_compute_target_stats(clients.read(), updates.read())))
    return create_dataframe(
        spark,
        report,
        "stage string, nb_rows bigint, nb_ids bigint, nb_rows_as_source bigint",
    )


def upsert_checked_by_lookup(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert the updates whose city is in the lookup, and overwrite silver `updates_quarantine` with the rest."""
    lake = lake or Lakehouse.scratch(spark)
    updates_df = read_raw(spark, data_dir, UPDATES)
    lookup_df = read_raw(spark, data_dir, "geo_lookup")
    rejected_df = filter_unmatched(updates_df, lookup_df, ["city"]).hint("rebalance")
    quarantine = lake.silver("updates_quarantine")
    clients, _ = run_concurrently(
        spark,
        lambda: prepare_clients_table(lake, data_dir),
        lambda: quarantine.replace(rejected_df),
    )
    with staged(filter_matched(updates_df, lookup_df, ["city"])) as valid_df:
        upsert(clients, valid_df, CLIENT_KEY)
    return clients.read()


def customers_upsert_by_name(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert the customer extract into bronze by column name, as it has reordered columns and an extra one."""
    customers = (lake or Lakehouse.scratch(spark)).bronze("sales_customers")
    customers.create_if_missing(lambda: read_raw(spark, data_dir, "sales_customers"))
    upsert(customers, read_raw(spark, data_dir, "customer_updates"), ["customerid"])
    return customers.read()


def _load_target_and_batch(lake: Lakehouse, data_dir: str) -> list[Table]:
    """Prepare the silver client table, load the update batch into bronze, and return both tables."""
    return run_concurrently(
        lake.spark,
        lambda: prepare_clients_table(lake, data_dir),
        lambda: lake.bronze(UPDATES).replace(read_raw(lake.spark, data_dir, UPDATES)),
    )


def _compute_target_stats(
    clients_df: DataFrame, updates_df: DataFrame
) -> tuple[int, int, int]:
    """Count the target's rows, distinct ids, and rows equal to their source row. Assumes one source row per id."""
    row_struct = F.struct(clients_df.columns)
    joined_df = lookup_join(
        clients_df,
        updates_df.select(*CLIENT_KEY, row_struct.alias("in_batch")),
        CLIENT_KEY,
        "left",
    )
    id_counts_df = (
        preserve_skew_join(joined_df)
        .groupBy(*CLIENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(row_struct == F.col("in_batch")).alias("as_source"),
        )
    )
    row_count, id_count, match_count = id_counts_df.agg(
        F.sum("copies"), F.count(*CLIENT_KEY), F.sum("as_source")
    ).first()
    return row_count or 0, id_count, match_count or 0
