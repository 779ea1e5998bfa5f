"""Streaming jobs for incoming customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.compaction import compact_if_due
from tierhouse.operators.joins import select_distinct_keys
from tierhouse.operators.merge import insert_missing
from tierhouse.operators.ratios import with_ratio
from tierhouse.plans.medallion import layers
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.scratch import ensure_size_stats, staged
from tierhouse.sources.tables import Table
from tierhouse.streaming.runner import (
    BOUNDED_BATCH_CONFIG,
    StreamConfig,
    StreamedTable,
    for_each_batch,
    read_raw_stream,
)

_GROUP_KEY = ("continent", "country")
_MEMBER_KEY = (*_GROUP_KEY, "id_client")


def stream_customers_to_silver(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    pace: StreamConfig = BOUNDED_BATCH_CONFIG,
) -> DataFrame:
    """Append raw customers to bronze `arrived_customers` and conformed rows to silver `arrived_clients`.

    A second stream loads silver from bronze, so silver never contains a row that is missing from bronze.
    """
    lake = lake or Lakehouse.scratch(spark)
    bronze = StreamedTable(
        lake.bronze("arrived_customers"), lake.stream_checkpoint("arrived_customers")
    )
    silver = StreamedTable(
        lake.silver("arrived_clients"), lake.stream_checkpoint("arrived_clients")
    )
    bronze.append(read_raw_stream(spark, data_dir, layers.RAW_CUSTOMERS, pace), pace)
    silver.append(layers.conform_clients(bronze.follow(pace)), pace)
    return silver.read()


def stream_clients_per_franchise(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    pace: StreamConfig = BOUNDED_BATCH_CONFIG,
) -> DataFrame:
    """Maintain gold `live_clients_per_franchise` with exact distinct counts, however late duplicates arrive.

    Silver `seen_clients` stores each client ID with its group and the load it first appeared in. Only
    first occurrences are added to silver `client_counts`, so history is never recounted.
    Deduplication uses a table instead of Spark's state store, which would shuffle every duplicate of
    a hot key to a single task. The stream compacts that table periodically.
    """
    lake = lake or Lakehouse.scratch(spark)
    seen_table = lake.silver("seen_clients")
    counts_table = lake.silver("client_counts")
    gold = lake.gold("live_clients_per_franchise")
    franchises = read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    franchise_counts = ensure_size_stats(
        layers.franchise_count(franchises).per(["country"])
    )

    def compute_kpi(client_counts: DataFrame) -> DataFrame:
        return with_ratio(
            client_counts, franchise_counts, ["country"], layers.RATIO_COL
        )

    def update_gold(batch_df: DataFrame) -> None:
        _insert_new_members(seen_table, batch_df)
        _update_member_counts(counts_table, seen_table)
        gold.replace(compute_kpi(counts_table.snapshot()))
        compact_if_due(seen_table, ["id_client", *_GROUP_KEY])

    gold.create_if_missing(
        lambda: compute_kpi(
            create_dataframe(
                spark, [], "continent string, country string, nb_clients bigint"
            )
        )
    )
    clients = layers.conform_clients(
        read_raw_stream(spark, data_dir, layers.RAW_CUSTOMERS, pace)
    )
    valid_clients = clients.filter(F.isnotnull("country")).select(*_MEMBER_KEY)
    for_each_batch(
        valid_clients,
        update_gold,
        lake.stream_checkpoint("client_counts"),
        pace,
        [seen_table, counts_table, gold],
    )
    return gold.read()


def _insert_new_members(seen_table: Table, clients: DataFrame) -> None:
    """Insert unseen member keys under the next load number. A row with a null ID still registers its group.

    Progress records only the load number, because loads cannot arrive out of order.
    """
    load_no = (seen_table.last_batch() or 0) + 1
    members = select_distinct_keys(clients, _MEMBER_KEY).withColumn(
        "load_no", F.lit(load_no).cast("bigint")
    )
    progress = {load_no: 0}
    if not seen_table.exists():
        seen_table.replace(members, progress)
        return
    with staged(members) as staged_df:
        insert_missing(
            seen_table,
            staged_df,
            _MEMBER_KEY,
            progress=progress,
            nulls_match=True,
            growing_key="id_client",
        )


def _update_member_counts(counts_table: Table, seen_table: Table) -> None:
    """Add unprocessed loads to `counts_table`. Parquet predicate pushdown skips the files of earlier loads."""
    new_members = seen_table.snapshot().filter(
        F.col("load_no") > (counts_table.last_batch() or 0)
    )
    totals = new_members.groupBy(*_GROUP_KEY).agg(
        F.count("id_client").alias("nb_clients")
    )
    if counts_table.exists():
        totals = (
            totals.union(counts_table.snapshot())
            .groupBy(*_GROUP_KEY)
            .agg(F.sum("nb_clients").alias("nb_clients"))
        )
    counts_table.replace(totals, seen_table.progress())
