"""Data quality jobs that profile and validate the sources before a load, and audit the layers afterwards."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.errors import AuditError
from tierhouse.operators.conform import (
    REASON_COL,
    first_failure_reason,
    split_by_reason,
)
from tierhouse.operators.joins import select_distinct_keys, flag_matched, join_summaries
from tierhouse.operators.ordering import preview
from tierhouse.operators.profile import compute_table_checksum, profile_columns
from tierhouse.plans.medallion import layers
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.scratch import ensure_size_stats


def customers_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return a deterministic preview of the customer source: the rows with the lowest IDs."""
    return preview(read_raw(spark, data_dir, layers.RAW_CUSTOMERS), count)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts per customer column, to assess its suitability for silver."""
    return profile_columns(read_raw(spark, data_dir, layers.RAW_CUSTOMERS))


def silver_clients_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Validate customers for the KPI and return the quarantined rows with their rejection reason.

    Valid rows overwrite silver `valid_clients`, and rejected rows overwrite `clients_quarantine`.
    """
    lake = lake or Lakehouse.scratch(spark)
    clients = layers.conform_clients(read_raw(spark, data_dir, layers.RAW_CUSTOMERS))
    countries = ensure_size_stats(
        select_distinct_keys(
            read_raw(spark, data_dir, layers.RAW_FRANCHISES), ["country"]
        )
    )
    reason = first_failure_reason(
        {
            "null_id": F.isnull("id_client"),
            "null_country": F.isnull("country"),
            "no_franchise": ~F.col("has_franchise"),
        }
    )
    flagged = flag_matched(clients, countries, ["country"], "has_franchise")
    valid, rejected = split_by_reason(
        flagged.select(*clients.columns, reason.alias(REASON_COL))
    )
    valid_table = lake.silver("valid_clients")
    quarantine = lake.silver("clients_quarantine")
    # Rejected rows are sparse: without the rebalance, every input split would write its own small file.
    run_concurrently(
        spark,
        lambda: valid_table.replace(valid),
        lambda: quarantine.replace(rejected.hint("rebalance")),
    )
    return quarantine.read()


def layer_row_audit(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild the layers and count rows and keys in all five tables; fail on a row count mismatch with a source."""
    lake = lake or Lakehouse.scratch(spark)
    layers.build_all_layers(lake, data_dir)
    return audit_layers(lake, data_dir)


def layer_content_audit(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Check whether each bronze and silver table contains exactly the rows expected from the current sources.

    Row counts cannot detect modified values, so this compares checksums, with one scan per table and no
    row-level shuffle. A missing table has `is_faithful` set to false and a null `nb_rows`. The layers are
    built first only if all four tables are missing.
    """
    lake = lake or Lakehouse.scratch(spark)
    customers, franchises = (
        read_raw(spark, data_dir, name)
        for name in (layers.RAW_CUSTOMERS, layers.RAW_FRANCHISES)
    )
    audit_targets = {
        ("bronze", layers.RAW_CUSTOMERS): (
            lake.bronze(layers.RAW_CUSTOMERS),
            customers,
        ),
        ("bronze", layers.RAW_FRANCHISES): (
            lake.bronze(layers.RAW_FRANCHISES),
            franchises,
        ),
        ("silver", layers.CLIENTS): (
            lake.silver(layers.CLIENTS),
            layers.conform_clients(customers),
        ),
        ("silver", layers.FRANCHISES): (
            lake.silver(layers.FRANCHISES),
            layers.conform_franchises(franchises),
        ),
    }
    if not any(table.exists() for table, _ in audit_targets.values()):
        layers.build_all_layers(lake, data_dir)
    checksums = [
        compute_table_checksum(df).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.struct("*").alias(side),
        )
        for (layer, name), (table, source) in audit_targets.items()
        for side, df in (
            ("stored", table.read() if table.exists() else None),
            ("source", source),
        )
        if df is not None
    ]
    return join_summaries(["layer", "table_name"], *checksums).select(
        "layer",
        "table_name",
        F.col("stored.nb_rows"),
        F.col("source.nb_rows").alias("nb_source_rows"),
        F.col("stored").eqNullSafe(F.col("source")).alias("is_faithful"),
    )


def audit_layers(lake: Lakehouse, data_dir: str) -> DataFrame:
    """Return row, distinct key and null key counts per table, after reconciling row counts with the sources."""
    keyed_tables = {
        ("bronze", layers.RAW_CUSTOMERS): (
            lake.bronze(layers.RAW_CUSTOMERS),
            "customerid",
        ),
        ("bronze", layers.RAW_FRANCHISES): (
            lake.bronze(layers.RAW_FRANCHISES),
            "franchiseid",
        ),
        ("silver", layers.CLIENTS): (lake.silver(layers.CLIENTS), "id_client"),
        ("silver", layers.FRANCHISES): (lake.silver(layers.FRANCHISES), "franchiseid"),
        ("gold", layers.KPI_TABLE): (lake.gold(layers.KPI_TABLE), "country"),
    }
    key_profiles = [
        profile_columns(table.read().select(key)).select(
            F.lit(layer), F.lit(name), "nb_rows", "nb_distinct", "nb_null"
        )
        for (layer, name), (table, key) in keyed_tables.items()
    ]
    metrics = reduce(DataFrame.union, key_profiles).collect()

    row_counts = {(layer, name): nb_rows for layer, name, nb_rows, *_ in metrics}
    for source, silver_name in (
        (layers.RAW_CUSTOMERS, layers.CLIENTS),
        (layers.RAW_FRANCHISES, layers.FRANCHISES),
    ):
        expected = read_raw(lake.spark, data_dir, source).count()
        for layer, name in (("bronze", source), ("silver", silver_name)):
            if row_counts[layer, name] != expected:
                raise AuditError(
                    f"{layer} {name} has {row_counts[layer, name]} rows, but {source} has {expected}"
                )
    schema = "layer string, table_name string, nb_rows bigint, nb_keys bigint, nb_null_keys bigint"
    return create_dataframe(lake.spark, metrics, schema)
