"""Gold table diagnostics: dropped countries, double counting and the impact of an update extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.names import all_not_null
from tierhouse.operators.joins import (
    select_distinct_keys,
    equi_join,
    flag_matched,
    join_summaries,
)
from tierhouse.operators.ratios import DistinctCount
from tierhouse.plans.medallion import layers
from tierhouse.sources.raw import read_raw


def kpi_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each country appears in the gold table and how many client-franchise pairs it has.

    `nb_pairs` is the cardinality of a row-level join on country, computed without running that join.
    """
    customers_df = read_raw(spark, data_dir, layers.RAW_CUSTOMERS)
    franchises_df = read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    counts_df = join_summaries(
        ["country"],
        customers_df.groupBy("country").agg(F.count("*").alias("nb_client_rows")),
        franchises_df.groupBy("country").agg(F.count("*").alias("nb_franchise_rows")),
    ).fillna(0, ["nb_client_rows", "nb_franchise_rows"])

    client_rows = F.col("nb_client_rows")
    franchise_rows = F.col("nb_franchise_rows")
    status = (
        F.when(F.isnull("country"), "null_country")
        .when(franchise_rows == 0, "clients_only")
        .when(client_rows == 0, "franchises_only")
        .otherwise("matched")
    )
    pair_count = F.when(F.isnull("country"), 0).otherwise(client_rows * franchise_rows)
    return counts_df.select(
        "country",
        status.alias("status"),
        client_rows,
        franchise_rows,
        pair_count.alias("nb_pairs"),
    )


def country_continent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries mapped to multiple continents in the customer data, whose franchises are repeated in gold.

    The continent with the most clients is flagged `is_main`; ties go to the first in lexicographic order.
    """
    customers_df = read_raw(spark, data_dir, layers.RAW_CUSTOMERS).filter(
        all_not_null(["country", "continent"])
    )
    counts_df = DistinctCount(customers_df, "customerid", "nb_clients").per(
        ["country", "continent"]
    )
    country_stats_df = counts_df.groupBy("country").agg(
        F.count("*").alias("nb_continents"),
        F.min_by("continent", F.struct(-F.col("nb_clients"), "continent")).alias(
            "main_continent"
        ),
    )
    conflicts_df = counts_df.join(
        country_stats_df.filter(F.col("nb_continents") > 1), "country"
    )
    is_main = F.col("continent") == F.col("main_continent")
    return conflicts_df.select(
        "country", "continent", "nb_clients", is_main.alias("is_main")
    )


def kpi_changes_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which gold rows a customer update extract would add, remove or change. Nothing is written.

    Both versions are counted in one pass: an existing customer row is in the new version unless the
    extract contains its id, and the extract's rows are only in the new version.
    """
    key_columns = ["continent", "country", "customerid"]
    updates_df = read_raw(spark, data_dir, "customer_updates").select(key_columns)
    customers_df = flag_matched(
        read_raw(spark, data_dir, layers.RAW_CUSTOMERS),
        updates_df,
        ["customerid"],
        "replaced",
    )
    existing_df = customers_df.select(
        *key_columns, F.lit(True).alias("in_old"), (~F.col("replaced")).alias("in_new")
    )
    combined_df = existing_df.union(
        updates_df.select(*key_columns, F.lit(False), F.lit(True))
    )
    membership_df = combined_df.groupBy(key_columns).agg(
        F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new")
    )

    def count_clients(version_flag: str) -> Column:
        """Count a group's clients in this version: null if it has no rows, and 0 if all its ids are null."""
        return F.sum(F.when(F.col(version_flag), F.isnotnull("customerid").cast("int")))

    counts_df = membership_df.groupBy("continent", "country").agg(
        count_clients("in_old").alias("old_clients"),
        count_clients("in_new").alias("new_clients"),
    )
    status = (
        F.when(F.isnull("old_clients"), "added")
        .when(F.isnull("new_clients"), "removed")
        .when(F.col("old_clients") == F.col("new_clients"), "unchanged")
        .otherwise("changed")
    )
    countries_df = select_distinct_keys(
        read_raw(spark, data_dir, layers.RAW_FRANCHISES), ["country"]
    )
    gold_counts_df = equi_join(counts_df, countries_df, ["country"], "left_semi")
    return gold_counts_df.select(
        "continent", "country", status.alias("status"), "old_clients", "new_clients"
    )
