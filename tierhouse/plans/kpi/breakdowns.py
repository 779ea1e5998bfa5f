"""Clients per franchise at grains other than the gold table's."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import rounded_ratio
from tierhouse.functions.text import normalize_text
from tierhouse.operators.joins import (
    select_distinct_keys,
    equi_join,
    filter_matched,
    lookup_join,
    join_summaries,
)
from tierhouse.operators.ratios import DistinctCount, ratio_of_distinct
from tierhouse.plans.medallion import layers
from tierhouse.sources.raw import read_raw
from tierhouse.sources.scratch import ensure_size_stats


def continent_clients_per_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct country, client and franchise counts, and clients per franchise, by continent.

    An id can occur in several countries, so these counts cannot be rolled up from the gold table.
    Only countries with a franchise are included, and a franchise counts for each continent of its country.
    """
    customers_df = read_raw(spark, data_dir, layers.RAW_CUSTOMERS)
    franchises_df = read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    all_countries_df = select_distinct_keys(customers_df, ["continent", "country"])
    countries_df = ensure_size_stats(
        equi_join(
            all_countries_df,
            select_distinct_keys(franchises_df, ["country"]),
            ["country"],
            "left_semi",
        )
    )
    matched_customers_df = filter_matched(customers_df, countries_df, ["country"])
    matched_franchises_df = lookup_join(
        franchises_df.select("country", "franchiseid"),
        countries_df,
        ["country"],
        "inner",
    )

    counts_df = join_summaries(
        ["continent"],
        DistinctCount(countries_df, "country", "nb_countries").per(["continent"]),
        DistinctCount(matched_customers_df, "customerid", "nb_clients").per(
            ["continent"]
        ),
        layers.franchise_count(matched_franchises_df).per(["continent"]),
    )
    return counts_df.withColumn(
        layers.RATIO_COL, rounded_ratio(F.col("nb_clients"), F.col("nb_franchises"))
    )


def kpi_by_franchise_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of a country's clients to its franchises of each size, by continent, country and size."""
    clients_df = layers.conform_clients(read_raw(spark, data_dir, layers.RAW_CUSTOMERS))
    franchises_df = read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    count_by_size = DistinctCount(
        franchises_df, "franchiseid", "nb_franchises", also_by=["size"]
    )
    return ratio_of_distinct(
        layers.client_count(clients_df), count_by_size, ["country"], layers.RATIO_COL
    )


def kpi_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients per franchise for each city that has both, distinguishing same-named cities by country."""
    client_count = DistinctCount(
        read_raw(spark, data_dir, layers.RAW_CUSTOMERS), "customerid", "nb_clients"
    )
    franchise_count = layers.franchise_count(
        read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    )
    return ratio_of_distinct(
        client_count, franchise_count, ["country", "city"], layers.RATIO_COL
    )


def kpi_normalized_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold metrics after trimming location names and normalizing their case and Unicode form."""
    clients_df = layers.conform_clients(read_raw(spark, data_dir, layers.RAW_CUSTOMERS))
    franchises_df = read_raw(spark, data_dir, layers.RAW_FRANCHISES).select(
        "franchiseid", "country"
    )
    return layers.compute_clients_per_franchise(
        _with_normalized_names(clients_df, ["country", "continent"]),
        _with_normalized_names(franchises_df, ["country"]),
    )


def _with_normalized_names(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Normalize the columns once per distinct combination of values, since each call uses reflection."""
    normalized = F.struct(
        [normalize_text(F.col(name)).alias(name) for name in column_names]
    )
    lookup_df = ensure_size_stats(
        select_distinct_keys(df, column_names).withColumn("_unified", normalized)
    )
    joined_df = lookup_join(df, lookup_df, column_names, "inner", nulls_match=True)
    return joined_df.withColumns(
        {name: F.col("_unified")[name] for name in column_names}
    ).drop("_unified")
