"""Jobs that validate sales against the location lookup and maintain the lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import rounded_ratio
from tierhouse.functions.text import normalize_text
from tierhouse.operators.conform import REASON_COL, first_failure_reason
from tierhouse.operators.joins import (
    select_distinct_keys,
    equi_join,
    flag_matched,
    filter_matched,
    filter_unmatched,
    join_summaries,
)
from tierhouse.operators.merge import insert_missing
from tierhouse.operators.sketches import find_frequent_values
from tierhouse.plans.medallion import layers
from tierhouse.plans.sales.terms import (
    ENTRY_KEY,
    LOOKUP,
    LOCATION_KEY,
    SALES,
    get_customer_locations,
    aggregate_sales,
)
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import read_raw
from tierhouse.sources.scratch import staged


def confirmed_sales_all_continents(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite silver `confirmed_sales`, and report the count and amount of confirmed sales per continent."""
    sales = read_raw(spark, data_dir, SALES)
    confirmed = (lake or Lakehouse.scratch(spark)).silver("confirmed_sales")
    confirmed.replace(
        filter_matched(sales, read_raw(spark, data_dir, LOOKUP), LOCATION_KEY)
    )
    source_counts = sales.groupBy("continent").agg(F.count("*").alias("nb_rows"))
    totals = aggregate_sales(confirmed.read(), ["continent"]).toDF(
        "continent", "nb_confirmed", "confirmed_amount"
    )
    return join_summaries(["continent"], source_counts, totals).fillna(
        0, ["nb_confirmed"]
    )


def sales_lookup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with no match in the lookup, each with the first applicable rejection reason."""
    sales = read_raw(spark, data_dir, SALES)
    lookup = read_raw(spark, data_dir, LOOKUP)
    rejects = flag_matched(
        filter_unmatched(sales, lookup, LOCATION_KEY), lookup, ["city"], "is_listed"
    )
    reason = first_failure_reason(
        {
            "null_city": F.isnull("city"),
            "unknown_city": ~F.col("is_listed"),
            "null_continent": F.isnull("continent"),
            "continent_mismatch": F.lit(True),
        }
    )
    return rejects.select(*sales.columns, reason.alias(REASON_COL))


def sales_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for unmatched locations, with the sales totals each would recover.

    A correction is suggested if the location matches exactly one lookup location after normalizing case,
    surrounding spaces and accent encoding. Normalization runs once per location rather than once per sale.
    """
    normalized_key = F.struct(
        *[normalize_text(F.col(name)).alias(name) for name in LOCATION_KEY]
    ).alias("spelling")
    lookup_keys = select_distinct_keys(read_raw(spark, data_dir, LOOKUP), LOCATION_KEY)
    candidates = (
        lookup_keys.select(normalized_key, F.struct(*LOCATION_KEY).alias("place"))
        .filter(F.isnotnull("spelling.city") & F.isnotnull("spelling.continent"))
        .groupBy("spelling")
        .agg(F.count("*").alias("nb_places"), F.min("place").alias("place"))
        .filter(F.col("nb_places") == 1)
    )
    unmatched = equi_join(
        aggregate_sales(read_raw(spark, data_dir, SALES), LOCATION_KEY),
        lookup_keys,
        LOCATION_KEY,
        "left_anti",
    )
    return (
        unmatched.select("*", normalized_key)
        .join(candidates, "spelling")
        .select(
            *LOCATION_KEY,
            F.col("place.city").alias("lookup_city"),
            F.col("place.continent").alias("lookup_continent"),
            "nb_sales",
            "total_amount",
        )
    )


def geo_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with multiple lookup rows, whether those rows conflict, and the number of affected sales."""
    lookup = read_raw(spark, data_dir, LOOKUP).filter(F.isnotnull("city"))
    city_stats = lookup.groupBy("city").agg(
        F.count("*").alias("nb_lookup_rows"),
        F.count_distinct("country").alias("nb_countries"),
        F.count_distinct("continent").alias("nb_continents"),
    )
    is_ambiguous = F.greatest("nb_countries", "nb_continents") > 1
    duplicate_cities = city_stats.filter(F.col("nb_lookup_rows") > 1).withColumn(
        "is_ambiguous", is_ambiguous
    )
    sales_counts = (
        read_raw(spark, data_dir, SALES)
        .groupBy("city")
        .agg(F.count("*").alias("nb_sales"))
    )
    return duplicate_cities.join(sales_counts, "city", "left").fillna(0, ["nb_sales"])


def geo_lookup_extend(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Insert customer locations that are missing from the stored lookup, matching on city and country."""
    lake = lake or Lakehouse.scratch(spark)
    lookup = lake.silver(LOOKUP).create_if_missing(
        lambda: read_raw(spark, data_dir, LOOKUP)
    )
    with staged(
        get_customer_locations(read_raw(spark, data_dir, layers.RAW_CUSTOMERS))
    ) as locations:
        insert_missing(lookup, locations, ENTRY_KEY)
    return lookup.read()


def country_sales_per_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's sales count, revenue and revenue per franchise.

    A sale is attributed to a country only if the lookup maps its city and continent to that country alone.
    Sales are pre-aggregated by location, so every join is between aggregates.
    """
    lookup = read_raw(spark, data_dir, LOOKUP)
    countries = lookup.groupBy(*LOCATION_KEY).agg(
        F.min("country").alias("country"), F.max("country").alias("last")
    )
    sales_by_country = (
        aggregate_sales(read_raw(spark, data_dir, SALES), LOCATION_KEY)
        .join(countries.filter(F.col("country") == F.col("last")), list(LOCATION_KEY))
        .groupBy("country")
        .agg(
            F.sum("nb_sales").alias("nb_sales"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    franchise_counts = layers.franchise_count(
        read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    ).per(["country"])
    ratio = rounded_ratio(F.col("total_amount"), F.col("nb_franchises"))
    return sales_by_country.join(franchise_counts, "country").withColumn(
        "amount_per_franchise", ratio
    )


def approx_busiest_cities(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the cities with at least `min_share` of all sales rows, which are the hot keys in lookup joins.

    The counts and the threshold are approximate, with an error of at most `tolerance` times the total row count.
    """
    return find_frequent_values(
        read_raw(spark, data_dir, SALES), "city", min_share, tolerance
    )
