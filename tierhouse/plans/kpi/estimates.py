"""Approximate distinct client counts (within 5%), using sketches to avoid shuffling IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.ratios import with_ratio
from tierhouse.operators.sketches import (
    approx_distinct,
    estimate_distinct_from_sketches,
    build_distinct_sketches,
)
from tierhouse.plans.medallion import layers
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import read_raw
from tierhouse.sources.tables import Table


def approx_clients_per_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold KPI with approximate counts, for fast results on very large sources."""
    customers = read_raw(spark, data_dir, layers.RAW_CUSTOMERS)
    franchises = read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    return with_ratio(
        approx_distinct(
            customers, ["continent", "country"], "customerid", "approx_clients"
        ),
        approx_distinct(franchises, ["country"], "franchiseid", "approx_franchises"),
        ["country"],
        layers.RATIO_COL,
    )


def approx_clients_across_loads(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Estimate distinct clients per continent and overall, across the customer source and its updates.

    Each load stores one small sketch per continent, and the estimates are computed from the sketches alone.
    """
    sketch_table = (lake or Lakehouse.scratch(spark)).gold("client_sketches")
    for load_name in (layers.RAW_CUSTOMERS, "customer_updates"):
        store_client_sketches(
            sketch_table, load_name, read_raw(spark, data_dir, load_name)
        )
    return estimate_client_counts(sketch_table.read())


def store_client_sketches(
    sketch_table: Table, load_name: str, customers: DataFrame
) -> None:
    """Store the sketches for one load, replacing any existing sketches with the same load name."""
    per_continent = build_distinct_sketches(
        customers.filter(F.isnotnull("customerid")), ["continent"], "customerid"
    )
    new_sketches = per_continent.select(F.lit(load_name).alias("load"), "*")
    if sketch_table.exists():
        sketch_table.rewrite(
            lambda df: df.filter(F.col("load") != load_name).union(new_sketches)
        )
    else:
        sketch_table.replace(new_sketches)


def estimate_client_counts(sketches: DataFrame) -> DataFrame:
    """Return one estimate per continent, plus a row with scope `all` that is present even without sketches."""
    approx_clients = estimate_distinct_from_sketches(F.col("sketch")).alias(
        "approx_clients"
    )
    per_continent = (
        sketches.groupBy("continent")
        .agg(approx_clients)
        .select(F.lit("continent").alias("scope"), "*")
    )
    overall = sketches.agg(approx_clients).withColumn("scope", F.lit("all"))
    return per_continent.unionByName(overall, allowMissingColumns=True)
