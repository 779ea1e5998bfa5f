"""Jobs that build the medallion layers, and two reports based on the gold table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.numbers import exact_mean, format_if_positive
from tierhouse.operators.merge import upsert
from tierhouse.operators.ordering import with_rank
from tierhouse.plans.medallion import layers
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import read_raw


def medallion_refresh(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild bronze, silver and gold from the two sources, and return clients per franchise.

    Each table is overwritten independently and no rows are filtered along the way, so a run that was
    interrupted between layers can be recovered by rerunning it.
    """
    return layers.build_all_layers(lake or Lakehouse.scratch(spark), data_dir).read()


def bronze_customers_load(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite bronze customers with an unmodified copy of the source."""
    return layers.load_bronze_customers(
        lake or Lakehouse.scratch(spark), data_dir
    ).read()


def bronze_franchises_load(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite bronze franchises with the result of a SQL query on the source, preserving column types."""
    return layers.load_bronze_franchises(
        lake or Lakehouse.scratch(spark), data_dir
    ).read()


def silver_clients_conform(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite silver clients with the required customer columns, using standard column names."""
    customers = read_raw(spark, data_dir, layers.RAW_CUSTOMERS)
    return layers.build_silver_clients(
        lake or Lakehouse.scratch(spark), customers
    ).read()


def silver_franchises_conform(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite silver franchises with the ID, country and size of every franchise row."""
    franchises = read_raw(spark, data_dir, layers.RAW_FRANCHISES)
    return layers.build_silver_franchises(
        lake or Lakehouse.scratch(spark), franchises
    ).read()


def kpi_after_customer_upsert(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Upsert an extract of new and changed customers into silver clients, then refresh gold.

    The full sources are read only to create missing tables. Gold is fully recomputed from silver rather
    than updated incrementally, so it is safe to rerun after a failure between the two writes.
    """
    lake = lake or Lakehouse.scratch(spark)
    clients = lake.silver(layers.CLIENTS)
    franchises = lake.silver(layers.FRANCHISES)
    clients.create_if_missing(
        lambda: layers.conform_clients(read_raw(spark, data_dir, layers.RAW_CUSTOMERS))
    )
    franchises.create_if_missing(
        lambda: layers.conform_franchises(
            read_raw(spark, data_dir, layers.RAW_FRANCHISES)
        )
    )

    def compute_gold_from_silver() -> DataFrame:
        return layers.compute_clients_per_franchise(
            clients.snapshot(), franchises.snapshot()
        )

    gold = lake.gold(layers.KPI_TABLE).create_if_missing(compute_gold_from_silver)
    upsert(
        clients,
        layers.conform_clients(read_raw(spark, data_dir, "customer_updates")),
        ["id_client"],
    )
    return gold.replace(compute_gold_from_silver()).read()


def gold_kpi_ranking(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Overwrite the gold table and return its rows ranked by descending ratio; ties share a rank."""
    lake = lake or Lakehouse.scratch(spark)
    gold = (
        lake.gold(layers.KPI_TABLE)
        .replace(layers.compute_gold_from_raw(spark, data_dir))
        .read()
    )
    return with_rank(gold, layers.RATIO_COL, "kpi_rank").orderBy(
        "kpi_rank", "continent", "country"
    )


def kpi_chart_series(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return each country's colour value, bar height and label for the clients-per-franchise chart.

    Reads the stored gold table, building it only if it is missing. A country listed under several
    continents has several gold rows, and its bar height is the unweighted mean of their ratios.
    """
    lake = lake or Lakehouse.scratch(spark)
    gold = (
        lake.gold(layers.KPI_TABLE)
        .create_if_missing(lambda: layers.compute_gold_from_raw(spark, data_dir))
        .read()
    )
    bars = gold.groupBy("country", "nb_franchises").agg(
        exact_mean(F.col(layers.RATIO_COL)).alias("bar_height")
    )
    return bars.withColumn("label", format_if_positive(F.col("bar_height")))
