"""Table names and transformations for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.conform import conform
from tierhouse.operators.ratios import DistinctCount, ratio_of_distinct
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import read_raw
from tierhouse.sources.tables import Table

RAW_CUSTOMERS = "sales_customers"
RAW_FRANCHISES = "sales_franchises"
CLIENTS, FRANCHISES = "clients", "franchises"
KPI_TABLE = "kpi_clients_per_franchise"

RATIO_COL = "clients_par_franchise"


def conform_clients(customers: DataFrame) -> DataFrame:
    """Select the silver client columns and apply the company's standard column names."""
    columns = ["customerid", "first_name", "last_name", "country", "continent"]
    return conform(customers, columns, rename={"customerid": "id_client"})


def conform_franchises(franchises: DataFrame) -> DataFrame:
    """Select the silver franchise columns."""
    return conform(franchises, ["franchiseid", "country", "size"])


def client_count(clients: DataFrame) -> DistinctCount:
    return DistinctCount(clients, "id_client", "nb_clients", also_by=["continent"])


def franchise_count(franchises: DataFrame) -> DistinctCount:
    return DistinctCount(franchises, "franchiseid", "nb_franchises")


def compute_clients_per_franchise(
    clients: DataFrame, franchises: DataFrame
) -> DataFrame:
    """Compute distinct clients per continent and country, divided by the country's distinct franchises.

    Clients are not assigned to a franchise, so country is the only join key. Countries missing from either
    side are dropped. A country listed under two continents gets its full franchise count in both rows.
    """
    return ratio_of_distinct(
        client_count(clients), franchise_count(franchises), ["country"], RATIO_COL
    )


def load_bronze_customers(lake: Lakehouse, data_dir: str) -> Table:
    return lake.bronze(RAW_CUSTOMERS).replace(
        read_raw(lake.spark, data_dir, RAW_CUSTOMERS)
    )


def load_bronze_franchises(lake: Lakehouse, data_dir: str) -> Table:
    source = read_raw(lake.spark, data_dir, RAW_FRANCHISES)
    return lake.bronze(RAW_FRANCHISES).replace(
        lake.spark.sql("SELECT * FROM {source}", source=source)
    )


def build_silver_clients(lake: Lakehouse, customers: DataFrame) -> Table:
    return lake.silver(CLIENTS).replace(conform_clients(customers))


def build_silver_franchises(lake: Lakehouse, franchises: DataFrame) -> Table:
    return lake.silver(FRANCHISES).replace(conform_franchises(franchises))


def build_gold(lake: Lakehouse, clients: DataFrame, franchises: DataFrame) -> Table:
    return lake.gold(KPI_TABLE).replace(
        compute_clients_per_franchise(clients, franchises)
    )


def compute_gold_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold KPI directly from the sources, reading only five columns and writing no tables."""
    customers = read_raw(spark, data_dir, RAW_CUSTOMERS)
    franchises = read_raw(spark, data_dir, RAW_FRANCHISES)
    return compute_clients_per_franchise(
        conform_clients(customers), conform_franchises(franchises)
    )


def build_all_layers(lake: Lakehouse, data_dir: str) -> Table:
    """Overwrite all five tables, building each layer from the stored upstream layer, and return the gold table."""
    clients_table, franchises_table = run_concurrently(
        lake.spark,
        lambda: build_silver_clients(
            lake, load_bronze_customers(lake, data_dir).snapshot()
        ),
        lambda: build_silver_franchises(
            lake, load_bronze_franchises(lake, data_dir).snapshot()
        ),
    )
    return build_gold(lake, clients_table.snapshot(), franchises_table.snapshot())
