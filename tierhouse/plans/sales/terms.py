"""Constants and transformations shared by all sales jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import all_not_null

SALES, LOOKUP = "city_sales", "geo_lookup"

# Join key for validation: a sale is confirmed if its reported city and continent match a lookup row.
LOCATION_KEY = ("city", "continent")

# The columns of a lookup entry, and the merge key used to detect entries that already exist.
ENTRY = ("city", "country", "continent")
ENTRY_KEY = ("city", "country")

# Ordering that selects a sale's current row: highest batch, then greatest remaining values, with nulls lowest.
SALE_ORDER = ("batch_no", "sold_at", "amount", "city", "continent")

# Default for the jobs that report on a single continent.
DEFAULT_CONTINENT = "AF"


def aggregate_sales(sales: DataFrame, group_by: Sequence[str | Column]) -> DataFrame:
    """Compute `nb_sales` (including duplicates) and `total_amount` (null if all amounts are null) per group."""
    return sales.groupBy(*group_by).agg(
        F.count("*").alias("nb_sales"), F.sum("amount").alias("total_amount")
    )


def get_customer_locations(customers: DataFrame) -> DataFrame:
    """Return distinct lookup entries from customer addresses, excluding those with a null in any column."""
    return customers.filter(all_not_null(ENTRY)).select(*ENTRY).distinct()
