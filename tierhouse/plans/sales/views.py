"""Jobs that pass data between the DataFrame API and Spark SQL.

SQL cannot reference Python variables. DataFrames are passed as temporary views and values as named
parameters, so nothing is collected to the driver and no value is interpolated into SQL text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.joins import (
    get_default_salt_count,
    select_distinct_keys,
    preserve_skew_join,
)
from tierhouse.plans.sales.terms import DEFAULT_CONTINENT, LOOKUP, SALES
from tierhouse.sources.lakehouse import Lakehouse, normalize_identifier
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.scratch import fits_broadcast
from tierhouse.sources.tables import Table

# The cities on the sales team's watch list.
WATCHED_CITIES = ("Okwambé", "N'Tsavoru", "Port Zhelumi", "Quorvane")


def continent_sales_view(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    continent: str = DEFAULT_CONTINENT,
) -> DataFrame:
    """Expose one continent's confirmed sales to SQL users as a view, and return its rows.

    Overwrites silver `view_sales` and `view_geo_lookup` with the raw data. The cities are selected in Python
    and registered as the view `city_af`, which is pinned to this version of the lookup. The view `sales_af`
    is defined in SQL on top of it. Other continents use their own code in place of `af`.
    """
    sales, lookup = _store_sales_and_lookup(
        lake or Lakehouse.scratch(spark), data_dir, "view"
    )
    city_view = _create_city_view(
        lookup.read(), continent, normalize_identifier(f"city_{continent}")
    )
    salt_count = (
        1 if fits_broadcast(spark.table(city_view)) else get_default_salt_count(spark)
    )
    return spark.table(
        _create_sales_view(
            sales,
            city_view,
            continent,
            normalize_identifier(f"sales_{continent}"),
            salt_count,
        )
    )


def sales_view_after_lookup_replace(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    continent: str = DEFAULT_CONTINENT,
) -> DataFrame:
    """Return a sales view's totals before and after the lookup is overwritten with customer locations.

    Both views are defined once, in SQL. A SQL view resolves its tables on every query, whereas a view
    created from a DataFrame would stay pinned to the version it was created from. The lookup, silver
    `replaceable_geo_lookup`, may later grow to any size, so the sales view is always salted.
    """
    sales, lookup = _store_sales_and_lookup(
        lake or Lakehouse.scratch(spark), data_dir, "replaceable"
    )
    city_view = normalize_identifier(f"current_city_{continent}")
    spark.sql(
        f"""CREATE OR REPLACE TEMP VIEW {city_view} AS
        SELECT DISTINCT city FROM {lookup.name} WHERE continent = :continent""",
        {"continent": continent},
    )
    sales_view = normalize_identifier(f"current_sales_{continent}")
    _create_sales_view(
        sales, city_view, continent, sales_view, get_default_salt_count(spark)
    )

    def compute_totals(stage: str) -> tuple:
        df = preserve_skew_join(spark.table(sales_view))
        return (
            stage,
            *df.agg(F.count("*"), F.count_distinct("city"), F.sum("amount")).first(),
        )

    totals_before = compute_totals("before")
    lookup.replace(
        read_raw(spark, data_dir, "sales_customers").select(
            "city", "country", "continent"
        )
    )
    schema = "stage string, nb_sales bigint, nb_cities bigint, total_amount bigint"
    return create_dataframe(spark, [totals_before, compute_totals("after")], schema)


def continent_sales_by_city(
    spark: SparkSession, data_dir: str, continent: str = DEFAULT_CONTINENT
) -> DataFrame:
    """Compute the row count, distinct sales and revenue of each confirmed city in one continent, using SQL.

    Sales are aggregated before the lookup join to avoid skew from the busiest city.
    """
    read_raw(spark, data_dir, SALES).createOrReplaceTempView("reported_sales")
    read_raw(spark, data_dir, LOOKUP).createOrReplaceTempView("known_places")
    return spark.sql(
        """
        WITH per_city AS (
          SELECT city, count(*) AS nb_rows, count(DISTINCT sale_id) AS nb_sales, sum(amount) AS total_amount
          FROM reported_sales WHERE continent = :continent GROUP BY city
        )
        SELECT * FROM per_city
        LEFT SEMI JOIN (SELECT DISTINCT city FROM known_places WHERE continent = :continent) USING (city)
        """,
        {"continent": continent},
    )


def sales_filter_by_city_list(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = WATCHED_CITIES,
    continent: str = DEFAULT_CONTINENT,
) -> DataFrame:
    """Filter one continent's sales to the given cities, using SQL.

    Each city is bound as a separate parameter, which allows predicate pushdown to the Parquet reader.
    If the cities are in a table, use `continent_sales_view` instead of collecting them.
    """
    city_params = {f"city_{index}": city for index, city in enumerate(cities)}
    placeholders = ", ".join(f":{name}" for name in city_params) or "NULL"
    return spark.sql(
        f"SELECT * FROM {{sales}} WHERE continent = :continent AND city IN ({placeholders})",
        {"continent": continent, **city_params},
        sales=read_raw(spark, data_dir, SALES),
    )


def _store_sales_and_lookup(lake: Lakehouse, data_dir: str, prefix: str) -> list[Table]:
    """Copy the raw sales and lookup to prefixed silver tables, to avoid overwriting other jobs' merges."""
    return run_concurrently(
        lake.spark,
        lambda: lake.silver(f"{prefix}_sales").replace(
            read_raw(lake.spark, data_dir, SALES)
        ),
        lambda: lake.silver(f"{prefix}_{LOOKUP}").replace(
            read_raw(lake.spark, data_dir, LOOKUP)
        ),
    )


def _create_city_view(lookup: DataFrame, continent: str, view_name: str) -> str:
    cities = select_distinct_keys(
        lookup.filter(F.col("continent") == continent), ["city"]
    )
    cities.createOrReplaceTempView(view_name)
    return view_name


def _create_sales_view(
    sales: Table, city_view: str, continent: str, view_name: str, salt_count: int
) -> str:
    """Create the sales view. If the cities cannot be broadcast, salting spreads a hot key over `salt_count` tasks."""
    if salt_count == 1:
        city_predicate = f"city IN (SELECT city FROM {city_view})"
    else:
        salted_cities = (
            f"SELECT city, explode(sequence(0, {salt_count - 1})) FROM {city_view}"
        )
        city_predicate = (
            f"(city, int(_metadata.row_index % {salt_count})) IN ({salted_cities})"
        )
    query = (
        f"SELECT * FROM {sales.name} WHERE continent = :continent AND {city_predicate}"
    )
    sales.spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view_name} AS {query}", {"continent": continent}
    )
    return view_name
