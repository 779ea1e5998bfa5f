"""Streaming jobs for incoming sales, filtered against the static city lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import utc_date
from tierhouse.operators.joins import filter_matched
from tierhouse.operators.merge import upsert
from tierhouse.plans.sales.terms import (
    DEFAULT_CONTINENT,
    LOOKUP,
    LOCATION_KEY,
    SALES,
    aggregate_sales,
)
from tierhouse.sources.lakehouse import Lakehouse, normalize_identifier
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.scratch import staged
from tierhouse.streaming.runner import (
    BOUNDED_BATCH_CONFIG,
    StreamConfig,
    StreamedTable,
    for_each_batch,
    read_raw_stream,
)


def stream_continent_sales(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    pace: StreamConfig = BOUNDED_BATCH_CONFIG,
    continent: str = DEFAULT_CONTINENT,
) -> DataFrame:
    """Append a continent's sales that match the lookup to silver `arrived_sales_<continent>`, including late data."""
    lake = lake or Lakehouse.scratch(spark)
    table_name = normalize_identifier(f"arrived_sales_{continent}")
    silver = StreamedTable(lake.silver(table_name), lake.stream_checkpoint(table_name))

    in_continent = F.col("continent") == continent
    sales = read_raw_stream(spark, data_dir, SALES, pace).filter(in_continent)
    cities = read_raw(spark, data_dir, LOOKUP).filter(in_continent)
    silver.append(filter_matched(sales, cities, ["city"]), pace)
    return silver.read()


def stream_daily_continent_sales(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    pace: StreamConfig = BOUNDED_BATCH_CONFIG,
) -> DataFrame:
    """Maintain gold `daily_continent_sales`: count and revenue of matched sales per continent and UTC day.

    There is no watermark, so a late-arriving sale always updates the day it was sold. State is one row
    per continent and day, so a low `spark.sql.shuffle.partitions` works best for this stream. Changed
    rows are upserted as full totals, so replaying a micro-batch is idempotent.
    """
    lake = lake or Lakehouse.scratch(spark)
    sales = read_raw_stream(spark, data_dir, SALES, pace).filter(F.isnotnull("sold_at"))
    matched_sales = filter_matched(
        sales, read_raw(spark, data_dir, LOOKUP), LOCATION_KEY
    )
    totals = aggregate_sales(
        matched_sales, ["continent", utc_date(F.col("sold_at")).alias("sale_day")]
    )
    gold = lake.gold("daily_continent_sales").create_if_missing(
        lambda: create_dataframe(spark, [], totals.schema)
    )

    def upsert_totals(batch_df: DataFrame) -> None:
        with staged(batch_df) as staged_df:
            upsert(gold, staged_df, ["continent", "sale_day"], unique_source=True)

    for_each_batch(
        totals,
        upsert_totals,
        lake.stream_checkpoint("daily_continent_sales"),
        pace,
        [gold],
    )
    return gold.read()
