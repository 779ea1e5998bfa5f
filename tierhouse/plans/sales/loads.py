"""Jobs that load the sales tables and the small continent-to-zone mapping table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.replay import insert_missing_each_batch, upsert_all_batches
from tierhouse.plans.sales.terms import SALE_ORDER, SALES, aggregate_sales
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.raw import create_dataframe, raw_path, read_raw

# The commercial zones: continent code, zone name, zone number.
ZONES = (
    ("AF", "Méridien", 1),
    ("EU", "Méridien", 1),
    ("AS", "Levant", 2),
    ("OC", "Levant", 2),
    ("NA", "Ponant", 3),
    ("SA", "Ponant", 3),
    ("AN", "Austral", 4),
)


def zone_table_from_rows(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    zones: Sequence[tuple[str, str, int]] = ZONES,
) -> DataFrame:
    """Overwrite silver `zones` with the given rows, and return each with its continent's sales totals."""
    zones_df = create_dataframe(
        spark, zones, "continent string, zone_name string, zone_no bigint"
    )
    zones_table = (lake or Lakehouse.scratch(spark)).silver("zones").replace(zones_df)
    sales_totals = aggregate_sales(read_raw(spark, data_dir, SALES), ["continent"])
    return (
        zones_table.read()
        .join(sales_totals, "continent", "left")
        .fillna(0, ["nb_sales"])
    )


def sales_replace_from_itself(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Deduplicate redelivered sales by overwriting the sales table with a query on itself.

    Among rows that differ only by batch number, the earliest is kept. A corrected amount is not a duplicate.
    """

    def deduplicate_sales(df: DataFrame) -> DataFrame:
        dedup_columns = [name for name in df.columns if name != "batch_no"]
        return (
            df.groupBy(dedup_columns)
            .agg(F.min("batch_no").alias("batch_no"))
            .select(df.columns)
        )

    lake = lake or Lakehouse.scratch(spark)
    sales = lake.silver("sales").replace(read_raw(spark, data_dir, SALES))
    return sales.rewrite(deduplicate_sales).read()


def sales_batches_insert_only(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Load the weekly batches in order, skipping sale IDs already loaded by an earlier batch.

    Each batch is a single append that the table checkpoints, so a rerun loads only new batches. Late batches are
    also loaded. Raises `LateBatchError` if a higher-numbered batch already inserted one of a late batch's sales,
    or if a loaded batch has changed. Set `start_over` to truncate the table and reload all batches.
    """
    sales = (lake or Lakehouse.scratch(spark)).silver("weekly_sales")
    if start_over or not sales.exists():
        sales.replace(_create_empty_sales(spark, data_dir))
    insert_missing_each_batch(sales, raw_path(data_dir, SALES), ["sale_id"], "batch_no")
    return sales.read()


def sales_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    start_over: bool = False,
) -> DataFrame:
    """Upsert sales into silver `corrected_sales`, keeping each sale's row from the highest-numbered batch.

    Use this table to aggregate revenue: redelivered rows are deduplicated and corrected amounts replace
    the originals. Within a batch, the greatest row by time, amount and location is kept, with nulls lowest.
    Batches may arrive out of order. `corrected_sales` is a view: each new batch is stored separately, and
    the base table is compacted only when the buffered batches reach half its size.

    A redelivered batch replaces its original delivery. Raises `LateBatchError` if it omits a sale whose current
    row came from that batch. Set `start_over` to truncate the table and reload all batches.
    """
    sales = BufferedTable.named(
        (lake or Lakehouse.scratch(spark)).silver,
        "corrected_sales",
        ["sale_id"],
        SALE_ORDER,
    )
    if start_over and sales.base.exists():
        sales.fold().replace(_create_empty_sales(spark, data_dir))
    upsert_all_batches(sales, raw_path(data_dir, SALES), "batch_no")
    sales.base.create_if_missing(lambda: _create_empty_sales(spark, data_dir))
    sales.fold_if_due()
    return sales.read()


def _create_empty_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_dataframe(spark, [], read_raw(spark, data_dir, SALES).schema)
