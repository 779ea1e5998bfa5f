"""Incrementally load weekly sales batches through bronze, silver and gold, and release sales from quarantine.

Each layer commits a checkpoint of its upstream progress atomically with its data. A run that was interrupted
between layers therefore resumes from there, and repeating a completed run writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import utc_week_start
from tierhouse.operators.arrivals import (
    ingest_new_rows,
    filter_by_batches,
    get_pending_batches,
)
from tierhouse.operators.buffered import BufferedTable, KeySubset
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.conform import REASON_COL, first_failure_reason
from tierhouse.operators.deltas import LOAD, TotalsSpec, update_totals, upsert_load
from tierhouse.operators.joins import lookup_join
from tierhouse.plans.medallion.layers import RAW_CUSTOMERS
from tierhouse.plans.sales.places import IS_ADDED_COL, VersionedLocationLookup
from tierhouse.plans.sales.terms import (
    LOOKUP,
    LOCATION_KEY,
    SALE_ORDER,
    SALES,
    get_customer_locations,
)
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import raw_path, read_raw
from tierhouse.sources.scratch import StagingArea, ensure_size_stats
from tierhouse.sources.tables import get_batch_progress

WEEKLY_TOTALS = TotalsSpec(
    ("continent", "city", "week_start"), "nb_sales", {"total_amount": "amount"}
)

_COLUMNS = ("sale_id", "city", "continent", "amount", "sold_at", "batch_no")
_IS_RELEASED = "is_released"
_UNCONFIRMED = "unconfirmed_place"
_JUDGED_BY = "lookup_edition"


def sales_medallion_load(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Load newly arrived sales through all layers, and return gold's revenue per city and week.

    Each row is ingested into bronze `city_sales` exactly once, unmodified. A sale's current row is its greatest
    by batch, time, amount and location. It appears in silver `accepted_sales` if it has a timestamp and its
    location matches the lookup, and otherwise in `quarantined_sales` with a rejection reason. Both are views of
    one table, so a sale moves between them atomically and is never in both. Gold `weekly_city_sales` aggregates
    the accepted sales by week, starting on Monday in UTC.

    Batches and rows may arrive out of order. A load reads and writes only the batches affected by new files.
    Gold is updated by subtracting superseded rows and adding their replacements; empty groups are removed.
    If the lookup has changed, stored sales are revalidated, and changed results propagate in the same way.
    """
    layers = _Layers(lake or Lakehouse.scratch(spark))
    layers.load(data_dir)
    return WEEKLY_TOTALS.shown(layers.gold.read())


def sales_quarantine_release(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Add customer locations to the sales lookup, and release the quarantined sales that now match it.

    Uses the tables written by `sales_medallion_load`, and reads the sales source only if they do not exist yet.
    Quarantined sales are revalidated; those that pass move to `accepted_sales` and are added to gold.
    Later loads retain the added locations.

    Returns the current row of every sale that would be quarantined under the source lookup alone, with an
    `is_released` flag. A rerun therefore returns the same result.
    """
    layers = _Layers(lake or Lakehouse.scratch(spark))
    if not layers.silver.progress():
        layers.load(data_dir)
    layers.lookup.extend(
        get_customer_locations(read_raw(spark, data_dir, RAW_CUSTOMERS))
    )
    is_quarantined_or_released = F.isnotnull(REASON_COL) | F.col(_IS_RELEASED)
    # Added locations affect only quarantined sales, but resuming an interrupted load may affect any sale.
    quarantine_subset = (
        None
        if layers.has_unfinished_load()
        else layers.silver.excerpt(is_quarantined_or_released)
    )
    layers.catch_up(quarantine_subset)
    return (
        layers.silver.read(quarantine_subset)
        .filter(is_quarantined_or_released)
        .select(*_COLUMNS, _IS_RELEASED)
    )


class _Layers:
    """The tables of the sales pipeline. Silver holds each sale's current row with its validation result."""

    def __init__(self, lake: Lakehouse):
        self._spark = lake.spark
        self.bronze = lake.bronze(SALES)
        self.gold = lake.gold("weekly_city_sales")
        self.lookup = VersionedLocationLookup(lake.silver("sales_lookup"))
        self.silver = BufferedTable.named(
            lake.silver, "judged_sales", ["sale_id"], (*SALE_ORDER, LOAD)
        )

    def load(self, data_dir: str) -> None:
        run_concurrently(
            self._spark,
            lambda: ingest_new_rows(self.bronze, raw_path(data_dir, SALES), "batch_no"),
            lambda: self.lookup.follow(read_raw(self._spark, data_dir, LOOKUP)),
        )
        self.catch_up()

    def has_unfinished_load(self) -> bool:
        """Return whether silver has pending batches or relies on removed locations, or gold lags behind silver."""
        checkpoint = self.silver.progress()
        return (
            bool(get_pending_batches(self.bronze.progress(), checkpoint))
            or not self.lookup.has_only_grown_since(checkpoint[_JUDGED_BY])
            or self.gold.progress().get(LOAD) != checkpoint[LOAD]
        )

    def catch_up(self, excerpt: KeySubset | None = None) -> None:
        """Update silver from bronze and the lookup, then update gold from silver.

        If given, `excerpt` must include every sale in silver that this update can change.
        """
        self._update_silver(excerpt)
        update_totals(
            self.gold,
            WEEKLY_TOTALS,
            self.silver,
            _get_valid_sales_with_week,
            excerpt=excerpt,
        )
        self.silver.fold_if_due()
        self.silver.expose("accepted_sales", _COLUMNS, f"{REASON_COL} IS NULL")
        self.silver.expose(
            "quarantined_sales", [*_COLUMNS, REASON_COL], f"{REASON_COL} IS NOT NULL"
        )

    def _update_silver(self, excerpt: KeySubset | None) -> None:
        bronze_sales = self.bronze.read()
        checkpoint = self.silver.progress()
        lookup_version = self.lookup.edition()
        new_checkpoint = {
            **get_batch_progress(self.bronze.progress()),
            _JUDGED_BY: lookup_version,
        }
        pending_batches = get_pending_batches(new_checkpoint, checkpoint)
        if not pending_batches and checkpoint.get(_JUDGED_BY) == lookup_version:
            return
        with StagingArea(self._spark) as staging:
            locations = ensure_size_stats(self.lookup.places(), staging)
            updates = filter_by_batches(
                bronze_sales, "batch_no", pending_batches
            ).select(*_COLUMNS)
            if checkpoint.get(_JUDGED_BY, lookup_version) != lookup_version:
                updates = updates.union(
                    self._misjudged(locations, checkpoint[_JUDGED_BY], excerpt)
                )
            upsert_load(
                self.silver,
                _validate_sales(
                    get_latest_per_key(updates, ["sale_id"], SALE_ORDER), locations
                ),
                new_checkpoint,
            )

    def _misjudged(
        self,
        locations: DataFrame,
        previous_lookup_version: int,
        excerpt: KeySubset | None,
    ) -> DataFrame:
        """Return stored rows with a stale validation result. A superseded row stays superseded if written again."""
        stored_sales = self.silver.versions(excerpt)
        validation_result = F.struct(REASON_COL, _IS_RELEASED)
        if self.lookup.has_only_grown_since(previous_lookup_version):
            stored_sales = stored_sales.filter(F.col(REASON_COL) == _UNCONFIRMED)
        revalidated = _validate_sales(
            stored_sales.select(*_COLUMNS, validation_result.alias("before")), locations
        )
        return revalidated.filter(validation_result != F.col("before")).select(
            *_COLUMNS
        )


def _validate_sales(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the quarantine `reason`, and flag sales that are valid only because of an added location."""
    reason = first_failure_reason(
        {"no_time": F.isnull("sold_at"), _UNCONFIRMED: F.isnull(IS_ADDED_COL)}
    )
    validation_columns = {
        REASON_COL: reason,
        _IS_RELEASED: reason.isNull() & F.col(IS_ADDED_COL),
    }
    return (
        lookup_join(sales, locations, LOCATION_KEY, "left")
        .withColumns(validation_columns)
        .drop(IS_ADDED_COL)
    )


def _get_valid_sales_with_week(sales: DataFrame) -> DataFrame:
    return sales.filter(F.isnull(REASON_COL)).withColumn(
        "week_start", utc_week_start(F.col("sold_at"))
    )
