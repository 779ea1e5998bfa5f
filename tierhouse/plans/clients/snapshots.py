"""Propagate client changes to the gold layer as end-of-week snapshots of clients per franchise by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.dates import utc_week_start
from tierhouse.functions.names import all_not_null
from tierhouse.functions.numbers import rounded_ratio
from tierhouse.operators.arrivals import Backlog, compute_files_checksum
from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.deltas import (
    LOAD,
    SIGN,
    TotalsSpec,
    update_totals,
    upsert_load,
)
from tierhouse.operators.joins import lookup_join, join_summaries
from tierhouse.plans.clients.terms import CHANGE_ORDER, CLIENTS, FEED
from tierhouse.plans.medallion import layers
from tierhouse.plans.sales.terms import LOOKUP
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import raw_path, read_raw

_CLIENT_WEEK = ("client_id", "week_start")
_COUNTRY_WEEK = ("week_start", "country")

# A country's initial clients (before any change) are counted as gained with a null `week_start`.
_FLOW_TOTALS = TotalsSpec(
    _COUNTRY_WEEK, "nb_moves", {"nb_gained": "gained", "nb_lost": "lost"}
)


def gold_weekly_snapshots(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Update gold `weekly_client_snapshots` from the change feed, restating past weeks for late-arriving changes.

    The table has one row per week with a change (starting Monday, UTC) and country with franchises. Each row holds
    the end-of-week client count, the clients gained and lost since the start of the week, and the
    clients-per-franchise ratio. A client is assigned to the city of their latest change or, before their first
    change, to every city listed for them in the client table. A city counts toward a country only if the lookup
    maps it to exactly one country. Changes with a null client ID or timestamp are dropped.

    Silver `client_weeks` stores the latest change per client and week. Each load computes country moves before and
    after the update, for the affected clients only, and applies the delta to silver `client_flows`. Gold is the
    running total of those flows. Batches and rows may arrive out of order, and an interrupted run can be resumed.
    """
    lake = lake or Lakehouse.scratch(spark)
    client_weeks = BufferedTable.named(
        lake.silver, "client_weeks", _CLIENT_WEEK, (*CHANGE_ORDER, LOAD)
    )
    _, reference_checksum, franchises_checksum = run_concurrently(
        spark,
        lambda: _load_changes(
            client_weeks,
            Backlog(
                spark, raw_path(data_dir, FEED), "batch_no", client_weeks.progress()
            ),
        ),
        lambda: compute_files_checksum(
            spark, raw_path(data_dir, CLIENTS), raw_path(data_dir, LOOKUP)
        ),
        lambda: compute_files_checksum(
            spark, raw_path(data_dir, layers.RAW_FRANCHISES)
        ),
    )

    def compute_moves(locations: DataFrame) -> DataFrame:
        return _compute_country_moves(
            lookup_join(
                locations,
                _build_country_lookup(read_raw(spark, data_dir, LOOKUP)),
                ["city"],
                "left",
            )
        )

    initial_locations = (
        read_raw(spark, data_dir, CLIENTS)
        .filter(F.isnotnull("client_id"))
        .select("client_id", "city")
    )
    flows = update_totals(
        lake.silver("client_flows"),
        _FLOW_TOTALS,
        client_weeks,
        compute_moves,
        fixed=initial_locations,
        basis=reference_checksum,
    )
    gold = lake.gold("weekly_client_snapshots")
    progress = {**flows.progress(), "franchises": franchises_checksum}
    if gold.progress() != progress:
        gold.replace(
            _build_weekly_snapshots(
                flows.snapshot(), read_raw(spark, data_dir, layers.RAW_FRANCHISES)
            ),
            progress,
        )
    client_weeks.fold_if_due()
    return gold.read()


def _load_changes(client_weeks: BufferedTable, backlog: Backlog) -> None:
    if backlog.pending or not backlog.recorded:
        valid_changes = backlog.of(backlog.pending).filter(
            all_not_null(["client_id", "changed_at"])
        )
        week_start = utc_week_start(F.col("changed_at")).alias("week_start")
        changes = valid_changes.select("client_id", week_start, "city", *CHANGE_ORDER)
        upsert_load(
            client_weeks,
            get_latest_per_key(changes, _CLIENT_WEEK, CHANGE_ORDER),
            backlog.after_all(),
        )


def _build_country_lookup(lookup: DataFrame) -> DataFrame:
    city_countries = lookup.groupBy("city").agg(
        F.min("country").alias("country"), F.max("country").alias("last")
    )
    return city_countries.filter(F.col("country") == F.col("last")).drop("last")


def _compute_country_moves(locations: DataFrame) -> DataFrame:
    """Return `gained` and `lost` flags per client, week and country.

    Each location is valid from its week until the client's next recorded week, so a move within a country nets to
    zero. Each window partition holds one row per week and one per initial country, regardless of how many changes
    or duplicate rows the client has.
    """
    latest_first = Window.partitionBy("client_id", SIGN).orderBy(
        F.desc_nulls_last("week_start")
    )
    valid_until = F.min("week_start").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        locations.select("client_id", SIGN, *_COUNTRY_WEEK)
        .distinct()
        .withColumn("until", valid_until)
    )
    events = intervals.withColumn(
        "step",
        F.explode(F.when(F.isnull("until"), F.lit([1])).otherwise(F.lit([1, -1]))),
    )
    weekly_events = events.withColumn(
        "week_start",
        F.when(F.col("step") > 0, F.col("week_start")).otherwise(F.col("until")),
    )
    return weekly_events.groupBy("client_id", SIGN, *_COUNTRY_WEEK).agg(
        (F.sum("step") > 0).cast("int").alias("gained"),
        (F.sum("step") < 0).cast("int").alias("lost"),
    )


def _build_weekly_snapshots(flows: DataFrame, franchises: DataFrame) -> DataFrame:
    """Build weekly snapshots per country from the running total of client flows.

    The collected array of weeks, and so each country's window partition, is bounded by the number of calendar weeks.
    """
    franchise_counts = layers.franchise_count(
        franchises.filter(F.isnotnull("country"))
    ).per(["country"])
    with_weeks = franchise_counts.withColumn(
        "weeks", flows.agg(F.collect_set("week_start")).scalar()
    )
    country_weeks = with_weeks.select(
        "country", "nb_franchises", F.explode("weeks").alias("week_start")
    )
    filled_flows = join_summaries(
        _COUNTRY_WEEK, country_weeks, flows.select(*_COUNTRY_WEEK, *_FLOW_TOTALS.sums)
    ).fillna(0, [*_FLOW_TOTALS.sums])
    cumulative_window = Window.partitionBy("country").orderBy(
        F.asc_nulls_first("week_start")
    )
    client_counts = filled_flows.withColumn(
        "nb_clients",
        F.sum(F.col("nb_gained") - F.col("nb_lost")).over(cumulative_window),
    )
    ratio = rounded_ratio(F.col("nb_clients"), F.col("nb_franchises")).alias(
        layers.RATIO_COL
    )
    return client_counts.filter(F.isnotnull("nb_franchises")).select(
        *_COUNTRY_WEEK, "nb_clients", "nb_gained", "nb_lost", "nb_franchises", ratio
    )
