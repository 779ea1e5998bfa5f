"""Tests for releasing quarantined sales once customer addresses extend the geo lookup. All data is synthetic."""

import json
from datetime import date

import pytest

from tests.made_up import append_raw_file, make_sale, write_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    settings,
    read_silver_view,
    stop_after,
)
from tierhouse.jobs import get_reference_sql
from tierhouse.operators import buffered
from tierhouse.operators.deltas import TotalsSpec
from tierhouse.plans.sales import weekly
from tierhouse.plans.sales.weekly import (
    WEEKLY_TOTALS,
    sales_medallion_load,
    sales_quarantine_release,
)
from tierhouse.sources.tables import Table

WEEK = date(2025, 1, 6)


def place(city: str, continent: str = "AF", country: str | None = "Vest") -> dict:
    return {"city": city, "country": country, "continent": continent}


TABLES = {
    "geo_lookup": [place("Port"), place("Hill", "EU")],
    # Hill already maps to another continent and Moor has a null country, so neither is added to the lookup.
    "sales_customers": [
        place("Dale"),
        place("Dale"),
        place("Hill"),
        place("Moor", country=None),
    ],
    "city_sales": [
        make_sale(1, 1, 10),
        make_sale(2, 1, 20, city="Dale"),
        make_sale(3, 1, 30, city="Dale", day=None),
        make_sale(4, 1, 40, city="Hill"),
        *[make_sale(5, 1, 50, city="Dale"), make_sale(5, 2, 51, city="Moor")],
        *[make_sale(6, 1, 60, city="Dale"), make_sale(6, 2, 61)],
    ],
}
EXPECTED_REPORT = to_multiset(
    [(2, 20, True), (3, 30, False), (4, 40, False), (5, 51, False)]
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def event_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="module")
def spark_settings(event_dir):
    event_log_conf = {
        "enabled": "true",
        "dir": str(event_dir),
        "compress": "false",
        "rolling.enabled": "false",
    }
    return {f"spark.eventLog.{name}": value for name, value in event_log_conf.items()}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins and compaction of buffered silver changes."""
    monkeypatch.setattr(buffered, "FOLD_SHARE", 100)
    with settings(spark, NO_BROADCAST_CONF):
        yield


def gold(lake):
    return to_multiset(WEEKLY_TOTALS.shown(lake.gold("weekly_city_sales").read()))


def test_release_without_raw_sales_recovers_from_crashes_and_persists(
    spark, tmp_path, open_lake
):
    data_dir = write_tables(tmp_path / "raw", TABLES)
    initial_totals = to_multiset(sales_medallion_load(spark, data_dir, open_lake()))
    assert initial_totals == to_multiset([("AF", "Port", WEEK, 2, 71)])
    append_raw_file(
        tmp_path / "customers", "sales_customers", TABLES["sales_customers"]
    )

    def run_release(lake):
        report_df = sales_quarantine_release(spark, str(tmp_path / "customers"), lake)
        return to_multiset(report_df.select("sale_id", "amount", "is_released"))

    with stop_after(TotalsSpec, "of", calls=0):
        # Each attempt completes one more write before crashing: first the lookup, then silver.
        for _ in range(2):
            with stop_after(Table, "_write_files", calls=1), pytest.raises(
                SimulatedCrash
            ):
                run_release(open_lake())
            assert gold(open_lake()) == initial_totals
        lake = open_lake()
        assert run_release(lake) == EXPECTED_REPORT
        assert gold(lake) == initial_totals + to_multiset([("AF", "Dale", WEEK, 1, 20)])
        assert to_multiset(
            read_silver_view(lake, "accepted_sales").select("sale_id")
        ) == to_multiset([(1,), (2,), (6,)])
        assert to_multiset(
            read_silver_view(lake, "quarantined_sales").select("sale_id")
        ) == to_multiset([(3,), (4,), (5,)])
        with stop_after(Table, "_write_files", calls=0):
            assert run_release(open_lake()) == EXPECTED_REPORT
            assert to_multiset(
                sales_medallion_load(spark, data_dir, open_lake())
            ) == gold(lake)

        # The source lookup drops Port and adds Moor. Dale, added by the release, is retained.
        updated_tables = {
            "geo_lookup": [place("Moor")],
            "city_sales": [
                make_sale(2, 3, 22, city="Dale"),
                make_sale(7, 3, 7, city="Dale"),
            ],
        }
        restated_df = sales_medallion_load(
            spark, write_tables(tmp_path / "later", updated_tables), open_lake()
        )
        assert to_multiset(restated_df) == to_multiset(
            [("AF", "Dale", WEEK, 2, 29), ("AF", "Moor", WEEK, 1, 51)]
        )


def test_superseded_row_in_base_table_is_not_released(spark, tmp_path, lake):
    filler_rows = [make_sale(id_, 1, id_, city="Port") for id_ in range(100, 5_000)]
    data_dir = write_tables(
        tmp_path,
        {**TABLES, "city_sales": [make_sale(5, 1, 50, city="Dale"), *filler_rows]},
    )
    initial_totals = to_multiset(sales_medallion_load(spark, data_dir, lake))
    append_raw_file(tmp_path, "city_sales", [make_sale(5, 2, 51, city="Moor")])
    sales_medallion_load(spark, data_dir, lake)
    assert lake.silver("judged_sales_base").read().filter("city = 'Dale'").count() == 1

    report_df = sales_quarantine_release(spark, data_dir, lake)
    assert to_multiset(
        report_df.select("sale_id", "amount", "is_released")
    ) == to_multiset([(5, 51, False)])
    assert gold(lake) == initial_totals


def test_release_scans_accepted_sales_once_per_run(
    spark, tmp_path, lake, event_dir, as_if_large
):
    accepted_rows = [
        make_sale(id_, 1, id_) for id_ in range(-50_000, 50_000) if not 1 <= id_ <= 6
    ]
    data_dir = write_tables(
        tmp_path, {**TABLES, "city_sales": TABLES["city_sales"] + accepted_rows}
    )
    sales_medallion_load(spark, data_dir, lake)

    def get_total_records_read() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        with next(event_dir.glob("local-*")).open() as event_log:
            events = [
                json.loads(line)
                for line in event_log
                if line.endswith("\n") and "SparkListenerTaskEnd" in line
            ]
        return sum(
            event["Task Metrics"]["Input Metrics"]["Records Read"]
            for event in events
            if "Task Metrics" in event
        )

    for _ in range(2):
        records_read_before = get_total_records_read()
        report_df = sales_quarantine_release(spark, data_dir, lake)
        assert (
            to_multiset(report_df.select("sale_id", "amount", "is_released"))
            == EXPECTED_REPORT
        )
        assert (
            0
            < get_total_records_read() - records_read_before
            < 1.5 * len(accepted_rows)
        )


def test_release_reconciles_buffered_changes_with_all_stored_rows(
    spark, tmp_path, lake, as_if_large
):
    data_dir = write_tables(tmp_path, TABLES)
    sales_medallion_load(spark, data_dir, lake)
    # Sale 1 gets a stale, late-arriving row, 6 enters quarantine, 4 leaves it, and the rest are new.
    changed_rows = [
        make_sale(1, 0, 11, city="Dale"),
        make_sale(6, 3, 62, city="Dale"),
        make_sale(4, 3, 41),
    ]
    new_rows = [
        make_sale(7, 3, None, city="Dale"),
        make_sale(8, 3, 80, city=None),
        make_sale(9, 3, 90, city=""),
    ]
    append_raw_file(tmp_path, "city_sales", (changed_rows + new_rows) * 2)
    sales_medallion_load(spark, data_dir, lake)

    for _ in range(2):
        report_df = sales_quarantine_release(spark, data_dir, lake)
        assert_matches_sql(
            report_df, get_reference_sql(sales_quarantine_release), data_dir
        )
        assert gold(lake) == to_multiset(
            [("AF", "Port", WEEK, 2, 51), ("AF", "Dale", WEEK, 3, 82)]
        )


@pytest.mark.parametrize(
    ("stopped_before", "later", "in_port"),
    [
        (
            "upsert_load",
            {"city_sales": [*TABLES["city_sales"], make_sale(1, 3, 15)]},
            [("AF", "Port", WEEK, 2, 76)],
        ),
        (
            "update_totals",
            {"city_sales": [*TABLES["city_sales"], make_sale(1, 3, 15)]},
            [("AF", "Port", WEEK, 2, 76)],
        ),
        ("upsert_load", {"geo_lookup": [place("Hill", "EU")]}, []),
    ],
)
def test_release_completes_interrupted_load(
    spark, tmp_path, lake, as_if_large, stopped_before, later, in_port
):
    sales_medallion_load(spark, write_tables(tmp_path / "first", TABLES), lake)
    data_dir = write_tables(tmp_path / "later", {**TABLES, **later})
    with stop_after(weekly, stopped_before, calls=0), pytest.raises(SimulatedCrash):
        sales_medallion_load(spark, data_dir, lake)

    report_df = sales_quarantine_release(spark, data_dir, lake)
    assert_matches_sql(report_df, get_reference_sql(sales_quarantine_release), data_dir)
    assert gold(lake) == to_multiset([*in_port, ("AF", "Dale", WEEK, 1, 20)])
