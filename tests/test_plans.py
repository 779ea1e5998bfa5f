"""Query plan tests for the jobs' file scans and shuffles."""

import re

import pytest

from tests.support import get_final_plan
from tierhouse.jobs import JOBS
from tierhouse.plans.medallion import layers
from tierhouse.sources.raw import read_raw


@pytest.fixture(scope="module")
def spark_settings():
    return {"spark.sql.maxMetadataStringLength": "2000"}


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and re.search(rf"/{table}(\.parquet|/)", line)
    ]


def get_scanned_columns(plan: str, table: str) -> set[str]:
    return {
        name
        for scan in find_file_scans(plan, table)
        for name in re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    }


def test_gold_aggregates_each_side_before_join(spark, small_data):
    clients_df = layers.conform_clients(
        read_raw(spark, small_data, layers.RAW_CUSTOMERS)
    )
    plan = get_final_plan(
        layers.compute_clients_per_franchise(
            clients_df, read_raw(spark, small_data, layers.RAW_FRANCHISES)
        )
    )
    assert plan.count("Join ") == 1 and plan.index("Join ") < plan.index(
        "HashAggregate"
    )
    assert "Expand" not in plan
    assert get_scanned_columns(plan, layers.RAW_CUSTOMERS) == {
        "customerid",
        "country",
        "continent",
    }
    assert get_scanned_columns(plan, layers.RAW_FRANCHISES) == {
        "franchiseid",
        "country",
    }


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("kpi_country_coverage", "sales_customers", {"country"}),
        (
            "kpi_changes_after_upsert",
            "sales_customers",
            {"customerid", "country", "continent"},
        ),
        ("sales_spelling_repairs", "city_sales", {"city", "continent", "amount"}),
        ("approx_busiest_cities", "city_sales", {"city"}),
        ("geo_lookup_conflicts", "city_sales", {"city"}),
        ("country_sales_per_franchise", "city_sales", {"city", "continent", "amount"}),
        ("feed_upsert_conflicts", "merge_clients", {"client_id"}),
    ],
)
def test_table_is_scanned_once_with_column_pruning(
    spark, small_data, name, table, columns
):
    plan = get_final_plan(JOBS[name](spark, small_data))
    assert len(find_file_scans(plan, table)) == 1
    assert get_scanned_columns(plan, table) == columns


@pytest.mark.parametrize(
    ("name", "table"),
    [("continent_sales_view", "view_sales"), ("continent_sales_by_city", "city_sales")],
)
def test_continent_filter_is_pushed_down_to_parquet(spark, small_data, name, table):
    (scan,) = find_file_scans(get_final_plan(JOBS[name](spark, small_data)), table)
    assert "EqualTo(continent,AF)" in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize("name", ["continent_sales_view", "sales_lookup_rejects"])
def test_small_lookup_join_does_not_shuffle_sales(spark, small_data, name):
    plan_above_scan, _, plan_from_scan = get_final_plan(
        JOBS[name](spark, small_data)
    ).partition("FileScan")
    assert "sale_id" in plan_from_scan.splitlines()[0]
    assert "Exchange" not in plan_above_scan


def test_spellings_are_normalized_after_deduplication(spark, small_data):
    result_df = JOBS["kpi_normalized_spellings"](spark, small_data)
    assert get_scanned_columns(get_final_plan(result_df), "sales_customers") == {
        "customerid",
        "country",
        "continent",
    }
    plan_nodes = result_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    normalization_nodes = [node for node in plan_nodes if "java_method" in node]
    assert normalization_nodes and all(
        "- Aggregate" in node for node in normalization_nodes
    )


def test_preview_avoids_global_sort_and_full_scan(spark, small_data):
    plan = get_final_plan(JOBS["customers_preview"](spark, small_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "LessThanOrEqual(customerid" in plan.partition("PushedFilters")[2]
