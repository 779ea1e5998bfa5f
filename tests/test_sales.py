"""Tests for the sales jobs' views, parameters and auxiliary tables. All locations are fictional."""

import pytest
from pyspark.sql import functions as F

from tests.made_up import write_tables
from tests.support import to_multiset, get_final_plan, settings
from tierhouse.plans.sales import loads, lookup, views
from tierhouse.sources.raw import read_raw

# City names that would break or alter a query if interpolated into SQL.
SPECIAL_CHAR_CITIES = [
    "N'Tsavoru",
    'say "hi"',
    "x') OR ('1' = '1",
    "back\\slash\\",
    "${env:HOME}",
    ":continent",
    "{sales}",
]

LOOKUP = [("Port", "AF"), ("Port", "AF"), ("Port", "EU"), ("Hill", "EU"), (None, "AF")]
SALES = [
    *[(1, "Port", "AF"), (1, "Port", "AF"), (2, "Port", "EU"), (3, "Hill", "EU")],
    *[(4, "Hill", "AF"), (5, "Dune", "AF"), (6, None, "AF"), (7, "Port", None)],
    *[(10 + i, city, "AF") for i, city in enumerate(SPECIAL_CHAR_CITIES)],
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        "geo_lookup": [
            {"city": city, "country": "Orléa", "continent": continent}
            for city, continent in LOOKUP
        ],
        "city_sales": [
            {"sale_id": id_, "city": city, "continent": continent, "batch_no": 1}
            for id_, city, continent in SALES
        ],
        "sales_customers": [{"city": "Dune", "country": "Orléa", "continent": "AF"}]
        * 2,
    }
    return write_tables(tmp_path_factory.mktemp("raw"), tables)


def collect_sale_ids(df) -> list[int]:
    return sorted(row.sale_id for row in df.collect())


def test_views_are_queryable_from_sql_and_can_be_redefined(spark, data_dir, lake):
    spark.range(1).createOrReplaceTempView("sales_af")
    for continent in ("AF", "AF", "EU", "AS", "OC"):
        views.continent_sales_view(spark, data_dir, lake, continent)
    assert collect_sale_ids(spark.sql("SELECT * FROM sales_af")) == [1, 1]
    assert collect_sale_ids(spark.sql("SELECT * FROM sales_eu")) == [2, 3]
    assert to_multiset(spark.sql("SELECT * FROM city_eu")) == to_multiset(
        [("Port",), ("Hill",)]
    )


def test_view_jobs_do_not_modify_tables_of_other_jobs(spark, data_dir, lake):
    extended = to_multiset(lookup.geo_lookup_extend(spark, data_dir, lake))
    deduplicated = to_multiset(loads.sales_replace_from_itself(spark, data_dir, lake))
    views.continent_sales_view(spark, data_dir, lake)
    views.sales_view_after_lookup_replace(spark, data_dir, lake)
    assert ("Dune", "Orléa", "AF") in extended
    assert (
        to_multiset(lake.silver("geo_lookup").read()),
        to_multiset(lake.silver("sales").read()),
    ) == (extended, deduplicated)
    assert lake.silver("replaceable_geo_lookup").read().count() == 2


def test_view_avoids_skew_when_lookup_exceeds_broadcast_threshold(
    spark, data_dir, lake
):
    join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "64k",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**join_conf, "spark.sql.shuffle.partitions": "16"}):
        views.sales_view_after_lookup_replace(spark, data_dir, lake)
        assert "BroadcastHashJoin" in get_final_plan(spark.table("current_sales_af"))
        port_sale_df = (
            read_raw(spark, data_dir, "city_sales").filter("sale_id = 1").limit(1)
        )
        lake.silver("replaceable_sales").replace(
            port_sale_df.withColumn(
                "copy", F.explode(F.array_repeat(F.lit(0), 4000))
            ).drop("copy")
        )
        large_lookup_df = spark.range(20_000).selectExpr(
            "if(id = 0, 'Port', md5(string(id))) AS city",
            "'Orléa' AS country",
            "'AF' AS continent",
        )
        lake.silver("replaceable_geo_lookup").replace(large_lookup_df)

        sales_df = spark.table("current_sales_af")
        assert "BroadcastHashJoin" not in get_final_plan(sales_df)
        rows_per_partition = [
            count
            for _, count in sales_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 4000 and max(rows_per_partition) <= 1000


def test_view_uses_salted_join_when_cities_cannot_be_broadcast(spark, data_dir, lake):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales_df = views.continent_sales_view(spark, data_dir, lake)
        assert "row_index" in get_final_plan(sales_df)
    assert (sales_df.columns, collect_sale_ids(sales_df)) == (
        read_raw(spark, data_dir, "city_sales").columns,
        [1, 1],
    )


def test_view_rejects_sql_injection_in_continent(spark, data_dir, lake):
    with pytest.raises(ValueError):
        views.continent_sales_view(spark, data_dir, lake, "AF' OR '1' = '1")


def test_sql_view_reflects_each_lookup_overwrite(spark, data_dir, lake):
    totals_df = views.sales_view_after_lookup_replace(spark, data_dir, lake)
    assert to_multiset(totals_df) == to_multiset(
        [("before", 2, 1, None), ("after", 1, 1, None)]
    )
    lake.silver("replaceable_geo_lookup").replace(
        spark.sql("SELECT 'Hill' AS city, 'Orléa' AS country, 'AF' AS continent")
    )
    assert collect_sale_ids(spark.table("current_sales_af")) == [4]


@pytest.mark.parametrize(
    ("cities", "continent", "expected"),
    [
        ([], "AF", []),
        (["Port", "Nowhere", "Port", None], "AF", [1, 1]),
        (["Port"], "EU' OR '1' = '1", []),
        (SPECIAL_CHAR_CITIES, "AF", list(range(10, 10 + len(SPECIAL_CHAR_CITIES)))),
        ([f"City {i}" for i in range(2000)] + ["Hill"], "EU", [3]),
    ],
)
def test_city_list_filter_treats_values_as_literals(
    spark, data_dir, cities, continent, expected
):
    assert (
        collect_sale_ids(
            views.sales_filter_by_city_list(spark, data_dir, cities, continent)
        )
        == expected
    )


def test_city_list_filter_is_pushed_down_to_parquet(spark, data_dir):
    sales_df = views.sales_filter_by_city_list(spark, data_dir, ["A", "B"])
    assert "In(city, [A,B])" in get_final_plan(sales_df).partition("PushedFilters")[2]


def test_city_totals_accept_any_continent_and_support_dataframe_chaining(
    spark, data_dir
):
    totals_df = views.continent_sales_by_city(spark, data_dir, "EU")
    assert to_multiset(
        totals_df.filter(totals_df.city != "Port").select("city", "nb_rows")
    ) == to_multiset([("Hill", 1)])


def test_confirmed_and_rejected_sales_reconcile_with_source(spark, data_dir, lake):
    lookup.confirmed_sales_all_continents(spark, data_dir, lake)
    rejected_df = lookup.sales_lookup_rejects(spark, data_dir)
    confirmed_df = lake.silver("confirmed_sales").read()
    assert to_multiset(confirmed_df.union(rejected_df.drop("reason"))) == to_multiset(
        read_raw(spark, data_dir, "city_sales")
    )
    assert to_multiset(
        rejected_df.filter("sale_id < 10").select("sale_id", "reason")
    ) == to_multiset(
        [
            (4, "continent_mismatch"),
            (5, "unknown_city"),
            (6, "null_city"),
            (7, "null_continent"),
        ]
    )


def test_inline_zone_rows_overwrite_existing_zones(spark, data_dir, lake):
    loads.zone_table_from_rows(spark, data_dir, lake)
    labelled_df = loads.zone_table_from_rows(
        spark, data_dir, lake, [("EU", "Far", 2**40)]
    )
    assert to_multiset(labelled_df) == to_multiset([("EU", "Far", 2**40, 2, None)])
    assert to_multiset(lake.silver("zones").read()) == to_multiset(
        [("EU", "Far", 2**40)]
    )


def test_spelling_repair_requires_unambiguous_match(spark, tmp_path):
    lookup_rows = [("Orléa", "AF"), ("Vest", "AF"), ("VEST", "AF"), ("", "AF")]
    sales_rows = [
        ("Orléa", "AF"),
        ("Orlea", "AF"),
        ("vest", "AF"),
        (" ", "AF"),
        *[("orle\u0301a ", "af")] * 2,
    ]
    tables = {
        "geo_lookup": [
            {"city": city, "continent": continent}
            for city, continent in lookup_rows * 2
        ],
        "city_sales": [
            {"city": city, "continent": continent, "amount": 5}
            for city, continent in sales_rows
        ],
    }
    repairs_df = lookup.sales_spelling_repairs(spark, write_tables(tmp_path, tables))
    assert to_multiset(repairs_df) == to_multiset(
        [("orle\u0301a ", "af", "Orléa", "AF", 2, 10)]
    )
