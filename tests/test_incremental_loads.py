"""Tests for incremental loading and crash recovery of weekly sales and client history. All data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    MONDAY,
    append_raw_file,
    generate_edge_case_tables,
    make_change,
    make_sale,
    write_tables,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    settings,
    read_silver_view,
    stop_after,
)
from tierhouse.jobs import get_reference_sql
from tierhouse.operators.arrivals import batch_checksums, ingest_new_rows
from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.history import compute_scd2_updates
from tierhouse.plans.clients.history import clients_history_merge
from tierhouse.plans.sales.weekly import WEEKLY_TOTALS, sales_medallion_load
from tierhouse.sources.tables import Table

LOCATIONS = [{"city": "Port", "continent": "AF"}, {"city": "Hill", "continent": "EU"}]
# Disable AQE coalescing so that small tables span multiple range partitions, as large tables do.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_corrections_move_sales_between_weeks_and_into_quarantine(
    spark, tmp_path, lake
):
    initial_sales = [
        make_sale(1, 1, 10),
        make_sale(1, 1, 10),
        make_sale(2, 1, 20, day=6),
        make_sale(3, 1, None, day=7),
        make_sale(4, 3, 5, day=None),
    ]
    data_dir = write_tables(
        tmp_path, {"city_sales": initial_sales, "geo_lookup": LOCATIONS * 2}
    )
    weeks = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 1, 20)]
    gold_df = sales_medallion_load(spark, data_dir, lake)
    assert to_multiset(gold_df) == to_multiset(
        [("AF", "Port", weeks[0], 2, 30), ("AF", "Port", weeks[1], 1, None)]
    )

    late_sales = [
        make_sale(2, 2, -7, day=14),
        make_sale(3, 2, 1, city="Hill"),
        make_sale(4, 2, 99),
        make_sale(5, 1, 3),
        make_sale(1, 1, 10),
    ]
    append_raw_file(tmp_path, "city_sales", late_sales)
    gold_df = sales_medallion_load(spark, data_dir, lake)
    assert to_multiset(gold_df) == to_multiset(
        [("AF", "Port", weeks[0], 2, 13), ("AF", "Port", weeks[2], 1, -7)]
    )
    assert_matches_sql(lake.bronze("city_sales").read(), "FROM city_sales", data_dir)
    assert to_multiset(
        read_silver_view(lake, "accepted_sales").select("sale_id")
    ) == to_multiset([(1,), (2,), (5,)])
    quarantined_df = read_silver_view(lake, "quarantined_sales").select(
        "sale_id", "reason"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(3, "unconfirmed_place"), (4, "no_time")]
    )

    append_raw_file(tmp_path, "geo_lookup", [{"city": "Hill", "continent": "AF"}])
    assert to_multiset(sales_medallion_load(spark, data_dir, lake)) == to_multiset(
        gold_df
    ) + to_multiset([("AF", "Hill", weeks[0], 1, 1)])
    with stop_after(Table, "_write_files", calls=0):
        sales_medallion_load(spark, data_dir, lake)


@pytest.mark.parametrize("writes", [1, 2])
def test_sales_load_recovers_from_crash_between_layers(
    spark, tmp_path, open_lake, writes
):
    tables = generate_edge_case_tables()
    sales = tables["city_sales"]
    data_dir = write_tables(tmp_path / "raw", {**tables, "city_sales": sales[:400]})
    before = to_multiset(sales_medallion_load(spark, data_dir, open_lake()))
    append_raw_file(
        tmp_path / "raw",
        "city_sales",
        sales[400:] + [make_sale(7, 1, 5, city="Quorvane")],
    )
    with stop_after(Table, "_write_files", calls=writes), pytest.raises(SimulatedCrash):
        sales_medallion_load(spark, data_dir, open_lake())
    assert (
        to_multiset(WEEKLY_TOTALS.shown(open_lake().gold("weekly_city_sales").read()))
        == before
    )

    lake = open_lake()
    assert_matches_sql(
        sales_medallion_load(spark, data_dir, lake),
        get_reference_sql(sales_medallion_load),
        data_dir,
    )
    assert_matches_sql(lake.bronze("city_sales").read(), "FROM city_sales", data_dir)
    sale_id_dfs = [
        read_silver_view(lake, name).select("sale_id")
        for name in ("accepted_sales", "quarantined_sales")
    ]
    assert_matches_sql(
        sale_id_dfs[0].union(sale_id_dfs[1]),
        "SELECT DISTINCT sale_id FROM city_sales",
        data_dir,
    )


def test_ingests_replacement_rows_when_batch_row_count_is_unchanged(spark, lake):
    bronze_table = lake.bronze("landed")
    for values in ("(1, 'a', NULL)", "(1, NULL, 'a')", "(1, NULL, 'a')"):
        source_df = spark.sql(
            f"SELECT batch, string(x) AS x, string(y) AS y FROM VALUES {values} AS t (batch, x, y)"
        )
        ingest_new_rows(bronze_table, source_df, "batch")
    assert to_multiset(bronze_table.read()) == to_multiset(
        [(1, "a", None), (1, None, "a")]
    )
    assert bronze_table.progress() == batch_checksums(bronze_table.read(), "batch")


def test_late_changes_split_shift_and_remove_versions(spark, tmp_path, lake):
    def merge_and_collect_versions() -> list[tuple]:
        history_df = clients_history_merge(spark, str(tmp_path), lake)
        assert to_multiset(history_df) == to_multiset(
            read_silver_view(lake, "client_history")
        )
        hour_offsets = [
            (F.unix_seconds(column) - int(MONDAY.timestamp())) / 3600
            for column in ("valid_from", "valid_to")
        ]
        return sorted(
            to_multiset(
                history_df.select(*hour_offsets, "change_id", "name", "is_current")
            ).elements()
        )

    write_tables(
        tmp_path,
        {
            "client_feed": [
                make_change(1, 0, "A", 5),
                make_change(2, 4, "A", 5),
                make_change(3, 8, None, 5),
            ]
        },
    )
    assert merge_and_collect_versions() == [
        (0, 8, 1, "A", False),
        (8, None, 3, None, True),
    ]
    append_raw_file(
        tmp_path, "client_feed", [make_change(4, 2, "B", 2), make_change(5, 6, None, 5)]
    )
    assert merge_and_collect_versions() == [
        (0, 2, 1, "A", False),
        (2, 4, 4, "B", False),
        (4, 6, 2, "A", False),
        (6, None, 5, None, True),
    ]
    append_raw_file(
        tmp_path, "client_feed", [make_change(6, 2, "A", 1), make_change(0, 0, "Z", 9)]
    )
    assert merge_and_collect_versions() == [
        (0, 6, 1, "A", False),
        (6, None, 5, None, True),
    ]
    with stop_after(Table, "_write_files", calls=0):
        merge_and_collect_versions()


def test_history_merge_recovers_from_crash_and_writes_only_changed_rows(
    spark, tmp_path, open_lake
):
    hot_key_changes = [
        make_change(1000 + hour, hour, "AB"[hour // 150], hour % 3)
        for hour in range(300)
    ]
    feed = generate_edge_case_tables()["client_feed"] + hot_key_changes
    data_dir = write_tables(tmp_path / "raw", {"client_feed": feed[::2]})
    with settings(spark, NO_COALESCE_CONF):
        before = to_multiset(clients_history_merge(spark, data_dir, open_lake()))
        append_raw_file(tmp_path / "raw", "client_feed", feed[1::2])
        lake = open_lake()
        with stop_after(BufferedTable, "upsert", calls=0), pytest.raises(
            SimulatedCrash
        ):
            clients_history_merge(spark, data_dir, lake)
        assert read_silver_view(lake, "client_timeline").filter(
            "opens_version"
        ).count() == len(before)
        assert_matches_sql(
            clients_history_merge(spark, data_dir, lake),
            get_reference_sql(clients_history_merge),
            data_dir,
        )

        append_raw_file(
            tmp_path / "raw", "client_feed", [make_change(2000, 400, "C", 0)]
        )
        history_df = clients_history_merge(spark, data_dir, lake)
        assert_matches_sql(
            history_df, get_reference_sql(clients_history_merge), data_dir
        )
        assert (
            read_silver_view(lake, "client_timeline").filter("load_no = 3").count() == 2
        )


def test_scd2_spreads_hot_key_across_range_partitions(spark):
    name_col = F.when(F.col("id").between(1000, 1009), "B").otherwise("A").alias("name")
    changes_df = spark.range(4000).select(
        F.lit(1).alias("key"), F.col("id").alias("time"), "id", name_col
    )
    with settings(spark, NO_COALESCE_CONF):
        timeline_df = compute_scd2_updates(
            None, changes_df, "key", "time", "id", ["name"]
        )
        versions_df = timeline_df.filter("opens_version").select(
            "valid_from", "valid_to"
        )
        assert to_multiset(versions_df) == to_multiset(
            [(0, 1000), (1000, 1010), (1010, None)]
        )
        assert (
            max(to_multiset(timeline_df.select(F.spark_partition_id())).values()) < 4000
        )
