"""Tests that aggregates maintained incrementally from signed deltas match a full rebuild. All data is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.made_up import (
    append_raw_file,
    generate_edge_case_tables,
    make_sale,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_concurrently,
    reopen_lakehouse,
    settings,
    stop_after,
)
from tierhouse.jobs import JOBS, get_reference_sql
from tierhouse.operators import buffered
from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.deltas import LOAD, TotalsSpec, update_totals, upsert_load
from tierhouse.plans.sales.weekly import sales_medallion_load
from tierhouse.sources.raw import create_dataframe

TOTALS = TotalsSpec(["shop"], "items", {"total": "price"})
ITEM_SCHEMA = "id bigint, shop string, price bigint"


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


def test_totals_handle_emptied_groups_and_null_sums_across_loads_and_buffer_flush(
    spark, lake
):
    items_table = BufferedTable.named(lake.silver, "items", ["id"], [LOAD])
    totals_table = lake.gold("totals")

    def upsert_items(*rows) -> None:
        upsert_load(items_table, create_dataframe(spark, rows, ITEM_SCHEMA), {})

    def refresh_totals(max_rebuilds: int, basis: int = 0):
        with stop_after(TotalsSpec, "of", calls=max_rebuilds):
            return to_multiset(
                TOTALS.shown(
                    update_totals(
                        totals_table, TOTALS, items_table, lambda df: df, basis=basis
                    ).read()
                )
            )

    upsert_items(
        (1, "a", 5),
        (2, "a", None),
        (3, "b", 7),
        (4, None, 2**63 - 2),
        (5, "c", 1),
        (6, "c", 2),
    )
    assert refresh_totals(max_rebuilds=1) == to_multiset(
        [("a", 2, 5), ("b", 1, 7), (None, 1, 2**63 - 2), ("c", 2, 3)]
    )
    upsert_items((1, "d", 5), (3, "e", 1), (4, None, 2**63 - 1), (6, "c", -1))
    upsert_items((3, "d", None), (7, "d", 1))
    expected = to_multiset(
        [("a", 1, None), (None, 1, 2**63 - 1), ("c", 2, 0), ("d", 3, 6)]
    )
    assert (
        refresh_totals(max_rebuilds=0)
        == refresh_totals(max_rebuilds=0)
        == refresh_totals(max_rebuilds=1, basis=1)
        == expected
    )

    upsert_items((2, "d", 1))
    items_table.fold()
    assert refresh_totals(max_rebuilds=1, basis=1) == to_multiset(
        [(None, 1, 2**63 - 1), ("c", 2, 0), ("d", 4, 7)]
    )


@pytest.fixture(scope="module")
def piecemeal(spark, tmp_path_factory):
    """Run both jobs on random incremental batches, with broadcast joins disabled and changes buffered across loads."""
    root = tmp_path_factory.mktemp("pieces")
    tables = generate_edge_case_tables(seed=5)
    tables["geo_lookup"] = [
        row for row in tables["geo_lookup"] if row.get("city") not in ("", "Okwambé")
    ]
    tables["geo_lookup"] += [
        {"city": "", "country": "Vest"},
        {"city": "Okwambé", "country": "Orléa"},
    ]
    sources = {
        "sales_medallion_load": "city_sales",
        "gold_weekly_snapshots": "client_feed",
    }
    shuffled = {
        name: random.Random(1).sample(tables[source], len(tables[source]))
        for name, source in sources.items()
    }

    def run_initial_load(name: str) -> None:
        data_dir = write_tables(
            root / name, {**tables, sources[name]: shuffled[name][::4]}
        )
        JOBS[name](spark, data_dir, reopen_lakehouse(spark, root / name / "lake"))

    def run_incremental_loads(name: str) -> None:
        for part in (1, 2, 3):
            append_raw_file(root / name, sources[name], shuffled[name][part::4])
            result_df = JOBS[name](
                spark, str(root / name), reopen_lakehouse(spark, root / name / "lake")
            )
            assert_matches_sql(result_df, get_reference_sql(JOBS[name]), root / name)

    for future in run_concurrently(sources, run_initial_load).values():
        future.result()
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(buffered, "FOLD_SHARE", 2)
        with stop_after(TotalsSpec, "of", calls=0):
            return run_concurrently(sources, run_incremental_loads)


@pytest.mark.parametrize("name", ["sales_medallion_load", "gold_weekly_snapshots"])
def test_incremental_gold_matches_full_rebuild(piecemeal, name):
    piecemeal[name].result()


def test_small_incremental_load_scans_a_fraction_of_history(
    spark, tmp_path, lake, event_dir
):
    history_size = 2_000_000
    data_dir = write_tables(
        tmp_path, {"geo_lookup": [{"city": "Port", "continent": "AF"}]}
    )
    columns = {
        name: F.lit(value)
        for name, value in make_sale(F.col("id"), 1, F.col("id")).items()
    }
    spark.range(history_size).withColumns(columns).drop("id").write.mode(
        "append"
    ).parquet(f"{data_dir}/city_sales.parquet")
    with settings(spark, {"parquet.block.size": str(256 * 1024)}):
        sales_medallion_load(spark, data_dir, lake)

    append_raw_file(
        tmp_path,
        "city_sales",
        [
            make_sale(id_, 2, -1, day=7)
            for id_ in (5, *range(history_size - 50, history_size + 50))
        ],
    )
    spark.sparkContext.setLocalProperty("measured", "yes")
    gold_df = sales_medallion_load(spark, data_dir, lake)
    spark.sparkContext.setLocalProperty("measured", None)
    assert_matches_sql(gold_df, get_reference_sql(sales_medallion_load), data_dir)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids, rows_read = set(), 0
    with next(event_dir.glob("local-*")).open() as log:
        for event in (json.loads(line) for line in log if line.endswith("\n")):
            if event["Event"] == "SparkListenerJobStart" and event["Properties"].get(
                "measured"
            ):
                stage_ids.update(event["Stage IDs"])
            elif "Task Metrics" in event and event["Stage ID"] in stage_ids:
                rows_read += event["Task Metrics"]["Input Metrics"]["Records Read"]
    assert 0 < rows_read < history_size / 4
