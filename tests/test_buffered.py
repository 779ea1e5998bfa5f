"""Tests for a base table with pending changes, with broadcast joins disabled. All data is synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_final_plan, reopen_lakehouse
from tierhouse.operators.buffered import BufferedTable
from tierhouse.operators.merge import compute_upsert
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import StagingArea

ROWS, HOT, NEW = 18_000, 0, -5
KEY = "client id"

# Skewed data: a third of the rows share one hot key, and another third have a null key.
TARGET_ROWS = [
    ((HOT, None, number)[number % 3], 1, f"stored {number}") for number in range(ROWS)
]
CHANGES = [(HOT, 2, "hot"), (2, 2, "newer"), (5, 0, "older"), (NEW, 0, "new")]
EXPECTED_ROWS = [
    {HOT: CHANGES[0], 2: CHANGES[1]}.get(row[0], row) for row in TARGET_ROWS
] + [CHANGES[3]]


@pytest.fixture(scope="module")
def spark_settings():
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.maxMetadataStringLength": "1000",
    }


@pytest.fixture(scope="module")
def clients(spark, tmp_path_factory) -> BufferedTable:
    lake = reopen_lakehouse(spark, tmp_path_factory.mktemp("lake"))
    table = BufferedTable.named(
        lake.silver, "clients", [KEY], ["version"], repeats_keys=True
    )
    table.base.replace(
        create_dataframe(
            spark, TARGET_ROWS, f"`{KEY}` bigint, version int, name string"
        ).repartition(8)
    )
    # An int key hashes differently from a bigint key, but must still match the hot key's rows.
    table.upsert(
        create_dataframe(spark, CHANGES, f"`{KEY}` int, version int, name string")
    )
    return table


def test_view_merges_hot_and_null_keys_without_partition_skew(spark, clients):
    rows = (
        spark.table(clients.view).withColumn("task", F.spark_partition_id()).toArrow()
    )
    assert to_multiset(rows.drop_columns("task")) == to_multiset(EXPECTED_ROWS)
    assert max(to_multiset(rows.select(["task"])).values()) < ROWS // 8


def test_view_filter_is_pushed_down_to_file_scans(spark, lake, clients):
    table = BufferedTable.named(
        lake.silver, "clients", [KEY], ["version"], repeats_keys=True
    )
    table.base.replace(clients.base.snapshot())
    table.upsert(create_dataframe(spark, CHANGES, clients.base.snapshot().schema))
    filtered_df = spark.table(table.view).filter(F.col(KEY) == 2)
    scans = [
        line for line in get_final_plan(filtered_df).splitlines() if "FileScan" in line
    ]
    assert scans
    for scan in scans:
        assert "EqualTo(" in scan, scan
    assert to_multiset(filtered_df) == to_multiset([CHANGES[1]])


def test_read_keys_returns_only_requested_keys(spark, clients):
    lookup_keys = [HOT, 5, 8, NEW, 10 * ROWS]
    with StagingArea(spark) as staging:
        result_df = clients.read_keys(
            create_dataframe(
                spark, [(key,) for key in [*lookup_keys, None]], f"`{KEY}` bigint"
            ),
            staging,
        )
        assert to_multiset(result_df) == to_multiset(
            row for row in EXPECTED_ROWS if row[0] in lookup_keys
        )


@pytest.mark.parametrize(
    "condition", ["state = 'open'", "state IS NULL", "state = 'unheard of'"]
)
def test_excerpt_matches_filtering_the_full_table(spark, lake, condition):
    # One key per combination of base state, change state and change version (older or newer than the base).
    states = ["open", "", None, "absent"]
    schema = "id bigint, version int, state string"
    cases = [*enumerate(product(states, states, [0, 2])), (None, ("open", "open", 2))]
    table = BufferedTable.named(lake.silver, "tickets", ["id"], ["version"])
    table.upsert(
        create_dataframe(
            spark,
            [(id_, 1, old) for id_, (old, _, _) in cases if old != "absent"],
            schema,
        )
    )
    changes_df = create_dataframe(
        spark,
        [(id_, version, new) for id_, (_, new, version) in cases if new != "absent"],
        schema,
    )
    table.upsert(changes_df)
    table.upsert(changes_df)
    assert to_multiset(table.read(table.excerpt(F.expr(condition)))) == to_multiset(
        table.read().filter(condition)
    )


def test_excerpt_rejects_base_with_duplicate_keys(clients):
    with pytest.raises(ValueError, match="does not repeat"):
        clients.excerpt(F.col("version") == 1)


def test_base_and_changes_are_scanned_once_when_keys_are_unique(spark, lake):
    table = BufferedTable.named(lake.silver, "tickets", ["id"], ["version"])
    for rows in ([(1, 1), (2, 1)], [(2, 2), (3, 2)]):
        table.upsert(create_dataframe(spark, rows, "id bigint, version int"))
    plan = get_final_plan(table.read())
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join ")) == (
        2,
        2,
        1,
    )
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 2), (3, 2)])


@pytest.mark.parametrize("newer_by", [(), ("version",)])
def test_single_join_upsert_matches_general_upsert_for_null_keys_ties_and_empty_inputs(
    spark, newer_by
):
    schema = f"shop string, `{KEY}` bigint, version int, name string"
    keys = ["shop", KEY]
    versions = [*enumerate(product([None, 1, 2], repeat=2))]
    null_key_rows = [
        (None, None, None, None),
        ("", None, 1, ""),
        (None, 0, 1, "no shop"),
    ]
    target_rows = (
        [("", id_, version, "old") for id_, (version, _) in versions]
        + null_key_rows
        + [("Port", 0, 1, "kept")]
    )
    source_rows = (
        [("", id_, version, None) for id_, (_, version) in versions]
        + null_key_rows
        + [("Hill", 0, None, "added")]
    )
    for inputs in ((target_rows, source_rows), (target_rows, []), ([], source_rows)):
        target_df, source_df = (
            create_dataframe(spark, rows, schema) for rows in inputs
        )
        merged_df = compute_upsert(
            target_df,
            source_df,
            keys,
            newer_by=newer_by,
            unique_source=True,
            unique_target=True,
        )
        assert to_multiset(merged_df) == to_multiset(
            compute_upsert(
                target_df, source_df, keys, newer_by=newer_by, unique_source=True
            )
        )
