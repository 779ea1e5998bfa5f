import logging
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, inject_task_failure, get_final_plan, settings
from tierhouse import MergeStats, insert_missing, upsert
from tierhouse.errors import MergeConflictError, SchemaError
from tierhouse.operators.merge import find_upsert_conflicts, compute_upsert
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import materialize

KEY_VALUE_SCHEMA = "k bigint, v string"

# Each case is (target, source, expected after an insert-only merge, expected after an upsert).
MERGE_CASES = {
    "changed, equal and new": (
        [(1, "a"), (2, "b"), (3, "c")],
        [(2, "b"), (3, "x"), (4, "d")],
        [(1, "a"), (2, "b"), (3, "c"), (4, "d")],
        [(1, "a"), (2, "b"), (3, "x"), (4, "d")],
    ),
    "null overwrites": ([(1, "a")], [(1, None)], [(1, "a")], [(1, None)]),
    "null keys never match": (
        [(None, "a")],
        [(None, "b"), (None, "b")],
        [(None, "a"), (None, "b"), (None, "b")],
        [(None, "a"), (None, "b"), (None, "b")],
    ),
    "repeated target key": (
        [(1, "a"), (1, "b")],
        [(1, "c")],
        [(1, "a"), (1, "b")],
        [(1, "c"), (1, "c")],
    ),
    "repeated new key": (
        [(1, "a")],
        [(1, "x"), (2, "b"), (2, "c")],
        [(1, "a"), (2, "b"), (2, "c")],
        [(1, "x"), (2, "b"), (2, "c")],
    ),
    "empty source": ([(1, "a")], [], [(1, "a")], [(1, "a")]),
    "empty target": ([], [(1, "a")], [(1, "a")], [(1, "a")]),
    "both empty": ([], [], [], []),
}


@pytest.fixture
def table_of(spark, lake):
    return lambda rows, schema=KEY_VALUE_SCHEMA: lake.silver("target").replace(
        create_dataframe(spark, rows, schema)
    )


@pytest.mark.parametrize("case", MERGE_CASES)
def test_insert_only_merge(spark, table_of, case):
    target_rows, source_rows, expected, _ = MERGE_CASES[case]
    table = table_of(target_rows)
    stats = insert_missing(
        table, create_dataframe(spark, source_rows, KEY_VALUE_SCHEMA), ["k"]
    )
    assert to_multiset(table.read()) == to_multiset(expected)
    assert stats == MergeStats(updated=0, inserted=len(expected) - len(target_rows))


@pytest.mark.parametrize("case", MERGE_CASES)
def test_upsert(spark, table_of, case):
    target_rows, source_rows, _, expected = MERGE_CASES[case]
    table = table_of(target_rows)
    stats = upsert(table, create_dataframe(spark, source_rows, KEY_VALUE_SCHEMA), ["k"])
    assert to_multiset(table.read()) == to_multiset(expected)
    matched_keys = [
        key for key, _ in target_rows if key is not None and key in dict(source_rows)
    ]
    assert stats == MergeStats(
        updated=len(matched_keys), inserted=len(expected) - len(target_rows)
    )


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize("merge", [insert_missing, upsert])
def test_random_merges_match_sql_merge(spark, table_of, merge, shuffled):
    """Check 200 small random merges against DuckDB in one run, isolated by the `trial` key column."""
    choice = random.Random(1).choice
    target_rows, source_rows = [], []
    for trial in range(200):
        rows = [
            (trial, choice([None, 1, 2, 3, 4]), choice([None, "", "a", "b"]))
            for _ in range(choice(range(9)))
        ]
        existing, incoming = rows[::2], rows[1::2]
        if merge is upsert:
            keys = [key for _, key, _ in incoming]
            incoming = [
                row
                for row in incoming
                if keys.count(row[1]) == 1 or row[1] not in {k for _, k, _ in existing}
            ]
        target_rows += existing
        source_rows += incoming

    schema = "trial int, k bigint, v string"
    with duckdb.connect() as conn:
        for name, rows in (("t", target_rows), ("s", source_rows)):
            conn.execute(f"CREATE TABLE {name} ({schema})").executemany(
                f"INSERT INTO {name} VALUES (?, ?, ?)", rows
            )
        update_clause = "WHEN MATCHED THEN UPDATE" if merge is upsert else ""
        statement = f"MERGE INTO t USING s ON t.trial = s.trial AND t.k = s.k {update_clause} WHEN NOT MATCHED THEN INSERT"
        (affected,) = conn.execute(statement).fetchone()
        expected = conn.execute("FROM t").fetchall()

    table = table_of(target_rows, schema)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if shuffled else {}
    ):
        stats = merge(
            table, create_dataframe(spark, source_rows, schema), ["trial", "k"]
        )
    assert to_multiset(table.read()) == to_multiset(expected)
    assert stats.affected == affected


def test_upsert_rejects_multiple_source_rows_matching_one_target_row(spark, table_of):
    table = table_of([(1, "a"), (1, "a"), (2, "a")])
    source_df = create_dataframe(
        spark,
        [(1, "b"), (1, "b"), (1, None), (2, "b"), (3, "b"), (3, "c")],
        KEY_VALUE_SCHEMA,
    )

    with pytest.raises(MergeConflictError, match="'k': 1"):
        upsert(table, source_df, ["k"])
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (1, "a"), (2, "a")])
    assert to_multiset(
        find_upsert_conflicts(table.read(), source_df, ["k"])
    ) == to_multiset([(1, 3, 2, 2)])
    assert insert_missing(table, source_df, ["k"]).inserted == 2


@pytest.mark.parametrize("merge", [insert_missing, upsert])
def test_columns_are_matched_by_name(spark, table_of, merge):
    table = table_of([(1, "a")], "`the.key` bigint, v string")
    merge(
        table,
        create_dataframe(
            spark, [("b", True, 2)], "V string, extra boolean, `THE.KEY` int"
        ),
        ["the.key"],
    )
    assert table.read().dtypes == [("the.key", "bigint"), ("v", "string")]
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])

    with pytest.raises(SchemaError, match=r"\['v'\]"):
        merge(table, create_dataframe(spark, [(3,)], "`the.key` bigint"), ["the.key"])


@pytest.mark.parametrize("merge", [insert_missing, upsert])
def test_failed_merge_leaves_target_unchanged(spark, table_of, merge):
    table = table_of([(1, "a")])
    source_df = inject_task_failure(
        materialize(
            create_dataframe(spark, [(1, "b"), (2, "c"), (3, "d")], KEY_VALUE_SCHEMA)
        ),
        F.col("k") == 3,
    )
    with pytest.raises(Exception, match="made to fail"):
        merge(table, source_df, ["k"], progress={1: 3})
    assert (to_multiset(table.read()), table.last_batch()) == (
        to_multiset([(1, "a")]),
        None,
    )


def test_upsert_preserves_nested_values(spark, lake):
    schema = "k int, m map<string,int>, s struct<x:array<int>>"
    table = lake.silver("t").replace(
        spark.createDataFrame([(1, {"a": 1}, ([1],)), (2, {}, None)], schema)
    )
    source_df = spark.createDataFrame(
        [(1, None, (None,)), (3, {"b": None}, ([],))], schema
    )
    upsert(table, source_df, ["k"])
    assert to_multiset(table.read()) == to_multiset(
        source_df.union(spark.createDataFrame([(2, {}, None)], schema))
    )


def test_source_can_be_derived_from_target(table_of):
    table = table_of([(1, "a"), (2, "b")])
    upsert(table, table.read().select((F.col("k") + 1).alias("k"), "v"), ["k"])
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "a"), (3, "b")])


def test_only_newer_rows_overwrite(spark, table_of):
    schema = "k int, at int, no int, v string"
    table = table_of(
        [(key, 5, 1, "old") for key in (1, 2, 3, 5)] + [(4, None, None, "old")], schema
    )
    source_rows = [
        (1, 4, 9, "new"),
        (2, 5, 2, "new"),
        (3, None, 9, "new"),
        (4, None, 0, "new"),
        (5, 5, 1, "new"),
    ]
    stats = upsert(
        table,
        create_dataframe(spark, source_rows, schema),
        ["k"],
        newer_by=["at", "no"],
    )
    assert to_multiset(table.read().filter("v = 'new'").select("k")) == to_multiset(
        [(2,), (4,)]
    )
    assert stats == MergeStats(updated=2, inserted=0)


@pytest.mark.parametrize(
    "source", [[(None, "x"), (5, "x"), (7, "x"), (6, "x")], [(None, "x")], []]
)
def test_insert_missing_with_null_safe_keys_and_key_range_pruning(
    spark, table_of, source
):
    target_rows = [(None, "a"), (1, "a"), (5, "a"), (7, "a"), (9, "a")]
    table = table_of(target_rows)
    insert_missing(
        table,
        create_dataframe(spark, source, KEY_VALUE_SCHEMA),
        ["k"],
        nulls_match=True,
        growing_key="k",
    )
    assert to_multiset(table.read()) == to_multiset(
        target_rows + [row for row in source if row[0] == 6]
    )


def test_merge_stats_are_logged(spark, table_of, caplog):
    with caplog.at_level(logging.INFO, "tierhouse"):
        upsert(
            table_of([(1, "a")]),
            create_dataframe(spark, [(1, "b"), (2, "c"), (3, "d")], KEY_VALUE_SCHEMA),
            ["k"],
        )
    assert "1 rows updated, 2 inserted" in caplog.text


def test_small_source_does_not_shuffle_large_target(spark):
    target_df = materialize(
        spark.range(300_000).selectExpr("id AS k", "sha1(string(id)) AS v")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged_df = compute_upsert(
            target_df,
            create_dataframe(spark, [(1, "a"), (-1, "b")], KEY_VALUE_SCHEMA),
            ["k"],
        )
        plan = get_final_plan(merged_df)
    # The target is joined without a shuffle, and a semi join on the source keys filters it before aggregation.
    assert "LeftOuter, BuildRight" in plan and "SortMergeJoin" not in plan
    _, semi_join, subplan = plan.partition("LeftSemi, BuildRight")
    assert semi_join and "HashAggregate" not in subplan[: subplan.index("FileScan")]


def test_large_source_is_filtered_before_joining_small_target(spark, table_of):
    table = table_of([(1, "a"), (1, "b"), (-1, "c")])
    source_df = materialize(
        spark.range(300_000).selectExpr("id AS k", "sha1(string(id)) AS v")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = get_final_plan(compute_upsert(table.read(), source_df, ["k"]))
        assert upsert(table, source_df, ["k"]) == MergeStats(
            updated=2, inserted=299_999
        )
    assert "LeftSemi, BuildRight" in plan and "LeftAnti, BuildRight" in plan
    assert table.read().filter("k < 2 AND length(v) = 40").count() == 3


@pytest.mark.parametrize("merge", [insert_missing, upsert])
def test_merge_reads_latest_version_when_catalog_is_stale(spark, table_of, merge):
    """A query planned in another thread during a write can leave Spark's cache pointing to the old version."""
    table = table_of([(1, "a")])
    old_version_path = table.read().inputFiles()[0].rpartition("/")[0]
    upsert(table, create_dataframe(spark, [(2, "b")], KEY_VALUE_SCHEMA), ["k"])
    spark.sql(f"ALTER TABLE {table.name} SET LOCATION :old", {"old": old_version_path})

    assert (
        merge(
            table,
            create_dataframe(spark, [(2, "b"), (3, "c")], KEY_VALUE_SCHEMA),
            ["k"],
        ).inserted
        == 1
    )
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b"), (3, "c")])
