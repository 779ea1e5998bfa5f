from tests.support import to_multiset
from tierhouse.operators.changes import (
    get_changed_fields,
    diff_by_key,
    get_latest_per_key,
)
from tierhouse.sources.raw import create_dataframe


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    changes = [
        *[("old", 1, 5, 9), (None, 1, 6, 1)],
        *[("timeless", 2, None, 9), ("timed", 2, -100, 1)],
        *[("first", 3, None, 1), ("second", 3, None, 2), ("second", 3, None, 2)],
    ]
    changes_df = create_dataframe(
        spark, changes, "`the.name` string, k int, at int, no int"
    )
    latest_df = get_latest_per_key(changes_df, ["k"], ["at", "no"])
    assert latest_df.columns == changes_df.columns
    assert to_multiset(latest_df) == to_multiset(
        [(None, 1, 6, 1), ("timed", 2, -100, 1), ("second", 3, None, 2)]
    )


def test_diff_reports_status_per_non_null_composite_key(spark):
    old_rows = [
        (1, 1, None),
        (1, 1, None),
        (1, 2, ""),
        (1, 3, "a"),
        (1, 3, "b"),
        (1, 4, "a"),
        (1, None, "a"),
    ]
    new_rows = [(None, 1, 1), (None, 2, 1), ("a", 3, 1), ("a", 5, 1), ("a", 1, None)]
    diff_df = diff_by_key(
        create_dataframe(spark, old_rows, "shop int, k int, v string"),
        create_dataframe(spark, new_rows, "v string, k int, shop int"),
        ["shop", "k"],
    )
    assert to_multiset(diff_df) == to_multiset(
        [
            (1, 1, "unchanged", 2, 1),
            (1, 2, "changed", 1, 1),
            (1, 3, "changed", 2, 1),
            (1, 4, "removed", 1, 0),
            (1, 5, "added", 0, 1),
        ]
    )


def test_diff_ignores_map_entry_order(spark):
    old_df = spark.sql(
        "SELECT 1 AS k, map('a', 1, 'b', 2) AS m UNION ALL SELECT 2, map('a', 1)"
    )
    new_df = spark.sql(
        "SELECT 1 AS k, map('b', 2, 'a', 1) AS m UNION ALL SELECT 2, map('a', 2)"
    )
    assert to_multiset(
        diff_by_key(old_df, new_df, ["k"]).select("k", "status")
    ) == to_multiset([(1, "unchanged"), (2, "changed")])


def test_changed_fields_are_listed_per_target_row_as_strings(spark):
    schema = "k int, name string, visits int"
    target_df = create_dataframe(
        spark,
        [(1, "a", 1), (1, "b", None), (2, None, 1), (3, "a", 1), (None, "a", 1)],
        schema,
    )
    source_df = create_dataframe(
        spark, [(1, "a", 2), (2, None, 1), (4, "new", 1), (None, "b", 1)], schema
    )
    assert to_multiset(get_changed_fields(target_df, source_df, ["k"])) == to_multiset(
        [(1, "visits", "1", "2"), (1, "name", "b", "a"), (1, "visits", None, "2")]
    )
