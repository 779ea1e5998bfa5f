from tests.support import to_multiset
from tierhouse.operators.profile import profile_columns


def test_values_with_same_string_representation_count_as_distinct(spark):
    rows = [
        (["a, b"], (None,), "", "x"),
        (["a", "b"], None, None, "x"),
        ([], ("null",), "null", "x"),
        ([], None, "", "x"),
    ]
    df = spark.createDataFrame(
        rows,
        "tags array<string>, pair struct<v:string>, `the.text` string, same string",
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [("tags", 4, 0, 3), ("pair", 4, 2, 2), ("the.text", 4, 1, 2), ("same", 4, 0, 1)]
    )


def test_profile_lists_columns_of_empty_table(spark):
    assert to_multiset(profile_columns(spark.range(0))) == to_multiset(
        [("id", 0, 0, 0)]
    )
