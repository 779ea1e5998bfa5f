import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from tierhouse.operators.ordering import (
    preview,
    skew_safe_sort,
    with_rank,
    with_row_numbers,
    with_running_total,
)
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import materialize

# Sorted by code point: the emoji comes after U+FFFF, unlike in UTF-16 order.
TEXTS = [None, "", "B", "a", "é", "\uffff", "🙂"]


@pytest.fixture(scope="module")
def spark_settings():
    """Disable AQE coalescing so range partitions stay separate, as they would for large tables."""
    return {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def values():
    choice = random.Random(2).choice
    return [
        (choice([None, -1, 0, 2**40, *range(20)]), choice(TEXTS)) for _ in range(2000)
    ] + [(5, "a")] * 1000


@pytest.fixture(scope="module")
def rows(spark, values):
    """Return the test values as a DataFrame backed by multiple files."""
    return materialize(
        create_dataframe(spark, values, "id bigint, text string").repartition(8)
    )


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("count", [0, 150, 2990, 5000])
def test_preview_is_independent_of_partitioning(rows, values, count):
    expected = sorted(
        values, key=lambda row: [(value is None, value) for value in row]
    )[:count]
    for df in (rows, rows.repartition(5)):
        assert [tuple(row) for row in preview(df, count).collect()] == expected


def test_row_numbers_are_ordered_and_consecutive(rows, values):
    numbered_df = with_row_numbers(rows, [F.asc("id"), F.asc("text")], "no")
    assert [tuple(row) for row in numbered_df.collect()] == [
        (row_number, *row)
        for row_number, row in enumerate(sorted(values, key=nulls_first), start=1)
    ]


@pytest.mark.parametrize("files", [1, 8])
def test_sort_spreads_skewed_key_across_partitions(rows, files):
    rows = materialize(rows.repartition(files))
    sorted_rows = (
        skew_safe_sort(rows, [F.asc("id"), F.asc("text")])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in sorted_rows if (row.id, row.text) == (5, "a")}) >= 3


def test_running_total_accumulates_across_partitions(spark):
    amounts = [
        random.Random(step).choice([None, -5, 0, 7, 10**12]) for step in range(500)
    ]
    df = create_dataframe(
        spark, reversed(list(enumerate(amounts))), "step int, amount bigint"
    )
    totals = accumulate(amount or 0 for amount in amounts)
    assert to_multiset(
        with_running_total(df, [F.asc("step")], "amount", "total")
    ) == to_multiset(zip(range(500), amounts, totals))


def test_ties_share_rank_and_nulls_rank_last(rows, values):
    scores = [id_ for id_, _ in values if id_ is not None]
    ranks = {None: 1 + len(scores)} | {
        score: 1 + sum(other > score for other in scores) for score in set(scores)
    }
    assert to_multiset(with_rank(rows, "id", "rank")) == to_multiset(
        (*row, ranks[row[0]]) for row in values
    )


def test_empty_input_returns_empty_output(rows):
    empty_df = rows.filter("id = 12345")
    assert with_row_numbers(empty_df, [F.asc("id")], "no").isEmpty()
    assert with_rank(empty_df, "id", "rank").isEmpty()
