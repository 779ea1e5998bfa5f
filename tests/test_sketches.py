"""Compare sketch estimates with known exact counts on inputs that exceed the sketches' capacity."""

import pytest
from pyspark.sql import functions as F

from tests.all_jobs import assert_close
from tests.support import to_multiset
from tierhouse.operators.sketches import approx_distinct, find_frequent_values
from tierhouse.plans.kpi.estimates import store_client_sketches, estimate_client_counts


def test_approx_distinct_is_accurate_from_zero_to_one_million(spark):
    cardinalities = [0, 1, 2, 7, 40, 300, 1500, 2500, 9000, 40_000, 1_000_000]
    size_col = F.explode(F.lit(cardinalities)).alias("size")
    ids_df = (
        spark.range(0, 1_500_000, 1, 7)
        .select("id", size_col)
        .filter(F.col("id") < F.col("size") * 1.5 + 3)
    )
    # About half of the IDs are duplicated; for size 0 they are all null.
    ids_df = ids_df.withColumn("id", F.try_mod("id", "size") * 2**33)
    estimates = dict(approx_distinct(ids_df, ["size"], "id", "estimate").collect())
    for cardinality in cardinalities:
        assert_close(estimates[cardinality], cardinality)


@pytest.mark.parametrize("order", ["first", "last", "mixed"])
def test_frequent_values_are_accurate_for_any_row_order(spark, order):
    num_rows = 600_000
    exact_counts = {
        "third": 200_000,
        "": 3100,
        "at the limit": 3000,
        "too rare": 2399,
        None: 9000,
    }
    position = {
        "first": F.col("id"),
        "last": num_rows - 1 - F.col("id"),
        "mixed": F.col("id") * 7919 % num_rows,
    }[order]
    city_col, start = F.col("id").cast("string"), 0
    for name, count in exact_counts.items():
        city_col = F.when(position.between(start, start + count - 1), name).otherwise(
            city_col
        )
        start = start + count

    df = spark.range(0, num_rows, 1, 5).select(city_col.alias("city"))
    estimates = dict(
        find_frequent_values(df, "city", min_share=0.005, tolerance=0.001).collect()
    )
    assert set(estimates) == {"third", "", "at the limit"}
    assert all(
        abs(estimate - exact_counts[city]) <= 0.001 * num_rows
        for city, estimate in estimates.items()
    )


def test_finds_all_values_when_each_is_exactly_at_min_share(spark):
    df = spark.range(20_000).select((F.col("id") % 200).alias("v"))
    assert to_multiset(find_frequent_values(df, "v", 0.005, 0.001)) == to_multiset(
        (value, 100) for value in range(200)
    )


def test_tolerance_must_be_below_min_share(spark):
    with pytest.raises(ValueError):
        find_frequent_values(spark.range(1), "id", min_share=0.01, tolerance=0.01)


def test_incremental_sketch_loads_are_compact_and_idempotent(spark, open_lake):
    def make_customers(start: int, end: int, continent: str | None):
        return (
            spark.range(start, end)
            .toDF("customerid")
            .withColumn("continent", F.lit(continent).cast("string"))
        )

    store_client_sketches(
        open_lake().gold("sketches"),
        "first",
        make_customers(0, 300_000, "AF").union(make_customers(0, 9, None)),
    )
    second_load_df = make_customers(200_000, 400_000, "AF").union(
        make_customers(350_000, 500_000, "EU")
    )
    for _ in range(2):
        store_client_sketches(open_lake().gold("sketches"), "second", second_load_df)

    sketches_df = open_lake().gold("sketches").read()
    assert (
        sketches_df.count() == 4
        and sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    )
    estimates = {
        (scope, continent): client_count
        for scope, continent, client_count in estimate_client_counts(
            sketches_df
        ).collect()
    }
    exact_counts = {
        ("continent", "AF"): 400_000,
        ("continent", "EU"): 150_000,
        ("continent", None): 9,
        ("all", None): 500_000,
    }
    assert estimates.keys() == exact_counts.keys()
    for group, client_count in exact_counts.items():
        assert_close(estimates[group], client_count)
