"""Tests for detecting new batches and pruning target rows by key range. All rows are synthetic."""

import os

import pytest

from tests.made_up import append_raw_file, make_sale
from tests.support import to_multiset, settings
from tierhouse.operators.arrivals import Backlog, batch_checksums
from tierhouse.operators.pruning import prune_by_ranges
from tierhouse.sources.raw import create_dataframe


def test_hashes_only_batches_in_new_files_when_existing_files_are_unchanged(
    spark, tmp_path
):
    def load_backlog(checkpoint) -> Backlog:
        return Backlog(
            spark, str(tmp_path / "city_sales.parquet"), "batch_no", checkpoint
        )

    first_file, second_file = (
        append_raw_file(tmp_path, "city_sales", [make_sale(batch, batch, 10)])
        for batch in (1, 2)
    )
    checkpoint = load_backlog({}).after_all()
    assert load_backlog(checkpoint).offered == {}

    append_raw_file(tmp_path, "city_sales", [make_sale(3, 3, 10), make_sale(4, 2, 10)])
    appended = load_backlog(checkpoint)
    assert (
        sorted(appended.offered),
        appended.pending,
        appended.late,
        appended.revised,
    ) == ([2, 3], [2, 3], [2], [2])
    assert load_backlog(appended.step_by_step()[2]).pending == [3]
    checkpoint = appended.step_by_step()[3]

    os.utime(
        append_raw_file(tmp_path, "city_sales", [make_sale(5, 0, 10)]), (10**9, 10**9)
    )
    backdated = load_backlog(checkpoint)
    assert (sorted(backdated.offered), backdated.pending, backdated.revised) == (
        [0, 1, 2, 3],
        [0],
        [],
    )

    first_file.write_bytes(
        append_raw_file(
            tmp_path / "other", "city_sales", [make_sale(1, 1, 11)]
        ).read_bytes()
    )
    second_file.touch()
    assert load_backlog(backdated.after_all()).pending == [1]


def test_batch_checksum_is_exact_sum_of_row_hashes(spark):
    df = spark.range(3_000, numPartitions=4).selectExpr(
        "id % 3 AS batch", "nullif(id % 700, 5) AS hash"
    )
    hashed_rows = df.selectExpr(
        "batch", "xxhash64(batch, hash, batch IS NULL, hash IS NULL)"
    ).collect()
    expected = {
        batch: sum(row_hash for batch_no, row_hash in hashed_rows if batch_no == batch)
        for batch in range(3)
    }
    assert batch_checksums(df, "batch") == expected


def test_rejects_new_file_with_null_batch_number(spark, tmp_path):
    path = str(append_raw_file(tmp_path, "city_sales", [make_sale(1, 1, 10)]).parent)
    checkpoint = Backlog(spark, path, "batch_no", {}).after_all()
    append_raw_file(tmp_path, "city_sales", [make_sale(2, None, 10)])
    with pytest.raises(ValueError, match="batch number"):
        Backlog(spark, path, "batch_no", checkpoint)


@pytest.mark.parametrize(
    ("keys", "most_rows"),
    [
        ([], 1),
        ([None], 1),
        ([3, *range(9_900, 10_000)], 110),
        (range(0, 10_000, 7), 10_001),
        ([-(2**63), 5, 2**63 - 1], 2),
    ],
)
def test_range_pruning_keeps_all_matches_and_skips_gaps(spark, keys, most_rows):
    target_df = spark.range(-1, 10_000).selectExpr("nullif(id, -1) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_rows = to_multiset(
            prune_by_ranges(
                target_df,
                create_dataframe(spark, [(key,) for key in keys], "id bigint"),
                "id",
            )
        )
    assert {(key,) for key in [None, *keys]} & set(to_multiset(target_df)) <= set(
        retained_rows
    )
    assert len(retained_rows) <= most_rows
