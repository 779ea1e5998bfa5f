"""Tests for compaction of tables with frequent appends. All data is synthetic."""

import math
import shutil
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.made_up import append_raw_file, generate_edge_case_tables, write_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    run_concurrently,
    reopen_lakehouse,
    settings,
    stop_after,
)
from tierhouse.errors import TableError
from tierhouse.jobs import JOBS, get_reference_sql
from tierhouse.operators import compaction
from tierhouse.operators.arrivals import ingest_new_rows
from tierhouse.operators.compaction import MOST_LOOSE_APPENDS, compact_if_due
from tierhouse.operators.replay import insert_missing_each_batch
from tierhouse.sources import tables
from tierhouse.streaming.runner import StreamConfig

ROWS_PER_BATCH = 500

# Maps each streaming job to its raw source table and a getter for the table it appends to.
APPENDING_STREAMS = {
    "stream_feed_insert_only": ("client_feed", lambda lake: lake.bronze("client_feed")),
    "stream_clients_per_franchise": (
        "sales_customers",
        lambda lake: lake.silver("seen_clients"),
    ),
    "stream_clients_upsert": (
        "client_feed",
        lambda lake: lake.silver("live_clients_changes"),
    ),
}


def make_batch(spark, batch_id: int):
    return spark.range(
        batch_id * ROWS_PER_BATCH, (batch_id + 1) * ROWS_PER_BATCH, numPartitions=1
    )


def count_data_folders(table) -> int:
    return len(table.settled_parts()) + table.loose_appends()


def test_compaction_bounds_folder_count_and_write_amplification(
    spark, tmp_path, open_lake
):
    def make_batches(first: int, last: int):
        return spark.range(
            first * ROWS_PER_BATCH, (last + 1) * ROWS_PER_BATCH, numPartitions=1
        ).selectExpr("id", f"id DIV {ROWS_PER_BATCH} AS batch")

    table = open_lake().bronze("t").replace(make_batches(0, 0))
    compaction_levels = math.log2(200 / MOST_LOOSE_APPENDS)
    for last in range(4, 201, 4):
        table.append_batches(
            make_batches(last - 3, last),
            "batch",
            {batch_id: {batch_id: 0} for batch_id in range(last - 3, last + 1)},
        )
        assert count_data_folders(table) <= 1 + compaction_levels + MOST_LOOSE_APPENDS
        compact_if_due(table, ["id"])
    assert (
        len(table.read().inputFiles())
        == count_data_folders(table)
        <= 1 + compaction_levels
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= (2 + compaction_levels) * 201 * ROWS_PER_BATCH
    )

    # Deleting the superseded folders must leave exactly the files that the table still references.
    for path in open_lake().superseded_folders(timedelta(0)):
        shutil.rmtree(urlparse(path).path)
    reopened = open_lake().bronze("t")
    assert {Path(urlparse(path).path) for path in reopened.read().inputFiles()} == set(
        tmp_path.rglob("*.parquet")
    )
    assert (
        to_multiset(spark.table(reopened.name))
        == to_multiset(spark.table(table.name))
        == to_multiset(make_batches(0, 200))
    )
    assert reopened.last_batch() == 200


def test_compaction_skips_large_base_and_is_atomic(spark, open_lake, monkeypatch):
    monkeypatch.setattr(compaction, "MOST_LOOSE_APPENDS", 2)
    table = open_lake().bronze("t").replace(spark.range(-50_000, 0))
    base_files = set(table.read().inputFiles())
    before_df = (
        table.append(make_batch(spark, 1)).append(make_batch(spark, 0), {7: 1}).read()
    )
    with stop_after(tables, "_publish", calls=0), pytest.raises(SimulatedCrash):
        compact_if_due(table, ["id"])
    assert open_lake().bronze("t").loose_appends() == 2

    table = compact_if_due(open_lake().bronze("t"), ["id"])
    (compacted_file,) = set(table.read().inputFiles()) - base_files
    assert pq.read_table(urlparse(compacted_file).path)["id"].to_pylist() == list(
        range(2 * ROWS_PER_BATCH)
    )
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.name))
        == to_multiset(before_df)
    )
    assert table.progress() == {7: 1} and open_lake().superseded_folders() == []
    with pytest.raises(TableError, match="nothing to rewrite"):
        table.rewrite(lambda df: df, keep=2)


def test_compaction_splits_identical_rows_across_files(spark, lake, monkeypatch):
    monkeypatch.setattr(compaction, "MOST_LOOSE_APPENDS", 1)
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", ROWS_PER_BATCH)
    duplicates_df = spark.range(5 * ROWS_PER_BATCH, numPartitions=1).selectExpr(
        "7L AS id"
    )
    table = compact_if_due(
        lake.bronze("t").replace(duplicates_df.limit(0)).append(duplicates_df), ["id"]
    )
    row_counts = [
        pq.read_metadata(urlparse(path).path).num_rows
        for path in table.read().inputFiles()
    ]
    assert (
        sum(row_counts) == 5 * ROWS_PER_BATCH and max(row_counts) < 2 * ROWS_PER_BATCH
    )


def make_overlapping_batches(spark, num_batches: int):
    """Build batches where batch n holds ids 10n to 10n + 14, overlapping the previous batch by five ids."""
    return spark.range(15 * num_batches, numPartitions=1).selectExpr(
        "id DIV 15 * 10 + id % 15 AS id", "id DIV 15 AS batch"
    )


def test_insert_only_load_skips_existing_keys_after_compaction(spark, open_lake):
    num_batches = 2 * MOST_LOOSE_APPENDS
    table = open_lake().silver("t").replace(make_overlapping_batches(spark, 0))
    insert_missing_each_batch(
        table, make_overlapping_batches(spark, num_batches), ["id"], "batch"
    )
    assert table.loose_appends() == 0 and table.last_batch() == num_batches - 1

    table = open_lake().silver("t")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        insert_missing_each_batch(
            table, make_overlapping_batches(spark, num_batches + 1), ["id"], "batch"
        )
    assert table.loose_appends() == 1
    assert to_multiset(table.read()) == to_multiset(
        (id_, max(id_ - 5, 0) // 10) for id_ in range(10 * num_batches + 15)
    )


def test_ingested_batches_are_compacted_and_not_reingested(
    spark, open_lake, monkeypatch
):
    monkeypatch.setattr(compaction, "MOST_LOOSE_APPENDS", 1)
    for num_batches in (1, 2, 3, 3):
        table = ingest_new_rows(
            open_lake().bronze("t"),
            make_overlapping_batches(spark, num_batches),
            "batch",
        )
    assert table.loose_appends() == 0

    with_late_row_df = make_overlapping_batches(spark, 3).union(
        spark.sql("SELECT 99L, 1L")
    )
    assert to_multiset(
        ingest_new_rows(open_lake().bronze("t"), with_late_row_df, "batch").read()
    ) == to_multiset(with_late_row_df)


@pytest.fixture(scope="module")
def long_streams(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    raw_tables = generate_edge_case_tables(seed=3)
    # Make the base table large enough that changes accumulate before being merged into it.
    raw_tables["merge_clients"] += [
        {"client_id": id_, "name": f"n{id_}"} for id_ in range(100, 20_000)
    ]

    def run_stream(name: str) -> int:
        (source_name, get_sink_table), job_dir = APPENDING_STREAMS[name], root / name
        data_dir = write_tables(job_dir, {**raw_tables, source_name: []})
        for parts in (range(4), range(4, 9)):
            for part in parts:
                append_raw_file(job_dir, source_name, raw_tables[source_name][part::9])
            result_df = JOBS[name](
                spark,
                data_dir,
                reopen_lakehouse(spark, job_dir / "lake"),
                StreamConfig(max_bytes=1),
            )
        assert_matches_sql(result_df, get_reference_sql(JOBS[name]), data_dir)
        return count_data_folders(
            get_sink_table(reopen_lakehouse(spark, job_dir / "lake"))
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(compaction, "MOST_LOOSE_APPENDS", 2)
        return run_concurrently(APPENDING_STREAMS, run_stream)
