from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import to_multiset, get_final_plan
from tierhouse.llm.sharding import assign_shards, build_hash_ring, write_shards


def collect_shard_assignments(sharded_df) -> dict[int, int]:
    return dict(sharded_df.select("doc_id", "shard").collect())


@pytest.mark.parametrize("count", [0, 5, 1_000])
def test_shards_are_balanced_and_slots_contiguous_with_null_and_duplicate_keys(
    spark, count
):
    rows = [
        (None if i % 7 == 0 else 1 if i % 3 == 0 else i, [None, "", "é"][i % 3])
        for i in range(count)
    ]
    docs_df = documents(spark, [*rows, (2, "long " * 100_000)] if count else [])
    sharded_df = assign_shards(docs_df, 24)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard")
    )
    assignments = sorted(map(tuple, sharded_df.select("shard", "slot").collect()))
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(24) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(24))
        - min(sizes[shard] for shard in range(24))
        <= 1
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    docs_df = spark.range(3_000).select(
        F.col("id").alias("doc_id"),
        F.shiftrightunsigned(F.xxhash64("id"), 2).alias("point"),
    )
    rows = assign_shards(docs_df, 10, virtual_nodes=8, slack=0.1).collect()
    points, owners = zip(*build_hash_ring(10, 8))
    sizes = Counter(row.shard for row in rows)
    overflow_count = 0
    assert max(sizes.values()) == 330
    for row in rows:
        probe_order = (owners * 2)[bisect_right(points, row.point) :]
        assert all(
            sizes[shard] == 330 for shard in probe_order[: probe_order.index(row.shard)]
        )
        overflow_count += probe_order[0] != row.shard
    assert 0 < overflow_count < len(rows) / 4


def test_assignments_match_sequential_hash_ring_reference(spark):
    docs_df = spark.range(1_003).select(
        F.col("id").alias("doc_id"),
        F.shiftrightunsigned(F.xxhash64("id"), 2).alias("at"),
    )
    rows = sorted(
        assign_shards(docs_df, 7, virtual_nodes=5).collect(), key=lambda row: row.at
    )
    points, owners = zip(*build_hash_ring(7, 5))
    capacities = [144] * 2 + [143] * 5
    loads = Counter()
    expected = {}
    # The first pass tries only each row's primary node. Overflow rows then probe the rest of the ring.
    for max_probes in (1, len(owners)):
        for row in rows:
            probe_order = (owners * 2)[bisect_right(points, row.at) :][:max_probes]
            shard = next(
                (shard for shard in probe_order if loads[shard] < capacities[shard]),
                None,
            )
            if shard is not None and row.doc_id not in expected:
                expected[row.doc_id] = shard, loads[shard]
                loads[shard] += 1
    assert {row.doc_id: (row.shard, row.slot) for row in rows} == expected


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before = collect_shard_assignments(assign_shards(docs_df, 24))
    after = collect_shard_assignments(assign_shards(docs_df, 25))
    assert before == collect_shard_assignments(
        assign_shards(docs_df.repartition(5), 24)
    )
    assert sum(before[id_] != after[id_] for id_ in before) < 0.1 * len(before)


def test_writes_complete_shards_and_uses_no_python_udfs(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100).toDF("doc_id"), 3)
    assert not any(
        operator in get_final_plan(sharded_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == to_multiset(sharded_df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 6
