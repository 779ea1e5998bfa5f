import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import to_multiset
from tierhouse.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    explode_copies,
    word_count,
)
from tierhouse.sources.raw import create_dataframe

SCHEMA = "doc_id bigint, source string, words bigint"


def weights(spark, **source_weights):
    return create_dataframe(
        spark, source_weights.items(), "source string, weight double"
    )


def group_by_source(mixed_df) -> dict[str, list]:
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [None, "", " \t\n", "a\vb\fc\r", "no\u00a0break", "w " * 200_000]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", word_count(F.col("text"))
    )
    assert [num_words for _, num_words in sorted(counts_df.collect())] == [
        0,
        0,
        0,
        3,
        1,
        200_000,
    ]


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes_by_source = {
        "B": [2] * 50,
        "a": [10] * 10,
        "é": [1] * 700,
        None: [rng.randint(1, 40) for _ in range(400)],
        "z": [0, None],
    }
    sizes_by_source[None].append(9_100 - sum(sizes_by_source[None]))
    rows = [
        (rng.randrange(10**9), source, num_words)
        for source, sizes in sizes_by_source.items()
        for num_words in sizes
    ]
    docs = documents(spark, rows, SCHEMA)
    weights_df = assign_round_robin_weights(docs, [1, 2, 3])
    assert to_multiset(weights_df) == to_multiset(
        [("B", 1.0), ("a", 2.0), ("z", 3.0), ("é", 1.0), (None, 2.0)]
    )

    mixed_df = mix_sources(docs, weights_df, F.col("words"))
    # Of the 10,000-word budget, B, a and z are capped at 300, 300 and 0. A third of the remainder also exceeds é's cap of 2,100.
    expected_targets = {"B": 300, "a": 300, "z": 0, "é": 2_100, None: 7_300}
    for source, source_rows in group_by_source(mixed_df).items():
        assert [row.target for row in source_rows] == pytest.approx(
            [expected_targets[source]] * len(sizes_by_source[source])
        )
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - expected_targets[source]
            )
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert to_multiset(mixed_df) == to_multiset(
        mix_sources(docs.repartition(5), weights_df, F.col("words"))
    )


def test_inclusion_probability_follows_odds(spark):
    docs = spark.range(8_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source")
    )
    odds = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    sampled_rows = (
        mix_sources(docs, weights(spark, s=1.0), F.lit(1), share=0.5, odds=odds)
        .filter("copies = 1")
        .collect()
    )
    # Scaling the odds to 3 and 1/3 preserves the 9:1 ratio and samples half of the rows.
    assert len(sampled_rows) == 4_000
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) / 4_000 == pytest.approx(
        0.75, abs=0.02
    )


def test_sample_matches_reference_ranking_per_source(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [(doc_id, rng.choice("ab"), rng.randint(1, 300)) for doc_id in range(600)],
        SCHEMA,
    )
    hashed_df = docs.withColumn(
        "hash", F.xxhash64(F.lit(0), "doc_id", "source", "words")
    )
    for rows in group_by_source(
        mix_sources(hashed_df, weights(spark, a=1.0, b=4.0), F.col("words"))
    ).values():
        uniform = {
            row.doc_id: (row.hash % 2**64 // 2**12 + 0.5) / 2**52 for row in rows
        }
        full_epochs, remaining_words = divmod(
            rows[0].target, sum(row.words for row in rows)
        )
        for row in sorted(
            rows,
            key=lambda row: uniform[row.doc_id]
            / (1 - uniform[row.doc_id])
            * row.words**0.5,
        ):
            assert row.copies == full_epochs + (remaining_words >= row.words / 2)
            remaining_words -= row.words


def test_cutoff_within_duplicate_rows_meets_target_exactly(spark):
    docs = documents(spark, [(None, "hot", 5)] * 100 + [(1, "unweighted", 150)], SCHEMA)
    mixed_df = mix_sources(docs, weights(spark, hot=1.0), F.col("words"))
    assert to_multiset(mixed_df.select("source", "copies")) == to_multiset(
        [("hot", 1)] * 70 + [("hot", 2)] * 30 + [("unweighted", 0)]
    )
    assert explode_copies(mixed_df).count() == 130


def test_empty_table(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        mix_sources(
            docs, assign_round_robin_weights(docs, [1]), F.col("words")
        ).collect()
        == []
    )
