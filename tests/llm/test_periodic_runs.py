"""Tests for periodic run detection, using synthetic repetitive texts."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    generate_text,
    reference_run_report,
    brute_force_periodic_runs,
    reference_collapse_runs,
)
from tests.support import to_multiset, get_final_plan
from tierhouse.llm import synchronising
from tierhouse.llm.periodic_runs import find_periodic_runs
from tierhouse.llm.queries import periodic_run_report
from tierhouse.llm.synchronising import find_runs, build_synchronising_set


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(0, 4))
    period = (
        generate_nested_repeats(rng, depth - 1)
        + generate_nested_repeats(rng, rng.randrange(depth))
    )[: rng.randint(1, 90)]
    return (
        generate_nested_repeats(rng, 0)
        + (period * rng.randint(1, 7))[: rng.randint(0, 500)]
        + generate_nested_repeats(rng, 0)
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def assert_all_runs_are_found(texts: list[list[int]], min_repeats: int) -> None:
    actual = find_runs(
        np.array(sum(texts, []), np.int32), np.array(list(map(len, texts))), min_repeats
    )
    expected = [
        [doc_id, *run]
        for doc_id, text in enumerate(texts)
        for run in brute_force_periodic_runs(text, min_repeats, 0)
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize("min_repeats", [3, 4, 6])
def test_runs_match_brute_force(min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(150):
        texts = [
            generate_nested_repeats(rng, rng.randint(0, 4))
            for _ in range(rng.randint(1, 5))
        ]
        assert_all_runs_are_found(texts, min_repeats)
    assert_all_runs_are_found([fibonacci_word(1_500)], min_repeats)


def test_min_repeats_boundary_is_exact_for_every_period():
    periods = [[*range(10, 10 + size)] for size in range(1, 70)] + [
        [0] * size + [1] for size in range(1, 70)
    ]
    assert_all_runs_are_found(
        [text for period in periods for text in (period * 4, [2, *period * 4][:-1])], 4
    )


def test_runs_do_not_cross_document_boundaries():
    assert_all_runs_are_found([[1, 2, 3, 4, 5]] * 40 + [[7]] * 40, 4)


def test_hash_collisions_do_not_affect_runs(monkeypatch):
    original_hash = synchronising.scrambled
    monkeypatch.setattr(
        synchronising, "scrambled", lambda values: original_hash(values) >> 62 << 62
    )
    rng = random.Random(0)
    assert_all_runs_are_found([generate_nested_repeats(rng, 3) for _ in range(40)], 4)


def test_synchronising_set_is_sparse_and_skips_highly_periodic_regions():
    window_hashes = np.random.default_rng(0).integers(
        2**64, size=20_000, dtype=np.uint64
    )
    window_hashes[5_000:15_000] = 0
    positions = build_synchronising_set(
        window_hashes, 64, np.array([[5_000, 15_063, 1]])
    )
    assert len(positions) == pytest.approx(2 * 10_000 / 64, rel=0.2)
    assert not ((positions >= 5_000) & (positions < 15_000 - 64)).any()


def test_detects_collapses_and_reports_runs(spark):
    rng = random.Random(0)
    vocabulary = ["la", "La", "é 😀"]
    texts = [
        "".join(
            vocabulary[n] + rng.choice(" \t\n\r")
            for n in generate_nested_repeats(rng, 3)
        )
        for _ in range(200)
    ]
    texts += [None, "", " \n", "a a a a a", "a a a a a a", generate_text(1, 3_000)]
    docs = documents(spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])])
    runs_df = find_periodic_runs(docs.withColumnRenamed("low", "runs"))
    assert to_multiset(runs_df.drop("runs", "collapsed")) == to_multiset(
        docs.drop("low")
    )
    for row in runs_df.collect():
        words = WORD_PATTERN.findall(row.text or "")
        assert (row.runs, row.collapsed) == (
            brute_force_periodic_runs(words),
            reference_collapse_runs(words, row.runs),
        )
    expected_reports = [
        (doc_id, *reference_run_report(WORD_PATTERN.findall(text or "")))
        for doc_id, text in docs.select("doc_id", "text").collect()
    ]
    assert to_multiset(periodic_run_report(docs)) == to_multiset(expected_reports)


def test_very_long_texts_and_periods(spark):
    period = " ".join(f"w{index}" for index in range(100_000))
    rows = find_periodic_runs(
        documents(spark, [(1, "go " * 500_000), (2, f"x {f'{period} ' * 4}w0 y")])
    ).collect()
    assert {row.doc_id: (row.runs, row.collapsed) for row in rows} == {
        1: ([(0, 500_000, 1)], "go"),
        2: ([(1, 400_001, 100_000)], f"x {period} y"),
    }


def test_handles_empty_table_and_plan_has_no_shuffle(spark):
    assert periodic_run_report(documents(spark, [])).collect() == []
    assert "Exchange" not in get_final_plan(
        find_periodic_runs(spark.range(3).selectExpr("string(id) AS text"))
    )
