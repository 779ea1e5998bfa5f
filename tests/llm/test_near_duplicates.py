import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    brute_force_duplicate_classes,
    documents,
    apply_random_edits,
    generate_text,
    shingles,
    reference_similarity,
)
from tests.support import to_multiset
from tierhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tierhouse.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from tierhouse.llm.rare_shingles import regroup_by_rare_shingles
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import StagingArea

ORIGINAL = generate_text(1, 200)
PASSAGE = generate_text(2, 120)
LONG = generate_text(3, 60_000)
CHAIN = [generate_text(4, 150)]
for link in range(12):
    CHAIN.append(apply_random_edits(CHAIN[-1], link, 2))

TEXTS = [
    *[apply_random_edits(ORIGINAL, seed, 1 + seed % 7) for seed in range(60)],
    *[f"{PASSAGE} {generate_text(100 + seed, 10 + 2 * seed)}" for seed in range(25)],
    *CHAIN[::2],
    *CHAIN[1::2],
    *[generate_text(200 + seed, 80) for seed in range(20)],
    *[ORIGINAL] * 40,
    *[
        "one two",
        "one\ttwo ",
        "one two three",
        None,
        "",
        " \n",
        "la " * 300,
        "la " * 200 + "di",
        LONG,
        LONG + " end",
    ],
]


def test_exact_and_estimated_similarity_match_reference():
    texts = [
        ORIGINAL,
        apply_random_edits(ORIGINAL, 0, 5),
        f"{ORIGINAL} {ORIGINAL[:500] * 4}",
        PASSAGE,
    ]
    weighted_shingles = compute_weighted_shingles(pa.array(texts), 5)
    signatures = compute_signatures(weighted_shingles, 4096)
    for index, text in enumerate(texts):
        expected = reference_similarity(shingles(ORIGINAL), shingles(text))
        assert probability_jaccard(
            weighted_shingles.of(0), weighted_shingles.of(index)
        ) == pytest.approx(expected)
        assert np.mean(signatures[0] == signatures[index]) == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    batch_signatures = compute_signatures(
        compute_weighted_shingles(pa.array([LONG, "a b", None, ORIGINAL]), 5), 160
    )
    for index, text in ((1, "a b"), (3, ORIGINAL)):
        assert (
            compute_signatures(compute_weighted_shingles(pa.array([text]), 5), 160)
            == batch_signatures[index]
        ).all()


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityConfig(),
        SimilarityConfig(block_signatures=12, block_texts=12, block_text_bytes=15_000),
    ],
)
def test_duplicate_classes_match_brute_force(spark, settings):
    labels = brute_force_duplicate_classes(TEXTS)
    class_sizes = Counter(labels)
    assert 30 < len(class_sizes) < len(set(TEXTS)) - 30
    classes_df = find_near_duplicate_classes(
        documents(spark, enumerate(TEXTS)), settings
    )
    assert to_multiset(classes_df) == to_multiset(
        (doc_id, label, class_sizes[label]) for doc_id, label in enumerate(labels)
    )


def collect_regrouped_keys(spark, texts: list[str]) -> dict[int, set[int]]:
    """Regroup the texts of one oversized bucket by rare shingles and return the new group keys per text."""
    rows = [(node // 50, 0, node, text) for node, text in enumerate(texts)]
    bucket_df = create_dataframe(
        spark, rows, "group bigint, key bigint, node bigint, payload string"
    )
    keys_by_node = defaultdict(set)
    with StagingArea(spark) as staging:
        for key, node in regroup_by_rare_shingles(
            bucket_df, 5, 0.8 - 1e-9, staging
        ).collect():
            keys_by_node[node].add(key)
    return keys_by_node


def test_templated_pages_are_grouped_only_with_near_duplicates(spark):
    pages = [
        f"{ORIGINAL} Page{seed} {generate_text(1_000 + seed, 44)}"
        for seed in range(2_000)
    ]
    assert reference_similarity(
        shingles(pages[0]), shingles(pages[1])
    ) == pytest.approx(0.69, abs=0.01)
    assert set(
        collect_regrouped_keys(spark, [*pages, apply_random_edits(pages[7], 0, 1)])
    ) == {7, 2_000}


def test_regrouping_keeps_near_duplicates_in_few_groups_and_prunes_dissimilar_texts(
    spark,
):
    keys_by_node = collect_regrouped_keys(
        spark,
        [
            apply_random_edits(ORIGINAL, seed, 1 if seed % 2 else 7)
            for seed in range(1_000)
        ],
    )
    assert all(keys_by_node[node] for node in range(1, 1_000, 2))
    assert (
        sum(map(len, keys_by_node.values())) < 4 * 500
        and sum(bool(keys_by_node[node]) for node in range(0, 1_000, 2)) < 10
    )


def test_regrouping_preserves_similar_pairs_across_weights_and_lengths(spark):
    rng = random.Random(0)
    sentences = [generate_text(seed, 12) for seed in range(12)]
    repeat_counts = [
        [rng.choice([1] * 16 + [0, 2, 5]) for _ in sentences] for _ in range(150)
    ]
    texts = [
        "".join(f"{sentence} " * n for sentence, n in zip(sentences, counts))[
            : rng.randint(900, 2_000)
        ]
        for counts in repeat_counts
    ]
    keys_by_node = collect_regrouped_keys(spark, texts)
    shingle_counts = list(map(shingles, texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if reference_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
    ]
    assert len(similar_pairs) > 100 and all(
        keys_by_node[a] & keys_by_node[b] for a, b in similar_pairs
    )


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    near_duplicate = apply_random_edits(ORIGINAL, 0, 1)
    second_text = generate_text(7, 90)
    third_text = generate_text(8, 90)
    rows = [
        (5, ORIGINAL),
        (5, ORIGINAL),
        (None, near_duplicate),
        (9, near_duplicate),
        (5, second_text),
        (None, third_text),
        (None, third_text),
        (2, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(5, ORIGINAL), (5, second_text), (None, third_text), (2, None)]
    )


def test_empty_table(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []
