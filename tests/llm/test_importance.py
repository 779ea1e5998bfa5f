import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    reference_importance_sample,
    ngram_buckets,
    tokenize_words,
    generate_text,
)
from tests.support import to_multiset
from tierhouse.llm.importance import (
    Features,
    ImportanceModel,
    fit_importance_model,
    resample_by_importance,
)

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank", "n_words")


@settings(deadline=None, max_examples=300)
@given(
    st.text("aZ9É😀 \n_@[`{\0\x7f ", max_size=40),
    st.integers(1, 4),
    st.sampled_from([1, 5, 1_000]),
)
def test_chained_ngram_checksums_match_reference_for_any_block_size(
    text, max_words, block_bytes
):
    blocks = list(Features(max_words, 10_000, block_bytes).of(text.encode()))
    assert sum(num_words for num_words, _ in blocks) == len(tokenize_words(text))
    assert Counter(bucket for _, buckets in blocks for bucket in buckets) == Counter(
        ngram_buckets(text, max_words)
    )


@pytest.mark.parametrize(
    "target",
    [[generate_text(1, 300), generate_text(2, 40), generate_text(2, 40), None, ""], []],
)
def test_sample_matches_reference(spark, target):
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 40)) for doc_id in range(-5, 300)
    ]
    rows += [
        (2**63 - 1, generate_text(7, 200_000)),
        (400, None),
        (401, ""),
        (402, "?!"),
        *[(None, generate_text(1, 30))] * 3,
        rows[30],
    ]
    docs = documents(spark, rows)
    model = fit_importance_model(docs, documents(spark, enumerate(target)))
    sampled_df = resample_by_importance(
        docs, model, 0.29, min_words=20, seed=3, keep=["doc_id", "rank", "id", "a.b"]
    )
    assert sampled_df.columns == [
        "doc_id",
        "id",
        "a.b",
        "n_words",
        "n_features",
        "weight",
        "score",
        "rank",
    ]
    assert to_multiset(sampled_df.select(*RESULT_COLUMNS)) == to_multiset(
        reference_importance_sample(rows, target, 29, 20, 3)
    )


def test_samples_held_out_documents_from_target_domain(spark):
    def generate_target_text(seed: int) -> str:
        return " ".join(f"term{len(word)}" for word in generate_text(seed, 40).split())

    docs = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_target_text(doc_id)
                    if doc_id % 10 == 0
                    else generate_text(doc_id, 40)
                ),
            )
            for doc_id in range(500)
        ],
    )
    model = fit_importance_model(
        docs,
        documents(
            spark,
            [(doc_id, generate_target_text(doc_id)) for doc_id in range(1_000, 1_100)],
        ),
    )
    sampled_df = resample_by_importance(
        docs, model, 0.1, keep=["doc_id", "text"]
    ).filter("rank IS NOT NULL")
    assert to_multiset(sampled_df.select("doc_id", "text")) == to_multiset(
        (doc_id, generate_target_text(doc_id)) for doc_id in range(0, 500, 10)
    )


def test_small_sample_is_proportional_to_weights(spark):
    log_ratios = np.zeros(10_000, np.int64)
    log_ratios[ngram_buckets("thrice")] = round(1000 * math.log(3))
    text_col = F.when(F.col("id") % 2 == 0, "thrice").otherwise("once").alias("text")
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text_col)
    sampled_rows = (
        resample_by_importance(docs, ImportanceModel(Features(), log_ratios), 0.02)
        .filter("rank IS NOT NULL")
        .collect()
    )
    assert np.mean([row.weight > 0 for row in sampled_rows]) == pytest.approx(
        0.75, abs=0.04
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        resample_by_importance(docs, fit_importance_model(docs, docs), 0.05).collect()
        == []
    )
