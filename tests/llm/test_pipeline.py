"""Tests for the corpus pipeline stages, using synthetic documents, PII and credentials."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_sequences_are_gapless,
    documents,
    apply_random_edits,
    count_first_fit_decreasing_bins,
    reference_document_pieces,
    generate_text,
)
from tests.support import to_multiset, run_concurrently
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PII_TEXT = (
    generate_text(900, 80)
    + " write to ada@mail.example.com with password: notARealPassword"
)


def make_document_row(doc_id, text, source="web"):
    return doc_id, text, None, source, None if text is None else len(text)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        make_document_row(
            doc_id,
            generate_text(doc_id, 100 + doc_id),
            ["web", "web", "books", None][doc_id % 4],
        )
        for doc_id in range(200)
    ]
    rows += [
        make_document_row(
            300 + offset, generate_text(300 + offset, 90).upper().replace(" ", "$$ ")
        )
        for offset in range(12)
    ]
    rows += [
        rows[0],
        rows[0],
        make_document_row(400, rows[1][1]),
        make_document_row(401, apply_random_edits(rows[2][1], 0, 1)),
        make_document_row(402, None),
        make_document_row(403, ""),
    ]
    rows += [
        make_document_row(None, PII_TEXT),
        make_document_row(404, generate_text(404, 40_000), "books"),
    ]
    documents(spark, rows, SCHEMA).write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(doc_id, int(doc_id < 300)) for doc_id in (*range(200), *range(300, 308))]
    create_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, data_dir) -> list:
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(stages):
    assert all(before.dtypes == after.dtypes for before, after in pairwise(stages[:-1]))


def test_drops_only_low_quality_and_duplicate_documents(stages):
    assert ids(stages[0]) - ids(stages[1]) == Counter([*range(300, 312), 402, 403])
    assert ids(stages[1]) - ids(stages[2]) == Counter([0, 0, 400, 401])


def test_masking_changes_only_pii_and_credentials(stages):
    masked_text = PII_TEXT.replace("ada@mail.example.com", "[EMAIL]").replace(
        "password: notARealPassword", "[SECRET]"
    )
    before, after = (
        to_multiset(docs.select("text", "n_chars")) for docs in stages[2:4]
    )
    assert (before - after, after - before) == (
        to_multiset([(PII_TEXT, len(PII_TEXT))]),
        to_multiset([(masked_text, len(masked_text))]),
    )


def test_packs_every_mixed_row(stages):
    assert (
        set(to_multiset(stages[4])) <= set(to_multiset(stages[3]))
        and 1 < max(ids(stages[4]).values()) <= 3
    )
    assert ids(stages[5].filter("start = 0")) == ids(stages[4])


def test_end_to_end_run_returns_packed_tokens_of_mixed_documents(
    spark, data_dir, stages
):
    packed_pieces = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    actual = [
        (row.doc_id, row.start, row.length, bytes(row.ids), row.doc_tokens)
        for row in packed_pieces
    ]
    assert to_multiset(actual) == to_multiset(
        reference_document_pieces(stages[4].select("doc_id", "text").collect())
    )
    assert_sequences_are_gapless(packed_pieces)
    assert len(
        {row.sequence_id for row in packed_pieces}
    ) <= count_first_fit_decreasing_bins([row.length for row in packed_pieces])


def test_every_stage_handles_null_rows_and_empty_tables(spark, data_dir):
    inputs = {"empty": [], "nulls": [(None,) * 5] * 2}
    stages_by_name = dict(corpus_pipeline.STAGES)

    def count_output_rows(case: str) -> int:
        stage_name, input_name = case.split()
        return stages_by_name[stage_name](
            spark, documents(spark, inputs[input_name], SCHEMA), data_dir
        ).count()

    futures = run_concurrently(
        [
            f"{stage_name} {input_name}"
            for input_name in inputs
            for stage_name in stages_by_name
        ],
        count_output_rows,
    )
    assert [future.result() for future in futures.values()] == [0] * 5 + [0, 1, 2, 0, 2]
