"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic or published test values."""

import random

import pytest

from tests.llm.corpus import base_personal_data, base_secrets, documents
from tests.support import to_multiset, get_final_plan
from tierhouse.llm.credentials import CREDENTIAL_RECOGNIZERS
from tierhouse.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)

CARD = "4111111111111111"
TEXT_FRAGMENTS = [
    "a",
    "Z_",
    "@",
    ".",
    ".",
    "-",
    " ",
    " ",
    "+",
    "(",
    ")",
    "1",
    "25",
    "256",
    "007",
    "😀",
    "x@y.z",
    "1.2.3",
    CARD,
    "+49 30 1234",
]

MASKING_CASES = {
    "😀 write to ada@mail.example.com, or 10.0.0.1.": "😀 write to [EMAIL], or [IP].",
    f"card {CARD} but not 4111111111111112": "card [CARD] but not 4111111111111112",
    f"+1 (208) 555-0177 {CARD}!": "[AREA_PHONE] [PLAIN_CARD]!",
    "GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432": "[IBAN] and GB83WEST12345698765432",
    "her SSN is 219-09-9999": "her SSN is [SSN]",
    "part 219-09-9999": "part 219-09-9999",
    "call 030 1234567": "call [LOCAL_PHONE]",
    "call about order 030 1234567": "call about order 030 1234567",
    "routing 011000015, routing 011000016": "routing [ROUTING], routing 011000016",
    "\ufeff1.2.3.4@x.example\ufeffend": "\ufeff[EMAIL]\ufeffend",
    "nothing to see": "nothing to see",
    "": "",
    None: None,
}


def spans_by_id(docs) -> dict[int, list]:
    return {row.doc_id: row.spans for row in find_personal_data(docs).collect()}


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1_500)
    ] + ["a@b.c_d@e.f", None, ""]
    detected_spans = spans_by_id(documents(spark, enumerate(texts)))
    for doc_id, text in enumerate(texts):
        assert sorted(
            span[:3] for span in detected_spans[doc_id] if span.is_base
        ) == sorted(base_personal_data(text)), text
    assert {span.kind for spans in detected_spans.values() for span in spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_masking_depends_on_checksums_and_context(spark):
    docs = documents(spark, [(None, text) for text in MASKING_CASES] * 2)
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert to_multiset(masked_df.select("text")) == to_multiset(
        [(text,) for text in MASKING_CASES.values()] * 2
    )


def test_context_adjusts_score_without_dropping_base_spans(spark):
    detected_spans = spans_by_id(
        documents(spark, enumerate(["host 1.2.3.4", "1.2.3.4", "version 1.2.3.4"]))
    )
    assert [detected_spans[doc_id][0].score for doc_id in range(3)] == pytest.approx(
        [0.95, 0.6, 0.25]
    )


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 x" * 20_000,
    ]
    masked_by_id = dict(
        mask_personal_data(documents(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert masked_by_id == dict(enumerate([*texts[:3], "[EMAIL]", "é [IP] x" * 20_000]))


def test_credential_recognizers_mask_all_base_secrets(spark):
    rng = random.Random(0)
    fragments = [
        "Password",
        "api_KEY",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABCDEFGH",
        "abcdefab",
        "é😀",
        "x@y.z",
        CARD,
    ]
    known_cases = {
        "my password = 'correcthorsebattery' and token: short": "my [SECRET]' and token: short",
        f"AKIA{'X' * 16}, {'ab12' * 8} and {CARD}": "[ACCESS_KEY], [HEX_KEY] and [CARD]",
    }
    texts = [
        *known_cases,
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_000)),
    ]
    masked_df = mask_personal_data(
        documents(spark, enumerate(texts)),
        recognizers=(*RECOGNIZERS, *CREDENTIAL_RECOGNIZERS),
    )
    masked_texts = [
        text for _, text in sorted(masked_df.select("doc_id", "text").collect())
    ]
    assert masked_texts[:2] == list(known_cases.values())
    assert sum(map(bool, map(base_secrets, texts))) > 500 and not any(
        map(base_secrets, masked_texts)
    )


def test_handles_empty_table_and_plan_has_no_python_udf_or_shuffle(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    plan = get_final_plan(
        find_personal_data(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
