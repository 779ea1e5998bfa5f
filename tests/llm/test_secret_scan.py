"""Tests for secret scanning. All credentials are fake and generated from random characters."""

import math
import random
import string
import time
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.llm.corpus import base_secrets, documents, generate_text
from tierhouse.llm.automata import Automaton
from tierhouse.llm.secret_formats import BOUNDARY_SYMBOL, Format, TokenSpec
from tierhouse.llm.secret_scan import LEARNED_KIND, scan_secrets
from tierhouse.sources.raw import create_dataframe

TEXT_FRAGMENTS = [
    "Password",
    "api_KEY",
    "toKen",
    "secret",
    "=",
    ": ",
    "'",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "0a1b2c3d",
    "é😀",
    "x.y",
]


def generate_fake_token(rng: random.Random) -> str:
    return "zzq_" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(0)
    automaton = Automaton.learn(
        "x" + "ab" * int(-math.log2(1 - rng.random())) for _ in range(3_000)
    )
    assert len(automaton.transitions) == 3
    assert automaton.log_probability("x" + "ab" * 20) == pytest.approx(-21, abs=1)
    assert automaton.log_probability("xba") < -20


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    texts += [None, "", generate_text(1, 100_000) + " " + "f" * 200_000]
    spans_by_doc = dict(scan_secrets(documents(spark, enumerate(texts))).collect())
    for id_, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[id_] if span.kind != LEARNED_KIND
        ] == base_secrets(text)
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("labels_given", [True, False])
def test_detects_held_out_credentials_by_format_alone(spark, labels_given):
    rng = random.Random(1)
    labelled, held_out = (
        [generate_fake_token(rng) for _ in range(count)] for count in (300, 40)
    )
    non_secrets = [
        "src/main/resources/v2",
        "internationalization",
        "snake_case_name_42",
        "getElementByTagName",
    ]
    texts = [f"é {token} {generate_text(1, 9)}" for token in held_out]
    texts += [
        f"{generate_text(seed, 30)} {rng.choice(non_secrets)}{seed}"
        for seed in range(1_000)
    ]
    credentials_df = create_dataframe(
        spark,
        [("service", token) for token in [*labelled, None]],
        "kind string, value string",
    )
    if not labels_given:
        texts += [f"token = '{token}'" for token in labelled]

    rows = scan_secrets(
        documents(spark, enumerate(texts)), credentials_df if labels_given else None
    ).collect()
    learned_spans = {
        (id_, span.start, span.end)
        for id_, spans in rows
        for span in spans
        if span.kind == LEARNED_KIND
    }
    assert learned_spans <= {(id_, 2, 30) for id_ in range(40)}
    assert len(learned_spans) >= 38


@pytest.mark.parametrize(
    ("template", "labels_given"),
    [
        ("zzq_#########", False),
        ("zzq.########.########", False),
        ("zzq_##############==", False),
        ("zq!p$#####", True),
    ],
)
def test_detects_full_span_of_short_dotted_and_padded_credentials(
    spark, template, labels_given
):
    rng = random.Random(2)
    alphabet = string.ascii_uppercase + string.digits
    tokens = [
        "".join(rng.choice(alphabet) if char == "#" else char for char in template)
        for _ in range(340)
    ]
    held_out, labelled = tokens[:40], tokens[40:]
    contexts = ["see {} now", "see {}. Now", "use={}", "see.{}..."]
    non_secrets = [
        "src/main/resources/v2",
        "internationalization.",
        "www.example.org/page",
        "colour=lightgreen",
    ]
    texts = [contexts[id_ % 4].format(token) for id_, token in enumerate(held_out)]
    texts += [
        f"{generate_text(seed, 30)} {rng.choice(non_secrets)}{seed}"
        for seed in range(1_000)
    ]
    credentials_df = create_dataframe(
        spark, [("service", token) for token in labelled], "kind string, value string"
    )
    if not labels_given:
        texts += [f"my_token={token}" for token in labelled]

    rows = scan_secrets(
        documents(spark, enumerate(texts)), credentials_df if labels_given else None
    ).collect()
    learned_spans = {
        (id_, span.start, span.end)
        for id_, spans in rows
        for span in spans
        if span.kind == LEARNED_KIND
    }
    assert learned_spans == {(id_, 4, 4 + len(template)) for id_ in range(40)}


def test_single_pass_search_finds_highest_scoring_span():
    rng = random.Random(3)
    token_format = Format.learn(
        [
            (str(n), "zzz." + "".join(rng.choices("Z9", k=n % 9)) + "Z=")
            for n in range(400)
        ]
    )
    spec = TokenSpec([token_format])
    background = defaultdict(lambda: -6 * rng.random())

    def log_likelihood_ratio(shape: str) -> float:
        return token_format.automaton.log_probability(shape) - sum(
            background[pair]
            for pair in pairwise(BOUNDARY_SYMBOL + shape + BOUNDARY_SYMBOL)
        )

    for _ in range(300):
        shape = "".join(rng.choices("zzZ9.=", k=rng.randint(1, 50)))
        ends = [end for end in range(len(shape) + 1) if shape[end : end + 1] in ".="]
        candidates = [
            shape[start:end]
            for start in spec.starts(shape)
            for end in ends
            if end - start >= spec.least
        ]
        scores = [
            log_likelihood_ratio(span)
            for span in candidates
            if span[0] not in ".=" and span[-1] != "."
        ]
        matches = spec.likeliest(shape, {}, background, -math.inf)
        assert max((score for score, _, _ in matches), default=0) == pytest.approx(
            max(scores, default=0)
        )
        assert all(
            score == pytest.approx(log_likelihood_ratio(shape[start:end]))
            for score, start, end in matches
        )
        assert all(prev[2] <= curr[1] for prev, curr in pairwise(matches))


def test_learned_run_of_equals_signs_does_not_stall_scan_of_long_lines(spark):
    rng = random.Random(4)
    texts = [
        *(f"token = {generate_fake_token(rng)}" for _ in range(20)),
        "secret = " + "=" * 400,
        "=" * 200_000,
    ]
    start_time = time.monotonic()
    spans_by_doc = dict(
        scan_secrets(documents(spark, enumerate([*texts, "a1=" * 60_000]))).collect()
    )
    assert time.monotonic() - start_time < 120
    assert [span[:3] for span in spans_by_doc[20]] == [("assign", 0, 409)] and len(
        spans_by_doc
    ) == 23


def test_learns_longer_prefixes_and_values_with_raised_limits(spark):
    rng = random.Random(5)
    tokens = [
        "zzq_live_"
        + "".join(rng.choices(string.ascii_uppercase + string.digits, k=600))
        for _ in range(21)
    ]
    credentials_df = create_dataframe(
        spark, [("service", token) for token in tokens[1:]], "kind string, value string"
    )
    docs_df = documents(
        spark,
        [
            (1, tokens[0]),
            (2, tokens[0].replace("live", "line")),
            (3, "InternationalDay2 " * 500),
        ],
    )
    assert not any(
        spans for _, spans in scan_secrets(docs_df, credentials_df).collect()
    )
    spans_by_doc = dict(
        scan_secrets(
            docs_df, credentials_df, max_example_chars=1_000, head_chars=9
        ).collect()
    )
    assert spans_by_doc[1][0][:3] == (LEARNED_KIND, 0, 609) and spans_by_doc[3] == []
    assert all(span.bits < spans_by_doc[1][0].bits - 10 for span in spans_by_doc[2])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = scan_secrets(
        documents(spark, [(None, "a" * 16)] * 2), keep=["doc_id", "spans", "a.b"]
    ).collect()
    assert [tuple(row) for row in rows] == [(None, "y", [("hex", 0, 16, None)])] * 2
    assert scan_secrets(documents(spark, [])).collect() == []
