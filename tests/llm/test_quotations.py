"""Tests for reconstructing message threads from quotations. All messages are synthetic."""

import random
import textwrap
from collections import Counter

from tests.llm.corpus import documents, generate_text
from tests.support import get_final_plan
from tierhouse.llm.quotations import link_quotations

MESSAGE_SCHEMA = "message_id bigint, author string, text string"


def collect_linked_messages(spark, rows) -> list[tuple]:
    return sorted(
        map(tuple, link_quotations(documents(spark, rows, MESSAGE_SCHEMA)).collect())
    )


def parents(spark, texts) -> dict[int, int]:
    rows = [(id_, "someone", text) for id_, text in enumerate(texts, 1)]
    return {
        id_: parent
        for _, _, id_, parent, *_ in collect_linked_messages(spark, rows)
        if parent is not None
    }


def test_links_replies_to_parents_and_strips_quotations(spark):
    rows = [
        (1, "ada", "Thanks. Shall we meet on Friday? I can bring the slides."),
        (2, "bo", "Thanks. Is the printer fixed?"),
        (
            3,
            "cy",
            "On Monday, Ada wrote:\r\n> shall we MEET\r\n> on friday?\r\n\r\nYes.",
        ),
        (4, None, "Yes.\n\nAm Montag schrieb Bo:\n> Thanks.\n> Is the printer fixed?"),
        (5, "bo", "Since when?\n > Yes.\n > > Thanks. Is the printer fixed?"),
        (6, "di", "> I can bring the slides.\nPlease do.\n> Thanks.\nWelcome; 2 > 1."),
        (7, "ed", "> Something nobody here said. A later remark.\nWho?"),
        (8, "ed", "A later remark."),
        (8, "ed", "A later remark."),
        (9, "fay", None),
        (None, "gus", "> Yes.\nNo id."),
    ]
    assert collect_linked_messages(spark, rows) == [
        (1, 0, 1, None, 0, "ada", rows[0][2]),
        (1, 1, 3, 1, 1, "cy", "Yes."),
        (1, 2, 6, 1, 1, "di", "Please do.\nWelcome; 2 > 1."),
        (2, 0, 2, None, 0, "bo", rows[1][2]),
        (2, 1, 4, 2, 1, None, "Yes."),
        (2, 2, 5, 4, 2, "bo", "Since when?"),
        (7, 0, 7, None, 0, "ed", "Who?"),
        (8, 0, 8, None, 0, "ed", "A later remark."),
        (9, 0, 9, None, 0, "fay", ""),
    ]


def test_strips_attribution_line_only_when_followed_by_quotation(spark):
    long_line = f"On {'a very ' * 100}late Monday, Ada wrote:"
    repetitive_line = "Am " + "schrieb " * 100_000
    unquoted = [
        "On the whiteboard the teacher wrote:\nx = 1",
        f"{long_line}\ny = 2",
        "On Friday she wrote:",
    ]
    body_by_reply = {
        f"{long_line}\n\n> x = 1\nRight.": "Right.",
        "On Friday she wrote:\nOn Monday, Ada wrote:\n>": "On Friday she wrote:",
        f"{repetitive_line}\n> y = 2": repetitive_line.strip(),
    }
    rows = [
        (id_, "someone", text) for id_, text in enumerate([*unquoted, *body_by_reply])
    ]
    assert {row[2]: row[-1] for row in collect_linked_messages(spark, rows)} == dict(
        enumerate([*unquoted, *body_by_reply.values()])
    )


def test_reconstructs_long_thread_from_rewrapped_quotations(spark):
    bodies = [generate_text(turn, 20_000 if turn == 3 else 25) for turn in range(21)]
    quoted = [
        "",
        *(
            textwrap.indent(textwrap.fill(text, 50, break_long_words=False), "> ")
            for text in bodies
        ),
    ]
    rows = [
        (turn, "someone", f"{text}\n{quoted[turn]}") for turn, text in enumerate(bodies)
    ]
    assert collect_linked_messages(spark, rows) == [
        (0, turn, turn, turn - 1 if turn else None, turn, "someone", bodies[turn])
        for turn in range(21)
    ]


def test_prefers_parent_containing_full_quotation(spark):
    fully_quoted = ["A.", "B.", "A. B.", "> A. B."]
    partially_quoted = ["C.", "D.", "C. D. E.", "C. F.", "D. G.", "> C. D."]
    assert parents(spark, fully_quoted + partially_quoted) == {4: 3, 10: 7}


def test_duplicate_root_messages_keep_their_own_replies(spark):
    quotations = ["Hello. Help me.", "Help me."]
    texts = [
        text
        for n in range(200)
        for text in ("Hello. Help me.", f"> {quotations[n % 2]}\nAnswer {n}.")
    ]
    assert parents(spark, texts) == {
        reply_id: reply_id - 1 for reply_id in range(2, 401, 2)
    }


def test_links_reply_by_shallowest_matching_quote_level(spark):
    texts = [
        "Root. More.",
        "Other.",
        "To an empty message.\n>\n> > Root. More.",
        "To a missing message.\n> Lost.\n> > More.",
        "Far down.\n> Lost.\n> > Lost too.\n" + ">" * 40 + " Other.",
        "The lower level counts, even in part.\n> Other. Lost.\n> > Root. More.",
        "Nothing known.\n> Lost.\n> > Lost too.",
    ]
    assert parents(spark, texts) == {3: 1, 4: 1, 5: 2, 6: 2}


def test_parents_match_brute_force_reference(spark):
    rng = random.Random(0)
    messages = [
        [rng.sample("abcdefghijkl", rng.choice([0, 1, 1, 2, 3, 4])) for _ in range(3)]
        for _ in range(300)
    ]
    word_counts = Counter(word for body, *_ in messages for word in body)
    context_counts = Counter(
        (word, *quoted) for body, quoted, *_ in messages for word in body
    )

    def score_candidates(reply_idx: int, level: int):
        quoted, context = [*messages[reply_idx], []][level : level + 2]
        for id_, (body, candidate_context, *_) in enumerate(messages[:reply_idx], 1):
            if shared := set(body) & set(quoted):
                contains_all, same_context = (
                    len(shared) == len(quoted),
                    bool(context) and context == candidate_context,
                )
                min_freq = min(
                    (
                        context_counts[word, *context]
                        if same_context
                        else word_counts[word]
                    )
                    for word in shared
                )
                yield -level, contains_all, same_context, body == quoted, (
                    0 if contains_all else -min_freq
                ), id_

    best_matches = {
        i + 1: max([*score_candidates(i, 1), *score_candidates(i, 2)], default=None)
        for i in range(len(messages))
    }
    texts = [
        "\n".join(
            f"{'>' * n} {word}." for n, words in enumerate(levels) for word in words
        )
        for levels in messages
    ]
    assert parents(spark, texts) == {
        reply_id: match[-1] for reply_id, match in best_matches.items() if match
    }


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    linked_df = link_quotations(documents(spark, [], MESSAGE_SCHEMA))
    assert linked_df.collect() == []
    assert not any(
        operator in get_final_plan(linked_df) for operator in ("Python", "Arrow")
    )
