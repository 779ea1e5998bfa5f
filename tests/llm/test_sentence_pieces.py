import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, get_final_plan
from tierhouse.llm import prefix_table, sentence_pieces
from tierhouse.llm.prefix_table import PrefixTable
from tierhouse.llm.queries import PIECE_MODEL, get_tokenizer_path
from tierhouse.llm.sentence_pieces import (
    Codec,
    PieceModel,
    decode_ids,
    encode_texts,
    round_trip,
)

MODEL_PATH = get_tokenizer_path(name=PIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel.load(MODEL_PATH)
CODEC = Codec(MODEL)
EDGE_CASE_FRAGMENTS = [
    *" ▁\n\t\0=-.09éß梦😀\u0301\u00a0\ufeff\ufffd\U000effff",
    " " * 7,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<unk>",
]


def stored(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    parts = list(text)
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in scores
    ]:
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@pytest.mark.parametrize("count", [3, 200], ids=["one by one", "side by side"])
def test_prefix_table_matches_reference_bpe_for_arbitrary_scores(count):
    rng = random.Random(count)
    multichar_pieces = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in product("aé", repeat=length)
    ]
    for _ in range(60):
        # Cover tied scores, pieces that outscore their constituents, and pieces unreachable by merging.
        scores = {
            piece: float(rng.randrange(6))
            for piece in ["a", "é", *rng.sample(multichar_pieces, 30)]
        }
        texts = [
            "".join(rng.choices("aé?", [9, 9, 1], k=rng.randint(0, 30)))
            for _ in range(count)
        ]
        ids, offsets = PrefixTable(scores).split(
            pa.array(texts), np.arange(len(scores) + 1), np.zeros(256, int)
        )
        pieces = np.array(["?", *scores])[ids].tolist()
        for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
            assert pieces[start:end] == reference_bpe_merge(text, scores)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece_on_edge_cases(texts):
    assert CODEC.encode(pa.array(texts), False).to_pylist() == list(
        map(stored, LIBRARY.encode(texts))
    )


def test_encode_matches_sentencepiece_on_all_pieces_and_space_runs_despite_cache_eviction(
    monkeypatch,
):
    monkeypatch.setattr(prefix_table, "_PAIR_SLOT_BITS", 14)
    monkeypatch.setattr(prefix_table, "_MOST_SIDE_BY_SIDE", 2**12)
    pieces = random.Random(0).sample(
        [piece for piece, _, _ in MODEL.pieces], len(MODEL.pieces)
    )
    texts = ["".join(pieces[start : start + 50]) for start in range(0, len(pieces), 50)]
    texts += [
        " " * num_spaces + suffix
        for num_spaces in range(70)
        for suffix in ("", "the", "9")
    ]
    assert Codec(MODEL).encode(pa.array(texts), False).to_pylist() == list(
        map(stored, LIBRARY.encode(texts))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 28705]) | st.integers(0, 300), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(ids):
    assert CODEC.decode(pa.array(list(map(stored, ids)))) == [
        LIBRARY.decode(sequence) for sequence in ids
    ]


def test_encode_matches_sentencepiece_on_invalid_utf8():
    # Synthetic corruption: truncated multi-byte sequences and invalid start bytes.
    invalid_utf8 = b"caf\xc3 \xf0\x9f\x98 \xff\xfeend"
    assert CODEC.encode(pa.array([invalid_utf8]), False).to_pylist() == [
        stored(LIBRARY.encode(invalid_utf8))
    ]


def test_documents_round_trip_without_truncation(spark):
    texts = [
        None,
        "",
        " ",
        "▁x",
        *(generate_text(seed, 50) for seed in range(200)),
        generate_text(0, 250_000),
        "ab" * 50_000,
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "again"), (None, "again")]
    ).withColumnRenamed("low", "ids")
    encoded_df = encode_texts(docs_df, MODEL)
    assert to_multiset(encoded_df.drop("ids", "n_tokens")) == to_multiset(
        docs_df.drop("ids")
    )
    decoded_rows = decode_ids(encoded_df, MODEL).collect()
    for row in decoded_rows:
        ids = LIBRARY.encode(row.text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (
            stored(ids),
            len(ids),
            (row.text or "").replace("▁", " "),
        )
    assert to_multiset(round_trip(docs_df, MODEL)) == to_multiset(decoded_rows)


def test_handles_null_ids_and_empty_input_and_avoids_shuffle(spark):
    assert (
        decode_ids(spark.sql("SELECT binary(NULL) AS ids"), MODEL).first().decoded == ""
    )
    assert round_trip(documents(spark, []), MODEL).collect() == []
    assert "Exchange" not in get_final_plan(
        round_trip(spark.range(3).selectExpr("string(id) AS text"), MODEL)
    )


@pytest.mark.parametrize("ids", [stored([32_000]), b"\1\0"])
def test_decode_rejects_invalid_ids(ids):
    with pytest.raises((IndexError, ValueError)):
        CODEC.decode(pa.array([ids]))


def test_load_rejects_model_that_normalizes_input(monkeypatch):
    class LowercasingProcessor(SentencePieceProcessor):
        def encode(self, text):
            return super().encode(text.lower())

    monkeypatch.setattr(sentence_pieces, "SentencePieceProcessor", LowercasingProcessor)
    with pytest.raises(ValueError, match="leaves text as it is"):
        PieceModel.load(MODEL_PATH)
