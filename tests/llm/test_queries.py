"""Validate each query's output columns against the sample tables, extended with edge-case rows.

The added personal data and credentials are synthetic.
"""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import corpus
from tests.llm.corpus import WORD_PATTERN, apply_random_edits, generate_text, sha256
from tests.support import to_multiset, run_concurrently
from tierhouse.llm import queries
from tierhouse.llm.tasks import ship_library
from tierhouse.sources.raw import create_dataframe

EDGE_CASE_DOCUMENTS = [
    (-(2**63), None, None),
    (-1, "", ""),
    (10_001, " \t\n", "é"),
    (10_002, "😀 <|endoftext|> <s> ▁ \0", None),
    (10_003, "😀 ada@mail.example.com, her SSN is 219-09-9999, host 10.0.0.1", "é"),
    (10_004, f"😀 token = {'0a' * 10} and AKIA{'X7' * 8}", "é"),
    (10_005, generate_text(1, 300), None),
    (10_006, generate_text(1, 300), None),
    (10_007, apply_random_edits(generate_text(1, 300), 0, 2), None),
    (2**63 - 1, generate_text(2, 30_000), "long"),
]

# Expected leading columns of each query. The type defaults to bigint when omitted.
EXPECTED_COLUMNS = {
    "embedding_neighbours": "query_id, rank int, vec_id, score double",
    "document_classes": "doc_id, class_id, class_size",
    "document_shards": "doc_id, size, text_crc32, law string, shard int, slot, grown_shard int",
    "repeated_passages": "doc_id, n_bytes, n_removed, n_spans, kept_sha256 string",
    "document_secrets": "doc_id, n_assign, n_access, n_hex, base_sha256 string, spans string",
    "packed_pieces": "doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset",
    "source_mix": "doc_id, size, source_size, target double, taken",
    "document_personal_data": "doc_id, n_email, n_ip, n_card, n_phone, base_sha256 string, spans string",
    "document_quality": (
        "doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed boolean, kept boolean"
    ),
    "benchmark_like_draw": "doc_id, n_features, weight, score, rank",
    "document_piece_ids": "doc_id, n_tokens, ids_sha256 string, decoded_sha256 string",
}


def sample_rows(data_dir: str, table: str, *cols: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*cols]
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def tables(small_data) -> dict[str, list[tuple]]:
    vectors = sample_rows(small_data, "embeddings", "vec_id", "embedding")
    first_vector = vectors[0][1]
    invalid_vectors = [
        None,
        [0.0] * len(first_vector),
        [None, *first_vector[1:]],
        [float("inf"), *first_vector[1:]],
    ]
    return {
        "documents": sorted(
            sample_rows(small_data, "documents", "doc_id", "text", "source")
            + EDGE_CASE_DOCUMENTS
        ),
        "labels": [
            *sample_rows(small_data, "labels", "doc_id", "quality"),
            (10_005, None),
            (99_999, 0),
        ],
        "benchmark": [
            *sample_rows(small_data, "benchmark", "item_id", "text"),
            (-1, None),
        ],
        "embeddings": [
            *vectors,
            (-20, first_vector),
            *zip(range(10**12, 10**12 + 80, 20), invalid_vectors),
        ],
    }


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {id_: text or "" for id_, text, _ in tables["documents"]}


@pytest.fixture(scope="module")
def result(spark, tables, tmp_path_factory):
    """Run each query, validate its schema, and return a function that looks up its rows by query name."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schemas = {
        "documents": "doc_id bigint, text string, source string",
        "benchmark": "item_id bigint, text string",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in schemas.items():
        corpus.documents(spark, tables[name], schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    create_dataframe(spark, tables["labels"], "doc_id int, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )

    def run_query(name: str) -> list:
        df = getattr(queries, name)(spark, str(corpus_dir))
        expected_dtypes = [
            (*column.split(), "bigint")[:2]
            for column in EXPECTED_COLUMNS[name].split(", ")
        ]
        assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return df.collect()

    ship_library(spark)
    futures = run_concurrently(EXPECTED_COLUMNS, run_query)
    return lambda name: futures[name].result()


def test_embedding_neighbours(result, tables):
    vectors = {
        id_: np.array(vector) for id_, vector in tables["embeddings"] if id_ < 10**12
    }
    neighbours_by_query, hits = defaultdict(list), []
    for row in sorted(result("embedding_neighbours")):
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == {id_ for id_ in vectors if id_ % 20 == 0}
    for query_id, rows in neighbours_by_query.items():
        scores = {
            id_: vector @ vectors[query_id]
            for id_, vector in vectors.items()
            if id_ != query_id
        }
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, 21))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += [row.vec_id in sorted(scores, key=scores.get)[-20:] for row in rows]
    assert np.mean(hits) >= 0.9


def test_document_classes(result, texts):
    ids = list(texts)
    labels = corpus.brute_force_duplicate_classes(list(texts.values()))
    expected = [
        (id_, ids[label], labels.count(label)) for id_, label in zip(ids, labels)
    ]
    assert to_multiset(result("document_classes")) == to_multiset(expected)


def test_document_shards(result, texts):
    rows = result("document_shards")
    expected = [
        (id_, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for id_, text in texts.items()
    ]
    assert to_multiset((*row[:4], row.grown_shard) for row in rows) == to_multiset(
        expected
    )
    assert to_multiset((row.slot, row.shard) for row in rows) == to_multiset(
        divmod(i, 24) for i in range(len(texts))
    )


def test_repeated_passages(result, texts):
    expected = [
        (
            id_,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (id_, text), (deduped, spans) in zip(
            texts.items(), corpus.reference_remove_repeats(list(texts.values()), 100)
        )
    ]
    assert to_multiset(result("repeated_passages")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "plain", "kinds", "worked"),
    [
        (
            "document_personal_data",
            corpus.base_personal_data,
            "email ip card phone",
            "email:2:22,ip:53:61,ssn:35:46",
        ),
        (
            "document_secrets",
            corpus.base_secrets,
            "assign access hex",
            "assign:2:30,hex:10:30,access:35:55",
        ),
    ],
)
def test_pii_and_secret_span_reports(result, texts, name, plain, kinds, worked):
    def build_expected_row(id_: int) -> tuple:
        spans = plain(texts[id_])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        return (
            id_,
            *(counts[kind] for kind in kinds.split()),
            sha256(serialized),
            serialized,
        )

    def filter_base_spans(spans: str) -> str:
        return ",".join(
            span for span in spans.split(",") if span.partition(":")[0] in kinds.split()
        )

    assert to_multiset(
        (*row[:-1], filter_base_spans(row.spans)) for row in result(name)
    ) == to_multiset(map(build_expected_row, texts))
    assert worked in [row.spans for row in result(name)]


def test_packed_pieces(result, texts):
    expected = [
        (*piece[:3], zlib.crc32(piece[3]), piece[4])
        for piece in corpus.reference_document_pieces(list(texts.items()))
    ]
    packed_rows = result("packed_pieces")
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    corpus.assert_sequences_are_gapless(packed_rows)
    assert sum(row.length for row in packed_rows) > 0.97 * 1024 * len(
        {row.sequence_id for row in packed_rows}
    )


def test_source_mix(result, tables, texts):
    word_counts = {id_: len(WORD_PATTERN.findall(text)) for id_, text in texts.items()}
    sources = {}
    sizes = Counter()
    for id_, _, source in tables["documents"]:
        sources[id_], sizes[source] = source, sizes[source] + word_counts[id_]
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    low, high = 0.0, float(sizes.total())
    for _ in range(80):
        targets = {
            source: min(weights[source] * (low + high) / 2, 3 * size)
            for source, size in sizes.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < sizes.total()
            else (low, (low + high) / 2)
        )

    mix_rows = result("source_mix")
    assert to_multiset(row[:3] for row in mix_rows) == to_multiset(
        (id_, size, sizes[sources[id_]]) for id_, size in word_counts.items()
    )
    for source, target in targets.items():
        rows = [row for row in mix_rows if sources[row.doc_id] == source]
        assert all(
            row.target == pytest.approx(target) and 0 <= row.taken <= 3 * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_document_quality(result, tables, texts):
    rows = result("document_quality")
    labels = dict(tables["labels"])
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (id_, *corpus.reference_quality_counts(text)) for id_, text in texts.items()
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labelled = [
        row
        for row in rows
        if not row.base_failed and labels.get(row.doc_id) is not None
    ]
    assert np.mean(
        [row.kept == labels[row.doc_id] for row in labelled]
    ) > 0.95 and not all(row.kept for row in labelled)


def test_importance_sampling(result, tables, texts):
    expected = corpus.reference_importance_sample(
        list(texts.items()), [text for _, text in tables["benchmark"]], 5, 20, 42
    )
    assert to_multiset(result("benchmark_like_draw")) == to_multiset(expected)


def test_document_piece_ids(result, texts):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(name=queries.PIECE_MODEL)
    )
    encoded = zip(
        texts, tokenizer.encode(list(texts.values()), add_bos=True, add_eos=True)
    )
    expected = [
        (
            id_,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids)),
        )
        for id_, ids in encoded
    ]
    assert to_multiset(result("document_piece_ids")) == to_multiset(expected)
