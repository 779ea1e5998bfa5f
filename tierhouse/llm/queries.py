"""The corpus operators with their production settings, each a function of `(spark, data_dir)`.

They read the tables `documents`, `labels`, `benchmark` and `embeddings`. Where an operator returns texts or
token ids, its query reports their counts and checksums, which are cheap to store and to compare between runs.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import (
    importance,
    mixing,
    packing,
    personal_data,
    quality,
    secret_scan,
    sentence_pieces,
)
from tierhouse.llm.frames import integer_divide
from tierhouse.llm.near_duplicates import find_near_duplicate_classes
from tierhouse.llm.neighbours import find_nearest_neighbours
from tierhouse.llm.periodic_runs import find_periodic_runs, most_repeated_run
from tierhouse.llm.repeats import remove_repeats
from tierhouse.llm.sharding import assign_shards
from tierhouse.sources.raw import read_raw
from tierhouse.sources.scratch import materialize

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
DRAWN_SHARE = 0.05
DRAWN_MIN_WORDS = 20
DRAW_SEED = 42

# Storage overhead per record in bytes, in addition to its text.
_RECORD_OVERHEAD = 8


def get_tokenizer_path(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> str:
    """Return a production tokenizer's path. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for every embedding whose id is a multiple of 20."""
    embeddings = read_raw(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its lowest id."""
    return find_near_duplicate_classes(_read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards whose row counts differ by at most one."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(text_bytes).cast("bigint") + _RECORD_OVERHEAD).alias("size")
    records = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
        )
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping every 100-byte substring that occurred earlier."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, detected by the fixed patterns and the formats learned from them."""
    base_kinds = list(secret_scan.BASE_PATTERNS)
    detections = secret_scan.scan_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        detections,
        base_kinds,
        [*base_kinds, secret_scan.LEARNED_KIND],
        ["start", "kind_number"],
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece after packing into sequences of 1,024 tokens."""
    pieces = packing.split_into_pieces(
        _read_documents(spark, data_dir), get_tokenizer_path(tokenizer_dir)
    )
    return packing.assign_pieces_to_sequences(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with round-robin source weights 1, 2 and 3 and at most three copies."""
    size = mixing.word_count(F.col("text")).alias("size")
    sizes = materialize(
        read_raw(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    mixed = mixing.mix_sources(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: e-mail and IP addresses, and card, phone, bank and social security numbers."""
    kinds = [recognizer.kind for recognizer in personal_data.RECOGNIZERS]
    base_kinds = [
        recognizer.kind
        for recognizer in personal_data.RECOGNIZERS
        if recognizer.is_base
    ]
    detections = personal_data.find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(detections, base_kinds, kinds, ["kind_number", "start"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics, and whether it passes the fixed rules and the isolation forest."""
    documents = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(documents, read_raw(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).drop("text")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and checksums of the runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        )

    with_runs = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "top", most_repeated_run(F.col("runs"))
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        integer_divide(1000 * F.col("top.length"), F.col("top.period")).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's similarity to `benchmark`, and its rank if it is in the 5% importance sample."""
    documents = _read_documents(spark, data_dir)
    model = importance.fit_importance_model(
        documents, read_raw(spark, data_dir, "benchmark")
    )
    resampled = importance.resample_by_importance(
        documents, model, DRAWN_SHARE, min_words=DRAWN_MIN_WORDS, seed=DRAW_SEED
    )
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def document_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, and checksums of the token ids and the decoded text."""
    model = sentence_pieces.PieceModel.load(
        get_tokenizer_path(tokenizer_dir, PIECE_MODEL)
    )
    return sentence_pieces.round_trip(_read_documents(spark, data_dir), model).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    found: DataFrame, base: Sequence[str], kinds: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Report counts per base kind, a checksum of the base spans, and all spans as `kind:start:end` in `sort_by` order."""

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "start": span.start,
            "kind_number": F.array_position(F.lit(list(kinds)), span.kind),
        }
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *[sort_keys[name].alias(name) for name in sort_by], label.alias("label")
        )

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["label"], ","
        )

    return found.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base
        ],
        F.sha2(format_spans(filter_by_kind(*base)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
