"""Sample the documents most similar to a target corpus, using importance resampling on hashed n-grams.

Based on Xie et al., "Data selection for language models via importance resampling", NeurIPS 2023. Both
corpora are modelled as bags of hashed word n-grams. A document's weight is its target-to-corpus log-likelihood
ratio. Taking the highest weights after adding Gumbel noise gives a sample without replacement.

Documents are read twice, to count and to score, and no text is shuffled. Only the bucket counts are collected.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.llm.frames import ROW_STRUCT_COLUMN, unpack_columns
from tierhouse.llm.tasks import CHUNK_BYTES, Columns, map_chunks, vectorized_column
from tierhouse.operators.ordering import with_row_numbers
from tierhouse.sources.scratch import materialize

# Logarithms are stored as integer thousandths so that their sums do not depend on summation order.
WEIGHT_SCALE = 1000

# Normalizes UTF-8 bytes: lowercases A to Z and replaces non-alphanumeric ASCII with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Bytes of text aggregated in one Counter before its bucket counts are emitted to Spark.
_COUNT_CHUNK_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features: 1 to `max_words` words joined by one space, hashed with CRC-32 modulo `buckets`.

    Text is processed `block_bytes` at a time, which bounds task memory without affecting the result.
    """

    max_words: int = 3
    buckets: int = 10_000
    block_bytes: int = CHUNK_BYTES

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's word count and the bucket ids of the n-grams that end in that block."""
        normalized = text.translate(_WORD_TRANSLATION_TABLE) + b" "
        start = 0
        overlap_words = []
        while start < len(text):
            end = normalized.index(b" ", min(start + self.block_bytes, len(text)))
            words = overlap_words + normalized[start:end].split()
            prefixed_words = [b" " + word for word in words]
            checksums = list(map(zlib.crc32, words))
            ngram_hashes = checksums[len(overlap_words) :]
            for offset in range(1, self.max_words):
                # Seeding the next word's CRC with an n-gram's checksum gives the checksum of the (n+1)-gram.
                checksums = list(map(zlib.crc32, prefixed_words[offset:], checksums))
                ngram_hashes += checksums[max(len(overlap_words) - offset, 0) :]
            yield len(words) - len(overlap_words), np.fromiter(
                ngram_hashes, np.int64, len(ngram_hashes)
            ) % self.buckets
            start = end
            overlap_words = words[max(len(words) - self.max_words + 1, 0) :]


@dataclass(frozen=True)
class ImportanceModel:
    """Fitted model whose `gains` hold each bucket's log ratio of target to corpus frequency, in thousandths."""

    features: Features
    gains: np.ndarray


def fit_importance_model(
    docs_df: DataFrame,
    target_df: DataFrame,
    features: Features = Features(),
    *,
    text: str = "text",
) -> ImportanceModel:
    """Fit the model by counting every feature in both corpora, with add-one smoothing.

    Duplicate rows are counted each time, and null or empty texts have no features. Either DataFrame may be
    empty, which gives it a uniform bucket distribution.
    """
    corpus_counts, target_counts = (
        _count_features_by_bucket(df, features, text) + 1.0
        for df in (docs_df, target_df)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def resample_by_importance(
    docs_df: DataFrame,
    model: ImportanceModel,
    fraction: float,
    *,
    min_words: int = 0,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return every row's `keep` columns with its `n_words`, `n_features`, `weight`, `score` and sample `rank`.

    The weight is the sum of the document's feature gains. The score adds noise that depends only on `seed` and
    the id, so it is deterministic. Of the documents with at least `min_words` words, the top `fraction` by
    score (rounded down) is sampled and ranked from 1, with ties going to the lower id. The rest have a null rank.

    A null or empty text has no words and a weight of 0, and long texts are not truncated. Duplicate rows are
    counted and ranked separately. Null ids share one noise value and sort last in ties. Empty input gives empty
    output, and `keep` columns named like any of the five added columns are replaced.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to draw must lie between 0 and 1")

    def compute_metrics(texts: pa.Array) -> Columns:
        totals = np.zeros((len(texts), 3), np.int64)
        for doc_totals, text_bytes in zip(totals, _as_bytes(texts)):
            for num_words, buckets in model.features.of(text_bytes):
                doc_totals += num_words, len(buckets), model.gains[buckets].sum()
        return dict(zip(metric_names, totals.T))

    metric_names = ("n_words", "n_features", "weight")
    metrics = vectorized_column(
        docs_df.sparkSession,
        compute_metrics,
        ", ".join(f"{name} bigint" for name in metric_names),
        column(text),
    )
    weighted_df = docs_df.select(
        F.struct(columns(keep)).alias(ROW_STRUCT_COLUMN),
        column(doc_id).alias("id"),
        metrics.alias("weighed"),
    )
    score = (F.col("weighed.weight") + _gumbel_noise(F.col("id"), seed)).alias("score")
    scored_df = materialize(
        weighted_df.select(ROW_STRUCT_COLUMN, "id", "weighed.*", score)
    )

    is_eligible = F.col("n_words") >= min_words
    sample_size = math.floor(
        Fraction(str(fraction)) * scored_df.filter(is_eligible).count()
    )
    ranked_df = with_row_numbers(
        scored_df.filter(is_eligible),
        [F.desc("score"), F.asc_nulls_last("id")],
        "place",
    )
    all_docs_df = ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )
    rank = F.when(F.col("place") <= sample_size, F.col("place"))
    return unpack_columns(
        all_docs_df,
        **{name: F.col(name) for name in (*metric_names, "score")},
        rank=rank,
    )


def _count_features_by_bucket(
    docs_df: DataFrame, features: Features, text: str
) -> np.ndarray:
    def count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        bucket_counts = Counter()
        for text_bytes in _as_bytes(batch["text"]):
            for _, buckets in features.of(text_bytes):
                bucket_counts.update(buckets.tolist())
        yield {"bucket": list(bucket_counts), "features": list(bucket_counts.values())}

    texts_df = docs_df.select(column(text).alias("text"))
    partial_counts_df = map_chunks(
        texts_df,
        "text",
        count_features,
        "bucket bigint, features bigint",
        _COUNT_CHUNK_BYTES,
    )
    counts = np.zeros(features.buckets, np.int64)
    for bucket, total in partial_counts_df.groupBy("bucket").sum("features").collect():
        counts[bucket] = total
    return counts


def _as_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Derive deterministic Gumbel noise from the first 32 bits of the SHA-256 of `<seed>:<doc_id>`."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), doc_id.cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-WEIGHT_SCALE * F.ln(-F.ln(uniform)))
