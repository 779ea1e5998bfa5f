"""Filter low-quality documents using fixed rules and an isolation forest trained on the rules' statistics.

The forest is trained on a bounded sample of labelled documents, and its threshold is tuned on all of them.
Fitting skips unlabelled texts. Scoring is a single pass over all texts, without a shuffle.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.bloom import BloomFilter
from tierhouse.llm.frames import bottom_k_sample, pack_columns, unpack_columns
from tierhouse.llm.isolation_forest import IsolationForest
from tierhouse.llm.tasks import Columns, vectorized_column
from tierhouse.llm.vectorized import (
    Words,
    factorize,
    flatten_binary,
    to_matrix,
    split_words,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import StagingArea

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_STATISTICS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in COUNT_COLUMNS) + ", base_failed boolean"
)

# Limit the bad documents in the training set: many similar ones would form a cluster and mask each other.
_BAD_SHARE = 0.02
_MIN_BAD_ROWS = 3

# Number of score bins, which bounds the size of the histogram used to choose the threshold.
_SCORE_BINS = 1000

# Character class of each UTF-8 byte. A multi-byte character is counted at its first byte.
_UNCOUNTED, _SYMBOL, _PUNCTUATION, _DIGIT, _CAPITAL, _OTHER = range(6)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[[*b" \t\n\v\f\r", *range(0x80, 0xC0)]] = _UNCOUNTED
_BYTE_KINDS[list(punctuation.encode())] = _PUNCTUATION
_BYTE_KINDS[list(SYMBOLS.encode())] = _SYMBOL
_BYTE_KINDS[list(digits.encode())] = _DIGIT
_BYTE_KINDS[list(ascii_uppercase.encode())] = _CAPITAL


@dataclass(frozen=True)
class QualityModel:
    """A document is anomalous if the forest scores it at `threshold` or above. Without a forest, none is flagged."""

    forest: IsolationForest | None = None
    threshold: float = float("inf")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    trees: int = 100,
    false_reject_cost: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a model on the documents that have a label (`doc_id`, `quality` 0 or 1) and pass the fixed rules.

    The forest is trained on at most `sample_rows` of them. The threshold minimises the misclassification cost
    on all of them, where rejecting a good document costs `false_reject_cost` times as much as keeping a bad one.

    Label rows containing a null are ignored, and an id with conflicting labels counts as good. If either
    class has no labelled documents, the model rejects nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    label_id = column(doc_id).try_cast(texts.schema["id"].dataType).alias("id")
    stats_col = vectorized_column(
        spark,
        _compute_statistics,
        f"{_STATISTICS_SCHEMA}, features array<double>",
        F.col("text"),
    )

    with StagingArea(spark) as staging:
        deduped_labels = staging.store(
            labels.groupBy(label_id)
            .agg((F.max("quality") > 0).alias("is_good"))
            .dropna()
        )
        stats = (
            BloomFilter(deduped_labels, "id")
            .possible(texts)
            .select("id", stats_col.alias("rules"))
        )
        features = staging.store(
            stats.filter(~F.col("rules.base_failed")).select("id", "rules.features")
        )
        labelled = staging.store(lookup_join(features, deduped_labels, ["id"], "inner"))
        sample_key = F.xxhash64(F.lit(seed), "id", "features")
        sample = bottom_k_sample(
            labelled, labelled.count(), sample_key, sample_rows
        ).toArrow()
        is_good = sample["is_good"].to_numpy()
        if is_good.all() or not is_good.any():
            return QualityModel()
        feature_matrix = to_matrix(sample["features"])
        within_bad_limit = np.cumsum(~is_good) <= max(
            _MIN_BAD_ROWS, _BAD_SHARE * is_good.sum()
        )
        forest = IsolationForest.grow(
            feature_matrix[is_good | within_bad_limit],
            _compute_feature_weights(feature_matrix, is_good),
            trees,
            seed,
        )

        score_col = vectorized_column(
            spark,
            lambda values: {"score": forest.scores(to_matrix(values))},
            "score double",
            F.col("features"),
        )
        bins = labelled.select(
            F.floor(score_col["score"] * _SCORE_BINS).alias("bin"), "is_good"
        )
        histogram = (
            bins.groupBy("bin")
            .agg(F.count_if("is_good"), F.count_if(~F.col("is_good")))
            .collect()
        )
    return QualityModel(forest, _find_min_cost_threshold(histogram, false_reject_cost))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add the rule statistics, `base_failed`, `kept` and `anomaly_score`.

    - `n_words`: words delimited by spaces, tabs and line breaks. `word_chars` counts their code points.
    - `n_symbols`: characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs more than once in the text.
    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEATED_PERCENT` of them repeated.
    - `kept`: passes the fixed rules and is not flagged as anomalous by the model.

    Rows are scored independently, so duplicates and nulls in other columns pass through. A null or empty text has
    all counts 0 and fails; long texts are not truncated. Input columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> Columns:
        stats = _compute_statistics(texts)
        scores = (
            model.forest.scores(to_matrix(stats["features"]))
            if model.forest
            else np.zeros(len(texts))
        )
        return {
            **stats,
            "kept": ~stats["base_failed"] & (scores < model.threshold),
            "anomaly_score": scores,
        }

    result_col = vectorized_column(
        docs.sparkSession,
        score_batch,
        f"{_STATISTICS_SCHEMA}, kept boolean, anomaly_score double",
        column(text),
    )
    output_columns = [*COUNT_COLUMNS, "base_failed", "kept", "anomaly_score"]
    return unpack_columns(
        pack_columns(docs, verdict=result_col),
        **{name: F.col("verdict")[name] for name in output_columns},
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    data, offsets = flatten_binary(texts)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * 6, np.diff(offsets)) + _BYTE_KINDS[data]
    )
    kind_counts = np.bincount(flat_indices, minlength=6 * len(texts)).reshape(-1, 6)
    n_words = words.per_text
    word_chars = kind_counts[:, _SYMBOL:].sum(axis=1)
    n_lines, n_dup_lines = _count_lines(texts)
    n_repeat_words = _count_repeated_words(words)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    n_non_alpha_words = np.bincount(
        words.owners[~has_letter[words.ids]], minlength=len(texts)
    )

    per_word = (
        np.column_stack([word_chars, n_non_alpha_words, n_repeat_words])
        / np.maximum(n_words, 1)[:, None]
    )
    per_character = kind_counts[:, _SYMBOL:_OTHER] / np.maximum(word_chars, 1)[:, None]
    features = np.column_stack(
        [per_word, per_character, n_dup_lines / np.maximum(n_lines, 1)]
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": kind_counts[:, _SYMBOL],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words),
        "features": pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = (
        lines.value_parent_indices().filter(has_word).to_numpy().astype(np.int64)
    )
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        np.unique((text_indices << 32) | line_ids) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams. Trigrams are factorized word by word to avoid hash collisions."""
    ngram_ids = words.owners[:-2]
    for offset in range(3):
        ngram_ids = factorize(
            (ngram_ids << 32) | words.ids[offset : offset + len(ngram_ids)]
        )
    valid_starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    repeat_starts = valid_starts[
        np.bincount(ngram_ids[valid_starts])[ngram_ids[valid_starts]] > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.per_text))


def _compute_feature_weights(
    feature_matrix: np.ndarray, is_good: np.ndarray
) -> np.ndarray:
    """Weight each feature for splitting by the fraction of bad documents outside its usual range among good ones.

    Without these weights, the forest would just as readily isolate a good document that is merely unusual.
    """
    lower, upper = np.quantile(feature_matrix[is_good], [0.002, 0.998], axis=0)
    return 0.01 + (
        (feature_matrix[~is_good] < lower) | (feature_matrix[~is_good] > upper)
    ).mean(axis=0)


def _find_min_cost_threshold(
    histogram: list[tuple[int, int, int]], false_reject_cost: float
) -> float:
    """Return the lowest-cost threshold. On a tie, choose the middle one to leave a margin on both sides."""
    good_counts, bad_counts = np.zeros((2, _SCORE_BINS + 2))
    for score_bin, n_good, n_bad in histogram:
        good_counts[score_bin + 1], bad_counts[score_bin + 1] = n_good, n_bad
    costs = false_reject_cost * (
        good_counts.sum() - np.cumsum(good_counts)
    ) + np.cumsum(bad_counts)
    min_cost_bins = np.flatnonzero(costs == costs.min())
    return float(min_cost_bins[len(min_cost_bins) // 2] / _SCORE_BINS)
