"""Corpus pipeline from raw documents to packed training tokens: filter, deduplicate, mask, mix and pack.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the corpus tables. Its output is
written to Parquet and read back as the next stage's `docs`, so losing an executor never recomputes an earlier
stage. All stages except the last preserve their input columns, regardless of name. Every stage processes
long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm import mixing, queries
from tierhouse.llm.credentials import CREDENTIAL_RECOGNIZERS
from tierhouse.llm.frames import ROW_STRUCT_COLUMN, pack_columns, unpack_columns
from tierhouse.llm.near_duplicates import drop_near_duplicates
from tierhouse.llm.packing import pack_documents
from tierhouse.llm.personal_data import RECOGNIZERS, mask_personal_data
from tierhouse.llm.quality import fit_quality_model, score_quality
from tierhouse.sources.raw import read_raw
from tierhouse.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, which are calibrated on the `labels` table.

    Null and empty texts are also dropped. Rows are scored independently, so duplicates and null ids have no effect.
    """
    model = fit_quality_model(docs, read_raw(spark, sf_dir, "labels"))
    return unpack_columns(
        score_quality(pack_columns(docs, text=F.col("text")), model).filter("kept")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each class of exact and near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders such as `[EMAIL]` and `[SECRET]`, adjusting `n_chars` accordingly.

    All rows are preserved, including duplicates. A null `text` or `n_chars` stays null.
    """
    recognizers = (*RECOGNIZERS, *CREDENTIAL_RECOGNIZERS)
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs, recognizers=recognizers)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = mask_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length),
        recognizers=recognizers,
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero to three copies of each document with its original id.

    Null is treated as a separate source, duplicate rows count individually, and texts with no words are dropped.
    """
    packed_df = pack_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    weights_df = mixing.assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return unpack_columns(
        mixing.explode_copies(
            mixing.mix_sources(
                packed_df,
                weights_df,
                mixing.word_count(F.col(ROW_STRUCT_COLUMN)["text"]),
            )
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence.

    Duplicate rows are packed separately, including those with null ids. A null or empty text yields only the end token.
    """
    return pack_documents(docs, queries.get_tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_per_class),
    ("pii", mask_personal_details),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces."""
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
