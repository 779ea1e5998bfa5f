"""Group near-duplicate documents by the similarity of their weighted word shingles.

1. Deduplicate identical texts and give each distinct text a ProbMinHash signature.
2. Bucket texts by LSH band, and link those in a bucket whose signatures are similar enough into
   candidate groups. All members of an oversized bucket are linked without comparisons.
3. Split large candidate groups by their texts' rarest shingles, which never separates a similar pair.
4. Verify matches within each group using the exact probability Jaccard similarity.

A class is a connected component of verified pairs. No step enumerates all pairs in a group. A text is
shuffled once per group rather than per pair or band, and texts without a candidate are not shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.bloom import BloomFilter
from tierhouse.llm.frames import ROW_STRUCT_COLUMN, pack_columns, unpack_columns
from tierhouse.llm.linking import (
    BlockSize,
    block_number,
    find_large_groups,
    link_small_groups,
    link_within_groups,
)
from tierhouse.llm.probminhash import (
    compute_band_keys,
    can_meet_threshold,
    probability_jaccard,
    compute_signatures,
    compute_weighted_shingles,
)
from tierhouse.llm.rare_shingles import regroup_by_rare_shingles
from tierhouse.llm.tasks import Columns, vectorized_column
from tierhouse.llm.vectorized import (
    to_binary_array,
    factorize,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
)
from tierhouse.operators.components import connected_components
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import StagingArea, materialize, releasing_shuffles

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 100,000 for a pair at the threshold, and
    negligible at 0.85. The block sizes bound a task's work and memory without dropping any links.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    registers_per_band: int = 5
    block_signatures: int = 2_000
    block_texts: int = 128
    block_text_bytes: int = 4 * 1024**2

    @property
    def registers(self) -> int:
        return self.bands * self.registers_per_band

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the LSH band keys and a sketch of one byte per register, which is enough to compare signatures."""
        signatures = compute_signatures(
            compute_weighted_shingles(texts, self.shingle_words), self.registers
        )
        return {
            "buckets": pa.FixedSizeListArray.from_arrays(
                compute_band_keys(signatures, self.bands).ravel(), self.bands
            ),
            "sketch": to_binary_array(
                signatures.astype(np.uint8), np.arange(len(texts) + 1) * self.registers
            ),
        }

    def estimated(self, sketches: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate accepting pairs estimated at most five standard deviations below the threshold."""
        registers = flatten_binary(sketches)[0].reshape(-1, self.registers)
        min_matches = self.registers * self.threshold - 5 * math.sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )
        return (
            lambda row, other_rows: (registers[other_rows] == registers[row]).sum(
                axis=1
            )
            >= min_matches
        )

    def verified(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate that checks exact similarity after pruning with two successively tighter upper bounds.

        The first uses the fraction of weight each text shares with any other text in the batch, and the second
        the fraction the two texts share with each other.
        """
        shingles = compute_weighted_shingles(texts, self.shingle_words)
        shingle_ids = factorize(shingles.hashes)
        shingle_counts = np.diff(shingles.offsets)
        normalized_weights = shingles.weights / np.repeat(
            np.add.reduceat(shingles.weights, shingles.offsets[:-1]), shingle_counts
        )
        batch_overlap = np.add.reduceat(
            normalized_weights * (np.bincount(shingle_ids)[shingle_ids] > 1),
            shingles.offsets[:-1],
        )
        row_weights = np.zeros(len(shingle_ids))
        min_similarity = self.threshold - _ROUNDING_TOLERANCE

        def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
            match_mask = can_meet_threshold(
                batch_overlap[row], batch_overlap[other_rows], min_similarity
            )
            if not len(candidates := other_rows[match_mask]):
                return match_mask
            row_slice = slice(*shingles.offsets[row : row + 2])
            candidate_positions = concat_ranges(
                shingles.offsets[candidates], shingle_counts[candidates]
            )
            row_weights[shingle_ids[row_slice]] = normalized_weights[row_slice]
            matched_weights = row_weights[shingle_ids[candidate_positions]]
            candidate_offsets = lengths_to_offsets(shingle_counts[candidates])[:-1]
            row_weights[shingle_ids[row_slice]] = 0
            row_overlap = np.add.reduceat(matched_weights, candidate_offsets)
            candidate_overlap = np.add.reduceat(
                normalized_weights[candidate_positions] * (matched_weights > 0),
                candidate_offsets,
            )
            match_mask[np.flatnonzero(match_mask)] = can_meet_threshold(
                row_overlap, candidate_overlap, min_similarity
            )
            for index in np.flatnonzero(match_mask):
                match_mask[index] = (
                    probability_jaccard(
                        shingles.of(row), shingles.of(other_rows[index])
                    )
                    >= min_similarity
                )
            return match_mask

        return is_similar


def find_near_duplicate_classes(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `class_id` (the lowest id in its class) and `class_size`.

    Words are compared exactly, ignoring the whitespace between them. A text shorter than a shingle matches
    only the same words, and all null, empty and blank texts form one class. Long texts are not truncated.
    Duplicate rows are each counted and returned. `class_id` is null only if every id in the class is
    null. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints_df = docs_df.select(
        column(doc_id).alias("id"), _fingerprint(column(text)).alias("fingerprint")
    )
    classes_df = lookup_join(
        fingerprints_df,
        _find_duplicate_texts(docs_df, config, doc_id, text),
        ["fingerprint"],
        "left",
    )
    return classes_df.select(
        F.col("id").alias(doc_id),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the full row with the lowest id from each class found by `find_near_duplicate_classes`.

    Ties on id are broken by a hash of the text, then by a hash of the other columns.
    """
    duplicates_df = _find_duplicate_texts(docs_df, config, doc_id, text)
    packed_df = pack_columns(
        docs_df, id=column(doc_id), fingerprint=_fingerprint(column(text))
    )
    is_representative = F.isnull("class_size") | (
        F.col("leads_class") & F.col("id").eqNullSafe(F.col("class_id"))
    )
    duplicate_filter = BloomFilter(duplicates_df, "fingerprint")
    unique_df = duplicate_filter.impossible(packed_df).select(ROW_STRUCT_COLUMN)
    representatives_df = lookup_join(
        duplicate_filter.possible(packed_df), duplicates_df, ["fingerprint"], "left"
    ).filter(is_representative)
    is_repeated = F.coalesce(F.col("first_rows") > 1, F.lit(False))
    if duplicates_df.filter(F.col("leads_class") & is_repeated).isEmpty():
        return unpack_columns(
            unique_df.union(representatives_df.select(ROW_STRUCT_COLUMN))
        )
    lowest_hash_row = F.min_by(
        ROW_STRUCT_COLUMN, F.xxhash64(F.col(ROW_STRUCT_COLUMN).cast("string"))
    ).alias(ROW_STRUCT_COLUMN)
    deduplicated_df = (
        representatives_df.filter(is_repeated)
        .groupBy("fingerprint")
        .agg(lowest_hash_row)
    )
    return unpack_columns(
        unique_df.union(
            representatives_df.filter(~is_repeated).select(ROW_STRUCT_COLUMN)
        ).union(deduplicated_df.select(ROW_STRUCT_COLUMN))
    )


def _fingerprint(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _find_duplicate_texts(
    docs_df: DataFrame, config: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return one row per distinct text whose class contains more than one document."""
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        column(doc_id).alias("id"), F.coalesce(column(text), F.lit("")).alias("text")
    )
    texts_df = texts_df.withColumn("fingerprint", _fingerprint(F.col("text")))
    with releasing_shuffles(spark), StagingArea(spark) as staging:
        sketches_df = staging.store(_sketch_distinct_texts(texts_df, config))
        candidates_df = staging.store(
            _find_candidate_groups(sketches_df, config, staging)
        )
        payloads_df = texts_df.select("fingerprint", F.col("text").alias("payload"))
        payloads_df = (
            BloomFilter(candidates_df, "fingerprint")
            .possible(payloads_df)
            .dropDuplicates(["fingerprint"])
        )
        members_df = staging.store(
            payloads_df.join(candidates_df, "fingerprint").drop("fingerprint")
        )
        edges_df = _build_verified_edges(members_df, config, staging)
        return materialize(
            _assign_classes(sketches_df, connected_components(edges_df), staging)
        )


def _sketch_distinct_texts(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `node` id, sketch, number of `copies` and lowest `id`.

    `first_rows` counts the text's rows with that id, and is null if there is only one.
    Texts are sketched before the shuffle, since a sketch is far cheaper to shuffle than a text.
    """
    sketch = vectorized_column(
        texts_df.sparkSession,
        config.sketch,
        "buckets array<bigint>, sketch binary",
        F.col("text"),
    )
    distinct_texts_df = (
        texts_df.select("fingerprint", "id", sketch.alias("sketched"))
        .groupBy("fingerprint")
        .agg(
            F.first("sketched").alias("sketched"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        )
    )
    id_counts_df = texts_df.groupBy("fingerprint", "id").agg(
        F.count("*").alias("first_rows")
    )
    duplicate_ids_df = id_counts_df.filter(F.col("first_rows") > 1).withColumnsRenamed(
        {"fingerprint": "its_text", "id": "its_id"}
    )
    join_condition = (F.col("fingerprint") == F.col("its_text")) & F.col(
        "id"
    ).eqNullSafe(F.col("its_id"))
    node_id = F.monotonically_increasing_id().alias("node")
    return distinct_texts_df.join(duplicate_ids_df, join_condition, "left").select(
        node_id, "fingerprint", "id", "copies", "first_rows", "sketched.*"
    )


def _find_candidate_groups(
    sketches_df: DataFrame, config: SimilarityConfig, staging: StagingArea
) -> DataFrame:
    """Return the `fingerprint`, `node` and group `key` of each text that may have a near duplicate."""
    node_buckets_df = sketches_df.select("node", F.explode("buckets").alias("key"))
    hub = F.when(F.count("*") > config.block_signatures, F.min("node")).alias("hub")
    buckets_df = node_buckets_df.groupBy("key").agg(F.count("*").alias("size"), hub)
    shared_buckets_df = staging.store(buckets_df.filter(F.col("size") > 1).drop("size"))
    collisions_df = lookup_join(
        BloomFilter(shared_buckets_df, "key").possible(node_buckets_df),
        shared_buckets_df,
        ["key"],
        "inner",
    )
    payload = F.when(F.isnull("hub"), F.col("sketch")).alias("payload")
    members_df = staging.store(
        collisions_df.join(sketches_df, "node").select("key", "node", "hub", payload)
    )
    estimated_edges_df = link_small_groups(
        members_df.filter(F.isnull("hub")), config.estimated
    )
    edges_df = estimated_edges_df.union(
        members_df.filter(F.isnotnull("hub")).select("hub", "node")
    )
    groups_df = connected_components(edges_df).select(
        "node", F.col("group_id").alias("key")
    )
    return sketches_df.select("node", "fingerprint").join(groups_df, "node")


def _build_verified_edges(
    members_df: DataFrame, config: SimilarityConfig, staging: StagingArea
) -> DataFrame:
    block_size = BlockSize(config.block_texts, config.block_text_bytes)
    large_groups_df = staging.store(find_large_groups(members_df, block_size))
    if large_groups_df.isEmpty():
        return link_small_groups(members_df, config.verified)
    edges_df = link_small_groups(
        lookup_join(members_df, large_groups_df, ["key"], "left_anti"), config.verified
    )
    large_group_members_df = lookup_join(
        members_df, large_groups_df, ["key"], "inner"
    ).withColumn("group", block_number())
    subgroups_df = staging.store(
        regroup_by_rare_shingles(
            large_group_members_df,
            config.shingle_words,
            config.threshold - _ROUNDING_TOLERANCE,
            staging,
        )
    )
    if subgroups_df.isEmpty():
        return edges_df
    regrouped_df = staging.store(
        subgroups_df.join(large_group_members_df.select("node", "payload"), "node")
    )
    return edges_df.union(
        link_within_groups(regrouped_df, config.verified, block_size, staging)
    )


def _assign_classes(
    sketches_df: DataFrame, components_df: DataFrame, staging: StagingArea
) -> DataFrame:
    members_df = sketches_df.drop("buckets", "sketch").join(
        components_df.select("node", "group_id"), "node", "left"
    )
    members_df = members_df.filter(F.isnotnull("group_id") | (F.col("copies") > 1))
    members_df = staging.store(
        members_df.withColumn("group_id", F.coalesce("group_id", "node"))
    )
    classes_df = members_df.groupBy("group_id").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("node", F.struct(F.isnull("id"), "id", "fingerprint")).alias("leader"),
    )
    is_representative = (F.col("node") == F.col("leader")).alias("leads_class")
    return lookup_join(members_df, classes_df, ["group_id"], "inner").select(
        "fingerprint", "class_id", "class_size", is_representative, "first_rows"
    )
