"""Split large buckets of loosely similar texts, such as pages from one template, without losing any similar pair.

This is prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007). The
shingles of a bucket are sorted by frequency, rarest first. Two texts have no overlap before their first common
shingle, so they can only be similar if it lies in the prefix of both. A text with enough unique content is therefore
pruned without any comparison, and the rest are candidates only for texts with which they share a prefix shingle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.probminhash import can_meet_threshold, compute_weighted_shingles
from tierhouse.llm.tasks import ship_library
from tierhouse.llm.vectorized import scrambled
from tierhouse.operators.joins import lookup_join, preserve_skew_join
from tierhouse.sources.scratch import StagingArea

_SHINGLE_FREQUENCY_SCHEMA = "group bigint, key bigint, shingle bigint, holders bigint"
_PREFIX_SHINGLE_SCHEMA = "key bigint, shingle bigint, node bigint, before double, remaining bigint, total double, typicality double"


def regroup_by_rare_shingles(
    buckets: DataFrame, shingle_words: int, threshold: float, staging: StagingArea
) -> DataFrame:
    """Return `key` and `node` for new groups, such that any two similar texts in a bucket share at least one group.

    `buckets` has the bucket's `key`, a text's `node` and `payload`, and `group`, which identifies a block of a bucket
    small enough for one task. A new group's key is the node of its most typical text. All prefix shingles with the
    same most typical text share one group, so a text belongs to a few groups rather than one per shingle.
    """
    ship_library(buckets.sparkSession)

    def count_doc_frequencies(block: pa.Table) -> pa.Table:
        hashes = compute_weighted_shingles(
            block["payload"].combine_chunks(), shingle_words
        ).hashes
        shingles, doc_freqs = np.unique(hashes.view(np.int64), return_counts=True)
        key_columns = {
            name: pa.repeat(block[name][0], len(shingles)) for name in ("group", "key")
        }
        return pa.table({**key_columns, "shingle": shingles, "holders": doc_freqs})

    def select_prefixes(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _select_prefix_shingles(block, counts, shingle_words, threshold)

    # Even a shingle that occurs in every text yields only one row per block, so this join has no hot keys.
    block_counts = staging.store(
        buckets.groupBy("group").applyInArrow(
            count_doc_frequencies, _SHINGLE_FREQUENCY_SCHEMA
        )
    )
    shared_shingles = (
        block_counts.groupBy("key", "shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    counts = (
        block_counts.drop("holders")
        .join(preserve_skew_join(shared_shingles), ["key", "shingle"])
        .drop("key")
    )
    prefixes = staging.store(
        buckets.groupBy("group")
        .cogroup(counts.groupBy("group"))
        .applyInArrow(select_prefixes, _PREFIX_SHINGLE_SCHEMA)
    )

    weight_before = F.col("before")
    num_remaining = F.col("remaining")
    total_weight = F.col("total")
    shingle_stats = prefixes.groupBy("key", "shingle").agg(
        F.max_by("node", "typicality").alias("hub"),
        F.min(weight_before / total_weight).alias("least_before"),
        F.min((weight_before + num_remaining) / total_weight).alias("least_counted"),
        F.min(total_weight).alias("least_total"),
    )
    hub_pairs = lookup_join(
        prefixes, shingle_stats, ["key", "shingle"], "inner"
    ).filter(F.col("node") != F.col("hub"))
    candidates = hub_pairs.filter(
        can_meet_threshold(
            1 - weight_before / total_weight, _partner_overlap_upper_bound(), threshold
        )
    )
    return candidates.select(
        F.col("hub").alias("key"), F.explode(F.array("hub", "node")).alias("node")
    ).distinct()


def _partner_overlap_upper_bound() -> Column:
    """Return an upper bound on the fraction of its weight that another text can share with this one.

    It shares no weight before this shingle, and no more shingles than this text has remaining.
    """
    min_unshared_fraction = F.col("least_counted") - F.col("remaining") / F.col(
        "least_total"
    )
    return 1 - F.greatest("least_before", min_unshared_fraction)


def _select_prefix_shingles(
    block: pa.Table, counts: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Return each text's prefix shingles: those that could be the first it shares with a similar text.

    Each row has the weight `before` the shingle, the number of shingles `remaining` (including this one), and
    the text's `total` weight.
    """
    shingles = compute_weighted_shingles(
        block["payload"].combine_chunks(), shingle_words
    )
    hashes = shingles.hashes.view(np.int64)
    starts = shingles.offsets[:-1]
    nodes = block["node"].to_numpy()
    text_indices = np.repeat(np.arange(len(block)), np.diff(shingles.offsets))
    doc_freqs = (
        counts["holders"]
        .take(pc.index_in(hashes, counts["shingle"]))
        .fill_null(1)
        .to_numpy()
    )

    # Frequent shingles raise a text's typicality score and rare ones lower it. A hash of its node breaks ties.
    log_freqs = np.log(doc_freqs)
    typicality = np.add.reduceat(
        log_freqs - np.maximum.reduceat(log_freqs, starts)[text_indices] / 2, starts
    )
    typicality += scrambled(nodes.view(np.uint64)) / 2.0**74

    order = np.lexsort((hashes, doc_freqs, text_indices))
    weight_before = np.cumsum(shingles.weights[order]) - shingles.weights[order]
    weight_before -= weight_before[starts][text_indices]
    total_weights = np.add.reduceat(shingles.weights, starts)[text_indices]
    prefix_indices = np.flatnonzero(
        (doc_freqs[order] > 1)
        & (total_weights - weight_before >= threshold * total_weights)
    )
    return pa.table(
        {
            "key": pa.repeat(block["key"][0], len(prefix_indices)),
            "shingle": hashes[order[prefix_indices]],
            "node": nodes[text_indices[prefix_indices]],
            "before": weight_before[prefix_indices],
            "remaining": shingles.offsets[1:][text_indices[prefix_indices]]
            - prefix_indices,
            "total": total_weights[prefix_indices],
            "typicality": typicality[text_indices[prefix_indices]],
        }
    )
