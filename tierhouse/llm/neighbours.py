"""Approximate nearest neighbours by inner product, with a k-means tree and calibrated recall.

The tree is fitted on a bounded sample, oversized leaves are split further on the executors, and every vector is
assigned to a leaf. A sample of queries is answered by brute force, and the number of leaves probed per query is
increased until that sample reaches the target recall. Leaves are concatenated and partitioned into blocks of
bounded size, so skew from duplicate vectors is spread across tasks. A query is routed only to the blocks containing
leaves it probes. Each block is replicated once per strip (hash bucket) of its queries, and skipped if it has none.
"""

import logging
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.frames import bottom_k_sample, integer_divide
from tierhouse.llm.kmeans_tree import KMeansTree
from tierhouse.llm.tasks import Columns, map_chunks, vectorized_column
from tierhouse.llm.vectorized import (
    to_matrix,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_ROUTE_SCHEMA = "id bigint, vector array<double>, visits array<struct<block:bigint,leaves:array<int>>>"
_SCORING_BATCH_SIZE = 256
_MIN_BLOCK_VECTORS = 256

# Sampled vectors per leaf: the minimum for fitting a tree, and the target when splitting an oversized leaf.
_LEAST_PER_LEAF, _DRAWN_PER_LEAF = 8, 64


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and searching the nearest neighbour index.

    `recall` is the fraction of true neighbours that the calibration queries must find. `sample_rows` caps the
    training sample for the tree or a subtree, and `calibration_queries` caps the queries answered by brute force.
    The target leaf count is the square root of the vector count, up to `max_leaves`. To reach it, leaves with more
    than `crowded_leaf` vectors are split. The two block sizes bound task memory and do not affect the result.
    """

    recall: float = 0.95
    branching: int = 16
    sample_rows: int = 32_768
    calibration_queries: int = 256
    max_leaves: int = 65_536
    crowded_leaf: int = 8_192
    block_vectors: int = 8_192
    block_queries: int = 8_192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need an integer id and a vector. A query never matches its own id. It gets `k` rows, or
    all candidates if there are fewer. Scores are exact in double precision, and ties are broken by lowest id.

    Rows are dropped if the id or vector is null, or if the vector is zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    greatest vector. The result is empty if either input is empty. Other columns are ignored.
    """
    vectors_df, queries_df = (
        materialize(_prepare_vectors(df, vec_id, embedding))
        for df in (vectors, queries)
    )
    dim_col = F.size("vector")
    vector_counts, query_counts = (
        dict(df.groupBy(dim_col).count().collect()) for df in (vectors_df, queries_df)
    )
    results = [
        _search(
            vectors_df.filter(dim_col == dim),
            vector_counts[dim],
            queries_df.filter(dim_col == dim),
            query_counts[dim],
            k,
            config,
        )
        for dim in sorted(vector_counts.keys() & query_counts.keys())
    ]
    return (
        reduce(DataFrame.union, results)
        if results
        else create_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)
    )


def _search(
    vectors_df: DataFrame,
    vector_count: int,
    queries_df: DataFrame,
    query_count: int,
    k: int,
    config: SearchConfig,
) -> DataFrame:
    tree, index_df, leaf_sizes = _build_index(vectors_df, vector_count, config)
    query_sample = _sample(
        queries_df, query_count, config.calibration_queries, config.seed
    )
    probe_count = _calibrate_probe_count(tree, index_df, query_sample, k, config)
    logger.info(
        "each query visits %d leaves; %d hold vectors",
        probe_count,
        np.count_nonzero(leaf_sizes),
    )

    vectors_per_task = vector_count // int(
        vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_vectors = min(max(vectors_per_task, _MIN_BLOCK_VECTORS), config.block_vectors)
    routes_df = materialize(
        _route_queries(queries_df, tree, leaf_sizes, probe_count, k, block_vectors)
    )
    probes_df = routes_df.select("id", "vector", F.inline("visits"))
    strip_counts_df = materialize(
        probes_df.groupBy("block").agg(
            F.ceil(F.count("*") / config.block_queries).alias("strips")
        )
    )

    def group_by_tile(df: DataFrame, strip: Column) -> GroupedData:
        tiled_df = lookup_join(df, strip_counts_df, ["block"], "inner").withColumn(
            "strip", strip
        )
        return tiled_df.drop("strips").groupBy("block", "strip")

    def search_tile(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_top_k_matches(candidates, queries, k)

    all_strips = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("strips") - 1))
    grouped_vectors = group_by_tile(
        index_df.withColumn("block", _block_id(leaf_sizes, block_vectors)), all_strips
    )
    tiles = grouped_vectors.cogroup(
        group_by_tile(probes_df, F.pmod(F.xxhash64("id"), "strips"))
    )
    return _select_top_k(tiles.applyInArrow(search_tile, _MATCH_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _build_index(
    vectors_df: DataFrame, vector_count: int, config: SearchConfig
) -> tuple[KMeansTree, DataFrame, np.ndarray]:
    """Return the fitted tree, the vectors with their assigned `leaf`, and the vector count per node."""
    sample = to_matrix(
        _sample(vectors_df, vector_count, config.sample_rows, config.seed)["vector"]
    )
    target_leaves = min(math.isqrt(vector_count), config.max_leaves)
    tree = KMeansTree(
        sample,
        min(target_leaves, len(sample) // _LEAST_PER_LEAF),
        config.branching,
        config.seed,
    )
    index_df, leaf_sizes = _assign_leaves(vectors_df, tree)
    split_counts = np.round(leaf_sizes / vector_count * target_leaves).astype(np.int64)
    if not len(
        oversized := np.flatnonzero(
            (leaf_sizes > config.crowded_leaf) & (split_counts > 1)
        )
    ):
        return tree, index_df, leaf_sizes
    sample_rates = (
        np.minimum(split_counts[oversized] * _DRAWN_PER_LEAF, config.sample_rows)
        / leaf_sizes[oversized]
    )
    split_plan = zip(
        oversized.tolist(), split_counts[oversized].tolist(), sample_rates.tolist()
    )
    tree.graft(_fit_subtrees(index_df, split_plan, tree.longest, config))
    return tree, *_assign_leaves(vectors_df, tree)


def _assign_leaves(
    vectors_df: DataFrame, tree: KMeansTree
) -> tuple[DataFrame, np.ndarray]:
    def predict_leaves(vectors: pa.Array) -> Columns:
        return {"leaf": tree.leaves_of(to_matrix(vectors))}

    leaf = vectorized_column(
        vectors_df.sparkSession, predict_leaves, "leaf int", F.col("vector")
    )["leaf"]
    index_df = materialize(vectors_df.withColumn("leaf", leaf))
    leaf_sizes = np.zeros(tree.nodes, np.int64)
    for node, size in index_df.groupBy("leaf").count().collect():
        leaf_sizes[node] = size
    return index_df, leaf_sizes


def _fit_subtrees(
    index_df: DataFrame,
    split_plan: Iterable[tuple[int, int, float]],
    max_norm: float,
    config: SearchConfig,
) -> dict[int, KMeansTree]:
    """For each (leaf, target leaf count, sampling rate), fit a subtree to a sample of that leaf on an executor."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        target_leaves = min(sample["leaves"][0].as_py(), len(sample) // _LEAST_PER_LEAF)
        subtree = KMeansTree(
            to_matrix(sample.sort_by("id")["vector"]),
            target_leaves,
            config.branching,
            config.seed,
            max_norm,
        )
        return pa.table(
            {"leaf": sample["leaf"][:1], "subtree": [pickle.dumps(subtree)]}
        )

    oversized_df = index_df.join(
        F.broadcast(
            create_dataframe(
                index_df.sparkSession, split_plan, "leaf int, leaves int, rate double"
            )
        ),
        "leaf",
    )
    sampled_df = oversized_df.filter(
        F.xxhash64(F.lit(config.seed), "id") / 2.0**64 + 0.5 <= F.col("rate")
    )
    subtrees_df = sampled_df.groupBy("leaf").applyInArrow(
        fit_subtree, "leaf int, subtree binary"
    )
    return {
        leaf: pickle.loads(subtree) for leaf, subtree in sorted(subtrees_df.collect())
    }


def _prepare_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    df = df.select(
        column(vec_id).cast("bigint").alias("id"),
        column(embedding).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample(df: DataFrame, row_count: int, sample_size: int, seed: int) -> pa.Table:
    return (
        bottom_k_sample(df, row_count, F.xxhash64(F.lit(seed), "id"), sample_size)
        .toArrow()
        .sort_by("id")
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _calibrate_probe_count(
    tree: KMeansTree,
    index_df: DataFrame,
    query_sample: pa.Table,
    k: int,
    config: SearchConfig,
) -> int:
    """Return the smallest probe count, increasing in 10% steps, at which the sampled queries reach the target recall."""

    def search_exact(batch: pa.RecordBatch) -> Iterator[Columns]:
        candidates = pa.table(batch).sort_by("id")
        matches = _find_top_k_matches(candidates, query_sample, k)
        leaves = candidates["leaf"].to_numpy()[
            np.searchsorted(candidates["id"].to_numpy(), matches["vec_id"].to_numpy())
        ]
        yield {
            **{name: matches[name].to_numpy() for name in matches.column_names},
            "leaf": leaves,
        }

    ground_truth = (
        _select_top_k(
            map_chunks(index_df, "vector", search_exact, f"{_MATCH_SCHEMA}, leaf int"),
            k,
        )
        .select("query_id", "leaf")
        .collect()
    )
    (query_ids, leaves), probe_ranks = np.array(ground_truth, np.int64).reshape(
        -1, 2
    ).T, np.zeros(len(ground_truth))
    for query_id, query_vector in zip(
        query_sample["id"].to_numpy(), to_matrix(query_sample["vector"])
    ):
        rank_by_leaf = {
            leaf: rank for rank, leaf in enumerate(tree.best_bins(query_vector))
        }
        probe_ranks[query_ids == query_id] = [
            rank_by_leaf[leaf] for leaf in leaves[query_ids == query_id]
        ]
    probe_count = 1
    while np.count_nonzero(probe_ranks < probe_count) < min(config.recall, 1) * len(
        probe_ranks
    ):
        probe_count = math.ceil(probe_count * 1.1)
    return probe_count


def _block_id(leaf_sizes: np.ndarray, block_vectors: int) -> Column:
    def lookup_by_leaf(values: np.ndarray) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")[
            F.col("leaf")
        ]

    position = lookup_by_leaf(lengths_to_offsets(leaf_sizes)) + F.pmod(
        F.xxhash64("id"), lookup_by_leaf(leaf_sizes)
    )
    return integer_divide(position, block_vectors)


def _route_queries(
    queries_df: DataFrame,
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    probe_count: int,
    k: int,
    block_vectors: int,
) -> DataFrame:
    """Add `visits`: each query's blocks and their `leaves` to probe, extended until they hold more than `k` vectors."""
    offsets = lengths_to_offsets(leaf_sizes)
    first_blocks = offsets[:-1] // block_vectors
    block_counts = np.where(
        leaf_sizes > 0, (offsets[1:] - 1) // block_vectors - first_blocks + 1, 0
    )

    def route_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), _SCORING_BATCH_SIZE):
            chunk = batch[start : start + _SCORING_BATCH_SIZE]
            probed_leaves = []
            for query_vector in to_matrix(chunk["vector"]):
                ranked_leaves = tree.best_bins(query_vector)
                leaves = list(islice(ranked_leaves, probe_count))
                while (
                    leaf_sizes[leaves].sum() <= k
                    and (leaf := next(ranked_leaves, None)) is not None
                ):
                    leaves.append(leaf)
                probed_leaves.append(sorted(leaves))
            leaves = np.concatenate(probed_leaves)
            query_indices = np.repeat(
                np.repeat(np.arange(len(chunk)), list(map(len, probed_leaves))),
                block_counts[leaves],
            )
            blocks = concat_ranges(first_blocks[leaves], block_counts[leaves])
            run_offsets = find_run_offsets(query_indices, blocks)
            block_leaves = pa.ListArray.from_arrays(
                run_offsets.astype(np.int32), np.repeat(leaves, block_counts[leaves])
            )
            probes = pa.StructArray.from_arrays(
                [pa.array(blocks[run_offsets[:-1]]), block_leaves], ["block", "leaves"]
            )
            query_offsets = np.searchsorted(
                query_indices[run_offsets[:-1]], np.arange(len(chunk) + 1)
            ).astype(np.int32)
            yield {
                "id": chunk["id"],
                "vector": chunk["vector"],
                "visits": pa.ListArray.from_arrays(query_offsets, probes),
            }

    return map_chunks(queries_df, "vector", route_batch, _ROUTE_SCHEMA)


def _find_top_k_matches(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query, restricted to its `leaves` if that column is present."""
    matches = [
        pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    if len(candidates) and len(queries):
        ids, vectors, leaves = _prune_duplicate_vectors(candidates, k)
        for batch in queries.to_batches(_SCORING_BATCH_SIZE):
            if len(batch):
                matches.append(
                    _rescore_candidates(
                        batch, _scores(batch, vectors, leaves), ids, vectors, k
                    )
                )
    return pa.concat_tables(matches)


def _prune_duplicate_vectors(
    candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and leaves sorted by leaf, keeping the lowest `k + 1` ids per distinct vector.

    The remaining duplicates cannot appear in any query's top `k`.
    """
    ids = candidates["id"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    leaves = candidates["leaf"].to_numpy()
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids, leaves))
    run_offsets = find_run_offsets(leaves[order], group_ids[order])
    order = order[
        concat_ranges(run_offsets[:-1], np.minimum(np.diff(run_offsets), k + 1))
    ]
    return ids[order], vectors[order], leaves[order]


def _scores(
    queries: pa.RecordBatch, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute inner products for the leaves that each query probes. All other scores are negative infinity."""
    query_vectors = to_matrix(queries["vector"])
    if "leaves" not in queries.schema.names:
        return query_vectors @ vectors.T
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    query_indices = queries["leaves"].value_parent_indices().to_numpy()
    probed_leaves = queries["leaves"].flatten().to_numpy()
    leaf_offsets = find_run_offsets(leaves)
    for start, end in zip(leaf_offsets[:-1], leaf_offsets[1:]):
        rows = query_indices[probed_leaves == leaves[start]]
        scores[rows, start:end] = query_vectors[rows] @ vectors[start:end].T
    return scores


def _rescore_candidates(
    queries: pa.RecordBatch,
    scores: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Rescore candidates in or near the top `k` with a fixed summation order and return the top `k` per query.

    This keeps scores deterministic, since rounding in a matrix product varies with position in the matrix.
    """
    query_ids = queries["id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    scores[query_ids[:, None] == ids] = -np.inf
    kth_index = max(len(ids) - k, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    thresholds = np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance
    rows, candidates = np.nonzero((scores >= thresholds[:, None]) & (scores > -np.inf))
    exact_scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(query_vectors.T, vectors.T):
        exact_scores += query_values[rows] * candidate_values[candidates]

    order = np.lexsort((ids[candidates], -exact_scores, rows))
    query_offsets = find_run_offsets(rows[order])
    order = order[
        concat_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
    ]
    return pa.table(
        {
            "query_id": query_ids[rows[order]],
            "vec_id": ids[candidates[order]],
            "score": exact_scores[order],
        }
    )
