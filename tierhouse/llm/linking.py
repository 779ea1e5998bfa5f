"""Link the similar members of each group without emitting all pairs or collecting the group in one task.

Each task builds a spanning forest over a block of members, skipping pairs that are already connected.
A group too large for one block is split, and its hub node is replicated to every block. All members
connected to the hub are in the same component, so a large set of near duplicates takes linear work.
Only the remaining members are compared with the other blocks, tile by tile. Size limits never drop a link.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tasks import CHUNK_BYTES, Columns, map_groups, slice_by_size
from tierhouse.llm.vectorized import find_run_offsets
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import StagingArea

# Takes a batch of payloads and returns a function that flags which candidate rows are similar to a given row.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_FOREST_SCHEMA = "key bigint, node bigint, lowest bigint, reaches_hub boolean"


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the `members` and payload `bytes` compared in one block. A tile holds twice as much."""

    members: int
    bytes: int

    def parts(self) -> Column:
        """Return an aggregate expression for the number of blocks the rows must be split into."""
        return F.ceil(
            F.greatest(
                F.count("*") / self.members,
                F.sum(F.octet_length("payload")) / self.bytes,
            )
        )


def find_large_groups(members_df: DataFrame, block_size: BlockSize) -> DataFrame:
    """Return the `key` and number of `blocks` of each group that needs more than one block."""
    return (
        members_df.groupBy("key")
        .agg(block_size.parts().alias("blocks"))
        .filter(F.col("blocks") > 1)
    )


def block_number() -> Column:
    """Return each member's block id. Rows must include their group's `blocks` column."""
    return F.xxhash64("key", _hash_partition_id("blocks"))


def link_small_groups(members_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges `(a, b)` connecting transitively similar members, for groups that fit in one block.

    `members_df` has the bigint columns `key` and `node`, and a string or binary `payload`.
    """
    return _to_star_edges(_build_spanning_forests(members_df, F.col("key"), matcher))


def link_within_groups(
    members_df: DataFrame, matcher: Matcher, block_size: BlockSize, staging: StagingArea
) -> DataFrame:
    """Link members as `link_small_groups` does, for groups of any size.

    Each group's `key` must be the node id of its hub. `members_df` is read multiple times.
    """
    large_groups_df = staging.store(find_large_groups(members_df, block_size))
    if large_groups_df.isEmpty():
        return link_small_groups(members_df, matcher)

    is_hub = F.col("node") == F.col("key")
    with_block_counts_df = lookup_join(members_df, large_groups_df, ["key"], "left")
    block_ids = F.when(
        is_hub & F.isnotnull("blocks"), _all_partition_ids("blocks")
    ).otherwise(F.array(_hash_partition_id("blocks")))
    first_pass_df = staging.store(
        _build_spanning_forests(
            with_block_counts_df.withColumn("block", F.explode(block_ids)),
            F.xxhash64("key", "block"),
            matcher,
        )
    )

    large_group_members_df = lookup_join(members_df, large_groups_df, ["key"], "inner")
    hub_connected_df = first_pass_df.filter("reaches_hub").select("key", "node")
    remaining_df = staging.store(
        large_group_members_df.filter(~is_hub).join(
            hub_connected_df, ["key", "node"], "left_anti"
        )
    )
    if remaining_df.isEmpty():
        return _to_star_edges(first_pass_df)

    strip_counts_df = staging.store(
        remaining_df.groupBy("key").agg(block_size.parts().alias("strips"))
    )

    def assign_tiles(df: DataFrame, block_id: Column, strip_id: Column) -> DataFrame:
        df = lookup_join(df, strip_counts_df, ["key"], "inner")
        return df.withColumn("block", block_id).withColumn("strip", strip_id)

    tiles_df = assign_tiles(
        large_group_members_df,
        _hash_partition_id("blocks"),
        F.explode(_all_partition_ids("strips")),
    ).union(
        assign_tiles(
            remaining_df.select(large_group_members_df.columns),
            F.explode(_all_partition_ids("blocks")),
            _hash_partition_id("strips"),
        )
    )
    return _to_star_edges(
        first_pass_df.union(
            _build_spanning_forests(
                tiles_df, F.xxhash64("key", "block", "strip"), matcher
            )
        )
    )


def _all_partition_ids(partition_count_column: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(partition_count_column) - 1)


def _hash_partition_id(partition_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), partition_count_column)


def _to_star_edges(forests_df: DataFrame) -> DataFrame:
    """Link each node to the lowest in its tree. Connected components resolves such star graphs in a single pass."""
    return forests_df.select(F.col("lowest").alias("a"), F.col("node").alias("b"))


def _build_spanning_forests(
    members_df: DataFrame, block_id: Column, matcher: Matcher
) -> DataFrame:
    """Return each linked member's `key`, `node`, `lowest` reachable node within its block, and `reaches_hub` flag."""

    def build_forests(batch: pa.RecordBatch) -> Iterator[Columns]:
        block_offsets = find_run_offsets(batch["group"].to_numpy())
        block_bytes = np.add.reduceat(
            pc.binary_length(batch["payload"]).to_numpy().astype(np.int64),
            block_offsets[:-1],
        )
        for start, end in slice_by_size(block_bytes, CHUNK_BYTES):
            chunk = batch[block_offsets[start] : block_offsets[end]]
            keys = chunk["key"].to_numpy()
            nodes = chunk["node"].to_numpy()
            roots = _find_component_roots(
                block_offsets[start : end + 1] - block_offsets[start],
                matcher(chunk["payload"]),
            )
            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, roots, nodes)
            output_columns = {
                "key": keys,
                "node": nodes,
                "lowest": min_nodes[roots],
                "reaches_hub": nodes[roots] == keys,
            }
            is_linked = np.bincount(roots)[roots] > 1
            yield {name: values[is_linked] for name, values in output_columns.items()}

    is_not_hub = (F.col("node") != F.col("key")).alias("follows_hub")
    blocks_df = members_df.select(
        block_id.alias("group"), "key", "node", "payload", is_not_hub
    )
    return map_groups(blocks_df, ["follows_hub", "node"], build_forests, _FOREST_SCHEMA)


def _find_component_roots(
    block_offsets: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    roots = np.arange(block_offsets[-1])
    for start, end in pairwise(block_offsets.tolist()):
        unvisited = np.arange(start, end)
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                match_mask = is_similar(frontier.pop(), unvisited)
                roots[unvisited[match_mask]] = root
                frontier += unvisited[match_mask].tolist()
                unvisited = unvisited[~match_mask]
    return roots
