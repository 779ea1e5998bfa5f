"""Assign rows to shards using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads", SODA 2018. A row
maps to the first virtual node clockwise from its key's hash, skipping nodes whose shard is full. All
rows on one arc of the ring follow the same probe sequence, so overflow is computed from per-arc row
counts and then applied to the rows by their rank around the ring.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.frames import (
    ROW_STRUCT_COLUMN,
    range_join,
    pack_columns,
    unpack_columns,
)
from tierhouse.operators.ordering import with_row_numbers

_RING_BITS = 62


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard` and `slot`, the row's consecutive position within its shard. Both are zero-based.

    With no `slack`, shard row counts differ by at most one. Otherwise, no shard exceeds the mean by
    more than that fraction (rounded up), and fewer rows move when a shard is added.

    Null keys are hashed like any other. Rows with the same key stay together until their shard is full,
    and duplicate rows each get a slot, so skewed keys cannot unbalance the shards. The result does not
    depend on input partitioning or order. Empty input returns no rows. Existing `shard` and `slot`
    columns are overwritten.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    # The ring wraps around, so the range after the last node is an extra arc owned by the first node.
    arcs = list(
        zip(
            [0, *node_positions],
            [*node_positions, 2**_RING_BITS],
            range(len(node_positions) + 1),
        )
    )
    hashed = pack_columns(
        df, position=F.shiftrightunsigned(F.xxhash64(column(key)), 64 - _RING_BITS)
    )
    tie_breaker = F.xxhash64(F.col(ROW_STRUCT_COLUMN).cast("string"))
    ranked = with_row_numbers(hashed, [F.col("position"), tie_breaker], "rank")

    counts_by_arc = dict(
        range_join(ranked.select("position"), "position", arcs, "arc int")
        .groupBy("arc")
        .count()
        .collect()
    )
    arc_sizes = [counts_by_arc.get(arc, 0) for arc in range(len(arcs))]
    rank_ranges = list(
        _assign_rank_ranges(
            arc_sizes,
            [*node_shards, node_shards[0]],
            _compute_shard_capacities(sum(arc_sizes), num_shards, slack),
        )
    )
    assigned = range_join(ranked, "rank", rank_ranges, "shard int, first_slot bigint")
    return unpack_columns(
        assigned,
        shard=F.col("shard"),
        slot=F.col("first_slot") + F.col("rank") - F.col("low"),
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write `assign_shards` output as Parquet to a new directory, partitioned as `shard=N/part=M` in slot order."""
    if "part" in map(str.lower, df.columns):
        raise ValueError("a column called part would be lost; rename it first")
    part = F.floor(F.col("slot") / rows_per_file)
    partitioned = (
        df.withColumn("part", part)
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
    )
    partitioned.write.partitionBy("shard", "part").parquet(path)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return virtual nodes as (position, shard) in ring order. A shard's positions do not depend on other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        ) >> (64 - _RING_BITS)

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _assign_rank_ranges(
    arc_sizes: Sequence[int], arc_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Assign rank ranges to shards, yielding (low, high, shard, first slot).

    Each shard is filled from its own arcs before it accepts overflow, so only rows over a shard's capacity move.
    """
    loads = [0] * len(capacities)
    unassigned = list(arc_sizes)
    next_rank = list(accumulate(arc_sizes, initial=1))

    def assign_rows(arc: int, shard: int) -> Iterator[tuple]:
        if num_rows := min(unassigned[arc], capacities[shard] - loads[shard]):
            yield next_rank[arc], next_rank[arc] + num_rows, shard, loads[shard]
            next_rank[arc] += num_rows
            unassigned[arc] -= num_rows
            loads[shard] += num_rows

    for arc, primary_shard in enumerate(arc_shards):
        yield from assign_rows(arc, primary_shard)
    for arc in range(len(arc_shards)):
        node = arc
        while unassigned[arc]:
            node = (node + 1) % len(arc_shards)
            yield from assign_rows(arc, arc_shards[node])
