"""Find connected components of ids linked by shared values, regardless of path length.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Each pass merges every node into its lowest-ranked neighbour under a random ranking,
which removes a constant fraction of the nodes on average. The number of passes is therefore
logarithmic in the size of the graph and independent of its diameter, and each pass processes less
data. Every step is a partial aggregation or a salted join, so a value or an id with millions of
links is never processed by a single task.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.operators.joins import equi_join, lookup_join
from tierhouse.sources.scratch import (
    StagingArea,
    fits_broadcast,
    materialize,
    ensure_size_stats,
)


def find_linked_groups(df: DataFrame, id_column: str, link_column: str) -> DataFrame:
    """Return one row per non-null id, with `group_id` (the minimum id in its group) and `group_size`.

    Two ids are linked if any of their rows share a non-null `link_column` value.
    """
    links = df.select(
        column(id_column).alias("node"), column(link_column).alias("link")
    ).filter(F.isnotnull("node"))
    links = materialize(links.distinct())
    components = connected_components(_build_star_edges(links))
    return equi_join(
        links.select("node").distinct(), components, ["node"], "left"
    ).select(
        F.col("node").alias(id_column),
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `group_id` and `group_size` for every node with an edge `(a, b)` to another node."""
    with StagingArea(edges.sparkSession) as staging:
        mappings = []
        for pass_no in count():
            observation = Observation()
            edges = staging.store(
                _simplify_edges(edges).observe(observation, F.count("*").alias("edges"))
            )
            if observation.get["edges"] == 0:
                break
            if fits_broadcast(edges):
                # The final passes have too few edges to justify one task per shuffle partition.
                edges = edges.coalesce(1)
            mappings.append(staging.store(_lowest_neighbours(edges, pass_no)))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )

        # Compose the mappings in reverse, so each join is only as large as the graph was in that pass.
        roots = mappings.pop() if mappings else edges.toDF("node", "into")
        for mapping in reversed(mappings):
            roots = _relabel_nodes(mapping, "into", ensure_size_stats(roots, staging))
        roots = materialize(roots)

    components = roots.groupBy("into").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(roots, components, ["into"], "inner").drop("into")


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect each id to the minimum id with the same link, giving one edge per id instead of one per pair."""
    hubs = links.groupBy("link").agg(
        F.min("node").alias("hub"), F.max("node").alias("highest")
    )
    shared_links = hubs.filter(F.col("hub") < F.col("highest")).select("link", "hub")
    return lookup_join(links, shared_links, ["link"], "inner").select(
        F.col("hub").alias("a"), F.col("node").alias("b")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") < F.col("b")).distinct()


def _lowest_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to its representative, `into`: the lowest-ranked of itself and its neighbours.

    The first pass ranks by id, which contracts a star centred on its minimum id in one step. Later
    passes each rank by a different hash, so no ordering of ids along a path can slow convergence.
    """
    rank_a, rank_b = (
        F.xxhash64(F.lit(pass_no), endpoint) if pass_no else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("into"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("into", "rank").alias("into"))


def _relabel_nodes(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in column `name` with their representatives. Unmapped nodes are unchanged."""
    lookup = mapping.select(F.col("node").alias(name), F.col("into").alias("_next"))
    return (
        lookup_join(df, lookup, [name], "left")
        .withColumn(name, F.coalesce("_next", name))
        .drop("_next")
    )
