"""Pointer chain resolution and connected components, in a number of passes logarithmic in chain or component size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import lookup_join
from tillwright.workspace import materialize, materialize_with_metrics

# Each pass multiplies the distance covered by a node's pointer by this factor.
_POINTER_JUMPS_PER_PASS = 5
# With random ranks, few nodes are more than three hops from a root.
_PATH_COMPRESSION_STEPS = 2


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow each chain to its end using pointer jumping.

    ``nodes`` has a unique ``node``, a ``value`` and the ``next`` node, which is null at the end of a chain.
    Chains may merge but must not contain cycles. Each node is returned with ``length``, the number of nodes from
    it to the end, and the last non-null ``value`` on that path.
    """
    paths = nodes.select(
        "node", "next", "value", F.lit(1).cast("bigint").alias("length")
    )
    while True:
        paths, metrics = materialize_with_metrics(paths, moving=F.count("next"))
        if not metrics["moving"]:
            return paths.drop("next")
        successors = paths.select(
            F.col("node").alias("next"),
            F.struct("next", "value", "length").alias("ahead"),
        )
        unresolved = paths.filter(F.col("next").isNotNull())
        for _ in range(_POINTER_JUMPS_PER_PASS - 1):
            unresolved = lookup_join(
                unresolved, successors, "next", "left", keys_like=paths
            ).select(
                "node",
                "ahead.next",
                F.coalesce("ahead.value", "value").alias("value"),
                (F.col("length") + F.coalesce("ahead.length", F.lit(0))).alias(
                    "length"
                ),
            )
        paths = paths.filter(F.col("next").isNull()).unionByName(unresolved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with its ``component``, given as a representative node.

    Each pass merges every node into the lowest-hashing of itself and its neighbours, which removes a constant
    fraction of the nodes on average regardless of graph topology (randomised contraction: Bögeholz,
    Brand and Todor, ICDE 2020). If that neighbour is also merged, path compression follows it, which shrinks sparse
    graphs in fewer passes over the edges. The per-pass mappings are then composed in reverse order.
    """
    parent_mappings = []
    edges = materialize(edges.select("a", "b"))
    for seed in count():
        parents = _compress_paths(materialize(_find_min_neighbours(edges, seed)))
        parent_mappings.append(parents)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, parents), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    labels = parent_mappings.pop()
    for mapping in reversed(parent_mappings):
        roots = labels.toDF("component", "final")
        labels = lookup_join(mapping, roots, "component", "left").select(
            "node", F.coalesce("final", "component")
        )
    return labels.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), end).alias("rank"), F.col(end).alias("node"))
        for end in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*endpoints).alias("lower_end"),
    )
    return candidates.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point each node at its ancestor a few hops up. Ranks decrease along the path, so merges cannot form cycles."""
    ancestors = parents
    for _ in range(_PATH_COMPRESSION_STEPS):
        joined = lookup_join(
            ancestors, parents.toDF("component", "next"), "component", keys_like=parents
        )
        ancestors = joined.select("node", F.col("next").alias("component"))
    return materialize(ancestors)


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    relabelled = edges
    for end in ("a", "b"):
        relabelled = lookup_join(
            relabelled, parents.toDF(end, f"new_{end}"), end, keys_like=edges
        )
    cross_edges = relabelled.filter(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
