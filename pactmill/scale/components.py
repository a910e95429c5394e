"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.matrices import lookup_indices
from pactmill.scale.joins import skew_join
from pactmill.sources.scratch import IterationState, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to the ``root`` of its connected component.

    Each iteration merges every node into its neighbour with the lowest hash. This shrinks any
    graph, including long chains, by a constant factor on average, so the number of iterations is
    logarithmic. Once the contracted graph is small enough, a single task solves it in memory.
    """
    state = IterationState(edges.sparkSession)
    edges = state.advance(_normalise_edges(edges))
    mappings = []
    for iteration in count():
        mappings.append(stage(_find_min_hash_neighbours(edges, iteration)))
        edges = state.advance(_contract_edges(edges, mappings[-1]))
        if edges.count() <= settings.FINISHING_LINKS.value_for(edges):
            break

    # The loop's exit condition guarantees that the remaining edges fit in a single task.
    roots = edges.repartition(1).mapInArrow(
        _find_components_in_memory, mappings[0].schema.toNullable()
    )
    for mapping in reversed(mappings):
        next_roots = stage(roots.toDF("root", "next_root"))
        joined = skew_join(mapping, next_roots, ["root"], "left")
        roots = joined.select("node", F.coalesce("next_root", "root").alias("root"))
    return roots


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()


def _find_min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), column).alias("hash"),
            F.col(column).alias("node"),
        )

    min_node = F.least(hash_node("a"), hash_node("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("root"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = skew_join(edges, mapping.toDF("a", "root_a"), ["a"])
    remapped = skew_join(remapped, mapping.toDF("b", "root_b"), ["b"], profile=edges)
    return _normalise_edges(remapped.selectExpr("root_a AS a", "root_b AS b"))


def _find_components_in_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find connected components using vectorised union-find with path compression."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).unique()
    a = lookup_indices(edges["a"], nodes)
    b = lookup_indices(edges["b"], nodes)
    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})
