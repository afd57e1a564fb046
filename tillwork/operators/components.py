"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import materialize, workspace

# Number of Arrow batches a task holds in memory at once (one million edges by default).
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each non-isolated `node` with a `component`, identified by one of its member IDs.

    In each iteration, every task finds the components of its local edges. Each node then merges
    into the lowest-hash node that any task connected it to, using a new salt per iteration.
    This removes at least a constant fraction of the nodes, so even a long chain takes a
    logarithmic number of iterations, each on a smaller graph. Edges are partitioned by both
    endpoints, so a high-degree node is never concentrated in one task.
    """
    active_edges = _normalize_edges(
        edges.select(F.col(source_col).alias("a"), F.col(target_col).alias("b"))
    )
    mappings = []
    with workspace(edges.sparkSession, "links") as checkpoint:
        for salt in count():
            active_edges = checkpoint(active_edges)
            if active_edges.isEmpty():
                break
            mapping = materialize(_merge_targets(active_edges, salt), "merges")
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                joined = lookup(
                    active_edges,
                    mapping.withColumnRenamed("node", endpoint),
                    endpoint,
                    how="inner",
                )
                active_edges = joined.drop(endpoint).withColumnRenamed(
                    "component", endpoint
                )
            active_edges = _normalize_edges(active_edges)

    components = (
        mappings.pop() if mappings else active_edges.toDF("node", "component").limit(0)
    )
    for mapping in reversed(mappings):
        components = lookup(
            mapping, components.toDF("component", "_final"), "component"
        ).select("node", F.coalesce("_final", "component").alias("component"))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the `component` it merges into in this iteration."""

    # Nested so that Spark serializes it by value and executors do not need the package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            a, b, hash_a, hash_b = pa.concat_batches(chunk).columns
            hash_order = pc.sort_indices(pa.concat_arrays([hash_a, hash_b]))
            nodes = pa.concat_arrays([a, b]).take(hash_order).unique()
            endpoints = np.array([pc.index_in(a, nodes), pc.index_in(b, nodes)])
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch({"node": nodes, "first": nodes.take(parent)})

    def hash_node(node_col: str):
        return F.xxhash64(F.lit(salt), node_col)

    hashed_edges = edges.select("a", "b", hash_node("a"), hash_node("b"))
    candidates = hashed_edges.mapInArrow(
        find_local_components, edges.toDF("node", "first").schema
    )
    return candidates.groupBy("node").agg(
        F.min_by("first", hash_node("first")).alias("component")
    )
