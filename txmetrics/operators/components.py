"""Connected components for graphs with long paths and very high-degree nodes.

Each iteration assigns a bounded partition of the edges to each task. The task finds its local
components, each component is contracted to a representative node (its leader), and the remaining
edges between components go into the next iteration. Leaders are chosen by a hash that is reseeded
every iteration, so the graph shrinks by a constant factor regardless of its diameter (randomised
contraction; Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.operators.lookup import Lookup

EDGES_PER_TASK = 250_000


def with_component(
    nodes: DataFrame, key: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `component` label that two nodes share if and only if a path connects them.

    `edges` has the node key columns `a` and `b`. Edges are undirected and may be duplicated.
    The label is the key of an arbitrary member; an isolated node forms its own component.
    """
    contractions = []
    for seed in count():
        edges = scratch.store(_deduplicate_edges(edges), "links")
        n_partitions = math.ceil(edges.count() / edges_per_task)
        if n_partitions <= 1:
            break
        partitioned_edges = edges.repartitionByRange(n_partitions, "a", "b")
        contractions.append(
            scratch.checkpoint(_contract_edges(partitioned_edges, seed))
        )
        leaders = _build_leader_lookup(contractions[-1])
        edges = _replace_with_leader(
            _replace_with_leader(edges, "a", leaders), "b", leaders
        )

    roots = _build_leader_lookup(_contract_edges(edges.coalesce(1), seed))
    for contraction in reversed(contractions):
        roots = _build_leader_lookup(_replace_with_leader(contraction, "leader", roots))
    return _replace_with_leader(
        nodes.withColumn("component", F.col(key)), "component", roots
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _build_leader_lookup(contraction: DataFrame) -> Lookup:
    return Lookup(contraction.toDF("_node", "_leader"), ["_node"])


def _replace_with_leader(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in `column` with its leader, if any. High-degree nodes are salted."""
    return (
        leaders.join(df.withColumn("_node", F.col(column)), "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_node", "_leader")
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `leader`: the lowest-hash node connected to it within any partition."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate(
            [table["a_hash"].to_numpy(), table["b_hash"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        node_keys = endpoints.dictionary.take(hash_order)
        a, b = np.split(np.argsort(hash_order)[codes], 2)

        parent = np.arange(len(node_keys))
        while (parent[a] != parent[b]).any():
            low = np.minimum(parent[a], parent[b])
            high = np.maximum(parent[a], parent[b])
            np.minimum.at(parent, high, low)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": node_keys, "leader": node_keys.take(parent)})

    key_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns({"a_hash": hash_node("a"), "b_hash": hash_node("b")})
        .mapInArrow(find_local_components, f"node {key_type}, leader {key_type}")
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )
