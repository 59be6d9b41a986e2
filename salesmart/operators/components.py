"""Connected components of a graph given as a table of edges."""

from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from salesmart.operators.joins import skew_join
from salesmart.sources.scratch import materialize

# Arrow batches that a task merges at a time: two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node.

    ``edges`` must have two non-null columns of the same type. Each component is identified by
    an arbitrary one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the lowest-hash node it is locally connected to. Only a fraction of the nodes
    remain, so even a long path needs only O(log n) iterations over shrinking tables. No step
    requires all of a node's neighbours or a whole component in one partition.
    """
    graph = _build_simple_graph(edges.toDF("a", "b"))
    root_mappings = []
    for seed in count():
        if graph.isEmpty():
            break
        root_mappings.append(materialize(_find_local_roots(graph, seed)))
        for endpoint in ("a", "b"):
            graph = skew_join(
                graph, root_mappings[-1].toDF(endpoint, "leader"), endpoint
            )
            graph = graph.drop(endpoint).withColumnRenamed("leader", endpoint)
        graph = _build_simple_graph(graph)

    labels = root_mappings.pop() if root_mappings else graph
    for mapping in reversed(root_mappings):
        joined = skew_join(mapping, labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _build_simple_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.where("a != b").distinct())


def _find_local_roots(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable through the edges of any single task.

    The search always covers a node's direct neighbours, and follows longer paths when their
    edges happen to be in the same task.
    """

    def contract_partition(batches):
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            edges = pd.concat(chunk)
            endpoints = [
                edges[[endpoint, f"hash_{endpoint}"]].set_axis(["node", "hash"], axis=1)
                for endpoint in "ab"
            ]
            nodes = pd.concat(endpoints).drop_duplicates("node").sort_values("hash")
            index = pd.Index(nodes["node"])
            a = index.get_indexer(edges["a"])
            b = index.get_indexer(edges["b"])

            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            root_nodes = nodes.iloc[root].rename(columns={"node": "leader"})
            yield root_nodes.assign(node=index.to_numpy())

    node_type = graph.schema["a"].dataType.simpleString()
    hashed = graph.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    local_roots = hashed.mapInPandas(
        contract_partition, f"leader {node_type}, hash long, node {node_type}"
    )
    return local_roots.groupBy("node").agg(min_by("leader", "hash").alias("leader"))
