"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.joins import Lookup
from txrisk.sources.scratch import materialize

# Number of edges a task processes in memory at a time.
EDGES_PER_TASK_SETTING = "spark.txrisk.edgesPerTask"
_DEFAULT_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` with an edge (a, b) to another node to its `component`, identified by a member node.

    In each iteration, tasks compute local components, each node is relabelled with its lowest-ranked locally
    connected node under a new pseudo-random ordering, and self-loops are dropped. The graph shrinks by a
    constant factor each time, so even a long chain converges in O(log n) iterations (randomised
    contraction: Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The task
    count decreases as the graph shrinks. Finally, the label mappings are composed in reverse order.
    """
    edges_per_task = int(
        edges.sparkSession.conf.get(
            EDGES_PER_TASK_SETTING, str(_DEFAULT_EDGES_PER_TASK)
        )
    )
    mappings: list[Lookup] = []
    edges = _normalize_edges(edges)
    while n_tasks := math.ceil(edges.count() / edges_per_task):
        mapping = Lookup(
            _find_local_representatives(
                edges.coalesce(n_tasks), len(mappings), edges_per_task
            ),
            ["node"],
        )
        mappings.append(mapping)
        if n_tasks == 1:
            break
        src_relabelled_df = mapping.join(edges.selectExpr("a AS node", "b")).selectExpr(
            "component AS a", "b AS node"
        )
        edges = _normalize_edges(
            mapping.join(src_relabelled_df).selectExpr("a", "component AS b")
        )
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        relabelled_df = components.join(
            previous_mapping.rows.selectExpr("node AS original", "component AS node"),
            "left",
        )
        components = Lookup(
            relabelled_df.selectExpr(
                "original AS node", "coalesce(component, node) AS component"
            ),
            ["node"],
        )
    return components.rows


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Run `connected_components`, label each `component` with its minimum node ID and materialize the result."""
    components = connected_components(edges)
    min_nodes = Lookup(
        components.groupBy("component").agg(F.min("node").alias("smallest")),
        ["component"],
    )
    return materialize(
        min_nodes.join(components).selectExpr("node", "smallest AS component")
    )


def local_component_labels(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given a 2-by-n array of edge endpoints."""
    root = np.arange(n_nodes)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        # Union-find: link each edge's higher root to its lower root, then apply path compression.
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return materialize(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_representatives(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    """Map each node to the node with the lowest hash across all its task-local components."""

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _rebatch(batches, edges_per_task):
            endpoints = np.concatenate([batch.a, batch.b])
            ranks = np.concatenate([batch.rank_a, batch.rank_b])
            nodes = pd.Index(endpoints[ranks.argsort()]).unique()
            labels = local_component_labels(
                len(nodes), nodes.get_indexer(endpoints).reshape(2, -1)
            )
            yield pd.DataFrame({"node": nodes, "met": nodes[labels]})

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    candidates = edges.withColumns(
        {"rank_a": hash_node("a"), "rank_b": hash_node("b")}
    ).mapInPandas(label_batches, "node bigint, met bigint")
    return candidates.groupBy("node").agg(
        F.min_by("met", hash_node("met")).alias("component")
    )


def _rebatch(batches: Iterator[pd.DataFrame], min_rows: int) -> Iterator[pd.DataFrame]:
    """Concatenate batches into chunks of at least `min_rows` rows. The last chunk may be smaller."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)
