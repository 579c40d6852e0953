"""Find connected components of nodes linked by shared keys.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each pass removes a constant fraction of the nodes regardless of
graph diameter, and uses only aggregates that support partial aggregation before the shuffle.
"""

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.operators.joins import with_group_aggregates
from batchgate.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def with_component(
    df: DataFrame,
    links: DataFrame,
    node_column: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` label that rows share if and only if their nodes are connected.

    ``links`` has ``node_column`` and one or more key columns, all non-null. Each node is linked to
    the smallest node with the same keys, so even a hot key costs only one edge per node.
    Contraction repeats until at most ``edges_per_task`` edges remain for a single-task union-find.
    """
    keys = [column for column in links.columns if column != node_column]
    links_with_hub = with_group_aggregates(links, keys, hub=F.min(node_column))
    edges = _distinct_edges(
        links_with_hub.select(F.col(node_column).alias("a"), F.col("hub").alias("b"))
    )

    contractions = []
    while edges.count() > edges_per_task:
        representatives = _label_by_min_hash(edges, seed=len(contractions))
        contractions.append(representatives)
        edges = _distinct_edges(
            _relabel(_relabel(edges, "a", representatives), "b", representatives)
        )

    labels = (
        edges.coalesce(1).mapInPandas(_union_find, edges.schema).toDF("node", "label")
    )
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "label", labels)
    labels = materialize(labels, "components")
    return _relabel(df.withColumn("component", F.col(node_column)), "component", labels)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct(), "edges"
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_nodes).alias("offer"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("label")), "leaders"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = df.join(labels.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _union_find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for frame in frames:
        for a, b in zip(frame["a"], frame["b"], strict=True):
            parent[find_root(b)] = find_root(a)
    if parent:
        yield pd.DataFrame(
            {"a": list(parent), "b": [find_root(node) for node in parent]}
        )
