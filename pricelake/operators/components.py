"""Connected components of undirected graphs whose nodes are names or ids."""

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from pricelake.operators.joins import lookup_join
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint
from pricelake.settings import get_max_group_rows


def with_connected_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add `group_name`, the smallest `node_col` value in each node's component, and `group_size`.

    `edges_df` has two columns of node names. An isolated node forms a component of size one.
    """
    labels_df = label_components(edges_df).withColumnRenamed("node", node_col)
    labelled_df = nodes_df.join(labels_df, node_col, "left").withColumn(
        "label", coalesce("label", node_col)
    )
    components = Series(checkpoint(labelled_df), "label")
    summary_df = components.summarize(
        F.min(node_col).alias("group_name"), count("*").alias("group_size")
    )
    return components.attach(summary_df).drop("label")


def label_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return a `label` for every non-isolated `node` that identifies its connected component.

    The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, 2020): every node
    merges into the neighbour with the lowest hash. Each iteration is expected to remove at least a
    quarter of the nodes, regardless of topology. Once the remaining edges fit within the row limit
    of a single task, union-find completes the labelling.
    """
    edges_df = _deduplicate_edges(raw_edges_df.toDF("a", "b"))
    contractions = []
    while (edge_count := edges_df.count()) > get_max_group_rows(
        raw_edges_df.sparkSession
    ):
        parents_df = checkpoint(_min_hash_neighbours(edges_df, seed=len(contractions)))
        contractions.append((parents_df, 2 * edge_count))
        for endpoint in ("a", "b"):
            joined_df = lookup_join(
                edges_df,
                parents_df.toDF(endpoint, "parent"),
                [endpoint],
                max_rows=2 * edge_count,
            )
            edges_df = joined_df.drop(endpoint).withColumnRenamed("parent", endpoint)
        edges_df = _deduplicate_edges(edges_df)

    node_type = edges_df.schema["a"].dataType.simpleString()
    labels_df = edges_df.coalesce(1).mapInPandas(
        _union_find, f"node {node_type}, label {node_type}"
    )
    for parents_df, node_count in reversed(contractions):
        propagated_df = lookup_join(
            parents_df,
            labels_df.toDF("parent", "label"),
            ["parent"],
            "left",
            max_rows=node_count,
        )
        labels_df = checkpoint(
            propagated_df.select("node", coalesce("label", "parent").alias("label"))
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint(canonical_df.distinct())


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's `parent`: the node with the lowest hash among it and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["name"].alias("parent"))
    )


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"], strict=True):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "label": [find_root(node) for node in parent]}
        )
