"""A random forest binary classifier, trained with aggregations and scored as a column expression.

All trees are trained together, one level per Spark job: rows are counted by tree, node, feature and
value, and cumulative sums over the values give the impurity of every candidate split. Only each
node's best split is collected. Trees use a heap layout: node `n` has children `2n` and `2n + 1`.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lead,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricelake.llm.columns import let
from pricelake.runtime import checkpoint

# An unsplit node routes every row to its left child, which inherits its vote.
_NO_SPLIT_THRESHOLD = 1e300


class RandomForest(NamedTuple):
    """Split feature, threshold and vote (positive-class fraction), indexed by tree and node."""

    depth: int
    features: list[list[int]]
    thresholds: list[list[float]]
    votes: list[list[float]]

    def probability(self, features: Column) -> Column:
        """Return the trees' mean vote for a feature array. Nulls count as the lowest value."""
        num_trees = len(self.votes)
        votes = _nested_array_literal(self.votes, "double")

        def mean_vote(row: Column) -> Column:
            return aggregate(
                sequence(lit(0), lit(num_trees - 1)),
                lit(0.0),
                lambda acc, tree: acc + votes[tree][self.node(row, tree, self.depth)],
                lambda acc: acc / num_trees,
            )

        return let(features, mean_vote)

    def node(self, features: Column, tree: Column, num_levels: int) -> Column:
        """Return the index of the node a row reaches after descending `num_levels` in `tree`."""
        split_features = _nested_array_literal(self.features, "int")
        thresholds = _nested_array_literal(self.thresholds, "double")

        def descend(node: Column, _: Column) -> Column:
            is_above = features[split_features[tree][node]] > thresholds[tree][node]
            return 2 * node + when(is_above, 1).otherwise(0)

        return aggregate(array_repeat(lit(0), num_levels), lit(1), descend)


def train_forest(
    examples: DataFrame,
    num_trees: int = 15,
    depth: int = 7,
    feature_fraction: float = 0.5,
    seed: int = 0,
) -> RandomForest:
    """Fit a forest to rows of `example_id`, `features` (a numeric array) and boolean `label`.

    Each tree trains on a bootstrap sample, and each node considers about `feature_fraction` of the
    features. Both are sampled by hash, so training is deterministic. Candidate splits lie between
    values rounded to two decimals. Unlabeled rows are ignored; with no rows, every vote is 0.5.
    """
    sample_weight = _bootstrap_count(xxhash64("example_id", "tree", lit(seed)))
    bagged = checkpoint(
        examples.where(col("label").isNotNull())
        .withColumn("tree", explode(sequence(lit(0), lit(num_trees - 1))))
        .select("tree", "features", "label", sample_weight.alias("weight"))
        .where("weight > 0")
    )
    forest = RandomForest(
        depth,
        features=[[0] * 2**depth for _ in range(num_trees)],
        thresholds=[[_NO_SPLIT_THRESHOLD] * 2**depth for _ in range(num_trees)],
        votes=[[0.5] * 2 ** (depth + 1) for _ in range(num_trees)],
    )
    for level in range(depth):
        for votes in forest.votes:
            for node in range(2**level, 2 ** (level + 1)):
                votes[2 * node] = votes[2 * node + 1] = votes[node]
        node_rows = bagged.withColumn(
            "node", forest.node(col("features"), col("tree"), level)
        )
        for tree, node, split in _find_best_splits(
            node_rows, feature_fraction, seed
        ).collect():
            forest.features[tree][node] = split.feature
            forest.thresholds[tree][node] = split.threshold
            forest.votes[tree][2 * node : 2 * node + 2] = (
                split.vote_below,
                split.vote_above,
            )
    return forest


def _find_best_splits(
    node_rows: DataFrame, feature_fraction: float, seed: int
) -> DataFrame:
    """Find the split with the lowest Gini impurity per `tree` and `node`, which may be no split."""
    keys = ["tree", "node", "feature"]
    histogram = (
        node_rows.select("tree", "node", "label", "weight", posexplode("features"))
        .withColumns({"feature": col("pos"), "value": rint(100 * col("col")) / 100})
        .where(_hash_to_uniform(xxhash64(*keys, lit(seed))) < feature_fraction)
        .groupBy(*keys, coalesce("value", lit(-_NO_SPLIT_THRESHOLD)).alias("value"))
        .agg(
            F.sum("weight").alias("rows"),
            expr("sum(if(label, weight, 0))").alias("yes"),
        )
    )
    total_window = Window.partitionBy(*keys)
    running_window = total_window.orderBy("value")
    rows_below = F.sum("rows").over(running_window)
    pos_below = F.sum("yes").over(running_window)
    rows_above = F.sum("rows").over(total_window) - rows_below
    pos_above = F.sum("yes").over(total_window) - pos_below
    vote_below = pos_below / rows_below
    vote_above = coalesce(try_divide(pos_above, rows_above), vote_below)
    midpoint = (col("value") + lead("value").over(running_window)) / 2
    split = struct(
        (pos_below * (1 - vote_below) + pos_above * (1 - vote_above)).alias("impurity"),
        midpoint.isNotNull().alias("divides"),
        "feature",
        coalesce(midpoint, lit(_NO_SPLIT_THRESHOLD)).alias("threshold"),
        vote_below.alias("vote_below"),
        vote_above.alias("vote_above"),
    )
    splits = histogram.select("tree", "node", split.alias("split"))
    return splits.groupBy("tree", "node").agg(F.min("split"))


def _hash_to_uniform(hash_value: Column) -> Column:
    return pmod(hash_value, lit(1 << 30)) / (1 << 30)


def _bootstrap_count(hash_value: Column) -> Column:
    """Map a hash to a Poisson(1) draw: the times a row appears in a large bootstrap sample."""
    cdf = (
        sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(6)
    )
    return sum((_hash_to_uniform(hash_value) >= p).cast("int") for p in cdf)


def _nested_array_literal(values: list[list], element_type: str) -> Column:
    """Build one constant from nested lists; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(values)), f"array<array<{element_type}>>")
