"""Select conversations from reply trees.

Root-to-leaf paths are enumerated by pointer jumping: each self-join doubles the distance from a
message to the ancestor it points at, so the number of joins is logarithmic in the tree depth.
These joins carry only ids. Texts are shuffled once, by tree; a tree too large for one task is
first filtered by message key to drop the texts that are not on a selected path.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    struct,
)

from pricelake.operators.joins import can_broadcast, lookup_join, union_by_name
from pricelake.operators.ordering import first_per_key, number_rows, top_n_per_key
from pricelake.operators.series import Series
from pricelake.runtime import checkpoint

MESSAGE_KEY = ["tree_id", "message_id"]
PATH_KEY = ["tree_id", "leaf_id"]

_MAX_TURN = 2**63 - 1


class ReplyTrees(NamedTuple):
    """Tree structure and message contents, held separately so that traversal reads no text.

    `links` has one row per message, with `tree_id`, `message_id`, `parent_id` and `score`.
    `contents` has the two ids, `role` and `text`. Its rows are deduplicated on the ids, keeping the
    smallest, unless `keep_repeats` is set, in which case each row becomes a turn.
    """

    links: DataFrame
    contents: DataFrame
    keep_repeats: bool = False

    @classmethod
    def of(cls, messages: DataFrame) -> Self:
        """Build trees from one table with all six columns. Rows missing either id are dropped."""
        valid_messages = messages.dropna(subset=MESSAGE_KEY)
        links = valid_messages.select(
            *MESSAGE_KEY, "parent_id", col("score").cast("double")
        )
        contents = valid_messages.select(*MESSAGE_KEY, "role", "text")
        return cls(first_per_key(links, MESSAGE_KEY, ["parent_id"]), contents)


def turns_to_trees(turns: DataFrame) -> ReplyTrees:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear reply trees.

    Each turn's parent is the previous turn. Only rows with a null `conv_id` are dropped. Rows with
    a null turn sort last, and ties on turn are broken by role and then text.
    """
    contents = turns.where(col("conv_id").isNotNull()).selectExpr(
        "conv_id AS tree_id",
        f"coalesce(turn, {_MAX_TURN}) AS message_id",
        "role",
        "text",
    )
    regular, oversized = Series(contents.select(*MESSAGE_KEY), "tree_id").split()
    previous_id = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    links = regular.withColumn("parent_id", previous_id).where(
        "NOT parent_id <=> message_id"
    )
    if oversized is not None:
        numbered = number_rows(oversized.distinct().orderBy(*MESSAGE_KEY), "place").rows
        parents = numbered.selectExpr(
            "tree_id", "place + 1 AS place", "message_id AS parent_id"
        )
        links = union_by_name(
            links, numbered.join(parents, ["tree_id", "place"], "left").drop("place")
        )
    return ReplyTrees(links.withColumn("score", lit(0.0)), contents, keep_repeats=True)


def select_best_paths(trees: ReplyTrees, per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's `per_tree` highest-scoring root-to-leaf paths.

    The result has `tree_id`, `branch` (1 is best), `leaf_id`, `path_score`, `turn` (0-based),
    `role` and `text`. A path's score is the mean of its non-null message scores. Unscored paths
    rank last, and ties are broken by the smaller `leaf_id`.

    A message whose parent is null, missing or itself is a root. Messages whose ancestor chain
    contains a cycle are dropped.
    """
    nodes = checkpoint(trees.links)
    node_count = nodes.count()
    path_nodes = checkpoint(_enumerate_paths(nodes, node_count))

    # Sum scores as decimals so that row order can't affect ties through floating-point rounding.
    scores = nodes.select(*MESSAGE_KEY, col("score").try_cast("decimal(28,9)"))
    paths = (
        lookup_join(path_nodes, scores, MESSAGE_KEY, max_rows=node_count)
        .groupBy(*PATH_KEY)
        .agg(avg("score").cast("double").alias("path_score"))
    )
    ranking = [desc_nulls_last("path_score"), "leaf_id"]
    best_paths = top_n_per_key(paths, ["tree_id"], ranking, per_tree, "branch")
    messages = _with_message_contents(
        lookup_join(path_nodes, best_paths, PATH_KEY, max_rows=node_count), trees
    )
    turn_window = Window.partitionBy("tree_id", "branch").orderBy(
        desc("height"), asc_nulls_last("role"), asc_nulls_last("text")
    )
    turn = (row_number().over(turn_window) - 1).cast("bigint").alias("turn")
    return messages.select(
        "tree_id", "branch", "leaf_id", "path_score", turn, "role", "text"
    )


def _with_message_contents(path_nodes: DataFrame, trees: ReplyTrees) -> DataFrame:
    """Add `role` and `text` to the selected path nodes, leaving each tree in one partition.

    A join would shuffle the texts by message, and assembling conversations would shuffle them
    again. Instead, nodes and texts are unioned, repartitioned by tree and matched with a window.
    """
    contents, oversized = Series(trees.contents, "tree_id").split()
    if oversized is not None:
        selected_keys = checkpoint(path_nodes.select(*MESSAGE_KEY).distinct())
        selected_contents = lookup_join(
            oversized,
            selected_keys,
            MESSAGE_KEY,
            "semi",
            max_rows=selected_keys.count(),
        )
        if not trees.keep_repeats:
            selected_contents = first_per_key(selected_contents, MESSAGE_KEY, ["role"])
        contents = union_by_name(contents, selected_contents)

    path_info = struct("branch", "leaf_id", "path_score", "height").alias("step")
    combined = union_by_name(
        contents, path_nodes.select(*MESSAGE_KEY, path_info)
    ).repartition("tree_id")
    message_window = Window.partitionBy(*MESSAGE_KEY).orderBy(
        isnull("step"), "role", "text"
    )
    matched = combined.withColumns(
        {
            "uses": collect_list("step").over(message_window),
            "version": row_number().over(message_window)
            - count("step").over(message_window),
        }
    )
    is_retained_content = isnull("step") & (
        lit(trees.keep_repeats) | (col("version") == 1)
    )
    return matched.where(is_retained_content).select(
        "tree_id", inline("uses"), "role", "text"
    )


def _enumerate_paths(nodes: DataFrame, node_count: int) -> DataFrame:
    """Return one row per leaf and message on its path, with the `height` above the leaf."""
    parent_key = ["tree_id", "ancestor"]
    replies = nodes.where("parent_id != message_id").selectExpr(
        *MESSAGE_KEY, "parent_id AS ancestor"
    )
    existing_ids = nodes.select(*MESSAGE_KEY).toDF(*parent_key)
    edges = checkpoint(
        lookup_join(replies, existing_ids, parent_key, "semi", max_rows=node_count)
    )
    ancestor_tables, cyclic_nodes = _build_ancestor_tables(edges)

    excluded_ids = (
        edges.select(*parent_key)
        .toDF(*MESSAGE_KEY)
        .union(cyclic_nodes.select(*MESSAGE_KEY))
        .distinct()
    )
    leaves = lookup_join(nodes, excluded_ids, MESSAGE_KEY, "anti", max_rows=node_count)
    path_nodes = leaves.selectExpr(
        *MESSAGE_KEY, "message_id AS leaf_id", "0L AS height"
    )

    # Each height has a unique binary representation, so no duplicate rows are produced.
    for power, (ancestors, row_count) in reversed(list(enumerate(ancestor_tables))):
        path_nodes = (
            path_nodes
            if can_broadcast(ancestors, row_count)
            else checkpoint(path_nodes)
        )
        ancestor_exprs = f"ancestor, height + {2**power}"
        stack_expr = (
            f"stack(2, message_id, height, {ancestor_exprs}) AS (message_id, height)"
        )
        extended = lookup_join(
            path_nodes, ancestors, MESSAGE_KEY, "left", max_rows=row_count
        ).selectExpr(*PATH_KEY, stack_expr)
        path_nodes = extended.where(col("message_id").isNotNull())
    return path_nodes


def _build_ancestor_tables(
    edges: DataFrame,
) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4, ... with row counts, and the cyclic messages.

    Each doubling drops the messages that have no ancestor at that distance. If none are dropped,
    the remaining messages are in a cycle or descend from one.
    """
    tables = []
    ancestors = edges
    row_count = edges.count()
    while row_count and not (tables and row_count == tables[-1][1]):
        tables.append((ancestors, row_count))
        next_hop = ancestors.selectExpr(
            "tree_id", "message_id AS ancestor", "ancestor AS further"
        )
        doubled = lookup_join(
            ancestors, next_hop, ["tree_id", "ancestor"], max_rows=row_count
        )
        ancestors = checkpoint(doubled.selectExpr(*MESSAGE_KEY, "further AS ancestor"))
        row_count = ancestors.count()
    return tables, ancestors
