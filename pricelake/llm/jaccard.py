"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two sets that share `a` shingles share at least `m`
among the first `size - a + m` of each (Wang, Li and Feng, 2012). `m` is chosen per document: a
longer prefix costs more to compare, but prunes more pairs before full verification. Every such
pair also overlaps within the `m = 1` prefixes, so only those shingles are used as join keys.

1. Deduplicate identical sets, identifying each by its smallest `doc_id`.
2. Prune sets whose prefix contains only shingles unique to them. This removes most of a corpus.
3. Count and sort the shingles of the remaining sets, and choose a prefix for each set.
4. Verify the candidate pairs whose extended prefixes share enough shingles.

To find groups, step 4 runs twice. The first pass compares each set only with its anchor, the most
typical set it shares a prefix shingle with, which connects a large cluster of near-duplicates at
linear cost. The second pass checks all candidates that are still in different groups. Pairs within
a group are never generated, and no group is missed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from pricelake.llm.batches import sanitize_utf8
from pricelake.llm.shingles import count_unshared_shingles, with_shingle_columns
from pricelake.operators.components import label_components
from pricelake.operators.joins import (
    many_to_many_join,
    can_broadcast,
    lookup_join,
    unique_column_name,
)
from pricelake.runtime import checkpoint
from pricelake.sources.workspace import Workspace


class SimilarityConfig(NamedTuple):
    """Sets of `width`-word shingles match if their Jaccard similarity is at least `percent`%.

    `max_matches` caps the number of shared prefix shingles a set can require. It affects only
    performance, not the result.
    """

    width: int = 5
    percent: int = 75
    max_matches: int = 4


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join, with pairs reported per distinct set instead of per document.

    `members` has `doc_id`, `n_shingles`, `set_id` (the smallest id with an identical, non-empty
    set) and `n_links` (the number of other documents it matches). `pairs` has `set_a` < `set_b`
    and `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, its component's smallest id.

    A `text` that is null or has no words matches nothing. Rows with a null id are dropped. Rows
    that share an id count as one document, using the largest set. Other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _PrefixJoin(docs, config, workspace)
        anchor_edges = join.verified(join.anchor_pairs())
        remaining_edges = join.verified(
            join.candidates(_min_id_per_component(anchor_edges))
        )
        groups = _min_id_per_component(anchor_edges.union(remaining_edges))
        grouped = lookup_join(
            join.members, groups, ["set_id"], "left", max_rows=groups.count()
        )
        component_id = coalesce("group", "set_id").alias("component_id")
        return checkpoint(
            grouped.select("doc_id", col("size").alias("n_shingles"), component_id)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with the smallest `doc_id`, per group from `find_near_duplicate_groups`."""
    canonical_ids = (
        find_near_duplicate_groups(docs, config)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = lookup_join(
        docs, canonical_ids, ["doc_id"], "semi", max_rows=canonical_ids.count()
    ).select(*docs.columns)
    if (
        docs.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .where("rows > 1")
        .isEmpty()
    ):
        return canonical_docs
    row_num_col = unique_column_name("place", docs)
    longest_first = Window.partitionBy("doc_id").orderBy(desc(F.length("text")), "text")
    ranked = canonical_docs.withColumn(row_num_col, row_number().over(longest_first))
    return ranked.where(col(row_num_col) == 1).drop(row_num_col)


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct sets, along with the document-to-set mapping.

    Cost grows with the number of pairs, which is quadratic in a cluster of near-duplicates. Nulls,
    empty text and duplicate ids are handled as in `find_near_duplicate_groups`.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _PrefixJoin(docs, config, workspace)
        edges = join.verified(join.candidates())
        pair_exprs = ["least(a, b) AS set_a", "greatest(a, b) AS set_b"]
        pairs = checkpoint(edges.selectExpr(*pair_exprs, "jaccard"))

        doc_counts = workspace.keep(join.members.groupBy("set_id").count())
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (partner, set_id)")
        neighbors = symmetric_edges.join(doc_counts, "set_id").selectExpr(
            "partner AS set_id", "count"
        )
        degrees = (
            neighbors.union(doc_counts)
            .groupBy("set_id")
            .agg(expr("sum(count) - 1 AS n_links"))
        )
        members = lookup_join(
            join.members,
            degrees,
            ["set_id"],
            max_rows=doc_counts.count(),
            sizes=doc_counts,
        )
        columns = ["doc_id", "size AS n_shingles", "set_id", "n_links"]
        return SimilarityJoinResult(checkpoint(members.selectExpr(*columns)), pairs)


class _PrefixJoin:
    """Intermediate tables for one prefix-filtered similarity join.

    `members` maps documents to sets, and `_sets` holds the sets that may have a match. `_prefixes`
    has the shared shingles of each set's `prefix` (rarest first), its `m` as `matches`, and `crowd`,
    the mean number of other sets per prefix shingle. A shingle's `rest` is its suffix length: the
    number of shingles from it to the end of the set, inclusive.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, workspace: Workspace
    ) -> None:
        if min(config) < 1 or config.percent > 100:
            raise ValueError(f"Not a valid similarity: {config}")
        self._width, self._percent, self._max_matches = config
        self._keep = workspace.keep
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
        self._texts = texts.where(col("doc_id").isNotNull())
        self.members = self._keep(self._find_members())
        self._sets = self._keep(self._linkable_sets())
        self._shingle_count = self._sets.agg(F.sum("size")).first()[0] or 0
        self._prefixes = self._keep(self._choose_prefixes())

    def anchor_pairs(self) -> DataFrame:
        """Pair each set with at most one anchor: the highest-`crowd` set on its prefix shingles."""
        entries = self._entries()
        entry = struct("crowd", "set_id", "size", "rest")
        shingle_stats = entries.groupBy("shingle").agg(
            F.max(entry).alias("b"), count("*").alias("count")
        )
        anchors = self._keep(shingle_stats.where("count > 1"))
        probes = entries.select("shingle", entry.alias("a"))
        joined = lookup_join(
            probes, anchors, ["shingle"], max_rows=anchors.count(), sizes=anchors
        )
        return (
            joined.where(
                (col("a.set_id") != col("b.set_id")) & self._within_reach("a", "b")
            )
            .groupBy(col("a.set_id").alias("a"))
            .agg(F.max("b")["set_id"].alias("b"))
        )

    def candidates(self, groups: DataFrame | None = None) -> DataFrame:
        """Return pairs `a`, `b` that pass the prefix and positional filters and span two `groups`.

        The smaller set of a pair needs a larger fraction of its shingles to match, so it is indexed
        by a shorter prefix. Each set first probes one summary row per shingle and other group, and
        is joined to that group's members only if the best case could reach the required overlap.
        """
        entries = self._entries(groups)
        shingle_stats = entries.groupBy("shingle").agg(
            count("*").alias("count"),
            (F.min("group") < F.max("group")).alias("contested"),
        )
        cross_group = self._keep(shingle_stats.where("contested"))
        num_shingles = cross_group.count()
        entries = self._keep(
            lookup_join(
                entries,
                cross_group,
                ["shingle"],
                "semi",
                max_rows=num_shingles,
                sizes=cross_group,
            )
        )

        entry = struct("size", "set_id", "rest")
        other_group = col("group").alias("other")
        indexed = entries.where(col("rest") >= self._overlap(col("size"), col("size")))
        best_case = F.min(entry).withField("rest", F.max("rest")).alias("best")
        probes = lookup_join(
            entries.select("shingle", "group", entry.alias("a")),
            indexed.groupBy("shingle", other_group).agg(best_case),
            ["shingle"],
            max_rows=entries.count(),
            sizes=cross_group,
        )
        can_match = expr("group != other AND a > best") & self._within_reach(
            "a", "best"
        )
        probes = self._keep(probes.where(can_match).select("shingle", "other", "a"))
        members = indexed.select("shingle", other_group, entry.alias("b"))
        return (
            many_to_many_join(
                members, probes, ["shingle", "other"], max_rows=probes.count()
            )
            .where(expr("a > b") & self._within_reach("a", "b"))
            .selectExpr("a.set_id AS a", "b.set_id AS b")
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs `a`, `b` that meet the similarity threshold, with their `jaccard`."""
        candidates = self._keep(self._with_enough_matches(self._keep(pairs)))
        overlaps = self._with_both_sets(candidates, self._sets).selectExpr(
            "a",
            "b",
            "of_a.size + of_b.size AS sizes",
            "explode(array(bigint(size(array_intersect(of_a.shingles, of_b.shingles))))) AS common",
        )
        matched = overlaps.where(f"100 * common >= {self._percent} * (sizes - common)")
        return self._keep(
            matched.selectExpr("a", "b", "common / (sizes - common) AS jaccard")
        )

    def _find_members(self) -> DataFrame:
        fingerprinted = with_shingle_columns(
            self._texts, self._width, "size", "fingerprint"
        )
        largest = F.max(struct("size", "fingerprint")).alias("largest")
        by_id = fingerprinted.groupBy("doc_id").agg(
            largest, count("*").alias("versions")
        )
        documents = self._keep(by_id.select("doc_id", "largest.*", "versions"))
        sets = self._keep(
            documents.groupBy("fingerprint").agg(
                F.min("doc_id").alias("set_id"), count("*").alias("count")
            )
        )
        with_set_ids = lookup_join(
            documents,
            sets.drop("count"),
            ["fingerprint"],
            max_rows=sets.count(),
            sizes=sets,
        )
        return with_set_ids.withColumn("set_id", expr("if(size = 0, doc_id, set_id)"))

    def _linkable_sets(self) -> DataFrame:
        total_shingles = (
            self.members.agg(F.sum(col("size") * col("versions"))).first()[0] or 0
        )
        unshared_counts = count_unshared_shingles(
            self._texts, self._width, total_shingles
        )
        num_shared = col("size") - coalesce("unshared", lit(0))
        # The unshared count of a duplicated id combines all its texts, so it can't be used to prune.
        eligible = self._keep(
            self.members.where("doc_id = set_id AND size > 0")
            .join(unshared_counts, "doc_id", "left")
            .where(
                (100 * num_shared >= self._percent * col("size"))
                | (col("versions") > 1)
            )
            .select("doc_id", col("fingerprint").alias("wanted"), "versions")
        )
        texts = lookup_join(
            self._texts, eligible, ["doc_id"], max_rows=eligible.count()
        )
        sets = with_shingle_columns(
            texts, self._width, "size", "fingerprint", "shingles"
        )
        sets = sets.where("fingerprint = wanted").selectExpr(
            "doc_id AS set_id", "size", "shingles"
        )
        has_duplicate_ids = not eligible.where("versions > 1").isEmpty()
        return sets.dropDuplicates(["set_id"]) if has_duplicate_ids else sets

    def _choose_prefixes(self) -> DataFrame:
        entries = self._sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        counts = self._keep(entries.groupBy("shingle").count().where("count > 1"))
        shared = lookup_join(
            entries, counts, ["shingle"], max_rows=counts.count(), sizes=counts
        )

        set_window = Window.partitionBy("set_id")
        suffix_length = row_number().over(
            set_window.orderBy(desc("count"), desc("shingle"))
        )
        min_overlap = _ceil_div(self._percent * col("size"), 100)
        min_prefix_length = col("size") - min_overlap + 1

        def in_prefix(matches: Column | int) -> Column:
            return col("rest") + matches > min_overlap

        def count_hits(matches: int) -> Column:
            other_sets = when(in_prefix(matches), col("count") - 1).otherwise(0)
            return F.sum(other_sets).over(set_window)

        def estimate_cost(matches: int) -> Column:
            # Each index hit costs a prefix comparison, and every `matches` hits yield a candidate.
            length = min_prefix_length + matches - 1
            num_candidates = count_hits(matches) / matches
            cost = count_hits(1).cast("double") * length + num_candidates * col("size")
            return struct(cost.alias("cost"), lit(matches).alias("matches"))

        cheapest = array_min(
            array(*map(estimate_cost, range(1, self._max_matches + 1)))
        )
        rarest_first = sort_array(collect_list(struct("rest", "shingle")), asc=False)
        return (
            shared.withColumn("rest", suffix_length)
            .where(in_prefix(self._max_matches))
            .withColumns(
                {
                    "matches": cheapest["matches"],
                    "crowd": count_hits(1) / min_prefix_length,
                }
            )
            .where(in_prefix(col("matches")) & (col("crowd") > 0))
            .groupBy("set_id", "size", "matches", "crowd")
            .agg(rarest_first["shingle"].alias("prefix"), F.max("rest").alias("rest"))
        )

    def _entries(self, groups: DataFrame | None = None) -> DataFrame:
        """Explode each set's shortest prefix to one row per `shingle`, with `rest` and `group`."""
        sets = self._prefixes.withColumn("group", col("set_id"))
        if groups is not None:
            sets = lookup_join(
                self._prefixes, groups, ["set_id"], "left", max_rows=groups.count()
            )
            sets = sets.withColumn("group", coalesce("group", "set_id"))
        return (
            sets.select("*", posexplode("prefix").alias("place", "shingle"))
            .selectExpr(
                "shingle", "set_id", "group", "size", "crowd", "rest - place AS rest"
            )
            .where(f"100L * rest >= {self._percent} * size")
        )

    def _with_enough_matches(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose extended prefixes share at least the smaller of their two `matches`."""
        min_overlap = self._overlap(col("of_a.size"), col("of_b.size"))
        required = least("of_a.matches", "of_b.matches", min_overlap)
        prefixes = (
            F.slice(
                f"{side}.prefix",
                1,
                (col(f"{side}.rest") - min_overlap + required).cast("int"),
            )
            for side in ("of_a", "of_b")
        )
        passes_filter = F.size(array_intersect(*prefixes)) >= required
        return (
            self._with_both_sets(pairs, self._prefixes)
            .where(passes_filter)
            .select("a", "b")
        )

    def _with_both_sets(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Join `sets` to both sides of the materialized `pairs`, as structs `of_a` and `of_b`."""
        if can_broadcast(pairs, 2 * pairs.count()):
            set_ids = pairs.select(explode(array("a", "b")).alias("set_id"))
            sets = sets.join(broadcast(set_ids), "set_id", "semi")
        joined = pairs
        for side in ("b", "a"):
            lookup = sets.selectExpr(f"set_id AS {side}", f"struct(*) AS of_{side}")
            # For the join size estimate, a set counts as one row per shingle.
            key_counts = pairs.groupBy(side).count()
            joined = lookup_join(
                joined, lookup, [side], max_rows=self._shingle_count, sizes=key_counts
            )
        return joined

    def _within_reach(self, a: str, b: str) -> Column:
        """Check that both suffixes are long enough to match if this is the first shared shingle."""
        min_overlap = self._overlap(col(f"{a}.size"), col(f"{b}.size"))
        return least(f"{a}.rest", f"{b}.rest") >= min_overlap

    def _overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of shingles two sets of these sizes must share to match."""
        return _ceil_div(self._percent * (size + other_size), 100 + self._percent)


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def _min_id_per_component(edges: DataFrame) -> DataFrame:
    """Map each `set_id` in `edges` to `group`, the smallest id in its connected component."""
    labels = checkpoint(label_components(edges.select("a", "b")))
    min_ids = labels.groupBy("label").agg(F.min("node").alias("group"))
    with_groups = lookup_join(labels, min_ids, ["label"], max_rows=labels.count())
    return checkpoint(with_groups.select(col("node").alias("set_id"), "group"))
