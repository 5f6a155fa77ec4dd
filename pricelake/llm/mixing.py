"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for up to `max_repeats` epochs.
A document's virtual finish time is its source's cumulative size divided by the source's target.
Sorting all queues by finish time interleaves them so that every contiguous range of the mix has
the target proportions. The mix is truncated when the budget is exhausted.

Only ids and sizes are sorted. Running totals are computed from range partitions and their offsets,
so even a heavily skewed source is spread across as many tasks as it needs.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricelake.llm.columns import extract_words
from pricelake.operators.joins import lookup_join, unique_column_name
from pricelake.operators.ordering import rank_with_running_total
from pricelake.runtime import checkpoint

# Maps a source's name and 1-based rank (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to `default`."""
    return lambda source, _: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(float(default)),
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` to sources round-robin, in rank order."""
    return lambda _, rank: lit([float(weight) for weight in weights])[
        (rank - 1) % len(weights)
    ]


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    `documents` has one row per document, with `doc_id`, `source`, `size`, `source_size`, `target`,
    `copies` and `taken` (size times copies). `schedule` has one row per copy, with `position` (the
    training order), `doc_id`, `epoch` and `finish_time`.
    """

    documents: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per planned copy of its `doc_id`."""
        copies_col = unique_column_name("copies", docs)
        selected = self.documents.where("copies > 0").select(
            "doc_id", col("copies").alias(copies_col)
        )
        selected = checkpoint(selected)
        joined = lookup_join(docs, selected, ["doc_id"], max_rows=selected.count())
        copy_index = explode(sequence(lit(1), col(copies_col)))
        return joined.withColumn(copies_col, copy_index).select(*docs.columns)

    def in_order(self, docs: DataFrame, position_col: str = "position") -> DataFrame:
        """Return the same rows as `apply`, range-sorted in training order, with `position_col`.

        This shuffles full rows. An existing column with the same name is replaced.
        """
        temp_col = unique_column_name("places", docs)
        positions = self.schedule.groupBy("doc_id").agg(
            collect_list("position").alias(temp_col)
        )
        selected = checkpoint(positions)
        joined = lookup_join(docs, selected, ["doc_id"], max_rows=selected.count())
        return (
            joined.withColumn(position_col, explode(temp_col))
            .drop(temp_col)
            .orderBy(position_col)
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the corpus size from rows with `doc_id` and `source`.

    `size` defaults to the word count of `text`. The budget is allocated by weight, with each target
    capped at `max_repeats` times the source size and the excess redistributed. Documents are never
    split, so a source can miss its target by about one document. The result is deterministic.

    A null source is treated as its own source. Documents with a null, zero or negative size and
    sources without a positive weight are never selected. Rows with a null id are dropped, and rows
    that share an id are deduplicated to the largest.
    """
    size = F.size(extract_words("text")) if size is None else size
    size_and_source = struct(
        greatest(size.cast("bigint"), lit(0)).alias("size"), "source"
    )
    documents = checkpoint(
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", size_and_source.alias("sized"))
        .groupBy("doc_id")
        .agg(F.max("sized").alias("sized"))
        .select("doc_id", "sized.*")
        .withColumn("queue", struct(isnull("source").alias("unnamed"), "source"))
    )
    sources, budget = _compute_targets(documents, weight_fn, budget_share, max_repeats)

    queue_order = ["queue", xxhash64("doc_id", lit(seed)), "doc_id"]
    queued = rank_with_running_total(
        documents, queue_order, "size", "cumulative", "place"
    )
    queued = checkpoint(
        lookup_join(queued, sources, ["queue"], max_rows=sources.count())
    )

    served_size = (
        col("epoch") * col("source_size") + col("cumulative") - col("earlier_sources")
    )
    candidates = (
        queued.where("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_repeats - 1))))
        .select(
            "doc_id",
            "size",
            "epoch",
            (served_size / col("target")).alias("finish_time"),
        )
    )
    finish_order = ["finish_time", "doc_id", "epoch"]
    interleaved = rank_with_running_total(
        candidates, finish_order, "size", "spent", "position"
    )
    schedule = interleaved.where(col("spent") <= budget).select(
        "position", *finish_order
    )

    copy_counts = schedule.groupBy("doc_id").agg(count("*").alias("copies"))
    with_copies = queued.join(copy_counts, "doc_id", "left").fillna({"copies": 0})
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return MixPlan(
        with_copies.select(*columns, expr("size * copies AS taken")), schedule
    )


def _compute_targets(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float,
    max_repeats: int,
) -> tuple[DataFrame, int]:
    """Return each queue's size, target and offset (size of earlier queues), plus the budget."""
    if max_repeats < 1 or budget_share < 0:
        raise ValueError(
            "max_repeats must be 1 or more, and budget_share can't be negative."
        )
    sizes = documents.groupBy("queue").agg(F.sum("size").alias("source_size"))
    ranked = rank_with_running_total(sizes, ["queue"], "source_size", "through", "rank")
    raw_weight = weight_fn(col("queue.source"), col("rank")).cast("double")
    sources = checkpoint(ranked.withColumn("weight", greatest(raw_weight, lit(0.0))))
    budget = round(budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0))

    # Water-filling: raise the size allocated per unit of weight until no more sources hit their cap.
    weight = col("weight")
    cap = max_repeats * col("source_size")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= size_per_weight * weight
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped

    targets = sources.select(
        "queue",
        "source_size",
        (col("through") - col("source_size")).alias("earlier_sources"),
        least(cap.cast("double"), size_per_weight * weight).alias("target"),
    )
    return targets, budget
