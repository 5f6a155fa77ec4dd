"""Document quality filtering with a rule cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are profiled on a sample, and the rules are ordered by
rejections per second. The order affects only performance, never which documents are kept.
All rules are built-in row-level expressions, so applying them needs no shuffle.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pricelake.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_struct_fields,
    extract_words,
)
from pricelake.runtime import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

Metrics = Mapping[str, Column]


class QualityRule(NamedTuple):
    """A named predicate on the output of `build_text_metrics`; true rejects the text."""

    name: str
    rejects: Callable[[Metrics], Column]


class RuleEstimate(NamedTuple):
    """A rule's runtime on the sample and its rejection rate on rows that passed earlier rules."""

    rule: QualityRule
    seconds: float
    rejected_share: float


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule("tiny_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("huge_words", lambda m: m["word_chars"] > 12 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
)


def build_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the metric expressions for rules. Each is evaluated only when a rule needs it.

    `word_chars` counts the code points in words. `n_lines` counts the lines that contain a word,
    and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words in any
    trigram that occurs more than once. `text` and `words` are included for custom rules.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text, "words": words} | {
        name: n.cast("bigint") for name, n in counts.items()
    }


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text: str = "text",
) -> DataFrame:
    """Order the rules using a sample of about `sample_rows`, then apply them to every document.

    See `apply_cascade` for the output columns.
    """
    ordered_rules = [
        estimate.rule
        for estimate in plan_cascade(docs, rules, report, sample_rows, text)
    ]
    return apply_cascade(docs, ordered_rules, report, text)


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first of `rules` to reject) and the metrics in `report`.

    Reported metrics are computed for every row and reused by the rules. All metrics are zero for
    null or empty text, and a rule that evaluates to null doesn't reject. Duplicate rows are kept.
    """

    def evaluate_document(words: Column) -> Column:
        metric_exprs = build_text_metrics(null_to_empty(text), words)

        def apply_rules(reported_metrics: Column) -> Column:
            metrics = metric_exprs | {name: reported_metrics[name] for name in report}
            rejections = (when(rule.rejects(metrics), rule.name) for rule in rules)
            rejected_by = coalesce(*rejections, lit(None).cast("string"))
            return struct(
                *(metrics[name].alias(name) for name in report),
                rejected_by.alias("rejected_by")
            )

        return let(
            struct(*(metric_exprs[name].alias(name) for name in report)), apply_rules
        )

    evaluated = with_struct_fields(docs, let(extract_words(text), evaluate_document))
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text: str = "text",
) -> list[RuleEstimate]:
    """Profile the rules on a sample of about `sample_rows` and return them in execution order.

    Costs are wall-clock timings, so closely ranked rules may swap places between runs. Metrics in
    `report` are always computed, so they are excluded from a rule's cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_texts = docs.select(null_to_empty(text).alias("text")).sample(
        fraction, seed=0
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    metric_exprs = build_text_metrics(col("text"), col("words"))
    tokenized = with_struct_fields(
        sampled_texts.repartition(min(cores, 4)),
        struct(extract_words("text").alias("words")),
    )
    sample = checkpoint(
        tokenized.withColumns({name: metric_exprs[name] for name in report})
    )

    metrics = metric_exprs | {name: col(name) for name in report}
    predicates = [coalesce(rule.rejects(metrics), lit(False)) for rule in rules]
    outcome_counts = sample.groupBy(array(*predicates)).count().collect()
    overhead = _time_predicate(sample, size("words") < 0)
    costs = [
        max(_time_predicate(sample, predicate) - overhead, overhead / 20)
        for predicate in predicates
    ]
    return order_by_rejections_per_cost(
        rules, costs, Counter({tuple(flags): n for flags, n in outcome_counts})
    )


def order_by_rejections_per_cost(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Counter[tuple[bool, ...]],
) -> list[RuleEstimate]:
    """Greedily order the rules by rejections per unit cost on the remaining sample.

    `outcome_counts` counts the sampled documents per combination of rule outcomes, so documents
    rejected by an earlier rule don't count towards a later one. Ties go to the cheaper rule.
    """
    remaining, estimates = list(range(len(rules))), []
    while remaining:
        rejected = {
            i: sum(n for flags, n in outcome_counts.items() if flags[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejected[i] / costs[i], -costs[i]))
        estimates.append(
            RuleEstimate(
                rules[best],
                costs[best],
                rejected[best] / max(outcome_counts.total(), 1),
            )
        )
        outcome_counts = Counter(
            {flags: n for flags, n in outcome_counts.items() if not flags[best]}
        )
        remaining.remove(best)
    return estimates


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    start_time = time.perf_counter()
    sample.select(predicate.alias("verdict")).write.format("noop").mode(
        "overwrite"
    ).save()
    return time.perf_counter() - start_time


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Only n-grams that share a hash are compared as text."""

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        return shiftleft(ngram_hash.cast("bigint"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram_text = array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return struct(ngram_text.alias("spelt"), start.alias("start"))

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    candidates = _filter_duplicates(
        transform(starts, pack_hash_and_start), lambda key: shiftright(key, 32)
    )
    duplicates = _filter_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram["spelt"]
    )
    word_positions = transform(
        duplicates["start"], lambda i: sequence(i, i + WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(word_positions)))
    return when(size(words) > WINDOW_WORDS, count).otherwise(0)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Items must sort primarily by `key`."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
