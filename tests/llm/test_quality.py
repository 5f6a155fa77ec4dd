"""Test quality metrics against a Python reference, plus cascade ordering and short-circuiting."""

import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from pricelake.llm import quality, queries, queries_sql
from pricelake.llm.quality import QualityRule
from tests.comparison import assert_matches_sql, query_rows, collect_tuples
from tests.llm.texts import (
    documents,
    odd_texts,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    words,
)

BASIC_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text: str) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference_on_edge_cases(either_session):
    texts = [
        *odd_texts(),
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx\r\nx",
        "a b " * 9999,
    ]
    docs_df = with_conflicting_columns(
        documents(either_session, texts), "n_words kept words fields rejected_by"
    )
    result_df = quality.evaluate_quality(docs_df, report=BASIC_METRICS)
    assert sorted(
        collect_tuples(result_df.select("doc_id", *BASIC_METRICS, "words"))
    ) == [
        (doc_id, *compute_reference_metrics(text or ""), "junk")
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_just_beyond_its_threshold(spark):
    def make_repetitive_text(repeat_length: int) -> str:
        return f"{prose(1, repeat_length)} {prose(2, 100 - 2 * repeat_length)} {prose(1, repeat_length)}"

    expected_reasons = {
        prose(0, 50): None,
        prose(0, 49): "too_short",
        None: "too_short",
        make_repetitive_text(25): None,
        make_repetitive_text(26): "repetitive",
        prose(0, 50) + "#" * 5: None,
        prose(0, 50) + "#" * 6: "many_symbols",
        prose(0, 50) + "\nmenu" * 3: None,
        prose(0, 50) + "\nmenu" * 4: "repeated_lines",
        " ".join(map(chr, range(0x4E00, 0x4E40))): "tiny_words",
        prose(0, 50).replace(" ", "x" * 9 + " "): "huge_words",
        prose(0, 50).upper(): "shouting",
    }
    result_df = quality.apply_cascade(
        documents(spark, list(expected_reasons)), quality.DEFAULT_RULES
    )
    assert {
        row.text: row.rejected_by for row in result_df.collect()
    } == expected_reasons
    assert all(row.kept == (row.rejected_by is None) for row in result_df.collect())
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_cascade_short_circuits_after_first_rejection(spark):
    raises_on_short_text = QualityRule(
        "costly", lambda metrics: when(metrics["n_words"] < 50, raise_error("ran")) > 0
    )
    docs_df = documents(spark, ["short", prose(0, 60)])
    result_df = quality.apply_cascade(
        docs_df, [quality.TOO_SHORT, raises_on_short_text]
    )
    assert [row.rejected_by for row in result_df.collect()] == ["too_short", None]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "shadowed", "rare")]
    failure_patterns = Counter(
        {(1, 1, 1, 0): 40, (1, 0, 0, 0): 20, (0, 0, 0, 1): 5, (0, 0, 0, 0): 35}
    )
    plan = quality.order_by_rejections_per_cost(rules, [10, 1, 2, 1], failure_patterns)
    assert [step.rule.name for step in plan] == ["cheap", "rare", "dear", "shadowed"]
    assert [step.rejected_share for step in plan] == [0.4, 5 / 60, 20 / 55, 0]


def test_plan_starts_with_rule_that_rejects_the_sample(spark):
    docs_df = documents(spark, [prose(seed, 60).upper() for seed in range(40)])
    first_step, *_ = quality.plan_cascade(docs_df, sample_rows=20)
    assert (first_step.rule.name, first_step.rejected_share) == ("shouting", 1)


def test_handles_empty_input_and_empty_cascade(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
    assert quality.evaluate_quality(documents(spark, [None]), rules=[]).first().kept


def test_sample_report_matches_sql_and_keeps_high_quality_documents(spark, sample_dir):
    report_df = queries.quality_report(spark, sample_dir)
    assert_matches_sql(report_df, sample_dir, queries_sql.QUALITY_REPORT)
    high_quality_ids = {
        doc_id
        for (doc_id,) in query_rows(
            sample_dir, "SELECT doc_id FROM labels WHERE quality = 1"
        )
    }
    assert all(
        row.kept or row.base_failed
        for row in report_df.collect()
        if row.doc_id in high_quality_ids
    )
