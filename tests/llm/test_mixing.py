"""Tests for source mixing: targets, budget, proportional interleaving and edge cases."""

import random
from collections import Counter

import pytest

from pricelake.llm import queries
from pricelake.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.comparison import collect_tuples
from tests.llm.texts import with_conflicting_columns

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def make_corpus(doc_counts: dict[str | None, int]) -> list[tuple]:
    """Build the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(doc_id, source, "word " * 10) for doc_id, source in enumerate(sources)]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(either_session):
    # In code point order the weights are Z 1, a 2, é 3, null 1. Source a hits its cap only after é does.
    rows = make_corpus({"a": 12, "é": 2, None: 36, "Z": 50})
    mix = plan_mix(
        either_session.createDataFrame(rows, SCHEMA), cyclic_weights([1, 2, 3])
    )
    planned = mix.documents.collect()
    taken_by_source = Counter()
    for row in planned:
        taken_by_source[row.source] += row.taken
    expected = {"é": 60, "a": 360, "Z": 290, None: 290}
    assert {row.source: row.target for row in planned} == taken_by_source == expected
    assert {row.copies for row in planned if row.source == "Z"} == {0, 1}


def test_schedule_is_deterministic_and_every_prefix_is_proportional(spark, cramped):
    rows = make_corpus({"hot": 300, "b": 60, "unwanted": 20})
    weights = named_weights({"hot": 3, "b": 1})
    schedules = [
        collect_tuples(
            plan_mix(docs, weights, budget_share=0.5).schedule.orderBy("position")
        )
        for docs in (
            spark.createDataFrame(rows, SCHEMA),
            cramped.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA),
        )
    ]
    assert schedules[0] == schedules[1] and [row[0] for row in schedules[0]] == list(
        range(1, 191)
    )
    sources = [rows[doc_id][1] for _, _, doc_id, _ in schedules[0]]
    assert all(abs(sources[:n].count("b") - n / 4) <= 1 for n in range(191))
    assert "unwanted" not in sources
    assert max(doc_id for _, _, doc_id, _ in schedules[0] if doc_id < 300) > 250


def test_mix_handles_nulls_empty_texts_and_duplicate_ids(either_session):
    long_text = "w " * 100_000
    rows = [
        (1, "a", long_text),
        (1, "a", "x"),
        (2, "a", None),
        (3, "empty", ""),
        (None, "a", "x"),
    ]
    docs = with_conflicting_columns(
        either_session.createDataFrame(rows, SCHEMA), "size copies queue _salt _key"
    )
    mix = plan_mix(docs, cyclic_weights([1]), budget_share=5)
    assert sorted(
        collect_tuples(mix.documents.select("doc_id", "size", "target", "copies"))
    ) == [
        (1, 100_000, 300_000, 3),
        (2, 0, 300_000, 0),
        (3, 0, 0, 0),
    ]
    assert (
        collect_tuples(mix.apply(docs.where("text != 'x'")))
        == [(1, "a", long_text, *["junk"] * 5)] * 3
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(spark.createDataFrame([], SCHEMA), cyclic_weights([1]))
    assert mix.documents.collect() == mix.schedule.collect() == []


def test_sample_sources_are_within_one_document_of_their_targets(spark, sample_dir):
    sources = queries.read_documents(spark, sample_dir).select("doc_id", "source")
    planned = queries.source_mix(spark, sample_dir).join(sources, "doc_id").collect()
    taken_by_source = Counter()
    for row in planned:
        taken_by_source[row.source] += row.taken
    total_size = sum(row.size for row in planned)
    max_size = max(row.size for row in planned)
    assert (
        len(planned) == sources.count()
        and total_size - max_size < taken_by_source.total() <= total_size
    )
    assert sum({row.source: row.target for row in planned}.values()) == pytest.approx(
        total_size
    )
    assert all(
        abs(taken_by_source[row.source] - row.target) <= max_size for row in planned
    )
    assert all(row.taken <= 3 * row.size for row in planned)


def test_training_order_preserves_source_proportions_in_every_block(spark):
    rows = [
        (doc_id, "one two", "ab"[doc_id % 2], "junk", "junk") for doc_id in range(40)
    ]
    schema = "doc_id BIGINT, text STRING, source STRING, position STRING, places STRING"
    docs = spark.createDataFrame(rows, schema)
    mixed = plan_mix(docs, named_weights({"a": 3, "b": 1})).in_order(docs).collect()
    assert [row.position for row in mixed] == list(range(1, 41))
    assert {row.places for row in mixed} == {"junk"}
    sources = [row.source for row in mixed]
    assert all(
        sorted(sources[start : start + 4]) == list("aaab") for start in range(0, 40, 4)
    )
