"""Test binary-quantized nearest neighbour search against exact cosine similarity."""

import math

import numpy as np
import pytest

from pricelake.llm import neighbours, queries
from pricelake.llm.neighbours import build_index
from tests.comparison import assert_same_rows, query_rows, collect_tuples
from tests.llm.texts import with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@5, asserting that the returned scores and ranks are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        hits += sum(score >= np.sort(cosines)[-5] - 1e-12 for score in scores)
    return hits / (5 * len(query_ids))


def test_recall_is_high_across_blocks_of_nonzero_mean_vectors(cramped):
    vectors = np.random.default_rng(0).normal(3, 1, (1500, 40))
    vectors_df = cramped.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(vectors_df, block_values=400 * 64)
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"), block_values=30 * 64)
    assert index.blocks.count() == 4
    assert (
        compute_recall(collect_tuples(result_df), vectors, range(0, 1500, 20)) >= 0.98
    )


def test_error_bounds_prune_most_exact_comparisons(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(3000, 64))
    index = build_index(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    block = index.blocks.first().asDict()
    comparison_counts = []
    search = neighbours._BlockSearch(block, index.min_bits, index.seed)
    original_cosines = search._cosines
    monkeypatch.setattr(
        search,
        "_cosines",
        lambda *args: comparison_counts.append(len(args[1])) or original_cosines(*args),
    )
    search.nearest(np.arange(50), vectors[:50], k=5, confidence=2.5)
    assert (
        len(block["codes"]) == 3000 * 128 // 8
        and sum(comparison_counts) < 0.15 * 50 * 3000
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [1e300, 0.0],
        [0.0, 1e-300],
        [-1.0, 0.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "block dimension vector score"
    )
    result_df = build_index(vectors_df).search(
        vectors_df.where("vec_id IS NULL OR vec_id = 0 OR vec_id >= 5")
    )
    expected = [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.0), (0, 4, 4, -1.0)]
    assert_same_rows(collect_tuples(result_df), expected)


def test_identical_vectors_are_ranked_by_id(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], SCHEMA
    )
    result_df = build_index(vectors_df, block_values=100 * 64).search(
        vectors_df.where("vec_id = 2")
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert build_index(vectors_df).search(vectors_df).collect() == []


def test_recall_on_sample_data(spark, sample_dir):
    embeddings = query_rows(
        sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    results = collect_tuples(queries.nearest_neighbours(spark, sample_dir))
    assert (
        compute_recall(
            results, np.array(embeddings)[:, 0], range(0, len(embeddings), 50)
        )
        >= 0.98
    )


def test_single_precision_halves_storage_with_identical_scores(spark):
    vectors = np.random.default_rng(1).standard_normal((60, 8))
    rows = list(enumerate(vectors.tolist()))
    double_df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    float_df = double_df.withColumn(
        "embedding", double_df.embedding.cast("array<float>")
    )
    upcast_df = float_df.withColumn(
        "embedding", float_df.embedding.cast("array<double>")
    )
    index = build_index(float_df)
    assert len(index.blocks.first().vectors) == 4 * vectors.size
    assert len(build_index(double_df).blocks.first().vectors) == 8 * vectors.size
    results = sorted(index.search(float_df).collect())
    assert results == sorted(build_index(upcast_df).search(upcast_df).collect())
