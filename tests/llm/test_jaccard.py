"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import pytest

from pricelake.llm import jaccard, queries, queries_sql, shingles
from pricelake.llm.jaccard import SimilarityConfig
from tests.comparison import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.texts import documents, odd_texts, prose, with_conflicting_columns, words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_jaccard(
    texts: list, config: SimilarityConfig
) -> tuple[list[tuple], dict[tuple, float]]:
    """Return each document's shingle count and group, and the score of every similar pair."""
    sets = [shingle_set(text, config.width) for text in texts]
    edges, groups = {}, list(range(len(texts)))
    for (a, x), (b, y) in combinations(enumerate(sets), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= config.percent * (len(x) + len(y) - overlap):
            edges[a, b] = overlap / (len(x) + len(y) - overlap)
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(key, len(sets[key]), group) for key, group in enumerate(groups)], edges


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(9999)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate chains of edited texts near the similarity threshold, many sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster in range(25):
        variants = [
            prose(cluster, rng.randint(3, 90)) + f" {prose(99, 40)}" * rng.randint(0, 1)
        ]
        for _ in range(rng.randint(0, 14)):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)
            )
        texts += variants
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(2, 50, 7)])
def test_groups_match_brute_force(spark, similarity, monkeypatch):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 50_000)
    boundary_texts = ["a b c d e f g", "A b c d e f g h", "É b", "é b", "é  B\n"]
    texts = [
        *generate_near_duplicates(similarity.width),
        *odd_texts(),
        *boundary_texts,
        prose(0, 199_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "size set_id component_id fingerprint"
    )
    expected, _ = brute_force_jaccard(texts, similarity)
    assert (
        sorted(collect_tuples(jaccard.find_near_duplicate_groups(docs, similarity)))
        == expected
    )


def test_groups_match_brute_force_with_broadcast_disabled(cramped):
    texts = [*generate_near_duplicates(1)[:70], *["one text in many copies"] * 90]
    expected, _ = brute_force_jaccard(texts, SimilarityConfig())
    assert (
        sorted(
            collect_tuples(
                jaccard.find_near_duplicate_groups(documents(cramped, texts))
            )
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [*generate_near_duplicates(7), None, None]
    _, edges = brute_force_jaccard(texts, SimilarityConfig())
    members, pairs = jaccard.find_similar_pairs(documents(spark, texts))

    set_ids = dict(members.select("doc_id", "set_id").collect())
    expected_pairs = {
        (*sorted((set_ids[a], set_ids[b])), score)
        for (a, b), score in edges.items()
        if score < 1
    }
    assert_same_rows(collect_tuples(pairs), list(expected_pairs))
    degrees = {key: sum(key in edge for edge in edges) for key in range(len(texts))}
    assert dict(members.select("doc_id", "n_links").collect()) == degrees


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    matches = set()
    original_verified = jaccard._PrefixJoin.verified

    def spy_verified(join, pairs):
        candidate_counts.append(pairs.count())
        matches.update(
            row.matches for row in join._prefixes.select("matches").distinct().collect()
        )
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verified", spy_verified)
    near_duplicates = [apply_random_edits(prose(0, 200), 2, rng) for _ in range(300)]
    short_pair = [prose(1, 7), prose(1, 8)]
    groups = jaccard.find_near_duplicate_groups(
        documents(spark, near_duplicates + short_pair)
    )
    assert dict(groups.groupBy("component_id").count().collect()) == {0: 300, 300: 2}
    assert sum(candidate_counts) <= 2 * len(near_duplicates) and len(matches) > 1


def test_common_passage_counts_as_shared_across_slices(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SLICE_SIZE", 1000)
    texts = [f"{prose(0, 30)} own{key}" for key in range(200)]
    counts = shingles.count_unshared_shingles(
        documents(spark, texts), 5, total_shingles=5400
    )
    assert dict(counts.collect()) == dict.fromkeys(range(200), 1)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text, other_text = prose(0, 80), prose(1, 30)
    rows = [
        (None, other_text),
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (2, f"{long_text} end"),
        (3, other_text),
        (4, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "place _salt"
    )
    assert sorted(collect_tuples(jaccard.drop_near_duplicates(docs))) == [
        (key, text, "junk", "junk")
        for key, text in [(1, long_text), (3, other_text), (4, None)]
    ]


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_groups_match_reference_sql(spark, sample_dir):
    groups = queries.near_duplicate_components(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
