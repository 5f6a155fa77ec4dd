"""Test the toxicity model on held-out texts. The insults are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pricelake.llm import queries, toxicity
from tests.comparison import query_rows, collect_tuples
from tests.llm.texts import documents, odd_texts, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
SMALL_TRAINING_CONFIG = toxicity.TrainingConfig(buckets=1 << 16)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        prose(doc_id, 30) + f" {INSULTS[doc_id % 3]}" * (doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (0, 0), (9999, 1)]
    docs_df = with_conflicting_columns(documents(spark, texts), "toxic posicao")
    return toxicity.train(
        docs_df.union(docs_df),
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    suffixes = ["BLOCKHEADS!", "nincompooop", "sc0undrel", "", "harmless"]
    scored_df = model.score(
        documents(spark, [f"{prose(1000, 20)} {suffix}" for suffix in suffixes])
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1, 0, 0]


def test_edge_case_texts_get_valid_probabilities(spark, model):
    docs_df = with_conflicting_columns(documents(spark, odd_texts()), "score predicted")
    scores = [row.score for row in model.score(docs_df).orderBy("doc_id").collect()]
    assert all(0 <= score < 0.5 for score in scores[:5]) and all(
        0 <= s <= 1 for s in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_fall_back_to_class_prior(spark, labels, score):
    docs_df = documents(spark, [None, ""])
    trained_model = toxicity.train(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), SMALL_TRAINING_CONFIG
    )
    assert trained_model.score(
        documents(spark, ["any text"])
    ).first().score == pytest.approx(score)


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = sorted(collect_tuples(queries.toxicity_scores(spark, sample_dir)))
    true_labels = dict(query_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    held_out_results = [
        (true_labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in true_labels
    ]
    for label, min_recall in [(0, 0.95), (1, 0.8)]:
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out_results
                    if actual == label
                ]
            )
            >= min_recall
        )

    is_held_out = col("doc_id").isin([row[0] for row in scored_rows if row[1]])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_documents(spark, sample_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored_rows = sorted(
        collect_tuples(queries.toxicity_scores(spark, str(tmp_path)))
    )
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows], abs=1e-4
    )
