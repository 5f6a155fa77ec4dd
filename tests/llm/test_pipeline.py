"""End-to-end tests for the corpus pipeline. The documents and the secret token are synthetic."""

from collections import Counter

import corpus_pipeline
from pricelake.llm import mixing
from pricelake.llm.queries import SOURCE_WEIGHTS
from pricelake.sources.files import write_parquet
from tests.llm.texts import prose, rank_tokenizer, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
TOKEN = "9f2c71d04be86a35c1d7e90b42f6a8c3571ed09a"


def test_each_stage_transforms_data_and_preserves_columns(spark, tmp_path):
    texts = {doc_id: prose(doc_id, 100) for doc_id in range(11)}
    texts |= {
        11: f'{prose(11, 97)} token = "{TOKEN}"',
        12: texts[0],
        13: f"{texts[1]} more",
    }
    texts |= {14: None, 15: "", 16: "buy now " * 50, None: prose(17, 100)}
    rows = [
        (doc_id, text, None, None if doc_id == 11 else "web", -1)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:1], SCHEMA), "kept row redacted copies"
    )
    input_dtypes, id_counts = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_parquet(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    assert id_counts["quality_rules"] == Counter([*range(14), 0, None])
    assert (
        id_counts["near_duplicates"] == id_counts["secret_scan"] == Counter(range(12))
    )
    assert id_counts["source_mix"] == id_counts["byte_bpe"]
    assert (id_counts["source_mix"][11], id_counts["source_mix"].total()) == (3, 12)
    row = docs_df.where("doc_id = 11").first()
    redacted = texts[11].replace(TOKEN, "[SECRET]")
    assert (rank_tokenizer().decode(row.token_ids), row.n_chars) == (
        redacted,
        len(redacted),
    )
    assert row.kept == row.row == row.redacted == row.copies == "junk"


def test_mix_order_is_preserved_in_tokenized_output(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, prose(doc_id, 20), None, "aaaabc"[doc_id % 6], -1)
        for doc_id in range(60)
    ]
    docs_df = write_parquet(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path / "documents.parquet")
    )
    schedule_df = mixing.plan_mix(docs_df, SOURCE_WEIGHTS).schedule
    expected_order = sorted(schedule_df.select("position", "doc_id").collect())
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in expected_order
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        sorted(tokens_df.select("mix_position", "doc_id").collect()) == expected_order
    )
    assert [row.position for row in expected_order] == list(range(1, 61))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
