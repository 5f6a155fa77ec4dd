"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet to the shared directory and read back, so no stage depends on the executors of
an earlier one. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from pricelake.llm import byte_bpe, jaccard, mixing, quality, secret_scan
from pricelake.llm.queries import BYTE_BPE_RANKS_FILE, SOURCE_WEIGHTS, read_documents
from pricelake.llm.secret_examples import generate_synthetic_findings
from pricelake.llm.tokenizing import resolve_tokenizer_path
from pricelake.operators.joins import unique_column_name
from pricelake.runtime import get_shared_dir
from pricelake.sources.files import ScratchDirectory, write_parquet

# A row's position in the training order. Spark doesn't read files in the order it wrote them.
POSITION_COLUMN = "mix_position"


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    row_col = unique_column_name("row", docs)
    evaluated = quality.evaluate_quality(
        docs.select("text", struct("*").alias(row_col))
    )
    return evaluated.where("kept").select(f"{row_col}.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Rows without an id are dropped."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` to match. No rows are dropped."""
    row_col = unique_column_name("row", docs)
    classifier = secret_scan.train_secret_classifier(generate_synthetic_findings(spark))
    packed = docs.select("text", "source", struct("*").alias(row_col))
    scanned = secret_scan.scan_secrets(packed, classifier, path="source")
    n_chars = when(col("n_secrets") > 0, length("redacted")).otherwise(
        col(row_col)["n_chars"]
    )
    redacted = (
        col(row_col).withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return scanned.select(redacted.alias(row_col)).select(f"{row_col}.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to three times so that sources reach their target weights.

    Rows are interleaved in training order, and `POSITION_COLUMN` is populated if `docs` has it.
    Copies keep their `doc_id`. Documents without words or without an id are never sampled.
    """
    return (
        mixing.plan_mix(docs, SOURCE_WEIGHTS)
        .in_order(docs, POSITION_COLUMN)
        .select(*docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with `n_tokens` and `token_ids`. A null text has no tokens."""
    return byte_bpe.encode(
        docs, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE), ["token_ids"]
    ).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a data directory and return the final output.

    The `mix_position` column numbers the rows in training order, starting at 1.
    """
    docs = read_documents(spark, sf_dir).withColumn(
        POSITION_COLUMN, lit(None).cast("bigint")
    )
    previous_dir = None
    for name, stage in STAGES:
        scratch_dir = ScratchDirectory(spark, get_shared_dir(spark))
        docs = write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir.path}/{name}")
        if previous_dir:
            previous_dir.discard()
        previous_dir = scratch_dir
    return docs
