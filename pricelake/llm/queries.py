"""Queries that run each operator with production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic) and `embeddings`
(vec_id, embedding). Vocabularies are loaded from TOKENIZER_DIR. Large outputs are reported as
digests so that two runs or two implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from pricelake.llm import (
    byte_bpe,
    chat,
    jaccard,
    mixing,
    quality,
    secret_scan,
    toxicity,
)
from pricelake.llm.neighbours import build_index
from pricelake.llm.secret_examples import generate_synthetic_findings
from pricelake.llm.token_counts import count_tokens
from pricelake.llm.token_files import TokenStore
from pricelake.llm.tokenizing import resolve_tokenizer_path
from pricelake.runtime import new_scratch_path
from pricelake.settings import get_max_group_rows

BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])
NUM_FOLDS = 5
QUERY_ID_STRIDE = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small corpus that has too few files to use all cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cores = spark.sparkContext.defaultParallelism
    if 2 * len(docs.inputFiles()) < cores and docs.count() <= get_max_group_rows(spark):
        return docs.repartition(cores, "doc_id")
    return docs


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning digests of its token ids and decoded bytes.

    `covered_chars` is the end offset of the last token, which equals the length of the text.
    """
    outputs = ["packed_ids", "decoded_bytes", "token_ends"]
    encoded = byte_bpe.encode(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE),
        outputs,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        expr("bigint(coalesce(try_element_at(token_ends, -1), 0)) AS covered_chars"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it fails either base rule, and whether it is kept."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir), report=report)
    metrics = {name: col(name) for name in report}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(
        metrics
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% `held_out` split."""
    docs = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = toxicity.train(
        docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard.find_near_duplicate_groups(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return build_index(vectors).search(
        vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0), k=5
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a scratch directory, then read back and checksum each document."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    mix = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, and its text with secrets redacted."""
    classifier = secret_scan.train_secret_classifier(generate_synthetic_findings(spark))
    scanned = secret_scan.scan_secrets(
        read_documents(spark, data_dir), classifier, path="source"
    )
    return scanned.select(
        "doc_id",
        size("findings").cast("bigint").alias("n_candidates"),
        "n_secrets",
        array_max("findings.probability").alias("highest_probability"),
        "redacted",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Parse the output of `chat.format_trees` and return digests of its turns and masked text."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    formatted = col("formatted")
    parsed = conversations.select(
        col("tree_id").alias("conv_id"),
        chat.parse_turns(formatted).alias("turns"),
        array_join(chat.extract_masked_texts(formatted, col("loss_mask")), "").alias(
            "loss"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
