"""Test the secret scanner and its random forest classifier. All credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col, lit

from pricelake.llm import queries, secret_scan
from pricelake.llm.forest import RandomForest, train_forest
from pricelake.llm.secret_examples import generate_synthetic_findings
from tests.llm.texts import (
    documents,
    odd_texts,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7Zr2Lk9Xw4Tb8Nm1Vc6Hd3Jf5Gs0PyAeRuI"
PRIVATE_KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN}\n-----END RSA PRIVATE KEY-----"


@pytest.fixture(scope="module")
def forest(spark) -> RandomForest:
    return secret_scan.train_secret_classifier(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_benign_lookalikes(spark, forest):
    secrets = [
        ('token = "{}" and more', HEX_TOKEN),
        ('TOKEN = "{}"!!', HEX_TOKEN.upper()),
        ("use {} to log in", f"ghp_{ALPHANUMERIC_TOKEN}"),
        ("é😀 {}", f"AKIA{ALPHANUMERIC_TOKEN[:16].upper()}"),
        ("password: {}\nuser: ana", "x7Rq2mK9v!"),
        ("API_KEY={}", ALPHANUMERIC_TOKEN),
        ("before\n{}\nafter", PRIVATE_KEY_BLOCK),
    ]
    benign_texts = [
        f"fixed in commit {HEX_TOKEN}.",
        'api_key = "your_api_key_here"',
        "password: ${SERVICE_PASSWORD}",
        'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "new AbstractSessionManagerFactory()",
        "order 4000123412341234 is in /usr/local/share/application",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    texts = [template.format(value) for template, value in secrets] + benign_texts
    scanned_df = secret_scan.scan_secrets(documents(spark, texts), forest)
    expected = [template.format("[SECRET]") for template, _ in secrets] + benign_texts
    assert [row.redacted for row in scanned_df.collect()] == expected
    assert [len(row.findings) for row in scanned_df.collect()] == [1] * 12 + [2, 0]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))


def test_identical_values_are_classified_by_context(spark, forest):
    text = f'sha256: {HEX_TOKEN}\n{prose(0, 50_000)}\nsecret = "{HEX_TOKEN}"'
    row = secret_scan.scan_secrets(documents(spark, [text]), forest, mark="$1").first()
    assert (row.n_secrets, row.redacted) == (1, text.replace(f'"{HEX_TOKEN}"', '"$1"'))


def test_values_assigned_to_long_variable_names_are_redacted(spark, forest):
    # These credentials are synthetic test data.
    templates = [
        'GITHUB_ACCESS_TOKEN = "{}"',
        "TWILIO_AUTH_TOKEN={}",
        "POSTGRES_PASSWORD={}",
        "POSTGRES_PASSWORD= {}",
        '"oauth_client_secret": "{}",',
        "MYSQL_ROOT_PASSWORD={0} TWILIO_AUTH_TOKEN={0}",
    ]
    values = [
        HEX_TOKEN,
        HEX_TOKEN[:32],
        "x7Rq2mK9v!",
        "3f9c2a71-d04b-4e86-a35c-1d7e90b42f6a",
    ]
    texts = [template.format(value) for template in templates for value in values]
    scanned_rows = secret_scan.scan_secrets(documents(spark, texts), forest).collect()
    expected = [template.format("[SECRET]") for template in templates for _ in values]
    assert [row.redacted for row in scanned_rows] == expected


def test_context_matches_source_text_including_adjacent_candidates(spark, forest):
    values = [f"{i:02}{HEX_TOKEN[: 14 + i]}" for i in range(40)]
    text = "é😀 " + "".join(
        value + " é😀\n"[: 1 + i % 4] for i, value in enumerate(values)
    )
    findings = (
        secret_scan.scan_secrets(documents(spark, [text]), forest).first().findings
    )
    assert [(finding.before, finding.value, finding.after) for finding in findings] == [
        (before[-32:], value, after[:32])
        for before, value, after in map(text.partition, values)
    ]


def test_padded_and_short_passwords_are_redacted(spark, forest):
    # These credentials are synthetic test data.
    templates = [
        "password: {}",
        "password     = {}",
        "password\t=\t{}\nuser\t=\tana",
        '"pwd":        "{}",',
        f"POSTGRES_PASSWORD{' ' * 500}={' ' * 500}{{}}",
        "POSTGRES_PASSWORD=\t{}",
        "passwd => '{}'",
    ]
    values = ["x7Rq2mK9v!", "x7Rq2m!", "k9Z#"]
    texts = [template.format(value) for template in templates for value in values]
    scanned_rows = secret_scan.scan_secrets(documents(spark, texts), forest).collect()
    expected = [template.format("[SECRET]") for template in templates for _ in values]
    assert [row.redacted for row in scanned_rows] == expected


def test_short_benign_values_are_classified_but_not_redacted(spark, forest):
    texts = [
        "password = None",
        "secret:\ttrue",
        "key = 3",
        "pwd: ****",
        "the key: practice daily",
    ]
    scanned_rows = secret_scan.scan_secrets(documents(spark, texts), forest).collect()
    assert [(row.redacted, len(row.findings)) for row in scanned_rows] == [
        (text, 1) for text in texts
    ]


def test_assignment_match_does_not_mask_key_block_or_next_assignment(spark, forest):
    texts = [f'private_key    = "{PRIVATE_KEY_BLOCK}"', "key: password: x7Rq2m!"]
    scanned_rows = secret_scan.scan_secrets(documents(spark, texts), forest).collect()
    values = [[finding.value for finding in row.findings] for row in scanned_rows]
    assert values == [[PRIVATE_KEY_BLOCK], ["password:", "x7Rq2m!"]]


def test_classifier_is_accurate_on_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, 6000).subtract(
        generate_synthetic_findings(spark)
    )
    features = secret_scan.features(*map(col, ("value", "before", "after", "path")))
    prediction = (
        forest.probability(
            array(*(feature.cast("double") for feature in features.values()))
        )
        >= 0.5
    )
    accuracy_df = held_out_df.groupBy("is_secret").agg(
        avg((prediction == col("is_secret")).cast("int"))
    )
    assert [accuracy >= 0.95 for _, accuracy in accuracy_df.collect()] == [True, True]


def test_edge_case_texts_are_unchanged(either_session, forest):
    docs_df = with_conflicting_columns(
        documents(either_session, odd_texts()), "findings redacted fields"
    )
    scanned_rows = secret_scan.scan_secrets(docs_df, forest, path=lit(None)).collect()
    assert [(row.redacted, row.n_secrets) for row in scanned_rows] == [
        (text, 0) for text in odd_texts()
    ]
    assert (
        secret_scan.scan_secrets(documents(either_session, []), forest).collect() == []
    )


def test_untrained_classifier_treats_every_candidate_as_secret(spark):
    untrained_forest = secret_scan.train_secret_classifier(
        generate_synthetic_findings(spark, 0)
    )
    row = secret_scan.scan_secrets(
        documents(spark, [f"commit {HEX_TOKEN}"]), untrained_forest
    ).first()
    assert (row.findings[0].probability, row.redacted) == (0.5, "commit [SECRET]")


def test_forest_learns_feature_interaction_regardless_of_partitioning(spark):
    features = np.random.default_rng(0).random((1500, 4))
    rows = [
        (example_id, row, row[0] > 0.3 and row[1] < 0.6)
        for example_id, row in enumerate(features.tolist())
    ]
    rows += [(-1, [None] * 4, False), (-2, [0.5] * 4, None)]
    examples_df = spark.createDataFrame(
        rows, "example_id INT, features ARRAY<DOUBLE>, label BOOLEAN"
    )
    train_df = examples_df.where("example_id < 1000")
    model, repartitioned_model = (
        train_forest(df, 9, depth=4) for df in (train_df, train_df.repartition(3))
    )
    is_correct = (model.probability(col("features")) >= 0.5) == col("label")
    assert (
        model == repartitioned_model
        and examples_df.where("example_id >= 1000").where(is_correct).count() >= 475
    )


def test_redacts_only_secret_tokens_in_sample_data(spark, sample_dir):
    originals = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    redacted = dict(
        queries.redacted_secrets(spark, sample_dir)
        .select("doc_id", "redacted")
        .collect()
    )
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    assert redacted == {
        doc_id: text and token_pattern.sub("[SECRET]", text)
        for doc_id, text in originals.items()
    }
    assert redacted != originals
