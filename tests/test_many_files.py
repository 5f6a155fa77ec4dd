"""Tests for listing a large raw layer without launching one task per file."""

from pricelake.sources.files import (
    LISTING_THRESHOLD_KEY,
    LISTING_PARALLELISM_KEY,
    configure_file_listing,
)

NUM_FILES = 100


def test_file_listing_preserves_session_overrides(spark, tmp_path):
    session = spark.newSession()
    overrides = {LISTING_THRESHOLD_KEY: "32", LISTING_PARALLELISM_KEY: "7"}
    for name, value in overrides.items():
        session.conf.set(name, value)
    configure_file_listing(session, str(tmp_path))
    assert {name: session.conf.get(name) for name in overrides} == overrides
