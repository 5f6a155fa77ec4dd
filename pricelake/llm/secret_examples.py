"""Synthetic training data to bootstrap the secret classifier until reviewed findings exist.

Every value is generated from hashes of a row number; none is a real credential. Each value type
is combined with each context type and labelled as a human reviewer would label it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    pmod,
    regexp_replace,
    repeat,
    sha2,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from pricelake.llm.secret_scan import DICTIONARY_WORDS, KEY_PREFIXES

CONTEXT_PREFIXES = {
    "credential": (
        'api_key = "',
        "password: ",
        'token = "',
        "export SECRET_KEY=",
        "Authorization: Bearer ",
        '"client_secret": "',
    ),
    "checksum": (
        "commit ",
        "sha256: ",
        '"integrity": "',
        "ETag: ",
        "trace_id=",
        "md5 = ",
    ),
    "prose": ("as described in ", "see also ", "and then ", "the number is ", ""),
}
CONTEXT_SUFFIXES = ('"', '",', " and so on", ".", "")
PLACEHOLDER_SUFFIXES = ('"  # example only', " (dummy value)")
PATHS = (
    "",
    "web",
    "config/production.yaml",
    ".env",
    "src/client.py",
    "news/archive.html",
)
PLACEHOLDER_PATHS = ("tests/test_login.py", "docs/examples/usage.md")


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 4000) -> DataFrame:
    """Generate deterministic findings with `value`, `before`, `after`, `path` and `is_secret`.

    Keys in a well-known format are secrets in any context. Other random strings are secrets in a
    credential context, and long mixed-case ones also in prose. Words, plain numbers and masked
    values are never secrets, nor is any value whose path and suffix both mark it as a placeholder.
    """
    value_exprs = _values()
    base_df = spark.range(num_rows, numPartitions=1).select(
        "id",
        _pick_by_hash(list(value_exprs), "kind").alias("kind"),
        _pick_by_hash(list(CONTEXT_PREFIXES), "place").alias("place"),
        _pick_by_hash(CONTEXT_SUFFIXES * 2 + PLACEHOLDER_SUFFIXES, "after").alias(
            "after"
        ),
        _pick_by_hash(PATHS + PLACEHOLDER_PATHS, "path").alias("path"),
    )
    kind, context = col("kind"), col("place")
    looks_like_secret = (
        kind.isin("known_key", "key_block")
        | (kind.isin("hex", "base64", "password", "uuid") & (context == "credential"))
        | ((kind == "base64") & (context == "prose"))
    )
    is_placeholder = col("after").isin(*PLACEHOLDER_SUFFIXES) & col("path").isin(
        *PLACEHOLDER_PATHS
    )
    prefix_exprs = {
        name: _pick_by_hash(options, "before")
        for name, options in CONTEXT_PREFIXES.items()
    }
    return base_df.select(
        _case_when(kind, value_exprs).alias("value"),
        _case_when(context, prefix_exprs).alias("before"),
        "after",
        "path",
        (looks_like_secret & ~is_placeholder).alias("is_secret"),
    )


def _values() -> dict[str, Column]:
    hex_digest = sha2(col("id").cast("string"), 512)
    alphanumeric = regexp_replace(base64(unhex(hex_digest)), r"\W", "")
    length = _pick_by_hash([20, 24, 32, 36, 40, 40, 48, 64], "length")
    words = [_pick_by_hash(DICTIONARY_WORDS, f"word {i}") for i in range(4)]

    def maybe_uppercase(value: Column) -> Column:
        return when(
            _pick_by_hash([True, False, False], "case"), upper(value)
        ).otherwise(value)

    return {
        "known_key": concat(
            _pick_by_hash(KEY_PREFIXES, "prefix"),
            maybe_uppercase(left(alphanumeric, length)),
        ),
        "key_block": concat(
            lit("-----BEGIN PRIVATE KEY-----\n"), repeat(alphanumeric, length - 19)
        ),
        "hex": maybe_uppercase(left(hex_digest, length)),
        "base64": left(alphanumeric, length),
        "password": concat(
            left(alphanumeric, _pick_by_hash(range(8, 15), "length")),
            _pick_by_hash("!#%*7", "sign"),
        ),
        "uuid": regexp_replace(
            hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "placeholder": maybe_uppercase(concat_ws("_", *words[:3])),
        "variable": concat(lit("${"), upper(concat_ws("_", *words[:2])), lit("}")),
        "identifier": concat(
            *map(initcap, words), _pick_by_hash(["", "", "V2", "64"], "suffix")
        ),
        "file": concat_ws("/", *words),
        "foreign_words": translate(
            left(hex_digest, length), "0123456789", "aeiou-lnrs"
        ),
        "number": translate(left(hex_digest, length - 4), "abcdef", "123456"),
        "mask": repeat(_pick_by_hash("xX*0", "sign"), length),
    }


def _pick_by_hash(options: Sequence, salt: str) -> Column:
    return lit(list(options))[pmod(xxhash64("id", lit(salt)), lit(len(options)))]


def _case_when(selector: Column, cases: dict[str, Column]) -> Column:
    return coalesce(*(when(selector == key, value) for key, value in cases.items()))
