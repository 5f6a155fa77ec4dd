"""Find and redact credentials in texts.

A broad regex extracts candidates, and a random forest filters out false positives such as
checksums, identifiers and placeholders. Its features include a candidate's length, character class
transitions, dictionary word coverage, document path and surrounding words. The scan is a single
per-row expression made of built-in functions, so it needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricelake.llm.columns import let, null_to_empty, with_struct_fields
from pricelake.llm.forest import RandomForest, train_forest

# Candidate types: a private key block, a value assigned to a credential name, or a long token that
# isn't a single word.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY[A-Z ]{0,10}-----"
    r"(?:(?s:.{0,16384}?)-----END [A-Z ]{1,50}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
)
_ASSIGNED_VALUE_PATTERN = r"""[^\s"',;]++"""
_TOKEN_PATTERN = r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|[A-Z]++(?![\w+/-]))[\w+/-]++(?:={1,2}(?!\S))?"

# Suffixes that identify a credential name.
_CREDENTIAL_NAMES = "password passwd pwd secret token key".split()
_CREDENTIAL_NAME_PATTERN = f"(?i:{'|'.join(_CREDENTIAL_NAMES)})"
# The text between a credential name and its value. The name is matched with a lookbehind because it
# may itself be a candidate, whose match may already have consumed the separator.
_ASSIGNMENT_PREFIX_PATTERN = (
    rf"""(?:(?<=\w)(?=["']?[ \t]*+[=:])(?<={_CREDENTIAL_NAME_PATTERN})["']?[ \t]*+[=:](?:[=>]++(?=[ \t"']))?"""
    rf"""|\G(?<={_CREDENTIAL_NAME_PATTERN}[=:][=>]?))[ \t"']*+"""
)
# Matches an optional assignment prefix (capture group 1) followed by a candidate.
CANDIDATE_PATTERN = rf"({_ASSIGNMENT_PREFIX_PATTERN})(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN})|(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|{_TOKEN_PATTERN})"

# Prefixes of well-known key formats.
KEY_PREFIXES = """
    -----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb-
    xoxp-
""".split()

# Words commonly found in placeholders and identifiers.
DICTIONARY_WORDS = """
    abstract access account admin api application auth base bucket build cache change class client
    config connection controller data default dev dummy enter env environment example factory fake
    file get handler here home http id index insert key lib list local login main manager me my name
    new none null password path placeholder private prod production provider public put read
    redacted replace request response sample secret server service session set settings share src
    store string test the this todo token update user usr value variable version xxx your
""".split()

# Keywords that indicate a credential, a benign random string, example data and a config file path,
# respectively.
SECRET_WORDS = "auth bearer credential key passw pwd secret token".split()
BENIGN_WORDS = (
    "checksum commit digest etag hash integrity md5 revision sha trace uuid".split()
)
PLACEHOLDER_WORDS = (
    "demo dummy example fake fixture mock placeholder sample test".split()
)
CONFIG_WORDS = (
    "conf credential deploy env ini properties secret settings toml yaml yml".split()
)

# Number of characters on each side of a candidate to search for keywords.
CONTEXT_CHARS = 32


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build the classifier features from a candidate, its context and its document path."""
    length = greatest(F.length(value), lit(1))
    transition_pattern = (
        "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
    )
    uncovered = regexp_replace(
        value, _alternation_pattern(sorted(DICTIONARY_WORDS, key=len, reverse=True)), ""
    )
    normalized_before = regexp_replace(before, r"""[ \t"']+""", " ")
    line_before = substring_index(
        right(normalized_before, lit(CONTEXT_CHARS)), "\n", -1
    )
    line_after = substring_index(left(after, lit(CONTEXT_CHARS)), "\n", 1)
    return {
        "length": length,
        "transitions": regexp_count(value, lit(transition_pattern)) / length,
        "digits": regexp_count(value, lit("[0-9]")) / length,
        "dictionary_coverage": 1 - F.length(uncovered) / length,
        "key_prefix": value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        "sample_path": path.rlike(_alternation_pattern(PLACEHOLDER_WORDS)),
        "config_path": path.rlike(_alternation_pattern(CONFIG_WORDS)),
        "after_secret_word": line_before.rlike(_alternation_pattern(SECRET_WORDS)),
        "after_harmless_word": line_before.rlike(
            rf"{_alternation_pattern(BENIGN_WORDS)}\w{{0,4}}\W*$"
        ),
        "beside_sample_word": concat_ws(" ", line_before, line_after).rlike(
            rf"(?<!\p{{L}}){_alternation_pattern(PLACEHOLDER_WORDS)}(?!\p{{L}})"
        ),
    }


def train_secret_classifier(
    findings: DataFrame, max_findings: int = 100_000, seed: int = 0
) -> RandomForest:
    """Train a random forest on labelled findings: `value`, `before`, `after`, `path`, `is_secret`.

    At most `max_findings` rows are sampled, by hash. Null strings are treated as empty, and
    unlabelled findings are ignored. With no training data, every candidate scores 0.5 and is
    therefore classified as a secret at the default threshold.
    """
    input_cols = [null_to_empty(name) for name in ("value", "before", "after", "path")]
    examples = findings.where(col("is_secret").isNotNull()).select(
        xxhash64(*input_cols, "is_secret").alias("example_id"),
        _to_feature_array(features(*input_cols)).alias("features"),
        col("is_secret").cast("boolean").alias("label"),
    )
    return train_forest(examples.orderBy("example_id").limit(max_findings), seed=seed)


def scan_secrets(
    docs: DataFrame,
    forest: RandomForest,
    path: Column | str | None = None,
    threshold: float = 0.5,
    mark: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Add `findings`, `n_secrets` and `redacted` (the text with each secret replaced by `mark`).

    `findings` lists all candidates in order, as `value`, `before`, `after` and `probability`. It
    contains the unredacted credentials and, once labelled, is the input to
    `train_secret_classifier`. A secret is a finding whose probability is at least `threshold`. Null
    or empty text has no findings and is returned unchanged, a null `path` is treated as empty, and
    duplicate rows get identical results.

    A value of any length is a candidate if it is assigned with `=` or `:`, on the same line, to a
    name ending in password, passwd, pwd, secret, token or key. Any number of spaces and tabs may
    surround the separator, and the value ends at whitespace, a quote, a comma or a semicolon.
    Without such a name, a candidate is a private key block or a token of at least 16 characters.

    `before` and `after` hold `CONTEXT_CHARS` characters of text on each side. If padding pushes the
    credential name outside that window, `before` is extended to include it.
    """
    full_text = null_to_empty(text_col)
    doc_path = lit("") if path is None else null_to_empty(path)

    def score_candidate(candidate: Column) -> Column:
        feature_cols = features(
            candidate["value"], candidate["before"], candidate["after"], doc_path
        )
        return candidate.withField(
            "probability", forest.probability(_to_feature_array(feature_cols))
        )

    def build_result(findings: Column, gaps: Column) -> Column:
        def redact_finding(finding: Column, i: Column) -> Column:
            replacement = when(finding["probability"] >= threshold, mark).otherwise(
                finding["value"]
            )
            return concat(replacement, gaps[i + 1])

        redacted = concat(gaps[0], array_join(transform(findings, redact_finding), ""))
        secrets = F.filter(
            findings, lambda finding: finding["probability"] >= threshold
        )
        return struct(
            findings.alias("findings"),
            size(secrets).cast("bigint").alias("n_secrets"),
            when(col(text_col).isNotNull(), redacted).alias("redacted"),
        )

    def process_matches(matches: Column) -> Column:
        def split_text(prefixes: Column) -> Column:
            values = zip_with(
                matches,
                prefixes,
                lambda match, prefix: substr(match, F.length(prefix) + 1),
            )
            unmatched = when(
                has_matches, split(full_text, CANDIDATE_PATTERN)
            ).otherwise(array(full_text))
            gaps = zip_with(
                unmatched, prefixes, lambda gap, prefix: concat_ws("", gap, prefix)
            )
            return struct(
                values.alias("values"), gaps.alias("gaps"), prefixes.alias("leads")
            )

        def score_and_redact(parts: Column) -> Column:
            candidates = _with_context(parts["values"], parts["gaps"], parts["leads"])
            return let(
                transform(candidates, score_candidate),
                lambda scored: build_result(scored, parts["gaps"]),
            )

        has_matches = size(matches) > 0
        prefixes = when(
            has_matches, regexp_extract_all(full_text, lit(CANDIDATE_PATTERN), 1)
        )
        return let(let(prefixes.otherwise(matches), split_text), score_and_redact)

    return with_struct_fields(
        docs,
        let(regexp_extract_all(full_text, lit(CANDIDATE_PATTERN), 0), process_matches),
    )


def _with_context(values: Column, gaps: Column, prefixes: Column) -> Column:
    """Return each `value` with its `before` and `after` context, including adjacent candidates.

    Context windows are concatenated from short fragments, because taking a substring by position
    would rescan the text from the start for every candidate.
    """
    width = lit(CONTEXT_CHARS)

    def get_lookback_length(i: Column) -> Column:
        return greatest(width, F.length(prefixes[i]) + max(map(len, _CREDENTIAL_NAMES)))

    leading = transform(
        values,
        lambda _, i: right(
            concat_ws("", get(values, i - 1), gaps[i]), get_lookback_length(i)
        ),
    )
    trailing = transform(
        values, lambda _, i: left(concat_ws("", gaps[i + 1], get(values, i + 1)), width)
    )

    def build_windows(fragments: Column) -> Column:
        def add_context(value: Column, i: Column) -> Column:
            # Candidates are never empty, so N fragments are enough to fill an N-character window.
            n_leading = least(i + 1, width)
            before = array_join(
                F.slice(fragments["leading"], i + 2 - n_leading, n_leading), ""
            )
            after = array_join(F.slice(fragments["trailing"], i + 1, width), "")
            return struct(
                value.alias("value"),
                right(before, get_lookback_length(i)).alias("before"),
                left(after, width).alias("after"),
            )

        return transform(values, add_context)

    return let(
        struct(leading.alias("leading"), trailing.alias("trailing")), build_windows
    )


def _alternation_pattern(words: Sequence[str]) -> str:
    return f"(?i:{'|'.join(words)})"


def _to_feature_array(feature_cols: dict[str, Column]) -> Column:
    return array(*(feature.cast("double") for feature in feature_cols.values()))
