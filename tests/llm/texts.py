"""Synthetic texts and reference tokenizers for tests."""

import base64
import random
import re
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from pricelake.llm.byte_bpe import SPLIT_PATTERN
from pricelake.llm.queries import BYTE_BPE_RANKS_FILE, WORD_TOKENIZER_FILE
from pricelake.llm.tokenizing import resolve_tokenizer_path

# Fragments that tokenizers and word splitters treat specially, concatenated at random in tests.
EDGE_CASE_FRAGMENTS = [
    *"a Z é é ß İ Σ ς 7 ² . , ! ' 's 're 'r 'l 'll 'VE the ing 中 文 😀 ̸ > \x00 \x1c".split(
        " "
    ),
    *(" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x85", "\xa0", " ", " ", "　", "​"),
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


def prose(seed: int, word_count: int) -> str:
    """Generate synthetic text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu va we".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(word_count)
    )


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random concatenations of `EDGE_CASE_FRAGMENTS`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(count)
    ]


@cache
def odd_texts() -> list[str | None]:
    """Return null, empty, blank, duplicate, unspaced, very long and random edge-case texts."""
    long_texts = ["a" * 5000, "中文" * 900, prose(0, 200_000)]
    return [
        None,
        "",
        " \n\t",
        "same text",
        "same text",
        *long_texts,
        *generate_edge_case_texts(150),
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a placeholder column for each space-separated name to test name collisions."""
    return df.selectExpr("*", *(f"'junk' AS `{name}`" for name in column_names.split()))


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def rank_tokenizer(name: str = BYTE_BPE_RANKS_FILE) -> tiktoken.Encoding:
    """Load a reference tiktoken encoding from a BPE rank file."""
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def word_tokenizer() -> Tokenizer:
    """Load the reference Hugging Face tokenizer whose vocabulary has end-of-word markers."""
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


def word_ids(texts: list[str | None]) -> list[list[int]]:
    """Encode each full text with `word_tokenizer` and return the token IDs."""
    non_null_texts = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in word_tokenizer().encode_batch_fast(
            non_null_texts, add_special_tokens=False
        )
    ]
