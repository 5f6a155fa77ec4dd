"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The vocabulary is a ranks file with one base64 token and its rank per line. It is converted to a
`tokenizers` model, which maps every byte to a printable character. Decoding applies the inverse
mapping. Encoding and decoding each run in a single pass without a shuffle.
"""

import base64
import json
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    sanitize_utf8,
    with_arrow_columns,
)
from pricelake.llm.tokenizing import PieceEncoder

# Pre-tokenization pattern used to build the ranks files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Kept small: encoding usually runs late in a job, when executor heaps leave little free memory.
CACHE_BYTES = 32 << 20

OUTPUT_TYPES = {
    "token_ids": "ARRAY<INT>",
    "token_starts": "ARRAY<INT>",
    "token_ends": "ARRAY<INT>",
    "packed_ids": "BINARY",
    "decoded_bytes": "BINARY",
}


def encode(
    docs: DataFrame,
    ranks_file: str,
    outputs: Sequence[str] = ("token_ids", "token_starts", "token_ends"),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize `text_col`, adding `n_tokens` and the requested `outputs` columns.

    - `token_ids`: the token ids. Special token strings are encoded as ordinary text.
    - `token_starts`, `token_ends`: each token's zero-based, end-exclusive span in code points. A
      character whose bytes are split across several tokens is included in each of their spans.
    - `packed_ids`: the ids as little-endian unsigned 32-bit integers.
    - `decoded_bytes`: the decoded ids, for a round-trip check in the same pass.

    Null or empty text produces no tokens. Duplicate rows are encoded identically.
    """
    codec = WorkerSingleton(docs.sparkSession, _Codec, tokenizer_definition(ranks_file))

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        ids = codec.get().encoder.encode(texts)
        columns = {
            "n_tokens": ids.lengths,
            "token_ids": RaggedArray(ids.values.view(np.int32), ids.bounds).to_lists(),
            "packed_ids": ids.to_binary(),
        }
        if "token_starts" in outputs or "token_ends" in outputs:
            columns["token_starts"], columns["token_ends"] = codec.get().spans(
                texts, ids
            )
        if "decoded_bytes" in outputs:
            columns["decoded_bytes"] = codec.get().decode(ids)
        return columns

    column_types = {"n_tokens": "BIGINT"} | {
        name: OUTPUT_TYPES[name] for name in outputs
    }
    return with_arrow_columns(docs, sanitize_utf8(text_col), encode_batch, column_types)


def decode(df: DataFrame, ranks_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode a column of token id arrays, adding `decoded_bytes` and `decoded_text`.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
    restored. If the ids start or end mid-character, the bytes are exact and the text contains
    U+FFFD. A null or unknown id also decodes to U+FFFD; a null array is treated as empty.
    """
    codec = WorkerSingleton(df.sparkSession, _Codec, tokenizer_definition(ranks_file))

    def decode_batch(id_lists: pa.Array) -> dict[str, pa.Array]:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(), lengths
        )
        return {"decoded_bytes": codec.get().decode(ids)}

    decoded = with_arrow_columns(
        df, col(ids_col), decode_batch, {"decoded_bytes": "BINARY"}
    )
    return decoded.withColumn(
        "decoded_text", sanitize_utf8(col("decoded_bytes").cast("string"))
    )


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    fallbacks = map(chr, range(0x100, 0x200))
    characters = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in characters
    ]


@cache
def tokenizer_definition(ranks_file: str) -> str:
    """Build the JSON for a tokenizer that merges adjacent tokens in order of the result's rank."""
    byte_to_char = bytes_to_unicode()
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in lines
    }
    merges = [
        f"{token[:i]} {token[i:]}"
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    split_config = {
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Isolated",
        "invert": False,
    }
    byte_level_config = {
        "add_prefix_space": False,
        "trim_offsets": False,
        "use_regex": False,
    }
    steps = [
        {"type": "Split", **split_config},
        {"type": "ByteLevel", **byte_level_config},
    ]
    return json.dumps(
        {
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps},
            "model": {
                "type": "BPE",
                "vocab": ranks,
                "merges": merges,
                "ignore_merges": True,
            },
        }
    )


class _Codec:
    """Per-worker tokenizer with a lookup table from token id to bytes."""

    def __init__(self, definition: str) -> None:
        self.encoder = PieceEncoder(definition, memo_bytes=CACHE_BYTES)
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
        vocabulary = self.encoder.tokenizer.get_vocab()
        self._unknown = max(vocabulary.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        self._tokens = RaggedArray.of_bytes(pa.array(token_bytes))

    def decode(self, ids: RaggedArray) -> pa.Array:
        is_known = (ids.values >= 0) & (ids.values < self._unknown)
        token_bytes = self._tokens.take(np.where(is_known, ids.values, self._unknown))
        return token_bytes.merged(ids.bounds).to_binary()

    def spans(self, texts: pa.Array, ids: RaggedArray) -> tuple[pa.Array, pa.Array]:
        """Return the start and end offsets of each token, in code points.

        Tokens cover the bytes with no gaps or overlaps, so counting UTF-8 lead bytes is enough.
        """
        text_bytes = RaggedArray.of_bytes(texts)
        char_counts = np.zeros(len(text_bytes.values) + 1, np.int32)
        np.cumsum((text_bytes.values & 0xC0) != 0x80, out=char_counts[1:])
        lengths = self._tokens.lengths[ids.values]
        byte_ends = np.cumsum(lengths)
        text_offsets = np.repeat(char_counts[text_bytes.bounds[:-1]], ids.lengths)
        starts = char_counts[byte_ends - lengths + 1] - 1 - text_offsets
        ends = char_counts[byte_ends] - text_offsets
        return (
            RaggedArray(starts, ids.bounds).to_lists(),
            RaggedArray(ends, ids.bounds).to_lists(),
        )
