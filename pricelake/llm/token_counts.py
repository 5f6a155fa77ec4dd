"""Compute exact token counts without materializing tokens.

Texts are split into fixed-length chunks, mid-word if necessary. All chunks run through the
tokenizer's transducer in parallel, producing a state map per chunk: entry state to exit state and
number of tokens emitted. Map composition is associative, so a parallel prefix scan combines the
maps in a number of steps that is logarithmic in the text length.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricelake.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    sanitize_utf8,
    with_arrow_columns,
)
from pricelake.llm.transducer import START_STATE, CountingTransducer, check_supported

# Prime, so that the chunks of a periodic text quickly cover every phase of its period.
CHUNK_LENGTH = 127

# Number of trailing characters of the previous chunk used to predict a chunk's entry state.
LOOKBACK_LENGTH = 12

_STATE_BITS = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    Counts match the `tokenizers` library without added tokens, truncation or padding. A special
    token that appears literally in the text counts as one token. Null or empty text has zero bytes
    and zero tokens, and duplicate rows get identical counts. No shuffle is required.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    check_supported(tokenizer_json)
    transducer = WorkerSingleton(docs.sparkSession, CountingTransducer, tokenizer_json)

    def compute_columns(texts: pa.Array) -> dict[str, np.ndarray]:
        counts = scan_counts(transducer.get(), texts.to_pylist())
        return {"n_bytes": RaggedArray.of_bytes(texts).lengths, "n_tokens": counts}

    output_types = {"n_bytes": "BIGINT", "n_tokens": "BIGINT"}
    counts_df = with_arrow_columns(
        docs, sanitize_utf8(text_col), compute_columns, output_types
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def scan_counts(
    transducer: CountingTransducer, texts: list[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Return the token count of each text. Requires at least one text."""
    transducer.bound_memory()
    chunks = _split_into_chunks(
        [transducer.symbols(text) for text in texts], chunk_length
    )
    entries, successors, counts = _build_state_maps(transducer, chunks)

    # Pointer jumping: each step composes every map with its successor, doubling the chunks covered.
    sentinel = len(entries)
    next_indices = np.where(
        successors < 0, sentinel, np.searchsorted(entries, successors)
    )
    next_indices = np.append(next_indices, sentinel)
    counts = np.append(counts, 0)
    while (next_indices != sentinel).any():
        counts = counts + counts[next_indices]
        next_indices = next_indices[next_indices]
    return counts[
        np.searchsorted(entries, chunks.bounds[:-1] << _STATE_BITS | START_STATE)
    ]


def _split_into_chunks(texts: list[str], chunk_length: int) -> RaggedArray:
    """Split each text into rows of code points, padded with at least one space to end its last word."""
    chunk_counts = [len(text) // chunk_length + 1 for text in texts]
    padded = "".join(
        text.ljust(count * chunk_length)
        for text, count in zip(texts, chunk_counts, strict=True)
    )
    code_points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<i4")
    return RaggedArray.of_lengths(code_points.reshape(-1, chunk_length), chunk_counts)


def _build_state_maps(
    transducer: CountingTransducer, chunks: RaggedArray
) -> np.ndarray:
    """Build each chunk's state map over the possible exit states of the previous chunk.

    An entry packs a chunk index and a state into one integer. The result has three rows: the sorted
    entries, the successor of each entry (-1 at the end of a text), and the number of tokens emitted.
    """
    is_last = np.zeros(len(chunks.values), bool)
    is_last[chunks.bounds[1:] - 1] = True
    lookbacks = np.roll(chunks.values[:, -LOOKBACK_LENGTH:], 1, axis=0)
    predicted_states, _ = transducer.run(
        np.full(len(lookbacks), START_STATE), lookbacks
    )
    predicted_states[chunks.bounds[:-1]] = START_STATE

    state_maps = np.empty((3, 0), np.int64)
    entries = np.arange(len(predicted_states)) << _STATE_BITS | predicted_states
    while len(entries):
        chunk_indices, entry_states = np.divmod(entries, 1 << _STATE_BITS)
        exit_states, counts = transducer.run(entry_states, chunks.values[chunk_indices])
        successors = np.where(
            is_last[chunk_indices], -1, (chunk_indices + 1) << _STATE_BITS | exit_states
        )
        state_maps = np.hstack([state_maps, [entries, successors, counts]])
        entries = np.setdiff1d(successors[successors >= 0], state_maps[0])
    return state_maps[:, np.argsort(state_maps[0])]
