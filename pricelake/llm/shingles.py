"""Represent documents as sets of word shingles, each stored as a 64-bit hash.

ASCII letters are lowercased. A text with fewer words than the shingle width produces one shingle,
and a text with no words produces none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from pricelake.llm.batches import (
    SLICE_SIZE,
    RaggedArray,
    slices,
    split_words,
    with_arrow_columns,
)

# Target number of shingles per bucket. A task sorts one bucket at a time to find singletons.
BUCKET_SHINGLES = 2_000_000

SET_TYPES = {"size": "BIGINT", "fingerprint": "BINARY", "shingles": "ARRAY<BIGINT>"}

_PACKET_SCHEMA = "bucket BIGINT, packed_values BINARY, packed_owners BINARY"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words, word_indices = split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    padded = np.insert(
        word_hashes[word_indices.values],
        np.repeat(word_indices.bounds[1:], width - 1),
        0,
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> _HALF_HASH_BITS

    starts = word_indices.bounds[:-1] + (width - 1) * np.arange(len(texts))
    counts = np.where(
        word_indices.lengths > 0, np.maximum(word_indices.lengths - width + 1, 1), 0
    )
    shingle_sets = []
    for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
        sorted_hashes = np.sort(window_hashes[start : start + count])
        shingle_sets.append(sorted_hashes[_run_boundaries(sorted_hashes)[:-1]])
    return RaggedArray.of_lengths(
        np.concatenate(shingle_sets), [len(shingles) for shingles in shingle_sets]
    )


def with_shingle_columns(texts: DataFrame, width: int, *output_cols: str) -> DataFrame:
    """Replace `text` with any of its shingle set's `size`, 128-bit `fingerprint` and `shingles`."""

    def compute_columns(batch: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        shingle_sets = compute_shingle_sets(batch, width)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.values[a:b])
            for a, b in pairwise(shingle_sets.bounds)
        ]
        return {
            "size": shingle_sets.lengths,
            "fingerprint": pa.array(digests, pa.binary()),
            "shingles": RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.bounds
            ).to_lists(),
        }

    output_types = {name: SET_TYPES[name] for name in output_cols}
    return with_arrow_columns(texts, texts["text"], compute_columns, output_types).drop(
        "text"
    )


def count_unshared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `unshared` per `doc_id`: a lower bound on the number of shingles unique to that row.

    This is the only step that shuffles every shingle in the corpus, so values are packed into
    binary packets. The first shuffle sends the low 32 bits of each hash, bucketed by the high 32
    bits. The second sends partial counts, bucketed by document. Hash collisions can only lower a
    count. Two occurrences prove that a shingle is shared, so a task stops emitting any shingle it
    finds to be frequent, which prevents hot keys.
    """
    buckets = total_shingles // BUCKET_SHINGLES + 1

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_hashes = np.empty(0, np.uint64)
        for batch in batches:
            for row_slice in slices(batch["text"], 2 * SLICE_SIZE):
                shingle_sets = compute_shingle_sets(batch["text"][row_slice], width)
                keep_mask, frequent_hashes = _prune_frequent_values(
                    shingle_sets.values, frequent_hashes
                )
                hashes = shingle_sets.values[keep_mask]
                owner_ids = batch["doc_id"][row_slice].to_numpy()[
                    shingle_sets.owners[keep_mask]
                ]
                yield _pack_by_bucket(
                    hashes, buckets, hashes.astype(np.uint32), owner_ids
                )

    def count_singletons(packets: pa.Table) -> pa.Table:
        keys, owner_ids = _unpack_packets(packets)
        sorted_keys = np.sort(
            keys.astype(np.uint64) << _HALF_HASH_BITS
            | np.arange(len(keys), dtype=np.uint64)
        )
        is_boundary = _run_boundaries(sorted_keys >> _HALF_HASH_BITS)
        singleton_indices = sorted_keys[is_boundary[:-1] & is_boundary[1:]].astype(
            np.uint32
        )
        doc_ids, counts = np.unique(owner_ids[singleton_indices], return_counts=True)
        hashes = doc_ids.view(np.uint64) * _HASH_MULTIPLIER
        return pa.table(
            _pack_by_bucket(hashes, buckets, counts.astype(np.uint32), doc_ids)
        )

    def sum_counts(packets: pa.Table) -> pa.Table:
        counts, owner_ids = _unpack_packets(packets)
        doc_ids, doc_indices = np.unique(owner_ids, return_inverse=True)
        return pa.table(
            {
                "doc_id": doc_ids,
                "unshared": np.bincount(doc_indices, counts).astype(np.int64),
            }
        )

    return (
        texts.mapInArrow(bucket_shingles, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_singletons, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_counts, "doc_id BIGINT, unshared BIGINT")
    )


def _prune_frequent_values(
    values: np.ndarray, frequent_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values to keep and the updated `frequent_values`.

    The mask keeps at most two occurrences of each value and drops values already known to be
    frequent. A value becomes frequent when it occurs at least three times in `values`.
    """
    sort_order = np.argsort(values)
    sorted_values = values[sort_order]
    keep_mask = np.ones(len(values), bool)
    is_excess = sorted_values[2:] == sorted_values[:-2]
    is_known = np.searchsorted(frequent_values, sorted_values) < np.searchsorted(
        frequent_values, sorted_values, "right"
    )
    keep_mask[sort_order[2:][is_excess]] = keep_mask[sort_order[is_known]] = False
    return keep_mask, np.union1d(
        frequent_values, sorted_values[2:][is_excess & ~is_known[2:]]
    )


def _pack_by_bucket(
    hashes: np.ndarray, buckets: int, values: np.ndarray, owner_ids: np.ndarray
) -> pa.RecordBatch:
    """Bucket values by the high 32 bits of `hashes`. Owner ids stay in runs, which compress well."""
    bucket_ids = (hashes >> _HALF_HASH_BITS) % np.uint64(buckets)
    sorted_keys = np.sort(
        bucket_ids << _HALF_HASH_BITS | np.arange(len(bucket_ids), dtype=np.uint64)
    )
    bucket_ids = sorted_keys >> _HALF_HASH_BITS
    sort_order = sorted_keys.astype(np.uint32)
    bounds = np.flatnonzero(_run_boundaries(bucket_ids))
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]].view(np.int64),
            "packed_values": RaggedArray(values[sort_order], bounds).to_binary(),
            "packed_owners": RaggedArray(owner_ids[sort_order], bounds).to_binary(),
        }
    )


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, owner_ids = (
        RaggedArray.of_bytes(packets[name].combine_chunks()).values
        for name in ("packed_values", "packed_owners")
    )
    return values.view(np.uint32), owner_ids.view(np.int64)


def _run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, plus a trailing True sentinel."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary
