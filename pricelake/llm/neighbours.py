"""Cosine nearest-neighbour search using RaBitQ binary quantization (Gao and Long, 2024).

Each unit vector is centred on its block's centroid, randomly rotated, and quantized to one sign
bit per coordinate. These bits and three scalars per vector give an unbiased estimate of any inner
product and an error bound. A vector is scored exactly only if its estimate plus that bound reaches
the lowest score among the neighbours already found.

Vectors and queries are hash-partitioned into blocks by id, so duplicate vectors cause no skew.
Each task searches one index block for one batch of queries and returns `k` rows per query.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from pricelake.operators.joins import lookup_join
from pricelake.operators.ordering import top_n_per_key
from pricelake.runtime import checkpoint

# Target number of elements per block of vectors or queries, and per working array in a task.
BLOCK_VALUES = 1 << 20
_WORK_VALUES = 1 << 20

_BLOCK_SCHEMA = (
    "dimension INT, block BIGINT, vec_ids BINARY, centre BINARY, codes BINARY, scales BINARY, "
    "errors BINARY, centre_products BINARY, vectors BINARY"
)


class QuantizedIndex(NamedTuple):
    """Quantized vector `blocks`, storable as a regular table, and their rotation parameters."""

    blocks: DataFrame
    min_bits: int
    seed: int

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = 2.5,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the `k` nearest neighbours of each query.

        The result has `query_id`, `rank` (1-based), `vec_id` and the exact cosine `score`. Queries
        use the same schema and validation as `build_index`. A query never matches its own id or a
        vector of another dimension. Ties are broken by the smaller `vec_id`. `confidence` is the
        width of the error bound in standard deviations; higher values improve recall but require
        more exact comparisons.
        """
        if k < 1:
            raise ValueError("k must be 1 or more.")
        min_bits, seed = self.min_bits, self.seed

        def search_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
            searcher = _BlockSearch(block.to_pylist()[0], min_bits, seed)
            return searcher.nearest(
                query_batch["vec_id"].to_numpy(),
                _to_scaled_matrix(query_batch),
                k,
                confidence,
            )

        query_df = _assign_blocks(queries, block_values).withColumnRenamed(
            "block", "batch"
        )
        query_df = query_df.groupBy("vec_id", "dimension", "batch").agg(
            F.min("vector").alias("vector")
        )
        query_df = checkpoint(query_df)
        group_keys = ["dimension", "block", "batch"]
        candidates = (
            _replicate_per_block(self.blocks, query_df, "batch")
            .groupBy(*group_keys)
            .cogroup(
                _replicate_per_block(query_df, self.blocks, "block").groupBy(
                    *group_keys
                )
            )
            .applyInArrow(search_block, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        )
        nearest = top_n_per_key(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    min_bits: int = 128,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> QuantizedIndex:
    """Quantize each `vec_id`'s `embedding` to one bit per coordinate, using at least `min_bits`.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Vectors with the same id and dimension are deduplicated, keeping the
    lexicographically smallest. Other columns are ignored.
    """

    def quantize_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        matrix = _to_scaled_matrix(rows)
        order = (
            np.lexsort([*matrix.T[::-1], ids])
            if len(set(ids)) < len(ids)
            else ids.argsort()
        )
        ids, first_indices = np.unique(ids[order], return_index=True)
        matrix = matrix[order[first_indices]]

        unit_vectors = _l2_normalize(matrix)
        centroid = unit_vectors.mean(axis=0)
        rotated = (unit_vectors - centroid) @ _rotation(len(centroid), min_bits, seed)
        num_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        scales = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        errors = np.sqrt(
            np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
        )
        arrays = {
            "vec_ids": ids,
            "centre": centroid,
            "codes": np.packbits(rotated > 0, axis=1),
            "scales": scales.astype(np.float32),
            "errors": errors.astype(np.float32),
            "centre_products": unit_vectors @ centroid,
            "vectors": _downcast_if_lossless(matrix),
        }
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table({"dimension": [key[0]], "block": [key[1]], **serialized})

    grouped = _assign_blocks(vectors, block_values).groupBy("dimension", "block")
    return QuantizedIndex(
        checkpoint(grouped.applyInArrow(quantize_block, _BLOCK_SCHEMA)), min_bits, seed
    )


class _BlockSearch:
    """Deserializes and searches one index block within a task."""

    def __init__(self, block: dict, min_bits: int, seed: int) -> None:
        self._ids = np.frombuffer(block["vec_ids"], np.int64)
        self._centre = np.frombuffer(block["centre"])
        itemsize = len(block["vectors"]) // (len(self._ids) * block["dimension"])
        flat_vectors = np.frombuffer(block["vectors"], f"f{itemsize}")
        self._vectors = flat_vectors.astype(float).reshape(len(self._ids), -1)
        self._errors = np.frombuffer(block["errors"], np.float32)
        self._rotation = _rotation(block["dimension"], min_bits, seed)
        codes = np.frombuffer(block["codes"], np.uint8).reshape(len(self._ids), -1)
        scales = np.frombuffer(block["scales"], np.float32)[:, None]
        self._scaled_signs = np.where(np.unpackbits(codes, axis=1), scales, -scales)
        self._centre_products = np.frombuffer(block["centre_products"])

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> pa.Table:
        chunk_size = max(1, _WORK_VALUES // len(self._ids))
        return pa.concat_tables(
            self._nearest(
                ids[i : i + chunk_size], queries[i : i + chunk_size], k, confidence
            )
            for i in range(0, len(ids), chunk_size)
        )

    def _nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> pa.Table:
        # With centroid c, x = c + r and q = c + s, x.q = x.c + c.s + r.s. The codes estimate r.s.
        residuals = _l2_normalize(queries) - self._centre
        estimates = (residuals @ self._rotation).astype(
            np.float32
        ) @ self._scaled_signs.T
        estimates += self._centre_products + (residuals @ self._centre)[:, None]
        error_bounds = (
            confidence * np.outer(np.linalg.norm(residuals, axis=1), self._errors)
            + 1e-5
        )

        # Score the top estimates exactly to get a pruning threshold; k + 1 allows for a self-match.
        threshold = np.full(len(ids), -np.inf)
        if len(self._ids) > (num_probes := 4 * (k + 1)):
            probe_idx = np.argpartition(estimates, -num_probes, axis=1)[:, -num_probes:]
            probe_scores = self._cosines(
                queries, np.repeat(np.arange(len(ids)), num_probes), probe_idx.ravel()
            )
            threshold = np.sort(probe_scores.reshape(-1, num_probes), axis=1)[
                :, -(k + 1)
            ]

        query_idx, vector_idx = np.nonzero(
            (estimates + error_bounds >= threshold[:, None])
            & (ids[:, None] != self._ids)
        )
        scores = self._cosines(queries, query_idx, vector_idx)
        order = np.lexsort([vector_idx, -scores, query_idx])
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return pa.table(
            {
                "query_id": ids[query_idx[top_k]],
                "vec_id": self._ids[vector_idx[top_k]],
                "score": scores[top_k],
            }
        )

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute cosines pair by pair, so that identical vectors tie exactly across blocks."""
        scores = np.empty(len(vector_idx))
        chunk_size = max(1, _WORK_VALUES // queries.shape[1])
        for i in range(0, len(vector_idx), chunk_size):
            a = queries[query_idx[i : i + chunk_size]]
            b = self._vectors[vector_idx[i : i + chunk_size]]
            norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
            scores[i : i + chunk_size] = (a * b).sum(axis=1) / norms
        return scores


def _assign_blocks(vectors: DataFrame, block_values: int) -> DataFrame:
    """Hash valid rows into blocks, returning `vec_id`, `vector`, `dimension` and `block`."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    valid_df = vectors.where(
        col("vec_id").isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    ).select(
        col("vec_id").cast("bigint"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )
    # Count at least 64 values per vector, since even a short vector needs space for its code.
    num_blocks = ceil(count("*") * greatest("dimension", lit(64)) / block_values)
    block_counts = checkpoint(
        valid_df.groupBy("dimension").agg(num_blocks.alias("blocks"))
    )
    joined = lookup_join(
        valid_df, block_counts, ["dimension"], max_rows=block_counts.count()
    )
    return joined.withColumn("block", pmod(xxhash64("vec_id"), "blocks")).drop("blocks")


def _replicate_per_block(
    df: DataFrame, other_df: DataFrame, block_col: str
) -> DataFrame:
    """Replicate each row for every distinct `block_col` that `other_df` has in its dimension."""
    block_ids = checkpoint(
        other_df.groupBy("dimension").agg(collect_set(block_col).alias(block_col))
    )
    joined = lookup_join(df, block_ids, ["dimension"], max_rows=block_ids.count())
    return joined.withColumn(block_col, explode(block_col))


def _rotation(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random angle-preserving matrix whose output dimension is a multiple of 8."""
    num_bits = 8 * math.ceil(max(dimension, min_bits) / 8)
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    ).Q.T


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling by powers of two to preserve cosines and avoid overflow."""
    values = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return np.ldexp(
        values.astype(float), -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
    )


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to float32 if lossless, since the vectors are replicated for every query batch."""
    downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
