"""Store token ids on disk as blocks of independently compressed bit or byte planes.

The high bits of token ids vary far less than the low bits, so separate planes compress better than
the raw ids. A token store directory contains two tables:

- `chunks`: one row per fixed-size block of ids (a shard's last block may be shorter), with its
  zstandard-compressed planes and the documents that overlap it. Shards cover ascending id ranges.
- `index`: one row per chunk, with its offset in the global token stream, its document id range and
  its stored size. It is written last, so its presence marks the store as complete.

Parquet is used only as a container, for Spark's commit protocol and Hadoop file system support.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricelake.llm.batches import WorkerSingleton, RaggedArray, slices, sanitize_utf8
from pricelake.llm.tokenizing import TOKEN_ID_DTYPE, PieceEncoder
from pricelake.operators.joins import lookup_join
from pricelake.operators.ordering import rank_with_running_total

# `skipped` is the number of tokens of the chunk's first document that are stored in earlier chunks.
# `doc_lengths` holds full document lengths, including tokens in other chunks.
CHUNK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int32(),
        "shard_offset": pa.int64(),
        "n_ids": pa.int64(),
        "planes": pa.list_(pa.binary()),
        "skipped": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)

# Small row groups reduce reader memory usage and the cost of fetching a single chunk.
_CHUNK_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "8",
}


def compress_planes(ids: np.ndarray, plane_bits: int, level: int = 3) -> list[bytes]:
    """Transpose 32-bit ids into 4 byte planes or 32 bit planes, lowest first, and compress each."""
    planes = (
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    )
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decompress_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """Invert `compress_planes`. A corrupt plane fails its checksum and raises an error."""
    raw_planes = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes
    ]
    if len(raw_planes) > TOKEN_ID_DTYPE.itemsize:
        bits = np.unpackbits(np.stack(raw_planes), axis=1, count=n_ids)
        raw_planes = list(np.packbits(bits, axis=0, bitorder="little"))
    return np.stack(raw_planes, axis=1).view(TOKEN_ID_DTYPE).ravel()


class TokenStore:
    """Stores a corpus as a single stream of token ids, in ascending order of document id."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self._chunks_path = f"{base_path}/chunks"
        self._index_path = f"{base_path}/index"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        block_ids: int = 1 << 16,
        plane_bits: int = 8,
        by_word: bool = True,
    ) -> None:
        """Tokenize the `text` of each `doc_id`, append `end_id`, and write the result to the store.

        The store must not already exist. Null or empty text is encoded as just `end_id`. Rows with
        a null id sort first, and rows with duplicate ids are all written, ordered by text. See
        `PieceEncoder` for `by_word`.
        """
        if plane_bits not in (1, 8) or block_ids < 1:
            raise ValueError(
                "A plane has 1 or 8 bits, and a block has at least one id."
            )
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = WorkerSingleton(self._spark, PieceEncoder, tokenizer_json, by_word)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunker = _ShardChunker(
                TaskContext.get().partitionId(), block_ids, plane_bits
            )
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    ids = encoder.get().encode(batch["text"][row_slice])
                    terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
                    chunker.add(
                        batch["doc_id"][row_slice].to_pylist(),
                        ids.lengths + 1,
                        terminated_ids,
                    )
                    yield from chunker.chunks(at_least=block_ids)
            yield from chunker.chunks(at_least=1)

        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        chunks = sorted_texts.mapInArrow(encode_shard, from_arrow_schema(CHUNK_SCHEMA))
        chunks.write.options(**_CHUNK_OPTIONS).parquet(self._chunks_path)
        self._write_index()

    def index(self) -> DataFrame:
        """Return one row per chunk: `shard`, `chunk`, `start`, `n_ids`, id range and `stored_bytes`."""
        return self._spark.read.parquet(self._index_path)

    def documents(self) -> DataFrame:
        """Return one row per document: `doc_id`, stream offset `start`, `n_tokens` and `packed_ids`.

        The ids are little-endian unsigned 32-bit integers. Only documents that span a chunk
        boundary are shuffled for reassembly.
        """
        schema = "shard INT, doc_id BIGINT, offset BIGINT, chunk INT, packed_ids BINARY"
        whole_docs = self._chunks().mapInArrow(
            lambda chunks: _decode_document_parts(chunks, whole=True), schema
        )
        partial_docs = self._chunks().mapInArrow(
            lambda chunks: _decode_document_parts(chunks, whole=False), schema
        )
        parts = sort_array(collect_list(struct("chunk", "packed_ids")))["packed_ids"]
        concatenated_ids = aggregate(
            parts, lit(b""), lambda acc, part: concat(acc, part)
        )
        reassembled_docs = partial_docs.groupBy("shard", "doc_id", "offset").agg(
            concatenated_ids.alias("packed_ids")
        )
        shard_starts = self.index().where("chunk = 0").select("shard", "start")
        documents = whole_docs.drop("chunk").unionByName(reassembled_docs)
        return lookup_join(
            documents, shard_starts, ["shard"], max_rows=shard_starts.count()
        ).select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            (length("packed_ids") / TOKEN_ID_DTYPE.itemsize)
            .cast("bigint")
            .alias("n_tokens"),
            "packed_ids",
        )

    def read_ids(self, start: int, stop: int) -> np.ndarray:
        """Read a range of the stream, such as a training window, fetching only overlapping chunks."""
        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        segments = [np.empty(0, TOKEN_ID_DTYPE)]
        for entry in sorted(
            self.index().where(overlaps).collect(), key=lambda row: row.start
        ):
            chunk_filter = (col("shard") == entry.shard) & (col("chunk") == entry.chunk)
            ids = decompress_planes(
                self._chunks().where(chunk_filter).first().planes, entry.n_ids
            )
            segments.append(ids[max(start - entry.start, 0) : stop - entry.start])
        return np.concatenate(segments)

    def _chunks(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(CHUNK_SCHEMA)).parquet(
            self._chunks_path
        )

    def _write_index(self) -> None:
        stored_bytes = aggregate(
            "planes", lit(0), lambda acc, plane: acc + length(plane)
        )
        entries = self._chunks().select(
            "shard",
            "chunk",
            "n_ids",
            array_min("doc_ids").alias("first_doc_id"),
            array_max("doc_ids").alias("last_doc_id"),
            stored_bytes.alias("stored_bytes"),
        )
        ranked_entries = rank_with_running_total(
            entries, ["shard", "chunk"], "n_ids", "end", "number"
        )
        index = ranked_entries.withColumn("start", col("end") - col("n_ids")).drop(
            "end", "number"
        )
        index.write.parquet(self._index_path)


class _ShardChunker:
    """Buffers the token ids of one task's documents and incrementally splits them into chunks."""

    def __init__(self, number: int, block_ids: int, plane_bits: int) -> None:
        self._number = number
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._written = 0
        self._ids = np.empty(0, TOKEN_ID_DTYPE)
        self._doc_ids: list[int | None] = []
        self._doc_bounds = np.zeros(1, np.int64)

    def add(
        self, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids += doc_ids
        self._doc_bounds = np.append(
            self._doc_bounds, self._doc_bounds[-1] + np.cumsum(lengths)
        )

    def chunks(self, at_least: int) -> Iterator[pa.RecordBatch]:
        while len(self._ids) >= at_least:
            block, self._ids = np.split(self._ids, [self._block_ids])
            end_offset = self._written + len(block)
            n_started_docs = np.searchsorted(self._doc_bounds, end_offset)
            n_finished_docs = np.searchsorted(self._doc_bounds, end_offset, "right") - 1
            chunk = {
                "shard": self._number,
                "chunk": self._written // self._block_ids,
                "shard_offset": self._written,
                "n_ids": len(block),
                "planes": compress_planes(block, self._plane_bits),
                "skipped": self._written - self._doc_bounds[0],
                "doc_ids": self._doc_ids[:n_started_docs],
                "doc_lengths": np.diff(self._doc_bounds[: n_started_docs + 1]),
            }
            yield pa.RecordBatch.from_pylist([chunk], CHUNK_SCHEMA)
            self._written = end_offset
            self._doc_ids, self._doc_bounds = (
                self._doc_ids[n_finished_docs:],
                self._doc_bounds[n_finished_docs:],
            )


def _decode_document_parts(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete documents if `whole` is true, otherwise its partial documents."""
    for batch in batches:
        for row_index in range(len(batch)):
            (chunk,) = batch.slice(row_index, 1).to_pylist()
            bounds = np.cumsum([0, *chunk["doc_lengths"]]) - chunk["skipped"]
            ids = decompress_planes(chunk["planes"], chunk["n_ids"])
            parts = RaggedArray(ids, bounds.clip(0, len(ids)))
            n_docs = len(chunk["doc_ids"])
            columns = {
                "shard": np.full(n_docs, chunk["shard"], np.int32),
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "offset": chunk["shard_offset"] + bounds[:-1],
                "chunk": np.full(n_docs, chunk["chunk"], np.int32),
                "packed_ids": parts.to_binary(),
            }
            yield pa.record_batch(columns).filter(
                (parts.lengths == chunk["doc_lengths"]) == whole
            )
