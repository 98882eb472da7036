"""Store a corpus as a single stream of token ids in compressed byte planes.

The stream contains the documents in ascending `doc_id` order and is split into chunks of a fixed number of
ids. Each chunk is transposed so that each plane holds one byte of every id, and each plane is a zstandard
frame. High bytes vary little and compress much better when separated from the low bytes. All-zero high-order
planes are omitted.

The directory contains three Parquet tables, so Spark commits the files exactly once on any storage system,
even if tasks fail:

- `chunks`: the planes and the documents that overlap each chunk. Each task writes one *shard*, a sequence
  of chunks in which only the last may be partial. A shard is identified by its first `doc_id`.
- `shards`: the start offset of each shard in the stream.
- `index`: the stream offset, document range, file and size of each chunk. It is written last, so its
  presence marks the directory as complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, struct

from tillhouse.llm.documents import select_texts
from tillhouse.llm.tasks import (
    SMALL_BATCH_CONF,
    Batches,
    map_batches,
    pack_binary,
    slice_text_batches,
)
from tillhouse.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, encoder
from tillhouse.session import scoped_settings

TOKENS_PER_CHUNK = 1 << 17
# `offset` and `doc_offsets` are token offsets within the shard; `doc_offsets` has one more entry than `doc_ids`.
CHUNK_SCHEMA = (
    "shard long, offset long, n_tokens long, n_bytes long, planes array<binary>, "
    "doc_ids array<long>, doc_offsets array<long>"
)
# Small row groups let a reader skip most of a file and bound its memory usage.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "8",
}


def encode_byte_planes(token_ids: np.ndarray) -> list[bytes]:
    """Encode token ids as compressed byte planes, least significant first."""
    n_planes = max(1, (int(token_ids.max()).bit_length() + 7) // 8)
    planes = (
        token_ids.astype(TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, TOKEN_ID_DTYPE.itemsize)
        .T[:n_planes]
    )
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def decode_byte_planes(planes: Sequence[bytes], n_tokens: int) -> np.ndarray:
    """Decode `n_tokens` ids from the output of `encode_byte_planes`. Raise an error if a plane is corrupt."""
    id_bytes = np.zeros((n_tokens, TOKEN_ID_DTYPE.itemsize), np.uint8)
    for byte_index, plane in enumerate(planes):
        id_bytes[:, byte_index] = np.frombuffer(zstandard.decompress(plane), np.uint8)
    return id_bytes.view(TOKEN_ID_DTYPE).ravel()


class _ShardBuffer:
    """Buffers one task's token ids and document boundaries until they are emitted as chunks."""

    def __init__(self, name: int):
        self.name = name
        self.offset = 0
        self.ids = np.empty(0, TOKEN_ID_DTYPE)
        self.doc_ids = np.empty(0, np.int64)
        self.doc_offsets = np.zeros(1, np.int64)

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.ids = np.concatenate([self.ids, token_ids])
        self.doc_ids = np.concatenate([self.doc_ids, doc_ids])
        self.doc_offsets = np.concatenate(
            [self.doc_offsets, self.doc_offsets[-1] + offsets[1:]]
        )

    def take_chunk(self, n_tokens: int) -> pa.RecordBatch:
        end = self.offset + n_tokens
        n_started_docs = np.searchsorted(self.doc_offsets, end)
        n_finished_docs = np.searchsorted(self.doc_offsets, end, "right") - 1
        planes = encode_byte_planes(self.ids[:n_tokens])
        chunk = {
            "shard": [self.name],
            "offset": [self.offset],
            "n_tokens": [n_tokens],
            "n_bytes": [sum(map(len, planes))],
            "planes": [planes],
            "doc_ids": [self.doc_ids[:n_started_docs]],
            "doc_offsets": [self.doc_offsets[: n_started_docs + 1]],
        }
        self.offset, self.ids = end, self.ids[n_tokens:]
        self.doc_ids, self.doc_offsets = (
            self.doc_ids[n_finished_docs:],
            self.doc_offsets[n_finished_docs:],
        )
        return pa.record_batch(chunk)


def _tokenize_to_chunks(
    batches: Batches, vocabulary: Vocabulary, end_id: int, chunk_ids: int
) -> Iterator[pa.RecordBatch]:
    shard = None
    for batch in slice_text_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        shard = shard or _ShardBuffer(int(doc_ids[0]))
        shard.add(doc_ids, *encoder(vocabulary).encode(batch["text"]).ended_by(end_id))
        while len(shard.ids) >= chunk_ids:
            yield shard.take_chunk(chunk_ids)
    if shard and len(shard.ids):
        yield shard.take_chunk(len(shard.ids))


def _extract_document_parts(chunks_df: DataFrame, whole: bool) -> DataFrame:
    """Extract the documents contained in a single chunk if `whole`, otherwise the parts of those that span chunks."""

    def decode_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in batch.to_struct_array():
                offset = chunk["offset"].as_py()
                shard_start = chunk["shard_start"].as_py()
                token_ids = decode_byte_planes(
                    chunk["planes"].as_py(), chunk["n_tokens"].as_py()
                )
                doc_offsets = chunk["doc_offsets"].values.to_numpy()
                local_offsets = np.clip(doc_offsets - offset, 0, len(token_ids))
                parts = {
                    "doc_id": chunk["doc_ids"].values,
                    "start": shard_start + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": pack_binary(token_ids, local_offsets),
                    "part_offset": offset + local_offsets[:-1],
                }
                yield pa.record_batch(parts).filter(
                    (np.diff(local_offsets) == np.diff(doc_offsets)) == whole
                )

    return map_batches(
        chunks_df,
        decode_chunks,
        "doc_id long, start long, n_tokens long, ids binary, part_offset long",
    )


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token stream stored under `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        end_id: int,
        chunk_ids: int = TOKENS_PER_CHUNK,
    ) -> TokenStore:
        """Write each document's token ids followed by `end_id`. Fail if the directory already contains a stream.

        Texts are shuffled once, to range-partition by `doc_id`, and encoded once. A null or empty text is stored
        as just `end_id`, and a long text can span many chunks. See `documents` for how other edge cases are handled.
        """
        if chunk_ids < 1:
            raise ValueError("a chunk must hold at least one id")
        sorted_df = (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        chunks_df = map_batches(
            sorted_df,
            lambda batches: _tokenize_to_chunks(batches, vocabulary, end_id, chunk_ids),
            CHUNK_SCHEMA,
        )
        with scoped_settings(self.spark, SMALL_BATCH_CONF):
            chunks_df.write.options(**ROW_GROUP_OPTIONS).parquet(
                f"{self.path}/chunks", compression="none"
            )

        shard_size = F.sum("n_tokens")
        shard_start = F.sum(shard_size).over(Window.orderBy("shard")) - shard_size
        stored_chunks_df = self.spark.read.schema(CHUNK_SCHEMA).parquet(
            f"{self.path}/chunks"
        )
        stored_chunks_df.groupBy("shard").agg(
            shard_start.alias("shard_start")
        ).write.parquet(f"{self.path}/shards")

        self._chunks().select(
            "shard",
            "offset",
            (col("shard_start") + col("offset")).alias("start"),
            "n_tokens",
            element_at("doc_ids", 1).alias("first_doc_id"),
            element_at("doc_ids", -1).alias("last_doc_id"),
            "file",
            "n_bytes",
        ).write.parquet(f"{self.path}/index")
        return self

    def _chunks(self) -> DataFrame:
        chunks_df = self.spark.read.schema(CHUNK_SCHEMA).parquet(f"{self.path}/chunks")
        shards_df = self.spark.read.schema("shard long, shard_start long").parquet(
            f"{self.path}/shards"
        )
        return chunks_df.withColumn("file", col("_metadata.file_name")).join(
            shards_df, "shard"
        )

    def index(self) -> DataFrame:
        """Read the index table, which has one row per chunk."""
        return self.spark.read.parquet(f"{self.path}/index")

    def _chunks_between(self, first_doc_id: int, last_doc_id: int) -> DataFrame:
        """Read the chunks for a `doc_id` range, using index bounds so that Parquet statistics can prune row groups."""
        chunk_key = struct("shard", "offset")
        shard = col("shard")
        offset = col("offset")
        overlapping_df = self.index().where(
            (col("last_doc_id") >= first_doc_id) & (col("first_doc_id") <= last_doc_id)
        )
        min_key, max_key = overlapping_df.agg(
            F.min(chunk_key), F.max(chunk_key)
        ).first()
        if min_key is None:
            return self._chunks().where(lit(False))
        return self._chunks().where(
            (
                (shard > min_key.shard)
                | (shard == min_key.shard) & (offset >= min_key.offset)
            )
            & (
                (shard < max_key.shard)
                | (shard == max_key.shard) & (offset <= max_key.offset)
            )
        )

    def read(self, doc_ids: tuple[int, int] | None = None) -> DataFrame:
        """Return `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32) for each document.

        `doc_ids` limits the result to an inclusive range. Only documents that span a chunk boundary are shuffled.
        """
        chunks_df = self._chunks_between(*doc_ids) if doc_ids else self._chunks()
        concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY part_offset)")
        reassembled_df = (
            _extract_document_parts(chunks_df, whole=False)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(concatenated_ids.alias("ids"))
        )
        result_df = (
            _extract_document_parts(chunks_df, whole=True)
            .drop("part_offset")
            .unionByName(reassembled_df)
        )
        return (
            result_df.where(col("doc_id").between(*doc_ids)) if doc_ids else result_df
        )
