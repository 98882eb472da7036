"""Exact deduplication using polynomial fingerprints with byte-level verification.

A fingerprint is `sum(byte[i] * base**i) mod prime`, computed for two (base, prime) pairs. A concatenation
hashes to `f(a) + base**len(a) * f(b)`, so the chunks of a large text can be hashed in separate tasks, shifted
by their byte offset and summed in any order. Fingerprints only produce candidate groups: each member is then
compared with the group's canonical document chunk by chunk, so a hash collision can never drop a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from tillhouse.llm.documents import join_documents, select_texts, exclude_documents
from tillhouse.llm.expressions import let
from tillhouse.llm.tasks import (
    Batches,
    flatten_strings,
    map_batches,
    materialize_python_output,
)
from tillhouse.operators.groups import salt_bucket, with_group_aggregates
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class FingerprintConfig:
    """The (base, prime) pairs and chunk size used for fingerprinting.

    Primes below 2**31 and chunks of at most 16 MiB keep all sums within 64 bits.
    """

    fields: Sequence[tuple[int, int]] = (
        (1_000_003, 2_147_483_647),
        (912_367_421, 2_147_483_629),
    )
    chunk_bytes: int = 1 << 16

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= 1 << 24 or not all(
            1 < prime < 1 << 31 for _, prime in self.fields
        ):
            raise ValueError("a prime or the chunk size is out of range")

    @property
    def columns(self) -> list[str]:
        return [f"hash_{i}" for i in range(len(self.fields))]


@lru_cache(maxsize=4)
def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


def _chunks(texts: DataFrame, chunk_bytes: int, *keep_cols: str) -> DataFrame:
    """Explode `text` into `offset` and `chunk` rows, retaining `keep_cols`. Empty text yields one empty chunk."""
    chunks = let(
        col("text").cast("binary"),
        lambda data: transform(
            sequence(lit(0), greatest(length(data) - 1, lit(0)), lit(chunk_bytes)),
            lambda offset: struct(
                offset.alias("offset"),
                substring(data, offset + 1, chunk_bytes).alias("chunk"),
            ),
        ),
    )
    return texts.select(*keep_cols, inline(chunks))


def compute_fingerprints(
    texts: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the hash columns for the output of `documents.select_texts`.

    The result is independent of the chunk size.
    """

    def hash_chunks(batches: Batches) -> Batches:
        for batch in batches:
            data, boundaries = flatten_strings(batch["chunk"])
            chunks = list(
                zip(np.split(data, boundaries[1:-1]), batch["offset"].to_pylist())
            )
            hashes = {}
            for name, (base, prime) in zip(config.columns, config.fields):
                powers = _modular_powers(base, prime, config.chunk_bytes)
                terms = [
                    int(chunk @ powers[: len(chunk)]) * pow(base, offset, prime) % prime
                    for chunk, offset in chunks
                ]
                hashes[name] = pa.array(terms, pa.int64())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": np.diff(boundaries), **hashes}
            )

    # Most texts fit in a single chunk, so hash first chunks in their input partition to avoid a shuffle.
    first_chunks = _chunks(texts, config.chunk_bytes, "doc_id").where(
        col("offset") == 0
    )
    long_texts = texts.where(octet_length("text") > config.chunk_bytes)
    tail_chunks = (
        _chunks(long_texts, config.chunk_bytes, "doc_id")
        .where(col("offset") > 0)
        .repartition("doc_id", "offset")
    )
    schema = ", ".join(
        f"{name} long" for name in ["doc_id", "n_bytes", *config.columns]
    )
    hash_aggs = [
        (F.sum(name) % prime).alias(name)
        for name, (_, prime) in zip(config.columns, config.fields)
    ]
    chunk_hashes = map_batches(first_chunks.union(tail_chunks), hash_chunks, schema)
    return chunk_hashes.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), *hash_aggs
    )


def _find_hash_collisions(
    candidates: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the IDs of candidates whose bytes differ from their group's canonical document.

    The join is salted, with the canonical document replicated to each salt bucket of its group.
    """
    duplicates = candidates.where("doc_id != keep_id").select(
        "doc_id", "keep_id", salt_bucket("doc_id").alias("split")
    )
    canonical = duplicates.select(
        col("keep_id").alias("doc_id"), "keep_id", "split"
    ).distinct()
    actual = _chunks(
        join_documents(duplicates, texts), chunk_bytes, "doc_id", "keep_id", "split"
    )
    expected = _chunks(
        join_documents(canonical, texts), chunk_bytes, "keep_id", "split"
    ).withColumnRenamed("chunk", "expected")
    chunk_pairs = actual.join(expected, ["keep_id", "split", "offset"])
    return (
        chunk_pairs.where(col("chunk") != col("expected")).select("doc_id").distinct()
    )


def _with_group_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_group_aggregates(
        df, keys, "doc_id", keep_id=(F.max, col("doc_id")), group_size=(F.sum, lit(1))
    )


def find_duplicate_groups(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Group documents by identical text and return `keep_id`, `group_size` and `kept` for each `doc_id`.

    `keep_id` is the largest `doc_id` in the group. Null and empty texts form one group; see `documents`
    for other edge cases. Text is shuffled only for candidate duplicates and for chunks after the first,
    and large groups are salted throughout to avoid skew.
    """
    texts = select_texts(docs)
    keys = ["n_bytes", *config.columns]
    pending = materialize_python_output(compute_fingerprints(texts, config))
    verified_groups = []
    while True:
        groups = materialize(_with_group_stats(pending, keys))
        collisions = materialize(
            _find_hash_collisions(groups, texts, config.chunk_bytes)
        )
        if collisions.isEmpty():
            break
        verified_groups.append(groups.join(collisions, "doc_id", "left_anti"))
        pending = materialize(pending.join(collisions, "doc_id", "left_semi"))
    if verified_groups:
        assignments = reduce(DataFrame.unionByName, verified_groups, groups).select(
            "doc_id", col("keep_id").alias("group")
        )
        groups = _with_group_stats(assignments, ["group"])
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Keep the canonical document of each group from `find_duplicate_groups`, preserving all columns."""
    return exclude_documents(
        docs, find_duplicate_groups(docs, config).where(~col("kept"))
    )
