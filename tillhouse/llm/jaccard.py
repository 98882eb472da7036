"""Exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

Entry (x, y) of the product is the overlap of two documents. Bounds derived from set sizes prune the
entries that cannot reach the threshold, with no false negatives:

1. Documents with identical shingle sets are collapsed into one row.
2. The matrix is partitioned into column blocks. Singleton columns contribute to no overlap, so rows with
   too many of them are pruned. This leaves a small fraction of the corpus.
3. Prefix filtering: with columns sorted by ascending frequency, similar rows must share a column in their
   short prefixes. Rows are grouped into bounded blocks by their most frequent prefix column, and compared
   only with blocks that contain one of their prefix columns in a row of compatible size.
4. Each candidate block pair is a tile, multiplied by a single task. The task returns a spanning forest and
   edge counts, so the individual pairs of a large near-duplicate cluster are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.components import connected_components
from tillhouse.llm.documents import join_documents, select_texts, exclude_documents
from tillhouse.llm.incidence import (
    RowBlock,
    find_similar_pairs,
    local_connected_components,
    shingle_sets,
)
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    pack_binary,
    run_offsets,
    materialize_python_output,
    slice_text_batches,
    unpack_binary,
)
from tillhouse.operators.groups import with_group_aggregates
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.session import SHUFFLE_PARTITIONS_KEY
from tillhouse.sources.scratch import materialize

# Shingles below this document frequency are treated as equally rare and stay in hash order, which saves a lookup.
FREQUENT_SHINGLE_THRESHOLD = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and average block sizes. Block sizes do not affect the result."""

    words: int = 5
    threshold: float = 0.8
    block_rows: int = 512
    block_entries: int = 1 << 20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, avoiding floating-point error so that 9/10 meets 0.9."""
        return Fraction(self.threshold).limit_denominator(10_000)


def _floor_multiply(value: Column, factor: Fraction) -> Column:
    """Return `floor(value * factor)` using exact integer arithmetic."""
    return call_function(
        "div", value.cast("long") * factor.numerator, lit(factor.denominator)
    )


def _group_identical_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Group documents with identical shingle sets.

    Returns each document's set `size`, its group's smallest `doc_id` as `row_id` and the group size as `copies`.
    """

    def hash_shingle_sets(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_size)
            sizes = pa.array(map(len, sets), pa.int64())
            digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "digest": digests}
            )

    digests = materialize_python_output(
        map_batches(texts, hash_shingle_sets, "doc_id long, size long, digest binary")
    )
    aggregations = {"row_id": (F.min, col("doc_id")), "copies": (F.sum, lit(1))}
    return materialize(
        with_group_aggregates(digests, ["digest"], "doc_id", **aggregations).drop(
            "digest"
        )
    )


def _pack_by_block(block_ids: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Pack each array in `values` into a binary column with one row per block. `block_ids` must be sorted."""
    offsets = run_offsets(block_ids)
    return pa.record_batch(
        {
            "block": block_ids[offsets[:-1]],
            **{name: pack_binary(arr, offsets) for name, arr in values.items()},
        }
    )


def _count_singleton_shingles(
    texts: DataFrame, shingle_size: int, num_blocks: int
) -> DataFrame:
    """Return `lone`, a lower bound on the number of shingles unique to each document.

    Within a block, shingles are identified by 31 hash bits; a collision only makes a shingle appear shared.
    To avoid skew from hot shingles, each batch emits a shingle once, setting the low bit if it is already
    shared within that batch.
    """

    def partition_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_size)
            hashes = np.concatenate(sets)
            keys = (hashes >> 32) % num_blocks << 32 | hashes & 0xFFFFFFFE
            order = np.argsort(keys)
            offsets = run_offsets(keys[order])
            distinct_idx = order[offsets[:-1]]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))[
                distinct_idx
            ]
            columns = keys[distinct_idx].astype(np.uint32) | (np.diff(offsets) > 1)
            yield _pack_by_block(
                keys[distinct_idx] >> 32, owners=doc_ids, values=columns
            )

    def count_block_singletons(block: pa.Table) -> pa.Table:
        columns = unpack_binary(block["values"], np.uint32)
        order = np.argsort(columns)
        offsets = run_offsets(columns[order] >> 1)
        single_batch_idx = order[offsets[:-1][np.diff(offsets) == 1]]
        singleton_idx = single_batch_idx[columns[single_batch_idx] & 1 == 0]
        doc_ids, counts = np.unique(
            unpack_binary(block["owners"], np.int64)[singleton_idx], return_counts=True
        )
        # IDs may share a common factor, so hash them before partitioning to avoid skew.
        block_ids = doc_ids % 1_000_000_007 * 48_271 % 2_147_483_647 % num_blocks
        order = np.argsort(block_ids, kind="stable")
        return pa.table(
            _pack_by_block(
                block_ids[order],
                owners=doc_ids[order],
                values=counts[order].astype(np.uint32),
            )
        )

    def sum_partial_counts(partial_counts: pa.Table) -> pa.Table:
        doc_ids, inverse = np.unique(
            unpack_binary(partial_counts["owners"], np.int64), return_inverse=True
        )
        singleton_counts = np.bincount(
            inverse, unpack_binary(partial_counts["values"], np.uint32)
        )
        return pa.table({"doc_id": doc_ids, "lone": singleton_counts.astype(np.int64)})

    schema = "block long, owners binary, values binary"
    block_counts = map_groups(
        map_batches(texts, partition_shingles, schema),
        ["block"],
        count_block_singletons,
        schema,
    )
    return map_groups(
        block_counts, ["block"], sum_partial_counts, "doc_id long, lone long"
    )


def _candidate_rows(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `doc_id`, `copies` and `columns` for rows with enough shared shingles to reach the threshold."""
    num_entries = members.agg(F.sum("size")).first()[0] or 0
    num_blocks = max(
        num_entries // config.block_entries,
        int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )
    distinct_sets = members.where((col("doc_id") == col("row_id")) & (col("size") > 0))
    set_stats = distinct_sets.join(
        _count_singleton_shingles(texts, config.words, num_blocks), "doc_id", "left"
    )
    candidates = set_stats.where(
        coalesce("lone", lit(0)) <= _floor_multiply(col("size"), 1 - config.ratio)
    )

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = pa.array(
                shingle_sets(batch["text"], config.words), pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "copies": batch["copies"], "columns": sets}
            )

    candidate_texts = join_documents(
        materialize_python_output(candidates.select("doc_id", "copies")), texts
    )
    return materialize_python_output(
        map_batches(
            candidate_texts,
            compute_shingles,
            "doc_id long, copies long, columns array<long>",
        )
    )


def _column_counts(entries: DataFrame, min_count: int) -> DataFrame:
    """Count entries per matrix column, keeping columns with at least `min_count`.

    The result is materialized so that Spark can split skewed keys in downstream joins.
    """
    return materialize(
        entries.groupBy("column").count().where(col("count") >= min_count)
    )


def _shared_prefixes(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix entries whose column also appears in another row's prefix.

    `largest_partner` is the maximum set size of a matching row, given that this is their first shared column.
    """
    entries = matrix.select("doc_id", explode("columns").alias("column"))
    counts = _column_counts(entries, FREQUENT_SHINGLE_THRESHOLD)
    frequent_entries = split_by_bloom_filter(entries, counts, ["column"])[0].join(
        counts, "column"
    )
    by_frequency = sort_array(collect_list(struct("count", "column")))["column"]
    rows = matrix.join(
        frequent_entries.groupBy("doc_id").agg(by_frequency.alias("frequent")),
        "doc_id",
        "left",
    )
    frequent = coalesce("frequent", array())
    size = F.size("columns")
    sorted_shingles = concat(array_except("columns", frequent), frequent)
    prefix = F.slice(
        sorted_shingles, 1, (_floor_multiply(size, 1 - threshold) + 1).cast("int")
    )
    prefixes = rows.select(
        "doc_id", size.alias("size"), posexplode(prefix).alias("place", "column")
    )
    max_match_size = _floor_multiply(
        col("size") - col("place"), 1 + 1 / threshold
    ) - col("size")
    prefix_entries = materialize(
        prefixes.select(
            "doc_id", "size", "column", max_match_size.alias("largest_partner")
        )
    )
    return materialize(prefix_entries.join(_column_counts(prefix_entries, 2), "column"))


def _candidate_block_pairs(prefixes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row to a `block` and pair it with every `other` block that may contain a match."""
    most_frequent = F.max(struct("count", "column"))["column"]
    blocking_keys = materialize(
        prefixes.groupBy("doc_id", "size").agg(most_frequent.alias("anchor"))
    )
    row_weight = greatest(col("size"), lit(config.block_entries // config.block_rows))
    salt = pmod(xxhash64("doc_id"), ceil(col("load") / config.block_entries))
    weighted_keys = with_group_aggregates(
        blocking_keys, ["anchor"], "doc_id", load=(F.sum, row_weight)
    )
    entries = materialize(
        prefixes.join(
            weighted_keys.select("doc_id", xxhash64("anchor", salt).alias("block")),
            "doc_id",
        )
    )
    block_index = entries.groupBy("column", col("block").alias("other")).agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_wanted"),
    )
    size_filter = (col("smallest") <= col("largest_partner")) & (
        col("size") <= col("largest_wanted")
    )
    return (
        entries.join(materialize(block_index), "column")
        .where(size_filter)
        .select("doc_id", "block", "other")
        .distinct()
    )


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the local component root and matching document count for each row with a match in the tile."""
    tile = tile.sort_by("doc_id")
    doc_ids, group_sizes, block_ids = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    side_indices = [
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    ]
    sets = tile["columns"].combine_chunks()
    left = RowBlock(sets.take(side_indices[0]))
    right = (
        left
        if tile["left"][0] == tile["right"][0]
        else RowBlock(sets.take(side_indices[1]))
    )
    src, dst = (
        indices[rows]
        for indices, rows in zip(
            side_indices, find_similar_pairs(left, right, threshold)
        )
    )
    match_counts = np.bincount(src, group_sizes[dst], len(tile)) + np.bincount(
        dst, group_sizes[src], len(tile)
    )
    roots = doc_ids[local_connected_components(len(tile), src, dst)]
    return pa.table(
        {"row_id": doc_ids, "root": roots, "links": match_counts.astype(np.int64)}
    ).filter(match_counts > 0)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `component_id` and `n_links` for each `doc_id`.

    `component_id` is the smallest `doc_id` in the connected component. Text shorter than the shingle size
    forms one shingle. Null or blank text has no shingles and matches nothing, not even other blank text.
    See `documents` for other edge cases.
    """
    texts = select_texts(docs)
    members = _group_identical_sets(texts, config.words)
    matrix = _candidate_rows(texts, members, config)
    block_pairs = _candidate_block_pairs(_shared_prefixes(matrix, config.ratio), config)
    tiles = matrix.join(block_pairs, "doc_id").withColumns(
        {"left": least("block", "other"), "right": greatest("block", "other")}
    )
    schema = "row_id long, root long, links long"
    forest = materialize(
        map_groups(
            tiles,
            ["left", "right"],
            lambda tile: _compare_tile(tile, config.ratio),
            schema,
        )
    )
    roots = connected_components(forest.select("row_id", "root")).withColumnRenamed(
        "node", "row_id"
    )
    matched_rows = materialize(
        forest.groupBy("row_id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "row_id", "left")
    )

    has_words = col("size") > 0
    return members.join(matched_rows, "row_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, coalesce("root", "row_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, coalesce("links", lit(0)) + col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each near-duplicate cluster, preserving all columns."""
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs, config).where(
            col("doc_id") != col("component_id")
        ),
    )
