"""Pack documents into training sequences using best-fit decreasing on a histogram of chunk lengths.

Chunks of equal length are interchangeable, so bin packing needs only the count per length. The plan groups
sequences with the same layout into runs, so its size is bounded by the capacity regardless of corpus size.
Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.documents import select_texts
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    pack_binary,
    segment_positions,
    materialize_python_output,
    slice_text_batches,
)
from tillhouse.llm.tokens import Vocabulary, encoder
from tillhouse.operators.groups import with_group_rank


class SlotRange(NamedTuple):
    """Slots in consecutive sequences for chunks of one length with ranks in [first_rank, end_rank)."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield the best-fit decreasing slot assignments for `histogram[length]` chunks of each length.

    Each length adds at most three runs of sequences, and a run holds fewer than `sqrt(2 * capacity)`
    distinct lengths. This bounds the plan at 400,000 rows for 2,048 tokens; a few thousand is typical.
    """
    runs: list[tuple[int, int, int]] = []
    n_allocated = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining = count - rank
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_sequence, n_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_allocated
                n_sequences = max(1, remaining // (capacity // length))
                n_allocated += n_sequences
            # A sequence remains the best fit until it cannot hold another chunk of this length.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + n_filled * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks only if it exceeds `capacity`.

    Returns `doc_id`, `piece`, `start` within the document, `length` and `ids` (little-endian uint32).
    A null or empty text produces one chunk containing only `end_id`. See `documents` for other input edge cases.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = encoder(vocabulary).encode(batch["text"]).ended_by(end_id)
            chunk_counts = -(-np.diff(offsets) // capacity)
            chunk_indices = segment_positions(chunk_counts)
            boundaries = np.append(
                np.repeat(offsets[:-1], chunk_counts) + chunk_indices * capacity,
                len(ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(boundaries),
                    "ids": pack_binary(ids, boundaries),
                }
            )

    return map_batches(
        select_texts(docs),
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, preserving its other columns.

    Chunks are keyed by `doc_id` and `piece`, which also break ties, so the result does not depend on
    partitioning. Raises `ValueError` if any `length` is null or outside `[1, capacity]`.
    """
    materialized = materialize_python_output(chunks.drop("sequence_id", "offset"))
    length = col("length")
    histogram = dict(
        materialized.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} tokens long"
        )
    plan = np.array(list(plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, plan.T)))
    )

    wrapped = materialized.select(length.alias("size"), struct("*").alias("row"))
    ranked = with_group_rank(wrapped, "size", ["row.doc_id", "row.piece"], "rank")
    slot_index = col("rank") - col("first_rank")
    join_condition = (
        (col("size") == length) & (slot_index >= 0) & (col("rank") < col("end_rank"))
    )
    return ranked.join(broadcast(slots), join_condition).select(
        "row.*",
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `ids` and chunk boundaries (`pieces`) for attention masks."""
    return assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sort_array(collect_list(struct("offset", "doc_id", "piece"))).alias("pieces"),
    )
