from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    pack_token_ids,
    plain_ids,
    random_text,
    load_shared_texts,
    word_vocabulary,
)
from tests.support import create_df, shared_data_dir, sorted_tuples
from tillhouse.llm import packing, plans


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validated_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert that (sequence_id, offset, length) placements are contiguous and return the sorted sequence lengths."""
    sequence_lengths: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def expected_chunks(texts: dict[int, str | None], capacity: int) -> list[tuple]:
    encoded = ((doc_id, [*plain_ids(text), 0]) for doc_id, text in texts.items())
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            pack_token_ids(ids[start : start + capacity]),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            slots.first_sequence + i // slots.per_sequence,
            slots.first_offset + i % slots.per_sequence * size,
            size,
        )
        for slots in packing.plan_slots(histogram, 30)
        for i, size in enumerate([slots.length] * (slots.end_rank - slots.first_rank))
    ]
    assert Counter(size for _, _, size in placements) == histogram
    assert validated_sequence_lengths(placements) == reference_best_fit(
        list(Counter(histogram).elements()), 30
    )


def test_slot_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            list(
                packing.plan_slots(
                    {length: 10**12 // length for length in range(1, 2049)}, 2048
                )
            )
        )
        < 20_000
    )


def test_sequences_concatenate_chunk_token_ids(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 31,
                "a " * 32,
                *["same length"] * 40,
                random_text(1, 200),
            ]
        )
    )
    packed_df = packing.assign_to_sequences(
        packing.chunk_documents(
            create_corpus_df(spark, texts), word_vocabulary(), 0, 32
        ),
        32,
    )
    expected = expected_chunks(texts, 32)
    assert (
        sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequence_lengths = validated_sequence_lengths(
        sorted_tuples(packed_df, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_best_fit([chunk[3] for chunk in expected], 32)

    ids_by_chunk = {chunk[:2]: chunk[4] for chunk in expected}
    for sequence in packing.assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(
            ids_by_chunk[chunk.doc_id, chunk.piece] for chunk in sequence.pieces
        )


def test_rejects_chunks_exceeding_capacity(spark):
    chunks_df = create_df(
        spark,
        [{"doc_id": 1, "piece": 0, "length": 9}],
        "doc_id long, piece int, length long",
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.assign_to_sequences(chunks_df, 8)


def test_shared_document_packing_matches_reference(spark):
    packed_df = plans.packed_sequences(spark, shared_data_dir("sf0.001"))
    expected = expected_chunks(load_shared_texts(), 2048)
    actual = sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert actual == [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected]
    sequence_lengths = validated_sequence_lengths(
        sorted_tuples(packed_df, "sequence_id", "offset", "length")
    )
    assert sequence_lengths == reference_best_fit(
        [chunk[3] for chunk in expected], 2048
    )
