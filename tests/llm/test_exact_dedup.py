from __future__ import annotations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    query_documents,
    random_text,
)
from tests.support import assert_same_rows, shared_data_dir
from tillhouse.llm import plans
from tillhouse.llm.documents import select_texts
from tillhouse.llm.exact_dedup import (
    FingerprintConfig,
    find_duplicate_groups,
    compute_fingerprints,
)


def brute_force_duplicate_groups(texts: list[str | None]) -> dict[int, tuple]:
    groups = [
        [
            other_id
            for other_id, other in enumerate(texts)
            if (other or "") == (text or "")
        ]
        for text in texts
    ]
    return {
        doc_id: (max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(groups)
    }


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    config = FingerprintConfig(chunk_bytes=chunk_bytes)

    def reference_fingerprint(data: bytes) -> tuple:
        hashes = (
            sum(byte * pow(base, i, p) for i, byte in enumerate(data)) % p
            for base, p in config.fields
        )
        return len(data), *hashes

    actual = index_by_doc_id(
        compute_fingerprints(
            select_texts(create_corpus_df(spark, EDGE_CASE_TEXTS)), config
        ),
        "n_bytes",
        *config.columns,
    )
    assert actual == {
        doc_id: reference_fingerprint((text or "").encode())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_only_identical_texts_are_duplicates(spark):
    long_text = random_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "One",
        "one ",
        long_text,
        long_text,
        f"{long_text[:-1]}!",
        *["hot"] * 600,
    ]
    assert index_by_doc_id(
        find_duplicate_groups(create_corpus_df(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
    ) == brute_force_duplicate_groups(texts)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # With a base of 1, all anagrams collide.
    texts = ["xxabc", "xxacb", "xxabc", "xxcab", "xxacb", "xxabc", "other", "other"]
    groups_df = find_duplicate_groups(
        create_corpus_df(spark, texts),
        FingerprintConfig(fields=[(1, 101)], chunk_bytes=2),
    )
    assert index_by_doc_id(
        groups_df, "keep_id", "group_size", "kept"
    ) == brute_force_duplicate_groups(texts)


def test_shared_document_duplicates_match_reference_sql(spark):
    result_df = plans.exact_copies(spark, shared_data_dir("sf0.001"))
    assert_same_rows(result_df.collect(), query_documents(plans.EXACT_DUPLICATES_SQL))
