from __future__ import annotations

import zlib

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    pack_token_ids,
    plain_ids,
    random_text,
    load_shared_texts,
    word_vocabulary,
)
from tests.support import shared_data_dir, sorted_tuples
from tillhouse.llm import plans
from tillhouse.llm.token_files import TokenStore, decode_byte_planes, encode_byte_planes
from tillhouse.session import scoped_settings


def expected_token_stream(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, bytes]]:
    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = [*plain_ids(texts[doc_id]), 2]
        expected[doc_id] = (start, len(ids), pack_token_ids(ids))
        start += len(ids)
    return expected


@pytest.mark.parametrize(
    ("largest", "planes"), [(0, 1), (255, 1), (256, 2), (65_536, 3), (2**32 - 1, 4)]
)
def test_byte_planes_round_trip_ids_of_any_width(largest, planes):
    ids = np.append(
        np.random.default_rng(1).integers(0, largest + 1, 999), largest
    ).astype(np.uint32)
    assert len(encode_byte_planes(ids)) == planes
    assert (
        decode_byte_planes(encode_byte_planes(ids), len(ids)).tolist() == ids.tolist()
    )


def test_decoding_corrupt_byte_plane_raises():
    # Flip one bit to simulate corruption.
    plane = bytearray(encode_byte_planes(np.arange(200, dtype=np.uint32))[0])
    plane[50] ^= 1
    with pytest.raises(zstandard.ZstdError):
        decode_byte_planes([bytes(plane)], 200)


def test_documents_round_trip_across_chunks_and_shards(spark, tmp_path):
    texts = {
        (n * 37) % 41 - 9: text
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(n, n * 5) for n in range(25))]
        )
    }
    store = TokenStore(spark, str(tmp_path))
    expected = expected_token_stream(texts)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            create_corpus_df(spark, texts), word_vocabulary(), end_id=2, chunk_ids=64
        )
    assert index_by_doc_id(store.read(), "start", "n_tokens", "ids") == expected

    chunks = sorted_tuples(store.index(), "start", "n_tokens", "shard")
    assert len({shard for _, _, shard in chunks}) == 2
    assert [start for start, _, _ in chunks] == np.cumsum(
        [0, *(size for _, size, _ in chunks[:-1])]
    ).tolist()
    assert sum(size != 64 for _, size, _ in chunks) <= 2

    expected_in_range = {
        doc_id: row for doc_id, row in expected.items() if 3 <= doc_id <= 20
    }
    assert (
        index_by_doc_id(store.read(doc_ids=(3, 20)), "start", "n_tokens", "ids")
        == expected_in_range
    )
    assert store.read(doc_ids=(500, 600)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(create_corpus_df(spark, texts), word_vocabulary(), end_id=2)


def test_round_trip_checksums_match_on_shared_corpus(spark):
    expected = {
        doc_id: (start, n, zlib.crc32(ids))
        for doc_id, (start, n, ids) in expected_token_stream(
            load_shared_texts()
        ).items()
    }
    actual_df = plans.token_file_round_trip(spark, shared_data_dir("sf0.001"))
    assert index_by_doc_id(actual_df, "start", "n_tokens", "ids_crc32") == expected
