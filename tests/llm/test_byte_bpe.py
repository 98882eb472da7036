from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    plain_ids,
    random_text,
    load_shared_texts,
    word_vocabulary,
)
from tests.support import create_df, shared_data_dir
from tillhouse.llm import byte_bpe, plans
from tillhouse.llm.tokens import Encoder, resolve_vocabulary_path

VOCABULARY = byte_bpe.RankFile.read(resolve_vocabulary_path(plans.BYTE_VOCABULARY))
RANKS = VOCABULARY.ranks()
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
WHITESPACE_HEAVY_TEXTS = st.lists(
    st.text(" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301aS's1.,é漢🙂", max_size=25),
    max_size=5,
)
ENCODERS = {
    "ranks": (Encoder(VOCABULARY.load()), REFERENCE_ENCODING.encode_ordinary),
    "tokenizer": (Encoder(word_vocabulary().load()), plain_ids),
}


@pytest.mark.parametrize("kind", ENCODERS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=WHITESPACE_HEAVY_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(kind, texts):
    encoder, reference_encode = ENCODERS[kind]
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert pa.LargeListArray.from_arrays(
        encoded.text_ids, encoded.ids
    ).to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("kind", ENCODERS)
def test_large_edge_case_batch_matches_full_text_encoding(kind):
    (encoder, reference_encode), rng = ENCODERS[kind], random.Random(2)
    texts = [
        "".join(rng.choices("    \n\t\r\x1c\x85\xa0\u2003\u0301^aSe's1.,éΣ漢🙂", k=400))
        for _ in range(300)
    ]
    encoded = encoder.encode(pa.array(texts))
    assert pa.LargeListArray.from_arrays(
        encoded.text_ids, encoded.ids
    ).to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize(
    ("capacity", "encoded_again"), [(10**7, False), (200_000, True), (0, True)]
)
def test_word_cache_avoids_reencoding_without_changing_ids(capacity, encoded_again):
    encoded_words = []

    def encode_spy(texts: list[str]) -> list[list[int]]:
        encoded_words.extend(
            word for text in texts for word in re.findall(r" ?\w+", text)
        )
        return list(map(REFERENCE_ENCODING.encode_ordinary, texts))

    encoder = Encoder(encode_spy, capacity)
    for seed in (1, 2, 3, 1, 1):
        text = random_text(seed, 9000, vocabulary=12_000)
        assert encoder.encode(
            pa.array([text])
        ).ids.tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert (len(encoded_words) > len(set(encoded_words))) == encoded_again


def test_leftmost_pair_merges_first_on_rank_tie():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}
    assert byte_bpe.merge_bytes(b"aaa", ranks) == [2, 0]
    assert byte_bpe.merge_bytes(b"aaab", ranks) == [2, 3]


def test_long_pre_token_merges_match_tiktoken():
    rng = random.Random(1)
    for length in [*range(2, 70), 1023, 1024, 1025, 30_000]:
        pre_token = "".join(rng.choices("aethinors", k=length))
        assert byte_bpe.merge_bytes(
            pre_token.encode(), RANKS
        ) == REFERENCE_ENCODING.encode_ordinary(pre_token)


def test_edge_case_texts_round_trip(spark):
    encoded_df = byte_bpe.encode(create_corpus_df(spark, EDGE_CASE_TEXTS), VOCABULARY)
    assert index_by_doc_id(encoded_df, "ids") == {
        doc_id: REFERENCE_ENCODING.encode_ordinary(text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    decoded = index_by_doc_id(byte_bpe.decode(encoded_df, VOCABULARY), "decoded")
    assert decoded == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_decodes_null_ids_and_partial_utf8_character(spark):
    partial_ids = REFERENCE_ENCODING.encode_ordinary("🙂")[:1]
    df = create_df(
        spark,
        [{"doc_id": 1}, {"doc_id": 2, "ids": partial_ids}],
        "doc_id long, ids array<int>",
    )
    assert index_by_doc_id(byte_bpe.decode(df, VOCABULARY), "decoded") == {
        1: b"",
        2: REFERENCE_ENCODING.decode_bytes(partial_ids),
    }


def test_shared_document_digests_match_reference(spark):
    def compute_digests(text: str) -> tuple:
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = plans.byte_bpe_round_trip(spark, shared_data_dir("sf0.001"))
    actual = index_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
    assert actual == {
        doc_id: compute_digests(text) for doc_id, text in load_shared_texts().items()
    }
