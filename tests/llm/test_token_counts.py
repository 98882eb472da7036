from __future__ import annotations

import random

import pyarrow as pa
import pytest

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
from tillhouse.llm import plans
from tillhouse.llm.token_counts import (
    TokenCountTree,
    apply_edits,
    count_tokens,
    apply_text_edits,
    compute_leaf_counts,
)
from tillhouse.llm.tokens import Encoder, TokenizerFile, resolve_vocabulary_path

EDIT_SCHEMA = "doc_id long, start long, end long, replacement string"


def make_edit(
    start: int | None, end: int | None, replacement: str | None, doc_id: int | None = 0
) -> dict:
    return {"doc_id": doc_id, "start": start, "end": end, "replacement": replacement}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_incremental_counts_match_full_recount_after_random_edits(name):
    encoder = Encoder(TokenizerFile.read(resolve_vocabulary_path(name)).load())
    rng = random.Random(5)

    def random_fragment(n_parts: int) -> str:
        return "".join(
            rng.choices(
                [" ", " ", " ", "\n", "the", "ing", "'s", "é", "🙂", "7", ".", "\xa0"],
                k=n_parts,
            )
        )

    for _ in range(30):
        text = random_fragment(rng.choice([0, 5, 400]))
        tree = TokenCountTree.over(next(compute_leaf_counts(encoder, pa.array([text]))))
        for _ in range(15):
            starts = sorted(rng.randint(0, len(text)) for _ in range(rng.randint(1, 6)))
            max_ends = [*starts[1:], len(text)]
            ends = [
                min(start + rng.choice([0, 1, 2, 150]), max_end)
                for start, max_end in zip(starts, max_ends)
            ]
            edits = [
                make_edit(start, end, random_fragment(rng.choice([0, 1, 2, 90])))
                for start, end in zip(starts, ends)
            ]
            expected = text
            for edit in reversed(edits):
                expected = (
                    expected[: edit["start"]]
                    + edit["replacement"]
                    + expected[edit["end"] :]
                )
            text, _ = apply_text_edits(text, tree, edits, encoder)
            assert (text, tree.n_chars, tree.n_tokens) == (
                expected,
                len(expected),
                len(plain_ids(expected, name)),
            )


def test_rejects_tree_built_from_different_text():
    encoder = Encoder(word_vocabulary().load())
    with pytest.raises(ValueError, match="does not belong"):
        apply_text_edits(
            "longer text",
            TokenCountTree.over(next(compute_leaf_counts(encoder, pa.array(["text"])))),
            [],
            encoder,
        )


def test_counts_tokens_in_edge_case_texts(spark):
    counts = index_by_doc_id(
        count_tokens(create_corpus_df(spark, EDGE_CASE_TEXTS), word_vocabulary()),
        "n_tokens",
    )
    assert counts == {
        doc_id: len(plain_ids(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_applies_edge_case_edits_and_reencodes_only_affected_regions(spark):
    long_text = random_text(1, 20_000)
    docs = create_corpus_df(spark, ["abc def ghi", None, long_text, "untouched"])
    edits = [
        *[make_edit(0, 0, "new ")] * 2,
        make_edit(2, 6, "-"),
        make_edit(4, 7, "+"),
        make_edit(9, 99, None),
        make_edit(None, 1, "ignored"),
        make_edit(-5, 3, "from nothing", doc_id=1),
        make_edit(50_000, 50_003, " cut here ", doc_id=2),
        make_edit(0, 1, "unknown", doc_id=77),
        make_edit(0, 1, "nobody's", doc_id=None),
    ]
    edited_df = apply_edits(
        docs,
        count_tokens(docs, word_vocabulary()),
        create_df(spark, edits, EDIT_SCHEMA),
        word_vocabulary(),
    )
    expected = {
        0: "new ab-+ g",
        1: "from nothing",
        2: f"{long_text[:50_000]} cut here {long_text[50_003:]}",
    }
    actual = index_by_doc_id(edited_df, "text", "n_tokens", "reencoded_chars")
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == {
        doc_id: (text, len(plain_ids(text))) for doc_id, text in expected.items()
    }
    assert actual[2][2] < 300

    reedited_df = apply_edits(
        edited_df,
        edited_df,
        create_df(spark, [make_edit(0, 5, "", doc_id=1)], EDIT_SCHEMA),
        word_vocabulary(),
    )
    assert index_by_doc_id(reedited_df, "text", "n_tokens") == {1: ("nothing", 1)}


def test_shared_document_token_counts_before_and_after_masking(spark):
    actual = index_by_doc_id(
        plans.masked_token_counts(spark, shared_data_dir("sf0.001")),
        "n_tokens",
        "n_tokens_masked",
        "n_edits",
    )
    assert {doc_id: row[0] for doc_id, row in actual.items()} == {
        doc_id: len(plain_ids(text)) for doc_id, text in load_shared_texts().items()
    }
    assert any(n_edits for _, _, n_edits in actual.values())
    assert all(
        n_tokens_masked < n_tokens if n_edits else n_tokens_masked == n_tokens
        for n_tokens, n_tokens_masked, n_edits in actual.values()
    )
