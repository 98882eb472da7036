from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import pairwise, product

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    query_documents,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, create_df, shared_data_dir, sorted_tuples
from tillhouse.llm import plans
from tillhouse.llm.components import connected_components
from tillhouse.llm.incidence import RowBlock, find_similar_pairs
from tillhouse.llm.jaccard import SimilarityConfig, find_near_duplicate_groups


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int, threshold: Fraction
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        )
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    neighbors = {
        x: [
            y
            for y in shingles
            if x != y and meets_jaccard_threshold(shingles[x], shingles[y], threshold)
        ]
        for x in shingles
    }
    roots: dict[int, int] = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    }


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus covering several near-duplicate patterns.

    Includes a large cluster, a chain of sliding windows, prefixes of increasing length,
    shared passages, texts from a two-word vocabulary and exact duplicates.
    """
    rng = random.Random(3)

    def mutate(text: str, n_changes: int) -> str:
        words = text.split()
        for _ in range(n_changes):
            words[rng.randrange(len(words))] = f"new{rng.randrange(30)}"
        return " ".join(words)

    chain_words = random_text(2, 260).split()
    shared_passage = random_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *["ONE", "two\twords", "É b", "é b", None, ""],
        *(mutate(random_text(1, 120), rng.randint(0, 4)) for _ in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)),
        *(random_text(4, length) for length in range(1, 40)),
        *(f"{shared_passage} {random_text(100 + n, n)}" for n in range(25)),
        *(random_text(200 + n, rng.randint(5, 60), vocabulary=2) for n in range(50)),
        *[random_text(5, 3000), mutate(random_text(5, 3000), 20), random_text(5, 3000)],
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**62, 2**30), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, block_rows=8, block_entries=2000),
    ],
    ids=["whole", "split"],
)
def test_similarity_join_matches_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus()
    actual = index_by_doc_id(
        find_near_duplicate_groups(create_corpus_df(spark, texts), similarity),
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == brute_force_components(texts, similarity.words, similarity.ratio)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_block_comparison_returns_exactly_the_pairs_meeting_threshold(threshold):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(3000), rng.choice([1500, 2700, 2850, 3000])))
        for _ in range(24)
    ]
    left, right = (
        RowBlock(pa.array([sorted(row) for row in half]))
        for half in (sets[:12], sets[12:])
    )
    pairs = list(product(range(12), repeat=2))
    cross_block_pairs = [
        (x, y)
        for x, y in pairs
        if meets_jaccard_threshold(sets[x], sets[12 + y], threshold)
    ]
    within_block_pairs = [
        (x, y)
        for x, y in pairs
        if x < y and meets_jaccard_threshold(sets[x], sets[y], threshold)
    ]
    assert (
        list(zip(*find_similar_pairs(left, right, threshold)))
        == cross_block_pairs
        != []
    )
    assert (
        list(zip(*find_similar_pairs(left, left, threshold)))
        == within_block_pairs
        != []
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(20), 20)
    edges = [
        *pairwise(path_nodes),
        *((900, leaf) for leaf in range(100, 400)),
        (1000, 1000),
        (900, 100),
    ]
    components_df = connected_components(
        create_df(spark, ({"a": a, "b": b} for a, b in edges), "a long, b long")
    )
    assert sorted_tuples(components_df) == [
        *((n, 0) for n in range(1, 20)),
        *((n, 100) for n in [*range(101, 400), 900]),
    ]


def test_shared_document_near_duplicates_match_reference_sql(spark):
    assert_same_rows(
        plans.near_copies(spark, shared_data_dir("sf0.001")).collect(),
        query_documents(plans.NEAR_DUPLICATES_SQL),
    )
