"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of whole pre-tokens, and whose nodes store
the character and token counts of their subtrees. An edit finds the affected leaves by character offset,
re-encodes them, and updates their ancestors' sums. The root stores the document's total count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, sort_array, struct

from tillhouse.llm.documents import join_documents, select_texts
from tillhouse.llm.tasks import (
    Batches,
    flatten_strings,
    map_batches,
    slice_text_batches,
)
from tillhouse.llm.tokens import Encoder, Vocabulary, encoder
from tillhouse.sources.scratch import materialize

WORDS_PER_LEAF = 16
# A leaf boundary stays valid as long as the two characters after it and the one before it are unchanged.
BOUNDARY_CHARS = 2
COUNT_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"
CHARS, TOKENS = 0, 1


def compute_leaf_counts(text_encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array for each text, with one (character count, token count) row per leaf."""
    encoded = text_encoder.encode(texts)
    continuation_offsets = np.flatnonzero(flatten_strings(texts)[0] >> 6 == 0b10)
    char_offsets = encoded.word_bytes - np.searchsorted(
        continuation_offsets, encoded.word_bytes
    )
    prefix_sums = np.column_stack([char_offsets, encoded.word_ids])
    for start, end in pairwise(encoded.text_words.tolist()):
        yield np.diff(
            np.concatenate(
                [prefix_sums[start:end:WORDS_PER_LEAF], prefix_sums[end : end + 1]]
            ),
            axis=0,
        )


class TokenCountTree:
    """A segment tree in heap order. Node 1 is the root; the second half holds the leaves, which may be empty."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenCountTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, CHARS])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, TOKENS])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the leaf containing `position` (or the nearest leaf) and its start and end character offsets."""
        node, start = 1, 0
        position = min(max(position, 0), self.n_chars - 1)
        while 2 * node < len(self.sums):
            node *= 2
            if position >= start + self.sums[node, CHARS]:
                start += int(self.sums[node, CHARS])
                node += 1
        return node, start, start + int(self.sums[node, CHARS])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace nodes `first` through `last` with `leaves`, rebuilding the tree only if they do not fit."""
        if len(leaves) > last + 1 - first:
            all_leaves = np.concatenate(
                [self.sums[len(self.sums) // 2 : first], leaves, self.sums[last + 1 :]]
            )
            # Add an empty leaf after each one to reserve space for future insertions.
            padded_leaves = np.zeros(
                (2 * np.count_nonzero(all_leaves[:, CHARS]), 2), np.int32
            )
            padded_leaves[::2] = all_leaves[all_leaves[:, CHARS] > 0]
            self.sums = TokenCountTree.over(padded_leaves).sums
            return
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[2 * first : 2 * last + 2]
            self.sums[first : last + 1] = children[::2] + children[1::2]

    def with_spare(self, leaf: int) -> int:
        """Return the index of the next leaf if it is empty, otherwise `leaf`."""
        return (
            leaf + 1
            if leaf + 1 < len(self.sums) and not self.sums[leaf + 1, CHARS]
            else leaf
        )


def _clip_edits(
    edits: Iterable[Mapping], text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Clip sorted edits so that each stays within the text and does not overlap earlier edits."""
    cursor = 0
    for edit in edits:
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"], start), text_length)
        yield start, cursor, edit["replacement"]


def apply_text_edits(
    text: str, tree: TokenCountTree, edits: Iterable[Mapping], text_encoder: Encoder
) -> tuple[str, int]:
    """Apply sorted `edits`, updating `tree` in place. Return the new text and the number of re-encoded characters."""
    if tree.n_chars != len(text):
        raise ValueError("a count tree does not belong to its document's text")
    # Apply edits in reverse so that the remaining offsets stay valid. The current text is
    # `text[:prefix_end] + region`, followed by `suffix_parts` in reverse order.
    prefix_end = len(text)
    region = ""
    suffix_parts = []
    reencoded_chars = 0
    for start, end, replacement in reversed(list(_clip_edits(edits, len(text)))):
        first_leaf, region_start, _ = tree.leaf_at(start - BOUNDARY_CHARS)
        last_leaf, _, region_end = tree.leaf_at(end)
        buffer = text[region_start:prefix_end] + region
        suffix_parts.append(buffer[region_end - region_start :])
        prefix_end = region_start
        region = (
            buffer[: start - region_start]
            + replacement
            + buffer[end - region_start : region_end - region_start]
        )
        tree.replace(
            first_leaf,
            tree.with_spare(last_leaf),
            next(compute_leaf_counts(text_encoder, pa.array([region]))),
        )
        reencoded_chars += len(region)
    return (
        "".join([text[:prefix_end], region, *reversed(suffix_parts)]),
        reencoded_chars,
    )


def _trees_to_columns(trees: list[TokenCountTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.sums[:, CHARS].copy() for tree in trees]),
        "token_sums": pa.array([tree.sums[:, TOKENS].copy() for tree in trees]),
    }


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens` and the tree (`char_sums`, `token_sums`) per document, without shuffling texts.

    A null or empty text has no tokens. See `documents` for how other edge cases are handled.
    """

    def build_trees(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            trees = [
                TokenCountTree.over(leaves)
                for leaves in compute_leaf_counts(encoder(vocabulary), batch["text"])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_trees_to_columns(trees)}
            )

    return map_batches(
        select_texts(docs), build_trees, f"doc_id long, {COUNT_TREE_SCHEMA}"
    )


def apply_edits(
    docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return only the edited documents, with their new `text`, token count and tree, `n_edits` and `reencoded_chars`.

    An edit (`doc_id`, `start`, `end`, `replacement`) replaces the code points in [`start`, `end`) of the
    original text in `docs`. The result can be passed as both `docs` and `trees` to a later call.

    A null replacement deletes the range. Edits with a null position or an unknown document are ignored, and
    identical edits are deduplicated. Positions are clipped to the text. Edits are ordered by start, end and
    replacement, and an edit that overlaps an earlier one replaces only the non-overlapping part.
    """
    edit_struct = struct(
        "start", "end", coalesce("replacement", lit("")).alias("replacement")
    )
    valid_edits_df = edits.dropna(subset=["doc_id", "start", "end"])
    doc_edits_df = materialize(
        valid_edits_df.groupBy("doc_id").agg(
            sort_array(collect_set(edit_struct)).alias("edits")
        )
    )
    affected_trees_df = join_documents(
        doc_edits_df.select("doc_id"), trees.select("doc_id", "char_sums", "token_sums")
    )

    def edit_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sums = zip(batch["char_sums"], batch["token_sums"])
            batch_trees = [
                TokenCountTree(np.column_stack([chars.values, tokens.values]))
                for chars, tokens in sums
            ]
            edit_args = zip(
                batch["text"].to_pylist(), batch_trees, batch["edits"].to_pylist()
            )
            edited_texts, reencoded_chars = zip(
                *(apply_text_edits(*args, encoder(vocabulary)) for args in edit_args)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(edited_texts),
                    **_trees_to_columns(batch_trees),
                    "n_edits": batch["edits"].value_lengths().cast(pa.int64()),
                    "reencoded_chars": pa.array(reencoded_chars, pa.int64()),
                }
            )

    schema = f"doc_id long, text string, {COUNT_TREE_SCHEMA}, n_edits long, reencoded_chars long"
    return map_batches(
        join_documents(doc_edits_df, select_texts(docs)).join(
            affected_trees_df, "doc_id"
        ),
        edit_batches,
        schema,
    )
