"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge.

Both are row-wise transformations with no shuffle, so null and duplicate document IDs pass through unchanged.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.llm.tasks import (
    Batches,
    flatten_strings,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    slice_text_batches,
)
from tillhouse.llm.tokens import EncodeWords, encoder

# Pre-tokenization pattern for the supported rank files: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_RANK = 1 << 31


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Update a leaf and propagate the minimum toward the root, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token and return its token IDs, in O(n log n) steps.

    Leaf `i` of the segment tree stores `rank * n + i` for the current token pair starting at byte `i`, so
    the root identifies the leftmost pair with the lowest rank. Each merge updates three leaves: those of
    the pair's right token, the merged token and the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    no_pair = NO_RANK * n
    tree = (
        [no_pair] * n
        + [get_rank(piece[i : i + 2], NO_RANK) * n + i for i in range(n - 1)]
        + [no_pair]
    )
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    next_pos = list(range(1, n + 1))
    prev_pos = list(range(-1, n))

    while tree[1] < no_pair:
        start = tree[1] % n
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _set_leaf(tree, n + right_start, no_pair)
        if start:
            prev_start = prev_pos[start]
            _set_leaf(
                tree,
                n + prev_start,
                get_rank(piece[prev_start:end], NO_RANK) * n + prev_start,
            )
        _set_leaf(
            tree,
            n + start,
            (
                get_rank(piece[start : next_pos[end]], NO_RANK) * n + start
                if end < n
                else no_pair
            ),
        )

    token_ids, start = [], 0
    while start < n:
        token_ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids


@dataclass(frozen=True, repr=False)
class RankFile:
    """A BPE vocabulary with one token per line: its base64-encoded bytes and its rank, which is also its ID."""

    content: bytes

    @classmethod
    def read(cls, path: str) -> RankFile:
        """Read the file on the driver, so executors do not need access to `path`."""
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        lines = (line.split() for line in self.content.splitlines() if line)
        return {b64decode(token): int(rank) for token, rank in lines}

    def load(self) -> EncodeWords:
        ranks = self.ranks()
        pretokenize = regex.compile(SPLIT_PATTERN).findall

        def encode_word(word: str) -> list[int]:
            return [
                token_id
                for piece in pretokenize(word)
                for token_id in merge_bytes(piece.encode(), ranks)
            ]

        return lambda words: map(encode_word, words)


@lru_cache(maxsize=1)
def _token_bytes_by_id(vocabulary: RankFile) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _decode_ids(token_ids: pa.ListArray, vocabulary: RankFile) -> pa.Array:
    tokens = _token_bytes_by_id(vocabulary).take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    data, offsets = flatten_strings(tokens)
    return pack_binary(
        data,
        offsets[lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())],
    )


def encode(
    docs: DataFrame, vocabulary: RankFile, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's `text` and return `doc_id` and `ids`.

    Null or empty text produces an empty array, and other columns are not read. With `round_trip`, the
    same task also decodes the token IDs into a binary `decoded` column.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            encoded = encoder(vocabulary).encode(batch["text"])
            token_ids = pa.ListArray.from_arrays(
                encoded.text_ids.astype(np.int32), encoded.ids.astype(np.int32)
            )
            decoded = (
                {"decoded": _decode_ids(token_ids, vocabulary)} if round_trip else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": token_ids, **decoded}
            )

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return map_batches(
        texts,
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def decode(encoded: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Decode each row's `ids` to bytes and return `doc_id` and `decoded`.

    A partial token sequence may not decode to valid UTF-8. A null array is treated as empty. An
    out-of-vocabulary ID fails the job, since it means the wrong vocabulary was supplied.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_ids(batch["ids"], vocabulary),
                }
            )

    return map_batches(
        encoded.select(col("doc_id").cast("long"), "ids"),
        decode_batches,
        "doc_id long, decoded binary",
    )
