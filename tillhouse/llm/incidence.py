"""Block operations on the sparse incidence matrix, with one row per document and one column per word shingle.

A column ID is the 64-bit hash of its shingle. For two texts of a million shingles each, the probability
of any hash collision is about 1e-7.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.tasks import as_bytes, lengths_to_offsets, run_offsets

COLUMNS_PER_STEP = 1024
# 2**64 divided by the golden ratio, the standard odd multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text.

    A text with fewer than `shingle_size` words yields one shingle, and a text with no words yields none.
    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, as_bytes(words.dictionary)), np.uint64)[
        words.indices.to_numpy()
    ]
    non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    hashes = hashes[non_empty]
    text_indices = word_lists.value_parent_indices().to_numpy()[non_empty]

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[np.arange(len(hashes)) + text_indices * shingle_size] = hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        shingles ^= padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
    ends = starts[:-1] + np.where(
        word_counts >= shingle_size, word_counts - shingle_size + 1, word_counts > 0
    )
    return [
        _distinct(shingles[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


class RowBlock:
    """A block of matrix rows in coordinate (COO) format, with entries sorted by column."""

    def __init__(self, sets: pa.ListArray):
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        columns = sets.flatten().to_numpy()
        order = np.argsort(columns)
        self.columns = columns[order]
        self.rows = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def entries_in(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and position in `columns` of each matching entry. `columns` must be sorted."""
        span = slice(
            np.searchsorted(self.columns, columns[0]),
            np.searchsorted(self.columns, columns[-1], "right"),
        )
        positions = np.searchsorted(columns, self.columns[span])
        is_match = columns[positions] == self.columns[span]
        return self.rows[span][is_match], positions[is_match]

    def sizes_in(self, columns: np.ndarray) -> np.ndarray:
        return np.bincount(self.entries_in(columns)[0], minlength=len(self.sizes))

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[self.entries_in(columns)] = 1
        return matrix


def find_similar_pairs(
    left: RowBlock, right: RowBlock, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs with a Jaccard similarity of at least `threshold`.

    Overlap is accumulated over the shared columns in batches. The two set sizes determine a pair's minimum
    overlap, and the pair is pruned once the remaining columns cannot reach it. When a block is compared
    with itself, each pair is returned once.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(
        -np.add.outer(left.sizes, right.sizes) * numerator // (numerator + denominator)
    )
    candidates = np.ones(min_overlap.shape, bool)
    overlap = np.zeros(min_overlap.shape, np.int64)
    if left is right:
        candidates = np.triu(candidates, 1)
        shared_cols = _distinct(left.columns[1:][left.columns[1:] == left.columns[:-1]])
    else:
        shared_cols = np.intersect1d(
            _distinct(left.columns), _distinct(right.columns), assume_unique=True
        )
    if len(shared_cols):
        left_remaining = left.sizes_in(shared_cols)
        right_remaining = right.sizes_in(shared_cols)
        for cols in np.split(
            shared_cols, range(COLUMNS_PER_STEP, len(shared_cols), COLUMNS_PER_STEP)
        ):
            candidates &= (
                overlap + np.minimum.outer(left_remaining, right_remaining)
                >= min_overlap
            )
            if not candidates.any():
                break
            left_mask = candidates.any(axis=1)
            right_mask = candidates.any(axis=0)
            overlap[np.ix_(left_mask, right_mask)] += (
                left.dense(cols)[left_mask] @ right.dense(cols)[right_mask].T
            ).astype(np.int64)
            left_remaining = left_remaining - left.sizes_in(cols)
            right_remaining = right_remaining - right.sizes_in(cols)
    return np.nonzero(candidates & (overlap >= min_overlap))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given undirected edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
