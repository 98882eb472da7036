"""Tokenize batches of texts, encoding each distinct word once.

The supported tokenizers never merge the last whitespace character before a word with the preceding text, or
a letter with a following full stop or comma. A text can therefore be split at those boundaries, and its token
ids are the concatenated ids of the parts. This module calls each part a *word*.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from struct import pack
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.tasks import as_bytes, flatten_strings, pack_binary

EncodeWords = Callable[[list[str]], Iterable[list[int]]]

TOKEN_ID_DTYPE = np.dtype("<u4")
# Enough for about a million words and their token ids.
WORD_CACHE_BYTES = 32 << 20
SMALL_WORD_COUNT = 4096
WORDS_PER_RUN = 128
TEXTS_PER_CALL = 16

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))
_IS_WHITESPACE = np.isin(_BYTE_VALUES, list(b" \t\n\v\f\r"))
# Non-ASCII whitespace starts with one of these four bytes in UTF-8.
_IS_NEVER_WHITESPACE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)
# The separator is a rare single-token word. Batchable words must not contain it, and must start with
# whitespace that forms a word boundary.
_WORD_SEPARATOR = b" ^"
_BATCHABLE_WORD_PATTERN = r"^[ \t\n][^\x00-\x20\xC2\xE1-\xE3^][^^]*$"
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_PROBE_WORDS = ["It's", " 42 ", " naïve", ",\n", "\nWords", "\t(end", ".) "]


class Vocabulary(Protocol):
    """A hashable description of a tokenizer that is small enough to send to every task."""

    def load(self) -> EncodeWords:
        """Build a function that encodes each word in a list independently."""


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True, repr=False)
class TokenizerFile:
    """The contents of a `tokenizers` JSON file. Special tokens are never added or recognised in the input text."""

    content: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a tokenizer file on the driver, so executors do not need access to `path`.

        Raise ValueError if the tokenizer merges tokens across word boundaries in a probe text.
        """
        vocabulary = cls(Path(path).read_text(encoding="utf-8"))
        full_text_ids, *per_word_ids = vocabulary.load()(
            ["".join(_PROBE_WORDS), *_PROBE_WORDS]
        )
        if full_text_ids != [
            token_id for token_ids in per_word_ids for token_id in token_ids
        ]:
            raise ValueError(
                f"{path} does not encode the words of a text independently"
            )
        return vocabulary

    def load(self) -> EncodeWords:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words: list[str]) -> Iterator[list[int]]:
            for start in range(0, len(words), TEXTS_PER_CALL):
                batch = words[start : start + TEXTS_PER_CALL]
                yield from (
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )

        return encode


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries. Each depends only on the character before it and the two after it."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidate_offsets = np.flatnonzero(data[:-1] <= 0x20)
    is_boundary[
        candidate_offsets[
            _IS_WHITESPACE[data[candidate_offsets]]
            & _IS_NEVER_WHITESPACE[data[candidate_offsets + 1]]
        ]
    ] = True
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ids of a batch of texts, with the offsets that delimit words and texts."""

    ids: np.ndarray
    word_ids: np.ndarray
    word_bytes: np.ndarray
    text_words: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        return self.word_ids[self.text_words]

    def ended_by(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with `end_id` appended to each text, and the adjusted text offsets."""
        offsets = self.text_ids
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Encodes texts, caching up to `capacity` bytes of words in Arrow arrays, which use a quarter of a dict's memory."""

    def __init__(self, encode_words: EncodeWords, capacity: int = WORD_CACHE_BYTES):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: list[pa.RecordBatch] = []

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        encoded = self._encode_words(
            [word.decode(errors="replace") for word in as_bytes(words)]
        )
        return pa.array(
            [pack(f"<{len(token_ids)}I", *token_ids) for token_ids in encoded],
            pa.binary(),
        )

    def _in_runs(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited runs, since the tokenizer's per-text overhead exceeds its per-word cost."""
        raw_words = as_bytes(words)
        runs = (
            _WORD_SEPARATOR.join(raw_words[start : start + WORDS_PER_RUN])
            + _WORD_SEPARATOR
            for start in range(0, len(raw_words), WORDS_PER_RUN)
        )
        encoded = self._encode_words([run.decode(errors="replace") for run in runs])
        token_ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        (separator_ids,) = self._encode_words([_WORD_SEPARATOR.decode()])
        word_ends = np.flatnonzero(np.isin(token_ids, separator_ids))
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return pack_binary(
            np.delete(token_ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words. Small inputs bypass the cache, as encoding them is faster."""
        if len(words) <= SMALL_WORD_COUNT:
            return self._one_by_one(words)
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        cache_hits = cache.filter(pc.is_in(cache["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        is_batchable = pc.match_substring_regex(cache_misses, _BATCHABLE_WORD_PATTERN)
        batchable = cache_misses.filter(is_batchable)
        unbatchable = cache_misses.filter(pc.invert(is_batchable))
        columns = [batchable, unbatchable], [
            self._in_runs(batchable),
            self._one_by_one(unbatchable),
        ]
        new_entries = pa.record_batch(
            list(map(pa.concat_arrays, columns)), schema=_WORD_CACHE_SCHEMA
        )
        self._remember(new_entries)
        lookup_table = pa.Table.from_batches([*cache_hits.to_batches(), new_entries])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup_table["word"]))
        )

    def _remember(self, new_entries: pa.RecordBatch) -> None:
        """Cache `new_entries`. Evict the most recent entries first, since common words tend to be cached early."""
        if new_entries.nbytes <= self._capacity:
            while (
                sum(batch.nbytes for batch in self._known) + new_entries.nbytes
                > self._capacity
            ):
                self._known.pop()
            self._known.append(new_entries)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_offsets = flatten_strings(texts)
        word_offsets = find_word_offsets(data, text_offsets)
        words = pack_binary(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_strings(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_word_offsets = np.searchsorted(word_offsets, text_offsets)
        return EncodedBatch(
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets // TOKEN_ID_DTYPE.itemsize,
            word_offsets,
            text_word_offsets,
        )


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a cached encoder that is reused across tasks in the same Python worker."""
    return Encoder(vocabulary.load())
