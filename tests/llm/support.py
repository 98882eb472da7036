"""Small test corpora and helpers. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable, Mapping
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import create_df, shared_data_dir
from tillhouse.llm.plans import WORD_VOCABULARY
from tillhouse.llm.tokens import TokenizerFile, resolve_vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two  Words ",
    "it's 2024, isn't it?\n\n\nYes.\n \nNo.   end  ",
    "naïve Straße ΣΟΦΟΣ İstanbul e\u0301 \u0301x 漢字 テスト 🙂🙂 a\u00a0b \u00a0 \u2003c \u3000d\u0085 e \x1c f\x00g",
    "before <|endoftext|> after",
    "x" * 3000,
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from alphabetic words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = (
        {"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in id_text_pairs
    )
    return create_df(spark, rows, "doc_id long, text string, lang string").coalesce(2)


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect rows into a dict keyed by `doc_id`. Values are scalars for one column and tuples for several."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), "a document has several rows"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


@cache
def word_vocabulary() -> TokenizerFile:
    return TokenizerFile.read(resolve_vocabulary_path(WORD_VOCABULARY))


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(text: str | None, name: str = WORD_VOCABULARY) -> list[int]:
    """Return reference token ids by encoding the full text with the `tokenizers` library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def query_documents(query: str, scale_factor: str = "sf0.001") -> list[tuple]:
    """Run a DuckDB query against the shared `documents` table and return its rows."""
    with duckdb.connect() as conn:
        conn.read_parquet(
            f"{shared_data_dir(scale_factor)}/documents.parquet"
        ).create_view("documents")
        return conn.execute(query).fetchall()


def load_shared_texts(scale_factor: str = "sf0.001") -> dict[int, str]:
    return dict(
        query_documents(
            "SELECT doc_id, text FROM documents ORDER BY doc_id", scale_factor
        )
    )
