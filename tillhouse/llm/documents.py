"""Input contract and shared helpers for the document operators in this package.

A document DataFrame has an integer `doc_id` column and a `text` column.

- Null text is treated as empty, and text is never truncated.
- Rows with a null `doc_id` are dropped, since they cannot be identified in the output.
- Rows are deduplicated by `doc_id`, keeping the lexicographically greatest text.
- Other columns are read only when explicitly passed to an operator, so column names cannot collide.
  Operators that filter or rewrite documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.sources.scratch import materialize


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, with all columns. Only IDs and candidate duplicates are shuffled."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = valid_docs.groupBy("doc_id").count().where(col("count") > 1)
    if duplicate_ids.isEmpty():
        return valid_docs
    candidates, unique_docs = split_by_bloom_filter(
        valid_docs, duplicate_ids, ["doc_id"]
    )
    deduped = candidates.groupBy("doc_id").agg(
        max_by(struct("*"), _text()).alias("row")
    )
    return materialize(unique_docs.union(deduped.select("row.*")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate by ID and select `doc_id`, a non-null `text` and any `extra_cols`."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"), _text().alias("text"), *extra_cols
    )


def join_documents(lookup: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `docs` to a materialized `lookup` on `doc_id`, using a Bloom filter to avoid shuffling unmatched rows."""
    return split_by_bloom_filter(docs, lookup, ["doc_id"])[0].join(lookup, "doc_id")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` with `exclusions` on `doc_id`, preserving all columns. Most rows bypass the shuffle."""
    excluded_ids = materialize(exclusions.select("doc_id"))
    candidates, unmatched = split_by_bloom_filter(
        deduplicate_by_id(docs), excluded_ids, ["doc_id"]
    )
    return unmatched.unionByName(candidates.join(excluded_ids, "doc_id", "left_anti"))
