"""Pipeline that turns raw documents into token ids packed into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the input columns. See `tillhouse.llm.documents` for
how the stages handle nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.packing import assign_to_sequences
from tillhouse.llm.personal_data import redact
from tillhouse.llm.plans import SEQUENCE_TOKENS, read_table, build_training_chunks
from tillhouse.llm.quality import drop_low_quality
from tillhouse.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including null and empty texts. Cutoffs are fitted on the `labels` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest `doc_id`. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest `doc_id` in each connected component.

    Documents are linked when their five-word shingles have Jaccard similarity >= 0.8. Blank texts are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars` if present. No documents are filtered out."""
    return redact(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a 2,048-token sequence. Empty texts yield only the EOS token."""
    return assign_to_sequences(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
