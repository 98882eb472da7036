"""Predefined pipelines that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from tillhouse.llm import byte_bpe, packing, personal_data, token_counts
from tillhouse.llm.documents import select_texts
from tillhouse.llm.exact_dedup import find_duplicate_groups
from tillhouse.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from tillhouse.llm.licenses import find_licenses
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.tasks import materialize_python_output
from tillhouse.llm.token_files import TokenStore
from tillhouse.llm.tokens import TokenizerFile, resolve_vocabulary_path
from tillhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillhouse.sources.scratch import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
STREAM_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 2048
NEAR_DUPLICATE_CONFIG = SimilarityConfig(words=3, threshold=0.9)
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB reference query for `exact_copies`, used in tests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB reference query for `near_copies`, used in tests.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), entries AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN entries USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT x.doc_id, y.doc_id AS other
    FROM (entries JOIN sizes USING (doc_id)) x JOIN (entries JOIN sizes USING (doc_id)) y USING (shingle)
    WHERE x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 90 * (x.n_shingles + y.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the file or directory `<table>.parquet` under `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _collect_per_document(
    docs: DataFrame, matches: DataFrame, entry: Column
) -> DataFrame:
    """Return each `doc_id` with a sorted array of its entries in `found`, empty if it has no matches."""
    entries_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_list(entry)).alias("found")
    )
    return (
        select_texts(docs)
        .join(entries_by_doc, "doc_id", "left")
        .select("doc_id", coalesce("found", array()).alias("found"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `licenses` and `notices` (`license:start_word:end_word`), both comma-separated."""
    docs = read_table(spark, data_dir)
    label = concat_ws(":", "license", "start_word", "end_word").alias("label")
    entry = struct("start_word", "license", "containment", label)
    return _collect_per_document(docs, find_licenses(docs), entry).select(
        "doc_id",
        size("found").cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct("found.license")), ",").alias("licenses"),
        array_join("found.label", ",").alias("notices"),
        array_max("found.containment").alias("best_containment"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, token count and checksum."""
    vocabulary = TokenizerFile.read(resolve_vocabulary_path(WORD_VOCABULARY))
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    reloaded = store.write(
        read_table(spark, data_dir), vocabulary, STREAM_END_ID
    ).read()
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a Jaccard similarity of at least 0.9 over three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using thresholds certified per language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "certified", "failed_rules"
    )


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token counts before and after PII masking, and the number of re-encoded characters."""
    docs = read_table(spark, data_dir)
    vocabulary = TokenizerFile.read(resolve_vocabulary_path(WORD_VOCABULARY))
    trees = materialize_python_output(token_counts.count_tokens(docs, vocabulary))
    masked_counts = token_counts.apply_edits(
        docs,
        trees,
        personal_data.build_redaction_edits(personal_data.find_seeds(docs)),
        vocabulary,
    )
    original_counts = trees.select("doc_id", col("n_tokens").alias("n_tokens_before"))
    return original_counts.join(masked_counts, "doc_id", "left").select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        coalesce("n_tokens", "n_tokens_before").alias("n_tokens_masked"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_edits", "reencoded_chars")
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a hash of its seed spans, and all `spans` as `kind:start:end`."""
    docs = read_table(spark, data_dir)
    kind_order = array_position(lit(list(personal_data.KINDS)), col("kind")).alias(
        "order"
    )
    entry = struct(
        kind_order,
        "start",
        "kind",
        concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def get_labels(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))["label"]

    return _collect_per_document(
        docs, personal_data.find_personal_data(docs), entry
    ).select(
        "doc_id",
        *(
            size(get_labels(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_PATTERNS
        ),
        sha2(array_join(get_labels(*personal_data.SEED_PATTERNS), ","), 256).alias(
            "base_sha256"
        ),
        array_join("found.label", ",").alias("spans"),
        size(get_labels(personal_data.LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 hash of its text."""
    docs = read_table(spark, data_dir)
    return find_duplicate_groups(docs).join(
        select_texts(docs).select("doc_id", sha2("text", 256).alias("text_sha256")),
        "doc_id",
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, each with its token `ids` and their checksum."""
    vocabulary = TokenizerFile.read(resolve_vocabulary_path(WORD_VOCABULARY))
    chunks = packing.chunk_documents(docs, vocabulary, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chunk of the corpus to a training sequence, keeping checksums but dropping the token ids."""
    return packing.assign_to_sequences(
        build_training_chunks(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token ids and decoded text."""
    vocabulary = byte_bpe.RankFile.read(resolve_vocabulary_path(BYTE_VOCABULARY))
    return byte_bpe.encode(
        read_table(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to models trained on the URLs that match a rule."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
