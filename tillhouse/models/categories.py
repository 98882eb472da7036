"""Product category prediction from product names.

The model is a decision list: each word in the training names maps to its most frequent category
with a confidence, and a name is classified by its highest-confidence word. The model is a table with
one row per word, fitted by aggregation and applied by a join, so the vocabulary stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from tillhouse.functions.keys import id_key
from tillhouse.functions.text import casefold, title_cased
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

PRODUCT_COLUMNS = ["product_id", "product_name"]
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Products whose key starts with one of these digits, 3 in 16, are held out for testing.
HOLDOUT_DIGITS = ("0", "1", "2")
# Pseudocount of counterexamples added to every word, so that rare words cannot get high confidence.
CONFIDENCE_SMOOTHING = 2


def label_products(catalog: DataFrame) -> DataFrame:
    """Return each distinct product ID and name with its `known_category` and `data_split` (train, test or unlabelled)."""
    products = (
        catalog.dropna(subset=PRODUCT_COLUMNS)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.min(nullif(title_cased(col("category")), lit(""))).alias("known_category")
        )
    )
    is_holdout = substring(id_key("product_id"), 1, 1).isin(*HOLDOUT_DIGITS)
    split = (
        when(isnull("known_category"), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return products.withColumn("data_split", split)


def _tokenize_product_name() -> Column:
    """Split the product name into distinct case-folded words."""
    return array_distinct(
        regexp_extract_all(casefold(col("product_name")), lit(WORD_PATTERN), 0)
    )


def fit_word_rules(train_df: DataFrame) -> DataFrame:
    """Return each `word` with its most frequent `category` and a smoothed `confidence`."""
    counts = (
        train_df.withColumn("word", explode(_tokenize_product_name()))
        .groupBy("word", "known_category")
        .count()
    )
    return counts.groupBy("word").agg(
        (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias("confidence"),
        F.max(struct("count", "known_category"))["known_category"].alias("category"),
    )


def predict_categories(catalog: DataFrame) -> DataFrame:
    """Return the output of `label_products` with a category predicted from each product's name.

    A name with no in-vocabulary words falls back to the most common training category.
    """
    products = materialize(label_products(catalog))
    train_df = products.where("data_split = 'train'")
    most_common = (
        train_df.groupBy("known_category")
        .count()
        .orderBy(desc("count"), "known_category")
        .first()
    )
    fallback = most_common.known_category if most_common else None

    candidates = join_lookup(
        products.withColumn("word", explode_outer(_tokenize_product_name())),
        fit_word_rules(train_df),
        "word",
    )
    top_category = F.max(struct("confidence", "category"))["category"]
    return candidates.groupBy(*products.columns).agg(
        coalesce(top_category, lit(fallback)).alias("predicted_category")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if it is empty."""
    is_correct = col("predicted_category").eqNullSafe(col("known_category"))
    return (
        predictions.where("data_split = 'test'")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )
