"""URL filtering with fixed rules, falling back to the likelihood ratio of two character language models.

One model is trained on allowed URLs and one on blocked URLs. Each is a variable-order Markov model over
URL bytes with Witten-Bell smoothing. A context is pruned unless it predicts clearly better than the next
shorter one, to which the model then backs off. A URL's score is its log-likelihood ratio per character,
which normalizes for length. Platt scaling, fitted on held-out URLs, converts the score into the
probability that the URL should be blocked.

Model size grows with the training data. The head (the most frequent contexts) is broadcast. The tail is
materialized and joined to the URLs' distinct n-grams, so the split point affects cost but not scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.tasks import (
    Batches,
    flatten_strings,
    map_batches,
    lengths_to_offsets,
    run_offsets,
    slice_text_batches,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_library

ALLOW, BLOCK = "allow", "block"
# An n-gram is packed into one integer, nine bits per symbol: 1 is the start token, 2 the end token, and bytes start at 3.
START, END, FIRST_BYTE, SYMBOL_BITS = 1, 2, 3, 9
ALPHABET_SIZE = 257
URL_SLICE_BYTES = 1 << 20
HOLDOUT_MODULUS = 5
SCORE_LIMIT = 20.0
NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """A rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on context length (`max_order`) and on broadcast n-grams (`head_grams`); other n-grams are joined."""

    max_order: int = 5
    head_grams: int = 200_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_order <= 6:
            raise ValueError("the order must lie between 0 and 6")


def _iter_ngrams(urls: pa.Array, max_order: int) -> Iterator[np.ndarray]:
    """Yield, for each order from 0, the n-grams ending at every byte and end token of the URLs."""
    data, offsets = flatten_strings(urls)
    ngrams = np.insert(data.astype(np.int64) + FIRST_BYTE, offsets[1:], END)
    previous_symbols = ngrams
    url_starts = offsets[:-1] + np.arange(len(urls))
    yield ngrams
    for order in range(1, max_order + 1):
        previous_symbols = np.roll(previous_symbols, 1)
        previous_symbols[url_starts] = START
        ngrams = ngrams | previous_symbols << SYMBOL_BITS * order
        yield ngrams


def _extract_longest_ngrams(urls: pa.Array, max_order: int) -> np.ndarray:
    *_, longest_ngrams = _iter_ngrams(urls, max_order)
    return longest_ngrams


def _build_ngram_masks(max_order: int) -> list[int]:
    """Return, for each order from 0, the bitmask that extracts that order's suffix from a longest n-gram."""
    return [(1 << SYMBOL_BITS * (order + 1)) - 1 for order in range(max_order + 1)]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


class CharacterModel:
    """An interpolated character n-gram model.

    P(c | context) = weight(context, c) + (1 - sum of the context's weights) * P(c | shorter context).
    """

    def __init__(self, ngrams: np.ndarray, weights: np.ndarray, max_order: int):
        sort_indices = np.argsort(ngrams)
        self.grams = ngrams[sort_indices]
        self.weights = weights[sort_indices]
        self.max_order = max_order
        context_starts = run_offsets(self.grams >> SYMBOL_BITS)[:-1]
        self.contexts = self.grams[context_starts] >> SYMBOL_BITS
        self.left_over = 1 - np.add.reduceat(self.weights, context_starts)

    def probabilities(self, urls: pa.Array) -> np.ndarray:
        """Return the conditional probability of every byte and end token of the URLs."""
        return self.gram_probabilities(_extract_longest_ngrams(urls, self.max_order))

    def gram_probabilities(self, longest_ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each longest n-gram's last symbol, given its context."""
        probability = 1 / ALPHABET_SIZE
        for ngrams in (
            longest_ngrams & mask for mask in _build_ngram_masks(self.max_order)
        ):
            backoff_weights = _lookup_sorted(
                self.contexts, self.left_over, ngrams >> SYMBOL_BITS, 1.0
            )
            probability = (
                _lookup_sorted(self.grams, self.weights, ngrams, 0.0)
                + backoff_weights * probability
            )
        return probability

    def mean_log_likelihood(self, urls: pa.Array) -> np.ndarray:
        lengths = np.diff(flatten_strings(urls)[1]) + 1
        return (
            np.add.reduceat(
                np.log(self.probabilities(urls)), lengths_to_offsets(lengths)[:-1]
            )
            / lengths
        )


def _select_informative_ngrams(counts: DataFrame) -> DataFrame:
    """Return the n-grams, with their `weight`, of contexts whose log-likelihood gain exceeds the BIC penalty.

    A context selected for either model is kept in both, so their ratio reflects the data rather than model structure.
    """
    context = shiftright("gram", SYMBOL_BITS)
    window = Window.partitionBy("blocked", context)
    total = F.sum("n").over(window)
    num_types = count("*").over(window)
    weighted = counts.withColumns(
        {
            "chance": col("n") / total,
            "weight": col("n") / (total + num_types),
            "kinds": num_types,
        }
    )
    context_bits = f"int((length(bin(gram)) - 1) div {SYMBOL_BITS} * {SYMBOL_BITS})"
    higher_order = weighted.withColumn(
        "shorter", expr(f"gram & (shiftleft(1L, {context_bits}) - 1)")
    )
    lower_order = weighted.selectExpr(
        "blocked", "gram AS shorter", "chance AS shorter_chance", "kinds AS parameters"
    )
    gain = F.sum(col("n") * log(col("chance") / col("shorter_chance"))).over(window)
    is_informative = (context == 0) | (gain > col("parameters") * log("symbols") / 2)
    flagged = higher_order.join(lower_order, ["blocked", "shorter"], "left").withColumn(
        "pays", is_informative
    )
    return flagged.withColumn(
        "pays", bool_or("pays").over(Window.partitionBy(context))
    ).where("pays")


def _fit_ngrams(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Fit and materialize the informative n-grams. `level` is the bit length of the context's count."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, URL_SLICE_BYTES):
            for blocked in (False, True):
                urls = batch["text"].filter(
                    batch["blocked"].to_numpy(zero_copy_only=False) == blocked
                )
                ngrams, counts = np.unique(
                    np.concatenate(list(_iter_ngrams(urls, config.max_order))),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "blocked": np.full(len(ngrams), blocked),
                        "gram": ngrams,
                        "n": counts,
                    }
                )

    partial_counts = map_batches(
        examples, count_ngrams, "blocked boolean, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("blocked", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("blocked").agg(
        (F.sum("n") / (config.max_order + 1)).alias("symbols")
    )
    weighted = _select_informative_ngrams(counts.join(broadcast(totals), "blocked"))
    level = length(
        F.bin(F.sum("n").over(Window.partitionBy(shiftright("gram", SYMBOL_BITS))))
    )
    return materialize(
        weighted.select("blocked", "gram", "weight", level.alias("level"))
    )


def _split_head_and_tail(
    ngrams: DataFrame, config: TrainingConfig
) -> tuple[dict[bool, CharacterModel], DataFrame | None]:
    """Split the n-grams into head models to broadcast and a tail table to join.

    The head holds the highest levels that fit the broadcast limit. The tail has one row per class and
    remaining context, or is None if none remain. A context is never more frequent than its suffixes,
    so smoothing always applies head contexts before tail contexts.
    """
    levels = sorted(ngrams.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in levels)
    max_tail_level = next(
        (
            row.level
            for row, size in zip(levels, cumulative_sizes)
            if size > config.head_grams
        ),
        0,
    )
    in_head = col("level") > max_tail_level
    labels, head_ngrams, weights = (
        column.to_numpy()
        for column in ngrams.where(in_head).drop("level").toArrow().columns
    )
    head = {
        label: CharacterModel(
            head_ngrams[labels == label], weights[labels == label], config.max_order
        )
        for label in (False, True)
    }
    if not max_tail_level:
        return head, None
    contexts = ngrams.where(~in_head).groupBy(
        "blocked", shiftright("gram", SYMBOL_BITS).alias("context")
    )
    weight_map = map_from_entries(sort_array(collect_list(struct("gram", "weight"))))
    backoff_weight = aggregate(
        map_values("weights"), lit(1.0), lambda acc, weight: acc - weight
    )
    return head, materialize(
        contexts.agg(weight_map.alias("weights")).withColumn(
            "left_over", backoff_weight
        )
    )


def _score_with_head(models: Broadcast, text: Column) -> Column:
    @arrow_udf("double")
    def log_likelihood_ratio(urls: pa.Array) -> pa.Array:
        allow_model = models.value[False]
        block_model = models.value[True]
        chunks = (
            batch["text"]
            for batch in slice_text_batches(
                [pa.record_batch({"text": urls})], URL_SLICE_BYTES
            )
        )
        ratios = [
            block_model.mean_log_likelihood(chunk)
            - allow_model.mean_log_likelihood(chunk)
            for chunk in chunks
        ]
        return pa.array(np.concatenate([np.empty(0), *ratios]))

    return log_likelihood_ratio(text)


def _compute_tail_adjustments(
    ngrams: DataFrame, models: Broadcast, tail: DataFrame
) -> DataFrame:
    """Compute the log-likelihood ratio adjustment (`shift`) for each longest `gram` with a context in the tail."""

    def log_gain(blocked: bool) -> Column:
        @arrow_udf("double")
        def head_probability(longest_ngrams: pa.Array) -> pa.Array:
            return pa.array(
                models.value[blocked].gram_probabilities(longest_ngrams.to_numpy())
            )

        steps = F.filter("steps", lambda step: step["blocked"] == blocked)
        head_prob = head_probability("gram")
        full_prob = aggregate(
            steps, head_prob, lambda acc, step: step["weight"] + step["left_over"] * acc
        )
        return log(full_prob / head_prob)

    suffixes = array(
        *(
            col("gram").bitwiseAND(mask)
            for mask in _build_ngram_masks(models.value[True].max_order)
        )
    )
    lookup_keys = ngrams.withColumn("part", explode(suffixes)).withColumn(
        "context", shiftright("part", SYMBOL_BITS)
    )
    weight = coalesce(try_element_at("weights", "part"), lit(0.0)).alias("weight")
    sorted_steps = sort_array(
        collect_list(struct("context", "blocked", weight, "left_over"))
    )
    matched = (
        lookup_keys.join(tail, "context")
        .groupBy("gram")
        .agg(sorted_steps.alias("steps"))
    )
    # Decimal sums are order-independent, so identical URLs get identical scores.
    return matched.select(
        "gram",
        (log_gain(True) - log_gain(False)).cast("decimal(18, 14)").alias("shift"),
    )


def _with_score(
    df: DataFrame, text: Column, models: Broadcast, tail: DataFrame | None
) -> DataFrame:
    """Add a `_score` column for `text`, using both the head and the tail of the models."""
    if tail is None:
        return df.withColumn("_score", _score_with_head(models, text))
    max_order = models.value[True].max_order

    def build_inverted_index(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, URL_SLICE_BYTES):
            ngrams = _extract_longest_ngrams(batch["text"], max_order)
            row_ids = np.repeat(
                batch["_row"].to_numpy(), np.diff(flatten_strings(batch["text"])[1]) + 1
            )
            sort_indices = np.argsort(ngrams, kind="stable")
            offsets = run_offsets(ngrams[sort_indices])
            postings = pa.ListArray.from_arrays(
                offsets.astype(np.int32), row_ids[sort_indices]
            )
            yield pa.record_batch(
                {"gram": ngrams[sort_indices[offsets[:-1]]], "rows": postings}
            )

    with_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
    ngram_index = map_batches(
        with_ids.select("_row", text.alias("text")),
        build_inverted_index,
        "gram long, rows array<long>",
    )
    adjustments = materialize(
        _compute_tail_adjustments(ngram_index.select("gram").distinct(), models, tail)
    )
    row_adjustments = ngram_index.join(adjustments, "gram").select(
        explode("rows").alias("_row"), "shift"
    )
    totals = row_adjustments.groupBy("_row").agg(
        F.sum("shift").cast("double").alias("_shift")
    )
    score = _score_with_head(models, text) + coalesce("_shift", lit(0.0)) / (
        octet_length(text) + 1
    )
    return (
        with_ids.join(totals, "_row", "left")
        .withColumn("_score", score)
        .drop("_row", "_shift")
    )


def _fit_platt_scaling(
    scores: np.ndarray, blocked: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Smoothed targets keep them finite for separable classes.

    If either class is missing, calibration is impossible and the score is left unscaled.
    """
    num_blocked = counts[blocked].sum()
    num_allowed = counts[~blocked].sum()
    if not (num_blocked and num_allowed):
        return 1.0, 0.0
    targets = np.where(
        blocked, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
    )
    features, coefficients = np.column_stack([scores, np.ones(len(scores))]), np.zeros(
        2
    )

    def log_loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (counts * (predicted - targets)), rcond=None
        )[0]
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(coefficients[0]), float(coefficients[1])


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    return _ascii_lower(coalesce(url, lit("")))


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: two broadcast head `models`, their `tail` table, and Platt scaling coefficients."""

    models: Broadcast
    tail: DataFrame | None
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, labelled_urls: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> UrlModel:
        """Fit the model on `url` and `verdict` columns, ignoring rows with a null verdict.

        Examples are deduplicated. A fifth of the URLs, chosen by hash, are held out for calibration and the
        rest are used for training. If either class has no training data, every probability is 0.5.
        """
        ship_library(labelled_urls.sparkSession)
        normalized = labelled_urls.select(
            _normalize_url(col("url")).alias("text"),
            (col("verdict") == BLOCK).alias("blocked"),
        )
        examples = materialize(normalized.dropna().distinct())
        is_holdout = pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0
        ngrams = _fit_ngrams(examples.where(~is_holdout), config)
        head, tail = _split_head_and_tail(ngrams, config)
        models = labelled_urls.sparkSession.sparkContext.broadcast(head)
        if ngrams.select("blocked").distinct().count() < 2:
            return cls(models, None, 0.0, 0.0)
        scored = _with_score(examples.where(is_holdout), col("text"), models, tail)
        clipped_score = greatest(lit(-SCORE_LIMIT), least("_score", lit(SCORE_LIMIT)))
        binned = scored.select(F.round(clipped_score, 3).alias("score"), "blocked")
        histogram = (
            binned.groupBy("score", "blocked")
            .count()
            .toArrow()
            .sort_by("blocked")
            .sort_by("score")
        )
        return cls(
            models,
            tail,
            *_fit_platt_scaling(*(column.to_numpy() for column in histogram.columns)),
        )

    def with_block_probability(self, df: DataFrame) -> DataFrame:
        """Add the `block_probability` of each `url`. A null URL is scored as an empty string."""
        scored = _with_score(df, _normalize_url(col("url")), self.models, self.tail)
        probability = 1 / (1 + exp(-(self.slope * col("_score") + self.intercept)))
        return scored.withColumn("block_probability", probability).drop("_score")


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the matching `rule` and `verdict` (null if no rule matches).

    The longest match takes precedence, with ties broken by rule order. A null URL, or one without `://`,
    has an empty host and path.
    """
    parts = [
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    parsed = pages.select(
        "page_id", "url", _ascii_lower(parts[0]).alias("host"), parts[1].alias("path")
    )
    host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_probability`.

    Rules take precedence over the model, and a probability equal to the threshold is allowed. If `model` is
    omitted, one is fitted on the URLs that match a rule. Null and duplicate rows are preserved, and only
    `page_id` and `url` are read.
    """
    labelled_urls = apply_rules(pages, rules)
    scored = (model or UrlModel.fit(labelled_urls)).with_block_probability(
        labelled_urls
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict)).drop("url")
