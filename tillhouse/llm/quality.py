"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split by a hash of their text, so that exact duplicates land in the same split:

1. One third is used to fit each rule's *nominal* cutoff, the one that best separates bad from good documents.
2. The rest is the holdout set. For each stratum, it is used to test, from lenient to strict, how far the nominal
   cutoffs must be widened. A widening is certified if an exact binomial test rules out a false rejection rate
   above the limit. Fixed-sequence testing needs no correction within a stratum, and the significance level
   is divided among the strata (Bonferroni). This is "Learn then Test" (Angelopoulos et al., 2021).

With the configured confidence, the false rejection rate is therefore within the limit in all strata
simultaneously, provided that the labels are a random sample. If a stratum has too few labels to be certified,
the calibrated rules reject nothing in it. The guarantee applies to documents that pass the two fixed base rules.

This module uses only the DataFrame API. Texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lead,
    length,
    lit,
    log,
    max_by,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import select_texts, exclude_documents
from tillhouse.llm.expressions import let, window_hashes
from tillhouse.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
POSITION_BITS = 31

# Each rule limits a ratio, given as (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios are rounded up to thousandths, which bounds the cardinality of the grouping keys during fitting.
SCALE = 1000
FOLDS = 3


@dataclass(frozen=True)
class RiskConfig:
    """The false rejection limit, its confidence level, and the cost of a false rejection.

    `cost_of_good` is how many bad documents a nominal cutoff must reject to offset rejecting one good document.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    cost_of_good: int = 20

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the rate must lie between 0 and 1, and the confidence between 0.5 and 1"
            )


def _entries_with_duplicate_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Entries must sort by `key` so duplicates are adjacent."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, index - 1))) | (
                key(entry) == key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    N-grams are first sorted as integers, with a hash in the high bits and the position in the low bits. Only
    the few that share a hash are then compared as strings, so hash collisions do not affect the result.
    """

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
        ngram = concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return struct(ngram.alias("words"), start.alias("at"))

    hashes = window_hashes(
        words,
        REPEAT_WINDOW,
        lambda digest, start: shiftleft(digest, POSITION_BITS).bitwiseOR(start),
    )
    candidates = _entries_with_duplicate_key(
        hashes, lambda entry: shiftright(entry, POSITION_BITS)
    )
    starts = _entries_with_duplicate_key(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )["at"]
    positions = transform(
        starts, lambda start: array(*(start + i for i in range(REPEAT_WINDOW)))
    )
    return size(array_distinct(flatten(positions)))


def _text_counts(text: Column) -> Column:
    def build_counts(parts: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(parts["unusual"]) - length(
                regexp_replace(parts["unusual"], pattern, "")
            )

        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_punctuation": count_matching_chars(r"[^\p{L}\p{M}\p{N}]+"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Strip the common characters that no rule counts in one pass, so each rule's regex scans far less text.
        regexp_replace(text, r"[a-z\s]+", "").alias("unusual"),
    )
    return let(parts, build_counts)


def compute_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the rules, `base_failed`, `stratum` and `fold` for each document.

    Words are split on ASCII whitespace. A null or empty text has no words and fails the base rules. A null
    stratum becomes the empty string. See `documents` for how other edge cases are handled.
    """
    texts_df = select_texts(
        docs, coalesce(col(stratum).cast("string"), lit("")).alias("stratum")
    )
    fold = pmod(xxhash64("text"), lit(FOLDS))
    counts_df = texts_df.select(
        "doc_id",
        inline(array(_text_counts(col("text")))),
        "stratum",
        fold.alias("fold"),
    )
    n_words = col("n_words")
    return counts_df.withColumn(
        "base_failed",
        (n_words < MIN_WORDS)
        | (100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words),
    )


def _scaled_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return ceil(col(numerator) * SCALE / greatest(denominator, lit(1)))


def _fit_nominal_cutoffs(train_df: DataFrame, risk: RiskConfig) -> dict[str, int]:
    """Fit a cutoff for each rule with positive gain, midway between the highest kept and lowest rejected ratio."""
    ratios_df = train_df.select(
        "good", *(_scaled_ratio(rule).alias(rule) for rule in RULES)
    )
    gain = F.sum(when(col("good"), -risk.cost_of_good).otherwise(1))
    descending_window = Window.partitionBy("rule").orderBy(desc("share"))
    gains_df = (
        ratios_df.unpivot("good", list(RULES), "rule", "share")
        .groupBy("rule", "share")
        .agg(
            F.sum(gain).over(descending_window).alias("gain"),
            lead("share").over(descending_window).alias("below"),
        )
    )
    midpoint = floor((col("share") + col("below")) / 2)
    candidates_df = gains_df.where((col("gain") > 0) & col("below").isNotNull())
    return dict(
        sorted(
            candidates_df.groupBy("rule")
            .agg(max_by(midpoint, struct("gain", "share")))
            .collect()
        )
    )


def _required_widening(nominal: dict[str, int]) -> Column:
    """Return the smallest widening of the cutoffs that lets a document pass every rule."""
    return array_max(
        array(
            lit(0), *(_scaled_ratio(rule) - cutoff for rule, cutoff in nominal.items())
        )
    )


def tolerated_rejections(trials: Column, rate: float, alpha: Column) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1. `alpha` must be below 0.5.

    Equivalently, this is the largest count whose exact (Clopper-Pearson) upper confidence bound is at most `rate`.
    """

    def make_state(log_pmf: Column, cdf: Column, tolerated: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"),
            cdf.alias("total"),
            tolerated.cast("long").alias("tolerated"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["total"] + exp(acc["log_term"])
        next_log_pmf = acc["log_term"] + log(
            (trials - k) / (k + 1) * (rate / (1 - rate))
        )
        return make_state(
            next_log_pmf, cdf, when(cdf <= alpha, k).otherwise(acc["tolerated"])
        )

    initial_state = make_state(trials * math.log1p(-rate), lit(0.0), lit(-1))
    return aggregate(sequence(lit(0), floor(trials * rate)), initial_state, add_term)[
        "tolerated"
    ]


def _calibrate_widenings(
    good_holdout_df: DataFrame, nominal: dict[str, int], risk: RiskConfig
) -> DataFrame:
    histogram_df = materialize(
        good_holdout_df.groupBy(
            "stratum", _required_widening(nominal).alias("excess")
        ).count()
    )
    alpha = (1 - risk.confidence) / max(
        histogram_df.select("stratum").distinct().count(), 1
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(desc("excess"))
    )
    strata_df = (
        histogram_df.withColumn("at_least", cumulative_count)
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("n_holdout"),
            collect_list(struct("excess", "at_least")).alias("steps"),
        )
    )

    def select_min_widening(tolerated: Column) -> Column:
        required_widenings = F.filter(
            "steps", lambda step: step["at_least"] > tolerated
        )["excess"]
        return struct(
            tolerated.alias("tolerated"),
            when(tolerated >= 0, array_max(required_widenings)).alias("widening"),
        )

    calibration = let(
        tolerated_rejections(col("n_holdout"), risk.false_rejection, lit(alpha)),
        select_min_widening,
    )
    return materialize(
        strata_df.select("stratum", "n_holdout", inline(array(calibration)))
    )


@dataclass(frozen=True)
class Cutoffs:
    """Fitted cutoffs. A rule rejects ratios above its `nominal` cutoff plus the stratum's `widening`, in thousandths.

    `strata` has `stratum`, `n_holdout`, `tolerated` (allowed holdout rejections) and `widening` (null if uncertified).
    """

    nominal: dict[str, int]
    strata: DataFrame

    @classmethod
    def fit(
        cls, metrics_df: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
    ) -> Cutoffs:
        """Fit and calibrate the cutoffs using all `labels` (`doc_id`, `quality` 1 or 0).

        Null labels are ignored. If a document has several labels, the highest is used.
        """
        doc_labels_df = (
            labels.groupBy("doc_id")
            .agg((F.max(col("quality").cast("int")) > 0).alias("good"))
            .dropna()
        )
        labelled_df = metrics_df.where(~col("base_failed")).join(
            doc_labels_df, "doc_id"
        )
        nominal = _fit_nominal_cutoffs(labelled_df.where(col("fold") == 0), risk)
        return cls(
            nominal,
            _calibrate_widenings(
                labelled_df.where((col("fold") > 0) & col("good")), nominal, risk
            ),
        )

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add `kept`, `certified` (per stratum) and comma-separated `failed_rules`. A ratio at the cutoff passes."""
        failures = (
            when(_scaled_ratio(rule) > col("widening") + cutoff, rule)
            for rule, cutoff in self.nominal.items()
        )
        failed_rules = concat_ws(",", *failures)
        return metrics_df.join(
            self.strata.select("stratum", "widening"), "stratum", "left"
        ).select(
            *metrics_df.columns,
            (~col("base_failed") & (failed_rules == "")).alias("kept"),
            col("widening").isNotNull().alias("certified"),
            failed_rules.alias("failed_rules"),
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Compute quality metrics, fit the cutoffs on the labelled documents, and apply them to all documents."""
    metrics_df = materialize(compute_metrics(docs, stratum))
    return Cutoffs.fit(metrics_df, labels, risk).judge(metrics_df)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their original columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, stratum, risk).where(~col("kept"))
    )
