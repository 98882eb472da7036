"""Detect and redact personal data (PII) using regex rules and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and international phone numbers are the *seeds*. Any other
token that looks like an identifier is a *candidate*. The surrounding words define lexical patterns, such as
`call me _`. Patterns and distinct values form a bipartite graph, which is scored iteratively:

- a pattern's confidence for a kind is the mean belief score of its values, smoothed to penalize low support;
- a candidate's belief score is the probability that at least one of its trusted patterns is correct (noisy-OR).

Accepted candidates raise the confidence of their other patterns in the next iteration. Confidence is computed
per kind, so a common word that precedes many kinds of identifier is never trusted.

Uses only the DataFrame API and shuffles only the matches and the texts being redacted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    forall,
    format_string,
    get,
    inline,
    isnull,
    left,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from tillhouse.llm.documents import deduplicate_by_id, select_texts
from tillhouse.llm.expressions import let
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.sources.scratch import materialize

# Regex for each seed kind. Possessive quantifiers and anchoring to the start of a run do not change the matches;
# they keep matching linear and avoid stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"
KINDS = (*SEED_PATTERNS, LEARNED_KIND)
# Alphanumeric runs joined by single separators, or by spaces between digits. Must contain a digit or `@`.
CANDIDATE_PATTERN = r"(?<![\p{L}0-9._@/-])(?=[A-Za-z._/-]*+[0-9@])[A-Za-z0-9]++(?:(?:[._@/-]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+"
CANDIDATE_LENGTH_RANGE = (6, 128)
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    `doubt` is a smoothing pseudocount: the number of extra incorrect values assumed for every pattern.
    `decay` discounts each hop away from the seeds to prevent semantic drift.
    Scoring runs until the belief scores converge, or for at most `turns` iterations if set.
    """

    turns: int | None = None
    min_confidence: float = 0.6
    doubt: float = 3.0
    decay: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.min_confidence < 1 and self.doubt > 0 and 0 < self.decay <= 1):
            raise ValueError(
                "confidence and decay must lie between 0 and 1, and doubt above 0"
            )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    terms = transform(split(reverse(digits), "").try_cast("array<int>"), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return {
        "email": lit(True),
        "ip": forall(
            split(value, r"\."),
            lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
        ),
        "card": when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        "phone": F.length(digits).between(9, 15),
        LEARNED_KIND: F.length(value).between(*CANDIDATE_LENGTH_RANGE)
        & value.rlike("[0-9@]"),
    }[kind]


def _regex_matches(kind: str, pattern: str) -> Column:
    """Return all matches in `text`, each with its end offset relative to the previous match's end (`step`)."""

    def build_matches(gaps: Column) -> Column:
        return transform(
            regexp_extract_all("text", lit(pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("place"),
                (F.length(gaps[index]) + F.length(value)).alias("step"),
                when(_is_valid(kind, value), value).alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(split("text", pattern), build_matches)


def _extract_mentions(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Extract valid matches with their code point offsets and surrounding context."""
    all_matches = concat(
        *(_regex_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    matches = select_texts(docs).select(
        "doc_id", inline(when(col("text").rlike("[0-9@]"), all_matches))
    )
    end = F.sum("step").over(Window.partitionBy("doc_id", "kind").orderBy("place"))
    with_offsets = matches.repartition("doc_id").select(
        "doc_id",
        "kind",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
    )
    return with_offsets.where(col("value").isNotNull())


def find_seeds(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `kind`, `start` and `end` of rule-based matches, leftmost and non-overlapping per kind."""
    return _extract_mentions(docs, SEED_PATTERNS).select(
        "doc_id", "kind", "start", "end"
    )


def _drop_candidates_overlapping_seeds(mentions: DataFrame) -> DataFrame:
    """Keep all seeds and any candidates that do not overlap a seed."""
    is_seed = col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("doc_id")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (
        (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    return (
        mentions.withColumn("wanted", is_seed | ~overlaps)
        .where("wanted")
        .drop("wanted")
    )


def _context_patterns() -> Column:
    """Build patterns from the preceding word: alone, or with the word before it, the next word or the value's shape."""
    before, after = (
        regexp_extract_all(lower(side), lit(r"\S+"), 0) for side in ("before", "after")
    )
    prev_word = try_element_at(before, lit(-1))
    second_prev_word = try_element_at(before, lit(-2))
    next_word = get(after, 0)
    shape = regexp_replace(regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]", "9")
    base = concat(prev_word, lit(" _"))
    extended = (
        concat(second_prev_word, lit(" "), base),
        concat(base, lit(" "), next_word),
        concat(base, shape),
    )
    return array_compact(array(base, *extended))


def _build_pattern_graph(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Build distinct (`pattern`, `value`) edges, pruning patterns with too few values to reach `min_confidence`."""
    edges = mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    min_support = config.doubt * config.min_confidence / (1 - config.min_confidence)
    degrees = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n_values"))
        .where(col("n_values") >= int(min_support))
    )
    return materialize(edges.join(materialize(degrees), "pattern"))


def _propagate_labels(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Propagate seed labels and return each discovered `value`, its inferred kind (`like`) and its `belief` score.

    Both sides of each join are materialized so that skewed keys can be split.

    An iteration with no new values can still raise belief scores, and thus a pattern's confidence, so the loop runs
    until nothing changes. It always converges: each value keeps its highest score, and scores are rounded and at most 1.
    """
    labels = seeds.limit(0)
    for _ in islice(count(), config.turns):
        confidence = F.round(
            F.sum("belief") / (F.max("n_values") + config.doubt), 6
        ).alias("confidence")
        pattern_scores = (
            graph.join(seeds.unionByName(labels), "value")
            .groupBy("pattern", "like")
            .agg(confidence)
        )
        trusted_patterns = materialize(
            pattern_scores.where(col("confidence") >= config.min_confidence)
        )
        belief = F.round(config.decay * (1 - product(1 - col("confidence"))), 6).alias(
            "belief"
        )
        propagated = (
            graph.join(trusted_patterns, "pattern").groupBy("value", "like").agg(belief)
        )
        combined = propagated.withColumn("settled", lit(False)).unionByName(
            labels.withColumn("settled", lit(True))
        )
        best_labels = combined.groupBy("value").agg(
            F.max(struct("belief", "like", "settled")).alias("best")
        )
        updated_labels = materialize(
            best_labels.join(seeds, "value", "left_anti").select("value", "best.*")
        )
        labels = updated_labels.drop("settled")
        if updated_labels.where(~col("settled")).isEmpty():
            break
    return labels


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return one row per PII span: `doc_id`, `kind`, `start`, `end` (code points, end exclusive), `like` and `belief`.

    Rule-based matches are always kept, with a belief of 1. `known` (`value`, `kind`) adds seeds of other kinds,
    such as a sample of customer numbers. A known or discovered value is reported wherever it does not overlap
    a rule-based match, as kind `identifier` with its inferred kind in `like`; ties go to the alphabetically last
    kind. Null and empty texts produce no spans. See `documents` for other input edge cases.
    """
    span_cols = ["doc_id", "kind", "start", "end"]
    all_mentions = _drop_candidates_overlapping_seeds(
        _extract_mentions(docs, {**SEED_PATTERNS, LEARNED_KIND: CANDIDATE_PATTERN})
    )
    mentions = materialize(
        all_mentions.select(
            *span_cols,
            lower("value").alias("value"),
            _context_patterns().alias("patterns"),
        )
    )
    rule_matches = mentions.where(col("kind") != LEARNED_KIND).withColumns(
        {"like": col("kind"), "belief": lit(1.0)}
    )
    seed_values = (
        rule_matches
        if known is None
        else rule_matches.select("value", "kind").union(
            known.select("value", "kind").dropna()
        )
    )
    by_value = seed_values.groupBy(lower("value").alias("value"))
    seeds = materialize(
        by_value.agg(F.max("kind").alias("like"), lit(1.0).alias("belief"))
    )
    labels = seeds.unionByName(
        _propagate_labels(_build_pattern_graph(mentions, config), seeds, config)
    )
    learned_matches = mentions.where(col("kind") == LEARNED_KIND).join(labels, "value")
    return rule_matches.select(*span_cols, "like", "belief").union(
        learned_matches.select(*span_cols, "like", "belief")
    )


def build_redaction_edits(spans: DataFrame) -> DataFrame:
    """Build disjoint edits (`doc_id`, `start`, `end`, `replacement`), merging overlaps under the first span's tag."""
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = spans.withColumn(
        "opens", col("start") >= coalesce(prev_max_end, lit(0))
    )
    tag = format_string("[%s]", upper(F.max(when(col("opens"), col("kind")))))
    return (
        with_group_starts.withColumn("mask", count_if("opens").over(span_window))
        .groupBy("doc_id", "mask")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            tag.alias("replacement"),
        )
        .drop("mask")
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted, disjoint edits to `text`. Uses a character array so slicing cost does not grow with the offset."""

    def rebuild_text(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        def build_segment(edit: Column, index: Column) -> Column:
            prev_end = coalesce(get(edits, index - 1)["end"], lit(0))
            return concat(slice_text(prev_end, edit["start"]), edit["replacement"])

        suffix = slice_text(element_at(edits, -1)["end"], size(chars))
        return concat(array_join(transform(edits, build_segment), ""), suffix)

    return when(edits.isNull(), text).otherwise(let(split(text, ""), rebuild_text))


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
    length: str | None = None,
) -> DataFrame:
    """Replace each PII span with a tag such as `[EMAIL]`, preserving all documents and their columns.

    Documents without spans, including those with null text, are unchanged. For redacted documents, the column
    named by `length`, if given, is set to the new character count.
    """
    sorted_edits = sort_array(collect_list(struct("start", "end", "replacement")))
    spans = find_personal_data(docs, config, known)
    edits = materialize(
        build_redaction_edits(spans).groupBy("doc_id").agg(sorted_edits.alias("edits"))
    )
    candidate_docs, clean_docs = split_by_bloom_filter(
        deduplicate_by_id(docs), edits, ["doc_id"]
    )
    joined = candidate_docs.select("doc_id", struct("*").alias("row")).join(
        edits, "doc_id", "left"
    )
    redacted_row = col("row").withField("text", col("text"))
    if length:
        redacted_row = redacted_row.withField(
            length, F.length("text").cast(docs.schema[length].dataType)
        )
    edited = joined.withColumn("text", _apply_edits(col("row.text"), col("edits")))
    return clean_docs.union(
        edited.select(
            inline(array(when(isnull("edits"), col("row")).otherwise(redacted_row)))
        )
    )
