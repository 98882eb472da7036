"""Detect license notices using MinHash LSH over sliding windows, verified by exact containment.

A text matches a template if one of its windows contains enough of the template's word shingles. Windows
are sized per template and overlap by half, so any span up to 25% longer than the template fits entirely
within one window, regardless of its position.

A window of `w` shingles containing `k` of a template's `m` shingles has a Jaccard similarity of at least
`k / (w + m - k)` with it. Each window size gets enough bands to meet the configured miss probability even
in that worst case. Signatures use only shingles that occur in some template. Other shingles cannot add to
containment, so dropping them only raises the similarity and avoids computing signatures for ordinary prose.

Each match is narrowed from its window to the shortest span covering its shingles. Matches compete only
where they overlap, as two versions of a notice do, so adjacent notices are all retained.

Uses only the DataFrame API and never shuffles document text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    exists,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    raise_error,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import select_texts
from tillhouse.llm.expressions import let, window_hashes
from tillhouse.llm.license_notices import NOTICES
from tillhouse.sources.scratch import materialize

# Broadcast template catalogues up to this many characters; for larger ones Spark chooses the join strategy.
BROADCAST_CHARS = 100_000
BUCKET_WORDS = 64


@dataclass(frozen=True)
class ScanConfig:
    """Scan settings: a match needs `containment` of a template's shingles; `miss_probability` bounds LSH misses."""

    shingle_words: int = 3
    containment: float = 0.8
    rows_per_band: int = 2
    miss_probability: float = 0.001

    def __post_init__(self) -> None:
        if not (0 < self.containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "containment and miss probability must lie between 0 and 1"
            )

    def shingles(self, text: Column) -> Column:
        """Return word shingle hashes in text order, ignoring case, punctuation and comment markers."""
        words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
        return let(
            words,
            lambda tokens: window_hashes(
                tokens, self.shingle_words, lambda digest, _: digest
            ),
        )

    def bands_for(self, similarity: Column) -> Column:
        """Return the minimum band count such that `(1 - similarity ** rows_per_band) ** bands <= miss_probability`."""
        return ceil(
            math.log(self.miss_probability)
            / log1p(-F.pow(similarity, self.rows_per_band))
        ).cast("int")

    def band_keys(self) -> Column:
        """Return one LSH key for each of a row's `bands`, computed from the MinHash values of its `shingles`."""

        def minhash(band: Column, row: int) -> Column:
            return array_min(
                transform("shingles", lambda shingle: xxhash64(band, lit(row), shingle))
            )

        return transform(
            sequence(lit(1), "bands"),
            lambda band: xxhash64(
                "stride", *(minhash(band, row) for row in range(self.rows_per_band))
            ),
        )


def build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], config: ScanConfig
) -> DataFrame:
    """Build one row per notice: its `shingles`, the number `needed` to match, window `stride` and LSH `bands`."""
    entries = [
        (license_id, text) for license_id, texts in notices.items() for text in texts
    ]
    columns = (
        lit([entry[i] for entry in entries]).cast("array<string>") for i in (0, 1)
    )
    indexed = spark.range(0, 1, 1, 1).select(
        posexplode(arrays_zip(*columns)).alias("template", "entry")
    )
    shingled = indexed.select(
        "template",
        col("entry.0").alias("license"),
        array_distinct(config.shingles(col("entry.1"))).alias("shingles"),
    )
    too_short_error = raise_error(
        format_string("a notice of %s is shorter than a shingle", "license")
    )
    n_shingles = when(size("shingles") > 0, size("shingles")).otherwise(too_short_error)
    templates = shingled.withColumns(
        {
            "needed": ceil(F.round(n_shingles * config.containment, 9)),
            "stride": F.pow(2, ceil(log2(n_shingles * 1.25))).cast("int"),
        }
    )
    min_similarity = col("needed") / (2 * col("stride") + n_shingles - col("needed"))
    return templates.withColumn(
        "bands",
        F.max(config.bands_for(min_similarity)).over(Window.partitionBy("stride")),
    )


def _assign_windows(hits: DataFrame) -> DataFrame:
    """Group hits into sliding windows, where window `n` covers positions `[(n - 1) * stride, (n + 1) * stride)`."""
    block = floor(col("place") / col("stride"))
    return (
        hits.withColumn("window", explode(array(block, block + 1)))
        .groupBy("doc_id", "stride", "bands", "window")
        .agg(
            collect_set("shingle").alias("shingles"),
            collect_list(struct("place", "shingle")).alias("hits"),
            F.min("needed").alias("fewest"),
        )
        .where(size("shingles") >= col("fewest"))
    )


def _link_occurrences(hits: Column) -> Column:
    """Return hits sorted by `place`, with the `previous` (or -1) and `next` (or null) position of the same shingle."""

    def link(sorted_hits: Column) -> Column:
        def link_hit(hit: Column, index: Column) -> Column:
            neighbours = (get(sorted_hits, index + step) for step in (-1, 1))
            prev_pos, next_pos = (
                when(other["shingle"] == hit["shingle"], other["place"])
                for other in neighbours
            )
            previous = coalesce(prev_pos, lit(-1))
            return struct(
                hit["place"].alias("place"),
                previous.alias("previous"),
                next_pos.alias("next"),
            )

        return sort_array(transform(sorted_hits, link_hit))

    by_shingle = transform(
        hits,
        lambda hit: struct(
            hit["shingle"].alias("shingle"), hit["place"].alias("place")
        ),
    )
    return let(sort_array(by_shingle), link)


def _minimal_covering_spans(linked_hits: Column) -> Column:
    """Return the `first` and `last` position of each shortest span covering all shingles in `linked_hits`.

    A span can drop its first hit only if it extends to the next occurrence of that shingle.
    """

    def append_next_end(acc: Column, hit: Column) -> Column:
        last = element_at(acc, -1)
        next_end = when(hit["next"].isNotNull(), greatest(last, hit["next"]))
        return when(last.isNull(), acc).otherwise(array_append(acc, next_end))

    def build_span(last: Column, index: Column) -> Column:
        first = linked_hits[index]["place"]
        return struct(
            (last - first).alias("length"), first.alias("first"), last.alias("last")
        )

    def keep_shortest(spans: Column) -> Column:
        return F.filter(spans, lambda span: span["length"] == spans[0]["length"])

    initial_end = array_max(
        F.filter(linked_hits, lambda hit: hit["previous"] < 0)["place"]
    )
    span_ends = array_compact(
        aggregate(linked_hits, array(initial_end), append_next_end)
    )
    return let(sort_array(transform(span_ends, build_span)), keep_shortest)


def _evidence_midpoint(match: Column) -> Column:
    return match["evidence"][shiftright(size(match["evidence"]) - 1, 1)]


def _dominates(other: Column, match: Column) -> Column:
    """Return whether `other` outscores `match` and covers at least half of its evidence, including the midpoint.

    Gaps are penalized because words from two adjacent notices can combine into a false match for a third.
    """

    def score(candidate: Column) -> Column:
        n_words = candidate["end_word"] - candidate["start_word"]
        tightness = size(candidate["places"]) - n_words
        return struct(
            candidate["containment"].alias("containment"),
            tightness.alias("tightness"),
            n_words.alias("words"),
        )

    shared = array_intersect(other["places"], match["evidence"])
    overlaps = array_contains(other["places"], _evidence_midpoint(match)) & (
        2 * size(shared) >= size(match["evidence"])
    )
    return (score(other) > score(match)) & overlaps


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Drop dominated matches. Each is compared only in its midpoint's bucket, which any dominating match must overlap.

    `places` holds the positions of all hits in a match; `evidence` holds the first position of each shingle.
    """
    output_cols = ["license", "start_word", "end_word", "containment"]

    def to_bucket(position: Column) -> Column:
        return floor(position / BUCKET_WORDS)

    def is_best_match(match: Column) -> Column:
        is_midpoint_bucket = to_bucket(_evidence_midpoint(match)) == col("stretch")
        return is_midpoint_bucket & ~exists(
            "matches", lambda other: _dominates(other, match)
        )

    return (
        matches.withColumn(
            "stretch",
            explode(sequence(to_bucket(col("start_word")), to_bucket(col("end_word")))),
        )
        .groupBy("doc_id", "stretch")
        .agg(collect_set(struct(*output_cols, "places", "evidence")).alias("matches"))
        .select("doc_id", inline(F.filter("matches", is_best_match)))
        .select("doc_id", *output_cols)
        .distinct()
    )


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return one row per detected notice: `doc_id`, `license`, `start_word`, `end_word` (exclusive) and `containment`.

    If two licenses match a span equally well, both are reported. A notice repeated verbatim produces one row
    per occurrence. Null and empty texts produce no rows. See `documents` for other input edge cases.
    """
    templates = materialize(build_templates(docs.sparkSession, notices, config))
    should_broadcast = (
        sum(len(text) for texts in notices.values() for text in texts)
        <= BROADCAST_CHARS
    )

    def prepare_lookup(df: DataFrame) -> DataFrame:
        return broadcast(df) if should_broadcast else materialize(df)

    by_shingle = templates.withColumn("shingle", explode("shingles")).groupBy(
        "shingle", "stride", "bands"
    )
    shingles = select_texts(docs).select(
        "doc_id", posexplode(config.shingles(col("text"))).alias("place", "shingle")
    )
    windows = _assign_windows(
        shingles.join(
            prepare_lookup(by_shingle.agg(F.min("needed").alias("needed"))), "shingle"
        )
    )

    template_bands = templates.select(
        "template", explode(config.band_keys()).alias("band")
    )
    window_bands = windows.select(
        "doc_id", "hits", explode(config.band_keys()).alias("band")
    )
    candidates = (
        window_bands.join(prepare_lookup(template_bands), "band")
        .drop("band")
        .distinct()
        .join(prepare_lookup(templates), "template")
    )

    template_hits = F.filter(
        "hits", lambda hit: array_contains("shingles", hit["shingle"])
    )
    n_matched = size(array_distinct(template_hits["shingle"]))
    verified = candidates.where(n_matched >= col("needed")).select(
        "doc_id",
        "license",
        _link_occurrences(template_hits).alias("hits"),
        (n_matched / size("shingles")).alias("containment"),
    )
    first, last = col("first"), col("last")
    span_hits = F.filter("hits", lambda hit: hit["place"].between(first, last))
    matches = verified.select("*", inline(_minimal_covering_spans(col("hits")))).select(
        "doc_id",
        "license",
        first.alias("start_word"),
        (last + config.shingle_words).alias("end_word"),
        "containment",
        span_hits["place"].alias("places"),
        F.filter(span_hits, lambda hit: hit["previous"] < first)["place"].alias(
            "evidence"
        ),
    )
    return _select_best_matches(matches)
