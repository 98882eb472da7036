"""Tests comparing the generic operators with brute-force implementations on random data with one hot key."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ntile

from tests.support import NOON, assert_same_rows, create_df, sorted_tuples
from tillhouse.operators.deviations import Baseline, clip_outliers, trailing_sums
from tillhouse.operators.groups import with_group_rank, with_group_aggregates
from tillhouse.operators.history import check_versions, merge_versions, open_versions
from tillhouse.operators.joins import join_as_of, build_validity_timeline
from tillhouse.operators.ranking import ntile_from_position, with_rank_counts
from tillhouse.operators.sequences import find_gaps, merge_spells
from tillhouse.operators.sieve import split_by_bloom_filter

VERSIONS_SCHEMA = (
    "id string, tag string, effective_from date, effective_to date, is_current boolean"
)


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.4 else f"k{rng.randrange(25)}"


def random_versions(rng: random.Random, days: int = 30) -> list[dict]:
    """Generate SCD Type 2 rows with overlaps, gaps, duplicates, and open-ended, empty or inverted intervals."""
    versions = []
    for _ in range(200):
        start = rng.randrange(days)
        end = None if rng.random() < 0.15 else start + rng.randrange(-2, 12)
        validity = {
            "effective_from": day(start),
            "effective_to": day(end),
            "is_current": end is None,
        }
        versions += [
            {"id": skewed_key(rng), "tag": rng.choice("abcdef"), **validity}
        ] * rng.choice([1, 1, 2])
    return versions


def test_rank_counts_report_greater_and_equal_rows(spark):
    rng = random.Random(1)
    values = [
        500 if rng.random() < 0.3 else int(rng.gauss(0, 1) * 10 ** rng.randrange(8))
        for _ in range(600)
    ]
    values += [2**62, 2**62 + 1, -(2**62), *range(100_000, 100_020)]
    df = create_df(spark, ({"value": value} for value in [*values, None]), "value long")
    total_rows = len(values) + 1
    expected = [
        (value, sum(other > value for other in values), values.count(value), total_rows)
        for value in values
    ]
    assert_same_rows(
        with_rank_counts(df, "value").collect(),
        [*expected, (None, len(values), 1, total_rows)],
    )


def test_ntile_from_position_matches_builtin_ntile(spark):
    rows = (
        {"size": size, "place": position}
        for size in range(1, 14)
        for position in range(size)
    )
    builtin_ntile = ntile(4).over(Window.partitionBy("size").orderBy("place"))
    ntiles_df = create_df(spark, rows, "size long, place long").select(
        ntile_from_position(col("place"), col("size"), 4), builtin_ntile
    )
    assert all(actual == expected for actual, expected in ntiles_df.collect())


def test_finds_gaps_within_and_between_blocks(spark):
    rng = random.Random(2)
    boundaries = [0, 2**20, 5 * 2**20, 2**42, 3 * 2**42, 2**60]
    rows = [
        {
            "key": rng.choice([0, 0, 1, 2]),
            "number": rng.choice(boundaries) + rng.randrange(-6, 6),
            "seen": rng.randrange(99),
        }
        for _ in range(300)
    ]
    rows += [{"key": 3, "number": 2**20 + offset, "seen": 0} for offset in range(-3, 3)]
    rows += [
        {"key": 4, "number": number, "seen": number}
        for number in range(-70, 330)
        if number not in (63, 128, 191)
    ]
    seen_times = defaultdict(list)
    for row in rows:
        seen_times[row["key"], row["number"]].append(row["seen"])
    expected = [
        (key, low + 1, high - 1, high - low - 1, min(seen_times[key, high]))
        for (previous_key, low), (key, high) in pairwise(sorted(seen_times))
        if previous_key == key and high > low + 1
    ]
    assert (
        sorted_tuples(
            find_gaps(
                create_df(spark, rows, "key int, number long, seen int"),
                "key",
                "number",
                "seen",
            )
        )
        == expected
    )


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    def timestamp_at(minutes):
        return NOON + timedelta(minutes=minutes)

    intervals = [(0, 100), (10, 20), (130, 130), (160.001, 170), (160.001, 170)]
    rows = (
        {
            "id": "a",
            "first_seen": timestamp_at(start),
            "last_seen": timestamp_at(end),
            "n": 1,
        }
        for start, end in intervals
    )
    schema = "id string, first_seen timestamp_ntz, last_seen timestamp_ntz, n long"
    merged_df = merge_spells(
        create_df(spark, rows, schema), ["id"], "n", max_pause_seconds=1800
    )
    assert sorted_tuples(merged_df) == [
        ("a", timestamp_at(0), timestamp_at(130), 3),
        ("a", timestamp_at(160.001), timestamp_at(170), 2),
    ]


@pytest.mark.parametrize(("seed", "days"), [(3, 30), (4, 30), (5, 400)])
def test_as_of_join_selects_latest_valid_version(spark, seed, days):
    versions = random_versions(random.Random(seed), days)
    keys = {None, "new", *(version["id"] for version in versions)}
    probes = [
        {"id": key, "on": day(offset)}
        for key in keys
        for offset in [None, -9000, 9000, *range(-1, days + 15)]
    ]

    def find_latest_valid_version(key, as_of_date):
        key_versions = [v for v in versions if v["id"] == key]
        valid = [
            v
            for v in key_versions
            if as_of_date
            and v["effective_from"] <= as_of_date < (v["effective_to"] or date.max)
        ]
        return max(
            ((v["effective_from"], v["tag"]) for v in valid), default=(None, None)
        )

    timeline = build_validity_timeline(
        create_df(spark, versions, VERSIONS_SCHEMA),
        "id",
        "effective_from",
        "effective_to",
        ["tag"],
    )
    joined_df = join_as_of(
        create_df(spark, probes, "id string, on date"), timeline, "id", "on"
    )
    expected = [
        (probe["id"], probe["on"], *find_latest_valid_version(probe["id"], probe["on"]))
        for probe in probes
    ]
    assert_same_rows(
        sorted_tuples(joined_df, "id", "on", "effective_from", "tag"), expected
    )


def test_check_versions_compares_consecutive_versions(spark):
    versions = random_versions(random.Random(5))
    expected = []
    for key in {version["id"] for version in versions}:
        key_versions = [version for version in versions if version["id"] == key]
        intervals = sorted(
            (version["effective_from"], version["effective_to"] or date.max)
            for version in key_versions
        )
        gaps = sum(start > end for (_, end), (start, _) in pairwise(intervals))
        overlaps = sum(start < end for (_, end), (start, _) in pairwise(intervals))
        current_count = sum(version["is_current"] for version in key_versions)
        duplicate_tags = len(key_versions) - len(
            {version["tag"] for version in key_versions}
        )
        expected.append(
            (
                key,
                len(key_versions),
                current_count,
                duplicate_tags,
                gaps,
                overlaps,
                (current_count, gaps, overlaps) == (1, 0, 0),
            )
        )
    assert_same_rows(
        check_versions(
            create_df(spark, versions, VERSIONS_SCHEMA), "id", "tag"
        ).collect(),
        expected,
    )


def test_scd2_merge_expires_and_inserts_versions_in_one_step(spark):
    def make_version(key, tag):
        return {"id": key, "tag": tag, "effective_from": day(0), "is_current": True}

    existing = [
        make_version("same", "a"),
        make_version("changed", "a"),
        make_version("was null", None),
        make_version("unsold", "a"),
    ]
    existing += [make_version("doubled", "a"), make_version("doubled", "b")]
    existing += [
        make_version("back", "a") | {"effective_to": day(1), "is_current": False}
    ]
    latest_tags = {
        "same": "a",
        "changed": "b",
        "was null": "a",
        "doubled": "b",
        "back": "a",
        "new": "a",
    }
    latest_df = create_df(
        spark,
        ({"id": key, "tag": tag} for key, tag in latest_tags.items()),
        "id string, tag string",
    )
    source_df = open_versions(latest_df, day(9))
    merged_df = merge_versions(
        create_df(spark, existing, VERSIONS_SCHEMA), source_df, "id", ["tag"]
    )
    assert sorted_tuples(merged_df) == [
        ("back", "a", day(0), day(1), False),
        ("back", "a", day(9), None, True),
        ("changed", "a", day(0), day(9), False),
        ("changed", "b", day(9), None, True),
        ("doubled", "a", day(0), day(9), False),
        ("doubled", "b", day(0), None, True),
        ("new", "a", day(9), None, True),
        ("same", "a", day(0), None, True),
        ("unsold", "a", day(0), None, True),
        ("was null", None, day(0), day(9), False),
        ("was null", "a", day(9), None, True),
    ]
    assert sorted_tuples(
        merge_versions(merged_df, source_df, "id", ["tag"])
    ) == sorted_tuples(merged_df)


@pytest.mark.parametrize("sample", [False, True])
def test_trailing_baseline_matches_statistics_module(spark, sample):
    rng = random.Random(6)
    values = [10**13 + rng.randrange(5) for _ in range(20)]
    rows = (
        {"place": position, "value": value} for position, value in enumerate(values)
    )
    df = create_df(spark, rows, "place int, value long")
    baseline = Baseline(col("sums"), sample)
    sums_df = df.withColumn(
        "sums", trailing_sums(col("value"), Window.orderBy("place"), 5)
    ).where("place >= 2")
    stddev = statistics.stdev if sample else statistics.pstdev
    windows = {
        position: values[max(position - 5, 0) : position] for position in range(2, 20)
    }
    expected = [
        (position, statistics.fmean(window), stddev(window))
        for position, window in windows.items()
    ]
    assert_same_rows(
        sums_df.select("place", baseline.mean, baseline.std).collect(), expected
    )


def test_sigma_clipping_iterates_to_convergence_and_keeps_boundary_values(spark):
    def sigma_clip(values, passes=0):
        mean = Fraction(sum(values), len(values))
        variance = statistics.pvariance(map(Fraction, values))
        inliers = sorted(
            value for value in values if (value - mean) ** 2 <= 9 * variance
        )
        return (
            (inliers, passes)
            if len(inliers) == len(values)
            else sigma_clip(inliers, passes + 1)
        )

    series = [
        [7],
        [4] * 12,
        [1] * 9 + [2],
        [1] * 10 + [2],
        [1] * 40 + [4**power for power in range(1, 16)],
    ]
    df = create_df(
        spark, ({"values": values} for values in series), "values array<long>"
    )
    for values, clipped in df.select(
        "values", clip_outliers(col("values"), 3)
    ).collect():
        assert (clipped.kept, clipped.passes) == sigma_clip(values)
    assert [sigma_clip(values)[1] for values in series] == [0, 0, 0, 1, 15]


def test_bloom_filter_split_preserves_all_rows_with_few_false_positives(spark):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key", "id AS _bits")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(0, 9000, 50).selectExpr("int(id) AS key"), ["key"]
    )
    assert candidates_df.columns == df.columns and sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == sorted_tuples(df)
    assert {(key,) for key in range(0, 5000, 50)} <= set(
        sorted_tuples(candidates_df, "key")
    ) and candidates_df.count() < 110


def test_group_aggregates_and_ranks_cover_all_splits_of_skewed_group(spark):
    df = spark.range(3000).selectExpr("id", "least(id, 2) AS key")
    aggregates_df = with_group_aggregates(
        df, ["key"], "id", size=(F.sum, lit(1)), last=(F.max, col("id"))
    )
    assert sorted_tuples(aggregates_df, "key", "size", "last") == [
        (0, 1, 0),
        (1, 1, 1),
        *[(2, 2998, 2999)] * 2998,
    ]
    ranks = sorted_tuples(with_group_rank(df, "key", ["id"], "rank"), "key", "rank")
    assert ranks == [(0, 0), (1, 0), *((2, n) for n in range(2998))]
