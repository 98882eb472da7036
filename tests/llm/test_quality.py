from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from unicodedata import category

from pyspark.sql.functions import avg, col, crc32, expr, lit, pmod

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_corpus_df,
    random_text,
    load_shared_texts,
    split_words,
)
from tests.support import create_df, shared_data_dir, sorted_tuples
from tillhouse.llm import plans, quality
from tillhouse.llm.quality import (
    RULES,
    Cutoffs,
    RiskConfig,
    compute_metrics,
    tolerated_rejections,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
COUNT_COLUMNS = sorted(
    {name for ratio_columns in RULES.values() for name in ratio_columns}
)
METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in ["doc_id", "fold", *COUNT_COLUMNS])
    + ", stratum string, base_failed boolean"
)


def counted_plainly(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_counts(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "a a a",
            "a a a a",
            "a b c x a b c",
            "a\n \na\n \na \n<a>|\r\n<a>|\r\n",
            random_text(3, 49),
            random_text(3, 50),
        ],
        *[
            half_repeated,
            f"{half_repeated} {random_text(2, 3)}",
            random_text(4, 30_000, vocabulary=40),
        ],
        *load_shared_texts().values(),
    ]
    assert index_by_doc_id(
        compute_metrics(create_corpus_df(spark, texts)), *BASE_COLUMNS
    ) == dict(enumerate(map(counted_plainly, texts)))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "POSITION_BITS", 60)
    texts = [random_text(1, 400), random_text(2, 400, vocabulary=12), "ab c d a bc d"]
    assert index_by_doc_id(
        compute_metrics(create_corpus_df(spark, texts)), *BASE_COLUMNS
    ) == dict(enumerate(map(counted_plainly, texts)))


def test_capitals_and_punctuation_are_counted_in_every_script(spark):
    def reference_counts(text: str | None) -> tuple[int, int]:
        categories = [category(char) for word in split_words(text) for char in word]
        return categories.count("Lu"), sum(code[0] not in "LMN" for code in categories)

    texts = [*EDGE_CASE_TEXTS, "«ÉTÉ» ¿Qué? Ж-1 ½ 𝐀!!", *load_shared_texts().values()]
    assert index_by_doc_id(
        compute_metrics(create_corpus_df(spark, texts)), "n_capitals", "n_punctuation"
    ) == dict(enumerate(map(reference_counts, texts)))


def test_tolerated_rejections_match_exact_binomial_distribution(spark):
    def exact_critical_value(
        n: int, rate: Fraction = Fraction(1, 50), alpha: Fraction = Fraction(1, 80)
    ) -> int:
        pmf = (comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 20 + 1))
        return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 216, 217, 400, 1000, 5000]
    trials_df = create_df(spark, ({"n": n} for n in [*sample_sizes, 10**6]), "n long")
    actual = dict(
        trials_df.select(
            "n", tolerated_rejections(col("n"), 0.02, lit(0.0125))
        ).collect()
    )
    assert [actual[n] for n in sample_sizes] == list(
        map(exact_critical_value, sample_sizes)
    )
    assert (actual[216], actual[217]) == (-1, 0)
    # The normal approximation gives 20,000 - 2.24 * 140.
    assert abs(actual[10**6] - 19_686) <= 2


def test_cutoffs_widen_to_keep_good_documents_in_outlier_stratum(spark):
    rng, rows = random.Random(2), []

    def add_rows(
        n_rows: int,
        stratum: str,
        is_good: bool,
        symbol_range: tuple[int, int],
        folds: list[int],
        labelled: bool = True,
    ):
        for _ in range(n_rows):
            counts = {
                **dict.fromkeys(COUNT_COLUMNS, 0),
                "word_chars": 1000,
                "n_symbols": rng.randint(*symbol_range),
            }
            metadata = {
                "stratum": stratum,
                "good": is_good,
                "quality": int(is_good) if labelled else None,
                "base_failed": False,
            }
            rows.append(
                {"doc_id": len(rows), "fold": rng.choice(folds), **counts, **metadata}
            )

    add_rows(1500, "prose", True, (0, 20), [0, 1, 2])
    add_rows(300, "prose", False, (200, 900), [0, 1, 2])
    add_rows(1500, "code", True, (0, 400), [1, 2])
    add_rows(4000, "code", True, (0, 400), [1, 2], labelled=False)
    add_rows(100, "code", False, (600, 900), [1], labelled=False)
    add_rows(20, "rare", True, (0, 20), [1])
    add_rows(20, "rare", False, (600, 900), [1], labelled=False)
    metrics_df = create_df(
        spark, rows, f"{METRICS_SCHEMA}, good boolean"
    ).withColumnRenamed("good", "truth")
    labels_df = create_df(spark, rows + rows[:9], "doc_id long, quality int")
    cutoffs = Cutoffs.fit(metrics_df, labels_df, RiskConfig(false_rejection=0.02))

    assert (
        list(cutoffs.nominal) == ["symbols"]
        and 100 <= cutoffs.nominal["symbols"] <= 130
    )
    widening = dict(sorted_tuples(cutoffs.strata, "stratum", "widening"))
    assert (
        widening["prose"] == 0 and widening["code"] > 250 and widening["rare"] is None
    )
    rates_df = (
        cutoffs.judge(metrics_df)
        .groupBy("stratum", "truth")
        .agg(avg((~col("kept")).cast("int")))
    )
    rejection_rates = {
        (stratum, is_good): rate for stratum, is_good, rate in rates_df.collect()
    }
    assert 0 < rejection_rates["code", True] <= 0.02
    assert (
        rejection_rates["prose", True],
        rejection_rates["prose", False],
        rejection_rates["code", False],
    ) == (0, 1, 1)
    assert rejection_rates["rare", False] == 0


def test_fitted_rules_reject_low_quality_documents_that_pass_base_rules(spark):
    data_dir = shared_data_dir("sf0.1")
    evaluated_df = plans.quality_verdicts(spark, data_dir).join(
        plans.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert evaluated_df.where("base_failed AND kept").isEmpty()
    by_label = evaluated_df.where("certified AND NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(expr("avg(int(kept))")).collect())
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_false_rejection_bound_holds_on_held_out_labels(spark):
    data_dir = shared_data_dir("sf0.1")
    risk = RiskConfig()
    docs = plans.read_table(spark, data_dir)
    splits_df = docs.select(
        "doc_id", "lang", (pmod(crc32("text"), lit(2)) == 0).alias("held_out")
    )
    labels_df = plans.read_table(spark, data_dir, "labels").join(splits_df, "doc_id")
    evaluated_df = quality.evaluate_quality(
        docs, labels_df.where("NOT held_out"), risk=risk
    ).where("NOT base_failed")
    held_out_groups = evaluated_df.join(labels_df.where("held_out"), "doc_id").groupBy(
        "lang", "quality"
    )
    rejection_rates = held_out_groups.agg(expr("avg(int(NOT kept))")).collect()
    assert (
        max(rate for _, is_good, rate in rejection_rates if is_good)
        <= risk.false_rejection
    )
    assert min(rate for _, is_good, rate in rejection_rates if not is_good) >= 0.9
