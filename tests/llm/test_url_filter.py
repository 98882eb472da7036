"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import random_text
from tests.support import create_df, shared_data_dir, sorted_tuples
from tillhouse.llm import plans
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    TrainingConfig,
    UrlModel,
    apply_rules,
    classify_urls,
)

PAGE_SCHEMA = "page_id long, url string, host string, verdict string"


def create_pages_df(spark, urls):
    rows = (
        {"page_id": n, "url": url, "host": "clash", "verdict": "clash"}
        for n, url in enumerate(urls)
    )
    return create_df(spark, rows, PAGE_SCHEMA)


def generate_labelled_urls(seed: int, count: int) -> list[dict]:
    """Generate labelled URLs with 10% label noise."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_spam = rng.random() < 0.4
        topic = rng.choice(
            ["casino", "pills", "free-bets"] if is_spam else ["docs", "library", "news"]
        )
        site, page = random_text(rng.getrandbits(32), 2).split()
        verdict = BLOCK if is_spam != (rng.random() < 0.1) else ALLOW
        rows.append(
            {
                "url": f"https://{site}.example/{topic}/{page}",
                "verdict": verdict,
                "spam": is_spam,
            }
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(
        create_df(
            spark,
            [*generate_labelled_urls(1, 8000), {"url": "no verdict"}],
            "url string, verdict string",
        )
    )


def test_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/1?q=/de/#x": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?x=/en/": ("example.net", "", None, None),
        "http://example.com/de": ("example.com", "/de", None, None),
        "http://internet/": ("internet", "/", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "a://org/fr/\nb://net/": ("org", "/fr/\nb://net/", "org/fr/", ALLOW),
        "://É.ORG#/fr/": ("É.org", "", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = sorted_tuples(
        apply_rules(create_pages_df(spark, cases), plans.URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize(
    "context", [b"", b"https://wa.example/cas", b"never seen \xff"]
)
def test_next_byte_probabilities_are_positive_and_sum_to_one(model, context):
    for class_model in model.models.value.values():
        urls = [context, *(context + bytes([byte]) for byte in range(256))]
        probabilities = [
            class_model.probabilities(pa.array([url], pa.binary()))[len(context)]
            for url in urls
        ]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)


def test_model_is_accurate_and_calibrated_on_holdout_urls(spark, model):
    holdout = generate_labelled_urls(2, 2000)
    predictions = (
        classify_urls(
            create_pages_df(spark, [row["url"] for row in holdout]), [], model
        )
        .orderBy("page_id")
        .collect()
    )
    is_blocked = np.array([row.verdict == BLOCK for row in predictions])
    assert np.mean(is_blocked == [row["spam"] for row in holdout]) > 0.95
    residuals = np.array(
        [
            (row["verdict"] == BLOCK) - prediction.block_probability
            for row, prediction in zip(holdout, predictions)
        ]
    )
    assert (
        abs(residuals[is_blocked].mean()) < 0.08
        and abs(residuals[~is_blocked].mean()) < 0.08
    )


def test_host_skew_does_not_change_rare_host_verdicts(spark):
    rng = random.Random(3)
    host_verdicts = {
        "".join(rng.choices("bcdfgjkqruvwy", k=12)): verdict
        for verdict in [ALLOW, BLOCK] * 10
    }
    rows = (
        {"url": f"https://{host}.example/{n}", "verdict": host_verdicts[host]}
        for host in host_verdicts
        for n in range(40)
    )
    rare_hosts_df = create_df(spark, rows, "url string, verdict string")
    verdict_expr = f"if(id % 2 = 0, '{ALLOW}', '{BLOCK}')"
    hot_host_df = spark.range(40_000).selectExpr(
        "concat('https://hot.example/', repeat('z', 800), id)", verdict_expr
    )
    holdout_df = create_pages_df(
        spark, [f"https://{host}.example/77" for host in host_verdicts]
    )
    for train_df in (rare_hosts_df, rare_hosts_df.union(hot_host_df)):
        predictions_df = classify_urls(holdout_df, [], UrlModel.fit(train_df))
        assert sorted_tuples(predictions_df, "page_id", "verdict") == list(
            enumerate(host_verdicts.values())
        )


@pytest.mark.parametrize("head_grams", [0, 300])
def test_head_tail_split_matches_full_model_probabilities(spark, model, head_grams):
    train_df = create_df(
        spark, generate_labelled_urls(1, 8000), "url string, verdict string"
    )
    split_model = UrlModel.fit(train_df, TrainingConfig(head_grams=head_grams))
    assert model.tail is None and split_model.tail is not None
    assert (
        sum(len(class_model.grams) for class_model in split_model.models.value.values())
        <= head_grams
    )
    holdout_df = create_pages_df(
        spark,
        [
            None,
            "",
            "http://É" + "é" * 5000,
            *(row["url"] for row in generate_labelled_urls(2, 200)),
        ],
    )
    expected, actual = (
        sorted_tuples(
            classify_urls(holdout_df.union(holdout_df), [], url_model),
            "page_id",
            "block_probability",
        )
        for url_model in (model, split_model)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-9)


def test_handles_edge_case_urls_and_missing_training_examples(spark, model):
    edge_cases_df = create_pages_df(
        spark, [None, "", "http://a.net/", "http://a.net/", "http://" + "é" * 600_000]
    )
    verdicts = sorted_tuples(
        classify_urls(edge_cases_df, plans.URL_RULES), "page_id", "verdict"
    )
    assert verdicts == list(enumerate([ALLOW, ALLOW, BLOCK, BLOCK, ALLOW]))
    assert (
        classify_urls(edge_cases_df.union(edge_cases_df), [], model)
        .where("block_probability BETWEEN 0 AND 1")
        .count()
        == 10
    )
    assert classify_urls(create_pages_df(spark, []), plans.URL_RULES).collect() == []


def test_model_agrees_with_rules_on_shared_pages(spark):
    predictions = plans.url_verdicts(spark, shared_data_dir("sf0.1")).collect()
    assert len(predictions) == 2500 and {
        row.verdict for row in predictions if row.rule is None
    } == {ALLOW, BLOCK}
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == BLOCK)
                for row in predictions
                if row.rule
            ]
        )
        > 0.9
    )
