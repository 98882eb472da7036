"""Boundary tests for data quality check suites, the quality gate and anomaly detection."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from tests.support import make_bronze_rows, create_df, sale, sorted_tuples
from tillhouse.layers.gold import build_fact_rows
from tillhouse.layers.silver import silver_orders
from tillhouse.quality.anomalies import detect_volume_anomalies
from tillhouse.quality.checks import Check, get_failed_rows, load_suite, run_suite
from tillhouse.quality.gate import run_quality_gate
from tillhouse.quality.profiles import check_schema_conformance
from tillhouse.quality.results import QualityStore
from tillhouse.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, SchemaError

RUN_DATE = date(2024, 4, 10)
ORDER_ID = "00000000-0000-4000-8000-000000000000"


@pytest.fixture
def items(spark):
    values = [
        ("ab", 1),
        ("ab", 5),
        ("ab", 5),
        ("ab\n", 6),
        ("AB", 0),
        (None, None),
        (None, 0),
    ]
    return create_df(
        spark,
        ({"code": code, "size": size} for code, size in values),
        "code string, size int",
    )


def test_each_check_type_counts_violations(spark, items):
    cases = [
        (Check("row_count", min=7, max=7), 0),
        (Check("row_count", max=6), 1),
        (Check("column_exists", "code"), 0),
        (Check("column_exists", "colour"), 1),
        (Check("not_null", "code"), 2),
        (Check("not_null", "colour"), 7),
        (Check("between", "size", min=1, max=5), 3),
        (Check("in_set", "code", values=["ab", None]), 2),
        (Check("regex", "code", pattern="a|[a-z]{2}"), 2),
        (Check("unique", "code"), 3),
        (Check("unique", "size", count="values"), 2),
        (Check("relationships", "code", parent="codes"), 4),
    ]
    suite = {
        "items": [
            Check(**vars(check) | {"name": f"{i:02}"})
            for i, (check, _) in enumerate(cases)
        ]
    }
    codes_df = create_df(spark, [{"code": "AB"}, {"code": "AB"}, {}], "code string")
    results_df = run_suite(suite, {"items": items, "codes": codes_df})
    outcomes = sorted_tuples(
        results_df, "expectation", "element_count", "unexpected_count", "success"
    )
    assert [outcome[1:] for outcome in outcomes] == [
        (7, violations, violations == 0) for _, violations in cases
    ]


def test_empty_table_fails_only_row_count_check(spark):
    results_df = run_suite(
        load_suite("silver"), {"silver": create_df(spark, [], SILVER_SCHEMA)}
    )
    assert results_df.count() == 7
    assert sorted_tuples(
        results_df.where("NOT success"), "expectation", "element_count"
    ) == [("row_count", 0)]


def test_custom_suites_are_loaded_from_json_and_validated(items, tmp_path):
    path = tmp_path / "own.json"
    path.write_text(
        json.dumps({"items": [{"expectation": "between", "column": "size", "max": 5}]})
    )
    assert sorted_tuples(get_failed_rows(items, load_suite(str(path))["items"])) == [
        ("ab\n", 6, "between", "size")
    ]
    for invalid_args in (["between", "size"], ["sorted", "size"], ["not_null"]):
        with pytest.raises(ValueError, match="check"):
            Check(*invalid_args)


def test_schema_conformance_raises_on_missing_column(items):
    with pytest.raises(SchemaError, match="order_id"):
        check_schema_conformance(items, {"silver": SILVER_SCHEMA})


def test_quality_gate_passes_clean_data_and_blocks_downstream_of_first_failure(
    spark, tmp_path
):
    store = QualityStore(spark, str(tmp_path))

    def run_gate(run_name, **overrides):
        bronze_df = create_df(
            spark, make_bronze_rows(sale(ORDER_ID, **overrides)), BRONZE_SCHEMA
        )
        silver_df = silver_orders(bronze_df)
        return [
            row[2:]
            for row in sorted_tuples(
                run_quality_gate(
                    bronze_df,
                    silver_df,
                    build_fact_rows(silver_df),
                    store,
                    run_name,
                    RUN_DATE,
                )
            )
        ]

    assert run_gate("12:00 / first") == [(0, "passed", True)] * 4
    for run_name in ("second", "second"):
        results = run_gate(run_name, product_id=None, quantity=0)
        assert results == [
            (0, "passed", False),
            (2, "failed", False),
            (1, "blocked", False),
            (0, "blocked", False),
        ]
    assert sorted_tuples(store.check_results.read().groupBy("run_name").count()) == [
        ("12:00 / first", 20),
        ("second", 20),
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([9, 11, 9, 11, 12], []),
        ([9, 11, 9, 11, 13], [(13, 10.0, 1.0, 3.0, "spike", "WARNING")]),
        ([9, 11, 0, 9, 11, 6], [(6, 10.0, 1.0, -4.0, "drop", "CRITICAL")]),
        ([5, 5, 5, 5, 50], []),
        ([9, 11, 9, 50], []),
        ([9, 11, *[0] * 12, 9, 11, 50], []),
    ],
    ids=[
        "exactly two",
        "exactly three",
        "skips empty days",
        "flat baseline",
        "short history",
        "stale history",
    ],
)
def test_volume_anomalies(spark, counts, expected):
    day_offsets = (
        days_ago
        for days_ago, count in enumerate(reversed(counts))
        for _ in range(count)
    )
    rows = (
        {"transaction_date": RUN_DATE - timedelta(days_ago)} for days_ago in day_offsets
    )
    anomalies_df = detect_volume_anomalies(
        create_df(spark, rows, "transaction_date date"), RUN_DATE, lookback=4
    )
    assert sorted_tuples(anomalies_df.drop("sale_date")) == expected
