"""End-to-end CLI tests that run commands in sequence, as an operator would, on a few synthetic sales."""

from __future__ import annotations

import json

import pytest

from tests.support import make_message, sale, sorted_tuples, write_parquet
from tillhouse.cli import main
from tillhouse.cli.reports import REPORTS
from tillhouse.functions.times import utc_now
from tillhouse.schemas import STAGED_FIELDS_SCHEMA, TOPIC_MESSAGE_SCHEMA

FIRST, SECOND = (f"0000000{number}-0000-4000-8000-000000000000" for number in (1, 2))
STAGED_RECORD = {
    "order_id": FIRST,
    "product_id": "P-1",
    "store_id": "S-1",
    "transaction_timestamp": "2024-04-10T12:00:00",
}


def make_cli_runner(spark, base_dir):
    """Return a function that runs CLI commands on tables under `base_dir`, with a separate path for Silver."""
    path_args = [
        "--root",
        base_dir / "root",
        "--path",
        f"silver={base_dir / 'elsewhere'}",
    ]
    return lambda *args: main([str(arg) for arg in (*path_args, *args)], spark)


@pytest.fixture
def run(spark, tmp_path):
    return make_cli_runner(spark, tmp_path)


@pytest.fixture(scope="module")
def run_on_built_tables(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    write_parquet(
        base_dir / "topic" / "1.parquet",
        [make_message(1, sale(FIRST)), make_message(3, "")],
        TOPIC_MESSAGE_SCHEMA,
    )
    write_parquet(
        base_dir / "stage" / "1.parquet", [STAGED_RECORD], STAGED_FIELDS_SCHEMA
    )
    run = make_cli_runner(spark, base_dir)
    for command in (
        ["all-layers", "--archive", base_dir / "topic"],
        ["load-stage", base_dir / "stage"],
        ["marts"],
    ):
        assert run(*command) == 0
    return run


def test_topic_pipeline_runs_through_reports_and_quality_gate(
    spark, run, tmp_path, capsys
):
    topic_dir = tmp_path / "topic"
    write_parquet(
        topic_dir / "1.parquet",
        [make_message(1, sale(FIRST)), make_message(2, "heartbeat")],
        TOPIC_MESSAGE_SCHEMA,
    )
    assert run("all-layers", "--archive", topic_dir) == 0
    assert (tmp_path / "elsewhere" / "transaction_date=2024-04-10").exists()
    assert run("gate") == 0
    after_first_run = utc_now()

    invalid_message = make_message(3, sale(SECOND, quantity=0))
    update_message = make_message(4, sale(FIRST, quantity=7))
    write_parquet(
        topic_dir / "2.parquet", [invalid_message, update_message], TOPIC_MESSAGE_SCHEMA
    )
    for command in (
        ["ingest", "--archive", topic_dir, "--once"],
        ["compact"],
        ["silver"],
        ["gold"],
    ):
        assert run(*command) == 0
    assert run("gate") == 1

    assert (
        run(
            "--output",
            tmp_path / "kpis",
            "report",
            "kpis",
            "--last-day",
            "2024-04-10",
            "--region",
            "Lakeside",
        )
        == 0
    )
    assert sorted_tuples(spark.read.parquet(str(tmp_path / "kpis"))) == [
        (2, 20.0, 10.0, 2)
    ]
    assert (
        run(
            "--output",
            tmp_path / "then",
            "report",
            "daily-revenue",
            "--as-of",
            after_first_run,
        )
        == 0
    )
    assert sorted_tuples(
        spark.read.parquet(str(tmp_path / "then")), "total_orders"
    ) == [(1,)]
    assert (
        run(
            "sql",
            "SELECT day_name FROM v_daily_revenue WHERE year = :year",
            "--parameters",
            '{"year": 2024}',
        )
        == 0
    )
    assert "Wednesday" in capsys.readouterr().out

    assert run("silver", "--since", "2024-01-01") == 0
    assert "bronze_rows=3, orders=2, inserted=0" in capsys.readouterr().out
    for command in (
        "correct",
        "quarantine",
        "product-history",
        "daily-revenue",
        "recover-sales",
        "compare-marts",
    ):
        assert run(command) == 0
    assert run("stream", "health", "--archive", topic_dir, "--once") == 0
    assert run("publish", "--database", "shop") == 0
    assert spark.table("shop.fact_sales").count() == 2
    assert sorted_tuples(spark.table("shop.v_daily_revenue"), "total_units_sold") == [
        (7,)
    ]


def test_file_pipeline_loads_files_and_validates_marts(run, tmp_path, capsys):
    write_parquet(
        tmp_path / "stage" / "1.parquet", [STAGED_RECORD], STAGED_FIELDS_SCHEMA
    )
    assert [
        run("load-stage", tmp_path / "stage"),
        run("marts"),
        run("check-marts"),
    ] == [0, 0, 0]

    write_parquet(
        tmp_path / "stage" / "2.parquet", [STAGED_RECORD], STAGED_FIELDS_SCHEMA
    )
    assert run("follow-stage", tmp_path / "stage", "--once") == 0
    assert run("refresh", "--retry-delay", 0) == 1

    exports_path = tmp_path / "sales.json"
    stores_path = tmp_path / "stores.csv"
    exports_path.write_text(json.dumps([sale(FIRST)]))
    stores_path.write_text(
        "store_id,store_name,region,state,city\nS-1,Harbour,Lakeside,XQ,Eastwick\nS-2\n"
    )
    capsys.readouterr()
    assert [
        run("load-exports", exports_path),
        run("load-list", stores_path, "--list", "stores"),
    ] == [0, 0]
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "{'loaded': 1, 'unreadable_files': 0, 'skipped_files': 0}",
        "{'loaded': 1, 'rejected': 1}",
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_stored_tables(run_on_built_tables, capsys, name):
    assert run_on_built_tables("report", name, "--last-day", "2024-04-10") == 0
    assert capsys.readouterr().out.startswith("+--")


def test_plan_runs_by_name(spark, awkward, capsys):
    assert main(["--root", awkward, "plan", "dash_kpis"], spark) == 0
    assert "order_count" in capsys.readouterr().out
