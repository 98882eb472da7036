"""Tests comparing each deterministic plan with its reference SQL on shared, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, shared_data_dir, write_snapshot
from tillhouse.plans.catalog import discover_plans
from tillhouse.plans.sql import list_sql_plans, statement

# Each plan uses only about one core on small tables, so run several concurrently.
MAX_CONCURRENT_PLANS = 4

# Columns whose values the reference SQL cannot reproduce.
NONDETERMINISTIC_COLUMNS = {
    "bronze_stream_ingest": ["ingestion_timestamp", "batch_id"],
    "bronze_dead_letter": ["ingestion_timestamp", "batch_id"],
    "bronze_to_silver": ["processed_timestamp"],
    "silver_incremental_merge": ["processed_timestamp"],
    "silver_correction_upsert": ["processed_timestamp"],
    "raw_stage_load": ["ingestion_timestamp", "_loaded_at"],
    "raw_stage_rejects": ["reason"],
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sf0.001", "awkward", "empty"])
def comparisons(request, spark, awkward, empty):
    """Submit a SQL comparison on one snapshot for each plan selected in this run, and yield the futures by plan name."""
    data_dir = {"awkward": awkward, "empty": empty}.get(
        request.param
    ) or shared_data_dir(request.param)
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def compare(name: str) -> None:
        assert_matches_sql(
            discover_plans()[name](spark, data_dir),
            statement(name),
            data_dir,
            NONDETERMINISTIC_COLUMNS.get(name, ()),
        )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {name: pool.submit(compare, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
