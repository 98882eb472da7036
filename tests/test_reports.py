"""Tests for report parity between stored and derived star schemas, SQL parameters and published views."""

from __future__ import annotations

import inspect
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from tests.odd_snapshot import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_rows,
    create_df,
    sale,
    sorted_tuples,
)
from tillhouse.functions.times import utc_now
from tillhouse.jobs.medallion import build_silver
from tillhouse.layers.dates import Period
from tillhouse.layers.gold import build_gold
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.plans.reports import adhoc_star_query
from tillhouse.reports import dashboard, trends, views
from tillhouse.reports.star import DerivedStar, StoredStar
from tillhouse.schemas import BRONZE_SCHEMA, DIM_PRODUCT_SCHEMA
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.publish import VIEWS, Publication

MARCH = Period(date(2024, 3, 1), date(2024, 3, 31))

REPORTS = {
    name: report
    for module in (views, trends, dashboard)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__
    and not name.startswith(("_", "register", "standing"))
}


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Build a lakehouse whose product dimension has historical versions and duplicate current rows."""
    tables = generate_edge_case_tables(seed=3)
    lakehouse = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))
    lakehouse.dim_product.append(
        create_df(spark, tables["product_versions"], DIM_PRODUCT_SCHEMA)
    )
    build_silver(
        lakehouse,
        NOON.date(),
        create_df(spark, tables["bronze_transactions"], BRONZE_SCHEMA),
    )
    lakehouse.dim_product.append(lakehouse.dim_product.read().where("is_current"))
    build_gold(lakehouse)
    return lakehouse


@pytest.fixture(scope="module")
def stored(lake):
    return StoredStar.of(lake)


@pytest.fixture(scope="module")
def derived(lake):
    return DerivedStar(materialize(lake.silver.read()), NOON.date())


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_on_stored_and_derived_star_schemas(stored, derived, name):
    candidate_kwargs = {"period": MARCH, "now": NOON}
    kwargs = {
        key: value
        for key, value in candidate_kwargs.items()
        if key in inspect.signature(REPORTS[name]).parameters
    }
    stored_df, derived_df = (
        REPORTS[name](star, **kwargs) for star in (stored, derived)
    )
    assert stored_df.dtypes == derived_df.dtypes
    rows = stored_df.collect()
    assert rows
    assert_same_rows(rows, derived_df.collect())


def test_heatmap_and_region_options_are_sorted(derived):
    day_names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    cells = [
        (day_names.index(cell.day_name), cell.hour_of_day)
        for cell in trends.hourly_heatmap(derived).collect()
    ]
    assert cells == sorted(cells)
    regions_df = dashboard.get_region_options(derived)
    assert regions_df.collect() == sorted_tuples(regions_df)


@pytest.mark.parametrize(
    ("report", "columns", "falling"),
    [
        (trends.top_products_per_category, ["category", "category_rank"], False),
        (trends.store_percentiles, ["total_revenue"], True),
        (trends.region_monthly_growth, ["region", "year", "month"], False),
        (trends.segment_quarterly, ["customer_segment", "year", "quarter"], False),
        (trends.daily_count_flags, ["full_date"], True),
    ],
)
def test_trend_reports_are_sorted(derived, report, columns, falling):
    df = report(derived).select(columns)
    assert df.collect() == sorted_tuples(df)[:: -1 if falling else 1]


def test_kpis_return_one_row_when_no_sales_match(stored, derived):
    for star in (stored, derived):
        assert sorted_tuples(dashboard.kpis(star, MARCH, ["Nowhere"])) == [
            (0, None, None, None)
        ]


def test_sql_parameter_binding_prevents_injection(stored):
    statement = "SELECT count(*) FROM dim_store WHERE store_id = :store OR array_contains(:others, store_id)"
    assert stored.sql(statement, {"store": "S-1", "others": ["S-2"]}).first()[0] == 2
    # Synthetic SQL injection payloads.
    assert (
        stored.sql(
            statement, {"store": "' OR '1' = '1", "others": ["') OR (true"]}
        ).first()[0]
        == 0
    )


def test_unbound_sql_parameter_raises(spark, awkward):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        adhoc_star_query(
            spark,
            awkward,
            "SELECT * FROM dim_store WHERE array_contains(:regions, region)",
        )


def test_publish_is_idempotent_and_exposes_views_to_other_sessions(
    spark, stored, tmp_path
):
    database = Publication(spark, "published", str(tmp_path))
    database.set_clock(NOON)
    for _ in range(2):
        database.publish(stored)
    published = database.star()
    accepted_count = published.fact_sales.count()
    rejected_count = spark.table("published.fact_sales_rejected").count()
    assert (
        accepted_count
        and rejected_count
        and accepted_count + rejected_count == stored.fact_sales.count()
    )
    for table_df in (published.fact_sales, published.dim_product, published.dim_store):
        assert table_df.where("_loaded_at IS NULL").isEmpty()
    for view in ("v_top_products", "v_store_performance"):
        assert (
            spark.sql(f"SELECT sum(total_orders) FROM published.{view}").first()[0]
            == accepted_count
        )

    other_session = spark.newSession()
    for name, view in views.build_report_views(published, NOON).items():
        catalog_df = other_session.table(f"published.{name}")
        expected_rows = view.collect()
        assert expected_rows and catalog_df.dtypes == view.dtypes
        assert_same_rows(catalog_df.collect(), expected_rows)


def test_published_views_reflect_new_sales_and_clock_without_rewriting_other_partitions(
    spark, tmp_path
):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    database = Publication(spark, "live", str(tmp_path / "live"))

    def load_and_publish(*sales: dict) -> int:
        build_silver(
            lake, NOON.date(), create_df(spark, make_bronze_rows(*sales), BRONZE_SCHEMA)
        )
        build_gold(lake)
        return database.catch_up(lake)["fact_sales"]

    def count_recent_sales() -> int:
        return sum(
            row.transaction_count
            for row in database.read("v_recent_transactions").collect()
        )

    assert (
        load_and_publish(
            sale("a"), sale("old", transaction_timestamp="2024-01-01T09:00:00")
        )
        == 2
    )
    old_files = database.tables["fact_sales"].read([20240101]).inputFiles()
    assert (
        load_and_publish(
            sale("b"),
            sale("just now", transaction_timestamp=utc_now().isoformat()),
            sale("x", store_id=None),
        )
        == 3
    )
    assert database.catch_up(lake)["fact_sales"] == 0
    assert database.tables["fact_sales"].read([20240101]).inputFiles() == old_files
    assert sorted_tuples(database.read("v_store_performance"), "total_orders") == [(4,)]
    assert sorted_tuples(database.read("fact_sales_rejected"), "order_id") == [("x",)]

    assert {spark.catalog.getTable(f"live.{name}").tableType for name in VIEWS} == {
        "VIEW"
    }
    assert count_recent_sales() == 1
    database.set_clock(NOON + timedelta(hours=24))
    assert count_recent_sales() == 3
