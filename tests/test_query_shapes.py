"""Tests for the physical plan properties that determine job performance on very large, skewed tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from tests.support import NOON, make_bronze_rows, create_df, sale, sorted_tuples
from tillhouse.layers.dates import Period
from tillhouse.layers.gold import (
    build_gold,
    build_fact_rows,
    merge_facts,
    with_load_time,
)
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.silver import merge_new_orders
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import with_rank_counts
from tillhouse.plans.catalog import discover_plans
from tillhouse.reports import dashboard, views
from tillhouse.reports.star import StoredStar
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.session import scoped_settings
from tillhouse.sources import tables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.warehouse.publish import Publication
from tillhouse.warehouse.tables import Warehouse

# Simulate a large table with a few megabytes: disable auto-broadcast and lower size limits so a hot key counts as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}

SINGLE_PASS_PLANS = [
    "v_daily_revenue",
    "v_store_performance",
    "v_revenue_by_region_month",
    "v_payment_analysis",
    "top_products_per_category",
    "region_monthly_growth",
    "revenue_geography_rollup",
    "dash_kpis",
    "dash_top_products",
    "dq_relationships",
    "layer_schema_conformance",
    "anomaly_store_revenue",
    "store_revenue_forecast",
]


def physical_plan(df: DataFrame) -> str:
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def final_physical_plan(df: DataFrame) -> str:
    checksum_df = df.agg(bit_xor(xxhash64(*df.columns)))
    checksum_df.collect()
    return physical_plan(checksum_df)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    ids_df = spark.range(120_000, numPartitions=8)
    return materialize(
        ids_df.selectExpr(
            "id", "if(id % 3 = 0, 0, id % 997) AS key", "md5(string(id)) AS load"
        )
    )


@pytest.mark.parametrize("name", SINGLE_PASS_PLANS)
def test_plan_scans_bronze_once_and_parses_timestamps_once(spark, awkward, name):
    plan = physical_plan(discover_plans()[name](spark, awkward))
    assert plan.count("bronze_transactions.parquet") == 1
    assert plan.count("RLIKE") == 1
    assert not re.search("raw_json|Python|CartesianProduct|NestedLoop", plan)


def test_report_prunes_unused_columns(spark, awkward):
    plan = physical_plan(discover_plans()["dash_hourly_volume"](spark, awkward))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "order_id",
        "ingestion_timestamp",
        "kafka_partition",
        "kafka_offset",
        "transaction_timestamp",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns


def test_duplicate_keys_are_dropped_before_shuffle(skewed):
    plan = physical_plan(last_per_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_uses_broadcast_join_when_small_and_skew_join_when_large(spark, skewed):
    lookup_df = last_per_key(skewed, ["key"], ["id"]).selectExpr("key", "id AS latest")
    assert "hashpartitioning" not in final_physical_plan(
        join_lookup(skewed, lookup_df, "key")
    )
    with scoped_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in final_physical_plan(join_lookup(skewed, lookup_df, "key"))


def test_sql_query_broadcasts_date_dimension(spark, awkward):
    with scoped_settings(spark, LARGE_SCALE_CONF):
        plan = physical_plan(discover_plans()["adhoc_star_query"](spark, awkward))
    assert "BroadcastHashJoin [date_key" in plan


def test_ranking_uses_skew_join_for_large_tie_groups(spark, skewed):
    with scoped_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in final_physical_plan(with_rank_counts(skewed, "key"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    df = skewed.where("key < 3")
    table = Table(spark, str(tmp_path), df.schema, partition_by="key")
    with scoped_settings(spark, LARGE_SCALE_CONF):
        table.append(df)
    assert len(table.read([0]).inputFiles()) > 1


def test_merge_shuffle_row_count_is_constant_when_table_grows_tenfold(
    spark, tmp_path, monkeypatch
):
    def make_keys(start: int, end: int) -> DataFrame:
        return spark.range(start, end).selectExpr("md5(string(id)) AS key")

    def count_shuffled_rows(_: Table, df: DataFrame) -> int:
        assert len(df.collect()) == 400
        join_inputs = (
            df._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
            .plan()
            .collectLeaves()
        )
        return sum(
            int(str(join_inputs.apply(i).getRuntimeStatistics().rowCount().get()))
            for i in range(join_inputs.size())
        )

    tables_by_size = {
        n: Table(spark, str(tmp_path / str(n)), make_keys(0, 0).schema, key=["key"])
        for n in (10_000, 100_000)
    }
    for size, table in tables_by_size.items():
        table.append(make_keys(0, size))
    monkeypatch.setattr(Table, "append", count_shuffled_rows)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            table.insert_missing(make_keys(-400, 100))
            for table in tables_by_size.values()
        ] == [600, 600]


def test_fact_merge_avoids_shuffle_for_new_sales_and_deduplicates_after_partial_write(
    spark, tmp_path, monkeypatch
):
    lake = Lakehouse(spark, str(tmp_path))
    original_writer = tables._writer
    plans = []

    def insert_orders(*order_ids: str) -> None:
        merge_new_orders(
            create_df(spark, make_bronze_rows(*map(sale, order_ids)), BRONZE_SCHEMA),
            lake.silver,
        )

    def spy_writer(df: DataFrame, mode: str):
        plans.append(physical_plan(df))
        return original_writer(df, mode)

    insert_orders("a")
    merge_facts(lake)
    insert_orders("b", "c")
    with monkeypatch.context() as patch, scoped_settings(spark, LARGE_SCALE_CONF):
        patch.setattr(tables, "_writer", spy_writer)
        assert merge_facts(lake) == 2
    assert len(plans) == 1 and "Exchange" not in plans[0]

    insert_orders("d", "e")
    lake.fact_sales.append(
        with_load_time(build_fact_rows(lake.silver.read().where("order_id = 'd'")))
    )
    assert [merge_facts(lake) for _ in range(2)] == [1, 0]
    assert sorted_tuples(lake.fact_sales.read(), "order_id") == [
        (order_id,) for order_id in "abcde"
    ]


def test_date_filters_prune_fact_table_partitions(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    merge_new_orders(
        create_df(spark, make_bronze_rows(sale("a")), BRONZE_SCHEMA), lake.silver
    )
    build_gold(lake)
    star = StoredStar.of(lake)
    kpis_df = dashboard.kpis(star, Period(date(2024, 3, 1), date(2024, 3, 31)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 20240301[^\]]*<= 20240331",
        physical_plan(kpis_df),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 20240409",
        physical_plan(views.recent_transactions(star, NOON)),
    )

    mart = Warehouse(spark, str(tmp_path)).marts["fact_sales"]
    catalog_db = Publication(spark, "pruned", lake.path("db"))
    mart.replace(star.fact_sales)
    catalog_db.publish(star)
    for facts_df in (mart.read(), catalog_db.read("fact_sales")):
        assert re.search(
            r"PartitionFilters: \[[^\]]*= 20240410",
            physical_plan(facts_df.where("date_key = 20240410")),
        )
    recent_df = catalog_db.read("v_recent_transactions")
    assert re.search(
        r"PartitionFilters: \[[^\]]*date_key#\d+ >= ", physical_plan(recent_df)
    )
