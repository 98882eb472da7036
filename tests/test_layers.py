"""Tests for the layer maintenance jobs: reported metrics and idempotency."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from tests.support import NOON, make_bronze_rows, create_df, sale, sorted_tuples
from tillhouse.jobs.medallion import build_silver, correct_layers
from tillhouse.layers import silver
from tillhouse.layers.bronze import read_ingested_since
from tillhouse.layers.compaction import compact, get_file_stats
from tillhouse.layers.gold import build_gold, refresh_daily_revenue, refresh_stores
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.products import refresh_products
from tillhouse.layers.silver import (
    MergeReport,
    apply_corrections,
    catch_up,
    merge_new_orders,
    silver_orders,
)
from tillhouse.reports import views
from tillhouse.reports.star import StoredStar
from tillhouse.schemas import BRONZE_SCHEMA, TEXT
from tillhouse.sources.tables import Table
from tillhouse.warehouse.publish import Publication

TODAY = NOON.date()
TOMORROW = NOON.date() + timedelta(1)
NEXT_MORNING = f"{TOMORROW}T09:00:00"
EVENING = NOON + timedelta(hours=6)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path))


@pytest.fixture
def bronze(spark):
    return lambda *sales: create_df(spark, make_bronze_rows(*sales), BRONZE_SCHEMA)


@pytest.fixture
def stored(bronze):
    """Return a factory for bronze DataFrames that include the `ingestion_date` column added at ingestion."""
    return lambda *sales: bronze(*sales).withColumn(
        "ingestion_date", col("ingestion_timestamp").cast("date")
    )


def corrupt_partition(table: Table, partition_date: date) -> None:
    """Corrupt a partition's Parquet files so that any attempt to read them fails the test."""
    for file in Path(table.path, f"{table.partition_by}={partition_date}").glob(
        "*.parquet"
    ):
        file.write_text("not Parquet")


def test_deduplication_keeps_first_record_by_ingestion_time_partition_and_offset(
    bronze,
):
    bronze_df = bronze(
        sale("a", quantity=1, ingestion_timestamp=NOON + timedelta(microseconds=1)),
        sale("a", quantity=2, kafka_partition=1),
        sale("a", quantity=3),
        sale("a", quantity=4),
        sale("A", quantity=5),
    )
    assert sorted_tuples(silver_orders(bronze_df), "order_id", "quantity") == [
        ("A", 5),
        ("a", 3),
    ]


def test_silver_fills_defaults_and_flags_late_arrivals_after_five_minutes(bronze):
    bronze_df = bronze(
        {"order_id": "empty"},
        sale(
            "just in time",
            quantity=None,
            total_amount=None,
            ingestion_timestamp=NOON + timedelta(seconds=300.9),
        ),
        sale(
            "late", product_name=" ", ingestion_timestamp=NOON + timedelta(seconds=301)
        ),
    )
    assert sorted_tuples(
        silver_orders(bronze_df),
        "order_id",
        "product_name",
        "category",
        "total_amount",
        "is_late_arrival",
    ) == [
        ("empty", "Unknown Product", "Uncategorized", 0.0, False),
        ("just in time", "Kettle", "Pantry", 5.0, False),
        ("late", " ", "Pantry", 10.0, True),
    ]


def test_reruns_insert_only_new_rows_into_silver_products_and_gold(lake, bronze):
    first_batch_df = bronze(
        sale("a"), sale("a"), sale("b", store_id=None, transaction_timestamp="n/a")
    )
    assert build_silver(lake, TODAY, first_batch_df) == MergeReport(
        bronze_rows=3, orders=2, inserted=2
    )
    assert build_gold(lake) == {"fact_sales": 2, "dim_store": 1, "dim_date": 4018}
    assert Path(lake.silver.path, f"transaction_date={TODAY}").exists()
    assert Path(lake.fact_sales.path, "date_key=20240410").exists()

    repriced_sale = sale(
        "c", unit_price=6.0, store_name="Quay", transaction_timestamp=NEXT_MORNING
    )
    for inserted in (1, 0):
        assert build_silver(
            lake, TOMORROW, bronze(sale("a", quantity=9), repriced_sale)
        ) == MergeReport(2, 2, inserted)
        assert build_gold(lake)["fact_sales"] == 3
    assert sorted_tuples(lake.fact_sales.read(), "order_id", "quantity") == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
    ]
    assert sorted_tuples(lake.dim_store.read(), "store_name") == [("Quay",)]
    assert sorted_tuples(
        lake.dim_product.read(),
        "current_unit_price",
        "effective_from",
        "effective_to",
        "is_current",
    ) == [
        (5.0, TODAY, TOMORROW, False),
        (6.0, TOMORROW, None, True),
    ]


def test_merge_shuffles_only_duplicate_or_existing_order_ids(lake, bronze, monkeypatch):
    original_first_arrivals = silver.first_arrivals
    shuffled_ids = []

    def spy_first_arrivals(df):
        shuffled_ids.extend(sorted_tuples(df, "order_id"))
        return original_first_arrivals(df)

    merge_new_orders(bronze(sale("stored")), lake.silver)
    monkeypatch.setattr(silver, "first_arrivals", spy_first_arrivals)
    duplicates = (
        sale(order_id, quantity=9, transaction_timestamp=NEXT_MORNING)
        for order_id in ("stored", "twice", None)
    )
    bronze_df = bronze(
        sale("twice"), sale(None), *duplicates, *(sale(f"once {n}") for n in range(500))
    )
    assert merge_new_orders(bronze_df, lake.silver) == MergeReport(
        bronze_rows=505, orders=503, inserted=502
    )
    assert shuffled_ids == [(None,), (None,), ("stored",), ("twice",), ("twice",)]
    assert sorted_tuples(
        lake.silver.read().groupBy("quantity", "transaction_date").count()
    ) == [(2, TODAY, 503)]


def test_merge_handles_order_id_hash_collisions(lake, bronze, monkeypatch):
    monkeypatch.setattr(
        silver,
        "_with_id_hash",
        lambda df: df.withColumn("_id_hash", length("order_id")),
    )
    merge_new_orders(bronze(sale("a")), lake.silver)
    assert merge_new_orders(
        bronze(*map(sale, ("a", "b", "c", "long"))), lake.silver
    ) == MergeReport(4, 4, 3)
    assert sorted_tuples(lake.silver.read(), "order_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("long",),
    ]


def test_sale_keys_are_compressed_in_stored_and_published_fact_tables(
    spark, lake, bronze
):
    merge_new_orders(bronze(*(sale(str(n)) for n in range(4000))), lake.silver)
    build_gold(lake)
    published_table = Publication(spark, "compressed", lake.path("db")).tables[
        "fact_sales"
    ]
    published_table.replace(lake.fact_sales.read())
    for table in (lake.fact_sales, published_table):
        key_chunks = [
            pq.read_metadata(path).row_group(0).column(0)
            for path in Path(table.path).rglob("*.parquet")
        ]
        assert (
            4000 * 32
            < sum(chunk.total_compressed_size for chunk in key_chunks)
            < 4000 * 40
        )


def test_layers_build_from_empty_bronze(lake):
    assert build_silver(lake, TODAY) == MergeReport(0, 0, 0)
    assert build_gold(lake) == {"fact_sales": 0, "dim_store": 0, "dim_date": 4018}


def test_catch_up_reads_only_new_files_regardless_of_ingestion_timestamp(lake, stored):
    lake.bronze.append(
        stored(
            sale("early", ingestion_timestamp=NOON - timedelta(seconds=30)),
            sale("first half"),
        )
    )
    assert catch_up(lake) == MergeReport(bronze_rows=2, orders=2, inserted=2)

    lake.bronze.append(
        stored(
            sale("second half"), sale("early", quantity=9, ingestion_timestamp=EVENING)
        )
    )
    assert catch_up(lake) == MergeReport(bronze_rows=2, orders=2, inserted=1)
    assert catch_up(lake) == MergeReport(bronze_rows=0, orders=0, inserted=0)
    assert sorted_tuples(lake.silver.read(), "order_id", "quantity") == [
        ("early", 2),
        ("first half", 2),
        ("second half", 2),
    ]

    lake.bronze.append(
        stored(sale("back-dated", ingestion_timestamp=datetime(2020, 1, 1)))
    )
    assert catch_up(lake) == MergeReport(bronze_rows=1, orders=1, inserted=1)


def test_catch_up_does_not_skip_orders_after_failed_merge_or_future_timestamp(
    lake, stored, monkeypatch
):
    original_append = Table.append

    def fail_after_partial_append(table, df):
        original_append(table, df.where("order_id = 'late'"))
        raise ConnectionError("stopped for the test")

    future_sale = sale("ahead", ingestion_timestamp=datetime(2999, 1, 1))
    lake.bronze.append(
        stored(sale("early"), sale("late", ingestion_timestamp=EVENING), future_sale)
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_after_partial_append)
        catch_up(lake)
    assert catch_up(lake) == MergeReport(bronze_rows=3, orders=3, inserted=2)


def test_read_ingested_since_prunes_earlier_partitions(lake, stored):
    lake.bronze.append(
        stored(sale("a"), sale("old", ingestion_timestamp=NOON - timedelta(1)))
    )
    corrupt_partition(lake.bronze, TODAY - timedelta(1))
    assert sorted_tuples(read_ingested_since(lake.bronze, NOON), "order_id") == [("a",)]


def test_products_gold_and_daily_revenue_skip_processed_silver_files(lake, bronze):
    def refresh_all() -> None:
        refresh_products(lake, TODAY)
        build_gold(lake)
        refresh_daily_revenue(lake)

    merge_new_orders(bronze(sale("a")), lake.silver)
    refresh_all()
    new_sale = sale(
        "b", product_id="P-2", store_id="S-2", transaction_timestamp=NEXT_MORNING
    )
    merge_new_orders(bronze(new_sale), lake.silver)
    corrupt_partition(lake.silver, TODAY)
    refresh_all()
    for table in (
        lake.fact_sales,
        lake.dim_product,
        lake.dim_store,
        lake.daily_revenue,
    ):
        assert table.read().count() == 2


def test_store_dimension_uses_latest_date_per_store_and_falls_back_to_undated_sales(
    lake, bronze
):
    bronze_df = bronze(
        sale("a", store_name="Old"),
        sale("b", store_name="New", transaction_timestamp=NEXT_MORNING),
        sale("c", store_name="Undated", transaction_timestamp=None),
        sale(
            "d",
            store_id="S-2",
            store_name="Closed",
            transaction_timestamp="2023-01-01T09:00:00",
        ),
        sale("e", store_id="S-3", store_name="No clock", transaction_timestamp=None),
    )
    merge_new_orders(bronze_df, lake.silver)
    assert refresh_stores(lake) == 3
    assert sorted_tuples(lake.dim_store.read(), "store_name") == [
        ("Closed",),
        ("New",),
        ("No clock",),
    ]


def test_correction_moves_order_to_new_partition_and_is_idempotent(lake, bronze):
    merge_new_orders(
        bronze(
            sale("moved", transaction_timestamp="1970-01-01T00:00:00"), sale("kept")
        ),
        lake.silver,
    )
    corrections_df = bronze(
        sale("moved", ingestion_timestamp=EVENING),
        sale("kept", quantity=9),
        sale("new"),
    )
    result = apply_corrections(corrections_df, lake.silver)
    assert (sorted_tuples(result.updated), result.inserted) == ([("moved",)], 1)
    orders = sorted_tuples(
        lake.silver.read(), "order_id", "transaction_date", "quantity"
    )
    assert orders == [(order_id, TODAY, 2) for order_id in ("kept", "moved", "new")]

    files_before = sorted(lake.silver.read().inputFiles())
    rerun_result = apply_corrections(corrections_df, lake.silver)
    assert (sorted_tuples(rerun_result.updated), rerun_result.inserted) == ([], 0)
    assert sorted(lake.silver.read().inputFiles()) == files_before


def test_corrections_rebuild_only_affected_fact_partitions(lake, bronze):
    unaffected_sale = sale("untouched", transaction_timestamp=NEXT_MORNING)
    merge_new_orders(
        bronze(
            sale("dearer"), sale("dated", transaction_timestamp=None), unaffected_sale
        ),
        lake.silver,
    )
    build_gold(lake)
    files_before = lake.fact_sales.read([20240411]).inputFiles()

    later_ingestion = {"ingestion_timestamp": EVENING}
    corrections_df = bronze(
        sale("dearer", total_amount=12.0, **later_ingestion),
        sale("dated", **later_ingestion),
    )
    assert correct_layers(corrections_df, lake, TODAY) == {
        "updated_orders": 2,
        "inserted_orders": 0,
        "rebuilt_fact_days": 2,
    }
    assert correct_layers(corrections_df, lake, TODAY) == {
        "updated_orders": 0,
        "inserted_orders": 0,
        "rebuilt_fact_days": 0,
    }
    assert sorted_tuples(
        lake.fact_sales.read(), "order_id", "date_key", "total_amount"
    ) == [
        ("dated", 20240410, 10.0),
        ("dearer", 20240410, 12.0),
        ("untouched", 20240411, 10.0),
    ]
    assert lake.fact_sales.read([20240411]).inputFiles() == files_before


def test_tables_and_views_are_consistent_after_correction(spark, lake, bronze):
    future_sale = sale("moved", store_name="Ahead", transaction_timestamp=NEXT_MORNING)
    build_silver(lake, TODAY, bronze(sale("kept"), future_sale))
    build_gold(lake)
    refresh_daily_revenue(lake)
    corrections_df = bronze(
        sale("moved", ingestion_timestamp=EVENING),
        sale("new", store_id="S-2", product_id="P-2"),
    )
    correct_layers(corrections_df, lake, TOMORROW)

    for table, expected_count in (
        (lake.silver, 3),
        (lake.fact_sales, 3),
        (lake.daily_revenue, 1),
    ):
        assert spark.read.parquet(table.path).count() == expected_count
    assert sorted_tuples(lake.daily_revenue.read().drop("refreshed_at")) == [
        (TODAY, 3, 30.0, 2)
    ]
    star = StoredStar.of(lake)
    assert sorted_tuples(views.daily_revenue(star), "full_date", "total_orders") == [
        (TODAY, 3)
    ]
    assert sorted_tuples(views.top_products(star), "product_id", "total_orders") == [
        ("P-1", 2),
        ("P-2", 1),
    ]
    stores = sorted_tuples(
        views.store_performance(star), "store_id", "store_name", "total_orders"
    )
    assert stores == [("S-1", "Harbour", 2), ("S-2", "Harbour", 1)]


def test_daily_revenue_rewrites_only_partitions_with_new_orders(lake, bronze):
    merge_new_orders(
        bronze(sale("a"), sale("b", transaction_timestamp=NEXT_MORNING)), lake.silver
    )
    refresh_daily_revenue(lake)
    files_before = lake.daily_revenue.read([TOMORROW]).inputFiles()
    merge_new_orders(
        bronze(
            sale("c"), sale("d", store_id="S-2"), sale("e", transaction_timestamp=None)
        ),
        lake.silver,
    )
    assert [refresh_daily_revenue(lake) for _ in range(2)] == [1, 0]
    assert sorted_tuples(lake.daily_revenue.read().drop("refreshed_at")) == [
        (TODAY, 3, 30.0, 2),
        (TOMORROW, 1, 10.0, 1),
    ]
    assert lake.daily_revenue.read([TOMORROW]).inputFiles() == files_before


def test_compaction_preserves_duplicates_and_added_columns_and_skips_compacted_and_active_partitions(
    lake, stored
):
    yesterday = TODAY - timedelta(1)
    lake.bronze.append(
        stored(sale("a"), sale("old", ingestion_timestamp=NOON - timedelta(1)))
    )
    lake.bronze.append(stored(sale("a")))
    evolved_table = lake.bronze.with_columns(sales_channel=TEXT)
    evolved_table.append(stored(sale("b")).withColumn("sales_channel", lit("web")))
    rows_before = sorted_tuples(evolved_table.read())

    compacted = [
        compact(lake.bronze, cutoff_date, "ingestion_timestamp")
        for cutoff_date in (TODAY, TOMORROW, TOMORROW)
    ]
    assert compacted == [[], [TODAY], []]
    assert sorted_tuples(evolved_table.read()) == rows_before
    assert sorted_tuples(get_file_stats(lake.bronze), "ingestion_date", "files") == [
        (yesterday, 1),
        (TODAY, 1),
    ]
    assert read_ingested_since(lake.bronze, NOON).count() == 3


def test_compaction_skips_partition_with_one_large_file_and_few_small_files(
    lake, stored
):
    lake.bronze.append(
        stored(*(sale(sha256(str(n).encode()).hexdigest()) for n in range(1500)))
    )
    for _ in range(3):
        lake.bronze.append(stored(sale("straggler")))
    files_before = set(lake.bronze.read().inputFiles())
    assert (
        compact(lake.bronze, TOMORROW, "ingestion_timestamp", target_file_bytes=150_000)
        == []
    )
    assert set(lake.bronze.read().inputFiles()) == files_before


def test_compaction_recovery_preserves_columns_missing_from_writer_schema(
    lake, stored, monkeypatch
):
    def fail_publish(*_):
        raise ConnectionError("stopped for the test")

    evolved_table = lake.bronze.with_columns(sales_channel=TEXT)
    for order_id in ("a", "b"):
        evolved_table.append(
            stored(sale(order_id)).withColumn("sales_channel", lit("web"))
        )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_publish", fail_publish)
        compact(lake.bronze, TOMORROW, "ingestion_timestamp")
    lake.bronze.append(stored(sale("c")))
    assert sorted_tuples(evolved_table.read(), "order_id", "sales_channel") == [
        ("a", "web"),
        ("b", "web"),
        ("c", None),
    ]
