"""Tests for loading files from disk into the warehouse and for the views registered by mart builds."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import TimestampType

from tests.odd_snapshot import CSV_FILES
from tests.support import NOON, create_df, sale, sorted_tuples, write_parquet
from tillhouse.schemas import (
    EVENT_SCHEMA,
    RAW_TRANSACTIONS_SCHEMA,
    STAGED_FIELDS_SCHEMA,
    TIMESTAMP_NTZ,
    schema,
    field_types,
)
from tillhouse.session import scoped_settings
from tillhouse.sources import landing
from tillhouse.sources.tables import Table
from tillhouse.streaming.ingest import start_stage_ingest
from tillhouse.warehouse import files, marts, stage
from tillhouse.warehouse.tables import REFERENCE_TABLE_SCHEMAS, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_staged_file_loads_once_across_batch_and_streaming(spark, warehouse, inbox):
    def stage_file(name, mtime, *records):
        write_parquet(inbox / name, records, STAGED_FIELDS_SCHEMA)
        os.utime(inbox / name, (mtime, mtime))

    stage_file(
        "a.parquet",
        100,
        {"order_id": "a1", "quantity": " 2 "},
        {"order_id": "a2", "quantity": "two"},
    )
    assert stage.load_stage(landing.read_stage(spark, str(inbox)), warehouse) == {
        "loaded": 1,
        "rejected": 1,
    }
    assert stage.load_stage(landing.read_stage(spark, str(inbox)), warehouse) == {
        "loaded": 0,
        "rejected": 0,
    }

    stage_file(
        "a.parquet", 200, {"order_id": "x"}, {"order_id": "y"}, {"order_id": "z"}
    )
    stage_file("b.parquet", 300, {"order_id": "b1"})
    start_stage_ingest(
        landing.stream_stage(spark, str(inbox)), warehouse
    ).awaitTermination()
    loaded_rows = sorted_tuples(
        warehouse.raw.read(), "order_id", "quantity", "source_system"
    )
    assert loaded_rows == [("a1", 2, "kafka"), ("b1", None, "kafka")]
    assert sorted_tuples(warehouse.raw_rejects.read(), "file_row", "reason") == [
        (2, "unreadable quantity")
    ]
    history = sorted_tuples(
        stage.get_load_history(warehouse), "file_name", "status", "skipped_deliveries"
    )
    assert history == [("a.parquet", "partial", 1), ("b.parquet", "loaded", 0)]
    assert sorted(os.listdir(inbox)) == ["a.parquet", "b.parquet"]


def test_loads_files_with_same_name_from_different_subdirectories(
    spark, warehouse, inbox
):
    names = ["day=1/sales.parquet", "day=2/north/sales.parquet", "sales.parquet"]
    for name in names[:2]:
        write_parquet(inbox / name, [{"order_id": name}], STAGED_FIELDS_SCHEMA)
    stage.load_stage(landing.read_stage(spark, f"{inbox}/"), warehouse)
    write_parquet(inbox / names[2], [{"order_id": names[2]}], STAGED_FIELDS_SCHEMA)
    start_stage_ingest(
        landing.stream_stage(spark, str(inbox)), warehouse
    ).awaitTermination()
    assert sorted_tuples(warehouse.raw.read(), "file_name", "order_id") == [
        (name, name) for name in names
    ]


def test_task_count_is_bounded_when_listing_and_loading_many_small_files(
    spark, warehouse, inbox
):
    cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    names = sorted(f"{n}/sales.parquet" for n in range(40 + 4 * cores))
    for name in names:
        write_parquet(inbox / name, [{"order_id": name}], STAGED_FIELDS_SCHEMA)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        conf_before = spark.conf.getAll
        stream_df = landing.stream_stage(spark, str(inbox))
        query = start_stage_ingest(stream_df, warehouse)
        query.awaitTermination()
        assert stream_df.sparkSession is spark and spark.conf.getAll == conf_before
    assert sorted_tuples(warehouse.raw.read(), "file_name", "order_id") == [
        (name, name) for name in names
    ]
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stage_infos = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage_info.numTasks for stage_info in stage_infos if stage_info) <= max(
        2 * cores, 16
    )


def test_decode_files_batches_small_files_and_flushes_at_buffer_limit(
    inbox, monkeypatch
):
    write_parquet(
        inbox / "sales", [{"order_id": "a"}, {"order_id": "b"}], STAGED_FIELDS_SCHEMA
    )
    valid_bytes = (inbox / "sales").read_bytes()
    # The middle file is deliberately truncated.
    input_batch = pa.record_batch(
        {
            "uri": ["one", "cut", "two"],
            "content": [valid_bytes, valid_bytes[:-20], valid_bytes],
        }
    )
    (combined_batch,) = landing._decode_files([input_batch])
    assert combined_batch["file_row"].to_pylist() == [1, 2, None, 1, 2]
    monkeypatch.setattr(landing, "_HELD_BYTES", 1)
    split_batches = list(landing._decode_files([input_batch]))
    assert (
        len(split_batches) == 3 and pa.concat_batches(split_batches) == combined_batch
    )


@pytest.mark.parametrize(
    "time_type", [TIMESTAMP_NTZ, TimestampType()], ids=["without a zone", "zoned"]
)
def test_load_stage_handles_empty_directory_and_typed_files(
    spark, warehouse, inbox, time_type
):
    assert stage.load_stage(landing.read_stage(spark, str(inbox)), warehouse) == {
        "loaded": 0,
        "rejected": 0,
    }
    typed_schema = schema(
        field_types(EVENT_SCHEMA) | {"transaction_timestamp": time_type}
    )
    write_parquet(
        inbox / "typed.parquet",
        [sale("a", transaction_timestamp=NOON, total_amount=1e7)],
        typed_schema,
    )
    stage.load_stage(landing.read_stage(spark, str(inbox)), warehouse)
    assert sorted_tuples(
        warehouse.raw.read(), "quantity", "total_amount", "transaction_timestamp"
    ) == [(2, 1e7, NOON)]


def test_large_files_are_split_across_tasks_and_yield_same_records(spark, inbox):
    columns = {
        "Order_Id": [f"order {n}" for n in range(3000)],
        "quantity": [2.0] * 3000,
        "unit_price": pa.array(range(3000), pa.uint32()),
        "transaction_timestamp": pa.array([NOON] * 3000, pa.timestamp("ns")),
    }
    pq.write_table(pa.table(columns), inbox / "sound [1]", row_group_size=500)
    # Deliberately invalid files: one is truncated and one has corrupt pages in the middle.
    valid_bytes = (inbox / "sound [1]").read_bytes()
    (inbox / "cut").write_bytes(valid_bytes[:-20])
    (inbox / "ruined").write_bytes(
        valid_bytes[:10_000] + b"\xff" * 8000 + valid_bytes[18_000:]
    )

    unsplit_rows = set(landing.read_stage(spark, str(inbox)).collect())
    size_limits = {
        "spark.sql.files.maxPartitionBytes": "10000",
        "spark.sql.sources.binaryFile.maxLength": "10000",
    }
    with scoped_settings(spark, size_limits):
        split_rows = (
            landing.read_stage(spark, str(inbox))
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert len(split_rows) == 3002 and {row[:-1] for row in split_rows} == unsplit_rows
    assert {row.file_name for row in split_rows if row.file_row is None} == {
        "cut",
        "ruined",
    }
    assert len({row.task for row in split_rows if row.file_row}) > 1


def test_initially_empty_stream_loads_mixed_types_and_skips_corrupt_files(
    spark, warehouse, inbox, tmp_path
):
    pending_dir = tmp_path / "new"
    pending_dir.mkdir()
    for name, price in {
        "text": " 19.99",
        "double": 19.99,
        "decimal": Decimal("19.99"),
    }.items():
        pq.write_table(
            pa.table({"order_id": [name], "unit_price": [price]}), pending_dir / name
        )
    # Deliberately invalid files: one is truncated, one has a valid footer but corrupt pages, and one is empty.
    valid_bytes = (pending_dir / "text").read_bytes()
    for name, content in {
        "cut": valid_bytes[:-20],
        "ruined": valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
        "void": b"",
    }.items():
        (pending_dir / name).write_bytes(content)
        os.utime(pending_dir / name, (100, 100))

    query = start_stage_ingest(
        landing.stream_stage(spark, str(inbox)), warehouse, "1 second"
    )
    query.processAllAvailable()
    pending_dir.rename(inbox / "new")
    query.processAllAvailable()
    query.stop()
    prices = sorted_tuples(warehouse.raw.read(), "order_id", "unit_price")
    assert prices == [(name, 19.99) for name in ("decimal", "double", "text")]

    (inbox / "new" / "cut").write_bytes(valid_bytes)
    unprocessed_df = landing.read_stage(spark, str(inbox), warehouse.deliveries.read())
    assert stage.load_records(unprocessed_df, warehouse) == {"loaded": 1, "rejected": 0}
    assert sorted_tuples(
        stage.get_delivery_history(warehouse), "status", "file_name", "rows_loaded"
    ) == [
        *(
            ("loaded", f"new/{name}", 1)
            for name in ("cut", "decimal", "double", "text")
        ),
        *(("unreadable", f"new/{name}", 0) for name in ("cut", "ruined", "void")),
    ]
    unresolved_df = stage.get_load_history(warehouse).where("status != 'loaded'")
    assert sorted_tuples(unresolved_df, "file_name") == [("new/ruined",), ("new/void",)]
    assert landing.read_stage(spark, str(inbox), warehouse.deliveries.read()).isEmpty()


def test_unreadable_exports_are_reported_and_valid_exports_load_once(
    spark, warehouse, inbox
):
    # Synthetic exports, including one complete file and one that is deliberately truncated.
    text = json.dumps([sale("a"), sale("a")], indent=2)
    for name, content in {
        "whole.json": text,
        "cut.json": text[:-5],
        "none.json": "[]",
        "blank.json": "",
    }.items():
        (inbox / name).write_text(content)
    for expected_count in (2, 0):
        assert (
            files.load_exports(landing.read_exports(spark, str(inbox)), warehouse)[
                "loaded"
            ]
            == expected_count
        )
    assert (
        sorted_tuples(warehouse.exported_sales.read(), "file_name", "order_id")
        == [("whole.json", "a")] * 2
    )
    assert sorted_tuples(files.get_unreadable_exports(warehouse), "file_name") == [
        ("blank.json",),
        ("cut.json",),
    ]


def stage_and_load_export(
    spark, warehouse, path, mtime: int, *order_ids: str, cut: int | None = None
) -> dict[str, int]:
    """Write a synthetic JSON export, optionally truncated to `cut` characters, and load its directory."""
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps([sale(order_id) for order_id in order_ids])[:cut])
    os.utime(path, (mtime, mtime))
    unprocessed_df = landing.read_exports(
        spark, str(path.parent), warehouse.export_deliveries.read()
    )
    return files.load_exports(unprocessed_df, warehouse)


def test_unreadable_export_is_reported_until_valid_redelivery(
    spark, warehouse, inbox, tmp_path
):
    stage_and_load_export(spark, warehouse, inbox / "a [1] + 5%.json", 100, "a", cut=9)
    stage_and_load_export(spark, warehouse, tmp_path / "other" / "b.json", 200, "b")
    assert sorted_tuples(
        files.get_unreadable_exports(warehouse), "file_name", "characters"
    ) == [("a [1] + 5%.json", 9)]
    stage_and_load_export(spark, warehouse, inbox / "a [1] + 5%.json", 300, "a")
    assert files.get_unreadable_exports(warehouse).isEmpty()
    assert sorted_tuples(warehouse.exported_sales.read(), "order_id") == [
        ("a",),
        ("b",),
    ]


def test_export_load_never_mixes_rows_from_different_deliveries(
    spark, warehouse, inbox, monkeypatch
):
    original_append = Table.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_then_fail)
        stage_and_load_export(
            spark, warehouse, inbox / "a.json", 100, "stopped 1", "stopped 2"
        )
    stage_and_load_export(spark, warehouse, inbox / "a.json", 200, "old 1")
    redelivery_counts = stage_and_load_export(
        spark, warehouse, inbox / "a.json", 300, "new 1", "new 2"
    )
    assert redelivery_counts == {"loaded": 0, "unreadable_files": 0, "skipped_files": 1}
    assert sorted_tuples(warehouse.exported_sales.read(), "order_id") == [("old 1",)]


def test_csv_load_overwrites_reference_table_and_reports_malformed_rows(
    spark, warehouse, inbox
):
    (inbox / "list.csv").write_text("\n".join(CSV_FILES["products"]))
    for _ in range(2):
        counts = files.load_reference_table(
            landing.read_csv_records(
                spark, str(inbox), REFERENCE_TABLE_SCHEMAS["products"]
            ),
            "products",
            warehouse,
        )
        assert counts == {"loaded": 4, "rejected": 4}
    assert sorted_tuples(warehouse.listed("products").read().drop("file_name")) == [
        (None, None, " a\\b ", None),
        ("P-1", 'Pan, 12"', "Pantry", 5.0),
        *[("P-4", "a", "b", -1.0)] * 2,
    ]
    reason_counts_df = (
        warehouse.rejected_lines("products")
        .read()
        .groupBy("product_id", "reason")
        .count()
    )
    assert sorted_tuples(reason_counts_df) == [
        ("P-2", "unreadable unit_price", 2),
        ("P-3", "wrong field count", 2),
    ]


def test_marts_are_fully_refreshed_and_enriched_view_is_not_materialized(
    spark, warehouse
):
    def build_from_sales(*sales):
        raw_df = create_df(
            spark,
            (event | {"transaction_timestamp": NOON} for event in sales),
            RAW_TRANSACTIONS_SCHEMA,
        )
        return marts.build_marts(raw_df, warehouse, NOON.date())

    build_from_sales(sale("gone", product_id="P-9"))
    counts = build_from_sales(sale("a"), sale("b", unit_price=6.0), sale(None))
    assert counts == {
        "fact_sales": 2,
        "dim_product": 1,
        "dim_store": 1,
        "dim_date": 4018,
    }
    assert sorted_tuples(spark.table("stg_products"), "current_unit_price") == [(6.0,)]
    enriched_df = spark.table("enriched_transactions")
    assert sorted_tuples(enriched_df, "order_id", "has_price_discrepancy") == [
        ("a", True),
        ("b", False),
    ]
    assert sorted(os.listdir(warehouse.root)) == sorted(
        f"mart_{name}" for name in counts
    )
