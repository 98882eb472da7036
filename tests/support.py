"""Shared test helpers for creating a SparkSession, building synthetic rows and comparing results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.snapshot import TABLE_SCHEMAS, table_path
from tillhouse.session import build_session

NOON = datetime(2024, 4, 10, 12)


def create_local_session() -> SparkSession:
    """Create a local session in a non-UTC time zone with DST, since no result may depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    spark = build_session("tillhouse-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def shared_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    nullable_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark.createDataFrame(
        create_arrow_table(rows, nullable_schema), nullable_schema
    )


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_snapshot(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a snapshot with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(str(folder), name)), tables.get(name, []), schema)
    return str(folder)


def sale(order_id: str | None, **changes) -> dict:
    """Build a synthetic sales event with valid defaults, overridden by `changes`."""
    return {
        "order_id": order_id,
        "product_id": "P-1",
        "product_name": "Kettle",
        "category": "Pantry",
        "quantity": 2,
        "unit_price": 5.0,
        "total_amount": 10.0,
        "store_id": "S-1",
        "store_name": "Harbour",
        "region": "Lakeside",
        "state": "XQ",
        "city": "Eastwick",
        "payment_method": "cash",
        "customer_segment": "regular",
        "transaction_timestamp": NOON.isoformat(),
        "event_type": "purchase",
        **changes,
    }


def make_bronze_rows(*sales: Mapping) -> list[dict]:
    """Build Bronze rows from sales events, defaulting to a noon ingestion time and increasing offsets."""
    metadata = {
        "source_topic": "tills",
        "kafka_partition": 0,
        "kafka_timestamp": NOON,
        "ingestion_timestamp": NOON,
    }
    metadata |= {"batch_id": "b", "source_system": "kafka", "row_hash": "h"}
    return [
        {**metadata, "kafka_offset": offset, **event}
        for offset, event in enumerate(sales)
    ]


def make_message(
    offset: int,
    value: Mapping | str | None,
    minute: float = 0,
    partition: int = 0,
    key: str | None = "S-1",
) -> dict:
    """Build a topic message timestamped `minute` minutes after noon."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return {
        "msg_key": key and key.encode(),
        "msg_value": None if payload is None else payload.encode(),
        "msg_topic": "tills",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": NOON + timedelta(minutes=minute),
    }


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key that compares floats last, so rounding error does not affect row order."""
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            conn.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, extra_columns: Sequence[str] = ()
) -> None:
    """Assert that `df` matches the query's columns and rows, apart from `extra_columns`, which must be non-null."""
    columns, expected = run_sql(query, data_dir)
    assert [name for name in df.columns if name not in extra_columns] == columns
    actual = df.collect()
    assert all(row[name] is not None for row in actual for name in extra_columns)
    assert_same_rows(([row[name] for name in columns] for row in actual), expected)
