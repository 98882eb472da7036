"""Tests for table merges, recovery from interrupted rewrites and temporary storage."""

from __future__ import annotations

import threading
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import create_df, sorted_tuples, write_parquet
from tillhouse.schemas import DATE, INT, TEXT, SchemaError, schema
from tillhouse.session import scoped_settings
from tillhouse.sources import tables
from tillhouse.sources.increments import increment
from tillhouse.sources.scratch import materialized, get_checkpoint_root
from tillhouse.sources.tables import Table, IncompleteRewriteError

ROW_SCHEMA = schema({"id": TEXT, "day": DATE, "value": INT})
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
FRIDAY = date(2024, 4, 5)
INITIAL_ROWS = [("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3), ("d", FRIDAY, 4)]


def create_rows_df(spark, *rows):
    return create_df(
        spark, (dict(zip(ROW_SCHEMA.names, row)) for row in rows), ROW_SCHEMA
    )


def data_files(table: Table, partition_dir: str = "") -> set[Path]:
    return set(Path(table.path, partition_dir).rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(
        spark, str(tmp_path / "table"), ROW_SCHEMA, key=["id"], partition_by="day"
    )
    seeded_table.append(create_rows_df(spark, *INITIAL_ROWS))
    return seeded_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(
        spark, str(tmp_path / "missing"), ROW_SCHEMA, partition_by="day"
    )
    assert missing_table.append(create_rows_df(spark)) == 0
    assert not missing_table.exists()
    assert missing_table.read().dtypes == create_rows_df(spark).dtypes
    assert missing_table.read().count() == 0


def test_append_raises_on_missing_column(spark, table):
    with pytest.raises(SchemaError, match="value"):
        table.append(create_rows_df(spark, ("e", MONDAY, 5)).drop("value"))


def test_insert_missing_skips_existing_keys_in_any_partition(spark, table):
    incoming_df = create_rows_df(spark, ("a", TUESDAY, 9), ("e", None, 5))
    assert [table.insert_missing(incoming_df) for _ in range(2)] == [1, 0]
    assert sorted_tuples(table.read()) == [*INITIAL_ROWS, ("e", None, 5)]
    assert sorted_tuples(table.read([None, MONDAY, date(2000, 1, 1)]), "id") == [
        ("a",),
        ("c",),
        ("e",),
    ]


def test_replace_rows_clears_emptied_partitions_and_preserves_unaffected_ones(
    spark, table
):
    unaffected_files = data_files(table, f"day={FRIDAY}")
    table.replace_rows(
        create_rows_df(spark, INITIAL_ROWS[0], INITIAL_ROWS[2]),
        create_rows_df(spark, ("a", TUESDAY, 7), ("c", TUESDAY, 8)),
    )
    assert sorted_tuples(table.read()) == [
        ("a", TUESDAY, 7),
        INITIAL_ROWS[1],
        ("c", TUESDAY, 8),
        INITIAL_ROWS[3],
    ]
    assert sorted_tuples(
        spark.read.parquet(table.path), *ROW_SCHEMA.names
    ) == sorted_tuples(table.read())
    assert data_files(table, f"day={FRIDAY}") == unaffected_files
    assert list(Path(table.path).parent.iterdir()) == [Path(table.path)]


def test_next_write_completes_interrupted_rewrite(spark, table, monkeypatch):
    original_write = Table._write

    def write_one_partition_then_fail(self, df, *args, **kwargs):
        original_write(self, df.where(col("day") == MONDAY), *args, **kwargs)
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", write_one_partition_then_fail)
        table.replace_rows(
            create_rows_df(spark, INITIAL_ROWS[0]),
            create_rows_df(spark, ("a", TUESDAY, 7)),
        )
    monkeypatch.setattr(tables, "READER_PATIENCE_SECONDS", 0.2)
    with pytest.raises(IncompleteRewriteError):
        table.read()
    assert sorted_tuples(table.read([FRIDAY])) == [INITIAL_ROWS[3]]
    table.append(create_rows_df(spark, ("e", TUESDAY, 5)))
    table.append(create_rows_df(spark, ("f", MONDAY, 6)))
    assert sorted_tuples(table.read()) == [
        ("a", TUESDAY, 7),
        *INITIAL_ROWS[1:],
        ("e", TUESDAY, 5),
        ("f", MONDAY, 6),
    ]


def test_reader_waits_for_in_progress_rewrite(table, monkeypatch):
    original_publish, rows_read = Table._publish, []
    reader = threading.Thread(
        target=lambda: rows_read.extend(sorted_tuples(table.snapshot(), "value"))
    )

    def publish_with_concurrent_read(*args):
        reader.start()
        return original_publish(*args)

    monkeypatch.setattr(Table, "_publish", publish_with_concurrent_read)
    table.rewrite(lambda df: df.withColumn("value", lit(9)), [MONDAY, TUESDAY])
    reader.join()
    assert rows_read == [(3,), (4,), (9,), (9,)]


def test_increment_returns_changes_since_last_completed_read(spark, table, tmp_path):
    def consume_increment() -> tuple:
        with increment(
            table, Table(spark, str(tmp_path / "target"), ROW_SCHEMA)
        ) as changes:
            return (
                [row_id for (row_id,) in sorted_tuples(changes.new_rows(), "id")],
                changes.partitions(),
                changes.only_added,
            )

    assert [consume_increment(), consume_increment()] == [
        (["a", "b", "c", "d"], None, False),
        ([], [], True),
    ]
    table.append(create_rows_df(spark, ("e", None, 5)))
    assert consume_increment() == (["e"], [None], True)
    table.replace_rows(
        create_rows_df(spark, INITIAL_ROWS[0]), create_rows_df(spark, ("a", TUESDAY, 1))
    )
    assert consume_increment() == (["a", "b"], [MONDAY, TUESDAY], False)


def test_next_write_does_not_commit_orphaned_task_files(spark, table):
    row = ("e", MONDAY, 5)
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_202404010000_0001_m_000000"
    )
    write_parquet(
        orphaned_task_dir / f"day={MONDAY}" / "part-0.parquet",
        [dict(zip(ROW_SCHEMA.names, row))],
        ROW_SCHEMA,
    )
    assert table.insert_missing(create_rows_df(spark, row)) == 1
    assert sorted_tuples(table.read()) == [*INITIAL_ROWS, row]


def test_failed_rewrite_verification_leaves_files_unchanged(table):
    def fail_verification(old_df, new_df):
        raise ValueError(f"{old_df.count()} became {new_df.count()}")

    files_before = data_files(table)
    with pytest.raises(ValueError, match="2 became 1"):
        table.rewrite(
            lambda df: df.where("id = 'a'"), [MONDAY, TUESDAY], verify=fail_verification
        )
    table.recover()
    assert data_files(table) == files_before


def test_full_replace_ignores_session_partition_overwrite_mode(spark, table):
    table.replace(create_rows_df(spark, ("x", MONDAY, 0)), [MONDAY, None])
    assert sorted_tuples(table.read()) == [
        INITIAL_ROWS[1],
        INITIAL_ROWS[3],
        ("x", MONDAY, 0),
    ]
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(create_rows_df(spark, ("y", MONDAY, 0)))
    assert sorted_tuples(table.read()) == [("y", MONDAY, 0)]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_replace_preserves_existing_rows(spark, tmp_path, partition_by):
    dimension = Table(
        spark, str(tmp_path / "dimension"), ROW_SCHEMA, partition_by=partition_by
    )
    assert dimension.replace(create_rows_df(spark, *INITIAL_ROWS)) == len(INITIAL_ROWS)
    failing_df = (
        create_rows_df(spark, INITIAL_ROWS[0])
        .repartition(2)
        .withColumn("value", raise_error("stopped for the test"))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped for the test"):
        dimension.replace(failing_df)
    assert sorted_tuples(dimension.read()) == INITIAL_ROWS
    assert dimension.replace(create_rows_df(spark)) == 0
    assert dimension.read().isEmpty()


def test_schema_evolution_discovers_new_columns_without_rewriting_files(spark, table):
    files_before = data_files(table)
    evolved_table = table.with_columns(note=TEXT)
    assert evolved_table.absent_columns() == ["note"]
    evolved_table.append(
        create_rows_df(spark, ("e", MONDAY, 5)).withColumn("note", lit("new"))
    )
    assert evolved_table.absent_columns() == []
    assert files_before < data_files(table)
    assert sorted_tuples(table.evolved().read([MONDAY]), "id", "note") == [
        ("a", None),
        ("e", "new"),
    ]


def test_clustered_table_files_have_disjoint_sorted_ranges(spark, tmp_path):
    clustered_table = Table(
        spark,
        str(tmp_path),
        ROW_SCHEMA,
        key=["id"],
        partition_by="day",
        cluster_by=["value"],
    )
    skewed_rows = (
        (str(n), [MONDAY, TUESDAY][n % 2], n * 37 % 101 if n % 5 < 2 else 50)
        for n in range(2000)
    )
    unsorted_df = create_rows_df(spark, *skewed_rows)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        clustered_table.append(unsorted_df.repartition(5))
    for day in (MONDAY, TUESDAY):
        values_per_file = sorted(
            pq.ParquetFile(path).read()["value"].to_pylist()
            for path in data_files(clustered_table, f"day={day}")
        )
        all_values = [value for values in values_per_file for value in values]
        assert all_values == sorted(all_values)
        assert sum(50 in values for values in values_per_file) > 1


def test_writes_preserve_session_config(spark, table):
    conf_before = spark.conf.getAll
    table.insert_missing(create_rows_df(spark, ("e", MONDAY, 5)))
    assert spark.conf.getAll == conf_before


def test_materialized_writes_under_checkpoint_root_and_cleans_up(spark):
    with materialized(spark.range(3)) as materialized_df:
        temp_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
        assert temp_dir.parent == Path(get_checkpoint_root(spark).removeprefix("file:"))
        assert materialized_df.count() == 3
    assert not temp_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
