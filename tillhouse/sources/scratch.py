"""Scratch storage in the cluster's shared checkpoint directory, so that data survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    folder = TempFolder(spark, get_checkpoint_root(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return the copy, which is deleted when the application exits."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly write `rows` to scratch storage and yield the copy, which is deleted when the context exits."""
    folder = TempFolder(
        rows.sparkSession, get_checkpoint_root(rows.sparkSession), "rows"
    )
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()
