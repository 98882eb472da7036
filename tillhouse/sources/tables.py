"""Parquet-backed tables with a declared schema and layout, and their write operations.

Every write uses Spark's native writer and can be retried after a failure. A table supports one
writer at a time, except that some partitions may be rewritten while others are appended to.
"""

from __future__ import annotations

import dataclasses
import logging
import secrets
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.sieve import has_matching_keys, split_by_bloom_filter
from tillhouse.schemas import DATE, conform_to_schema, extend_schema, field_types
from tillhouse.session import scoped_settings
from tillhouse.sources.folders import Folder, TempFolder
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

PartitionValue = date | int | None

# How long a reader waits for a rewrite to finish before assuming the writer has failed.
READER_PATIENCE_SECONDS = 60
_POLL_SECONDS = 0.1

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker files in a rewrite's staging folder: the partitions to replace, staging complete, and publish complete.
_PARTITIONS = "_PARTITIONS"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

_BALANCED_TASK_SETTINGS = {
    # Each partition needs a file regardless of its size, so even small writes benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    # Spark's default open cost is 4 MB per input file, which puts all of a high-volume day's files in one task.
    "spark.sql.files.openCostInBytes": "512k",
}

# Tasks write to a temporary folder named after this attempt ID, and the job commit publishes everything
# in that folder. With the default of 0, a write would also commit files left by an earlier killed job.
_JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class IncompleteRewriteError(RuntimeError):
    """Raised when a table is being rewritten, so a read could miss or duplicate rows."""


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet-backed table.

    `key` is the merge key. `partition_by` is the partition column, with one folder per value.
    `cluster_by` range-partitions and sorts each write by those columns, so that filters can skip files.
    `compression` overrides the session's Parquet codec.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    compression: str | None = None

    def exists(self) -> bool:
        return self.folder.has_data()

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table, which is empty until first written. If `partitions` is given, only those are listed.

        Waits for any in-progress rewrite of the requested data to finish.
        """
        names = self._folder_names(partitions)
        deadline = time.monotonic() + READER_PATIENCE_SECONDS
        while self._unpublished_copies(names):
            if time.monotonic() > deadline:
                raise IncompleteRewriteError(
                    f"{self.path} is being rewritten; if that job has stopped, run it again"
                )
            time.sleep(_POLL_SECONDS)
        if names is None:
            return self._scan([self.path] if self.exists() else [])
        return self.read_entries(name for name in names if self.folder.has(name))

    def read_entries(self, names: Iterable[str]) -> DataFrame:
        """Read files or folders given as paths relative to the table root."""
        return self._scan([f"{self.path}/{name}" for name in names], basePath=self.path)

    def snapshot(self) -> DataFrame:
        """Materialize a small table that a running stream keeps rewriting, retrying on a concurrent rewrite."""
        deadline = time.monotonic() + READER_PATIENCE_SECONDS
        while time.monotonic() < deadline:
            try:
                df = self.read()
                if set(df.inputFiles()) == set(self.read().inputFiles()):
                    return materialize(df)
            except (PySparkException, Py4JJavaError) as error:
                if not any(
                    pattern in str(error)
                    for pattern in ("FILE_NOT_EXIST", "PATH_NOT_FOUND", "FileNotFound")
                ):
                    raise
        raise IncompleteRewriteError(
            f"{self.path} is rewritten faster than it can be copied"
        )

    def partitions(self) -> list[PartitionValue]:
        """List the partition values that have a folder."""
        return [
            self.partition_named(name)
            for name in self.folder.names(f"{self.partition_by}=*")
        ]

    def partition_named(self, folder_name: str) -> PartitionValue:
        value = folder_name.removeprefix(f"{self.partition_by}=")
        if value == _NULL_PARTITION:
            return None
        return (
            date.fromisoformat(value)
            if self.schema[self.partition_by].dataType == DATE
            else int(value)
        )

    def with_columns(self, **new_columns: DataType) -> Table:
        """Return this table with additional columns, which read as null from files written without them."""
        return dataclasses.replace(
            self, schema=extend_schema(self.schema, **new_columns)
        )

    def evolved(self, partitions: Iterable[PartitionValue] | None = None) -> Table:
        """Return this table with any undeclared columns found in its files, or in the given existing `partitions`."""
        file_columns = self._columns_found(partitions)
        return self.with_columns(
            **{
                name: dtype
                for name, dtype in file_columns.items()
                if name not in self.schema.names
            }
        )

    def absent_columns(self) -> list[str]:
        """Return the declared columns that are missing from every file, which `read` fills with nulls."""
        file_columns = self._columns_found()
        return [name for name in self.schema.names if name not in file_columns]

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in `rows`."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def append(
        self,
        rows: DataFrame,
        regroup: bool = True,
        partitions: Iterable[PartitionValue] | None = None,
    ) -> int:
        """Append `rows` and return the number of rows written.

        `regroup=False` skips the shuffle, which suits input that is already grouped by partition.
        If all rows belong to `partitions`, another job may rewrite the other partitions concurrently.
        """
        self.recover(partitions)
        return self._write(conform_to_schema(rows, self.schema), "append", regroup)

    def append_row(self, **values: object) -> None:
        """Append a single row, such as a log entry."""
        literals = (
            timestamp_literal(value) if isinstance(value, datetime) else lit(value)
            for value in values.values()
        )
        self.append(self._one_row().select(*literals).toDF(*values))

    def replace(
        self, rows: DataFrame, partitions: Iterable[PartitionValue] | None = None
    ) -> int:
        """Replace the whole table, or its `partitions`, and return the number of rows written.

        Existing rows remain until the new ones are fully written. Partitioned tables skip the staging copy, so `rows`
        must not be derived from this table. Replaced partitions that receive no rows are left empty.
        """
        self.recover()
        if not self.exists():
            return self._write(conform_to_schema(rows, self.schema), "overwrite")
        if not self.partition_by:
            return self.rewrite(lambda _: rows)
        replaced = self._folder_names(
            self.partitions() if partitions is None else partitions
        )
        return self._write(
            conform_to_schema(rows, self.schema), "overwrite", replaced=replaced
        )

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in `rows`, which must not be derived from this table."""
        self.recover()
        return self._write(conform_to_schema(rows, self.schema), "overwrite")

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table, dropping its old partition folders. The table is incomplete until this returns."""
        return self._write(
            conform_to_schema(rows, self.schema), "overwrite", scope="static"
        )

    def insert_missing(
        self,
        rows: DataFrame,
        partitions: Iterable[PartitionValue] | None = None,
        keys: DataFrame | None = None,
        surely_new: DataFrame | None = None,
        grouped: bool = False,
    ) -> int:
        """Append rows whose key is not yet in the table, and return the number of rows written.

        `rows` must be unique by key. If matches can only be in `partitions`, pass them to prune the scan.
        Existing keys are Bloom-filtered by the incoming keys before the anti-join, so the shuffle scales with `rows`
        rather than the table. This scans `rows` twice, unless `keys` provides a cheaper source of all its keys.
        `surely_new` holds additional rows known to be new, which bypass the join and go into the same write.

        Set `grouped` if the input is already grouped by partition, to skip the shuffle when none of its keys exist.
        """
        self.recover()
        if self.exists():
            candidate_keys_df, _ = split_by_bloom_filter(
                self.read(partitions).select(*self.key),
                rows if keys is None else keys,
                self.key,
            )
            if not grouped or has_matching_keys(rows, candidate_keys_df, self.key):
                rows = rows.join(candidate_keys_df, list(self.key), "left_anti")
                grouped = False
        if surely_new is not None:
            rows = rows.unionByName(surely_new)
        return self.append(rows, regroup=False) if grouped else self.append(rows)

    def replace_rows(self, old: DataFrame, new: DataFrame) -> None:
        """Delete the keys in `old` and upsert `new` in a single rewrite of only the affected partitions."""
        key_and_partition_cols = [*self.key, self.partition_by]
        affected_keys_df = old.select(key_and_partition_cols).union(
            new.select(key_and_partition_cols)
        )

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                affected_keys_df, list(self.key), "left_anti"
            ).unionByName(conform_to_schema(new, self.schema))

        self.rewrite(apply_changes, self.partitions_of(affected_keys_df))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[PartitionValue] | None = None,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
        regroup: bool = True,
    ) -> int:
        """Rewrite the table, or its `partitions`, by applying `transform`, and return the number of rows written.

        The result is first staged in full next to the table, where `verify(old, new)` may raise to reject it.
        The table is only modified after that. If the job fails while publishing, reads are blocked until
        the next writer completes the rewrite from the staging copy, so no rows are lost or duplicated.
        """
        if (partitions is None) != (self.partition_by is None):
            raise ValueError(
                "name the partitions to rewrite if, and only if, the table has partitions"
            )
        self.recover()
        if self.partition_by and not partitions:
            return 0

        existing_df = self.read(partitions)
        staging_folder = TempFolder(
            self.spark, self.folder.parent.path, f"{self.folder.name}.rewrite"
        )
        try:
            conform_to_schema(transform(existing_df), self.schema).write.mode(
                "append"
            ).parquet(staging_folder.path)
            staged_df = self.spark.read.schema(self.schema).parquet(staging_folder.path)
            if verify:
                verify(existing_df, staged_df)
        except BaseException:
            staging_folder.remove()
            raise
        if partitions:
            staging_folder.write_lines(_PARTITIONS, self._folder_names(partitions))
        staging_folder.mark(_READY)
        rows_written = self._publish(staging_folder, staged_df, regroup)
        staging_folder.remove()
        return rows_written

    def recover(self, partitions: Iterable[PartitionValue] | None = None) -> None:
        """Complete any interrupted rewrite of the table, or of any of the `partitions`. Writers call this first.

        The staging copy is read with its own schema, since the interrupted run may have had additional columns.
        """
        for staging_folder in self._unpublished_copies(self._folder_names(partitions)):
            self._publish(
                staging_folder,
                self.spark.read.option("mergeSchema", True).parquet(
                    staging_folder.path
                ),
            )
            staging_folder.mark(_PUBLISHED)
            log.warning(
                "Finished a stopped rewrite; its copy %s is no longer needed and can be removed",
                staging_folder.path,
            )

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _one_row(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1)

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            null_row_df = self._one_row().selectExpr(
                *(f"NULL AS `{name}`" for name in self.schema.names)
            )
            return conform_to_schema(null_row_df, self.schema).limit(0)
        # Cap listing parallelism: by default Spark launches one task per partition folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with scoped_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return (
                self.spark.read.schema(self.schema)
                .options(**options)
                .parquet(*paths)
                .select(self.schema.names)
            )

    def _columns_found(
        self, partitions: Iterable[PartitionValue] | None = None
    ) -> dict[str, DataType]:
        if not self.exists():
            return field_types(self.schema)
        paths = [
            f"{self.path}/{name}" for name in self._folder_names(partitions) or ()
        ] or [self.path]
        return field_types(
            self.spark.read.option("mergeSchema", True).parquet(*paths).schema
        )

    def _folder_names(
        self, partitions: Iterable[PartitionValue | str] | None
    ) -> list[str] | None:
        if partitions is None:
            return None
        return [
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        ]

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Repartition to write few files per partition while splitting skewed partitions across tasks.

        The key comes last in the range partitioning, so even a single clustering value can be split.
        """
        if self.cluster_by:
            return rows.repartitionByRange(*self._layout, *self.key)
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    @property
    def _layout(self) -> list[str]:
        return [name for name in (self.partition_by, *self.cluster_by) if name]

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        regroup: bool = True,
        replaced: Sequence[str] = (),
        scope: str = "dynamic",
    ) -> int:
        """Write `rows`, then truncate any `replaced` partition folders that received no rows.

        Rows are counted after the shuffle, so recomputation after an executor loss cannot double-count them.
        """
        observation = Observation()
        metrics = [count("*").alias("rows")]
        if replaced:
            partition_value = coalesce(
                col(self.partition_by).cast("string"), lit(_NULL_PARTITION)
            )
            metrics.append(collect_set(partition_value).alias("filled"))
        observed_df = (self._regrouped(rows) if regroup else rows).observe(
            observation, *metrics
        )
        writer = _writer(
            (
                observed_df.sortWithinPartitions(*self._layout)
                if self._layout
                else observed_df
            ),
            mode,
        )
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by).option(
                "partitionOverwriteMode", scope
            )
        with scoped_settings(
            rows.sparkSession, _BALANCED_TASK_SETTINGS if self.partition_by else {}
        ):
            writer.parquet(self.path, compression=self.compression)
        for name in set(replaced) - set(
            self._folder_names(observation.get.get("filled", ()))
        ):
            _writer(self._scan([]).drop(self.partition_by), "overwrite").parquet(
                f"{self.path}/{name}"
            )
        return observation.get["rows"]

    def _unpublished_copies(self, folder_names: Sequence[str] | None) -> list[Folder]:
        parent = self.folder.parent
        staging_folders = (
            parent / name for name in parent.names(f"{self.folder.name}.rewrite-*")
        )
        pending = [
            folder
            for folder in staging_folders
            if folder.has(_READY) and not folder.has(_PUBLISHED)
        ]
        if folder_names is None:
            return pending
        return [
            folder
            for folder in pending
            if set(folder_names) & set(folder.lines(_PARTITIONS))
        ]

    def _publish(
        self, staging_folder: Folder, staged_df: DataFrame, regroup: bool = True
    ) -> int:
        return self._write(
            staged_df, "overwrite", regroup, replaced=staging_folder.lines(_PARTITIONS)
        )


def _writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    return rows.write.mode(mode).option(_JOB_ATTEMPT_ID_KEY, secrets.randbits(31))


class TableSet:
    """Tables and stream checkpoints under one root folder. `paths` overrides individual locations."""

    def __init__(
        self, spark: SparkSession, root: str, paths: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self.root}/{name}")

    def table(self, name: str, schema: StructType, **table_options) -> Table:
        return Table(self.spark, self.path(name), schema, **table_options)

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")
