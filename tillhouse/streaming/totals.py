"""Persisted running totals per time bucket, updated incrementally and safe to read during writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tillhouse.schemas import LONG, TIMESTAMP_NTZ, schema
from tillhouse.sources.tables import Table, TableSet
from tillhouse.streaming.runner import MicroBatch

FOLD_AFTER_BATCHES = 60
# Marks a table whose first partition, the compacted sum of all prior batches, is fully written.
_FOLDED = "_FOLDED"


class RunningTotals:
    """Running sums of integer `measures`, grouped by `time_column` and any additional `keys`.

    Totals are stored in a table rather than in streaming state, so buckets of any age can be updated.
    Each batch's sums are written atomically to their own partition, and reads aggregate the partitions.
    As partitions accumulate, they are compacted into one in the inactive of two alternating tables. Files
    that a reader has listed therefore stay untouched for the next `FOLD_AFTER_BATCHES` batches.
    """

    def __init__(
        self,
        table_set: TableSet,
        name: str,
        time_column: str,
        measures: Sequence[str],
        keys: Mapping[str, DataType] | None = None,
    ):
        self._keys = {time_column: TIMESTAMP_NTZ, **(keys or {})}
        self._measures = measures
        table_schema = schema(
            {**self._keys, **dict.fromkeys(measures, LONG), "batch": LONG}
        )
        self._sides = [
            Table(
                table_set.spark,
                f"{table_set.path(name)}/{subdir}",
                table_schema,
                partition_by="batch",
            )
            for subdir in "ab"
        ]

    def read(self) -> DataFrame:
        """Return the totals, excluding groups whose measures all net to zero."""
        active_table, batch_ids = self._side_in_use()
        return self._summed(active_table.read(batch_ids)).where(
            " OR ".join(f"{name} != 0" for name in self._measures)
        )

    def add(self, deltas: DataFrame, batch: MicroBatch) -> None:
        """Add `deltas` to the totals by key. Replaying a batch is idempotent."""
        active_table, batch_ids = self._side_in_use()
        latest_batch_id = max(batch_ids, default=-1)
        batch_totals = self._summed(deltas)
        if batch.number < latest_batch_id:
            raise ValueError(
                f"{active_table.path} is ahead of the stream's checkpoint; start both afresh"
            )
        if batch.number == latest_batch_id:
            return
        if 0 < len(batch_ids) < FOLD_AFTER_BATCHES:
            active_table.replace_partitions(
                batch_totals.withColumn("batch", lit(batch.number))
            )
            return
        compacted = self._summed(
            active_table.read(batch_ids).drop("batch").unionByName(batch_totals)
        )
        (inactive_table,) = (
            table for table in self._sides if table is not active_table
        )
        inactive_table.overwrite(compacted.withColumn("batch", lit(batch.number)))
        inactive_table.folder.mark(_FOLDED)

    def _side_in_use(self) -> tuple[Table, list[int]]:
        candidates = (
            (table, table.partitions() if table.folder.has(_FOLDED) else [])
            for table in self._sides
        )
        return max(candidates, key=lambda candidate: max(candidate[1], default=-1))

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in self._measures)
        )
