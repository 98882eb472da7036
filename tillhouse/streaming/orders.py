"""Convert a message stream into an order change feed.

The earliest message for each order takes precedence. Offsets need not follow timestamp order, so a later
batch may contain an earlier message that supersedes the version already emitted. The state store tracks
which batches contained each order, and a log of each batch's output supplies the rare superseded versions.
Only those batches are read, regardless of their age.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode_outer, lit, size
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.layers.bronze import is_valid
from tillhouse.layers.compaction import compact
from tillhouse.operators.dedup import first_per_key
from tillhouse.schemas import LONG, extend_schema, drop_fields
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Table
from tillhouse.streaming.runner import MicroBatch, start_stream
from tillhouse.streaming.state import keep_earliest_per_key

KAFKA_SORT_COLUMNS = ("kafka_timestamp", "kafka_partition", "kafka_offset")
_HOUR_MS = 3_600_000


@dataclass(frozen=True)
class OrderChanges:
    """One batch's new orders (`fresh`), superseded versions (`displaced`) and their replacements (`successors`)."""

    fresh: DataFrame
    displaced: DataFrame
    successors: DataFrame
    any_displaced: bool

    def where(self, condition: Column) -> OrderChanges:
        """Filter the changes to the orders that match `condition`."""
        filtered_dfs = (
            df.where(condition) for df in (self.fresh, self.displaced, self.successors)
        )
        return OrderChanges(*filtered_dfs, self.any_displaced)

    def signed(self) -> DataFrame:
        """Return all changes with a `sign` of 1 for additions and -1 for retractions."""
        additions = self.fresh.unionByName(self.successors).withColumn("sign", lit(1))
        return additions.unionByName(self.displaced.withColumn("sign", lit(-1)))

    def apply_to(self, table: Table, batch: MicroBatch) -> None:
        """Apply the changes to a partitioned table with one row per order."""
        table.recover()
        if self.any_displaced:
            table.replace_rows(self.displaced, self.successors)
        if batch.maybe_replayed and table.exists():
            table.insert_missing(self.fresh, table.partitions_of(self.fresh))
        else:
            table.append(self.fresh)


class OrderLog:
    """Order versions emitted by each batch, partitioned by hour. Past hours are compacted and sorted by batch.

    A replayed batch is logged twice, which is safe because lookups deduplicate by order ID.
    """

    def __init__(self, spark: SparkSession, path: str, order_schema: StructType):
        log_schema = extend_schema(
            drop_fields(order_schema, "other_batches"), batch_hour=LONG
        )
        self.table = Table(spark, path, log_schema, partition_by="batch_hour")

    def record(self, orders: DataFrame) -> OrderChanges | None:
        """Log one batch's materialized `orders` and look up the versions they supersede."""
        batch_timestamps = orders.select(
            "batch_ms", explode_outer("other_batches").alias("other")
        )
        current_batch_ms, prior_batches = batch_timestamps.agg(
            F.max("batch_ms"), collect_set("other")
        ).first()
        if current_batch_ms is None:
            return None
        self._append(orders, current_batch_ms // _HOUR_MS)

        is_update = size("other_batches") > 0
        inserts, updates = (
            orders.where(condition).drop("other_batches")
            for condition in (~is_update, is_update)
        )
        if not prior_batches:
            return OrderChanges(
                inserts, inserts.limit(0), inserts.limit(0), any_displaced=False
            )
        history = self.table.read(
            {batch_ms // _HOUR_MS for batch_ms in prior_batches}
        ).where(col("batch_ms").isin(prior_batches))
        superseded = first_per_key(
            history.join(updates, "order_id", "left_semi"),
            ["order_id"],
            KAFKA_SORT_COLUMNS,
        )
        return OrderChanges(
            inserts, superseded.drop("batch_hour"), updates, any_displaced=True
        )

    def _append(self, orders: DataFrame, hour: int) -> None:
        if not self.table.folder.has(f"batch_hour={hour}"):
            compact(self.table, before=hour, order="batch_ms")
        self.table.append(orders.withColumn("batch_hour", lit(hour)))


def start_order_stream(
    events: DataFrame,
    batch_handler: Callable[[OrderChanges, MicroBatch], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler` for each batch of parsed `events` that changes any order.

    `events` must contain `order_id` and the `KAFKA_SORT_COLUMNS`. All its columns are kept in the state store.
    """
    earliest_events = keep_earliest_per_key(
        events.where(is_valid()), "order_id", KAFKA_SORT_COLUMNS
    )
    order_log = OrderLog(
        events.sparkSession, f"{checkpoint}/order_log", earliest_events.schema
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with materialized(batch_df) as orders:
            if changes := order_log.record(orders):
                batch_handler(changes, batch)

    return start_stream(earliest_events, process_batch, checkpoint, trigger_interval)
