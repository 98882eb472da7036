"""Start streaming queries that write to tables through `foreachBatch`."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import scoped_settings

# State grows with the number of orders, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every state write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """Micro-batch metadata. `label` is stable across replays and differs between checkpoints.

    Only the first batch after a query starts can be a replay, so `maybe_replayed` is true only for that batch.
    """

    label: str
    number: int
    maybe_replayed: bool


class TopicJob(Protocol):
    """A streaming job that maintains its own tables from the topic. Results are independent of batch boundaries."""

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of topic messages, resuming from the job's checkpoint."""

    def read(self) -> DataFrame:
        """Return the job's current output."""


def start_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each batch's new or updated rows.

    With a `trigger_interval` such as "30 seconds", the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """
    spark = stream.sparkSession
    batch_counter = itertools.count()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        is_first_batch = next(batch_counter) == 0
        batch_handler(
            batch_df,
            MicroBatch(
                f"{query_id[:8]}-{batch_id}", batch_id, maybe_replayed=is_first_batch
            ),
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with scoped_settings(spark, STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()
