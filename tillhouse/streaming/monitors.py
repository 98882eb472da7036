"""Streaming monitors for ingestion health, price mismatches and store activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import floor_timestamp, hour_start
from tillhouse.layers.bronze import is_valid, parse_messages
from tillhouse.layers.products import get_current_prices
from tillhouse.layers.silver import is_late, with_sale_time
from tillhouse.operators.sequences import merge_spells
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
    text_fields,
)
from tillhouse.sources.scratch import materialize, materialized
from tillhouse.sources.tables import TableSet
from tillhouse.streaming.runner import MicroBatch, TopicJob, start_stream
from tillhouse.streaming.state import deduplicate_stream
from tillhouse.streaming.totals import RunningTotals

MESSAGE_POSITION = ("msg_partition", "msg_offset")

# Data quality issues that the health monitor counts among messages with an order ID.
QUALITY_ISSUE_CONDITIONS = {
    "resends": "_is_duplicate <=> 'true'",
    "incomplete": "product_name IS NULL OR category IS NULL OR payment_method IS NULL",
    "untimed": "transaction_timestamp IS NULL",
    "late": "sent_late",
}

PRICE_ALERT_SCHEMA = schema(
    {
        "msg_partition": INT,
        "msg_offset": LONG,
        **text_fields("order_id", "product_id", "store_id"),
        "unit_price": DOUBLE,
        "catalog_unit_price": DOUBLE,
        "sent_date": DATE,
    }
)
STORE_SESSION_SCHEMA = schema(
    {
        "store_id": TEXT,
        "first_seen": TIMESTAMP_NTZ,
        "last_seen": TIMESTAMP_NTZ,
        "message_count": LONG,
        "batch_id": TEXT,
        "last_date": DATE,
    }
)


class IngestHealthMonitor(TopicJob):
    """Counts messages, dead letters and quality issues per hour and topic partition, including duplicates."""

    def __init__(self, table_set: TableSet):
        measures = ["message_count", "dead_letters", *QUALITY_ISSUE_CONDITIONS]
        self.totals = RunningTotals(
            table_set, "ingest_health", "hour_bucket", measures, {"msg_partition": INT}
        )
        self.checkpoint = table_set.checkpoint("ingest_health")

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        fields = [
            "order_id",
            "product_name",
            "category",
            "payment_method",
            "transaction_timestamp",
            "_is_duplicate",
        ]
        events = with_sale_time(parse_messages(messages, fields)).withColumn(
            "sent_late", is_late("kafka_timestamp")
        )
        counts = events.select(
            hour_start(col("kafka_timestamp")).alias("hour_bucket"),
            col("kafka_partition").alias("msg_partition"),
            lit(1).alias("message_count"),
            (~is_valid()).cast("int").alias("dead_letters"),
            *(
                (is_valid() & expr(condition)).cast("int").alias(name)
                for name, condition in QUALITY_ISSUE_CONDITIONS.items()
            ),
        )
        return start_stream(counts, self.totals.add, self.checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self.totals.read()


class PriceMismatchMonitor(TopicJob):
    """Writes one alert per message whose price differs from the current price in the product dimension.

    Redelivered messages are deduplicated without streaming state: every delivery has the same
    send date, so only that date's partition has to be checked for an existing alert.
    """

    def __init__(self, table_set: TableSet, product_versions: DataFrame):
        self.alerts = table_set.table(
            "price_alerts",
            PRICE_ALERT_SCHEMA,
            key=MESSAGE_POSITION,
            partition_by="sent_date",
        )
        self.checkpoint = table_set.checkpoint("price_check")
        self._versions = product_versions

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start with a snapshot of current prices, materialized so Spark can pick a join strategy from its size."""
        prices = materialize(get_current_prices(self._versions))
        sales = parse_messages(
            messages, ["order_id", "product_id", "store_id", "unit_price"]
        ).selectExpr(
            "kafka_partition AS msg_partition",
            "kafka_offset AS msg_offset",
            "order_id",
            "product_id",
            "store_id",
            "unit_price",
            "date(kafka_timestamp) AS sent_date",
        )

        def write_alerts(batch_df: DataFrame, _: MicroBatch) -> None:
            mispriced = batch_df.join(prices, "product_id").where(
                "unit_price != catalog_unit_price"
            )
            with materialized(mispriced.distinct()) as alerts:
                self.alerts.insert_missing(alerts, self.alerts.partitions_of(alerts))

        return start_stream(
            sales.where(is_valid()), write_alerts, self.checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("sent_date")


class StoreActivityMonitor(TopicJob):
    """Sessionizes messages per store to reveal inactive stores; a gap over `max_gap_minutes` ends a session.

    A late message may extend a session or merge two, so sessions are never finalized. They are stored
    split at midnight and merged on read, so a batch reads and rewrites only its own date partitions.
    """

    def __init__(self, table_set: TableSet, max_gap_minutes: int = 30):
        self.spells = table_set.table(
            "store_activity", STORE_SESSION_SCHEMA, partition_by="last_date"
        )
        self.checkpoint = table_set.checkpoint("store_activity")
        self._pause_seconds = max_gap_minutes * 60

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        keyed_messages = messages.where("msg_key IS NOT NULL")
        store_messages = keyed_messages.selectExpr(
            *MESSAGE_POSITION, "string(msg_key) AS store_id", "msg_timestamp"
        )
        return start_stream(
            deduplicate_stream(store_messages),
            self._apply,
            self.checkpoint,
            trigger_interval,
        )

    def _apply(self, messages: DataFrame, batch: MicroBatch) -> None:
        """Update sessions, pre-aggregating into gap-sized buckets since a bucket's messages always share a session."""
        bucket_start = floor_timestamp(col("msg_timestamp"), self._pause_seconds)
        buckets = messages.groupBy("store_id", bucket_start.alias("slot")).agg(
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
            count("*").alias("message_count"),
        )
        with materialized(self._stamped(buckets.drop("slot"), batch)) as intervals:
            self._extend_spells(intervals, batch)

    def _extend_spells(self, intervals: DataFrame, batch: MicroBatch) -> None:
        """Merge new intervals into the stored sessions for their dates, unless this batch was already applied."""
        partitions = self.spells.partitions_of(intervals)
        self.spells.recover()
        if (
            batch.maybe_replayed
            and not self.spells.read(partitions)
            .where(col("batch_id") == batch.label)
            .isEmpty()
        ):
            return

        def merge_new_intervals(existing: DataFrame) -> DataFrame:
            return self._stamped(
                self._merged(existing.unionByName(intervals), "last_date"), batch
            )

        self.spells.rewrite(merge_new_intervals, partitions)

    def _merged(self, intervals: DataFrame, *extra_keys: str) -> DataFrame:
        return merge_spells(
            intervals, ["store_id", *extra_keys], "message_count", self._pause_seconds
        )

    @staticmethod
    def _stamped(sessions: DataFrame, batch: MicroBatch) -> DataFrame:
        return sessions.withColumns(
            {"batch_id": lit(batch.label), "last_date": col("last_seen").cast("date")}
        )

    def read(self) -> DataFrame:
        return self._merged(self.spells.snapshot())
