"""Streaming jobs that update sales tables directly from the topic, without waiting for the next batch refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.functions.times import floor_timestamp, hour_start, timestamp_literal
from tillhouse.layers.bronze import parse_messages, with_ingestion_metadata
from tillhouse.layers.silver import clean_events, order_amount, with_sale_time
from tillhouse.schemas import (
    DATE,
    DOUBLE,
    EVENT_SCHEMA,
    LONG,
    SILVER_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
    drop_fields,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import TableSet
from tillhouse.streaming.orders import (
    KAFKA_SORT_COLUMNS,
    OrderChanges,
    start_order_stream,
)
from tillhouse.streaming.runner import MicroBatch, TopicJob
from tillhouse.streaming.totals import RunningTotals

MINUTES_PER_DAY = 24 * 60

LIVE_ORDER_SCHEMA = drop_fields(SILVER_SCHEMA, "batch_id", "processed_timestamp")
LATE_ORDER_SCHEMA = schema(
    {
        "order_id": TEXT,
        "transaction_timestamp": TIMESTAMP_NTZ,
        "kafka_timestamp": TIMESTAMP_NTZ,
        "cents": LONG,
        "transaction_date": DATE,
    }
)
CLOSED_HOUR_SCHEMA = schema(
    {
        "hour_bucket": TIMESTAMP_NTZ,
        "closed_count": LONG,
        "closed_revenue": DOUBLE,
        "late_count": LONG,
        "late_revenue": DOUBLE,
    }
)


def _select_sale_amounts(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Select only each message's keys, sale time, `cents` and `extra_fields` to keep the state small."""
    fields = [
        "order_id",
        "quantity",
        "unit_price",
        "total_amount",
        "transaction_timestamp",
        *extra_fields,
    ]
    sales = with_sale_time(parse_messages(messages, fields)).withColumn(
        "cents", to_cents(order_amount())
    )
    return sales.select(
        "order_id",
        *KAFKA_SORT_COLUMNS,
        "transaction_timestamp",
        "transaction_date",
        "cents",
        *extra_fields,
    )


def _compute_deltas(changes: OrderChanges) -> DataFrame:
    """Compute `orders` and `cents` deltas for changes with a transaction timestamp; retractions are negated."""
    timestamped_changes = changes.signed().where("transaction_timestamp IS NOT NULL")
    return timestamped_changes.withColumns(
        {"orders": col("sign"), "cents": col("sign") * col("cents")}
    )


def _sale_hour() -> Column:
    return hour_start(col("transaction_timestamp"))


class LiveSilver(TopicJob):
    """Maintains one cleaned row per order, using the Kafka timestamp as the ingestion time."""

    def __init__(self, table_set: TableSet):
        self.table = table_set.table(
            "live_silver",
            LIVE_ORDER_SCHEMA,
            key=["order_id"],
            partition_by="transaction_date",
        )
        self.checkpoint = table_set.checkpoint("live_silver")

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        events = with_ingestion_metadata(
            parse_messages(messages, EVENT_SCHEMA.names),
            ingested_at=col("kafka_timestamp"),
        )
        orders = clean_events(events).select(
            *LIVE_ORDER_SCHEMA.names, *KAFKA_SORT_COLUMNS
        )
        return start_order_stream(
            orders, self._apply, self.checkpoint, trigger_interval
        )

    def _apply(self, changes: OrderChanges, batch: MicroBatch) -> None:
        changes.apply_to(self.table, batch)

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyRevenue(TopicJob):
    """Aggregates order count and revenue by hour and region. Late orders count toward their event-time hour."""

    def __init__(self, table_set: TableSet):
        self.totals = RunningTotals(
            table_set,
            "hourly_revenue",
            "hour_bucket",
            ["orders", "cents"],
            {"region": TEXT},
        )
        self.checkpoint = table_set.checkpoint("hourly_revenue")

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_order_stream(
            _select_sale_amounts(messages, "region"),
            self._apply,
            self.checkpoint,
            trigger_interval,
        )

    def _apply(self, changes: OrderChanges, batch: MicroBatch) -> None:
        self.totals.add(
            _compute_deltas(changes).withColumn("hour_bucket", _sale_hour()), batch
        )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "hour_bucket",
            "region",
            col("orders").alias("transaction_count"),
            from_cents("cents").alias("hourly_revenue"),
        )


class SlidingWindowVolume(TopicJob):
    """Aggregates order count and revenue over a window of `window_minutes` that slides every `step_minutes`."""

    def __init__(
        self,
        table_set: TableSet,
        window_minutes: int = MINUTES_PER_DAY,
        step_minutes: int = 5,
    ):
        if window_minutes % step_minutes or MINUTES_PER_DAY % step_minutes:
            raise ValueError("the step must divide both the window and a day")
        self.totals = RunningTotals(
            table_set, "trailing_volume", "window_end", ["orders", "cents"]
        )
        self.checkpoint = table_set.checkpoint("trailing_volume")
        self._step_minutes = step_minutes
        self._steps_per_window = window_minutes // step_minutes

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_order_stream(
            _select_sale_amounts(messages),
            self._apply,
            self.checkpoint,
            trigger_interval,
        )

    def _apply(self, changes: OrderChanges, batch: MicroBatch) -> None:
        """Update window totals, pre-aggregating per step so only the sums are exploded across windows."""
        step_start = floor_timestamp(
            col("transaction_timestamp"), self._step_minutes * 60
        )
        window_deltas = (
            _compute_deltas(changes)
            .groupBy(step_start.alias("step_start"))
            .agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
            .withColumn(
                "steps_later", explode(sequence(lit(1), lit(self._steps_per_window)))
            )
            .withColumn(
                "window_end",
                expr(
                    f"step_start + INTERVAL {self._step_minutes} MINUTES * steps_later"
                ),
            )
        )
        self.totals.add(window_deltas, batch)

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "window_end",
            col("orders").alias("transaction_count"),
            from_cents("cents").alias("revenue"),
        )


class HourlyClose(TopicJob):
    """Closes each hour's totals `grace_minutes` after it ends; late orders are counted and stored separately.

    Closing is driven by Kafka timestamps, so clock skew on a POS terminal cannot close an hour early.
    """

    def __init__(self, table_set: TableSet, grace_minutes: int = 30):
        measures = ["closed_count", "closed_cents", "late_count", "late_cents"]
        self.totals = RunningTotals(
            table_set, "hourly_close_totals", "hour_bucket", measures
        )
        self.closed_hours = table_set.table("closed_hours", CLOSED_HOUR_SCHEMA)
        self.late_orders = table_set.table(
            "late_orders",
            LATE_ORDER_SCHEMA,
            key=["order_id"],
            partition_by="transaction_date",
        )
        self.checkpoint = table_set.checkpoint("hourly_close")
        self._grace_minutes = grace_minutes

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_order_stream(
            _select_sale_amounts(messages),
            self._apply,
            self.checkpoint,
            trigger_interval,
        )

    def _closing_time(self, hour: Column) -> Column:
        return hour + expr(f"INTERVAL {60 + self._grace_minutes} MINUTES")

    def _apply(self, changes: OrderChanges, batch: MicroBatch) -> None:
        is_late = col("kafka_timestamp") >= self._closing_time(_sale_hour())
        deltas = _compute_deltas(changes).withColumns(
            {"hour_bucket": _sale_hour(), "late": is_late}
        )
        deltas_by_lateness = deltas.selectExpr(
            "hour_bucket",
            "if(late, 0, orders) AS closed_count",
            "if(late, 0, cents) AS closed_cents",
            "if(late, orders, 0) AS late_count",
            "if(late, cents, 0) AS late_cents",
        )
        results = run_concurrently(
            deltas.sparkSession,
            totals=lambda: self.totals.add(deltas_by_lateness, batch),
            late_orders=lambda: changes.where(is_late).apply_to(
                self.late_orders, batch
            ),
            last_sent=lambda: changes.signed().agg(F.max("kafka_timestamp")).first()[0],
        )
        self.close(until=results["last_sent"])

    def close(self, until: datetime | None = None) -> None:
        """Close the hours due by `until`, or all hours if it is None (end of input), and refresh already closed hours."""
        is_due = (
            self._closing_time(col("hour_bucket")) <= timestamp_literal(until)
            if until
            else lit(True)
        )
        hourly_totals = self.totals.read().withColumns(
            {
                "closed_revenue": from_cents("closed_cents"),
                "late_revenue": from_cents("late_cents"),
            }
        )

        def filter_due_or_closed(closed_hours: DataFrame) -> DataFrame:
            flagged_hours = hourly_totals.join(
                closed_hours.selectExpr("hour_bucket", "true AS was_closed"),
                "hour_bucket",
                "left",
            )
            return flagged_hours.where(is_due | col("was_closed"))

        self.closed_hours.rewrite(filter_due_or_closed)

    def read(self) -> DataFrame:
        return self.closed_hours.snapshot()
