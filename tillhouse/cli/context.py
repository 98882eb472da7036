"""Command context: the Spark session, parsed options, and configured tables and sources."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import to_utc, timestamp_literal, utc_now
from tillhouse.layers.bronze import read_ingested_since
from tillhouse.layers.dates import Period
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.silver import silver_orders
from tillhouse.quality.results import QualityStore
from tillhouse.reports.star import DerivedStar, StarSchema, StoredStar
from tillhouse.sources import topic
from tillhouse.warehouse.tables import Warehouse

DEFAULT_PERIOD = timedelta(days=30)


class Context:
    """Execution context for a single command invocation."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        paths = dict(options.path)
        self.lake = Lakehouse(spark, options.root, paths)
        self.warehouse = Warehouse(spark, options.root, paths)
        self.quality = QualityStore(spark, options.root, paths)

    def messages(self) -> DataFrame:
        """Read the topic as a streaming DataFrame from `--kafka` or `--archive`."""
        options = self.options
        if options.archive:
            return topic.read_archive_stream(
                self.spark, options.archive, options.max_files
            )
        kafka_options = topic.build_kafka_options(
            options.kafka,
            options.topic,
            options.starting_offsets,
            options.max_messages,
            options.allow_data_loss,
        )
        return topic.read_kafka_stream(self.spark, kafka_options)

    def trigger_interval(self) -> str | None:
        return None if self.options.once else self.options.trigger

    def bronze(self) -> DataFrame:
        """Read Bronze, filtered by ingestion time if `--since` or `--as-of` is set."""
        df = read_ingested_since(self.lake.bronze, self.options.since)
        as_of = self.options.as_of
        return (
            df.where(col("ingestion_timestamp") <= timestamp_literal(as_of))
            if as_of
            else df
        )

    def silver(self) -> DataFrame:
        """Read Silver. Bronze is append-only, so an `--as-of` snapshot is rebuilt from the rows ingested by then."""
        return (
            silver_orders(self.bronze())
            if self.options.as_of
            else self.lake.silver.read()
        )

    def star(self) -> StarSchema:
        return (
            DerivedStar(self.silver(), self.now().date())
            if self.options.as_of
            else StoredStar.of(self.lake)
        )

    def listed(self, table_name: str) -> DataFrame:
        return self.warehouse.listed(table_name).read()

    def now(self) -> datetime:
        return to_utc(self.options.as_of or utc_now())

    def period(self) -> Period:
        end_date = self.options.last_day or self.now().date()
        return Period(self.options.first_day or end_date - DEFAULT_PERIOD, end_date)

    def sensitivity(self) -> tuple[int, float]:
        """Return the `lookback` and `threshold` options for the anomaly reports."""
        return self.options.lookback, self.options.threshold
