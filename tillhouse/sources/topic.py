"""Read the sales topic as a stream of `TOPIC_MESSAGE_SCHEMA` rows, from Kafka or from archived files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.times import as_utc
from tillhouse.schemas import TOPIC_MESSAGE_SCHEMA

# Messages are keyed by store, so a high-volume store skews its topic partition. Split such partitions across tasks.
MESSAGES_PER_TASK = 250_000

RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def build_kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_messages: int = 10_000,
    allow_loss: bool = False,
) -> dict[str, str]:
    """Build Kafka reader options for micro-batches of at most `max_messages`. By default no messages are skipped.

    Offsets that expire unread fail the stream. With `allow_loss` it continues, and the offset gap audit detects them.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(not allow_loss).lower(),
        "maxOffsetsPerTrigger": str(max_messages),
        "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the topic message schema."""
    message_cols = (
        col(name).alias(f"msg_{name}")
        for name in ("key", "value", "topic", "partition", "offset")
    )
    return kafka_df.select(
        *message_cols, as_utc(col("timestamp")).alias("msg_timestamp")
    )


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream messages from Kafka. Requires Spark's Kafka connector on the classpath."""
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def read_archive_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages archived as Parquet, reading at most `max_files` files per micro-batch."""
    return read_parquet_stream(spark, path, TOPIC_MESSAGE_SCHEMA, max_files)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`."""
    return read_file_stream(spark, "parquet", path, schema, max_files)


def read_file_stream(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files under `path` in the given format, regardless of their age.

    Spark only streams folders and globs, so the last path component is turned into a glob to also allow a single file.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", **RECURSIVE_LOOKUP_OPTIONS
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(file_format).load(posixpath.join(parent, f"{{{name}}}"))
