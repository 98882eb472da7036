"""Tests for streaming jobs, including parity with batch SQL after out-of-order input and pre-commit failures."""

from __future__ import annotations

import random
import uuid
from contextlib import contextmanager
from datetime import timedelta
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.odd_snapshot import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_matches_sql,
    create_df,
    make_message,
    sale,
    sorted_tuples,
    write_parquet,
    write_snapshot,
)
from tillhouse.functions.times import to_utc
from tillhouse.layers.dead_letters import replay_dead_letters
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.plans import snapshot
from tillhouse.plans.sql import statement
from tillhouse.schemas import (
    BRONZE_SCHEMA,
    RAW_TRANSACTIONS_SCHEMA,
    STAGE_RECORD_SCHEMA,
    TOPIC_MESSAGE_SCHEMA,
)
from tillhouse.sources.tables import Table
from tillhouse.sources.topic import (
    read_archive_stream,
    from_kafka_records,
    build_kafka_options,
    read_parquet_stream,
)
from tillhouse.streaming import totals
from tillhouse.streaming.ingest import start_bronze_ingest, start_stage_ingest
from tillhouse.streaming.monitors import (
    IngestHealthMonitor,
    PriceMismatchMonitor,
    StoreActivityMonitor,
)
from tillhouse.streaming.orders import OrderLog
from tillhouse.streaming.sales import (
    HourlyClose,
    HourlyRevenue,
    LiveSilver,
    SlidingWindowVolume,
)
from tillhouse.streaming.stores import LiveStores
from tillhouse.warehouse.stage import get_load_history
from tillhouse.warehouse.tables import Warehouse

TABLES = generate_edge_case_tables(seed=2)
BATCHES = 3

JOBS = {
    "stream_silver_orders": lambda lake, read_table: LiveSilver(lake),
    "stream_hourly_revenue": lambda lake, read_table: HourlyRevenue(lake),
    "stream_hourly_close": lambda lake, read_table: HourlyClose(lake),
    "stream_trailing_day_volume": lambda lake, read_table: SlidingWindowVolume(lake),
    "stream_ingest_health": lambda lake, read_table: IngestHealthMonitor(lake),
    "stream_store_activity": lambda lake, read_table: StoreActivityMonitor(lake),
    "stream_price_check": lambda lake, read_table: PriceMismatchMonitor(
        lake, read_table("product_versions")
    ),
    "stream_dim_store_upsert": lambda lake, read_table: LiveStores(
        lake, read_table("store_directory")
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("snapshot"), **TABLES)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


class FileTopic:
    """A fake topic backed by a directory of Parquet files, read one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def send(self, *messages: dict):
        self.files += 1
        write_parquet(
            self.folder / f"{self.files}.parquet", messages, TOPIC_MESSAGE_SCHEMA
        )
        return read_archive_stream(self.spark, str(self.folder), max_files=1)

    def send_shuffled(self, messages: list[dict]):
        shuffled = random.Random(0).sample(messages, len(messages))
        return [
            self.send(*shuffled[batch_index::BATCHES]) for batch_index in range(BATCHES)
        ][-1]


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, tmp_path / "topic")


@contextmanager
def stop_after_writes_of(batch_number: int):
    """Fail the stream after the given micro-batch is processed but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == batch_number:
                raise ConnectionError("stopped for the test")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.mark.parametrize("name", JOBS)
def test_streaming_job_matches_sql_regardless_of_batch_boundaries_and_replays(
    spark, data_dir, lake, topic, name
):
    stream_df = topic.send_shuffled(TABLES["topic_messages"])
    initial_job, restarted_job = (
        JOBS[name](lake, lambda table: snapshot.read(spark, data_dir, table))
        for _ in range(2)
    )
    with stop_after_writes_of(1):
        initial_job.start(stream_df).awaitTermination()
    restarted_job.start(stream_df).awaitTermination()
    if isinstance(restarted_job, HourlyClose):
        restarted_job.close()
        assert restarted_job.late_orders.read().count() == sum(
            row.late_count for row in restarted_job.read().collect()
        )
    assert_matches_sql(restarted_job.read(), statement(name), data_dir)


def test_bronze_ingest_writes_nothing_without_messages(lake, topic):
    start_bronze_ingest(topic.send(), lake).awaitTermination()
    assert not Path(lake.bronze.path).exists()
    stream_df = topic.send(make_message(1, sale("a")))
    start_bronze_ingest(stream_df, lake).awaitTermination()
    files_before = lake.bronze.read().inputFiles()
    start_bronze_ingest(stream_df, lake).awaitTermination()
    assert lake.bronze.read().inputFiles() == files_before
    assert not Path(lake.dead_letter.path).exists()


def test_bronze_ingest_supports_schema_evolution_on_restart(lake, topic):
    start_bronze_ingest(
        topic.send(make_message(1, sale("a", sales_channel="till"))), lake
    ).awaitTermination()
    stream_df = topic.send(
        make_message(2, sale("b", sales_channel="web")), make_message(3, sale("c"))
    )
    query = start_bronze_ingest(
        stream_df, lake, trigger_interval="1 second", extra_fields=["sales_channel"]
    )
    query.processAllAvailable()
    query.stop()
    assert sorted_tuples(lake.bronze.evolved().read(), "order_id", "sales_channel") == [
        ("a", None),
        ("b", "web"),
        ("c", None),
    ]


def test_hourly_window_closes_by_kafka_timestamp_and_accepts_corrections(lake, topic):
    job = HourlyClose(lake)
    future_sale = sale("ahead", transaction_timestamp="2042-01-01T00:00:00")
    job.start(
        topic.send(
            make_message(1, sale("a"), minute=89),
            make_message(2, future_sale, minute=5),
        )
    ).awaitTermination()
    assert job.read().isEmpty()

    job.start(topic.send(make_message(3, sale("b"), minute=90))).awaitTermination()
    assert sorted_tuples(job.read()) == [(NOON, 1, 10.0, 1, 10.0)]
    assert sorted_tuples(job.late_orders.read(), "order_id") == [("b",)]

    job.start(
        topic.send(make_message(4, sale("b", total_amount=1.0), minute=1))
    ).awaitTermination()
    assert sorted_tuples(job.read()) == [(NOON, 2, 11.0, 0, 0.0)]
    assert job.late_orders.read().isEmpty()


def test_duplicate_only_batch_leaves_totals_unchanged(lake, topic):
    job = HourlyRevenue(lake)
    topic.send(make_message(1, sale("a")))
    stream_df = topic.send(
        make_message(1, sale("a")),
        make_message(2, sale("a", total_amount=99.0), minute=10**6),
    )
    job.start(stream_df).awaitTermination()
    assert sorted_tuples(job.read()) == [(NOON, "Lakeside", 1, 10.0)]
    assert "RocksDB" in Path(job.checkpoint, "offsets", "0").read_text()


def test_late_message_merges_sessions_across_midnight(lake, topic):
    job = StoreActivityMonitor(lake)
    job.start(
        topic.send(make_message(1, None, minute=700), make_message(2, None, minute=760))
    ).awaitTermination()
    assert job.read().count() == 2
    job.start(
        topic.send(make_message(3, None, minute=730), make_message(1, None, minute=700))
    ).awaitTermination()
    assert sorted_tuples(job.read()) == [
        ("S-1", NOON + timedelta(minutes=700), NOON + timedelta(minutes=760), 3)
    ]


def test_late_message_does_not_rewrite_other_session_partitions(lake, topic):
    job = StoreActivityMonitor(lake)
    later_days = [NOON.date() + timedelta(days) for days in (1, 2)]
    job.start(
        topic.send(*(make_message(day, None, minute=day * 1440) for day in range(3)))
    ).awaitTermination()
    files_before = set(job.spells.read(later_days).inputFiles())
    job.start(topic.send(make_message(9, None, minute=10))).awaitTermination()
    assert set(job.spells.read(later_days).inputFiles()) == files_before
    assert sorted_tuples(job.read(), "first_seen", "message_count") == [
        (NOON + timedelta(n), 1 + (n == 0)) for n in range(3)
    ]


def test_totals_are_readable_during_writes_and_compaction(lake, topic, monkeypatch):
    monkeypatch.setattr(totals, "FOLD_AFTER_BATCHES", 4)
    job = IngestHealthMonitor(lake)
    stream_df = [topic.send(make_message(n, sale("a"))) for n in range(10)][-1]
    query, counts = job.start(stream_df), []
    while query.isActive:
        counts.append(sum(row.message_count for row in job.read().collect()))
    query.awaitTermination()
    assert counts == sorted(counts) and len(set(counts)) > 2
    assert sorted_tuples(job.read(), "message_count") == [(10,)]
    assert len(list(Path(lake.path("ingest_health")).glob("*/batch=*"))) == 4 + 2


def test_superseded_order_lookup_prunes_partitions_despite_clock_skew(spark, tmp_path):
    position_ddl = "kafka_timestamp int, kafka_partition int, kafka_offset int"
    schema_ddl = (
        f"order_id string, {position_ddl}, batch_ms long, other_batches array<long>"
    )

    def make_batch(
        hour: float, order_id: str, kafka_timestamp: int, *other_hours: float
    ):
        batch_times = {
            "batch_ms": int(hour * 3_600_000),
            "other_batches": [int(other * 3_600_000) for other in other_hours],
        }
        return create_df(
            spark,
            [{"order_id": order_id, "kafka_timestamp": kafka_timestamp, **batch_times}],
            schema_ddl,
        )

    log = OrderLog(spark, str(tmp_path / "log"), make_batch(0, "", 0).schema)
    for hour, order_id in ((10, "old"), (10.5, "b"), (50, "c"), (90, "d")):
        assert not log.record(make_batch(hour, order_id, 5)).any_displaced
    assert len(log.table.read([10]).inputFiles()) == 1
    # Corrupt the intermediate partition so the test fails if it is scanned.
    next(Path(log.table.path, "batch_hour=50").glob("*.parquet")).write_text(
        "not Parquet"
    )
    for replacement_df in (make_batch(90.5, "old", 1, 10), make_batch(9, "d", 1, 90)):
        changes = log.record(replacement_df)
        assert sorted_tuples(changes.signed(), "kafka_timestamp", "sign") == [
            (1, 1),
            (5, -1),
        ]


def test_dead_letter_replay_recovers_sale_without_order_id_once(lake, topic):
    duplicated_sale = sale(None, store_id="S-2", total_amount=7.0)
    unique_sale = sale(None, store_id="S-3")
    payloads = [
        sale("a"),
        sale(None),
        duplicated_sale,
        duplicated_sale,
        sale(None, transaction_timestamp="n/a"),
        "heartbeat",
        unique_sale,
    ]
    messages = [
        make_message(offset, value, minute=-offset)
        for offset, value in enumerate(payloads)
    ]
    start_bronze_ingest(topic.send(*messages, messages[3]), lake).awaitTermination()
    dead_letters = sorted_tuples(lake.dead_letter.read())

    outcomes, rerun_outcomes = (
        sorted_tuples(replay_dead_letters(lake), "kafka_offset", "outcome", "order_id")
        for _ in range(2)
    )
    assert [row[1] for row in outcomes] == [
        "known",
        "repeat",
        "replayed",
        "unusable",
        "unusable",
        "replayed",
    ]
    assert (
        rerun_outcomes == outcomes
        and sorted_tuples(lake.dead_letter.read()) == dead_letters
    )
    new_ids = [
        (offset, str(uuid.UUID(order_id)))
        for offset, _, order_id in outcomes
        if order_id
    ]
    assert sorted_tuples(lake.bronze.read(), "kafka_offset", "order_id") == [
        (0, "a"),
        *new_ids,
    ]
    expected_hash = sha256(
        f"{new_ids[0][1]}||P-1||S-2||{NOON.isoformat()}".encode()
    ).hexdigest()
    assert sorted_tuples(
        lake.bronze.read().where("kafka_offset = 3"), "row_hash", "total_amount"
    ) == [(expected_hash, 7.0)]


def test_stage_ingest_handles_out_of_order_deliveries_split_across_batches(
    spark, data_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folder = tmp_path / "stage"
    latest_first = sorted(
        TABLES["stage_records"], key=lambda record: record["landed_at"], reverse=True
    )
    batch_size = len(latest_first) // BATCHES + 1
    for batch_id in range(BATCHES):
        write_parquet(
            folder / f"{batch_id}.parquet",
            latest_first[batch_id * batch_size :][:batch_size],
            STAGE_RECORD_SCHEMA,
        )
        with stop_after_writes_of(batch_id):
            start_stage_ingest(
                read_parquet_stream(spark, str(folder), STAGE_RECORD_SCHEMA), warehouse
            ).awaitTermination()
    assert_matches_sql(
        get_load_history(warehouse), statement("raw_stage_auto_ingest"), data_dir
    )
    raw_df = warehouse.raw.read().select(
        "file_name", "file_row", *RAW_TRANSACTIONS_SCHEMA.names
    )
    assert_matches_sql(
        raw_df,
        statement("raw_stage_load"),
        data_dir,
        ["ingestion_timestamp", "_loaded_at"],
    )


def test_converts_kafka_records_to_topic_messages(spark):
    record = {
        "key": b"k",
        "value": b"v",
        "topic": "t",
        "partition": 1,
        "offset": 2,
        "timestamp": to_utc(NOON),
    }
    schema_ddl = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(create_df(spark, [record], schema_ddl))
    assert messages_df.schema.toNullable() == TOPIC_MESSAGE_SCHEMA
    assert sorted_tuples(messages_df) == [(b"k", b"v", "t", 1, 2, NOON)]
    assert (
        build_kafka_options("broker", "t", max_messages=5)["maxOffsetsPerTrigger"]
        == "5"
    )


def test_kafka_options_start_at_earliest_and_fail_on_data_loss_unless_allowed():
    assert (
        build_kafka_options("broker", "t").items()
        >= {"startingOffsets": "earliest", "failOnDataLoss": "true"}.items()
    )
    assert (
        build_kafka_options("broker", "t", allow_loss=True)["failOnDataLoss"] == "false"
    )
