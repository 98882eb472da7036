"""Generate a small snapshot of edge-case rows. All data, including malformed text, is synthetic.

Values are sampled from short lists, so ties, nulls, blanks, duplicates and hot keys are all common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import NOON, make_message, sale

FIELD_CHOICES = {
    "product_id": ["P-1", "P-1", "P-1", "P-2", "P-3", "P-4", "p-1", " P-2", "", None],
    "product_name": ["Kettle", "Kettle", ' Crème 12", Blue ', "  ", "", None],
    "category": ["Pantry", " PET CARE ", "kitchen & dining", "Pantry\t", "", None],
    "quantity": [1, 2, 3, 0, -2, 10_001, None],
    "unit_price": [5.0, 5.0, 19.99, -1.5, 0.0, 125_000.0, None],
    "total_amount": [10.0, -10.0, 0.1, 0.2, 1_000_000.5, None],
    "store_id": ["S-1", "S-1", "S-1", "S-2", "S-3", "S-4", "s-1", None],
    "store_name": ["Harbour", " Hill ", "", None],
    "region": ["Lakeside", "Lakeside", "River Bend", "Uplands", None],
    "state": ["XQ", None],
    "city": ["Eastwick", "Westbøl", None],
    "payment_method": ["cash", " Credit_Card ", "cash\t", "voucher", "", None],
    "customer_segment": ["regular", " Premium", None],
    "event_type": ["purchase", "return", "void", None],
}
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00",
    "1970-01-01T01:00:00.5+05:30",
    "2042-03-05T10:00:00",
    "2024-03-10T02:30:00",
]
MESSAGE_EDGE_CASES = [
    {},
    {},
    {"_is_duplicate": True},
    {"sales_channel": "web"},
    {"quantity": "two"},
    {"order_id": None},
]
STAGE_EDGE_CASES = [
    {"quantity": " 3 "},
    {"quantity": ""},
    {"unit_price": "12,50"},
    {"state": "x" * 10},
    {"state": "x" * 11},
    {"order_id": None},
]


def _random_timestamp_string(rng: random.Random, sent_at: datetime) -> str | None:
    event_time = sent_at - timedelta(
        seconds=rng.choice([0, 0.25, 300, 300.5, 301, 5400, 90_000, -4000])
    )
    valid_timestamps = [
        event_time.isoformat(),
        f"{event_time}Z",
        f"{(event_time + timedelta(minutes=330)).isoformat()}+05:30",
    ]
    return rng.choice(valid_timestamps if rng.random() < 0.85 else EDGE_CASE_TIMESTAMPS)


def _random_event(rng: random.Random, sent_at: datetime, num_orders: int) -> dict:
    order_id = (
        "hot"
        if rng.random() < 0.3
        else f"{rng.randrange(num_orders):08x}-0000-4000-8000-000000000000"
    )
    fields = {name: rng.choice(values) for name, values in FIELD_CHOICES.items()}
    return sale(
        order_id, **fields, transaction_timestamp=_random_timestamp_string(rng, sent_at)
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for offset in rng.sample(range(900), 700):
        ingested_at = NOON - timedelta(
            days=rng.choice([0, 2, *range(50), rng.randrange(190)]),
            hours=rng.randrange(3),
        )
        kafka_position = {
            "kafka_partition": rng.choice([0, 0, 1]),
            "kafka_offset": offset + rng.choice([0, 0, 5 * 10**9]),
        }
        metadata = {
            "kafka_timestamp": ingested_at - timedelta(minutes=offset % 7 * 15),
            "ingestion_timestamp": ingested_at,
        }
        metadata |= {"_is_duplicate": rng.choice(["true", "TRUE", None])}
        lineage = {
            "source_topic": "tills",
            "batch_id": "b",
            "source_system": "kafka",
            "row_hash": str(offset),
        }
        rows.append(
            _random_event(rng, ingested_at, 2000) | kafka_position | metadata | lineage
        )
    replays = [
        row | {"ingestion_timestamp": row["ingestion_timestamp"] + timedelta(1)}
        for row in rows[:20]
    ]
    return _with_duplicates(rng, rows + replays)


def generate_messages(rng: random.Random) -> list[dict]:
    """Generate topic messages whose timestamps are out of order relative to their offsets."""
    messages = []
    for offset in range(160):
        minute = rng.choice([rng.randrange(20) * 15, rng.randrange(8000)])
        event = _random_event(rng, NOON + timedelta(minutes=minute), 70)
        event |= rng.choice(MESSAGE_EDGE_CASES)
        value = (
            event
            if rng.random() < 0.9
            else rng.choice([None, "", "17", "[]", json.dumps(event)[:60]])
        )
        messages.append(
            make_message(offset, value, minute, rng.randrange(2), event["store_id"])
        )
    return _with_duplicates(rng, messages)


def _generate_typed_sales(rng: random.Random, count: int) -> list[dict]:
    rows = []
    old_timestamp = NOON - timedelta(days=200, microseconds=120_000)
    for _ in range(count):
        event_time = rng.choice(
            [None, datetime(1970, 1, 1), NOON, old_timestamp, NOON - timedelta(2)]
        )
        time_fields = {
            "transaction_timestamp": event_time,
            "transaction_date": event_time and event_time.date(),
        }
        rows.append(
            _random_event(rng, NOON, 60)
            | time_fields
            | {"ingestion_timestamp": NOON - timedelta(rng.choice([0, 20, 200]))}
        )
    return rows


def _silver(rng: random.Random, bronze_order_ids: list[str]) -> list[dict]:
    overrides = {
        "batch_id": "old",
        "row_hash": "old",
        "is_late_arrival": False,
        "processed_timestamp": NOON,
    }
    overrides |= {
        "product_name": "Kettle",
        "category": "Pantry",
        "quantity": 2,
        "unit_price": 5.0,
    }
    overrides |= {
        "total_amount": 7.5,
        "payment_method": "Cash",
        "customer_segment": "new",
    }
    order_ids = sorted({*bronze_order_ids, "only in silver"})
    sales = _generate_typed_sales(rng, len(order_ids))
    return [
        row | overrides | {"order_id": order_id}
        for order_id, row in zip(order_ids, sales)
    ]


def generate_stage_records(rng: random.Random) -> list[dict]:
    """Generate staged records with each kind of validation failure, from files delivered up to three times."""
    records = [
        {"file_name": "all bad", "landed_at": NOON, "file_row": 1, "quantity": "two"}
    ]
    for file_name in ("a", "A", "b", "c"):
        for days in rng.sample(range(5), rng.randrange(1, 4)):
            for row_number in range(1, rng.randrange(2, 15)):
                fields = {
                    field: str(value)
                    for field, value in _random_event(rng, NOON, 60).items()
                    if value is not None
                }
                file_metadata = {
                    "file_name": file_name,
                    "landed_at": NOON + timedelta(days),
                    "file_row": row_number,
                }
                records.append(fields | rng.choice(STAGE_EDGE_CASES) | file_metadata)
    rng.shuffle(records)
    return records


def _generate_exports(rng: random.Random) -> list[dict]:
    events = [
        _random_event(rng, NOON, 5)
        | rng.choice([{}, {"quantity": 2.5}, {"unit_price": True}])
        for _ in range(9)
    ]
    valid_json = json.dumps(events, indent=1)
    texts = [
        valid_json,
        valid_json[:-1],
        json.dumps(events[0]),
        json.dumps([*events, 3]),
        json.dumps([{}]),
        " [ ] ",
        "",
    ]
    return [
        {"file_name": f"{index}.json", "landed_at": NOON, "file_text": text}
        for index, text in enumerate(texts)
    ]


CSV_FILES = {
    "products": [
        "product_id,product_name,category,unit_price",
        'P-1,"Pan, 12""",Pantry,5.00',
        "",
        ',"", a\\b ,',
        "P-2,a,b,tbd",
        'P-2,a,b,"12,50"',
        "P-3,a,b",
        "P-3,a,b,1,extra",
        "P-4,a,b,-1",
        "P-4,a,b,-1",
    ],
    "stores": [
        "store_id,store_name,region,state,city",
        'S-1,"The ""Corner""",Uplands,,Westbøl',
        ",,,,",
        "S-2,a,b,c",
        "S-2,a,b,c,d,",
    ],
}


def _versions(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(30):
        start = date(2024, 2, 1) + timedelta(rng.randrange(8) * 7)
        end = rng.choice([None, start, start + timedelta(7), start + timedelta(30)])
        version = {
            "product_name": rng.choice(["Kettle", None]),
            "category": "Pantry",
            "current_unit_price": rng.choice([5.0, 19.99, None]),
            "product_key": rng.choice("abc"),
            "product_id": rng.choice(["P-1", "P-1", "P-2", "P-3", "P-9"]),
        }
        rows.append(
            version
            | {
                "effective_from": start,
                "effective_to": end,
                "is_current": rng.random() < 0.4,
            }
        )
    return _with_duplicates(rng, rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    bronze_rows = _generate_bronze_rows(rng)
    return {
        "bronze_transactions": bronze_rows,
        "topic_messages": generate_messages(rng),
        "silver_loaded": _silver(rng, [row["order_id"] for row in bronze_rows[:30]]),
        "raw_transactions": _with_duplicates(
            rng, [*_generate_typed_sales(rng, 120), {}]
        ),
        "stage_records": generate_stage_records(rng),
        "export_files": _generate_exports(rng),
        "product_versions": _versions(rng),
        "product_catalog": [
            *(_random_event(rng, NOON, 1) for _ in range(6)),
            {"product_id": "P-9"},
        ],
        "store_directory": [
            *(_random_event(rng, NOON, 1) for _ in range(5)),
            {"store_id": "S-9"},
        ],
        "csv_lines": [
            {
                "file_name": f"{name}.csv",
                "list_name": name,
                "line_no": line_number,
                "line_text": line,
            }
            for name, lines in CSV_FILES.items()
            for line_number, line in enumerate(lines, start=1)
        ],
    }
