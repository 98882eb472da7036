"""Edge-case tests for column expressions."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from tests.support import create_df
from tillhouse.functions import keys, money, text, times
from tillhouse.schemas import DOUBLE, INT, TEXT, schema
from tillhouse.sources.events import with_event, with_events

FIELDS_SCHEMA = schema({"id": TEXT, "quantity": INT, "price": DOUBLE})


def assert_added_column(spark, add_column, data_type: str, cases: dict) -> None:
    """Check the column appended by `add_column` against `cases`, which maps each input `value` to its expected output."""
    rows = ({"place": index, "value": value} for index, value in enumerate(cases))
    result_df = add_column(create_df(spark, rows, f"place int, value {data_type}"))
    assert (
        dict(
            zip(
                cases,
                (row[-1] for row in result_df.sort("place").collect()),
                strict=True,
            )
        )
        == cases
    )


def assert_column_function(spark, column_fn, data_type: str, cases: dict) -> None:
    assert_added_column(
        spark,
        lambda df: df.withColumn("result", column_fn(F.col("value"))),
        data_type,
        cases,
    )


def sha256_hex(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def test_parses_only_valid_iso_timestamps(spark):
    invalid_timestamps = [
        None,
        "",
        "n/a",
        "10/04/2024 12:00",
        "2024-04-10",
        "2024-04-10T12:00",
        "2024-4-1T1:2:3",
    ]
    invalid_timestamps += ["2024-02-30T00:00:00", "2024-04-10T24:00:00"]
    invalid_timestamps += [
        " 2024-04-10T12:00:00",
        "2024-04-10T12:00:00\n",
        "2024-04-10T12:00:00 UTC",
    ]
    cases = {
        "2024-04-10T12:00:00": datetime(2024, 4, 10, 12),
        "2024-04-10 12:00:00.5Z": datetime(2024, 4, 10, 12, 0, 0, 500_000),
        "2024-04-10T22:00:00-05:00": datetime(2024, 4, 11, 3),
        "2024-04-10T22:00:00-00:30": datetime(2024, 4, 10, 22, 30),
        "1970-01-01T01:00:00.1234567+05:30": datetime(1969, 12, 31, 19, 30, 0, 123_456),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert_column_function(
        spark, times.read_time, "string", cases | dict.fromkeys(invalid_timestamps)
    )


def test_seconds_between_truncates_before_subtracting(spark):
    end = times.timestamp_literal(datetime(1970, 1, 1, 0, 5, 0, 900_000))
    cases = {
        datetime(1970, 1, 1): 300,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): 301,
        datetime(1970, 1, 1, 1): -3300,
        None: None,
    }
    assert_column_function(
        spark, lambda start: times.seconds_between(start, end), "timestamp_ntz", cases
    )


def test_hour_start_ignores_session_dst(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59, 59, 1): datetime(1969, 12, 31, 23),
        datetime(2042, 3, 5, 11): datetime(2042, 3, 5, 11),
    }
    assert_column_function(spark, times.hour_start, "timestamp_ntz", cases)


def test_converts_timezone_aware_timestamps_to_utc(spark):
    naive_time = datetime(2024, 11, 3, 6, 30)
    assert_column_function(
        spark, times.as_utc, "timestamp", {naive_time.replace(tzinfo=UTC): naive_time}
    )
    aware_time = datetime(2024, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_literal(aware_time)).first()[
        0
    ] == datetime(2023, 12, 31, 22)


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = {
        19.99: 1999,
        3 * 19.99: 5997,
        1.005: 101,
        -1.005: -101,
        0.125: 13,
        0.0149: 1,
        1e12: 10**14,
    }
    assert_column_function(
        spark,
        money.to_cents,
        "double",
        cases | dict.fromkeys([None, float("inf"), float("nan"), 1e300]),
    )


def test_parses_numbers_strictly(spark):
    invalid_integers = dict.fromkeys(
        ["", "two", "2.0", "3 pcs", "2147483648", "\t1", None]
    )
    assert_column_function(
        spark,
        text.read_integer,
        "string",
        {" 7 ": 7, "-2147483648": -(2**31), "+3": 3} | invalid_integers,
    )
    invalid_numbers = dict.fromkeys(
        ["", "12,50", "$4.99", "NaN", "Infinity", "5d", "0x1p3", "--"]
    )
    assert_column_function(
        spark,
        text.read_number,
        "string",
        {" -1.50 ": -1.5, "8": 8.0, ".5": 0.5, "1e2": 100.0} | invalid_numbers,
    )


def test_formats_numbers_compactly_without_scientific_notation(spark):
    cases = {5.0: "5.0", 19.99: "19.99", 0.0: "0.0", -3.1: "-3.1"}
    cases |= {1e7: "10000000.0", 12345678.9: "12345678.9", 0.0001: "0.0001"}
    assert_column_function(spark, text.number_text, "double", cases)


def test_trims_only_leading_and_trailing_spaces(spark):
    title_cases = {
        " home & GARDEN ": "Home & Garden",
        "PET-CARE\t": "Pet-care\t",
        "  ": "",
    }
    assert_column_function(spark, text.title_cased, "string", title_cases)
    assert_column_function(
        spark,
        text.lower_cased,
        "string",
        {"  Credit_Card  ": "credit_card", "CASH\xa0": "cash\xa0"},
    )
    default_cases = {" a ": "a", "  ": "x", None: "x", "\t": "\t"}
    assert_column_function(
        spark, lambda value: text.trim_or_default(value, "x"), "string", default_cases
    )


def test_keys_handle_null_components_as_documented(spark):
    assert_column_function(
        spark, keys.id_key, "string", {"é": sha256_hex("é"), None: None}
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 120_000)
    cases = {timestamp: sha256_hex("a||2024-03-10 02:30:00.12"), None: sha256_hex("a")}
    assert_column_function(
        spark, lambda col: keys.hash_key(lit("a"), col), "timestamp_ntz", cases
    )
    cases[None] = sha256_hex("a||__NULL__")
    assert_column_function(
        spark, lambda col: keys.surrogate_key(lit("a"), col), "timestamp_ntz", cases
    )
    assert_column_function(
        spark,
        keys.date_key,
        "date",
        {date(2024, 6, 15): 20240615, date(2024, 12, 31): 20241231, None: None},
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        '{"id": "a", "quantity": 2.5, "price": 3}': ("a", None, 3.0),
        '{"quantity": {"id": "inner"}, "price": "NaN", "id": "a"}': ("a", None, None),
        '{"id": true, "quantity": 3000000000, "price": 1.5}': ("true", None, 1.5),
        ' {"ID": "a", "till": {"id": "inner"}, "quantity": "3"}\n': (None, None, None),
        json.dumps({"id": 'é "x"'}): ('é "x"', None, None),
    }
    assert_added_column(
        spark, lambda df: with_event(df, "value", FIELDS_SCHEMA), "string", cases
    )


def test_event_is_null_unless_payload_is_single_json_object(spark):
    # Synthetic messages, deliberately malformed.
    malformed = [
        None,
        "",
        "17",
        "null",
        "[]",
        '[{"id": "a"}]',
        '{"id": "a"',
        '{"id": "a", "quantity": "x", "price"',
    ]
    malformed += [
        '{"id": "a"} junk',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"}]',
    ]
    malformed += [
        "{'id': 'a'}",
        '{"id": "a", "price": NaN}',
        '{"price": 1, "id": "x\n}',
        '{"id": "b"},null] junk',
    ]
    assert_added_column(
        spark,
        lambda df: with_event(df, "value", FIELDS_SCHEMA),
        "string",
        dict.fromkeys(malformed),
    )


def is_json(payload: str, has_expected_shape) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return has_expected_shape(json.loads(payload, parse_constant=reject_constant))
    except ValueError:
        return False


def is_object(value) -> bool:
    return isinstance(value, dict)


def holds_only_objects(value) -> bool:
    return all(map(is_object, value if isinstance(value, list) else [value]))


@pytest.mark.parametrize(
    ("parse", "copies", "shape"),
    [(with_event, 0, is_object), (with_events, 2, holds_only_objects)],
)
def test_json_validation_matches_python_parser(spark, parse, copies, shape):
    # Fuzz the parser with randomly corrupted synthetic payloads.
    rng, payloads = random.Random(7), []
    fragments = [
        "",
        "",
        *"\"\\\n\t\x00'{}[],: 0.e-+/u",
        "null",
        ",null]",
        "NaN",
        "\\u12",
        "\ufeff",
        "\xa0",
    ]
    fields = [
        ("quantity", 2),
        ("price", -1.5e3),
        ("id", 'a"é'),
        ("till", {"x": [True, "y"]}),
    ]
    for _ in range(20_000):
        event = dict(rng.sample(fields, len(fields)))
        payload = json.dumps([event] * copies or event, indent=rng.choice([None, 1]))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos]
                + rng.choice(fragments)
                + payload[pos + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    parsed_df = parse(
        create_df(spark, ({"value": payload} for payload in payloads), "value string"),
        "value",
        FIELDS_SCHEMA,
    )
    results = parsed_df.select("value", isnotnull(parsed_df.columns[-1])).collect()
    assert [
        (payload, accepted)
        for payload, accepted in results
        if accepted != is_json(payload, shape)
    ] == []


def test_event_file_parsing_is_all_or_nothing(spark):
    cases = {
        '[\n {"id": "a", "quantity": "x"},\n {"price": 2}\n]\n': [
            ("a", None, None),
            (None, None, 2.0),
        ],
        '\n{"id": "a"}': [("a", None, None)],
        "[]": [],
    }
    # Synthetic files, deliberately malformed.
    malformed = [
        "",
        "null",
        '[{"id": "a"}, 3]',
        '[{"id": "a"}, null]',
        '[[{"id": "a"}]]',
    ]
    malformed += ['[{"id": "a"}', '[{"id": "a"}] x', "{},{}"]
    assert_added_column(
        spark,
        lambda df: with_events(df, "value", FIELDS_SCHEMA),
        "string",
        cases | dict.fromkeys(malformed),
    )
