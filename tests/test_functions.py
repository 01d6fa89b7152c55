"""Tests for column expressions. The malformed payloads and lines are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.support.inputs import at, create_df
from tickloom.analytics.coherence import flag_deviation
from tickloom.analytics.sensors import (
    classify_payloads,
    compute_field_ranges,
    extract_readings,
)
from tickloom.functions import clock, numbers, wire
from tickloom.sources.access_csv import parse_lines


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def session(spark, request):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.ansi.enabled", request.param)
    return new_session


def assert_function_outputs(session, function, input_type: str, cases: dict) -> None:
    result = (
        create_df(session, f"x {input_type}", [(value,) for value in cases])
        .select(function("x"))
        .toArrow()
    )
    assert dict(zip(cases, result.column(0).to_pylist())) == cases


def test_parses_decimal_numbers(session):
    valid = {"282": 282.0, " 2.8e2 ": 280.0, "+.5": 0.5, "-007.": -7.0}
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "281,5",
        "47.3F",
        "1d",
        "0x10",
        "1e999",
        "5\n",
        "\t5",
        "٣",
        "1 2",
        None,
    ]
    assert_function_outputs(
        session, numbers.decimal_number, "string", valid | dict.fromkeys(invalid)
    )


def test_parses_json_numbers(session):
    valid = {"5": 5.0, "2.5": 2.5, "1e2": 100.0, "0": 0.0, "-1": -1.0, "\t 7\r\n": 7.0}
    invalid = [
        '"5"',
        "true",
        "null",
        "NaN",
        "2,5",
        "[5]",
        "05",
        "+5",
        ".5",
        "5.",
        "1e999",
        "5 6",
        "",
        None,
    ]
    assert_function_outputs(
        session, numbers.json_number, "string", valid | dict.fromkeys(invalid)
    )


def test_parses_64_bit_integers(session):
    valid = {
        "0" * 30 + "7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775807": 2**63 - 1,
    }
    invalid = ["9223372036854775808", "+1", "1.0", "1e3", " 1", "-", "1\n"]
    assert_function_outputs(
        session, numbers.whole_number, "string", valid | dict.fromkeys(invalid)
    )


def test_decode_int32_requires_exactly_four_bytes(session):
    valid = {
        bytes.fromhex("00000037"): 55,
        bytes.fromhex("FFFFFFFF"): -1,
        bytes.fromhex("80000000"): -(2**31),
    }
    assert_function_outputs(
        session,
        wire.decode_int32,
        "binary",
        valid | dict.fromkeys([b"", b"\x37", b"\xff" * 12, None]),
    )


def test_encode_int32_wraps_on_overflow(session):
    cases = {
        55: "00000037",
        -1: "FFFFFFFF",
        10 * (2**31 - 1): "FFFFFFF6",
        -(2**31) - 1: "7FFFFFFF",
    }
    assert_function_outputs(
        session,
        wire.encode_int32,
        "bigint",
        {value: bytes.fromhex(text) for value, text in cases.items()},
    )


def test_timestamps_are_floored_in_utc_including_before_epoch(session):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert_function_outputs(
        session, clock.period_no, "timestamp", {before_epoch: -1, epoch: 0}
    )
    assert_function_outputs(
        session,
        clock.utc_date,
        "timestamp",
        {before_epoch: date(1969, 12, 31), epoch: date(1970, 1, 1)},
    )
    assert_function_outputs(
        session, clock.utc_hour, "timestamp", {before_epoch: 23, epoch: 0}
    )


def test_payload_parsing_is_strict_and_keeps_last_duplicate_key(session):
    cases = {
        '{"fields":{"temperature":280.5}}': ("reading", 280.5),
        ' {"fields":{"temperature":" 2.8e2 "}}\n': ("reading", 280.0),
        '{"fields":{"temp\\u0065rature":0.30000000000000004}}': (
            "reading",
            0.30000000000000004,
        ),
        '{"fields":{"temperature":1,"temperature":2}}': ("reading", 2.0),
        '{"fields":3,"fields":{"temperature":1}}': ("reading", 1.0),
        '{"fields":{"temperature":1},"fields":3}': ("no_fields", None),
        '{"fields":{"temperature":1,"temperature":null}}': ("null_temperature", None),
        '{"fields":{"board":{"temperature":1}}}': ("no_temperature", None),
        '{"fields":{"temperature":1e999}}': ("not_numeric", None),
        '{"fields":{"temperature":true}}': ("not_numeric", None),
        '[{"fields":{"temperature":1}}]': ("no_fields", None),
        "null": ("no_fields", None),
        '{"fields":{"temperature":1}} and more': ("not_json", None),
        '{"fields":{"temperature":1}}]': ("not_json", None),
        '{"fields":{"temperature":1}},2': ("not_json", None),
        '{"fields":{"temperature":1,}}': ("not_json", None),
        '{"fields":{"temperature":NaN}}': ("not_json", None),
        "{'fields':{'temperature':1}}": ("not_json", None),
        "": ("not_json", None),
        None: ("not_json", None),
    }
    messages_df = create_df(
        session,
        "sensor_messages",
        [(i, "s", "sensors", at(0), p, at(0)) for i, p in enumerate(cases)],
    )
    assert {
        row.payload: (row.kind, row.reading)
        for row in classify_payloads(messages_df).collect()
    } == cases


def test_field_ranges_count_duplicate_key_once(session):
    payload = '{"fields":{"pm2.5":1,"pm2.5":"4","nested":{"x":1},"flag":true}}'
    ranges_df = compute_field_ranges(
        create_df(
            session, "sensor_messages", [(1, "s", "sensors", at(0), payload, at(0))]
        )
    )
    assert [
        (row.field_name, row.measurements, row.low) for row in ranges_df.collect()
    ] == [("pm2.5", 1, 4.0)]


def test_parses_access_log_lines(session):
    expected_ts = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    null_fields = (None, None, None)
    cases = {
        ' "1" ,-02,2024-03-10 02:30:00\r': ("loaded", 1, -2, expected_ts),
        ',"",': ("loaded", *null_fields),
        "UserID,PageURL,Timestamp\r": ("header", *null_fields),
        "  \r": ("blank", *null_fields),
    }
    rejected = [
        "1,2,\r\r",
        '1,"2,',
        '" 1",2,',
        '""1"",2,',
        "1,2",
        "1,2,,",
        "\t",
        "1,2,2024-02-30 00:00:00",
    ]
    rejected += [
        "1,2,2024-03-10 24:00:00",
        "1,2,2024-03-10 02:30:60",
        "1,2,0000-01-01 00:00:00",
    ]
    cases |= dict.fromkeys(rejected, ("rejected", *null_fields))
    parsed = (
        parse_lines(create_df(session, "raw_line string", [(line,) for line in cases]))
        .toArrow()
        .to_pylist()
    )
    assert {
        r["raw_line"]: (r["status"], r["user_id"], r["page"], r["ts"]) for r in parsed
    } == cases
    assert all(
        (row["reason"] is not None) == (row["status"] == "rejected") for row in parsed
    )


def test_extract_readings_accepts_custom_field(session):
    message = (
        1,
        "s",
        "sensors",
        at(0),
        '{"fields":{"pm2.5":"4","pm2":{"5":1}}}',
        at(0),
    )
    assert (
        extract_readings(
            create_df(session, "sensor_messages", [message]), field="pm2.5"
        )
        .first()
        .reading
        == 4
    )


def test_alarm_is_raised_only_when_deviation_exceeds_threshold(session):
    cases = {12.0: False, 12.5: True, 7.5: True, math.nan: False, None: False}
    df = create_df(
        session,
        "a double, b double, k double",
        [(10.0, reference, 2.0) for reference in cases],
    )
    flagged = flag_deviation(df, "a", "b", "k", verdicts=("True", "False")).collect()
    assert [(row.alarm, row.verdict) for row in flagged] == [
        (alarm, str(alarm)) for alarm in cases.values()
    ]
