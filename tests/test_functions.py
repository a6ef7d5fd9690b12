"""Tests for column expressions against expected values and Python's standard library."""

import base64
import csv
import io
import random
import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from coldhaul.functions import clock, payload, readings, values
from coldhaul.functions.names import plain_name

property_test_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function to each input and collects the results."""

    def apply(column_fn, inputs, data_type="string"):
        df = frame(f"x {data_type}", [(value,) for value in inputs])
        return [result for (result,) in df.select(column_fn(col("x"))).collect()]

    return apply


def test_parse_number_accepts_only_plain_decimal_notation(evaluate):
    valid_cases = {
        "12": 12.0,
        " -0.50 ": -0.5,
        "+007": 7.0,
        "999999999999.5": 999999999999.5,
    }
    invalid_inputs = [
        "",
        "NaN",
        "12,50",
        "USD 3",
        "1e3",
        ".5",
        "5.",
        "1234567890123",
        "1\n",
        "٣",
        None,
    ]
    assert evaluate(values.parse_number, valid_cases) == list(valid_cases.values())
    assert evaluate(values.parse_number, invalid_inputs) == [None] * len(invalid_inputs)


def test_parse_time_returns_utc_regardless_of_session_timezone(evaluate):
    valid_cases = {
        "2026-01-04": datetime(2026, 1, 4),
        " 2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30),
        "2026-01-04T23:30:00.000001Z": datetime(2026, 1, 4, 23, 30, 0, 1),
        "2026-01-04T23:30:00-05:00": datetime(2026, 1, 5, 4, 30),
        "2026-01-01 00:10:00.5+05:30": datetime(2025, 12, 31, 18, 40, 0, 500_000),
    }
    invalid_inputs = [
        "2025-02-30",
        "04/01/2026",
        "2026-1-4",
        "2026-01-04 24:00:00",
        "2026-01-04 10:00",
    ]
    assert evaluate(values.parse_time, valid_cases) == list(valid_cases.values())
    assert evaluate(values.parse_time, invalid_inputs) == [None] * len(invalid_inputs)


def test_to_cents_rounds_decimal_representation_half_up(evaluate):
    cents = evaluate(values.to_cents, [1.005, 2.675, -0.125, 0.004], "double")
    assert cents == [Decimal(text) for text in ("1.01", "2.68", "-0.13", "0.00")]


@property_test_settings
@given(st.lists(st.floats(-1e11, 1e11), min_size=40, max_size=40))
def test_format_decimal_round_trips_doubles(evaluate, numbers):
    def round_trip(number):
        return values.parse_number(values.format_decimal(number))

    assert evaluate(round_trip, numbers, "double") == numbers


@property_test_settings
@given(st.lists(st.text(max_size=120), min_size=20, max_size=20))
def test_base64_matches_standard_encoding_and_round_trips(evaluate, texts):
    texts = [*texts, "x" * 500]
    encoded = evaluate(payload.to_base64, texts)
    assert encoded == [base64.b64encode(text.encode()).decode() for text in texts]
    assert evaluate(payload.payload_decode, encoded) == texts


def test_invalid_base64_and_utf8_decode_to_null(evaluate):
    # Synthetic malformed inputs: truncated, unpadded, whitespace, invalid character, and byte 0xFF.
    invalid_inputs = ["a", "e30", "e3 0=   ", "e3*=", "/w==", None]
    assert evaluate(payload.payload_decode, invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_plain_name_matches_unicode_decomposition(evaluate):
    names = [
        "".join(map(chr, range(start, start + 256))) for start in range(0, 0xD800, 256)
    ]
    names += ["CAFÉ Sol, S.A.", "Café-sol sa"]
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", n).lower()) for n in names
    ]
    assert evaluate(plain_name, names) == expected


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    new_york_dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250_000)

    def evaluate_in_gap(column_fn):
        return evaluate(column_fn, [new_york_dst_gap_time], "timestamp_ntz")[0]

    assert (
        evaluate_in_gap(
            lambda t: clock.seconds_between(clock.start_of_day(date(2025, 3, 9)), t)
        )
        == 9000.25
    )
    assert evaluate_in_gap(
        lambda t: clock.slot_start(clock.time_slot_index(t, 3600), 3600)
    ) == datetime(2025, 3, 9, 2)
    assert (
        evaluate_in_gap(lambda t: clock.from_instant(clock.to_instant(t)))
        == new_york_dst_gap_time
    )
    assert evaluate_in_gap(clock.week_of) == date(2025, 3, 3)


def test_time_slots_round_down_before_and_after_unix_epoch(evaluate):
    def truncate_to_second(timestamp):
        return clock.slot_start(clock.time_slot_index(timestamp, 1), 1)

    starts = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
        datetime(2026, 1, 1),
    ]
    timestamps = [start.replace(microsecond=999_999) for start in starts]
    assert (
        evaluate(truncate_to_second, timestamps + starts, "timestamp_ntz") == starts * 2
    )


def test_haversine_returns_great_circle_distance(evaluate):
    def distance_across_date_line(longitude):
        return readings.haversine_metres(lit(0.0), lit(179.5), lit(0.0), longitude)

    metres = evaluate(distance_across_date_line, [179.5, -179.5, -0.5], "double")
    assert metres == pytest.approx([0, 111_194.93, 20_015_086.8])
