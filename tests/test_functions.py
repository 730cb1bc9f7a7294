import math
import random
import struct
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.rows import assert_rows
from tidemark.functions.text import decimal_text, feature_log_line
from tidemark.functions.times import (
    EARLIEST_MS,
    LATEST_MS,
    date_from_epoch_ms,
    epoch_ms,
    midpoint,
    period_start,
    utc_date,
)
from tidemark.schemas import FEATURE_SCHEMA


def test_periods_and_dates_round_down_for_negative_timestamps(table):
    expected = [
        (EARLIEST_MS, EARLIEST_MS, date(1, 1, 1)),
        (-30_001, -60_000, date(1969, 12, 31)),
        (-1, -30_000, date(1969, 12, 31)),
        (29_999, 0, date(1970, 1, 1)),
        (1_704_153_599_999, 1_704_153_570_000, date(2024, 1, 1)),
        (1_704_153_600_000, 1_704_153_600_000, date(2024, 1, 2)),
        (LATEST_MS, LATEST_MS - 29_999, date(9999, 12, 31)),
    ]
    timestamps = table("t bigint", [row[:1] for row in expected])
    assert_rows(
        timestamps.select("t", period_start("t", 30_000), utc_date("t")), expected
    )
    assert all(
        date_from_epoch_ms(timestamp_ms) == day for timestamp_ms, _, day in expected
    )


def test_midpoint_rounds_down(table):
    ranges = table("first bigint, last bigint", [(100, 201), (-4, -1), (7, 7)])
    assert_rows(
        ranges.select(midpoint(F.col("first"), F.col("last"))), [(150,), (-3,), (7,)]
    )


def test_epoch_ms_assumes_utc_unless_timezone_aware():
    assert epoch_ms(date(1970, 1, 2)) == epoch_ms(datetime(1970, 1, 2)) == 86_400_000
    assert (
        epoch_ms(datetime(1970, 1, 1, tzinfo=timezone(timedelta(hours=1))))
        == -3_600_000
    )


def shortest_decimal(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    normalized = Decimal(repr(value)).normalize()
    first, *rest = map(str, normalized.as_tuple().digits)
    return f"{'-' * (value < 0)}{first}.{''.join(rest) or 0}E{normalized.adjusted()}"


def test_decimal_text_is_shortest_round_trip_representation(table):
    rng = random.Random(1)
    values = [
        0.0,
        2.0,
        0.001,
        0.0005,
        9999999.0,
        1e7,
        -1.25e7,
        0.1 + 0.2,
        2e23,
        1e23,
        2e-3,
        1.7976931348623157e308,
    ]
    values += [sign * 2.0**power for power in range(-1022, 1024) for sign in (1, -1)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 14) for _ in range(20_000)]
    values += [
        float(f"{rng.randint(1, 999_999)}e{rng.randint(-40, 40)}")
        for _ in range(20_000)
    ]
    formatted = (
        table("x double", [(value,) for value in values])
        .select("x", decimal_text(F.col("x")))
        .collect()
    )
    assert [
        (value, text) for value, text in formatted if text != shortest_decimal(value)
    ] == []


def test_decimal_text_round_trips_random_finite_doubles(table):
    values = filter(
        math.isfinite, struct.unpack("5000d", random.Random(2).randbytes(40_000))
    )
    formatted = (
        table("x double", [(value,) for value in values])
        .select("x", decimal_text(F.col("x")))
        .collect()
    )
    assert all(
        float(text) == value and len(text) == len(shortest_decimal(value))
        for value, text in formatted
    )


def test_feature_log_line_format(table):
    line = table(FEATURE_SCHEMA, [("a b", 12_500_000.0, -2, 7)]).select(
        feature_log_line()
    )
    assert_rows(line, [("user=a b totalAmount=1.25E7 eventType=-2 timestamp=7",)])
