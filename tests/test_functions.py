"""Tests comparing column expressions with plain Python on mostly malformed synthetic text and edge-case timestamps."""

import itertools
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock, draws, parsing
from kerbside.sources.files import from_records

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TEXTS = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(" +-.e07f", repeat=length)
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "3.5e38",
        "16777217",
        "NaN",
        "inf",
        "1\n",
        "\t1",
        "1_0",
        "٣",
        None,
    ),
]


def evaluate(spark, column, ddl, rows):
    column_names = [field.split()[0] for field in ddl.split(", ")]
    df = from_records(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), ddl
    )
    return df.select(column).toArrow().column(0).to_pylist()


def parse_or_none(parse, text, allowed_chars):
    try:
        return parse(text) if text and set(text) <= set(allowed_chars) else None
    except ValueError:
        return None


def test_integer_parsing_accepts_only_valid_int32(spark):
    numbers = [parse_or_none(int, text, " +-0123456789") for text in TEXTS]
    expected = [
        number if number is not None and -(2**31) <= number < 2**31 else None
        for number in numbers
    ]
    assert (
        evaluate(spark, parsing.integer_from_text("text"), "text string", zip(TEXTS))
        == expected
    )


def test_number_parsing_returns_nearest_finite_float(spark):
    numbers = [parse_or_none(float, text, " +-.eE0123456789") for text in TEXTS]
    float32_max = float(np.finfo(np.float32).max)
    expected = [
        (
            None
            if number is None or abs(number) > float32_max
            else float(np.float32(number))
        )
        for number in numbers
    ]
    assert (
        evaluate(
            spark, parsing.number_from_text("text", "float"), "text string", zip(TEXTS)
        )
        == expected
    )


def test_timestamp_parsing_requires_strict_date_and_time_formats(spark):
    cases = {
        ("2024-02-29", "23:59"): datetime(2024, 2, 29, 23, 59, tzinfo=UTC),
        ("0001-01-01", "00:00"): datetime(1, 1, 1, tzinfo=UTC),
        **dict.fromkeys(
            (day, "10:00")
            for day in ("2023-02-29", "2024-2-1", "2024-02", " 2024-02-01", "", None)
        ),
        **dict.fromkeys(
            ("2024-02-01", time)
            for time in ("24:00", "7:00", "10:60", "10:00:00", "10:00\n", None)
        ),
    }
    column = parsing.timestamp_from_date_and_time("day", "time")
    assert evaluate(spark, column, "day string, time string", cases) == list(
        cases.values()
    )


def test_date_parts_handle_pre_epoch_and_boundary_timestamps(spark):
    boundaries = [
        EPOCH,
        EPOCH.replace(year=1500),
        EPOCH.replace(2024, 3, 1),
        EPOCH.replace(9999, 12, 31, 23),
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    date_parts = F.struct(
        *(
            extract("at")
            for extract in (clock.hour_start, clock.hour_of_day, clock.calendar_date)
        )
    )
    actual = [
        tuple(row.values())
        for row in evaluate(spark, date_parts, "at timestamp", zip(timestamps))
    ]
    assert actual == [
        (ts.replace(minute=0, second=0, microsecond=0), ts.hour, ts.date())
        for ts in timestamps
    ]


def test_durations_are_truncated_toward_zero(spark):
    start = EPOCH + timedelta(seconds=0.9)
    intervals = [
        (start, start + timedelta(seconds=seconds)) for seconds in (0.2, 1.999, -1.5)
    ]
    assert evaluate(
        spark, clock.seconds_between("a", "b"), "a timestamp, b timestamp", intervals
    ) == [0, 1, -1]


def test_random_draws_are_independent_and_partition_invariant(spark):
    columns = [
        draws.uniform(42, "a", "id"),
        draws.uniform(42, "b", "id"),
        draws.standard_normal(42, "a", "id"),
    ]
    samples, partitioned_samples = (
        np.array(spark.range(0, 20_000, 1, n).select(*columns).collect())
        for n in (1, 7)
    )
    assert (samples == partitioned_samples).all()
    assert samples.mean(axis=0) == pytest.approx([0.5, 0.5, 0], abs=0.02)
    assert samples.std(axis=0) == pytest.approx([12**-0.5, 12**-0.5, 1], abs=0.02)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(3), abs=0.03)
