"""Tests for scalar value parsing and date/time arithmetic. The malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from eventweir.functions import times, values
from tests.helpers import create_df, rows_of, settings, uid


def evaluate_column_function(spark, function, inputs, data_type="string") -> list:
    df = create_df(spark, list(enumerate(inputs)), f"place int, value {data_type}")
    return [result for _, result in rows_of(df.select("place", function("value")))]


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


PARSING_TEST_CASES = {
    values.read_integer: {
        "7": 7,
        "+007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", " 7", "7 ", "7\n", "7.0", "7L", "", "٧", None]),
    },
    values.read_number: {
        " 2.5e1 ": 25.0,
        "-.5": -0.5,
        "7.": 7.0,
        **dict.fromkeys(["12d", "NaN", "Infinity", "0x1p3", "1,5", "e5", ".", ""]),
    },
    values.read_time: {
        "2025-03-04": utc_datetime(2025, 3, 4),
        " 2025-03-04 09:05:01 ": utc_datetime(2025, 3, 4, 9, 5, 1),
        "2025-03-04T09:05:01.25Z": utc_datetime(2025, 3, 4, 9, 5, 1, 250_000),
        "2025-03-04 00:30:00+01:00": utc_datetime(2025, 3, 3, 23, 30),
        **dict.fromkeys(
            ["2025-02-30", "2025-03-04 24:00:00", "2025", "09:05:01", "now", ""]
        ),
    },
    values.canonical_id: {
        uid(1).upper(): uid(1),
        uid(1): uid(1),
        f" {uid(1).upper()}": f" {uid(1).upper()}",
        f"{uid(1).upper()}\n": f"{uid(1).upper()}\n",
        "ABC": "ABC",
        None: None,
    },
    values.is_blank: {"": True, "   ": True, "\t": False, " a": False},
    values.ascii_lower: {"aBc-É": "abc-É"},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", PARSING_TEST_CASES)
def test_parses_strings_strictly_without_raising(spark, function, ansi):
    cases = PARSING_TEST_CASES[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases
        )


@search_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats() | st.integers(-(10**11), 10**11).map(lambda n: n / 1000),
        min_size=40,
    )
)
def test_as_money_rounds_shortest_float_repr_half_away_from_zero(spark, numbers):
    def compute_expected_amount(number: float) -> Decimal | None:
        if not math.isfinite(number) or abs(number) >= 99_999_999.995:
            return None
        return Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    numbers = [*numbers, 1.005, -2.675, 99_999_999.994, 99_999_999.995]
    assert evaluate_column_function(spark, values.as_money, numbers, "double") == list(
        map(compute_expected_amount, numbers)
    )


def test_truncates_to_utc_day_and_hour_before_and_after_epoch(spark):
    timestamps = [
        utc_datetime(2025, 3, 3, 23, 59, 59),
        utc_datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    days = evaluate_column_function(spark, times.utc_date, timestamps, "timestamp")
    hours = evaluate_column_function(
        spark,
        lambda col_name: times.time_bucket_start(col_name, times.HOUR),
        timestamps,
        "timestamp",
    )
    assert days == [date(2025, 3, 3), date(1969, 12, 31)]
    assert hours == [utc_datetime(2025, 3, 3, 23), utc_datetime(1969, 12, 31, 23)]
