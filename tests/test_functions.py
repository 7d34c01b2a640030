"""Unit tests for the column helper functions."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.tables import to_date, to_datetime
from troylake.functions import dates, numbers, units


def assert_function_outputs(spark, func, input_type, cases):
    """Assert that ``func`` maps each key of ``cases`` to its expected value."""
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"case_no int, given {input_type}"
    )
    actual = input_df.select("case_no", func(F.col("given"))).collect()
    assert_same_rows(actual, enumerate(cases.values()))


def test_local_date_ignores_utc_offset_and_session_time_zone(strained):
    valid_cases = {
        "2020-02-01 00:00:00+09:00": to_date("2020-02-01"),
        "2020-01-31T23:59:59-11:00": to_date("2020-01-31"),
        "2020-02": to_date("2020-02-01"),
        "2020-02-29": to_date("2020-02-29"),
    }
    invalid_inputs = [
        "2021-02-29",
        "2020-13",
        "2020-2-1",
        " 2020-02-01",
        "2020-02\n",
        "2020",
        "NaT",
        "",
        None,
    ]
    assert_function_outputs(
        strained,
        dates.local_date,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_strict_date_accepts_only_full_iso_dates(spark):
    invalid_inputs = [
        "2020-02",
        "2020-02-01 00:00",
        "2020-02-01\n",
        "01-02-2020",
        "２０２０-02-01",
        "0000-01-01",
    ]
    cases = {"2020-02-01": to_date("2020-02-01")} | dict.fromkeys(invalid_inputs)
    assert_function_outputs(spark, dates.strict_date, "string", cases)


def test_parses_period_labels(spark):
    valid_cases = {
        "2024": ("year", to_date("2024-01-01")),
        "2024-Q3": ("quarter", to_date("2024-07-01")),
        "2024-12": ("month", to_date("2024-12-01")),
    }
    invalid_inputs = [
        "2024-Q5",
        "2024-q1",
        "2024-00",
        "2024-13",
        "2024.0",
        "2024-07-01",
        "24",
        None,
    ]
    assert_function_outputs(
        spark,
        dates.period_of_label,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_hours_between_ntz_timestamps_ignores_daylight_saving(strained):
    start = dates.timestamp_ntz_lit(to_datetime("2025-03-08 12:00"))
    cases = {
        to_datetime("2025-03-09 12:00"): 24.0,
        to_datetime("2025-03-08 12:00:00.036"): 0.00001,
    }
    assert_function_outputs(
        strained, lambda end: dates.hours_between(start, end), "timestamp_ntz", cases
    )


@pytest.mark.parametrize(
    ("start", "end", "inside"),
    [
        ("2020-01-02", "2020-01-02", [False, True, False]),
        ("2020-01-02", None, [False, True, True]),
        (None, "2020-01-02", [True, True, False]),
    ],
)
def test_date_bounds_are_inclusive_and_optional(spark, start, end, inside):
    cases = {
        to_date(f"2020-01-0{day}"): expected for day, expected in enumerate(inside, 1)
    } | {None: False}
    assert_function_outputs(
        spark,
        lambda date_col: dates.within(date_col, to_date(start), to_date(end)),
        "date",
        cases,
    )


def test_strict_double_is_stricter_than_cast(spark):
    valid_cases = {
        "7.": 7.0,
        ".5": 0.5,
        "-1E3": -1000.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    invalid_inputs = [
        "3.2d",
        "1f",
        "0x1p3",
        "1,204.5",
        "１２",
        "1e",
        ".",
        "",
        "1\n",
        "-nan",
        None,
    ]
    assert_function_outputs(
        spark,
        numbers.strict_double,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_nan_to_null_replaces_only_nan(spark):
    cases = {math.nan: None, math.inf: math.inf, 0.0: 0.0, None: None}
    assert_function_outputs(spark, numbers.nan_to_null, "double", cases)


def test_percent_change_from_zero_is_null(spark):
    cases = {100.0: 2.0, -51.0: -300.0, 0.0: None}
    assert_function_outputs(
        spark,
        lambda previous: numbers.percent_change(F.lit(102.0), previous),
        "double",
        cases,
    )


def test_min_max_scale_returns_midpoint_for_null_or_zero_range(spark):
    def scale(max_value):
        return numbers.min_max_scale(
            F.lit(1.0), F.lit(1.0), max_value, ignore_noise=True
        )

    assert_function_outputs(
        spark, scale, "double", {2.0: 0.0, 1.0: 0.5, 1 + 1e-12: 0.5, None: 0.5}
    )


def test_unit_conversions(spark):
    assert_function_outputs(spark, units.per_tonne, "double", {2.0: 64301.4})
    assert_function_outputs(
        spark, units.reserves_in_tonnes, "double", {32.1507: 1000.0}
    )
