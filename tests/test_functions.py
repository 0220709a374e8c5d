"""Example-based tests for column expressions and the smaller operators."""

import datetime as dt
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from metrolag.functions.delays import expected_wait, miss_probability, risk_level
from metrolag.functions.numeric import rounded_mean
from metrolag.functions.parsing import feed_time, run_seconds, whole_number
from metrolag.functions.times import at_hour, period_start
from metrolag.operators.matrices import DateShift, apply_date_shifts
from metrolag.operators.splits import with_time_split
from metrolag.plans.features import impute_hourly_mean
from tests.support import write_tables


def evaluate(spark, column_fn, schema: str, cases: dict) -> dict:
    df = spark.createDataFrame(
        [case if isinstance(case, tuple) else (case,) for case in cases], schema
    )
    results = df.select(column_fn(*map(F.col, df.columns))).collect()
    return {case: result[0] for case, result in zip(cases, results)}


def test_integer_parsing_is_strict(spark):
    cases = {" +045 ": 45, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(("2147483648", "87.5", "9\n", "\t9", "９", "", None))
    assert evaluate(spark, whole_number, "text string", cases) == cases


def test_run_time_parsing_requires_minutes_seconds_format(spark):
    cases = {"2:30": 150, "01:75": 135} | dict.fromkeys(
        ("0:00", "2", "1:2:3", "?:??", "-1:30", "12345:0", None), 0
    )
    assert evaluate(spark, run_seconds, "text string", cases) == cases


def test_invalid_feed_timestamps_parse_to_null(spark):
    cases = {
        "2024-02-29 02:30:00.0": dt.datetime(2024, 2, 29, 2, 30),
        " 2024-05-01 08:00:00": None,
    }
    cases |= dict.fromkeys(
        ("2023-02-29 08:00:00", "2024-05-01 23:59:60", "0000-01-01 00:00:00")
    )
    assert evaluate(spark, feed_time, "text string", cases) == cases


def test_local_timestamps_ignore_dst_transitions(spark):
    dst_gap_start = dt.datetime(2024, 3, 10, 2)
    hour_cases = {(dst_gap_start.date(), 2): dst_gap_start}
    assert evaluate(spark, at_hour, "date date, hour int", hour_cases) == hour_cases
    period_cases = {
        dst_gap_start + dt.timedelta(minutes=5, microseconds=-1): dst_gap_start
    }
    assert (
        evaluate(
            spark, lambda ts: period_start(ts, 5), "time timestamp_ntz", period_cases
        )
        == period_cases
    )


def test_rounded_mean_uses_exact_half_ceiling_rounding(spark):
    pairs = [
        (107, 40),
        (801, 8),
        (-107, 40),
        (-1, 200),
        (-1, 3),
        (2**31 * 10**9 + 5 * 10**6, 10**9),
    ]
    cases = {
        pair: math.floor(Fraction(*pair) * 100 + Fraction(1, 2)) / 100 for pair in pairs
    }
    assert evaluate(spark, rounded_mean, "total bigint, count bigint", cases) == cases


def test_expected_wait_increases_with_delay_and_is_capped_at_headway(spark):
    def compute_wait(delay, headway):
        return expected_wait(miss_probability(delay, headway), headway)

    cases = {
        (60, 180): 0,
        (120, 180): 60,
        (180, 180): 120,
        (115, 300): 54,
        (500, 300): 300,
    }
    assert evaluate(spark, compute_wait, "delay int, headway int", cases) == cases


def test_risk_level_thresholds_are_exclusive(spark):
    cases = {
        (0.2, 120): "LOW",
        (0.2, 121): "MEDIUM",
        (0.5, 0): "MEDIUM",
        (0.51, 0): "HIGH",
        (None, None): None,
    }
    assert evaluate(spark, risk_level, "risk double, delay bigint", cases) == cases


def test_hourly_mean_is_computed_after_segment_imputation(spark, tmp_path):
    base_row = {"service_date": dt.date(2024, 5, 1), "prev_station": "P"}
    durations = [("A", 100.0), ("A", None), ("B", 160.0), ("C", None)]
    matrix = [
        base_row | {"matrix_id": n, "station": name, "h8": value}
        for n, (name, value) in enumerate(durations)
    ]
    imputed_df = impute_hourly_mean(
        spark, write_tables(tmp_path, hour_matrix=matrix)
    ).filter("hour = 8")
    expected = [(100, "observed"), (100, "segment"), (160, "observed"), (120, "hour")]
    assert (
        imputed_df.orderBy("matrix_id").select("duration", "origin").collect()
        == expected
    )


@pytest.mark.parametrize(
    ("total", "train", "folds"),
    [(20, 16, [None] * 5 + sorted([1, 2, 3, 4, 5] * 3)), (5, 4, [None] * 5)],
)
def test_time_split_assigns_remainder_to_first_block(spark, total, train, folds):
    tied_timestamps_df = spark.range(total).selectExpr(
        "id div 7 AS ts", "id AS matrix_id"
    )
    rows = with_time_split(tied_timestamps_df).orderBy("position").collect()
    assert [row.test_fold for row in rows] == folds
    assert [row.split for row in rows] == ["train"] * train + ["test"] * (total - train)


def test_date_shifts_must_be_whole_weeks(spark):
    with pytest.raises(ValueError, match="whole weeks"):
        apply_date_shifts(spark.range(1), [DateShift(3, dt.date(2024, 5, 1))])
