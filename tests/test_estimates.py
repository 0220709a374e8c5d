"""Tests for jobs with approximate or random output: estimates, jitter, samples and random splits."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from metrolag.plans import features, history
from metrolag.plans.arrivals_sql import VERDICTS
from metrolag.plans.common_sql import run_seconds
from metrolag.plans.features_sql import FEATURE_TABLE, LATEST_ROWS
from metrolag.plans.history_sql import HOUR_CELLS
from metrolag.plans.trips_sql import FIRST_LISTINGS
from tests.support import (
    assert_same_rows,
    options,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def reversed_dir(spark, sample_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("reversed"),
        hour_matrix=read_table_rows(sample_dir, "hour_matrix")[::-1],
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for row in run_sql(
        data_dir,
        f"SELECT * FROM ({FEATURE_TABLE}) WHERE delay IS NOT NULL ORDER BY delay",
    ):
        delays[row["dayofweek"], row["hour"]].append(row["delay"])
    estimates = features.approx_delay_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        key: len(values) for key, values in delays.items()
    }
    for row in estimates:
        values, tolerance = delays[row[:2]], 0.005 * row.row_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, value - 1e-8) + 1
            max_rank = bisect_right(values, value + 1e-8)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.row_count
                <= max_rank + tolerance
            )


def test_only_outliers_are_replaced_with_jittered_scheduled_times(spark, data_dir):
    expected_sql = f"""
        SELECT snapshot_id, row_num, segment_id, duration, {run_seconds("run_time")} AS scheduled_s,
            scheduled_s > 0 AND abs(duration - scheduled_s) > 60 AS is_outlier
        FROM ({VERDICTS}) JOIN track_segments USING (station, prev_station) WHERE prev_station != '종점'"""
    result_df = history.repair_outliers(spark, data_dir)
    assert_same_rows(result_df.drop("repaired"), run_sql(data_dir, expected_sql))
    rows = result_df.distinct().collect()
    assert len(rows) == len({row[:3] for row in rows})
    assert all(row.repaired == row.duration for row in rows if not row.is_outlier)
    offsets = [row.repaired - row.scheduled_s for row in rows if row.is_outlier]
    bucket_counts = Counter((offset + 30) // 20 for offset in offsets)
    assert (
        set(bucket_counts) == {0, 1, 2}
        and min(bucket_counts.values()) > len(offsets) / 5
    )


def test_imputes_one_value_per_segment_near_scheduled_time(spark, data_dir):
    expected_sql = f"""
        SELECT matrix_id, hour, station, prev_station, observed, nullif(scheduled_s, 0) AS scheduled_s
        FROM ({HOUR_CELLS}) LEFT JOIN ({FIRST_LISTINGS}) USING (station, prev_station)"""
    result_df = history.fill_from_schedule(spark, data_dir)
    fill_values = {}
    assert_same_rows(result_df.drop("duration"), run_sql(data_dir, expected_sql))
    for row in result_df.collect():
        if row.observed is None and row.scheduled_s:
            assert row.duration - row.scheduled_s in range(-10, 10)
            assert (
                fill_values.setdefault((row.station, row.prev_station), row.duration)
                == row.duration
            )
        else:
            assert row.duration == row.observed
    assert fill_values


@pytest.mark.parametrize("count", [1, 333])
def test_recent_rows_applies_exact_limit_within_an_hour(spark, data_dir, count):
    expected = run_sql(
        data_dir,
        f"SELECT * FROM ({LATEST_ROWS}) ORDER BY ts DESC, matrix_id DESC LIMIT {count}",
    )
    assert_same_rows(features.recent_rows(spark, data_dir, count), expected)


def test_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, sample_dir, reversed_dir
):
    rows_by_key = {
        (row["matrix_id"], row["hour"]): row for row in run_sql(sample_dir, LATEST_ROWS)
    }
    assert_same_rows(
        features.sample_rows(spark, sample_dir), list(rows_by_key.values())
    )
    sample = collect_rows(features.sample_rows(spark, sample_dir, 10_000))
    keys = {(row["matrix_id"], row["hour"]) for row in sample}
    assert len(keys) == 10_000
    assert_same_rows(sample, [rows_by_key[key] for key in keys])
    assert all(
        abs(count / 10_000 - 1 / 19) < 0.01
        for count in Counter(hour for _, hour in keys).values()
    )
    with options(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(features.sample_rows(spark, reversed_dir, 10_000), sample)


def test_random_split_deterministically_holds_out_20_percent_per_hour(
    spark, sample_dir, reversed_dir
):
    split_df = features.random_split(spark, sample_dir)
    expected_sql = f"SELECT matrix_id, hour, ts, delay FROM ({FEATURE_TABLE}) WHERE delay IS NOT NULL"
    assert_same_rows(split_df.drop("split"), run_sql(sample_dir, expected_sql))
    assert_same_rows(features.random_split(spark, reversed_dir), split_df)
    for _, rows in split_df.toPandas().groupby("hour"):
        assert abs((rows.split == "test").mean() - 0.2) <= 2 / math.sqrt(len(rows))
