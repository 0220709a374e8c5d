"""Test temporal joins, sessions, ranks and running totals against reference results (hot key: a third of the rows)."""

import datetime as dt
import math
import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from metrolag.functions.times import from_micros, to_micros
from metrolag.operators.ordering import with_running_totals
from metrolag.operators.ranks import with_ranks
from metrolag.operators.sessions import with_session
from metrolag.operators.time_joins import as_of_join, overlap_join
from metrolag.plans import features, trips, trips_sql
from tests.support import assert_same_rows, get_final_plan, run_sql, write_tables

# DST starts on this date in the test session's time zone: 02:00 jumps to 03:00.
NIGHT = dt.datetime(2024, 3, 10)


def random_key(rng: Random) -> str | None:
    return rng.choice(["hot", "hot", "a", "b", "", None])


def has_no_cross_join(plan: str) -> bool:
    return not re.search("NestedLoop|Cartesian", plan)


def test_epoch_micros_round_trip_ignores_time_zone(spark):
    timestamps = [
        NIGHT + dt.timedelta(hours=2.5),
        dt.datetime(1969, 12, 31, 23, 59, 59, 5),
        dt.datetime.max,
    ]
    df = spark.createDataFrame(zip(timestamps), "ts timestamp_ntz").select(
        to_micros("ts"), from_micros(to_micros("ts"))
    )
    assert df.collect() == [
        ((ts - dt.datetime(1970, 1, 1)) // ts.resolution, ts) for ts in timestamps
    ]


@pytest.mark.parametrize("bucket_width", [7, 10_000])
def test_as_of_join_finds_latest_match_across_empty_buckets(
    spark, as_if_large, bucket_width
):
    rng = Random(1)
    left_rows = [
        (n, random_key(rng), rng.choice([None, *range(-300, 300)])) for n in range(600)
    ] + [(0, "lone", 1)] * 2
    right_rows = [
        (random_key(rng), rng.randrange(-250, 250, 10), rng.choice([1, 2, 3]))
        for _ in range(90)
    ]
    right_rows += [("a", None, 9), ("b", 255, None)]

    def lookup_as_of(key: str | None, ts: int | None) -> int | None:
        candidates = [
            row
            for row in right_rows
            if row[0] == key and None not in (ts, row[1]) and row[1] <= ts
        ]
        return max(candidates, key=lambda row: row[1:], default=[None])[-1]

    left_df = spark.createDataFrame(left_rows, "n int, key string, time bigint")
    right_df = spark.createDataFrame(right_rows, "key string, time bigint, value int")
    joined_df = as_of_join(left_df, right_df, ["key"], "time", bucket_width)
    assert_same_rows(
        joined_df,
        [
            dict(zip(joined_df.columns, (*row, lookup_as_of(*row[1:]))))
            for row in left_rows
        ],
    )
    assert has_no_cross_join(plan := get_final_plan(joined_df)) and re.search(
        r"hashpartitioning\(key#\d+, _bucket#\d+L, 4", plan
    )


@pytest.mark.parametrize("bin_width", [1, 40])
def test_overlap_join_emits_each_pair_once_for_any_interval_length(
    spark, as_if_large, bin_width
):
    rng = Random(2)

    def make_intervals(count: int) -> list[tuple]:
        starts = (rng.randrange(-500, 500, 5) for _ in range(count))
        lengths = [-5, 0, 1, 5, 5, 40, 40, 45, 700, 10**15]
        return [
            (random_key(rng), n, start, start + rng.choice(lengths))
            for n, start in enumerate(starts)
        ]

    left_rows = make_intervals(150)
    right_rows = make_intervals(120)
    left_df = spark.createDataFrame(
        [*left_rows, ("hot", -1, 0, None)], "key string, one int, a bigint, b bigint"
    )
    right_df = spark.createDataFrame(
        [*right_rows, ("hot", -1, None, 0)], "key string, other int, c bigint, d bigint"
    )
    joined_df = overlap_join(
        left_df, right_df, ["key"], ("a", "b"), ("c", "d"), bin_width
    ).select("one", "other", "overlap")
    pairs = [
        (m, n, min(b, d) - max(a, c))
        for left_key, m, a, b in left_rows
        for right_key, n, c, d in right_rows
        if left_key == right_key
    ]
    assert sorted(joined_df.collect()) == [pair for pair in pairs if pair[2] > 0]
    assert has_no_cross_join(get_final_plan(joined_df))


def test_sessions_end_only_when_gap_is_exceeded(spark, as_if_large):
    rng = Random(3)
    latest_ts = {}
    session_starts = {}
    expected = []
    for _ in range(600):
        key = random_key(rng)
        gap_seconds = rng.choice(
            [0, 1, 300, 599.5, 600, 600, 600.000001, 601, 1199, 5000]
        )
        latest_ts[key] = latest_ts.get(
            key, NIGHT - dt.timedelta(hours=3)
        ) + dt.timedelta(seconds=gap_seconds)
        session_starts[key] = (
            session_starts[key]
            if key in session_starts and gap_seconds <= 600
            else latest_ts[key]
        )
        expected.append(
            {"key": key, "ts": latest_ts[key], "session_start": session_starts[key]}
        )
    events_df = spark.createDataFrame(
        [*rng.sample(expected, 600), {"key": "hot"}], "key string, ts timestamp_ntz"
    )
    assert_same_rows(with_session(events_df, ["key"], "ts", 600), expected)


@pytest.mark.parametrize(("count", "tiles"), [(1003, 10), (4, 10), (1, 3), (0, 3)])
def test_ranks_and_ntiles_match_unpartitioned_window(spark, as_if_large, count, tiles):
    df = spark.range(-1, count).selectExpr(
        "id", "if(id < 0, NULL, if(id % 3 = 0, 0, hash(id) % 40)) AS value"
    )
    value_window = Window.orderBy("value")
    expected_columns = {
        "rank": F.rank().over(value_window),
        "percent_rank": F.percent_rank().over(value_window),
    }
    expected_columns["ntile"] = F.ntile(tiles).over(Window.orderBy("value", "id"))
    assert_same_rows(
        with_ranks(df, "value", ["id"], tiles),
        df.dropna().withColumns(expected_columns),
    )


def test_delay_ranks_plan_has_no_window_or_single_partition(spark, odd_dir):
    assert not re.search(
        "Window|SinglePartition", get_final_plan(features.delay_ranks(spark, odd_dir))
    )


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    totals_df = with_running_totals(
        spark.range(500), [F.desc("id")], {"total": F.col("id")}
    )
    assert dict(totals_df.collect()) == dict(
        zip(range(499, -1, -1), accumulate(range(499, -1, -1)))
    )


def test_trip_alerts_and_delay_periods_match_sql(spark, data_dir, tmp_path):
    alerts_df = trips.trip_delay_alerts(spark, data_dir, str(tmp_path / "periods"))
    assert_same_rows(alerts_df, run_sql(data_dir, trips_sql.TRIP_ALERTS))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "periods")),
        run_sql(data_dir, trips_sql.DELAYED_PERIODS),
    )


def test_trip_gets_one_alert_per_delay_period_with_positive_overlap(spark, tmp_path):
    monday = dt.datetime(2024, 7, 8)
    segment = {"station": "B", "prev_station": "A"}
    matrix = [
        segment
        | {"matrix_id": 1, "service_date": monday.date()}
        | {f"h{hour}": 100.0 for hour in range(5, 24)}
    ]
    hourly = {6: 90.0, 7: 110.5, 8: 150.0, 9: 110.0, 10: 120.0, 11: math.nan}
    forecasts = [
        segment | {"forecast_at": monday.replace(hour=hour), "yhat": yhat}
        for hour, yhat in hourly.items()
    ]
    forecasts.append(
        {
            "station": "C",
            "prev_station": "B",
            "forecast_at": monday.replace(hour=6),
            "yhat": 1e300,
        }
    )
    requests = [
        ("06:58:00", "AB"),
        ("06:58:00.25", "AB"),
        ("07:59:00", "ABAB"),
        ("09:00:00", "AB"),
        ("06:00:00", "ABC"),
    ]
    data_dir = write_tables(
        tmp_path,
        hour_matrix=matrix,
        segment_forecasts=[row | {"forecast_id": n} for n, row in enumerate(forecasts)],
        trip_requests=[
            {
                "trip_id": n,
                "requested_at": dt.datetime.fromisoformat(f"2024-07-08 {time}"),
                "route": list(route),
            }
            for n, (time, route) in enumerate(requests)
        ],
    )
    alerts_df = trips.trip_delay_alerts(spark, data_dir)
    assert sorted(
        alerts_df.selectExpr(
            "trip_id", "hour(delayed_from)", "peak_delay", "overlap_s"
        ).collect()
    ) == [
        (1, 7, 50.0, 0),
        (2, 7, 50.0, 280),
        (4, 7, 50.0, 7200),
        (4, 10, 20.0, 3600),
    ]
