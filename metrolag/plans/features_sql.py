"""DuckDB SQL equivalents of the feature engineering jobs."""

from metrolag.models.inputs import EXTENDED_FEATURES
from metrolag.plans.common_sql import snap_to_zero
from metrolag.plans.history_sql import HOUR_CELLS
from metrolag.sources.feature_files import FEATURE_SCHEMA

_IMPUTED_CELLS = f"""
SELECT *, coalesce(by_segment, avg(by_segment) OVER (PARTITION BY hour)) AS duration,
    CASE WHEN observed IS NOT NULL THEN 'observed' WHEN by_segment IS NOT NULL THEN 'segment'
        WHEN duration IS NOT NULL THEN 'hour' ELSE 'none' END AS origin
FROM (
    SELECT *, coalesce(
        observed, avg(observed) OVER (PARTITION BY station, prev_station, isodow(ts), hour)) AS by_segment
    FROM ({HOUR_CELLS}))
"""

IMPUTED_HOURS = f"SELECT matrix_id, hour, station, prev_station, ts, observed, duration, origin FROM ({_IMPUTED_CELLS})"

CALENDAR_FEATURES = f"""
SELECT matrix_id, hour, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
    (isodow(ts) - 1)::INT AS dayofweek, dayname(ts) AS dayofweek_name, (isodow(ts) > 5)::INT AS is_weekend,
    (service_date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
    (hour BETWEEN 7 AND 9)::INT AS is_morning_rush, (hour BETWEEN 18 AND 20)::INT AS is_evening_rush,
    is_morning_rush + is_evening_rush AS is_rush_hour, (hour IN (22, 23))::INT AS is_late_night,
    {snap_to_zero("sin(2 * pi() * hour / 24)")} AS hour_sin,
    {snap_to_zero("cos(2 * pi() * hour / 24)")} AS hour_cos,
    {snap_to_zero("sin(2 * pi() * dayofweek / 7)")} AS dow_sin,
    {snap_to_zero("cos(2 * pi() * dayofweek / 7)")} AS dow_cos,
    (CASE WHEN hour IN (8, 19) THEN 1 WHEN hour IN (9, 18) THEN 0.9 WHEN hour IN (7, 20) THEN 0.8
        ELSE 0 END)::DOUBLE AS rush_score,
    (CASE WHEN hour IN (8, 19) THEN 1 WHEN hour IN (9, 18) THEN 0.8 WHEN hour IN (7, 20) THEN 0.7
        ELSE 0 END)::DOUBLE AS rush_intensity,
    is_weekend * hour AS weekend_hour
FROM ({HOUR_CELLS})
"""

HISTORICAL_MEANS = f"""
SELECT matrix_id, hour, station, prev_station,
    avg(duration) OVER (PARTITION BY station, prev_station, isodow(ts), hour) AS hist_avg_by_dow_hour,
    avg(duration) OVER (PARTITION BY station, prev_station, hour) AS hist_avg_by_hour,
    avg(duration) OVER (PARTITION BY station, prev_station, isodow(ts)) AS hist_avg_by_dow,
    hist_avg_by_hour / nullif(hist_avg_by_dow_hour + 1, 0) AS hour_vs_avg_ratio
FROM ({_IMPUTED_CELLS})
"""

_ALL_FEATURES = f"""
SELECT *, avg(duration) OVER (PARTITION BY station, prev_station, dayofweek, hour) AS baseline_duration,
    {snap_to_zero("duration - baseline_duration")} AS delay,
    delay / nullif(baseline_duration, 0) AS delay_ratio,
    coalesce(delay > 10, false)::INT AS is_delayed, coalesce(delay > 30, false)::INT AS is_severe_delay,
    lag(duration, 1) OVER series AS duration_lag_1, lag(duration, 2) OVER series AS duration_lag_2,
    lag(duration, 3) OVER series AS duration_lag_3,
    avg(duration) OVER (series ROWS 2 PRECEDING) AS duration_rolling_mean_3
FROM ({_IMPUTED_CELLS}) JOIN ({CALENDAR_FEATURES}) USING (matrix_id, hour)
WINDOW series AS (PARTITION BY station, prev_station ORDER BY ts, matrix_id)
"""

FEATURE_TABLE = f"SELECT {', '.join(FEATURE_SCHEMA)} FROM ({_ALL_FEATURES})"

BASELINES = f"""
SELECT station, prev_station, dayofweek, hour, min(baseline_duration) AS baseline_duration
FROM ({FEATURE_TABLE}) GROUP BY ALL
"""

DELAY_RANKS = f"""
SELECT matrix_id, hour, station, prev_station, ts, delay_s, rank() OVER (ORDER BY delay_s) AS rank,
    percent_rank() OVER (ORDER BY delay_s) AS rank_share,
    (ntile(10) OVER (ORDER BY delay_s, matrix_id, hour))::INT AS decile,
    avg(duration) OVER (series RANGE INTERVAL 2 HOURS PRECEDING) AS mean_3h,
    avg(duration) OVER (series RANGE INTERVAL 23 HOURS PRECEDING) AS mean_24h
FROM (SELECT *, floor(delay + 1e-9)::BIGINT AS delay_s FROM ({FEATURE_TABLE}) WHERE delay IS NOT NULL)
WINDOW series AS (PARTITION BY station, prev_station ORDER BY ts)
"""

_STATION_CODE_JOINS = " ".join(
    f"""LEFT JOIN (
        SELECT {column}, (row_number() OVER (ORDER BY {column}) - 1)::INT AS {column}_encoded
        FROM (SELECT DISTINCT {column} FROM hour_matrix)) USING ({column})"""
    for column in ("station", "prev_station")
)

ENCODED_SEGMENTS = f"""
SELECT segment_id, station, prev_station, coalesce(station_encoded, -1) AS station_encoded,
    coalesce(prev_station_encoded, -1) AS prev_station_encoded
FROM track_segments {_STATION_CODE_JOINS}
"""

MODEL_INPUTS = f"""
SELECT * FROM (
    SELECT matrix_id, {", ".join(EXTENDED_FEATURES)}, delay
    FROM (
        SELECT *, (duration_lag_1 + duration_lag_2 + duration_lag_3) / 3 AS lag_mean_3,
            {snap_to_zero("duration_lag_1 - duration_lag_2")} AS duration_change,
            duration_lag_1 / nullif(baseline_duration + 1, 0) AS duration_ratio
        FROM ({_ALL_FEATURES}) {_STATION_CODE_JOINS}))
WHERE COLUMNS(*) IS NOT NULL
"""


def _standardise(name: str) -> str:
    stddev_expr = (
        f"if(stddev_pop({name}) OVER () < 1e-9, 1, stddev_pop({name}) OVER ())"
    )
    return (
        snap_to_zero(f"({name} - avg({name}) OVER ()) / {stddev_expr}")
        + f" AS z_{name}"
    )


SCALED_INPUTS = f"SELECT matrix_id, hour, {', '.join(map(_standardise, EXTENDED_FEATURES))} FROM ({MODEL_INPUTS})"

FEATURE_SUMMARY = f"""
SELECT count(*) AS total_records, count(DISTINCT station) AS unique_stations,
    count(DISTINCT (station, prev_station)) AS unique_segments,
    min(service_date) AS first_date, max(service_date) AS last_date,
    {snap_to_zero("avg(delay)")} AS mean_delay, stddev_samp(delay) AS std_delay,
    avg(is_delayed) AS delayed_ratio, avg(is_severe_delay) AS severe_delay_ratio,
    avg(duration) AS mean_duration, stddev_samp(duration) AS std_duration,
    min(duration) AS min_duration, max(duration) AS max_duration
FROM ({FEATURE_TABLE})
"""

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, row_count - filled AS null_count, row_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS row_count FROM {table})
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)"""
    for name, table in (("arrivals", "arrivals"), ("features", f"({FEATURE_TABLE})"))
)

PERSISTENCE_SCORES = f"""
SELECT station, prev_station, count(*) AS row_count, {snap_to_zero("avg(abs(error))")} AS mae,
    {snap_to_zero("sqrt(avg(error * error))")} AS rmse,
    CASE WHEN var_pop(duration) >= 1e-9
        THEN {snap_to_zero("1 - avg(error * error) / var_pop(duration)")} END AS r2
FROM (SELECT *, duration - duration_lag_1 AS error FROM ({FEATURE_TABLE}))
WHERE error IS NOT NULL GROUP BY ALL
"""

LATEST_ROWS = f"""
SELECT matrix_id, hour, station, prev_station, ts, duration, delay
FROM ({FEATURE_TABLE}) ORDER BY ts DESC, matrix_id DESC LIMIT 100000
"""

TIME_SPLIT = f"""
SELECT matrix_id, hour, ts, position, if(position < 4 * total // 5, 'train', 'test') AS split,
    CASE WHEN total - position <= 5 * (total // 6)
        THEN (5 - (total - 1 - position) // (total // 6))::INT END AS test_fold
FROM (
    SELECT *, row_number() OVER (ORDER BY ts, matrix_id) - 1 AS position, count(*) OVER () AS total
    FROM ({FEATURE_TABLE}) WHERE delay IS NOT NULL)
"""

TEST_HOURS_WITH_TRAINING_MEANS = f"""
WITH cells AS (
    SELECT *, avg(observed) FILTER (split = 'train') OVER (PARTITION BY station, prev_station, isodow(ts), hour) AS own
    FROM ({HOUR_CELLS}) JOIN ({TIME_SPLIT}) USING (matrix_id, hour, ts)),
filled AS (
    SELECT *, coalesce(observed, own, avg(coalesce(observed, own)) FILTER (split = 'train') OVER (PARTITION BY hour))
        AS duration, if(split = 'train', duration, NULL) AS learned
    FROM cells)
SELECT matrix_id, hour, station, prev_station, ts, duration,
    avg(learned) OVER (PARTITION BY station, prev_station, isodow(ts), hour) AS baseline_duration,
    avg(learned) OVER (PARTITION BY station, prev_station, hour) AS hist_avg_by_hour,
    avg(learned) OVER (PARTITION BY station, prev_station, isodow(ts)) AS hist_avg_by_dow,
    hist_avg_by_hour / nullif(baseline_duration + 1, 0) AS hour_vs_avg_ratio,
    {snap_to_zero("duration - baseline_duration")} AS delay
FROM filled QUALIFY split = 'test'
"""
