"""DuckDB reference queries for the arrival jobs."""

from metrolag.plans.common_sql import snap_to_zero, whole_number
from metrolag.sources.tables import FEED_FIELDS


def with_verdicts(records: str) -> str:
    """Return SQL that adds normalised columns and a validation ``verdict`` to feed records."""
    return f"""
    SELECT *, CASE
        WHEN received_at IS NULL THEN 'bad_time'
        WHEN hour(received_at) < 5 THEN 'off_hours'
        WHEN coalesce(station, '') = '' THEN 'no_station'
        WHEN coalesce(prev_station, '') IN ('', ' ') THEN 'no_prev_station'
        WHEN prev_station = '종점' THEN 'terminus'
        ELSE 'valid' END AS verdict
    FROM (
        SELECT *, statn_nm AS station, arvl_msg3 AS prev_station, subway_id AS line_id,
            updn_line AS direction, coalesce({whole_number("barvl_dt")}, 0) AS duration,
            try_strptime(left(recptn_dt, 19), '%Y-%m-%d %H:%M:%S') AS parsed,
            CASE WHEN parsed::VARCHAR = left(recptn_dt, 19) AND isfinite(parsed) THEN parsed END AS received_at
        FROM {records})
    """


def hourly_means(records: str, date_col: str) -> str:
    return f"""
    SELECT {date_col}::DATE AS service_date, station, prev_station, line_id, direction,
        hour(received_at)::INT AS hour,
        floor((200 * sum(duration) + count(*)) / (2 * count(*))) / 100 AS avg_duration,
        min(duration) AS min_duration, max(duration) AS max_duration, count(*) AS sample_count
    FROM ({with_verdicts(records)}) WHERE verdict = 'valid' GROUP BY ALL
    """


def hourly_facts(records: str, date_col: str) -> str:
    return f"""
    SELECT *, (isodow(service_date) - 1)::INT AS dayofweek, isodow(service_date) > 5 AS is_weekend,
        service_date IN (SELECT holiday_date FROM holidays) AS is_holiday,
        hour BETWEEN 7 AND 9 AS is_morning_rush, hour BETWEEN 18 AND 20 AS is_evening_rush
    FROM ({hourly_means(records, date_col)})
    """


VERDICTS = f"""
SELECT snapshot_id, row_num, station, prev_station, line_id, direction, duration, received_at, verdict
FROM ({with_verdicts("arrivals")})
"""

DISTINCT_RECORDS = f"""
SELECT *, count(*) OVER record AS copies FROM arrivals
WINDOW record AS (PARTITION BY {", ".join(FEED_FIELDS)})
QUALIFY row_number() OVER (record ORDER BY collected_at, snapshot_id, row_num) = 1
"""

CLEANING_EFFECTS = f"""
SELECT received_at::DATE AS service_date, station, prev_station, line_id, direction, hour(received_at)::INT AS hour,
    count(*) AS raw_count, floor((200 * sum(duration) + raw_count) / (2 * raw_count)) / 100 AS raw_avg_duration,
    count(*) FILTER (copy > 1) AS duplicates, count(*) FILTER (copy = 1 AND cleaned IS NULL) AS unreadable,
    count(cleaned) AS sample_count,
    floor((200 * sum(cleaned) + sample_count) / (2 * sample_count)) / 100 AS avg_duration,
    min(cleaned) AS min_duration, max(cleaned) AS max_duration
FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(FEED_FIELDS)}) AS copy,
        if(copy = 1, {whole_number("barvl_dt")}, NULL) AS cleaned
    FROM ({with_verdicts("arrivals")}) WHERE verdict = 'valid')
GROUP BY 1, 2, 3, 4, 5, 6
"""

BOARDS = """
SELECT statn_nm AS station, (row_number() OVER (PARTITION BY statn_nm ORDER BY row_num))::INT AS position,
    snapshot_id, collected_at, subway_id AS line_id, updn_line AS direction, btrain_no AS train,
    barvl_dt AS countdown, arvl_msg2 AS message
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM arrivals WHERE statn_nm != '')
    QUALIFY rank() OVER (PARTITION BY statn_nm ORDER BY collected_at DESC, snapshot_id DESC) = 1)
QUALIFY position <= 5
"""

HOURLY_FACTS = hourly_facts("arrivals", "received_at")

ARRIVAL_FEATURES = f"""
SELECT station, prev_station, line_id, direction, ts, duration, baseline_duration, delay,
    (round(delay, 6) > 10)::INT AS is_delayed, (round(delay, 6) > 30)::INT AS is_severe_delay,
    lag(duration, 1) OVER series AS duration_lag_1, lag(duration, 2) OVER series AS duration_lag_2,
    lag(duration, 3) OVER series AS duration_lag_3,
    avg(duration) OVER (series ROWS 2 PRECEDING) AS duration_rolling_mean_3
FROM (
    SELECT *, service_date + to_hours(hour) AS ts, avg_duration AS duration,
        avg(duration) OVER (PARTITION BY station, prev_station, hour, isodow(service_date)) AS baseline_duration,
        {snap_to_zero("duration - baseline_duration")} AS delay
    FROM ({hourly_means("arrivals", "received_at")}))
WINDOW series AS (PARTITION BY station, prev_station ORDER BY ts, line_id NULLS FIRST, direction NULLS FIRST)
"""

_RECENT_FILTER = "ts >= (SELECT max(collected_at)::DATE - 7 FROM arrivals)"

MOST_DELAYED = f"""
SELECT (row_number() OVER (ORDER BY round(avg_delay, 6) DESC, station, prev_station))::INT AS rank, *
FROM (
    SELECT station, prev_station, {snap_to_zero("avg(delay)")} AS avg_delay, count(*) AS data_points
    FROM ({ARRIVAL_FEATURES}) WHERE {_RECENT_FILTER} GROUP BY ALL)
QUALIFY rank <= 10
"""

HOURLY_DELAY_PROFILE = f"""
SELECT station, prev_station, hour(ts)::INT AS hour, count(*) AS data_points, count(recent) AS recent_points,
    {snap_to_zero("avg(recent)")} AS avg_delay
FROM (SELECT *, CASE WHEN {_RECENT_FILTER} THEN delay END AS recent FROM ({ARRIVAL_FEATURES})) GROUP BY ALL
"""

DELAY_SUBTOTALS = f"""
SELECT grouping(line_id, station, dayofweek, hour)::INT AS level, line_id, station, dayofweek, hour,
    count(*) AS data_points, count(DISTINCT segment) AS segments, avg(duration) AS avg_duration,
    max(delay) AS max_delay, sum(is_delayed)::BIGINT AS delayed, sum(is_severe_delay)::BIGINT AS severe
FROM (
    SELECT *, (isodow(ts) - 1)::INT AS dayofweek, hour(ts)::INT AS hour, [station, prev_station] AS segment
    FROM ({ARRIVAL_FEATURES}))
GROUP BY CUBE (line_id, station, dayofweek, hour) HAVING data_points > 0
"""

TRAIN_RUNS = f"""
WITH sightings AS (
    SELECT line_id, btrain_no AS train, station, received_at,
        received_at - lag(received_at) OVER (PARTITION BY line_id, btrain_no ORDER BY received_at) AS pause
    FROM ({with_verdicts(f"({DISTINCT_RECORDS})")})
    WHERE line_id != '' AND btrain_no != '' AND station != '' AND received_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (PARTITION BY line_id, train ORDER BY received_at) run
    FROM sightings)
SELECT line_id, train, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS sightings,
    count(DISTINCT station) AS stations, first(station ORDER BY received_at, station) AS first_station,
    last(station ORDER BY received_at, station) AS last_station
FROM numbered GROUP BY line_id, train, run
"""
