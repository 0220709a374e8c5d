"""DuckDB SQL batch queries that compute the streaming jobs' final output tables from the full input."""

from metrolag.plans.arrivals_sql import hourly_facts, hourly_means, with_verdicts
from metrolag.plans.common_sql import snap_to_zero, whole_number
from metrolag.plans.features_sql import BASELINES, FEATURE_TABLE
from metrolag.plans.ingest_sql import SNAPSHOT_RECORDS
from metrolag.sources.tables import FEED_FIELDS

ARRIVAL_LOG = f"""
SELECT poll_id, position, collected_at, station, prev_station, line_id, direction, duration, received_at, verdict
FROM ({with_verdicts(f"({SNAPSHOT_RECORDS})")})
"""

DISTINCT_ARRIVAL_LOG = f"""{ARRIVAL_LOG}
QUALIFY row_number() OVER (PARTITION BY {", ".join(FEED_FIELDS)} ORDER BY collected_at, poll_id, position) = 1
"""

HOURLY_WINDOWS = f"""
SELECT service_date + to_hours(hour) AS window_start, * EXCLUDE (service_date, hour)
FROM ({hourly_means("arrivals", "received_at")})
"""

LIVE_DELAYS = f"""
SELECT window_start, station, prev_station, line_id, direction, avg_duration, baseline_duration,
    {snap_to_zero("avg_duration - baseline_duration")} AS delay,
    delay > 10 AS is_delayed, delay > 30 AS is_severe_delay
FROM (SELECT *, isodow(window_start) - 1 AS dayofweek, hour(window_start) AS hour FROM ({HOURLY_WINDOWS}))
LEFT JOIN ({BASELINES}) USING (station, prev_station, dayofweek, hour)
"""

INCREMENTAL_FACTS = hourly_facts("(SELECT DISTINCT * FROM arrivals)", "collected_at")

_DAILY_RECORDS = f"""
SELECT DISTINCT collected_at::DATE AS collected_on, {", ".join(FEED_FIELDS)}
FROM arrivals WHERE {whole_number("barvl_dt")} IS NOT NULL
"""

CLEANED_INCREMENTAL_FACTS = hourly_facts(f"({_DAILY_RECORDS})", "collected_on")

_PERIODS = """
SELECT collector, time_bucket(INTERVAL 5 MINUTES, polled_at) AS window_start, count(*) AS polls,
    coalesce(sum(records_seen), 0)::BIGINT AS records, coalesce(sum(error_count), 0)::BIGINT AS errors,
    avg(latency_ms) FILTER (NOT isnan(latency_ms)) AS avg_latency_ms
FROM (SELECT DISTINCT * EXCLUDE body FROM feed_polls) GROUP BY ALL
"""

FEED_VOLUMES = f"SELECT * EXCLUDE errors, records < 500 AS low_volume FROM ({_PERIODS})"

ERROR_ALARMS = f"""
WITH periods AS ({_PERIODS})
SELECT collector, window_start, errors, errors > 3 AS breach, errors > 3 AND EXISTS (
    SELECT 1 FROM periods earlier WHERE earlier.collector = periods.collector AND earlier.errors > 3
        AND earlier.window_start = periods.window_start - INTERVAL 5 MINUTES) AS alarm
FROM periods
"""

POLLING_GAPS = f"""
SELECT collector, window_start + INTERVAL 5 MINUTES AS silent_from,
    lead(window_start) OVER (PARTITION BY collector ORDER BY window_start) AS silent_until,
    date_diff('minute', silent_from, silent_until) // 5 AS periods
FROM ({_PERIODS}) QUALIFY periods > 0
"""

NEXT_HOUR_INPUTS = f"""
WITH hours AS (
    SELECT station, prev_station, date_trunc('hour', received_at) AS start, avg(duration) AS mean
    FROM ({with_verdicts("arrivals")}) WHERE verdict = 'valid' GROUP BY ALL),
upcoming AS (
    SELECT station, prev_station, list(mean ORDER BY start DESC) AS means,
        max(start) + to_hours(if(hour(max(start)) = 23, 6, 1)) AS ts, isodow(ts) - 1 AS dayofweek, hour(ts) AS hour
    FROM hours GROUP BY station, prev_station)
SELECT station, prev_station, ts, coalesce(means[1], 120) AS duration_lag_1, coalesce(means[2], 120) AS duration_lag_2,
    coalesce(means[3], 120) AS duration_lag_3, coalesce(usual, 120) AS baseline_duration
FROM upcoming LEFT JOIN (
    SELECT station, prev_station, dayofweek, hour, min(baseline_duration) AS usual FROM ({FEATURE_TABLE}) GROUP BY ALL)
USING (station, prev_station, dayofweek, hour)
"""

_FIELDS = ", ".join(FEED_FIELDS)

RECORDS_WITH_VERDICTS = f"""
SELECT {_FIELDS}, received_at, countdown AS duration,
    if(verdict = 'valid' AND countdown IS NULL, 'unreadable', verdict) AS verdict
FROM ({with_verdicts(f"(SELECT DISTINCT {_FIELDS}, {whole_number('barvl_dt')} AS countdown FROM arrivals)")})
"""

_RECORD_DELAYS = f"""
SELECT subway_id AS line_id, station, prev_station, received_at, duration - baseline_duration AS delay
FROM (
    SELECT *, statn_nm AS station, arvl_msg3 AS prev_station, isodow(received_at) - 1 AS dayofweek,
        hour(received_at) AS hour
    FROM ({RECORDS_WITH_VERDICTS}) WHERE verdict = 'valid')
JOIN ({BASELINES}) USING (station, prev_station, dayofweek, hour) WHERE delay IS NOT NULL
"""

LINE_WINDOWS = f"""
SELECT line_id, time_bucket(INTERVAL 5 MINUTES, received_at) - to_minutes(5 * back) AS window_start,
    count(*) AS records, {snap_to_zero("avg(delay)")} AS avg_delay, {snap_to_zero("max(delay)")} AS max_delay,
    count(*) FILTER (round(delay, 6) > 10) AS delayed, count(*) FILTER (round(delay, 6) > 30) AS severe
FROM (SELECT *, unnest(range(6)) AS back FROM ({_RECORD_DELAYS})) GROUP BY ALL
"""

DELAY_INCIDENTS = f"""
WITH readings AS (
    SELECT station, prev_station, received_at, max(delay) AS peak, round(peak, 6) > 10 AS delayed,
        received_at + INTERVAL 10 MINUTES AS expires
    FROM ({_RECORD_DELAYS}) GROUP BY station, prev_station, received_at),
compared AS (
    SELECT *, lead(received_at) OVER series AS next_at,
        (lag(delayed) OVER series AND received_at <= lag(expires) OVER series) IS NOT TRUE AS opens
    FROM readings WINDOW series AS (PARTITION BY station, prev_station ORDER BY received_at)),
runs AS (
    SELECT station, prev_station, min(received_at) AS started_at, max(received_at) AS last_at, count(*) AS readings,
        max(peak) AS peak_delay, max(expires) AS expires, last(next_at ORDER BY received_at) AS next_at
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY station, prev_station ORDER BY received_at) AS run FROM compared)
    WHERE delayed GROUP BY station, prev_station, run)
SELECT * EXCLUDE (expires, next_at),
    CASE WHEN next_at <= expires THEN 'recovered'
        WHEN expires < (SELECT max(received_at) FROM readings) THEN 'timed_out' ELSE 'open' END AS status,
    CASE WHEN next_at <= expires THEN next_at
        WHEN expires < (SELECT max(received_at) FROM readings) THEN expires END AS closed_at
FROM runs
"""
