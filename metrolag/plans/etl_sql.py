"""DuckDB SQL equivalents of the fact table ETL jobs."""

from metrolag.plans.arrivals_sql import hourly_facts
from metrolag.plans.common_sql import snap_to_zero, whole_number
from metrolag.plans.ingest_sql import SNAPSHOT_RECORDS

DAILY_FACTS = hourly_facts(f"({SNAPSHOT_RECORDS})", "collected_at")

SEGMENT_DELAYS = f"""
SELECT *,
    avg(avg_duration) OVER (PARTITION BY station, prev_station, hour, isodow(service_date)) AS baseline_duration,
    {snap_to_zero("avg_duration - baseline_duration")} AS delay
FROM (
    SELECT collected_at::DATE AS service_date, statn_nm AS station, arvl_msg3 AS prev_station,
        subway_id AS line_id, updn_line AS direction, hour(collected_at)::INT AS hour,
        avg(countdown) AS avg_duration, stddev_samp(countdown) AS std_duration,
        min(countdown) AS min_duration, max(countdown) AS max_duration, count(*) AS sample_count
    FROM (SELECT *, {whole_number("barvl_dt")} AS countdown FROM arrivals) GROUP BY ALL)
"""

QUALITY_RESULTS = f"""
WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY service_date, station, prev_station, hour) AS sharing
    FROM ({SEGMENT_DELAYS})),
dates AS (
    SELECT service_date, count(*)::DOUBLE AS row_count, count(station) / count(*) AS station_complete,
        count(prev_station) / count(*) AS prev_station_complete,
        count(*) FILTER (avg_duration BETWEEN 30 AND 300) / count(*) AS duration_range,
        count(*) FILTER (hour BETWEEN 5 AND 23) / count(*) AS hour_range,
        count(*) FILTER (sharing = 1) / count(*) AS key_uniqueness
    FROM facts GROUP BY ALL)
SELECT *, CASE rule WHEN 'row_count' THEN observed > 1000 WHEN 'key_uniqueness' THEN observed > 0.95
    ELSE observed = 1 END AS passed
FROM (UNPIVOT dates ON COLUMNS(* EXCLUDE service_date) INTO NAME rule VALUE observed)
"""

DAILY_RECONCILIATION = f"""
SELECT * FROM (
    SELECT collected_at::DATE AS service_date, count(*) AS raw_rows,
        count({whole_number("barvl_dt")}) AS raw_countdowns
    FROM arrivals GROUP BY ALL)
JOIN (
    SELECT service_date, count(*) AS processed_rows, sum(sample_count)::BIGINT AS processed_samples
    FROM ({SEGMENT_DELAYS}) GROUP BY ALL) USING (service_date)
"""
