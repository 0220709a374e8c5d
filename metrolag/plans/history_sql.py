"""DuckDB SQL equivalents of the hour matrix and time series jobs."""

from metrolag.domain import HOUR_COLUMNS, SERVICE_HOURS
from metrolag.plans.arrivals_sql import with_verdicts
from metrolag.plans.common_sql import run_seconds

HOUR_CELLS = f"""
SELECT * EXCLUDE (heading, cell), heading[2:]::INT AS hour, service_date + to_hours(hour) AS ts,
    CASE WHEN NOT isnan(cell) THEN cell END AS observed
FROM hour_matrix UNPIVOT INCLUDE NULLS (cell FOR heading IN ({", ".join(HOUR_COLUMNS)}))
"""

HOUR_MATRICES = f"""
WITH wanted AS (
    SELECT *, {run_seconds("run_time")} AS scheduled_s,
        unnest((SELECT list(DISTINCT collected_at::DATE) FROM arrivals)) AS service_date
    FROM track_segments WHERE prev_station != '종점'),
matched AS (
    SELECT w.*, hour(received_at) AS hour,
        if(scheduled_s > 0 AND abs(duration::BIGINT - scheduled_s) > 60, scheduled_s, duration) AS repaired
    FROM wanted w LEFT JOIN ({with_verdicts("arrivals")}) a
        ON a.station = w.station AND a.prev_station = w.prev_station AND collected_at::DATE = service_date)
SELECT service_date, segment_id, station, prev_station, line, direction,
    {", ".join(f"avg(repaired) FILTER (hour = {hour}) AS h{hour}" for hour in SERVICE_HOURS)}
FROM matched GROUP BY ALL
"""

AUGMENTED_MATRICES = """
SELECT matrix_id, shift_days, service_date - shift_days AS service_date, m.* EXCLUDE (matrix_id, service_date)
FROM hour_matrix m JOIN (VALUES
    (0, DATE '2024-05-01', DATE '9999-12-31'),
    (14, DATE '2024-05-04', DATE '2024-05-14'),
    (42, DATE '2024-05-01', DATE '2024-05-31')) shifts(shift_days, first_date, last_date)
ON service_date BETWEEN first_date AND last_date
"""

SERIES_AFTER_WARM_UP = f"""
SELECT matrix_id, ts, station, prev_station, direction,
    last_value(observed IGNORE NULLS) OVER (
        PARTITION BY station, prev_station, direction ORDER BY ts, matrix_id) AS duration
FROM (
    SELECT * FROM ({HOUR_CELLS})
    WINDOW series AS (PARTITION BY station, prev_station, direction)
    QUALIFY dense_rank() OVER (series ORDER BY service_date) > 3
        AND dense_rank() OVER (series ORDER BY service_date DESC) > 1)
"""

HOURLY_GRID = f"""
WITH known AS (
    SELECT station, prev_station, ts, avg(observed) AS observed
    FROM ({HOUR_CELLS}) WHERE observed IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT station, prev_station, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM known GROUP BY station, prev_station)
SELECT *, last_value(observed IGNORE NULLS) OVER (PARTITION BY station, prev_station ORDER BY ts) AS duration
FROM grid LEFT JOIN known USING (station, prev_station, ts)
"""
