"""DuckDB SQL implementations of the trip jobs."""

from metrolag.plans.common_sql import run_seconds, time_category
from metrolag.plans.features_sql import BASELINES
from metrolag.plans.network_sql import CURRENT_DELAYS, PLANNED_HEADWAY

_HOPS = """
SELECT trip_id, hop::INT AS hop, route[hop] AS prev_station, route[hop + 1] AS station, requested_at
FROM (SELECT *, unnest(range(1, len(route))) AS hop FROM trip_requests)
"""

FIRST_LISTINGS = f"""
SELECT *, {run_seconds("run_time")} AS scheduled_s FROM track_segments
QUALIFY row_number() OVER (PARTITION BY station, prev_station ORDER BY segment_id) = 1
"""

HOP_TIMES = f"""
SELECT trip_id, hop, prev_station, station, requested_at AS start_at,
    CASE WHEN NOT isnan(yhat) THEN yhat + 30 END AS hop_seconds
FROM (SELECT *, hour(requested_at) AS hour FROM ({_HOPS}))
LEFT JOIN (
    SELECT station, prev_station, hour(forecast_at) AS hour,
        list(yhat ORDER BY forecast_at, forecast_id)[1] AS yhat
    FROM segment_forecasts GROUP BY ALL
) USING (station, prev_station, hour)
"""

BOARD_DEPARTURES = f"""
SELECT trip_id, line, direction,
    CASE WHEN direction IN ('상행', '내선') THEN board_up WHEN direction IN ('하행', '외선') THEN board_down
        END AS message,
    CASE WHEN contains(message, '도착') THEN requested_at
        WHEN regexp_full_match(message, ' *[0-9]{{1,4}}분 *')
        THEN requested_at + to_minutes(replace(message, '분', '')::INT) END AS departs_at
FROM trip_requests LEFT JOIN ({FIRST_LISTINGS}) ON prev_station = route[1] AND station = route[2]
"""

TRIP_ARRIVALS = f"""
SELECT trip_id, departs_at, count(hop)::INT AS hops, count(hop_seconds)::INT AS timed_hops,
    CASE WHEN hops = timed_hops THEN sum(hop_seconds) END AS ride_seconds,
    departs_at + to_seconds(ceil(round(ride_seconds, 6))) AS arrives_at
FROM ({BOARD_DEPARTURES}) LEFT JOIN ({HOP_TIMES}) USING (trip_id) GROUP BY trip_id, departs_at
"""

TRIP_COSTS = f"""
WITH hops AS (
    SELECT trip_id, hop, prev_station AS from_station, station AS to_station, line, scheduled_s,
        {time_category("requested_at")} AS time_category,
        coalesce(line != lag(line) OVER (PARTITION BY trip_id ORDER BY hop), false) AS changes
    FROM ({_HOPS}) LEFT JOIN ({FIRST_LISTINGS}) USING (station, prev_station)),
rides AS (
    SELECT hops.*, greatest(delay_s, 0) AS delay_s, {PLANNED_HEADWAY} AS headway_s,
        (SELECT coalesce(max(walk_s), 180) FROM line_stops WHERE station = hops.from_station AND walk_s > 0) AS walk,
        sum(changes::INT) OVER (PARTITION BY trip_id ORDER BY hop) AS leg
    FROM hops LEFT JOIN ({CURRENT_DELAYS}) USING (from_station, to_station, line, time_category)
    LEFT JOIN line_headways USING (line, time_category)),
risks AS (
    SELECT *, sum(delay_s) OVER (PARTITION BY trip_id ORDER BY leg RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
        AS carried, if(changes, least(greatest((carried - 60) / headway_s, 0), 1), 0) AS chance
    FROM rides),
prices AS (
    SELECT trip_id, sum(scheduled_s + if(changes, walk, 0))::BIGINT AS base_time,
        sum(delay_s + floor(chance * headway_s))::BIGINT AS total_delay, max(leg)::INT AS transfer_count,
        list_reduce(list(chance ORDER BY hop), lambda so_far, next: so_far + next) AS transfer_failure_risk
    FROM risks GROUP BY trip_id HAVING count(line) = count(*))
SELECT trip_id, base_time IS NOT NULL AS known, base_time + total_delay AS total_time, prices.* EXCLUDE trip_id,
    CASE WHEN transfer_failure_risk > 0.5 THEN 'HIGH'
        WHEN transfer_failure_risk > 0.2 OR total_delay > 120 THEN 'MEDIUM' WHEN known THEN 'LOW' END AS risk_level
FROM trip_requests LEFT JOIN prices USING (trip_id)
"""

DELAYED_PERIODS = f"""
WITH hours AS (
    SELECT station, prev_station, date_trunc('hour', forecast_at) AS ts, isodow(ts) - 1 AS dayofweek, hour(ts) AS hour,
        list(yhat ORDER BY forecast_at, forecast_id)[1] AS yhat
    FROM segment_forecasts GROUP BY station, prev_station, ts),
delayed AS (
    SELECT *, yhat - baseline_duration AS delay,
        ts - to_hours(row_number() OVER (PARTITION BY station, prev_station ORDER BY ts)) AS run
    FROM hours JOIN ({BASELINES}) USING (station, prev_station, dayofweek, hour)
    WHERE NOT isnan(delay) AND round(delay, 6) > 10)
SELECT station, prev_station, min(ts) AS delayed_from, max(ts) + INTERVAL 1 HOUR AS delayed_until,
    max(delay) AS peak_delay
FROM delayed GROUP BY station, prev_station, run
"""

TRIP_ALERTS = f"""
WITH rides AS (
    SELECT DISTINCT trip_id, station, prev_station, start_at, start_at + to_seconds(least(1e12,
        sum(if(isfinite(hop_seconds) AND hop_seconds > 0, floor(hop_seconds), 0)) OVER (PARTITION BY trip_id))) end_at
    FROM ({HOP_TIMES}))
SELECT trip_id, periods.*,
    (epoch_us(least(end_at, delayed_until)) - epoch_us(greatest(start_at, delayed_from))) // 1000000 AS overlap_s
FROM rides JOIN ({DELAYED_PERIODS}) periods USING (station, prev_station)
WHERE least(end_at, delayed_until) > greatest(start_at, delayed_from)
"""
