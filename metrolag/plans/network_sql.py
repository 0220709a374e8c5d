"""DuckDB SQL equivalents of the transit network jobs."""

from metrolag.plans.common_sql import run_seconds, time_category

STATION_LINES = """
SELECT station, list_sort(list(DISTINCT line)) AS lines, count(DISTINCT line)::INT AS line_count,
    line_count > 1 AS is_transfer,
    CASE WHEN line_count > 1 THEN coalesce(max(walk_s) FILTER (walk_s > 0), 180) END AS transfer_s
FROM line_stops GROUP BY station
"""

LINE_STATIONS = """
SELECT line, list(station ORDER BY stop_id) AS stations, count(*)::INT AS stop_count
FROM line_stops GROUP BY line
"""

TRANSFER_RANKINGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS ranking, (row_number() OVER (ORDER BY {sort_column} DESC, station))::INT AS rank,
        station, line_count, transfer_s
    FROM ({STATION_LINES}) WHERE is_transfer QUALIFY rank <= 20"""
    for name, sort_column in (("lines", "line_count"), ("walk", "transfer_s"))
)

_LINKS = f"""
SELECT unnest([before, station]) AS from_station, unnest([station, before]) AS to_station, line, stop_id, seconds
FROM (
    SELECT *, lag(station) OVER (PARTITION BY line ORDER BY stop_id) AS before,
        {run_seconds("run_time")} AS seconds
    FROM line_stops)
WHERE before != station AND seconds > 0
"""

_RIDE_EDGES = f"""
SELECT from_station, to_station, line, arg_max(seconds, stop_id) AS seconds FROM ({_LINKS}) GROUP BY ALL
"""

_NODES = "SELECT DISTINCT station, line FROM line_stops"

LINE_EDGES = f"""
SELECT from_station || '_' || from_line || '호선' AS from_node, to_station || '_' || to_line || '호선' AS to_node, *
FROM (
    SELECT from_station, line AS from_line, to_station, line AS to_line, seconds, false AS is_transfer
    FROM ({_RIDE_EDGES})
    UNION ALL
    SELECT station, a.line, station, b.line, transfer_s, true
    FROM ({_NODES}) a JOIN ({_NODES}) b USING (station) JOIN ({STATION_LINES}) USING (station)
    WHERE a.line != b.line)
"""

NODE_DEGREES = f"""
SELECT station || '_' || line || '호선' AS node, station, line,
    (count(*) FILTER (NOT is_transfer))::INT AS ride_edges, (count(*) FILTER (is_transfer))::INT AS transfer_edges,
    coalesce(sum(seconds), 0)::BIGINT AS total_seconds
FROM ({_NODES}) LEFT JOIN ({LINE_EDGES}) ON from_station = station AND from_line = line GROUP BY ALL
"""

STATION_EDGES = f"""
SELECT from_station, to_station, line, seconds FROM ({_LINKS})
QUALIFY row_number() OVER (PARTITION BY from_station, to_station ORDER BY line DESC, stop_id DESC) = 1
"""

CATALOG_EDGES = """
WITH named AS (
    SELECT * FROM (SELECT station, unnest([prev_names[1], next_names[1]]) AS name FROM line_stops)
    WHERE name NOT IN ('None', station))
SELECT DISTINCT unnest([station, name]) AS from_station, unnest([name, station]) AS to_station,
    name NOT IN (SELECT station FROM line_stops) AS dangling
FROM named
"""

CATALOG_FINDINGS = f"""
SELECT stop_id, line, station, if(is_transfer, 'missed_transfer', 'false_transfer') AS finding,
    array_to_string(lines, ',') AS detail
FROM line_stops JOIN ({STATION_LINES}) USING (station)
WHERE is_transfer != coalesce(transfer_flag = 'True', false)
UNION
SELECT stop_id, line, station, 'reused_code', station_code FROM line_stops
WHERE station_code IN (SELECT station_code FROM line_stops GROUP BY ALL HAVING count(DISTINCT station) > 1)
UNION
SELECT stop_id, line, station, 'dangling_neighbour', name
FROM (SELECT *, unnest([prev_names[1], next_names[1]]) AS name FROM line_stops)
WHERE name != 'None' AND name NOT IN (SELECT station FROM line_stops)
"""

GRAPH_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS graph, (SELECT count(*) FROM ({nodes})) AS nodes, count(*) AS edges,
        (SELECT count(*) FROM ({STATION_LINES}) WHERE is_transfer) AS transfer_stations,
        avg(seconds) AS mean_edge_s
    FROM ({edges})"""
    for name, nodes, edges in (
        ("station", STATION_LINES, STATION_EDGES),
        ("line", _NODES, LINE_EDGES),
    )
)

CURRENT_DELAYS = """
SELECT * FROM edge_delays
QUALIFY row_number() OVER (PARTITION BY from_station, to_station, line, time_category ORDER BY delay_id DESC) = 1
"""

DELAYED_RIDES = f"""
SELECT from_station, to_station, line, time_category, seconds AS base_time, greatest(delay_s, 0) AS delay_s
FROM (SELECT *, unnest(['rush_hour', 'normal', 'late_night', 'weekend']) AS time_category FROM ({_RIDE_EDGES}))
LEFT JOIN ({CURRENT_DELAYS}) USING (from_station, to_station, line, time_category)
"""

PLANNED_HEADWAY = (
    "coalesce(nullif(greatest(try_cast(floor(headway_min * 60) AS INT), 0), 0), 300)"
)

CONNECTION_RISKS = f"""
SELECT from_station, to_station, ride.line, onward.line AS next_line, ride.time_category, delay_s,
    {PLANNED_HEADWAY} AS headway_s, least(greatest((delay_s - 60) / headway_s, 0), 1) AS miss_probability,
    floor(miss_probability * headway_s)::INT AS expected_wait_s
FROM ({DELAYED_RIDES}) ride
JOIN ({_NODES}) onward ON onward.station = to_station AND onward.line != ride.line
LEFT JOIN line_headways plan ON plan.line = onward.line AND plan.time_category = ride.time_category
"""

ORIGIN_HEADWAYS = f"""
SELECT request_id, line, time_category, {PLANNED_HEADWAY} AS headway_s
FROM (SELECT *, {time_category("departure_at")} AS time_category FROM route_requests)
JOIN ({_NODES}) ON station = origin LEFT JOIN line_headways USING (line, time_category)
"""
