"""Entry point for timetable-based routing. Selects a search strategy for each network based on its size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.nodes import node_id
from metrolag.functions.numeric import floor_div
from metrolag.functions.times import SECOND, from_micros, to_micros
from metrolag.operators.joins import lookup_join
from metrolag.operators.network import stations_with_lines
from metrolag.operators.timetables import ServiceCalendar, with_default_schedules
from metrolag.routing import timetable_rounds, timetable_shards
from metrolag.routing.networks import with_search_area
from metrolag.routing.stretches import build_stretch_calls
from metrolag.settings import MAX_NETWORK_SIZE, SEARCH_SHARD_WORK
from metrolag.workspace import Scratch, materialize

# Fallback headway for platforms that have no timetable for a day type.
DEFAULT_HEADWAY_MIN = 10

# Approximate memory and compute cost of one call and its timetable, measured in nodes or edges.
_CALL_SIZE = 8


def _filter_valid_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep requests whose endpoints exist and are on the requested lines, if any. Add ``time`` and origin attributes."""
    for station_col, line_col in (
        ("destination", "end_line"),
        ("origin", "start_line"),
    ):
        matched = lookup_join(
            requests.drop("lines", "walk"),
            stations.withColumnRenamed("station", station_col),
            [station_col],
            "inner",
        )
        requests = matched.filter(
            f"{line_col} IS NULL OR array_contains(lines, {line_col})"
        )
    return requests.withColumn("time", to_micros("departure_at"))


def _dispatch_search(
    requests: DataFrame,
    calls: DataFrame,
    schedules: DataFrame,
    calendar: ServiceCalendar,
) -> DataFrame:
    """Dispatch each ``network`` to the sharded in-memory search if it is small, otherwise to the join-based search."""
    workload = requests.selectExpr("network", "1 AS asked", "0 AS size").union(
        calls.selectExpr("network", "0", "1")
    )
    network_size = F.sum("size") * _CALL_SIZE
    spark = requests.sparkSession
    num_shards = (
        F.floor(network_size / SEARCH_SHARD_WORK.get(spark) * F.sum("asked")) + 1
    )
    is_small = network_size <= MAX_NETWORK_SIZE.get(spark)
    networks = materialize(
        workload.groupBy("network").agg(
            num_shards.alias("shards"), is_small.alias("is_small")
        )
    )

    def build_search_args(selected_networks: DataFrame) -> tuple:
        network_requests, network_calls = (
            lookup_join(df, selected_networks, ["network"], "inner")
            for df in (requests, calls)
        )
        return network_requests, network_calls, schedules, calendar

    small_arrivals = timetable_shards.arrivals(
        *build_search_args(networks.filter("is_small"))
    )
    large_networks = networks.filter("NOT is_small")
    return (
        small_arrivals
        if large_networks.isEmpty()
        else small_arrivals.union(
            timetable_rounds.search_arrivals(*build_search_args(large_networks))
        )
    )


def _collect_path_nodes(arrivals: DataFrame, calls: DataFrame) -> DataFrame:
    """Expand each arrival's legs into ordered ``nodes`` with walk times, and sum the in-vehicle time as ``riding``."""
    legs = arrivals.select(
        "request_id", F.posexplode("legs").alias("number", "leg")
    ).select("*", "leg.stretch")
    visited_calls = lookup_join(legs, calls, ["stretch"], "inner").filter(
        "call BETWEEN leg.call AND leg.stop"
    )
    step = F.struct("number", "call", F.struct("station", "line", "walk").alias("node"))
    return visited_calls.groupBy("request_id").agg(
        F.sort_array(F.collect_list(step))["node"].alias("nodes"),
        F.expr("sum(if(call = leg.stop, leg.stop - leg.call, 0)) AS riding"),
    )


def _assemble_paths(routes: DataFrame) -> DataFrame:
    """Add the origin and destination nodes, drop consecutive duplicates at leg boundaries, and compute path metrics."""
    origin_node = "struct(origin AS station, coalesce(start_line, nodes[0].line, end_line, lines[0]) AS line, walk)"
    last_node = "element_at(nodes, -1)"
    destination_node = f"struct(destination AS station, coalesce(end_line, {last_node}.line) AS line, {last_node}.walk AS walk)"
    with_origin = routes.withColumn(
        "nodes", F.expr(f"concat(array({origin_node}), coalesce(nodes, array()))")
    )
    with_endpoints = with_origin.withColumn(
        "nodes", F.expr(f"concat(nodes, array({destination_node}))")
    )
    path = F.expr("filter(nodes, (node, at) -> NOT node <=> get(nodes, at - 1))")
    walk_times = F.expr(
        "filter(nodes, (node, at) -> node.line != get(nodes, at - 1).line).walk"
    )
    moving_time = F.aggregate(
        walk_times,
        F.coalesce("riding", F.lit(0)),
        lambda acc, walk_time: acc + walk_time,
    )
    total_time = F.col("arrives") - F.col("time")
    return with_endpoints.select(
        "request_id",
        F.transform(path, lambda node: node_id(node["station"], node["line"])).alias(
            "path"
        ),
        from_micros("arrives").alias("arrives_at"),
        floor_div(total_time, SECOND).alias("total_time"),
        floor_div(total_time - moving_time, SECOND).alias("wait_time"),
        F.size(walk_times).alias("transfer_count"),
    )


def find_earliest_arrivals(
    requests: DataFrame,
    stops: DataFrame,
    schedules: DataFrame,
    calendar: ServiceCalendar,
    default_headway_min: int = DEFAULT_HEADWAY_MIN,
) -> DataFrame:
    """Return one row per request with its earliest-arrival ``path``, accounting for the wait at each boarding.

    Riders continuing in the same direction stay aboard. Backtracking through a station is allowed, and can be faster
    when timetables are inconsistent. Requests without a route have ``reachable`` false, an empty path and null metrics.
    """
    with Scratch() as scratch:
        walk_expr = f"bigint(transfer_s) * {SECOND} AS walk"
        stations = scratch.store(
            stations_with_lines(stops).selectExpr("station", "lines", walk_expr)
        )
        networks = scratch.store(
            with_search_area(stops.select("line").distinct(), stops)
        )
        calls = lookup_join(
            build_stretch_calls(stops), stations.drop("lines"), ["station"]
        )
        calls = scratch.store(lookup_join(calls, networks, ["line"]))
        valid_requests = _filter_valid_requests(requests, stations).withColumn(
            "line", F.get("lines", 0)
        )
        valid_requests = scratch.store(lookup_join(valid_requests, networks, ["line"]))
        all_schedules = with_default_schedules(calls, schedules, default_headway_min)
        arrivals = scratch.store(
            _dispatch_search(valid_requests, calls, all_schedules, calendar)
        )
        routes = valid_requests.join(arrivals, "request_id").join(
            _collect_path_nodes(arrivals, calls), "request_id", "left"
        )
        paths = _assemble_paths(routes)
        results = requests.select("request_id").join(
            materialize(paths), "request_id", "left"
        )
    path_exprs = ("path IS NOT NULL AS reachable", "coalesce(path, array()) AS path")
    return results.selectExpr("request_id", *path_exprs, *paths.columns[2:])
