"""Jobs that compute the transit network's graphs, headways and edge delays."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.functions.times import time_category
from metrolag.operators import edge_delays, headways, network
from metrolag.operators.joins import lookup_join
from metrolag.routing.networks import with_network
from metrolag.sources import graph_files
from metrolag.sources.csv_files import export_csv, save_csv
from metrolag.sources.planner import parse_departure_minutes, parse_departures
from metrolag.sources.tables import read_table
from metrolag.workspace import new_folder, checkpoint_dataframe

log = logging.getLogger(__name__)


def _read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_stops")


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines serving each station, with the walking time at transfer stations."""
    return network.stations_with_lines(_read_stops(spark, data_dir))


def line_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line's stops in order."""
    return network.lines_with_stations(_read_stops(spark, data_dir))


def top_transfer_stations(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top ``count`` transfer stations by line count and by walking time."""
    return network.rank_transfer_stations(station_lines(spark, data_dir), count)


def build_line_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    default_walk_s: int = network.DEFAULT_WALK_S,
) -> DataFrame:
    """Save the routing graph of (station, line) nodes, log its size and return its edges.

    Transfer time defaults to ``default_walk_s`` at stations with no measured walking time.
    """
    output_dir = output_dir or new_folder(spark, "line-graph")
    stops_df = _read_stops(spark, data_dir)
    graph_files.save_network(stops_df, output_dir, default_walk_s)
    graph_files.write_networks(
        with_network(stops_df.select("line").distinct(), stops_df), output_dir
    )
    saved_network = graph_files.load_network(spark, output_dir)
    size = network.compute_graph_size(
        saved_network.graph, saved_network.stations
    ).first()
    log.info(
        "Saved %d nodes, %d edges and %d transfer stations",
        size.nodes,
        size.edges,
        size.transfer_stations,
    )
    return saved_network.graph.edges


def build_station_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the station-level graph, which has no transfer cost, and return its edges."""
    output_dir = output_dir or new_folder(spark, "station-graph")
    stops_df = _read_stops(spark, data_dir)
    graph = network.create_station_graph(stops_df)
    graph_files.write_adjacency(graph, output_dir)
    graph_files.write_stations(network.stations_with_lines(stops_df), output_dir)
    graph_files.write_stop_order(network.lines_with_stations(stops_df), output_dir)
    return graph.rides().withColumnRenamed("base_time", "seconds")


def build_catalog_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a station graph from the catalog's neighbour references, flagging those to unknown stations.

    Writes the list of lines and stations to ``stations`` and the unknown names to ``dangling``.
    """
    output_dir = output_dir or new_folder(spark, "catalog")
    stops_df = _read_stops(spark, data_dir)
    save_csv(stops_df.select("line", "station").write, f"{output_dir}/stations")
    dangling_df = export_csv(
        network.find_dangling_names(stops_df), f"{output_dir}/dangling"
    )
    return network.flag_dangling(network.create_catalog_graph(stops_df), dangling_df)


def audit_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog inconsistencies: incorrect transfer flags, reused station codes and unknown neighbours."""
    return network.find_catalog_inconsistencies(_read_stops(spark, data_dir))


def reload_graph_json(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Load a saved graph, parse stations and lines from its node IDs and compute node degrees.

    If ``graph_dir`` is not provided, the graph is built and saved first.
    """
    graph_dir = graph_dir or graph_files.save_network(
        _read_stops(spark, data_dir), new_folder(spark, "line-graph")
    )
    return network.compute_node_degrees(
        graph_files.load_network(spark, graph_dir).graph
    )


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and mean edge time of the station graph and the line graph."""
    stops_df = _read_stops(spark, data_dir)

    def summarise_graph(name: str, graph: network.Graph) -> DataFrame:
        return network.compute_graph_size(
            graph, network.stations_with_lines(stops_df)
        ).select(F.lit(name).alias("graph"), "*")

    return summarise_graph("station", network.create_station_graph(stops_df)).union(
        summarise_graph("line", network.create_line_graph(stops_df))
    )


def attach_edge_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride edge to its latest expected delay in each time category."""
    rides_df = edge_delays.in_each_category(
        network.create_line_graph(_read_stops(spark, data_dir)).rides()
    )
    ride_delays_df = edge_delays.with_issued_delay(
        rides_df, read_table(spark, data_dir, "edge_delays")
    )
    return ride_delays_df.select(
        *edge_delays.RIDE, "time_category", "base_time", "delay_s"
    )


def transfer_risk(
    spark: SparkSession, data_dir: str, by_station: bool = False
) -> DataFrame:
    """Estimate the miss probability and expected extra wait for each connection.

    Uses the planned headway of the connecting line. With ``by_station``, uses the headway from the
    transfer station's timetable where available.
    """
    planned_df = read_table(spark, data_dir, "line_headways")
    measured_df = (
        headways.compute_category_headways(station_headways(spark, data_dir))
        if by_station
        else None
    )
    rides_df = attach_edge_delays(spark, data_dir)
    stations_df = station_lines(spark, data_dir)
    return edge_delays.connection_risks(rides_df, stations_df, planned_df, measured_df)


def first_last_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train count and the first and last departures for each captured timetable."""
    return headways.get_first_and_last_departures(
        parse_departures(read_table(spark, data_dir, "planner_calls"))
    )


def hourly_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean headway per hour for each current timetable."""
    return headways.compute_timetable_headways(
        parse_departure_minutes(read_table(spark, data_dir, "planner_calls"))
    )


def collect_period_headways(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute headways per transfer station, line and period of day, and save them to a graph directory."""
    period_headways_df = checkpoint_dataframe(
        headways.compute_period_headways(
            station_lines(spark, data_dir), hourly_headways(spark, data_dir)
        )
    )
    graph_files.write_period_headways(
        period_headways_df, output_dir or new_folder(spark, "headways")
    )
    return period_headways_df


def station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the timetable headway per station, line and hour, falling back to the period, then line headway."""
    calls_df, planned_df = (
        read_table(spark, data_dir, name) for name in ("planner_calls", "line_headways")
    )
    headway_lookup = headways.KnownHeadways.from_timetables(
        parse_departure_minutes(calls_df), station_lines(spark, data_dir), planned_df
    )
    return headway_lookup.attach(
        headways.expand_day_type_hours(_read_stops(spark, data_dir))
    )


def request_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each route request with its time category and the planned headway of every line at its origin."""
    requests_df = read_table(spark, data_dir, "route_requests")
    categorised_df = requests_df.withColumn(
        "time_category", time_category(F.col("departure_at"))
    )
    origin_lines_df = (
        _read_stops(spark, data_dir).selectExpr("station AS origin", "line").distinct()
    )
    request_lines_df = lookup_join(
        categorised_df, origin_lines_df, ["origin"], "inner"
    ).select("request_id", "line", "time_category")
    return headways.with_line_headway(
        request_lines_df, read_table(spark, data_dir, "line_headways")
    )
