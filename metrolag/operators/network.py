"""Graphs of the metro network, built from each line's list of stops."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.nodes import node_id, node_line, node_station
from metrolag.functions.parsing import run_seconds
from metrolag.operators.joins import lookup_join
from metrolag.operators.ordering import Series, rank_top_n

# Fallback walking time between lines at stations with no measurement.
DEFAULT_WALK_S = 180

_STATION_PAIR = ("from_station", "to_station")


@dataclass(frozen=True)
class Graph:
    """A directed graph in which every edge has a reverse edge.

    ``nodes`` has ``node``, ``station`` and ``line``. ``edges`` has ``from_node``, ``to_node``,
    ``from_station``, ``from_line``, ``to_station``, ``to_line``, ``seconds`` and ``is_transfer``. In a
    station-level graph, a node's line is any line that serves it, and an edge has the line it was listed on.
    ``networks`` optionally holds the precomputed ``network`` of each ``line``.
    """

    nodes: DataFrame
    edges: DataFrame
    networks: DataFrame | None = None

    def rides(self) -> DataFrame:
        """Return the non-transfer edges with their scheduled ``base_time``."""
        return self.edges.filter("NOT is_transfer").selectExpr(
            *_STATION_PAIR, "to_line AS line", "seconds AS base_time"
        )


def get_walking_times(stops: DataFrame) -> DataFrame:
    """Return the maximum walking time for each station that has a measurement."""
    return (
        stops.filter("walk_s > 0")
        .groupBy("station")
        .agg(F.max("walk_s").alias("walk_s"))
    )


def stations_with_lines(
    stops: DataFrame, default_walk_s: int = DEFAULT_WALK_S
) -> DataFrame:
    """Return each station's lines and, for transfer stations, the transfer time in seconds."""
    stations = stops.groupBy("station").agg(
        F.sort_array(F.collect_set("line")).alias("lines"),
        F.max("walk_s").alias("walk_s"),
    )
    return stations.selectExpr(
        "station",
        "lines",
        "size(lines) AS line_count",
        "size(lines) > 1 AS is_transfer",
        f"if(size(lines) > 1, if(walk_s > 0, walk_s, {default_walk_s}), NULL) AS transfer_s",
    )


def lines_with_stations(stops: DataFrame) -> DataFrame:
    """Return each line's stations in stop order."""
    ordered_stations = F.sort_array(F.collect_list(F.struct("stop_id", "station")))[
        "station"
    ]
    return (
        stops.groupBy("line")
        .agg(ordered_stations.alias("stations"))
        .withColumn("stop_count", F.size("stations"))
    )


def rank_transfer_stations(stations: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` transfer stations by line count and, separately, by transfer time."""

    def build_ranking(name: str, metric_col: str) -> DataFrame:
        ranked = rank_top_n(
            stations.filter("is_transfer"), [F.desc(metric_col), "station"], n
        )
        return ranked.select(
            F.lit(name).alias("ranking"), "rank", "station", "line_count", "transfer_s"
        )

    return build_ranking("lines", "line_count").union(
        build_ranking("walk", "transfer_s")
    )


def _make_bidirectional(
    links: DataFrame, src: str, dst: str, *extra_cols: str
) -> DataFrame:
    directions = ", ".join(
        f"struct({a} AS from_station, {b} AS to_station)"
        for a, b in ((src, dst), (dst, src))
    )
    return links.selectExpr(f"inline(array({directions}))", *extra_cols)


def build_stop_links(stops: DataFrame) -> DataFrame:
    """Link each stop to the previous station on its line (``before``), with the run time in ``seconds``."""
    line_series = Series(("line",), ("stop_id",)).sized_for(stops)
    run_times = stops.select(
        "line", "stop_id", "station", run_seconds(F.col("run_time")).alias("seconds")
    )
    return line_series.with_lags(run_times, "station", ["before"]).filter(
        "station != before AND seconds > 0"
    )


def _build_bidirectional_links(stops: DataFrame) -> DataFrame:
    return _make_bidirectional(
        build_stop_links(stops), "before", "station", "line", "stop_id", "seconds"
    )


def create_line_graph(stops: DataFrame, default_walk_s: int = DEFAULT_WALK_S) -> Graph:
    """Build a graph with one node per station and line, so that transfers are weighted edges."""
    latest_links = (
        _build_bidirectional_links(stops)
        .groupBy(*_STATION_PAIR, "line")
        .agg(F.max_by("seconds", "stop_id").alias("seconds"))
    )
    ride_edges = latest_links.selectExpr(
        "from_station",
        "line AS from_line",
        "to_station",
        "line AS to_line",
        "seconds",
        "false AS is_transfer",
    )
    # Add a transfer edge for every ordered pair of platforms within a station.
    transfer_stations = stations_with_lines(stops, default_walk_s).filter("is_transfer")
    platforms = transfer_stations.withColumn("from_line", F.explode("lines"))
    transfer_edges = platforms.selectExpr(
        "station AS from_station",
        "from_line",
        "station AS to_station",
        "explode(array_remove(lines, from_line)) AS to_line",
        "transfer_s AS seconds",
        "is_transfer",
    )
    edges = ride_edges.unionByName(transfer_edges).select(
        node_id("from_station", "from_line").alias("from_node"),
        node_id("to_station", "to_line").alias("to_node"),
        "*",
    )
    station_lines = stops.select("station", "line").distinct()
    return Graph(
        station_lines.select(node_id("station", "line").alias("node"), "*"), edges
    )


def line_graph_from_adjacency(adjacency: DataFrame) -> Graph:
    """Rebuild a line graph from each ``node`` id and its map of ``neighbours``."""
    nodes = adjacency.withColumns(
        {"station": node_station("node"), "line": node_line("node")}
    )
    edges = nodes.select(
        "*", F.explode("neighbours").alias("to_node", "seconds")
    ).select(
        F.col("node").alias("from_node"),
        "to_node",
        F.col("station").alias("from_station"),
        F.col("line").alias("from_line"),
        node_station("to_node").alias("to_station"),
        node_line("to_node").alias("to_line"),
        "seconds",
    )
    is_transfer = F.expr("from_station = to_station AND from_line != to_line")
    return Graph(nodes.drop("neighbours"), edges.withColumn("is_transfer", is_transfer))


def _create_station_level_graph(station_lines: DataFrame, links: DataFrame) -> Graph:
    nodes = (
        station_lines.groupBy("station")
        .agg(F.min("line").alias("line"))
        .selectExpr("station AS node", "*")
    )
    edges = links.selectExpr(
        "from_station AS from_node",
        "to_station AS to_node",
        "from_station",
        "line AS from_line",
        "to_station",
        "line AS to_line",
        "seconds",
        "false AS is_transfer",
    )
    return Graph(nodes, edges)


def create_station_graph(stops: DataFrame) -> Graph:
    """Build a station-level graph with no transfer cost. Shared track uses the time of the line that sorts last."""
    preferred_link = F.max(F.struct("line", "stop_id", "seconds")).alias("winner")
    return _create_station_level_graph(
        stops,
        _build_bidirectional_links(stops)
        .groupBy(*_STATION_PAIR)
        .agg(preferred_link)
        .select(*_STATION_PAIR, "winner.*"),
    )


def _get_catalog_neighbours(stops: DataFrame) -> DataFrame:
    """Return each stop's first previous and first next neighbour. The catalog uses ``'None'`` for no neighbour."""
    neighbours = stops.withColumn(
        "name", F.expr("explode(array(get(prev_names, 0), get(next_names, 0)))")
    )
    return neighbours.filter("name != 'None' AND name != station")


def create_catalog_graph(stops: DataFrame) -> Graph:
    """Build a unit-weight station graph from the catalog's neighbour references, including dangling ones."""
    neighbours = _get_catalog_neighbours(stops)
    links = (
        _make_bidirectional(neighbours, "station", "name", "line")
        .groupBy(*_STATION_PAIR)
        .agg(F.min("line").alias("line"))
    )
    station_lines = stops.select("station", "line").union(
        neighbours.select("name", "line")
    )
    return _create_station_level_graph(
        station_lines, links.withColumn("seconds", F.lit(1))
    )


def find_dangling_names(stops: DataFrame) -> DataFrame:
    """Find neighbour names that match no station in the catalog, with their reference count in ``mentions``."""
    mention_counts = (
        _get_catalog_neighbours(stops)
        .groupBy("name")
        .agg(F.count("*").alias("mentions"))
    )
    return mention_counts.join(
        stops.selectExpr("station AS name").distinct(), "name", "left_anti"
    )


def flag_dangling(graph: Graph, dangling_names: DataFrame) -> DataFrame:
    """Flag each edge of a station-level graph as ``dangling`` if either endpoint is in ``dangling_names``."""
    edges = graph.edges.select(*_STATION_PAIR)
    for key in _STATION_PAIR:
        edges = lookup_join(
            edges,
            dangling_names.selectExpr(f"name AS {key}", f"true AS {key}_unknown"),
            [key],
        )
    return edges.selectExpr(
        *_STATION_PAIR,
        "coalesce(from_station_unknown, to_station_unknown, false) AS dangling",
    )


def find_catalog_inconsistencies(stops: DataFrame) -> DataFrame:
    """Validate the catalog against the stop lists, returning one row per stop and inconsistency with a ``detail``."""
    by_code = stops.filter("station_code IS NOT NULL").groupBy("station_code")
    code_flags = by_code.agg(F.expr("min(station) != max(station) AS code_is_shared"))
    entries = lookup_join(
        lookup_join(stops, stations_with_lines(stops), ["station"]),
        code_flags,
        ["station_code"],
    )
    details = """map(
        'missed_transfer', if(is_transfer AND NOT transfer_flag <=> 'True', array_join(lines, ','), NULL),
        'false_transfer', if(NOT is_transfer AND transfer_flag = 'True', array_join(lines, ','), NULL),
        'reused_code', if(code_is_shared, station_code, NULL)
    )"""
    stop_cols = ("stop_id", "line", "station")
    findings = entries.selectExpr(
        *stop_cols, f"explode({details}) AS (finding, detail)"
    ).filter("detail IS NOT NULL")
    dangling = lookup_join(
        _get_catalog_neighbours(stops),
        find_dangling_names(stops),
        ["name"],
        "left_semi",
    )
    return findings.union(
        dangling.selectExpr(*stop_cols, "'dangling_neighbour'", "name").distinct()
    )


def compute_graph_size(graph: Graph, stations: DataFrame) -> DataFrame:
    """Return a single row with the node, directed edge and transfer station counts, and the mean edge time."""
    elements = graph.edges.selectExpr("'edge' AS kind", "seconds")
    for kind, df in (
        ("node", graph.nodes),
        ("transfer", stations.filter("is_transfer")),
    ):
        elements = elements.unionByName(
            df.select(F.lit(kind).alias("kind")), allowMissingColumns=True
        )
    return elements.selectExpr(
        "count_if(kind = 'node') AS nodes",
        "count_if(kind = 'edge') AS edges",
        "count_if(kind = 'transfer') AS transfer_stations",
        "avg(seconds) AS mean_edge_s",
    )


def compute_node_degrees(graph: Graph) -> DataFrame:
    """Count each node's outgoing ride and transfer edges, and sum the seconds of all its outgoing edges."""
    out_degrees = graph.edges.groupBy(F.col("from_node").alias("node")).agg(
        F.expr(
            "int(count_if(from_line = to_line AND from_station != to_station)) AS ride_edges"
        ),
        F.expr("int(count_if(is_transfer)) AS transfer_edges"),
        F.sum("seconds").alias("total_seconds"),
    )
    return graph.nodes.join(out_degrees, "node", "left").fillna(
        0, out_degrees.columns[1:]
    )
