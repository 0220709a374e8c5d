"""Travel time and cost estimates for rider-specified routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import DOWN_DIRECTIONS, SEGMENT_KEYS, UP_DIRECTIONS
from metrolag.functions.delays import (
    expected_wait,
    miss_probability,
    risk_level,
    route_cost,
)
from metrolag.functions.numeric import nan_to_null
from metrolag.functions.times import day_of_week, is_weekend, time_category
from metrolag.operators.edge_delays import in_each_category, with_issued_delay
from metrolag.operators.headways import KnownHeadways, with_line_headway
from metrolag.operators.joins import lookup_join
from metrolag.operators.matrices import get_first_listings
from metrolag.operators.network import DEFAULT_WALK_S, get_walking_times

# Dwell time at each station, in seconds.
DWELL_S = 30

# Departure board message formats: "arrived", or a number of minutes.
_ARRIVED = "도착"
_MINUTES_PATTERN = r"\A *([0-9]{1,4})분 *\z"


def explode_hops(trips: DataFrame) -> DataFrame:
    """Explode each ``route`` into one row per pair of consecutive stops, with a one-based ``hop`` index."""
    hops = trips.filter("size(route) > 1").withColumn(
        "hop", F.expr("explode(sequence(1, size(route) - 1))")
    )
    endpoint_exprs = ("route[hop - 1] AS prev_station", "route[hop] AS station")
    return hops.selectExpr("trip_id", "hop", *endpoint_exprs, "requested_at")


def estimate_hop_times(trips: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Estimate each hop's duration from its segment's earliest forecast for the request's hour of day."""
    earliest_forecast = F.min(F.struct("forecast_at", "forecast_id", "yhat")).alias(
        "earliest"
    )
    hourly_forecasts = forecasts.groupBy(
        *SEGMENT_KEYS, F.hour("forecast_at").alias("hour")
    ).agg(earliest_forecast)
    hop_forecasts = lookup_join(
        explode_hops(trips).withColumn("hour", F.hour("requested_at")),
        hourly_forecasts,
        [*SEGMENT_KEYS, "hour"],
    )
    return hop_forecasts.withColumns(
        {
            "forecast_at": F.col("earliest.forecast_at"),
            "hop_seconds": nan_to_null("earliest.yhat") + DWELL_S,
        }
    )


def estimate_arrivals(departures: DataFrame, hop_times: DataFrame) -> DataFrame:
    """Estimate each trip's ride duration and arrival time. Both are null unless every hop has an estimate."""
    ride_totals = hop_times.groupBy("trip_id").agg(
        F.expr("int(count(*)) AS hops"),
        F.expr("int(count(hop_seconds)) AS timed_hops"),
        F.expr(
            "if(count(hop_seconds) = count(*), sum(hop_seconds), NULL) AS ride_seconds"
        ),
    )
    trips = (
        departures.select("trip_id", "departs_at")
        .join(ride_totals, "trip_id", "left")
        .fillna(0, ["hops", "timed_hops"])
    )
    # Round before taking the ceiling so floating-point error in the sum cannot add a second.
    return trips.withColumn(
        "arrives_at",
        F.timestamp_add("SECOND", F.ceil(F.round("ride_seconds", 6)), "departs_at"),
    )


def departures_from_boards(trips: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each trip's first line and direction, the matching board message and the departure time parsed from it."""
    first_hop = trips.withColumns(
        {"prev_station": F.get("route", 0), "station": F.get("route", 1)}
    )
    direction = F.col("direction")
    message = F.col("message")
    board_message = F.when(direction.isin(*UP_DIRECTIONS), F.col("board_up"))
    board_message = board_message.when(
        direction.isin(*DOWN_DIRECTIONS), F.col("board_down")
    )
    wait_minutes = F.regexp_extract(message, _MINUTES_PATTERN, 1).try_cast("int")
    departs_at = F.timestamp_add(
        "MINUTE",
        F.when(message.contains(_ARRIVED), 0).otherwise(wait_minutes),
        "requested_at",
    )
    departures = lookup_join(
        first_hop, get_first_listings(segments), SEGMENT_KEYS
    ).withColumn("message", board_message)
    return departures.select(
        "trip_id", "line", "direction", "message", departs_at.alias("departs_at")
    )


# Each hop produces a ride step, preceded by a transfer step if the previous hop was on a different line.
_STEPS_SQL = """
    flatten(transform(legs, (leg, index) -> array_compact(array(
        if(leg.line != get(legs, index - 1).line,
           struct(leg.walk_s AS seconds, 0 AS delay_s, true AS is_transfer, leg.headway_s AS headway_s), NULL),
        struct(leg.scheduled_s AS seconds, leg.delay_s AS delay_s, false AS is_transfer, NULL AS headway_s)
    ))))
"""


def compute_hop_costs(
    trips: DataFrame,
    segments: DataFrame,
    stops: DataFrame,
    issued_delays: DataFrame,
    planned_headways: DataFrame | None,
) -> DataFrame:
    """Return each hop with its ``line`` (null for unknown segments), scheduled time, delay, walking time and line headway."""
    endpoint_renames = {"prev_station": "from_station", "station": "to_station"}
    walking_times = get_walking_times(stops).withColumnRenamed(
        "station", "from_station"
    )
    edges = lookup_join(
        get_first_listings(segments).withColumnsRenamed(endpoint_renames),
        walking_times,
        ["from_station"],
    )
    edge_costs = with_line_headway(
        with_issued_delay(in_each_category(edges), issued_delays), planned_headways
    )
    hops = (
        explode_hops(trips)
        .withColumnsRenamed(endpoint_renames)
        .withColumn("time_category", time_category(F.col("requested_at")))
    )
    return lookup_join(
        hops,
        edge_costs.fillna(DEFAULT_WALK_S, "walk_s"),
        [*endpoint_renames.values(), "time_category"],
    )


def compute_trip_costs(trips: DataFrame, hop_costs: DataFrame) -> DataFrame:
    """Aggregate ``compute_hop_costs`` output per trip, including missed transfers. ``known`` means every hop has a line."""
    # Each collected list is bounded by the route of a single row in the request table.
    leg = F.struct("hop", "line", "scheduled_s", "delay_s", "walk_s", "headway_s")
    routes = hop_costs.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(leg)).alias("legs"),
        F.bool_and(F.col("line").isNotNull()).alias("known"),
    )
    route_costs = routes.filter("known").select(
        "trip_id", "known", route_cost(F.expr(_STEPS_SQL)).alias("price")
    )
    trip_costs = (
        trips.select("trip_id")
        .join(route_costs, "trip_id", "left")
        .fillna(False, "known")
    )
    level = risk_level(F.col("price.transfer_failure_risk"), F.col("price.total_delay"))
    return trip_costs.select("trip_id", "known", "price.*", level.alias("risk_level"))


def score_connections(hop_costs: DataFrame, headways: KnownHeadways) -> DataFrame:
    """Compute each transfer's miss probability from ``compute_hop_costs`` output, for trips where every hop has a line.

    The probability depends on the delay accumulated since the previous transfer and the headway at the transfer station.
    """
    trip_window = Window.partitionBy("trip_id")
    hop_window = trip_window.orderBy("hop")
    window_cols = {
        "known": F.bool_and(F.isnotnull("line")).over(trip_window),
        "from_line": F.lag("line").over(hop_window),
        "delay_so_far": F.sum("delay_s").over(
            hop_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    requested_at = F.col("requested_at")
    transfers = (
        hop_costs.withColumns(window_cols)
        .filter("known AND line != from_line")
        .select(
            "trip_id",
            F.row_number().over(hop_window).alias("position"),
            F.col("from_station").alias("station"),
            "from_line",
            "line",
            (
                F.col("delay_so_far")
                - F.lag("delay_so_far", default=0).over(hop_window)
            ).alias("accumulated_delay"),
            is_weekend(day_of_week(requested_at)).alias("is_weekend"),
            F.hour(requested_at).alias("hour"),
        )
    )
    headway = F.col("headway_s")
    probability = miss_probability(F.col("accumulated_delay"), headway)
    risk_cols = {
        "miss_probability": probability,
        "expected_wait_s": expected_wait(probability, headway).cast("int"),
    }
    scored = headways.attach(transfers).withColumns(risk_cols)
    return scored.withColumnRenamed("line", "next_line").drop("is_weekend", "hour")
