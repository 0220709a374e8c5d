"""Distributed earliest-arrival search for networks of any size, using one round of joins per train boarded.

Based on RAPTOR (Delling, Pajor and Werneck, "Round-based public transit routing", 2012), but needs no list of trains.
A *boarding* is a search label for a request that boards at a call. Its ``base`` is the departure time minus the call
offset, so the arrival time at any later call on the stretch is the base plus that call's offset. A boarding is
dominated if another at the same or an earlier call has an equal or lower base. Dominated boardings are safe to prune
because a later departure never arrives earlier (the FIFO property).

Each round scans from every new boarding to the next retained one, and generates boardings for the other departures
from the stations in between. A request converges, and is removed from the state, in the first round that produces no
new boarding for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolag.functions.parsing import evaluate_once
from metrolag.operators.joins import lookup_join, repartition_for_compute
from metrolag.operators.timetables import (
    PLATFORM_KEY,
    ServiceCalendar,
    build_departure_boards,
    next_departure,
)
from metrolag.routing.frontier_search import UnfinishedSearch
from metrolag.routing.stretches import LEGS_TYPE
from metrolag.settings import MAX_SEARCH_HOPS
from metrolag.workspace import AppendOnlyTable, Relay, Scratch, materialize

_REQUEST_COLUMNS = ("request_id", "destination", "end_line")

# An arrival is encoded as a boarding with stretch 0 and call 0, so its base equals the arrival time.
_BOARDING_COLUMNS = (*_REQUEST_COLUMNS, "stretch", "call", "base", "legs")


def _initialise_riders(requests: DataFrame) -> DataFrame:
    """Create the initial rider state for each request: at the origin and not yet aboard a train."""
    initial_state_exprs = (
        "string(NULL) AS aboard",
        "0L AS on_stretch",
        "0L AS stop",
        f"cast(array() AS {LEGS_TYPE}) AS legs",
    )
    origin_exprs = ("origin AS station", "start_line AS on_line", "walk")
    return repartition_for_compute(requests, "request_id").selectExpr(
        *_REQUEST_COLUMNS, *origin_exprs, "time", *initial_state_exprs
    )


def _scan_stretches(boardings: DataFrame, calls: DataFrame) -> DataFrame:
    """Return a rider row for each ``stop`` for which a boarding is optimal and arrives before the ``deadline``."""
    stops = calls.selectExpr(
        "stretch",
        "call AS stop",
        "station",
        "line AS on_line",
        "direction AS aboard",
        "walk",
    )
    candidate_stops = lookup_join(
        repartition_for_compute(boardings, "request_id"), stops, ["stretch"], "inner"
    )
    return candidate_stops.filter(
        "stop > call AND (stop > until OR base + stop >= deadline) IS NOT TRUE"
    ).selectExpr(
        *_REQUEST_COLUMNS,
        "stretch AS on_stretch",
        *stops.columns[1:],
        "base + stop AS time",
        "array_append(legs, struct(stretch, call, stop)) AS legs",
    )


def _expand_riders(
    riders: DataFrame, outbound_calls: DataFrame, next_departure_time: Column
) -> DataFrame:
    """Generate candidate boardings from each rider's ``station`` and ``time``, plus arrivals at the destination.

    Transferring from ``on_line`` to another line adds the walk time. A rider continuing in the ``aboard`` direction
    does not wait. The current ``stop`` of the current stretch is excluded because the existing boarding covers it.
    """
    candidates = lookup_join(riders, outbound_calls, ["station"], "inner").filter(
        "NOT (on_stretch = stretch AND stop = call)"
    )
    with_ready_time = candidates.withColumn(
        "ready", F.expr("time + if(on_line != line, walk, 0)")
    )
    departure_time = F.when(
        F.expr("on_line = line AND aboard = direction"), F.col("ready")
    ).otherwise(next_departure_time)
    arrivals = riders.filter("station = destination").selectExpr(
        *_REQUEST_COLUMNS, "0L", "0L", "time + if(end_line != on_line, walk, 0)", "legs"
    )
    return (
        with_ready_time.withColumn(
            "base", evaluate_once(departure_time - F.col("call"))
        )
        .select(*_BOARDING_COLUMNS)
        .union(arrivals)
    )


def _merge_best_boardings(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge candidates into the state, prune dominated boardings, and set each request's ``is_open`` and ``deadline``."""
    merged = state.select(*_BOARDING_COLUMNS, F.lit(False).alias("is_new")).union(
        candidates.withColumn("is_new", F.lit(True))
    )
    request_window = Window.partitionBy("request_id")
    stretch_window = Window.partitionBy("request_id", "stretch").orderBy(
        "call", "base", "is_new", "legs"
    )
    is_dominated = F.min("base").over(
        stretch_window.rowsBetween(Window.unboundedPreceding, -1)
    ) <= F.col("base")
    non_dominated = (
        repartition_for_compute(merged, "request_id")
        .withColumn("beaten", is_dominated)
        .filter("beaten IS NOT TRUE")
        .drop("beaten")
    )
    bounds = {
        "until": F.lead("call").over(stretch_window),
        "deadline": F.expr("min(if(stretch = 0, base, NULL))").over(request_window),
    }
    within_deadline = non_dominated.withColumns(bounds).filter(
        "stretch = 0 OR deadline IS NULL OR base + call < deadline"
    )
    return within_deadline.withColumn(
        "is_open", F.expr("any(is_new AND stretch != 0)").over(request_window)
    )


def search_arrivals(
    requests: DataFrame,
    calls: DataFrame,
    schedules: DataFrame,
    calendar: ServiceCalendar,
) -> DataFrame:
    """Return each request's earliest arrival time (``arrives``) and its ``legs``. Unreachable requests are omitted."""
    max_hops = MAX_SEARCH_HOPS.get(requests.sparkSession)
    next_departure_time = next_departure(F.col("board"), F.col("ready"), calendar)
    non_terminal_calls = calls.withColumn(
        "end", F.max("call").over(Window.partitionBy("stretch"))
    ).filter("call < end")
    with Scratch() as scratch, Relay() as relay:
        outbound_calls = scratch.store(
            non_terminal_calls.select(*PLATFORM_KEY, "stretch", "call").join(
                build_departure_boards(schedules), [*PLATFORM_KEY]
            )
        )
        initial_boardings = _expand_riders(
            _initialise_riders(requests), outbound_calls, next_departure_time
        )
        results = AppendOnlyTable(scratch)
        state = _merge_best_boardings(initial_boardings.limit(0), initial_boardings)
        for _ in range(max_hops + 1):
            state = relay.hand_on(state)
            completed = state.filter("stretch = 0 AND NOT is_open")
            results.add(completed.selectExpr("request_id", "base AS arrives", "legs"))
            if (active := state.filter("is_open")).isEmpty():
                return materialize(results.rows())
            state = _merge_best_boardings(
                active,
                _expand_riders(
                    _scan_stretches(active.filter("is_new"), calls),
                    outbound_calls,
                    next_departure_time,
                ),
            )
    raise UnfinishedSearch(max_hops)
