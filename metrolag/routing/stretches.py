"""Network representation for timetable-based routing.

Lines are split into *stretches*: contiguous sections of track in one direction. Direction ``up`` follows the order in
which the stops are listed. Each stop on a stretch is a *call*, identified by its cumulative run time in microseconds
from an arbitrary origin, so the travel time between two calls is their difference. A route is a list of *legs*, each
running along one stretch from a boarding ``call`` to an exit ``stop``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.times import SECOND
from metrolag.operators.network import build_stop_links
from metrolag.operators.ordering import Series, with_running_totals
from metrolag.workspace import materialize

LEGS_TYPE = "array<struct<stretch: bigint, call: bigint, stop: bigint>>"

# Maximum links per stretch. Longer sections are split, and riders stay aboard across the boundaries.
_MAX_LINKS = 64


def build_stretch_calls(stops: DataFrame) -> DataFrame:
    """Return one row per ``stretch`` and ``call``, with its platform.

    Links between the same two stops are deduplicated, keeping the last one. Stretch IDs are never 0.
    """
    station_pair = (F.least("before", "station"), F.greatest("before", "station"))
    last_link = F.max(F.struct("stop_id", "before", "station", "seconds")).alias("link")
    links = materialize(
        build_stop_links(stops)
        .groupBy("line", *station_pair)
        .agg(last_link)
        .select("line", "link.*")
    )
    lagged_links = (
        Series(("line",), ("stop_id",))
        .sized_for(links)
        .with_lags(links, "station", ["reached"])
    )
    increments = {
        "run": F.expr("int(NOT before <=> reached)"),
        "number": F.lit(1),
        "elapsed": F.col("seconds"),
    }
    endpoints = with_running_totals(
        lagged_links, ["line", "stop_id"], increments
    ).selectExpr(
        "line",
        f"run + number div {_MAX_LINKS} AS stretch",
        "stack(2, before, elapsed - seconds, station, elapsed) AS (station, at)",
    )
    directions_expr = (
        f"stack(2, 'up', stretch, at * {SECOND}, 'down', -stretch, -at * {SECOND})"
    )
    return endpoints.distinct().selectExpr(
        "station", "line", f"{directions_expr} AS (direction, stretch, call)"
    )
