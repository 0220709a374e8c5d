"""In-memory earliest-arrival search for small networks. Each task gets one network and a shard of its requests."""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metrolag.functions.times import MINUTE
from metrolag.operators.joins import repartition_for_compute
from metrolag.operators.timetables import (
    DAY_MINUTES,
    DAY_TYPES,
    PLATFORM_KEY,
    SCHEDULE_KEY,
    ServiceCalendar,
)
from metrolag.routing.stretches import LEGS_TYPE

_REQUEST_COLUMNS = ("origin", "start_line", "walk", "time", "destination", "end_line")

# Maximum number of (platform, day) entries in each task's departure cache.
_CACHED_DAYS = 50_000


def _search_shard(
    requests: pa.Table, network: pa.Table, calendar: ServiceCalendar
) -> list[dict]:
    """Run Dijkstra's algorithm over call departures. Calls are indexed by row, and a call's successor is the next row."""
    network = network.sort_by([("stretch", "ascending"), ("call", "ascending")])
    columns = (*PLATFORM_KEY, "stretch", "call", "walk")
    stations, lines, directions, stretches, calls, walk_times = (
        network[name].to_pylist() for name in columns
    )
    outbound_rows = defaultdict(list)
    for row in range(len(calls) - 1):
        if stretches[row] == stretches[row + 1]:
            outbound_rows[stations[row]].append(row)

    @cache
    def get_schedules(row: int) -> list[tuple[str, int, list[int]]]:
        entries = (schedule.values() for schedule in network["sheets"][row])
        return [
            (
                DAY_TYPES[type_index.as_py()],
                day_offset.as_py(),
                minutes.values.to_numpy().tolist(),
            )
            for type_index, day_offset, minutes in entries
        ]

    @lru_cache(_CACHED_DAYS)
    def get_active_schedules(row: int, day: int) -> list[list[int]]:
        return [
            minutes
            for day_type, day_offset, minutes in get_schedules(row)
            if calendar.type_of(day - day_offset) == day_type
        ]

    def find_next_departure(row: int, ready_time: int) -> int:
        day, minute = divmod(-(-ready_time // MINUTE), DAY_MINUTES)
        while not (
            departures := [
                minutes[bisect_left(minutes, minute)]
                for minutes in get_active_schedules(row, day)
                if minutes[-1] >= minute
            ]
        ):
            day, minute = day + 1, 0
        return (day * DAY_MINUTES + min(departures)) * MINUTE

    def find_route(
        station: str,
        line: int | None,
        walk_time: int,
        time: int,
        destination: str,
        end_line: int | None,
    ) -> tuple:
        queue = []
        earliest_departures = {}
        direction = None
        legs = ()
        best_route = (math.inf, ())
        while True:
            if station == destination:
                best_route = min(
                    best_route,
                    (
                        (
                            time
                            if None in (line, end_line) or line == end_line
                            else time + walk_time
                        ),
                        legs,
                    ),
                )
            for row in outbound_rows[station]:
                ready_time = time if line in (None, lines[row]) else time + walk_time
                if ready_time < (
                    best_departure := earliest_departures.get(row, math.inf)
                ):
                    departure_time = (
                        ready_time
                        if (line, direction) == (lines[row], directions[row])
                        else find_next_departure(row, ready_time)
                    )
                    if departure_time < best_departure:
                        earliest_departures[row] = departure_time
                        heapq.heappush(
                            queue,
                            (departure_time + calls[row + 1] - calls[row], row, legs),
                        )
            if not queue or queue[0][0] >= best_route[0]:
                return best_route
            time, row, legs = heapq.heappop(queue)
            station = stations[row + 1]
            line = lines[row]
            direction = directions[row]
            walk_time = walk_times[row + 1]
            if legs and legs[-1][::2] == (stretches[row], calls[row]):
                legs = (*legs[:-1], (*legs[-1][:2], calls[row + 1]))
            else:
                legs = (*legs, (stretches[row], calls[row], calls[row + 1]))

    results = zip(
        requests["request_id"].to_pylist(),
        map(find_route, *(requests[name].to_pylist() for name in _REQUEST_COLUMNS)),
    )
    return [
        {"request_id": request_id, "arrives": time, "legs": legs}
        for request_id, (time, legs) in results
        if time < math.inf
    ]


def arrivals(
    requests: DataFrame,
    calls: DataFrame,
    schedules: DataFrame,
    calendar: ServiceCalendar,
) -> DataFrame:
    """Return each request's earliest arrival time (``arrives``) and its ``legs``. Unreachable requests are omitted.

    Requests and calls must have ``network`` and ``shards`` (shard count) columns. The network is replicated to each shard.
    """
    schema = StructType.fromDDL(f"request_id bigint, arrives bigint, legs {LEGS_TYPE}")
    arrow_schema = to_arrow_schema(schema)

    def search_shard(shard_requests: pa.Table, network: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _search_shard(shard_requests, network, calendar), arrow_schema
        )

    platform_schedules = schedules.groupBy(*PLATFORM_KEY).agg(
        F.collect_list(F.struct(*SCHEDULE_KEY, "minutes")).alias("sheets")
    )
    sharded_requests = requests.withColumn(
        "shard", F.pmod(F.xxhash64("request_id"), "shards")
    )
    replicated_calls = calls.join(platform_schedules, [*PLATFORM_KEY]).withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    shard_key = ("network", "shard")
    left, right = (
        repartition_for_compute(df.toDF(*df.columns), *shard_key).groupBy(*shard_key)
        for df in (sharded_requests, replicated_calls)
    )
    return left.cogroup(right).applyInArrow(search_shard, schema)
