"""Parsers for captured external journey planner responses: timetables, journeys, arrivals and station searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.domain import LINE_SUFFIX
from metrolag.functions.json_text import (
    JSON_OBJECT_SCHEMA,
    parse_json_strict,
    parse_json_entries,
    parse_json_fields,
)
from metrolag.functions.parsing import evaluate_once, whole_number
from metrolag.operators.joins import repartition_for_compute

# Maps the planner's timetable keys to day types.
_DAY_TYPES = {"OrdList": "weekday", "SatList": "saturday", "SunList": "holiday"}

_TIMETABLE_KEY = ("call_id", "day_type", "direction", "station", "line")

# Matches one departure within an hour: the minute, then the destination in parentheses.
_DEPARTURE_PATTERN = r"([0-9]{1,2})\([^)]+\)"

# The planner's trafficType codes for the supported leg types.
_SUBWAY, _WALK = 1, 3

_JOURNEY_NUMERIC_FIELDS = {
    "total_time": "totalTime",
    "transfer_count": "subwayTransitCount",
    "total_walk": "totalWalk",
    "fare": "payment",
}
_JOURNEY_STATION_FIELDS = {
    "first_station": "firstStartStation",
    "last_station": "lastEndStation",
}
_LEG_FIELDS = (
    "trafficType",
    "lane",
    "startName",
    "endName",
    "stationCount",
    "sectionTime",
    "distance",
)


def _parse_responses(calls: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's calls with ``reply`` parsed as a map of key to JSON text, or null for failed calls."""
    endpoint_calls = calls.filter(F.col("endpoint") == endpoint)
    parsed_df = endpoint_calls.withColumn(
        "sent", evaluate_once(parse_json_strict(F.col("body"), JSON_OBJECT_SCHEMA))
    )
    result = F.col("sent")["result"]
    payload = F.when(
        result.startswith("{"), F.from_json(result, JSON_OBJECT_SCHEMA)
    ).otherwise(F.col("sent"))
    return parsed_df.withColumn(
        "reply", F.when(~F.map_contains_key("sent", "error"), payload)
    )


def _parse_int_or_zero(text: Column) -> Column:
    return F.coalesce(whole_number(text), F.lit(0))


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _parse_timetables(calls: DataFrame) -> DataFrame:
    """Return one row per call, ``day_type`` and ``direction``, with an ``hours`` array of (``Idx``, ``list``) structs."""
    # Repartition first: each response is small on disk but explodes into about a thousand departures.
    responses = _parse_responses(repartition_for_compute(calls, "call_id"), "timetable")
    day_types = ", ".join(f"'{key}', '{name}'" for key, name in _DAY_TYPES.items())
    days = responses.selectExpr(
        "*", f"explode(map({day_types})) AS (day_key, day_type)"
    )
    day_timetable = F.from_json(
        F.expr("reply[day_key]"), "up struct<time: string>, down struct<time: string>"
    )
    directions = days.withColumn("ways", day_timetable).selectExpr(
        "*",
        "explode(map('up', ways.up.time, 'down', ways.down.time)) AS (direction, time)",
    )
    return directions.select(
        *_TIMETABLE_KEY, parse_json_entries(F.col("time"), "Idx", "list").alias("hours")
    )


def parse_departure_minutes(calls: DataFrame) -> DataFrame:
    """Return one row per timetable and listed ``hour``, with an array of departure ``minutes``."""
    hours = _parse_timetables(calls).select(*_TIMETABLE_KEY, F.inline_outer("hours"))
    minutes = F.regexp_extract_all("list", F.lit(_DEPARTURE_PATTERN), 1).cast(
        "array<int>"
    )
    return hours.select(
        *_TIMETABLE_KEY,
        _parse_int_or_zero(F.col("Idx")).alias("hour"),
        minutes.alias("minutes"),
    )


def parse_departures(calls: DataFrame) -> DataFrame:
    """Return one row per timetable departure, numbered in source order from 1 to the timetable's ``trains`` count."""

    def extract_tokens(entry: Column) -> Column:
        tokens = F.coalesce(
            F.regexp_extract_all(entry["list"], F.lit(_DEPARTURE_PATTERN), 0), F.array()
        )
        return F.struct(
            _parse_int_or_zero(entry["Idx"]).alias("hour"), tokens.alias("tokens")
        )

    def build_departures(entry: Column) -> Column:
        return F.transform(
            entry["tokens"],
            lambda token: F.struct(entry["hour"].alias("hour"), token.alias("token")),
        )

    departures = F.flatten(
        F.transform(F.transform("hours", extract_tokens), build_departures)
    )
    return (
        _parse_timetables(calls)
        .select(*_TIMETABLE_KEY, evaluate_once(departures).alias("listed"))
        .withColumn("trains", F.size("listed"))
        .select(
            *_TIMETABLE_KEY, "trains", F.posexplode("listed").alias("index", "train")
        )
        .selectExpr(
            "call_id",
            "day_type",
            "direction",
            "index + 1 AS position",
            "station",
            "line",
            "train.hour",
            "int(substring_index(train.token, '(', 1)) AS minute",
            "substring_index(substring(train.token, instr(train.token, '(') + 1), ')', 1) AS destination",
            "trains",
        )
    )


def _parse_leg(part: Column) -> Column:
    is_subway = _parse_int_or_zero(part["trafficType"]) == _SUBWAY
    lane = F.get(parse_json_entries(part["lane"], "name"), 0)
    return F.struct(
        F.when(is_subway, "subway").otherwise("walk").alias("kind"),
        F.when(is_subway, _text(lane["name"])).alias("line_name"),
        F.when(is_subway, _text(part["startName"])).alias("start_station"),
        F.when(is_subway, _text(part["endName"])).alias("end_station"),
        F.when(is_subway, _parse_int_or_zero(part["stationCount"])).alias(
            "station_count"
        ),
        _parse_int_or_zero(part["sectionTime"]).alias("minutes"),
        F.when(~is_subway, _parse_int_or_zero(part["distance"])).alias("distance"),
    )


def parse_itineraries(calls: DataFrame) -> DataFrame:
    """Return one row per proposed journey, with its totals and its subway and walking legs."""
    journey_entries = parse_json_entries(F.col("reply")["path"], "info", "subPath")
    journeys = _parse_responses(calls, "journey").select(
        "call_id", F.posexplode(journey_entries).alias("index", "journey")
    )
    info = parse_json_fields(
        F.col("journey.info"),
        *_JOURNEY_NUMERIC_FIELDS.values(),
        *_JOURNEY_STATION_FIELDS.values(),
    )
    legs = parse_json_entries(F.col("journey.subPath"), *_LEG_FIELDS)
    supported_legs = F.filter(
        legs, lambda part: _parse_int_or_zero(part["trafficType"]).isin(_SUBWAY, _WALK)
    )
    return journeys.withColumn("info", info).select(
        "call_id",
        F.expr("index + 1 AS position"),
        *(
            _parse_int_or_zero(F.col(f"info.{key}")).alias(name)
            for name, key in _JOURNEY_NUMERIC_FIELDS.items()
        ),
        *(
            _text(F.col(f"info.{key}")).alias(name)
            for name, key in _JOURNEY_STATION_FIELDS.items()
        ),
        F.transform(supported_legs, _parse_leg).alias("legs"),
    )


def parse_approaching_trains(calls: DataFrame) -> DataFrame:
    """Return one row per train in the planner's arrival feed."""
    arrivals = parse_json_entries(
        F.col("reply")["arrival"],
        "lineId",
        "direction",
        "heading",
        "arrivalSec",
        "trainStatus",
    )
    trains = _parse_responses(calls, "station_arrival").select(
        "*", F.posexplode(arrivals).alias("index", "train")
    )
    return trains.select(
        "call_id",
        F.expr("index + 1 AS position"),
        "station",
        "called_at",
        _text(F.col("train.lineId")).alias("line_id"),
        _text(F.col("train.direction")).alias("direction"),
        _text(F.col("train.heading")).alias("destination"),
        _parse_int_or_zero(F.col("train.arrivalSec")).alias("arrival_s"),
        _text(F.col("train.trainStatus")).alias("train_status"),
    )


def parse_station_matches(calls: DataFrame) -> DataFrame:
    """Return the first hit of each station search that matches the exact name and, if specified, the line."""

    def matches_query(hit: Column) -> Column:
        matches_line = F.col("line").isNull() | hit["laneName"].contains(
            F.concat("line", F.lit(LINE_SUFFIX))
        )
        return (hit["stationName"] == F.col("station")) & matches_line

    hits = parse_json_entries(
        F.col("reply")["station"], "stationName", "stationID", "laneName", "x", "y"
    )
    searches = _parse_responses(calls, "station_search").withColumn(
        "hit", F.get(F.filter(hits, matches_query), 0)
    )
    return searches.select(
        "call_id",
        "station",
        "line",
        whole_number(F.col("hit.stationID"), "bigint").alias("station_id"),
        F.col("hit.laneName").alias("lane_name"),
        F.col("hit.x").try_cast("double").alias("x"),
        F.col("hit.y").try_cast("double").alias("y"),
    )
