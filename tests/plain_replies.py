"""Standard-library reference parsers for captured API responses, used to verify the Spark readers."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator

from metrolag.plans.network_sql import PLANNED_HEADWAY, STATION_LINES
from tests.support import run_sql, read_table_rows

PERIOD_HOURS = {"rush_morning": 7, "rush_evening": 18, "normal": 10, "late_night": 21}


def as_list(value: object) -> list:
    return [value] if isinstance(value, dict) else value or []


def parse_int(value: object, bits: int = 32) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", str(value)) and -(2 ** (bits - 1)) <= int(
        value
    ) < 2 ** (bits - 1):
        return int(value)
    return None


def read_planner_responses(data_dir: str, endpoint: str) -> Iterator[tuple[dict, dict]]:
    for call in read_table_rows(data_dir, "planner_calls"):
        if call["endpoint"] != endpoint:
            continue
        try:
            body = json.loads(call["body"] or "")
        except json.JSONDecodeError:
            body = None
        if not isinstance(body, dict) or "error" in body:
            yield call, {}
        else:
            yield call, body["result"] if isinstance(body.get("result"), dict) else body


def read_timetables(data_dir: str) -> Iterator[tuple[dict, list[tuple[int, int, str]]]]:
    """Yield each timetable's key fields and its departures as (hour, minute, destination) tuples."""
    for call, response in read_planner_responses(data_dir, "timetable"):
        for key, day_type in (
            ("OrdList", "weekday"),
            ("SatList", "saturday"),
            ("SunList", "holiday"),
        ):
            for direction in ("up", "down"):
                departures = [
                    (int(entry.get("Idx", 0)), int(minute), destination)
                    for entry in as_list(
                        (response.get(key, {}).get(direction) or {}).get("time")
                    )
                    for minute, destination in re.findall(
                        r"([0-9][0-9]?)\(([^)]+)\)", entry.get("list", "")
                    )
                ]
                if departures:
                    request_fields = {
                        name: call[name] for name in ("call_id", "station", "line")
                    }
                    yield request_fields | {
                        "day_type": day_type,
                        "direction": direction,
                    }, departures


def hourly_headways(data_dir: str) -> dict[tuple, tuple[int, int]]:
    """Return the train count and headway, keyed by station, line, day type, direction and hour."""
    timetables = [
        (timetable, departures)
        for timetable, departures in read_timetables(data_dir)
        if timetable["line"] is not None
    ]
    timetables.sort(key=lambda pair: pair[0]["call_id"])
    latest_call_ids = {
        (timetable["station"], timetable["line"]): timetable["call_id"]
        for timetable, _ in timetables
    }
    departure_minutes = defaultdict(list)
    for timetable, departures in timetables:
        node = timetable["station"], timetable["line"]
        for hour, minute, _ in (
            departures if timetable["call_id"] == latest_call_ids[node] else []
        ):
            departure_minutes[
                *node, timetable["day_type"], timetable["direction"], hour
            ].append(minute)
    return {
        key: (
            len(minutes),
            (
                int((max(minutes) - min(minutes)) / (len(minutes) - 1) * 60)
                if len(minutes) > 1
                else 300
            ),
        )
        for key, minutes in departure_minutes.items()
    }


def get_time_category(is_weekend: bool, hour: int) -> str:
    category_by_hour = dict.fromkeys((7, 8, 18, 19), "rush_hour") | dict.fromkeys(
        (22, 23, 0, 1, 2, 3, 4), "late_night"
    )
    return "weekend" if is_weekend else category_by_hour.get(hour, "normal")


def planned_headways(data_dir: str) -> dict[tuple, int]:
    rows = run_sql(
        data_dir,
        f"SELECT line, time_category, {PLANNED_HEADWAY} AS seconds FROM line_headways",
    )
    return defaultdict(
        lambda: 300,
        {(row["line"], row["time_category"]): row["seconds"] for row in rows},
    )


def station_headways(data_dir: str) -> dict[tuple, tuple[int, str]]:
    """Return the headway and its source, keyed by station, line, weekend flag and hour."""
    measured = {
        key: headway
        for key, (train_count, headway) in hourly_headways(data_dir).items()
        if train_count > 1
    }
    planned = planned_headways(data_dir)
    fallback_hours = dict(
        enumerate([21] * 6 + [10] + [7] * 3 + [10] * 8 + [18] * 3 + [21] * 3)
    )
    headways = {}
    for station in run_sql(data_dir, STATION_LINES):
        for node in ((station["station"], line) for line in station["lines"]):
            for is_weekend, hour in (
                (is_weekend, hour) for is_weekend in (False, True) for hour in range(24)
            ):
                candidates = {
                    "timetable": measured.get(
                        (*node, "holiday" if is_weekend else "weekday", "up", hour)
                    ),
                    "period": station["is_transfer"]
                    and measured.get((*node, "weekday", "up", fallback_hours[hour])),
                    "line": planned[node[1], get_time_category(is_weekend, hour)],
                }
                headways[*node, is_weekend, hour] = next(
                    (value, source) for source, value in candidates.items() if value
                )
    return headways
