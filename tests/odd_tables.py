"""Small input tables covering edge cases. All names, responses and corrupted text are synthetic."""

import datetime as dt
import json
import math
import unicodedata
from random import Random

from metrolag.domain import HOUR_COLUMNS, TIME_CATEGORIES
from metrolag.sources.tables import FEED_FIELDS

HUB = "가람"
BRACKETS = "나래(공원)"
UNDERSCORE = "다솜_B"
QUOTES = '라온, "역" +1%'
PADDED = " 가람 "
TWO_LINES = "마루\n터"
DECOMPOSED = unicodedata.normalize("NFD", "가람")
STATIONS = [
    HUB,
    BRACKETS,
    UNDERSCORE,
    QUOTES,
    PADDED,
    TWO_LINES,
    DECOMPOSED,
    "바다_2호선",
    "새벽",
    "아침",
    "Ａ",
    "🚇",
]
SEGMENTS = [
    (HUB, BRACKETS),
    (BRACKETS, HUB),
    (UNDERSCORE, HUB),
    (QUOTES, PADDED),
    (TWO_LINES, DECOMPOSED),
]
DIRECTIONS = ["상행", "하행", "내선", "외선", "", None]
RUN_TIMES = ["1:30", "02:05", "0:45", "3:00", "2:75"] * 4 + [
    "0:00",
    "2",
    "1:2:3",
    " 1:30",
    "1:30\n",
    "",
    None,
]
COUNTDOWNS = [
    "90",
    "120",
    "131",
    "300",
    "0",
    " 95",
    "+45 ",
    "-15",
    "87.5",
    "--",
    "",
    "2147483648",
    "9\n",
    "９",
    None,
]
INVALID_TIMESTAMPS = [
    "2024-02-30 08:00:00",
    "2024-06-10T08:00:00",
    "2024-06-10 24:00:00",
    "2024-6-10 08:00:00",
    "",
    None,
]

# The first date has a daylight saving transition in the test session's time zone.
DAYS = [
    dt.datetime(2024, 3, 10),
    *(dt.datetime(2024, 6, day) for day in (3, 6, 9, 10, 17)),
]


def _random_timestamp(rng: Random) -> dt.datetime:
    return rng.choice(DAYS) + dt.timedelta(
        hours=rng.choice([2, 5, 8, 9, 18, 23]), seconds=rng.randrange(3600)
    )


def _make_record(rng: Random, collected_at: dt.datetime) -> dict:
    station, prev_station = rng.choice(SEGMENTS)
    received_at = str(collected_at - dt.timedelta(days=rng.choice([0, 0, 0, 1])))
    return {
        "subway_id": rng.choice(["1001", "1001", "1002", "x", None]),
        "statn_nm": rng.choice([station] * 12 + ["", None]),
        "updn_line": rng.choice(["상행", "상행", "", None]),
        "barvl_dt": rng.choice(COUNTDOWNS),
        "btrain_no": rng.choice(["0042", "17", None]),
        "arvl_msg2": rng.choice(["곧 도착", 'a "b",\r\nc\\', " ", "", None]),
        "arvl_msg3": rng.choice([prev_station] * 12 + ["종점", " ", "  ", "", None]),
        "recptn_dt": rng.choice(
            [received_at] * 20 + [f"{received_at}.0"] + INVALID_TIMESTAMPS
        ),
    }


def _make_arrivals(rng: Random) -> list[dict]:
    rows = []
    for snapshot_id in range(80):
        collected_at = _random_timestamp(rng)
        for row_num in range(1, rng.choice([2, 5, 40])):
            metadata = {
                "snapshot_id": snapshot_id,
                "row_num": row_num,
                "collected_at": collected_at,
            }
            rows.append(metadata | _make_record(rng, collected_at))
    duplicate_snapshot_rows = [
        row | {"snapshot_id": row["snapshot_id"] + 1000}
        for row in rows
        if row["snapshot_id"] % 4 == 0
    ]
    return rows + duplicate_snapshot_rows + rows[::7] + [rows[3]] * 300


def _make_json_bodies(rng: Random) -> list[str | None]:
    def make_response(size: int) -> str:
        records = (_make_record(rng, _random_timestamp(rng)) for _ in range(size))
        arrivals = [
            {FEED_FIELDS[name]: value for name, value in record.items()}
            for record in records
        ]
        return json.dumps(
            {"realtimeArrivalList": arrivals + arrivals[:1]},
            indent=rng.choice([None, 2]),
        )

    sparse = '{"realtimeArrivalList": [{"subwayId": 1002, "statnNm": "가람", "barvlDt": 120}]}'
    malformed = [
        make_response(3)[:-1],
        make_response(3)[:-2],
        make_response(2) + " x",
        make_response(1) * 2,
        "[]",
        "7",
        "null",
        "{'a': 1}",
        "",
        None,
    ]
    return [
        *(make_response(size) for size in range(25)),
        sparse,
        "{}",
        '{"realtimeArrivalList": null}',
        *malformed,
    ]


_XML_ROWS = (
    "<row><rowNum>1</rowNum><statnNm> 가람 </statnNm><subwayList>1001,,1002</subwayList><barvlDt>x</barvlDt></row>"
    "<row><statnNm>a</statnNm><statnId>1001000001</statnId><statnNm>b</statnNm><subwayId>9999999999</subwayId></row>"
    '<row kind="x"><arvlMsg2>a &amp; <![CDATA[<b>]]>, "c"\n</arvlMsg2><arvlMsg3/><statnList></statnList></row><row/>'
)
_XML = f'<?xml version="1.0"?><!-- <a> --><feed><head><row><rowNum>9</rowNum></row></head>{_XML_ROWS}</feed>\n'
XML_BODIES = [
    _XML,
    "﻿" + _XML,
    "<feed/>",
    _XML[:-4],
    _XML + "x",
    _XML * 2,
    "<a><row>&bad;</row></a>",
    "",
    None,
]

_PAGE = """<html><body><div class="tip" title="lone"></div>
<div class="line1_map layer"><br><img src=x>
  <div class="pos1 tip" title="0001열차  가람 도착 새벽행&amp;급행" data-statntcd="0101"></div>
  <DIV data-statntcd=0102 title='0002열차  두 낱말 출발' class='tip'><span>x</span></DIV>
  <!-- <div class="tip" title="0003열차  숨은 도착 행"></div> -->
  <div class="tooltip"></div><div class="Tip"></div><span class="tip"></span></p>
  <div class="depot side"><div class="tip" title=""></div></div><div class="tip"/>
  <script>"<div class='tip'>"</script><div><div class="tip" data-statntcd="">
</div></body></html>"""
HTML_BODIES = [_PAGE, _PAGE[: _PAGE.index("0002")], "no markup", "", None]


def _make_polls(rng: Random) -> list[dict]:
    bodies_by_feed = {
        "arrival_json": _make_json_bodies(rng),
        "arrival_xml": XML_BODIES,
        "position_html": HTML_BODIES,
    }
    rows = [
        {
            "feed": feed,
            "polled_at": _random_timestamp(rng),
            "http_status": status,
            "body": body,
        }
        for feed, bodies in bodies_by_feed.items()
        for status, body in [
            *((200, text) for text in bodies),
            (500, bodies[0]),
            (None, bodies[0]),
        ]
    ]
    around_midnight = (
        DAYS[4] + dt.timedelta(minutes=minute)
        for minute in (-12, -6, -5, -1, 0, 4, 5, 21, 31)
    )
    rows += [
        {"feed": "arrival_json", "polled_at": timestamp, "error_count": 4}
        for timestamp in around_midnight
    ]
    for poll_id, row in enumerate(rows):
        row.setdefault("error_count", rng.choice([0, 3, 5, None]))
        row["latency_ms"] = rng.choice([12.5, 800.0, math.nan, None])
        row.update(
            poll_id=poll_id,
            collector=row["feed"][:9],
            records_seen=rng.choice([499, 500, 1, None]),
        )
    return rows + rows[::3]


def _make_timetable(rng: Random) -> dict:
    def make_hour_entry(hour: int) -> dict:
        tokens = [
            f"{rng.randrange(60):02}({rng.choice(STATIONS)})"
            for _ in range(rng.randrange(4))
        ]
        return {"Idx": rng.choice([hour, str(hour)]), "list": " ".join(tokens)}

    edge_case_entries = [
        {"list": "5(a) 123(b) 07() (c) 08(d"},
        {"Idx": 6},
        {"Idx": 11, "list": "30(a) 30(a)"},
    ]
    weekday = {
        "up": {
            "time": [*map(make_hour_entry, (7, 8, 10, 18, 21, 24)), *edge_case_entries]
        },
        "down": {"time": make_hour_entry(7)},
    }
    saturday = {"up": {"time": [make_hour_entry(9)]}, "down": None}
    return {
        "OrdList": weekday,
        "SatList": saturday,
        "SunList": {"up": {"time": make_hour_entry(8)}},
    }


def _make_planner_calls(rng: Random) -> list[dict]:
    ride = {
        "trafficType": 1,
        "lane": [{"name": "2호선"}, {"name": "x"}],
        "startName": HUB,
        "stationCount": 3,
    }
    legs = [
        {"trafficType": 3, "distance": 80, "sectionTime": 2},
        ride,
        {"trafficType": 2},
        {},
        ride | {"lane": {}},
    ]
    journey = {
        "info": {"totalTime": 31, "payment": None, "lastEndStation": QUOTES},
        "subPath": legs,
    }
    arrival_seconds = (60, "75", "-3", 1.5, "soon", 2**31, True, None)
    trains = [
        {"lineId": "2", "heading": PADDED, "direction": None, "arrivalSec": value}
        for value in arrival_seconds
    ]
    search_results = [
        {"stationName": PADDED, "stationID": 1, "laneName": "1호선"},
        {"stationName": HUB, "stationID": 2, "x": 127.5},
        {
            "stationName": HUB,
            "stationID": "3",
            "laneName": "12호선",
            "x": 127.25,
            "y": "37.5",
        },
    ]
    payloads_by_endpoint = {
        "journey": [
            {"path": [journey, {}]},
            {"path": journey | {"subPath": ride | {"lane": {"name": "9호선"}}}},
        ],
        "station_arrival": [
            {"arrival": trains},
            {"arrival": trains[0]},
            {"arrival": []},
        ],
        "station_search": [
            {"station": search_results},
            {"station": search_results[2]},
            {},
        ],
        "timetable": [_make_timetable(rng) for _ in range(3)],
    }
    rows = []
    for endpoint, payloads in payloads_by_endpoint.items():
        bodies = [
            json.dumps(response)
            for payload in payloads
            for response in (payload, {"result": payload})
        ]
        invalid_bodies = [
            json.dumps({"error": None, "result": payloads[0]}),
            bodies[1][:-1],
            bodies[0] + "]",
            "[1]",
            None,
        ]
        for body in [*bodies, json.dumps(payloads[0] | {"result": 5}), *invalid_bodies]:
            request_params = [
                (HUB, 1),
                (HUB, 2),
                (HUB, None),
                (rng.choice(STATIONS), rng.randrange(1, 5)),
            ]
            rows += [
                {"endpoint": endpoint, "station": name, "line": line, "body": body}
                for name, line in request_params
            ]
    return [
        row | {"call_id": call_id, "called_at": _random_timestamp(rng)}
        for call_id, row in enumerate(rows)
    ]


def _make_hour_matrix(rng: Random) -> list[dict]:
    rows = []
    for (station, prev_station), num_days in zip(SEGMENTS, (22, 9, 6, 2, 3)):
        for day in [*range(num_days), *rng.choices(range(num_days), k=num_days // 2)]:
            values = [math.nan, None, 0.0, *(rng.uniform(60, 200) for _ in range(9))]
            # Hour 13 is always null, as is every hour of the last segment.
            hourly_values = {
                name: rng.choice(values)
                for name in HOUR_COLUMNS
                if name != "h13" and num_days != 3
            }
            segment = {
                "station": station,
                "prev_station": prev_station,
                "line": rng.choice([1, 2, None]),
            }
            date = dt.date(2024, 4, 27) + dt.timedelta(days=day + 2 * (day > 4))
            rows.append(
                hourly_values
                | segment
                | {
                    "service_date": date,
                    "direction": rng.choice([None] * 3 + ["", "상행"]),
                }
            )
    rows.append(
        {
            "station": "🚇",
            "prev_station": "종점",
            "service_date": dt.date(2024, 6, 1),
            "h5": -1.0,
        }
    )
    rows.append(
        {
            "station": "Ａ",
            "prev_station": HUB,
            "service_date": dt.date(2024, 5, 31),
            "h5": 0.0,
            "h6": 0.0,
        }
    )
    return [
        row | {"matrix_id": matrix_id}
        for matrix_id, row in zip(rng.sample(range(999), len(rows)), rows)
    ]


def _make_line_stops(rng: Random) -> list[dict]:
    stations_by_line = {
        line: [HUB, *rng.choices(STATIONS, k=7)] for line in (1, 2, 3, 12)
    }
    stations_by_line |= {
        4: [*STATIONS[:4], HUB],
        7: ["섬1", "섬2", "섬3"],
        8: ["외톨이"],
    }
    stops = [
        (line, station)
        for line, stations in stations_by_line.items()
        for station in stations
    ]
    adjacent_names = [
        None,
        [],
        ["None"],
        [None, HUB],
        ["없는역"],
        *([station, HUB] for station in STATIONS[:5]),
    ]
    return [
        {
            "stop_id": stop_id * 3,
            "line": line,
            "station": station,
            "run_time": rng.choice(RUN_TIMES),
            "walk_s": rng.choice([None, None, None, -5, 0, 20, 45]),
            "station_code": rng.choice(
                [f"{stop_id:04}", f"{stop_id:04}", "0001", None]
            ),
            "transfer_flag": rng.choice(["True", "False", None]),
            "prev_names": rng.choice(adjacent_names),
            "next_names": rng.choice(adjacent_names),
        }
        for stop_id, (line, station) in enumerate(stops)
    ]


def _with_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables, with rows in random order."""
    rng = Random(7)
    stops = _make_line_stops(rng)
    edges = [(a["station"], b["station"], b["line"]) for a, b in zip(stops, stops[1:])]
    edges += [(b, a, line) for a, b, line in edges]
    segment_keys = [
        *edges,
        *((prev, station, 1) for station, prev in SEGMENTS * 2),
        ("종점", HUB, 1),
    ]
    route_endpoints = [*STATIONS, HUB, HUB, "섬1", "섬3", "외톨이", "없는역", "", None]
    line_constraints = [None] * 8 + [1, 2, 12, 99]
    routes = [
        [stop["station"] for stop in stops[start : start + rng.randrange(12)]]
        for start in range(len(stops))
    ]
    board_messages = [
        "3분",
        " 1440분 ",
        "곧 도착",
        "3분 후",
        "12345분",
        "3분\n",
        "",
        None,
    ]
    headway_minutes = [0.5, 2.5, 4.1, 9.0, 12.0, 0.01, 0.0, -1.0, 1e12, math.nan, None]
    segments = [
        {
            "prev_station": a,
            "station": b,
            "line": line,
            "run_time": rng.choice(RUN_TIMES),
        }
        | {"direction": rng.choice(DIRECTIONS)}
        for a, b, line in segment_keys
    ]
    delays = [
        {
            "from_station": a,
            "to_station": b,
            "line": line,
            "time_category": rng.choice(TIME_CATEGORIES),
        }
        | {"delay_s": rng.choice([None, -20, 0, 35, 115, 240, 700])}
        for a, b, line in edges * 6
    ]
    forecasts = [
        {
            "prev_station": a,
            "station": b,
            "forecast_at": _random_timestamp(rng).replace(minute=0, second=0),
        }
        | {"yhat": rng.choice([rng.uniform(60, 200), 90.0, math.nan, None])}
        for a, b, _ in edges * 8
    ]
    requests = [
        {
            "origin": rng.choice(route_endpoints),
            "destination": rng.choice(route_endpoints),
            "departure_at": _random_timestamp(rng),
        }
        | {
            "start_line": rng.choice(line_constraints),
            "end_line": rng.choice(line_constraints),
        }
        for _ in range(400)
    ]
    trips = [
        {"route": route, "requested_at": _random_timestamp(rng)}
        | {
            "board_up": rng.choice(board_messages),
            "board_down": rng.choice(board_messages),
        }
        for route in [*routes * 3, None, [HUB, None, BRACKETS], [HUB, "없는역"]]
    ]
    tables = {
        "arrivals": _make_arrivals(rng),
        "feed_polls": _make_polls(rng),
        "planner_calls": _make_planner_calls(rng),
        "hour_matrix": _make_hour_matrix(rng),
        "line_stops": stops,
        "track_segments": _with_sequential_ids("segment_id", segments),
        "line_headways": [
            {
                "line": line,
                "time_category": category,
                "headway_min": rng.choice(headway_minutes),
            }
            for line in (1, 2, 3, 12)
            for category in TIME_CATEGORIES
        ],
        "edge_delays": _with_sequential_ids("delay_id", delays),
        "segment_forecasts": _with_sequential_ids("forecast_id", forecasts),
        "route_requests": _with_sequential_ids("request_id", requests),
        "trip_requests": _with_sequential_ids("trip_id", trips),
        "holidays": [{"holiday_date": dt.date(2024, month, 6)} for month in (5, 6, 6)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
