"""Tests for journey planner responses and the headways derived from their timetables."""

from metrolag.plans import network
from metrolag.plans.network_sql import STATION_LINES
from tests import plain_replies as plain
from tests.support import assert_same_rows, get_final_plan


def _expected_leg(raw_leg: dict) -> dict:
    leg = dict.fromkeys(
        ("line_name", "start_station", "end_station", "station_count", "distance")
    )
    leg["minutes"] = raw_leg.get("sectionTime") or 0
    if raw_leg["trafficType"] == 3:
        return leg | {"kind": "walk", "distance": raw_leg.get("distance") or 0}
    return leg | {
        "kind": "subway",
        "line_name": [*plain.as_list(raw_leg.get("lane")), {}][0].get("name") or "",
        "start_station": raw_leg.get("startName") or "",
        "end_station": raw_leg.get("endName") or "",
        "station_count": raw_leg.get("stationCount") or 0,
    }


def test_first_and_last_train_follow_listed_order(spark, data_dir):
    def make_train_fields(
        prefix: str, hour: int, minute: int, destination: str
    ) -> dict:
        return {
            f"{prefix}_time": f"{hour:02}:{minute:02}",
            f"{prefix}_destination": destination,
        }

    expected = [
        timetable
        | {"trains": len(trains)}
        | make_train_fields("first", *trains[0])
        | make_train_fields("last", *trains[-1])
        for timetable, trains in plain.read_timetables(data_dir)
    ]
    assert_same_rows(network.first_last_train(spark, data_dir), expected)


def test_hourly_headways_use_latest_timetable(spark, data_dir):
    rows = network.hourly_headways(spark, data_dir).collect()
    assert sorted((row[:5], row[5:]) for row in rows) == sorted(
        plain.hourly_headways(data_dir).items()
    )


def test_station_headways_fall_back_from_timetable_to_period_to_line(spark, data_dir):
    rows = network.station_headways(spark, data_dir).collect()
    assert sorted((row[:4], row[4:]) for row in rows) == sorted(
        plain.station_headways(data_dir).items()
    )
    assert {row.origin for row in rows} == {"timetable", "period", "line"}


def test_first_last_train_filters_before_sorting(spark, odd_dir):
    plan = get_final_plan(network.first_last_train(spark, odd_dir))
    assert "Filter" in plan[plan.rindex("Sort [") : plan.index("Generate posexplode")]
