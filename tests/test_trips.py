"""Tests for rider trip requests and the station catalog audit, using hand-calculated examples."""

import datetime as dt
from itertools import pairwise

import pytest

from metrolag.plans import network, trips
from tests.plain_replies import get_time_category, planned_headways, station_headways
from tests.support import assert_same_rows, read_table_rows, write_tables

MONDAY_NOON = dt.datetime(2024, 7, 8, 12)


def make_numbered_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names, filling the first column with a 1-based ID."""
    return [
        dict(zip(columns.split(), (row_id, *row))) for row_id, row in enumerate(rows, 1)
    ]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    """Write a small dataset where line 1 runs A -> B -> C and line 2 runs C -> D."""
    return write_tables(
        tmp_path_factory.mktemp("trips"),
        track_segments=make_numbered_rows(
            "segment_id line prev_station station direction run_time",
            (1, "A", "B", "상행", "2:00"),
            (1, "B", "C", "상행", "1:30"),
            (2, "C", "D", "외선", "3:00"),
            (9, "A", "B", "하행", "9:00"),
        ),
        line_stops=make_numbered_rows(
            "stop_id line station walk_s station_code transfer_flag next_names",
            (1, "A", None, "01", "True", ["B"]),
            (1, "B", None, "02", "False", ["C", "Branch"]),
            (1, "C", 100, "03", "True", ["None"]),
            (2, "C", 80, "03", "False", ["D"]),
            (2, "D", None, "02", "False", ["Nowhere"]),
        ),
        edge_delays=make_numbered_rows(
            "delay_id line from_station to_station time_category delay_s",
            (1, "A", "B", "normal", 500),
            (1, "A", "B", "normal", 100),
            (1, "B", "C", "normal", 80),
            (2, "C", "D", "normal", 5),
            (2, "C", "D", "rush_hour", 900),
        ),
        line_headways=[{"line": 2, "time_category": "normal", "headway_min": 4.0}],
        segment_forecasts=make_numbered_rows(
            "forecast_id prev_station station forecast_at yhat",
            ("A", "B", MONDAY_NOON, 100.25),
            ("B", "C", MONDAY_NOON, 80.5),
            ("C", "D", MONDAY_NOON, 170.0),
            ("C", "D", MONDAY_NOON + dt.timedelta(hours=1), 999.0),
        ),
        trip_requests=make_numbered_rows(
            "trip_id route requested_at board_up board_down",
            (list("ABCD"), MONDAY_NOON, " 3분", "9분"),
            (list("CD"), MONDAY_NOON, "9분", "곧 도착"),
            (list("ABX"), MONDAY_NOON, "운행 종료", None),
        ),
    )


def test_trip_duration_includes_delays_walk_and_missed_connection_wait(
    spark, small_dir
):
    # The 180 s delay at C exceeds the transfer margin by 120 s, which is half of line 2's headway.
    base_seconds = 120 + 90 + 100 + 180
    delay_seconds = 100 + 80 + 120 + 5
    assert sorted(trips.trip_delay_risk(spark, small_dir).collect()) == [
        (
            1,
            True,
            base_seconds + delay_seconds,
            base_seconds,
            delay_seconds,
            1,
            0.5,
            "MEDIUM",
        ),
        (2, True, 185, 180, 5, 0, 0.0, "LOW"),
        (3, False, *[None] * 6),
    ]
    assert trips.trip_connections(spark, small_dir).collect() == [
        (1, 1, "C", 1, 2, 180, 240, "line", 0.5, 120)
    ]


def test_next_departure_uses_board_for_first_listed_direction(spark, small_dir):
    assert sorted(trips.next_departures(spark, small_dir).collect()) == [
        (1, 1, "상행", " 3분", dt.datetime(2024, 7, 8, 12, 3)),
        (2, 2, "외선", "곧 도착", MONDAY_NOON),
        (3, 1, "상행", "운행 종료", None),
    ]


def test_arrival_time_adds_forecast_and_dwell_time_per_hop(spark, small_dir):
    assert sorted(trips.trip_arrival_times(spark, small_dir).collect()) == [
        (
            1,
            dt.datetime(2024, 7, 8, 12, 3),
            3,
            3,
            440.75,
            dt.datetime(2024, 7, 8, 12, 10, 21),
        ),
        (2, MONDAY_NOON, 1, 1, 200.0, dt.datetime(2024, 7, 8, 12, 3, 20)),
        (3, None, 2, 1, None, None),
    ]


def test_catalog_audit_detects_each_inconsistency_type(spark, small_dir):
    assert sorted(network.audit_station_catalog(spark, small_dir).collect()) == [
        (1, 1, "A", "false_transfer", "1"),
        (2, 1, "B", "reused_code", "02"),
        (4, 2, "C", "missed_transfer", "1,2"),
        (5, 2, "D", "dangling_neighbour", "Nowhere"),
        (5, 2, "D", "reused_code", "02"),
    ]


def test_trip_connections_match_reference_implementation(spark, data_dir):
    segments = sorted(
        read_table_rows(data_dir, "track_segments"), key=lambda row: -row["segment_id"]
    )
    line_by_hop = {
        (row["prev_station"], row["station"]): row["line"] for row in segments
    }
    delay_rows = sorted(
        tuple(row.values()) for row in read_table_rows(data_dir, "edge_delays")
    )
    delays = {row[1:5]: max(row[5] or 0, 0) for row in delay_rows}
    station_lookup = station_headways(data_dir)
    line_lookup = planned_headways(data_dir)
    expected = []
    for trip in read_table_rows(data_dir, "trip_requests"):
        hops, requested_at = list(pairwise(trip["route"] or [])), trip["requested_at"]
        slot = (requested_at.weekday() > 4, requested_at.hour)
        leg_delay = 0
        position = 0
        for hop, next_hop in pairwise(
            hops if all(hop in line_by_hop for hop in hops) else []
        ):
            leg_delay += delays.get(
                (*hop, line_by_hop[hop], get_time_category(*slot)), 0
            )
            if (line := line_by_hop[next_hop]) != line_by_hop[hop]:
                headway, source = station_lookup.get(
                    (hop[1], line, *slot),
                    (line_lookup[line, get_time_category(*slot)], "line"),
                )
                miss_probability = min(max((leg_delay - 60) / headway, 0.0), 1.0)
                position = position + 1
                risk_fields = (
                    leg_delay,
                    headway,
                    source,
                    miss_probability,
                    int(miss_probability * headway),
                )
                expected.append(
                    (
                        trip["trip_id"],
                        position,
                        hop[1],
                        line_by_hop[hop],
                        line,
                        *risk_fields,
                    )
                )
                leg_delay = 0
    connections_df = trips.trip_connections(spark, data_dir)
    assert expected
    assert_same_rows(
        connections_df, [dict(zip(connections_df.columns, row)) for row in expected]
    )
