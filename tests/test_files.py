"""Tests for file round trips and legacy input layouts. All file contents are synthetic."""

import csv
import datetime as dt
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metrolag.domain import HOUR_COLUMNS, SERVICE_HOURS
from metrolag.operators.network import create_line_graph
from metrolag.plans import features, history, network, trips
from metrolag.plans.history_sql import HOUR_MATRICES, SERIES_AFTER_WARM_UP
from metrolag.settings import SEGMENT_BUCKETS
from metrolag.sources.csv_files import export_csv, read_segment
from metrolag.sources.tables import FEED_FIELDS, read_table
from metrolag.workspace import new_folder
from tests.odd_tables import HUB
from tests.support import (
    assert_same_rows,
    options,
    run_sql,
    read_table_rows,
    write_tables,
)


def write_csv(path: Path, rows: list, encoding: str = "utf-8-sig") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as csv_file:
        csv.writer(csv_file).writerows(rows)


def read_json_lines(directory: Path) -> list:
    return [
        json.loads(line)
        for path in directory.rglob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]


EDGE_CASE_TEXT = st.none() | st.text(st.sampled_from(" ,\"\\'\n\r\t#a가🚇"), max_size=6)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.none() | st.floats(), EDGE_CASE_TEXT), min_size=20
    )
)
def test_csv_round_trip_is_lossless(spark, values):
    df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(values)],
        "a string, b double, c string, n int",
    )
    string_last_df = df.select("a", "n", "b", "c")
    assert_same_rows(
        export_csv(string_last_df, new_folder(spark, "csv")), string_last_df
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_read_segment_prunes_partitions_by_bucket(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    with options(spark, {SEGMENT_BUCKETS.key: 5}):
        written_df = history.augment_history(spark, odd_dir, output_dir)
    segment_df = read_segment(
        spark, output_dir, written_df.schema.toDDL(), HUB, "나래(공원)"
    )
    assert segment_df.count() > 0
    assert_same_rows(segment_df, written_df.filter(f"station = '{HUB}'"))
    assert (
        "(bucket"
        in segment_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters")[1]
    )


def test_series_export_filters_by_station_direction_and_date_range(spark, sample_dir):
    row = read_table_rows(sample_dir, "hour_matrix")[0]
    start = dt.date(2024, 5, 1)
    end = dt.date(2024, 5, 20)
    subquery = f"""(SELECT * FROM hour_matrix WHERE station = '{row["station"]}' AND direction = '{row["direction"]}'
        AND service_date BETWEEN '{start}' AND '{end}')"""
    expected = run_sql(
        sample_dir, SERIES_AFTER_WARM_UP.replace("hour_matrix", subquery)
    )
    assert expected
    exported_df = history.export_station_series(
        spark, sample_dir, None, row["station"], row["direction"], start, end
    )
    assert_same_rows(exported_df, expected)


@pytest.mark.parametrize("latest_dates", [None, 2])
def test_hour_matrices_match_for_daily_csv_and_table_sources(
    spark, odd_dir, tmp_path, latest_dates
):
    records = read_table_rows(odd_dir, "arrivals")
    dates = sorted({row["collected_at"].date() for row in records})
    for date in dates:
        fields = sorted(FEED_FIELDS, reverse=date.day % 2 == 0)
        rows = [
            [row[name] for name in fields]
            for row in records
            if row["collected_at"].date() == date
        ]
        write_csv(
            tmp_path / str(date) / "train_arrivals_05:00:00.csv",
            [[FEED_FIELDS[name] for name in fields], *rows],
        )
        write_csv(tmp_path / str(date) / "merged.csv", [fields, *rows])
    selected_dates = dates[::-1][:latest_dates]
    expected = [
        row
        for row in run_sql(odd_dir, HOUR_MATRICES)
        if row["service_date"] in selected_dates
    ]
    for source in (str(tmp_path), None):
        matrix_df = history.build_hour_matrices(
            spark, odd_dir, arrivals_csv=source, latest_dates=latest_dates
        )
        assert_same_rows(matrix_df, expected)


def test_features_match_for_segment_csv_and_table_sources(spark, tmp_path):
    segments, rows = [("a+b (1%)", "c_d"), ("가 나", "다(라)")], []
    for station, prev_station in segments:
        days = [
            (dt.date(2024, 5, day), [100.0 + day * hour for hour in SERVICE_HOURS])
            for day in (8, 1, 1)
        ]
        csv_rows = [["", "역명", "호선", "상하행", "이전역", *SERVICE_HOURS]]
        csv_rows += [
            [date, "x", "3호선", "상행", "y", *durations] for date, durations in days
        ]
        for filename in (f"group_{(station, prev_station)}.csv", "group_broken.csv"):
            write_csv(tmp_path / "files" / filename, csv_rows)
        segment = {
            "station": station,
            "prev_station": prev_station,
            "line": 3,
            "direction": "상행",
        }
        rows += [
            segment | {"service_date": date} | dict(zip(HOUR_COLUMNS, durations))
            for date, durations in days
        ]
    data_dir = write_tables(
        tmp_path / "data",
        hour_matrix=[row | {"matrix_id": n} for n, row in enumerate(rows)],
    )
    csv_features_df = features.build_feature_table(
        spark, data_dir, matrices_csv=str(tmp_path / "files")
    )
    assert_same_rows(csv_features_df, features.build_feature_table(spark, data_dir))


def test_predicts_trip_times_from_forecast_csv(spark, tmp_path):
    timestamps = [
        "2024-07-09 08:00:00",
        "2024-07-08 08:00:00",
        "2024-07-08 08:00:00",
        "2024-07-08 09:00:00",
    ]
    write_csv(
        tmp_path / "files" / "가_B_나 (1).csv",
        [["", "yhat"], *zip(timestamps, (1, 2, 3, 4))],
    )
    trip = {
        "trip_id": 1,
        "route": ["나 (1)", "가_B", "다"],
        "requested_at": dt.datetime(2024, 7, 12, 8, 59),
    }
    data_dir = write_tables(tmp_path / "data", trip_requests=[trip])
    hop_times_df = trips.predict_trip_times(spark, data_dir, str(tmp_path / "files"))
    assert sorted(hop_times_df.select("hop", "hop_seconds").collect()) == [
        (1, 32.0),
        (2, None),
    ]


def test_station_graph_is_written_with_stop_order(spark, odd_dir, tmp_path):
    edges = network.build_station_graph(spark, odd_dir, str(tmp_path)).collect()
    adjacency = {
        node: weights
        for record in read_json_lines(tmp_path / "adjacency")
        for node, weights in record.items()
    }
    assert adjacency["외톨이"] == {} and sum(map(len, adjacency.values())) == len(edges)
    assert all(
        adjacency[edge.from_station][edge.to_station] == edge.seconds for edge in edges
    )
    assert {"7": ["섬1", "섬2", "섬3"]} in read_json_lines(tmp_path / "line_stations")
    assert {"station_lines": {"외톨이": [8]}} in read_json_lines(tmp_path / "stations")


def test_catalog_job_reports_dangling_references(spark, odd_dir, tmp_path):
    network.build_catalog_graph(spark, odd_dir, str(tmp_path))
    assert [
        row.name
        for row in spark.read.csv(str(tmp_path / "dangling"), header=True).collect()
    ] == ["없는역"]
    stations_df = spark.read.csv(
        str(tmp_path / "stations"), header=True, multiLine=True
    )
    assert stations_df.count() == len(read_table_rows(odd_dir, "line_stops"))
