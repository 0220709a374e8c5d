"""Travel time, delay risk and alert jobs for trips with rider-specified routes."""

from pyspark.sql import DataFrame, SparkSession

from metrolag.operators import alerts, trips
from metrolag.operators.features import build_weekday_profiles
from metrolag.operators.headways import KnownHeadways
from metrolag.operators.network import stations_with_lines
from metrolag.sources.forecast_files import read_forecast_files
from metrolag.sources.planner import parse_departure_minutes
from metrolag.sources.tables import read_optional_table, read_table
from metrolag.workspace import new_folder


def _read_forecasts(
    spark: SparkSession, data_dir: str, forecasts_csv: str | None
) -> DataFrame:
    if forecasts_csv:
        return read_forecast_files(spark, forecasts_csv)
    return read_table(spark, data_dir, "segment_forecasts")


def predict_trip_times(
    spark: SparkSession, data_dir: str, forecasts_csv: str | None = None
) -> DataFrame:
    """Estimate the duration of every hop of each trip from stored segment forecasts.

    Forecasts are read from the per-segment CSV files under ``forecasts_csv`` if given, otherwise from the table.
    """
    hop_times = trips.estimate_hop_times(
        read_table(spark, data_dir, "trip_requests"),
        _read_forecasts(spark, data_dir, forecasts_csv),
    )
    return hop_times.selectExpr(
        "trip_id",
        "hop",
        "prev_station",
        "station",
        "requested_at AS start_at",
        "hop_seconds",
    )


def next_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trip's first line and direction, and its departure time from the departure board snapshot."""
    requests, segments = (
        read_table(spark, data_dir, name)
        for name in ("trip_requests", "track_segments")
    )
    return trips.departures_from_boards(requests, segments)


def trip_arrival_times(
    spark: SparkSession, data_dir: str, forecasts_csv: str | None = None
) -> DataFrame:
    """Estimate each trip's arrival time as the next departure on the board plus its total forecast hop duration."""
    return trips.estimate_arrivals(
        next_departures(spark, data_dir),
        predict_trip_times(spark, data_dir, forecasts_csv),
    )


def _load_hop_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("trip_requests", "track_segments", "line_stops", "edge_delays")
    planned_headways = read_optional_table(spark, data_dir, "line_headways")
    return trips.compute_hop_costs(
        *(read_table(spark, data_dir, name) for name in table_names), planned_headways
    )


def trip_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's travel time, including delays and missed transfers, and assign a risk level."""
    return trips.compute_trip_costs(
        read_table(spark, data_dir, "trip_requests"), _load_hop_costs(spark, data_dir)
    )


def trip_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's transfers with the probability of missing them, based on station-level headways."""
    stops, planner_calls = (
        read_table(spark, data_dir, name) for name in ("line_stops", "planner_calls")
    )
    timetables = parse_departure_minutes(
        planner_calls.join(stops, ["station", "line"], "left_semi")
    )
    planned_headways = read_optional_table(spark, data_dir, "line_headways")
    headways = KnownHeadways.from_timetables(
        timetables, stations_with_lines(stops), planned_headways
    )
    return trips.score_connections(_load_hop_costs(spark, data_dir), headways)


def trip_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecasts_csv: str | None = None,
) -> DataFrame:
    """Return the trips that overlap a period in which one of their segments is forecast to be delayed.

    All delayed periods are written to ``output_dir``, including those that overlap no trip.
    """
    output_dir = output_dir or new_folder(spark, "delayed-periods")
    forecasts = _read_forecasts(spark, data_dir, forecasts_csv)
    periods = alerts.find_delayed_periods(
        forecasts, build_weekday_profiles(read_table(spark, data_dir, "hour_matrix"))
    )
    periods.write.parquet(output_dir)
    hop_times = trips.estimate_hop_times(
        read_table(spark, data_dir, "trip_requests"), forecasts
    )
    return alerts.build_trip_alerts(
        hop_times, spark.read.schema(periods.schema).parquet(output_dir)
    )
