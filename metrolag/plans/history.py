"""Jobs that build and backfill the historical hour matrices and convert them to time series."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.operators import matrices, series
from metrolag.sources.arrival_xml import read_arrival_csv
from metrolag.sources.csv_files import export_by_segment, export_csv
from metrolag.sources.tables import read_table
from metrolag.workspace import new_folder


def repair_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join arrivals to track segments and replace outlier durations with values near the scheduled run time."""
    arrivals_df, segments_df = (
        read_table(spark, data_dir, name) for name in ("arrivals", "track_segments")
    )
    return matrices.repair_durations(arrivals_df, segments_df)


def build_hour_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_csv: str | None = None,
    latest_dates: int | None = None,
) -> DataFrame:
    """Compute one row of hourly mean travel times per date and track segment, and export by segment.

    Arrivals are read from the table, or from the per-date CSV directories under ``arrivals_csv``.
    """
    if arrivals_csv:
        arrivals_df = read_arrival_csv(spark, arrivals_csv, latest_dates)
    else:
        arrivals_df = read_table(spark, data_dir, "arrivals")
    matrix_df = matrices.compute_hour_matrices(
        arrivals_df, read_table(spark, data_dir, "track_segments"), latest_dates
    )
    return export_by_segment(
        matrix_df, output_dir or new_folder(spark, "hour-matrices")
    )


def augment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the hour matrices by copying date ranges to earlier weeks."""
    augmented_df = matrices.apply_date_shifts(
        read_table(spark, data_dir, "hour_matrix"), matrices.SPRING_BACKFILL
    )
    return export_by_segment(
        augmented_df, output_dir or new_folder(spark, "augmented-matrices")
    )


def export_station_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    station: str | None = None,
    direction: str | None = None,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
) -> DataFrame:
    """Export forward-filled hourly series, excluding the warm-up days and last day of each.

    The optional station, direction and date filters are applied to the matrix before any other processing.
    """
    matrix_df = read_table(spark, data_dir, "hour_matrix")
    if station is not None:
        matrix_df = matrix_df.filter(F.col("station") == station)
    if direction is not None:
        matrix_df = matrix_df.filter(F.col("direction") == direction)
    if first_date is not None:
        matrix_df = matrix_df.filter(F.col("service_date") >= first_date)
    if last_date is not None:
        matrix_df = matrix_df.filter(F.col("service_date") <= last_date)
    return export_csv(
        series.build_series_after_warm_up(matrix_df),
        output_dir or new_folder(spark, "station-series"),
    )


def fill_from_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each segment's missing durations with a single deterministic value near its scheduled run time."""
    matrix_df, segments_df = (
        read_table(spark, data_dir, name) for name in ("hour_matrix", "track_segments")
    )
    imputed_df = series.fill_with_schedule(matrix_df, segments_df)
    return imputed_df.select(
        "matrix_id", "hour", *SEGMENT_KEYS, "observed", "scheduled_s", "duration"
    )


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each segment to a regular hourly grid for forecasting."""
    return series.resample_hourly(
        series.compute_daily_means(read_table(spark, data_dir, "hour_matrix"))
    )
