"""Jobs that hold out the last 20% of each segment's hourly series and forecast it from the preceding hours."""

from pyspark.sql import DataFrame, SparkSession

from metrolag.domain import SEGMENT_KEYS
from metrolag.forecasting.holdout import holdout_forecasts, score_forecasts
from metrolag.forecasting.methods import METHODS
from metrolag.operators.series import compute_daily_means
from metrolag.operators.trips import estimate_hop_times
from metrolag.sources.csv_files import export_by_segment
from metrolag.sources.tables import read_table
from metrolag.workspace import new_folder


def _export_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model: str,
    *details: str
) -> DataFrame:
    forecasts_df = holdout_forecasts(
        compute_daily_means(read_table(spark, data_dir, "hour_matrix")), [model]
    )
    output_df = forecasts_df.select(
        *SEGMENT_KEYS, "ts", "actual", "fallback", "yhat", *details
    )
    return export_by_segment(output_df, output_dir or new_folder(spark, "forecasts"))


def forecast_holt_winters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each segment using Holt-Winters with daily seasonality and export to CSV by segment."""
    return _export_forecasts(spark, data_dir, output_dir, "holt_winters")


def forecast_sarima(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each segment using a fixed-order seasonal ARIMA model and export to CSV by segment."""
    return _export_forecasts(spark, data_dir, output_dir, "sarima")


def forecast_trigonometric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each segment using Fourier terms for daily seasonality and export to CSV by segment."""
    return _export_forecasts(spark, data_dir, output_dir, "trigonometric", "harmonics")


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three forecasting models for each segment and compare their holdout errors."""
    daily_means_df = compute_daily_means(read_table(spark, data_dir, "hour_matrix"))
    return score_forecasts(holdout_forecasts(daily_means_df, list(METHODS)))


def forecast_trip_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export Holt-Winters forecasts for each segment, then estimate trip times from the exported files."""
    exported_df = forecast_holt_winters(spark, data_dir, output_dir)
    forecasts_df = exported_df.selectExpr(
        "0 AS forecast_id", *SEGMENT_KEYS, "ts AS forecast_at", "yhat"
    )
    hop_times_df = estimate_hop_times(
        read_table(spark, data_dir, "trip_requests"), forecasts_df
    )
    return hop_times_df.select(
        "trip_id", "hop", "prev_station", "station", "forecast_at", "hop_seconds"
    )
