"""Jobs that derive model features from the hour matrices, then profile and split the dataset."""

from pyspark.sql import DataFrame, SparkSession

from metrolag.domain import SEGMENT_KEYS
from metrolag.models import inputs
from metrolag.models.metrics import segment_scores
from metrolag.operators import features, reports, splits
from metrolag.operators.matrices import unpivot_hours, explode_service_hours
from metrolag.operators.splits import ROW_KEY
from metrolag.sources.csv_files import export_csv
from metrolag.sources.feature_files import FEATURE_SCHEMA
from metrolag.sources.matrix_files import read_segment_matrices
from metrolag.sources.tables import read_table
from metrolag.workspace import new_folder, checkpoint_dataframe

EXPERIMENT_ROWS = 100_000

_CALENDAR_COLUMNS = (
    "year month day dayofweek dayofweek_name is_weekend is_holiday is_morning_rush is_evening_rush "
    "is_rush_hour is_late_night hour_sin hour_cos dow_sin dow_cos rush_score rush_intensity weekend_hour"
).split()


def _read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hour_matrix")


def impute_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the matrices and impute missing durations with the segment mean, falling back to the hourly mean."""
    imputed_df = features.compute_hourly_delays(_read_matrix(spark, data_dir))
    return imputed_df.select(
        *ROW_KEY, *SEGMENT_KEYS, "ts", "observed", "duration", "origin"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, rush-hour and cyclical time features for each segment hour."""
    hourly_df = explode_service_hours(_read_matrix(spark, data_dir))
    return features.with_calendar(
        hourly_df, read_table(spark, data_dir, "holidays")
    ).select(*ROW_KEY, *_CALENDAR_COLUMNS)


def historical_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical means for each segment hour, used in place of lags when recent values are unavailable."""
    return features.compute_hourly_delays(_read_matrix(spark, data_dir)).select(
        *ROW_KEY, *SEGMENT_KEYS, *features.HISTORICAL_MEANS
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matrices_csv: str | None = None,
    more_lags: list[int] | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the calendar, delay and lag training features to CSV and return the exported data.

    Matrices are read from the table, or from the per-segment CSV files under ``matrices_csv``. The first three lags
    are always included. ``more_lags`` appends extra lag columns, such as 19 for the same hour of the previous day.
    The CSV output is many times larger than the input, so it is compressed unless ``compression`` is ``"none"``.
    """
    matrix_df = (
        read_segment_matrices(spark, matrices_csv)
        if matrices_csv
        else _read_matrix(spark, data_dir)
    )
    lags = sorted({len(features.LAGS), *(more_lags or ())})
    features_df = features.build_features(
        matrix_df, read_table(spark, data_dir, "holidays"), longest_lag=lags[-1]
    )
    columns = dict.fromkeys((*FEATURE_SCHEMA, *map(features.lag_name, lags)))
    return export_csv(
        features_df.select(*columns),
        output_dir or new_folder(spark, "features"),
        compression,
    )


def encode_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the stations of all track segments with codes fitted on the history; unseen names map to -1."""
    segments_df = read_table(spark, data_dir, "track_segments").select(
        "segment_id", *SEGMENT_KEYS
    )
    return inputs.encode(
        segments_df, inputs.drop_incomplete_rows(_read_matrix(spark, data_dir))
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base and extended features with the delay target, keeping only complete rows."""
    matrix_df = _read_matrix(spark, data_dir)
    encoded_df = inputs.encode(matrix_df, inputs.drop_incomplete_rows(matrix_df))
    features_df = features.build_features(
        encoded_df, read_table(spark, data_dir, "holidays"), history=matrix_df
    )
    complete_df = inputs.fit_scaling(
        inputs.fit_station_codes(features_df), inputs.EXTENDED_FEATURES
    )
    return complete_df.select("matrix_id", *inputs.EXTENDED_FEATURES, "delay")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the model inputs to zero mean and unit variance."""
    inputs_df = checkpoint_dataframe(model_inputs(spark, data_dir))
    scaling = inputs.learn_scaling(inputs_df, inputs.EXTENDED_FEATURES)
    return inputs_df.select(
        *ROW_KEY,
        *(inputs.standardise(name, scaling).alias(f"z_{name}") for name in scaling),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, date range, delays and durations of the feature table."""
    matrix_df = _read_matrix(spark, data_dir)
    return reports.summarise(features.compute_hourly_delays(matrix_df), matrix_df)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the raw arrivals and the feature table."""
    features_df = features.build_features(
        _read_matrix(spark, data_dir), read_table(spark, data_dir, "holidays")
    )
    arrival_nulls_df = reports.null_counts(
        read_table(spark, data_dir, "arrivals"), "arrivals"
    )
    return arrival_nulls_df.union(
        reports.null_counts(features_df.select(*FEATURE_SCHEMA), "features")
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles by day of week and hour, across all segments."""
    return reports.delay_percentiles(
        features.compute_hourly_delays(_read_matrix(spark, data_dir))
    )


def delay_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segment hours by delay and add 3-hour and 24-hour rolling mean durations."""
    ranked_df = features.rank_delays(
        _read_matrix(spark, data_dir), spans_h=(3, 24), tiles=10
    )
    rank_exprs = ("rank", "percent_rank AS rank_share", "ntile AS decile")
    return ranked_df.selectExpr(
        *ROW_KEY, *SEGMENT_KEYS, "ts", "delay_s", *rank_exprs, "mean_3h", "mean_24h"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment regression metrics for the persistence (lag-1) baseline that any model should beat."""
    return segment_scores(
        features.compute_lagged_delays(_read_matrix(spark, data_dir)),
        "duration",
        "duration_lag_1",
    )


def _with_delays_from_history(subset_df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    """Compute durations and delays for a subset of segment hours, using means from the full history."""
    delays_df = features.with_delays(
        features.with_profiles(subset_df, features.build_weekday_profiles(matrix_df))
    )
    return delays_df.select(*ROW_KEY, *SEGMENT_KEYS, "ts", "duration", "delay")


def recent_rows(
    spark: SparkSession, data_dir: str, count: int = EXPERIMENT_ROWS
) -> DataFrame:
    """Return the latest ``count`` feature rows, for quick experiments."""
    matrix_df = _read_matrix(spark, data_dir)
    return _with_delays_from_history(
        splits.take_latest_rows(unpivot_hours(matrix_df), count), matrix_df
    )


def sample_rows(
    spark: SparkSession, data_dir: str, count: int = EXPERIMENT_ROWS
) -> DataFrame:
    """Return a reproducible random sample of exactly ``count`` feature rows."""
    matrix_df = _read_matrix(spark, data_dir)
    return _with_delays_from_history(
        splits.exact_sample(unpivot_hours(matrix_df), count), matrix_df
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feature rows to a reproducible random 80/20 train/test split."""
    labelled_df = features.compute_hourly_delays(_read_matrix(spark, data_dir)).filter(
        "delay IS NOT NULL"
    )
    return splits.with_random_split(labelled_df.select(*ROW_KEY, "ts", "delay"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feature rows to a chronological 80/20 train/test split and five expanding-window folds."""
    labelled_df = features.compute_hourly_delays(_read_matrix(spark, data_dir)).filter(
        "delay IS NOT NULL"
    )
    return splits.with_time_split(labelled_df.select(*ROW_KEY, "ts"))
