"""The feature table: imputed travel times with delay, lag and calendar features.

Historical means are computed and joined while the data is still in wide format (one row per day). It is unpivoted
to hourly rows only afterwards, so the long format is never shuffled.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS, SERVICE_HOURS
from metrolag.functions import times
from metrolag.functions.delays import delay_indicators
from metrolag.functions.numeric import EPSILON, floor_div, snap_to_zero
from metrolag.operators.holidays import with_holiday_flag
from metrolag.operators.joins import lookup_join
from metrolag.operators.matrices import unpivot_hours, build_hourly_array
from metrolag.operators.ordering import Series
from metrolag.operators.ranks import with_ranks
from metrolag.workspace import checkpoint_dataframe, materialize


def lag_name(rows_back: int) -> str:
    return f"duration_lag_{rows_back}"


LAGS = tuple(map(lag_name, (1, 2, 3)))
RECENT_DURATIONS = (*LAGS, "duration_rolling_mean_3")
HISTORICAL_MEANS = (
    "hist_avg_by_dow_hour",
    "hist_avg_by_hour",
    "hist_avg_by_dow",
    "hour_vs_avg_ratio",
)
PROFILE_KEY = (*SEGMENT_KEYS, "dayofweek")


class TrainingCutoff(NamedTuple):
    """The exclusive upper bound of the training data: the earliest hourly matrix cell that is held out."""

    service_date: dt.date = dt.date.max
    hour: int = 0
    matrix_id: int = 0

    def follows(self, hour_sql: str) -> str:
        """Return a SQL predicate that is true if a row's cell for the given hour precedes the cutoff."""
        return f"(service_date, {hour_sql}, matrix_id) < (date'{self.service_date}', {self.hour}, {self.matrix_id}L)"


def _weighted_mean_sql(array_sql: str, value_sql: str, weight_sql: str) -> str:
    """Return SQL for the weighted mean over an array, ignoring nulls. Each element is bound to ``pair``."""
    weighted_sum = f"aggregate({array_sql}, 0D, (sum, pair) -> sum + coalesce({weight_sql} * {value_sql}, 0))"
    return f"try_divide({weighted_sum}, aggregate({array_sql}, 0L, (sum, pair) -> sum + nvl2({value_sql}, {weight_sql}, 0)))"


def build_weekday_profiles(
    matrix: DataFrame, cutoff: TrainingCutoff | None = None
) -> DataFrame:
    """Compute baseline travel times per segment and weekday, as arrays with one entry per service hour.

    ``own_means`` holds the means of the segment's observed values. Where there are none, ``baselines`` falls back
    to the hour's mean across all segments, weighted as if their missing values had been mean-imputed. Mean
    imputation does not change a group's mean, so a baseline is both the fill value and the mean after
    imputation. ``all_week`` is the mean across weekdays and ``all_day`` is the mean across hours.

    With a ``cutoff``, only earlier cells are used. A segment's history may then cover only the first ``hours_seen``
    hours of a weekday. Its baselines for later hours are used for imputation, but are not segment-specific.
    """
    cell_sql = "{cell}"
    day_counts = F.array_repeat(F.count("*"), len(SERVICE_HOURS))
    if cutoff:
        before_cutoff = cutoff.follows(f"{{slot}} + {SERVICE_HOURS.start}")
        cell_sql = f"if({before_cutoff}, {cell_sql}, NULL)"
        day_counts = build_hourly_array(f"count_if({before_cutoff})")
    by_weekday = matrix.groupBy(
        *SEGMENT_KEYS, F.weekday("service_date").alias("dayofweek")
    )
    segment_means = checkpoint_dataframe(
        by_weekday.agg(
            day_counts.alias("days"),
            build_hourly_array(f"avg({cell_sql})").alias("own_means"),
        )
    )
    weight = "nvl2(own_means[{slot}], days[{slot}], NULL)"
    global_means = segment_means.agg(
        build_hourly_array(f"sum(own_means[{{slot}}] * {weight}) / sum({weight})")
    )
    profiles = segment_means.withColumn("overall", global_means.scalar())
    profiles = profiles.withColumn(
        "baselines", build_hourly_array("coalesce(own_means[{slot}], overall[{slot}])")
    )

    weekday_baselines = F.collect_list(F.struct("days", "baselines")).over(
        Window.partitionBy(*SEGMENT_KEYS)
    )
    weekly_mean_sql = _weighted_mean_sql(
        "week", "pair.baselines[slot]", "pair.days[slot]"
    )
    return profiles.withColumn("week", weekday_baselines).selectExpr(
        *PROFILE_KEY,
        "own_means",
        "baselines",
        "size(array_remove(days, 0L)) AS hours_seen",
        f"transform(baselines, (_, slot) -> {weekly_mean_sql}) AS all_week",
        f"{_weighted_mean_sql('arrays_zip(baselines, days)', 'pair.baselines', 'pair.days')} AS all_day",
    )


def with_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each row to the profile for its segment and the weekday of its ``service_date``."""
    return lookup_join(
        df.withColumn("dayofweek", F.weekday("service_date")), profiles, PROFILE_KEY
    )


def with_baseline(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``baseline_duration`` for each row's segment, ``service_date`` and ``hour``."""
    baseline = F.get("baselines", F.col("hour") - SERVICE_HOURS.start)
    joined_df = with_profiles(df, profiles.select(*PROFILE_KEY, "baselines"))
    return joined_df.withColumn("baseline_duration", baseline).drop("baselines")


def with_delays(hourly_df: DataFrame) -> DataFrame:
    """Impute missing durations and compute delays against the baseline. Expects hourly rows joined to profiles."""
    baseline_sql = "if(slot < hours_seen, baselines[slot], NULL)"
    imputed_df = hourly_df.selectExpr(
        "*",
        "coalesce(observed, baselines[slot]) AS duration",
        f"{baseline_sql} AS baseline_duration",
        """CASE WHEN observed IS NOT NULL THEN 'observed' WHEN own_means[slot] IS NOT NULL THEN 'segment'
                WHEN baselines[slot] IS NOT NULL THEN 'hour' ELSE 'none' END AS origin""",
        f"{baseline_sql} AS hist_avg_by_dow_hour",
        "all_week[slot] AS hist_avg_by_hour",
        "all_day AS hist_avg_by_dow",
        f"try_divide(all_week[slot], {baseline_sql} + 1) AS hour_vs_avg_ratio",
    )
    delays_df = imputed_df.withColumn(
        "delay", snap_to_zero(F.expr("duration - baseline_duration"))
    )
    measures = {
        "delay_ratio": F.try_divide("delay", "baseline_duration"),
        **delay_indicators(F.col("delay")),
    }
    return delays_df.withColumns(measures).drop(
        "own_means", "baselines", "hours_seen", "all_week", "all_day"
    )


def with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add date parts, flags and cyclical features derived from ``service_date`` and ``hour``."""
    calendar_df = with_holiday_flag(df, holidays, "int").withColumns(
        times.date_features(F.col("service_date"))
    )
    return with_time_features(calendar_df)


def with_time_features(df: DataFrame) -> DataFrame:
    """Add the features that depend only on ``dayofweek`` and ``hour``."""
    dayofweek = F.col("dayofweek")
    hour = F.col("hour")
    return df.withColumns(
        times.time_flags(dayofweek, hour)
        | times.continuous_time_features(dayofweek, hour)
    )


def with_recent_durations(
    df: DataFrame, series: Series, longest_lag: int = len(LAGS)
) -> DataFrame:
    """Add lagged durations and the rolling mean over the current row and the two preceding rows."""
    rolling_cols = ("duration", *LAGS[:2])
    sum_sql = " + ".join(f"coalesce({column}, 0)" for column in rolling_cols)
    count_sql = " + ".join(f"nvl2({column}, 1, 0)" for column in rolling_cols)
    lagged = series.with_lags(
        df, "duration", [lag_name(lag) for lag in range(1, longest_lag + 1)]
    )
    return lagged.withColumn(
        "duration_rolling_mean_3", F.expr(f"try_divide({sum_sql}, {count_sql})")
    )


def compute_hourly_delays(matrix: DataFrame) -> DataFrame:
    """Return one row per matrix row and hour, with its imputed duration, delay and historical means."""
    return with_delays(
        unpivot_hours(with_profiles(matrix, build_weekday_profiles(matrix)))
    )


def compute_lagged_delays(
    matrix: DataFrame,
    history: DataFrame | None = None,
    profiles: DataFrame | None = None,
    longest_lag: int = len(LAGS),
) -> DataFrame:
    """Compute delays as in ``compute_hourly_delays``, adding per-segment lags offset by rows rather than clock hours.

    If extra columns have been joined to ``matrix``, pass the original as ``history``, which is cheaper to aggregate.
    By default, ``profiles`` is built from the full history.
    """
    history = matrix if history is None else history
    series = Series(SEGMENT_KEYS, ("ts", "matrix_id")).sized_for(
        history, len(SERVICE_HOURS)
    )
    daily_df = series.gather(
        with_profiles(
            matrix, build_weekday_profiles(history) if profiles is None else profiles
        )
    )
    return with_recent_durations(
        with_delays(unpivot_hours(daily_df)), series, longest_lag
    )


def rank_delays(matrix: DataFrame, spans_h: Sequence[int], tiles: int) -> DataFrame:
    """Rank all hourly rows with a non-null delay by ``delay_s`` (whole seconds) and add per-segment rolling means.

    Each span in ``spans_h`` is a window of clock hours ending with the current hour, and adds a column like ``mean_3h``.
    """
    series = Series(SEGMENT_KEYS, ("ts",)).sized_for(matrix, len(SERVICE_HOURS))
    hourly_df = with_delays(
        unpivot_hours(
            series.gather(with_profiles(matrix, build_weekday_profiles(matrix)))
        )
    )
    delays_df = hourly_df.filter("delay IS NOT NULL").select(
        "matrix_id",
        "hour",
        *SEGMENT_KEYS,
        "ts",
        "duration",
        F.floor(F.col("delay") + EPSILON).alias("delay_s"),
    )
    epoch_hour = floor_div(times.to_micros("ts"), times.HOUR)
    rolling_df = series.with_trailing_means(
        delays_df, "duration", epoch_hour, {f"mean_{span}h": span for span in spans_h}
    )
    return with_ranks(materialize(rolling_df), "delay_s", ["matrix_id", "hour"], tiles)


def build_features(
    matrix: DataFrame,
    holidays: DataFrame,
    history: DataFrame | None = None,
    profiles: DataFrame | None = None,
    longest_lag: int = len(LAGS),
) -> DataFrame:
    """Build all features for each matrix row and hour. Spark prunes any columns that are not selected downstream."""
    return with_calendar(
        compute_lagged_delays(matrix, history, profiles, longest_lag), holidays
    )
