"""Forecast delay periods per segment, and alerts for the trips that overlap them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.functions.delays import DELAY_THRESHOLD_S
from metrolag.functions.numeric import floor_div, nan_to_null
from metrolag.functions.times import HOUR, SECOND, at_hour, to_micros
from metrolag.operators.features import with_baseline
from metrolag.operators.sessions import with_session
from metrolag.operators.time_joins import overlap_join
from metrolag.workspace import materialize

# Exceeds the full calendar range, so capping a trip's duration at this value does not change its overlaps.
_MAX_DURATION_S = 4e11


def find_delayed_periods(forecasts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive hours in which a segment is forecast to be delayed against its weekday profile.

    Uses the earliest forecast in each hour. An hour with no forecast or no baseline is not considered delayed.
    """
    by_hour = forecasts.groupBy(
        *SEGMENT_KEYS,
        *map(F.expr, ("date(forecast_at) service_date", "hour(forecast_at) hour")),
    )
    earliest_forecasts = by_hour.agg(
        F.min(F.struct("forecast_at", "forecast_id", "yhat"))["yhat"].alias("yhat")
    )
    hourly_delays = with_baseline(earliest_forecasts, profiles).select(
        *SEGMENT_KEYS,
        at_hour(F.col("service_date"), F.col("hour")).alias("ts"),
        nan_to_null(F.expr("yhat - baseline_duration")).alias("delay"),
    )
    delayed_hours = materialize(
        hourly_delays.filter(F.round("delay", 6) > DELAY_THRESHOLD_S)
    )
    periods = with_session(
        delayed_hours, SEGMENT_KEYS, "ts", HOUR // SECOND
    ).withColumnRenamed("session_start", "delayed_from")
    return periods.groupBy(*SEGMENT_KEYS, "delayed_from").agg(
        F.timestamp_add("HOUR", F.lit(1), F.max("ts")).alias("delayed_until"),
        F.max("delay").alias("peak_delay"),
    )


def build_trip_alerts(timed_hops: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per trip and overlapping delay period on any of its segments, with ``overlap_s`` in whole seconds.

    A trip starts at its request time and lasts the sum of its hop durations, each truncated to whole seconds.
    Hops with a missing or invalid duration count as 0.
    """
    seconds = F.col("hop_seconds")
    valid_seconds = F.when(
        (seconds > 0) & (seconds < float("inf")), seconds - seconds % 1
    ).otherwise(0)
    # The collected set is bounded: each group comes from a single row of the request table.
    trips = timed_hops.groupBy(
        "trip_id", to_micros("requested_at").alias("departs")
    ).agg(
        F.least(F.sum(valid_seconds), F.lit(_MAX_DURATION_S))
        .cast("bigint")
        .alias("lasts"),
        F.collect_set(F.struct(*SEGMENT_KEYS)).alias("segments"),
    )
    trip_segments = materialize(trips).selectExpr(
        "trip_id",
        "departs",
        f"departs + lasts * {SECOND} AS arrives",
        "inline(segments)",
    )
    intervals = periods.withColumns(
        {"begins": to_micros("delayed_from"), "ends": to_micros("delayed_until")}
    )
    overlaps = overlap_join(
        trip_segments,
        intervals,
        SEGMENT_KEYS,
        ("departs", "arrives"),
        ("begins", "ends"),
        4 * HOUR,
    )
    return overlaps.select(
        "trip_id",
        *periods.columns,
        floor_div(F.col("overlap"), SECOND).alias("overlap_s"),
    )
