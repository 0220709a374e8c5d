"""Hourly travel times per segment, and their delay against the baseline for that weekday and hour."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.functions import times
from metrolag.functions.delays import delay_indicators
from metrolag.functions.numeric import rounded_mean, snap_to_zero
from metrolag.operators.arrivals import (
    COLUMN_RENAMES,
    parse_countdowns,
    has_countdown,
    filter_valid_records,
)
from metrolag.operators.features import RECENT_DURATIONS, with_recent_durations
from metrolag.operators.holidays import with_holiday_flag
from metrolag.operators.ordering import Series
from metrolag.sources.tables import FEED_FIELDS

TRACK_KEY = (*SEGMENT_KEYS, "line_id", "direction")
FACT_KEY = ("service_date", *TRACK_KEY, "hour")
MEASURES = ("avg_duration", "min_duration", "max_duration", "sample_count")


def with_fact_key(records: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``service_date`` from ``timestamp_col`` and ``hour`` from ``received_at`` to valid records."""
    return records.withColumns(
        {
            "service_date": F.col(timestamp_col).cast("date"),
            "hour": F.hour("received_at"),
        }
    )


def hourly_totals(records: DataFrame, *more_keys: str) -> DataFrame:
    """Compute the sum, min, max and count of durations per fact key."""
    return records.groupBy(*FACT_KEY, *more_keys).agg(
        F.sum("duration").alias("total_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.count("*").alias("sample_count"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge the partial aggregates of separate batches."""
    return totals.groupBy(*FACT_KEY).agg(
        F.sum("total_duration").alias("total_duration"),
        F.min("min_duration").alias("min_duration"),
        F.max("max_duration").alias("max_duration"),
        F.sum("sample_count").alias("sample_count"),
    )


def compute_hourly_means(totals: DataFrame, *extra_cols: str) -> DataFrame:
    mean = rounded_mean(F.col("total_duration"), F.col("sample_count"))
    return totals.withColumn("avg_duration", mean).select(
        *FACT_KEY, *MEASURES, *extra_cols
    )


def build_hourly_facts(totals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the fact table: travel time per fact key, with calendar and rush-hour flags."""
    dayofweek = F.weekday("service_date")
    hour = F.col("hour")
    return with_holiday_flag(compute_hourly_means(totals), holidays).select(
        *FACT_KEY,
        *MEASURES,
        dayofweek.alias("dayofweek"),
        times.is_weekend(dayofweek).alias("is_weekend"),
        "is_holiday",
        times.is_morning_rush(hour).alias("is_morning_rush"),
        times.is_evening_rush(hour).alias("is_evening_rush"),
    )


def _with_delay(facts: DataFrame) -> DataFrame:
    """Add the ``baseline_duration`` per segment, weekday and hour, and each row's ``delay`` against it.

    Facts are already aggregated, so a window partition holds only one row per week, line and direction.
    """
    baseline = F.avg("avg_duration").over(
        Window.partitionBy(*SEGMENT_KEYS, "hour", F.weekday("service_date"))
    )
    facts_with_baseline = facts.withColumn("baseline_duration", baseline)
    return facts_with_baseline.withColumn(
        "delay", snap_to_zero(F.expr("avg_duration - baseline_duration"))
    )


def compute_cleaning_effects(arrivals: DataFrame) -> DataFrame:
    """Report the raw count and mean, rows dropped by each ``CleaningOptions`` step, and cleaned measures per fact key."""
    records = filter_valid_records(
        arrivals.groupBy(*FEED_FIELDS).agg(F.count("*").alias("copies"))
    )
    occurrences = F.col("copies")
    clean_duration = F.when(has_countdown(), F.col("duration"))
    return (
        with_fact_key(records, "received_at")
        .withColumn("cleaned", clean_duration)
        .groupBy(*FACT_KEY)
        .agg(
            F.sum(occurrences).alias("raw_count"),
            rounded_mean(
                F.sum(occurrences * F.col("duration")), F.sum(occurrences)
            ).alias("raw_avg_duration"),
            F.sum(occurrences - 1).alias("duplicates"),
            F.count_if(F.isnull("cleaned")).alias("unreadable"),
            F.count("cleaned").alias("sample_count"),
            rounded_mean(F.sum("cleaned"), F.nullifzero(F.count("cleaned"))).alias(
                "avg_duration"
            ),
            F.min("cleaned").alias("min_duration"),
            F.max("cleaned").alias("max_duration"),
        )
    )


def compute_segment_delays(
    arrivals: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Compute travel time statistics and delay by collection hour over all records, including invalid ones.

    ``existing_df`` is a previous result. Its rows for dates absent from ``arrivals`` contribute to the baselines.
    """
    time_keys = {
        "service_date": F.col("collected_at").cast("date"),
        "hour": F.hour("collected_at"),
    }
    hourly_df = (
        parse_countdowns(arrivals)
        .withColumns(time_keys)
        .groupBy(*FACT_KEY)
        .agg(
            F.avg("duration").alias("avg_duration"),
            F.stddev_samp("duration").alias("std_duration"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
            F.count("*").alias("sample_count"),
        )
    )
    if existing_df is None:
        return _with_delay(hourly_df)
    batch_dates = arrivals.select(
        time_keys["service_date"].alias("service_date")
    ).distinct()
    history = existing_df.select(*hourly_df.columns).join(
        batch_dates, "service_date", "left_anti"
    )
    return _with_delay(hourly_df.unionByName(history)).join(
        batch_dates, "service_date", "left_semi"
    )


def _compute_timestamped_means(arrivals: DataFrame) -> DataFrame:
    means = compute_hourly_means(
        hourly_totals(with_fact_key(filter_valid_records(arrivals), "received_at"))
    )
    return means.withColumn("ts", times.at_hour(F.col("service_date"), F.col("hour")))


def compute_arrival_delays(
    arrivals: DataFrame, end_date: dt.date | None = None
) -> DataFrame:
    """Compute hourly travel times of valid records with ``ts`` and ``delay``, ignoring all data after ``end_date``."""
    means = _compute_timestamped_means(arrivals)
    return _with_delay(
        means.filter(F.col("service_date") <= end_date) if end_date else means
    )


def build_arrival_features(arrivals: DataFrame) -> DataFrame:
    """Compute delays as in ``compute_arrival_delays``, adding delay flags and each segment's recent durations."""
    series = Series(SEGMENT_KEYS, ("ts", "line_id", "direction")).sized_for(
        arrivals.withColumnsRenamed(COLUMN_RENAMES)
    )
    # Compute the lags first so that the baseline window can reuse their shuffle.
    lagged = with_recent_durations(
        _compute_timestamped_means(arrivals).withColumn(
            "duration", F.col("avg_duration")
        ),
        series,
    )
    # Means of two-decimal values often fall exactly on a threshold. Round so floating-point error cannot flip a flag.
    flags = delay_indicators(F.round("delay", 6))
    flagged = _with_delay(lagged).withColumns(flags)
    return flagged.select(
        *TRACK_KEY,
        "ts",
        "duration",
        "baseline_duration",
        "delay",
        *flags,
        *RECENT_DURATIONS,
    )
