"""Time series conversion and gap filling for hourly matrices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS, SERVICE_HOURS
from metrolag.functions.numeric import jitter
from metrolag.operators.joins import lookup_join, repartition_for_compute
from metrolag.operators.matrices import (
    get_first_listings,
    unpivot_hours,
    build_hourly_array,
)
from metrolag.operators.ordering import Series

SCHEDULE_JITTER_S = 10

# Data is sparse on the first days of a series and still being collected on the last day.
WARM_UP_DAYS = 3


def fill_with_schedule(matrix: DataFrame, segments: DataFrame) -> DataFrame:
    """Impute missing durations with the scheduled run time plus a deterministic per-segment jitter."""
    schedules = (
        get_first_listings(segments)
        .filter("scheduled_s > 0")
        .select(*SEGMENT_KEYS, "scheduled_s")
    )
    fill_value = F.col("scheduled_s") + jitter(SCHEDULE_JITTER_S, *SEGMENT_KEYS)
    cells = unpivot_hours(lookup_join(matrix, schedules, SEGMENT_KEYS))
    return cells.withColumn("duration", F.coalesce("observed", fill_value))


def build_series_after_warm_up(matrix: DataFrame) -> DataFrame:
    """Build a forward-filled hourly series per segment and direction, excluding its warm-up days and last day."""
    series = Series((*SEGMENT_KEYS, "direction"), ("ts", "matrix_id")).sized_for(
        matrix, len(SERVICE_HOURS)
    )
    dates = matrix.groupBy(*series.keys).agg(
        F.sort_array(F.collect_set("service_date")).alias("dates")
    )
    date_ranges = dates.selectExpr(
        *series.keys,
        f"get(dates, {WARM_UP_DAYS}) AS first",
        "element_at(dates, -1) AS last",
    )
    trimmed = lookup_join(matrix, date_ranges, series.keys, "inner").filter(
        "service_date >= first AND service_date < last"
    )
    cells = unpivot_hours(series.gather(trimmed)).selectExpr(
        "matrix_id", "ts", *series.keys, "observed AS duration"
    )
    return series.fill_forward(cells, "duration")


def compute_daily_means(matrix: DataFrame) -> DataFrame:
    """Aggregate to one row per segment and date with the ``means`` of each service hour, partitioned by segment.

    The output size per segment is bounded by the number of dates, regardless of input skew.
    """
    return repartition_for_compute(
        matrix.groupBy(*SEGMENT_KEYS, "service_date").agg(
            build_hourly_array("avg({cell})").alias("means")
        ),
        *SEGMENT_KEYS,
    )


def resample_hourly(daily_means: DataFrame) -> DataFrame:
    """Resample ``compute_daily_means`` output hourly from the first to the last observation, forward-filling gaps."""
    observations = unpivot_hours(daily_means, F.col("means")).filter(
        "observed IS NOT NULL"
    )
    next_ts = F.lead("ts").over(Window.partitionBy(*SEGMENT_KEYS).orderBy("ts"))
    intervals = observations.withColumn(
        "hours", F.coalesce(F.timestamp_diff("HOUR", "ts", next_ts), F.lit(1))
    )
    return intervals.withColumn(
        "age", F.expr("explode(sequence(0, int(hours) - 1))")
    ).selectExpr(
        *SEGMENT_KEYS,
        "timestampadd(HOUR, age, ts) AS ts",
        "if(age = 0, observed, NULL) AS observed",
        "observed AS duration",
    )
