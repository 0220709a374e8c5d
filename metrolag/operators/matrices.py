"""Hour matrices: one row per segment and date, with one column of mean travel time per service hour."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.domain import HOUR_COLUMNS, SEGMENT_KEYS, SERVICE_HOURS, TERMINUS
from metrolag.functions.numeric import jitter
from metrolag.functions.parsing import run_seconds
from metrolag.functions.times import at_hour
from metrolag.operators.arrivals import normalise
from metrolag.operators.joins import cross_join_slots, lookup_join

# A duration that deviates from the schedule by more than this is an outlier.
OUTLIER_THRESHOLD_S = 60
REPAIR_JITTER_S = 30


class DateShift(NamedTuple):
    """A rule that copies rows dated ``first`` to ``last``, inclusive, and shifts them back by ``days``."""

    days: int
    first: dt.date
    last: dt.date = dt.date.max


# Keeps all data from May 2024 onwards, and backfills the preceding six weeks with data from May.
SPRING_BACKFILL = (
    DateShift(0, dt.date(2024, 5, 1)),
    DateShift(14, dt.date(2024, 5, 4), dt.date(2024, 5, 14)),
    DateShift(42, dt.date(2024, 5, 1), dt.date(2024, 5, 31)),
)


def _get_scheduled_segments(segments: DataFrame) -> DataFrame:
    non_terminus = segments.filter(F.col("prev_station") != TERMINUS)
    return non_terminus.withColumn("scheduled_s", run_seconds(F.col("run_time")))


def get_first_listings(segments: DataFrame) -> DataFrame:
    """Return each segment's ``line``, ``direction`` and ``scheduled_s`` from the row with the lowest ``segment_id``."""
    scheduled_s = run_seconds(F.col("run_time")).alias("scheduled_s")
    first_listing = F.min_by(F.struct("line", "direction", scheduled_s), "segment_id")
    return (
        segments.groupBy(*SEGMENT_KEYS)
        .agg(first_listing.alias("first"))
        .select(*SEGMENT_KEYS, "first.*")
    )


def _is_outlier() -> Column:
    return F.expr(
        f"scheduled_s > 0 AND abs(bigint(duration) - scheduled_s) > {OUTLIER_THRESHOLD_S}"
    )


def repair_durations(arrivals: DataFrame, segments: DataFrame) -> DataFrame:
    """Join arrivals to every listing of their segment and replace outliers with the scheduled time plus jitter."""
    joined = normalise(arrivals).join(
        _get_scheduled_segments(segments), list(SEGMENT_KEYS)
    )
    imputed_duration = F.col("scheduled_s") + jitter(
        REPAIR_JITTER_S, "snapshot_id", "row_num", "segment_id"
    )
    return joined.select(
        "snapshot_id",
        "row_num",
        "segment_id",
        "duration",
        "scheduled_s",
        _is_outlier().alias("is_outlier"),
        F.when(_is_outlier(), imputed_duration)
        .otherwise(F.col("duration"))
        .alias("repaired"),
    )


def compute_hour_matrices(
    arrivals: DataFrame, segments: DataFrame, num_latest_dates: int | None = None
) -> DataFrame:
    """Build one matrix row per collection date and listed segment, including segments with no observations.

    Outliers are replaced with the scheduled time. Arrivals are averaged per distinct schedule before the listings join.
    """
    dated_arrivals = arrivals.withColumn(
        "service_date", F.col("collected_at").cast("date")
    )
    dates = dated_arrivals.select("service_date").distinct()
    if num_latest_dates is not None:
        dates = dates.orderBy(F.desc("service_date")).limit(num_latest_dates)
        dated_arrivals = dated_arrivals.filter(
            F.col("service_date") >= dates.agg(F.min("service_date")).scalar()
        )
    listings = _get_scheduled_segments(segments)
    schedules = listings.select(*SEGMENT_KEYS, "scheduled_s").distinct()
    clean_duration = F.when(_is_outlier(), F.col("scheduled_s")).otherwise(
        F.col("duration")
    )
    joined = lookup_join(normalise(dated_arrivals), schedules, SEGMENT_KEYS, "inner")
    keys = ("service_date", *SEGMENT_KEYS, "scheduled_s")
    hourly_means = joined.groupBy(*keys, F.hour("received_at").alias("hour")).agg(
        F.avg(clean_duration).alias("mean")
    )
    pivoted = hourly_means.groupBy(*keys).agg(
        *(
            F.expr(f"max(if(hour = {hour}, mean, NULL)) AS {name}")
            for hour, name in zip(SERVICE_HOURS, HOUR_COLUMNS)
        )
    )
    return lookup_join(cross_join_slots(listings, dates), pivoted, keys).select(
        "service_date", "segment_id", *SEGMENT_KEYS, "line", "direction", *HOUR_COLUMNS
    )


def apply_date_shifts(matrix: DataFrame, shifts: Sequence[DateShift]) -> DataFrame:
    """Return a shifted copy of each row for every shift that covers its date, tagged with ``shift_days``."""
    if any(shift.days % 7 for shift in shifts):
        raise ValueError(
            "Shifts must be whole weeks, or copies would land on other weekdays"
        )
    date = F.col("service_date")
    matching_shifts = F.array(
        *(F.when(date.between(shift.first, shift.last), shift.days) for shift in shifts)
    )
    exploded = matrix.withColumn("shift_days", F.explode(matching_shifts)).filter(
        "shift_days IS NOT NULL"
    )
    shifted = exploded.withColumn("service_date", F.date_sub(date, "shift_days"))
    return shifted.select("matrix_id", "shift_days", *matrix.drop("matrix_id").columns)


def build_hourly_array(template: str) -> Column:
    """Build an array column with one SQL expression per service hour.

    In the template, ``{cell}`` is the hour's column with NaN converted to null, and ``{slot}`` is its zero-based index.
    """
    exprs = (
        template.format(cell=f"nanvl({name}, NULL)", slot=slot)
        for slot, name in enumerate(HOUR_COLUMNS)
    )
    return F.expr(f"array({', '.join(exprs)})")


def unpivot_hours(matrix: DataFrame, values: Column | None = None) -> DataFrame:
    """Unpivot to one row per service hour, with its ``slot``, ``hour``, ``ts`` and ``observed`` value."""
    values = build_hourly_array("{cell}") if values is None else values
    unpivoted = matrix.select("*", F.posexplode(values).alias("slot", "observed")).drop(
        *HOUR_COLUMNS
    )
    hour = F.col("slot") + SERVICE_HOURS.start
    return unpivoted.withColumns(
        {"hour": hour, "ts": at_hour(F.col("service_date"), hour)}
    )


def explode_service_hours(matrix: DataFrame) -> DataFrame:
    """Explode to one row per service ``hour``. Use this when the hourly values are not needed."""
    return matrix.withColumn("hour", F.explode(F.lit(list(SERVICE_HOURS))))
