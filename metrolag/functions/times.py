"""Calendar and time-of-day expressions, all independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolag.functions.numeric import snap_to_zero

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Congestion weights for each rush hour, on the two scales used by the delay models.
RUSH_SCORES = {7: 0.8, 8: 1.0, 9: 0.9, 18: 0.9, 19: 1.0, 20: 0.8}
RUSH_INTENSITIES = {7: 0.7, 8: 1.0, 9: 0.8, 18: 0.8, 19: 1.0, 20: 0.7}

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def to_micros(time: Column | str) -> Column:
    """Convert a local timestamp to microseconds since the epoch, without time zone conversion."""
    elapsed = (F.col(time) if isinstance(time, str) else time) - F.expr(_EPOCH)
    return (elapsed.cast("decimal(18, 6)") * SECOND).cast("bigint")


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the epoch to a local timestamp. Inverse of ``to_micros``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def at_hour(date: Column, hour: Column) -> Column:
    """Build a local timestamp from a date and an hour."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def period_start(time: Column, minutes: int) -> Column:
    """Truncate a local timestamp to an interval of the given length, aligned to midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    midnight = time.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(time.cast("date"))


def is_weekend(dayofweek: Column) -> Column:
    return dayofweek >= 5


def is_morning_rush(hour: Column) -> Column:
    return hour.isin(7, 8, 9)


def is_evening_rush(hour: Column) -> Column:
    return hour.isin(18, 19, 20)


def date_features(date: Column) -> dict[str, Column]:
    """Return the calendar features of a date, keyed by column name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.day(date),
        "dayofweek": F.weekday(date),
        "dayofweek_name": F.get(F.lit(list(DAY_NAMES)), F.weekday(date)),
    }


def time_flags(dayofweek: Column, hour: Column) -> dict[str, Column]:
    """Return weekend, rush-hour and late-night flags as 0/1 indicators, keyed by column name."""
    morning = is_morning_rush(hour)
    evening = is_evening_rush(hour)
    flags = {
        "is_weekend": is_weekend(dayofweek),
        "is_morning_rush": morning,
        "is_evening_rush": evening,
        "is_rush_hour": morning | evening,
        "is_late_night": hour >= 22,
    }
    return {name: flag.cast("int") for name, flag in flags.items()}


def continuous_time_features(dayofweek: Column, hour: Column) -> dict[str, Column]:
    """Return continuous time features by column name. Sine/cosine encoding keeps a cycle's end next to its start."""
    features = {}
    for name, angle in (
        ("hour", hour * math.tau / 24),
        ("dow", dayofweek * math.tau / 7),
    ):
        features[f"{name}_sin"] = snap_to_zero(F.sin(angle))
        features[f"{name}_cos"] = snap_to_zero(F.cos(angle))
    for name, weights in (
        ("rush_score", RUSH_SCORES),
        ("rush_intensity", RUSH_INTENSITIES),
    ):
        features[name] = F.get(F.lit([weights.get(h, 0.0) for h in range(24)]), hour)
    features["weekend_hour"] = is_weekend(dayofweek).cast("int") * hour
    return features


def hour_category(weekend: Column, hour: Column) -> Column:
    """Return the time category used to plan delays and headways.

    Rush hours here end one hour earlier than in the delay features.
    """
    return (
        F.when(weekend, "weekend")
        .when(hour.isin(7, 8, 18, 19), "rush_hour")
        .when((hour >= 22) | (hour < 5), "late_night")
        .otherwise("normal")
    )


def time_category(time: Column) -> Column:
    """Return the time category of a local timestamp."""
    return hour_category(is_weekend(day_of_week(time)), F.hour(time))


def headway_period(hour: Column) -> Column:
    """Return the period of the day used as the lookup key for timetable headways."""
    return (
        F.when(is_morning_rush(hour), "rush_morning")
        .when(is_evening_rush(hour), "rush_evening")
        .when((hour >= 21) | (hour <= 5), "late_night")
        .otherwise("normal")
    )
