"""Calendar-aware timetable lookups for the previous and next departure at a given time.

A *platform* is a station, line and direction. Its departures are listed per ``day_type`` as offsets from midnight
of a *service day* of that type, so hour 24 falls on the next day. A *schedule* holds the departures of one day type
that share a ``shift``, the offset in days from their service day. Days are counted from the Unix epoch.
"""

import datetime as dt
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.domain import DOWN_DIRECTIONS, UP_DIRECTIONS
from metrolag.functions.nodes import feed_line_id
from metrolag.functions.numeric import floor_div
from metrolag.functions.times import MINUTE, SECOND, from_micros, to_micros
from metrolag.operators.arrivals import filter_valid_records
from metrolag.operators.joins import lookup_join
from metrolag.operators.time_joins import as_of_join
from metrolag.workspace import Scratch, materialize

PLATFORM_KEY = ("station", "line", "direction")
SCHEDULE_KEY = ("day_type", "shift")
DAY_MINUTES = 24 * 60

# The default day type for each day of the week, overridden on holidays. Epoch day 0 was a Thursday.
DAY_TYPES = WEEKDAY, SATURDAY, HOLIDAY = ("weekday", "saturday", "holiday")
_DEFAULT_DAY_TYPES = (WEEKDAY, WEEKDAY, SATURDAY, HOLIDAY, WEEKDAY, WEEKDAY, WEEKDAY)

# Bucket width for the as-of join on a platform's minute of day.
_BUCKET_MINUTES = 240


@dataclass(frozen=True)
class ServiceCalendar:
    """Maps days to timetable day types. ``holidays`` holds distinct days, so its size is bounded by the date range."""

    holidays: frozenset[int] = frozenset()

    @classmethod
    def from_table(cls, holidays: DataFrame) -> "ServiceCalendar":
        dates = holidays.select("holiday_date").dropna().distinct().collect()
        return cls(frozenset((date - dt.date(1970, 1, 1)).days for [date] in dates))

    def type_of(self, day: int) -> str:
        return HOLIDAY if day in self.holidays else _DEFAULT_DAY_TYPES[day % 7]

    def _distances(self, day: int, step: int) -> list[int]:
        return [
            next(n for n in count() if self.type_of(day + step * n) == day_type)
            for day_type in DAY_TYPES
        ]

    def runs(self, day_type: Column, day: Column) -> Column:
        """Return whether ``day`` has the given ``day_type``, an index into ``DAY_TYPES``."""
        default_type = F.get(
            F.lit([DAY_TYPES.index(name) for name in _DEFAULT_DAY_TYPES]),
            F.pmod(day, F.lit(7)).cast("int"),
        )
        return day_type == F.when(
            day.isin(*self.holidays), DAY_TYPES.index(HOLIDAY)
        ).otherwise(default_type)

    def nearest(self, day_type: Column, day: Column, step: int) -> Column:
        """Return the nearest day of ``day_type`` on or after ``day`` (``step=1``), or on or before it (``step=-1``).

        The offsets repeat weekly, except on the few days where a holiday affects the search.
        """
        weekly_offsets = [
            ServiceCalendar()._distances(weekday, step) for weekday in range(7)
        ]
        affected_days = sorted(
            {
                holiday - step * offset
                for holiday in self.holidays
                for offset in range(7)
            }
        )
        map_entries = (
            f"{affected_day}L, array{tuple(self._distances(affected_day, step))}"
            for affected_day in affected_days
        )
        overrides = F.expr(
            f"cast(map({', '.join(map_entries)}) AS map<bigint, array<int>>)"
        )
        default_offsets = F.get(
            F.lit(weekly_offsets), F.pmod(day, F.lit(7)).cast("int")
        )
        return day + step * F.get(
            F.when(day.isin(*affected_days), overrides[day]).otherwise(default_offsets),
            day_type,
        )


def get_current_schedules(timetables: DataFrame) -> DataFrame:
    """Build each platform's schedules, with sorted ``minutes`` of day, from ``planner.parse_departure_minutes`` output.

    Only the latest non-empty timetable per station and line is used; gaps are not filled from older versions.
    ``day_type`` is encoded as an index into ``DAY_TYPES``.
    """
    with Scratch() as scratch:
        hourly_departures = scratch.store(
            timetables.filter("line IS NOT NULL AND size(minutes) > 0")
        )
        latest_calls = hourly_departures.groupBy("station", "line").agg(
            F.max("call_id").alias("call_id")
        )
        minutes_since_midnight = F.col("hour").cast("bigint") * 60 + F.col("minute")
        departures = hourly_departures.join(
            latest_calls, "call_id", "left_semi"
        ).withColumn("minute", F.explode("minutes"))
        by_schedule = departures.groupBy(
            *PLATFORM_KEY,
            (F.array_position(F.lit(list(DAY_TYPES)), F.col("day_type")) - 1)
            .cast("int")
            .alias("day_type"),
            floor_div(minutes_since_midnight, DAY_MINUTES).alias("shift"),
        )
        minutes = F.collect_set(
            F.pmod(minutes_since_midnight, F.lit(DAY_MINUTES)).cast("int")
        )
        return materialize(by_schedule.agg(F.sort_array(minutes).alias("minutes")))


def compute_expected_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return valid records with their expected arrival time and ``direction`` mapped to the timetable's values."""
    direction = F.col("direction")
    return filter_valid_records(arrivals).select(
        "snapshot_id",
        "row_num",
        "station",
        "line_id",
        F.when(direction.isin(*UP_DIRECTIONS), "up")
        .when(direction.isin(*DOWN_DIRECTIONS), "down")
        .alias("direction"),
        F.timestamp_add("SECOND", "duration", "received_at").alias("expected_at"),
    )


def with_timetable_lag(
    expected_arrivals: DataFrame, schedules: DataFrame, calendar: ServiceCalendar
) -> DataFrame:
    """Add the platform's most recent departure, ``scheduled_at``, and the elapsed ``lag_s`` to each distinct arrival.

    Departures are never expanded per date. An as-of join on minute of day searches the schedules active on the
    arrival date. The last departure of each schedule's most recent earlier day serves as a fallback.
    """
    platform_keys = ["station", "line_id", "direction"]
    schedules = schedules.withColumn("line_id", feed_line_id(F.col("line")))
    summary = F.struct(*SCHEDULE_KEY, F.array_max("minutes").alias("last"))
    schedule_summaries = schedules.groupBy(*platform_keys).agg(
        F.collect_list(summary).alias("sheets")
    )
    epoch_minute = floor_div(to_micros("expected_at"), MINUTE)
    day = F.col("day")
    time_cols = {
        "day": floor_div(epoch_minute, DAY_MINUTES),
        "minute": F.pmod(epoch_minute, F.lit(DAY_MINUTES)).cast("int"),
    }

    def get_last_departure_before_day(schedule: Column) -> Column:
        service_day = calendar.nearest(
            schedule["day_type"], day - schedule["shift"] - 1, -1
        )
        return (service_day + schedule["shift"]) * DAY_MINUTES + schedule["last"]

    active_schedules = F.filter(
        "sheets",
        lambda schedule: calendar.runs(schedule["day_type"], day - schedule["shift"]),
    )
    probes = lookup_join(
        expected_arrivals.withColumns(time_cols), schedule_summaries, platform_keys
    ).select(
        *expected_arrivals.columns,
        *time_cols,
        F.array_max(F.transform("sheets", get_last_departure_before_day)).alias(
            "earlier"
        ),
        F.inline_outer(active_schedules),
    )
    departures = schedules.select(
        *platform_keys, *SCHEDULE_KEY, F.explode("minutes").alias("minute")
    ).selectExpr("*", "minute AS today")
    matched = as_of_join(
        materialize(probes),
        departures,
        [*platform_keys, *SCHEDULE_KEY],
        "minute",
        _BUCKET_MINUTES,
    )
    latest_departure = (
        F.max(F.greatest("earlier", day * DAY_MINUTES + F.col("today"))) * MINUTE
    )
    return matched.groupBy(*expected_arrivals.columns).agg(
        from_micros(latest_departure).alias("scheduled_at"),
        floor_div(to_micros("expected_at") - latest_departure, SECOND).alias("lag_s"),
    )


def with_default_schedules(
    platforms: DataFrame, schedules: DataFrame, headway_min: int
) -> DataFrame:
    """Return each distinct platform's schedules. Missing day types default to a fixed headway starting at midnight."""
    platform_day_types = platforms.select(
        *PLATFORM_KEY, F.explode(F.lit(list(range(len(DAY_TYPES))))).alias("day_type")
    ).distinct()
    minutes = F.coalesce(
        "minutes", F.expr(f"sequence(0, {DAY_MINUTES - 1}, {headway_min})")
    )
    return (
        platform_day_types.join(schedules, platform_day_types.columns, "left")
        .fillna(0, "shift")
        .withColumn("minutes", minutes)
    )


def build_departure_boards(schedules: DataFrame) -> DataFrame:
    """Build each platform's ``board``, an index that lets ``next_departure`` look up departures without a search.

    Each schedule's entry holds its ``first`` minute and, per hour, a departure bitmask and the next departure after that hour.
    """
    departures = schedules.select(
        *PLATFORM_KEY, *SCHEDULE_KEY, F.explode("minutes").alias("minute")
    )
    hourly_masks = departures.groupBy(
        *PLATFORM_KEY, *SCHEDULE_KEY, F.expr("minute div 60 AS hour")
    ).agg(
        F.expr("bit_or(shiftleft(1L, minute % 60)) AS bits"),
        F.min("minute").alias("first"),
    )
    schedule_hours = hourly_masks.groupBy(*PLATFORM_KEY, *SCHEDULE_KEY).agg(
        F.collect_list(F.struct("hour", "bits", "first")).alias("hours")
    )
    entry_sql = f"""struct(
        {", ".join(SCHEDULE_KEY)},
        array_min(hours.first) AS first,
        transform(sequence(0, 23), hour -> coalesce(get(filter(hours, own -> own.hour = hour), 0).bits, 0)) AS bits,
        transform(sequence(0, 23), hour -> array_min(filter(hours, own -> own.hour > hour).first)) AS later
    )"""
    return schedule_hours.groupBy(*PLATFORM_KEY).agg(
        F.collect_list(F.expr(entry_sql)).alias("board")
    )


def next_departure(
    board: Column, ready_at: Column, calendar: ServiceCalendar
) -> Column:
    """Return the board's first departure at or after ``ready_at``, possibly on a later day. Both are in microseconds."""
    epoch_minute = -floor_div(-ready_at, MINUTE)
    day = floor_div(epoch_minute, DAY_MINUTES)
    minute = F.pmod(epoch_minute, F.lit(DAY_MINUTES)).cast("int")
    hour = (minute / 60).cast("int")

    def get_earliest_departure(schedule: Column) -> Column:
        remaining_bits = F.call_function(
            "shiftright", F.get(schedule["bits"], hour), minute % 60
        )
        # The number of trailing zero bits is the wait in minutes.
        next_in_hour = F.when(
            remaining_bits != 0,
            minute
            + F.bit_count(F.bitwise_not(remaining_bits).bitwiseAND(remaining_bits - 1)),
        )
        service_day = day - schedule["shift"]
        next_today = F.when(
            calendar.runs(schedule["day_type"], service_day),
            F.coalesce(next_in_hour, F.get(schedule["later"], hour)),
        )
        next_active_day = (
            calendar.nearest(schedule["day_type"], service_day + 1, 1)
            + schedule["shift"]
        )
        return F.coalesce(
            day * DAY_MINUTES + next_today,
            next_active_day * DAY_MINUTES + schedule["first"],
        )

    return F.array_min(F.transform(board, get_earliest_departure)) * MINUTE
