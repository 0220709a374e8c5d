"""Headways (the time between trains), derived from timetables with planned headways as the fallback."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.functions.times import headway_period, hour_category
from metrolag.operators.joins import lookup_join
from metrolag.workspace import checkpoint_dataframe

# Fallback when no source provides a headway.
DEFAULT_HEADWAY_S = 300

# The representative hour for each period of the day.
PERIOD_HOURS = {"rush_morning": 7, "rush_evening": 18, "normal": 10, "late_night": 21}

_NODE_KEY = ("station", "line")


def get_first_and_last_departures(departures: DataFrame) -> DataFrame:
    """Return each timetable's train count and its first and last departure by listed position.

    Aggregating strings requires a sort, so the input is filtered to the first and last rows beforehand.
    """
    departure = F.struct("position", "hour", "minute", "destination")
    train_count = F.sum(F.when(F.col("position") == 1, F.col("trains")))
    first_and_last = departures.filter("position = 1 OR position = trains")
    timetables = first_and_last.groupBy(
        "call_id", "day_type", "direction", *_NODE_KEY
    ).agg(
        train_count.cast("int").alias("trains"),
        F.min(departure).alias("first"),
        F.max(departure).alias("last"),
    )
    departure_cols = {}
    for prefix in ("first", "last"):
        departure_cols[f"{prefix}_time"] = F.format_string(
            "%02d:%02d", f"{prefix}.hour", f"{prefix}.minute"
        )
        departure_cols[f"{prefix}_destination"] = F.col(f"{prefix}.destination")
    return timetables.withColumns(departure_cols).drop("first", "last")


def compute_timetable_headways(timetables: DataFrame) -> DataFrame:
    """Compute the mean headway per hour from the latest timetable for each station and line.

    The gaps between an hour's ``minutes`` sum to the maximum minus the minimum, so no sorting is needed.
    """
    by_hour = timetables.filter("line IS NOT NULL").groupBy(
        "call_id", *_NODE_KEY, "day_type", "direction", "hour"
    )
    spans = by_hour.agg(
        F.expr("int(sum(array_size(minutes))) AS trains"),
        F.expr("max(array_max(minutes)) - min(array_min(minutes)) AS span"),
    )
    mean_headway = F.expr(
        f"int(coalesce(floor(try_divide(span, trains - 1) * 60), {DEFAULT_HEADWAY_S}))"
    )
    headways = (
        spans.filter("trains > 0").withColumn("headway_s", mean_headway).drop("span")
    )
    recency_rank = F.rank().over(
        Window.partitionBy(*_NODE_KEY).orderBy(F.desc("call_id"))
    )
    return (
        headways.withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age", "call_id")
    )


def compute_period_headways(
    stations: DataFrame, hourly_headways: DataFrame
) -> DataFrame:
    """Return the weekday headway per transfer station, line and period, and whether it was ``measured``."""
    map_entries = ", ".join(
        f"'{period}', {hour}" for period, hour in PERIOD_HOURS.items()
    )
    platforms = stations.filter("is_transfer").select(
        "station", F.explode("lines").alias("line")
    )
    platform_periods = platforms.selectExpr(
        "*", f"explode(map({map_entries})) AS (period, hour)"
    )
    weekday_headways = hourly_headways.filter(
        "day_type = 'weekday' AND direction = 'up'"
    )
    return platform_periods.join(
        weekday_headways, [*_NODE_KEY, "hour"], "left"
    ).selectExpr(
        *_NODE_KEY,
        "period",
        f"coalesce(headway_s, {DEFAULT_HEADWAY_S}) AS headway_s",
        "coalesce(trains > 1, false) AS measured",
    )


def with_line_headway(
    df: DataFrame, planned: DataFrame | None, line_col: str = "line"
) -> DataFrame:
    """Add the planned ``headway_s`` for each row's line and ``time_category``, falling back to the default."""
    if planned is None:
        return df.withColumn("headway_s", F.lit(DEFAULT_HEADWAY_S))
    headways = planned.selectExpr(
        f"line AS {line_col}",
        "time_category",
        "try_cast(headway_min * 60 AS int) AS headway_s",
    )
    joined = lookup_join(
        df, headways.filter("headway_s > 0"), [line_col, "time_category"]
    )
    return joined.fillna(DEFAULT_HEADWAY_S, "headway_s")


def _override_headways(
    df: DataFrame, origin: str, overrides: DataFrame, join_keys: list[str]
) -> DataFrame:
    valid_overrides = overrides.filter("headway_s > 0").selectExpr(
        *join_keys, "headway_s AS better_s"
    )
    updated_cols = {
        "headway_s": F.coalesce("better_s", "headway_s"),
        "origin": F.when(F.col("better_s").isNull(), F.col("origin")).otherwise(origin),
    }
    return (
        lookup_join(df, valid_overrides, join_keys)
        .withColumns(updated_cols)
        .drop("better_s")
    )


@dataclass(frozen=True)
class KnownHeadways:
    """Optional headway sources, in order of precedence."""

    hourly: DataFrame | None = None
    periods: DataFrame | None = None
    planned: DataFrame | None = None

    @classmethod
    def from_timetables(
        cls, timetables: DataFrame, stations: DataFrame, planned: DataFrame | None
    ) -> "KnownHeadways":
        """Build the sources from timetable hours with at least two trains in the up direction."""
        measured = checkpoint_dataframe(
            compute_timetable_headways(timetables).filter(
                "direction = 'up' AND trains > 1"
            )
        )
        return cls(
            measured,
            compute_period_headways(stations, measured).filter("measured"),
            planned,
        )

    def attach(self, slots: DataFrame) -> DataFrame:
        """Add the highest-priority ``headway_s`` and its ``origin`` per station, line, ``is_weekend`` and hour."""
        hour = F.col("hour")
        df = slots.withColumns(
            {
                "period": headway_period(hour),
                "time_category": hour_category(F.col("is_weekend"), hour),
            }
        )
        df = with_line_headway(df, self.planned).withColumn("origin", F.lit("line"))
        if self.periods is not None:
            df = _override_headways(df, "period", self.periods, [*_NODE_KEY, "period"])
        if self.hourly is not None:
            # Use the holiday timetable for both Saturday and Sunday.
            hourly = self.hourly.filter("day_type != 'saturday'").selectExpr(
                "*", "day_type = 'holiday' AS is_weekend"
            )
            df = _override_headways(
                df, "timetable", hourly, [*_NODE_KEY, "is_weekend", "hour"]
            )
        return df.select(*slots.columns, "headway_s", "origin")


def expand_day_type_hours(stops: DataFrame) -> DataFrame:
    """Return one row per station, line, day type (weekday or weekend) and hour of the day."""
    day_types = (
        stops.select(*_NODE_KEY)
        .distinct()
        .selectExpr("*", "explode(array(false, true)) AS is_weekend")
    )
    return day_types.selectExpr("*", "explode(sequence(0, 23)) AS hour")


def compute_category_headways(hourly_headways: DataFrame) -> DataFrame:
    """Average the timetable-derived ``headway_s`` values per station, line and time category."""
    measured = hourly_headways.filter("origin != 'line'")
    category = hour_category(F.col("is_weekend"), F.col("hour")).alias("time_category")
    return measured.groupBy(*_NODE_KEY, category).agg(
        F.avg("headway_s").cast("int").alias("headway_s")
    )
