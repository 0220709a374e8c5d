"""Raw arrival records: validation, deduplication and station arrival boards."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import SERVICE_HOURS, TERMINUS
from metrolag.functions.parsing import feed_time, evaluate_once, whole_number
from metrolag.sources.tables import FEED_FIELDS

# The feed reports a train's current location. That location is treated as the previous station, and the arrival
# countdown as the travel time from there.
COLUMN_RENAMES = {
    "statn_nm": "station",
    "arvl_msg3": "prev_station",
    "subway_id": "line_id",
    "updn_line": "direction",
}
NORMALISED_COLUMNS = (*COLUMN_RENAMES.values(), "duration", "received_at")

BOARD_SIZE = 5
_BOARD_FIELDS = {
    "subway_id": "line_id",
    "updn_line": "direction",
    "btrain_no": "train",
    "barvl_dt": "countdown",
    "arvl_msg2": "message",
}
_BOARD_ENTRY_COLUMNS = (
    "station",
    "snapshot_id",
    "row_num",
    "collected_at",
    *_BOARD_FIELDS.values(),
)
BOARD_COLUMNS = (
    "station",
    "position",
    "snapshot_id",
    "collected_at",
    *_BOARD_FIELDS.values(),
)


@dataclass(frozen=True)
class CleaningOptions:
    """Optional cleaning steps applied before aggregation.

    ``drop_copies`` deduplicates records on all feed fields. ``drop_unreadable`` drops records whose countdown
    cannot be parsed as an integer instead of treating it as 0.
    """

    drop_copies: bool = False
    drop_unreadable: bool = False

    def distinct(self, records: DataFrame, *extra_keys: str) -> DataFrame:
        """Select ``extra_keys`` and the feed fields, deduplicating if ``drop_copies`` is set."""
        selected_df = records.select(*extra_keys, *FEED_FIELDS)
        return selected_df.distinct() if self.drop_copies else selected_df

    def keeps(self) -> Column:
        return has_countdown() if self.drop_unreadable else F.lit(True)


def has_countdown() -> Column:
    return whole_number(F.col("barvl_dt")).isNotNull()


def normalise(records: DataFrame) -> DataFrame:
    """Rename and cast feed columns to the domain schema. An unparseable countdown becomes a ``duration`` of 0."""
    duration = F.coalesce(whole_number(F.col("barvl_dt")), F.lit(0))
    parsed_df = records.withColumn(
        "received_at", evaluate_once(feed_time(F.col("recptn_dt")))
    )
    return parsed_df.withColumn("duration", duration).withColumnsRenamed(COLUMN_RENAMES)


def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid record must meet, in evaluation order, keyed by failure reason."""
    return {
        "bad_time": F.col("received_at").isNotNull(),
        "off_hours": F.hour("received_at") >= SERVICE_HOURS.start,
        "no_station": F.col("station") != "",
        "no_prev_station": ~F.col("prev_station").isin("", " "),
        "terminus": F.col("prev_station") != TERMINUS,
    }


def with_verdict(records: DataFrame) -> DataFrame:
    """Normalise feed records and add a ``verdict``: the first failed validation rule, or ``valid``."""
    failures = (
        F.when(condition, None).otherwise(reason)
        for reason, condition in _build_validation_rules().items()
    )
    return normalise(records).withColumn(
        "verdict", F.coalesce(*failures, F.lit("valid"))
    )


def with_strict_verdict(records: DataFrame) -> DataFrame:
    """Apply ``with_verdict``, keeping the feed's column names.

    An unparseable countdown gives a null ``duration`` and marks an otherwise valid record as ``unreadable``.
    """
    verdict = F.when(
        (F.col("verdict") == "valid") & ~has_countdown(), "unreadable"
    ).otherwise(F.col("verdict"))
    validated_df = with_verdict(records).withColumns(
        {"duration": whole_number(F.col("barvl_dt")), "verdict": verdict}
    )
    return validated_df.withColumnsRenamed(
        {name: field for field, name in COLUMN_RENAMES.items()}
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the normalised records that pass validation. The station name filters are pushed down to the scan."""
    return reduce(
        DataFrame.where, _build_validation_rules().values(), normalise(records)
    )


def parse_countdowns(arrivals: DataFrame) -> DataFrame:
    """Rename feed columns and parse the countdown into ``duration`` (null if unparseable), without validation."""
    return arrivals.withColumnsRenamed(COLUMN_RENAMES).withColumn(
        "duration", whole_number(F.col("barvl_dt"))
    )


def cast_raw_arrivals(arrivals: DataFrame) -> DataFrame:
    """Cast every record's numeric fields to integers and add the year, month and day of collection."""
    return parse_countdowns(arrivals).select(
        F.col("collected_at").alias("collection_time"),
        "station",
        "prev_station",
        whole_number(F.col("line_id")).alias("line_id"),
        "direction",
        F.col("duration").alias("arrival_time"),
        whole_number(F.col("arvl_cd")).alias("arrival_code"),
        *(
            F.expr(f"{part}(date(collected_at)) AS {part}")
            for part in ("year", "month", "day")
        ),
    )


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate on the feed fields, keeping the first occurrence and the occurrence count as ``copies``."""
    first_seen = F.min(F.struct("collected_at", "snapshot_id", "row_num")).alias(
        "first"
    )
    # This is a sort-based aggregate. A leading hash key resolves most comparisons without comparing strings.
    records = arrivals.groupBy(F.xxhash64(*FEED_FIELDS), *FEED_FIELDS).agg(
        first_seen, F.count("*").alias("copies")
    )
    return records.select(
        "first.snapshot_id",
        "first.row_num",
        "first.collected_at",
        *FEED_FIELDS,
        "copies",
    )


def select_board_entries(
    arrivals: DataFrame, stations: list[str] | None = None
) -> DataFrame:
    """Select the records eligible for an arrival board, optionally filtered to the given stations."""
    entries = arrivals.withColumnsRenamed(
        {"statn_nm": "station", **_BOARD_FIELDS}
    ).filter("station != ''")
    if stations is not None:
        entries = entries.filter(F.col("station").isin(stations))
    return entries.select(*_BOARD_ENTRY_COLUMNS)


def current_boards(entries: DataFrame) -> DataFrame:
    """Return the first five entries of each station's latest snapshot, with their ``position``.

    The output can be passed back in with newer entries for incremental updates. The rank limit is applied before
    the shuffle by station, so each task shuffles at most five rows even for a skewed station.
    """
    latest_first = Window.partitionBy("station").orderBy(
        F.desc("collected_at"), F.desc("snapshot_id"), "row_num"
    )
    ranked = entries.distinct().withColumn(
        "position", F.row_number().over(latest_first)
    )
    top_entries = ranked.filter(F.col("position") <= BOARD_SIZE)
    snapshot = F.struct("collected_at", "snapshot_id")
    is_current = snapshot == F.max(snapshot).over(Window.partitionBy("station"))
    return (
        top_entries.withColumn("is_current", is_current)
        .filter("is_current")
        .drop("is_current")
    )
