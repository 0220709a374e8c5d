"""Reconcile the two live feeds by matching train positions from the map to arrival records at the same station.

Uses a stream-stream join with watermarks on both sides. A position is published as unmatched as soon as it arrives,
and that row is retracted when a match is found. If the join evicts the position without a match, the row is marked
``settled``: only a late record can still change it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.nodes import feed_line_id
from metrolag.functions.numeric import floor_div
from metrolag.functions.times import HOUR, MINUTE, from_micros, to_micros
from metrolag.operators.joins import repartition_for_compute
from metrolag.sources.polls import MAP_FEED, is_successful_poll
from metrolag.sources.position_html import parse_train_positions
from metrolag.streaming.revised_table import TimePartitionedTable
from metrolag.streaming.runner import Pace
from metrolag.streaming.watermarks import Batch, with_event_time

TOLERANCE_MIN = 5

# The join key includes a time bucket to reduce skew at busy stations and limit the state scanned for each row.
_TIME_BUCKET_SIZE = 20 * MINUTE

_MAP_LAYER_PATTERN = r"\Aline([0-9]{1,18})_map\z"
_POSITION_COLUMNS = ("poll_id", "position", "seen_at", "line_id", "train", "station")


def _prepare_positions(polls: DataFrame) -> DataFrame:
    pages = repartition_for_compute(
        polls.filter((F.col("feed") == MAP_FEED) & is_successful_poll()), "poll_id"
    )
    line_id = feed_line_id(
        F.regexp_extract("line_name", _MAP_LAYER_PATTERN, 1).try_cast("bigint")
    )
    positions = parse_train_positions(pages).withColumns(
        {"line_id": line_id, "at": to_micros("seen_at")}
    )
    return positions.select("at", "line_id", "station", "train", "poll_id", "position")


def _prepare_arrivals(arrivals: DataFrame) -> DataFrame:
    valid_arrivals = arrivals.dropna(subset=["subway_id", "arvl_msg3"]).withColumn(
        "at", to_micros("collected_at")
    )
    aliases = ("subway_id AS line_id", "arvl_msg3 AS station", "btrain_no AS train")
    return valid_arrivals.selectExpr("at", *aliases, "snapshot_id", "row_num")


def _join_positions_to_arrivals(
    positions: DataFrame, records: DataFrame, watermark_delay_min: int
) -> DataFrame:
    """Left join positions to arrival records, in streaming or batch mode. Duplicate rows produce duplicate matches."""
    tolerance = TOLERANCE_MIN * MINUTE
    event_micros = F.col("at")
    time_buckets = F.sequence(
        floor_div(event_micros - tolerance, _TIME_BUCKET_SIZE),
        floor_div(event_micros + tolerance, _TIME_BUCKET_SIZE),
    )
    position_events = with_event_time(
        positions.withColumn("slot", floor_div(event_micros, _TIME_BUCKET_SIZE)),
        watermark_delay_min,
        "seen",
    )
    arrival_columns = (
        "line_id AS told_line",
        "station AS told_station",
        "train AS told_train",
        "snapshot_id",
        "row_num",
        "at",
    )
    arrival_events = with_event_time(
        records.selectExpr(*arrival_columns).withColumn(
            "told_slot", F.explode(time_buckets)
        ),
        watermark_delay_min,
        "told",
    )
    interval = f"INTERVAL {TOLERANCE_MIN} MINUTES"
    join_condition = f"""
        line_id = told_line AND station = told_station AND slot = told_slot
        AND told >= seen - {interval} AND told <= seen + {interval}
    """
    same_train = F.expr(
        "nvl2(snapshot_id, coalesce(train = told_train, false), NULL) AS same_train"
    )
    joined = position_events.join(
        arrival_events.drop("at"), F.expr(join_condition), "left"
    ).withColumn("seen_at", from_micros(event_micros))
    return joined.select(
        *_POSITION_COLUMNS,
        "snapshot_id",
        "row_num",
        same_train,
        F.lit(True).alias("settled"),
    )


def _deduplicate_matches(df: DataFrame) -> DataFrame:
    """Return the distinct matches, plus one row for each position that has no match."""
    matches = df.filter("snapshot_id IS NOT NULL").distinct()
    unmatched = (
        df.filter("snapshot_id IS NULL")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("settled").alias("settled"))
    )
    matched_keys = matches.select("poll_id", "position").distinct()
    return matches.unionByName(
        unmatched.join(matched_keys, matched_keys.columns, "left_anti"),
        allowMissingColumns=True,
    )


def stream_position_matches(
    polls: DataFrame, arrivals: DataFrame, folder: str, pace: Pace, lateness_min: int
) -> DataFrame:
    """Maintain one row per position and arrival record that match on line and station within the time tolerance.

    ``same_train`` indicates whether the train numbers also match. An unmatched position has one row with nulls.
    """
    tolerance = TOLERANCE_MIN * MINUTE
    watermark_delay_min = lateness_min + 2 * TOLERANCE_MIN + HOUR // MINUTE
    is_position = F.isnotnull("poll_id")

    def merge(existing: DataFrame, batch: Batch) -> DataFrame:
        new_positions = batch.rows.filter(is_position).withColumn(
            "seen_at", from_micros("at")
        )
        pending = new_positions.select(
            *_POSITION_COLUMNS, F.lit(False).alias("settled")
        )
        return _deduplicate_matches(
            existing.union(batch.updates).unionByName(pending, allowMissingColumns=True)
        )

    def rebuild(journal: DataFrame, watermark: int) -> DataFrame:
        joined = _join_positions_to_arrivals(
            journal.filter(is_position).select(*positions.columns),
            journal.filter(~is_position),
            watermark_delay_min,
        )
        is_settled = F.isnotnull("snapshot_id") | (
            to_micros("seen_at") + tolerance < watermark
        )
        return _deduplicate_matches(joined.withColumn("settled", is_settled))

    positions = _prepare_positions(polls)
    records = _prepare_arrivals(arrivals)
    table = TimePartitionedTable(
        folder, "seen_at", HOUR, merge, rebuild, back=tolerance, ahead=tolerance
    )
    combined_input = positions.unionByName(records, allowMissingColumns=True)
    return table.follow(
        combined_input,
        _join_positions_to_arrivals(positions, records, watermark_delay_min),
        pace,
    )
