"""Sliding-window delay aggregates per line, for the live dashboard."""

from pyspark.sql import DataFrame

from metrolag.functions.times import HOUR, MINUTE
from metrolag.operators.record_delays import (
    SLIDE_MIN,
    WINDOW_MIN,
    aggregate_line_windows,
)
from metrolag.streaming.revised_table import TimePartitionedTable, upsert
from metrolag.streaming.runner import Pace
from metrolag.streaming.watermarks import is_ahead, with_event_time


def stream_line_delays(
    delays: DataFrame, folder: str, pace: Pace, lateness_min: int
) -> DataFrame:
    """Incrementally compute ``aggregate_line_windows`` over a stream of ``compute_record_delays`` output.

    Chains two stateful operators: deduplication, then windowed aggregation. A window is published on every update,
    so the latest windows do not wait for the watermark.
    """
    records = delays.withColumn("is_ahead", is_ahead()).drop(
        "station", "prev_station", "collected_at"
    )
    # A record also belongs to windows that started in the previous hour, so that period must still be open.
    watermark_delay_min = lateness_min + WINDOW_MIN + HOUR // MINUTE

    def rebuild(journal: DataFrame, _: int) -> DataFrame:
        return aggregate_line_windows(
            with_event_time(journal.drop("is_ahead").distinct(), watermark_delay_min),
            "event_time",
        )

    table = TimePartitionedTable(
        folder,
        filed_by="window_start",
        period=HOUR,
        merge=lambda existing, batch: upsert(
            existing, batch.updates, ["line_id", "window_start"]
        ),
        rebuild=rebuild,
        back=(WINDOW_MIN - SLIDE_MIN) * MINUTE,
        withheld="is_ahead",
    )
    deduplicated = with_event_time(
        records.filter("NOT is_ahead"), watermark_delay_min
    ).dropDuplicatesWithinWatermark(["record"])
    return table.follow(
        records, aggregate_line_windows(deduplicated, "event_time"), pace, "update"
    )
