"""The table of current station boards, upserted from the arrival stream."""

from pyspark.sql import DataFrame

from metrolag.operators.arrivals import (
    BOARD_COLUMNS,
    select_board_entries,
    current_boards,
)
from metrolag.streaming.live_table import LiveTable, with_bucket
from metrolag.streaming.runner import Pace


def stream_boards(arrivals: DataFrame, folder: str, pace: Pace) -> DataFrame:
    """Upsert boards by station: a newer snapshot replaces the board, and entries from the same snapshot extend it.

    Stations are bucketed, and each batch rewrites only the buckets that contain its stations.
    """
    table = LiveTable(
        folder,
        "bucket",
        condense=current_boards,
        fold=lambda boards, entries: current_boards(
            boards.drop("position").unionByName(entries)
        ),
        publish=lambda boards: boards.select(*BOARD_COLUMNS, "bucket"),
    )
    return table.follow(
        with_bucket(select_board_entries(arrivals), folder, "station"), pace
    ).drop("bucket")
