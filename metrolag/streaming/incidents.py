"""Stateful stream processing that opens, extends and closes delay incidents.

Readings for each segment and recent day are kept as keyed state, at most one per second, because a late reading can
merge or split incidents. An event-time timeout closes an incident when its segment stops reporting, and a final
timeout evicts the day's state.

Transferring a key's state to Python costs more than processing its readings, so segments are hash-bucketed into
shared state keys.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metrolag.domain import SEGMENT_KEYS
from metrolag.functions.numeric import floor_div
from metrolag.functions.times import DAY, MINUTE, from_micros
from metrolag.operators.record_delays import (
    INCIDENT_GAP,
    INCIDENT_KEY,
    OPEN,
    RECOVERED,
    TIMED_OUT,
    detect_delay_incidents,
)
from metrolag.settings import INCIDENT_BUCKETS
from metrolag.sources import folders
from metrolag.streaming.revised_table import TimePartitionedTable, upsert
from metrolag.streaming.runner import Pace
from metrolag.streaming.watermarks import with_event_time

# The readings of a bucket's segments are concatenated; ``sizes`` holds the reading count of each segment.
_STATE_SCHEMA = (
    "stations array<string>, prev_stations array<string>, sizes array<int>, "
    "times array<bigint>, delays array<double>, delayed array<boolean>, now bigint"
)
_READING_COLUMNS = (*SEGMENT_KEYS, "at", "delay", "is_delayed")

# A change with zero readings is a tombstone: it deletes an incident that no longer starts at that time.
_CHANGE_FIELDS = {
    "station": "string",
    "prev_station": "string",
    "start": "bigint",
    "last": "bigint",
    "readings": "bigint",
    "peak_delay": "double",
    "status": "string",
    "close": "bigint",
}
_TOMBSTONE = (0, 0, 0.0, "", 0)

# pandas cannot represent timestamps beyond the year 2262, so cap the event time used for the watermark.
_MAX_EVENT_TIME = pd.Timestamp.max.value // 1000

# Maps a timestamp to (maximum delay, is_delayed).
_Readings = dict[int, tuple[float, bool]]


def _detect_segment_incidents(readings: _Readings, now: int) -> dict[int, tuple]:
    """Map each incident's start time to its remaining ``_CHANGE_FIELDS`` values."""
    incidents, incident_times, times = {}, [], sorted(readings)
    for ts, next_ts in zip(times, [*times[1:], float("inf")]):
        if readings[ts][1]:
            incident_times.append(ts)
            expiry = ts + INCIDENT_GAP
            if next_ts > expiry or not readings[next_ts][1]:
                status = (
                    RECOVERED
                    if next_ts <= expiry
                    else TIMED_OUT if expiry < now else OPEN
                )
                incidents[incident_times[0]] = (
                    ts,
                    len(incident_times),
                    max(readings[time][0] for time in incident_times),
                    status,
                    min(next_ts, expiry),
                )
                incident_times = []
    return incidents


def _detect_all_incidents(
    segments: dict[tuple, _Readings], now: int
) -> dict[tuple, tuple]:
    return {
        (*segment, start): fields
        for segment, readings in segments.items()
        for start, fields in _detect_segment_incidents(readings, now).items()
    }


def _serialize_state(segments: dict[tuple, _Readings], now: int) -> tuple:
    segment_sizes = (
        (*segment, len(readings)) for segment, readings in segments.items()
    )
    flat_readings = (
        (ts, *reading)
        for readings in segments.values()
        for ts, reading in readings.items()
    )
    return *map(list, zip(*segment_sizes)), *map(list, zip(*flat_readings)), now


def _deserialize_state(state: tuple) -> tuple[dict[tuple, _Readings], int]:
    *key_arrays, sizes, times, delays, delayed_flags, now = state
    flat_readings = zip(times, zip(delays, delayed_flags))
    return {
        segment: dict(islice(flat_readings, size))
        for segment, size in zip(zip(*key_arrays), sizes)
    }, now


def _update_incident_state(
    held: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge any new readings into the state for one bucket and day, and yield the incidents that changed."""
    stored_segments, previous_now = (
        _deserialize_state(state.get) if state.exists else ({}, 0)
    )
    day_start = int(key[-1])
    segments = defaultdict(dict, stored_segments)
    previous_incidents = _detect_all_incidents(stored_segments, previous_now)
    for pdf in batches:
        for station, prev_station, ts, delay, is_delayed in zip(
            *(pdf[name].tolist() for name in _READING_COLUMNS)
        ):
            readings = segments[station, prev_station]
            readings[ts] = max((delay, is_delayed), readings.get(ts, ()))

    # The watermark lags the latest reading across all segments by the fixed delay ``held``.
    watermark = state.getCurrentWatermarkMs() * 1000
    current_incidents = _detect_all_incidents(segments, watermark + held)
    if day_start <= watermark:
        state.remove()
    else:
        state.update(_serialize_state(segments, watermark + held))
        expiries = (
            expiry - held
            for *_, status, expiry in current_incidents.values()
            if status == OPEN
        )
        state.setTimeoutTimestamp(max(min([day_start, *expiries]) // 1000, 1))

    changed_keys = [
        k
        for k in previous_incidents | current_incidents
        if previous_incidents.get(k) != current_incidents.get(k)
    ]
    if changed_keys:
        yield pd.DataFrame(
            [(*k, *current_incidents.get(k, _TOMBSTONE)) for k in changed_keys],
            columns=[*_CHANGE_FIELDS],
        )


def stream_incidents(
    delays: DataFrame, folder: str, pace: Pace, lateness_min: int
) -> DataFrame:
    """Incrementally maintain the result of ``detect_delay_incidents`` over a ``compute_record_delays`` stream.

    Incidents are evaluated as of the latest reading across all segments. The state depends on the allowed lateness
    and the bucket count, so both are fixed when ``folder`` is first initialized.
    """
    requested_layout = {
        "lateness_min": lateness_min,
        "buckets": INCIDENT_BUCKETS.get(delays.sparkSession),
    }
    layout = folders.get_or_create_metadata(
        delays.sparkSession, f"{folder}/layout.json", requested_layout
    )
    if "buckets" not in layout:
        raise ValueError(
            f"{folder} was begun with a state for each segment; name a new folder"
        )
    held = DAY + INCIDENT_GAP + layout["lateness_min"] * MINUTE
    readings = delays.select(*_READING_COLUMNS)
    watermarked_df = with_event_time(
        readings, held // MINUTE, time=F.least("at", F.lit(_MAX_EVENT_TIME))
    )
    bucket = F.pmod(F.xxhash64(*SEGMENT_KEYS), F.lit(layout["buckets"]))
    key = {"bucket": bucket, "midnight": floor_div(F.col("at"), DAY) * DAY}
    grouped_readings = watermarked_df.withColumns(key).groupBy(*key)
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CHANGE_FIELDS.items()
    )
    changes = grouped_readings.applyInPandasWithState(
        partial(_update_incident_state, held),
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    updates = changes.select(
        *SEGMENT_KEYS,
        from_micros("start").alias("started_at"),
        from_micros("last").alias("last_at"),
        "readings",
        "peak_delay",
        "status",
        F.when(F.col("status") != OPEN, from_micros("close")).alias("closed_at"),
    )
    table = TimePartitionedTable(
        folder,
        filed_by="started_at",
        period=DAY,
        merge=lambda published, batch: upsert(
            published, batch.updates, INCIDENT_KEY
        ).where("readings > 0"),
        rebuild=lambda journal, watermark: detect_delay_incidents(
            journal, watermark + held
        ),
    )
    return table.follow(readings, updates, pace)
