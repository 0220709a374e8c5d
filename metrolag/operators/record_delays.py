"""Record-level arrival delays, and the per-line metrics and per-segment incidents derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.functions.delays import delay_flags
from metrolag.functions.numeric import floor_div, snap_to_zero
from metrolag.functions.times import DAY, MINUTE, from_micros, to_micros
from metrolag.operators.arrivals import has_countdown, filter_valid_records
from metrolag.operators.facts import with_fact_key
from metrolag.operators.features import with_baseline
from metrolag.sources.tables import FEED_FIELDS

WINDOW_MIN = 30
SLIDE_MIN = 5

# An incident times out once its segment has had no reading for this long.
INCIDENT_GAP = 10 * MINUTE
INCIDENT_KEY = (*SEGMENT_KEYS, "started_at")
OPEN = "open"
RECOVERED = "recovered"
TIMED_OUT = "timed_out"


def compute_record_delays(arrivals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute ``delay`` and event time ``at`` (microseconds) for each valid, parseable record with a baseline.

    Duplicates are kept and share the same ``record`` hash of their feed fields. Supports streaming ``arrivals``.
    """
    record_hash = F.unhex(F.sha2(F.to_json(F.array(*FEED_FIELDS)), 256))
    valid_df = filter_valid_records(arrivals.withColumn("record", record_hash)).filter(
        has_countdown()
    )
    enriched = with_baseline(with_fact_key(valid_df, "received_at"), profiles).filter(
        "baseline_duration IS NOT NULL"
    )
    delay = F.expr("duration - baseline_duration AS delay")
    delays = enriched.select(
        "record",
        "line_id",
        *SEGMENT_KEYS,
        "collected_at",
        to_micros("received_at").alias("at"),
        delay,
    )
    return delays.withColumns(delay_flags(F.round("delay", 6)))


def aggregate_line_windows(records: DataFrame, event_time_col: str) -> DataFrame:
    """Aggregate already deduplicated records per line and sliding window. ``event_time_col`` is ``at`` as a timestamp."""
    sliding_window = F.window(
        event_time_col, f"{WINDOW_MIN} minutes", f"{SLIDE_MIN} minutes"
    )
    metrics = records.groupBy("line_id", sliding_window).agg(
        F.count("*").alias("records"),
        snap_to_zero(F.avg("delay")).alias("avg_delay"),
        snap_to_zero(F.max("delay")).alias("max_delay"),
        F.count_if("is_delayed").alias("delayed"),
        F.count_if("is_severe_delay").alias("severe"),
    )
    window_start = from_micros(F.unix_micros("window.start")).alias("window_start")
    return metrics.select("line_id", window_start, *metrics.columns[2:])


def detect_delay_incidents(delays: DataFrame, now: int) -> DataFrame:
    """Sessionise each segment's consecutive delayed readings into incidents, with their status as of ``now``.

    A reading is a segment's maximum delay at one timestamp. An incident is recovered if a non-delayed reading follows
    within ``INCIDENT_GAP``, timed out if ``now`` is past that gap, and open otherwise. Overnight records are invalid,
    so incidents never span days, and each window partition holds at most one reading per second of a day.
    """
    partition_cols = [*SEGMENT_KEYS, floor_div(F.col("at"), DAY)]
    readings = delays.groupBy(*SEGMENT_KEYS, "at").agg(
        *(F.max(name).alias(name) for name in ("delay", "is_delayed"))
    )
    window = Window.partitionBy(*partition_cols).orderBy("at")
    continues_incident = F.lag("is_delayed").over(window) & (
        F.col("at") - F.lag("at").over(window) <= INCIDENT_GAP
    )
    incident_start = F.when(continues_incident, None).otherwise(F.col("at"))
    annotated = readings.withColumns(
        {"start": incident_start, "next": F.lead("at").over(window)}
    )
    delayed = annotated.withColumn("start", F.max("start").over(window)).filter(
        "is_delayed"
    )
    last_at = F.max("at")
    next_at = F.max_by("next", "at")
    is_recovered = next_at <= last_at + INCIDENT_GAP
    is_timed_out = last_at + INCIDENT_GAP < now
    return delayed.groupBy(*SEGMENT_KEYS, from_micros("start").alias("started_at")).agg(
        from_micros(last_at).alias("last_at"),
        F.count("*").alias("readings"),
        F.max("delay").alias("peak_delay"),
        F.when(is_recovered, RECOVERED)
        .when(is_timed_out, TIMED_OUT)
        .otherwise(OPEN)
        .alias("status"),
        from_micros(
            F.when(is_recovered, next_at).when(is_timed_out, last_at + INCIDENT_GAP)
        ).alias("closed_at"),
    )
