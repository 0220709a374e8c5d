"""Hourly travel times, live delays and daily facts, updated incrementally from the arrival stream."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.delays import delay_flags
from metrolag.functions.numeric import snap_to_zero
from metrolag.functions.times import at_hour
from metrolag.operators import facts
from metrolag.operators.arrivals import CleaningOptions, filter_valid_records
from metrolag.operators.features import with_baseline
from metrolag.operators.joins import lookup_join
from metrolag.sources import folders
from metrolag.streaming.keyed_table import KeyedTable
from metrolag.streaming.live_table import LiveTable
from metrolag.streaming.record_log import RecordLog
from metrolag.streaming.runner import Pace, require_same_options, run_stream

# Snapshot rows that have already been counted are tracked in bitmaps, one per block of 64 rows.
_BLOCK_KEY = ("service_date", "snapshot_id", "block")


def _update_hourly_totals(totals: DataFrame, records: DataFrame) -> DataFrame:
    return facts.merge_totals(totals.unionByName(facts.hourly_totals(records)))


def _to_hourly_windows(totals: DataFrame) -> DataFrame:
    means = facts.compute_hourly_means(totals, "total_duration")
    return means.withColumn(
        "window_start", at_hour(F.col("service_date"), F.col("hour"))
    )


def _stream_hourly_totals(
    arrivals: DataFrame,
    publish: Callable[[DataFrame], DataFrame],
    folder: str,
    pace: Pace,
    cleaning: CleaningOptions,
) -> DataFrame:
    """Maintain hourly totals. A batch publishes only the segment hours it changes, so a late record updates one row."""
    if folders.exists(arrivals.sparkSession, f"{folder}/state"):
        raise ValueError(
            f"{folder} holds totals in another layout, which resuming would lose; name a new folder"
        )
    require_same_options(arrivals.sparkSession, folder, **asdict(cleaning))

    def prepare_records(df: DataFrame) -> DataFrame:
        records = facts.with_fact_key(
            filter_valid_records(df).filter(cleaning.keeps()), "received_at"
        )
        return records.select(*facts.FACT_KEY, "duration")

    table = KeyedTable(
        f"{folder}/table",
        facts.FACT_KEY,
        partition="service_date",
        section="hour",
        condense=facts.hourly_totals,
        merge=facts.merge_totals,
        publish=publish,
    )
    if cleaning.drop_copies:
        RecordLog(folder).follow(
            arrivals,
            pace,
            lambda records, batch_id: table.absorb(prepare_records(records), batch_id),
        )
    else:
        run_stream(prepare_records(arrivals), table.absorb, folder, pace)
    return table.read(prepare_records(arrivals))


def stream_hourly_stats(
    arrivals: DataFrame, folder: str, pace: Pace, cleaning: CleaningOptions
) -> DataFrame:
    """Maintain hourly travel times by feed timestamp. The state holds the totals for each hour."""
    return _stream_hourly_totals(arrivals, _to_hourly_windows, folder, pace, cleaning)


def stream_live_delays(
    arrivals: DataFrame,
    profiles: DataFrame,
    folder: str,
    pace: Pace,
    cleaning: CleaningOptions,
) -> DataFrame:
    """Maintain hourly travel times and their delay relative to the historical weekday profiles."""

    def compute_delays(totals: DataFrame) -> DataFrame:
        hourly_stats = with_baseline(_to_hourly_windows(totals), profiles)
        delays = hourly_stats.withColumn(
            "delay", snap_to_zero(F.expr("avg_duration - baseline_duration"))
        )
        return delays.withColumns(delay_flags(F.col("delay")))

    return _stream_hourly_totals(arrivals, compute_delays, folder, pace, cleaning)


def _union_totals_and_bitmaps(totals: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Build the daily facts state by unioning the totals with one merged ``counted`` bitmap per block."""
    merged_bitmaps = bitmaps.groupBy(*_BLOCK_KEY).agg(
        F.bit_or("counted").alias("counted")
    )
    return totals.unionByName(merged_bitmaps, allowMissingColumns=True)


def _extract_totals(state: DataFrame) -> DataFrame:
    return state.filter("counted IS NULL").drop("snapshot_id", "block", "counted")


def _merge_new_records(state: DataFrame, records: DataFrame) -> DataFrame:
    bitmaps = state.filter("counted IS NOT NULL").select(*_BLOCK_KEY, "counted")
    joined = lookup_join(
        records.distinct(), bitmaps.withColumnRenamed("counted", "earlier"), _BLOCK_KEY
    )
    totals = _update_hourly_totals(
        _extract_totals(state),
        joined.filter("earlier IS NULL OR earlier & counted = 0"),
    )
    return _union_totals_and_bitmaps(
        totals, bitmaps.union(records.select(*bitmaps.columns))
    )


def stream_daily_facts(
    arrivals: DataFrame,
    holidays: DataFrame,
    folder: str,
    pace: Pace,
    cleaning: CleaningOptions,
) -> DataFrame:
    """Maintain the fact table by collection date. A redelivered snapshot is counted only once.

    With deduplication enabled, a record is counted once per collection date, as in the daily batch job.
    """
    require_same_options(arrivals.sparkSession, folder, **asdict(cleaning))
    dated_arrivals = arrivals.withColumn(
        "service_date", F.col("collected_at").cast("date")
    )

    def prepare_records(df: DataFrame, *extra_exprs: str) -> DataFrame:
        records = facts.with_fact_key(
            filter_valid_records(df).filter(cleaning.keeps()), "service_date"
        )
        return records.selectExpr(*facts.FACT_KEY, "duration", *extra_exprs)

    if cleaning.drop_copies:
        table = LiveTable(
            folder,
            "service_date",
            facts.hourly_totals,
            _update_hourly_totals,
            lambda totals: facts.build_hourly_facts(totals, holidays),
        )
        record_log = RecordLog(folder, within=("service_date",))
        record_log.follow(
            dated_arrivals,
            pace,
            lambda records, batch_id: table.absorb(prepare_records(records), batch_id),
        )
        return table.read(prepare_records(dated_arrivals))

    table = LiveTable(
        folder,
        "service_date",
        condense=lambda records: _union_totals_and_bitmaps(
            facts.hourly_totals(records.distinct()), records
        ),
        fold=_merge_new_records,
        publish=lambda state: facts.build_hourly_facts(
            _extract_totals(state), holidays
        ),
    )
    bitmap_exprs = (
        "snapshot_id",
        "shiftright(row_num, 6) AS block",
        "shiftleft(1L, row_num & 63) AS counted",
    )
    return table.follow(prepare_records(dated_arrivals, *bitmap_exprs), pace)
