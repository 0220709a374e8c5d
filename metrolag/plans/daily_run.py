"""Daily batch run that builds hourly facts from the snapshot files of the given dates."""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.operators.arrivals import CleaningOptions, with_verdict
from metrolag.operators.facts import build_hourly_facts, hourly_totals, with_fact_key
from metrolag.sources.partitioned import (
    DATE_PARTITION_COLUMNS,
    dynamic_overwrite_writer,
    with_date_partitions,
)
from metrolag.sources.snapshots import read_snapshots, explode_snapshots
from metrolag.workspace import checkpoint_dataframe


class DayReport(NamedTuple):
    """Run status for one date: ``success``, or ``no_data`` if it had no facts and nothing was written."""

    service_date: dt.date
    status: str
    row_count: int
    unreadable_files: int


class DailyRunResult(NamedTuple):
    """The stored facts for all dates, a report per processed date, and the unreadable files that were skipped."""

    facts: DataFrame
    days: list[DayReport]
    unreadable: DataFrame


def run_dates(
    raw_dir: str,
    output_dir: str,
    dates: Sequence[dt.date],
    holidays: DataFrame,
    cleaning: CleaningOptions = CleaningOptions(),
) -> DailyRunResult:
    """Overwrite the fact partitions for ``dates`` in a single pass, as JSON Lines under ``year=/month=/day=``."""
    spark = holidays.sparkSession
    source_cols = ("service_date", "unreadable_file")
    records = with_verdict(
        cleaning.distinct(
            explode_snapshots(read_snapshots(spark, raw_dir, dates), *source_cols),
            *source_cols
        )
    )
    # Aggregate each unreadable file as its own group to avoid parsing the input twice.
    is_usable = (F.col("verdict") == "valid") & cleaning.keeps()
    keyed_records = with_fact_key(
        records.filter(is_usable | F.isnotnull("unreadable_file")), "service_date"
    )
    totals = checkpoint_dataframe(hourly_totals(keyed_records, "unreadable_file"))
    facts = build_hourly_facts(totals.filter("unreadable_file IS NULL"), holidays)
    output_df = with_date_partitions(facts, F.col("service_date"))
    dynamic_overwrite_writer(output_df, *DATE_PARTITION_COLUMNS).json(
        output_dir, ignoreNullFields=False
    )

    files = totals.selectExpr("service_date", "unreadable_file AS file")
    daily_counts = files.groupBy("service_date").agg(
        F.count_if(F.col("file").isNull()), F.count("file")
    )
    counts = dict.fromkeys(dates, (0, 0)) | {
        date: (row_count, skipped_count)
        for date, row_count, skipped_count in daily_counts.collect()
    }
    reports = [
        DayReport(date, "success" if counts[date][0] else "no_data", *counts[date])
        for date in sorted(counts)
    ]
    return DailyRunResult(
        spark.read.json(output_dir, facts.schema, recursiveFileLookup=True),
        reports,
        files.dropna(),
    )
