"""Scheduled ETL jobs that build, validate and publish the fact tables."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from metrolag.operators import quality
from metrolag.operators.arrivals import CleaningOptions, cast_raw_arrivals
from metrolag.operators.facts import compute_segment_delays
from metrolag.operators.reports import reconcile
from metrolag.plans.daily_run import run_dates
from metrolag.sources import folders, snapshots
from metrolag.sources.catalog import publish_table
from metrolag.sources.partitioned import (
    DATE_PARTITION_COLUMNS,
    dynamic_overwrite_writer,
)
from metrolag.sources.polls import filter_polls_by_date
from metrolag.sources.tables import read_table
from metrolag.workspace import new_folder, checkpoint_dataframe

log = logging.getLogger(__name__)


def daily_segment_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    dates: list[dt.date] | None = None,
    as_of: dt.date | None = None,
    cleaning: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Aggregate landed snapshot files to hourly travel times, overwriting the partitions of the processed dates.

    Processes ``dates`` if given, otherwise the day before ``as_of``, otherwise every landed date. If ``raw_dir``
    is omitted, the snapshots are first landed from the poll log. Each date's status is logged.
    """
    if dates is None and as_of:
        dates = [as_of - dt.timedelta(days=1)]
    if raw_dir is None:
        raw_dir = new_folder(spark, "snapshots")
        polls = read_table(spark, data_dir, "feed_polls")
        snapshots.land_snapshots(
            filter_polls_by_date(polls, min(dates), max(dates)) if dates else polls,
            raw_dir,
        )
    if dates is None:
        dates = snapshots.list_snapshot_dates(spark, raw_dir)
    output_dir = output_dir or new_folder(spark, "daily-facts")
    result = run_dates(
        raw_dir, output_dir, dates, read_table(spark, data_dir, "holidays"), cleaning
    )
    for report in result.days:
        level = logging.WARNING if report.unreadable_files else logging.INFO
        log.log(level, "%s: %s, %d rows, %d unreadable files skipped", *report)
    return result.facts


def segment_delay_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the Parquet table of hourly travel time, spread and delay, overwriting the input dates' partitions.

    Baselines also include the other dates already in the table, so the job can run incrementally on a single day.
    """
    output_dir = output_dir or new_folder(spark, "segment-delays")
    arrivals = read_table(spark, data_dir, "arrivals")
    delays = compute_segment_delays(arrivals)
    reader = spark.read.schema(delays.schema)
    if folders.exists(spark, output_dir):
        delays = compute_segment_delays(arrivals, reader.parquet(output_dir))
    dynamic_overwrite_writer(delays, "service_date").parquet(output_dir)
    return reader.parquet(output_dir).select(*delays.columns)


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each date's facts against six data quality rules, and return the results for all dates checked so far.

    Writes ``results``, plus ``alerts`` for failing dates, overwriting the partitions of the processed dates.
    """
    output_dir = output_dir or new_folder(spark, "quality")
    results = checkpoint_dataframe(
        quality.evaluate_rules(
            compute_segment_delays(read_table(spark, data_dir, "arrivals"))
        )
    )
    dynamic_overwrite_writer(results, "service_date").json(f"{output_dir}/results")
    # Write a blank line for passing dates: it is not read as a record, but overwrites any alert from an earlier run.
    alert_expr = "if(size(failed_rules) > 0, to_json(struct(failed_rules)), '')"
    alert_lines = quality.summarise_failed_rules(results).selectExpr(
        "service_date", alert_expr
    )
    dynamic_overwrite_writer(alert_lines, "service_date").text(f"{output_dir}/alerts")
    return spark.read.json(f"{output_dir}/results", results.schema).select(
        *results.columns
    )


def register_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_table: str = "raw_arrivals",
    processed_table: str = "segment_delays",
) -> DataFrame:
    """Publish raw arrivals and processed facts as partitioned SQL tables, and reconcile them by day."""
    output_dir = output_dir or new_folder(spark, "tables")
    arrivals = read_table(spark, data_dir, "arrivals")
    return reconcile(
        publish_table(
            cast_raw_arrivals(arrivals),
            raw_table,
            f"{output_dir}/raw",
            DATE_PARTITION_COLUMNS,
        ),
        publish_table(
            compute_segment_delays(arrivals),
            processed_table,
            f"{output_dir}/processed",
            ["service_date"],
        ),
    )
