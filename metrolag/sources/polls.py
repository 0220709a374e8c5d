"""Filtering and deduplication of the collectors' poll log, which stores the raw responses of every feed."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.operators.joins import repartition_for_compute
from metrolag.sources import folders
from metrolag.sources.csv_files import read_csv

JSON_FEED = "arrival_json"
XML_FEED = "arrival_xml"
MAP_FEED = "position_html"


def is_successful_poll() -> Column:
    """Check whether a poll returned HTTP 200. Evaluates to null for timeouts, which have no status."""
    return F.col("http_status") == 200


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by ``poll_id`` and repartition them for parsing in a single shuffle."""
    return repartition_for_compute(polls, "poll_id").dropDuplicates(["poll_id"])


def filter_polls_by_date(
    polls: DataFrame, start_date: dt.date | None, end_date: dt.date | None = None
) -> DataFrame:
    """Filter polls to an inclusive date range, allowing predicate pushdown. None leaves that end unbounded."""
    if start_date:
        polls = polls.filter(f"polled_at >= timestamp_ntz'{start_date}'")
    if end_date:
        polls = polls.filter(
            f"polled_at < timestamp_ntz'{end_date + dt.timedelta(days=1)}'"
        )
    return polls


def get_successful_polls(polls: DataFrame, feed: str) -> DataFrame:
    """Return the successful polls of one feed, deduplicated by ``poll_id``."""
    successful_polls = polls.filter((F.col("feed") == feed) & is_successful_poll())
    return deduplicate_polls(
        successful_polls.select("poll_id", "collector", "polled_at", "body")
    )


def exclude_stored_polls(
    polls: DataFrame, stored_df: DataFrame, stored_date: Column
) -> DataFrame:
    """Drop polls whose ``poll_id`` is already in ``stored_df``, pruning partitions older than the earliest poll."""
    min_date = polls.agg(F.min("polled_at").cast("date")).first()[0]
    return polls.join(
        stored_df.filter(stored_date >= F.lit(min_date)).select("poll_id"),
        "poll_id",
        "left_anti",
    )


def exclude_exported_polls(polls: DataFrame, path: str, date_column: str) -> DataFrame:
    """Drop polls already present in a date-partitioned CSV export whose first column is ``poll_id``."""
    spark = polls.sparkSession
    if not folders.exists(spark, path):
        return polls
    return exclude_stored_polls(
        polls,
        read_csv(spark, path, f"poll_id bigint, {date_column} date"),
        F.col(date_column),
    )
