"""Parse JSON arrival feed snapshots, and read and write their date-partitioned landing directory."""

import datetime as dt
import logging
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.functions.json_text import parse_json_strict, parse_json_entries
from metrolag.sources import folders
from metrolag.sources.partitioned import (
    DATE_PARTITION_COLUMNS,
    append_writer,
    with_date_partitions,
)
from metrolag.sources.polls import JSON_FEED, get_successful_polls, exclude_stored_polls
from metrolag.sources.tables import FEED_FIELDS
from metrolag.workspace import Scratch

log = logging.getLogger(__name__)

# The feed sends both quoted and unquoted numbers, so every field is read as a string.
_RECORDS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: string' for name in FEED_FIELDS.values())}>>"
)

_PARTITION_GLOBS = ("year=*/month=*/day=*", "????-??-??")
_PARTITION_DATE_PATTERN = (
    r"/(?:year=)?([0-9]{4})(?:/month=|-)([0-9]{2})(?:/day=|-)([0-9]{2})"
)


def parse_response_records(body: Column) -> Column:
    """Parse the response's arrival list into an array of records, or null if the body is not a valid JSON object.

    Non-object entries have no field values. A single object in place of the list is treated as a one-element list,
    and any other value as an empty list.
    """

    def parse_entries(response: Column) -> Column:
        return F.when(
            response.isNotNull(),
            parse_json_entries(response["realtimeArrivalList"], *FEED_FIELDS.values()),
        )

    # Fast path: nearly all responses hold a list of objects and parse in one pass. Only the rest use the fallback.
    fast_path_records = parse_json_strict(
        body, f"struct<realtimeArrivalList: {_RECORDS_SCHEMA}>"
    )["realtimeArrivalList"]
    fallback_response = parse_json_strict(body, "struct<realtimeArrivalList: string>")
    return F.coalesce(
        fast_path_records, F.transform(F.array(fallback_response), parse_entries)[0]
    )


@contextmanager
def snapshots_from_polls(polls: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame with one snapshot per parseable response, and log the number of malformed responses.

    The DataFrame is only valid inside the ``with`` block.
    """
    parsed_df = (
        get_successful_polls(polls, JSON_FEED)
        .withColumn("data", parse_response_records(F.col("body")))
        .selectExpr(
            "poll_id",
            "polled_at AS collection_time",
            "collector AS source",
            "array_size(data) AS record_count",
            "data",
        )
    )
    with Scratch() as scratch:
        responses = scratch.store(parsed_df)
        valid_count, malformed_count = responses.selectExpr(
            "count(record_count)", "count_if(record_count IS NULL)"
        ).first()
        log.log(
            logging.WARNING if malformed_count else logging.INFO,
            "JSON polls: %d read, %d unreadable",
            valid_count,
            malformed_count,
        )
        yield responses.filter("record_count IS NOT NULL")


def explode_snapshots(snapshots: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record, with its 1-based ``position`` and the feed columns of the arrivals table."""
    records = snapshots.select(
        *keep_columns, F.posexplode("data").alias("index", "record")
    )
    fields = (f"record.{field} AS {column}" for column, field in FEED_FIELDS.items())
    return records.selectExpr(*keep_columns, "index + 1 AS position", *fields)


def read_snapshot_metadata(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the snapshots written by ``land_snapshots``, without their records."""
    schema = (
        "poll_id bigint, collection_time timestamp_ntz, source string, record_count int"
    )
    partition_paths = [
        path for path in _list_date_partitions(spark, raw_dir) if "/day=" in path
    ]
    reader = spark.read.schema(f"{schema}, year int, month int, day int").option(
        "basePath", raw_dir
    )
    return reader.json(partition_paths, pathGlobFilter="part-*")


def land_snapshots(polls: DataFrame, raw_dir: str) -> None:
    """Append snapshots for polls not yet ingested, as JSON Lines under ``year=/month=/day=``."""
    spark = polls.sparkSession
    if folders.exists(spark, raw_dir):
        polls = exclude_stored_polls(
            polls,
            read_snapshot_metadata(spark, raw_dir),
            F.make_date(*DATE_PARTITION_COLUMNS),
        )
    with snapshots_from_polls(polls) as snapshots:
        dated_snapshots = with_date_partitions(snapshots, F.col("collection_time"))
        append_writer(dated_snapshots, *DATE_PARTITION_COLUMNS).json(
            raw_dir, ignoreNullFields=False
        )


def _list_date_partitions(spark: SparkSession, raw_dir: str) -> dict[str, dt.date]:
    paths = (
        path
        for pattern in _PARTITION_GLOBS
        for path in folders.glob_paths(spark, f"{raw_dir}/{pattern}")
    )
    path_matches = (
        (path, re.search(rf"{_PARTITION_DATE_PATTERN}$", path)) for path in paths
    )
    return {
        path: dt.date(*map(int, date_match.groups()))
        for path, date_match in path_matches
        if date_match
    }


def list_snapshot_dates(spark: SparkSession, raw_dir: str) -> list[dt.date]:
    """Return the sorted dates that have a snapshot partition."""
    return sorted(set(_list_date_partitions(spark, raw_dir).values()))


def read_snapshots(
    spark: SparkSession, raw_dir: str, dates: Collection[dt.date]
) -> DataFrame:
    """Read the snapshots for the given dates as ``service_date`` and ``data``.

    A date's directory is either ``year=/month=/day=`` or plain ``YYYY-MM-DD``, and may be missing. Files named
    ``part-*`` are JSON Lines; any other file holds a single, possibly multiline, snapshot. Corrupt input
    produces one null record, with its file path in ``unreadable_file``.
    """
    paths = [
        path
        for path, date in _list_date_partitions(spark, raw_dir).items()
        if date in dates
    ]
    date_parts = [
        F.regexp_extract(
            "_metadata.file_path", rf"{_PARTITION_DATE_PATTERN}/[^/]*\z", n
        )
        for n in (1, 2, 3)
    ]

    def read_json_files(multiline: bool) -> DataFrame:
        raw_df = spark.read.json(
            paths,
            schema=f"data {_RECORDS_SCHEMA}, unreadable string",
            columnNameOfCorruptRecord="unreadable",
            multiLine=multiline,
            pathGlobFilter="*.json",
            recursiveFileLookup=True,
        )
        return raw_df.filter(
            F.col("_metadata.file_name").startswith("part-") != multiline
        ).select(
            F.make_date(*date_parts).alias("service_date"),
            F.expr("if(unreadable IS NULL, data, array(NULL)) AS data"),
            F.expr(
                "if(unreadable IS NULL, NULL, _metadata.file_path) AS unreadable_file"
            ),
        )

    return read_json_files(multiline=False).union(read_json_files(multiline=True))
