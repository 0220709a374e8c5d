"""Exactly-once ingestion of JSON response records into the arrival table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.parsing import evaluate_once
from metrolag.operators.arrivals import NORMALISED_COLUMNS, with_verdict
from metrolag.operators.joins import repartition_for_compute
from metrolag.sources import folders
from metrolag.sources.partitioned import dynamic_overwrite_writer
from metrolag.sources.polls import JSON_FEED, is_successful_poll
from metrolag.sources.snapshots import (
    parse_response_records,
    explode_snapshots,
    snapshots_from_polls,
)
from metrolag.streaming.record_log import RecordLog
from metrolag.streaming.runner import Pace, require_same_options, run_stream
from metrolag.streaming.state import IncrementalState
from metrolag.streaming.watermarks import LATENESS_MIN

_SCHEMA = (
    "poll_id bigint, position int, collected_at timestamp_ntz, station string, prev_station string, "
    "line_id string, direction string, duration int, received_at timestamp_ntz, verdict string, "
    "collection_date date, batch bigint"
)


def _extract_records(snapshots: DataFrame) -> DataFrame:
    return explode_snapshots(
        snapshots.withColumnRenamed("collection_time", "collected_at"),
        "poll_id",
        "collected_at",
    )


def _mark_polls_new(polls: DataFrame) -> DataFrame:
    return (
        polls.select("collection_date", "poll_id")
        .distinct()
        .withColumn("is_new", F.lit(True))
    )


def _merge_seen_polls(seen: DataFrame, polls: DataFrame) -> DataFrame:
    combined_df = seen.withColumn("is_new", F.lit(False)).unionByName(
        _mark_polls_new(polls)
    )
    return combined_df.groupBy("collection_date", "poll_id").agg(
        F.bool_and("is_new").alias("is_new")
    )


@dataclass(frozen=True)
class ArrivalLog:
    """An append-only table under ``folder``, partitioned by collection date and then by batch ID.

    A duplicate poll has the same date as the original, so checking the IDs seen for that date detects it
    no matter how late it arrives.

    With ``drop_copies``, records are also deduplicated across poll IDs. Each record keeps the poll ID and position
    of its earliest occurrence in the first batch that contains it.
    """

    folder: str
    drop_copies: bool = False
    lateness_min: int = LATENESS_MIN

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def absorb(self, polls: DataFrame, batch_id: int) -> None:
        """Append the records of polls not seen in an earlier batch."""
        dated_polls = polls.withColumn(
            "collection_date", F.col("polled_at").cast("date")
        )
        seen = IncrementalState(
            self.folder, "collection_date", _mark_polls_new, _merge_seen_polls
        ).advance(dated_polls, batch_id)
        if seen is None:
            return
        new_polls = polls.join(seen.filter("is_new"), "poll_id", "left_semi")
        with snapshots_from_polls(new_polls) as snapshots:
            self._append(_extract_records(snapshots), batch_id)

    def follow(self, polls: DataFrame, pace: Pace) -> DataFrame:
        """Stream polls into the table and return its resulting contents."""
        spark = polls.sparkSession
        successful_polls = polls.filter(
            (F.col("feed") == JSON_FEED) & is_successful_poll()
        )
        require_same_options(spark, self.folder, drop_copies=self.drop_copies)
        if self.drop_copies:
            # Record-level deduplication also covers duplicate polls, so poll IDs need not be tracked.
            snapshot_columns = {
                "collection_time": F.col("polled_at"),
                "data": evaluate_once(parse_response_records(F.col("body"))),
            }
            record_log = RecordLog(
                self.folder,
                self.lateness_min,
                first_by=("collected_at", "poll_id", "position"),
            )
            record_log.follow(
                _extract_records(
                    repartition_for_compute(successful_polls, "poll_id").withColumns(
                        snapshot_columns
                    )
                ),
                pace,
                self._append,
            )
        else:
            run_stream(successful_polls, self.absorb, self.folder, pace)
        table_exists = folders.exists(spark, self.table)
        arrivals = (
            spark.read.schema(_SCHEMA).parquet(self.table)
            if table_exists
            else spark.createDataFrame([], _SCHEMA)
        )
        return arrivals.drop("collection_date", "batch")

    def _append(self, records: DataFrame, batch_id: int) -> None:
        partition_exprs = (
            "date(collected_at) AS collection_date",
            f"{batch_id}L AS batch",
        )
        output_df = with_verdict(records).selectExpr(
            "poll_id",
            "position",
            "collected_at",
            *NORMALISED_COLUMNS,
            "verdict",
            *partition_exprs,
        )
        dynamic_overwrite_writer(output_df, "collection_date", "batch").parquet(
            self.table
        )
