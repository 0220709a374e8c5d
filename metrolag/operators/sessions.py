"""Sessionization: group each key's rows into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.numeric import floor_div
from metrolag.functions.times import SECOND, to_micros
from metrolag.operators.joins import lookup_join


def with_session(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_s: int
) -> DataFrame:
    """Add ``session_start`` to rows with a local timestamp in ``time_col``. A gap of exactly ``gap_s`` does not end a session.

    Rows in the same bucket of ``gap_s`` seconds always belong to the same session. Each bucket is therefore aggregated to
    its min and max timestamp before the shuffle, and only buckets are merged, regardless of how many rows a key has.
    """
    bucket_keys = [*keys, "_slot"]
    bucketed = df.filter(F.isnotnull(time_col)).withColumn(
        "_slot", floor_div(to_micros(time_col), gap_s * SECOND)
    )
    bucket_bounds = bucketed.groupBy(*bucket_keys).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    gap_duration = F.make_interval(
        secs=(F.col("_last") - F.col("_first")).cast("decimal(17, 6)") + gap_s
    )
    sessions = bucket_bounds.groupBy(
        *keys, F.session_window("_first", gap_duration)
    ).agg(
        F.min("_first").alias("session_start"),
        F.min("_slot").alias("_from"),
        F.max("_slot").alias("_to"),
    )
    session_buckets = sessions.select(
        *keys, "session_start", F.explode(F.sequence("_from", "_to")).alias("_slot")
    )
    return lookup_join(bucketed, session_buckets, bucket_keys, "inner").drop("_slot")
