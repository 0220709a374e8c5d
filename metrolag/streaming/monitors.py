"""Collector volume metrics and error alarms, updated incrementally from the poll stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.operators import feed_health
from metrolag.streaming.live_table import LiveTable
from metrolag.streaming.runner import Pace


def _with_service_date(df: DataFrame) -> DataFrame:
    return df.withColumn("service_date", F.col("window_start").cast("date"))


def _stream_poll_metrics(
    metrics: DataFrame,
    publish: Callable[[DataFrame], DataFrame],
    folder: str,
    pace: Pace,
) -> DataFrame:
    """Stream poll metrics into a table. The state holds one row per poll, so duplicate polls are counted once."""
    table = LiveTable(
        folder,
        "service_date",
        DataFrame.distinct,
        lambda state, batch: state.union(batch).distinct(),
        publish,
    )
    return table.follow(metrics, pace).drop("service_date")


def stream_volumes(polls: DataFrame, folder: str, pace: Pace) -> DataFrame:
    """Maintain each collector's volume and latency per period."""
    metrics = _with_service_date(feed_health.extract_poll_metrics(polls))
    return _stream_poll_metrics(
        metrics,
        lambda state: _with_service_date(feed_health.compute_feed_volumes(state)),
        folder,
        pace,
    )


def stream_error_alarms(polls: DataFrame, folder: str, pace: Pace) -> DataFrame:
    """Maintain each collector's errors and alarms per period.

    An alarm depends on the previous period, so a day's last period is also stored in the next day's partition.
    """

    def publish(state: DataFrame) -> DataFrame:
        dates = state.select("service_date").distinct()
        return _with_service_date(
            feed_health.compute_error_alarms(state.drop("service_date"))
        ).join(dates, "service_date", "left_semi")

    partition_date = F.expr(
        f"explode(sequence(date(window_start), date(window_start + {feed_health.PERIOD})))"
    )
    return _stream_poll_metrics(
        feed_health.extract_poll_metrics(polls).withColumn(
            "service_date", partition_date
        ),
        publish,
        folder,
        pace,
    )
