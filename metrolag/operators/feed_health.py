"""Collector health metrics per five-minute period: record volume, errors and polling gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.functions.numeric import nan_to_null
from metrolag.functions.times import period_start

PERIOD_MINUTES = 5
PERIOD = f"INTERVAL {PERIOD_MINUTES} MINUTES"

# A period is flagged as low volume below MIN_RECORDS, and as a breach above MAX_ERRORS.
MIN_RECORDS = 500
MAX_ERRORS = 3

_KEY = ("collector", "window_start")


def extract_poll_metrics(polls: DataFrame) -> DataFrame:
    """Select each poll's period and metrics, dropping the response payload."""
    window_start = period_start(F.col("polled_at"), PERIOD_MINUTES).alias(
        "window_start"
    )
    return polls.select(
        "poll_id",
        "collector",
        window_start,
        "records_seen",
        "latency_ms",
        "error_count",
    )


def _period_window() -> Window:
    """Return a per-collector window over periods. Its size is bounded by the time range, not by poll volume."""
    return Window.partitionBy("collector").orderBy("window_start")


def compute_feed_volumes(poll_metrics: DataFrame) -> DataFrame:
    """Deduplicate polls, then compute poll count, record count and mean latency per collector and period."""
    by_period = poll_metrics.distinct().groupBy(*_KEY)
    totals = by_period.agg(
        F.count("*").alias("polls"),
        F.expr("coalesce(sum(records_seen), 0) AS records"),
        F.avg(nan_to_null("latency_ms")).alias("avg_latency_ms"),
    )
    return totals.withColumn("low_volume", F.col("records") < MIN_RECORDS)


def compute_error_alarms(poll_metrics: DataFrame) -> DataFrame:
    """Sum errors per collector and period, setting ``alarm`` when two consecutive periods breach the threshold."""
    by_period = poll_metrics.distinct().groupBy(*_KEY)
    totals = by_period.agg(F.expr("coalesce(sum(error_count), 0) AS errors"))
    is_breach = F.col("errors") > MAX_ERRORS
    prev_breach_start = F.lag(F.when(is_breach, F.col("window_start"))).over(
        _period_window()
    )
    prev_period_breached = prev_breach_start.eqNullSafe(
        F.expr(f"window_start - {PERIOD}")
    )
    return totals.withColumns(
        {"breach": is_breach, "alarm": is_breach & prev_period_breached}
    )


def find_polling_gaps(poll_metrics: DataFrame) -> DataFrame:
    """Find each run of periods with no polls between a collector's first and last poll."""
    active_periods = poll_metrics.select(*_KEY).distinct()
    gaps = active_periods.select(
        "collector",
        F.expr(f"window_start + {PERIOD} AS silent_from"),
        F.lead("window_start").over(_period_window()).alias("silent_until"),
    )
    period_count = F.expr(
        f"timestampdiff(MINUTE, silent_from, silent_until) div {PERIOD_MINUTES}"
    )
    return gaps.filter("silent_until > silent_from").withColumn("periods", period_count)
