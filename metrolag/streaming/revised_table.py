"""A table updated by a stateful streaming operator, with older partitions recomputed when late rows arrive.

The table is partitioned into event-time periods. Until the watermark reaches a period, the operator sees all of its
rows, and the operator's updates are merged in. After that the period is *closed*. A late row triggers a rebuild of
the period from a journal of the input, using the batch version of the operator. Each batch therefore rewrites only
the affected periods, and state is evicted without losing late rows. A period also closes as soon as one of its rows
bypasses the operator.

A batch retried after a failure rebuilds all of its periods, regardless of any partial writes.
"""

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.functions.numeric import floor_div
from metrolag.functions.times import DAY, at_hour, from_micros, to_micros
from metrolag.operators.joins import lookup_join
from metrolag.sources.partitioned import read_partitions, dynamic_overwrite_writer
from metrolag.streaming.runner import Pace
from metrolag.streaming.watermarks import Batch, run_watermarked


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup_join(existing, updates, keys, "left_anti").unionByName(updates)


def _date_partitions(timestamps: Collection[int]) -> set[str]:
    days = {
        dt.date(1970, 1, 1).toordinal() + timestamp // DAY for timestamp in timestamps
    }
    return {
        f"event_date={dt.date.fromordinal(day)}"
        for day in days
        if 1 <= day <= dt.date.max.toordinal()
    }


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table under ``folder``, partitioned into whole-hour periods by the local time column ``filed_by``.

    An input row with event time ``at`` can affect output rows from ``at - back`` to ``at + ahead``. ``merge`` applies
    a batch to the existing rows of the affected periods. ``rebuild`` recomputes output rows from only the input rows
    and the watermark. Neither may leave a previously populated period empty. ``withheld`` is a SQL predicate that
    identifies the input rows that bypass the operator.
    """

    folder: str
    filed_by: str
    period: int
    merge: Callable[[DataFrame, Batch], DataFrame]
    rebuild: Callable[[DataFrame, int], DataFrame]
    back: int = 0
    ahead: int = 0
    withheld: str = "false"

    def follow(
        self, stream: DataFrame, updates: DataFrame, pace: Pace, mode: str = "append"
    ) -> DataFrame:
        """Run the ``updates`` query derived from the input stream and return the resulting table."""
        run_watermarked(stream, updates, self.absorb, self.folder, pace, mode)
        empty = self.rebuild(stream.sparkSession.createDataFrame([], stream.schema), 0)
        return read_partitions(self._filed(empty), f"{self.folder}/table").select(
            *empty.columns
        )

    def absorb(self, batch: Batch) -> None:
        """Write the batch's input rows to the journal and overwrite the affected periods."""
        first_period = self._start(F.col("at") - self.back)
        last_period = self._start(F.col("at") + self.ahead)
        update_ranges = batch.updates.select(
            self._own_period, self._own_period, F.lit(0), F.lit(0)
        )
        input_ranges = batch.rows.select(
            first_period, last_period, F.lit(1), F.expr(self.withheld).cast("int")
        )
        period_ranges = input_ranges.union(update_ranges).toDF(
            "first", "last", "rows", "withheld"
        )
        affected_periods = set()
        stale_periods = set()
        bypassed_periods = set()
        counts = {"rows": 0, "late_rows": 0, "ahead_rows": 0}
        for start, end, row_count, bypassed_count in (
            period_ranges.groupBy("first", "last").sum("rows", "withheld").collect()
        ):
            periods = range(start, end + 1, self.period)
            closed_periods = [
                period
                for period in periods
                if row_count and period - self.ahead <= batch.watermark
            ]
            affected_periods.update(periods)
            stale_periods.update(closed_periods)
            bypassed_periods.update(map(str, periods if bypassed_count else ()))
            counts["rows"] += row_count
            counts["late_rows"] += row_count if closed_periods else 0
            counts["ahead_rows"] += bypassed_count
        if not affected_periods:
            return
        stale_periods |= affected_periods & set(
            map(int, batch.bypassed(bypassed_periods))
        )
        if not batch.report(
            **counts, periods=len(affected_periods), revised_periods=len(stale_periods)
        ):
            stale_periods = affected_periods

        entries = batch.rows.withColumns(
            {"event_date": from_micros("at").cast("date"), "batch": F.lit(batch.number)}
        )
        if counts["rows"]:
            dynamic_overwrite_writer(entries, "event_date", "batch").parquet(
                f"{self.folder}/journal"
            )
        parts = (
            [self._rebuilt(entries, stale_periods, batch.watermark)]
            if stale_periods
            else []
        )
        if periods_to_merge := affected_periods - stale_periods:
            parts.append(self._merged(batch, periods_to_merge))
        output = self._filed(reduce(DataFrame.unionByName, parts))
        dynamic_overwrite_writer(output, "event_date", "event_hour").parquet(
            f"{self.folder}/table"
        )

    def _rebuilt(
        self, entries: DataFrame, periods: set[int], watermark: int
    ) -> DataFrame:
        offsets = (-self.ahead, 0, self.period - 1 + self.back)
        bounds = {period + offset for period in periods for offset in offsets}
        in_input_range = self._start(F.col("at")).isin(
            {bound - bound % self.period for bound in bounds}
        )
        journal = read_partitions(
            entries, f"{self.folder}/journal", _date_partitions(bounds)
        ).drop("event_date", "batch")
        return self.rebuild(journal.filter(in_input_range), watermark).filter(
            self._own_period.isin(periods)
        )

    def _merged(self, batch: Batch, periods: set[int]) -> DataFrame:
        partition_rows = read_partitions(
            self._filed(batch.updates),
            f"{self.folder}/table",
            _date_partitions(periods),
        )
        period_start = at_hour(F.col("event_date"), F.col("event_hour"))
        existing = partition_rows.filter(to_micros(period_start).isin(periods)).select(
            *batch.updates.columns
        )
        return self.merge(existing, batch).filter(self._own_period.isin(periods))

    def _start(self, timestamp: Column) -> Column:
        return floor_div(timestamp, self.period) * self.period

    @property
    def _own_period(self) -> Column:
        return self._start(to_micros(self.filed_by))

    def _filed(self, df: DataFrame) -> DataFrame:
        period_start = from_micros(self._own_period)
        return df.withColumns(
            {
                "event_date": period_start.cast("date"),
                "event_hour": F.hour(period_start),
            }
        )
