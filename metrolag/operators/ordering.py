"""Order-dependent transformations that avoid sorting a whole table or an oversized group in a single task."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolag.functions.numeric import floor_div
from metrolag.operators.joins import lookup_join, repartition_for_compute
from metrolag.settings import MAX_GROUP_ROWS
from metrolag.workspace import checkpoint_dataframe

SortOrder = Sequence[Column | str]

# Blocks are hash-partitioned, so they must be small enough for several to fit in one task.
_BLOCKS_PER_TASK = 8


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(rows: DataFrame, order: SortOrder, name: str) -> NumberedRows:
    """Assign global zero-based row numbers. The sort order must have no ties.

    Each range partition is sorted and numbered independently, then offset by the row count of the preceding
    partitions. The partitions are checkpointed because their bounds are sampled and could change on recomputation.
    """
    partitioned = checkpoint_dataframe(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, total = [], 0
    for partition_id, size, first_id in sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    ):
        offsets.append({"_range": partition_id, "_shift": total - first_id})
        total += size
    schema = pa.schema({"_range": pa.int32(), "_shift": pa.int64()})
    offsets_df = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, schema)
    )
    joined = partitioned.join(F.broadcast(offsets_df), "_range")
    return NumberedRows(
        joined.select(*rows.columns, F.expr("_id + _shift").alias(name)), total
    )


def number_rows_by_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Assign zero-based row numbers within each group, regardless of group size."""
    numbered = number_rows(rows, [*keys, *order], name).rows
    offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    return (
        lookup_join(numbered, offsets, keys)
        .withColumn(name, F.col(name) - F.col("_start"))
        .drop("_start")
    )


def with_running_totals(
    rows: DataFrame, order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each integer column in ``amounts``. The sort order must have no ties.

    As in ``number_rows``, each range partition is summed independently and offset by the preceding partitions.
    """
    partitioned = checkpoint_dataframe(
        rows.withColumns(amounts)
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    # The unpartitioned window and the broadcast are safe: both hold only one row per range partition.
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("_range").agg(
        *(F.sum(F.sum(name)).over(preceding).alias(f"_{name}") for name in amounts)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + F.coalesce(f"_{name}", F.lit(0))
        for name in amounts
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(totals)
        .drop(*offsets.columns)
    )


def rank_top_n(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order with a one-based ``rank``. Intended for small ``n``."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def take_first_rows(
    rows: DataFrame, bucket: Column, order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows by ``bucket``, then ``order``, when ``n`` is too large for a top-k.

    The bucket is a low-cardinality integer, such as a day. Row counts per bucket determine
    which buckets can contain the first ``n`` rows, and only those are sorted.
    """
    bucketed = rows.withColumn("_band", bucket)
    candidates, running_count = bucketed, 0
    for last_bucket, size in sorted(bucketed.groupBy("_band").count().collect()):
        running_count += size
        if running_count >= n:
            candidates = bucketed.filter(F.col("_band") <= last_bucket)
            break
    if running_count > n:
        candidates = number_rows(candidates, ["_band", *order], "_place").rows.filter(
            F.col("_place") < n
        )
    return candidates.select(*rows.columns)


@dataclass(frozen=True)
class Series:
    """Skew-tolerant window operations over ordered groups of rows, such as each segment's hourly values.

    Series whose keys are in ``oversized`` are split into blocks. Each block is processed separately with the
    boundary values it needs from earlier blocks, so splitting does not change the results.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    oversized: DataFrame | None = None

    def sized_for(self, source: DataFrame, fanout: int = 1) -> "Series":
        """Detect series that are too large for one task, assuming each source row expands to ``fanout`` rows."""
        max_rows = MAX_GROUP_ROWS.get(source.sparkSession)
        oversized_keys = (
            source.groupBy(*self.keys)
            .count()
            .filter(F.col("count") * fanout > max_rows)
            .drop("count")
        )
        return (
            self
            if oversized_keys.isEmpty()
            else replace(self, oversized=checkpoint_dataframe(oversized_keys))
        )

    def gather(self, source: DataFrame) -> DataFrame:
        """Repartition by series key to avoid a larger shuffle after fan-out. No-op if any series is oversized."""
        return (
            repartition_for_compute(source, *self.keys)
            if self.oversized is None
            else source
        )

    def with_lags(
        self, rows: DataFrame, value_col: str, lag_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``value_col`` lagged by one row, two rows and so on, using the names in ``lag_cols``."""

        def add_lags(df: DataFrame, *extra_keys: str) -> DataFrame:
            window = Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: F.lag(value_col, n).over(window)
                    for n, name in enumerate(lag_cols, 1)
                }
            )

        def add_lags_by_block(blocks: DataFrame, block_size: int) -> DataFrame:
            # Replicate each block's last rows into the next block so that lags work across the boundary.
            target_blocks = F.expr(
                f"explode(sequence(_block, (_place + {len(lag_cols)}) div {block_size}))"
            )
            return add_lags(
                blocks.withColumn("_visit", target_blocks), "_visit"
            ).filter("_visit = _block")

        return self._apply(rows, add_lags, add_lags_by_block)

    def fill_forward(self, rows: DataFrame, value_col: str) -> DataFrame:
        """Forward-fill nulls with the last non-null value in the same series."""

        def last_non_null(
            column: str, keys: Sequence[str], order: SortOrder, frame_end: int = 0
        ) -> Column:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return F.last(column, ignorenulls=True).over(window)

        def fill_by_block(blocks: DataFrame, _: int) -> DataFrame:
            block_keys = [*self.keys, "_block"]
            last_value = F.max_by(
                value_col, F.when(F.col(value_col).isNotNull(), F.col("_place"))
            )
            block_ends = blocks.groupBy(*block_keys).agg(last_value.alias("_end"))
            carryover = block_ends.select(
                *block_keys,
                last_non_null("_end", self.keys, ["_block"], -1).alias("_handed_on"),
            )
            filled = F.coalesce(
                last_non_null(value_col, block_keys, self.order), "_handed_on"
            )
            return lookup_join(blocks, carryover, block_keys).withColumn(
                value_col, filled
            )

        return self._apply(
            rows,
            lambda df: df.withColumn(
                value_col, last_non_null(value_col, self.keys, self.order)
            ),
            fill_by_block,
        )

    def with_trailing_means(
        self,
        rows: DataFrame,
        value_col: str,
        time_index: Column,
        spans: Mapping[str, int],
    ) -> DataFrame:
        """Add a trailing mean of ``value_col`` for each span, over the range ``(time_index - span, time_index]``.

        The time index is an integer, so gaps in a series leave fewer rows in the frame. Oversized series are
        pre-aggregated per time index and split into time blocks, with each block's tail replicated into the next.
        """

        def add_means(
            df: DataFrame, total: Column, count: Column, *extra_keys: str
        ) -> DataFrame:
            window = Window.partitionBy(*self.keys, *extra_keys).orderBy("_clock")
            frames = {
                name: window.rangeBetween(1 - span, 0) for name, span in spans.items()
            }
            means = {
                name: F.try_divide(total.over(frame), count.over(frame))
                for name, frame in frames.items()
            }
            return df.withColumns(means)

        indexed = rows.withColumn("_clock", time_index)
        regular_df, oversized_df = self._divide(indexed)
        result = add_means(regular_df, F.sum(value_col), F.count(value_col))
        if oversized_df is not None:
            time_keys = [*self.keys, "_clock"]
            lookback = max(spans.values()) - 1
            block_width = max(self._block_rows(rows), lookback)
            source_block, last_block = (
                floor_div(F.col("_clock") + offset, block_width)
                for offset in (0, lookback)
            )
            totals = oversized_df.groupBy(*time_keys).agg(
                F.sum(value_col).alias("_total"), F.count(value_col).alias("_count")
            )
            replicated = totals.withColumn(
                "_visit", F.explode(F.sequence(source_block, last_block))
            )
            means = add_means(
                replicated, F.sum("_total"), F.sum("_count"), "_visit"
            ).filter(F.col("_visit") == source_block)
            result = result.unionByName(
                lookup_join(oversized_df, means.select(*time_keys, *spans), time_keys)
            )
        return result.drop("_clock")

    def _divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into regular and oversized series. The second item is ``None`` if no series is oversized."""
        if self.oversized is None:
            return rows, None
        return tuple(
            lookup_join(rows, self.oversized, self.keys, how)
            for how in ("left_anti", "left_semi")
        )

    @staticmethod
    def _block_rows(rows: DataFrame) -> int:
        return math.ceil(MAX_GROUP_ROWS.get(rows.sparkSession) / _BLOCKS_PER_TASK)

    def _apply(
        self,
        rows: DataFrame,
        transform_series: Callable[[DataFrame], DataFrame],
        transform_blocks: Callable[[DataFrame, int], DataFrame],
    ) -> DataFrame:
        regular_df, oversized_df = self._divide(rows)
        if oversized_df is None:
            return transform_series(rows)
        block_size = self._block_rows(rows)
        numbered = number_rows(oversized_df, [*self.keys, *self.order], "_place").rows
        blocks = numbered.withColumn("_block", F.expr(f"_place div {block_size}"))
        result = transform_series(regular_df)
        return result.union(
            transform_blocks(blocks, block_size).select(*result.columns)
        )
