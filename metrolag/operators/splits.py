"""Deterministic sampling and train-test splits of the feature table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.domain import HOUR_COLUMNS, SERVICE_HOURS
from metrolag.functions.numeric import hash_bucket
from metrolag.operators.ordering import take_first_rows, number_rows
from metrolag.workspace import checkpoint_dataframe

ROW_KEY = ("matrix_id", "hour")
TEST_FOLDS = 5

# One row in this many is held out for testing.
_TEST_ONE_IN = 5
_SAMPLE_BANDS = 4096
_TIME_ORDER = ("ts", "matrix_id")


def take_latest_rows(cells: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` rows by time, breaking ties by ``matrix_id``."""
    negated_epoch_hour = -(F.unix_date("service_date") * 24 + F.col("hour"))
    return take_first_rows(cells, negated_epoch_hour, [F.desc("matrix_id")], count)


def exact_sample(cells: DataFrame, count: int) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``count`` rows, or all rows if there are fewer."""
    bucket = hash_bucket(_SAMPLE_BANDS, F.lit("sample"), *ROW_KEY)
    return take_first_rows(cells, bucket, [F.xxhash64(*ROW_KEY), *ROW_KEY], count)


def _is_held_out(hour: Column) -> Column:
    return hash_bucket(_TEST_ONE_IN, "matrix_id", hour) == 0


def with_random_split(rows: DataFrame) -> DataFrame:
    """Add ``split`` by hashing the row key, so the assignment does not depend on partitioning."""
    return rows.withColumn(
        "split", F.when(_is_held_out(F.col("hour")), "test").otherwise("train")
    )


def mask_test_cells(matrix: DataFrame) -> DataFrame:
    """Null out the hourly matrix cells that ``with_random_split`` assigns to the test set."""
    column_hours = zip(HOUR_COLUMNS, SERVICE_HOURS)
    return matrix.withColumns(
        {
            name: F.when(~_is_held_out(F.lit(hour)), F.col(name))
            for name, hour in column_hours
        }
    )


def with_random_fold(rows: DataFrame, num_folds: int) -> DataFrame:
    """Add a zero-based ``fold``, assigned independently of the split."""
    return rows.withColumn("fold", hash_bucket(num_folds, F.lit("fold"), *ROW_KEY))


def _compute_split_boundaries(total: int) -> tuple[int, list[int]]:
    """Return the start positions of the test set and of each fold among ``total`` time-ordered rows."""
    fold_size = total // (TEST_FOLDS + 1)
    fold_starts = [
        total - remaining * fold_size for remaining in range(TEST_FOLDS, 0, -1)
    ]
    return total * (_TEST_ONE_IN - 1) // _TEST_ONE_IN, fold_starts


def _with_split_and_fold(
    rows: DataFrame, total: int, is_at_or_after: Callable[[int], Column]
) -> DataFrame:
    """Add ``split`` and ``test_fold``, using ``is_at_or_after`` to compare each row with a boundary position."""
    test_start, fold_starts = _compute_split_boundaries(total)
    fold_cases_desc = [
        F.when(is_at_or_after(start), fold) for fold, start in enumerate(fold_starts, 1)
    ][::-1]
    split = F.when(is_at_or_after(test_start), "test").otherwise("train")
    return rows.withColumns({"split": split, "test_fold": F.coalesce(*fold_cases_desc)})


def _split_at_keys(rows: DataFrame) -> DataFrame | None:
    """Split on the sort keys of the boundary rows. Return None if the keys cannot identify the boundaries.

    Hourly row counts locate the hours that contain a boundary, so only those hours need sorting.
    """
    hourly_counts = (
        rows.groupBy("ts").count().selectExpr("ts", "string(ts)", "count").collect()
    )
    total = sum(row_count for *_, row_count in hourly_counts)
    if total <= TEST_FOLDS or any(ts is None for ts, *_ in hourly_counts):
        return None
    test_start, fold_starts = _compute_split_boundaries(total)
    boundary_hours, offsets, rows_seen, rows_skipped = [], {}, 0, 0
    for _, ts, row_count in sorted(hourly_counts):
        if starts_in_hour := [
            start
            for start in (test_start, *fold_starts)
            if rows_seen <= start < rows_seen + row_count
        ]:
            boundary_hours.append(ts)
            offsets |= {start: start - rows_skipped for start in starts_in_hour}
        else:
            rows_skipped += row_count
        rows_seen += row_count

    def to_ts_literal(text: str) -> Column:
        return F.lit(text).cast(rows.schema["ts"].dataType)

    candidates = checkpoint_dataframe(
        rows.filter(F.col("ts").isin(*map(to_ts_literal, boundary_hours))).select(
            *_TIME_ORDER
        )
    )
    numbered = number_rows(candidates, _TIME_ORDER, "place").rows
    boundary_rows = numbered.filter(
        F.col("place").isin(
            [offset - lag for offset in offsets.values() for lag in (0, 1)]
        )
    )
    sort_keys = {
        offset: key
        for offset, *key in boundary_rows.selectExpr(
            "place", "string(ts)", "matrix_id"
        ).collect()
    }
    if any(
        None in sort_keys[offset] or sort_keys[offset] == sort_keys.get(offset - 1)
        for offset in offsets.values()
    ):
        return None

    def is_at_or_after(position: int) -> Column:
        ts, matrix_id = sort_keys[offsets[position]]
        return (F.col("ts") > to_ts_literal(ts)) | (
            (F.col("ts") == to_ts_literal(ts)) & (F.col("matrix_id") >= matrix_id)
        )

    return _with_split_and_fold(rows, total, is_at_or_after)


def with_time_split(rows: DataFrame, positions: bool = True) -> DataFrame:
    """Add each row's chronological ``position``, ``split`` and ``test_fold``.

    The rows are divided into ``TEST_FOLDS + 1`` blocks, with the remainder in the first block. That block is
    used only for training and has no fold. With ``positions=False``, the same splits are computed in two
    passes where possible, avoiding a global sort.
    """
    if not positions and (split_df := _split_at_keys(rows)) is not None:
        return split_df
    numbered, total = number_rows(rows, _TIME_ORDER, "position")
    split_df = _with_split_and_fold(
        numbered, total, lambda start: F.col("position") >= start
    )
    return split_df if positions else split_df.drop("position")
