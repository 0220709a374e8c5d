"""Test that a time split with positions=False yields the same splits while sorting only the boundary hours."""

import pytest
from pyspark.sql import DataFrame

from metrolag.operators import splits
from tests.support import assert_same_rows


@pytest.fixture
def sorted_rows(monkeypatch) -> list[int]:
    """Record the number of rows sorted by each call to number_rows."""
    original_number_rows = splits.number_rows
    sorted_row_counts = []

    def number_rows_spy(*args):
        result = original_number_rows(*args)
        sorted_row_counts.append(result.total)
        return result

    monkeypatch.setattr(splits, "number_rows", number_rows_spy)
    return sorted_row_counts


def make_hourly_df(
    spark, num_rows: int, hour_expr: str, matrix_id_expr: str = "bigint(hash(id))"
) -> DataFrame:
    ts_expr = f"timestamp_ntz'2024-03-10 00:00:00' + make_dt_interval(0, int({hour_expr})) AS ts"
    return spark.range(num_rows, numPartitions=3).selectExpr(
        ts_expr, f"{matrix_id_expr} AS matrix_id"
    )


def test_sorts_only_split_boundary_hours(spark, sorted_rows):
    df = make_hourly_df(spark, 1000, "id % 100")
    split_df = splits.with_time_split(df, positions=False)
    assert sorted_rows == [60]
    assert_same_rows(split_df, splits.with_time_split(df).drop("position"))


@pytest.mark.parametrize(
    "shape",
    [
        (0, "id"),
        (5, "id"),
        (6, "id"),
        (47, "2"),
        (47, "nullif(id % 4, 0)"),
        (47, "id % 2", "id % 3"),
    ],
    ids=[
        "no rows",
        "no folds",
        "one row a fold",
        "one hour",
        "unknown times",
        "equal keys",
    ],
)
def test_edge_case_splits_match_with_and_without_positions(spark, shape):
    df = make_hourly_df(spark, *shape)
    assert_same_rows(
        splits.with_time_split(df, positions=False),
        splits.with_time_split(df).drop("position"),
    )
