"""Test that the backtest cutoff is computed without a global sort."""

import datetime as dt

from metrolag.domain import HOUR_COLUMNS
from metrolag.models.backtest import split_chronologically
from metrolag.operators import splits


def test_finds_80_percent_cutoff_without_global_sort(spark, monkeypatch):
    original_number_rows = splits.number_rows
    sorted_row_counts = []

    def number_rows_spy(*args):
        result = original_number_rows(*args)
        sorted_row_counts.append(result.total)
        return result

    monkeypatch.setattr(splits, "number_rows", number_rows_spy)
    matrix_df = spark.range(10).selectExpr(
        "id AS matrix_id",
        "date'2024-05-01' + int(id div 2) AS service_date",
        "string(id % 2) AS station",
        "'a' AS prev_station",
        *(f"double(100 + id) AS {column}" for column in HOUR_COLUMNS),
    )
    _, _, cutoff = split_chronologically(
        matrix_df, spark.createDataFrame([], "holiday_date date"), ["hour"]
    )
    assert cutoff == (dt.date(2024, 5, 5), 5, 8) and sorted_row_counts == [12]
