"""Readers for hourly matrix CSVs, stored as one file or directory per date or as one file per segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.domain import (
    HOUR_COLUMNS,
    LINE_SUFFIX,
    SEGMENT_KEYS,
    SERVICE_HOURS,
    TERMINUS,
)
from metrolag.operators.ordering import number_rows
from metrolag.sources.csv_files import file_name, read_by_header

# Accepted headers: the canonical name, then the header in legacy Korean exports (blank for the date column).
_COLUMN_ALIASES = {
    "station": ("station", "역명"),
    "prev_station": ("prev_station", "이전역"),
    "matrix_id": ("matrix_id",),
    "service_date": ("service_date", ""),
    "line": ("line", "호선"),
    "direction": ("direction", "상하행"),
    **{
        column: (column, str(hour)) for column, hour in zip(HOUR_COLUMNS, SERVICE_HOURS)
    },
}

_SEGMENT_FILE_PATTERN = r"(?s)\Agroup_\('(.+)', '(.+)'\)\.csv\z"


def _cast_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "try_cast(matrix_id AS bigint) AS matrix_id",
        "try_cast(service_date AS date) AS service_date",
        *SEGMENT_KEYS,
        f"try_cast(replace(line, '{LINE_SUFFIX}') AS bigint) AS line",
        "direction",
        *(f"try_cast({column} AS double) AS {column}" for column in HOUR_COLUMNS),
    )


def read_daily_matrices(
    spark: SparkSession, path: str, file_pattern: str = "*.csv"
) -> DataFrame:
    """Read matching files recursively, union them by column name and drop terminus rows.

    A daily file only has columns for hours with observations; missing hours are null.
    """
    raw_df = read_by_header(
        spark,
        path,
        _COLUMN_ALIASES,
        pathGlobFilter=file_pattern,
        recursiveFileLookup=True,
    )
    return _cast_columns(raw_df).filter(~F.col("prev_station").eqNullSafe(TERMINUS))


def read_segment_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read files named ``group_('station', 'prev_station').csv``, skipping other files and rows without a valid date.

    ``matrix_id`` is assigned in order of file name, then row position within the file.
    """
    raw_df = read_by_header(
        spark, path, _COLUMN_ALIASES, pathGlobFilter="group_*.csv"
    ).drop("matrix_id")
    basename = file_name(F.col("file"))
    valid_df = raw_df.filter(
        basename.rlike(_SEGMENT_FILE_PATTERN)
        & F.col("service_date").try_cast("date").isNotNull()
    )
    keyed_df = valid_df.withColumns(
        {
            key: F.regexp_extract(basename, _SEGMENT_FILE_PATTERN, n)
            for n, key in enumerate(SEGMENT_KEYS, 1)
        }
    )
    return _cast_columns(
        number_rows(keyed_df, ["file", "file_order"], "matrix_id").rows
    )
