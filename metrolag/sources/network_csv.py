"""Reader for stop sequences in the transit operators' legacy format: CP949 CSV with rows in stop order."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.functions.parsing import run_seconds
from metrolag.operators.ordering import number_rows_by_group
from metrolag.sources.csv_files import read_by_header

_COLUMN_ALIASES = {"line": ("호선",), "station": ("역명",), "run_time": ("시간(분)",)}

CP949 = "x-windows-949"
_JAVA_CHARSETS_SETTING = "spark.sql.legacy.javaCharsets"


@contextmanager
def all_charsets(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable all Java charsets in the session, restoring the setting on exit."""
    previous_value = spark.conf.get(_JAVA_CHARSETS_SETTING)
    spark.conf.set(_JAVA_CHARSETS_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_JAVA_CHARSETS_SETTING, previous_value)


def read_line_sequences(
    spark: SparkSession, path: str, encoding: str = CP949
) -> DataFrame:
    """Return one row per stop, with its 0-based ``seq`` within the line and its run time in seconds."""
    # Row numbering materializes the data, so the files are not decoded again after the setting is restored.
    with all_charsets(spark):
        raw_df = read_by_header(
            spark, path, _COLUMN_ALIASES, encoding=encoding, recursiveFileLookup=True
        )
        stops = raw_df.withColumn("line", F.col("line").cast("bigint"))
        numbered_stops = number_rows_by_group(
            stops, ["line"], ["file", "file_order"], "seq"
        )
    scheduled_seconds = run_seconds(F.col("run_time")).alias("scheduled_s")
    return numbered_stops.select(
        "line", F.col("seq").cast("int"), "station", scheduled_seconds
    )
