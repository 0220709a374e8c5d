"""Reader for forecasts delivered as one CSV file per segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.sources.csv_files import file_name, read_csv


def read_forecast_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``station_prevstation.csv`` files of timestamps and ``yhat`` values into the ``segment_forecasts`` schema.

    Station names may contain underscores, so rows are emitted for every segment that the file name could represent.
    """
    df = read_csv(
        spark, path, "forecast_at string, yhat double", pathGlobFilter="*_*.csv"
    )
    stem = F.regexp_replace(file_name(F.col("_metadata.file_path")), r"\.csv\z", "")
    with_name_parts = df.withColumns(
        {"parts": F.split(stem, "_"), "forecast_id": F.monotonically_increasing_id()}
    )
    return with_name_parts.withColumn(
        "cut", F.expr("explode(sequence(1, size(parts) - 1))")
    ).selectExpr(
        "forecast_id",
        "array_join(slice(parts, 1, cut), '_') AS station",
        "array_join(slice(parts, cut + 1, size(parts)), '_') AS prev_station",
        "try_cast(forecast_at AS timestamp_ntz) AS forecast_at",
        "yhat",
    )
