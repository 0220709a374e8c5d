"""Holiday flags for service dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, data_type: str = "boolean"
) -> DataFrame:
    """Add an ``is_holiday`` flag for each row's ``service_date``, cast to ``data_type``."""
    # Safe to broadcast: there is at most one row per calendar date, however large the holiday table is.
    holiday_dates = holidays.selectExpr(
        "holiday_date AS service_date", "true AS is_holiday"
    ).distinct()
    joined = df.join(F.broadcast(holiday_dates), "service_date", "left")
    return joined.withColumn(
        "is_holiday", F.col("is_holiday").isNotNull().cast(data_type)
    )
