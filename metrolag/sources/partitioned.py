"""Read and write helpers for date-partitioned tables that are updated incrementally."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from metrolag.sources import folders

DATE_PARTITION_COLUMNS = ("year", "month", "day")


def with_date_partitions(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``day`` partition columns."""
    date_parts = F.split(timestamp.cast("date").cast("string"), "-")
    return df.withColumns(
        {name: date_parts[index] for index, name in enumerate(DATE_PARTITION_COLUMNS)}
    )


def partitioned_writer(
    df: DataFrame, *partition_columns: str, sorted_by: str | None = None
) -> DataFrameWriter:
    """Return a rebalanced writer that writes one file per small partition and splits large ones across tasks."""
    rebalanced_df = df.hint("rebalance", *partition_columns)
    return (
        rebalanced_df.sortWithinPartitions(*partition_columns, sorted_by)
        if sorted_by
        else rebalanced_df
    ).write.partitionBy(*partition_columns)


def append_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a partitioned writer in append mode."""
    return partitioned_writer(df, *partition_columns).mode("append")


def dynamic_overwrite_writer(
    df: DataFrame, *partition_columns: str, sorted_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    return (
        partitioned_writer(df, *partition_columns, sorted_by=sorted_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def read_partitions(
    template_df: DataFrame, table_path: str, patterns: Iterable[str] = ("",)
) -> DataFrame:
    """Read the partitions matching any glob pattern without listing the others. The result is empty if none match.

    ``template_df`` is used only for its schema, which includes the partition columns.
    """
    spark = template_df.sparkSession
    paths = [
        path
        for pattern in patterns
        for path in folders.glob_paths(spark, f"{table_path}/{pattern}")
    ]
    if not paths:
        return spark.createDataFrame([], template_df.schema).limit(0)
    return (
        spark.read.schema(template_df.schema)
        .option("basePath", table_path)
        .parquet(*paths)
        .select(*template_df.columns)
    )
