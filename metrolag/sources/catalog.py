"""Register Parquet directories in the Spark catalog as partitioned external tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metrolag.sources.partitioned import dynamic_overwrite_writer


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Create or replace an external table at ``path`` and recover its partitions. Data files are not modified."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so it is not replaced"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION :path",
        {"name": name, "path": path},
    )
    spark.catalog.recoverPartitions(name)


def publish_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write ``df`` with dynamic partition overwrite, register ``path`` as an external table and return the table."""
    dynamic_overwrite_writer(df, *partition_by).parquet(path)
    register_table(df.sparkSession, name, path, df.schema, partition_by)
    return df.sparkSession.table(name)
