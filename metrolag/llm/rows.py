"""Helpers for keying documents and adding result columns to DataFrames with arbitrary extra columns."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies a document and defines its sort order."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def temp_column_names(df: DataFrame, num_names: int) -> list[str]:
    """Generate temporary column names that do not collide with the columns of ``df``."""
    existing = {name.lower() for name in df.columns}
    available = (name for index in count() if (name := f"_work{index}") not in existing)
    return [next(available) for _ in range(num_names)]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add or replace a column for each of its fields."""
    [temp_col] = temp_column_names(df, 1)
    packed = df.withColumn(temp_col, struct_expr)
    return packed.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, chosen deterministically. Each task drops its local duplicates before the shuffle."""
    hash_col, rank_col = temp_column_names(df, 2)
    # Cast the key to its stored type so that a join to a stored table can reuse this shuffle.
    cast_key = F.col(key).cast(df.schema[key].dataType.simpleString())
    hashed = df.withColumns(
        {key: cast_key, hash_col: F.xxhash64(F.struct("*").cast("string"))}
    )
    ranked = hashed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(hash_col))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(hash_col, rank_col)
