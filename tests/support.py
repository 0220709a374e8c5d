"""Helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metrolag.sources.tables import SCHEMAS


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet files. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [value for value in values if not isinstance(value, float)]
        rounded_floats = [
            round(value, 5) for value in values if isinstance(value, float)
        ]
        return json.dumps(exact_values, default=str, sort_keys=True), rounded_floats

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def options(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_data_files(directory: Path) -> set[str]:
    """List the part files under a directory recursively. Spark generates new file names on every write."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def write_stream_input(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    )


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a stream failure after the last batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        (path for path in (output_dir / "checkpoint" / "commits").glob("[0-9]*")),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
