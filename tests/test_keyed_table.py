"""Test KeyedTable against an in-memory counter across compactions, batch replays and partial writes."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.streaming.keyed_table import (
    KeyedTable,
    _next_free_run_number,
    _Run,
    _select_runs_to_compact,
)
from tests.support import list_data_files

KEY = ("day", "hour", "name")


def make_count_table(path: Path) -> KeyedTable:
    return KeyedTable(
        str(path),
        KEY,
        partition="day",
        section="hour",
        condense=lambda df: df.groupBy(*KEY).agg(F.count("*").alias("n")),
        merge=lambda counts_df: counts_df.groupBy(*KEY).agg(F.sum("n").alias("n")),
        publish=lambda counts_df: counts_df.withColumn("twice", F.col("n") * 2),
    )


def make_batch(spark, keys: list[tuple]) -> DataFrame:
    schema = pa.schema(zip(KEY, (pa.int32(), pa.int32(), pa.string())))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(KEY, key)) for key in keys], schema)
    )


def test_external_reader_sees_correct_counts_after_each_batch(spark, tmp_path):
    table = make_count_table(tmp_path)
    rng = random.Random(3)
    expected_counts = Counter()
    latest_records_sql = f"""SELECT day, hour, name, n, twice FROM read_parquet('{tmp_path}/*/*/*.parquet')
        QUALIFY row_number() OVER (PARTITION BY day, hour, name ORDER BY batch DESC) = 1"""
    assert table.read(make_batch(spark, [])).count() == 0
    for batch_id, batch_size in enumerate((80, 8, 2, 0, 2, 4, 60, 3)):
        keys = [
            (rng.randrange(2), rng.randrange(3), rng.choice([None, *"abcdef"]))
            for _ in range(batch_size)
        ]
        expected_counts.update(keys)
        files_before = list_data_files(tmp_path)
        table.absorb(make_batch(spark, keys), batch_id)
        if batch_id in (4, 6):
            # Simulate a failure between two partition writes, then replay the batch.
            (tmp_path / min(list_data_files(tmp_path) - files_before)).unlink()
            table.absorb(make_batch(spark, keys), batch_id)
        expected_rows = Counter((*key, n, 2 * n) for key, n in expected_counts.items())
        assert Counter(duckdb.sql(latest_records_sql).fetchall()) == expected_rows
    assert (
        Counter(map(tuple, table.read(make_batch(spark, [])).collect()))
        == expected_rows
    )


def test_small_batches_do_not_rewrite_large_run(spark, tmp_path):
    table = make_count_table(tmp_path)
    table.absorb(make_batch(spark, [(0, 0, str(n)) for n in range(1000)]), 0)
    large_run_files = list_data_files(tmp_path)
    row_counts = []
    for batch_id in range(1, 5):
        files_before = list_data_files(tmp_path)
        table.absorb(make_batch(spark, [(0, 0, str(batch_id))]), batch_id)
        row_counts += [
            pq.read_metadata(tmp_path / name).num_rows
            for name in list_data_files(tmp_path) - files_before
        ]
    assert row_counts == [1, 2, 1, 4]
    assert large_run_files < list_data_files(tmp_path)


def test_compaction_bounds_directory_count_and_write_amplification():
    rng = random.Random(5)
    runs = []
    rows_changed = 0
    rows_written = 0
    run_numbers = set()
    for batch_id in range(720):
        size = rng.choice((1, 10, 1000))
        to_compact = _select_runs_to_compact(runs, size)
        run = _Run(
            _next_free_run_number(runs),
            batch_id,
            batch_id,
            size + sum(old_run.size for old_run in to_compact),
        )
        runs = [run, *runs[len(to_compact) :]]
        rows_changed = rows_changed + size
        rows_written = rows_written + run.size
        run_numbers.add(run.number)
    assert len(run_numbers) <= rows_changed.bit_length()
    assert rows_written < 10 * rows_changed
