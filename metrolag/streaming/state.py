"""Streaming state stored as partitioned Parquet files.

Snapshots can arrive days late and must still be counted. State that is no larger than the result, such as totals,
is retained indefinitely. A batch reads and rewrites only the affected partitions, and its cost does not depend on
the number of previous batches.

Each partition alternates between two generations (double buffering). A batch never overwrites the generation it
read, so retries after a failure are idempotent.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.sources import folders
from metrolag.sources.partitioned import dynamic_overwrite_writer


@dataclass(frozen=True)
class IncrementalState:
    """State stored under ``folder``, partitioned by a low-cardinality column such as a date or a bucket.

    ``condense`` builds the initial state from a batch, and ``fold`` merges a batch into the existing state.
    Batches and state must both contain the ``partition`` column.
    """

    folder: str
    partition: str
    condense: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame, DataFrame], DataFrame]

    def advance(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Merge a batch and return the new state of the affected partitions, or None if the batch is empty."""
        affected_partitions = batch.agg(F.collect_set(self._partition_name)).first()[0]
        if not affected_partitions:
            return None
        state = self.condense(batch)
        latest_generations = self._latest_generations(
            state, affected_partitions, batch_id
        )
        if latest_generations:
            state = self.fold(
                self._read(state, latest_generations).select(*state.columns), batch
            )
        next_generations = {
            name: 1 - latest_generations.get(name, 1) for name in affected_partitions
        }
        generation = self._partition_name.isin(
            [name for name in affected_partitions if next_generations[name]]
        ).cast("int")
        versioned_state = state.withColumns(
            {"batch": F.lit(batch_id).cast("bigint"), "generation": generation}
        )
        dynamic_overwrite_writer(versioned_state, self.partition, "generation").parquet(
            self._path
        )
        return self._read(state, next_generations).select(*state.columns)

    def latest(self, template: DataFrame) -> DataFrame | None:
        """Return the latest state of all partitions with the schema of ``template``, or None before the first batch."""
        state = self._read(
            template, self._latest_generations(template, ["*"], sys.maxsize)
        )
        return None if state is None else state.select(*template.columns)

    @property
    def _path(self) -> str:
        return f"{self.folder}/state"

    @property
    def _partition_name(self) -> Column:
        return F.col(self.partition).cast("string")

    def _read(
        self, template: DataFrame, generations: dict[str, int | str]
    ) -> DataFrame | None:
        """Read the given generation (or glob pattern) of each partition. Return None if no paths match."""
        spark = template.sparkSession
        patterns = (
            f"{self._path}/{self.partition}={name}/generation={generation}"
            for name, generation in generations.items()
        )
        paths = [
            path
            for pattern in patterns
            for path in (
                folders.glob_paths(spark, pattern) if "*" in pattern else [pattern]
            )
        ]
        reader = spark.read.schema(
            f"{template.schema.toDDL()}, batch bigint, generation int"
        )
        return reader.option("basePath", self._path).parquet(*paths) if paths else None

    def _latest_generations(
        self, template: DataFrame, partitions: list[str], batch_id: int
    ) -> dict[str, int]:
        all_generations = self._read(template, dict.fromkeys(partitions, "*"))
        if all_generations is None:
            return {}
        previous_by_partition = all_generations.filter(
            F.col("batch") < batch_id
        ).groupBy(self._partition_name)
        return dict(
            previous_by_partition.agg(F.max_by("generation", "batch")).collect()
        )
