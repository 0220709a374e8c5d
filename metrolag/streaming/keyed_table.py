"""A merge-on-read table in which each batch writes new versions of the keys it changes.

A *run* is the set of rows that one batch writes to one partition. To read the Parquet files directly, take the row
with the highest ``batch`` for each key.

To limit the number of runs, preceding runs are compacted into a new one as long as they are less than twice its size.
Both the active run count and the write amplification are therefore roughly logarithmic in a partition's key count.
A new run never overwrites the directory of an active run, so retrying a failed batch is idempotent.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolag.operators.joins import lookup_join
from metrolag.sources.partitioned import read_partitions, dynamic_overwrite_writer

_RUN_METADATA_EXPRS = (
    "bigint(NULL) AS batch",
    "bigint(NULL) AS since",
    "int(NULL) AS run",
)


class _Run(NamedTuple):
    """Metadata for the run in directory ``number``, which holds all keys changed from batch ``since`` to ``batch``."""

    number: int
    since: int
    batch: int
    size: int


def _select_runs_to_compact(active_runs: list[_Run], size: int) -> list[_Run]:
    """Select which ``active_runs`` (ordered newest first) to compact into a new run of ``size`` changed keys."""
    for index, run in enumerate(active_runs):
        if run.size >= 2 * size:
            return active_runs[:index]
        size += run.size
    return active_runs


def _next_free_run_number(runs: list[_Run]) -> int:
    return min(set(range(len(runs) + 1)) - {run.number for run in runs})


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one current row per ``key``, using null-safe key equality.

    ``partition`` and ``section`` are low-cardinality, non-null key columns. The table is partitioned by ``partition``
    and files are sorted by ``section``, so a batch can skip unaffected sections.

    ``condense`` aggregates a batch into one state row per key, and ``merge`` does the same for state rows.
    ``publish`` adds the columns derived from the state.
    """

    path: str
    key: Sequence[str]
    partition: str
    section: str
    condense: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame], DataFrame]

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch by writing a new version of each key it changes."""
        changes = self.condense(batch_df).persist()
        try:
            partition_stats = (
                changes.groupBy(self._partition_name)
                .agg(F.count("*"), F.collect_set(self.section))
                .collect()
            )
            if partition_stats:
                template_df = self.publish(changes)
                active_runs = self._runs_in_use(
                    template_df, [name for name, _, _ in partition_stats], batch_id
                )
                existing_df = self._read(template_df, active_runs).filter(
                    self._within(
                        {name: sections for name, _, sections in partition_stats}
                    )
                )
                runs_to_compact = {
                    name: _select_runs_to_compact(active_runs[name], size)
                    for name, size, _ in partition_stats
                }
                unchanged_df = lookup_join(
                    self._read(template_df, runs_to_compact),
                    changes.select(*self.key),
                    self.key,
                    "left_anti",
                )
                output_df = self._revised(existing_df, changes).unionByName(
                    self._current(unchanged_df, template_df)
                )
                self._write(output_df, batch_id, active_runs, runs_to_compact)
        finally:
            changes.unpersist()

    def read(self, stream: DataFrame) -> DataFrame:
        """Return the latest published row for each key. ``stream`` only supplies the session and input schema."""
        template_df = self.publish(
            self.condense(stream.sparkSession.createDataFrame([], stream.schema))
        )
        active_runs = self._runs_in_use(template_df, ["*"], sys.maxsize)
        single_run_df = self._read(
            template_df,
            {name: runs for name, runs in active_runs.items() if len(runs) == 1},
        )
        multi_run_df = self._read(
            template_df,
            {name: runs for name, runs in active_runs.items() if len(runs) > 1},
        )
        return single_run_df.select(*template_df.columns).union(
            self._current(multi_run_df, template_df)
        )

    @property
    def _partition_name(self) -> Column:
        return F.col(self.partition).cast("string")

    def _within(self, sections_by_partition: dict[str, list]) -> Column:
        """Check whether a row's section is listed for its partition. The first predicate supports Parquet pushdown."""
        section_keys = [
            f"{name}/{section}"
            for name, sections in sections_by_partition.items()
            for section in sections
        ]
        is_candidate = F.col(self.section).isin(
            sorted(set(chain(*sections_by_partition.values())))
        )
        return is_candidate & F.concat_ws("/", self._partition_name, self.section).isin(
            section_keys
        )

    def _revised(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        affected_df = lookup_join(
            existing_df, changes.select(*self.key), self.key, "left_semi"
        )
        return self.publish(
            self.merge(self._current(affected_df, changes).union(changes))
        )

    def _current(self, df: DataFrame, template_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*template_df.columns)
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        active_runs: dict[str, list[_Run]],
        runs_to_compact: dict[str, list[_Run]],
    ) -> None:
        def lookup_by_partition(values: dict[str, int]) -> Column:
            return F.create_map(*map(F.lit, chain(*values.items())))[
                self._partition_name
            ]

        first_batch_id = lookup_by_partition(
            {
                name: runs[-1].since if runs else batch_id
                for name, runs in runs_to_compact.items()
            }
        )
        run_number = lookup_by_partition(
            {name: _next_free_run_number(active_runs[name]) for name in runs_to_compact}
        )
        versioned_df = df.withColumns(
            {
                "batch": F.lit(batch_id).cast("bigint"),
                "since": first_batch_id.cast("bigint"),
                "run": run_number,
            }
        )
        dynamic_overwrite_writer(
            versioned_df, self.partition, "run", sorted_by=self.section
        ).parquet(self.path)

    def _read(
        self, template_df: DataFrame, runs_by_partition: dict[str, list[_Run]]
    ) -> DataFrame:
        return self._read_folders(
            template_df,
            (
                f"{name}/run={run.number}"
                for name, runs in runs_by_partition.items()
                for run in runs
            ),
        )

    def _read_folders(
        self, template_df: DataFrame, patterns: Iterable[str]
    ) -> DataFrame:
        versioned_template_df = template_df.selectExpr("*", *_RUN_METADATA_EXPRS)
        return read_partitions(
            versioned_template_df,
            self.path,
            (f"{self.partition}={pattern}" for pattern in patterns),
        )

    def _runs_in_use(
        self, template_df: DataFrame, partition_names: list[str], batch_id: int
    ) -> dict[str, list[_Run]]:
        """Return the runs that were active in each given partition before ``batch_id``, newest first."""
        existing_df = self._read_folders(
            template_df, (f"{name}/run=*" for name in partition_names)
        ).filter(F.col("batch") < batch_id)
        run_stats = (
            existing_df.groupBy(self._partition_name, "run", "since", "batch")
            .count()
            .collect()
        )
        active_runs = defaultdict(list)
        for name, *fields in sorted(run_stats, key=lambda row: -row.batch):
            run = _Run(*fields)
            if not active_runs[name] or run.batch < active_runs[name][-1].since:
                active_runs[name].append(run)
        return active_runs
