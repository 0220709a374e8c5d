"""An incrementally updated output table that stays correct no matter how late its input arrives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.settings import STREAM_BUCKETS
from metrolag.sources import folders
from metrolag.sources.partitioned import read_partitions, dynamic_overwrite_writer
from metrolag.streaming.runner import Pace, run_stream
from metrolag.streaming.state import IncrementalState


def with_bucket(stream: DataFrame, folder: str, *keys: str) -> DataFrame:
    """Add a ``bucket`` column by hashing the keys. A folder's bucket count is fixed on first use."""
    num_buckets = STREAM_BUCKETS.get(stream.sparkSession)
    layout = folders.get_or_create_metadata(
        stream.sparkSession, f"{folder}/layout.json", {"buckets": num_buckets}
    )
    return stream.withColumn("bucket", F.pmod(F.hash(*keys), F.lit(layout["buckets"])))


@dataclass(frozen=True)
class LiveTable(IncrementalState):
    """An output table stored next to the state, with the same partitioning. ``publish`` maps state to output rows."""

    publish: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the state and overwrite the affected output partitions."""
        if (state := self.advance(batch, batch_id)) is not None:
            dynamic_overwrite_writer(self.publish(state), self.partition).parquet(
                self.table
            )

    def republish(self, stream: DataFrame) -> None:
        """Rewrite the whole table from the latest state. Call this when the behavior of ``publish`` changes."""
        if (state := self.latest(self._no_state(stream))) is not None:
            dynamic_overwrite_writer(self.publish(state), self.partition).parquet(
                self.table
            )

    def follow(self, stream: DataFrame, pace: Pace) -> DataFrame:
        """Run the streaming query and return the resulting table."""
        run_stream(stream, self.absorb, self.folder, pace)
        return self.read(stream)

    def read(self, stream: DataFrame) -> DataFrame:
        """Read the rows published so far."""
        return read_partitions(self.publish(self._no_state(stream)), self.table)

    def _no_state(self, stream: DataFrame) -> DataFrame:
        return self.condense(stream.sparkSession.createDataFrame([], stream.schema))
