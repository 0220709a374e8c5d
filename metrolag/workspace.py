"""Shared working storage that survives executor loss: checkpoints and new output folders."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from metrolag.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.metrolag.outputDir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="metrolag-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job that was given no output location.

    The path is under ``spark.metrolag.outputDir`` if set, and under the checkpoint directory otherwise.
    """
    return _unique_path(
        spark.conf.get(OUTPUT_SETTING, None) or get_checkpoint_dir(spark), prefix
    )


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def with_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within the block, delete shuffle files as soon as a query ends instead of waiting for garbage collection.

    A job that materializes each step then needs disk space only for its largest step, not for all steps combined.
    """
    return with_options(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as compressed Parquet in shared storage, deleted when the application exits."""
    return Scratch().store(df)


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate Parquet tables in shared storage, removed together at the end of a ``with`` block."""

    def __init__(self) -> None:
        self._written: list[tuple[SparkSession, str]] = []

    def new_folder(self, spark: SparkSession) -> str:
        folder = _unique_path(get_checkpoint_dir(spark), "scratch")
        folders.create_temp_dir(spark, folder)
        self._written.append((spark, folder))
        return folder

    def new_mounted_folder(self, spark: SparkSession) -> str | None:
        """Create a folder that tasks can open by local path. Return None if shared storage is not locally mounted."""
        get_checkpoint_dir(spark)
        if urlparse(spark.sparkContext.getCheckpointDir()).scheme != "file":
            return None
        return folders.absolute_path(spark, self.new_folder(spark))

    def store(self, df: DataFrame) -> DataFrame:
        return _write_and_reread(df, f"{self.new_folder(df.sparkSession)}/rows")

    def clear(self) -> None:
        while self._written:
            folders.remove(*self._written.pop())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()


class AppendOnlyTable:
    """A scratch table to which a loop appends one part per iteration, without rewriting the earlier ``parts``."""

    def __init__(self, scratch: Scratch) -> None:
        self.parts: list[DataFrame] = []
        self._scratch = scratch
        self._folder: str | None = None

    def add(self, df: DataFrame) -> DataFrame:
        """Append a part and return a DataFrame backed by the written files."""
        self._folder = self._folder or self._scratch.new_folder(df.sparkSession)
        self.parts.append(_write_and_reread(df, f"{self._folder}/{len(self.parts)}"))
        return self.parts[-1]

    def rows(self) -> DataFrame:
        """Read all parts in a single scan. At least one part must have been added."""
        first_part = self.parts[0]
        return first_part.sparkSession.read.schema(first_part.schema).parquet(
            self._folder, recursiveFileLookup=True
        )


class Relay:
    """Materializes a DataFrame between loop iterations as Parquet in shared storage.

    A checkpointed DataFrame retains the size estimate of its original plan. In iterative joins those estimates
    multiply until planning stalls, whereas reading back from Parquet resets the estimate to the actual size.
    """

    def __init__(self) -> None:
        self._previous = Scratch()

    def hand_on(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and delete the previous iteration's table, which must not be used again."""
        with self._previous:
            self._previous = Scratch()
            return self._previous.store(df)

    def __enter__(self) -> "Relay":
        return self

    def __exit__(self, *_: object) -> None:
        """Delete the final iteration's table."""
        self._previous.clear()
