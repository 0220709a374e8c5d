"""Model persistence, so that later crawls are scored by the same model and need no labels of their own.

A model directory holds immutable, timestamped versions of any number of model types. The metadata file is
written last as a commit marker, so a partially saved version is never loaded.
"""

import datetime as dt
import uuid
from collections.abc import Callable
from typing import Protocol, Self, TypeVar

from pyspark.sql import SparkSession

from metrolag.sources import folders

_METADATA_FILE = "/saved.json"


class Savable(Protocol):
    def save(self, spark: SparkSession, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...


Model = TypeVar("Model", bound=Savable)


def save_model(spark: SparkSession, model_dir: str, model: Savable) -> None:
    """Save the model under ``model_dir`` as the latest version of its class."""
    now = dt.datetime.now(dt.UTC)
    path = f"{model_dir}/{type(model).__name__}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    model.save(spark, path)
    folders.write_metadata(spark, path + _METADATA_FILE, {"saved_at": now})


def load_latest_model(
    spark: SparkSession, model_dir: str, model_cls: type[Model]
) -> Model | None:
    """Load the latest saved version of ``model_cls``, or return None if there is none."""
    metadata_paths = folders.glob_paths(
        spark, f"{model_dir}/{model_cls.__name__}/*{_METADATA_FILE}"
    )
    return (
        model_cls.load(spark, metadata_paths[-1].removesuffix(_METADATA_FILE))
        if metadata_paths
        else None
    )


def load_or_fit_model(
    spark: SparkSession,
    model_dir: str | None,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the latest model, or fit and save one if none exists. If ``model_dir`` is None, fit without saving."""
    if model_dir is None:
        return fit()
    if (model := load_latest_model(spark, model_dir, model_cls)) is None:
        model = fit()
        save_model(spark, model_dir, model)
    return model
