"""Holdout evaluation: train on the first 80% of each series, then forecast and score the last 20%."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metrolag.domain import SEGMENT_KEYS, SERVICE_HOURS
from metrolag.forecasting.methods import DAY, METHODS, mean
from metrolag.models.metrics import error_measures

# Shorter histories fall back to a mean forecast, since seasonality cannot be distinguished from noise.
MIN_TRAINING_HOURS = 4 * DAY

_FIT_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "prev_station": pa.string(),
        "model": pa.string(),
        "train_size": pa.int64(),
        "fallback": pa.bool_(),
        "harmonics": pa.int32(),
        "first_hour": pa.timestamp("us"),
        "actual": pa.list_(pa.float64()),
        "yhat": pa.list_(pa.float64()),
    }
)


def _to_hourly_series(days: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return hourly timestamps and forward-filled values from a segment's first observation to its last."""
    midnights = days["service_date"].to_numpy().astype("datetime64[h]")
    times = np.add.outer(midnights, SERVICE_HOURS).ravel()
    values = pc.list_flatten(days["means"]).to_numpy()
    times = times[~np.isnan(values)]
    values = values[~np.isnan(values)]
    grid = np.arange(times[0], times[-1] + 1) if len(times) else times
    return grid, values[np.searchsorted(times, grid, side="right") - 1]


def holdout_forecasts(daily_means: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one forecast row per segment, model and holdout hour, given the output of ``compute_daily_means``.

    Series are passed to and from the UDF as arrays, which is far cheaper than one row per hour.
    """

    def forecast_segment(key: tuple, segment_days: pa.Table) -> pa.Table:
        times, values = _to_hourly_series(segment_days.sort_by("service_date"))
        if not (train_size := len(values) * 4 // 5):
            return _FIT_SCHEMA.empty_table()
        history, actual = np.split(values, [train_size])
        fallback = train_size < MIN_TRAINING_HOURS or not np.isfinite(history).all()
        metadata = dict(
            zip(SEGMENT_KEYS, key),
            train_size=train_size,
            fallback=fallback,
            first_hour=times[train_size].item(),
        )
        fits = (
            (mean if fallback else METHODS[model])(history, len(actual))
            | {"model": model}
            for model in models
        )
        return pa.Table.from_pylist(
            [metadata | fit | {"actual": actual} for fit in fits], _FIT_SCHEMA
        )

    fitted = daily_means.groupBy(*SEGMENT_KEYS).applyInArrow(
        forecast_segment, from_arrow_schema(_FIT_SCHEMA, prefer_timestamp_ntz=True)
    )
    exploded = fitted.selectExpr("* EXCEPT (yhat)", "posexplode(yhat) AS (ahead, yhat)")
    hourly_columns = {
        "ts": F.timestamp_add("HOUR", "ahead", "first_hour"),
        "actual": F.get("actual", "ahead"),
    }
    return exploded.withColumns(hourly_columns).drop("ahead", "first_hour")


def score_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics for each segment and model."""
    return forecasts.groupBy(*SEGMENT_KEYS, "model", "train_size").agg(
        F.count("*").alias("test_size"),
        *error_measures("actual", "yhat", "mae", "mse", "rmse", "mape"),
    )
