"""Next-hour delay predictions per segment, updated incrementally from the arrival stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS, SERVICE_HOURS
from metrolag.functions.times import at_hour
from metrolag.models.delay_model import ASSUMED_DURATION_S
from metrolag.models.inputs import fit_station_codes
from metrolag.models.store import ModelStore
from metrolag.operators.arrivals import filter_valid_records
from metrolag.operators.facts import with_fact_key
from metrolag.operators.features import LAGS, with_baseline, with_calendar
from metrolag.sources import folders
from metrolag.streaming.live_table import LiveTable, with_bucket
from metrolag.streaming.runner import Pace, run_stream

_HOUR_KEY = ("service_date", "hour")


def _to_totals(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "bucket",
        *SEGMENT_KEYS,
        *_HOUR_KEY,
        "bigint(duration) AS total",
        "1L AS records",
    )


def _keep_latest_hours(totals: DataFrame) -> DataFrame:
    """Sum totals by hour and keep the latest ``len(LAGS)`` hours per segment. An evicted hour can never re-enter."""
    hourly_totals = totals.groupBy("bucket", *SEGMENT_KEYS, *_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("total", "records"))
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*SEGMENT_KEYS).orderBy(*map(F.desc, _HOUR_KEY))
    )
    return hourly_totals.withColumn("age", recency_rank).filter(
        F.col("age") <= len(LAGS)
    )


def _build_next_hour_features(latest_hours: DataFrame) -> DataFrame:
    """Build the lag features for the service hour after each segment's latest observed hour."""
    lags = (
        F.expr(f"max(if(age = {lag}, total / records, NULL)) AS {name}")
        for lag, name in enumerate(LAGS, 1)
    )
    segments = latest_hours.groupBy("bucket", *SEGMENT_KEYS).agg(
        F.max(F.struct(*_HOUR_KEY)).alias("latest"), *lags
    )
    is_last_hour = F.col("latest.hour") == SERVICE_HOURS[-1]
    date = F.date_add("latest.service_date", is_last_hour.cast("int"))
    hour = F.when(is_last_hour, SERVICE_HOURS[0]).otherwise(F.col("latest.hour") + 1)
    return segments.withColumns(
        {"service_date": date, "hour": hour, "ts": at_hour(date, hour)}
    )


def stream_predictions(
    arrivals: DataFrame,
    store: ModelStore,
    profiles: DataFrame,
    holidays: DataFrame,
    folder: str,
    pace: Pace,
) -> DataFrame:
    """Maintain predictions from the store's active model. Each batch rescores only the buckets with new records.

    The model version is checked at startup and before every batch. A new model triggers rescoring of all segments.
    """
    version, model = store.version_in_use(), store.latest()

    def predict(latest_hours: DataFrame) -> DataFrame:
        duration_columns = (*LAGS, "baseline_duration")
        features = with_baseline(
            _build_next_hour_features(latest_hours), profiles
        ).fillna(ASSUMED_DURATION_S, duration_columns)
        scored = model.predict(fit_station_codes(with_calendar(features, holidays)))
        return scored.selectExpr(
            *SEGMENT_KEYS,
            "ts",
            *duration_columns,
            "greatest(prediction, 0D) AS predicted_delay",
            "bucket",
        )

    table = LiveTable(
        folder,
        "bucket",
        condense=lambda records: _keep_latest_hours(_to_totals(records)),
        fold=lambda state, records: _keep_latest_hours(
            state.drop("age").unionByName(_to_totals(records))
        ),
        publish=predict,
    )
    records = with_fact_key(filter_valid_records(arrivals), "received_at").select(
        *SEGMENT_KEYS, *_HOUR_KEY, "duration"
    )
    stream = with_bucket(records, folder, *SEGMENT_KEYS)

    def refresh_model() -> None:
        nonlocal version, model
        if (active_version := store.version_in_use()) != version:
            version, model = active_version, store.load(active_version)
        if not folders.exists(
            stream.sparkSession, marker_path := f"{folder}/models/{version}.json"
        ):
            table.republish(stream)
            folders.write_metadata(
                stream.sparkSession, marker_path, {"version": version}
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_model()
        table.absorb(batch, batch_id)

    refresh_model()
    run_stream(stream, process_batch, folder, pace)
    return table.read(stream).drop("bucket")
