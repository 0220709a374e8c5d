"""Reconstruct train runs by sessionizing the observations of each train number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.operators.arrivals import CleaningOptions, normalise
from metrolag.operators.sessions import with_session
from metrolag.workspace import materialize

MAX_PAUSE_MIN = 10

_TRAIN_KEY = ("line_id", "train")


def extract_train_observations(arrivals: DataFrame) -> DataFrame:
    """Return deduplicated records with a line, ``train``, station and timestamp, including off-hours and terminus ones."""
    identified = arrivals.filter(
        "subway_id != '' AND btrain_no != '' AND statn_nm != ''"
    )
    observations = normalise(
        CleaningOptions(drop_copies=True).distinct(identified)
    ).filter("received_at IS NOT NULL")
    return observations.selectExpr(
        "line_id", "btrain_no AS train", "station", "received_at"
    )


def runs(observations: DataFrame, max_gap_min: int = MAX_PAUSE_MIN) -> DataFrame:
    """Return one row per train run, starting a new run when the gap between observations exceeds ``max_gap_min``.

    Neither midnight nor a change of direction ends a run. Timestamp ties are broken by station name.
    """
    run_keys = (*_TRAIN_KEY, "session_start")
    station_visits = (
        with_session(
            materialize(observations), _TRAIN_KEY, "received_at", max_gap_min * 60
        )
        .groupBy(*run_keys, "station")
        .agg(
            F.min("received_at").alias("came"),
            F.max("received_at").alias("went"),
            F.count("*").alias("sightings"),
        )
    )
    run_summaries = station_visits.groupBy(*run_keys).agg(
        F.max("went").alias("ended_at"),
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("stations"),
        F.min(F.struct("came", "station"))["station"].alias("first_station"),
        F.max(F.struct("went", "station"))["station"].alias("last_station"),
    )
    return run_summaries.withColumnRenamed("session_start", "started_at")
