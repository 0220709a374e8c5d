"""Champion/challenger updates for the delay model: a daily incremental refresh and a weekly full retrain.

On each *trial date*, the challenger and the champion are evaluated on that date's rows, and the challenger is
promoted if its MAE is lower. All of its training inputs, including baselines, imputed values and station codes,
come from earlier dates.
"""

import datetime as dt
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.models.boosting import BoostedTrees, Boosting
from metrolag.models.delay_model import DelayModel
from metrolag.models.inputs import (
    BASE_FEATURES,
    ENCODED_STATION_COLUMNS,
    EXTENDED_FEATURES,
    fit_scaling,
    drop_incomplete_rows,
    fit_station_codes,
)
from metrolag.models.store import ModelStore
from metrolag.operators.features import (
    TrainingCutoff,
    build_features,
    build_weekday_profiles,
)
from metrolag.operators.joins import lookup_join
from metrolag.operators.splits import ROW_KEY
from metrolag.workspace import Scratch

# A refresh trains on a single day, whose residuals are mostly noise. It adds a few shallow trees and applies only
# a fraction of the correction, so an error has to persist for several days to shift the model.
REFRESH_SETTINGS = Boosting(trees=10, max_depth=2)
REFRESH_SHARE = 0.25

# The weekday (Sunday) on which the challenger is trained from scratch.
RETRAINING_DAY = 6


def get_pending_dates(
    store: ModelStore, end_date: dt.date, backfill_days: int
) -> list[dt.date]:
    """Return the dates after the latest trial through ``end_date``, or the last ``backfill_days`` on the first run."""
    trial_dates = (
        dt.date.fromisoformat(entry["trial_date"])
        for entry in store.history()
        if "trial_date" in entry
    )
    last_processed = next(trial_dates, end_date - dt.timedelta(days=backfill_days))
    return [
        last_processed + dt.timedelta(days=offset + 1)
        for offset in range((end_date - last_processed).days)
    ]


def _filter_days_with_lookback(start_date: dt.date, matrix: DataFrame) -> DataFrame:
    """Keep the days from ``start_date`` on, plus each segment's latest earlier day, however old, to compute lags."""
    lookback_dates = (
        matrix.filter(F.col("service_date") < start_date)
        .groupBy(*SEGMENT_KEYS)
        .agg(F.max("service_date").alias("_last"))
    )
    return (
        lookup_join(matrix, lookback_dates, SEGMENT_KEYS)
        .filter("_last IS NULL OR service_date >= _last")
        .drop("_last")
    )


def _build_features_as_of(
    as_of: dt.date,
    matrix: DataFrame,
    holidays: DataFrame,
    start_date: dt.date | None = None,
) -> DataFrame:
    """Build complete feature rows through ``as_of``, optionally from ``start_date``, using means of all dates before ``as_of``.

    Station codes are omitted. A saved model may predate some stations, so each model applies its own encoding.
    """
    history = matrix.filter(F.col("service_date") <= as_of)
    daily_df = (
        _filter_days_with_lookback(start_date, history) if start_date else history
    )
    profiles = build_weekday_profiles(history, TrainingCutoff(as_of))
    features = fit_station_codes(build_features(daily_df, holidays, history, profiles))
    if start_date:
        features = features.filter(F.col("service_date") >= start_date)
    columns = dict.fromkeys(
        (
            *ROW_KEY,
            *SEGMENT_KEYS,
            "service_date",
            "delay",
            "duration",
            *EXTENDED_FEATURES,
        )
    )
    return fit_scaling(features, EXTENDED_FEATURES).select(
        *(name for name in columns if name not in ENCODED_STATION_COLUMNS)
    )


def _get_refresh_date(
    champion: DelayModel | None, trial_date: dt.date
) -> dt.date | None:
    """Return the date whose data refreshes the champion, or None for a full retrain. Only boosted models can be refreshed."""
    should_refresh = (
        champion
        and isinstance(champion.regressor, BoostedTrees)
        and trial_date.weekday() != RETRAINING_DAY
    )
    return trial_date - dt.timedelta(days=1) if should_refresh else None


def _train_and_evaluate_challenger(
    champion: DelayModel | None,
    features: DataFrame,
    trial_date: dt.date,
    settings: Boosting,
) -> tuple[DelayModel, dict]:
    """Train a challenger and evaluate it against the champion on ``trial_date``."""
    service_date = F.col("service_date")
    if refresh_date := _get_refresh_date(champion, trial_date):
        action = "refresh"
        train_df = features.filter(service_date == refresh_date)
        updated_regressor = REFRESH_SETTINGS.extend(
            champion.regressor, champion.examples(train_df), REFRESH_SHARE
        )
        challenger = replace(champion, regressor=updated_regressor)
    else:
        action = "retrain"
        train_df = features.filter(service_date < trial_date)
        unfitted_model = DelayModel(
            BASE_FEATURES,
            champion.target if champion else "delay",
            drop_incomplete_rows(train_df),
        )
        challenger = unfitted_model.fitted(train_df, settings)

    test_df = features.filter(service_date == trial_date)
    metrics = {"train_size": train_df.count(), **challenger.evaluate(test_df)}
    metrics["champion_mae"] = champion.evaluate(test_df)["mae"] if champion else None
    promoted = champion is None or bool(
        metrics["test_size"] and metrics["mae"] < metrics["champion_mae"]
    )
    return challenger, metrics | {
        "trial_date": trial_date,
        "action": action,
        "promoted": promoted,
    }


def run_trials(
    matrix: DataFrame,
    holidays: DataFrame,
    store: ModelStore,
    backfill_days: int,
    settings: Boosting,
) -> Iterator[dict]:
    """Run the champion/challenger trial for each pending date in order, yielding a report for each."""
    end_date = matrix.agg(F.max("service_date")).first()[0]
    champion = store.in_use()
    for trial_date in (
        get_pending_dates(store, end_date, backfill_days) if end_date else ()
    ):
        with Scratch() as scratch:
            features = scratch.store(
                _build_features_as_of(
                    trial_date,
                    matrix,
                    holidays,
                    _get_refresh_date(champion, trial_date),
                )
            )
            challenger, report = _train_and_evaluate_challenger(
                champion, features, trial_date, settings
            )
        store.save(
            challenger, report, selected=report["promoted"], trial_date=trial_date
        )
        champion = challenger if report["promoted"] else champion
        yield report
