"""Out-of-time backtesting of the delay models, with no leakage from the test period into training."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.models.boosting import Boosting
from metrolag.models.delay_model import DelayModel, train_on_split
from metrolag.models.inputs import (
    BASE_FEATURES,
    HISTORY_FEATURES,
    TrainingSet,
    encode,
    drop_incomplete_rows,
)
from metrolag.models.parallel import run_together
from metrolag.models.store import ModelStore
from metrolag.operators.features import (
    TrainingCutoff,
    build_features,
    compute_hourly_delays,
    build_weekday_profiles,
)
from metrolag.operators.splits import ROW_KEY, with_time_split
from metrolag.workspace import materialize

FEATURE_SETS = {"with_lags": BASE_FEATURES, "without_lags": HISTORY_FEATURES}


class TemporalSplit(NamedTuple):
    """Feature rows split at the cutoff ``cut``, and the pre-cutoff ``means`` used to compute them."""

    data: TrainingSet
    means: DataFrame
    cut: TrainingCutoff


class BacktestResult(NamedTuple):
    """Test rows with one prediction column per feature set, and each model's test metrics."""

    rows: DataFrame
    metrics: dict[str, dict]


def _with_prediction(df: DataFrame, model: DelayModel, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``. Rows with a missing feature get a null prediction."""
    has_all_features = reduce(and_, map(F.isnotnull, model.features))
    scored = model.predict(df.filter(has_all_features)).withColumnRenamed(
        "prediction", output_col
    )
    return scored.unionByName(df.filter(~has_all_features), allowMissingColumns=True)


def split_chronologically(
    matrix: DataFrame, holidays: DataFrame, feature_names: Sequence[str]
) -> TemporalSplit:
    """Fit means and station codes on the earliest 80% of hourly rows, then build the given features for all rows."""
    cells = (
        compute_hourly_delays(matrix)
        .filter("delay IS NOT NULL")
        .select(*ROW_KEY, *SEGMENT_KEYS, "service_date", "ts")
    )
    split_df = with_time_split(materialize(cells), positions=False)
    min_test_cell = F.min(
        F.when(F.col("split") == "test", F.struct(*TrainingCutoff._fields))
    )
    first_test_cell, hours_with_data = split_df.agg(
        min_test_cell, F.collect_set("hour")
    ).first()
    cutoff = TrainingCutoff(*first_test_cell or ())

    profiles = build_weekday_profiles(matrix, cutoff)
    codes = drop_incomplete_rows(split_df.filter("split = 'train'"))
    features = build_features(encode(matrix, codes), holidays, matrix, profiles).filter(
        F.col("hour").isin(hours_with_data)
    )
    dataset = TrainingSet.prepare(features, codes, (*feature_names, "service_date"))
    split = F.expr(f"if({cutoff.follows('hour')}, 'train', 'test')")
    return TemporalSplit(
        replace(dataset, rows=dataset.rows.withColumn("split", split)), profiles, cutoff
    )


def run_backtest(
    matrix: DataFrame, holidays: DataFrame, store: ModelStore, settings: Boosting
) -> BacktestResult:
    """Fit both models on the training split from ``split_chronologically`` and score the test split.

    The models are saved with their means, but neither is selected as the active model.
    """
    dataset, profiles, cutoff = split_chronologically(
        matrix, holidays, (*BASE_FEATURES, *HISTORY_FEATURES, "duration")
    )
    training_jobs = (
        partial(train_on_split, dataset, feature_names, settings)
        for feature_names in FEATURE_SETS.values()
    )
    test_df = dataset.rows.filter("split = 'test'")
    metrics = {}
    for name, (model, metrics[name]) in zip(
        FEATURE_SETS, run_together(matrix.sparkSession, training_jobs)
    ):
        store.save(
            model,
            metrics[name],
            selected=False,
            means=profiles,
            backtest=name,
            tested_from=cutoff,
        )
        test_df = _with_prediction(test_df, model, name)
    return BacktestResult(test_df, metrics)
