"""Experiments comparing feature sets and validation strategies for the delay model."""

from dataclasses import replace
from functools import partial
from statistics import pstdev

from pyspark.sql import functions as F

from metrolag.models.boosting import Boosting
from metrolag.models.delay_model import SCORES, DelayModel, fit_and_test, train_on_split
from metrolag.models.inputs import (
    BASE_FEATURES,
    HISTORY_FEATURES,
    LAG_FREE_FEATURES,
    PLANNING_FEATURES,
    TrainingSet,
    fit_scaling,
)
from metrolag.models.metrics import mean_of_known
from metrolag.models.parallel import run_together
from metrolag.operators.splits import with_time_split
from metrolag.workspace import materialize

FEATURE_SETS = {"A": BASE_FEATURES, "B": LAG_FREE_FEATURES, "C": HISTORY_FEATURES}

_TOP_FEATURES = 5


def compare_feature_sets(dataset: TrainingSet, settings: Boosting) -> list[dict]:
    """Evaluate the model with lag features (A), without them (B) and with historical means instead (C)."""

    def evaluate_feature_set(name: str) -> dict:
        model, metrics = train_on_split(dataset, FEATURE_SETS[name], settings)
        top_features = [
            feature for feature, _ in model.ranked_features()[:_TOP_FEATURES]
        ]
        return metrics | {
            "feature_set": name,
            "feature_count": len(model.features),
            "top_features": top_features,
        }

    results = run_together(
        dataset.rows.sparkSession,
        (partial(evaluate_feature_set, name) for name in FEATURE_SETS),
    )
    lag_mae, no_lag_mae, history_mae = (result["mae"] for result in results)
    if (
        None not in (lag_mae, no_lag_mae, history_mae)
        and history_mae < no_lag_mae != lag_mae
    ):
        results[-1]["recovery_pct"] = (
            100 * (no_lag_mae - history_mae) / (no_lag_mae - lag_mae)
        )
    return results


def with_chronological_split(dataset: TrainingSet) -> TrainingSet:
    """Replace the random split with a chronological split and test folds, materialized in columnar form for reuse."""
    complete_df = fit_scaling(dataset.rows, PLANNING_FEATURES, dataset.target)
    return replace(
        dataset, rows=materialize(with_time_split(complete_df, positions=False))
    )


def expanding_folds(ordered: TrainingSet, settings: Boosting) -> list[dict]:
    """Run expanding-window cross-validation on the output of ``with_chronological_split``."""
    fold_id = F.coalesce("test_fold", F.lit(0))
    fold_ranges = sorted(
        ordered.rows.groupBy(fold_id).agg(F.min("ts"), F.max("ts")).collect()
    )
    unfitted_model = DelayModel(PLANNING_FEATURES, ordered.target, ordered.codes)

    def evaluate_fold(fold: int) -> dict:
        train_df = ordered.rows.filter(fold_id < fold)
        test_df = ordered.rows.filter(fold_id == fold)
        _, metrics = fit_and_test(
            unfitted_model,
            train_df,
            test_df,
            settings,
            fits_at_once=len(fold_ranges) - 1,
        )
        (_, _, train_end), (_, test_start, test_end) = fold_ranges[fold - 1 : fold + 1]
        return metrics | {
            "fold": fold,
            "train_end": train_end,
            "test_start": test_start,
            "test_end": test_end,
        }

    return run_together(
        ordered.rows.sparkSession,
        (partial(evaluate_fold, fold) for fold in range(1, len(fold_ranges))),
    )


def compare_splits(dataset: TrainingSet, settings: Boosting) -> list[dict]:
    """Evaluate one model with a random split, a chronological split and expanding-window cross-validation.

    ``optimism`` is the chronological split's MAE minus the random split's MAE.
    """
    ordered = with_chronological_split(dataset)
    training_jobs = [
        partial(train_on_split, variant, PLANNING_FEATURES, settings)
        for variant in (dataset, ordered)
    ]
    (_, random_metrics), (_, chrono_metrics), folds = run_together(
        dataset.rows.sparkSession,
        [*training_jobs, partial(expanding_folds, ordered, settings)],
    )
    if random_metrics["mae"] is not None and chrono_metrics["mae"] is not None:
        optimism = chrono_metrics["mae"] - random_metrics["mae"]
        random_metrics |= {
            "optimism": optimism,
            "optimism_pct": (
                100 * optimism / chrono_metrics["mae"]
                if chrono_metrics["mae"]
                else None
            ),
        }
    cv_metrics = {"total_rows": chrono_metrics["total_rows"]}
    if folds:
        cv_metrics |= {
            score: mean_of_known([fold[score] for fold in folds]) for score in SCORES
        }
        cv_metrics["std_mae"] = pstdev(fold["mae"] for fold in folds)
    metrics_by_method = {
        "random": random_metrics,
        "chronological": chrono_metrics,
        "expanding_cv": cv_metrics,
    }
    return [
        metrics | {"method": method} for method, metrics in metrics_by_method.items()
    ]
