"""Estimate the probability that a segment is delayed in a given hour.

A regression forest trained on 0/1 labels averages the fraction of delayed rows in its leaves, which gives a
probability estimate bounded to [0, 1] (Malley et al., "Probability machines", 2012).
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.functions.delays import delay_indicators
from metrolag.models.backtest import BacktestResult, split_chronologically
from metrolag.models.delay_model import train_on_split
from metrolag.models.forest import Bagging
from metrolag.models.inputs import BASE_FEATURES, LAG_FEATURES, fit_scaling
from metrolag.models.store import ModelStore

# Larger leaves reduce the variance of the probability estimates.
SETTINGS = Bagging(trees=40, max_depth=9, min_split=60)

# Trees cannot subtract one feature from another, so provide each lag's difference from the baseline explicitly.
EXCESS_FEATURES = {
    f"{name}_excess": f"round({name} - baseline_duration, 6)" for name in LAG_FEATURES
}


def with_excess_features(df: DataFrame) -> DataFrame:
    """Add the lag-minus-baseline features that the model needs in addition to the base features."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in EXCESS_FEATURES.items()}
    )


def backtest_probabilities(
    matrix: DataFrame,
    holidays: DataFrame,
    store: ModelStore,
    settings: Bagging = SETTINGS,
) -> BacktestResult:
    """Train on the complete rows before the cutoff and predict ``delay_probability`` for the remaining complete rows.

    ``base_rate`` is the fraction of delayed training rows. Both columns are null if the training set is empty.
    The model is saved with its means, its Brier score and the base rate's Brier score. It is not selected as the
    active model because it does not predict seconds.
    """
    dataset, profiles, cutoff = split_chronologically(matrix, holidays, BASE_FEATURES)
    label = delay_indicators(F.round("delay", 6))["is_delayed"]
    df = with_excess_features(fit_scaling(dataset.rows, BASE_FEATURES)).withColumn(
        "is_delayed", label
    )
    labelled = replace(dataset, rows=df, target="is_delayed")
    model, scores = train_on_split(
        labelled, (*BASE_FEATURES, *EXCESS_FEATURES), settings
    )

    rates = dict(df.groupBy("split").avg("is_delayed").collect())
    metrics = {
        "train_size": scores["train_size"],
        "test_size": scores["test_size"],
        "base_rate": rates.get("train"),
    }
    if len(rates) == 2:
        base_brier = rates["test"] * (1 - 2 * rates["train"]) + rates["train"] ** 2
        metrics |= {"brier": scores["rmse"] ** 2, "base_brier": base_brier}
    store.save(model, metrics, selected=False, means=profiles, tested_from=cutoff)

    probability_cols = {
        "base_rate": F.lit(rates.get("train")).cast("double"),
        "delay_probability": F.when(F.lit("train" in rates), F.col("prediction")),
    }
    return BacktestResult(
        model.predict(df.filter("split = 'test'")).withColumns(probability_cols),
        {"delay_probability": metrics},
    )
