"""Tests for seasonal forecasts: synthetic signals, holdout accuracy and job outputs."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolag.forecasting import methods
from metrolag.forecasting.holdout import holdout_forecasts
from metrolag.operators.series import compute_daily_means
from metrolag.plans import forecasts
from metrolag.plans.history_sql import HOURLY_GRID
from metrolag.plans.trips_sql import HOP_TIMES
from metrolag.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, run_sql

JOBS = {
    "holt_winters": forecasts.forecast_holt_winters,
    "sarima": forecasts.forecast_sarima,
    "trigonometric": forecasts.forecast_trigonometric,
}


def group_by_series(rows: list[dict]) -> dict[tuple, list[dict]]:
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["ts"]):
        series[row["station"], row["prev_station"]].append(row)
    return series


def column_values(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])


@pytest.mark.parametrize("method", methods.METHODS.values())
@pytest.mark.parametrize("amplitude", [0, 20])
def test_forecasts_noiseless_seasonal_series_exactly(method, amplitude):
    angle = np.arange(300) * 2 * np.pi / 24
    series = 100 + amplitude * (np.sin(angle) + np.cos(3 * angle))
    np.testing.assert_allclose(
        method(series[:245], 55)["yhat"], series[245:], atol=1e-6
    )


def test_holt_winters_adapts_to_level_shift():
    series = np.tile(np.arange(24.0), 12) + 50 * (np.arange(288) >= 144)
    np.testing.assert_allclose(
        methods.holt_winters(series[:240], 48)["yhat"], series[240:], atol=0.5
    )


def test_arima_coefficients_are_recovered():
    ar, seasonal_ar, ma, seasonal_ma = true_coefficients = (0.6, 0.3, -0.3, 0.7)
    noise = np.random.default_rng(1).normal(size=8000)
    series = np.zeros(8000)
    for t in range(25, len(series)):
        series[t] = ar * series[t - 1] + seasonal_ar * (
            series[t - 24] - ar * series[t - 25]
        )
        series[t] += (
            noise[t]
            - ma * noise[t - 1]
            - seasonal_ma * (noise[t - 24] - ma * noise[t - 25])
        )
    np.testing.assert_allclose(
        methods.fit_arma(series)[0], true_coefficients, atol=0.06
    )


@pytest.mark.parametrize("model", JOBS)
def test_forecasts_cover_holdout_and_short_series_fall_back_to_mean(
    spark, data_dir, model
):
    series_forecasts = group_by_series(collect_rows(JOBS[model](spark, data_dir)))
    for key, rows in group_by_series(run_sql(data_dir, HOURLY_GRID)).items():
        train_size, forecast = len(rows) * 4 // 5, series_forecasts[key]
        assert [row["ts"] for row in forecast] == [
            row["ts"] for row in rows[train_size:] if train_size
        ]
        assert all(
            row["fallback"] == (train_size < 96) and np.isfinite(row["yhat"])
            for row in forecast
        )
        if train_size:
            np.testing.assert_allclose(
                column_values(forecast, "actual"),
                column_values(rows[train_size:], "duration"),
            )
        if 0 < train_size < 96:
            np.testing.assert_allclose(
                column_values(forecast, "yhat"),
                column_values(rows[:train_size], "duration").mean(),
            )
            assert forecast[0].get("harmonics") is None


@pytest.mark.parametrize(
    ("model", "allowance"),
    [("holt_winters", 1.25), ("sarima", 1.5), ("trigonometric", 1.25)],
)
def test_most_forecasts_are_comparable_to_seasonal_naive_baseline(
    spark, sample_dir, model, allowance
):
    grid = group_by_series(run_sql(sample_dir, HOURLY_GRID))
    passed = []
    for key, rows in group_by_series(
        collect_rows(JOBS[model](spark, sample_dir).filter("NOT fallback"))
    ).items():
        actual = column_values(rows, "actual")
        yhat = column_values(rows, "yhat")
        baseline = np.resize(
            column_values(grid[key], "duration")[: -len(rows)][-24:], len(rows)
        )
        mae_within_tolerance = (
            np.abs(actual - yhat).mean() <= allowance * np.abs(actual - baseline).mean()
        )
        min_correlation = (
            np.corrcoef(actual, baseline)[0, 1] / 2 if np.ptp(baseline) else 0
        )
        passed.append(
            mae_within_tolerance and np.corrcoef(actual, yhat)[0, 1] >= min_correlation
        )
    assert len(passed) >= 20 and np.mean(passed) >= 0.6


def test_trigonometric_forecast_matches_least_squares_on_hour_of_day(spark, sample_dir):
    grid = group_by_series(run_sql(sample_dir, HOURLY_GRID))
    for key, rows in group_by_series(
        collect_rows(JOBS["trigonometric"](spark, sample_dir).filter("NOT fallback"))
    ).items():
        angles = (
            np.outer(
                [row["ts"].hour for row in grid[key]], range(rows[0]["harmonics"] + 1)
            )
            * 2
            * np.pi
            / 24
        )
        fourier_terms = np.hstack([np.cos(angles), np.sin(angles[:, 1:])])
        weights = np.linalg.lstsq(
            fourier_terms[: -len(rows)],
            column_values(grid[key], "duration")[: -len(rows)],
        )[0]
        np.testing.assert_allclose(
            column_values(rows, "yhat"), fourier_terms[-len(rows) :] @ weights
        )


def test_holdout_data_does_not_leak_into_forecasts(spark, odd_dir):
    daily_df = compute_daily_means(
        read_table(spark, odd_dir, "hour_matrix").filter("station = '가람'")
    )
    baseline_df = holdout_forecasts(daily_df, list(JOBS))
    outlier_expr = "transform(means, mean -> mean * 0 + 1e6)"
    perturbed_expr = f"if(service_date > date'{baseline_df.agg(F.min('ts')).first()[0].date()}', {outlier_expr}, means)"
    perturbed_df = holdout_forecasts(
        daily_df.withColumn("means", F.expr(perturbed_expr)), list(JOBS)
    )
    assert perturbed_df.filter("actual = 1e6").count() > 0
    assert_same_rows(perturbed_df.drop("actual"), baseline_df.drop("actual"))


def test_scorecard_reports_error_metrics_for_all_models(spark, data_dir):
    grid = group_by_series(run_sql(data_dir, HOURLY_GRID))
    expected = []
    for model, job in JOBS.items():
        for key, rows in group_by_series(collect_rows(job(spark, data_dir))).items():
            actual = column_values(rows, "actual")
            errors = np.abs(actual - column_values(rows, "yhat"))
            relative_errors = errors[actual != 0] / np.abs(actual[actual != 0])
            expected.append(
                {"station": key[0], "prev_station": key[1], "model": model}
                | {
                    "train_size": len(grid[key]) - len(rows),
                    "test_size": len(rows),
                    "mae": errors.mean(),
                }
                | {"mse": np.mean(errors**2), "rmse": np.mean(errors**2) ** 0.5}
                | {"mape": relative_errors.mean() if len(relative_errors) else None}
            )
    assert_same_rows(forecasts.forecast_scorecard(spark, data_dir), expected)


def test_trip_times_use_earliest_forecast_for_start_hour(spark, data_dir):
    earliest_forecasts: dict[tuple, tuple[dt.datetime, float]] = {}
    for key, rows in group_by_series(
        collect_rows(JOBS["holt_winters"](spark, data_dir))
    ).items():
        for row in rows:
            earliest_forecasts.setdefault(
                (*key, row["ts"].hour), (row["ts"], row["yhat"] + 30)
            )
    expected = run_sql(data_dir, HOP_TIMES)
    for hop in expected:
        key = hop["station"], hop["prev_station"], hop.pop("start_at").hour
        hop["forecast_at"], hop["hop_seconds"] = earliest_forecasts.get(
            key, (None, None)
        )
    assert_same_rows(forecasts.forecast_trip_times(spark, data_dir), expected)
