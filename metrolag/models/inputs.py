"""Delay model inputs: feature sets, station encoding and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.domain import SEGMENT_KEYS
from metrolag.functions.numeric import EPSILON, snap_to_zero
from metrolag.operators.features import HISTORICAL_MEANS, LAGS
from metrolag.operators.joins import lookup_join
from metrolag.operators.ordering import number_rows_by_group
from metrolag.operators.splits import ROW_KEY, with_random_split
from metrolag.workspace import checkpoint_dataframe, materialize

ENCODED_STATION_COLUMNS = tuple(f"{key}_encoded" for key in SEGMENT_KEYS)

# The feature table's rolling mean includes the current row's duration, which leaks the target. Use the mean
# of the three lags instead.
LAG_FEATURES = (*LAGS, "lag_mean_3")

BASE_FEATURES = (
    "hour",
    "dayofweek",
    "is_weekend",
    "is_holiday",
    "is_morning_rush",
    "is_evening_rush",
    "is_rush_hour",
    *LAG_FEATURES,
    "baseline_duration",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    *ENCODED_STATION_COLUMNS,
)
EXTENDED_FEATURES = (*BASE_FEATURES, "duration_change", "duration_ratio", "rush_score")

# Feature sets for forecasting, when recent travel times are not available.
LAG_FREE_FEATURES = tuple(name for name in BASE_FEATURES if name not in LAG_FEATURES)
HISTORY_FEATURES = (
    *LAG_FREE_FEATURES,
    *HISTORICAL_MEANS,
    "rush_intensity",
    "weekend_hour",
)
PLANNING_FEATURES = (*LAG_FREE_FEATURES, "hist_avg_by_dow_hour")

# Maps each feature name to its mean and standard deviation.
Scaling = dict[str, Sequence[float]]


def fit_station_codes(df: DataFrame) -> DataFrame:
    """Add the features derived from the lags and the baseline."""
    return df.withColumns(
        {
            "lag_mean_3": F.expr(f"({' + '.join(LAGS)}) / {len(LAGS)}"),
            "duration_change": snap_to_zero(F.expr("duration_lag_1 - duration_lag_2")),
            "duration_ratio": F.expr(
                "try_divide(duration_lag_1, baseline_duration + 1)"
            ),
        }
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Build separate label encodings for station and previous station, numbered from 0 in code point order.

    The mapping stays in a DataFrame of ``role``, ``name`` and ``code`` because its cardinality grows with the data.
    """
    stations = (
        df.select(*SEGMENT_KEYS)
        .unpivot([], list(SEGMENT_KEYS), "role", "name")
        .distinct()
    )
    return checkpoint_dataframe(
        number_rows_by_group(stations, ["role"], ["name"], "code").withColumn(
            "code", F.col("code").cast("int")
        )
    )


def encode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``station_encoded`` and ``prev_station_encoded``, using -1 for unseen stations.

    Already encoded input is returned unchanged, so a table can be encoded once, while it is still small.
    """
    if set(ENCODED_STATION_COLUMNS) <= set(df.columns):
        return df
    for key, encoded_col in zip(SEGMENT_KEYS, ENCODED_STATION_COLUMNS):
        lookup_df = codes.filter(F.col("role") == key).selectExpr(
            f"name AS {key}", f"code AS {encoded_col}"
        )
        df = lookup_join(df, lookup_df, [key])
    return df.fillna(-1, ENCODED_STATION_COLUMNS)


def fit_scaling(
    df: DataFrame, feature_names: Sequence[str], target: str = "delay"
) -> DataFrame:
    """Drop rows with a missing target or feature. Station codes are never null, so they are not checked."""
    return df.dropna(
        subset=[
            target,
            *(name for name in feature_names if name not in ENCODED_STATION_COLUMNS),
        ]
    )


def learn_scaling(df: DataFrame, feature_names: Sequence[str]) -> Scaling:
    """Compute each feature's mean and population standard deviation (1 if constant). Expects complete rows."""
    # Using sums instead of means keeps the aggregate narrow enough for Spark's code generation.
    moments = df.selectExpr(
        *(
            f"array(sum({name}) / count(*), stddev_pop({name}))"
            for name in feature_names
        )
    ).first()
    return {
        name: (mean or 0.0, stddev if stddev and stddev >= EPSILON else 1.0)
        for name, (mean, stddev) in zip(feature_names, moments)
    }


def standardise(name: str, scaling: Scaling) -> Column:
    mean, stddev = scaling[name]
    return snap_to_zero((F.col(name) - mean) / stddev)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded feature rows with a random ``split``, materialized in columnar form for reuse across fits."""

    rows: DataFrame
    codes: DataFrame
    target: str

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        codes: DataFrame,
        feature_names: Sequence[str],
        target: str = "delay",
    ) -> "TrainingSet":
        """Build a training set from a feature table, keeping the given features, the target and the key columns."""
        if target in feature_names:
            raise ValueError(f"{target} is a feature and cannot also be the target")
        columns = dict.fromkeys((*ROW_KEY, *SEGMENT_KEYS, "ts", target, *feature_names))
        encoded_df = materialize(
            encode(fit_station_codes(features), codes).select(*columns)
        )
        return cls(with_random_split(encoded_df), codes, target)
