"""Column expressions for classifying delays and estimating their impact on transfers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAY_THRESHOLD_S = 10
SEVERE_DELAY_THRESHOLD_S = 30

# Maximum delay at which a rider still makes the connection.
TRANSFER_MARGIN_S = 60

# Thresholds for classifying route risk.
HIGH_RISK_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.2
LONG_DELAY_S = 120


def delay_flags(delay: Column) -> dict[str, Column]:
    """Return boolean flags for delays and severe delays, keyed by column name."""
    return {
        "is_delayed": delay > DELAY_THRESHOLD_S,
        "is_severe_delay": delay > SEVERE_DELAY_THRESHOLD_S,
    }


def delay_indicators(delay: Column) -> dict[str, Column]:
    """Return the delay flags as 0/1 indicators. A null delay maps to 0."""
    return {
        name: F.when(flag, 1).otherwise(0) for name, flag in delay_flags(delay).items()
    }


def miss_probability(delay_s: Column, headway_s: Column) -> Column:
    """Estimate the probability of missing a connection as (delay - margin) / headway, clamped to [0, 1]."""
    return F.least(
        F.greatest((delay_s - TRANSFER_MARGIN_S) / headway_s, F.lit(0.0)), F.lit(1.0)
    )


def expected_wait(probability: Column, headway_s: Column) -> Column:
    """Return the expected extra wait for the next train, rounded down to whole seconds."""
    return F.floor(probability * headway_s)


def route_cost(steps: Column) -> Column:
    """Aggregate a route's steps, each with ``seconds``, ``delay_s``, ``is_transfer`` and ``headway_s``.

    Delay accumulates along a ride. A transfer converts it to a miss probability and an expected wait, then resets it.
    Returns a struct of total_time, base_time, total_delay, transfer_count and transfer_failure_risk.
    """

    def add_step(acc: Column, step: Column) -> Column:
        is_transfer = step["is_transfer"]
        headway = step["headway_s"]
        delay = step["delay_s"]
        risk = F.when(is_transfer, miss_probability(acc["carried"], headway)).otherwise(
            0.0
        )
        added_delay = F.when(is_transfer, expected_wait(risk, headway)).otherwise(delay)
        return F.struct(
            (acc["base"] + step["seconds"]).alias("base"),
            (acc["lost"] + added_delay).alias("lost"),
            F.when(is_transfer, 0).otherwise(acc["carried"] + delay).alias("carried"),
            (acc["transfers"] + is_transfer.cast("int")).alias("transfers"),
            (acc["risk"] + risk).alias("risk"),
        )

    def build_totals(acc: Column) -> Column:
        return F.struct(
            (acc["base"] + acc["lost"]).alias("total_time"),
            acc["base"].alias("base_time"),
            acc["lost"].alias("total_delay"),
            acc["transfers"].alias("transfer_count"),
            acc["risk"].alias("transfer_failure_risk"),
        )

    initial = F.expr(
        "struct(0L AS base, 0L AS lost, 0L AS carried, 0 AS transfers, 0D AS risk)"
    )
    return F.aggregate(steps, initial, add_step, build_totals)


def risk_level(failure_risk: Column, total_delay: Column) -> Column:
    """Classify route risk as HIGH, MEDIUM or LOW, or null if the route cost could not be computed."""
    return (
        F.when(failure_risk > HIGH_RISK_THRESHOLD, "HIGH")
        .when(
            (failure_risk > MEDIUM_RISK_THRESHOLD) | (total_delay > LONG_DELAY_S),
            "MEDIUM",
        )
        .when(failure_risk.isNotNull(), "LOW")
    )
