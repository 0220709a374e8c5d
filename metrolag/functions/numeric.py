"""Deterministic numeric expressions whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolag.domain import SEED

EPSILON = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with zero to remove floating-point noise."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute the mean of integers, rounded half up to two decimals using exact integer arithmetic."""
    remainder = F.pmod(total, count)
    quotient = F.call_function("div", total - remainder, count)
    hundredths = F.call_function("div", remainder * 200 + count, count * 2)
    return (quotient * 100 + hundredths) / 100.0


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(F.lit(SEED), *keys), F.lit(num_buckets)).cast("int")


def jitter(max_offset: int, *keys: Column | str) -> Column:
    """Return a deterministic offset from ``-max_offset`` to ``max_offset - 1``."""
    return hash_bucket(2 * max_offset, *keys) - max_offset
