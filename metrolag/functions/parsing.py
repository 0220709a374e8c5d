"""Strict parsers for the numbers and times that feeds deliver as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_RUN_TIME_PATTERN = r"\A[0-9]{1,4}:[0-9]{1,4}\z"
_FEED_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def whole_number(text: Column, kind: str = "int") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces. Return null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def run_seconds(text: Column) -> Column:
    """Parse a ``minutes:seconds`` run time into seconds, returning 0 for anything else."""
    minutes, seconds = (
        F.substring_index(text, ":", side).try_cast("int") for side in (1, -1)
    )
    return F.when(text.rlike(_RUN_TIME_PATTERN), minutes * 60 + seconds).otherwise(0)


def feed_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` as a local timestamp, returning null if it is invalid."""
    return F.when(
        text.rlike(_FEED_TIME_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown inlines a plain projection into every filter that references it. A generator prevents this.
    """
    return F.explode(F.array(value))
