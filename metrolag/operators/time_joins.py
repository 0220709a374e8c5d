"""As-of and interval overlap joins, for which Spark has no skew-resistant plan.

Times are integers in any unit, such as the output of ``functions.times.to_micros``. Join keys use null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolag.functions.numeric import floor_div
from metrolag.operators.joins import lookup_join

# Column names for an interval's inclusive start and exclusive end.
Span = tuple[str, str]

# Bin width grows by a factor of 2 ** _LEVEL_BITS per level.
_LEVEL_BITS = 4


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_width: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys and an equal or earlier ``time_col``.

    The added columns are null if there is no match or the left time is null. Ties on time go to the greatest right row.

    Both sides are deduplicated by key and time and merged in order, which avoids join fan-out. Each task processes
    one time bucket of a key, with the last match carried forward from earlier buckets.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    time_keys = [*keys, time_col]
    bucket_keys = [*keys, "_bucket"]
    candidates = right.select(
        *time_keys, F.struct(time_col, *value_cols).alias("_match")
    )
    combined = candidates.unionByName(
        left.select(*time_keys, F.lit(True).alias("_asked")), allowMissingColumns=True
    )
    bucketed = combined.filter(F.isnotnull(time_col)).withColumn(
        "_bucket", floor_div(F.col(time_col), bucket_width)
    )
    distinct_times = bucketed.groupBy(*bucket_keys, time_col).agg(
        *(F.max(name).alias(name) for name in ("_match", "_asked"))
    )

    def get_last_match(
        partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.last("_match", ignorenulls=True).over(window)

    in_bucket_matches = distinct_times.withColumn(
        "_match", get_last_match(bucket_keys, time_col, 0)
    ).filter("_asked")
    latest_per_bucket = bucketed.groupBy(*bucket_keys).agg(
        F.max("_match").alias("_match")
    )
    prior_matches = latest_per_bucket.select(
        *bucket_keys, get_last_match(keys, "_bucket", -1).alias("_carried")
    )
    match = F.coalesce("_match", "_carried")
    matches = lookup_join(in_bucket_matches, prior_matches, bucket_keys).select(
        *time_keys, *(match[name].alias(name) for name in value_cols)
    )
    return lookup_join(left, matches, time_keys)


def _with_bin_level(df: DataFrame, span: Span, bin_width: int) -> DataFrame:
    """Drop empty intervals and assign each remaining one the lowest level whose bin width covers its length."""
    length = F.col(span[1]) - F.col(span[0])
    level = F.greatest(F.ceil(F.log2(length / bin_width) / _LEVEL_BITS), F.lit(0))
    return df.filter(length > 0).withColumn("_own_level", level.cast("int"))


def _explode_into_bins(
    df: DataFrame, span: Span, bin_width: int, other_df: DataFrame, flags_col: str
) -> DataFrame:
    """Explode each interval into one row per overlapping bin, at its own level and each higher level in ``other_df``."""
    own_level = F.col("_own_level")
    df = df.withColumn("_level", other_df.agg(F.collect_set("_own_level")).scalar())
    with_levels = df.withColumn(
        "_level",
        F.explode(
            F.array_append(
                F.filter("_level", lambda level: level > own_level), own_level
            )
        ),
    )
    width = F.expr(f"shiftleft({bin_width}L, _level * {_LEVEL_BITS})")
    first_bin = floor_div(F.col(span[0]), width)
    last_bin = floor_div(F.col(span[1]) - 1, width)
    flags = F.struct(
        (F.col("_level") == own_level).alias("at_home"),
        (F.col("_bin") == first_bin).alias("starts"),
    )
    return (
        with_levels.withColumn("_bin", F.explode(F.sequence(first_bin, last_bin)))
        .withColumn(flags_col, flags)
        .drop("_own_level")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    bin_width: int,
) -> DataFrame:
    """Join rows with equal keys whose intervals overlap for a positive duration, and add that duration as ``overlap``.

    Non-key column names must differ between the sides. Empty intervals and those with a null bound never match.

    This is an equi-join on keys and bins, so hot keys are split by time. Set ``bin_width`` to a typical interval length.
    Longer intervals use progressively wider bins, so each is replicated only a few times. To avoid duplicates, a pair is
    kept only at the level of its longer interval and in the bin where the later interval starts.
    """
    left = _with_bin_level(left, left_span, bin_width)
    right = _with_bin_level(right, right_span, bin_width)
    binned_sides = _explode_into_bins(
        left, left_span, bin_width, right, "_left"
    ), _explode_into_bins(right, right_span, bin_width, left, "_right")
    joined = lookup_join(*binned_sides, [*keys, "_level", "_bin"], "inner")
    deduplicated = joined.filter(
        "(_left.at_home OR _right.at_home) AND (_left.starts OR _right.starts)"
    )
    overlap = F.least(left_span[1], right_span[1]) - F.greatest(
        left_span[0], right_span[0]
    )
    return (
        deduplicated.withColumn("overlap", overlap)
        .filter("overlap > 0")
        .drop("_level", "_bin", "_left", "_right")
    )
