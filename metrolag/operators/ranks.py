"""Exact global ranks and ntiles, computed without a single-partition window over the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.operators.joins import lookup_join
from metrolag.operators.ordering import number_rows, with_running_totals
from metrolag.workspace import materialize


def _get_tile_boundaries(
    df: DataFrame, counts: DataFrame, order: Sequence[str], positions: list[int]
) -> list[Column]:
    """Return the sort keys at the given row positions. Only rows sharing a value with those rows are sorted."""
    value_col = order[0]
    contains_boundary = F.exists(
        F.lit(positions),
        lambda pos: pos.between(F.col("_below"), F.col("_through") - 1),
    )
    groups = (
        counts.filter(contains_boundary)
        .orderBy(value_col)
        .select(value_col, "_below", "_through")
        .collect()
    )
    relative_positions, offset = [], 0
    for _, start, end in groups:
        relative_positions += [
            offset + pos - start for pos in positions if start <= pos < end
        ]
        offset += end - start
    candidates = df.select(*order).filter(
        F.col(value_col).isin([group[0] for group in groups])
    )
    boundaries = (
        number_rows(candidates, order, "_place")
        .rows.filter(F.col("_place").isin(relative_positions))
        .collect()
    )
    return [
        F.struct(
            *(
                F.lit(row[name]).cast(dtype).alias(name)
                for name, dtype in candidates.dtypes
            )
        )
        for row in boundaries
    ]


def with_ranks(
    df: DataFrame, value_col: str, tiebreakers: Sequence[str], num_tiles: int
) -> DataFrame:
    """Add SQL-equivalent ``rank``, ``percent_rank`` and ``ntile`` columns by ``value_col``, dropping null values.

    Equal values share a rank. For ``ntile`` they are ordered by ``tiebreakers``, which must uniquely identify each
    row. Ranks are derived from counts per value, and tiles from their boundary rows, so the full table is
    never sorted. The input is scanned three times.
    """
    non_null_df = df.filter(F.isnotnull(value_col))
    cumulative = with_running_totals(
        non_null_df.groupBy(value_col).count(),
        [value_col],
        {"_through": F.col("count")},
    )
    counts = materialize(
        cumulative.selectExpr(value_col, "_through - count AS _below", "_through")
    )
    total = counts.agg(F.max("_through")).first()[0] or 0
    tile_size, remainder = divmod(total, num_tiles)
    positions = [
        pos
        for tile in range(1, num_tiles)
        if (pos := tile * tile_size + min(tile, remainder)) < total
    ]
    boundaries = (
        _get_tile_boundaries(non_null_df, counts, [value_col, *tiebreakers], positions)
        if positions
        else []
    )
    rank_cols = {
        "rank": F.col("_below") + 1,
        "percent_rank": F.col("_below") / max(total - 1, 1),
        "ntile": sum(
            (
                (F.struct(value_col, *tiebreakers) >= boundary).cast("int")
                for boundary in boundaries
            ),
            F.lit(1),
        ),
    }
    return (
        lookup_join(non_null_df, counts.drop("_through"), [value_col], "inner")
        .withColumns(rank_cols)
        .drop("_below")
    )
