"""Join and partitioning helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_OPTIONS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` using a null-safe join on ``join_keys``.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    Skew handling does not apply when a join reuses an aggregation's shuffle, and most lookup tables are
    aggregates. Joining on a single struct key forces a separate shuffle, and including the key's hash lets
    the sort compare numbers instead of strings.
    """
    dtypes = dict(df.dtypes)
    key_expr = f"struct({', '.join(f'CAST({key} AS {dtypes[key]}) AS {key}' for key in join_keys)})"
    keyed_lookup = lookup_df.selectExpr(
        f"{key_expr} AS _key", f"* EXCEPT ({', '.join(join_keys)})"
    )
    return df.join(
        keyed_lookup,
        F.expr(f"xxhash64({key_expr}) = xxhash64(_key) AND {key_expr} = _key"),
        how,
    ).drop("_key")


def cross_join_slots(df: DataFrame, slots: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct rows of ``slots``.

    The slots are sent to every task as a single array, so their cardinality must not grow with data volume.
    Use this for dates or hours of the week.
    """
    slot_array = slots.distinct().agg(F.collect_list(F.struct(*slots.columns))).scalar()
    return df.withColumn("_slots", slot_array).select(*df.columns, F.inline("_slots"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` for a CPU-bound step.

    An explicit partition count stops adaptive query execution from coalescing small partitions. The count is
    the session's shuffle partition setting, or the default parallelism if none is set.
    """
    spark = df.sparkSession
    partition_counts = (spark.conf.get(option, None) for option in _PARTITION_OPTIONS)
    return df.repartition(
        int(
            next(filter(None, partition_counts), spark.sparkContext.defaultParallelism)
        ),
        *keys,
    )
