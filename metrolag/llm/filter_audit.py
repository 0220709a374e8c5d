"""Audit of filter interactions: removals, redundancy and loss of good documents for each filter order.

Each document is reduced to a bitmask of the filters it fails. Documents are counted by bitmask, and the metrics
for every order are derived from those counts without rescanning the corpus.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.quality_rules import MAX_BROADCAST_IDS
from metrolag.llm.rows import text_or_empty
from metrolag.workspace import Scratch, materialize

# Sentinel passed instead of a condition to select the exact-duplicate filter.
EXACT_COPY = "exact copy"

# Beyond this many filters there are too many permutations to enumerate.
_MAX_PERMUTED_FILTERS = 6

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: bigint, earlier: bigint>>"


def _find_exact_duplicates(
    texts: DataFrame, hashes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the rows that share their ``hash`` and ``text`` with a row that has a smaller id.

    Only rows with a duplicate hash are candidates, and the right side of the join holds only the minimum id per
    text. Each duplicate group therefore joins to a single row, so Spark can split skewed groups across tasks.
    """
    duplicate_hashes = scratch.store(
        hashes.groupBy("hash").count().filter("count > 1").drop("count")
    )
    can_broadcast = duplicate_hashes.count() <= MAX_BROADCAST_IDS.get(
        texts.sparkSession
    )
    candidates = scratch.store(
        texts.join(
            duplicate_hashes.hint("broadcast" if can_broadcast else "merge"),
            "hash",
            "left_semi",
        )
    )
    min_ids = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    # Inverting the hash forces a separate shuffle for the join, which Spark needs to split skewed partitions.
    originals = min_ids.selectExpr(
        "~hash AS flipped", "text AS first_text", "first_id"
    ).filter("first_id IS NOT NULL")
    is_duplicate = F.expr(
        "~hash = flipped AND text = first_text AND (doc_id IS NULL OR first_id < doc_id)"
    )
    return candidates.join(originals.hint("merge"), is_duplicate, "left_semi")


def count_failure_combinations(
    docs: DataFrame,
    filters: Mapping[str, Column | str],
    labels: DataFrame,
    part: Column,
) -> DataFrame:
    """Count ``documents`` by ``part`` and ``failed``, a bitmask of failed filters starting at the lowest bit.

    Each filter is either a failure condition, with null treated as false, or ``EXACT_COPY``. A row is an exact
    duplicate if a row with a smaller id in any part has the same text. ``good`` and ``toxic`` count the documents
    whose id has a row in ``labels`` with ``quality = 1`` and ``toxic = 1``, respectively.

    Null text is treated as empty. Repeated rows are all counted, and rows with the same id are not duplicates of
    each other. Null ids sort last and have no labels. Texts are compared in full, columns that no condition
    references are ignored, and empty input returns no rows.
    """
    filter_bits = [(1 << i, condition) for i, condition in enumerate(filters.values())]
    duplicate_mask = sum(
        bit for bit, condition in filter_bits if condition is EXACT_COPY
    )
    condition_mask = sum(
        (
            F.when(condition, bit).otherwise(0)
            for bit, condition in filter_bits
            if condition is not EXACT_COPY
        ),
        F.lit(0),
    )
    group_keys = {
        "doc_id": F.col("doc_id"),
        "hash": F.xxhash64(text_or_empty()),
        "part": part,
    }
    key_cols = [column.alias(name) for name, column in group_keys.items()]
    with Scratch() as scratch:
        failures = scratch.store(
            docs.select(
                *key_cols, condition_mask.alias("failed"), F.lit(1).alias("rows")
            )
        )
        if duplicate_mask:
            duplicates = _find_exact_duplicates(
                docs.select(*key_cols, text_or_empty().alias("text")), failures, scratch
            )
            failures = failures.union(
                duplicates.select(*group_keys, F.lit(duplicate_mask), F.lit(0))
            )
        doc_masks = failures.groupBy(*group_keys).agg(
            F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")
        )
        label_flags = labels.groupBy("doc_id").agg(
            F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
        )
        combinations = doc_masks.join(
            label_flags.hint("merge"), "doc_id", "left"
        ).groupBy("part", "failed")
        label_counts = (
            F.expr(f"sum(if({name}, rows, 0)) AS {name}") for name in ("good", "toxic")
        )
        return materialize(
            combinations.agg(F.sum("rows").alias("documents"), *label_counts)
        )


def audit_filter_orders(
    combinations: DataFrame,
    names: Sequence[str],
    orders: Sequence[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Aggregate ``count_failure_combinations`` output into one row per part, ``filter_order`` and 1-based ``step``.

    ``names`` lists the filters in bit order. If ``orders`` is omitted, every permutation is audited. Each row has
    the step's ``filter`` and the following document counts, including zeros:

    - ``kept`` after the step and ``removed`` by it, with ``good_lost`` and ``toxic_lost`` among those removed;
    - ``redundant``: documents that fail the filter but were removed by an earlier step;
    - ``unique_fails``: documents that fail only this filter;
    - ``shapley``: the filter's removals summed over all permutations. Dividing by the number of permutations
      gives its Shapley value, that is, its share of all removals.
    """
    if orders is None and len(names) > _MAX_PERMUTED_FILTERS:
        raise ValueError(
            f"Name the orders to audit: {len(names)} filters have {math.factorial(len(names))}"
        )
    filter_bits = {name: 1 << i for i, name in enumerate(names)}
    step_records = [
        {"filter_order": separator.join(order), "step": step, "filter": name}
        | {
            "own": filter_bits[name],
            "earlier": sum(
                filter_bits[prev_name] for prev_name in set(order[: step - 1])
            ),
        }
        for order in dict.fromkeys(map(tuple, orders or permutations(names)))
        for step, name in enumerate(order, 1)
    ]
    steps = combinations.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(step_records)), _STEPS_SCHEMA))
    )

    def sum_if(alias: str, condition: str, value_expr: str = "documents") -> Column:
        return F.expr(f"sum(if({condition}, {value_expr}, 0)) AS {alias}")

    fails_filter = "failed & own != 0"
    is_removed = "failed & own != 0 AND failed & earlier = 0"
    return steps.groupBy("part", "filter_order", "step", "filter").agg(
        sum_if("kept", "failed & (own | earlier) = 0"),
        sum_if("removed", is_removed),
        sum_if("redundant", f"{fails_filter} AND failed & earlier != 0"),
        sum_if("unique_fails", "failed = own"),
        sum_if("good_lost", is_removed, "good"),
        sum_if("toxic_lost", is_removed, "toxic"),
        # Each of a document's failed filters comes first among them in the same number of permutations.
        sum_if(
            "shapley",
            fails_filter,
            f"documents * ({math.factorial(len(names))} div bit_count(failed))",
        ),
    )
