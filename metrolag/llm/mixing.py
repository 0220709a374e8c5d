"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source's documents are shuffled once per epoch. A document's virtual finish time is its source's cumulative
word count up to and including that document, divided by the source's target. The mix is all documents ordered by
finish time and truncated at the budget, so every contiguous slice has the sources in their target proportions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolag.llm.rows import (
    document_key,
    deduplicate_by_key,
    temp_column_names,
    text_or_empty,
    with_struct_fields,
)
from metrolag.operators.joins import lookup_join
from metrolag.operators.ordering import number_rows
from metrolag.workspace import Scratch, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: the ``members`` to sample from, and a ``schedule`` with one row per sample."""

    docs: DataFrame
    members: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return each input row's ``size``, ``source_size``, ``target`` and sampled word count (``taken``)."""
        sampled_words = self.schedule.groupBy("member").agg(
            F.sum("size").alias("taken")
        )
        return self.members.join(sampled_words, "member", "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: one row per sample, with its ``epoch`` and starting ``word_offset``."""
        key_col, sample_col = temp_column_names(self.docs, 2)
        samples = self.schedule.select(
            F.struct("document", "source"), F.struct("epoch", "word_offset")
        ).toDF(key_col, sample_col)
        keyed = deduplicate_by_key(
            self.docs.withColumn(
                key_col, F.struct(document_key().alias("document"), "source")
            ),
            key_col,
        )
        return with_struct_fields(keyed.join(samples, key_col), F.col(sample_col)).drop(
            key_col, sample_col
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, ordered by source name with nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    ).rows
    return numbered.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    per_weight = 0.0
    while True:
        is_capped = capacity <= weight * per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else per_weight
        )
        if next_per_weight <= per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, weight * per_weight).alias("target"),
            )
        per_weight = next_per_weight


def _cumsum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        yield batch.append_column("total", pa.array(running_total + np.cumsum(sizes)))
        running_total += sizes.sum()


def _with_running_total(
    df: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``size`` up to and including each row.

    Each range partition is sorted and summed in its own task, then offset by the total of the preceding partitions.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range", F.spark_partition_id())
    )
    summed = scratch.store(
        partitioned.mapInArrow(
            _cumsum_partition, StructType(list(partitioned.schema)).add("total", "long")
        )
    )
    partition_sizes = (
        summed.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("range")
    )
    sizes = partition_sizes["size"].to_numpy()
    offsets = pa.table(
        {"range": partition_sizes["range"], "shift": np.cumsum(sizes) - sizes}
    )
    with_offsets = summed.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "range"
    )
    return with_offsets.select(*df.columns, F.expr("total + shift AS total"))


def _build_sampling_queue(members: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Return each sample that starts before its source reaches its target, with its virtual ``finish`` time."""
    epochs = F.expr(
        "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS epoch"
    )
    samples = members.filter("size > 0 AND target > 0").select("*", epochs)
    shuffled = samples.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "document"))
    summed = _with_running_total(
        shuffled, ["source", "epoch", "lot", "member"], scratch
    )
    source_offsets = summed.groupBy("source").agg(
        F.expr("min(total - size) AS source_start")
    )
    eligible = lookup_join(summed, source_offsets, ["source"], "inner").filter(
        "total - size - source_start < target"
    )
    return eligible.selectExpr(
        "member",
        "document",
        "source",
        "size",
        "epoch",
        "(total - source_start) / target AS finish",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget`` words, which defaults to the total word count of ``docs``.

    ``weights`` holds the ``weight`` of each ``source``; duplicate entries are summed. No document is sampled more
    than ``max_epochs`` times, and each source ends less than one document away from its target. The plan depends
    on the seed and the data, not on partitioning. Ties go to the source that sorts first.

    Null is treated as a regular source. Sources without a positive weight are never sampled, nor are null texts
    or texts with no words, whose size is 0. Every row counts, including duplicates and rows with a null id. Texts
    are never truncated, and input with no words produces an empty mix. Other columns are only used by
    ``MixPlan.documents``, which preserves them but overwrites ``epoch`` and ``word_offset``.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(
        F.monotonically_increasing_id(), document_key(), "source", word_count
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    with Scratch() as scratch:
        sizes = scratch.store(word_counts.toDF("member", "document", "source", "size"))
        totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.store(
            lookup_join(totals, positive_weights, ["source"]).fillna(0, "weight")
        )
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        members = materialize(
            lookup_join(
                sizes, _with_targets(sources, budget, max_epochs), ["source"], "inner"
            )
        )
        queue = _with_running_total(
            scratch.store(_build_sampling_queue(members, seed, scratch)),
            ["finish", "source"],
            scratch,
        )
        schedule = queue.filter(F.col("total") <= budget).selectExpr(
            "* EXCEPT (total)", "total - size AS word_offset"
        )
        return MixPlan(docs, members, materialize(schedule))
