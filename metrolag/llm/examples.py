"""Selection of labelled training examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.rows import deduplicate_by_key, text_or_empty

_NUM_FOLDS = 5
_SAMPLE_KEY_RANGE = 1 << 40


def held_out() -> Column:
    """Return a predicate for the 20% of ids reserved for evaluation and never trained on. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0, F.lit(False)
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of the rows that are not held out."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``text``, ``label`` and the sampling key ``lot``.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are dropped. Documents are deduplicated
    by id. Only the sampled ids are broadcast, which avoids shuffling the corpus.
    """
    mean_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    consistent = mean_labels.filter("label IN (0, 1)").withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_KEY_RANGE))
    )
    candidates = consistent.filter(
        F.col("lot")
        < _SAMPLE_KEY_RANGE * min(1, 2 * max_examples / max(consistent.count(), 1))
    )
    sampled = candidates.orderBy("lot", "doc_id").limit(max_examples)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return deduplicate_by_key(examples, "doc_id").drop("doc_id")
