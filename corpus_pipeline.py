"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Every stage accepts nulls in any column, duplicate
rows and texts of any length, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.llm.decontamination import drop_contaminated
from metrolag.llm.examples import training_labels
from metrolag.llm.jobs import SOURCE_WEIGHTS
from metrolag.llm.line_dedup import remove_repeated_lines, get_original_texts
from metrolag.llm.mixing import assign_cyclic_weights, plan_mix
from metrolag.llm.near_dedup import drop_near_duplicates
from metrolag.llm.quality_classifier import QualityClassifier
from metrolag.llm.quality_rules import MIN_WORDS
from metrolag.llm.tables import read_table
from metrolag.workspace import Relay, Scratch, eager_shuffle_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if none are labelled."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return QualityClassifier.fit(docs, labels).keep_good(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that fall below ten words as a result.

    Each run is kept in the document with the lowest id, with ties broken by the lowest text hash. ``n_chars`` is
    recomputed for modified texts. All other rows pass through unchanged, even if their text is short, null or empty.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("removed_lines") == 0
    row = F.col("row")
    updated_row = row.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.filter(
        is_unchanged | (F.regexp_count("text", F.lit(r"\S+")) >= MIN_WORDS)
    )
    return filtered.select(
        F.when(is_unchanged, row).otherwise(updated_row).alias("row")
    ).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts without words are never duplicates.

    Line deduplication has already removed the lines a near-duplicate shares with its original, so documents are
    compared on both their current text and their original text from the data directory.
    """
    with Scratch() as scratch, eager_shuffle_cleanup(spark):
        original_texts = scratch.store(
            get_original_texts(docs, read_table(spark, sf_dir, "documents"))
        )
        return drop_near_duplicates(docs, earlier=original_texts)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per document occurrence with its ``epoch`` and ``word_offset``.

    Null is treated as a regular source. Texts without words are never sampled. Ties are broken by source name.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = Relay()
    for _, stage in STAGES:
        docs = checkpointer.hand_on(stage(spark, docs, sf_dir))
    return docs
