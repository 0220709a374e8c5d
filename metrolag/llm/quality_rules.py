"""Quality rules: fixed limits on length and repetition, then a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data selection for language models via importance resampling" (2023), but
is normalised by text length and compared with a threshold instead of being used for resampling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.llm.hashed_ngrams import NUM_BUCKETS, ngram_buckets
from metrolag.llm.rows import text_or_empty, with_struct_fields
from metrolag.llm.words import (
    TokenizedTexts,
    as_bytes,
    chunk_slices,
    coverage_mask,
    mix64,
    make_text_udf,
)
from metrolag.settings import Setting

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum number of ids to broadcast. Larger lists fall back to a shuffle join.
MAX_BROADCAST_IDS = Setting("spark.metrolag.llm.maxBroadcastIds", 1_000_000)


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    ids = ids.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS.get(docs.sparkSession)
    return docs.join(F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch[0]):
            counts += np.bincount(
                ngram_buckets(TokenizedTexts(batch[0][chunk])).ravel(),
                minlength=NUM_BUCKETS,
            )
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_partition_buckets, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), NUM_BUCKETS
    )


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, smoothing: float = 5.0
) -> np.ndarray:
    """Compute each bucket's log probability ratio of the trusted corpus to the raw corpus.

    Neither corpus is sampled. Raw counts are scaled to the trusted total before ``smoothing`` is added to both,
    so an n-gram absent from both has a log ratio of 0. If the trusted corpus has no words, all log ratios are 0.
    """
    trusted_counts = bucket_counts(trusted)
    raw_counts = bucket_counts(raw)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array, log_ratios: np.ndarray) -> dict:
    words = TokenizedTexts(texts)
    windows = words.ngrams(mix64(words.codes), REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(
        words.repeated(windows, first_too=True) & (words.remaining >= REPEAT_WINDOW)
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": words.total(words.occurrences(SYMBOLS)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in as_bytes(texts)],
        "n_repeat_words": words.total(
            coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(windows))
        ),
        "log_ratio": words.mean(log_ratios[ngram_buckets(words)].mean(axis=0)),
    }


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = -0.2
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one), ``n_repeat_words`` (words covered by 5-grams repeated within the text)
    and ``log_ratio`` (the mean of ``log_ratios`` over its n-grams). ``base_failed`` flags texts that are too short
    or too repetitive. The rest are kept if ``log_ratio >= threshold``. The default is slightly below 0 because
    good texts score around 0 when the raw corpus is mostly good.

    A null or empty text gets 0 for every metric and fails. Results depend only on the full text, so duplicate rows
    get the same result. All rows and other columns are preserved, existing columns with the output names are
    overwritten, and empty input returns no rows.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    schema = (
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS) + ", log_ratio double"
    )
    with_metrics = with_struct_fields(
        docs,
        make_text_udf(
            lambda texts: _compute_metrics(texts, broadcast_ratios.value), schema
        )(text_or_empty()),
    )
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    )
