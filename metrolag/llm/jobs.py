"""Jobs that run each corpus operator on a full table in a data directory and report per-row results.

Jobs given a ``model_dir`` load the latest model from it, or fit and save one if none exists.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.llm.decontamination import find_contamination
from metrolag.llm.examples import held_out, training_labels
from metrolag.llm.filter_audit import (
    EXACT_COPY,
    audit_filter_orders,
    count_failure_combinations,
)
from metrolag.llm.license_templates import BASE_TEMPLATES
from metrolag.llm.licenses import LicenseIndex
from metrolag.llm.line_dedup import remove_repeated_lines
from metrolag.llm.mixing import assign_cyclic_weights, plan_mix
from metrolag.llm.near_dedup import near_duplicate_groups
from metrolag.llm.pii import PiiModel
from metrolag.llm.pii_kinds import PII_KINDS
from metrolag.llm.quality_classifier import QualityClassifier
from metrolag.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    fit_log_ratios,
    filter_documents_by_id,
)
from metrolag.llm.rows import text_or_empty
from metrolag.llm.saved_models import load_or_fit_model
from metrolag.llm.substring_dedup import remove_repeated_text
from metrolag.llm.tables import read_table
from metrolag.llm.token_alignment import align_tokens, link_counts, with_link_support
from metrolag.llm.toxicity import ToxicityClassifier
from metrolag.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, looks_like_junk
from metrolag.llm.words import small_batches
from metrolag.workspace import Scratch, materialize

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Default pair of tokenizers to align, relative to TOKENIZER_DIR.
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return training_labels(read_table(spark, data_dir, "labels"), column)


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    kind: type[QualityClassifier | ToxicityClassifier],
    label: str,
) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    classifier = load_or_fit_model(
        spark,
        model_dir,
        kind,
        lambda: kind.fit(docs, _read_training_labels(spark, data_dir, label)),
    )
    return classifier.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and mark documents as kept if they pass the rules and resemble those labelled good."""
    docs = _read_documents(spark, data_dir)
    trusted_docs = filter_documents_by_id(
        docs, _read_training_labels(spark, data_dir, "quality").filter("label = 1")
    )
    scored_docs = apply_quality_rules(docs, fit_log_ratios(trusted_docs, docs))
    return scored_docs.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: the matched word count, items and spans."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "hit_spans",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a weighted source mix with the corpus word count as its budget, and report each document's allocation."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).shares()


def url_filter(
    spark: SparkSession, data_dir: str, page_labels: str | None = None
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the junk rate of its path template.

    ``page_labels`` is the path to a Parquet table of ``page_id`` and ``junk`` (true or 1 for a bad page). Pages with
    conflicting labels are treated as unlabelled. If omitted, labels are inferred from each page's visible text.
    """
    pages = read_table(spark, data_dir, "pages")
    if page_labels is None:
        labelled_pages = pages.select(
            "page_id", "url", looks_like_junk(F.col("html")).alias("junk")
        )
    else:
        consensus_label = F.expr(
            "if(min(boolean(junk)) = max(boolean(junk)), min(boolean(junk)), NULL) AS junk"
        )
        labels = spark.read.parquet(page_labels).groupBy("page_id").agg(consensus_label)
        labelled_pages = pages.select("page_id", "url").join(labels, "page_id", "left")
    verdicts = filter_urls(labelled_pages, F.col("junk"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "junk_share"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "size(removed_lines) AS n_removed_lines",
        "removed_lines",
        "text",
    )


def quality_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a quality classifier fitted on the training split."""
    return _score_documents(spark, data_dir, model_dir, QualityClassifier, "quality")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, and mark the smallest id in each group as kept."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def toxicity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document with a toxicity classifier fitted on the training split."""
    return _score_documents(spark, data_dir, model_dir, ToxicityClassifier, "toxic")


def personal_data(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest of those marked ``certain``."""

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_certain_spans(kind: str) -> Column:
        return F.expr(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    docs = _read_documents(spark, data_dir)
    model = load_or_fit_model(spark, model_dir, PiiModel, lambda: PiiModel.fit(docs))
    detections = model.find(docs).withColumn(
        "certain", F.expr("filter(pii_spans, span -> span.certain)")
    )
    return detections.select(
        "doc_id",
        *(count_certain_spans(kind.name) for kind in PII_KINDS if kind.certain),
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document, and return the text and the removed spans."""
    return remove_repeated_text(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed_chars",
        "removed_spans",
        "text",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions, with the positions of base phrases and the spans of all notices."""

    def build_labels_sql(notices_col: str) -> str:
        return f"array_join(array_sort(array_distinct({notices_col}.label)), ',')"

    docs = _read_documents(spark, data_dir)
    base_notices = F.filter(
        "licenses", lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    return (
        LicenseIndex.build(docs)
        .scan(docs)
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            f"{build_labels_sql('base')} AS base_labels",
            f"{build_labels_sql('licenses')} AS labels",
            "coalesce(array_max(licenses.score), 0D) AS score",
            "array_join(transform(licenses, own -> concat_ws(':', own.label, own.start, own.end)), ',') AS spans",
        )
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removal counts for every permutation of five filters.

    A removes short texts, B repetitive texts, C uppercase-heavy texts, D texts with symbols and E exact duplicates.
    """
    text = text_or_empty()
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    filters = {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) < F.size(words) / 2,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") * 50 > F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": EXACT_COPY,
    }
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    labels = read_table(spark, data_dir, "labels")
    audit = audit_filter_orders(
        count_failure_combinations(
            _read_documents(spark, data_dir), filters, labels, source
        ),
        list(filters),
    )
    return audit.selectExpr("* EXCEPT (filter)", "filter")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizers: list[str] | None = None
) -> DataFrame:
    """Align two tokenizers on each document, and report how frequent its token links are across the corpus.

    ``tokenizers`` holds the paths to the two tokenizer files.
    """
    paths = tokenizers or [
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES
    ]
    alignments = align_tokens(_read_documents(spark, data_dir), *paths)
    digest_exprs = (
        "* EXCEPT (groups)",
        "if(n_a > 0, sha2(groups, 256), '') AS groups_sha256",
    )
    report_exprs = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_groups AS n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    with Scratch() as scratch, small_batches(spark):
        with_digests = scratch.store(alignments.selectExpr(*digest_exprs))
        return materialize(
            with_link_support(with_digests, link_counts(with_digests)).selectExpr(
                *report_exprs
            )
        )
