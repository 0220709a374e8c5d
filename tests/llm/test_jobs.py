"""Test the corpus jobs on the sample tables, against reference SQL where possible or by held-out accuracy."""

import hashlib
import zlib

import pytest

from metrolag.llm import jobs, jobs_sql
from tests.llm.test_pii import REFERENCE_DETECTORS, reference_spans
from tests.support import assert_same_rows, run_sql, read_table_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.quality_rules, jobs_sql.TEXT_METRICS_SQL),
        (jobs.decontamination, jobs_sql.CONTAMINATION_SQL),
        (jobs.url_filter, jobs_sql.URL_FILTER_SQL),
        (jobs.near_dedup, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (jobs.license_scan, jobs_sql.LICENSE_PHRASES_SQL),
        (jobs.filter_audit, jobs_sql.FILTER_AUDIT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    expected = run_sql(sample_dir, sql)
    assert_same_rows(job(spark, sample_dir).select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("job", "column"), [(jobs.quality_classifier, "quality"), (jobs.toxicity, "toxic")]
)
def test_classifier_meets_min_recall_on_held_out_labels(spark, sample_dir, job, column):
    labels = {
        row["doc_id"]: row[column] for row in read_table_rows(sample_dir, "labels")
    }
    scored = job(spark, sample_dir).collect()
    assert len(scored) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_personal_data_counts_and_checksums_match_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    for row in jobs.personal_data(spark, sample_dir).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_DETECTORS
        )
    assert not texts


def test_substring_dedup_removes_long_passages_duplicated_across_documents(
    spark, sample_dir
):
    def count_duplicate_passages(texts: list[str]) -> int:
        tokenized = [text.split() for text in texts]
        passages = [
            {" ".join(words[start : start + 50]) for start in range(len(words) - 49)}
            for words in tokenized
        ]
        return sum(map(len, passages)) - len(set().union(*passages))

    deduped = jobs.substring_dedup(spark, sample_dir).collect()
    originals = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert all(
        len(row.text) + row.n_removed_chars == len(originals[row.doc_id])
        for row in deduped
    )
    assert (
        count_duplicate_passages([row.text for row in deduped])
        == 0
        < count_duplicate_passages(list(originals.values()))
    )


@pytest.mark.parametrize(
    ("job", "effect"),
    [(jobs.line_dedup, "n_removed_lines > 0"), (jobs.source_mixing, "taken = 0")],
)
def test_job_returns_one_row_per_document(spark, sample_dir, job, effect):
    result_df = job(spark, sample_dir)
    assert (
        0
        < result_df.filter(effect).count()
        < result_df.count()
        == len(read_table_rows(sample_dir, "documents"))
    )
