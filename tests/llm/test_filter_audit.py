"""Test the filter audit against a reference that applies the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from metrolag.llm import filter_audit, jobs
from metrolag.llm.filter_audit import (
    EXACT_COPY,
    audit_filter_orders,
    count_failure_combinations,
)
from metrolag.llm.quality_rules import MAX_BROADCAST_IDS
from metrolag.llm.tables import SCHEMAS
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    with_clashing_columns,
    make_words,
    write_corpus_tables,
)
from tests.support import assert_same_rows, options

_DISTINCT_WORDS = [f"w{n}" for n in range(200)]
BOUNDARY_TEXTS = [
    " ".join(_DISTINCT_WORDS),
    " ".join(_DISTINCT_WORDS[1:]),
    "\t".join(_DISTINCT_WORDS[:100] * 2),
    "\x0b".join(_DISTINCT_WORDS[:100] * 2 + ["w0"]),
    "AB" + "\N{TRAIN}" * 98,
    "AB" + "é" * 97,
]


def make_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(12)
    texts = [
        " ".join(make_words(n, rng.choice([30, 250])) * rng.choice([1, 3]))
        + rng.choice(["", " #", " LOUD" * 60])
        for n in range(60)
    ]
    rows = [
        *enumerate(rng.choices(texts, k=150) + BOUNDARY_TEXTS),
        *edge_case_documents(),
        (None, texts[0]),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in [*range(100), 3, 4, 9006, None, 777]
    ]
    return [
        (*row, rng.choice(["web", "web", "", None, "books"])) for row in rows
    ], labels


def reference_failures(
    doc_id: int | None, text: str, documents: list[tuple]
) -> set[str]:
    words = text.encode().split()
    same_text_ids = [
        other_id
        for other_id, other_text, _ in documents
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, fails in conditions.items() if fails}


def reference_audit(documents: list[tuple], labels: list[tuple]) -> list[dict]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (source or "", n, reference_failures(n, text or "", documents))
        for n, text, source in documents
    ]
    rows, shapley = [], Counter()
    for part in {part for part, *_ in evaluated}:
        part_docs = [
            (doc_id, failed) for source, doc_id, failed in evaluated if source == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                shapley[part, name] += len(removed_ids)
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed_ids),
                    "redundant": sum(name in failed for _, failed in part_docs)
                    - len(removed_ids),
                    "unique_fails": sum(failed == {name} for _, failed in part_docs),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed_ids),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed_ids),
                }
                rows.append(
                    {
                        "part": part,
                        "filter_order": "".join(order),
                        "step": step,
                        "filter": name,
                    }
                    | counts
                )
    return [row | {"shapley": shapley[row["part"], row["filter"]]} for row in rows]


@pytest.mark.parametrize("broadcast_ids", [1_000_000, 1])
def test_audit_matches_reference_for_every_filter_order(spark, tmp_path, broadcast_ids):
    documents, labels = make_corpus()
    document_rows = [(doc_id, text, "xx", source) for doc_id, text, source in documents]
    folder = write_corpus_tables(
        spark, tmp_path, documents=document_rows, labels=labels
    )
    with options(spark, {MAX_BROADCAST_IDS.key: broadcast_ids}):
        assert_same_rows(
            jobs.filter_audit(spark, folder), reference_audit(documents, labels)
        )


def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        filter_audit.F, "xxhash64", lambda text: F.length(text).cast("bigint")
    )
    docs = make_dataframe(spark, enumerate(["ab", "cd", "ab", "ef"]))
    counts_df = count_failure_combinations(
        docs,
        {"copy": EXACT_COPY},
        make_dataframe(spark, [], SCHEMAS["labels"]),
        F.lit("all"),
    )
    assert {row.failed: row.documents for row in counts_df.collect()} == {0: 3, 1: 1}


def test_custom_filters_and_orders_with_clashing_columns(spark):
    docs = with_clashing_columns(
        make_dataframe(spark, enumerate(["a", "a", "long", None])),
        "hash",
        "part",
        "failed",
        "rows",
    )
    filters = {"copy": EXACT_COPY, "short": F.length("text") < 2}
    counts_df = count_failure_combinations(
        docs,
        filters,
        make_dataframe(spark, [(1, 1, 0)], SCHEMAS["labels"]),
        F.col("hash"),
    )
    audit_df = audit_filter_orders(
        counts_df, list(filters), [("copy", "short")], " > "
    ).orderBy("step")
    assert [tuple(row) for row in audit_df.collect()] == [
        ("mine", "copy > short", 1, "copy", 3, 1, 0, 0, 1, 0, 1),
        ("mine", "copy > short", 2, "short", 2, 1, 1, 1, 0, 0, 3),
    ]
    with pytest.raises(ValueError, match="Name the orders"):
        audit_filter_orders(counts_df, "ABCDEFG")


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.filter_audit(spark, write_corpus_tables(spark, tmp_path)).count() == 0
