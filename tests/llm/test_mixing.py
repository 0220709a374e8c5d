"""Test source mixing targets against a reference implementation and check the fair queueing guarantees."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from metrolag.llm.mixing import assign_cyclic_weights, plan_mix
from metrolag.llm.rows import document_key
from tests.llm.corpus import (
    collect_checking_columns,
    make_dataframe,
    edge_case_documents,
    make_sentence,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SOURCES = ["web"] * 150 + ["Books"] * 6 + ["news"] * 80 + [None] * 60
ROWS = [(n, make_sentence(n, 5 + n % 17), source) for n, source in enumerate(SOURCES)]


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 3 * sizes[source]
        for source, share in shares.items()
        if share > 3 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_targets(sizes, uncapped_weights, budget - sum(capped.values()))
        if capped
        else shares
    )


def count_words_by_source(rows: list) -> Counter:
    return sum(
        (Counter({row["source"]: len(row["text"].split())}) for row in rows), Counter()
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_dataframe(spark, ROWS, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(
        with_clashing_columns(docs, "epoch"), assign_cyclic_weights(docs, (5, 2, 1))
    )


def test_targets_are_capped_and_met_within_one_document(docs, mix):
    sizes = count_words_by_source(docs.collect())
    shares = mix.shares().collect()
    targets = reference_targets(
        sizes, {"Books": 5, "news": 2, "web": 1, None: 5}, sizes.total()
    )
    assert targets["Books"] == 3 * sizes["Books"]
    assert sorted((row.doc_id, row.size) for row in shares) == [
        (n, len(text.split())) for n, text, _ in ROWS
    ]
    for source, target in targets.items():
        source_rows = [row for row in shares if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
        epoch_counts = {row.taken / row.size for row in source_rows}
        assert (
            epoch_counts <= {0, 1, 2, 3} and max(epoch_counts) - min(epoch_counts) <= 1
        )


def test_mix_is_contiguous_within_budget_and_proportional_throughout(docs, mix):
    sampled = sorted(
        collect_checking_columns(mix.documents()), key=lambda row: row["word_offset"]
    )
    end_offsets = list(accumulate(len(row["text"].split()) for row in sampled))
    assert [row["word_offset"] for row in sampled] == [0, *end_offsets[:-1]]
    assert 0 <= count_words_by_source(docs.collect()).total() - end_offsets[-1] < 21
    assert len({(row["doc_id"], row["epoch"]) for row in sampled}) == len(sampled)
    totals = count_words_by_source(sampled)
    for length in range(20, len(sampled), 20):
        prefix = count_words_by_source(sampled[:length])
        assert all(
            abs(prefix[source] - totals[source] * prefix.total() / totals.total()) < 42
            for source in totals
        )


def test_order_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_ordered_ids(plan) -> list[int]:
        return [row.doc_id for row in plan.documents().orderBy("word_offset").collect()]

    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert (
        collect_ordered_ids(plan_mix(docs.repartition(7), weights))
        == collect_ordered_ids(mix)
        != collect_ordered_ids(plan_mix(docs, weights, seed=1))
    )


def test_edge_case_rows_are_counted_and_unweighted_sources_are_not_sampled(spark):
    rows = [(*row, None) for row in edge_case_documents()] + [
        (1, "a b", "unlisted"),
        (2, "c", "zero"),
        (3, "", "wordless"),
    ]
    weights = make_dataframe(
        spark,
        [
            (None, 1),
            (None, 1),
            ("zero", 0),
            ("zero", None),
            ("wordless", 9),
            ("gone", 1),
        ],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(
        make_dataframe(spark, rows, DOCS_SCHEMA), weights, budget=10**9, max_epochs=2
    )
    shares = plan.shares().collect()
    assert len(shares) == len(rows)
    assert all(
        row.taken == (2 * row.size if row.source is None else 0) for row in shares
    )
    sample_counts = Counter(
        row.doc_id for row in plan.documents().select("doc_id").collect()
    )
    assert sample_counts == {9004: 2, 9005: 2, 9006: 4, 9007: 4, None: 2, 9008: 2}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_dataframe(spark, rows, DOCS_SCHEMA)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert [(row.target, row.taken) for row in plan.shares().collect()] == [
        (0, 0)
    ] * len(rows)
    assert plan.documents().count() == 0


def test_finish_times_and_order_match_sequential_fair_queueing(docs, mix):
    sizes = {n: len(text.split()) for n, text, _ in ROWS}
    targets = {
        row.source: row.target for row in mix.shares().orderBy("source").collect()
    }
    epochs = [
        docs.orderBy(F.xxhash64(F.lit(0), F.lit(epoch), document_key())).collect()
        for epoch in range(3)
    ]
    queues = {
        source: [row.doc_id for rows in epochs for row in rows if row.source == source]
        for source in targets
    }
    words_emitted, expected = Counter(), []

    def get_finish_time(source: str | None) -> float:
        return (words_emitted[source] + sizes[queues[source][0]]) / targets[source]

    while True:
        source = min(
            (source for source in targets if words_emitted[source] < targets[source]),
            key=get_finish_time,
        )
        if words_emitted.total() + sizes[queues[source][0]] > sum(sizes.values()):
            break
        expected.append(
            (
                queues[source][0],
                pytest.approx(get_finish_time(source)),
                words_emitted.total(),
            )
        )
        words_emitted[source] += sizes[queues[source].pop(0)]
    schedule_df = mix.schedule.orderBy("word_offset").select(
        "document.doc_id", "finish", "word_offset"
    )
    assert list(map(tuple, schedule_df.collect())) == expected


def test_finish_time_ties_are_broken_by_source_name(spark):
    docs = make_dataframe(
        spark, [(n, "two words", "cab"[n % 3]) for n in range(9)], DOCS_SCHEMA
    )
    mixed_df = (
        plan_mix(docs, assign_cyclic_weights(docs, [1]))
        .documents()
        .orderBy("word_offset")
    )
    assert "".join(row.source for row in mixed_df.collect()) == "abc" * 3
