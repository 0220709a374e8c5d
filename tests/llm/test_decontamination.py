"""Test decontamination against a brute-force search for every benchmark n-gram at every position."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from metrolag.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    bare_words,
    collect_checking_columns,
    make_dataframe,
    sorted_tuples,
    edge_case_documents,
    make_prose,
    make_sentence,
    with_clashing_columns,
    make_words,
)
from tests.support import options, get_executed_plan

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = make_sentence("question", 25)
BENCHMARK = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[5:20])),
    (3, "Forty-two"),
    (4, "Écho écho"),
    (None, make_sentence("unnamed", 10)),
    (5, None),
    (6, " ?! "),
    (7, "la " * 12),
]
DOCUMENTS = [
    *edge_case_documents(),
    (1, f"\N{TRAIN} {make_prose(1)} {QUESTION} {make_prose(2)}"),
    (2, ",\n".join(QUESTION.split()[:10]).replace("a", "A")),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "forty two, FORTY_TWO but not forty twofold"),
    (5, "écho écho"),
    (6, make_sentence("unnamed", 10)),
    (7, "la " * 30),
    (8, f"{make_prose('far', 16_000)} {QUESTION}"),
]


def reference_findings(text: str | None) -> tuple[int, list[str], list[str]]:
    """Return the word count, the contaminated words and the IDs of the matching benchmark items."""
    words = bare_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = bare_words(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        [words[pos] for pos in sorted(hit_positions)],
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 200])
def test_findings_match_reference_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    docs = with_clashing_columns(make_dataframe(spark, DOCUMENTS), "n_hit")
    with options(spark, {MAX_AUTOMATON_BYTES.key: automaton_bytes}):
        rows = collect_checking_columns(
            find_contamination(docs, make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA))
        )
    assert sorted_tuples((row["doc_id"], row["text"]) for row in rows) == sorted_tuples(
        DOCUMENTS
    )
    for row in rows:
        hit_words = [
            word
            for span in row["hit_spans"]
            for word in bare_words(row["text"][span["start"] : span["end"]])
        ]
        assert (row["n_words"], hit_words, row["item_ids"]) == reference_findings(
            row["text"]
        )
        assert row["n_hit"] == len(hit_words)
    assert {row["doc_id"] for row in rows if row["n_hit"]} == {1, 2, 4, 6, 7, 8}


def indexed_findings(
    texts: list[str], items: list[str], window: int
) -> list[tuple[int, list[str]]]:
    """Return each text's contaminated word count and matching item IDs, using an index of benchmark n-grams."""
    index, findings = defaultdict(set), []
    for item_id, words in enumerate(map(bare_words, items)):
        for start in range(max(len(words) - window, 0) + 1):
            index[tuple(words[start : start + window])].add(str(item_id))
    for words in map(bare_words, texts):
        spans = (
            range(start, end)
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)[:window]
        )
        matches = {
            span: index[key]
            for span in spans
            if (key := tuple(words[span.start : span.stop])) in index
        }
        findings.append(
            (len(set().union(*matches)), sorted(set().union(*matches.values())))
        )
    return findings


@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_finds_every_window_regardless_of_seed_alignment(spark, window):
    rng = random.Random(window)
    items = [make_words(("item", size), size) for size in range(1, 40)]
    excerpts = [
        words[i : i + rng.randint(window - 1, window + 1)]
        for words in items
        for i in range(len(words))
    ]
    items, texts = [*map(" ".join, items)], [*map(" ".join, excerpts)]
    result_df = find_contamination(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, enumerate(items), ITEMS_SCHEMA),
        window=window,
    )
    assert [
        (row.n_hit, row.item_ids) for row in result_df.collect()
    ] == indexed_findings(texts, items, window)


def test_large_benchmark_uses_single_scan_without_writes(spark, monkeypatch):
    items = [make_sentence(("large", n), 60) for n in range(12_000)]
    assert sum(len(item.encode()) for item in items) > 3_000_000
    texts = [
        f"{make_prose(n, 2)} {' '.join(items[n * 50].split()[n % 40 :][: n % 25])} {make_sentence(n)}"
        for n in range(200)
    ]
    monkeypatch.delattr(DataFrameWriter, "parquet")
    result_df = find_contamination(
        make_dataframe(spark, enumerate(texts)),
        make_dataframe(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert (
        get_executed_plan(result_df).count("ArrowEvalPython"),
        get_executed_plan(result_df).count("Exchange"),
    ) == (1, 0)
    assert [
        (row.n_hit, row.item_ids) for row in result_df.collect()
    ] == indexed_findings(texts, items, 10)


def test_questions_and_answers_are_matched_separately(spark):
    benchmark = make_dataframe(
        spark,
        [("q1", "Which is green?", "Line two")],
        "item_id string, asked string, answer string",
    )
    docs = make_dataframe(spark, [(1, "Où? LINE  two!"), (2, "is green line")])
    first, second = find_contamination(
        docs, benchmark, fields=("asked", "answer")
    ).collect()
    assert (
        first.item_ids,
        [tuple(span) for span in first.hit_spans],
        second.n_hit,
    ) == (["q1"], [(4, 13)], 0)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_clashing_columns(make_dataframe(spark, DOCUMENTS), "n_hit")
    rows = collect_checking_columns(
        drop_contaminated(docs, make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA))
    )
    expected = [
        (doc_id, text, "mine")
        for doc_id, text in DOCUMENTS
        if doc_id not in {1, 2, 4, 6, 7, 8}
    ]
    assert [tuple(row.values()) for row in rows] == expected


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_dataframe(spark, []), make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_dataframe(spark, DOCUMENTS), make_dataframe(spark, [], ITEMS_SCHEMA)
    ).count() == len(DOCUMENTS)
