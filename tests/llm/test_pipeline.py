"""Test the corpus pipeline on a corpus that exercises every stage."""

import pytest

import corpus_pipeline
from metrolag.llm.tables import SCHEMAS, read_table
from metrolag.workspace import materialize
from tests.llm.corpus import (
    collect_checking_columns,
    make_dataframe,
    edge_case_documents,
    make_prose,
    make_sentence,
    with_clashing_columns,
    make_words,
    write_corpus_tables,
)

QUESTION = make_sentence("question", 15)
CLEAN_DOCS = {n: make_prose(n) for n in range(60)}
LOW_QUALITY_DOCS = {n: " | ".join(make_words(n, 50)) for n in range(100, 130)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{make_prose(201)}\n{CLEAN_DOCS[2]}",
    202: CLEAN_DOCS[3].replace("\n", " ") + " More.",
    203: f"{make_prose(203)} {QUESTION}",
    204: "\n".join(
        f"{line} Edited." if n % 5 == 2 else line
        for n, line in enumerate(CLEAN_DOCS[59].split("\n"))
    ),
    205: f"{CLEAN_DOCS[4]}\n{CLEAN_DOCS[5]}\nRead more.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, "xx", f"source{n % 3}", len(text))
            for n, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ],
        labels=[(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        benchmark=[(1, QUESTION)],
    )


def test_stages_drop_expected_documents_and_mix_clean_ones(spark, folder):
    docs, dropped_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.join(output_df, "doc_id", "left_anti").collect()
            }
        )
        docs = output_df
    assert dropped_ids == [set(LOW_QUALITY_DOCS), {200, 205}, {202, 204}, {203}]
    expected = CLEAN_DOCS | {201: make_prose(201)}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        n: (t, len(t)) for n, t in expected.items()
    }

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert all(row.text == expected[row.doc_id] for row in mixed_rows)
    source_counts = [
        sum(row.source == f"source{n}" for row in mixed_rows) for n in range(3)
    ]
    assert source_counts == pytest.approx(
        [len(expected) * weight / 8 for weight in (5, 2, 1)], abs=1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, tmp_path, name, stage):
    folder = write_corpus_tables(spark, tmp_path)
    edge_case_df = make_dataframe(
        spark,
        [(*row, None, None, None) for row in edge_case_documents()],
        SCHEMAS["documents"],
    )
    docs = with_clashing_columns(
        edge_case_df, "score", "removed_lines", "kept", "n_hit"
    )
    rows = collect_checking_columns(stage(spark, docs, folder))
    assert len(rows) == len(edge_case_documents()) - {
        "near_dedup": 1,
        "source_mixing": 4,
    }.get(name, 0)
    assert {(row["doc_id"], row["text"]) for row in rows} <= set(edge_case_documents())
    assert all(
        row["score"] == row["removed_lines"] == row["kept"] == row["n_hit"] == "mine"
        for row in rows
    )
    assert stage(spark, read_table(spark, folder, "documents"), folder).count() == 0
