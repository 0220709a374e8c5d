"""Test the license scan against a brute-force match of every template at every word position."""

import math
import random
import re

import pytest

from metrolag.llm import jobs
from metrolag.llm.license_templates import TEMPLATES, LicenseTemplate
from metrolag.llm.licenses import LicenseIndex
from tests.llm.corpus import (
    bare_words,
    collect_checking_columns,
    make_dataframe,
    edge_case_documents,
    make_prose,
    with_clashing_columns,
    make_words,
    write_corpus_tables,
)
from tests.support import get_executed_plan


def reference_notices(
    text: str, weights: dict[str, float]
) -> list[tuple[int, int, float, int, int]]:
    words = bare_words(text)
    spans = [
        match.span()
        for match in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60{-\x7F]+", text)
    ]

    def matches_at(phrase: list[str], pos: int) -> bool:
        return pos >= 0 and words[pos : pos + len(phrase)] == phrase

    def find_nearby(phrase: list[str], pos: int) -> list[int]:
        return [
            pos + shift
            for shift in (0, -1, 1, -2, 2, -3, 3, -4, 4)
            if matches_at(phrase, pos + shift)
        ]

    notices = []
    for template_id, template in enumerate(TEMPLATES):
        parts, template_words = list(map(bare_words, template.parts)), bare_words(
            template.text
        )
        (first_phrase, first_offset), *other_phrases = [
            (part, sum(map(len, parts[:n]))) for n, part in enumerate(parts) if n % 2
        ]
        for start in (
            pos - first_offset
            for pos in range(len(words))
            if matches_at(first_phrase, pos)
        ):
            matched_weight = sum(
                weights[word]
                for i, word in enumerate(template_words)
                if find_nearby([word], start + i)
            )
            score = matched_weight / sum(map(weights.get, template_words))
            if score >= 0.7 and all(
                find_nearby(phrase, start + offset) for phrase, offset in other_phrases
            ):
                matched_spans = [
                    spans[pos]
                    for i, word in enumerate(template_words)
                    for pos in find_nearby([word], start + i)[:1]
                ]
                notices.append(
                    (
                        start + first_offset,
                        template_id,
                        pytest.approx(score),
                        min(matched_spans)[0],
                        max(matched_spans)[1],
                    )
                )
    return sorted(notices)


def make_corrupted_notices(rng: random.Random) -> str:
    """Concatenate three license notices with random word deletions, substitutions and insertions."""
    words = []
    for word in " ".join(
        template.text for template in rng.choices(TEMPLATES[:30], k=3)
    ).split():
        words += rng.choices(
            [[word], [], ["other"], [word, *make_words(word, 3)]], [40, 1, 3, 1]
        )[0]
    return " ".join(words[rng.randrange(4) :])


def scan_license_labels(spark, texts: list[str]) -> list[set[str]]:
    docs = make_dataframe(spark, enumerate(texts))
    return [
        {notice.label for notice in row.licenses}
        for row in LicenseIndex.build(docs).scan(docs).collect()
    ]


def test_index_scan_matches_brute_force_reference(spark):
    rng = random.Random(11)
    texts = [
        *(template.text for template in TEMPLATES),
        *(make_corrupted_notices(rng) for _ in range(300)),
    ]
    tokenized = list(map(bare_words, texts))
    docs = make_dataframe(spark, enumerate(texts))
    doc_frequencies = {
        word: sum(word in words for words in tokenized)
        for word in set().union(*tokenized)
    }
    weights = {
        word: math.log((len(texts) + 1) / (count + 0.5))
        for word, count in doc_frequencies.items()
    }
    result_df = LicenseIndex.build(docs).scan(docs)
    actual = [
        [(pos, template_id, *rest) for pos, template_id, _, *rest in row.licenses]
        for row in result_df.collect()
    ]
    assert actual == [reference_notices(text, weights) for text in texts]
    assert all(
        (i, 1) in [notice[1:3] for notice in actual[i]] for i in range(len(TEMPLATES))
    )
    assert sum(notice[2] < 1 for notices in actual for notice in notices) > 50
    assert "Exchange" not in get_executed_plan(result_df)


def test_distinguishes_notices_from_similar_text(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": {
            "gpl-3"
        },
        "# under the GNU Lesser General Public License\n# (LGPL), version 2.1": {
            "lgpl-2.1"
        },
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "Licensed under CC BY-NC-SA 4.0. All Rights Reserved": {
            "cc-by-nc",
            "cc-by-nc-sa",
            "all-rights-reserved",
        },
        "CC BY 4.0": {"cc-by"},
        "Redistribution and use in source and binary forms, with or without modification, are forbidden": set(),
        "She studied at MIT, under the license of an Apache version 2": set(),
        "Released under the": set(),
        "MIT License": set(),
    }
    assert scan_license_labels(spark, list(expected)) == list(expected.values())


def test_span_offsets_locate_notice_in_original_text(spark):
    notice = "GNU Lesser General Public License\n# (LGPL), version 2.1"
    docs = make_dataframe(
        spark, [(0, "한글"), (1, f"\N{TRAIN} 한글 café: {notice} ... é"), (2, notice)]
    )
    rows = LicenseIndex.build(docs).scan(docs).collect()
    assert [
        [row.text[span.start : span.end] for span in row.licenses] for row in rows
    ] == [[], [notice], [notice]]


def test_anchors_are_rarest_words_in_corpus(spark):
    docs = make_dataframe(
        spark, enumerate(["the terms of", "the terms", "of the", "use"])
    )
    index = LicenseIndex.build(
        docs, [LicenseTemplate("own", "see [the Zebra terms of use] today")]
    )
    assert {
        index.vocabulary[word_id].as_py(): pos for word_id, _, pos in index.postings
    } == {
        "zebra": 2,
        "terms": 3,
        "use": 5,
    }


def test_scan_preserves_columns_and_handles_edge_cases_and_long_texts(spark):
    rows = [
        *edge_case_documents(),
        (1, make_prose(1, 16_000) + " cc by nc"),
        (2, "CC-BY-NC " * 20_000),
    ]
    docs = with_clashing_columns(make_dataframe(spark, rows), "licenses", "n_words")
    results = collect_checking_columns(LicenseIndex.build(docs).scan(docs))
    assert [row["n_words"] for row in results] == [
        len(bare_words(text)) for _, text in rows
    ]
    positions = [[notice["word"] for notice in row["licenses"]] for row in results]
    assert positions == [[]] * len(edge_case_documents()) + [
        [16_000 * 12],
        list(range(0, 60_000, 3)),
    ]


def test_job_counts_base_phrases_separately(spark, tmp_path):
    texts = [
        None,
        "All rights reserved",
        "Under the MIT license; é cc_by_nc, under the mit License. GPLv2",
    ]
    folder = write_corpus_tables(spark, tmp_path, documents=list(enumerate(texts)))
    assert sorted(map(tuple, jobs.license_scan(spark, folder).collect())) == [
        (0, 0, 0, None, None, "", "", 0.0, ""),
        (
            1,
            3,
            0,
            None,
            None,
            "",
            "all-rights-reserved",
            1.0,
            "all-rights-reserved:0:19",
        ),
        (
            2,
            13,
            3,
            0,
            8,
            "cc-by-nc,mit",
            "cc-by-nc,gpl-2,mit",
            1.0,
            "mit:0:21,cc-by-nc:25:33,mit:35:56,gpl-2:58:63",
        ),
    ]


def test_empty_table_returns_no_rows_and_builds_usable_index(spark):
    index = LicenseIndex.build(make_dataframe(spark, []))
    assert index.scan(make_dataframe(spark, [])).count() == 0
    assert index.scan(make_dataframe(spark, [(1, None)])).first().licenses == []
    assert (
        index.scan(make_dataframe(spark, [(1, "cc by nc")])).first().licenses[0].score
        == 1
    )


def test_rejects_key_phrase_without_words(spark):
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex.build(
            make_dataframe(spark, []), [LicenseTemplate("own", "free [...] use")]
        )
