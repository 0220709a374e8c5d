"""Test windowed token alignment against a reference that compares all token end offsets from both tokenizers."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from metrolag.llm import jobs
from metrolag.llm.token_alignment import (
    Aligner,
    align_tokens,
    parse_group_ids,
    link_counts,
    with_link_support,
)
from metrolag.llm.vocabularies import load_vocabulary
from metrolag.llm.words import CHUNK_BYTES, small_batches
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    with_clashing_columns,
    write_corpus_tables,
)
from tests.support import assert_same_rows, get_executed_plan, read_table_rows

EDGE_CASE_TEXTS = [
    " ",
    "two  spaces,   three and one at the end ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a literal \N{LOWER ONE EIGHTH BLOCK} is spelled back as a space",
    "it's they'll 12345678 ﬁ ① 한국어 \N{TRAIN}\N{TRAIN} �\x85 ",
    "\n\n  indented\tline\r\n",
]


def tokenizer_paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in jobs.TOKENIZER_FILES
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    bpe = Tokenizer.from_file(tokenizer_paths()[0])
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(model_file=tokenizer_paths()[1])


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return the A and B token IDs of each aligned group. Byte-level vocabulary entries use one character per byte."""
    if not text:
        return []
    bpe, sp = libraries()
    a_encoding = bpe.encode(f" {text}", add_special_tokens=False)
    b_ids = sp.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp.id_to_piece(b_ids))
    ]
    [(byte_level_text, _)] = ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(f" {text}")
    if (
        b"".join(b_bytes) != f" {text}".encode()
        or "".join(a_encoding.tokens) != byte_level_text
    ):
        return []
    a_ids = a_encoding.ids
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in (a_encoding.tokens, b_bytes)
    )
    boundaries = [
        (0, 0),
        *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
    ]
    return [
        (a_ids[a_from:a_to], b_ids[b_from:b_to])
        for (a_from, b_from), (a_to, b_to) in pairwise(boundaries)
    ]


def reference_report(documents: list[tuple]) -> list[dict]:
    groups_per_doc = [plain_groups(text) for _, text in documents]
    counts = Counter((a[-1], b[-1]) for groups in groups_per_doc for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_report_row(doc_id: int | None, groups: list[tuple]) -> dict:
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(groups),
            "n_best": sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            "count_sum": sum(counts[a[-1], b[-1]] for a, b in groups),
            "groups_sha256": (
                hashlib.sha256(serialized_groups.encode()).hexdigest() if groups else ""
            ),
        }

    return [
        build_report_row(doc_id, groups)
        for (doc_id, _), groups in zip(documents, groups_per_doc)
    ]


def test_job_matches_reference_on_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(13)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "the",
        "ing",
        "A",
        "'s",
        "7",
        "é",
        "한",
        "\N{TRAIN}",
        ".",
        "--",
        "\0",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)
    ]
    documents = [*enumerate(texts), *edge_case_documents()]
    folder = write_corpus_tables(spark, tmp_path, documents=documents)
    assert_same_rows(
        jobs.token_alignment(spark, folder, tokenizer_paths()),
        reference_report(documents),
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        jobs.token_alignment(spark, sample_dir), reference_report(documents)
    )


def test_returns_token_id_groups_without_shuffle_despite_clashing_columns(spark):
    aligned_df = align_tokens(
        with_clashing_columns(
            make_dataframe(spark, enumerate(EDGE_CASE_TEXTS)), "groups", "links"
        ),
        *tokenizer_paths(),
    )
    groups_per_doc = [
        list(map(tuple, groups))
        for [groups] in aligned_df.select(parse_group_ids(F.col("groups"))).collect()
    ]
    assert groups_per_doc == list(map(plain_groups, EDGE_CASE_TEXTS))
    assert [bool(groups) for groups in groups_per_doc] == [
        "literal" not in text for text in EDGE_CASE_TEXTS
    ]
    assert "Exchange" not in get_executed_plan(aligned_df)


@pytest.fixture(scope="module")
def aligner():
    return Aligner(
        *(load_vocabulary(Path(path).read_bytes()) for path in tokenizer_paths())
    )


def test_duplicate_windows_are_aligned_once(aligner, monkeypatch):
    captured = []
    align_windows = aligner._align_windows
    monkeypatch.setattr(
        aligner,
        "_align_windows",
        lambda sides: captured.append(sides[0]) or align_windows(sides),
    )
    assert (
        aligner.align(["unbelievably slow trains " * 500 + "slow", "trains"])["n_a"][0]
        > 1500
    )
    assert [len(windows.bounds) - 1 for windows in captured] == [3]


def test_handles_long_whitespace_runs_and_batches_without_tokens(aligner):
    text = "\t" * 1_100_000 + "end"
    assert aligner.align([text])["n_a"][0] == len(libraries()[0].encode(f" {text}").ids)
    assert aligner.align(["", "▁"])["groups"].to_pylist() == ["", ""]


def test_tied_links_are_all_best_and_unseen_links_have_zero_support(spark):
    def make_links_df(*rows: list[tuple[int, int]]):
        packed = [
            np.array([a << 32 | b for a, b in row], "<i8").tobytes() for row in rows
        ]
        return make_dataframe(spark, zip(packed), "links binary")

    counts_df = link_counts(
        make_links_df([(1, 7), (2, 7), (3, 7)], [(1, 7), (2, 7), (3, 8)])
    )
    stats_by_link = {
        (row.a_id, row.b_id): (row["count"], row.is_best) for row in counts_df.collect()
    }
    assert stats_by_link == {
        (1, 7): (2, True),
        (2, 7): (2, True),
        (3, 7): (1, False),
        (3, 8): (1, True),
    }
    support_df = with_link_support(
        make_links_df([(9, 9), (3, 7), (1, 7)], []), counts_df
    )
    assert [(row.n_best, row.count_sum) for row in support_df.collect()] == [
        (1, 3),
        (0, 0),
    ]


def test_small_batches_limits_arrow_batch_bytes_without_dropping_rows(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    with small_batches(spark):
        batch_stats = texts_df.mapInArrow(
            measure_batches, "rows bigint, size bigint"
        ).collect()
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) < 5 * CHUNK_BYTES


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        jobs.token_alignment(spark, write_corpus_tables(spark, tmp_path)).count() == 0
    )
