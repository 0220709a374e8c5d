"""Test PII detection against reference regexes. All names, addresses, numbers and keys here are synthetic."""

import math
import random
import re

import numpy as np
import pytest

from metrolag.llm.label_model import (
    estimate_reliabilities,
    fit_logistic,
    compute_posteriors,
)
from metrolag.llm.pii import LABELERS, PiiModel, _find_candidates, mask_spans
from metrolag.llm.tables import read_table
from tests.llm.corpus import (
    collect_checking_columns,
    make_dataframe,
    edge_case_documents,
    uses_python_udf,
    with_clashing_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}

MASKING_CASES = {
    "Write to ana.li@mail.test or 10.0.0.1.": "Write to [EMAIL] or [IP].",
    "Call +1 (202) 555-0143 \N{TRAIN} now": "Call [PHONE] \N{TRAIN} now",
    "My phone is 202-555-0199.": "My phone is [PHONE].",
    "Paid with 4539 1488 0343 6467": "Paid with [CARD]",
    "Contact ana [at] mail [dot] test today": "Contact [EMAIL] today",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    "SSN: 219-09-9999": "SSN: [SSN]",
    'token = "q7w3e9r1t5y8u2i6o4p0a7s3"': 'token = "[SECRET]"',
    "I met Dr Orla Finch.": "I met Dr [NAME].",
    "as told by Maria, to Susan Pellow": "as told by Maria, to [NAME]",
    "Hello John Smith": "Hello [NAME]",
    "Ask Susan Pellow about it": "Ask [NAME] about it",
    "Ask Dr Orla Maeve Finch": "Ask Dr [NAME]",
    "Last Monday Mary Jane Tarrow left": "Last Monday [NAME] left",
    'password = "hunter2xyz"': 'password = "[SECRET]"',
    "seen from 2001:db8:85a3::8a2e:370:7334.": "seen from [IP].",
}
NON_PII_TEXTS = [
    "Order 7391 2046 5582 1937 has shipped",
    "version 300.1.2.3 of the General Public License",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "Green Apples grow near Paul Street",
    "invoice 202-555-0199",
    "at 12:30:45 call Face::add or a::b::c",
    'password = "${DB_PASSWORD}"',
    "The secret: patience.",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    detectors = REFERENCE_DETECTORS.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def high_confidence_spans(row: dict) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["pii_spans"]
        if span["certain"]
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Fit a model on the sample corpus, which contains none of the test texts."""
    return PiiModel.fit(read_table(spark, sample_dir, "documents"))


def test_high_confidence_spans_match_reference_regexes(spark, model):
    rng = random.Random(5)
    fragments = "a é @ @b.c . . - + +1 ( ) 0 7 25 256 007 1.2 .3.4 4539 4539148803436467 5550143 \N{TRAIN}".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(1, 60)))
        for _ in range(1500)
    ]
    result_df = model.find(make_dataframe(spark, enumerate(texts)))
    assert [high_confidence_spans(row) for row in result_df.toArrow().to_pylist()] == [
        reference_spans(text) for text in texts
    ]
    assert {
        kind for text in texts for kind, *_ in reference_spans(text)
    } == REFERENCE_DETECTORS.keys()
    assert not uses_python_udf(result_df)


def test_masks_pii_and_leaves_other_text_unchanged(spark, model):
    masked_df = mask_spans(
        model.find(
            make_dataframe(spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS, None]))
        )
    )
    assert [row.text for row in masked_df.collect()] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
        None,
    ]


def test_labelers_vote_independently(spark):
    expected = {
        "Green Apples": {},
        "Dr Orla Finch": {"cue": 1},
        "Susan Pellow": {"gazetteer": 1},
        "Dear Paul Street": {"gazetteer": -1, "cue": 1},
        "Jane Doe": {"filler": -1, "gazetteer": 1},
        "ssn 666-09-9999": {"form": -1, "cue": 1},
        "order 219-09-9999/x": {"form": 1, "cue": -1, "boundary": -1},
    }
    rows = (
        make_dataframe(spark, enumerate(expected))
        .select("text", _find_candidates()["votes"])
        .collect()
    )
    assert {
        text: {name: vote for name, vote in zip(LABELERS, votes) if vote}
        for text, [votes] in rows
    } == expected


def test_reliabilities_and_posteriors_match_bayes_rule_reference():
    rng, priors = random.Random(9), [0.9, 0.8, 0.7]
    rows = [
        [rng.choice([label, label, label, -label, 0]) for _ in priors]
        for label in rng.choices([-1, 1], k=300)
    ]

    def reference_posterior(votes: list[int], reliabilities: list[float]) -> float:
        nonzero_votes = [(vote, p) for vote, p in zip(votes, reliabilities) if vote]
        p_pos, p_neg = (
            math.prod(p if vote == label else 1 - p for vote, p in nonzero_votes)
            for label in (1, -1)
        )
        return p_pos / (p_pos + p_neg) if nonzero_votes else 0.05

    def update_reliability(labeler: int, reliabilities: list[float]) -> float:
        overlaps = [
            votes for votes in rows if votes[labeler] and sum(map(abs, votes)) > 1
        ]
        expected_correct = sum(
            reference_posterior(
                [vote * votes[labeler] for vote in votes], reliabilities
            )
            for votes in overlaps
        )
        return (expected_correct + 20 * priors[labeler]) / (len(overlaps) + 20)

    expected = priors
    for _ in range(100):
        expected = [update_reliability(labeler, expected) for labeler in range(3)]
    patterns, counts = np.unique(rows, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts, np.array(priors))
    assert estimated == pytest.approx(expected)
    assert compute_posteriors(patterns, estimated) == pytest.approx(
        [reference_posterior(votes, expected) for votes in patterns]
    )


def test_many_candidates_without_votes_do_not_bias_other_pii_kinds(spark):
    docs = make_dataframe(
        spark,
        enumerate(
            ["Green Apples. " * 200 + "Susan Pellow"] * 100 + ["4539 1488 0343 6468"]
        ),
    )
    rows = PiiModel.fit(docs).find(docs).collect()
    assert [[span.kind for span in row.pii_spans] for row in rows] == [
        ["name"]
    ] * 100 + [[]]


def test_edge_case_rows_and_long_texts_do_not_overflow_stack_or_hang(spark, model):
    long_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
        "+1" + "(" * 200_000,
        "é a@b.c" * 20_000,
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, [*edge_case_documents(), *enumerate(long_texts)]),
        "pii_spans",
    )
    spans_per_doc = [
        high_confidence_spans(row)
        for row in collect_checking_columns(mask_spans(model.find(docs)))
    ]
    assert [len(spans) for spans in spans_per_doc] == [0] * len(
        edge_case_documents()
    ) + [0, 0, 1, 0, 20_000]
    assert spans_per_doc[-1][-1] == (
        "email",
        len(long_texts[-1]) - 5,
        len(long_texts[-1]),
    )


def test_long_name_ipv6_and_secret_candidates_do_not_overflow_stack(spark, model):
    long_texts = [
        "Susan " * 100_000,
        "Green " * 100_000,
        "1:" * 100_000,
        "token=" + "x7" * 100_000,
    ]
    rows = (
        model.find(make_dataframe(spark, enumerate(long_texts)))
        .select("pii_spans.kind")
        .collect()
    )
    assert [row.kind for row in rows] == [["name"], [], [], ["secret"]]


def test_model_fitted_on_empty_corpus_reports_only_high_confidence_spans(spark):
    empty_model = PiiModel.fit(make_dataframe(spark, []))
    assert empty_model.find(make_dataframe(spark, [])).count() == 0
    assert [
        span.kind
        for span in empty_model.find(
            make_dataframe(spark, [(1, "Dr Orla Finch a@b.c")])
        )
        .first()
        .pii_spans
    ] == ["email"]


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.55])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        labels
        * np.where(rng.random((20_000, 4)) < reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes[votes.any(axis=1)], axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts, np.full(4, 0.75))
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    weights = fit_logistic(patterns, compute_posteriors(patterns, estimated), counts)
    assert weights == pytest.approx(np.log(estimated / (1 - estimated)), abs=0.01)
