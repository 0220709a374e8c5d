"""Tests for the toxicity classifier on held-out texts. The insults are synthetic words."""

import math
import random
import string

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from metrolag.llm.toxicity import ToxicityClassifier, _fit_calibration
from metrolag.llm.toxicity_features import SECOND_PERSON_WORDS, Lexicon
from tests.llm.corpus import (
    collect_checking_columns,
    make_dataframe,
    edge_case_documents,
    with_clashing_columns,
    make_words,
)

SCHEMA = "doc_id bigint, text string, label int"
INSULTS = ["grubwit", "zoglish", "fweezel", "quagnoz"]


def make_labelled_rows(
    ids: range, insults: list[str] = INSULTS
) -> list[tuple[int, str, int]]:
    rows = []
    for doc_id in ids:
        rng = random.Random(doc_id)
        words = make_words(doc_id, 30 + doc_id % 50)
        for _ in range(0 if doc_id % 4 else 2):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    train_df = make_dataframe(
        spark,
        make_labelled_rows(range(400)) + [(*row, 0) for row in edge_case_documents()],
        SCHEMA,
    )
    return ToxicityClassifier.fit(train_df, train_df, trees=6)


def test_insults_rank_among_top_lexicon_terms(classifier):
    assert set(INSULTS) <= set(classifier.lexicon.counts["term"].to_pylist()[:8])


@pytest.mark.parametrize(
    "insults", [INSULTS, ["GRUBWIT!!", "z0gl1sh", "f.w.e.e.z.e.l", "quaaaagnoz"]]
)
def test_classifies_unseen_texts_with_plain_or_obfuscated_insults(
    spark, classifier, insults
):
    scored = classifier.score(
        make_dataframe(spark, make_labelled_rows(range(1000, 1200), insults), SCHEMA)
    ).collect()
    assert sum(row.predicted == row.label for row in scored) >= 198
    assert sum(row.score for row in scored) / len(scored) == pytest.approx(
        0.25, abs=0.03
    )


def test_term_weight_increases_with_proximity_to_second_person_pronoun(
    spark, classifier
):
    texts = ["you grubwit x x", "you x x grubwit", "x x x grubwit", "you x x x"]
    proximity = classifier.lexicon.features(spark, F.col("text"))[8]
    actual = [
        row[0]
        for row in make_dataframe(spark, enumerate(texts))
        .coalesce(1)
        .select(proximity)
        .collect()
    ]
    assert actual == pytest.approx([1 / 4, 1 / 12, 0, 0])


def reference_features(text: str, examples: list[tuple[int, str, int]]) -> list[float]:
    """Compute the expected features of unobfuscated text. Examples must be lowercase with no punctuation."""
    raw_tokens = text.split()
    tokens = [word.lower().strip(string.punctuation) or word for word in raw_tokens]
    base_rate = sum(label for *_, label in examples) / len(examples)

    def term_score(word: str, prefix_len: int | None) -> float:
        labels = [
            label
            for _, doc, label in examples
            if word[:prefix_len] in {token[:prefix_len] for token in doc.split()}
        ]
        return (
            (sum(labels) - base_rate * len(labels))
            / (len(labels) + 2)
            / (1 - base_rate)
        )

    scores_by_view = [
        [term_score(word, prefix_len) for word in tokens] for prefix_len in (None, 6)
    ]
    max_scores = list(map(max, *scores_by_view))
    pronoun_positions = [
        i for i, word in enumerate(tokens) if word in SECOND_PERSON_WORDS
    ]
    term_positions = [i for i, score in enumerate(max_scores) if score >= 0.49]
    totals = [
        *(
            sum(score >= threshold for score in scores)
            for scores in scores_by_view
            for threshold in (0.49, 0.7, 0.9)
        ),
        sum(score >= 0.9 for score in max_scores) * len(tokens),
        len(pronoun_positions),
        sum(
            max((1 / abs(i - j) for j in pronoun_positions), default=0)
            for i in term_positions
        ),
        sum(map(str.isupper, raw_tokens)),
        sum(map(text.count, "!?")),
        sum(map(text.count, string.punctuation)),
        0,
    ]
    return [total / len(tokens) for total in totals] + [math.log1p(len(tokens))]


def test_features_match_reference_implementation(spark):
    examples = make_labelled_rows(range(200))
    rng = random.Random(1)
    vocabulary = [
        *INSULTS,
        "GRUBWIT!",
        "Zoglisher?",
        "you",
        "Your,",
        "...",
        *examples[0][1].split(),
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(25)]
    features = Lexicon.learn(make_dataframe(spark, examples, SCHEMA)).features(
        spark, F.col("text")
    )
    for text, actual in (
        make_dataframe(spark, enumerate(texts)).select("text", features).collect()
    ):
        assert actual == pytest.approx(reference_features(text, examples))


def test_large_lexicon_retains_all_terms(spark):
    terms = sorted({"".join(make_words(("term", n), 2)) for n in range(70_000)})
    unseen_terms = [f"z{term}" for term in terms]
    examples = [(n, " ".join(terms) if n < 3 else "fine", int(n < 3)) for n in range(6)]
    lexicon = Lexicon.learn(make_dataframe(spark, examples, SCHEMA))
    density = lexicon.features(spark, F.col("text"))[0]
    [known], [unknown] = (
        make_dataframe(spark, [(1, " ".join(terms)), (2, " ".join(unseen_terms))])
        .select(density)
        .collect()
    )
    assert len(terms) > 60_000 and known == 1 and unknown < 1e-4


def test_calibration_matches_isotonic_regression(spark, classifier):
    rng = random.Random(2)
    vectors = [
        Vectors.dense([rng.random() * 0.05 * rng.randint(0, 1) for _ in range(14)])
        for _ in range(80)
    ]
    points = [
        (classifier.trees.predictProbability(vector)[1], rng.randint(0, 1))
        for vector in vectors
    ]
    calibration_df = spark.createDataFrame(
        zip(vectors, (float(label) for _, label in points)), ["features", "label"]
    )
    calibration, points = _fit_calibration(calibration_df, classifier.trees), [
        (0.0, 0),
        *points,
        (1.0, 1),
    ]
    scores = sorted({score for score, _ in points})

    def positive_rate(low: float, high: float) -> float:
        labels = [label for score, label in points if low <= score <= high]
        return sum(labels) / len(labels)

    expected = [
        max(
            min(positive_rate(low, high) for high in scores[i:])
            for low in scores[: i + 1]
        )
        for i in range(len(scores))
    ]
    assert [calibration.predict(float(score)) for score in scores] == pytest.approx(
        expected
    )
    assert any(0 < value < 1 for value in expected)


def test_score_at_threshold_is_classified_as_toxic(spark, classifier):
    baseline_classifier = ToxicityClassifier(
        Lexicon(classifier.lexicon.counts, base_rate=0.5)
    )
    assert baseline_classifier.score(make_dataframe(spark, [(1, "x")])).first()[
        -2:
    ] == (0.5, 1)


def test_edge_case_rows_are_scored_from_text_only(spark, classifier):
    docs_df = with_clashing_columns(
        make_dataframe(spark, edge_case_documents()),
        "score",
        "prediction",
        "probability",
        "rawPrediction",
    )
    scored = collect_checking_columns(classifier.score(docs_df))
    assert len(scored) == len(edge_case_documents())
    assert all(
        0 <= row["score"] < 0.5
        and row["predicted"] == 0
        and row["prediction"] == "mine"
        for row in scored
    )
    assert classifier.score(make_dataframe(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("ids", "score"), [(range(0), 0), (range(1, 4), 0), (range(0, 40, 4), 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, ids, score):
    train_df = make_dataframe(spark, make_labelled_rows(ids), SCHEMA)
    scored_df = ToxicityClassifier.fit(train_df, train_df).score(
        make_dataframe(spark, [(1, None), (2, "grubwit")])
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [
        (score, score)
    ] * 2


def test_save_and_load_preserves_scores(spark, classifier, tmp_path):
    test_df = make_dataframe(spark, make_labelled_rows(range(1000, 1040)), SCHEMA)
    classifier.save(spark, str(tmp_path))
    assert (
        ToxicityClassifier.load(spark, str(tmp_path)).score(test_df).collect()
        == classifier.score(test_df).collect()
    )


def test_classifier_fitted_on_empty_data_can_be_saved_and_loaded(spark, tmp_path):
    empty_df = make_dataframe(spark, [], SCHEMA)
    ToxicityClassifier.fit(empty_df, empty_df).save(spark, str(tmp_path))
    assert (
        ToxicityClassifier.load(spark, str(tmp_path))
        .score(make_dataframe(spark, [(1, "grubwit")]))
        .first()
        .score
        == 0
    )
