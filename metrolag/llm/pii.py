"""PII detection and masking using weak supervision. Text is processed with built-in Spark functions only.

Regex patterns generate candidate spans. Labeling functions vote on each, based on format, gazetteers and context.
Expectation-maximization estimates each function's reliability from their agreement. The resulting posteriors are
soft labels for a span classifier, which also uses context features that no labeling function looks at.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.llm.arrays import let, prefix_scan
from metrolag.llm.label_model import (
    estimate_reliabilities,
    fit_logistic,
    compute_posteriors,
)
from metrolag.llm.pii_kinds import (
    NON_PII_CUES,
    PII_KIND_NAMES,
    PII_KINDS,
    PiiKind,
    any_word_pattern,
)
from metrolag.llm.rows import text_or_empty
from metrolag.sources import folders

# Prior reliability of each labeling function.
LABELERS = {
    "form": 0.9,
    "filler": 0.85,
    "gazetteer": 0.75,
    "cue": 0.85,
    "boundary": 0.75,
}
CONTEXT_FEATURES = ("assigned", "quoted", "starts_line", "grouped")

# Number of context characters on each side of a candidate.
_CONTEXT_CHARS = 32

# Sample weight of each synthetic single-vote example when training the classifier.
_PSEUDO_COUNT = 2

_DUMMY_VALUE_PATTERN = (
    r"(?i)([0-9a-z])(?:[ .-]?\1){7}|12345678|123-45-6789|(?:john|jane) doe"
)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _labeler_votes(
    kind: PiiKind, match: Column, before: Column, after: Column
) -> Column:
    always_false = F.lit(False)
    votes = {
        "form": F.coalesce(kind.check(match).cast("int") * 2 - 1, F.lit(0)),
        "filler": _vote(always_false, match.rlike(_DUMMY_VALUE_PATTERN)),
        "gazetteer": _vote(match.rlike(kind.listed), match.rlike(kind.excluded)),
        "cue": _vote(
            before.rlike(f"(?iu){any_word_pattern(kind.cues.split())}"),
            before.rlike(rf"(?i){any_word_pattern(NON_PII_CUES)}\W*\z"),
        ),
        "boundary": _vote(
            always_false, before.rlike(r"[\p{L}0-9/]\z") | after.rlike(r"^[\p{L}0-9/]")
        ),
    }
    return F.array(*(votes[name] for name in LABELERS))


def _context_features(match: Column, before: Column, after: Column) -> Column:
    features = {
        "assigned": before.rlike(r"""[:=] *["']?\z"""),
        "quoted": before.rlike(r"""["'<]\z""") & after.rlike("""^["'>]"""),
        "starts_line": before.rlike(r"(?:^|\n)\z"),
        "grouped": match.rlike("[0-9][ -][0-9]"),
    }
    return F.array(*(features[name].cast("int") for name in CONTEXT_FEATURES))


def _find_kind_candidates(kind: PiiKind, text: Column) -> Column:
    """Return the candidate spans for one PII kind. Offsets are cumulative lengths of the matches and their gaps."""

    def to_candidate_struct(match: Column, end: Column, context: Column) -> Column:
        return F.struct(
            F.lit(PII_KIND_NAMES.index(kind.name)).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            (kind.check(match) if kind.certain else F.lit(False)).alias("certain"),
            _labeler_votes(kind, match, context[0], context[1]).alias("votes"),
            _context_features(match, context[0], context[1]).alias("traits"),
        )

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def candidate_at(end: Column, idx: Column) -> Column:
            context = F.array(
                F.right(F.get(gaps, idx), F.lit(_CONTEXT_CHARS)),
                F.left(F.get(gaps, idx + 1), F.lit(_CONTEXT_CHARS)),
            )
            return let(
                context, lambda ctx: to_candidate_struct(F.get(matches, idx), end, ctx)
            )

        lengths = F.transform(
            matches, lambda match, idx: F.length(F.get(gaps, idx)) + F.length(match)
        )
        return F.transform(
            prefix_scan(lengths, lambda acc, length: acc + length), candidate_at
        )

    def candidates_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, kind.pattern),
                lambda gaps: build_candidates(matches, gaps),
            ),
        )

    return F.coalesce(
        let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), candidates_or_null),
        F.array(),
    )


def _find_candidates() -> Column:
    """Return the candidate spans of all PII kinds in a row's text. Each ``hint`` prefilter is evaluated once."""
    text, by_hint = text_or_empty(), {}
    for kind in PII_KINDS:
        by_hint.setdefault(kind.hint, []).append(_find_kind_candidates(kind, text))
    return F.concat(
        *(
            F.when(text.rlike(hint), F.concat(*cols)).otherwise(F.array())
            for hint, cols in by_hint.items()
        )
    )


def _sort_spans(spans: Column) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    return F.sort_array(keyed)["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum. Spans must be sorted."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans nested in another span, unless they are marked ``certain``. Spans must be sorted by position."""
    return let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans,
            lambda span, idx: span["certain"] | (span["end"] > F.get(max_ends, idx)),
        ),
    )


def _single_vote_examples() -> np.ndarray:
    """Build a synthetic (count, kind, votes, context features) row for each kind and each single-labeler vote.

    These augment the training data, so a vote that never occurs in the corpus still counts at inference time.
    """
    one_hot = np.eye(
        len(LABELERS), len(LABELERS) + len(CONTEXT_FEATURES), dtype=np.int64
    )
    return np.array(
        [
            [_PSEUDO_COUNT, kind, *row]
            for kind in range(len(PII_KIND_NAMES))
            for row in (*one_hot, *-one_hot)
        ]
    )


@dataclass(frozen=True)
class PiiModel:
    """The estimated reliability of each labeling function, and the classifier's weights.

    There is one weight per kind, vote and context feature, plus a final one for when all labeling functions abstain.
    Without it, the many capitalized words that are not names would inflate the weight of every vote.
    """

    reliabilities: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Fit the model on all candidate spans. No labels are needed. With no candidates, all weights are 0."""
        combinations = (
            docs.select(F.inline(_find_candidates()))
            .groupBy("kind", "votes", "traits")
            .count()
            .collect()
        )
        rows = sorted(
            [count, kind, *votes, *context_features]
            for kind, votes, context_features, count in combinations
        )
        examples = np.array(rows, np.int64).reshape(
            -1, 2 + len(LABELERS) + len(CONTEXT_FEATURES)
        )
        if rows:
            examples = np.vstack([examples, _single_vote_examples()])
        counts = examples[:, 0]
        kinds = examples[:, 1]
        base_features = examples[:, 2:]
        votes = base_features[:, : len(LABELERS)]
        reliabilities = estimate_reliabilities(
            votes, counts, np.array(list(LABELERS.values()))
        )
        features = np.hstack(
            [
                np.eye(len(PII_KIND_NAMES))[kinds],
                base_features,
                ~votes.any(axis=1, keepdims=True),
            ]
        )
        weights = fit_logistic(
            features, compute_posteriors(votes, reliabilities), counts
        )
        return cls(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the reliabilities and weights to a new directory. They contain no document text."""
        folders.write_metadata(spark, f"{path}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiModel":
        return cls(**folders.read_metadata(spark, f"{path}/weights.json"))

    def find(self, docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
        """Add ``pii_spans``, ordered by kind and start: ``kind``, ``start``, ``end``, ``certain``, ``probability``.

        Well-formed email addresses, IP addresses, card numbers and international phone numbers are marked
        ``certain`` and always reported. Other candidates are reported if they score at least ``min_probability``
        and are not nested in another span. Null and empty texts have no spans. Each row is scored independently on
        its full text. All rows and other columns are preserved, and an existing ``pii_spans`` column is
        overwritten. Empty input returns no rows.
        """

        def with_kind_name(span: Column) -> Column:
            return span.withField(
                "kind", F.get(F.lit(list(PII_KIND_NAMES)), span["kind"])
            )

        scored = F.transform(
            _find_candidates(), lambda candidate: self._scored(candidate)
        )
        accepted = F.filter(
            scored,
            lambda span: span["certain"] | (span["probability"] >= min_probability),
        )
        spans = F.sort_array(let(_sort_spans(accepted), _drop_nested_spans))
        return docs.withColumn("pii_spans", F.transform(spans, with_kind_name))

    def _scored(self, candidate: Column) -> Column:
        kind_weights = F.lit(self.weights[: len(PII_KIND_NAMES)])
        feature_weights = F.lit(self.weights[len(PII_KIND_NAMES) :])
        all_abstained = F.forall(candidate["votes"], lambda vote: vote == 0).cast("int")
        features = F.concat(
            candidate["votes"], candidate["traits"], F.array(all_abstained)
        )
        terms = F.zip_with(
            features, feature_weights, lambda value, weight: value * weight
        )
        logit = F.aggregate(
            terms, F.get(kind_weights, candidate["kind"]), lambda acc, term: acc + term
        )
        span_fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return F.struct(*span_fields, (1 / (1 + F.exp(-logit))).alias("probability"))


def mask_spans(docs: DataFrame) -> DataFrame:
    """Replace each of the ``pii_spans`` in ``text`` with its kind in brackets. Texts with no spans are unchanged."""

    def build_masked_text(chars: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def mask_span(span: Column, idx: Column) -> Column:
            return F.concat(
                slice_text(F.get(max_ends, idx), span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    def mask_text(spans: Column) -> Column:
        return let(
            F.split("text", ""),
            lambda chars: let(
                _running_max_end(spans),
                lambda max_ends: build_masked_text(chars, spans, max_ends),
            ),
        )

    masked_text = let(_sort_spans(F.col("pii_spans")), mask_text)
    return docs.withColumn(
        "text", F.when(F.size("pii_spans") > 0, masked_text).otherwise(F.col("text"))
    )
