"""Licence notice detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of each template word. The words with the highest inverse document
frequency (IDF) in a template's first key phrase become its *anchors* and are indexed with their template offsets.
The second pass looks up the anchors in each text. Each posting implies a start position for its template, and
where all of a template's anchors agree on the start, the key phrases and remaining words are verified.

Every match must contain the first key phrase, so the index has no false negatives. Neither pass shuffles text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.llm.license_templates import TEMPLATES, LicenseTemplate
from metrolag.llm.rows import text_or_empty, with_struct_fields
from metrolag.llm.words import (
    TokenizedTexts,
    normalize_texts,
    chunk_slices,
    flatten_utf8,
    concat_ranges,
    make_text_udf,
)

NUM_ANCHORS = 3

_NOTICE_SCHEMA = "struct<word: bigint, template: int, label: string, score: double, start: int, end: int>"
_RESULT_SCHEMA = f"n_words bigint, licenses array<{_NOTICE_SCHEMA}>"


def _tokenize_with_vocabulary(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and each word's index in the template vocabulary, or -1 if absent."""
    words = TokenizedTexts(normalize_texts(texts))
    return (
        words,
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes],
    )


def _word_spans(text: pa.Array) -> np.ndarray:
    """Return the [start, end) code point offsets of each word, given an array holding a single text."""
    normalized_bytes, _ = flatten_utf8(normalize_texts(text))
    boundaries = np.flatnonzero(
        np.diff(normalized_bytes != ord(" "), prepend=False, append=False)
    )
    continuation_bytes = np.flatnonzero((normalized_bytes & 0xC0) == 0x80)
    return (boundaries - np.searchsorted(continuation_bytes, boundaries)).reshape(-1, 2)


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each word's smoothed IDF, which stays positive even if the word occurs in every document."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last entry holds the total document count.
        counts = np.zeros(vocab_size + 1, np.int64)
        for texts in (
            batch[0][chunk] for batch in batches for chunk in chunk_slices(batch[0])
        ):
            words, codes = _tokenize_with_vocabulary(texts, vocabulary)
            counts[:-1] += np.bincount(
                np.unique((words.owners * vocab_size + codes)[codes >= 0]) % vocab_size,
                minlength=vocab_size,
            )
            counts[-1] += len(texts)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "texts": counts})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_doc_frequencies, "word bigint, texts bigint"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.bincount(
        totals["word"].to_numpy(), totals["texts"].to_numpy(), vocab_size + 1
    )
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5))


@dataclass(frozen=True)
class _Wording:
    """A tokenized template: its word codes, their IDF ``weights``, and the word offsets of each key phrase."""

    label: str
    codes: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]

    @classmethod
    def of(
        cls, template: LicenseTemplate, vocabulary: pa.Array, weights: np.ndarray
    ) -> "_Wording":
        words, codes = _tokenize_with_vocabulary(pa.array(template.parts), vocabulary)
        phrases = [
            np.flatnonzero(words.owners == part_idx)
            for part_idx in range(1, len(template.parts), 2)
        ]
        if not all(map(len, phrases)):
            raise ValueError(f"Every key phrase needs a word: {template}")
        return cls(template.label, codes, weights[codes], phrases)

    @property
    def anchors(self) -> np.ndarray:
        return self.phrases[0][
            np.argsort(-self.weights[self.phrases[0]], kind="stable")[:NUM_ANCHORS]
        ]

    def verify(
        self, codes: np.ndarray, starts: np.ndarray, max_shift: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score and the first and last matched word positions for each candidate start.

        The score is the weighted fraction of words matched within ``max_shift``, or -1 if a key phrase is missing.
        """
        expected_positions = starts[:, None] + np.arange(len(self.codes))
        matched = codes[expected_positions] == self.codes
        # Unmatched words default to the start of the first key phrase, so they never widen the span.
        positions = np.where(
            matched, expected_positions, expected_positions[:, self.phrases[0][:1]]
        )
        has_phrase = np.stack(
            [matched[:, phrase].all(axis=1) for phrase in self.phrases]
        )
        for shift in sorted(range(-max_shift, max_shift + 1), key=abs):
            matched_at_shift = codes[expected_positions + shift] == self.codes
            np.add(
                expected_positions,
                shift,
                out=positions,
                where=matched_at_shift & ~matched,
            )
            matched |= matched_at_shift
            for phrase_idx, phrase in enumerate(self.phrases[1:], 1):
                has_phrase[phrase_idx] |= matched_at_shift[:, phrase].all(axis=1)
        scores = np.where(
            has_phrase.all(axis=0), 1 - ~matched @ self.weights / self.weights.sum(), -1
        )
        return scores, positions.min(axis=1), positions.max(axis=1)


@dataclass(frozen=True)
class LicenseIndex:
    """Tokenized templates and their anchor ``postings``: (word, template, offset) rows sorted by word.

    The index size depends only on the templates.
    """

    vocabulary: pa.Array
    wordings: list[_Wording]
    postings: np.ndarray

    @classmethod
    def build(
        cls, docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
    ) -> "LicenseIndex":
        """Build the index, weighting template words by their IDF in ``docs``. An empty corpus gives uniform weights."""
        vocabulary = TokenizedTexts(
            normalize_texts(
                pa.array([template.text for template in templates], pa.string())
            )
        ).vocabulary
        if not len(vocabulary):
            raise ValueError("There are no licence words to look for")
        weights = _compute_idf(docs, vocabulary)
        wordings = [
            _Wording.of(template, vocabulary, weights) for template in templates
        ]
        postings = [
            (wording.codes[offset], i, offset)
            for i, wording in enumerate(wordings)
            for offset in wording.anchors
        ]
        return cls(vocabulary, wordings, np.array(sorted(postings), np.int64))

    def scan(
        self, docs: DataFrame, min_score: float = 0.7, slack: int = 4
    ) -> DataFrame:
        """Add the columns ``n_words`` and ``licenses``, which lists all matched notices in order of appearance.

        Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Each notice has a
        ``template`` index, a ``label``, the 0-based ``word`` position of its first key phrase, and a ``score``.
        The score is the weighted fraction of template words found within ``slack`` words of their expected
        position. It must be at least ``min_score``, and the other key phrases must also match within ``slack``.
        ``start`` and ``end`` (exclusive) are the code point offsets spanning the matched words in the original text.
        Each word matches the occurrence nearest its expected position, with ties going to the earlier one. Notices
        may overlap, and those at the same word are ordered by template index.

        Null or empty text has no words and no notices. Each row is scanned in full, so duplicate rows get the same
        result. All rows and other columns are preserved, existing columns with the output names are overwritten,
        and empty input returns no rows.
        """
        scan_udf = make_text_udf(
            lambda texts: self._find(texts, max(min_score, 0), slack), _RESULT_SCHEMA
        )
        return with_struct_fields(docs, scan_udf(text_or_empty()))

    def _agreed_starts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (start positions, template ids) for the candidates where all of a template's anchors match."""
        anchor_codes, template_ids, offsets = self.postings.T
        hits = np.flatnonzero(np.isin(codes, anchor_codes))
        lo, hi = (
            np.searchsorted(anchor_codes, codes[hits], side)
            for side in ("left", "right")
        )
        posting_indices = concat_ranges(lo, hi - lo)
        starts = np.repeat(hits, hi - lo) - offsets[posting_indices]
        candidates, counts = np.unique(
            starts * len(self.wordings) + template_ids[posting_indices],
            return_counts=True,
        )
        has_all_anchors = (
            counts == np.bincount(template_ids)[candidates % len(self.wordings)]
        )
        return np.divmod(candidates[has_all_anchors], len(self.wordings))

    def _find(self, texts: pa.Array, min_score: float, slack: int) -> dict:
        words, codes = _tokenize_with_vocabulary(texts, self.vocabulary)
        # Pad between texts so that a template match cannot cross a document boundary.
        padding = max(len(wording.codes) for wording in self.wordings) + slack
        doc_offsets = np.cumsum(words.counts + padding) - words.counts
        padded_codes = np.full(len(codes) + padding * (len(texts) + 1), -1, np.int32)
        padded_codes[concat_ranges(doc_offsets, words.counts)] = codes

        starts, template_ids = self._agreed_starts(padded_codes)
        scores, (phrase_starts, first_positions, last_positions) = np.zeros(
            len(starts)
        ), np.tile(starts, (3, 1))
        for template_id in np.unique(template_ids):
            mask, wording = template_ids == template_id, self.wordings[template_id]
            scores[mask], first_positions[mask], last_positions[mask] = wording.verify(
                padded_codes, starts[mask], slack
            )
            phrase_starts[mask] += wording.phrases[0][0]

        doc_indices = np.searchsorted(doc_offsets, phrase_starts, "right") - 1
        notices = [[] for _ in texts]
        matches = zip(
            *(
                values[scores >= min_score]
                for values in (
                    doc_indices,
                    phrase_starts,
                    template_ids,
                    scores,
                    first_positions,
                    last_positions,
                )
            )
        )
        for doc_idx, doc_matches in groupby(sorted(matches), key=itemgetter(0)):
            spans = _word_spans(texts.slice(doc_idx, 1))
            doc_offset = doc_offsets[doc_idx]
            for _, phrase_start, template_id, score, first_pos, last_pos in doc_matches:
                span = spans[first_pos - doc_offset, 0], spans[last_pos - doc_offset, 1]
                notices[doc_idx].append(
                    (
                        phrase_start - doc_offset,
                        template_id,
                        self.wordings[template_id].label,
                        score,
                        *span,
                    )
                )
        return {"n_words": words.counts, "licenses": notices}
