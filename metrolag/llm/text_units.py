"""Split texts into hashed units: lines or paragraphs, and fixed-length word windows ("stretches").

Lines alone would miss a passage that starts or ends mid-line. Window anchors are content-defined (winnowing),
so they fall at the same positions in every copy of a passage.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from metrolag.llm.words import (
    TokenizedTexts,
    chunk_slices,
    flatten_utf8,
    mix64,
    string_hashes,
)

# Number of line breaks that separate two units.
LINES, PARAGRAPHS = 1, 2

# Size of the hash used to compare individual words.
WORD_HASH_BYTES = 4

_ANCHOR_WORDS = 3
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting texts into units.

    ``breaks`` is ``LINES`` or ``PARAGRAPHS``. A unit with fewer than ``min_words`` words, such as a heading, only
    counts as a duplicate if its neighbours also match. Duplicates of at least ``passage_words`` words are detected
    at any position. Shorter ones, down to half that length, may also be detected.
    """

    breaks: int = LINES
    min_words: int = 5
    passage_words: int = 50

    @property
    def stretch_words(self) -> int:
        return (self.passage_words + 1) // 2

    @property
    def margin_words(self) -> int:
        """Maximum number of words in a passage before its first window or after its last."""
        return self.passage_words - self.stretch_words


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    totals = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=totals[1:])
    return totals


def _word_layout(texts: pa.Array, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
    """Return each word's start, end, end of trailing whitespace, and line break count since the previous word."""
    data, byte_bounds = flatten_utf8(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    can_start_word = np.append(True, is_space)
    can_start_word[byte_bounds] = True
    byte_starts = np.flatnonzero(can_start_word[:-1] & ~is_space)
    words_after_breaks = np.searchsorted(byte_starts, np.flatnonzero(data == ord("\n")))
    line_breaks = np.bincount(words_after_breaks, minlength=len(byte_starts) + 1)[:-1]

    # Multi-byte characters only occur in words, so word lengths suffice to convert byte offsets to code points.
    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
    extra_bytes = _prefix_sums(
        (pc.binary_length(words.vocabulary).to_numpy() - lengths)[words.codes]
    )
    starts = byte_starts - extra_bytes[:-1]
    text_bounds = byte_bounds - extra_bytes[_prefix_sums(words.counts)]
    space_ends = np.minimum(
        np.append(starts, text_bounds[-1])[1:], np.repeat(text_bounds[1:], words.counts)
    )
    text_starts = np.repeat(text_bounds[:-1], words.counts)
    starts -= text_starts
    return starts, starts + lengths[words.codes], space_ends - text_starts, line_breaks


def _block_bounds(
    words: TokenizedTexts, line_breaks: np.ndarray, config: UnitConfig
) -> np.ndarray:
    """Return the half-open word range of each line or paragraph, and of the context hashed to identify it."""
    bounds = np.append(
        np.flatnonzero(words.opens_text | (line_breaks >= config.breaks)),
        len(line_breaks),
    )
    starts, ends = bounds[:-1], bounds[1:]
    is_short = ends - starts < config.min_words
    context_starts = np.where(
        is_short & ~words.opens_text[starts], np.roll(starts, 1), starts
    )
    context_ends = np.where(
        is_short & (words.remaining[ends - 1] > 1), np.roll(ends, -1), ends
    )
    return np.stack([starts, ends, context_starts, context_ends])[
        :, context_ends - context_starts >= config.min_words
    ]


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, width: int, direction: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum of ``width`` values, looking forwards (direction 1) or backwards (-1)."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values, np.roll(values, -direction * step))
        current_width += step
    return values


def _select_anchors(
    words: TokenizedTexts, hashes: np.ndarray, passage_words: int, window_words: int
) -> np.ndarray:
    """Select window starts by winnowing: take the lowest-hash candidate in every span of ``passage_words`` words."""
    width = passage_words - window_words + 1
    anchor_hashes = words.ngrams(hashes, min(_ANCHOR_WORDS, window_words)) | np.uint64(
        1
    )
    min_hashes = _sliding_extreme(np.minimum, anchor_hashes, width, 1) * (
        words.remaining >= passage_words
    )
    return np.flatnonzero(
        anchor_hashes == _sliding_extreme(np.maximum, min_hashes, width, -1)
    )


def _hash_ranges(
    hashes: np.ndarray, origins: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Compute two hashes per word range, both sensitive to each word's position relative to the range's origin."""
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)
    terms = mix64(
        hashes[positions] + (positions - np.repeat(origins, lengths)).astype(np.uint64)
    )
    return [
        np.add.reduceat(values, offsets).view(np.int64)
        for values in (terms, mix64(terms))
    ]


def _extract_units_batch(
    doc_keys: pa.Array, texts: pa.Array, config: UnitConfig
) -> pa.RecordBatch:
    words = TokenizedTexts(texts)
    hashes = string_hashes(words.plain_vocabulary)[words.codes]
    starts, ends, space_ends, line_breaks = _word_layout(texts, words)
    block_starts, block_ends, context_starts, context_ends = _block_bounds(
        words, line_breaks, config
    )
    window_words = config.stretch_words
    anchors = _select_anchors(words, hashes, config.passage_words, window_words)
    unit_starts = np.append(block_starts, anchors)
    digest, checksum = _hash_ranges(
        hashes,
        unit_starts,
        np.append(context_starts, anchors),
        np.append(context_ends, anchors + window_words),
    )
    is_window = np.arange(len(unit_starts)) >= len(block_starts)
    return pa.record_batch(
        {
            "document": doc_keys.take(words.owners[unit_starts]),
            "is_stretch": is_window,
            # Mix in the unit type so that a window never matches a line with the same words.
            "digest": digest ^ is_window,
            "check": checksum.astype(np.int32),
            "start": starts[unit_starts].astype(np.int32),
            "end": np.append(
                space_ends[block_ends - 1], ends[anchors + window_words - 1]
            ).astype(np.int32),
        }
    )


def extract_units(keyed_docs: DataFrame, config: UnitConfig) -> DataFrame:
    """Split each (``document``, ``text``) row into one row per unit, with its two hashes and its offsets."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_keys, texts in (batch.columns for batch in batches):
            yield from (
                _extract_units_batch(doc_keys[chunk], texts[chunk], config)
                for chunk in chunk_slices(texts)
            )

    key_type = keyed_docs.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, is_stretch boolean, digest bigint, check int, start int, end int"
    return keyed_docs.mapInArrow(extract_partition, schema)


class WordReader:
    """Lazily reads the words of a text forwards or backwards from a given offset."""

    def __init__(self, text: str) -> None:
        self._text = text

    @cached_property
    def _mirrored(self) -> str:
        return self._text[::-1]

    def beside(self, offset: int, forwards: bool) -> Iterator[tuple[bytes, int]]:
        """Yield the normalised hash and outer offset of each word after or before ``offset``, nearest first."""
        if forwards:
            return (
                (_normalized_word_hash(match[0]), match.end())
                for match in _WORD_PATTERN.finditer(self._text, offset)
            )
        length = len(self._text)
        matches = _WORD_PATTERN.finditer(self._mirrored, length - offset)
        return (
            (_normalized_word_hash(match[0][::-1]), length - match.end())
            for match in matches
        )


def _normalized_word_hash(word: str) -> bytes:
    return xxhash.xxh32_digest(
        (word.lower().strip(string.punctuation) or word).encode()
    )
