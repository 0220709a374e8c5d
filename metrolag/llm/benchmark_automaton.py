"""A single Aho-Corasick automaton that matches the word n-grams of all benchmark items, where n is ``window``.

A character-level automaton over all n-grams would need about fifty states per benchmark word; this one needs fewer
than one. Its symbols are whole words, each hashed to a byte, and its patterns are *seeds*: half-window sequences,
sampled densely enough that every n-gram contains one. Candidate n-grams around a matched seed are then verified
using 64-bit word hashes. An item shorter than the window is used whole as its only seed and n-gram.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metrolag.llm.words import (
    TokenizedTexts,
    normalize_texts,
    chunk_slices,
    coverage_mask,
    mix64,
    concat_ranges,
    string_hashes,
)


def _word_hashes(words: TokenizedTexts) -> np.ndarray:
    return string_hashes(words.vocabulary)[words.codes]


def _encode_as_chars(hashes: np.ndarray) -> str:
    return hashes.astype(np.uint8).tobytes().decode("latin-1")


def _digests(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    digests = lengths.astype(np.uint64)
    for offset in range(lengths.max(initial=0)):
        digests = np.where(
            offset < lengths,
            mix64(digests) + hashes.take(starts + offset, mode="clip"),
            digests,
        )
    return digests


def _seed_length(window: int) -> int:
    return (window + 1) // 2


@dataclass(frozen=True)
class BenchmarkAutomaton:
    """Index of ``seeds`` and sorted n-gram ``digests``. ``items`` maps each digest to an ``item_ids`` index or -1."""

    window: int
    seeds: pa.Array
    digests: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, window: int) -> "BenchmarkAutomaton":
        """Build the index from item ids and texts. Ids may be null, but texts must not be."""
        item_ids = ids.drop_null().unique().sort()
        seed_len = _seed_length(window)
        item_indices = pc.index_in(ids, item_ids).fill_null(-1).to_numpy()
        seeds, digests, items = [], [], []
        for chunk in chunk_slices(texts):
            words = TokenizedTexts(normalize_texts(texts[chunk]))
            hashes = _word_hashes(words)
            word_counts = words.counts[words.owners]
            starts = np.flatnonzero((words.remaining >= window) | words.opens_text)
            digests.append(
                _digests(hashes, starts, np.minimum(word_counts[starts], window))
            )
            items.append(item_indices[chunk][words.owners[starts]])

            lengths, encoded = np.where(
                word_counts < window, word_counts, seed_len
            ), _encode_as_chars(hashes)
            is_seed_start = (
                (word_counts - words.remaining) % (window - seed_len + 1) == 0
            ) & (words.remaining >= lengths)
            seeds.append(
                pa.array(
                    [
                        encoded[i : i + lengths[i]]
                        for i in np.flatnonzero(is_seed_start)
                    ],
                    pa.string(),
                )
            )
        digests = np.concatenate(digests)
        order = np.argsort(digests)
        return cls(
            window,
            pa.concat_arrays(seeds).unique(),
            digests[order],
            np.concatenate(items)[order],
            item_ids,
        )

    @cached_property
    def _states(self) -> ahocorasick.Automaton:
        """Build the automaton lazily in each worker, since the seeds are much smaller to broadcast than the states."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for chunk in chunk_slices(self.seeds):
            for seed in self.seeds[chunk].to_pylist():
                automaton.add_word(seed)
        automaton.make_automaton()
        return automaton

    def occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, word count and digest of every matching n-gram, sorted by start index."""
        hashes = _word_hashes(words)
        seed_len = _seed_length(self.window)
        seed_matches = (
            self._states.iter(_encode_as_chars(hashes)) if len(self.seeds) else ()
        )
        last_indices, lengths = (
            np.fromiter(chain.from_iterable(seed_matches), np.int64).reshape(-1, 2).T
        )
        starts = last_indices + 1 - lengths
        seed_starts = starts[lengths == seed_len]
        candidates = np.flatnonzero(
            coverage_mask(
                np.maximum(seed_starts + seed_len - self.window, 0),
                seed_starts + 1,
                len(hashes),
            )
        )
        starts = np.append(starts, candidates)
        lengths = np.append(lengths, np.full(len(candidates), self.window))

        digests = _digests(hashes, starts, lengths)
        left, right = self._entries(digests)
        verified = np.flatnonzero((left < right) & (lengths <= words.remaining[starts]))
        verified = verified[np.argsort(starts[verified])]
        return starts[verified], lengths[verified], digests[verified]

    def owners(self, digests: np.ndarray) -> list[str]:
        """Return the sorted ids of the items that match any of the given n-gram digests."""
        left, right = self._entries(np.unique(digests))
        item_indices = np.unique(self.items[concat_ranges(left, right - left)])
        return self.item_ids.take(item_indices[item_indices >= 0]).to_pylist()

    def _entries(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.digests, digests, "left"), np.searchsorted(
            self.digests, digests, "right"
        )
