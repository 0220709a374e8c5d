"""Word shingle sets, their min-max hash signatures, and exact Jaccard similarity checks.

Min-max hashing (Ji et al., "Min-max hash for Jaccard similarity", 2013) keeps both the minimum and the maximum
under each permutation. Each matches between two sets with probability equal to their Jaccard similarity, so half
as many permutations give a signature of the same length, without bias and with slightly lower variance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from metrolag.llm.words import TokenizedTexts, mix64, string_hashes, make_text_udf


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near duplicates if their ASCII-lowercased shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent`` percent. A pair with similarity s collides in no band with probability about
    (1 - s ** band_rows) ** bands. With the defaults that is one in four million at the threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
            or self.bands % 2
        ):
            raise ValueError(
                f"Sizes must be positive, percent at most 100 and bands even: {self}"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A too-short text is one shingle if it has any words."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        is_shingle_start = (words.remaining >= self.shingle_words) | words.opens_text
        shingles = words.ngrams(
            string_hashes(words.vocabulary)[words.codes], self.shingle_words
        )[is_shingle_start]
        ends = np.cumsum(
            np.bincount(words.owners[is_shingle_start], minlength=len(texts))
        )
        return [
            _sorted_unique(hashes)
            for hashes in np.split(shingles.view(np.int64), ends[:-1])
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minima under all permutations, then its maxima. An empty set counts as {0}."""
        padded = [
            hashes if len(hashes) else np.zeros(1, np.int64) for hashes in shingle_sets
        ]
        values = np.concatenate(padded).astype(np.uint32)
        starts = np.cumsum([0, *map(len, padded[:-1])])
        coefficients = (
            mix64(np.arange(self.bands * self.band_rows))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        minima, maxima = [], []
        for factor, offset in coefficients:
            permuted = values * (factor | np.uint32(1)) + offset
            minima.append(np.minimum.reduceat(permuted, starts))
            maxima.append(np.maximum.reduceat(permuted, starts))
        return np.stack(minima + maxima, axis=1)

    def sketch(self, text: Column) -> Column:
        """Compute the shingle set's ``size``, 128-bit ``digest``, ``bitmap`` and LSH ``buckets`` (one per band)."""

        def sketch_batch(texts: pa.Array) -> dict:
            shingle_sets = self.sets(texts)
            buckets = mix64(np.arange(self.bands))
            for row in np.moveaxis(
                self.signatures(shingle_sets).reshape(
                    len(shingle_sets), self.bands, self.band_rows
                ),
                2,
                0,
            ):
                buckets = mix64(buckets + row)
            return {
                "size": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "bitmap": list(map(_build_bitmap, shingle_sets)),
                "buckets": list(buckets.view(np.int64)),
            }

        return make_text_udf(
            sketch_batch,
            "size bigint, digest binary, bitmap binary, buckets array<bigint>",
        )(text)

    def shingles(self, text: Column) -> Column:
        return make_text_udf(
            lambda texts: {"all": self.sets(texts)}, "all array<bigint>"
        )(text)["all"]

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two texts are near duplicates, using the exact Jaccard similarity of their shingle sets."""

        def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
            overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
            return overlap > 0 and 100 * overlap >= self.percent * (
                len(left_set) + len(right_set) - overlap
            )

        def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> dict:
            texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
            shingle_sets = self.sets(texts.dictionary)
            return {
                "close": [
                    meets_threshold(shingle_sets[a], shingle_sets[b])
                    for a, b in texts.indices.to_numpy().reshape(2, -1).T
                ]
            }

        return make_text_udf(compare_batch, "close boolean")(left, right)["close"]


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap with two to four bits per shingle, sized to a power of two. Each shingle flips one bit."""
    num_bits = max(64, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles & num_bits - 1, minlength=num_bits).astype(np.uint8) & 1
    ).tobytes()


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
