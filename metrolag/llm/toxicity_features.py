"""Dense features for the toxicity classifier, and the lexicon that most of them are based on."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.llm.words import (
    TokenizedTexts,
    chunk_slices,
    string_hashes,
    make_text_udf,
)

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur
    tu toi te ton ta tes vous votre vos
    du dich dir dein deine ihr euch
    tú ti tus usted ustedes vosotros
""".split()

# A word is obfuscated if it has a digit or symbol between letters, or the same letter three times in a row.
_OBFUSCATION_PATTERN = "[a-z][0-9@$!*._]+[a-z]|" + "|".join(
    letter * 3 for letter in string.ascii_lowercase
)

# Maps leetspeak characters to letters and removes separators inserted into a word.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")

# Inflected forms share a prefix, so a stem can be learned from fewer examples than each individual form.
_STEM_CHARACTERS = 6

# Minimum term strength for each tier. A term seen only in toxic texts reaches these at 2, 5 and 19 texts.
_STRENGTH_THRESHOLDS = (0.49, 0.7, 0.9)
_SMOOTHING = 2

# Terms are hashed into at most this many buckets, regardless of vocabulary size. Each term sets a few bits in its
# bucket's 64-bit Bloom filter, which screens out other words that hash to the same bucket.
NUM_BUCKETS = 1 << 22
_NUM_BLOOM_HASHES = 4

# Stored terms are for display and are truncated to this length.
_SHOWN_CHARACTERS = 24


def _mask_to_numpy(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _normalize_terms(words: TokenizedTexts) -> tuple[list[pa.Array], np.ndarray]:
    """Return the deobfuscated form and stem of each distinct word, and a mask of the obfuscated words."""
    normalized = words.plain_vocabulary
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    word_forms = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, normalized.type)
    ).cast(pa.string())
    # Words never contain spaces, so a trailing space distinguishes a stem from a word.
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(word_forms, 0, _STEM_CHARACTERS), "", " "
    )
    return [word_forms, stems], _mask_to_numpy(is_obfuscated)


def _hash_terms(terms: pa.Array) -> dict[str, np.ndarray]:
    hashes = string_hashes(terms).view(np.int64)
    bloom_bits = [1 << (hashes >> 32 + 6 * i & 63) for i in range(_NUM_BLOOM_HASHES)]
    return {"bucket": hashes % NUM_BUCKETS, "marks": np.bitwise_or.reduce(bloom_bits)}


def _lookup_term_counts(terms: pa.Array, bucket_table: pa.Table) -> list[np.ndarray]:
    """Return the toxic and total document frequency of each term, or 0 for terms not in the lexicon."""
    if not len(bucket_table):
        return [np.zeros(len(terms), np.int64)] * 2
    hashed = _hash_terms(terms)
    positions = np.searchsorted(bucket_table["bucket"].to_numpy(), hashed["bucket"])
    bucket, bloom_bits, toxic_counts, doc_counts = (
        column.to_numpy().take(positions, mode="clip") for column in bucket_table
    )
    is_known = (bucket == hashed["bucket"]) & (hashed["marks"] & ~bloom_bits == 0)
    return [toxic_counts * is_known, doc_counts * is_known]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each term, per chunk."""
    for examples in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        words, labels = TokenizedTexts(examples["text"]), examples["label"].to_numpy()
        for terms in (
            variant.dictionary_encode() for variant in _normalize_terms(words)[0]
        ):
            pairs = pd.unique(
                terms.indices.to_numpy().astype(np.int64)[words.codes] * len(labels)
                + words.owners
            )
            term_idx, doc_idx = np.divmod(pairs, len(labels))
            counts = {
                "texts": np.bincount(term_idx),
                "toxic": np.bincount(term_idx, labels[doc_idx]).astype(np.int64),
            }
            yield pa.record_batch({"term": terms.dictionary} | counts)


def _term_strength(
    toxic_counts: np.ndarray | Column, doc_counts: np.ndarray | Column, base_rate: float
) -> np.ndarray | Column:
    """Return a term's smoothed toxic rate, rescaled so that 0 is the base rate and 1 is always toxic."""
    return (
        (toxic_counts - base_rate * doc_counts)
        / (doc_counts + _SMOOTHING)
        / ((1 - base_rate) or 1)
    )


def _target_proximity(words: TokenizedTexts, is_target: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest target in the same text, or 0 if there is none."""
    positions = np.flatnonzero(is_target)
    if not len(positions):
        return np.zeros(len(is_target))
    targets_seen = np.cumsum(is_target)
    neighbors = positions[
        np.clip([targets_seen - 1, targets_seen], 0, len(positions) - 1)
    ]
    distances = np.maximum(np.abs(neighbors - np.arange(len(is_target))), 1)
    return ((words.owners[neighbors] == words.owners) / distances).max(axis=0)


def _extract_features(
    texts: pa.Array, train_labels: pa.Array, bucket_table: pa.Table, base_rate: float
) -> dict:
    words = TokenizedTexts(texts)
    variants, is_obfuscated = _normalize_terms(words)
    in_training = _mask_to_numpy(train_labels.is_valid())[words.owners]
    word_labels = train_labels.fill_null(0).to_numpy()[words.owners]

    features = []
    max_strength = np.zeros(len(words.codes))
    for terms in variants:
        toxic_counts, doc_counts = (
            counts[words.codes] for counts in _lookup_term_counts(terms, bucket_table)
        )
        strength = np.where(
            doc_counts > 0,
            _term_strength(
                toxic_counts - word_labels, doc_counts - in_training, base_rate
            ),
            0,
        )
        features += [
            words.mean(strength >= threshold) for threshold in _STRENGTH_THRESHOLDS
        ]
        max_strength = np.maximum(max_strength, strength)

    is_second_person = _mask_to_numpy(
        pc.is_in(variants[0], pa.array(SECOND_PERSON_WORDS))
    )[words.codes]
    features += [
        words.total(max_strength >= _STRENGTH_THRESHOLDS[-1]),
        words.mean(is_second_person),
        words.mean(
            _target_proximity(words, is_second_person)
            * (max_strength >= _STRENGTH_THRESHOLDS[0])
        ),
        words.mean(_mask_to_numpy(pc.utf8_is_upper(words.vocabulary))[words.codes]),
        words.mean(words.occurrences("!?")),
        words.mean(words.occurrences(string.punctuation)),
        words.mean(is_obfuscated[words.codes]),
        np.log1p(words.counts),
    ]
    return {"features": list(np.stack(features, axis=1))}


@dataclass(frozen=True)
class Lexicon:
    """Words and stems associated with toxic examples, sorted by descending strength.

    Each row is a hash ``bucket`` with a Bloom filter (``marks``) of its terms. These share the ``texts`` and
    ``toxic`` counts of the bucket's strongest ``term``, which bounds the lexicon's size without dropping terms.
    """

    counts: pa.Table
    base_rate: float

    @classmethod
    def learn(cls, examples: DataFrame) -> "Lexicon":
        """Count terms across all examples and keep those strong enough to contribute to a feature."""
        base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
        partial_counts = examples.select("text", "label").mapInArrow(
            _count_terms, "term string, texts bigint, toxic bigint"
        )
        terms = partial_counts.groupBy("term").agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        )
        # Also keep terms that only reach a threshold when one non-toxic example is left out.
        max_strength = _term_strength(
            F.col("toxic"), F.greatest("toxic", F.col("texts") - 1), base_rate
        )
        display_term = F.substring("term", 1, _SHOWN_CHARACTERS).alias("term")
        hashed_terms = terms.where(max_strength >= _STRENGTH_THRESHOLDS[0]).select(
            make_text_udf(_hash_terms, "bucket bigint, marks bigint")(
                F.col("term")
            ).alias("slot"),
            F.struct(
                max_strength.alias("strength"), display_term, "texts", "toxic"
            ).alias("entry"),
        )
        buckets = hashed_terms.groupBy("slot.bucket").agg(
            F.bit_or("slot.marks").alias("marks"), F.max("entry").alias("top")
        )
        counts = buckets.select("bucket", "marks", "top.*").toArrow()
        return cls(
            counts.sort_by([("strength", "descending"), ("term", "ascending")]),
            base_rate,
        )

    def features(
        self, spark: SparkSession, text: Column, train_label: Column | None = None
    ) -> Column:
        """Return a text's features as an array of doubles.

        The features are the densities of lexicon words and stems per strength tier, the count of top-tier terms,
        the densities of second-person pronouns and of terms near them, the rates of uppercase words, exclamation
        and question marks, all punctuation and obfuscated words, and the log word count.

        For an example that the lexicon was trained on, pass its ``train_label``. Its contribution is then subtracted
        from the counts (leave-one-out), so its features resemble those of an unseen text.
        """
        bucket_table = (
            self.counts.select(["bucket", "marks", "toxic", "texts"])
            .sort_by("bucket")
            .combine_chunks()
        )
        broadcast_table = spark.sparkContext.broadcast(bucket_table)
        base_rate = self.base_rate

        def featurize(texts: pa.Array, train_labels: pa.Array) -> dict:
            return _extract_features(
                texts, train_labels, broadcast_table.value, base_rate
            )

        label = F.lit(None) if train_label is None else train_label
        return make_text_udf(featurize, "features array<double>")(
            text, label.cast("double")
        )["features"]
