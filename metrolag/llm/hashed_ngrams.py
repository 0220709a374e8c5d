"""Hashed n-gram features shared by both quality filters.

Each word has two representations: its normalized spelling and its word shape, which encodes case, digits,
punctuation and whether it repeats earlier text. Spellings capture topic and language. Shapes separate
prose from navigation menus, all-caps text and keyword stuffing, and generalize to unseen words.
"""

import string

import numpy as np

from metrolag.llm.words import TokenizedTexts, flatten_utf8, mix64, string_hashes

NUM_BUCKETS = 1 << 18

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_REPEAT_LOOKBACK_WORDS = 3


def _encode_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Pack each vocabulary word's character classes, and those of its first and last character, into an integer."""
    byte_to_class = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flatten_utf8(words.vocabulary)
    classes = byte_to_class[data]
    class_masks = np.bitwise_or.reduceat(1 << classes, offsets[:-1])
    return class_masks << 16 | classes[offsets[:-1]] << 8 | classes[offsets[1:] - 1]


def ngram_buckets(words: TokenizedTexts) -> np.ndarray:
    """Return hash buckets as a (4, n_words) array: spelling unigrams and bigrams, then shape unigrams and bigrams."""
    word_hashes = string_hashes(words.plain_vocabulary)[words.codes]
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & ~words.opens_text
    repeats_ngram = words.repeated(
        words.ngrams(word_hashes, _REPEAT_LOOKBACK_WORDS), first_too=False
    )
    shape_hashes = mix64(
        _encode_word_shapes(words)[words.codes] << 2
        | np.where(repeats_previous, 2, repeats_ngram)
    )
    ngram_hashes = np.stack(
        [
            word_hashes,
            words.ngrams(word_hashes, 2),
            shape_hashes,
            words.ngrams(shape_hashes, 2),
        ]
    )
    return ngram_hashes.view(np.int64) & (NUM_BUCKETS - 1)
