"""Tokenize batches of texts into flat word arrays, for operators that process Arrow batches within Spark tasks."""

import string
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from metrolag.workspace import with_options

# Texts are processed in chunks of roughly this many bytes to bound memory usage per task.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Keeps digits, letters and non-ASCII bytes, lowercases A-Z, and maps every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide a batch of non-null texts into chunks of bounded size, never splitting a text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
        // CHUNK_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(offsets))


def small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Parquet reader and Arrow transfer batches to a few chunks each.

    Default-sized batches of full texts take tens of megabytes in the reader, the JVM buffers and the Python worker.
    """
    options = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
        "spark.sql.parquet.columnarReaderBatchSize": "256",
    }
    return with_options(spark, options)


def make_text_udf(
    kernel: Callable[..., dict], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl``. Its first argument must be non-null text.

    ``kernel`` receives one chunk of each argument and returns a dict of values keyed by field name.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        )
        field_arrays = (
            [pa.array(result[field.name], field.type) for field in arrow_fields]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
                for arrays in field_arrays
            ]
        )

    return F.arrow_udf(apply_in_chunks, schema)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def string_hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def flatten_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: the start of each string, then the end of the last."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace ASCII punctuation and control characters with spaces, preserving byte offsets."""
    data, offsets = flatten_utf8(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and flattened into one sequence of words.

    ``vocabulary`` holds the distinct words, and ``codes`` each word's index into it. ``owners`` holds the text
    index of each word, and ``counts`` the number of words per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        self.owners = np.repeat(
            np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
        )[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.owners))

    @cached_property
    def opens_text(self) -> np.ndarray:
        return np.diff(self.owners, prepend=-1) > 0

    @cached_property
    def plain_vocabulary(self) -> pa.Array:
        """The lowercased vocabulary with surrounding punctuation stripped. Punctuation-only words are unchanged."""
        trimmed = pc.ascii_trim(pc.utf8_lower(self.vocabulary), string.punctuation)
        return pc.if_else(pc.equal(trimmed, ""), self.vocabulary, trimmed)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts with no words."""
        return self.total(values) / np.maximum(self.counts, 1)

    def occurrences(self, ascii_characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each word."""
        char_mask = np.zeros(256, np.int32)
        char_mask[list(ascii_characters.encode())] = 1
        data, offsets = flatten_utf8(self.vocabulary)
        return np.add.reduceat(char_mask[data], offsets[:-1])[self.codes]

    def ngrams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = hashes
        for offset in range(1, n):
            ngram_hashes = mix64(ngram_hashes) + np.roll(hashes, -offset) * (
                self.remaining > offset
            )
        return mix64(ngram_hashes)

    def repeated(self, hashes: np.ndarray, first_too: bool) -> np.ndarray:
        """Flag per-word hashes that are duplicated within their text. ``first_too`` also flags first occurrences."""
        keys = pd.Series(hashes + self.owners.astype(np.uint64) * _GOLDEN)
        return keys.duplicated(keep=False if first_too else "first").to_numpy()
