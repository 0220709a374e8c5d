"""Align the tokens that two tokenizers, A and B, produce for the same text.

Both tokenizers encode each text in full. Wherever an A token and a B token end at the same byte offset, a *group*
ends, and the two tokens form a *link*. An *anchor* is a shared boundary where the next token on both sides starts
with a space. Anchors split a text into roughly word-sized *windows*, whose groups depend only on their two token
id sequences. Since words repeat, each distinct window in a batch is aligned once and the result is reused.

In any link, one token is a suffix of the other. The number of distinct links is therefore bounded to a few per
vocabulary entry, regardless of corpus size.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.rows import text_or_empty, with_struct_fields
from metrolag.llm.vocabularies import Vocabulary, load_vocabulary
from metrolag.llm.words import chunk_slices, flatten_utf8, make_text_udf

# A link is one integer: A's token id in the high bits and B's in the low bits. Each text's links are packed into a
# single binary value, so Spark can read, write and transfer them to Python without per-element overhead.
_ID_BITS = 32
_LINK_DTYPE = np.dtype("<i8")

_ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def _join_pieces(pieces: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), pieces), separator
    )


class _Runs(NamedTuple):
    """A ragged array of tokens or links per text or window: flat ``ids``, with the run offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_links(cls, packed: pa.Array) -> "_Runs":
        data, offsets = flatten_utf8(packed)
        return cls(data.view(_LINK_DTYPE), offsets // _LINK_DTYPE.itemsize)

    def as_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.ids.itemsize),
            pa.py_buffer(self.ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def take(self, indices: np.ndarray) -> "_Runs":
        selected = pa.LargeListArray.from_arrays(self.bounds, self.ids).take(indices)
        return _Runs(selected.values.to_numpy(), selected.offsets.to_numpy())


class _TokenizerInfo:
    """A tokenizer and the per-token metadata needed for alignment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._widths = (
            pc.binary_length(vocabulary.spellings).to_numpy().astype(np.int32)
        )
        self.is_spaced = pc.starts_with(vocabulary.spellings, " ").to_numpy(
            zero_copy_only=False
        )
        self.numerals = pa.array(np.arange(len(self._widths))).cast(pa.string())

    def encode(self, texts: list[str]) -> tuple[_Runs, np.ndarray]:
        """Return the token ids and a mask of the non-empty texts that round-trip, with a leading space added."""
        encoded = [self._vocabulary.encode(text) for text in texts]
        runs = _Runs(
            np.concatenate(encoded).astype(np.int32),
            _lengths_to_offsets(np.array([len(ids) for ids in encoded])),
        )
        data, offsets = flatten_utf8(self._vocabulary.spellings.take(runs.ids))
        decoded = (
            part.tobytes() for part in np.split(data, offsets[runs.bounds[1:-1]])
        )
        return runs, np.array(
            [
                text != "" and actual == f" {text}".encode()
                for text, actual in zip(texts, decoded)
            ]
        )

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token, followed by the end offset of the last."""
        return _lengths_to_offsets(self._widths[ids])


def _shared_offset_masks(
    a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the shared offsets for each array. Both must be ascending and end at the same offset."""
    counts = np.zeros(a_offsets[-1] + 1, np.int8)
    counts[a_offsets] = 1
    counts[b_offsets] += 1
    return counts[a_offsets] == 2, counts[b_offsets] == 2


class Aligner:
    """Aligns batches of texts within a Spark task."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self._sides = _TokenizerInfo(a), _TokenizerInfo(b)

    def _windows(self, encoded: list[_Runs]) -> list[_Runs]:
        """Split both sides at their anchors. Every text starts with a space, so it always starts a new window."""
        word_starts = [
            np.flatnonzero(np.append(side.is_spaced[runs.ids], True))
            for side, runs in zip(self._sides, encoded)
        ]
        anchor_masks = _shared_offset_masks(
            *(
                side.offsets(runs.ids)[idx]
                for side, runs, idx in zip(self._sides, encoded, word_starts)
            )
        )
        return [
            _Runs(runs.ids, idx[is_anchor])
            for runs, idx, is_anchor in zip(encoded, word_starts, anchor_masks)
        ]

    def _align_windows(self, windows: list[_Runs]) -> tuple[pa.Array, pa.Array]:
        """Return the serialized groups and the links of each window."""
        shared_masks = _shared_offset_masks(
            *(side.offsets(runs.ids) for side, runs in zip(self._sides, windows))
        )
        group_offsets = [np.flatnonzero(mask) for mask in shared_masks]
        id_strings = (
            _join_pieces(side.numerals.take(runs.ids), idx, ",")
            for side, runs, idx in zip(self._sides, windows, group_offsets)
        )
        last_a, last_b = (
            runs.ids[idx[1:] - 1].astype(np.int64)
            for runs, idx in zip(windows, group_offsets)
        )
        window_offsets = np.cumsum(shared_masks[0])[windows[0].bounds] - 1
        groups = _join_pieces(
            pc.binary_join_element_wise(*id_strings, "|"), window_offsets, ";"
        )
        return groups, pa.LargeListArray.from_arrays(
            window_offsets, last_a << _ID_BITS | last_b
        )

    def align(self, texts: list[str]) -> dict[str, pa.Array | np.ndarray]:
        encoded, round_trips = zip(*(side.encode(texts) for side in self._sides))
        token_counts = [
            np.diff(runs.bounds) * (round_trips[0] & round_trips[1]) for runs in encoded
        ]
        valid_runs = [runs.take(np.flatnonzero(token_counts[0])) for runs in encoded]
        windows = self._windows(valid_runs)

        # Both id sequences decode to the same bytes, so their concatenation is an unambiguous key.
        keys = pc.binary_join_element_wise(
            *(runs.as_bytes() for runs in windows), pa.scalar(b"", pa.large_binary())
        )
        encoded_keys = keys.dictionary_encode()
        unique_indices = np.zeros(len(encoded_keys.dictionary), np.int64)
        unique_indices[encoded_keys.indices.to_numpy()] = np.arange(len(keys))
        unique_alignments = self._align_windows(
            [runs.take(unique_indices) for runs in windows]
        )
        groups, links = (
            values.take(encoded_keys.indices) for values in unique_alignments
        )

        text_offsets = np.searchsorted(
            windows[0].bounds, _lengths_to_offsets(token_counts[0])
        )
        text_links = _Runs(
            links.values.to_numpy().astype(_LINK_DTYPE),
            links.offsets.to_numpy()[text_offsets],
        )
        return {
            "n_a": token_counts[0],
            "n_b": token_counts[1],
            "n_groups": np.diff(text_links.bounds),
            "groups": _join_pieces(groups, text_offsets, ";"),
            "links": text_links.as_bytes().cast(pa.binary()),
        }


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align each row, returning ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, ``groups`` and ``links``.

    Each path is a local byte-level BPE JSON file or SentencePiece model. ``groups`` serializes the token ids in
    order, e.g. ``a1,a2|b1;a3|b2,b3``, and ``parse_group_ids`` parses it into arrays. ``links`` packs one link per
    group, for ``link_counts`` and ``with_link_support``. Special token strings are treated as ordinary text.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers gets zero counts and
    empty ``groups`` and ``links``. Rows are aligned independently on their full text, so duplicates get identical
    results and ``doc_id`` may be null. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_files = docs.sparkSession.sparkContext.broadcast(
        [Path(path).read_bytes() for path in (a_path, b_path)]
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*map(load_vocabulary, broadcast_files.value))
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            yield pa.record_batch(
                {"doc_id": rows["doc_id"]} | aligner.align(rows["text"].to_pylist())
            )

    texts = docs.select("doc_id", text_or_empty().alias("text")).toDF("doc_id", "text")
    return texts.mapInArrow(
        align_partition, f"doc_id {dict(texts.dtypes)['doc_id']}, {_ALIGNMENT_SCHEMA}"
    )


def parse_group_ids(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _count_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = pa.table(
        {"link": pa.array([], pa.int64()), "count": pa.array([], pa.int64())}
    )
    for packed in (
        batch[0][chunk] for batch in batches for chunk in chunk_slices(batch[0])
    ):
        chunk_counts = pa.table(
            pc.value_counts(_Runs.of_links(packed).ids).flatten(), totals.column_names
        )
        merged = (
            pa.concat_tables([totals, chunk_counts])
            .group_by("link", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = merged.select(["link", "count_sum"]).rename_columns(
            totals.column_names
        )
    yield from totals.to_batches()


def link_counts(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary mapping table: each ``link`` in the corpus with its token ids and ``count``.

    ``is_best`` flags the most frequent link for each ``b_id``, including all ties.
    """
    partial_counts = aligned.select("links").mapInArrow(
        _count_partition_links, "link bigint, count bigint"
    )
    totals = partial_counts.groupBy("link").agg(F.sum("count").alias("count"))
    with_ids = totals.selectExpr(
        "*", f"int(link >> {_ID_BITS}) AS a_id", f"int(link % {1 << _ID_BITS}) AS b_id"
    )
    return with_ids.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def with_link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum``: ``is_best`` and ``count`` from ``link_counts``, summed over a row's ``links``.

    Links missing from ``counts`` contribute 0 to both, so the counts may come from another corpus.
    """
    counts_table = counts.select("link", "is_best", "count").toArrow()
    # A lookup miss returns -1, which indexes the zero sentinel appended to each column.
    columns = {
        name: np.append(counts_table[name].to_numpy().astype(np.int64), 0)
        for name in counts_table.column_names
    }
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(
        (pd.Index(columns.pop("link")[:-1]), list(columns.values()))
    )

    def compute_support(packed: pa.Array) -> dict:
        (index, metrics), links = broadcast_lookup.value, _Runs.of_links(packed)
        positions = index.get_indexer(links.ids)
        n_best, count_sum = (
            np.diff(_lengths_to_offsets(metric[positions])[links.bounds])
            for metric in metrics
        )
        return {"n_best": n_best, "count_sum": count_sum}

    return with_struct_fields(
        aligned,
        make_text_udf(compute_support, "n_best bigint, count_sum bigint")(
            F.col("links")
        ),
    )
