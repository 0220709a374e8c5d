"""Substring deduplication: remove lines, paragraphs and passages that occur earlier in the corpus.

1. Split texts into units and hash their normalised words. Keep the first unit with each digest and remove
   the rest.
2. The word windows (``stretches``) matched within a duplicate passage leave a margin at both ends. Extend each run
   of duplicate windows outwards for as long as its adjacent words match those around the first occurrence.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.repeats import (
    apply_removals,
    find_duplicate_spans,
    find_duplicate_hash_rows,
)
from metrolag.llm.rows import (
    SPANS_SCHEMA,
    document_key,
    deduplicate_by_key,
    text_or_empty,
)
from metrolag.llm.text_units import (
    WORD_HASH_BYTES,
    UnitConfig,
    WordReader,
    extract_units,
)
from metrolag.llm.words import make_text_udf
from metrolag.operators.joins import lookup_join
from metrolag.workspace import Scratch, materialize


def _run_boundaries(duplicates: DataFrame) -> DataFrame:
    """Return both boundaries of each run of duplicate windows: the ``offset`` and its counterpart in the ``source``."""
    runs = duplicates.selectExpr(
        "document", "filter(cuts, cut -> cut.first IS NOT NULL) AS stretches"
    )

    def select_boundaries(condition: str, edge: str, forwards: bool) -> Column:
        boundary_fields = f"cut.{edge} AS offset, {forwards} AS forwards"
        source_fields = (
            f"cut.first.document AS source, cut.first.{edge} AS source_offset"
        )
        return F.expr(
            f"transform(filter(stretches, (cut, at) -> {condition}), cut -> struct({boundary_fields}, {source_fields}))"
        )

    is_run_start = "coalesce(get(stretches, at - 1).end < cut.start, true)"
    is_run_end = "coalesce(get(stretches, at + 1).start > cut.end, true)"
    # Do not extend a duplicate backwards if it touches its own first occurrence, which must be preserved.
    touches_first = "document = cut.first.document AND cut.start <= cut.first.end"
    boundaries = F.concat(
        select_boundaries(f"{is_run_start} AND NOT ({touches_first})", "start", False),
        select_boundaries(is_run_end, "end", True),
    )
    return runs.select("document", F.inline(boundaries))


def _as_tuples(lists: pa.Array) -> list[list[tuple]]:
    """Convert each list of structs to tuples. Reading column-wise is far cheaper than building a dict per struct."""
    entries = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in lists.flatten().flatten()
        )
    )
    return [
        list(islice(entries, length))
        for length in pc.list_value_length(lists).to_pylist()
    ]


def _fetch_source_margins(
    boundaries: DataFrame, keyed_docs: DataFrame, margin_words: int
) -> DataFrame:
    """Return the run boundaries of each ``document`` with the ``hashes`` of the adjacent words in their sources.

    Each source position is read once, regardless of how many documents duplicate it.
    """

    def hash_margin(reader: WordReader, position: tuple[int, bool]) -> bytes:
        return b"".join(
            word_hash for word_hash, _ in islice(reader.beside(*position), margin_words)
        )

    def read_margins(texts: pa.Array, positions: pa.Array) -> dict:
        by_text = zip(map(WordReader, texts.to_pylist()), _as_tuples(positions))
        return {
            "found": [
                [
                    (*position, hash_margin(reader, position))
                    for position in doc_positions
                ]
                for reader, doc_positions in by_text
            ]
        }

    source_positions = boundaries.groupBy("source").agg(
        F.collect_set(F.struct("source_offset", "forwards")).alias("places")
    )
    sources = deduplicate_by_key(keyed_docs.toDF("source", "text"), "source").join(
        source_positions.hint("merge"), "source"
    )
    schema = (
        "found array<struct<source_offset: int, forwards: boolean, hashes: binary>>"
    )
    source_margins = sources.select(
        "source",
        F.inline(make_text_udf(read_margins, schema)("text", "places")["found"]),
    )
    joined = lookup_join(
        boundaries, source_margins, ["source", "source_offset", "forwards"]
    )
    return joined.groupBy("document").agg(
        F.collect_list(F.struct("offset", "forwards", "hashes")).alias("margins")
    )


def _matching_spans(
    reader: WordReader, margins: list[tuple[int, bool, bytes]]
) -> Iterator[tuple[int, int]]:
    """Yield the span of each margin whose words match the source."""
    for offset, forwards, hashes in margins:
        extended_offset = offset
        for index, (word_hash, outer_offset) in enumerate(
            reader.beside(offset, forwards)
        ):
            if not hashes.startswith(word_hash, index * WORD_HASH_BYTES):
                break
            extended_offset = outer_offset
        if extended_offset != offset:
            yield min(offset, extended_offset), max(offset, extended_offset)


def _merged(cuts: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    spans = []
    for start, end in sorted(cuts):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array, margins: pa.Array) -> dict:
    result = {"text": [], "removed_spans": []}
    for text, doc_cuts, doc_margins in zip(
        texts.to_pylist(), _as_tuples(cuts), _as_tuples(margins)
    ):
        spans = _merged([*doc_cuts, *_matching_spans(WordReader(text), doc_margins)])
        retained_spans = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]
        )
        result["text"].append(
            "".join(text[start:end] for start, end in retained_spans) if spans else None
        )
        result["removed_spans"].append(spans)
    return result


def _remove_spans(cuts: Column, margins: Column) -> Column:
    # Only send a text to the Python worker if it has spans to remove.
    affected_text = F.when(F.size(cuts) > 0, F.col("text")).otherwise("")
    result = make_text_udf(
        _remove_spans_batch, f"text string, removed_spans {SPANS_SCHEMA}"
    )(affected_text, cuts, margins)
    return F.struct(
        F.coalesce(result["text"], "text").alias("text"),
        result["removed_spans"].alias("removed_spans"),
    )


def remove_repeated_text(
    docs: DataFrame, config: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Keep only the first occurrence of each unit in ``text``, and add ``removed_spans`` with original offsets.

    Matching ignores case, whitespace and punctuation around words. Occurrences are ordered by ascending ``rank``
    (such as a source priority or a date, nulls last), then document id, then start offset. A duplicate passage
    is removed from the first to the last word that matches its first occurrence.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with the same rank, id and
    text count as one document and are not deduplicated against each other. Null ids sort last, and different texts
    with the same id are ordered by hash. All rows and other columns are preserved regardless of text length,
    an existing ``removed_spans`` column is overwritten, and empty input returns no rows.
    """
    doc_key = document_key()
    if rank is not None:
        doc_key = F.struct(
            rank.isNull().alias("unranked"), rank.alias("rank"), doc_key.alias("key")
        )
    keyed_docs = docs.select(doc_key.alias("document"), text_or_empty().alias("text"))
    with Scratch() as scratch:
        candidates = scratch.store(
            find_duplicate_hash_rows(
                scratch.store(extract_units(keyed_docs, config)), "digest"
            )
        )
        duplicates = scratch.store(
            find_duplicate_spans(
                candidates, F.expr("if(is_stretch, first, NULL) AS first")
            )
        )
        margins = _fetch_source_margins(
            scratch.store(_run_boundaries(duplicates)), keyed_docs, config.margin_words
        )
        spans = duplicates.selectExpr(
            "document", "transform(cuts, cut -> struct(cut.start, cut.end)) AS cuts"
        )
        removals = materialize(spans.join(margins, "document", "left"))
    return apply_removals(docs, doc_key, removals, _remove_spans)
