"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Both the corpus and the benchmark are tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII
characters. One automaton covers all items, so each text is scanned once and is never shuffled or written to storage.
"""

import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.benchmark_automaton import BenchmarkAutomaton
from metrolag.llm.rows import (
    SPANS_SCHEMA,
    temp_column_names,
    text_or_empty,
    with_struct_fields,
)
from metrolag.llm.words import (
    TokenizedTexts,
    normalize_texts,
    coverage_mask,
    make_text_udf,
)
from metrolag.settings import Setting
from metrolag.workspace import AppendOnlyTable, Scratch, materialize

WINDOW_WORDS = 10

# Approximate byte limit on benchmark text per automaton, which needs about ten times that in memory. Larger
# benchmarks are sharded. The corpus is then scanned once per shard, and only the matches are kept between passes.
MAX_AUTOMATON_BYTES = Setting("spark.metrolag.llm.maxAutomatonBytes", 64_000_000)

_MATCH_FIELD_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "hit_spans": SPANS_SCHEMA,
}
_MATCH_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _MATCH_FIELD_TYPES.items()
)

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def _hits_to_spans(text: str, hit_mask: np.ndarray, prior_spans: list[dict]) -> dict:
    """Merge the matched words with ``prior_spans`` and return the hit count and character spans in the original text."""
    starts, ends = np.array([word.span() for word in _WORD_PATTERN.finditer(text)]).T
    for span in prior_spans:
        hit_mask[slice(*np.searchsorted(starts, [span["start"], span["end"]]))] = True
    runs = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(-1, 2)
    return {
        "n_hit": hit_mask.sum(),
        "hit_spans": [
            {"start": starts[start], "end": ends[stop - 1]} for start, stop in runs
        ],
    }


def _scan_texts(
    automaton: BenchmarkAutomaton, texts: pa.Array, prior_matches: pa.Array
) -> dict:
    """Scan the texts with the automaton and merge the results with matches from previous benchmark shards."""
    words = TokenizedTexts(normalize_texts(texts))
    starts, lengths, digests = automaton.occurrences(words)
    hit_mask = coverage_mask(starts, starts + lengths, len(words.codes))
    offsets = np.append(0, np.cumsum(words.counts))
    results = [
        {"n_words": count, "n_hit": 0, "item_ids": [], "hit_spans": []}
        for count in words.counts.tolist()
    ]
    for row in np.union1d(
        words.owners[starts], np.flatnonzero(prior_matches.is_valid())
    ):
        word_range = offsets[row : row + 2]
        prior = prior_matches[row].as_py() or results[row]
        item_ids = {
            *prior["item_ids"],
            *automaton.owners(digests[slice(*np.searchsorted(starts, word_range))]),
        }
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        results[row] |= _hits_to_spans(
            text, hit_mask[slice(*word_range)], prior["hit_spans"]
        ) | {"item_ids": sorted(item_ids)}
    return {name: [row[name] for row in results] for name in _MATCH_FIELD_TYPES}


def _broadcast_automaton(items: DataFrame, window: int) -> Broadcast:
    ids, texts = (column.combine_chunks() for column in items.toArrow())
    return items.sparkSession.sparkContext.broadcast(
        BenchmarkAutomaton.of(ids, texts, window)
    )


def _find_matches(
    automaton_bc: Broadcast, prior_matches: Column | None = None
) -> Column:
    scan_udf = make_text_udf(
        lambda texts, prior: _scan_texts(automaton_bc.value, texts, prior),
        _MATCH_SCHEMA,
    )
    return scan_udf(
        text_or_empty(),
        F.lit(None).cast("boolean") if prior_matches is None else prior_matches,
    )


def _text_key() -> Column:
    return F.struct(
        F.xxhash64(text_or_empty()).alias("hash"),
        F.hash(text_or_empty()).alias("check"),
    )


def _find_matches_by_text(
    docs: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Return the hash key of each matching text, with its ``item_ids`` and ``hit_spans`` merged across shards."""
    with Scratch() as scratch:
        hits = AppendOnlyTable(scratch)
        for shard in shards:
            automaton_bc = _broadcast_automaton(shard, window)
            hits.add(
                docs.select(
                    _text_key().alias("key"),
                    F.inline(F.array(_find_matches(automaton_bc))),
                ).filter("n_hit > 0")
            )
            automaton_bc.destroy()
        merged = (
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("item_ids", "hit_spans")
        )
        return materialize(
            hits.rows().groupBy("key").agg(F.struct(*merged).alias("findings"))
        )


def _with_matches(
    docs: DataFrame,
    match_col: str,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
) -> DataFrame:
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    items = texts.filter("text IS NOT NULL").distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / MAX_AUTOMATON_BYTES.get(docs.sparkSession))
    *prior_shards, last_shard = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == i)
        for i in range(num_shards)
    )
    if not prior_shards:
        return docs.withColumn(
            match_col, _find_matches(_broadcast_automaton(last_shard, window))
        )
    [join_key] = temp_column_names(docs.withColumn(match_col, F.lit(0)), 1)
    joined = docs.withColumn(join_key, _text_key()).join(
        _find_matches_by_text(docs, prior_shards, window).toDF(join_key, match_col),
        join_key,
        "left",
    )
    return joined.withColumn(
        match_col,
        _find_matches(_broadcast_automaton(last_shard, window), F.col(match_col)),
    ).drop(join_key)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Find the words in each text that are covered by a benchmark n-gram of ``window`` words.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an answer. A field
    shorter than the window is treated as a single n-gram. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted strings)
    and ``hit_spans`` (offsets into the original text).

    Null texts and texts without words never match, on either side. Duplicate items count once. An item with a null id
    still matches but is omitted from ``item_ids``, and an empty benchmark matches nothing. Each row is evaluated
    on its full text alone. All rows and other columns are preserved, the new columns overwrite any with the same
    names, and empty input returns an empty DataFrame.
    """
    [match_col] = temp_column_names(docs, 1)
    return with_struct_fields(
        _with_matches(docs, match_col, benchmark, fields, window), F.col(match_col)
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    [match_col] = temp_column_names(docs, 1)
    return (
        _with_matches(docs, match_col, benchmark, fields, window)
        .filter(F.col(match_col)["n_hit"] == 0)
        .drop(match_col)
    )
