"""Deleting runs of lines that occurred before, by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run counts by its characters, however many lines hold them. A *window* is the shortest run that counts and starts
with a given line, so a long line is a window by itself. Only built-in functions are used.

1. The least line hash of each window is selected as a fingerprint. Every repeat holds a window, and so shares one.
2. The positions of equal fingerprints are joined. All others, which are most of the corpus, take no further part.
3. Each match is extended both ways, to the shortest runs that start, and that end, with each line around it.
4. A run is deleted if an earlier match extends alike. Overlapping runs add up to the whole of a longer repeat.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.arrays import indexes, let
from metrolag.llm.repeats import (
    apply_removals,
    find_duplicate_spans,
    find_duplicate_hash_rows,
)
from metrolag.llm.rows import document_key
from metrolag.workspace import Scratch, materialize

_WHITESPACE = " \t\r\x0b\x0c"


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _hash_lines() -> Column:
    """The ``number``, two hashes and ``length`` of each line that is not blank, without the blanks around it."""

    def described(line: Column, at: Column) -> Column:
        hashes = F.xxhash64(line).alias("hash"), F.hash(line).alias("check")
        return F.struct(at.alias("number"), *hashes, F.length(line).alias("length"))

    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return F.filter(F.transform(trimmed, described), lambda line: line["length"] > 0)


def _min_run_length(ahead: Column, min_lines: int, min_chars: int) -> Column:
    """How many of the lines ``ahead`` make a run that counts. More than there are if they do not suffice.

    Every line has a character, so there is no need to look further than ``min_chars`` lines.
    """

    def take(so_far: Column, line: Column) -> Column:
        chars = so_far["chars"] + line["length"]
        return F.struct(
            chars.alias("chars"),
            (so_far["needed"] + (chars < min_chars).cast("int")).alias("needed"),
        )

    start = F.struct(F.lit(0).alias("chars"), F.lit(1).alias("needed"))
    return F.greatest(F.aggregate(ahead, start, take)["needed"], F.lit(min_lines))


def _shortest_runs(lines: Column, min_lines: int, min_chars: int) -> Column:
    """From each line on, the shortest run that has ``min_lines`` lines and ``min_chars`` characters, if any."""

    def run_from(line: Column, at: Column) -> Column:
        needed = _min_run_length(
            F.slice(lines, at + 1, min_chars), min_lines, min_chars
        )
        return let(
            F.when(line["length"] >= min_chars, min_lines).otherwise(needed),
            lambda size: F.when(
                at + size <= F.size(lines), F.slice(lines, at + 1, size)
            ),
        )

    return F.filter(F.transform(lines, run_from), lambda run: run.isNotNull())


def _winnow_lines(lines: Column, min_lines: int, min_chars: int) -> Column:
    """The ``digest`` and the place, ``at``, of each line that is the minimum of a window.

    Long lines come before short ones, which recur more often by chance. Of equal lines the first is taken.
    """

    def ranked(line: Column, at: Column) -> Column:
        length = line["length"].alias("length")
        return F.struct(
            (line["length"] < min_chars).alias("is_short"),
            line["hash"],
            at.alias("at"),
            length,
        )

    windows = let(
        F.transform(lines, ranked),
        lambda bound: _shortest_runs(bound, min_lines, min_chars),
    )
    minima = F.array_distinct(
        F.transform(windows, lambda window: F.array_min(window)["at"])
    )
    return F.transform(
        minima,
        lambda at: F.struct(F.get(lines, at)["hash"].alias("digest"), at.alias("at")),
    )


def _context_windows(
    lines: Column, matches: Column, min_lines: int, min_chars: int
) -> Column:
    """The stretches of lines that reach from the matched places over one window to either side."""

    def around(at: Column) -> Column:
        reach = F.least(at, F.lit(min_chars))
        before = _min_run_length(
            F.reverse(F.slice(lines, at - reach + 1, reach)), min_lines, min_chars
        )
        after = _min_run_length(F.slice(lines, at + 2, min_chars), min_lines, min_chars)
        return F.sequence(
            F.greatest(at - before, F.lit(0)), F.least(at + after, F.size(lines) - 1)
        )

    def stretches(places: Column) -> Column:
        firsts = F.filter(
            places, lambda place, at: ~F.equal_null(F.get(places, at - 1), place - 1)
        )
        lasts = F.filter(
            places, lambda place, at: ~F.equal_null(F.get(places, at + 1), place + 1)
        )
        return F.zip_with(
            firsts,
            lasts,
            lambda first, last: F.slice(lines, first + 1, last - first + 1),
        )

    return let(
        F.sort_array(F.array_distinct(F.flatten(F.transform(matches, around)))),
        stretches,
    )


def _boundary_runs(lines: Column, min_lines: int, min_chars: int) -> Column:
    """The hashes and the place of the shortest runs that start, and that end, with each line."""

    def described(run: Column) -> Column:
        return F.struct(
            F.xxhash64(run["hash"]).alias("digest"),
            F.hash(run["check"]).alias("check"),
            run[0]["number"].alias("start"),
            (F.element_at(run, -1)["number"] + 1).alias("end"),
        )

    # Reaching back to the line before takes in the blank lines between the two.
    backwards = let(
        F.reverse(lines),
        lambda turned: _shortest_runs(turned, max(min_lines, 2), min_chars),
    )
    runs = F.concat(
        _shortest_runs(lines, min_lines, min_chars),
        F.transform(backwards, lambda run: F.reverse(run)),
    )
    return F.transform(runs, described)


def _remove_lines(cuts: Column) -> Column:
    def result(lines: Column, removed: Column) -> Column:
        kept = F.transform(
            F.array_except(indexes(F.size(lines)), removed), lambda at: F.get(lines, at)
        )
        text = F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(
            F.col("text")
        )
        return F.struct(
            text.alias("text"),
            F.size(lines).alias("n_lines"),
            removed.alias("removed_lines"),
        )

    numbers = F.array_distinct(
        F.flatten(
            F.transform(cuts, lambda cut: F.sequence(cut["start"], cut["end"] - 1))
        )
    )
    return let(
        _split_lines(),
        lambda lines: let(numbers, lambda removed: result(lines, removed)),
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """Delete from ``text`` every run of lines that occurred earlier and has at least ``min_chars`` characters.

    Earlier means in a document with a smaller id, or higher up in the same one. Lines are compared without
    the blanks around them. Blank lines are skipped, and go with a run that encloses them. A single line is a run
    too, unless ``min_lines`` asks for more. Adds the original ``n_lines`` and the numbers, from 0, of the
    ``removed_lines``.

    Null and empty texts have no lines and stay as they are. A text that only repeats others becomes empty.
    Rows with the same id and text are one document, which does not repeat itself. Null ids come last, and
    different texts with one id go by their hash. All rows and other columns stay, whatever a text's length, the
    new columns replace any of their names, and an empty table gives no rows.
    """
    lines = F.col("lines")
    limits = (min_lines, min_chars)
    with Scratch() as scratch:
        hashed = scratch.store(
            docs.select(document_key().alias("document"), _hash_lines().alias("lines"))
        )
        fingerprints = scratch.store(
            hashed.select("document", F.inline(_winnow_lines(lines, *limits)))
        )
        matches = (
            find_duplicate_hash_rows(fingerprints, "digest")
            .groupBy("document")
            .agg(F.collect_set("at").alias("matches"))
        )
        stretch = F.explode(_context_windows(lines, F.col("matches"), *limits)).alias(
            "stretch"
        )
        stretches = hashed.join(matches.hint("merge"), "document").select(
            "document", stretch
        )
        runs = scratch.store(
            stretches.select(
                "document", F.inline(_boundary_runs(F.col("stretch"), *limits))
            )
        )
        cuts = materialize(find_duplicate_spans(runs))
    return apply_removals(docs, document_key(), cuts, _remove_lines)


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """The key of each ``document`` that has lost lines, and the ``text`` that it has in ``originals``.

    An original counts only if it has the document's id and all its lines, and no other text has that id there.
    Rows without an id or without lines have none.
    """
    outline = (
        "doc_id",
        document_key().alias("key"),
        F.transform(_split_lines(), lambda line: F.hash(line)).alias("lines"),
    )
    whole = F.struct(F.col("key").alias("original"), F.col("lines").alias("all_lines"))
    by_id = (
        originals.select(*outline)
        .groupBy("doc_id")
        .agg(F.min(whole).alias("whole"), F.max("key").alias("last"))
    )
    unique = by_id.filter("whole.original = last").select("doc_id", "whole.*")
    is_cut = "key != original AND size(lines) > 0 AND size(array_except(lines, all_lines)) = 0"
    cut = (
        docs.select(*outline)
        .distinct()
        .join(unique.hint("merge"), "doc_id")
        .filter(is_cut)
    )
    wanted = materialize(cut.selectExpr("key AS document", "original"))
    return (
        originals.select(document_key().alias("original"), "text")
        .join(wanted, "original")
        .drop("original")
    )
