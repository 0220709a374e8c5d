"""Shared helpers for line and substring deduplication: find every occurrence of a text unit after the first.

These tolerate heavy skew, such as a unit found in a third of the corpus. Occurrences are aggregated map-side
before the shuffle, each is compared only with the first, and Spark splits skewed join partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolag.llm.rows import temp_column_names, with_struct_fields


def _join_on_hash(
    df: DataFrame, aggregates: DataFrame, hash_col: str, how: str
) -> DataFrame:
    """Sort-merge join rows to their aggregates, which grow with the corpus, on a 64-bit hash.

    A single numeric join key enables radix sort. Inverting its bits forces a separate shuffle for the join,
    which Spark needs in order to split skewed partitions.
    """
    keyed = aggregates.withColumn("flipped", F.bitwise_not(hash_col)).drop(hash_col)
    return df.join(
        keyed.hint("merge"), F.bitwise_not(hash_col) == F.col("flipped"), how
    ).drop("flipped")


def find_duplicate_hash_rows(df: DataFrame, hash_col: str) -> DataFrame:
    """Return the rows whose 64-bit hash in ``hash_col`` occurs more than once."""
    return _join_on_hash(
        df, df.groupBy(hash_col).count().filter("count > 1"), hash_col, "left_semi"
    )


def find_duplicate_spans(units: DataFrame, *extra_fields: Column) -> DataFrame:
    """Return the sorted spans to remove (``cuts``) for each ``document`` that contains duplicates.

    A unit spans ``start`` to ``end`` in its document and is identified by two hashes, ``digest`` and ``check``.
    Documents are ordered by key. A duplicate that overlaps the first occurrence is trimmed to exclude the overlap.
    ``extra_fields`` are added to each span and may reference the unit's columns and its ``first`` location.
    """
    location = F.struct("document", "start", "end")
    first_occurrences = units.groupBy(
        "digest", F.col("check").alias("first_check")
    ).agg(F.min(location).alias("first"))
    # Compare with XOR because Spark would turn a plain equality into a second join key.
    matched = _join_on_hash(units, first_occurrences, "digest", "inner").filter(
        "(`check` ^ first_check) = 0"
    )
    start = F.expr("if(document = first.document, greatest(start, first.end), start)")
    span = F.struct(start.alias("start"), "end", *extra_fields)
    duplicates = matched.filter(location != F.col("first")).select(
        "document", span.alias("cut")
    )
    return duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set("cut")).alias("cuts")
    )


def apply_removals(
    docs: DataFrame,
    doc_key: Column,
    removals: DataFrame,
    build_result: Callable[..., Column],
) -> DataFrame:
    """Join documents to their removals and expand the struct returned by ``build_result`` into columns.

    ``removals`` holds the document key, then one array per ``build_result`` argument. Unmatched rows get empty arrays.
    """
    key_col, *array_cols = temp_column_names(docs, len(removals.columns))
    # Never broadcast the removals: they grow with the corpus, and their compressed size is a poor size estimate.
    joined = docs.withColumn(key_col, doc_key).join(
        removals.toDF(key_col, *array_cols).hint("merge"), key_col, "left"
    )
    return with_struct_fields(
        joined, build_result(*(F.coalesce(name, F.array()) for name in array_cols))
    ).drop(key_col, *array_cols)
