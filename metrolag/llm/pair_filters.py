"""Prefix and bitmap filters that prune candidate pairs before texts are fetched. Neither has false negatives.

Prefix filtering (Xiao et al., 2008) compares a set only with sets that contain its rarest shingles. That is not
enough for templated pages, whose rarest shingles are still common. Those sets are therefore compared in blocks of
bounded size, where bitmaps (Sandes, Teodoro and Melo, 2020) bound their overlap, and only passing pairs become rows.
"""

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolag.llm.words import flatten_utf8
from metrolag.operators.joins import lookup_join
from metrolag.settings import Setting
from metrolag.workspace import Scratch

# Approximate size in bytes of one block of bitmaps. A shingle's posting list is split into as many blocks as needed.
BLOCK_BYTES = Setting("spark.metrolag.llm.blockBytes", 200_000)

# Maximum number of 64-bit words compared in one step, which bounds memory use per task.
_CHUNK_WORDS = 1 << 17

# Sentinel root used as the ``party`` of all groups that are too small to have their own blocks.
_MIXED_ROOT = -1


class _BitmapSets(NamedTuple):
    """Sets with equal-width ``bitmaps``, each stored as a column of 64-bit words."""

    nodes: np.ndarray
    roots: np.ndarray
    sizes: np.ndarray
    bitmaps: np.ndarray

    def folded(self, n_words: int) -> np.ndarray:
        return np.bitwise_xor.reduce(self.bitmaps.reshape(-1, n_words, len(self.nodes)))


def _member_struct() -> Column:
    return F.struct("node", "root", "size", "bitmap")


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[list[_BitmapSets]]:
    *int_fields, bitmaps = blocks.values.flatten()
    int_fields, (data, offsets) = np.stack(
        [column.to_numpy() for column in int_fields]
    ), flatten_utf8(bitmaps)
    words = data.view(np.uint64)
    word_offsets = offsets // 8
    widths = np.diff(offsets) // 8
    for start, end in pairwise(blocks.offsets.to_pylist()):
        by_width = (
            (width, start + np.flatnonzero(widths[start:end] == width))
            for width in set(widths[start:end])
        )
        yield [
            _BitmapSets(
                *int_fields[:, idx],
                words[np.arange(width)[:, None] + word_offsets[idx]],
            )
            for width, idx in by_width
        ]


def _pairs_within_hamming_bound(
    left: _BitmapSets, right: _BitmapSets, percent: int
) -> Iterator[np.ndarray]:
    """Yield the pairs of nodes from different groups that may be near-duplicates.

    Both the bitmaps' Hamming distance and the difference in set sizes are lower bounds on the symmetric difference.
    """
    n_words = min(len(left.bitmaps), len(right.bitmaps))
    left_bits = left.folded(n_words)
    right_bits = right.folded(n_words)
    chunk_size = _CHUNK_WORDS // right_bits.size + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left.nodes), chunk_size)
    ):
        left_sizes = left.sizes[chunk, None]
        hamming = np.bitwise_count(left_bits[:, chunk, None] ^ right_bits[:, None]).sum(
            axis=0, dtype=np.int32
        )
        min_difference = np.maximum(hamming, abs(left_sizes - right.sizes))
        is_candidate = (100 + percent) * min_difference <= (100 - percent) * (
            left_sizes + right.sizes
        )
        left_idx, right_idx = np.nonzero(
            is_candidate & (left.roots[chunk, None] != right.roots)
        )
        yield np.sort([left.nodes[chunk][left_idx], right.nodes[right_idx]], axis=0)


def _block_candidate_pairs(block_pairs: DataFrame, percent: int) -> DataFrame:
    """Compare the two blocks in each row and return the node pairs that pass the bitmap filter."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.zeros((2, 0), np.int64)]
        buffer_size = 0
        for left, right in (
            blocks
            for batch in batches
            for blocks in zip(*map(_unpack_blocks, batch.columns))
        ):
            for pairs in (
                chunk
                for sides in product(left, right)
                for chunk in _pairs_within_hamming_bound(*sides, percent)
                if chunk.size
            ):
                buffer.append(pairs)
                if (buffer_size := buffer_size + pairs.size) > _CHUNK_WORDS:
                    yield pa.record_batch(list(np.hstack(buffer)), ["low", "high"])
                    buffer, buffer_size = buffer[:1], 0
        yield pa.record_batch(list(np.hstack(buffer)), ["low", "high"])

    return block_pairs.mapInArrow(compare_blocks, "low bigint, high bigint").distinct()


def filter_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs that may be near-duplicates, assuming each node has only a few candidate neighbors.

    ``shingle_sets`` holds the ``size`` and ``bitmap`` of each ``node``.
    """
    members = shingle_sets.withColumn("root", F.col("node")).select(
        "node", _member_struct().alias("member")
    )
    enriched_pairs = lookup_join(
        pairs.toDF("own", "node").distinct(), members, ["node"], "inner"
    )
    neighbors = enriched_pairs.groupBy(F.col("own").alias("node")).agg(
        F.collect_list("member").alias("partners")
    )
    return _block_candidate_pairs(
        neighbors.join(members, "node").select(F.array("member"), "partners"), percent
    )


def _prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest it shares with a near-duplicate in another group.

    Shingles with the same posting list share one ``circle`` key. Only shingles found in multiple groups count. The
    overlap cannot exceed ``left``, the number of shingles remaining from the rarest shared one onward. This gives
    ``reach``, an upper bound on the size of the other set.
    """
    postings = shingle_sets.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    agg_exprs = (
        "count(*) AS holders",
        "bit_xor(xxhash64(node)) AS circle",
        "min(root) < max(root) AS crosses",
    )
    shingle_stats = postings.groupBy("shingle").agg(*map(F.expr, agg_exprs))
    cross_group = lookup_join(
        postings.drop("root"),
        shingle_stats.filter("crosses").drop("crosses"),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "circle")
    prefixes = cross_group.withColumn(
        "left", F.count("*").over(frequency_window)
    ).filter(f"100 * left >= {percent} * size")
    return prefixes.selectExpr(
        "node", "circle", f"left * {100 + percent} div {percent} - size AS reach"
    ).distinct()


def find_cross_group_candidates(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return the pairs of nodes from different groups that may be near-duplicates.

    ``shingle_sets`` is a materialized table with the ``root``, ``size``, ``shingles`` and ``bitmap`` of each ``node``.
    A large group gets its own ``party`` key and dedicated blocks, which are never compared with each other.
    """
    block_bytes = BLOCK_BYTES.get(shingle_sets.sparkSession)
    n_blocks = F.expr(
        f"int(ceil(sum(octet_length(bitmap) + 64) / {block_bytes})) AS blocks"
    )
    large_groups = (
        shingle_sets.groupBy("root")
        .agg(n_blocks)
        .filter("blocks > 1")
        .selectExpr("root", "root AS party")
    )
    members = lookup_join(shingle_sets.drop("shingles"), large_groups, ["root"]).fillna(
        _MIXED_ROOT, "party"
    )
    postings = scratch.store(
        _prefix_shingles(shingle_sets, percent).join(members, "node")
    )

    # Length filter: both sets in a pair must have a ``reach`` of at least the smaller set's size.
    agg_exprs = (
        "min(if(size <= reach, size, NULL)) AS smallest",
        "min(root) AS low",
        "max(root) AS high",
    )
    stats = postings.groupBy("circle", "party").agg(n_blocks, *map(F.expr, agg_exprs))
    over_clause = "OVER (PARTITION BY circle)"
    min_size = f"if(min(low) {over_clause} < max(high) {over_clause}, min(smallest) {over_clause}, NULL) AS smallest"
    block_groups = scratch.store(
        stats.selectExpr("circle", "party", "blocks", min_size).filter(
            "smallest IS NOT NULL"
        )
    )
    eligible = lookup_join(postings, block_groups, ["circle", "party"], "inner").filter(
        "smallest <= reach"
    )
    block_id = F.expr("int(pmod(xxhash64(node), blocks)) AS block")
    blocks = scratch.store(
        eligible.groupBy("circle", "party", block_id).agg(
            F.collect_list(_member_struct()).alias("members")
        )
    )

    other_groups = block_groups.selectExpr(
        "circle", "party AS other", "blocks AS other_blocks"
    )
    group_pairs = block_groups.join(other_groups, "circle").filter(
        f"party < other OR other = {_MIXED_ROOT} AND party = other"
    )
    group_pairs = group_pairs.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    probe_blocks = lookup_join(
        group_pairs, blocks, ["circle", "party", "block"], "inner"
    ).selectExpr(
        "circle",
        "other AS party",
        "explode(sequence(if(party = other, block, 0), other_blocks - 1)) AS block",
        "members AS visitors",
    )
    block_pairs = probe_blocks.join(blocks.hint("merge"), ["circle", "party", "block"])
    return _block_candidate_pairs(block_pairs.select("visitors", "members"), percent)
