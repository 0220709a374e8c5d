"""Group near-duplicates using banded min-max signatures, avoiding all-pairs comparison within a bucket.

1. Collapse documents with identical shingle sets to one representative.
2. Compare each bucket member with the bucket's leader, the member with the most collisions across all its bands.
   This connects a group of near-duplicates of any size with about one comparison per member.
3. Skip buckets whose non-leader members are now all in one group. Search the members of the remaining buckets
   for cross-group edges, with no false negatives.

Every edge is verified on the full shingle sets, but texts are only fetched for pairs that pass ``pair_filters``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.llm.components import connected_components
from metrolag.llm.pair_filters import (
    find_cross_group_candidates,
    filter_candidate_pairs,
)
from metrolag.llm.rows import (
    document_key,
    deduplicate_by_key,
    temp_column_names,
    text_or_empty,
)
from metrolag.llm.shingles import SimilarityConfig
from metrolag.operators.joins import lookup_join
from metrolag.workspace import Scratch, eager_shuffle_cleanup, materialize


def _compute_sketches(versions: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a sketch and a ``node`` id for each text. The ids are only stable once the result is materialized."""
    sketch = similarity.sketch(text_or_empty()).alias("sketch")
    sketches = versions.select("document", document_key().alias("version"), sketch)
    return sketches.select(
        F.monotonically_increasing_id().alias("node"), "document", "version", "sketch.*"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_candidate_buckets(
    representatives: DataFrame, has_versions: bool
) -> DataFrame:
    """Return a row per ``node`` in each ``bucket`` that spans multiple documents, with the bucket size (``crowd``)."""
    banded = representatives.select(
        "node",
        F.xxhash64("document").alias("owner"),
        F.explode("buckets").alias("bucket"),
    )
    is_shared = F.expr("min(owner) < max(owner)" if has_versions else "count(*) > 1")
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("crowd"), is_shared.alias("is_shared")
    )
    return lookup_join(
        banded.drop("owner"),
        bucket_stats.filter("is_shared").drop("is_shared"),
        ["bucket"],
        "inner",
    )


def _non_leader_members(members: DataFrame, collision_counts: DataFrame) -> DataFrame:
    """Return the members of each bucket, excluding its ``leader``."""
    with_counts = lookup_join(members, collision_counts, ["node"], "inner")
    leaders = with_counts.groupBy("bucket").agg(
        F.expr("min_by(node, struct(-meetings, node)) AS leader")
    )
    return lookup_join(members.drop("crowd"), leaders, ["bucket"], "inner").filter(
        "node != leader"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs whose texts are near-duplicates."""
    candidates = (
        pairs.toDF("a", "b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .distinct()
    )
    for side in ("low", "high"):
        candidates = lookup_join(
            candidates,
            texts.selectExpr(f"node AS {side}", f"text AS {side}_text"),
            [side],
            "inner",
        )
    return candidates.filter(
        similarity.holds(F.col("low_text"), F.col("high_text"))
    ).select("low", "high")


def _find_unresolved_nodes(non_leaders: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node``, with its ``root``, that shares a bucket with a non-leader from another group."""
    with_roots = _with_root(non_leaders, roots)
    mixed_buckets = (
        with_roots.groupBy("bucket")
        .agg(F.expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(with_roots, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_roots(
    docs: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    has_versions: bool,
) -> DataFrame:
    """Return the component ``root`` of each representative ``node`` connected to a node with a smaller id."""
    with Scratch() as scratch:
        members = scratch.store(_find_candidate_buckets(representatives, has_versions))
        collision_counts = members.groupBy("node").agg(
            F.sum(F.col("crowd") - 1).alias("meetings")
        )
        candidate_nodes = representatives.select(
            "node", "version", "size", "bitmap"
        ).join(collision_counts, "node")
        keyed = deduplicate_by_key(
            docs.select(document_key().alias("version"), "text"), "version"
        )
        texts = scratch.store(keyed.join(candidate_nodes, "version").drop("version"))

        non_leaders = scratch.store(
            _non_leader_members(members, texts.select("node", "meetings"))
        )
        leader_pairs = filter_candidate_pairs(
            non_leaders.select("node", "leader"), texts, similarity.percent
        )
        roots = connected_components(_verify_pairs(leader_pairs, texts, similarity))

        unresolved = scratch.store(_find_unresolved_nodes(non_leaders, roots))
        if unresolved.isEmpty():
            return roots
        shingles = similarity.shingles(F.col("text")).alias("shingles")
        shingle_sets = scratch.store(
            texts.join(unresolved, "node").select(
                "node", "root", "size", "bitmap", shingles
            )
        )
        pairs = scratch.store(
            find_cross_group_candidates(shingle_sets, similarity.percent, scratch)
        )
        return (
            roots
            if pairs.isEmpty()
            else connected_components(
                roots.union(_verify_pairs(pairs, texts, similarity))
            )
        )


def _merge_groups_by_document(assignments: DataFrame) -> DataFrame:
    """Merge the groups of both versions of a document under the same ``root``."""
    merged = connected_components(
        assignments.groupBy("document")
        .agg(F.min("root"), F.max("root"))
        .drop("document")
    )
    return _with_root(assignments.withColumnRenamed("root", "node"), merged).drop(
        "node"
    )


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, earlier: DataFrame | None = None
) -> DataFrame:
    """Return each text's ``document`` key, shingle set ``size`` and the minimum key in its group (``first``)."""
    versions = docs.select(document_key().alias("document"), "doc_id", "text")
    if earlier is not None:
        versions = versions.union(earlier.select("document", "document.doc_id", "text"))
    with Scratch() as scratch, eager_shuffle_cleanup(docs.sparkSession):
        sketches = scratch.store(_compute_sketches(versions, similarity))
        distinct_sets = scratch.store(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("node"))
        )
        roots = _find_roots(
            versions,
            sketches.join(distinct_sets, "node", "left_semi"),
            similarity,
            earlier is not None,
        )
        with_roots = lookup_join(
            sketches, _with_root(distinct_sets, roots).drop("node"), ["digest"]
        )
        assignments = scratch.store(
            with_roots.select(
                "document", "size", F.coalesce("root", "node").alias("root")
            )
        )
        if earlier is not None:
            assignments = _merge_groups_by_document(assignments)
        canonical_docs = assignments.groupBy("root").agg(
            F.min("document").alias("first")
        )
        return materialize(
            lookup_join(assignments, canonical_docs, ["root"], "inner").drop("root")
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id in a connected component of near-duplicates, and that document is kept.
    A text that is null or has no words has no shingles, matches nothing and is kept. A row with a null id is matched
    like any other, but is kept only if every id in its group is null; the component id is then null. Rows with the
    same id and text get the same result. Among different texts with the same id in a group, the one with the
    smallest hash is kept. Texts are compared in full and other columns are ignored. Empty input returns no rows.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "document = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group, with all columns: the document that ``near_duplicate_groups`` marks as kept.

    Cleaning can remove exactly the content that a duplicate shares with its original. ``earlier`` can therefore
    supply one additional ``text`` per ``document`` key, as returned by ``line_dedup.get_original_texts``. A match
    on either text then links the document to others.
    """
    [key_col] = temp_column_names(docs, 1)
    canonical_keys = (
        _assign_groups(docs, similarity, earlier)
        .filter("document = first")
        .select(F.col("document").alias(key_col))
    )
    return (
        deduplicate_by_key(docs.withColumn(key_col, document_key()), key_col)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
