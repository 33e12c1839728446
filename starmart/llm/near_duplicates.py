"""Near-duplicate document detection using a MinHash LSH forest.

1. Deduplicate documents with identical shingle sets, so exact copies are never joined pairwise.
2. Range-partition and sort the labels of all trees, which spreads even a heavily skewed region
   over many tasks. Neighbours with long common prefixes become candidate pairs.
3. Compare each document with its nearest neighbour and the top hub of its dense regions. This
   connects a large cluster of near-duplicates with two comparisons per member.
4. Verify the remaining candidate pairs whose documents are still in different groups.
5. Dense regions have more pairs than the forest enumerates, so run an exact search for the
   remaining matches between their groups.

Every match is verified on the full sets. A match is missed only if its documents share no region
in any tree. With 32 trees that probability is 5e-6 at a similarity of 0.75, and 5e-8 at 0.8.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import lsh_forest
from starmart.llm.corpus import (
    deduplicate_by_id,
    filter_documents_by_id,
    exclude_documents_by_id,
)
from starmart.llm.crowds import find_cross_group_candidates, find_cross_group_keys
from starmart.llm.tasks import in_small_batches, map_batches, map_texts
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join, skew_join
from starmart.sinks.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 32


@in_small_batches
def find_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    trees: int = TREES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
    Words are split on ASCII whitespace, ignoring ASCII case. ``component_id`` is the smallest id
    in the connected component of matches, and that document is kept.

    Texts are not truncated. A text with too few words is a single shingle; a null or blank one
    has none and matches nothing. Rows with a null ``doc_id`` are dropped, and for duplicate ids
    the greatest text is used. Other columns are ignored.
    """
    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    to_shingles = partial(lsh_forest.shingle_sets, width=shingle_words)
    with Scratch("near-duplicates") as scratch:
        signatures = scratch.write(
            map_texts(
                texts,
                lambda block: lsh_forest.compute_signatures(to_shingles(block), trees),
                lsh_forest.SIGNATURE_SCHEMA,
            )
        )
        canonical_ids = scratch.write(_with_canonical_ids(signatures, scratch))
        canonical_signatures = exclude_documents_by_id(
            signatures, canonical_ids.where("doc_id != original")
        )
        neighbours = scratch.write(_scan_lsh_forest(canonical_signatures, percent))
        candidate_ids = neighbours.select(
            F.explode(F.array("doc_id", "other")).alias("doc_id")
        )
        candidate_texts = filter_documents_by_id(texts, candidate_ids)
        shingle_sets = scratch.write(
            map_texts(
                candidate_texts, lambda block: [to_shingles(block)], "set array<long>"
            )
        )
        groups = _cluster_duplicates(neighbours, shingle_sets, percent, scratch).toDF(
            "original", "root"
        )
        labelled = lookup_join(canonical_ids, groups, "original", "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "original").alias("component_id")
        )
        result = Scratch("duplicate-groups").write(labelled)
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, preserving all columns."""
    documents = deduplicate_by_id(documents)
    groups = find_near_duplicates(documents, percent, shingle_words)
    return exclude_documents_by_id(documents, groups.where(~F.col("kept")))


def _with_canonical_ids(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each document to ``original``, the smallest id with the same non-empty shingle set."""
    duplicate_digests = scratch.write(
        signatures.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(
        signatures.drop("regions", "paths"), duplicate_digests, "digest", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias("original"),
    )


def _scan_lsh_forest(signatures: DataFrame, percent: int) -> DataFrame:
    """Sort and scan all trees together; per-tree hash functions keep their regions separate."""
    sort_keys = ("region", "path", "doc_id")
    labels = (
        signatures.where("size > 0")
        .select(F.inline(F.arrays_zip("regions", "paths")), "doc_id", "size")
        .toDF(*sort_keys, "size")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    find_neighbours = partial(lsh_forest.neighbours, percent=percent)
    return map_batches(labels, find_neighbours, lsh_forest.NEIGHBOUR_SCHEMA)


def _cluster_duplicates(
    neighbours: DataFrame, shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return ``node`` and ``root`` for every document connected to one with a smaller id."""

    def merge_groups(groups: DataFrame, candidates: DataFrame) -> DataFrame:
        candidates = scratch.write(candidates.distinct())
        if candidates.isEmpty():
            return groups
        edges = scratch.write(_verify_pairs(candidates, shingle_sets, percent))
        return groups if edges.isEmpty() else connected_components(groups.union(edges))

    pairs = neighbours.where("doc_id != other")
    dense_members = neighbours.where("doc_id = other").drop("other")
    hubs = scratch.write(_select_region_hubs(dense_members))
    hub_pairs = lookup_join(dense_members.drop("weight"), hubs, "region").where(
        "doc_id != other"
    )
    top_pairs = scratch.write(
        _select_top_neighbours(pairs).union(_select_top_neighbours(hub_pairs))
    )
    groups = connected_components(_verify_pairs(top_pairs, shingle_sets, percent))

    labelled_pairs = _with_group(
        _with_group(pairs, groups), groups, "other", "other_group"
    )
    groups = merge_groups(
        groups, labelled_pairs.where("group != other_group").select("doc_id", "other")
    )

    dense_members = _with_group(dense_members, groups)
    cross_group_members = lookup_join(
        dense_members,
        scratch.write(find_cross_group_keys(dense_members, "region")),
        "region",
    )
    candidate_docs = scratch.write(
        cross_group_members.select("doc_id", "group").distinct()
    )
    remaining_pairs = find_cross_group_candidates(
        lookup_join(shingle_sets, candidate_docs, "doc_id"), percent, scratch
    )
    return merge_groups(groups, remaining_pairs)


def _select_top_neighbours(weighted_pairs: DataFrame) -> DataFrame:
    """Select each document's ``other`` with the largest total ``weight`` across all trees."""
    totals = weighted_pairs.groupBy("doc_id", "other").agg(
        F.sum("weight").alias("weight")
    )
    top_neighbour = F.min_by("other", F.struct(-F.col("weight"), "other"))
    return totals.groupBy("doc_id").agg(top_neighbour.alias("other"))


def _select_region_hubs(dense_members: DataFrame) -> DataFrame:
    """Select each dense region's most central member as ``other``, with its ``weight``.

    The source text of a near-duplicate cluster shares label prefixes with the most documents.
    """
    centrality = dense_members.withColumn(
        "weight", F.sum("weight").over(Window.partitionBy("doc_id"))
    )
    hub = F.max(F.struct("weight", F.col("doc_id").alias("other")))
    return centrality.groupBy("region").agg(hub.alias("hub")).select("region", "hub.*")


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized pairs by exact Jaccard similarity, shuffling only the referenced sets."""

    def select_sets(id_col: str) -> DataFrame:
        return lookup_join(
            shingle_sets.toDF(id_col, f"{id_col}_set"),
            pairs.select(id_col),
            id_col,
            "left_semi",
        )

    joined = skew_join(pairs, select_sets("other"), "other")
    joined = skew_join(joined, select_sets("doc_id"), "doc_id", keys_like=pairs)
    overlap = F.size(F.array_intersect("doc_id_set", "other_set")).cast("long")
    total_size = F.size("doc_id_set").cast("long") + F.size("other_set")
    return joined.where((100 + percent) * overlap >= percent * total_size).select(
        "doc_id", "other"
    )


def _with_group(
    df: DataFrame, groups: DataFrame, id_col: str = "doc_id", group_col: str = "group"
) -> DataFrame:
    joined = lookup_join(df, groups.toDF(id_col, group_col), id_col, "left")
    return joined.withColumn(group_col, F.coalesce(group_col, id_col))
