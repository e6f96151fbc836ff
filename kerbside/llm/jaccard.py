"""Group near duplicates by the Jaccard similarity of their word shingles, with no false negatives.

The similarity join is partitioned vertically. The global shingle order is split into fragments, which splits every
set into segments. The overlap of two sets is counted per fragment and then summed.

Candidate pairs come from lossless filters, in two passes that avoid all-pairs comparison within a duplicate group.
The first pass compares every set with one hub per prefix shingle, which links most near duplicates. The second pass
checks only the pairs that share a prefix shingle and are still in different connected components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.runtime import filter_by_keys, row_key, store
from kerbside.llm.shingles import SIGNATURE_LONGS, build_shingle_sets

# Postings with the same prefix shingle and set size are salted into cells of about this many rows.
HOLDERS_PER_CELL = 1000


def find_near_duplicate_groups(
    docs: DataFrame, *, width: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Each text is ASCII-lowercased, split on ASCII whitespace and converted to a set of ``width``-word shingles; a
    shorter text yields one shingle. Shingles and sets are identified by 64-bit hashes. Two documents are linked if
    their Jaccard similarity is at least ``percent`` / 100. ``component_id`` is the minimum id in the connected component.

    Null texts and texts without words have empty sets and are never linked. Duplicate rows and rows with duplicate
    or null ids count as separate documents. ``component_id`` is null only if every id in the component is null.
    """
    return _assign_components(docs, width, percent, fragments).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Return the edges behind ``find_near_duplicate_groups``: ``doc_id``, the larger ``other_id``, and ``jaccard``.

    Documents with identical sets are represented by their minimum id, and the others are paired only with it. All
    edges between distinct sets are returned, so prefer ``find_near_duplicate_groups`` when thousands of texts are
    similar to each other. Rows with a null id are ignored.
    """
    shingle_sets = store(
        build_shingle_sets(
            docs.filter(F.col("doc_id").isNotNull()), width, percent, fragments
        )
    )
    nodes = _distinct_sets(shingle_sets)
    singletons = nodes.drop("segments").withColumn("root", F.col("node"))
    edges = _links(
        _cross_component_candidate_pairs(singletons, percent), nodes, percent
    )

    members = shingle_sets.filter(F.size("prefix") > 0)
    canonical_ids = store(members.groupBy("node").agg(F.min("doc_id").alias("first")))
    exact_pairs = members.join(canonical_ids, "node").select(
        "first", F.col("doc_id").alias("second"), F.lit(1.0).alias("jaccard")
    )
    similar_pairs = edges.join(canonical_ids.toDF("a", "first"), "a").join(
        canonical_ids.toDF("b", "second"), "b"
    )
    return (
        exact_pairs.unionByName(similar_pairs.drop("a", "b"))
        .filter(F.col("first") != F.col("second"))
        .groupBy(
            F.least("first", "second").alias("doc_id"),
            F.greatest("first", "second").alias("other_id"),
        )
        .agg(F.max("jaccard").alias("jaccard"))
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) from each ``find_near_duplicate_groups`` group, unchanged.

    Ties are broken by the smallest text hash, then by the row's JSON sort order. Rows without words are all kept.
    """
    duplicates = _assign_components(docs, width, percent, fragments).filter(
        F.col("keeper").isNotNull()
    )
    duplicate_keys = duplicates.groupBy(
        "key", (F.col("key") == F.col("keeper.key")).alias("stays")
    ).count()
    duplicate_keys = store(
        duplicate_keys.filter(~F.col("stays") | (F.col("count") > 1))
    )

    tied_rows = filter_by_keys(docs, duplicate_keys.filter("stays"), "semi")
    tied_rows = tied_rows.select(
        F.struct("*").alias("row"), row_key(tied_rows).alias("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json("row"))
    )
    deduplicated = (
        tied_rows.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )
    return filter_by_keys(docs, duplicate_keys, "anti").union(deduplicated)


def _assign_components(
    docs: DataFrame, width: int, percent: int, fragments: int
) -> DataFrame:
    """Return each row's id, key and set size, with its component's ``keeper`` and size (null for singletons)."""
    shingle_sets = store(build_shingle_sets(docs, width, percent, fragments))
    roots = _find_components(_distinct_sets(shingle_sets), percent)

    members = _with_root(shingle_sets.select("doc_id", "key", "node", "size"), roots)
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    groups = members.filter(F.col("size") > 0).groupBy("root")
    groups = groups.agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("component_size")
    )
    return members.join(
        store(groups.filter(F.col("component_size") > 1)), "root", "left"
    )


def _distinct_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one node per distinct set that shares enough shingles to be a match candidate."""
    return store(
        shingle_sets.filter(F.size("prefix") > 0)
        .drop("doc_id", "key")
        .dropDuplicates(["node"])
    )


def _find_components(nodes: DataFrame, percent: int) -> DataFrame:
    prefixes = nodes.drop("segments")
    roots = connected_components(
        _links(_hub_candidate_pairs(prefixes, percent), nodes, percent)
    )
    remaining_pairs = store(
        _cross_component_candidate_pairs(_with_root(prefixes, roots), percent)
    )
    if remaining_pairs.isEmpty():
        return roots
    return connected_components(
        _links(remaining_pairs, nodes, percent).drop("jaccard").union(roots)
    )


def _hub_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pair sets with each prefix shingle's hub: the set with the fewest rarer shingles, most likely the original."""
    postings = _build_postings(prefixes.drop("signature"))
    hubs = postings.groupBy("shingle").agg(
        F.min(
            F.struct(
                (F.col("size") - F.col("rest")).alias("rarer"), "node", "size", "rest"
            )
        ).alias("hub"),
        F.count("*").alias("holders"),
    )
    hubs = store(
        hubs.filter(F.col("holders") > 1).select(
            "shingle", "hub.node", "hub.size", "hub.rest"
        )
    )
    pairs = postings.alias("a").join(hubs.alias("b"), "shingle")
    return _distinct_pairs(
        pairs.filter(
            (F.col("a.node") != F.col("b.node")) & _passes_positional_filter(percent)
        )
    )


def _cross_component_candidate_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs that share a prefix shingle but belong to different components.

    Each pair includes a set outside the shingle's majority component. That set is joined only to postings with
    compatible set sizes, so a copy that differs too much from a large group is not compared with any of its members.
    """
    postings = _build_postings(prefixes)
    shingle_stats = (
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("majority"),
            F.count("*").alias("components"),
        )
    )
    shared_postings = store(
        postings.join(store(shingle_stats.filter(F.col("components") > 1)), "shingle")
    )
    n_cells = F.ceil(F.count("*") / HOLDERS_PER_CELL).alias("cells")
    size_stats = store(
        shared_postings.groupBy("shingle", "size").agg(
            F.max("rest").alias("rest"), n_cells
        )
    )

    minority_postings = shared_postings.filter(F.col("root") != F.col("majority"))
    candidates = (
        minority_postings.alias("a")
        .join(size_stats.alias("b"), "shingle")
        .filter(_passes_positional_filter(percent))
    )
    cell_ids = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    replicated = candidates.select(
        "a.*", F.col("b.size").alias("of_size"), cell_ids.alias("cell")
    )
    salted = shared_postings.join(
        size_stats.drop("rest"), ["shingle", "size"]
    ).withColumns({"of_size": F.col("size"), "cell": F.pmod("node", "cells")})
    is_cross_component = (F.col("b.root") == F.col("b.majority")) | (
        F.col("a.root") < F.col("b.root")
    )
    pairs = replicated.alias("a").join(
        salted.alias("b"), ["shingle", "of_size", "cell"]
    )
    return _distinct_pairs(
        pairs.filter(
            is_cross_component
            & _passes_positional_filter(percent)
            & _passes_signature_filter(percent)
        )
    )


def _links(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the Jaccard threshold."""

    def explode_segments(side):
        exploded = F.posexplode("segments").alias("fragment", f"segment_{side}")
        return nodes.select(
            F.col("node").alias(side), F.col("size").alias(f"size_{side}"), exploded
        )

    segment_pairs = pairs.join(explode_segments("a"), "a").join(
        explode_segments("b"), ["b", "fragment"]
    )
    partial_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
    overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
    similar_pairs = overlaps.filter(100 * F.col("overlap") >= percent * union_size)
    return store(
        similar_pairs.select("a", "b", (F.col("overlap") / union_size).alias("jaccard"))
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix shingle. ``rest`` counts that shingle and the more frequent ones in its set."""
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return postings.withColumn(
        "rest", F.col("size") - F.col("unshared") - F.col("place")
    ).drop("prefix", "place")


def _passes_positional_filter(percent: int) -> Column:
    """Check that enough shingles remain in both sets to reach the similarity threshold.

    Similar sets always pass at their rarest shared shingle, since none of their overlap comes before it.
    """
    return (100 + percent) * F.least("a.rest", "b.rest") >= percent * (
        F.col("a.size") + F.col("b.size")
    )


def _passes_signature_filter(percent: int) -> Column:
    """Check a lower bound on the symmetric difference: the unshared shingles plus one per differing signature bit."""
    xor_masks = (
        F.col("a.signature")[i].bitwiseXOR(F.col("b.signature")[i])
        for i in range(SIGNATURE_LONGS)
    )
    min_differences = sum(
        map(F.bit_count, xor_masks), F.col("a.unshared") + F.col("b.unshared")
    )
    return (100 + percent) * min_differences <= (100 - percent) * (
        F.col("a.size") + F.col("b.size")
    )


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")
    ).distinct()


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
