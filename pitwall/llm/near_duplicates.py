"""Near-duplicate clustering by LSH banding of SetSketch registers, verified on full shingle sets.

Documents with an identical band of registers share a bucket. A bucket can hold a third of the corpus,
so its pairs are never enumerated. Instead, its best-connected member becomes its *leader*, and all
documents in buckets with the same leader form that leader's *candidate group*:

1. Identical shingle sets are deduplicated.
2. Each document is compared with the leader it shares the most bands with. This alone connects most
   clusters, regardless of size, with one comparison per document.
3. Members still not connected to their leader (*unmatched* members) are compared with the whole
   candidate group. Every pair that shares a band is therefore checked unless it is already connected.

Comparisons run in tiles of bounded size, and each tile emits only a spanning forest of its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.groups import SkewSafeGroups
from pitwall.llm.results import broadcast_if_small, fingerprint, select_kept_documents
from pitwall.llm.set_sketch import REGISTER_TYPE
from pitwall.llm.shingles import ShingleSimilarity
from pitwall.sources.storage import stage

BLOCK_BYTES = 2 << 20


def find_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the text's ``fingerprint`` for each row.

    ``component_id`` is the smallest id in the connected component of near-duplicates, and the document with
    that id is ``kept``. Texts that are null or have no words match nothing. Neither do rows with a null id,
    which have no component and are kept. Rows sharing an id are one document with the edges of all their texts.
    A tile is two blocks of about ``block_bytes``, which affects only how the work is distributed. A text needs
    about fifteen times its size in memory.
    """
    summaries = documents.select(
        F.col("doc_id").cast("bigint"),
        fingerprint(),
        similarity.summary("text").alias("set"),
    )
    sketches = stage(summaries.select("doc_id", "fingerprint", "set.*"), "sketches")
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = SkewSafeGroups(
        sketches.filter(is_matchable).select("doc_id", "set_digest"),
        ["set_digest"],
        "doc_id",
    )
    exact_duplicates = stage(
        by_digest.with_totals(original=F.min("doc_id")).filter("doc_id != original"),
        "copies",
    )
    unique_sketches = sketches.filter(is_matchable).join(
        broadcast_if_small(exact_duplicates), ["doc_id", "set_digest"], "left_anti"
    )

    candidate_groups = _build_candidate_groups(
        unique_sketches.select(F.col("doc_id").alias("node"), "registers"), similarity
    )
    sets = _compute_candidate_shingles(documents, candidate_groups, similarity)
    leader_edges = _links(
        _assign_nearest_leader(candidate_groups), sets, similarity, block_bytes
    )
    initial_components = stage(connected_components(leader_edges), "components")
    remaining_candidates = _prune_candidates(
        _with_unmatched_probes(candidate_groups, initial_components),
        sets,
        similarity,
        block_bytes,
    )
    edges = (
        _links(remaining_candidates, sets, similarity, block_bytes)
        .union(initial_components)
        .union(exact_duplicates.select("doc_id", "original"))
    )

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "fingerprint",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, unchanged; repeated rows are deduplicated."""
    return select_kept_documents(documents, find_near_duplicates(documents, similarity))


def _build_candidate_groups(
    sketches: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in its buckets, including itself, and count those shared ``bands``."""
    band_bytes = similarity.band_size * REGISTER_TYPE.itemsize
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    by_bucket = SkewSafeGroups(
        bands.select("node", bucket.alias("bucket")), ["bucket"], "node"
    )
    members = by_bucket.attach(by_bucket.totals(size=F.count("*")).filter("size > 1"))
    neighbor_count = F.sum("size").over(Window.partitionBy("node"))
    members = stage(
        members.select("bucket", "node", neighbor_count.alias("neighbours")), "buckets"
    )
    with_leader = SkewSafeGroups(members, ["bucket"], "node").with_totals(
        leader=F.max(F.struct("neighbours", "node"))["node"]
    )
    return stage(
        with_leader.groupBy("leader", "node").agg(F.count("*").alias("bands")),
        "circles",
    )


def _compute_candidate_shingles(
    documents: DataFrame, candidate_groups: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Materialize shingle sets for candidate documents only, since the sets are larger than the texts."""
    candidate_ids = stage(candidate_groups.select("node").distinct(), "candidates")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    candidates = texts.join(broadcast_if_small(candidate_ids), "node", "left_semi")
    sets = (
        candidates.withColumn("set", similarity.full_set("text"))
        .select("node", "set.*")
        .filter("n_shingles > 0")
    )
    return stage(
        sets.withColumn("bytes", 8 * F.col("n_shingles") + F.length("registers")),
        "sets",
    )


def _assign_nearest_leader(candidate_groups: DataFrame) -> DataFrame:
    """Assign each document to the other leader it shares the most bands with, and flag leaders as probes."""
    is_leader = F.col("node") == F.col("leader")
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(is_leader, F.desc("bands"), "leader")
    )
    nearest = candidate_groups.withColumn("place", rank).filter(
        is_leader | (F.col("place") == 1)
    )
    return nearest.select(
        "leader", "node", F.col("node").alias("component"), is_leader.alias("probe")
    )


def _with_unmatched_probes(
    candidate_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each member's component, and flag members outside their leader's component as probes."""
    members = candidate_groups.join(components, "node", "left")
    members = members.select(
        "leader", "node", F.coalesce("component", "node").alias("component")
    )
    members = SkewSafeGroups(members, ["leader"], "node").lookup(
        components.toDF("leader", "home")
    )
    is_unmatched = F.col("component") != F.coalesce("home", "leader")
    return members.select("leader", "node", "component", is_unmatched.alias("probe"))


def _prune_candidates(
    members: DataFrame, sets: DataFrame, similarity: ShingleSimilarity, block_bytes: int
) -> DataFrame:
    """Remove documents from oversized candidate groups if they provably match no other component in the group.

    A passage quoted by many unrelated documents puts them all in one group as unmatched members, and the
    number of tiles would grow quadratically with its size. However, a match can only come from shingles that
    also occur in another component, and those can be counted in linear time. This pruning loses no edges.
    """
    members = stage(members, "members")
    by_leader = SkewSafeGroups(
        members.join(sets.select("node", "n_shingles", "bytes"), "node"),
        ["leader"],
        "node",
    )
    group_stats = by_leader.totals(
        stray_bytes=_sum_bytes_where(F.col("probe")), smallest=F.min("n_shingles")
    )
    oversized_groups = stage(
        group_stats.filter(F.col("stray_bytes") > block_bytes), "crowded"
    )
    if oversized_groups.isEmpty():
        return members

    oversized_group_members = stage(by_leader.attach(oversized_groups), "crowd")
    occurrences = sets.join(
        oversized_group_members.select("node", "component").distinct(), "node"
    )
    occurrences = occurrences.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    by_shingle = SkewSafeGroups(occurrences, ["shingle"], "node")
    cross_component_shingles = by_shingle.totals(
        mixed=F.min("component") < F.max("component")
    ).filter("mixed")
    overlaps = (
        by_shingle.attach(cross_component_shingles)
        .groupBy("node")
        .agg(F.count("*").alias("overlap"))
    )

    max_intersection = F.coalesce("overlap", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    bound_checks = oversized_group_members.join(overlaps, "node", "left").groupBy(
        "leader", "node"
    )
    bound_checks = bound_checks.agg(
        F.bool_or(100 * max_intersection >= similarity.percent * min_union).alias(
            "may_link"
        )
    )
    return members.join(
        bound_checks.filter(~F.col("may_link")), ["leader", "node"], "left_anti"
    )


def _links(
    members: DataFrame, sets: DataFrame, similarity: ShingleSimilarity, block_bytes: int
) -> DataFrame:
    """Return verified edges between each candidate group's probes and all its members.

    Probes and other members are hashed into separate blocks, with the probe blocks numbered first. Each
    probe block is paired with every other block to form a tile.
    """
    is_probe = F.col("probe")
    by_leader = SkewSafeGroups(
        stage(members.join(sets.select("node", "bytes"), "node"), "members"),
        ["leader"],
        "node",
    )
    group_stats = by_leader.totals(
        mixed=F.min("component") < F.max("component"),
        probe_blocks=F.ceil(_sum_bytes_where(is_probe) / block_bytes),
        other_blocks=F.greatest(
            F.ceil(_sum_bytes_where(~is_probe) / block_bytes), F.lit(1)
        ),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    tiled = (
        by_leader.attach(group_stats.filter("mixed"))
        .join(sets.drop("bytes"), "node")
        .withColumn(
            "block",
            F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
                probe_blocks + F.pmod(node_hash, other_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_probe, probe_blocks + other_blocks).otherwise(
                        probe_blocks
                    )
                    - 1,
                )
            ),
        )
        .filter("partner != block")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            "leader",
            "low",
            "high",
            "node",
            "component",
            "probe",
            "n_shingles",
            "shingles",
            "registers",
        )
    )
    return tiled.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: similarity.spanning_links(tile), "left bigint, right bigint"
    )


def _sum_bytes_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("bytes")).otherwise(0))
