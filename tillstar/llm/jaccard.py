"""Near-duplicate document detection using exact Jaccard similarity of word shingles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.regions import link_regions
from tillstar.llm.shingles import filter_link_candidates, assign_regions, with_shingles
from tillstar.llm.workspace import workspace
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import join_unique
from tillstar.sources.scratch import stage


def find_similarity_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_load: int = 1 << 18,
    num_pivots: int = 6,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if their similarity is at least ``threshold``. Each connected component
    is identified by its minimum id. Identical shingle sets are deduplicated before the join. The
    distinct sets are partitioned by ``assign_regions`` and then split into Voronoi regions until
    each task has about ``tile_load`` shingles per join side. No links are missed, barring 64-bit
    hash collisions among a pair's shingles.

    Null, empty or blank text has no shingles and no links. Duplicate rows link to each other and
    are all returned. Other columns are ignored, and empty input returns no rows.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with workspace(documents.sparkSession) as keep:
        digests_df, sets_df, candidates_df = _find_candidates(
            documents, shingle_words, min_similarity
        )
        shingles_df = stage(
            _recompute_shingle_sets(documents, candidates_df, shingle_words)
        )
        regions_df = shingles_df.drop("n_shingles").join(
            assign_regions(shingles_df, min_similarity), "set_id"
        )
        links_df = link_regions(regions_df, min_similarity, tile_load, num_pivots)
        return keep(
            join_unique(
                digests_df, _assign_components(sets_df, links_df), ["digest"]
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.zeroifnull("n_links").alias("n_links"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_similarity_groups``.

    All columns are preserved. If several rows share that id, the one whose text sorts last is kept.
    """
    groups_df = find_similarity_groups(documents, shingle_words, threshold)
    canonical_ids_df = groups_df.filter("doc_id <=> component_id").select(
        F.struct("doc_id").alias("key")
    )
    keyed_df = documents.select(
        F.struct("doc_id").alias("key"), F.struct("*").alias("row")
    )
    canonical_row = F.max_by("row", F.struct("row.text")).alias("row")
    return (
        keyed_df.join(canonical_ids_df, "key", "semi")
        .groupBy("key")
        .agg(canonical_row)
        .select("row.*")
    )


def _find_candidates(
    documents: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document digests, distinct shingle sets with their minimum id, and candidate sets."""
    with workspace(documents.sparkSession) as keep:
        sketches_df = stage(
            with_shingles(documents, shingle_words, sketch_for=threshold)
        )
        distinct_sets_df = stage(
            sketches_df.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("shingles").alias("shingles"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        candidates_df = keep(filter_link_candidates(distinct_sets_df, threshold))
        return (
            keep(sketches_df.drop("shingles")),
            keep(distinct_sets_df.drop("shingles")),
            candidates_df,
        )


def _recompute_shingle_sets(
    documents: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute each candidate's shingle set, which is cheaper than storing every set up front."""
    join_key = F.struct("doc_id").alias("key")
    candidate_keys_df = candidates.select(join_key)
    texts_df = join_unique(
        documents.select(join_key, "doc_id", "text"), candidate_keys_df, ["key"], "semi"
    )
    sets_df = (
        with_shingles(texts_df, shingle_words).drop("doc_id").dropDuplicates(["digest"])
    )
    return sets_df.join(candidates.select("digest", "set_id", "copies"), "digest").drop(
        "digest"
    )


def _assign_components(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` that has links or duplicates."""
    edges_df = links.filter("set_id != connected_to").selectExpr(
        "set_id AS a", "connected_to AS b"
    )
    components_df = connected_components(edges_df).toDF("set_id", "component")
    linked_df = stage(
        shingle_sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(components_df, "set_id", "left")
        .select(
            "digest",
            "doc_id",
            "n_links",
            F.coalesce("component", "set_id").alias("component"),
        )
    )
    component_ids_df = linked_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assigned_df = join_unique(
        linked_df, component_ids_df, ["component"], sized_like=linked_df
    )
    return stage(assigned_df.select("digest", "component_id", "n_links"))
