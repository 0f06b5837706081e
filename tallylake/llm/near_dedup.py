"""MinHash near-duplicate detection: LSH banding, signature checks, exact set verification, connected components.

Buckets are never expanded into all pairs. Each member is compared only with the bucket's lowest id, which connects a
duplicate cluster of any size with one comparison per member. Buckets that still span multiple components are
resolved by the exact search in ``set_links``, so every edge that could change a component is checked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.membership import bloom_might_contain, select_texts_by_id
from tallylake.llm.set_links import find_cross_component_edges, has_multiple_components
from tallylake.llm.shingles import MinHash
from tallylake.llm.tables import read_corpus
from tallylake.operators.frames import all_not_null
from tallylake.operators.graph import connected_components
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.storage import materialize


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the connected component, and that document is the one kept. Identical shingle
    sets are deduplicated before the search. Rows with null text, no words or a null id match nothing and are kept.
    Duplicate rows all get the same result.
    """
    sketches = docs.select(
        "doc_id", minhash.sketch(F.col("text")).alias("sketch")
    ).select("doc_id", "sketch.*")
    sketches = materialize(sketches, "sketches")
    by_set = sketches.filter(all_not_null("doc_id", "set_hash")).groupBy(
        "set_hash", "signature"
    )
    distinct_sets = materialize(
        by_set.agg(F.min("doc_id").alias("doc_id")), "distinct_sets"
    )

    members = materialize(_find_candidate_buckets(distinct_sets, minhash), "buckets")
    signatures = materialize(
        distinct_sets.join(members.select("doc_id").distinct(), "doc_id").drop(
            "set_hash"
        ),
        "suspects",
    )
    texts = materialize(select_texts_by_id(docs, signatures), "suspect_texts")
    pairs = members.filter(F.col("doc_id") != F.col("pivot")).select("doc_id", "pivot")
    # Materialize so that no task runs both predicates: each needs its own Python worker, and workers stay alive.
    verified = materialize(
        _filter_candidate_pairs(
            pairs.distinct(), pairs, signatures, minhash.signatures_agree
        ),
        "verified",
    )
    confirmed = _filter_candidate_pairs(verified, verified, texts, minhash.texts_match)
    components = connected_components(confirmed.toDF("node", "other"))

    labelled = _relabel_components(
        distinct_sets.select("set_hash", F.col("doc_id").alias("component")), components
    )
    unresolved = _find_cross_component_candidates(members, components).join(
        texts, "doc_id"
    )
    shingle_sets = materialize(
        unresolved.withColumn("shingles", minhash.shingles(F.col("text"))).drop("text"),
        "sets",
    )
    if not shingle_sets.isEmpty():
        labelled = _relabel_components(
            labelled,
            connected_components(find_cross_component_edges(shingle_sets, minhash)),
        )

    grouped = salted_join(sketches.drop("signature"), labelled, ["set_hash"], "left")
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
    )
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on four-word shingles, keeping the lowest id in each."""
    return group_near_duplicates(read_corpus(spark, data_dir), MinHash(words=4))


def _find_candidate_buckets(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each ``doc_id`` in an LSH ``bucket`` of two or more, with the bucket's ``size`` and ``pivot`` (min id)."""
    width = 2 * minhash.rows
    keys = [
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    banded = distinct_sets.select("doc_id", F.explode(F.array(*keys)).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1), "shared_buckets")
    candidates = banded.filter(
        bloom_might_contain(F.col("bucket"), shared_buckets.select("bucket"))
    )
    return salted_join(candidates, shared_buckets, ["bucket"], left_like=banded)


def _filter_candidate_pairs(
    pairs: DataFrame,
    skew_reference: DataFrame,
    values: DataFrame,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Filter pairs by ``predicate`` on their ``values``. The pivot's is joined last to avoid shuffling its copies."""
    with_doc_value = pairs.join(values.toDF("doc_id", "own"), "doc_id")
    with_both_values = salted_join(
        with_doc_value,
        values.toDF("pivot", "pivots"),
        ["pivot"],
        left_like=skew_reference,
    )
    return with_both_values.filter(predicate(F.col("own"), F.col("pivots"))).select(
        "doc_id", "pivot"
    )


def _relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each merged ``component`` with the lower id it was merged into."""
    joined = salted_join(df, merges.toDF("component", "merged"), ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _find_cross_component_candidates(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Find documents that share a bucket with another component. Skips buckets of two, which were already checked."""
    large_buckets = members.filter(F.col("size") > 2).select("bucket", "doc_id")
    joined = large_buckets.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled = joined.withColumn("component", F.coalesce("component", "doc_id"))
    mixed_buckets = aggregate_by_key(
        labelled, ["bucket"], has_multiple_components().alias("mixed")
    ).filter("mixed")
    candidates = salted_join(
        labelled, mixed_buckets, ["bucket"], "left_semi", left_like=large_buckets
    )
    return candidates.select("doc_id", "component").distinct()
