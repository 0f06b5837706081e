"""Exact set-similarity search across connected components, without enumerating document pairs.

Many documents can share a passage or template without matching. Prefix filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008) prunes them in linear time: two sets can only match if they
share one of their rarest shingles. The remaining candidates are grouped into neighbourhoods and compared in tiles of
bounded size. A neighbourhood's largest component is not compared with itself.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.shingles import MinHash
from tallylake.operators.graph import connected_components
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.storage import materialize

# Target shingles per block, and the minimum counted per document when sizing blocks. A tile is a pair of blocks.
BLOCK_SHINGLES = 250_000
MIN_DOC_SHINGLES = 500


def has_multiple_components() -> Column:
    """Return an aggregate expression that is true if a group has more than one distinct ``component``."""
    return F.min("component") != F.max("component")


def find_cross_component_edges(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all components linked by a pair of matching documents.

    ``shingle_sets`` should be materialized and have the columns ``doc_id``, ``component`` and ``shingles``.
    """
    neighbourhoods = connected_components(
        _link_by_rare_shingles(shingle_sets, minhash.threshold)
    )
    members = neighbourhoods.select(
        F.explode(F.array("node", "component")).alias("doc_id"),
        F.col("component").alias("neighbourhood"),
    )
    load = F.greatest(F.size("shingles"), F.lit(MIN_DOC_SHINGLES)).alias("load")
    members = materialize(
        shingle_sets.select("doc_id", "component", load).join(
            members.distinct(), "doc_id"
        ),
        "neighbours",
    )
    tiles = _with_tiles(members, shingle_sets.select("doc_id", "shingles")).groupBy(
        "neighbourhood", "low", "high"
    )
    id_type = shingle_sets.schema["component"].dataType.simpleString()
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, minhash), f"node {id_type}, other {id_type}"
    )


def _link_by_rare_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate edges that put every matching pair from different components in the same neighbourhood.

    Shingles that occur in only one component sort first and can be omitted; the rest are sorted by document frequency.
    The first shingle shared by a matching pair is in the long prefix of both sets and in the short prefix of the
    smaller one.
    """
    postings = shingle_sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = aggregate_by_key(
        postings,
        ["shingle"],
        F.count("*").alias("holders"),
        has_multiple_components().alias("mixed"),
    )
    shared_postings = salted_join(
        postings.drop("component"), shingle_stats.filter("mixed"), ["shingle"]
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ].alias("shared")
    sizes = shingle_sets.select(
        "doc_id", "component", F.size("shingles").cast("long").alias("size")
    )
    sorted_sets = (
        shared_postings.groupBy("doc_id").agg(sorted_shingles).join(sizes, "doc_id")
    )

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = F.ceil(
            F.col("size") * overlap_ratio.numerator / overlap_ratio.denominator
        )
        return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")

    long_prefix = F.posexplode(F.slice("shared", 1, prefix_length(threshold))).alias(
        "position", "shingle"
    )
    short_length = prefix_length(2 * threshold / (1 + threshold)).alias("short_length")
    prefixes = sorted_sets.select("*", short_length).select(
        "doc_id", "component", "short_length", long_prefix
    )
    prefixes = materialize(prefixes, "prefixes")
    is_candidate = has_multiple_components() & F.bool_or(
        F.col("position") < F.col("short_length")
    )
    anchors = aggregate_by_key(
        prefixes,
        ["shingle"],
        F.min("doc_id").alias("other"),
        is_candidate.alias("promising"),
    )
    edges = salted_join(prefixes, anchors.filter("promising"), ["shingle"])
    return edges.select(F.col("doc_id").alias("node"), "other")


def _with_tiles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each shingle set to a ``block`` and replicate it to every tile (``low``, ``high``) that uses the block.

    Blocks of a neighbourhood's largest component (``core``) are numbered last and paired only with non-core blocks.
    """
    component_loads = members.groupBy("neighbourhood", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = aggregate_by_key(
        component_loads,
        ["neighbourhood"],
        F.max(F.struct("load", "component"))["component"].alias("core"),
        F.ceil(F.max("load") / BLOCK_SHINGLES).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("outer_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_core, outer_blocks + F.pmod(doc_hash, core_blocks)).otherwise(
        F.pmod(doc_hash, outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
    )
    member_sets = salted_join(members, layouts, ["neighbourhood"]).join(
        shingle_sets, "doc_id"
    )
    block_pairs = member_sets.select(
        "neighbourhood",
        "component",
        "shingles",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return block_pairs.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare each low-block set with the whole high block (vectorized) and return edges that merge components."""
    shingles = tile["shingles"].combine_chunks()
    encoded = pc.dictionary_encode(shingles.flatten())
    sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
    shingle_sets = np.split(
        encoded.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
    )
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    components = tile["component"].to_numpy()
    merged = components.copy()
    if len(high_rows):
        high_shingles = np.concatenate(
            [shingle_sets[high_row] for high_row in high_rows]
        )
        high_offsets = np.cumsum(sizes[high_rows]) - sizes[high_rows]
        in_low_set = np.zeros(len(encoded.dictionary), np.int32)
        for low_row in low_rows:
            in_low_set[shingle_sets[low_row]] = 1
            overlaps = np.add.reduceat(in_low_set[high_shingles], high_offsets).astype(
                np.int64
            )
            in_low_set[shingle_sets[low_row]] = 0
            matched = merged[
                high_rows[minhash.reaches(overlaps, sizes[high_rows] + sizes[low_row])]
            ]
            merged[np.isin(merged, matched)] = merged[low_row]
    changed = merged != components
    return pa.table({"node": components[changed], "other": merged[changed]})
