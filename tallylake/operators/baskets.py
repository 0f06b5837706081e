"""Exact co-occurrence of items in baskets of any size.

A basket of n items produces n * n pairs, so one very large basket would skew a self-join. Only narrow baskets, which
fit in one tile of bounded size, are exploded directly into pairs. An item's widest baskets are never expanded: their
contribution is derived from their size and from membership lookups. The rest are expanded by tile across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.basket_rank import basket_pagerank
from tallylake.operators.frames import all_not_null
from tallylake.operators.skew import (
    hot_keys,
    aggregate_by_key,
    salted_join,
    split_by_keys,
)
from tallylake.storage import materialize

TILE_SIZE = 256


class Baskets:
    """The distinct items of each basket, materialized once for co-occurrence queries. Both IDs must be integers."""

    def __init__(
        self, rows: DataFrame, basket: str, item: str, tile_size: int = TILE_SIZE
    ) -> None:
        entries = (
            rows.filter(all_not_null(basket, item))
            .select(basket, item)
            .toDF("basket", "item")
        )
        wide_baskets = hot_keys(entries, ["basket"], tile_size)
        self._tile_size = tile_size
        self._any_wide = wide_baskets is not None
        if self._any_wide:
            wide_entries, entries = split_by_keys(entries, wide_baskets)
            wide_entries = wide_entries.distinct()
            basket_sizes = aggregate_by_key(
                wide_entries, ["basket"], F.count("*").alias("size")
            )
            self._wide = materialize(
                wide_entries.join(basket_sizes, "basket"), "wide_baskets"
            )
        else:
            self._wide = entries.withColumn("size", F.lit(0)).limit(0)
        members = F.sort_array(F.collect_set("item")).alias("members")
        self._narrow = materialize(
            entries.groupBy("basket").agg(members), "narrow_baskets"
        )
        self._entries = self._wide.union(
            self._narrow.select("basket", F.explode("members"), F.size("members"))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self._narrow.select("basket")
            .union(self._wide.select("basket").distinct())
            .count()
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs (``item`` < ``partner``) that co-occur in at least ``min_support`` baskets.

        ``together`` is the pair's support count; ``item_baskets`` and ``partner_baskets`` are those of each item. A
        frequent pair must share a basket outside the ``min_support - 1`` widest of either item, so those are skipped
        during candidate generation and only looked up for candidates found in other baskets.
        """
        widest_entries, remaining_entries = self._hold_widest(
            self._wide, min_support - 1
        )
        wide_pairs = self._partners(remaining_entries, remaining_entries).filter(
            F.col("item") < F.col("partner")
        )
        pair_counts = (
            self._narrow_pairs()
            .union(wide_pairs)
            .groupBy("item", "partner")
            .agg(F.count("*").alias("together"))
        )
        if self._any_wide:
            pair_counts = self._add_held_baskets(
                materialize(pair_counts, "candidate_pairs"), widest_entries
            )
        item_support = aggregate_by_key(
            self._entries, ["item"], F.count("*").alias("item_baskets")
        )
        return (
            pair_counts.filter(F.col("together") >= min_support)
            .join(item_support, "item")
            .join(item_support.toDF("partner", "partner_baskets"), "partner")
            .select("item", "partner", "together", "item_baskets", "partner_baskets")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (``neighbours``) of every ``item`` that has at least one.

        Neighbours are the union of the other members of an item's wide baskets and its partners in narrow baskets.
        """
        reversed_pair = F.struct(
            F.col("partner").alias("item"), F.col("item").alias("partner")
        )
        edges = (
            self._narrow_pairs()
            .distinct()
            .select(F.inline(F.array(F.struct("item", "partner"), reversed_pair)))
        )
        partial_counts = (
            self._wide_terms(materialize(edges, "links"))
            if self._any_wide
            else edges.select("item", F.lit(1))
        )
        counts = (
            partial_counts.toDF("item", "term")
            .groupBy("item")
            .agg(F.sum("term").alias("neighbours"))
        )
        return counts.filter(F.col("neighbours") > 0)

    def pagerank(self, iterations: int, damping: float = 0.85) -> DataFrame:
        """Compute the PageRank ``score`` of every ``item`` that shares a basket, weighted by co-occurrence count.

        The item-to-item edges are never built, so the cost of an iteration is linear in the number of entries.
        """
        return basket_pagerank(
            self._entries.filter(F.col("size") > 1), iterations, damping
        )

    def _narrow_pairs(self) -> DataFrame:
        items = self._narrow.select(
            "members", F.posexplode("members").alias("index", "item")
        )
        later_members = F.slice("members", F.col("index") + 2, F.size("members"))
        return items.select("item", F.explode(later_members).alias("partner"))

    def _wide_terms(self, edges: DataFrame) -> DataFrame:
        """Terms that add up to each item's neighbours, given its ``links`` in narrow baskets.

        Items that lie in the same wide baskets are of one ``kind``, and the lowest stands in for all of them. The
        union of a kind's baskets is thus measured once: its widest basket, plus the kinds met only in the others.
        """
        hashes = [
            F.bit_xor(F.xxhash64("basket", F.lit(seed))).alias(f"hash_{seed}")
            for seed in (0, 1)
        ]
        signatures = materialize(self._wide.groupBy("item").agg(*hashes), "basket_sets")
        classes = aggregate_by_key(
            signatures,
            ["hash_0", "hash_1"],
            F.min("item").alias("kind"),
            F.count("*").alias("weight"),
        )
        item_to_class = materialize(
            salted_join(signatures, classes, ["hash_0", "hash_1"]).select(
                "item", "kind"
            ),
            "kinds",
        )

        entries = self._wide.join(
            item_to_class.filter(F.col("item") == F.col("kind")), "item", "left_semi"
        )
        entries = materialize(
            entries.withColumnRenamed("size", "items"), "kind_entries"
        )
        entries = salted_join(
            entries,
            aggregate_by_key(entries, ["basket"], F.count("*").alias("size")),
            ["basket"],
        )
        widest_entries, remaining_entries = self._hold_widest(entries, 1)
        class_pairs = (
            self._partners(remaining_entries, entries)
            .distinct()
            .join(widest_entries, "item")
        )
        extra_pairs = class_pairs.join(
            entries.select("basket", F.col("item").alias("partner")),
            ["basket", "partner"],
            "left_anti",
        )
        extra_pairs = materialize(
            extra_pairs.select(
                F.col("item").alias("kind"), F.col("partner").alias("other")
            ),
            "met_kinds",
        )
        widest_baskets = widest_entries.select(
            F.col("item").alias("kind"), "basket", "items"
        )
        union_sizes = extra_pairs.join(
            classes.select(F.col("kind").alias("other"), "weight"), "other"
        ).select("kind", "weight")
        union_sizes = aggregate_by_key(
            union_sizes.union(widest_baskets.select("kind", "items")),
            ["kind"],
            F.sum("weight").alias("reach"),
        )

        wide_item_edges = salted_join(edges, item_to_class, ["item"])
        duplicates_in_widest = self._found_in_wide_basket(
            salted_join(wide_item_edges, widest_baskets, ["kind"]), "partner"
        )
        class_edges = salted_join(
            wide_item_edges,
            item_to_class.toDF("partner", "other"),
            ["partner"],
            left_like=edges,
        )
        duplicates_in_others = salted_join(
            class_edges, extra_pairs, ["kind", "other"], "left_semi"
        )
        return (
            salted_join(item_to_class, union_sizes, ["kind"])
            .select("item", F.col("reach") - 1)
            .union(edges.select("item", F.lit(1)))
            .union(duplicates_in_widest.select("item", F.lit(-1)))
            .union(duplicates_in_others.select("item", F.lit(-1)))
        )

    def _hold_widest(
        self, entries: DataFrame, top_n: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split wide-basket entries into those of each item's ``top_n`` widest baskets and the rest."""
        if not self._any_wide:
            return entries, entries
        size_rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("size"), "basket")
        )
        top_ranked = (
            entries.withColumn("place", size_rank)
            .filter(F.col("place") <= top_n)
            .drop("place")
        )
        widest_entries = materialize(top_ranked, "widest_baskets")
        return widest_entries, entries.join(
            widest_entries, ["basket", "item"], "left_anti"
        )

    def _tile(self, member_col: str, size_col: str) -> Column:
        """Hash a group's members into enough tiles that each has roughly ``tile_size`` members."""
        return F.pmod(
            F.xxhash64(member_col), F.ceil(F.col(size_col) / self._tile_size)
        ).alias("tile")

    def _tiles(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("basket", self._tile("item", "size")).agg(
            F.collect_list("item").alias("members")
        )

    def _partners(
        self, item_entries: DataFrame, partner_entries: DataFrame
    ) -> DataFrame:
        """Return an (``item``, ``partner``) row for each item entry and each partner entry in the same basket."""
        last_tile = F.ceil(F.col("size") / self._tile_size) - 1
        # Force a shuffle to distribute a basket's tiles; a broadcast join would keep them in the tasks that read it.
        return (
            item_entries.select(
                "basket",
                "item",
                F.explode(F.sequence(F.lit(0), last_tile)).alias("tile"),
            )
            .join(self._tiles(partner_entries).hint("merge"), ["basket", "tile"])
            .select("item", F.explode("members").alias("partner"))
        )

    def _add_held_baskets(
        self, pair_counts: DataFrame, widest_entries: DataFrame
    ) -> DataFrame:
        widest_by_partner = widest_entries.withColumnRenamed("item", "partner")
        item_matches = self._found_in_wide_basket(
            salted_join(pair_counts, widest_entries, ["item"]), "partner"
        )
        partner_matches = self._found_in_wide_basket(
            salted_join(pair_counts, widest_by_partner, ["partner"]), "item"
        )
        shared_baskets = (
            item_matches.unionByName(partner_matches)
            .select("item", "partner", "basket")
            .distinct()
        )
        partial_counts = pair_counts.union(
            shared_baskets.select("item", "partner", F.lit(1))
        )
        return partial_counts.groupBy("item", "partner").agg(
            F.sum("together").alias("together")
        )

    def _found_in_wide_basket(
        self, candidates: DataFrame, member_col: str
    ) -> DataFrame:
        members = self._wide.select("basket", F.col("item").alias(member_col))
        return candidates.join(members, ["basket", member_col], "left_semi")
