"""Product analytics: market basket analysis, co-purchase ranking and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.baskets import Baskets
from tallylake.operators.sketches import find_frequent_items
from tallylake.retail.staging import stg_order_items


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their confidence and lift."""
    baskets = Baskets(stg_order_items.read(spark, data_dir), "order_id", "product_id")
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    confidence = F.col("pair_orders") / F.col("orders_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.count() / F.col("orders_b"),
        }
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Rank products by weighted PageRank on the co-purchase graph."""
    baskets = Baskets(stg_order_items.read(spark, data_dir), "order_id", "product_id")
    ranked = baskets.neighbour_counts().join(baskets.pagerank(iterations), "item")
    return ranked.toDF("product_id", "neighbour_count", "score")


def approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate which products account for at least ``share`` of all order lines, using a fixed-size sketch."""
    frequent_items = find_frequent_items(
        stg_order_items.read(spark, data_dir), "product_id", share, tolerance
    )
    return frequent_items.toDF("product_id", "approx_lines", "total_lines")
