"""Product recommendations based on community detection in the customer-product graph.

Every step scales linearly with the number of purchases. Customers are never scored against the full catalogue and no
product pairs are generated, so an account that has bought every product does not cause a row explosion.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.operators.frames import union_all
from tallylake.operators.ranking import with_row_number
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.retail.customers import filter_purchases
from tallylake.retail.staging import stg_order_items, stg_orders
from tallylake.storage import materialize

PROPAGATION_STEPS = 2
_RANKS_PER_TASK = 10_000
# Votes are summed as integers so the result is order-independent; the low bits are reserved for tie-breaking.
_VOTE_UNITS, _TIE_BREAKERS = 1000, 2**20

# Spark chooses the broadcast side by file size. Tables of ids and counts are many times larger in memory, and the
# estimate ignores rows added by explode, so force a shuffle for every join in this module.
_shuffled_join = partial(salted_join, may_broadcast=False)


def purchase_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count completed order ``lines`` per ``customer_id`` and ``product_id``."""
    buyers = filter_purchases(orders).select("order_id", "customer_id").distinct()
    lines = _shuffled_join(
        items.filter(F.col("product_id").isNotNull()),
        buyers,
        ["order_id"],
        right_repeats=True,
    )
    return lines.groupBy("customer_id", "product_id").agg(F.count("*").alias("lines"))


def detect_communities(history: DataFrame, popularity: DataFrame) -> DataFrame:
    """Assign each customer a ``community`` by label propagation on the bipartite customer-product graph.

    Each customer's initial label is their most distinctive product. In each step, products take the most common label
    among their buyers, then customers take the most common label among their products, down-weighting popular ones.
    """
    edges = materialize(
        _shuffled_join(history, popularity, ["product_id"]), "purchase_graph"
    )
    max_buyers = popularity.select(F.max("buyers")).scalar()
    tf_idf = F.col("lines") * F.log1p(max_buyers / F.col("buyers"))
    customers = _select_top_community(
        edges.withColumn("community", F.col("product_id")),
        "customer_id",
        _weight_to_votes(tf_idf),
    )
    for _ in range(PROPAGATION_STEPS):
        products = _propagate_labels(
            _shuffled_join(edges, customers, ["customer_id"]), "product_id", F.lit(1)
        )
        labelled_edges = _shuffled_join(edges, products, ["product_id"])
        customers = _propagate_labels(
            labelled_edges, "customer_id", F.sqrt(F.col("lines") / F.col("buyers"))
        )
    return customers


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, ranked by popularity within their community.

    Global popularity breaks ties and is the fallback when the community has too few candidates.
    """
    history = materialize(history, "purchase_history")
    popularity = materialize(
        history.groupBy("product_id").agg(F.count("*").alias("buyers")), "popularity"
    )
    communities = detect_communities(history, popularity)
    history = materialize(
        _shuffled_join(history, communities, ["customer_id"]), "communities"
    )

    buyer_counts = aggregate_by_key(
        history, ["community", "product_id"], F.count("*").alias("members")
    )
    order_by = [F.desc("members"), F.desc("buyers"), "product_id"]
    community_ranks = with_row_number(
        buyer_counts.join(popularity.hint("merge"), "product_id"),
        ["community"],
        order_by,
        "place",
    )
    global_ranks = with_row_number(
        popularity.withColumn("members", F.lit(0)), ["members"], order_by, "place"
    )

    # Fetch one extra candidate per purchased product so that enough remain after purchases are filtered out.
    customer_depths = history.groupBy("customer_id", "community").agg(
        (F.count("*") + count).alias("depth")
    )
    customer_depths = materialize(customer_depths, "readers")
    product_counts = aggregate_by_key(
        buyer_counts, ["community"], F.count("*").alias("length")
    )
    fallback_customers = _shuffled_join(
        customer_depths, product_counts, ["community"]
    ).filter(F.col("length") < F.col("depth"))
    candidates = [
        _shuffled_join(
            _explode_ranks(customer_depths), community_ranks, ["community", "place"]
        ),
        _shuffled_join(_explode_ranks(fallback_customers), global_ranks, ["place"]),
    ]
    unpurchased = (
        union_all([*candidates, history])
        .groupBy("customer_id", "product_id")
        .agg(*[F.max(name).alias(name) for name in ("members", "buyers", "lines")])
        .filter(F.col("lines").isNull())
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(*order_by))
    ranked = unpurchased.select(
        "customer_id", rank.alias("recommendation_rank"), "product_id"
    )
    return ranked.filter(F.col("recommendation_rank") <= count)


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = utc(2025, 4, 1)
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on orders before ``cut_off``."""
    orders = stg_orders.read(spark, data_dir).filter(F.col("order_date") < cut_off)
    return recommend(purchase_history(orders, stg_order_items.read(spark, data_dir)))


def _weight_to_votes(weight: Column) -> Column:
    return (weight * _VOTE_UNITS).cast("bigint")


def _propagate_labels(
    labelled_edges: DataFrame, node_col: str, weight: Column
) -> DataFrame:
    vote_totals = labelled_edges.groupBy(node_col, "community").agg(
        F.sum(_weight_to_votes(weight)).alias("votes")
    )
    return _select_top_community(vote_totals, node_col, F.col("votes"))


def _select_top_community(
    candidates: DataFrame, node_col: str, votes: Column
) -> DataFrame:
    """Select the ``community`` with the most votes per node. Break ties by hash to avoid favouring low ids."""
    score = votes * _TIE_BREAKERS + F.pmod(F.xxhash64("community"), _TIE_BREAKERS)
    return aggregate_by_key(
        candidates, [node_col], F.max_by("community", score).alias("community")
    )


def _explode_ranks(depths: DataFrame) -> DataFrame:
    """Explode each row into one per ``place`` from 1 to ``depth``, splitting large ranges across partitions."""
    chunks = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_TASK)))
    )
    chunk_end = F.least("depth", F.col("first") + _RANKS_PER_TASK - 1)
    repartitioned = chunks.repartition(
        depths.sparkSession.sparkContext.defaultParallelism, "customer_id", "first"
    )
    return repartitioned.withColumn("place", F.explode(F.sequence("first", chunk_end)))
