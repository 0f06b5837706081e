"""Product ratings and purchase verification for reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.asof import as_of_join
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.retail.customers import filter_purchases
from tallylake.retail.staging import stg_order_items, stg_orders, stg_reviews
from tallylake.storage import materialize

MIN_RATING, MAX_RATING = 1, 5
PRIOR_REVIEWS = 10


def has_valid_rating() -> Column:
    """Return a predicate that checks whether ``rating`` is within the valid range."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def compute_review_scores(
    reviews: DataFrame, prior_weight: int = PRIOR_REVIEWS
) -> DataFrame:
    """Compute each product's mean rating and Bayesian average.

    The prior is equivalent to ``prior_weight`` additional reviews at the global mean.
    """
    product_totals = (
        reviews.filter(F.col("product_id").isNotNull() & has_valid_rating())
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("is_verified_purchase").alias("verified_count"),
            F.sum("rating").alias("stars"),
        )
    )
    product_totals = materialize(product_totals, "review_totals")
    global_mean = product_totals.select(F.sum("stars") / F.sum("review_count")).scalar()
    rating_sum = F.col("stars")
    review_count = F.col("review_count")
    return product_totals.select(
        "product_id",
        "review_count",
        "verified_count",
        (rating_sum / review_count).alias("avg_rating"),
        (
            (rating_sum + prior_weight * global_mean) / (review_count + prior_weight)
        ).alias("smoothed_rating"),
    )


def check_review_purchases(
    reviews: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Validate each review's verified-purchase flag against the reviewer's purchase history.

    Return a ``verdict`` and the time of the reviewer's latest purchase of the product as of the review time.
    """
    output_cols = ["review_id", "customer_id", "product_id", "is_verified_purchase"]
    keys = ["customer_id", "product_id"]
    reviewers = reviews.select("customer_id").distinct()
    reviewer_orders = salted_join(
        filter_purchases(orders), reviewers, ["customer_id"], "left_semi"
    )
    lines = salted_join(
        items,
        reviewer_orders.select("order_id", "customer_id", "order_date").distinct(),
        ["order_id"],
    )
    purchases = aggregate_by_key(lines, [*keys, "order_date"]).join(
        aggregate_by_key(reviews, keys), keys, "left_semi"
    )
    joined = as_of_join(
        reviews.select(*output_cols, "created_at"),
        purchases,
        keys,
        "created_at",
        "order_date",
    )
    is_verified = F.col("is_verified_purchase")
    has_order = F.col("last_event_at").isNotNull()
    verdict = (
        F.when(is_verified & has_order, "confirmed")
        .when(is_verified, "unbacked")
        .when(has_order, "unflagged")
    )
    return joined.select(
        *output_cols,
        F.col("last_event_at").alias("last_purchase_at"),
        verdict.otherwise("no_purchase").alias("verdict"),
    )


def product_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings, smoothing those with few reviews towards the global mean."""
    return compute_review_scores(stg_reviews.read(spark, data_dir))


def review_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each review's verified-purchase flag against the reviewer's earlier completed orders."""
    reviews, orders, items = (
        model.read(spark, data_dir)
        for model in (stg_reviews, stg_orders, stg_order_items)
    )
    return check_review_purchases(reviews, orders, items)
