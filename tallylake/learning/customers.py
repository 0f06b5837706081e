"""Customer segmentation and churn prediction."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import DAY, seconds_between, utc
from tallylake.learning.logistic import fit_predict_probability
from tallylake.retail.customers import REPORT_DATE, customer_value, filter_purchases
from tallylake.retail.staging import stg_orders
from tallylake.storage import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
CHURN_HORIZON = timedelta(days=90)


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to the ``customer_value`` output, using log-transformed, standardised RFM features."""
    customers = materialize(customers, "customer_value")
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = customers.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
        if stddev
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def build_churn_examples(
    orders: DataFrame, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Build per-customer ``features`` from orders before ``cut_off`` and a churn ``label`` for the next ``horizon``."""
    order_date = F.col("order_date")
    distinct_orders = (
        filter_purchases(orders)
        .filter(order_date < cut_off + horizon)
        .groupBy("customer_id", "order_id")
        .agg(
            F.min(
                F.when(
                    order_date < cut_off,
                    seconds_between(order_date, F.lit(cut_off)) / DAY,
                )
            ).alias("days_ago"),
            F.bool_or(order_date >= cut_off).alias("is_later"),
        )
    )
    days_ago = F.col("days_ago")
    recent_order_counts = [F.count_if(days_ago < days) for days in (90, 180)]
    feature_cols = [
        F.min(days_ago),
        F.max(days_ago),
        F.count(days_ago),
        *recent_order_counts,
    ]
    customers = distinct_orders.groupBy("customer_id").agg(
        F.count(days_ago).alias("prior_orders"),
        F.array(*map(F.log1p, feature_cols)).alias("habits"),
        (~F.bool_or("is_later")).cast("int").alias("label"),
    )
    return customers.filter(F.col("prior_orders") > 0).withColumn(
        "features", array_to_vector(F.col("habits"))
    )


def predict_churn(
    orders: DataFrame, cut_off: datetime, horizon: timedelta = CHURN_HORIZON
) -> DataFrame:
    """Predict each past buyer's probability of completing no order within ``horizon`` after ``cut_off``.

    Training uses a cut-off one horizon earlier, the latest with fully observed labels. Orders on or after ``cut_off``
    are excluded.
    """
    history = orders.filter(F.col("order_date") < cut_off)
    train = materialize(
        build_churn_examples(history, cut_off - horizon, horizon).select(
            "features", "label"
        ),
        "churn",
    )
    scored = fit_predict_probability(
        train, build_churn_examples(history, cut_off, horizon), "churn_probability"
    )
    return scored.select("customer_id", "prior_orders", "churn_probability")


def customer_segments_learned(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        customer_value(stg_orders.read(spark, data_dir), report_date)
    )


def customer_churn_prediction(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = utc(2025, 4, 1)
) -> DataFrame:
    """Predict which past buyers will complete no order in the 90 days from ``cut_off``."""
    return predict_churn(stg_orders.read(spark, data_dir), cut_off)
