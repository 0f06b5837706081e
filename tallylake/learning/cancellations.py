"""Predict order cancellation risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.learning.logistic import fit_predict_probability
from tallylake.retail.sales import COMPLETED
from tallylake.retail.staging import stg_orders

CANCELLED_STATUS = "Cancelled"
NUM_HASH_FEATURES = 1024


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add a ``features`` vector using only data available at order time. Feature hashing handles unseen values."""
    feature_cols = {
        "_method": F.lower(F.trim("payment_method")),
        "_ships_elsewhere": F.col("shipping_address") != F.col("billing_address"),
        "_discounted": F.col("discount_amount") > 0,
        "_amount_missing": F.col("total_amount").isNull(),
        "_log_amount": F.log1p(
            F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))
        ),
    }
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return hasher.transform(orders.withColumns(feature_cols))


def predict_cancellation_risk(orders: DataFrame, cut_off: datetime) -> DataFrame:
    """Train on completed or cancelled orders placed before ``cut_off`` and score all orders placed at or after it."""
    orders = with_order_features(orders)
    status = F.col("order_status")
    closed_orders = orders.filter(
        (F.col("order_date") < cut_off) & status.isin(COMPLETED, CANCELLED_STATUS)
    )
    training_set = closed_orders.select(
        "features", (status == CANCELLED_STATUS).cast("int").alias("label")
    )
    scored = fit_predict_probability(
        training_set,
        orders.filter(F.col("order_date") >= cut_off),
        "cancel_probability",
    )
    return scored.select("order_id", "order_date", "cancel_probability")


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = utc(2025, 1, 1)
) -> DataFrame:
    """Train on historical orders and predict the cancellation probability of orders placed at or after ``cut_off``."""
    return predict_cancellation_risk(stg_orders.read(spark, data_dir), cut_off)
