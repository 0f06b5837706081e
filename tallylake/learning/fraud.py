"""Fraud risk scoring for charges on stored accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import HOUR, period_number, utc
from tallylake.learning.anomalies import score_transactions
from tallylake.learning.logistic import fit_predict_probability
from tallylake.operators.skew import KeySample, aggregate_by_key, salted_join
from tallylake.sources.tables import read_raw
from tallylake.storage import materialize
from tallylake.transactions.accounts import FRAUD, extract_charges

NUM_HASH_FEATURES = 1024
# Disputes arrive late, so an undisputed charge more recent than this cannot yet be labelled legitimate.
REPORTING_DELAY = timedelta(days=30)


def with_charge_features(charges: DataFrame) -> DataFrame:
    """Add ``features`` comparing each charge with its account's others by amount, method, product and velocity."""
    hour = period_number(F.col("transacted_at"), HOUR)
    key_sample = KeySample(
        charges.withColumn("_hour", hour), "customer_id", "product_purchased", "_hour"
    )
    enriched = score_transactions(charges).withColumn("_hour", hour)
    for count_col, extra_keys in {
        "_all": [],
        "_same_product": ["product_purchased"],
        "_same_hour": ["_hour"],
    }.items():
        group_keys = ["customer_id", *extra_keys]
        counts = aggregate_by_key(
            charges.withColumn("_hour", hour), group_keys, F.count("*").alias(count_col)
        )
        enriched = salted_join(
            enriched, counts, group_keys, "left", left_like=key_sample
        )
    feature_exprs = {
        "_amount_distance": F.abs("amount_z"),
        "_log_amount": F.log1p(F.col("amount").cast("double")),
        "_log_method_share": F.log("method_share"),
        "_log_product_share": F.log(F.col("_same_product") / F.col("_all")),
        "_log_pace": F.log("_same_hour"),
        "_log_activity": F.log("_all"),
        "_hour_of_day": F.pmod("_hour", F.lit(24)).cast("string"),
    }
    input_cols = [
        *feature_exprs,
        "amount_z",
        "payment_method",
        "product_purchased",
        "transaction_status",
        "transaction_type",
    ]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(
        materialize(enriched.withColumns(feature_exprs), "charge_traits")
    )


def predict_fraud_risk(
    transactions: DataFrame, disputes: DataFrame, cut_off: datetime
) -> DataFrame:
    """Train on fraud reported before ``cut_off`` and predict ``fraud_probability`` for charges on or after it.

    Scores are for retrospective ranking: account features include later charges, but labels never use later disputes.
    Refunds and charges with a null timestamp are not scored.
    """
    charges = with_charge_features(extract_charges(transactions))
    transacted_at = F.col("transacted_at")
    fraud_disputes = disputes.filter(
        (F.col("reason") == FRAUD) & (F.col("reported_at") < cut_off)
    )
    fraud_labels = fraud_disputes.select(
        "transaction_id", F.lit(1).alias("label")
    ).distinct()
    mature_charges = charges.filter(transacted_at < cut_off - REPORTING_DELAY).join(
        fraud_labels, "transaction_id", "left"
    )
    train = mature_charges.select("features", F.zeroifnull("label").alias("label"))
    scored = fit_predict_probability(
        train, charges.filter(transacted_at >= cut_off), "fraud_probability"
    )
    return scored.select(
        "transaction_id", "customer_id", "transacted_at", "amount", "fraud_probability"
    )


def account_fraud_risk(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = utc(2025, 1, 1)
) -> DataFrame:
    """Train on past disputes and predict the probability of a fraud report for each charge on or after ``cut_off``."""
    transactions = read_raw(spark, data_dir, "account_transactions")
    return predict_fraud_risk(
        transactions, read_raw(spark, data_dir, "transaction_disputes"), cut_off
    )
