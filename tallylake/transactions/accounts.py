"""Duplicate charge detection and dispute rates for stored payment accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import MINUTE, month_label, utc_date
from tallylake.operators.frames import all_not_null
from tallylake.operators.sequences import merge_sessions
from tallylake.sources.tables import read_raw

FRAUD = "fraud"


def extract_charges(transactions: DataFrame) -> DataFrame:
    """Return transactions with a positive amount. Trim the product, and trim and lowercase the method and status."""
    normalized_cols = {
        name: F.lower(F.trim(name)) for name in ("payment_method", "transaction_status")
    }
    normalized_cols["product_purchased"] = F.trim("product_purchased")
    return transactions.filter(F.col("amount") > 0).withColumns(normalized_cols)


def find_duplicate_charges(transactions: DataFrame, gap_seconds: int) -> DataFrame:
    """Find sessions of completed charges with the same customer, product and amount, at most ``gap_seconds`` apart.

    ``overcharged`` is the sum of all charges after the first. Charges with a null customer or timestamp are excluded,
    and null products compare as equal. High-volume accounts are pre-aggregated to one row per ``gap_seconds``
    interval before sorting.
    """
    charges = _get_completed_charges(transactions).filter(
        all_not_null("customer_id", "transacted_at")
    )
    key = F.struct("customer_id", "product_purchased", "amount")
    spans = charges.select(key, "transacted_at", "transacted_at", F.lit(1)).toDF(
        "alike", "start", "end", "events"
    )
    duplicate_sessions = merge_sessions(spans, "alike", gap_seconds).filter(
        F.col("events") > 1
    )
    return duplicate_sessions.select(
        "alike.*",
        F.col("start").alias("first_at"),
        F.col("end").alias("last_at"),
        F.col("events").alias("charges"),
        ((F.col("events") - 1) * F.col("alike.amount"))
        .cast("decimal(38,2)")
        .alias("overcharged"),
    )


def compute_dispute_rates(transactions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Compute dispute and fraud claim metrics for completed charges, by charge month and payment method.

    A charge with multiple disputes is counted once. Null months and payment methods form their own groups.
    """
    claims = disputes.groupBy("transaction_id").agg(
        F.bool_or(F.col("reason").eqNullSafe(FRAUD)).alias("is_fraud")
    )
    charges = _get_completed_charges(transactions).join(
        claims, "transaction_id", "left"
    )
    is_disputed = F.col("is_fraud").isNotNull()
    return charges.groupBy(
        month_label(utc_date(F.col("transacted_at"))).alias("month"), "payment_method"
    ).agg(
        F.count("*").alias("charges"),
        F.count_if(is_disputed).alias("disputed"),
        F.count_if("is_fraud").alias("called_fraud"),
        F.sum(F.when(is_disputed, F.col("amount")).otherwise(0))
        .cast("decimal(38,2)")
        .alias("disputed_amount"),
        F.avg(is_disputed.cast("int")).alias("dispute_rate"),
    )


def account_double_charges(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find duplicate charges on each account and the amount to refund."""
    return find_duplicate_charges(
        read_raw(spark, data_dir, "account_transactions"), gap_seconds
    )


def account_dispute_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dispute rate of completed charges by month and payment method."""
    transactions = read_raw(spark, data_dir, "account_transactions")
    return compute_dispute_rates(
        transactions, read_raw(spark, data_dir, "transaction_disputes")
    )


def _get_completed_charges(transactions: DataFrame) -> DataFrame:
    return extract_charges(transactions).filter(
        F.col("transaction_status") == "completed"
    )
