"""Transaction anomaly scoring against per-customer baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.sources.tables import read_raw
from tallylake.storage import materialize
from tallylake.transactions.records import (
    ARCHIVE_TABLE,
    normalize_transactions,
    parse_lines,
)

# Weight of the global prior in each customer's profile, as a pseudo-count of transactions.
PRIOR_TRANSACTIONS = 5
# Floor on the standard deviation of log amounts, so that amounts within about 10% of each other count as similar
# even for a customer who always pays the same amount.
MIN_SPREAD = 0.1
FLAG_SCORE = 8


def score_transactions(
    transactions: DataFrame, threshold: float = FLAG_SCORE
) -> DataFrame:
    """Add anomaly scores that compare each typed transaction with the customer's other transactions.

    ``amount_z`` is the log-scale z-score of the absolute amount relative to ``usual_amount``. ``method_share`` is the
    smoothed share of the customer's transactions with the same payment method. ``anomaly_score`` combines both as a
    negative log-likelihood. Profiles are leave-one-out, so an outlier cannot mask itself. Transactions without a
    customer are compared with the global baseline.
    """
    log_amount = F.log1p(F.abs(F.col("amount").cast("double")))
    df = transactions.withColumns(
        {"_size": log_amount, "_method": F.coalesce("payment_method", F.lit(""))}
    )
    df = materialize(df, "transactions")
    log_amount = F.col("_size")
    row_count, global_mean, global_mean_sq = df.agg(
        F.count("*"), F.avg(log_amount), F.avg(log_amount * log_amount)
    ).first()

    customer_stats = aggregate_by_key(
        df,
        ["customer_id"],
        F.count("*").alias("_rows"),
        F.count(log_amount).alias("_sized"),
        F.sum(log_amount).alias("_sum"),
        F.sum(log_amount * log_amount).alias("_squares"),
    )
    customer_method_counts = aggregate_by_key(
        df, ["customer_id", "_method"], F.count("*").alias("_alike")
    )
    method_shares = aggregate_by_key(
        df,
        ["_method"],
        F.try_divide(F.count("*"), F.lit(row_count)).alias("_overall_share"),
    )

    def smoothed_mean(sample_sum, sample_count, prior_mean):
        total = F.zeroifnull(sample_sum) + PRIOR_TRANSACTIONS * F.lit(prior_mean)
        return total / (F.zeroifnull(sample_count) + PRIOR_TRANSACTIONS)

    row_value = F.zeroifnull(log_amount)
    other_count = F.col("_sized") - log_amount.isNotNull().cast("int")
    mean = smoothed_mean(F.col("_sum") - row_value, other_count, global_mean)
    variance = (
        smoothed_mean(
            F.col("_squares") - row_value * row_value, other_count, global_mean_sq
        )
        - mean * mean
    )
    score = F.zeroifnull(F.col("amount_z") ** 2 / 2) - F.log("method_share")
    enriched = salted_join(df, customer_stats, ["customer_id"], "left")
    enriched = salted_join(
        enriched,
        customer_method_counts,
        ["customer_id", "_method"],
        "left",
        left_like=df,
    )
    scored = salted_join(enriched, method_shares, ["_method"], left_like=df).select(
        *transactions.columns,
        F.expm1(mean).alias("usual_amount"),
        (
            (log_amount - mean) / F.sqrt(F.greatest(variance, F.lit(MIN_SPREAD**2)))
        ).alias("amount_z"),
        smoothed_mean(
            F.col("_alike") - 1, F.col("_rows") - 1, F.col("_overall_share")
        ).alias("method_share"),
    )
    return scored.withColumns({"anomaly_score": score, "is_flagged": score > threshold})


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by its deviation from the customer's baseline, for fraud detection."""
    typed = normalize_transactions(
        parse_lines(read_raw(spark, data_dir, ARCHIVE_TABLE))
    )
    return score_transactions(
        typed.select(
            "file_name", "line_no", "customer_id", "dt", "amount", "payment_method"
        )
    )
