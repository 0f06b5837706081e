"""Tests for the stored payment account jobs. The inline charges and disputes are synthetic."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.learning.fraud import account_fraud_risk, predict_fraud_risk
from tallylake.sources.tables import read_raw
from tallylake.transactions.accounts import (
    account_dispute_rates,
    account_double_charges,
)
from tallylake.transactions.crosscheck_sql import DISPUTE_RATES, DUPLICATE_CHARGES
from tests.support import assert_matches_sql, collect_sorted_rows, write_tables

NEW_YEAR = utc(2025, 1, 1)


def make_transaction(
    transaction_id,
    offset_seconds,
    customer=1,
    product="Tea",
    amount=5,
    status="Completed",
):
    return (
        transaction_id,
        customer,
        NEW_YEAR + timedelta(seconds=offset_seconds),
        product,
        Decimal(amount),
        "Card",
        status,
        "Purchase",
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (account_double_charges, DUPLICATE_CHARGES),
        (account_dispute_rates, DISPUTE_RATES),
    ],
    ids=["double charges", "dispute rates"],
)
def test_reports_match_reference_sql(spark, rough_data, tmp_path, job, sql):
    for data_dir in (rough_data, write_tables(tmp_path)):
        assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_double_charges_are_sessionized_excluding_failures_refunds_and_null_customers(
    spark, tmp_path
):
    rows = [
        make_transaction(1, 0),
        make_transaction(2, 0, product=" Tea"),
        make_transaction(3, 600, status="completed"),
        make_transaction(4, 1201),
    ]
    rows += [
        make_transaction(5, 900, status="Failed"),
        make_transaction(6, 1, amount=6),
        make_transaction(7, 1, customer=2),
    ]
    rows += [
        make_transaction(8, 0, amount=-5),
        make_transaction(9, 0, amount=-5),
        make_transaction(10, 0, None),
        make_transaction(11, 0, None),
    ]
    double_charges_df = account_double_charges(
        spark, write_tables(tmp_path, account_transactions=rows)
    )
    assert collect_sorted_rows(double_charges_df) == [
        (1, "Tea", 5, NEW_YEAR, utc(2025, 1, 1, 0, 10), 3, 10)
    ]


def test_disputed_charge_is_counted_once_in_its_transaction_month(spark, tmp_path):
    rows = [
        make_transaction(1, -1),
        make_transaction(2, 0),
        make_transaction(3, 0),
        make_transaction(4, 0, status="Failed"),
    ]
    claims = [
        (1, "fraud"),
        (1, "faulty"),
        (2, None),
        (4, "fraud"),
        (None, "fraud"),
        (99, "fraud"),
    ]
    disputes = [
        (dispute_id, transaction_id, NEW_YEAR, reason)
        for dispute_id, (transaction_id, reason) in enumerate(claims)
    ]
    data_dir = write_tables(
        tmp_path, account_transactions=rows, transaction_disputes=disputes
    )
    assert collect_sorted_rows(account_dispute_rates(spark, data_dir)) == [
        ("2024-12", "card", 1, 1, 1, 5, 1.0),
        ("2025-01", "card", 2, 1, 0, 5, 0.5),
    ]


def test_model_ranks_future_fraud_high_without_label_leakage(spark, sample_data):
    disputes_df = read_raw(spark, sample_data, "transaction_disputes")
    scored_df = account_fraud_risk(spark, sample_data)
    fraud_labels_df = (
        disputes_df.filter("reason = 'fraud'")
        .select("transaction_id", F.lit(1.0).alias("label"))
        .distinct()
    )
    labeled_df = scored_df.join(fraud_labels_df, "transaction_id", "left").fillna(
        {"label": 0.0}
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(
        labeled_df
    )
    assert auc > 0.75

    transactions_df = read_raw(spark, sample_data, "account_transactions")
    point_in_time_df = predict_fraud_risk(
        transactions_df, disputes_df.filter(F.col("reported_at") < NEW_YEAR), NEW_YEAR
    )
    scores, point_in_time_scores = (
        dict(collect_sorted_rows(df.select("transaction_id", "fraud_probability")))
        for df in (scored_df, point_in_time_df)
    )
    assert scores == pytest.approx(point_in_time_scores, abs=1e-4)


def test_fraud_risk_falls_back_to_base_rate_without_disputes(spark, tmp_path):
    rows = [
        make_transaction(1, 0, customer=None, product=None),
        make_transaction(2, 0, amount=-5),
        {"transaction_id": 3},
    ]
    scored_df = account_fraud_risk(
        spark, write_tables(tmp_path / "few", account_transactions=rows)
    )
    assert collect_sorted_rows(
        scored_df.select("transaction_id", "fraud_probability")
    ) == [(1, 0.5)]
    assert account_fraud_risk(spark, write_tables(tmp_path / "none")).count() == 0
