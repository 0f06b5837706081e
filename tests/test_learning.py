"""Tests for the ML models: accuracy on held-out data and data leakage checks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.learning import (
    anomalies,
    cancellations,
    customers,
    forecast,
    ratings,
    recommendations,
)
from tallylake.retail.crosscheck_sql import (
    CUSTOMER_PRODUCTS,
    PURCHASES,
    RFM_SCORES,
    SALES_LINES,
    STAGED_ORDERS,
)
from tallylake.retail.staging import stg_orders, stg_reviews
from tallylake.sources.schemas import TABLES
from tallylake.storage import materialize
from tallylake.transactions.crosscheck_sql import RECORDS
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    run_sql,
)

NEW_YEAR, APRIL = utc(2025, 1, 1), utc(2025, 4, 1)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data(request):
    return sample_data_dir(request.param)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_have_low_within_cluster_variance(spark, data, record_property):
    segments_df = customers.customer_segments_learned(spark, data)
    assert collect_sorted_rows(segments_df.drop("segment")) == [
        row[:4] for row in collect_sorted_rows(run_sql(RFM_SCORES, data))
    ]
    segments_pdf = segments_df.toPandas()
    features = np.log1p(
        segments_pdf[list(customers.RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features, labels = (features - features.mean(0)) / features.std(
        0
    ), segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    distances = (
        (features[:, None] - [features[labels == label].mean(0) for label in range(5)])
        ** 2
    ).sum(2)
    unexplained_variance = (
        distances[np.arange(len(labels)), labels].sum() / (features**2).sum()
    )
    record_property("unexplained", unexplained_variance)
    assert (
        distances.argmin(1) == labels
    ).mean() >= 0.95 and unexplained_variance <= 0.45


@pytest.mark.parametrize("kinds", [1, 3, 60])
def test_identical_features_share_a_segment_at_low_cardinality(spark, kinds):
    # Most customers have identical features, frequency is constant, and negative values are clipped to zero.
    rows = [(i, i % kinds if i < 120 else -i, 1, -5) for i in range(400)]
    schema = (
        "customer_id bigint, recency_days int, frequency bigint, monetary decimal(38,2)"
    )
    segmented = collect_sorted_rows(
        customers.segment_customers(make_df(spark, schema, rows))
    )
    assert len(segmented) == len(rows)
    assert (
        len({(max(recency, 0), segment) for _, recency, _, _, segment in segmented})
        == kinds
    )
    assert len({segment for *_, segment in segmented}) == min(kinds, 5)


def test_single_class_training_data_falls_back_to_base_rate(spark):
    def make_order(order_id, customer_id, order_date):
        return {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_date": order_date,
            "status": "Completed",
        }

    rows = [make_order(1, 1, utc(2024, 1, 1))] * 2 + [
        make_order(2, 2, NEW_YEAR),
        make_order(None, 3, NEW_YEAR),
        make_order(4, 4, None),
    ]
    orders = stg_orders(make_df(spark, TABLES["raw_orders"], rows))
    assert collect_sorted_rows(customers.predict_churn(orders, APRIL)) == [
        (1, 1, 2 / 3),
        (2, 1, 2 / 3),
    ]
    assert collect_sorted_rows(
        cancellations.predict_cancellation_risk(orders, NEW_YEAR)
    ) == [(None, NEW_YEAR, 0.25), (2, NEW_YEAR, 0.25)]


def test_orders_with_null_or_unseen_values_are_scored(spark):
    outcomes = [("Cash", "Cancelled"), ("Card", "Completed")] * 10
    train_rows = [
        {"order_date": utc(2024, 1, 1), "payment_method": method, "status": status}
        for method, status in outcomes
    ]
    methods = [" CASH ", "card", "Barter", None]
    test_rows = [
        {"order_id": key, "order_date": NEW_YEAR, "payment_method": method}
        for key, method in enumerate(methods)
    ]
    scored = cancellations.predict_cancellation_risk(
        stg_orders(make_df(spark, TABLES["raw_orders"], train_rows + test_rows)),
        NEW_YEAR,
    )
    cash, card, unseen, missing = (
        probability for *_, probability in collect_sorted_rows(scored)
    )
    assert 0 < card < min(unseen, missing) <= max(unseen, missing) < cash < 1


def test_churn_model_beats_random_baseline(spark, data, record_property):
    predictions = customers.customer_churn_prediction(spark, data).toPandas()
    purchases = run_sql(PURCHASES, data).to_pandas()
    prior_order_counts = (
        purchases[purchases.order_date < APRIL]
        .groupby("customer_id")
        .order_id.nunique()
    )
    assert (
        dict(zip(predictions.customer_id, predictions.prior_orders))
        == prior_order_counts.to_dict()
    )
    retained_ids = purchases[
        (purchases.order_date >= APRIL)
        & (purchases.order_date < APRIL + timedelta(days=90))
    ].customer_id
    auc = area_under_roc(
        predictions.churn_probability, ~predictions.customer_id.isin(retained_ids)
    )
    record_property("area", auc)
    assert predictions.churn_probability.between(0, 1).all() and auc >= 0.63


def test_churn_model_ignores_orders_after_cutoff(spark, small_data):
    orders = stg_orders.read(spark, small_data)
    prior_orders = orders.where(F.col("order_date") < APRIL)
    assert_same_rows(
        collect_sorted_rows(customers.predict_churn(orders, APRIL)),
        collect_sorted_rows(customers.predict_churn(prior_orders, APRIL)),
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, data, record_property
):
    scored = cancellations.order_cancellation_risk(spark, data).toArrow().to_pandas()
    orders = run_sql(STAGED_ORDERS, data).to_pandas()
    holdout = orders[orders.order_date >= NEW_YEAR]
    join_keys = ["order_id", "order_date"]
    assert len(scored) == len(holdout) and scored.cancel_probability.between(0, 1).all()
    labeled = holdout[holdout.order_status.isin(["Cancelled", "Completed"])].merge(
        scored.drop_duplicates(join_keys), on=join_keys
    )
    is_cancelled = labeled.order_status == "Cancelled"
    auc = area_under_roc(labeled.cancel_probability, is_cancelled)
    record_property("area", auc)
    assert (
        auc >= 0.68
        and abs(labeled.cancel_probability.mean() - is_cancelled.mean()) <= 0.04
    )


def test_cancellation_model_has_no_target_leakage(spark, small_data):
    orders = stg_orders.read(spark, small_data)
    is_before_cutoff = F.col("order_date") < NEW_YEAR
    masked_orders = orders.withColumns(
        {
            name: F.when(is_before_cutoff, F.col(name))
            for name in ("order_status", "updated_at")
        }
    )
    assert_same_rows(
        *[
            collect_sorted_rows(cancellations.predict_cancellation_risk(df, NEW_YEAR))
            for df in (orders, masked_orders)
        ]
    )


def test_rating_model_beats_mean_baseline(spark, data, record_property):
    predictions = ratings.review_rating_prediction(spark, data).toArrow().to_pandas()
    reviews = pd.read_parquet(f"{data}/raw_reviews.parquet")
    train_reviews = reviews[
        reviews.rating.between(1, 5) & (reviews.created_at < NEW_YEAR)
    ]
    assert (
        len(predictions) == len(reviews) - len(train_reviews)
        and predictions.predicted_rating.between(1, 5).all()
    )
    rated = predictions[predictions.rating.between(1, 5)]
    relative_mae = (rated.predicted_rating - rated.rating).abs().mean() / (
        train_reviews.rating.mean() - rated.rating
    ).abs().mean()
    record_property("error", relative_mae)
    assert relative_mae <= 0.75


def test_equivalent_texts_get_same_predicted_rating(spark):
    titles = {5: "good", 1: "not good"}
    train_rows = [
        {"rating": rating, "title": title, "created_at": utc(2024, 1, 1)}
        for rating, title in titles.items()
    ]
    texts = [
        ("NOT Good", None),
        ("not good", ""),
        (None, None),
        ("", ""),
        ("good", None),
    ]
    test_rows = [
        {"review_id": key, "title": title, "comment_text": text}
        for key, (title, text) in enumerate(texts)
    ]
    reviews = stg_reviews(
        make_df(spark, TABLES["raw_reviews"], train_rows * 5 + test_rows)
    )
    predictions = [
        row[-1]
        for row in collect_sorted_rows(ratings.predict_ratings(reviews, NEW_YEAR))
    ]
    assert (
        predictions[0] == predictions[1] < 2
        and predictions[2] == predictions[3]
        and predictions[4] > 4
    )


def test_recommendations_beat_popularity_baseline(spark, data, record_property):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, order_date in collect_sorted_rows(
        run_sql(CUSTOMER_PRODUCTS, data)
    ):
        (history if order_date < APRIL else holdout)[customer].add(product)
    for customer, rank, product in collect_sorted_rows(
        recommendations.product_recommendations(spark, data)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        baseline = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]) - purchased)
            == len(baseline)
        )
        hits += len(holdout[customer].intersection(recommended[customer]))
        baseline_hits += len(holdout[customer].intersection(baseline))
    record_property("hits", hits / baseline_hits)
    assert hits > baseline_hits


def test_recommendations_are_limited_to_unpurchased_products(spark):
    purchases = {1: range(30), 2: range(28), 3: [29]}
    history = [
        (customer, product, 1)
        for customer, products in purchases.items()
        for product in products
    ]
    recommended = recommendations.recommend(
        make_df(spark, "customer_id bigint, product_id bigint, lines bigint", history)
    )
    assert collect_sorted_rows(recommended) == [
        (2, 1, 29),
        (2, 2, 28),
        *[(3, product + 1, product) for product in range(10)],
    ]


def test_recommendations_do_not_broadcast_orders_customers_or_products(
    spark, small_data, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    plans.append(
        get_executed_plan(recommendations.product_recommendations(spark, small_data))
    )
    assert not re.findall(
        r"BroadcastHashJoin .*\b(order_id|customer_id|product_id|place)#",
        "\n".join(plans),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data, record_property):
    start, actual_units = date(2025, 5, 1), Counter()
    for line in (
        run_sql(SALES_LINES, data)
        .select(["category_id", "sales_date", "quantity"])
        .to_pylist()
    ):
        actual_units[line["category_id"], line["sales_date"]] += line["quantity"] or 0
    rows = collect_sorted_rows(forecast.category_demand_forecast(spark, data))
    predictions = {(category, day): value for category, day, value in rows}
    known_categories = {
        category for category, day in actual_units if day and day < start
    }
    baseline = {
        (category, start + timedelta(offset)): actual_units[
            category, start + timedelta(offset % 7 - 7)
        ]
        for category in known_categories
        for offset in range(28)
    }
    assert predictions.keys() == baseline.keys() and min(predictions.values()) >= 0
    model_sse, baseline_sse = (
        sum((value - actual_units[key]) ** 2 for key, value in estimates.items())
        for estimates in (predictions, baseline)
    )
    record_property("error", model_sse / baseline_sse)
    assert model_sse <= 0.9 * baseline_sse


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    start = date(2025, 5, 1)
    weekly_pattern = [10, 10, 20, 0, 10, 10, 10]
    history = [
        (1, start + timedelta(day), 500 if day == -20 else weekly_pattern[day % 7])
        for day in range(-280, 0)
    ]
    lines = make_df(spark, "category_id bigint, sales_date date, units bigint", history)
    assert [
        row[2] for row in collect_sorted_rows(forecast.forecast_demand(lines, start))
    ] == pytest.approx(weekly_pattern * 4, rel=0.01)


@pytest.mark.parametrize(
    ("units", "expected"), [(4, 4.0), (0, 0.0), (None, 0.0), (-3, 0.0)]
)
def test_single_day_of_history_gives_flat_forecast(spark, units, expected):
    lines = make_df(
        spark,
        "category_id bigint, sales_date date, units bigint",
        [(1, date(2025, 4, 30), units)],
    )
    predictions = collect_sorted_rows(forecast.forecast_demand(lines, date(2025, 5, 1)))
    assert [value for _, _, value in predictions] == pytest.approx([expected] * 28)


def test_anomaly_scores_use_per_customer_baseline(spark):
    normal_rows = [("small", 10 + i % 3, "Cash") for i in range(300)]
    normal_rows += [("large", 900 + i, "Card") for i in range(300)]
    edge_cases = [
        ("small", 1000, "Cash"),
        ("small", 11, "Card"),
        ("new", 50, "Card"),
        (None, None, None),
    ]
    rows = [
        (row_id, customer, amount and Decimal(amount), method)
        for row_id, (customer, amount, method) in enumerate(edge_cases + normal_rows)
    ]
    transactions = make_df(
        spark,
        "number int, customer_id string, amount decimal(18,2), payment_method string",
        rows,
    )
    scored = collect_sorted_rows(
        anomalies.score_transactions(transactions).select(
            "number", "anomaly_score", "is_flagged"
        )
    )
    assert [row_id for row_id, _, is_flagged in scored if is_flagged] == [0]
    assert scored[1][1] > 2 * max(score for _, score, _ in scored[len(edge_cases) :])


def test_every_transaction_gets_a_score(spark, sample_data):
    scores = (
        anomalies.transaction_anomaly_scores(spark, sample_data).toArrow().to_pandas()
    )
    assert len(scores) == run_sql(RECORDS, sample_data).num_rows
    assert (
        np.isfinite(scores.anomaly_score).all() and 0 < scores.is_flagged.mean() < 0.02
    )
