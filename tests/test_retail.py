"""Tests for the business rules of the retail jobs, using small hand-written tables."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallylake.functions.times import utc
from tallylake.operators import quality
from tallylake.retail import crosscheck_sql, customers, products, sales
from tallylake.retail.checks import run_order_tests
from tallylake.retail.reports import compute_sales_trend
from tallylake.retail.staging import stg_orders
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

NOON = utc(2025, 7, 1, 12)


@pytest.fixture
def shop(spark, tmp_path):
    def make_order(order_id, status="Completed", day=1):
        return {
            "order_id": order_id,
            "status": status,
            "order_date": day and utc(2025, 1, day),
        }

    def make_order_item(order_item_id, order_id, price, product_id=1):
        ids = {
            "order_item_id": order_item_id,
            "order_id": order_id,
            "product_id": product_id,
        }
        return ids | {"quantity": 1, "unit_price": price and Decimal(price)}

    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            *map(make_order, (1, 2, 6, None)),
            make_order(3, "completed"),
            make_order(4, day=2),
            make_order(5, day=None),
        ],
        raw_order_items=[
            make_order_item(2, 1, "10.00"),
            make_order_item(11, 1, "0.01"),
            make_order_item(12, 2, "5.00"),
            make_order_item(13, 2, "99.00", product_id=2),
            make_order_item(1, 3, "7.00"),
            make_order_item(14, 4, None),
            make_order_item(15, 5, "-1.00"),
            make_order_item(16, None, "3.00"),
        ],
        raw_products=[{"product_id": 1, "category_id": 1}, {"product_id": 2}],
        raw_categories=[
            {"category_id": 1, "category_name": "Lamps"},
            {"category_name": "No id"},
        ],
    )
    return sales.SalesTables.read(spark, data_dir)


def test_mart_counts_distinct_completed_orders(shop):
    expected = [
        (None, 1, 1, Decimal("-1.00"), Decimal("-1.00")),
        (date(2025, 1, 1), 2, 3, Decimal("15.01"), Decimal("7.51")),
        (date(2025, 1, 2), 1, 1, None, None),
    ]
    assert (
        collect_sorted_rows(sales.build_daily_sales(sales.build_order_details(shop)))
        == expected
    )
    assert (
        collect_sorted_rows(sales.aggregate_sales_by_day(shop.sold_lines())) == expected
    )


def test_per_product_aggregation_preserves_totals_and_rejects_mark_by(shop):
    totals = shop.sold_lines(per_product=True).select(
        "product_id", "order_count", "copies", "units", "revenue"
    )
    assert collect_sorted_rows(totals) == [(1, 4, 5, 5, Decimal("14.01"))]
    with pytest.raises(ValueError, match="cannot be marked"):
        shop.sold_lines("category_name", mark_by="category_name", per_product=True)


def test_legacy_mart_joins_on_order_item_id_and_counts_rows(shop):
    legacy = sales.build_daily_sales(
        sales.build_order_details(shop, item_key="order_item_id"), count_mode="rows"
    )
    assert collect_sorted_rows(legacy) == [
        (date(2025, 1, 1), 2, 2, Decimal("17.00"), Decimal("8.50"))
    ]
    with pytest.raises(ValueError, match="count_mode"):
        sales.build_daily_sales(sales.build_order_details(shop), count_mode="lines")


def test_fact_table_matches_sql_and_has_single_load_timestamp(spark, rough_data):
    fact = sales.order_details_fact(spark, rough_data)
    assert_matches_sql(
        fact.drop("_loaded_at"),
        crosscheck_sql.ORDER_DETAILS_WITHOUT_LOAD_TIME,
        rough_data,
    )
    [(loaded_at,)] = collect_sorted_rows(fact.select("_loaded_at").distinct())
    assert loaded_at is not None


def test_refresh_recomputes_only_affected_days_and_is_idempotent(shop, warehouse):
    mart = warehouse.table("mart", "sales")
    daily_sales = sales.aggregate_sales_by_day(shop.sold_lines())
    mart.replace(daily_sales.withColumn("order_count", daily_sales.order_count * 0))
    for _ in range(2):
        refreshed = sales.refresh_daily_sales(
            mart, shop, shop.orders.filter("order_id IN (2, 5)")
        )
        actual = collect_sorted_rows(
            refreshed.select("sales_date", "order_count", "refreshed")
        )
        assert actual == [
            (None, 1, True),
            (date(2025, 1, 1), 2, True),
            (date(2025, 1, 2), 0, False),
        ]


def test_sales_trend_fills_missing_days(spark):
    daily_revenue = [
        (date(2025, 1, 31), 5),
        (date(2025, 2, 2), None),
        (date(2025, 2, 7), 2),
        (None, 9),
    ]
    trend = collect_sorted_rows(
        compute_sales_trend(
            make_df(
                spark, "sales_date date, total_revenue decimal(38,2)", daily_revenue
            )
        )
    )
    assert [row[1:] for row in trend] == [
        (5, 5, 5, None),
        *[(0, 5, 0, None)] * 6,
        (2, 2, 2, -3),
    ]


def test_staging_view_reflects_current_source_data(spark, warehouse, tmp_path):
    append_table_file(tmp_path, "raw_orders", [{"order_id": 1, "status": " Odd "}])
    for _ in range(2):
        stg_orders.publish(warehouse, str(tmp_path))
    append_table_file(tmp_path, "raw_orders", [{"order_id": 2}])
    view = spark.table(warehouse.qualify("staging", "stg_orders"))
    assert collect_sorted_rows(view.select("order_id", "order_status")) == [
        (1, " Odd "),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("orders", "statuses", "failed"),
    [
        ([], {}, False),
        ([(1, 10), (2, 99)], {"relationships_customer_id": "warn"}, False),
        ([(None, 10), (None, 10)], {"not_null_order_id": "error"}, True),
    ],
    ids=["empty", "orphan", "null ids"],
)
def test_order_checks_fail_only_on_error_severity(
    spark, warehouse, orders, statuses, failed
):
    customers_df = make_df(spark, "customer_id bigint", [(10,), (10,), (None,)])
    report, any_failed = run_order_tests(
        warehouse,
        make_df(spark, "order_id bigint, customer_id bigint", orders),
        customers_df,
    )
    assert (
        dict(
            collect_sorted_rows(
                report.filter("status != 'pass'").select("test_name", "status")
            )
        )
        == statuses
    )
    assert (report.count(), any_failed) == (5, failed)


@pytest.mark.parametrize(
    ("age", "expected"),
    [
        (-5, (-5, "pass")),
        (21_600.9, (21_600, "pass")),
        (21_601, (21_601, "warn")),
        (86_400, (86_400, "warn")),
        (86_401, (86_401, "error")),
        (216_000, (216_000, "error")),
        (216_001, (None, "error")),
    ],
)
def test_freshness_thresholds(spark, age, expected):
    df = make_df(spark, "loaded timestamp", [(NOON - timedelta(seconds=age),), (None,)])
    snapshot = quality.source_freshness(df, "loaded", NOON)
    timeline = quality.freshness_timeline(df, "loaded", NOON, NOON, timedelta(hours=1))
    assert [
        collect_sorted_rows(check.select("age_seconds", "status"))
        for check in (snapshot, timeline)
    ] == [[expected]] * 2


def test_tied_customers_get_same_rfm_score(spark):
    rows = [(i, 10, 1 + i // 5, Decimal(i)) for i in range(7)]
    schema = (
        "customer_id bigint, recency_days int, frequency bigint, monetary decimal(38,2)"
    )
    scores = [
        row[4:]
        for row in collect_sorted_rows(
            customers.add_rfm_scores(make_df(spark, schema, rows))
        )
    ]
    assert scores == [
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 2),
        (1, 1, 3),
        (1, 1, 3),
        (1, 4, 4),
        (1, 4, 5),
    ]


def test_identity_resolution_is_transitive_and_ignores_placeholders_and_null_ids(spark):
    # These contact details are synthetic.
    accounts = [
        (3, " ANN@example.com", "0"),
        (2, "ann@example.com", "555-010-0100"),
        (1, "n/a", "(555) 0100100"),
        (4, "n/a", "0"),
        (None, "bo@example.com", "5550100100"),
        (5, "bo@example.com", None),
    ]
    clusters = customers.build_identity_clusters(
        make_df(spark, "customer_id bigint, email string, phone string", accounts)
    )
    assert collect_sorted_rows(clusters) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_approx_active_customers_is_within_tolerance_for_every_period(
    spark, rough_data
):
    exact = {
        period: counts
        for period, *counts in collect_sorted_rows(
            run_sql(crosscheck_sql.ACTIVE_CUSTOMERS, rough_data)
        )
    }
    estimates = collect_sorted_rows(
        customers.approx_active_customers(spark, rough_data)
    )
    assert {period: row_count for period, row_count, _ in estimates} == {
        period: row_count for period, (row_count, _) in exact.items()
    }
    assert all(
        abs(estimate - exact[period][1]) <= max(2, 0.05 * exact[period][1])
        for period, _, estimate in estimates
    )


def test_approx_frequent_products_finds_all_heavy_hitters(spark, rough_data):
    exact = dict(
        collect_sorted_rows(run_sql(crosscheck_sql.LINES_PER_PRODUCT, rough_data))
    )
    total = sum(exact.values())
    frequent_products = collect_sorted_rows(
        products.approx_frequent_products(spark, rough_data)
    )
    assert {
        product for product, line_count in exact.items() if line_count >= 0.005 * total
    } <= {row[0] for row in frequent_products}
    for product, estimate, reported_total in frequent_products:
        assert (
            exact[product] >= 0.004 * total
            and abs(estimate - exact[product]) <= 0.001 * total
            and reported_total == total
        )


def test_copurchase_rank_matches_pagerank_on_explicit_edges(spark, small_data):
    edges = collect_sorted_rows(run_sql(crosscheck_sql.COPURCHASE_WEIGHTS, small_data))
    degrees = dict.fromkeys((source for source, _, _ in edges), 0)
    for source, _, _ in edges:
        degrees[source] += 1
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(20):
        prev_scores, scores = scores, dict.fromkeys(degrees, 0.15 / len(degrees))
        for source, target, weight in edges:
            scores[target] += 0.85 * prev_scores[source] * weight
    expected = [(product, degrees[product], score) for product, score in scores.items()]
    assert_same_rows(
        collect_sorted_rows(products.product_copurchase_rank(spark, small_data)),
        expected,
    )
