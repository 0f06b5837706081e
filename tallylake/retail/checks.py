"""Data tests, audits and reconciliations for the retail tables."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import MONEY_TOTAL, total_or_zero
from tallylake.functions.times import utc
from tallylake.operators.frames import all_not_null, union_all
from tallylake.operators.profile import column_profile
from tallylake.operators.quality import (
    PASS,
    WARN,
    DataTest,
    check_duplicate_counts,
    check_not_null,
    check_relationships,
    check_report,
    check_unique,
    freshness_timeline,
    has_errors,
    relationship_summary,
)
from tallylake.operators.skew import salted_join
from tallylake.retail.staging import (
    stg_categories,
    stg_customers,
    stg_order_items,
    stg_orders,
)
from tallylake.sinks.catalog import Warehouse
from tallylake.sources.schemas import RETAIL_TABLES
from tallylake.sources.tables import read_raw

log = logging.getLogger(__name__)

AUDIT = "audit"
REQUIRED_ORDER_COLUMNS = ("order_id", "customer_id")
# (child table, key column, parent table). The key column has the same name in both tables.
FOREIGN_KEYS = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_products", "category_id", "raw_categories"),
    ("raw_reviews", "customer_id", "raw_customers"),
    ("raw_reviews", "product_id", "raw_products"),
    ("raw_inventory_logs", "product_id", "raw_products"),
)


def order_tests(orders: DataFrame, customers: DataFrame) -> list[DataTest]:
    """Return the data tests for staged orders. Unknown customers are only a warning, as they may arrive late."""
    return [
        *[
            DataTest(f"not_null_{column}", check_not_null(orders, column))
            for column in REQUIRED_ORDER_COLUMNS
        ],
        DataTest("unique_order_id", check_unique(orders, "order_id")),
        DataTest(
            "repeated_order_id_counts", check_duplicate_counts(orders, "order_id")
        ),
        DataTest(
            "relationships_customer_id",
            check_relationships(orders, "customer_id", customers),
            WARN,
        ),
    ]


def run_order_tests(
    warehouse: Warehouse, orders: DataFrame, customers: DataFrame
) -> tuple[DataFrame, bool]:
    """Run all order tests and store the report. Return the report and whether any error-level test failed."""
    report = warehouse.table(AUDIT, "order_tests").replace(
        check_report(order_tests(orders, customers))
    )
    failed = has_errors(report)
    if failed:
        log.warning(
            "An error-level test of the orders failed; see %s",
            warehouse.qualify(AUDIT, "order_tests"),
        )
    return report, failed


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with ``no_lines``, a ``subtotal`` that differs from the line sum, or an inconsistent ``total``."""
    lines = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    subtotal = F.zeroifnull("subtotal")
    discount = F.zeroifnull("discount_amount")
    tax = F.zeroifnull("tax_amount")
    shipping = F.zeroifnull("shipping_cost")
    lines_total = total_or_zero(F.col("lines_total"))
    expected_total = subtotal - discount + tax + shipping
    failure_reason = (
        F.when(F.col("line_count").isNull(), "no_lines")
        .when(~lines_total.eqNullSafe(F.col("subtotal")), "subtotal")
        .when(~expected_total.eqNullSafe(F.col("total_amount")), "total")
    )
    return (
        salted_join(
            orders.filter(F.col("order_id").isNotNull()), lines, ["order_id"], "left"
        )
        .filter(failure_reason.isNotNull())
        .select(
            "order_id",
            failure_reason.alias("problem"),
            F.zeroifnull("line_count").alias("line_count"),
            lines_total.alias("lines_total"),
            "subtotal",
            expected_total.cast(MONEY_TOTAL).alias("expected_total"),
            "total_amount",
        )
    )


def orders_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on staged orders and report pass, warn or error for each."""
    orders = stg_orders.read(spark, data_dir)
    customers = stg_customers.read(spark, data_dir)
    report, _ = run_order_tests(Warehouse.scratch(spark), orders, customers)
    return report


def orders_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with a null order ID or customer ID, with one row per null column."""
    null_columns = F.array_compact(
        F.array(
            *[F.when(F.col(name).isNull(), name) for name in REQUIRED_ORDER_COLUMNS]
        )
    )
    invalid_orders = stg_orders.read(spark, data_dir).filter(
        ~all_not_null(*REQUIRED_ORDER_COLUMNS)
    )
    return invalid_orders.select(
        F.explode(null_columns).alias("failed_column"),
        *REQUIRED_ORDER_COLUMNS,
        "order_date",
        "order_status",
        "total_amount",
    )


def orders_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order IDs with their counts."""
    return check_unique(stg_orders.read(spark, data_dir), "order_id")


def orders_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that reference an unknown customer."""
    orders = stg_orders.read(spark, data_dir).select(
        "order_id", "customer_id", "order_date"
    )
    return check_relationships(
        orders, "customer_id", stg_customers.read(spark, data_dir)
    )


def order_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header amounts are inconsistent with their line items or with each other."""
    return reconcile_order_totals(
        stg_orders.read(spark, data_dir), stg_order_items.read(spark, data_dir)
    )


def categories_source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = utc(2025, 7, 1),
    last: datetime = utc(2025, 7, 4),
) -> DataFrame:
    """Check the category source's freshness at hourly intervals: warn after six hours, error after one day."""
    return freshness_timeline(
        stg_categories.read(spark, data_dir),
        "created_at",
        first,
        last,
        timedelta(hours=1),
    )


def retail_relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for every foreign key in the retail tables."""
    audit = union_all(
        relationship_summary(
            read_raw(spark, data_dir, child), key, read_raw(spark, data_dir, parent)
        ).select(
            F.lit(child).alias("child_table"), F.lit(key).alias("child_column"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    )
    return audit.withColumn(
        "status", F.when(F.col("orphan_rows") > 0, WARN).otherwise(PASS)
    )


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the eight retail sources: nulls, distinct values and date ranges."""
    return column_profile(
        {table: read_raw(spark, data_dir, table) for table in RETAIL_TABLES}
    )
