"""Customer analytics: RFM scoring, cohort retention, identity resolution and active customer counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.money import total_or_zero
from tallylake.functions.text import email_key, phone_key
from tallylake.functions.times import month_label, utc_date
from tallylake.operators.frames import all_not_null, union_all
from tallylake.operators.graph import connected_components
from tallylake.operators.quantiles import order_statistics
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.retail.sales import INTERMEDIATE, is_completed
from tallylake.retail.staging import stg_customers, stg_orders
from tallylake.sinks.catalog import Warehouse
from tallylake.storage import materialize

REPORT_DATE = date(2025, 7, 1)
SCORE_LEVELS = 5
# 2 ** 15 registers give a standard error of 0.6% with a 32 KB sketch.
SKETCH_PRECISION = 15


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null order ID, customer ID and order date."""
    return orders.filter(
        is_completed() & all_not_null("order_id", "customer_id", "order_date")
    )


def customer_value(orders: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer from deduplicated purchases."""
    distinct_orders = (
        filter_purchases(orders)
        .groupBy("customer_id", "order_id")
        .agg(
            F.max("order_date").alias("order_date"),
            F.max("total_amount").alias("amount"),
        )
    )
    return distinct_orders.groupBy("customer_id").agg(
        F.datediff(F.lit(report_date), utc_date(F.max("order_date"))).alias(
            "recency_days"
        ),
        F.count("*").alias("frequency"),
        total_or_zero(F.sum("amount")).alias("monetary"),
    )


def add_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add a quintile score from 1 (worst) to 5 (best) for each RFM measure in the ``customer_value`` output.

    Four thresholds per measure determine all scores, which avoids a global ranking: a customer outranks at least
    k/5 of all customers if and only if their value exceeds the k-th quintile threshold.
    """
    customers = materialize(customers, "customer_value")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )

    def quintile_ranks(count: Column) -> list[Column]:
        return [
            F.ceil(count * level / SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
        ]

    thresholds = order_statistics(
        unpivoted, ["measure"], "merit", quintile_ranks
    ).collect()
    return customers.withColumns(
        {
            score_col: sum(
                (
                    (metric > row.merit).cast("int")
                    for row in thresholds
                    if row.measure == index
                ),
                F.lit(1),
            )
            for index, (score_col, metric) in enumerate(metrics.items())
        }
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention, with cohorts defined by month of first purchase."""
    month = F.trunc(utc_date(F.col("order_date")), "month")
    # collect_set is safe here: it holds at most one entry per month and is partially aggregated before the shuffle.
    customer_months = (
        filter_purchases(orders)
        .groupBy("customer_id")
        .agg(F.collect_set(month).alias("months"))
    )
    activity = (
        customer_months.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return activity.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts by shared email or phone and return each account's ``cluster_id`` and ``cluster_size``.

    Accounts that share a contact are linked to the lowest customer ID among them rather than pairwise, so the edge
    count grows linearly with the number of accounts.
    """
    accounts = customers.filter(F.col("customer_id").isNotNull())
    email = F.when(F.col("email").contains("@"), email_key(F.col("email")))
    # Email keys contain an @ and phone keys contain only digits, so they cannot collide.
    contacts = accounts.select(
        F.col("customer_id").alias("node"),
        F.explode(F.array(email, phone_key(F.col("phone")))).alias("contact"),
    ).filter(F.col("contact").isNotNull())
    id_bounds = contacts.groupBy("contact").agg(
        F.min("node").alias("other"), F.max("node").alias("highest")
    )
    nodes = connected_components(
        salted_join(
            contacts, id_bounds.filter(F.col("other") < F.col("highest")), ["contact"]
        )
    )

    component_sizes = aggregate_by_key(
        nodes, ["component"], (F.count("*") + 1).alias("size")
    )
    candidate_assignments = union_all(
        [
            nodes.join(component_sizes, "component"),
            component_sizes.withColumn("node", F.col("component")),
            accounts.select("customer_id", "customer_id", F.lit(1)).toDF(
                "node", "component", "size"
            ),
        ]
    )
    return candidate_assignments.groupBy(F.col("node").alias("customer_id")).agg(
        F.min("component").alias("cluster_id"), F.max("size").alias("cluster_size")
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order row count and a HyperLogLog sketch of customer IDs for each UTC day."""
    return (
        orders.filter(all_not_null("customer_id", "order_date"))
        .groupBy(utc_date(F.col("order_date")).alias("day"))
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct customers per day, per month and overall (``all``)."""
    periods = F.array(
        F.col("day").cast("string"), month_label(F.col("day")), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Assign each purchasing customer quintile scores (1 to 5) for recency, frequency and monetary value."""
    return add_rfm_scores(customer_value(stg_orders.read(spark, data_dir), report_date))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly retention rate of each first-purchase cohort."""
    return compute_cohort_retention(stg_orders.read(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared email or phone."""
    return build_identity_clusters(stg_customers.read(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate daily, monthly and overall active customers."""
    table = Warehouse.scratch(spark).table(INTERMEDIATE, "daily_customer_sketches")
    return active_customers(
        table.replace(daily_customer_sketches(stg_orders.read(spark, data_dir)))
    )
