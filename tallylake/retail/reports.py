"""Sales reports by category, product, brand and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.money import MONEY_TOTAL, gross_amount, total_or_zero
from tallylake.functions.times import month_label
from tallylake.operators.frames import all_not_null, union_all
from tallylake.retail.sales import (
    SalesTables,
    completed_orders,
    build_product_lookup,
    sold_lines,
    aggregate_sales_by_day,
)
from tallylake.storage import materialize

DAYS_PER_WEEK = 7
# Rollup grains and their grouping columns, ordered to match the cube's grouping_id.
GRAINS = {
    "category_month": ("category_name", "month"),
    "category": ("category_name",),
    "month": ("month",),
    "total": (),
}


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed sales by category and month, with subtotals for each and a grand total.

    ``grain`` distinguishes subtotals from groups with a null category name or month. Distinct counts are not
    additive, and computing them in a cube would shuffle every order once per grain. Instead, each order is flagged
    once in every group it belongs to, and the cube only sums the flags.
    """
    lines = SalesTables.read(spark, data_dir).sold_lines(
        "category_name", mark_by="category_name"
    )

    def is_first_in_group(group_cols: Sequence[str]) -> Column:
        line_flag = "first_in_group" if "category_name" in group_cols else "first_line"
        date_flag = "first_in_month" if "month" in group_cols else "first_date"
        return F.col(line_flag) & F.col(date_flag)

    base_totals = lines.groupBy(
        "category_name", F.trunc("sales_date", "month").alias("month")
    ).agg(
        F.array(
            *[
                F.count_if(is_first_in_group(group_cols))
                for group_cols in GRAINS.values()
            ]
        ).alias("marks"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    grouping_id = F.grouping_id().cast("int")
    cube_totals = base_totals.cube("category_name", "month").agg(
        F.get(F.lit(list(GRAINS)), grouping_id).alias("grain"),
        F.get(
            F.array(*[F.sum(F.get("marks", i)) for i in range(len(GRAINS))]),
            grouping_id,
        ).alias("order_count"),
        F.sum("units").alias("items_sold"),
        F.sum("revenue").alias("revenue"),
    )
    sales_month = month_label(F.col("month")).alias("sales_month")
    return cube_totals.select(
        "grain", "category_name", sales_month, "order_count", "items_sold", "revenue"
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top products in each category by completed revenue, breaking ties by lowest product ID.

    Spark applies the rank limit within each task before the shuffle, so even a large category shuffles few rows.
    """
    products = SalesTables.read(spark, data_dir).sold_lines(
        "category_id", per_product=True
    )
    rank = F.row_number().over(
        Window.partitionBy("category_id").orderBy(F.desc("revenue"), "product_id")
    )
    return (
        products.filter(F.col("revenue").isNotNull())
        .select(
            "category_id",
            rank.alias("sales_rank"),
            "product_id",
            "revenue",
            "order_count",
        )
        .filter(F.col("sales_rank") <= places)
    )


def brand_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue, cost of goods and margin for each brand and month.

    Lines with a null total, quantity or product cost would distort the margin, so they only contribute to
    ``uncosted_lines``.
    """
    tables = SalesTables.read(spark, data_dir)
    products = build_product_lookup(tables.products, ["brand", "cost"])
    lines = sold_lines(tables.items, completed_orders(tables.orders), products)
    is_costed = all_not_null("line_total", "quantity", "cost")
    copies = F.col("copies")
    monthly_totals = lines.groupBy(
        "brand", F.trunc("sales_date", "month").alias("sales_month")
    ).agg(
        F.sum(F.when(is_costed, copies).otherwise(0)).alias("costed_lines"),
        F.sum(F.when(is_costed, 0).otherwise(copies)).alias("uncosted_lines"),
        total_or_zero(
            F.sum(F.when(is_costed, gross_amount(copies, F.col("line_total"))))
        ).alias("net_revenue"),
        total_or_zero(
            F.sum(F.when(is_costed, gross_amount(F.col("units"), F.col("cost"))))
        ).alias("goods_cost"),
    )
    margin = (F.col("net_revenue") - F.col("goods_cost")).cast(MONEY_TOTAL)
    return monthly_totals.withColumns(
        {
            "sales_month": month_label(F.col("sales_month")),
            "margin": margin,
            "margin_rate": F.try_divide(
                margin.cast("double"), F.col("net_revenue").cast("double")
            ),
        }
    )


def compute_sales_trend(mart: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with a rolling 7-day total, month-to-date total and week-over-week change.

    Each day's revenue is exploded onto that date and the next seven to avoid an unpartitioned window.
    """
    daily_sales = materialize(
        mart.filter(F.col("sales_date").isNotNull()).select(
            "sales_date", "total_revenue"
        ),
        "days",
    )
    date_spine = daily_sales.agg(
        F.sequence(F.min("sales_date"), F.max("sales_date")).alias("dates")
    ).select(F.posexplode("dates").alias("day_number", "sales_date"))
    lag_days = F.col("age")
    lagged_sales = daily_sales.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK)))
    ).withColumn("sales_date", F.date_add("sales_date", lag_days))

    def sum_revenue_if(condition: Column) -> Column:
        return total_or_zero(F.sum(F.when(condition, F.col("total_revenue"))))

    totals = (
        union_all([date_spine, lagged_sales])
        .groupBy("sales_date")
        .agg(
            F.max("day_number").alias("day_number"),
            sum_revenue_if(lag_days == 0).alias("revenue"),
            sum_revenue_if(lag_days < DAYS_PER_WEEK).alias("revenue_7d"),
            sum_revenue_if(lag_days == DAYS_PER_WEEK).alias("week_before"),
        )
    )
    month_to_date_window = Window.partitionBy(F.trunc("sales_date", "month")).orderBy(
        "sales_date"
    )
    week_change = F.when(
        F.col("day_number") >= DAYS_PER_WEEK, F.col("revenue") - F.col("week_before")
    )
    return totals.filter(F.col("day_number").isNotNull()).select(
        "sales_date",
        "revenue",
        "revenue_7d",
        F.sum("revenue").over(month_to_date_window).alias("revenue_month_to_date"),
        week_change.cast(MONEY_TOTAL).alias("week_change"),
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue for every calendar day, with running totals and the week-over-week change."""
    return compute_sales_trend(
        aggregate_sales_by_day(SalesTables.read(spark, data_dir).sold_lines())
    )


def daily_sales_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates where the legacy and corrected marts differ, with order counts and revenue from both."""
    tables = SalesTables.read(spark, data_dir)
    legacy = aggregate_sales_by_day(
        tables.sold_lines(item_key="order_item_id"), count_mode="rows"
    ).alias("legacy")
    current = aggregate_sales_by_day(tables.sold_lines()).alias("current")
    revenue, legacy_revenue = (
        total_or_zero(F.col(f"{mart}.total_revenue")) for mart in ("current", "legacy")
    )
    diff = current.join(
        legacy,
        F.col("current.sales_date").eqNullSafe(F.col("legacy.sales_date")),
        "full",
    ).select(
        F.coalesce("current.sales_date", "legacy.sales_date").alias("sales_date"),
        F.zeroifnull("current.order_count").alias("order_count"),
        F.zeroifnull("legacy.order_count").alias("legacy_order_count"),
        revenue.alias("revenue"),
        legacy_revenue.alias("legacy_revenue"),
        (revenue - legacy_revenue).cast(MONEY_TOTAL).alias("revenue_change"),
    )
    return diff.filter(
        (F.col("order_count") != F.col("legacy_order_count"))
        | (F.col("revenue_change") != 0)
    )
