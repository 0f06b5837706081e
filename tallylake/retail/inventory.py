"""Stock levels derived from the inventory movement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import utc_date
from tallylake.operators.asof import as_of_join
from tallylake.operators.frames import all_not_null, union_all
from tallylake.operators.skew import salted_join
from tallylake.retail.staging import (
    stg_inventory_logs,
    stg_order_items,
    stg_orders,
    stg_products,
)


def get_stock_movements(logs: DataFrame) -> DataFrame:
    """Return ``product_id``, ``log_time`` and ``change`` from deduplicated log rows where all three are non-null."""
    valid_logs = logs.filter(
        all_not_null("product_id", "quantity_change", "log_time")
    ).distinct()
    return valid_logs.select(
        "product_id",
        "log_time",
        F.col("quantity_change").cast("bigint").alias("change"),
    )


def compute_daily_balance(logs: DataFrame) -> DataFrame:
    """Compute inflow, outflow and closing stock for each product and day with a movement."""
    change = F.col("change")
    daily_movements = (
        get_stock_movements(logs)
        .groupBy("product_id", utc_date(F.col("log_time")).alias("log_date"))
        .agg(
            F.sum(F.greatest(change, F.lit(0))).alias("units_in"),
            F.sum(F.greatest(-change, F.lit(0))).alias("units_out"),
        )
    )
    # Each window partition has at most one row per day, so high-volume products do not cause skew.
    balance = F.sum(F.col("units_in") - F.col("units_out")).over(
        Window.partitionBy("product_id").orderBy("log_date")
    )
    return daily_movements.withColumn("closing_balance", balance).withColumn(
        "out_of_stock", F.col("closing_balance") <= 0
    )


def find_stockout_periods(balances: DataFrame) -> DataFrame:
    """Find stockout periods in the ``compute_daily_balance`` output.

    A period starts on the first day a product closes out of stock and ends on the next day it closes in stock.
    """
    product_window = Window.partitionBy("product_id").orderBy("log_date")
    return (
        balances.withColumn(
            "turned",
            ~F.col("out_of_stock").eqNullSafe(
                F.lag("out_of_stock").over(product_window)
            ),
        )
        .filter("turned")
        .withColumn("restocked_on", F.lead("log_date").over(product_window))
        .filter("out_of_stock")
        .select("product_id", F.col("log_date").alias("ran_out_on"), "restocked_on")
        .withColumn("days_out", F.datediff("restocked_on", "ran_out_on"))
    )


def reconcile_stock(products: DataFrame, logs: DataFrame) -> DataFrame:
    """Return discrepancies between catalogue and logged stock: ``unknown_product``, ``not_booked`` or ``mismatch``."""
    valid_products = products.filter(F.col("product_id").isNotNull())
    booked_stock = valid_products.select(
        "product_id", "stock_quantity", F.lit(True).alias("listed")
    )
    stock = (
        union_all([booked_stock, get_stock_movements(logs)])
        .groupBy("product_id")
        .agg(
            F.max("listed").alias("listed"),
            F.max("stock_quantity").cast("bigint").alias("booked_stock"),
            F.sum("change").alias("logged_stock"),
        )
    )
    difference = F.zeroifnull("booked_stock") - F.zeroifnull("logged_stock")
    discrepancy_type = (
        F.when(F.col("listed").isNull(), "unknown_product")
        .when(F.col("booked_stock").isNull(), "not_booked")
        .when(difference != 0, "mismatch")
    )
    return stock.filter(discrepancy_type.isNotNull()).select(
        "product_id",
        discrepancy_type.alias("problem"),
        "booked_stock",
        "logged_stock",
        difference.alias("difference"),
    )


def get_stock_at_order_time(
    items: DataFrame, orders: DataFrame, logs: DataFrame
) -> DataFrame:
    """Join each dated order line to its product's logged stock as of the order time and flag shortages."""
    output_cols = ["order_item_id", "order_id", "product_id", "quantity", "order_date"]
    items = items.filter(all_not_null("product_id"))
    orders = orders.filter(all_not_null("order_date"))
    lines = salted_join(items, orders, ["order_id"], right_repeats=True).select(
        *output_cols
    )
    with_stock = as_of_join(
        lines,
        get_stock_movements(logs),
        ["product_id"],
        "order_date",
        "log_time",
        amount="change",
    )
    on_hand = F.zeroifnull("running_total")
    return with_stock.select(
        *output_cols,
        on_hand.alias("stock_on_hand"),
        F.col("last_event_at").alias("last_movement_at"),
        (F.col("quantity") > on_hand).alias("is_short"),
    )


def inventory_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's daily inflow, outflow and closing stock from the movement log."""
    return compute_daily_balance(stg_inventory_logs.read(spark, data_dir))


def inventory_stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's stockout periods; ongoing stockouts have a null ``restocked_on``."""
    return find_stockout_periods(inventory_daily_balance(spark, data_dir))


def inventory_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue's booked stock against the movement log balance."""
    return reconcile_stock(
        stg_products.read(spark, data_dir), stg_inventory_logs.read(spark, data_dir)
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its product's logged stock as of the order time."""
    items, orders, logs = (
        model.read(spark, data_dir)
        for model in (stg_order_items, stg_orders, stg_inventory_logs)
    )
    return get_stock_at_order_time(items, orders, logs)
