"""The order-line fact table and the daily sales mart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.money import average_amount, gross_amount
from tallylake.functions.times import DAY, utc, utc_date
from tallylake.operators.skew import KeySample, aggregate_by_key, salted_join
from tallylake.retail.staging import (
    stg_categories,
    stg_order_items,
    stg_orders,
    stg_products,
)
from tallylake.sinks.catalog import Table, Warehouse
from tallylake.storage import materialize

# The status of an order that counts as a sale.
COMPLETED = "Completed"
INTERMEDIATE, MART = "intermediate", "mart"
FACT_TABLE = "int_order_details"
DAILY_SALES_TABLE = "mart_daily_sales"
_MEASURE_COLUMNS = ("copies", "units", "revenue")


def is_completed() -> Column:
    """Return a predicate for staged orders that count as sales. The match is case- and whitespace-sensitive."""
    return F.col("order_status") == COMPLETED


@dataclass(frozen=True)
class SalesTables:
    """The four staging tables behind the sales models. Any of their keys may be null, duplicated or orphaned."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SalesTables:
        """Read and stage the raw tables in ``data_dir``."""
        models = (stg_orders, stg_order_items, stg_products, stg_categories)
        return cls(*[model.read(spark, data_dir) for model in models])

    def catalogue(self) -> DataFrame:
        """Join products to their category names, dropping products with no matching category."""
        return salted_join(
            self.products,
            self.categories.select("category_id", "category_name"),
            ["category_id"],
        )

    def sold_lines(
        self,
        *attributes: str,
        item_key: str = "order_id",
        mark_by: str | None = None,
        per_product: bool = False,
    ) -> DataFrame:
        """Return completed order lines for products with a known category, with the given catalogue ``attributes``."""
        products = build_product_lookup(self.catalogue(), attributes)
        orders = completed_orders(self.orders)
        return sold_lines(
            self.items,
            orders,
            products,
            item_key,
            mark_by=mark_by,
            per_product=per_product,
        )


def build_order_details(
    tables: SalesTables, item_key: str = "order_id", loaded_at: datetime | None = None
) -> DataFrame:
    """Build the fact table: one row per matching order, line, product and category. Duplicate join keys fan out.

    Products are joined to categories first, so the order lines are shuffled at most twice.
    """
    lines = tables.items.select(
        F.col(item_key).alias("order_id"), "product_id", "unit_price", "quantity"
    )
    key_sample = KeySample(lines, "order_id", "product_id")
    joined = salted_join(
        lines, tables.orders, ["order_id"], left_like=key_sample, right_repeats=True
    )
    return salted_join(
        joined,
        tables.catalogue(),
        ["product_id"],
        left_like=key_sample,
        right_repeats=True,
    ).select(
        "order_id",
        "order_date",
        "customer_id",
        "order_status",
        "product_id",
        "product_name",
        "category_name",
        "unit_price",
        "quantity",
        gross_amount(F.col("quantity"), F.col("unit_price")).alias("item_total"),
        (F.lit(loaded_at) if loaded_at else F.current_timestamp()).alias("_loaded_at"),
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate completed orders by ``order_id`` and ``sales_date``, with the row count in ``order_copies``."""
    completed = orders.filter(is_completed()).withColumn(
        "sales_date", utc_date(F.col("order_date"))
    )
    return aggregate_by_key(
        completed, ["order_id", "sales_date"], F.count("*").alias("order_copies")
    )


def build_product_lookup(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate products by ``product_id`` and ``attributes``, with the row count in ``product_copies``."""
    return aggregate_by_key(
        products, ["product_id", *attributes], F.count("*").alias("product_copies")
    )


def sold_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    item_key: str = "order_id",
    *,
    mark_by: str | None = None,
    per_product: bool = False,
) -> DataFrame:
    """Join order lines to the outputs of ``completed_orders`` and ``build_product_lookup``, for aggregate reports.

    A line that would fan out in the fact table appears once, with its multiplicity in ``copies``; ``units`` and
    ``revenue`` include that factor. A key that is frequent on both sides of a join therefore costs the sum of its row
    counts rather than their product.

    Use ``mark_by`` to count distinct orders by that lookup attribute. Orders are then joined last, by
    ``_join_orders_with_flags``, whose flags can be counted without shuffling the lines again.

    Use ``per_product`` when dates are not needed. Lines are aggregated before the lookup join, so they are shuffled
    only once, and each lookup entry gets one row with its product's distinct ``order_count``.
    """
    if mark_by and per_product:
        raise ValueError("Lines that are summed per product cannot be marked")
    lines = items.withColumn("order_id", F.col(item_key))
    key_sample = KeySample(lines, "order_id", "product_id")
    product_copies = F.col("product_copies")
    if mark_by:
        with_products = salted_join(
            lines, products, ["product_id"], left_like=key_sample
        )
        return _join_orders_with_flags(
            with_products, orders, mark_by, product_copies, key_sample
        )
    if per_product:
        with_orders = _join_orders_with_flags(
            lines, orders, "product_id", F.lit(1), key_sample
        )
        order_count = F.count_if(F.col("first_in_group") & F.col("first_date")).alias(
            "order_count"
        )
        totals = with_orders.groupBy("product_id").agg(order_count, *_sum_measures())
        return _scale_measures(
            salted_join(totals, products, ["product_id"], left_like=key_sample),
            product_copies,
        )
    with_orders = salted_join(lines, orders, ["order_id"], left_like=key_sample)
    sales = salted_join(with_orders, products, ["product_id"], left_like=key_sample)
    return _with_measures(sales, F.col("order_copies") * product_copies)


def _join_orders_with_flags(
    lines: DataFrame,
    orders: DataFrame,
    group_key: str,
    copies: Column,
    key_sample: KeySample,
) -> DataFrame:
    """Join lines, weighted by ``copies``, to their orders and add flags for counting distinct orders.

    Within an order, ``first_line`` flags one line and ``first_in_group`` flags one line per ``group_key`` value. A
    duplicated order may have several dates: ``first_date`` flags one, and ``first_in_month`` flags one per month.
    The join pairs every line with every date, so combining a line flag and a date flag counts the order once. Both
    sides are flagged before the join, which then needs no additional shuffle or sort.

    A window partition cannot be split across tasks, so lines with a hot ``order_id`` are pre-aggregated by
    ``group_key`` instead. As a result, ``group_key`` is the only line-level input column retained.
    """
    first_line, first_in_group = _first_in_order_flags(F.col(group_key))
    first_date, first_in_month = _first_in_order_flags(F.trunc("sales_date", "month"))
    flags = {"first_line": first_line, "first_in_group": first_in_group}
    order_dates = orders.withColumns(
        {"first_date": first_date, "first_in_month": first_in_month}
    )
    order_copies = F.col("order_copies")

    is_hot_key = key_sample.hot_filter("order_id")
    regular_lines = lines if is_hot_key is None else lines.filter(~is_hot_key)
    joined = regular_lines.withColumns(flags).join(order_dates, "order_id")
    sales = _with_measures(joined, order_copies * copies).select(
        *order_dates.columns, group_key, *flags, *_MEASURE_COLUMNS
    )
    if is_hot_key is None:
        return sales

    hot_totals = aggregate_by_key(
        _with_measures(lines.filter(is_hot_key), copies),
        ["order_id", group_key],
        *_sum_measures(),
    )
    flagged_totals = hot_totals.withColumns(
        {"first_line": first_line, "first_in_group": F.lit(True)}
    )
    hot_sales = salted_join(
        flagged_totals,
        order_dates.filter(is_hot_key),
        ["order_id"],
        left_like=key_sample,
    )
    return sales.unionByName(_scale_measures(hot_sales, order_copies))


def _first_in_order_flags(value: Column) -> tuple[Column, Column]:
    """Return flags for the first row per ``order_id`` and its first row per distinct ``value``, including null."""
    window = Window.partitionBy("order_id").orderBy(value)
    row_number = F.row_number().over(window)
    return row_number == 1, row_number == F.rank().over(window)


def _with_measures(lines: DataFrame, copies: Column) -> DataFrame:
    units = copies * F.col("quantity")
    return lines.withColumns(
        {
            "copies": copies,
            "units": units,
            "revenue": gross_amount(units, F.col("unit_price")),
        }
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURE_COLUMNS]


def _scale_measures(totals: DataFrame, copies: Column) -> DataFrame:
    scaled_counts = {name: copies * F.col(name) for name in ("copies", "units")}
    return totals.withColumns(
        {**scaled_counts, "revenue": gross_amount(copies, F.col("revenue"))}
    )


def build_daily_sales(
    order_details: DataFrame, count_mode: str = "orders"
) -> DataFrame:
    """Build the mart from the fact table: completed orders, items, revenue and average order value per UTC date.

    ``count_mode="rows"`` counts fact rows instead of distinct orders, matching the legacy mart.
    """
    lines = order_details.filter(is_completed()).select(
        utc_date(F.col("order_date")).alias("sales_date"),
        "order_id",
        F.lit(1).alias("copies"),
        F.col("quantity").alias("units"),
        F.col("item_total").alias("revenue"),
    )
    return aggregate_sales_by_day(lines, count_mode)


def aggregate_sales_by_day(lines: DataFrame, count_mode: str = "orders") -> DataFrame:
    """Aggregate the output of ``sold_lines`` into the daily sales mart."""
    count_exprs = {"orders": F.count_distinct("order_id"), "rows": F.sum("copies")}
    if count_mode not in count_exprs:
        raise ValueError(
            f"count_mode must be one of {sorted(count_exprs)}, not {count_mode!r}"
        )
    daily_totals = lines.groupBy("sales_date").agg(
        count_exprs[count_mode].alias("order_count"),
        F.sum("units").alias("total_items_sold"),
        F.sum("revenue").alias("total_revenue"),
    )
    return daily_totals.withColumn(
        "avg_order_value", average_amount(F.col("total_revenue"), F.col("order_count"))
    )


def rebuild_fact(warehouse: Warehouse, tables: SalesTables) -> DataFrame:
    """Run a full refresh of the fact table."""
    return warehouse.table(INTERMEDIATE, FACT_TABLE).replace(
        build_order_details(tables)
    )


def rebuild_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Run a full refresh of the daily sales mart from the stored fact table."""
    fact = warehouse.table(INTERMEDIATE, FACT_TABLE).read()
    return warehouse.table(MART, DAILY_SALES_TABLE).replace(build_daily_sales(fact))


def refresh_daily_sales(
    mart: Table, tables: SalesTables, new_orders: DataFrame
) -> DataFrame:
    """Recompute the dates with sales from ``new_orders`` and flag them as ``refreshed``.

    ``tables`` must contain all orders, including the new ones. Each affected date is recomputed from all its orders
    because distinct counts are not additive; this also makes the refresh idempotent.
    """
    affected_dates = (
        replace(tables, orders=new_orders)
        .sold_lines()
        .select(F.col("sales_date").alias("touched_date"))
    )
    affected_dates = materialize(affected_dates.distinct(), "touched_dates")
    order_date = F.col("order_date")
    affected_date = F.col("touched_date")
    # This lower bound is pushed down to the scan, which can then skip files of older orders.
    lower_bound = affected_dates.select(
        F.timestamp_seconds(F.unix_date(F.min(affected_date)).cast("bigint") * DAY)
    ).scalar()
    orders = tables.orders.filter(
        (order_date >= lower_bound) | order_date.isNull()
    ).join(affected_dates, utc_date(order_date).eqNullSafe(affected_date), "left_semi")
    recomputed = aggregate_sales_by_day(replace(tables, orders=orders).sold_lines())
    unchanged = mart.read().join(
        affected_dates, F.col("sales_date").eqNullSafe(affected_date), "left_anti"
    )
    return mart.replace(
        unchanged.withColumn("refreshed", F.lit(False)).unionByName(
            recomputed.withColumn("refreshed", F.lit(True))
        )
    )


def order_details_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the order-line fact table from orders, lines, products and categories."""
    return rebuild_fact(Warehouse.scratch(spark), SalesTables.read(spark, data_dir))


def daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table, then the daily mart of completed sales derived from it."""
    warehouse = Warehouse.scratch(spark)
    rebuild_fact(warehouse, SalesTables.read(spark, data_dir))
    return rebuild_daily_sales(warehouse)


def daily_sales_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy mart for migration reconciliation: join orders on ``order_item_id`` and count rows."""
    return aggregate_sales_by_day(
        SalesTables.read(spark, data_dir).sold_lines(item_key="order_item_id"),
        count_mode="rows",
    )


def daily_sales_incremental_refresh(
    spark: SparkSession, data_dir: str, *, last_build: datetime = utc(2025, 6, 1)
) -> DataFrame:
    """Build the mart from orders created before ``last_build``, then refresh the dates affected by the rest."""
    tables = SalesTables.read(spark, data_dir)
    was_loaded = (F.col("created_at") < last_build).eqNullSafe(True)
    mart = Warehouse.scratch(spark).table(MART, DAILY_SALES_TABLE)
    initial_load = aggregate_sales_by_day(
        replace(tables, orders=tables.orders.filter(was_loaded)).sold_lines()
    )
    mart.replace(initial_load.withColumn("refreshed", F.lit(False)))
    return refresh_daily_sales(mart, tables, tables.orders.filter(~was_loaded))
