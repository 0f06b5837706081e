"""Streaming jobs over the retail tables: running revenue totals and dispatch delays."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import MONEY_TOTAL
from tallylake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    period_number,
    seconds_between,
)
from tallylake.operators.frames import all_not_null, union_all
from tallylake.operators.skew import salted_join
from tallylake.retail.sales import (
    SalesTables,
    completed_orders,
    build_product_lookup,
    sold_lines,
)
from tallylake.retail.staging import stg_inventory_logs, stg_order_items, stg_orders
from tallylake.sinks.ranges import id_range, touched_ranges
from tallylake.sources.streams import read_stream
from tallylake.storage import materialize, new_scratch_path
from tallylake.streaming.job import BatchJob, cached
from tallylake.streaming.tables import AppendedBatches, MergedBatches, PeriodLog

DISPATCH_MOVEMENT, ORDER_PREFIX = "OUT", "ORD-"
_COPIES_PER_CHUNK = 10_000


class CategoryRevenue(BatchJob):
    """Incrementally aggregates daily revenue per category from a stream of order lines.

    Orders, products and categories are static. They are materialized as two narrow lookup tables on the first batch
    and joined within each micro-batch, where skewed keys can be detected and redistributed. Orders are partitioned by
    ID range, so a batch reads only the partitions that its lines reference.
    """

    GROUP = {"sales_date": "date", "category_name": "string"}
    TOTALS = {"line_count": "bigint", "items_sold": "bigint", "revenue": MONEY_TOTAL}

    def __init__(self, spark: SparkSession, folder: str, tables: SalesTables) -> None:
        super().__init__(spark, folder)
        self._tables = tables
        self.stored = MergedBatches(
            spark,
            f"{folder}/totals",
            self.GROUP | self.TOTALS,
            self._add_up,
            small=True,
        )

    @cached_property
    def _lookups(self) -> tuple[DataFrame, DataFrame]:
        orders = completed_orders(self._tables.orders).withColumn(
            "range", id_range("order_id")
        )
        products = build_product_lookup(self._tables.catalogue(), ["category_name"])
        partitioned_orders = materialize(
            orders.hint("rebalance", "range"), "completed_orders", partition_by="range"
        )
        return partitioned_orders, materialize(products, "product_categories")

    def prepare(self, order_items: DataFrame) -> DataFrame:
        return order_items.select("order_id", "product_id", "quantity", "unit_price")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        orders, products = self._lookups
        lines = sold_lines(
            batch,
            orders.filter(F.col("range").isin(touched_ranges(batch, "order_id"))),
            products,
        )
        self.stored.add(
            lines.withColumnsRenamed({"copies": "line_count", "units": "items_sold"}),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current totals per date and category."""
        return self.stored.read()

    def _add_up(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self.GROUP).agg(
            *[F.sum(name).alias(name) for name in self.TOTALS]
        )


class DispatchMatcher(BatchJob):
    """Joins a stream of orders to the stock movements that dispatch them within ``within_seconds``.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded executor state. Rows are
    instead stored in Parquet by period, a time bucket of ``within_seconds``. A match is emitted by the batch in which
    its second row arrives, and each batch reads only the stored periods equal or adjacent to its own.
    """

    ROW_COLUMNS = {
        "is_order": "boolean",
        "order_id": "bigint",
        "at": "timestamp",
        "log_id": "bigint",
        "product_id": "bigint",
        "period": "bigint",
    }
    # Duplicates within a batch are stored as one row with a count, to distinguish them from rows of a replayed batch.
    SEEN_COLUMNS = {**ROW_COLUMNS, "copies": "bigint", "batch_id": "bigint"}
    MATCH_COLUMNS = {
        "order_id": "bigint",
        "order_date": "timestamp",
        "log_id": "bigint",
        "product_id": "bigint",
        "log_time": "timestamp",
        "delay_seconds": "bigint",
    }

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 3 * DAY
    ) -> None:
        super().__init__(spark, folder)
        self._within_seconds = within_seconds
        self._seen = PeriodLog(spark, f"{folder}/seen", self.SEEN_COLUMNS, "period")
        self._matches = AppendedBatches(spark, f"{folder}/matches", self.MATCH_COLUMNS)

    def prepare(self, orders: DataFrame, logs: DataFrame) -> DataFrame:
        order_id = F.substr("reference_id", F.lit(len(ORDER_PREFIX) + 1)).try_cast(
            "bigint"
        )
        references_order = F.col("reference_id") == F.concat(
            F.lit(ORDER_PREFIX), order_id.cast("string")
        )
        dispatch_events = logs.filter(
            (F.col("movement_type") == DISPATCH_MOVEMENT) & references_order
        ).select(
            F.lit(False).alias("is_order"),
            order_id.alias("order_id"),
            F.col("log_time").alias("at"),
            "log_id",
            "product_id",
        )
        order_events = orders.select(
            F.lit(True).alias("is_order"), "order_id", F.col("order_date").alias("at")
        )
        events = union_all([dispatch_events, order_events]).filter(
            all_not_null("order_id", "at")
        )
        return events.withColumn(
            "period", period_number(F.col("at"), self._within_seconds)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*self.ROW_COLUMNS).agg(F.count("*").alias("copies"))
        ) as new_df:
            stored_df = self._seen.near(new_df, distances=(-1, 0, 1))
            prev_df = (
                stored_df.filter(F.col("batch_id") < batch_id)
                .distinct()
                .drop("batch_id")
            )
            self._matches.add(
                self._pairs(new_df, new_df.union(prev_df)).union(
                    self._pairs(prev_df, new_df)
                ),
                batch_id,
            )
            self._seen.add(
                new_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )

    def read(self) -> DataFrame:
        """Return all order-dispatch matches found so far."""
        return self._matches.read()

    def _pairs(self, order_side: DataFrame, log_side: DataFrame) -> DataFrame:
        period = F.col("period")
        orders = order_side.filter("is_order").select(
            "order_id",
            F.col("at").alias("order_date"),
            F.col("copies").alias("order_copies"),
            F.explode(F.array(period, period + 1)).alias("period"),
        )
        logs = log_side.filter(~F.col("is_order")).withColumnRenamed("at", "log_time")
        delay_micros = F.unix_micros("log_time") - F.unix_micros("order_date")
        copies = F.col("copies") * F.col("order_copies")
        return (
            salted_join(logs, orders, ["order_id", "period"], right_repeats=True)
            .filter(delay_micros.between(0, self._within_seconds * MICROS_PER_SECOND))
            .withColumn(
                "delay_seconds", seconds_between(F.col("order_date"), F.col("log_time"))
            )
            .withColumn(
                "first",
                F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_CHUNK))),
            )
            .repartition(
                self.spark.sparkContext.defaultParallelism,
                "order_id",
                "log_id",
                "log_time",
                "first",
            )
            .withColumn(
                "copy",
                F.explode(
                    F.sequence(
                        "first", F.least(copies, F.col("first") + _COPIES_PER_CHUNK - 1)
                    )
                ),
            )
            .select(*self.MATCH_COLUMNS)
        )


def order_lines_stream_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream of order lines and incrementally aggregate daily revenue per category."""
    job = CategoryRevenue(
        spark,
        new_scratch_path(spark, "category_revenue"),
        SalesTables.read(spark, data_dir),
    )
    return job.catch_up(
        stg_order_items(read_stream(spark, data_dir, stg_order_items.source))
    ).read()


def orders_dispatch_stream_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and stock movement streams to measure dispatch delays of up to three days."""
    streams = [
        model(read_stream(spark, data_dir, model.source))
        for model in (stg_orders, stg_inventory_logs)
    ]
    return (
        DispatchMatcher(spark, new_scratch_path(spark, "dispatch_match"))
        .catch_up(*streams)
        .read()
    )
