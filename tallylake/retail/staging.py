"""Staging models that cast raw retail tables to their declared types and rename ambiguous columns. No cleansing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallylake.sinks.catalog import Warehouse, materialize_view
from tallylake.sources.schemas import RETAIL_TABLES
from tallylake.sources.tables import read_raw, table_path
from tallylake.storage import absolute_path

STAGING = "staging"


@dataclass(frozen=True)
class StagingModel:
    """A projection of a raw table that can be applied as a DataFrame transformation or published as a view."""

    name: str
    source: str
    renames: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        """Stage rows from any source, such as a database extract or a stream."""
        return raw_df.selectExpr(*self._expressions())

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and stage the raw table in ``data_dir``."""
        return self(read_raw(spark, data_dir, self.source))

    def publish(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Publish the model as a view in the staging layer and return the view as a DataFrame.

        The view references the source by path, so every read lists the files again and no data is copied.
        """
        path = absolute_path(
            warehouse.spark, table_path(data_dir, self.source)
        ).replace("`", "``")
        query = f"SELECT {', '.join(self._expressions())} FROM parquet.`{path}`"
        return materialize_view(
            warehouse.spark, warehouse.qualify(STAGING, self.name), query
        )

    def _expressions(self) -> list[str]:
        return [
            f"CAST(`{column}` AS {data_type}) AS `{self.renames.get(column, column)}`"
            for column, data_type in RETAIL_TABLES[self.source].items()
        ]


stg_orders = StagingModel("stg_orders", "raw_orders", {"status": "order_status"})
stg_order_items = StagingModel("stg_order_items", "raw_order_items")
stg_products = StagingModel("stg_products", "raw_products")
stg_categories = StagingModel("stg_categories", "raw_categories")
stg_reviews = StagingModel(
    "stg_reviews", "raw_reviews", {"comment_text": "customer_comment"}
)
stg_inventory_logs = StagingModel(
    "stg_inventory_logs", "raw_inventory_logs", {"log_timestamp": "log_time"}
)
stg_customers = StagingModel("stg_customers", "raw_customers")
# Customers are excluded because they are loaded incrementally into a table.
VIEWS = (
    stg_orders,
    stg_order_items,
    stg_products,
    stg_categories,
    stg_reviews,
    stg_inventory_logs,
)


def staging_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw orders as a view, renaming ``status`` to ``order_status``."""
    return stg_orders.publish(Warehouse.scratch(spark), data_dir)


def staging_order_items_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw order lines as a view."""
    return stg_order_items.publish(Warehouse.scratch(spark), data_dir)


def staging_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw product catalogue as a view."""
    return stg_products.publish(Warehouse.scratch(spark), data_dir)


def staging_reviews_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw reviews as a view, renaming ``comment_text`` to ``customer_comment``."""
    return stg_reviews.publish(Warehouse.scratch(spark), data_dir)


def staging_inventory_logs_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw inventory logs as a view, renaming ``log_timestamp`` to ``log_time``."""
    return stg_inventory_logs.publish(Warehouse.scratch(spark), data_dir)
