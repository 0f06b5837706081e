"""Consolidated source freshness report for all platform feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.operators.frames import union_all
from tallylake.operators.quality import source_freshness
from tallylake.sources.tables import read_raw

# Load timestamp column for each feed.
LOAD_TIME_COLUMNS = {
    "raw_orders": "created_at",
    "raw_reviews": "created_at",
    "raw_products": "created_at",
    "raw_customers": "registration_date",
    "category_extracts": "updated_at",
    "raw_inventory_logs": "log_timestamp",
    "transaction_lines": "landed_at",
    "sensor_messages": "broker_time",
    "api_responses": "called_at",
    "client_intake": "run_time",
}


def platform_freshness_report(
    spark: SparkSession, data_dir: str, *, checked_at: datetime = utc(2025, 7, 1, 4)
) -> DataFrame:
    """Report the age of the latest row and the freshness status (pass, warn or error) for each large feed."""
    return union_all(
        source_freshness(read_raw(spark, data_dir, table), column, checked_at).select(
            F.lit(table).alias("table_name"),
            "recent_rows",
            "max_loaded_at",
            "age_seconds",
            "status",
        )
        for table, column in LOAD_TIME_COLUMNS.items()
    )
