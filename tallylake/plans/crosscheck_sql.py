"""DuckDB reference queries (UTC time zone) that provide the expected results for the end-to-end pipeline tests."""

from tallylake.feeds.crosscheck_sql import WEATHER_OBSERVATIONS, WEATHER_SNAPSHOTS
from tallylake.retail.crosscheck_sql import (
    DAILY_SALES,
    FRESHNESS_STATUS,
    MERGED_CATEGORIES,
    ORDER_DETAILS_WITHOUT_LOAD_TIME,
)

MODEL_ROW_COUNTS = f"""
SELECT 'stg_orders' AS model_name, 'staging' AS layer, 'view' AS kind, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'stg_order_items', 'staging', 'view', count(*) FROM raw_order_items
UNION ALL SELECT 'stg_products', 'staging', 'view', count(*) FROM raw_products
UNION ALL SELECT 'stg_categories', 'staging', 'view', count(*) FROM raw_categories
UNION ALL SELECT 'stg_reviews', 'staging', 'view', count(*) FROM raw_reviews
UNION ALL SELECT 'stg_inventory_logs', 'staging', 'view', count(*) FROM raw_inventory_logs
UNION ALL SELECT 'stg_customers_append', 'staging', 'incremental', count(*) FROM raw_customers
UNION ALL SELECT 'stg_categories_merge', 'staging', 'incremental', count(*) FROM ({MERGED_CATEGORIES})
UNION ALL SELECT 'int_order_details', 'intermediate', 'table', count(*) FROM ({ORDER_DETAILS_WITHOUT_LOAD_TIME})
UNION ALL SELECT 'mart_daily_sales', 'mart', 'table', count(*) FROM ({DAILY_SALES})
"""

SERVED_LOCATIONS = f"""
SELECT latitude, longitude, timezone FROM ({WEATHER_OBSERVATIONS}) JOIN ({WEATHER_SNAPSHOTS}) USING (call_id)
"""

FEED_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, recent_rows, max_loaded_at, {FRESHNESS_STATUS}
        FROM (SELECT TIMESTAMPTZ '2025-07-01 04:00:00' AS checked_at, count(*) AS recent_rows,
                     max({column}) AS max_loaded_at
              FROM {table} WHERE {column} >= '2025-06-29')"""
    for column, tables in {
        "created_at": ("raw_orders", "raw_reviews", "raw_products"),
        "registration_date": ("raw_customers",),
        "updated_at": ("category_extracts",),
        "log_timestamp": ("raw_inventory_logs",),
        "landed_at": ("transaction_lines",),
        "broker_time": ("sensor_messages",),
        "called_at": ("api_responses",),
        "run_time": ("client_intake",),
    }.items()
    for table in tables
)
