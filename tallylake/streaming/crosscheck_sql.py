"""DuckDB batch queries (UTC time zone) that compute the expected final results of the streaming jobs for tests."""

from tallylake.retail.crosscheck_sql import SALES_LINES
from tallylake.sensors.crosscheck_sql import (
    PARSED_MESSAGES,
    TIMESTAMPED_READINGS,
    VALID_MESSAGES,
)

_READING_COLUMNS = "message_id, event_time, sensor_id, temperature, humidity, pressure"

ALL_READINGS = f"SELECT {_READING_COLUMNS} FROM ({PARSED_MESSAGES})"

SERVED_READINGS = f"""
SELECT {_READING_COLUMNS}, if(message_id IS NULL, 'invalid_format', 'valid_format') AS debug_info FROM ({VALID_MESSAGES})
"""

RAW_MESSAGES = """
SELECT msg_partition, CAST(msg_offset AS VARCHAR) AS offset_text, broker_time, decode(payload) AS raw_data
FROM sensor_messages
"""

QUARANTINED_MESSAGES = f"""
SELECT msg_partition, msg_offset, broker_time,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN temperature IS NULL THEN 'no_temperature' WHEN event_at IS NULL THEN 'no_time'
            WHEN broker_time > event_at + INTERVAL 60 SECOND THEN 'late' END AS reason,
       payload
FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL
"""

DEDUPLICATED_READINGS = f"""
SELECT msg_partition, msg_offset, {_READING_COLUMNS} FROM ({VALID_MESSAGES})
QUALIFY message_id IS NULL
     OR row_number() OVER (PARTITION BY message_id ORDER BY broker_time, msg_partition, msg_offset) = 1
"""

WINDOW_STATS = f"""
SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, event_at) AS window_start, count(*) AS reading_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure
FROM ({TIMESTAMPED_READINGS}) GROUP BY sensor_id, window_start
"""

SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch(event_at) - epoch(lag(event_at) OVER (PARTITION BY sensor_id ORDER BY event_at)) > 300 AS opens
    FROM ({TIMESTAMPED_READINGS}))
SELECT sensor_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS reading_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_at) AS session_no FROM paused)
GROUP BY sensor_id, session_no
"""

LATEST_READINGS = f"""
SELECT sensor_id, event_at AS last_event_time, message_id, temperature, humidity, pressure,
       count(*) OVER (PARTITION BY sensor_id) AS reading_count
FROM ({TIMESTAMPED_READINGS})
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_at DESC, msg_partition DESC, msg_offset DESC) = 1
"""

HEAT_ALERTS = f"""
WITH points AS (SELECT sensor_id, event_at, max(temperature) AS peak FROM ({TIMESTAMPED_READINGS}) GROUP BY ALL)
SELECT sensor_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS point_count,
       max(peak) AS peak_temperature
FROM (SELECT *, count(*) FILTER (peak <= 30) OVER (PARTITION BY sensor_id ORDER BY event_at) AS cool_before FROM points)
WHERE peak > 30 GROUP BY sensor_id, cool_before HAVING count(*) >= 3
"""

DAILY_CATEGORY_REVENUE = f"""
SELECT sales_date, category_name, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS items_sold,
       sum(amount) AS revenue
FROM ({SALES_LINES}) GROUP BY sales_date, category_name
"""

DISPATCH_DELAYS = """
SELECT order_id, order_date, log_id, product_id, log_timestamp AS log_time,
       (epoch_us(log_timestamp) - epoch_us(order_date)) // 1000000 AS delay_seconds
FROM raw_orders JOIN raw_inventory_logs ON reference_id = 'ORD-' || order_id
WHERE movement_type = 'OUT' AND log_timestamp BETWEEN order_date AND order_date + INTERVAL 72 HOUR
"""

VALID_READINGS = f"SELECT * EXCLUDE (debug_info) FROM ({SERVED_READINGS})"
