"""DuckDB reference queries (time zone UTC) that the tests use to verify the sensor jobs."""

_JSON_INTEGER_TEMPLATE = "CASE WHEN json_type(doc, '{0}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '{0}' AS INTEGER) END"

PARSED_MESSAGES = f"""
SELECT * EXCLUDE (doc), coalesce(json_type(doc) = 'OBJECT', false) AS well_formed, doc ->> '$.id' AS message_id,
       date_trunc('second', TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ)) AS event_at,
       strftime(event_at, '%Y-%m-%d %H:%M:%S') AS event_time, doc ->> '$.value.sensor_id' AS sensor_id,
       TRY_CAST(CAST(json_extract(doc, '$.value.temperature') AS VARCHAR) AS DOUBLE) AS temperature,
       {_JSON_INTEGER_TEMPLATE.format("$.value.humidity")} AS humidity, {_JSON_INTEGER_TEMPLATE.format("$.value.pressure")} AS pressure
FROM (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS doc FROM sensor_messages)
"""
VALID_MESSAGES = f"SELECT * FROM ({PARSED_MESSAGES}) WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL"
TIMESTAMPED_READINGS = f"SELECT * FROM ({VALID_MESSAGES}) WHERE event_at IS NOT NULL"

PAYLOAD_FIELDS = """
WITH RECURSIVE documents AS MATERIALIZED (
    SELECT row_number() OVER () AS message, TRY_CAST(try(decode(payload)) AS JSON) AS doc FROM sensor_messages),
found AS (
    SELECT message, '$' AS path, doc AS node FROM documents
    UNION ALL
    SELECT message, path || child.step, child.node FROM found, unnest(CASE json_type(node)
        WHEN 'ARRAY' THEN list_transform(json_extract(node, '$[*]'), lambda element: {'step': '[]', 'node': element})
        WHEN 'OBJECT' THEN list_transform(list_zip(json_keys(node), json_extract(node, '$.*')),
                                          lambda member: {'step': '.' || member[1], 'node': member[2]})
        END) AS t(child))
SELECT field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'integer'
                 WHEN 'UBIGINT' THEN 'integer' ELSE coalesce(lower(kind), 'unreadable') END AS json_type,
       count(*) AS documents,
       CASE WHEN field IN ('id', 'timestamp', 'value.sensor_id') THEN 'string' WHEN field = 'value' THEN 'struct'
            WHEN field IN ('value.humidity', 'value.pressure') THEN 'integer'
            WHEN field = 'value.temperature' THEN 'double' END AS declared_type
FROM (SELECT DISTINCT message, regexp_replace(path, '^[$][.]', '') AS field, json_type(node) AS kind FROM found)
WHERE field <> '$' OR kind IS DISTINCT FROM 'OBJECT' GROUP BY 1, 2
"""

PARTITION_AUDIT = f"""
SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(coalesce(sum(skipped), 0) AS BIGINT) AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
       count(*) FILTER (usable) AS usable_count,
       CAST(floor(max(epoch_us(broker_time) - epoch_us(event_at)) FILTER (usable) / 1e6) AS BIGINT) AS max_lag_seconds
FROM (SELECT *, sensor_id IS NOT NULL AND temperature IS NOT NULL AS usable,
             msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS skipped
      FROM ({PARSED_MESSAGES}))
GROUP BY msg_partition
"""

MINUTE_SERIES = f"""
WITH observed AS (
    SELECT sensor_id, date_trunc('minute', event_at) AS seen, count(*) AS n, avg(temperature) AS mean
    FROM ({TIMESTAMPED_READINGS}) GROUP BY sensor_id, seen),
offers AS (
    SELECT *, seen + to_minutes(step) AS minute_start
    FROM (SELECT *, unnest(range(11)) AS step, max(seen) OVER (PARTITION BY sensor_id) AS last_seen FROM observed))
SELECT sensor_id, minute_start, max(if(step = 0, n, 0)) AS reading_count, arg_min(mean, step) AS temperature,
       min(step) > 0 AS is_filled
FROM offers WHERE minute_start <= last_seen GROUP BY sensor_id, minute_start
"""

OUTLIER_READINGS = f"""
WITH centred AS (
    SELECT *, median(temperature) OVER (PARTITION BY sensor_id) AS median_temperature FROM ({TIMESTAMPED_READINGS})),
scaled AS (SELECT *, median(abs(temperature - median_temperature)) OVER (PARTITION BY sensor_id) AS spread FROM centred)
SELECT msg_partition, msg_offset, sensor_id, event_at AS event_time, temperature, median_temperature,
       0.6745 * (temperature - median_temperature) / nullif(spread, 0) AS score
FROM scaled WHERE abs(score) > 3.5
"""

DRIFT_FITS = f"""
WITH points AS (
    SELECT sensor_id, temperature, (epoch(event_at) - min(epoch(event_at)) OVER (PARTITION BY sensor_id)) / 3600 AS x
    FROM ({TIMESTAMPED_READINGS}) WHERE temperature BETWEEN 18 AND 32),
lines AS (
    SELECT sensor_id, count(*) AS reading_count, regr_slope(temperature, x) AS drift_per_hour,
           regr_intercept(temperature, x) AS start_temperature
    FROM points GROUP BY sensor_id HAVING count(*) >= 30 AND max(x) > 0)
SELECT lines.*, sqrt(avg(pow(temperature - start_temperature - drift_per_hour * x, 2))) AS rmse
FROM lines JOIN points USING (sensor_id) GROUP BY ALL
"""
