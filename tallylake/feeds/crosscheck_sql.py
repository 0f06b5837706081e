"""DuckDB reference queries (UTC time zone) that the tests use to verify the results of the feed jobs."""

POLL_HEALTH = """
WITH gaps AS (
    SELECT url, epoch_us(called_at) - epoch_us(lag(called_at) OVER (PARTITION BY url ORDER BY called_at)) AS micros
    FROM api_responses WHERE status_code = 200)
SELECT url, count(*) AS call_count, count(DISTINCT request_id) AS request_count,
       count(DISTINCT request_id) - count(DISTINCT request_id) FILTER (status_code = 200) AS failed_requests,
       max(called_at) FILTER (status_code = 200) AS last_good_at,
       (SELECT max(micros) // 1000000 FROM gaps WHERE gaps.url = r.url) AS longest_gap_seconds
FROM api_responses r GROUP BY url
"""

_SUCCESSFUL_RESPONSES = (
    "SELECT *, TRY_CAST(body AS JSON) AS doc FROM api_responses WHERE status_code = 200"
)

RESPONSE_FIELDS = f"""
WITH RECURSIVE documents AS (SELECT * FROM ({_SUCCESSFUL_RESPONSES}) WHERE endpoint IN ('weather', 'ticker')),
found AS (
    SELECT call_id, '$' AS path, doc AS node FROM documents
    UNION ALL
    SELECT call_id, path || child.step, child.node FROM found, unnest(CASE json_type(node)
        WHEN 'ARRAY' THEN list_transform(json_extract(node, '$[*]'), lambda element: {{'step': '[]', 'node': element}})
        WHEN 'OBJECT' THEN list_transform(list_zip(json_keys(node), json_extract(node, '$.*')),
                                          lambda member: {{'step': '.' || member[1], 'node': member[2]}})
        END) AS t(child))
SELECT endpoint, path AS field_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'unreadable') END AS json_type,
       count(*) AS value_count, count(DISTINCT call_id) AS response_count,
       min(called_at) AS first_seen_at, max(called_at) AS last_seen_at
FROM found JOIN documents USING (call_id) GROUP BY 1, 2, 3
"""

TICKER_RECORDS = f"""
SELECT call_id, CAST(element_no AS INTEGER) AS element_no, called_at, coin ->> 'id' AS coin_id,
       coin ->> 'symbol' AS symbol, coin ->> 'name' AS coin_name,
       if(json_type(coin, 'rank') IN ('BIGINT', 'UBIGINT'), TRY_CAST(coin ->> 'rank' AS INTEGER), NULL) AS coin_rank,
       coin ->> 'price_usd' AS price_usd
FROM (SELECT call_id, called_at, unnest(coins) AS coin, generate_subscripts(coins, 1) AS element_no
      FROM (SELECT *, json_extract(doc, '$[*]') AS coins FROM ({_SUCCESSFUL_RESPONSES})
            WHERE endpoint = 'ticker' AND json_type(doc) = 'ARRAY'))
"""

HOURLY_CANDLES = f"""
SELECT coin_id, date_trunc('hour', called_at) AS period_start, count(*) AS quote_count,
       first(price ORDER BY called_at, call_id, element_no) AS open_usd, max(price) AS high_usd, min(price) AS low_usd,
       last(price ORDER BY called_at, call_id, element_no) AS close_usd
FROM (SELECT *, TRY_CAST(price_usd AS DOUBLE) AS price FROM ({TICKER_RECORDS}))
WHERE coin_id IS NOT NULL AND price IS NOT NULL GROUP BY coin_id, period_start
"""

_WEATHER_RESPONSES = f"SELECT * FROM ({_SUCCESSFUL_RESPONSES}) WHERE endpoint = 'weather' AND json_type(doc) = 'OBJECT'"

# JSON strings keep their quotes when cast to VARCHAR, so only JSON numbers cast successfully to DOUBLE.
WEATHER_OBSERVATIONS = f"""
SELECT call_id, TRY_CAST(CAST(json_extract(doc, 'latitude') AS VARCHAR) AS DOUBLE) AS latitude,
       TRY_CAST(CAST(json_extract(doc, 'longitude') AS VARCHAR) AS DOUBLE) AS longitude,
       doc ->> 'timezone' AS timezone, doc ->> '$.current_weather_units.time' AS format_time,
       doc ->> '$.current_weather.time' AS time,
       TRY_CAST(CAST(json_extract(doc, '$.current_weather.temperature') AS VARCHAR) AS DOUBLE) AS temperature,
       TRY_CAST(CAST(json_extract(doc, '$.current_weather.windspeed') AS VARCHAR) AS DOUBLE) AS windspeed
FROM ({_WEATHER_RESPONSES})
"""

WEATHER_SNAPSHOTS = f"""
SELECT url, call_id, called_at, body AS document FROM ({_WEATHER_RESPONSES})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY called_at DESC, call_id DESC) = 1
"""

DAILY_WEATHER = rf"""
WITH observations AS (
    SELECT *, CAST(TRY_CAST(CAST(temperature AS VARCHAR) AS DECIMAL(18, 2)) * 100 AS BIGINT) AS hundredths
    FROM ({WEATHER_OBSERVATIONS})
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND regexp_full_match(time, '\d{{4}}-\d\d-\d\dT\d\d:\d\d') AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY latitude, longitude, time))
SELECT latitude, longitude, CAST(time[:10] AS DATE) AS obs_date, count(*) AS observation_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CAST(sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + count(hundredths)) // nullif(2 * count(hundredths), 0))
            AS DECIMAL(15, 0)) * 0.01 AS avg_temperature,
       max(windspeed) AS max_windspeed
FROM observations GROUP BY latitude, longitude, obs_date
"""

LATEST_RUN_CLIENTS = """
SELECT *, 'clients_data_' || strftime(run_time, '%Y%m%d_%H%M%S') AS batch_name FROM client_intake
QUALIFY run_time = max(run_time) OVER (PARTITION BY batch_name)
"""

CLIENT_DOCUMENTS = f"""
SELECT batch_name,
       struct_pack(name := first_name, last_name, username, birthday, email, telephone_number, is_active, verified)
           AS personal_info,
       struct_pack(country, city, street, postal_code) AS address,
       struct_pack(name := company_name, type := company_type) AS company,
       struct_pack(bank, bank_account) AS finance, struct_pack(registration_date) AS metadata
FROM ({LATEST_RUN_CLIENTS})
"""

TYPED_CLIENTS = rf"""
SELECT batch_name, * EXCLUDE (batch_name, run_time, record_no) REPLACE (
    CASE WHEN regexp_full_match(birthday, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(birthday AS DATE) END AS birthday,
    CASE WHEN regexp_full_match(registration_date, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
         THEN TRY_CAST(registration_date AS TIMESTAMPTZ) END AS registration_date)
FROM ({LATEST_RUN_CLIENTS})
"""

LANDED_FEEDS = f"""
SELECT *, CAST(if(source_time < '2025-06-30', 1, 2) AS INTEGER) AS landed_run FROM (
    SELECT 'weather' AS feed, url AS object_name, 1 AS record_count, call_id, called_at AS source_time
    FROM ({WEATHER_SNAPSHOTS})
    UNION ALL
    SELECT 'clients', batch_name, count(*), NULL, date_trunc('second', max(run_time))
    FROM ({LATEST_RUN_CLIENTS}) GROUP BY batch_name)
"""

CLIENT_MATCHES = """
SELECT run_time, record_no, email_key, count(DISTINCT customer_id) AS match_count, min(customer_id) AS customer_id
FROM (SELECT run_time, record_no, nullif(lower(trim(email, ' ')), '') AS email_key FROM client_intake)
LEFT JOIN raw_customers ON lower(trim(email, ' ')) = email_key
GROUP BY run_time, record_no, email_key
"""
