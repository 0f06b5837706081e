"""DuckDB reference queries that the tests use to verify the output of the transaction jobs."""

_SPLIT_LINES = r"""
SELECT file_name, line_text, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM transaction_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
"""

RECORDS = rf"""
SELECT file_name, line_text, len(fields) AS width,
       fields[1] AS customer_id, fields[2] AS transaction_date, fields[3] AS product_purchased,
       CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(fields[4] AS DOUBLE) END AS transaction_amount,
       fields[5] AS payment_method, fields[6] AS transaction_status, fields[7] AS transaction_type,
       CASE WHEN regexp_full_match(fields[2], '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(fields[2] AS DATE) END AS dt,
       TRY_CAST(CAST(transaction_amount AS VARCHAR) AS DECIMAL(18, 2)) AS amount,
       greatest(0, len(fields[1]), len(fields[3]), len(fields[5]), len(fields[6]), len(fields[7])) > 128 AS overlong
FROM ({_SPLIT_LINES})
"""

LOADED_TRANSACTIONS = f"""
SELECT customer_id, product_purchased, amount, payment_method, transaction_status, transaction_type, dt,
       strftime(dt, '%Y-%m') AS dt_month, file_name
FROM ({RECORDS}) WHERE NOT overlong
"""

DATE_PROFILE = f"""
SELECT count(*) AS row_count, count(dt) AS dated_rows, count(*) FILTER (dt IS NULL) AS undated_rows,
       min(dt) AS min_dt, max(dt) AS max_dt
FROM ({RECORDS})
"""

UNDATED_RECORDS = f"""
SELECT customer_id, transaction_date, product_purchased, transaction_amount,
       if(transaction_date IS NULL, 'missing', 'unreadable') AS reason
FROM ({RECORDS}) WHERE dt IS NULL
"""

FILE_QUALITY = f"""
SELECT file_name, count(line_text) AS record_count, count(*) FILTER (width <> 7) AS wrong_width_rows,
       count(line_text) - count(dt) AS undated_rows, count(line_text) - count(amount) AS no_amount_rows,
       count(*) FILTER (overlong) AS overlong_rows, count(line_text) - count(DISTINCT line_text) AS repeated_rows
FROM (SELECT DISTINCT file_name FROM transaction_lines) LEFT JOIN ({RECORDS}) USING (file_name) GROUP BY file_name
"""

PERIOD_TOTALS = f"""
SELECT dt_month, payment_method, transaction_status, transaction_type, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS total_amount
FROM ({LOADED_TRANSACTIONS}) WHERE dt BETWEEN '2024-11-15' AND '2025-02-14' GROUP BY ALL
"""

RESTATED_MONTHS = f"""
SELECT dt_month, restated, CAST(sum(copies) AS BIGINT) AS rows_before, CAST(sum(kept) AS BIGINT) AS rows_after,
       sum(CAST(amount AS DECIMAL(38, 2)) * kept) AS total_amount
FROM (SELECT *, coalesce(dt_month IN ('2025-01', '2025-02', '2025-03'), false) AS restated,
             if(restated, 1, copies) AS kept
      FROM (SELECT * EXCLUDE (file_name), count(*) AS copies FROM ({LOADED_TRANSACTIONS}) GROUP BY ALL))
GROUP BY dt_month, restated
"""

MONTH_SUMMARY = f"""
SELECT dt_month, count(*) AS row_count, min(dt) AS min_dt, max(dt) AS max_dt, sum(amount) AS total_amount
FROM ({LOADED_TRANSACTIONS}) GROUP BY dt_month
"""

MONTHS_AFTER_EXPIRY = f"""
SELECT dt_month, expired, count(*) AS rows_before, count(*) FILTER (NOT expired) AS rows_after,
       sum(amount) FILTER (NOT expired) AS total_amount
FROM (SELECT *, coalesce(dt_month < '2024-07', false) AS expired FROM ({LOADED_TRANSACTIONS})) GROUP BY dt_month, expired
"""

_COMPLETED_CHARGES = """
SELECT * REPLACE (trim(product_purchased, ' ') AS product_purchased, lower(trim(payment_method, ' ')) AS payment_method)
FROM account_transactions WHERE amount > 0 AND lower(trim(transaction_status, ' ')) = 'completed'
"""

DUPLICATE_CHARGES = f"""
WITH marked AS (
    SELECT *, epoch_us(transacted_at) - lag(epoch_us(transacted_at)) OVER (
        PARTITION BY customer_id, product_purchased, amount ORDER BY transacted_at) > 600000000 AS opens
    FROM ({_COMPLETED_CHARGES}) WHERE customer_id IS NOT NULL AND transacted_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY customer_id, product_purchased, amount ORDER BY transacted_at) AS run
    FROM marked
)
SELECT customer_id, product_purchased, amount, min(transacted_at) AS first_at, max(transacted_at) AS last_at,
       count(*) AS charges, ((count(*) - 1) * amount)::DECIMAL(38,2) AS overcharged
FROM numbered GROUP BY customer_id, product_purchased, amount, run HAVING count(*) > 1
"""

DISPUTE_RATES = f"""
SELECT strftime(transacted_at, '%Y-%m') AS "month", payment_method, count(*) AS charges,
       count(*) FILTER (is_disputed) AS disputed, count(*) FILTER (is_fraud) AS called_fraud,
       coalesce(sum(amount) FILTER (is_disputed), 0)::DECIMAL(38,2) AS disputed_amount,
       count(*) FILTER (is_disputed) / count(*) AS dispute_rate
FROM (
    SELECT *, transaction_id IN (SELECT transaction_id FROM transaction_disputes) AS is_disputed,
           transaction_id IN (SELECT transaction_id FROM transaction_disputes WHERE reason = 'fraud') AS is_fraud
    FROM ({_COMPLETED_CHARGES})
) GROUP BY ALL
"""
