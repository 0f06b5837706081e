"""DuckDB reference queries (time zone UTC) that the tests use to cross-check the retail jobs."""

from tallylake.sources.schemas import RETAIL_TABLES

STAGED_ORDERS = "SELECT * RENAME (status AS order_status) FROM raw_orders"
STAGED_ORDER_ITEMS = "SELECT * FROM raw_order_items"
STAGED_PRODUCTS = "SELECT * FROM raw_products"
STAGED_REVIEWS = "SELECT * RENAME (comment_text AS customer_comment) FROM raw_reviews"
STAGED_INVENTORY_LOGS = (
    "SELECT * RENAME (log_timestamp AS log_time) FROM raw_inventory_logs"
)

ORDER_DETAILS_WITHOUT_LOAD_TIME = """
SELECT o.order_id, o.order_date, o.customer_id, o.status AS order_status, p.product_id, p.product_name,
       c.category_name, i.unit_price, i.quantity, i.quantity * CAST(i.unit_price AS DECIMAL(38, 2)) AS item_total
FROM raw_orders o
JOIN raw_order_items i ON i.order_id = o.order_id
JOIN raw_products p ON p.product_id = i.product_id
JOIN raw_categories c ON c.category_id = p.category_id
"""

_PRODUCT_SALES = """
SELECT o.order_id, o.created_at, CAST(o.order_date AS DATE) AS sales_date,
       strftime(o.order_date, '%Y-%m') AS sales_month, p.product_id, p.category_id, p.brand, p.cost,
       i.quantity, i.line_total, i.quantity * CAST(i.unit_price AS DECIMAL(38, 2)) AS amount
FROM raw_orders o
JOIN raw_order_items i ON i.order_id = o.order_id
JOIN raw_products p ON p.product_id = i.product_id
WHERE o.status = 'Completed'
"""
SALES_LINES = f"SELECT s.*, c.category_name FROM ({_PRODUCT_SALES}) s JOIN raw_categories c USING (category_id)"

# DuckDB divides decimals as doubles, so compute the average in integer cents.
_DAILY_TOTALS = """
SELECT *, CAST(sign(total_revenue) * ((CAST(abs(total_revenue) * 200 AS HUGEINT) + order_count) // (2 * order_count))
               AS DECIMAL(35, 0)) * 0.01 AS avg_order_value
FROM (SELECT sales_date, {count} AS order_count, CAST(sum(quantity) AS BIGINT) AS total_items_sold,
             sum(amount) AS total_revenue
      FROM ({lines}) GROUP BY sales_date)
"""
DAILY_SALES = _DAILY_TOTALS.format(count="count(DISTINCT order_id)", lines=SALES_LINES)
LEGACY_DAILY_SALES = _DAILY_TOTALS.format(
    count="count(*)", lines=SALES_LINES.replace("i.order_id", "i.order_item_id")
)

MART_DIFFERENCES = f"""
SELECT *, revenue - legacy_revenue AS revenue_change FROM (
    SELECT sales_date, CAST(sum(n) AS BIGINT) AS order_count, CAST(sum(legacy_n) AS BIGINT) AS legacy_order_count,
           sum(total) AS revenue, sum(legacy_total) AS legacy_revenue
    FROM (SELECT sales_date, order_count AS n, 0 AS legacy_n, coalesce(total_revenue, 0) AS total, 0 AS legacy_total
          FROM ({DAILY_SALES})
          UNION ALL SELECT sales_date, 0, order_count, 0, coalesce(total_revenue, 0) FROM ({LEGACY_DAILY_SALES}))
    GROUP BY sales_date)
WHERE order_count <> legacy_order_count OR revenue <> legacy_revenue
"""

REFRESHED_DAILY_SALES = f"""
SELECT m.*, EXISTS (
    SELECT 1 FROM ({SALES_LINES}) s
    WHERE s.sales_date IS NOT DISTINCT FROM m.sales_date AND coalesce(s.created_at >= '2025-06-01', true)) AS refreshed
FROM ({DAILY_SALES}) m
"""

SALES_TREND = f"""
WITH mart AS (SELECT * FROM ({DAILY_SALES}) WHERE sales_date IS NOT NULL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS DATE) AS sales_date
    FROM mart),
days AS (SELECT sales_date, coalesce(total_revenue, 0) AS revenue FROM calendar LEFT JOIN mart USING (sales_date))
SELECT sales_date, revenue,
       sum(revenue) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', sales_date) ORDER BY sales_date) AS revenue_month_to_date,
       revenue - lag(revenue, 7) OVER (ORDER BY sales_date) AS week_change
FROM days
"""

CATEGORY_MONTH_TOTALS = f"""
SELECT ['category_month', 'category', 'month', 'total'][grouping(category_name, sales_month) + 1] AS grain,
       category_name, sales_month, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS items_sold, sum(amount) AS revenue
FROM ({SALES_LINES}) GROUP BY CUBE (category_name, sales_month) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
SELECT category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY sum(amount) DESC, product_id) AS INT) AS sales_rank,
       product_id, sum(amount) AS revenue, count(DISTINCT order_id) AS order_count
FROM ({SALES_LINES}) GROUP BY category_id, product_id HAVING sum(amount) IS NOT NULL QUALIFY sales_rank <= 3
"""

BRAND_MARGINS = f"""
SELECT *, net_revenue - goods_cost AS margin, (net_revenue - goods_cost) / nullif(net_revenue, 0) AS margin_rate
FROM (SELECT brand, sales_month,
             count(*) FILTER (costed) AS costed_lines, count(*) FILTER (NOT costed) AS uncosted_lines,
             coalesce(sum(line_total) FILTER (costed), 0) AS net_revenue,
             coalesce(sum(quantity * cost) FILTER (costed), 0) AS goods_cost
      FROM (SELECT *, line_total + quantity + cost IS NOT NULL AS costed FROM ({_PRODUCT_SALES}))
      GROUP BY brand, sales_month)
"""

APPENDED_CUSTOMERS = """
WITH run1 AS (SELECT *, 1 AS load_run FROM raw_customers WHERE registration_date < '2024-07-01'),
run2 AS (
    SELECT * FROM run1 UNION ALL
    SELECT *, 2 FROM raw_customers WHERE registration_date < '2025-01-01'
        AND (customer_id > (SELECT max(customer_id) FROM run1) OR (SELECT max(customer_id) FROM run1) IS NULL))
SELECT * FROM run2 UNION ALL
SELECT *, 3 FROM raw_customers
WHERE customer_id > (SELECT max(customer_id) FROM run2) OR (SELECT max(customer_id) FROM run2) IS NULL
"""

CURRENT_ORDERS = """
SELECT order_id, customer_id, order_date, status AS order_status, total_amount, updated_at
FROM raw_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
             customer_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1
"""

# Each run's cursor is the max updated_at of the non-rejected rows in earlier runs, so no iteration is needed.
_MERGE_DECISIONS = """
WITH marked AS (
    SELECT *, count(category_id) OVER (PARTITION BY extract_no, category_id) > 1 AS rejected FROM category_extracts),
cursors AS (
    SELECT extract_no, CASE WHEN count(*) OVER earlier > 0 THEN
        coalesce(max(max(updated_at) FILTER (NOT rejected)) OVER earlier, '1900-01-01') END AS cursor_time
    FROM marked GROUP BY extract_no
    WINDOW earlier AS (ORDER BY extract_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, NOT rejected AND (cursor_time IS NULL OR coalesce(updated_at > cursor_time, false)) AS taken
FROM marked JOIN cursors USING (extract_no)
"""

MERGED_CATEGORIES = f"""
SELECT category_id, category_name, parent_category,
       CASE WHEN category_id IS NULL THEN created_at
            ELSE first_value(created_at) OVER (PARTITION BY category_id ORDER BY extract_no) END AS created_at,
       updated_at
FROM ({_MERGE_DECISIONS}) WHERE taken
QUALIFY category_id IS NULL OR extract_no = max(extract_no) OVER (PARTITION BY category_id)
"""

MERGE_AUDIT_LOG = f"""
SELECT extract_no, cursor_time, count(*) AS seen_rows, count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected AND NOT taken) AS skipped_rows,
       count(*) FILTER (taken AND stored) AS updated_rows, count(*) FILTER (taken AND NOT stored) AS inserted_rows
FROM (SELECT *, category_id IS NOT NULL
                AND extract_no > min(extract_no) FILTER (taken) OVER (PARTITION BY category_id) AS stored
      FROM ({_MERGE_DECISIONS}))
GROUP BY extract_no, cursor_time
"""

MERGE_DRIFT = f"""
WITH newest AS (
    SELECT category_id, count(*) AS n, CASE WHEN count(*) = 1 THEN min(category_name) END AS source_name,
           CASE WHEN count(*) = 1 THEN min(parent_category) END AS source_parent
    FROM category_extracts WHERE extract_no = (SELECT max(extract_no) FROM category_extracts) GROUP BY category_id)
SELECT category_id,
       CASE WHEN n > 1 THEN 'ambiguous' WHEN t.category_id IS NULL THEN 'missing' WHEN n IS NULL THEN 'deleted'
            WHEN category_name IS DISTINCT FROM source_name OR parent_category IS DISTINCT FROM source_parent
            THEN 'stale' END AS drift,
       category_name AS target_name, parent_category AS target_parent, source_name, source_parent
FROM ({MERGED_CATEGORIES}) t FULL JOIN newest USING (category_id)
WHERE category_id IS NOT NULL AND drift IS NOT NULL
"""

CATEGORY_VERSIONS = """
WITH runs AS (
    SELECT extract_no, row_number() OVER (ORDER BY extract_no) AS run,
           lead(extract_no) OVER (ORDER BY extract_no) AS next_extract
    FROM category_extracts GROUP BY extract_no),
snapshots AS (
    SELECT * FROM category_extracts JOIN runs USING (extract_no) WHERE category_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY extract_no, category_id
        ORDER BY updated_at DESC NULLS LAST, category_name DESC NULLS LAST, parent_category DESC NULLS LAST) = 1),
islands AS (
    SELECT *, run - row_number() OVER (PARTITION BY category_id, category_name, parent_category ORDER BY run) AS island
    FROM snapshots)
SELECT category_id, min(extract_no) AS from_extract, last(next_extract ORDER BY run) AS to_extract,
       category_name, parent_category, to_extract IS NULL AS is_current
FROM islands GROUP BY category_id, category_name, parent_category, island
"""

_ANCESTORS = """
WITH RECURSIVE categories AS (SELECT * FROM {categories} WHERE category_id IS NOT NULL),
links AS (
    SELECT DISTINCT c.category_id AS child, p.category_id AS parent
    FROM categories c JOIN categories p ON p.category_name = c.parent_category AND p.category_id <> c.category_id),
walks AS (
    SELECT child AS category_id, parent AS ancestor_id, [child, parent] AS visited FROM links
    UNION ALL
    SELECT category_id, parent, list_append(visited, parent)
    FROM walks JOIN links ON child = ancestor_id WHERE NOT list_contains(visited, parent))
SELECT category_id, ancestor_id, CAST(min(len(visited)) - 1 AS INTEGER) AS distance
FROM walks GROUP BY category_id, ancestor_id
"""
MERGED_CATEGORY_ANCESTORS = _ANCESTORS.format(categories=f"({MERGED_CATEGORIES})")

CATEGORY_TREE_REVENUE = f"""
WITH own AS (SELECT category_id, sum(amount) AS revenue FROM ({_PRODUCT_SALES}) GROUP BY category_id),
below AS (
    SELECT * FROM ({_ANCESTORS.format(categories="raw_categories")})
    UNION SELECT category_id, category_id, 0 FROM raw_categories WHERE category_id IS NOT NULL)
SELECT ancestor_id AS category_id, count(*) - 1 AS descendant_count,
       coalesce(sum(revenue) FILTER (distance = 0), 0) AS own_revenue, coalesce(sum(revenue), 0) AS tree_revenue
FROM below LEFT JOIN own USING (category_id) GROUP BY ancestor_id
"""

NULL_KEY_ORDERS = " UNION ALL ".join(
    f"SELECT '{column}' AS failed_column, order_id, customer_id, order_date, status AS order_status, total_amount "
    f"FROM raw_orders WHERE {column} IS NULL"
    for column in ("order_id", "customer_id")
)

DUPLICATE_ORDER_IDS = "SELECT order_id, count(*) AS n_records FROM raw_orders GROUP BY 1 HAVING count(order_id) > 1"

ORPHAN_ORDERS = """
SELECT order_id, customer_id, order_date
FROM raw_orders ANTI JOIN raw_customers USING (customer_id) WHERE customer_id IS NOT NULL
"""

ORDER_TEST_REPORT = f"""
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM (
    SELECT 'not_null_order_id' AS test_name, 'error' AS severity, count(*) - count(order_id) AS failures FROM raw_orders
    UNION ALL SELECT 'not_null_customer_id', 'error', count(*) - count(customer_id) FROM raw_orders
    UNION ALL SELECT 'unique_order_id', 'error', count(*) FROM ({DUPLICATE_ORDER_IDS})
    UNION ALL SELECT 'repeated_order_id_counts', 'error', count(*) FROM ({DUPLICATE_ORDER_IDS})
    UNION ALL SELECT 'relationships_customer_id', 'warn', count(*) FROM ({ORPHAN_ORDERS}))
"""

UNRECONCILED_ORDERS = """
SELECT order_id,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN subtotal IS DISTINCT FROM lines_total THEN 'subtotal'
            WHEN total_amount IS DISTINCT FROM expected_total THEN 'total' END AS problem,
       line_count, lines_total, subtotal, expected_total, total_amount
FROM (SELECT o.*, coalesce(n, 0) AS line_count, coalesce(total, 0) AS lines_total,
             CAST(coalesce(subtotal, 0) AS DECIMAL(38, 2)) - coalesce(discount_amount, 0) + coalesce(tax_amount, 0)
             + coalesce(shipping_cost, 0) AS expected_total
      FROM raw_orders o
      LEFT JOIN (SELECT order_id, count(*) AS n, sum(line_total) AS total FROM raw_order_items GROUP BY 1)
      USING (order_id))
WHERE order_id IS NOT NULL AND problem IS NOT NULL
"""

FRESHNESS_STATUS = """
CAST(floor((epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6) AS BIGINT) AS age_seconds,
CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error' WHEN age_seconds > 21600 THEN 'warn'
     ELSE 'pass' END AS status
"""

HOURLY_CATEGORY_FRESHNESS = f"""
SELECT checked_at, max_loaded_at, {FRESHNESS_STATUS}
FROM (SELECT checked_at, (SELECT max(created_at) FROM raw_categories
                          WHERE CAST(checked_at AS DATE) - CAST(created_at AS DATE) < 3) AS max_loaded_at
      FROM generate_series(TIMESTAMPTZ '2025-07-01', TIMESTAMPTZ '2025-07-04', INTERVAL 1 HOUR) hours(checked_at))
"""

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS child_column, count(*) AS child_rows,
               count(*) - count({key}) AS null_rows, count(orphan) AS orphan_rows,
               count(DISTINCT orphan) AS orphan_keys, CASE WHEN count(orphan) > 0 THEN 'warn' ELSE 'pass' END AS status
        FROM (SELECT {key}, CASE WHEN NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})
                            THEN {key} END AS orphan FROM {child} c)"""
    for parent, key, children in (
        ("raw_customers", "customer_id", ("raw_orders", "raw_reviews")),
        ("raw_orders", "order_id", ("raw_order_items",)),
        (
            "raw_products",
            "product_id",
            ("raw_order_items", "raw_reviews", "raw_inventory_logs"),
        ),
        ("raw_categories", "category_id", ("raw_products",)),
    )
    for child in children
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
               min(cell_date) AS min_date, max(cell_date) AS max_date
        FROM (SELECT "{column}" AS cell,
                     CAST({"cell" if data_type in ("date", "timestamp") else "NULL"} AS DATE) AS cell_date
              FROM {table})"""
    for table, columns in RETAIL_TABLES.items()
    for column, data_type in columns.items()
)

PURCHASES = """
SELECT * FROM raw_orders
WHERE status = 'Completed' AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
"""

CUSTOMER_PRODUCTS = f"""
SELECT customer_id, product_id, order_date
FROM ({PURCHASES}) JOIN raw_order_items USING (order_id) WHERE product_id IS NOT NULL
"""

RFM_SCORES = f"""
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (SELECT customer_id, CAST(DATE '2025-07-01' - CAST(max(latest) AS DATE) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(amount) AS monetary
      FROM (SELECT customer_id, max(order_date) AS latest, coalesce(max(total_amount), 0) AS amount
            FROM ({PURCHASES}) GROUP BY customer_id, order_id)
      GROUP BY customer_id)
"""

COHORT_RETENTION = f"""
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS active_month FROM ({PURCHASES})),
cohorts AS (SELECT customer_id, min(active_month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, active_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, active_month, cohort_size
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(trim(email, ' ')) AS contact FROM raw_customers WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM raw_customers WHERE len(digits) >= 7),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id <> b.customer_id),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM raw_customers WHERE customer_id IS NOT NULL
    UNION SELECT customer_id, there FROM reached JOIN links ON here = other)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
"""

ACTIVE_CUSTOMERS = """
SELECT period, count(*) AS order_rows, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, unnest([strftime(order_date, '%Y-%m-%d'), strftime(order_date, '%Y-%m'), 'all']) AS period
      FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
GROUP BY period
"""

LINES_PER_PRODUCT = "SELECT product_id, count(*) AS lines FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY 1"

BASKETS = """
SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""

PRODUCT_PAIRS = f"""
WITH baskets AS ({BASKETS}),
support AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT pairs.*, a.n AS orders_a, b.n AS orders_b, pair_orders / a.n AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
"""

COPURCHASE_WEIGHTS = f"""
SELECT a.product_id AS source, b.product_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM ({BASKETS}) a JOIN ({BASKETS}) b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
"""

REVIEW_SCORES = """
WITH used AS (SELECT DISTINCT * FROM raw_reviews WHERE product_id IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT product_id, count(*) AS review_count, count(*) FILTER (is_verified_purchase) AS verified_count,
       avg(rating) AS avg_rating,
       (sum(rating) + 10 * (SELECT avg(rating) FROM used)) / (count(*) + 10) AS smoothed_rating
FROM used GROUP BY product_id
"""

REVIEW_VERDICTS = """
SELECT *, CASE WHEN last_purchase_at IS NULL THEN if(is_verified_purchase, 'unbacked', 'no_purchase')
               ELSE if(is_verified_purchase, 'confirmed', 'unflagged') END AS verdict
FROM (SELECT review_id, customer_id, product_id, is_verified_purchase,
             (SELECT max(order_date) FROM raw_orders o JOIN raw_order_items i USING (order_id)
              WHERE status = 'Completed' AND o.customer_id = r.customer_id AND i.product_id = r.product_id
                AND order_date <= r.created_at) AS last_purchase_at
      FROM raw_reviews r)
"""

_MOVEMENTS = """
SELECT DISTINCT * FROM raw_inventory_logs
WHERE product_id IS NOT NULL AND quantity_change IS NOT NULL AND log_timestamp IS NOT NULL
"""

DAILY_STOCK_BALANCE = f"""
SELECT *, closing_balance <= 0 AS out_of_stock FROM (
    SELECT product_id, CAST(log_timestamp AS DATE) AS log_date,
           CAST(coalesce(sum(quantity_change) FILTER (quantity_change > 0), 0) AS BIGINT) AS units_in,
           CAST(coalesce(-sum(quantity_change) FILTER (quantity_change < 0), 0) AS BIGINT) AS units_out,
           CAST(sum(sum(quantity_change)) OVER (PARTITION BY product_id ORDER BY log_date) AS BIGINT) AS closing_balance
    FROM ({_MOVEMENTS}) GROUP BY product_id, log_date)
"""

STOCKOUT_PERIODS = f"""
SELECT product_id, min(log_date) AS ran_out_on, restocked_on, CAST(restocked_on - min(log_date) AS INTEGER) AS days_out
FROM (SELECT *, min(log_date) FILTER (NOT out_of_stock)
                OVER (PARTITION BY product_id ORDER BY log_date DESC) AS restocked_on
      FROM ({DAILY_STOCK_BALANCE}))
WHERE out_of_stock GROUP BY product_id, restocked_on
"""

UNRECONCILED_STOCK = f"""
WITH booked AS (SELECT product_id, CAST(max(stock_quantity) AS BIGINT) AS booked_stock FROM raw_products GROUP BY 1),
logged AS (SELECT product_id, CAST(sum(quantity_change) AS BIGINT) AS logged_stock FROM ({_MOVEMENTS}) GROUP BY 1)
SELECT product_id,
       CASE WHEN booked.product_id IS NULL THEN 'unknown_product' WHEN booked_stock IS NULL THEN 'not_booked'
            WHEN booked_stock <> coalesce(logged_stock, 0) THEN 'mismatch' END AS problem,
       booked_stock, logged_stock, coalesce(booked_stock, 0) - coalesce(logged_stock, 0) AS difference
FROM booked FULL JOIN logged USING (product_id) WHERE product_id IS NOT NULL AND problem IS NOT NULL
"""

STOCK_AT_ORDER_TIME = f"""
WITH balances AS (
    SELECT product_id, log_timestamp,
           sum(sum(quantity_change)) OVER (PARTITION BY product_id ORDER BY log_timestamp) AS balance
    FROM ({_MOVEMENTS}) GROUP BY product_id, log_timestamp),
lines AS (
    SELECT order_item_id, order_id, product_id, quantity, order_date
    FROM raw_order_items JOIN raw_orders USING (order_id) WHERE product_id IS NOT NULL AND order_date IS NOT NULL)
SELECT l.*, CAST(coalesce(balance, 0) AS BIGINT) AS stock_on_hand, log_timestamp AS last_movement_at,
       quantity > stock_on_hand AS is_short
FROM lines l ASOF LEFT JOIN balances b ON l.product_id = b.product_id AND l.order_date >= b.log_timestamp
"""
