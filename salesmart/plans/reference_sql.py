"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the landed tables registered
as views under their own names (order_feed, customer_feed, product_feed,
key_removals, feed_lines). Tests run them with DuckDB and compare the Spark
jobs' results with them. They restate the rules independently of the Spark
code: typing, validation, the newest valid version per key, and then plain
SQL aggregates and windows.
"""

from __future__ import annotations

# Plain decimal number, M/d/yyyy H:mm and M/d/yyyy, as full-match patterns.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
TIMESTAMP = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"
DATE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{NUMBER}') THEN TRY_CAST({c} AS DECIMAL(7,2)) END"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{NUMBER}') THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT) END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{TIMESTAMP}') THEN try_strptime({c}, '%m/%d/%Y %H:%M') END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DATE}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"


def _fits(c: str, n: int) -> str:
    return f"({c} IS NULL OR length({c}) <= {n})"


def _typed_ok(raw: str, typed: str) -> str:
    return f"({raw} IS NULL OR {typed} IS NOT NULL)"


ORDER_TYPED = f"""
order_typed AS (
  SELECT order_id, product_id,
    {_money('sales')} AS t_sales, {_whole('quantity')} AS t_quantity,
    {_money('discount')} AS t_discount, {_money('profit')} AS t_profit,
    customer_id, ship_mode, order_status,
    {_ts('purchase_date')} AS t_purchase_date, {_ts('delivered_date')} AS t_delivered_date,
    sales, quantity, discount, profit, purchase_date, delivered_date,
    source_file, source_row, file_time
  FROM order_feed
),
order_valid AS (
  SELECT * FROM order_typed
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND {_fits('order_id', 20)} AND {_fits('product_id', 20)} AND {_fits('customer_id', 20)}
    AND {_fits('ship_mode', 20)} AND {_fits('order_status', 15)}
    AND {_typed_ok('sales', 't_sales')} AND {_typed_ok('quantity', 't_quantity')}
    AND {_typed_ok('discount', 't_discount')} AND {_typed_ok('profit', 't_profit')}
    AND {_typed_ok('purchase_date', 't_purchase_date')} AND {_typed_ok('delivered_date', 't_delivered_date')}
)"""


def _latest_lines(where: str = "") -> str:
    return f"""
lines AS (
  SELECT order_id, product_id, t_sales AS sales, t_quantity AS quantity, t_discount AS discount,
         t_profit AS profit, customer_id, ship_mode, order_status,
         t_purchase_date AS purchase_date, t_delivered_date AS delivered_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, product_id ORDER BY file_time DESC, source_row DESC, source_file DESC) AS rn
    FROM order_valid {where}
  ) WHERE rn = 1
)"""


CURATED_LINES = f"WITH {ORDER_TYPED},{_latest_lines()}"

def _customer_lines(source: str = "customer_feed") -> str:
    return f"""
customer_valid AS (
  SELECT customer_id, customer_email, customer_name, segment, country, city, state,
         {_whole('postal_code')} AS t_postal_code, postal_code, region, source_file, source_row, file_time
  FROM {source}
  WHERE customer_id IS NOT NULL AND customer_email IS NOT NULL AND customer_name IS NOT NULL
    AND {_fits('customer_id', 20)} AND {_fits('segment', 20)} AND {_fits('region', 10)}
    AND {_typed_ok('postal_code', _whole('postal_code'))}
),
customers AS (
  SELECT customer_id, customer_email, customer_name, segment, country, city, state,
         t_postal_code AS postal_code, region
  FROM (SELECT *, row_number() OVER (
          PARTITION BY customer_id ORDER BY file_time DESC, source_row DESC, source_file DESC) AS rn
        FROM customer_valid) WHERE rn = 1
)"""


def _product_lines(source: str = "product_feed") -> str:
    return f"""
product_valid AS (
  SELECT product_id, product_name, colors, category, sub_category,
         {_date('date_added')} AS t_date_added, date_added, manufacturer, source_file, source_row, file_time
  FROM {source}
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    AND {_fits('product_id', 20)} AND {_fits('category', 20)} AND {_fits('sub_category', 20)}
    AND {_fits('colors', 15)} AND {_typed_ok('date_added', _date('date_added'))}
),
products AS (
  SELECT product_id, product_name, colors, category, sub_category, t_date_added AS date_added, manufacturer
  FROM (SELECT *, row_number() OVER (
          PARTITION BY product_id ORDER BY file_time DESC, source_row DESC, source_file DESC) AS rn
        FROM product_valid) WHERE rn = 1
)"""


CUSTOMER_LINES = _customer_lines()
PRODUCT_LINES = _product_lines()


def _rule(col: str, rule: str, cond: str, table: str) -> str:
    return f"SELECT source_file, source_row, '{col}' AS \"column\", '{rule}' AS rule FROM {table} WHERE {cond}"


def _numeric_rules(col: str, typed: str, table: str, with_range: bool = True) -> list[str]:
    out = [_rule(col, "not_numeric", f"{col} IS NOT NULL AND NOT regexp_full_match({col}, '{NUMBER}')", table)]
    if with_range:
        out.append(
            _rule(col, "out_of_range", f"{col} IS NOT NULL AND regexp_full_match({col}, '{NUMBER}') AND {typed} IS NULL", table)
        )
    return out


VALIDATE_ORDER_LINES = f"WITH {ORDER_TYPED}\n" + "\nUNION ALL\n".join(
    [
        _rule("order_id", "not_null", "order_id IS NULL", "order_typed"),
        _rule("product_id", "not_null", "product_id IS NULL", "order_typed"),
        *[_rule(c, "max_length", f"length({c}) > {n}", "order_typed") for c, n in
          [("order_id", 20), ("product_id", 20), ("customer_id", 20), ("ship_mode", 20), ("order_status", 15)]],
        *[r for c in ("sales", "quantity", "discount", "profit") for r in _numeric_rules(c, f"t_{c}", "order_typed")],
        *[_rule(c, "bad_timestamp", f"{c} IS NOT NULL AND t_{c} IS NULL", "order_typed") for c in ("purchase_date", "delivered_date")],
    ]
)

VALIDATE_CUSTOMERS = "\nUNION ALL\n".join(
    [
        *[_rule(c, "not_null", f"{c} IS NULL", "customer_feed") for c in ("customer_id", "customer_email", "customer_name")],
        *[_rule(c, "max_length", f"length({c}) > {n}", "customer_feed") for c, n in [("customer_id", 20), ("segment", 20), ("region", 10)]],
        *_numeric_rules("postal_code", _whole("postal_code"), "customer_feed"),
    ]
)

VALIDATE_PRODUCTS = "\nUNION ALL\n".join(
    [
        *[_rule(c, "not_null", f"{c} IS NULL", "product_feed") for c in ("product_id", "product_name")],
        *[_rule(c, "max_length", f"length({c}) > {n}", "product_feed") for c, n in
          [("product_id", 20), ("category", 20), ("sub_category", 20), ("colors", 15)]],
        _rule("date_added", "bad_date", f"date_added IS NOT NULL AND {_date('date_added')} IS NULL", "product_feed"),
    ]
)

CURATED_ORDERS_AS_OF = f"""WITH {ORDER_TYPED},{_latest_lines("WHERE file_time < TIMESTAMP '2022-07-01 00:00:00'")}
SELECT * FROM lines"""

MONTHLY_ORDERS_FACT = f"""{CURATED_LINES},
months AS (
  SELECT CAST(year(purchase_date) AS BIGINT) AS order_year, month(purchase_date) AS mn,
         strftime(purchase_date, '%b') AS order_month,
         count(*) AS order_count,
         CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_sales_quantity,
         CAST(sum(discount) AS DECIMAL(10,2)) AS total_discount_amt,
         CAST(sum(profit) AS DECIMAL(20,2)) AS net_profit
  FROM lines GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY order_year DESC NULLS FIRST, mn DESC NULLS FIRST) AS order_fact_key,
       order_year, order_month, order_count, total_sales, total_sales_quantity, total_discount_amt, net_profit
FROM months"""

MONTHLY_SALES_LIVE = f"""{CURATED_LINES}
SELECT CAST(year(purchase_date) AS BIGINT) AS order_year, strftime(purchase_date, '%b') AS order_month,
       count(*) AS order_count, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_sales_quantity,
       CAST(sum(discount) AS DECIMAL(10,2)) AS total_discount_amt, CAST(sum(profit) AS DECIMAL(20,2)) AS net_profit
FROM lines GROUP BY 1, 2"""

ORDER_BASKETS = f"""{CURATED_LINES}
SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS item_count,
       CAST(sum(sales) AS DECIMAL(20,2)) AS order_value, CAST(sum(profit) AS DECIMAL(20,2)) AS order_profit,
       max(customer_id) AS customer_id, min(purchase_date) AS first_purchase
FROM lines GROUP BY order_id"""

TOP_PRODUCTS_PER_MONTH = f"""{CURATED_LINES},
totals AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, product_id,
         CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
  FROM lines WHERE purchase_date IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2
)
SELECT purchase_month, rank, product_id, total_sales FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY purchase_month ORDER BY total_sales DESC, product_id) AS INTEGER) AS rank
  FROM totals) WHERE rank <= 10"""

TOP_CUSTOMERS_BY_SPEND = f"""{CURATED_LINES},
spend AS (
  SELECT customer_id, CAST(sum(sales) AS DECIMAL(20,2)) AS spend
  FROM lines WHERE customer_id IS NOT NULL AND sales IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend,
       CAST(spend AS DOUBLE) / (SELECT CAST(sum(spend) AS DOUBLE) FROM spend) AS share
FROM spend ORDER BY spend DESC, customer_id LIMIT 100"""

DELIVERY_LEAD_TIME_BY_SHIP_MODE = f"""{CURATED_LINES},
timed AS (
  SELECT ship_mode, CAST(year(purchase_date) AS INTEGER) AS purchase_year,
         date_diff('microsecond', purchase_date, delivered_date) / 3.6e9 AS h
  FROM lines WHERE purchase_date IS NOT NULL AND delivered_date IS NOT NULL
)
SELECT ship_mode, purchase_year, count(*) AS lines, avg(h) AS mean_hours, max(h) AS max_hours,
       avg(CASE WHEN h > 168 THEN 1.0 ELSE 0.0 END) AS late_share
FROM timed GROUP BY 1, 2"""

LATE_ARRIVING_LINES = f"""
WITH once AS (SELECT DISTINCT ON (source_file, source_row) * FROM order_feed),
parsed AS (SELECT *, {_ts('purchase_date')} AS p FROM once)
SELECT source_file, source_row, order_id, product_id, CAST(date_trunc('month', p) AS DATE) AS purchase_month,
       CAST(floor(date_diff('microsecond', p, file_time) / 86400000000.0) AS BIGINT) AS lag_days
FROM parsed WHERE p IS NOT NULL AND date_diff('microsecond', p, file_time) > 30 * 86400000000"""

LANDING_LATENCY_BY_MONTH = f"""
WITH once AS (SELECT DISTINCT ON (source_file, source_row) * FROM order_feed),
parsed AS (
  SELECT CAST(date_trunc('month', file_time) AS DATE) AS landing_month,
         date_diff('microsecond', {_ts('purchase_date')}, file_time) / 3.6e9 AS lag_hours
  FROM once
),
ranked AS (
  SELECT landing_month, lag_hours,
         row_number() OVER (PARTITION BY landing_month ORDER BY lag_hours) AS pos,
         count(*) OVER (PARTITION BY landing_month) AS n
  FROM parsed WHERE lag_hours IS NOT NULL
)
SELECT landing_month, max(n) AS rows,
       max(CASE WHEN pos = (n + 1) // 2 THEN lag_hours END) AS median_hours,
       max(CASE WHEN pos = (n * 99 + 99) // 100 THEN lag_hours END) AS p99_hours,
       max(lag_hours) AS max_hours
FROM ranked GROUP BY landing_month"""

DUPLICATE_KEY_REPORT = """
WITH o AS (SELECT DISTINCT ON (source_file, source_row) * FROM order_feed),
c AS (SELECT DISTINCT ON (source_file, source_row) * FROM customer_feed),
p AS (SELECT DISTINCT ON (source_file, source_row) * FROM product_feed)
SELECT 'orders' AS entity, order_id || '|' || product_id AS key, count(*) AS copies,
       count(DISTINCT (order_id, product_id, sales, quantity, discount, profit, customer_id, ship_mode,
                       order_status, purchase_date, delivered_date)) AS versions,
       count(DISTINCT source_file) AS files
FROM o WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) >= 2
UNION ALL
SELECT 'customers', customer_id, count(*),
       count(DISTINCT (customer_id, customer_email, customer_name, segment, country, city, state, postal_code, region)),
       count(DISTINCT source_file)
FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'products', product_id, count(*),
       count(DISTINCT (product_id, product_name, colors, category, sub_category, date_added, manufacturer)),
       count(DISTINCT source_file)
FROM p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2"""

INBOX_FILE_SELECTION = """
WITH paths AS (SELECT DISTINCT file_path FROM feed_lines),
split AS (
  SELECT file_path, regexp_extract(file_path, '^inbox/([^/]+)/', 1) AS entity,
         regexp_extract(file_path, '^inbox/[^/]+/(.*)$', 1) AS rel
  FROM paths
)
SELECT file_path, entity,
       contains(rel, entity) AND ends_with(rel, '.csv') AS loaded_default,
       contains(rel, entity) AND (ends_with(rel, '.csv') OR ends_with(rel, '.csv.gz')) AS loaded_compressed
FROM split"""

CUSTOMER_LIFETIME_SUMMARY = f"""WITH {ORDER_TYPED},{_latest_lines()},{CUSTOMER_LINES},
per AS (
  SELECT customer_id, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
         count(DISTINCT order_id) AS orders, count(*) AS lines,
         CAST(sum(sales) AS DECIMAL(20,2)) AS spend, CAST(sum(profit) AS DECIMAL(20,2)) AS profit,
         count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled') AS cancelled_lines
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, first_purchase, last_purchase, coalesce(orders, 0) AS orders, coalesce(lines, 0) AS lines,
       spend, profit, coalesce(cancelled_lines, 0) AS cancelled_lines
FROM customers c LEFT JOIN per USING (customer_id)"""

SHARED_EMAIL_CUSTOMERS = f"""WITH {CUSTOMER_LINES.strip()},
keyed AS (SELECT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS email_key, customer_id FROM customers)
SELECT email_key, count(DISTINCT customer_id) AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM keyed WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(DISTINCT customer_id) >= 2"""

ORDER_STATUS_MIX_BY_MONTH = f"""{CURATED_LINES},
counts AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, lower(trim(order_status)) AS status,
         count(*) AS lines
  FROM lines GROUP BY 1, 2
)
SELECT purchase_month, status, lines,
       CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY purchase_month) AS share
FROM counts"""

CUSTOMER_COHORT_RETENTION = f"""{CURATED_LINES},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
  FROM lines WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size"""

PRODUCT_FIRST_SALE_LAG = f"""WITH {ORDER_TYPED},{_latest_lines()},{PRODUCT_LINES},
first AS (SELECT product_id, min(purchase_date) AS first_sale FROM lines GROUP BY product_id)
SELECT p.product_id, p.date_added, f.first_sale,
       CAST(date_diff('day', p.date_added, CAST(f.first_sale AS DATE)) AS INTEGER) AS lag_days
FROM products p LEFT JOIN first f USING (product_id) WHERE p.date_added IS NOT NULL"""

PURCHASE_GAPS = f"""{CURATED_LINES},
ordered AS (
  SELECT order_id, product_id, customer_id, purchase_date,
         lag(purchase_date) OVER (PARTITION BY customer_id
                                  ORDER BY purchase_date ASC NULLS LAST, order_id, product_id) AS previous_purchase
  FROM lines
)
SELECT *, CAST(date_diff('day', CAST(previous_purchase AS DATE), CAST(purchase_date AS DATE)) AS INTEGER) AS gap_days
FROM ordered"""

CUSTOMER_RUNNING_SPEND = f"""{CURATED_LINES}
SELECT customer_id,
       row_number() OVER w AS line_number, order_id, product_id,
       CAST(sum(coalesce(sales, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_spend
FROM lines WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date ASC NULLS LAST, order_id, product_id)"""

MONTHLY_GROWTH_YOY = f"""{CURATED_LINES},
cur AS (
  SELECT CAST(year(purchase_date) AS BIGINT) AS order_year, strftime(purchase_date, '%b') AS order_month,
         CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales
  FROM lines WHERE purchase_date IS NOT NULL GROUP BY 1, 2
)
SELECT c.order_year, c.order_month, c.total_sales, p.total_sales AS prior_sales,
       CASE WHEN p.total_sales IS NULL OR p.total_sales = 0 THEN NULL
            ELSE CAST(c.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM cur c LEFT JOIN cur p ON p.order_year = c.order_year - 1 AND p.order_month = c.order_month"""

APPROX_TOP_PRODUCTS = f"""{CURATED_LINES},
counts AS (SELECT product_id, count(*) AS line_estimate FROM lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT * FROM counts WHERE line_estimate > 0.001 * (SELECT count(*) FROM lines WHERE product_id IS NOT NULL)"""

RFM_SCORES = f"""{CURATED_LINES},
buyers AS (
  SELECT customer_id, max(purchase_date) AS last, count(DISTINCT order_id) AS frequency,
         CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS monetary
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(purchase_date) IS NOT NULL
),
scored AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
         frequency, monetary, count(*) OVER () AS n
  FROM buyers
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM scored"""

STREAM_CUSTOMER_SPEND = f"""{CURATED_LINES}
SELECT customer_id, count(*) AS lines, CAST(sum(sales) AS DECIMAL(20,2)) AS spend
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_DROP_REPEATS = """
SELECT order_id, product_id, sales, quantity, discount, profit, customer_id, ship_mode, order_status,
       purchase_date, delivered_date,
       min(struct_pack(t := file_time, f := source_file, r := source_row)).t AS file_time,
       min(struct_pack(t := file_time, f := source_file, r := source_row)).f AS source_file,
       min(struct_pack(t := file_time, f := source_file, r := source_row)).r AS source_row,
       count(*) AS copies
FROM order_feed
GROUP BY ALL"""

STREAM_HOURLY_LANDING_COUNTS = """
SELECT date_trunc('hour', file_time) AS window_start, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE customer_id = 'KW-00000000') AS hot_rows
FROM order_feed GROUP BY 1"""


FIRST_DAY = "CAST(file_time AS DATE) = DATE '2019-01-01'"


def _dim_load(lines_cte: str, entity_view: str, key: str, dim_key: str, cols: str) -> str:
    return f"""WITH {lines_cte.strip()}
SELECT row_number() OVER (ORDER BY {key}) AS {dim_key}, {cols},
       TIMESTAMP '2019-01-02 00:00:00' AS added_timestamp, TIMESTAMP '2019-01-02 00:00:00' AS updated_timestamp,
       'Y' AS active_flag
FROM {entity_view}"""


CUSTOMERS_DIM_LOAD = _dim_load(
    _customer_lines(f"(SELECT * FROM customer_feed WHERE {FIRST_DAY})"), "customers", "customer_id", "customer_dim_key",
    "customer_id, customer_email, customer_name, segment, country, city, state, postal_code, region",
)
PRODUCTS_DIM_LOAD = _dim_load(
    _product_lines(f"(SELECT * FROM product_feed WHERE {FIRST_DAY})"), "products", "product_id", "product_dim_key",
    "product_id, product_name, colors, category, sub_category, date_added, manufacturer",
)

BY_QUERY = {
    "validate_order_lines": VALIDATE_ORDER_LINES,
    "validate_customers": VALIDATE_CUSTOMERS,
    "validate_products": VALIDATE_PRODUCTS,
    "curated_orders_as_of": CURATED_ORDERS_AS_OF,
    "orders_fact_refresh": MONTHLY_ORDERS_FACT,
    "order_baskets": ORDER_BASKETS,
    "top_products_per_month": TOP_PRODUCTS_PER_MONTH,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND,
    "delivery_lead_time_by_ship_mode": DELIVERY_LEAD_TIME_BY_SHIP_MODE,
    "late_arriving_lines": LATE_ARRIVING_LINES,
    "landing_latency_by_month": LANDING_LATENCY_BY_MONTH,
    "duplicate_key_report": DUPLICATE_KEY_REPORT,
    "customer_lifetime_summary": CUSTOMER_LIFETIME_SUMMARY,
    "shared_email_customers": SHARED_EMAIL_CUSTOMERS,
    "order_status_mix_by_month": ORDER_STATUS_MIX_BY_MONTH,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "product_first_sale_lag": PRODUCT_FIRST_SALE_LAG,
    "purchase_gaps": PURCHASE_GAPS,
    "customer_running_spend": CUSTOMER_RUNNING_SPEND,
    "approx_top_products": APPROX_TOP_PRODUCTS,
    "monthly_growth_yoy": MONTHLY_GROWTH_YOY,
    "rfm_scores": RFM_SCORES,
    "customers_dim_load": CUSTOMERS_DIM_LOAD,
    "products_dim_load": PRODUCTS_DIM_LOAD,
}
