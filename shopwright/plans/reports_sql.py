"""Reference SQL (DuckDB dialect) for the reports, over the raw tables.

Each constant restates one report from the raw tables with the model chain of
``models_sql``; the tests compare it with the Spark job.
"""

from shopwright.plans.models_sql import (
    CLICK_CHAIN,
    DIM_CUSTOMERS_CTE,
    DIM_PRODUCTS_CTE,
    FACT_CHAIN,
    FCT_DAILY_METRICS_CTE,
    ORDERS_CHAIN,
    SILVER_CLICKSTREAM_CTE,
    SILVER_CUSTOMERS_CTE,
    SILVER_ORDERS_CTE,
    STG_CLICKSTREAM_CTE,
    STG_CUSTOMERS_CTE,
    STG_ORDERS_CTE,
    money_sql,
    parse_ts_sql,
    with_ctes,
)

# One row for each order: that of the last drop delivering it.
LATEST_ORDERS_CHAIN = [SILVER_ORDERS_CTE, """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC NULLS LAST) AS latest_rn
                          FROM silver_orders) WHERE latest_rn = 1)""",
    STG_ORDERS_CTE.replace("FROM silver_orders", "FROM latest")]
WHOLE_URL_CHAIN = [SILVER_CLICKSTREAM_CTE, STG_CLICKSTREAM_CTE.replace("substr(url, 1, 255)", "url")]
CUSTOMER_CHAIN = [SILVER_CUSTOMERS_CTE, STG_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE]
MART_CHAIN = FACT_CHAIN + [FCT_DAILY_METRICS_CTE]

INVALID_STATUS_VALUES_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT status, count(*)::BIGINT AS n_records FROM stg_orders
WHERE status IS NOT NULL AND status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED')
GROUP BY status""")

NONPOSITIVE_AMOUNT_ORDERS_SQL = with_ctes(*FACT_CHAIN, select="""
SELECT order_id, total_amount FROM fact_orders WHERE total_amount IS NULL OR total_amount <= 0""")

QUALITY_REPORT_SQL = with_ctes(*MART_CHAIN, DIM_PRODUCTS_CTE, *CLICK_CHAIN, """
checks AS (
  SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_orders', 'total_amount', 'not_null', (SELECT count(*) FROM stg_orders WHERE total_amount IS NULL)
  UNION ALL SELECT 'stg_orders', 'status', 'accepted_values', (SELECT count(DISTINCT status) FROM stg_orders WHERE status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED'))
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_customers', 'email', 'not_null', (SELECT count(*) FROM stg_customers WHERE email IS NULL)
  UNION ALL SELECT 'stg_clickstream', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM stg_clickstream WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_clickstream', 'event_id', 'not_null', (SELECT count(*) FROM stg_clickstream WHERE event_id IS NULL)
  UNION ALL SELECT 'stg_clickstream', 'session_id', 'not_null', (SELECT count(*) FROM stg_clickstream WHERE session_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_sk', 'unique', (SELECT count(*) FROM (SELECT customer_sk FROM dim_customers WHERE customer_sk IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_customers', 'customer_sk', 'not_null', (SELECT count(*) FROM dim_customers WHERE customer_sk IS NULL)
  UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'dim_customers', 'is_current', 'not_null', (SELECT count(*) FROM dim_customers WHERE is_current IS NULL)
  UNION ALL SELECT 'dim_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_id', 'not_null', (SELECT count(*) FROM dim_products WHERE product_id IS NULL)
  UNION ALL SELECT 'dim_products', 'product_category', 'not_null', (SELECT count(*) FROM dim_products WHERE product_category IS NULL)
  UNION ALL SELECT 'fact_orders', 'order_id', 'unique', (SELECT count(*) FROM (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_orders', 'order_id', 'not_null', (SELECT count(*) FROM fact_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'fact_orders', 'customer_id', 'not_null', (SELECT count(*) FROM fact_orders WHERE customer_id IS NULL)
  UNION ALL SELECT 'fact_orders', 'total_amount', 'not_null', (SELECT count(*) FROM fact_orders WHERE total_amount IS NULL)
  UNION ALL SELECT 'fact_orders', 'total_amount', 'positive_amount', (SELECT count(*) FROM fact_orders WHERE total_amount IS NULL OR total_amount <= 0)
  UNION ALL SELECT 'fct_daily_metrics', 'order_date', 'unique', (SELECT count(*) FROM (SELECT order_date FROM fct_daily_metrics WHERE order_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_daily_metrics', 'order_date', 'not_null', (SELECT count(*) FROM fct_daily_metrics WHERE order_date IS NULL)
  UNION ALL SELECT 'fct_daily_metrics', 'daily_gmv', 'not_null', (SELECT count(*) FROM fct_daily_metrics WHERE daily_gmv IS NULL)
  UNION ALL SELECT 'fct_daily_metrics', 'rolling_7d_gmv', 'not_null', (SELECT count(*) FROM fct_daily_metrics WHERE rolling_7d_gmv IS NULL)
)""", select="SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks")

DUPLICATE_KEY_REPORT_SQL = with_ctes(*MART_CHAIN, DIM_PRODUCTS_CTE, *CLICK_CHAIN, select="""
SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS value, count(*)::BIGINT AS n_records FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_clickstream', 'event_id', event_id, count(*) FROM stg_clickstream WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'dim_customers', 'customer_sk', customer_sk, count(*) FROM dim_customers WHERE customer_sk IS NOT NULL GROUP BY customer_sk HAVING count(*) > 1
UNION ALL SELECT 'dim_products', 'product_id', product_id, count(*) FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'fact_orders', 'order_id', order_id, count(*) FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'fct_daily_metrics', 'order_date', strftime(order_date, '%Y-%m-%d'), count(*) FROM fct_daily_metrics WHERE order_date IS NOT NULL GROUP BY order_date HAVING count(*) > 1""")

ORPHAN_REFERENCES_SQL = with_ctes(*FACT_CHAIN, select="""
SELECT order_id, customer_id, product_id, missing_customer, missing_product FROM (
  SELECT f.order_id, f.customer_id, f.product_id,
         f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM dim_customers) AS missing_customer,
         f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) AS missing_product
  FROM fact_orders f)
WHERE missing_customer OR missing_product""")

CATALOG_DUPLICATE_PRODUCTS_SQL = with_ctes(SILVER_ORDERS_CTE, select="""
SELECT c.product_id, c.catalog_rows::BIGINT AS catalog_rows, c.distinct_rows::BIGINT AS distinct_rows,
       c.distinct_prices::BIGINT AS distinct_prices,
       ((SELECT count(*) FROM silver_orders s WHERE s.product_id = c.product_id)
        - (SELECT count(*) FROM cleansed_orders o WHERE o.product_id = c.product_id))::BIGINT AS extra_silver_rows
FROM (
  SELECT product_id, count(*) AS catalog_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog p2 WHERE p2.product_id = p.product_id)) AS distinct_rows,
         count(DISTINCT base_price) AS distinct_prices
  FROM product_catalog p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) c""")

_RAW_TIMES = """
raw_times AS (
  SELECT 'orders' AS dataset, batch_date, order_timestamp AS t FROM raw_orders
  UNION ALL SELECT 'customers', batch_date, updated_at FROM customer_snapshots
  UNION ALL SELECT 'clickstream', batch_date, event_timestamp FROM click_events
)"""

TIMESTAMP_PARSE_FAILURES_SQL = with_ctes(_RAW_TIMES, select=f"""
SELECT dataset, batch_date, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE t IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE t IS NOT NULL AND ({parse_ts_sql('t')}) IS NULL)::BIGINT AS failed_rows
FROM raw_times GROUP BY dataset, batch_date""")

LATE_ARRIVAL_REPORT_SQL = with_ctes(_RAW_TIMES, select=f"""
SELECT dataset, batch_date, lag_days, count(*)::BIGINT AS rows FROM (
  SELECT dataset, batch_date, (batch_date - cast(({parse_ts_sql('t')}) AS DATE))::INTEGER AS lag_days
  FROM raw_times WHERE ({parse_ts_sql('t')}) IS NOT NULL)
WHERE lag_days <> 0 GROUP BY dataset, batch_date, lag_days""")


def _delivery(dataset: str, table: str, keys: list[str]) -> str:
    key_ok = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{dataset}' AS dataset, t.batch_date, t.total_rows::BIGINT AS total_rows,
       coalesce(k.exact_repeats, 0)::BIGINT AS exact_repeats,
       coalesce(k.conflicting_keys, 0)::BIGINT AS conflicting_keys,
       coalesce(e.earlier_keys, 0)::BIGINT AS earlier_keys
FROM (SELECT batch_date, count(*) AS total_rows FROM {table} GROUP BY batch_date) t
LEFT JOIN (
  SELECT batch_date, sum(n) - sum(v) AS exact_repeats, count(*) FILTER (WHERE v >= 2) AS conflicting_keys
  FROM (SELECT batch_date, {key_list}, count(*) AS n, count(DISTINCT x) AS v
        FROM (SELECT *, {table} AS x FROM {table} WHERE {key_ok})
        GROUP BY batch_date, {key_list})
  GROUP BY batch_date) k ON t.batch_date = k.batch_date
LEFT JOIN (
  SELECT a.batch_date, count(*) AS earlier_keys
  FROM (SELECT DISTINCT batch_date, {key_list} FROM {table} WHERE {key_ok}) a
  WHERE EXISTS (SELECT 1 FROM {table} b WHERE {" AND ".join(f"b.{k} = a.{k}" for k in keys)} AND b.batch_date < a.batch_date)
  GROUP BY a.batch_date) e ON t.batch_date = e.batch_date"""


DUPLICATE_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join([
    _delivery("orders", "raw_orders", ["order_id"]),
    _delivery("customers", "customer_snapshots", ["customer_id", "updated_at"]),
    _delivery("clickstream", "click_events", ["event_id"]),
])

AMOUNT_MISMATCH_ORDERS_SQL = """
SELECT order_id, batch_date, quantity, unit_price, total_amount,
       total_amount - quantity * unit_price AS difference
FROM raw_orders
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND isfinite(unit_price) AND isfinite(total_amount)
  AND abs(total_amount - quantity * unit_price) > 0.01"""

UNKNOWN_MEMBER_ORDERS_SQL = with_ctes(*FACT_CHAIN, select="""
SELECT order_date, cause, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(20,2) AS amount FROM (
  SELECT f.order_date, f.total_amount,
         CASE WHEN f.customer_id IS NULL THEN 'null_customer'
              WHEN f.order_timestamp IS NULL THEN 'null_time'
              WHEN NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id) THEN 'no_history'
              WHEN (SELECT min(valid_from) FROM dim_customers d WHERE d.customer_id = f.customer_id) > f.order_timestamp THEN 'before_history'
              ELSE 'no_version' END AS cause
  FROM fact_orders f WHERE f.customer_sk = md5('UNKNOWN'))
GROUP BY order_date, cause""")

REJECTED_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, status, order_timestamp, batch_date, reason FROM (
  SELECT *, CASE WHEN rn > 1 THEN 'duplicate' WHEN order_id IS NULL THEN 'null_order_id'
                 WHEN total_amount IS NULL THEN 'null_amount'
                 WHEN NOT (total_amount > 0) THEN 'non_positive_amount' END AS reason
  FROM (SELECT *, row_number() OVER (
          PARTITION BY batch_date, order_id
          ORDER BY total_amount DESC NULLS LAST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
                   quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, status ASC NULLS FIRST,
                   order_timestamp ASC NULLS FIRST) AS rn FROM raw_orders))
WHERE reason IS NOT NULL"""

CATEGORY_DAILY_REVENUE_RANK_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT order_date, product_category, orders::BIGINT AS orders, revenue,
       dense_rank() OVER (PARTITION BY order_date ORDER BY revenue DESC NULLS LAST)::INTEGER AS revenue_rank
FROM (SELECT order_date, product_category, count(DISTINCT order_id) AS orders,
             coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0)::DECIMAL(20,2) AS revenue
      FROM stg_orders WHERE order_date IS NOT NULL GROUP BY order_date, product_category)""")

PRODUCT_DAILY_SALES_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT order_date, product_id, count(*)::BIGINT AS orders,
       coalesce(sum(quantity) FILTER (WHERE status = 'COMPLETED'), 0)::BIGINT AS completed_units,
       coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0)::DECIMAL(20,2) AS completed_revenue
FROM stg_orders WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY order_date, product_id""")

TOP_PRODUCTS_BY_CATEGORY_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT product_category, product_rank, product_id, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC NULLS LAST, product_id ASC)::INTEGER AS product_rank
  FROM (SELECT product_category, product_id, sum(total_amount)::DECIMAL(20,2) AS revenue, sum(quantity)::BIGINT AS units
        FROM stg_orders WHERE status = 'COMPLETED' AND product_id IS NOT NULL GROUP BY product_category, product_id))
WHERE product_rank <= 10""")

TOP_CUSTOMERS_BY_SPEND_SQL = with_ctes(*FACT_CHAIN, select="""
SELECT customer_id, revenue, orders, spend_rank FROM (
  SELECT *, rank() OVER (ORDER BY revenue DESC)::INTEGER AS spend_rank
  FROM (SELECT customer_id, sum(total_amount)::DECIMAL(20,2) AS revenue, count(DISTINCT order_id)::BIGINT AS orders
        FROM fact_orders WHERE status = 'COMPLETED' AND customer_id IS NOT NULL GROUP BY customer_id)
  WHERE revenue IS NOT NULL)
WHERE spend_rank <= 100""")

STATUS_MIX_DAILY_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT order_date, status, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(20,2) AS amount
FROM stg_orders GROUP BY order_date, status""")

MONTHLY_CATEGORY_ROLLUP_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT CASE grouping(order_month, product_category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       order_month, product_category, count(DISTINCT order_id)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(20,2) AS gmv,
       coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0)::DECIMAL(20,2) AS completed_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM stg_orders WHERE order_date IS NOT NULL)
GROUP BY ROLLUP (order_month, product_category)""")

CALENDAR_ROLLING_GMV_SQL = with_ctes(*MART_CHAIN, select="""
SELECT order_date, daily_gmv,
       sum(daily_gmv) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::DECIMAL(20,2) AS gmv_7d,
       sum(daily_gmv) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)::DECIMAL(20,2) AS gmv_28d
FROM fct_daily_metrics WHERE order_date IS NOT NULL""")

HOURLY_ORDER_PROFILE_SQL = with_ctes(*FACT_CHAIN, select="""
SELECT isodow(order_timestamp)::INTEGER AS weekday, hour(order_timestamp)::INTEGER AS hour,
       count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(20,2) AS gmv, count(DISTINCT order_date)::BIGINT AS days
FROM fact_orders WHERE order_timestamp IS NOT NULL GROUP BY 1, 2""")

REFUND_CANCEL_RATES_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT order_month, product_category, orders, cancelled, refunded,
       cancelled / orders AS cancel_rate, refunded / orders AS refund_rate
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, product_category, count(*)::BIGINT AS orders,
             count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled,
             count(*) FILTER (WHERE status = 'REFUNDED')::BIGINT AS refunded
      FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)""")

COPURCHASE_PAIRS_SQL = with_ctes(*FACT_CHAIN, """
items AS (SELECT DISTINCT customer_id, order_date, product_id FROM fact_orders
          WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL)""",
    select="""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS baskets
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5""")

CUSTOMER_COHORT_RETENTION_SQL = with_ctes(*FACT_CHAIN, """
cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM fact_orders
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
coh AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM cm),
act AS (SELECT cohort_month, (datediff('month', cohort_month, m))::INTEGER AS month_offset, count(*)::BIGINT AS active_customers
        FROM coh GROUP BY 1, 2)""", select="""
SELECT a.cohort_month, a.month_offset, s.active_customers AS cohort_size, a.active_customers,
       a.active_customers / s.active_customers AS retention
FROM act a JOIN act s ON a.cohort_month = s.cohort_month AND s.month_offset = 0""")

REPEAT_BUYER_DAILY_SQL = with_ctes(*FACT_CHAIN, """
cd AS (SELECT DISTINCT customer_id, order_date FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date FROM cd)""", select="""
SELECT order_date, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE first_date = order_date)::BIGINT AS new_buyers,
       (count(*) - count(*) FILTER (WHERE first_date = order_date))::BIGINT AS repeat_buyers,
       (count(*) - count(*) FILTER (WHERE first_date = order_date)) / count(*) AS repeat_share
FROM f GROUP BY order_date""")

CUSTOMER_RFM_SQL = with_ctes(*FACT_CHAIN, """
done AS (SELECT * FROM fact_orders WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND order_date IS NOT NULL)""", select="""
SELECT customer_id, max(order_date) AS last_order_date,
       ((SELECT max(order_date) FROM done) - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_id)::BIGINT AS frequency, sum(total_amount)::DECIMAL(20,2) AS monetary
FROM done GROUP BY customer_id""")

PRODUCT_PRICE_HISTORY_SQL = with_ctes(*ORDERS_CHAIN, select="""
SELECT s.product_id, s.unit_price, s.first_sold, s.last_sold, s.orders, c.catalog_price FROM (
  SELECT product_id, unit_price, min(order_timestamp) AS first_sold, max(order_timestamp) AS last_sold, count(*)::BIGINT AS orders
  FROM stg_orders WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND order_timestamp IS NOT NULL
  GROUP BY 1, 2) s
LEFT JOIN (SELECT product_id, CASE WHEN count(*) = 1 THEN max(base_price) END AS catalog_price
           FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id) c ON s.product_id = c.product_id""")

DAILY_GMV_ANOMALIES_SQL = with_ctes(*MART_CHAIN, """
d AS (SELECT order_date, daily_gmv::DOUBLE AS g FROM fct_daily_metrics WHERE order_date IS NOT NULL AND daily_gmv IS NOT NULL),
s AS (SELECT order_date, g,
             count(g) OVER w AS n, avg(g) OVER w AS mean_28, stddev_pop(g) OVER w AS std_28
      FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))""", select="""
SELECT order_date, g AS daily_gmv, mean_28, std_28, (g - mean_28) / std_28 AS z
FROM s WHERE n = 28 AND std_28 > 0 AND abs((g - mean_28) / std_28) >= 3""")


def _revenue_at_order_time(attribute: str) -> str:
    return with_ctes(*FACT_CHAIN, select=f"""
SELECT date_trunc('month', f.order_date)::DATE AS order_month, d.{attribute}, count(*)::BIGINT AS orders,
       count(DISTINCT f.customer_id)::BIGINT AS customers, sum(f.total_amount)::DECIMAL(20,2) AS gmv,
       coalesce(sum(f.total_amount) FILTER (WHERE f.status = 'COMPLETED'), 0)::DECIMAL(20,2) AS completed_revenue
FROM fact_orders f LEFT JOIN dim_customers d ON f.customer_sk = d.customer_sk
WHERE f.order_date IS NOT NULL GROUP BY 1, 2""")


REVENUE_BY_TIER_AT_ORDER_TIME_SQL = _revenue_at_order_time("customer_tier")
REVENUE_BY_CITY_AT_ORDER_TIME_SQL = _revenue_at_order_time("city")

CUSTOMERS_AS_OF_SQL = with_ctes(*CUSTOMER_CHAIN, select="""
SELECT customer_id, customer_sk, first_name, last_name, email, customer_tier, city, valid_from
FROM dim_customers WHERE valid_from <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' < valid_to""")

CHANGE_ONLY_CUSTOMER_HISTORY_SQL = with_ctes(*CUSTOMER_CHAIN, """
v AS (SELECT *, CASE WHEN lag(valid_from) OVER w IS NULL
                       OR first_name IS DISTINCT FROM lag(first_name) OVER w
                       OR last_name IS DISTINCT FROM lag(last_name) OVER w
                       OR email IS DISTINCT FROM lag(email) OVER w
                       OR customer_tier IS DISTINCT FROM lag(customer_tier) OVER w
                       OR city IS DISTINCT FROM lag(city) OVER w THEN 1 ELSE 0 END AS s
      FROM dim_customers WHERE valid_from IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
r AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY valid_from ROWS UNBOUNDED PRECEDING) AS run FROM v),
g AS (SELECT customer_id, run, min(valid_from) AS valid_from, count(*)::BIGINT AS snapshots,
             arg_min(first_name, valid_from) AS first_name, arg_min(last_name, valid_from) AS last_name,
             arg_min(email, valid_from) AS email, arg_min(customer_tier, valid_from) AS customer_tier,
             arg_min(city, valid_from) AS city
      FROM r GROUP BY customer_id, run)""", select="""
SELECT md5(customer_id || '_' || cast(valid_from AS VARCHAR)) AS customer_sk, customer_id, first_name, last_name,
       email, customer_tier, city, valid_from,
       coalesce(lead(valid_from) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, snapshots
FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY run)""")

TIER_TRANSITION_MATRIX_SQL = with_ctes(*CUSTOMER_CHAIN, """
p AS (SELECT customer_id, lag(customer_tier) OVER w AS from_tier, customer_tier AS to_tier, lag(valid_from) OVER w AS prev
      FROM dim_customers WHERE valid_from IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))""", select="""
SELECT from_tier, to_tier, count(*)::BIGINT AS transitions, count(DISTINCT customer_id)::BIGINT AS customers
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2""")

SESSION_FUNNEL_CTE = """
session_funnel AS (
  SELECT session_id, count(*)::BIGINT AS events,
         count(*) FILTER (WHERE page_type = 'browse')::BIGINT AS browse_events,
         count(*) FILTER (WHERE page_type = 'product_view')::BIGINT AS product_views,
         count(*) FILTER (WHERE page_type = 'cart')::BIGINT AS cart_events,
         count(*) FILTER (WHERE page_type = 'conversion')::BIGINT AS conversion_events,
         min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
  FROM stg_clickstream WHERE session_id IS NOT NULL GROUP BY session_id
)"""

SESSION_FUNNEL_SQL = with_ctes(*CLICK_CHAIN, SESSION_FUNNEL_CTE, select="""
SELECT *, CASE WHEN conversion_events > 0 THEN 'conversion' WHEN cart_events > 0 THEN 'cart'
               WHEN product_views > 0 THEN 'product_view' ELSE 'browse' END AS furthest_step
FROM session_funnel""")

DAILY_FUNNEL_SQL = with_ctes(*CLICK_CHAIN, SESSION_FUNNEL_CTE, select="""
SELECT session_date, sessions, viewed, carted, converted, bounces,
       CASE WHEN viewed > 0 THEN carted / viewed END AS view_to_cart,
       CASE WHEN carted > 0 THEN converted / carted END AS cart_to_conversion
FROM (SELECT cast(first_event AS DATE) AS session_date, count(*)::BIGINT AS sessions,
             count(*) FILTER (WHERE product_views > 0)::BIGINT AS viewed,
             count(*) FILTER (WHERE cart_events > 0)::BIGINT AS carted,
             count(*) FILTER (WHERE conversion_events > 0)::BIGINT AS converted,
             count(*) FILTER (WHERE events = 1)::BIGINT AS bounces
      FROM session_funnel WHERE first_event IS NOT NULL GROUP BY 1)""")

TOP_PAGE_PATHS_SQL = with_ctes(*CLICK_CHAIN, """
heads AS (SELECT session_id, page_type, row_number() OVER (
            PARTITION BY session_id ORDER BY event_timestamp ASC NULLS LAST, event_id ASC NULLS FIRST,
            page_url ASC NULLS FIRST, page_type ASC NULLS FIRST) AS rn
          FROM stg_clickstream WHERE session_id IS NOT NULL),
paths AS (SELECT session_id, string_agg(page_type, ' > ' ORDER BY rn) AS path FROM heads WHERE rn <= 3 GROUP BY session_id),
conv AS (SELECT session_id, bool_or(page_type = 'conversion') AS converted FROM stg_clickstream
         WHERE session_id IS NOT NULL GROUP BY session_id)""", select="""
SELECT path, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE converted)::BIGINT AS converted,
       count(*) / sum(count(*)) OVER () AS share
FROM paths JOIN conv USING (session_id) GROUP BY path""")

DEVICE_REFERRAL_CONVERSION_SQL = with_ctes(*CLICK_CHAIN, """
firsts AS (SELECT session_id, device_type, referral_source FROM (
             SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp ASC NULLS LAST,
                     event_id ASC NULLS FIRST, page_url ASC NULLS FIRST, device_type ASC NULLS FIRST,
                     referral_source ASC NULLS FIRST) AS rn
             FROM stg_clickstream WHERE session_id IS NOT NULL) WHERE rn = 1),
conv AS (SELECT session_id, bool_or(page_type = 'conversion') AS converted FROM stg_clickstream
         WHERE session_id IS NOT NULL GROUP BY session_id)""", select="""
SELECT device_type, referral_source, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE converted)::BIGINT AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM firsts JOIN conv USING (session_id) GROUP BY 1, 2""")

PAGE_TYPE_DAILY_COUNTS_SQL = with_ctes(*CLICK_CHAIN, select="""
SELECT event_date, page_type, count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS anonymous_events
FROM stg_clickstream GROUP BY 1, 2""")

DAILY_ACTIVE_VISITORS_SQL = with_ctes(*CLICK_CHAIN, select="""
SELECT event_date, count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS anonymous_share
FROM stg_clickstream WHERE event_date IS NOT NULL GROUP BY 1""")

ROLLING_ACTIVE_CUSTOMERS_SQL = with_ctes(*CLICK_CHAIN, """
a AS (SELECT DISTINCT customer_id, event_date FROM stg_clickstream WHERE customer_id IS NOT NULL AND event_date IS NOT NULL),
d AS (SELECT DISTINCT event_date FROM a)""", select="""
SELECT d.event_date,
       count(DISTINCT a.customer_id) FILTER (WHERE a.event_date = d.event_date)::BIGINT AS dau,
       count(DISTINCT a.customer_id) FILTER (WHERE a.event_date >= d.event_date - 6)::BIGINT AS wau,
       count(DISTINCT a.customer_id)::BIGINT AS mau
FROM d JOIN a ON a.event_date BETWEEN d.event_date - 29 AND d.event_date GROUP BY d.event_date""")

CRAWLER_SESSIONS_SQL = with_ctes(*CLICK_CHAIN, select="""
SELECT session_id, sum(n)::BIGINT AS events, count(*)::BIGINT AS active_days, max(n)::BIGINT AS max_events_per_day
FROM (SELECT session_id, event_date, count(*) AS n FROM stg_clickstream
      WHERE session_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
GROUP BY session_id HAVING count(*) > 7 OR max(n) > 500""")

SESSIONIZE_BY_INACTIVITY_SQL = with_ctes(*CLICK_CHAIN, """
e AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp, page_url ASC NULLS FIRST,
               session_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, device_type ASC NULLS FIRST,
               referral_source ASC NULLS FIRST, page_type ASC NULLS FIRST, event_date ASC NULLS FIRST) AS rn
        FROM stg_clickstream WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL) WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS visit_number FROM g)""",
    select="""
SELECT customer_id, visit_number::INTEGER AS visit_number, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
       count(*)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS distinct_sessions
FROM v GROUP BY customer_id, visit_number""")

_PRODUCT_TOUCHES = """
touch AS (
  SELECT substr(split_part(page_url, '?', 1), 10) AS product_id, session_id, 'view' AS kind
  FROM stg_clickstream WHERE starts_with(split_part(page_url, '?', 1), '/product/')
  UNION ALL
  SELECT unnest(regexp_extract_all('&' || substr(page_url, strpos(page_url, '?') + 1), '&item=([^&]*)', 1)), session_id, 'add'
  FROM stg_clickstream WHERE split_part(page_url, '?', 1) = '/cart/add' AND strpos(page_url, '?') > 0
)"""

PRODUCT_VIEW_TO_PURCHASE_SQL = with_ctes(*FACT_CHAIN, *CLICK_CHAIN, _PRODUCT_TOUCHES, """
ord AS (SELECT product_id, count(*) AS n FROM fact_orders WHERE product_id IS NOT NULL AND status = 'COMPLETED' GROUP BY 1),
t AS (SELECT product_id, count(DISTINCT session_id) FILTER (WHERE kind = 'view') AS view_sessions,
             count(DISTINCT session_id) FILTER (WHERE kind = 'add') AS add_sessions
      FROM touch GROUP BY 1)""", select="""
SELECT coalesce(t.product_id, o.product_id) AS product_id, coalesce(t.view_sessions, 0)::BIGINT AS view_sessions,
       coalesce(t.add_sessions, 0)::BIGINT AS add_sessions, coalesce(o.n, 0)::BIGINT AS completed_orders
FROM t FULL OUTER JOIN ord o ON t.product_id = o.product_id""")

LAST_TOUCH_ATTRIBUTION_SQL = with_ctes(*FACT_CHAIN, *CLICK_CHAIN, """
o AS (SELECT row_number() OVER () AS oid, order_id, customer_id, order_timestamp FROM fact_orders
      WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
c AS (SELECT o.oid, s.event_id, s.event_timestamp, s.referral_source,
             row_number() OVER (PARTITION BY o.oid ORDER BY s.event_timestamp DESC, s.event_id DESC, s.page_url DESC NULLS LAST,
                                s.referral_source DESC NULLS LAST) AS rn
      FROM o JOIN stg_clickstream s ON s.customer_id = o.customer_id
       AND s.event_timestamp BETWEEN o.order_timestamp - INTERVAL 24 HOUR AND o.order_timestamp)""", select="""
SELECT o.order_id, o.customer_id, o.order_timestamp, c.event_id AS touch_event_id, c.event_timestamp AS touch_time,
       c.referral_source, c.oid IS NOT NULL AS attributed
FROM o LEFT JOIN c ON o.oid = c.oid AND c.rn = 1""")

BASKET_SIZE_DAILY_SQL = with_ctes(*LATEST_ORDERS_CHAIN, """
b AS (SELECT order_date, customer_id, count(*) AS items, sum(total_amount) AS amount FROM stg_orders
      WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)""", select="""
SELECT order_date, count(*)::BIGINT AS baskets, avg(items::DOUBLE) AS mean_items, max(items)::BIGINT AS max_items,
       avg(amount::DOUBLE) AS mean_amount
FROM b GROUP BY order_date""")

SESSION_DURATION_PROFILE_SQL = with_ctes(*CLICK_CHAIN, SESSION_FUNNEL_CTE, """
firsts AS (SELECT session_id, device_type FROM (
             SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp ASC NULLS LAST,
                     event_id ASC NULLS FIRST, page_url ASC NULLS FIRST, device_type ASC NULLS FIRST) AS rn
             FROM stg_clickstream WHERE session_id IS NOT NULL) WHERE rn = 1),
crawlers AS (SELECT session_id FROM (SELECT session_id, event_date, count(*) AS n FROM stg_clickstream
               WHERE session_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
             GROUP BY session_id HAVING count(*) > 7 OR max(n) > 500),
s AS (SELECT f.*, d.device_type, epoch(f.last_event) - epoch(f.first_event) AS secs
      FROM session_funnel f JOIN firsts d USING (session_id)
      WHERE f.first_event IS NOT NULL AND f.session_id NOT IN (SELECT session_id FROM crawlers))""", select="""
SELECT cast(first_event AS DATE) AS session_date, device_type, count(*)::BIGINT AS sessions,
       avg(secs::DOUBLE) AS mean_seconds, max(secs)::DOUBLE AS max_seconds, avg(events::DOUBLE) AS mean_events
FROM s GROUP BY 1, 2""")

CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(*LATEST_ORDERS_CHAIN, select="""
SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT date_trunc('month', order_date))::BIGINT AS active_months,
       coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0)::DECIMAL(20,2) AS completed_revenue,
       coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0)::DOUBLE
         / count(DISTINCT date_trunc('month', order_date)) AS revenue_per_active_month
FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id""")

CATALOG_PRICE_DRIFT_SQL = with_ctes(*ORDERS_CHAIN, """
sold AS (SELECT * FROM stg_orders WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL),
recent AS (SELECT product_id, count(*)::BIGINT AS recent_orders, avg(unit_price::DOUBLE) AS recent_mean_price
           FROM sold WHERE order_date > (SELECT max(order_date) FROM sold) - 30 GROUP BY product_id),
cat AS (SELECT product_id, CASE WHEN count(*) = 1 THEN max(base_price) END AS catalog_price
        FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id)""", select="""
SELECT r.product_id, r.recent_orders, r.recent_mean_price, c.catalog_price,
       r.recent_mean_price - c.catalog_price AS drift,
       CASE WHEN c.catalog_price <> 0 THEN (r.recent_mean_price - c.catalog_price) / c.catalog_price END AS drift_ratio,
       coalesce(abs(CASE WHEN c.catalog_price <> 0 THEN (r.recent_mean_price - c.catalog_price) / c.catalog_price END) > 0.1, false) AS stale_price
FROM recent r LEFT JOIN cat c ON r.product_id = c.product_id""")

SEARCH_TERMS_DAILY_SQL = with_ctes(*WHOLE_URL_CHAIN, """
s AS (SELECT event_date, session_id,
             lower(trim(url_decode(replace(regexp_extract_all('&' || substr(page_url, strpos(page_url, '?') + 1),
                                                              '&q=([^&]*)', 1)[1], '+', '%20')), ' ')) AS term
      FROM stg_clickstream
      WHERE event_date IS NOT NULL AND split_part(page_url, '?', 1) = '/search' AND strpos(page_url, '?') > 0),
conv AS (SELECT session_id FROM stg_clickstream WHERE session_id IS NOT NULL
         GROUP BY session_id HAVING bool_or(page_type = 'conversion'))""", select="""
SELECT event_date, term, count(*)::BIGINT AS searches, count(DISTINCT s.session_id)::BIGINT AS sessions,
       count(DISTINCT CASE WHEN c.session_id IS NOT NULL THEN s.session_id END)::BIGINT AS converted_sessions
FROM s LEFT JOIN conv c ON s.session_id = c.session_id
WHERE term IS NOT NULL AND term <> '' GROUP BY 1, 2""")

CART_ABANDONMENT_DAILY_SQL = with_ctes(*WHOLE_URL_CHAIN, SESSION_FUNNEL_CTE, _PRODUCT_TOUCHES, """
firsts AS (SELECT session_id, device_type FROM (
             SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp ASC NULLS LAST,
                     event_id ASC NULLS FIRST, page_url ASC NULLS FIRST, device_type ASC NULLS FIRST) AS rn
             FROM stg_clickstream WHERE session_id IS NOT NULL) WHERE rn = 1),
carted AS (SELECT f.session_id, d.device_type, cast(f.first_event AS DATE) AS session_date,
                  f.conversion_events = 0 AS abandoned
           FROM session_funnel f JOIN firsts d USING (session_id)
           WHERE f.first_event IS NOT NULL AND f.cart_events > 0),
counts AS (SELECT session_date, device_type, count(*)::BIGINT AS carted_sessions,
                  count(*) FILTER (WHERE abandoned)::BIGINT AS abandoned_sessions FROM carted GROUP BY 1, 2),
added AS (SELECT c.session_date, c.device_type, count(DISTINCT t.product_id)::BIGINT AS added_products
          FROM carted c JOIN touch t ON t.session_id = c.session_id AND t.kind = 'add'
          WHERE c.abandoned GROUP BY 1, 2)""", select="""
SELECT c.session_date, c.device_type, c.carted_sessions, c.abandoned_sessions,
       coalesce(a.added_products, 0)::BIGINT AS added_products,
       c.abandoned_sessions / c.carted_sessions AS abandonment_rate
FROM counts c LEFT JOIN added a
  ON c.session_date IS NOT DISTINCT FROM a.session_date AND c.device_type IS NOT DISTINCT FROM a.device_type""")


_ORDER_STATES_CTE = """
order_states AS (
  SELECT order_id, customer_id, product_id, total_amount, order_timestamp,
         cast(order_timestamp AS DATE) AS order_date, upper(trim(status, ' ')) AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) AS state_rn FROM cleansed_orders)
  WHERE state_rn = 1)"""

REFERRAL_REVENUE_ATTRIBUTION_SQL = with_ctes(SILVER_ORDERS_CTE, *CLICK_CHAIN, _ORDER_STATES_CTE, f"""
o AS (SELECT order_id, substr(customer_id, 1, 64) AS customer_id, order_timestamp, order_date,
             {money_sql('total_amount')} AS amount
      FROM order_states WHERE status = 'COMPLETED'),
c AS (SELECT o.order_id, s.referral_source,
             row_number() OVER (PARTITION BY o.order_id ORDER BY s.event_timestamp DESC, s.event_id DESC,
                                s.page_url DESC NULLS LAST, s.referral_source DESC NULLS LAST) AS rn
      FROM o JOIN stg_clickstream s ON s.customer_id = o.customer_id
       AND s.event_timestamp BETWEEN o.order_timestamp - INTERVAL 24 HOUR AND o.order_timestamp)""", select="""
SELECT date_trunc('month', o.order_date)::DATE AS order_month, c.order_id IS NOT NULL AS attributed, c.referral_source,
       count(*)::BIGINT AS orders, coalesce(sum(o.amount), 0)::DECIMAL(20,2) AS revenue
FROM o LEFT JOIN c ON o.order_id = c.order_id AND c.rn = 1 GROUP BY 1, 2, 3""")

REPEAT_PURCHASE_INTERVAL_SQL = with_ctes(SILVER_ORDERS_CTE, _ORDER_STATES_CTE, """
purchases AS (SELECT DISTINCT p.category AS product_category, o.customer_id, o.order_date
              FROM order_states o LEFT JOIN product_catalog p ON o.product_id = p.product_id
              WHERE o.status = 'COMPLETED' AND o.customer_id IS NOT NULL AND o.order_date IS NOT NULL),
gaps AS (SELECT product_category, customer_id,
                lead(order_date) OVER (PARTITION BY product_category, customer_id ORDER BY order_date) - order_date AS days
         FROM purchases),
counts AS (SELECT product_category, days::INTEGER AS days_between, count(*)::BIGINT AS intervals,
                  count(DISTINCT customer_id)::BIGINT AS customers
           FROM gaps WHERE days IS NOT NULL GROUP BY 1, 2)""", select="""
SELECT a.product_category, a.days_between, a.intervals, a.customers,
       (SELECT sum(b.intervals) FROM counts b WHERE b.product_category IS NOT DISTINCT FROM a.product_category
           AND b.days_between <= a.days_between)::DOUBLE
       / (SELECT sum(b.intervals) FROM counts b WHERE b.product_category IS NOT DISTINCT FROM a.product_category) AS cumulative_share
FROM counts a""")

# The figures as published after every drop, each worked out afresh.
METRIC_RESTATEMENTS_SQL = with_ctes(
    SILVER_ORDERS_CTE,
    STG_ORDERS_CTE.replace("order_timestamp, order_date\n", "order_timestamp, order_date, batch_date\n"), """
published AS (
  SELECT d.batch_date, o.order_date, count(DISTINCT order_id)::BIGINT AS total_orders,
         sum(total_amount)::DECIMAL(20,2) AS daily_gmv,
         coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0)::DECIMAL(20,2) AS completed_revenue
  FROM (SELECT DISTINCT batch_date FROM raw_orders) d JOIN stg_orders o ON o.batch_date <= d.batch_date
  WHERE o.order_date IS NOT NULL GROUP BY ALL),
both_states AS (
  SELECT batch_date, order_date, row_number() OVER w AS n,
         lag(total_orders) OVER w AS old_total_orders, total_orders AS new_total_orders,
         lag(daily_gmv) OVER w AS old_daily_gmv, daily_gmv AS new_daily_gmv,
         lag(completed_revenue) OVER w AS old_completed_revenue, completed_revenue AS new_completed_revenue
  FROM published WINDOW w AS (PARTITION BY order_date ORDER BY batch_date))""", select="""
SELECT * EXCLUDE (n) FROM both_states
WHERE n > 1 AND (old_total_orders IS DISTINCT FROM new_total_orders OR old_daily_gmv IS DISTINCT FROM new_daily_gmv
                 OR old_completed_revenue IS DISTINCT FROM new_completed_revenue)""")

_STATES_CTE = """
states AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, upper(trim(status, ' ')) AS status,
         order_timestamp, cast(order_timestamp AS DATE) AS order_date
  FROM cleansed_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1)"""

_PRODUCT_VERSIONS_CTE = f"""
product_versions AS (
  SELECT *
  FROM (SELECT product_id, name, category, base_price, batch_date, {parse_ts_sql('valid_from')} AS valid_from
        FROM catalog_changes) changes
  WHERE product_id IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from
                             ORDER BY batch_date DESC, base_price DESC NULLS LAST, category DESC NULLS LAST,
                                      name DESC NULLS LAST) = 1)"""

ORDER_CATALOG_VERSIONS_SQL = with_ctes(SILVER_ORDERS_CTE, _STATES_CTE, _PRODUCT_VERSIONS_CTE, select="""
SELECT s.*, v.name AS product_name, v.category AS product_category, v.base_price AS list_price,
       v.valid_from AS version_from
FROM states s ASOF LEFT JOIN product_versions v ON s.product_id = v.product_id AND s.order_timestamp >= v.valid_from""")

PRICE_CHANGE_IMPACT_SQL = with_ctes(SILVER_ORDERS_CTE, _STATES_CTE, _PRODUCT_VERSIONS_CTE, f"""
changes AS (
  SELECT product_id, valid_from AS changed_at, lag(base_price) OVER w AS old_price, base_price AS new_price
  FROM product_versions WHERE NOT isnan(base_price)
  WINDOW w AS (PARTITION BY product_id ORDER BY valid_from) QUALIFY old_price <> new_price),
sales AS (SELECT product_id AS sold_id, order_timestamp AS t, quantity, {money_sql('total_amount')} AS amount
          FROM states WHERE status = 'COMPLETED' AND quantity > 0),
near AS (SELECT c.*, s.*, t < changed_at AS early, coalesce(sold_id = product_id, false) AS own
         FROM changes c LEFT JOIN sales s
           ON t >= changed_at - INTERVAL 28 DAY AND t < changed_at + INTERVAL 28 DAY)""", select="""
SELECT product_id, changed_at, old_price, new_price,
       coalesce(sum(quantity) FILTER (WHERE own AND early), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (WHERE own AND NOT early), 0)::BIGINT AS units_after,
       coalesce(sum(amount) FILTER (WHERE own AND early), 0)::DECIMAL(20,2) AS revenue_before,
       coalesce(sum(amount) FILTER (WHERE own AND NOT early), 0)::DECIMAL(20,2) AS revenue_after,
       coalesce(sum(quantity) FILTER (WHERE early), 0)::BIGINT AS all_units_before,
       coalesce(sum(quantity) FILTER (WHERE NOT early), 0)::BIGINT AS all_units_after
FROM near GROUP BY ALL""")

# The orders as they stood after each landing day, compared with the day before.
PENDING_ORDER_BACKLOG_SQL = with_ctes(SILVER_ORDERS_CTE, f"""
days AS (SELECT batch_date AS day, lag(batch_date) OVER (ORDER BY batch_date) AS day_before
         FROM (SELECT DISTINCT batch_date FROM raw_orders)),
pending AS (
  SELECT d.day, order_id, {money_sql('total_amount')} AS amount, first_day
  FROM days d JOIN (SELECT *, min(batch_date) OVER (PARTITION BY order_id) AS first_day FROM cleansed_orders) o
    ON o.batch_date <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, order_id ORDER BY batch_date DESC) = 1
          AND upper(trim(status, ' ')) = 'PENDING'),
now AS (SELECT day, count(*) AS open_orders, sum(amount) AS open_amount,
               count(*) FILTER (WHERE day - first_day > 14) AS stale_orders FROM pending GROUP BY day),
kept AS (SELECT d.day, count(*) AS n FROM days d JOIN pending a ON a.day = d.day
         JOIN pending b ON b.day = d.day_before AND b.order_id = a.order_id GROUP BY d.day)""", select="""
SELECT d.day AS batch_date, coalesce(n.open_orders, 0)::BIGINT AS open_orders,
       coalesce(n.open_amount, 0)::DECIMAL(20,2) AS open_amount, coalesce(n.stale_orders, 0)::BIGINT AS stale_orders,
       (coalesce(n.open_orders, 0) - coalesce(k.n, 0))::BIGINT AS opened,
       (coalesce(p.open_orders, 0) - coalesce(k.n, 0))::BIGINT AS closed
FROM days d LEFT JOIN now n ON n.day = d.day LEFT JOIN now p ON p.day = d.day_before LEFT JOIN kept k ON k.day = d.day""")

SIGN_IN_STITCHING_SQL = with_ctes(*CLICK_CHAIN, """
signed AS (SELECT session_id, event_timestamp, min(customer_id) AS customer FROM stg_clickstream
           WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL)""", select="""
SELECT c.event_id, c.session_id, c.customer_id, coalesce(c.customer_id, a.customer, b.customer) AS resolved_customer_id,
       c.page_type, c.event_timestamp
FROM stg_clickstream c
ASOF LEFT JOIN signed a ON c.session_id = a.session_id AND c.event_timestamp <= a.event_timestamp
ASOF LEFT JOIN signed b ON c.session_id = b.session_id AND c.event_timestamp > b.event_timestamp""")

SEARCH_CLICK_THROUGH_SQL = with_ctes(SILVER_CLICKSTREAM_CTE, """
visits AS (SELECT * FROM silver_clickstream WHERE event_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_date) = 1),
steps AS (SELECT url, split_part(lead(url) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id), '?', 1) AS opened
          FROM visits WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL),
searches AS (SELECT lower(trim(url_decode(replace(split_part(substr(url, 11), '&', 1), '+', '%20')), ' ')) AS term,
                    CASE WHEN opened LIKE '/product/_%' THEN substr(opened, 10) END AS product_id
             FROM steps WHERE starts_with(url, '/search?q='))""", select="""
SELECT term, product_id, count(*)::BIGINT AS clicks, (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS searches
FROM searches WHERE term <> '' GROUP BY term, product_id""")
