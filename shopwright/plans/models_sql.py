"""Reference SQL (DuckDB dialect) for the silver, staging and mart models.

Each constant is a complete query over the raw tables ``raw_orders``,
``product_catalog``, ``customer_snapshots`` and ``click_events``; the tests run it
in DuckDB and compare with the Spark jobs. Money is compared in whole cents and
growth and averages are rounded with integer arithmetic, so both engines agree
to the cent.
"""

# ISO-8601 text to a UTC timestamp: shape check, then cast, minus any offset.
_TS = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
  THEN try_cast(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP)
   - CASE WHEN regexp_matches({c}, '[+-][0-9]{{2}}:[0-9]{{2}}$')
          THEN (CASE WHEN substr({c}, -6, 1) = '-' THEN -1 ELSE 1 END)
               * (to_minutes(cast(substr({c}, -5, 2) AS INTEGER) * 60 + cast(substr({c}, -2, 2) AS INTEGER)))
          ELSE INTERVAL 0 MINUTE END
END"""


def parse_ts_sql(column: str) -> str:
    return _TS.format(c=column)


def money_sql(column: str) -> str:
    """Double to decimal(10,2) as Spark does it: via the shortest decimal text; NaN is NULL."""
    return f"try_cast(cast({column} AS VARCHAR) AS DECIMAL(10,2))"


SILVER_ORDERS_CTE = f"""
orders_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch_date, order_id
    ORDER BY total_amount DESC NULLS LAST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
             quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, status ASC NULLS FIRST,
             order_timestamp ASC NULLS FIRST) AS rn
  FROM raw_orders
),
cleansed_orders AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, status,
         {parse_ts_sql('order_timestamp')} AS order_timestamp, batch_date
  FROM orders_ranked
  WHERE rn = 1 AND order_id IS NOT NULL AND total_amount > 0
),
silver_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price, o.total_amount,
         o.status, o.order_timestamp, cast(o.order_timestamp AS DATE) AS order_date,
         TIMESTAMP '2000-01-01 00:00:00' AS ingested_at,
         p.name AS product_name, p.category AS product_category, p.base_price,
         o.total_amount >= 100 AS is_high_value_order, o.batch_date
  FROM cleansed_orders o LEFT JOIN product_catalog p ON o.product_id = p.product_id
)"""

SILVER_CLICKSTREAM_CTE = f"""
clicks_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch_date, event_id
    ORDER BY url ASC NULLS FIRST, session_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
             device ASC NULLS FIRST, referral_source ASC NULLS FIRST,
             event_timestamp ASC NULLS FIRST) AS rn
  FROM click_events
),
silver_clickstream AS (
  SELECT event_id, session_id, customer_id, url, device, referral_source,
         {parse_ts_sql('event_timestamp')} AS event_timestamp,
         cast({parse_ts_sql('event_timestamp')} AS DATE) AS event_date,
         CASE WHEN contains(url, 'checkout') THEN 'conversion'
              WHEN contains(url, 'cart') THEN 'cart'
              WHEN contains(url, 'product') THEN 'product_view'
              ELSE 'browse' END AS page_type,
         TIMESTAMP '2000-01-01 00:00:00' AS ingested_at, batch_date
  FROM clicks_ranked WHERE rn = 1
)"""

SILVER_CUSTOMERS_CTE = f"""
customers_parsed AS (
  SELECT customer_id, first_name, last_name, email, tier, city,
         {parse_ts_sql('updated_at')} AS updated_at, batch_date
  FROM customer_snapshots
),
silver_customers AS (
  SELECT customer_id, first_name, last_name, email, tier, city, updated_at, batch_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_date, customer_id
      ORDER BY updated_at DESC NULLS LAST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
               email ASC NULLS FIRST, tier ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
    FROM customers_parsed)
  WHERE rn = 1
)"""

# Spark's trim and this one both strip spaces only.
STG_ORDERS_CTE = f"""
stg_orders AS (
  SELECT substr(order_id, 1, 64) AS order_id, substr(customer_id, 1, 64) AS customer_id,
         substr(product_id, 1, 64) AS product_id, substr(product_name, 1, 255) AS product_name,
         substr(product_category, 1, 100) AS product_category, quantity,
         {money_sql('unit_price')} AS unit_price, {money_sql('total_amount')} AS total_amount,
         upper(trim(status, ' ')) AS status, is_high_value_order, order_timestamp, order_date
  FROM silver_orders WHERE order_id IS NOT NULL
)"""

STG_CUSTOMERS_CTE = """
stg_customers AS (
  SELECT substr(customer_id, 1, 64) AS customer_id, trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name, lower(trim(email, ' ')) AS email,
         trim(tier, ' ') AS customer_tier, trim(city, ' ') AS city, updated_at
  FROM silver_customers WHERE customer_id IS NOT NULL
)"""

STG_CLICKSTREAM_CTE = """
stg_clickstream AS (
  SELECT substr(event_id, 1, 64) AS event_id, substr(session_id, 1, 64) AS session_id,
         substr(customer_id, 1, 64) AS customer_id, substr(url, 1, 255) AS page_url,
         substr(device, 1, 50) AS device_type, substr(referral_source, 1, 50) AS referral_source,
         substr(page_type, 1, 50) AS page_type, event_timestamp, event_date
  FROM silver_clickstream WHERE event_id IS NOT NULL
)"""

DIM_CUSTOMERS_CTE = """
customer_versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, updated_at
      ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST,
               customer_tier ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
    FROM stg_customers)
  WHERE rn = 1
),
dim_customers AS (
  SELECT md5(customer_id || '_' || coalesce(cast(updated_at AS VARCHAR), '')) AS customer_sk,
         customer_id, first_name, last_name, email, customer_tier, city,
         updated_at AS valid_from,
         coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
         nxt IS NULL AS is_current
  FROM (
    SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS LAST) AS nxt
    FROM customer_versions)
)"""

DIM_PRODUCTS_CTE = """
dim_products AS (
  SELECT md5(product_id) AS product_sk, product_id, product_name, product_category,
         unit_price AS current_unit_price
  FROM (SELECT DISTINCT product_id, product_name, product_category, unit_price FROM stg_orders)
)"""

FACT_ORDERS_CTE = """
fact_orders AS (
  SELECT o.order_id, o.customer_id,
         coalesce(d.customer_sk, md5('UNKNOWN')) AS customer_sk,
         o.product_id, md5(o.product_id) AS product_sk, o.quantity, o.unit_price, o.total_amount,
         o.status, o.is_high_value_order, o.order_timestamp, o.order_date
  FROM stg_orders o
  LEFT JOIN dim_customers d
    ON o.customer_id = d.customer_id AND d.valid_from <= o.order_timestamp
   AND o.order_timestamp < d.valid_to
)"""

FCT_DAILY_METRICS_CTE = """
daily AS (
  SELECT order_date, count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_id) AS active_customers,
         sum(total_amount) AS daily_gmv,
         cast(round(sum(total_amount) * 100) AS BIGINT) AS g,
         count(total_amount) AS n,
         count(*) FILTER (WHERE is_high_value_order) AS high_value_orders_count,
         coalesce(sum(total_amount) FILTER (WHERE status = 'COMPLETED'), 0) AS completed_revenue
  FROM fact_orders GROUP BY order_date
),
windowed AS (
  SELECT *, lag(g) OVER w AS p,
         sum(daily_gmv) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_gmv,
         sum(daily_gmv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_gmv,
         lag(daily_gmv) OVER w AS prev_day_gmv
  FROM daily WINDOW w AS (ORDER BY order_date ASC NULLS LAST)
),
fct_daily_metrics AS (
  SELECT order_date, cast(total_orders AS BIGINT) AS total_orders,
         cast(active_customers AS BIGINT) AS active_customers,
         cast(daily_gmv AS DECIMAL(20,2)) AS daily_gmv,
         cast(CASE WHEN n > 0 THEN sign(g) * ((2 * abs(g) + n) // (2 * n)) END / 100 AS DECIMAL(20,2))
           AS average_order_value,
         cast(high_value_orders_count AS BIGINT) AS high_value_orders_count,
         cast(completed_revenue AS DECIMAL(20,2)) AS completed_revenue,
         cast(rolling_7d_gmv AS DECIMAL(20,2)) AS rolling_7d_gmv,
         cast(cumulative_gmv AS DECIMAL(20,2)) AS cumulative_gmv,
         cast(prev_day_gmv AS DECIMAL(20,2)) AS prev_day_gmv,
         cast(CASE WHEN p <> 0 THEN sign(g - p) * ((20000 * abs(g - p) + abs(p)) // (2 * abs(p))) * sign(p) END / 100
              AS DECIMAL(20,2)) AS dod_growth_rate_pct
  FROM windowed
)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


ORDERS_CHAIN = [SILVER_ORDERS_CTE, STG_ORDERS_CTE]
CUSTOMER_CHAIN = [SILVER_CUSTOMERS_CTE, STG_CUSTOMERS_CTE, DIM_CUSTOMERS_CTE]
FACT_CHAIN = ORDERS_CHAIN + CUSTOMER_CHAIN + [FACT_ORDERS_CTE]
CLICK_CHAIN = [SILVER_CLICKSTREAM_CTE, STG_CLICKSTREAM_CTE]

SILVER_ORDERS_SQL = with_ctes(SILVER_ORDERS_CTE, select="SELECT * FROM silver_orders")
SILVER_CLICKSTREAM_SQL = with_ctes(SILVER_CLICKSTREAM_CTE, select="SELECT * FROM silver_clickstream")
SILVER_CUSTOMERS_SQL = with_ctes(SILVER_CUSTOMERS_CTE, select="SELECT * FROM silver_customers")
STG_ORDERS_SQL = with_ctes(*ORDERS_CHAIN, select="SELECT * FROM stg_orders")
STG_CUSTOMERS_SQL = with_ctes(SILVER_CUSTOMERS_CTE, STG_CUSTOMERS_CTE, select="SELECT * FROM stg_customers")
STG_CLICKSTREAM_SQL = with_ctes(*CLICK_CHAIN, select="SELECT * FROM stg_clickstream")
DIM_CUSTOMERS_SQL = with_ctes(*CUSTOMER_CHAIN, select="SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_ctes(*ORDERS_CHAIN, DIM_PRODUCTS_CTE, select="SELECT * FROM dim_products")
FACT_ORDERS_SQL = with_ctes(*FACT_CHAIN, select="SELECT * FROM fact_orders")
FCT_DAILY_METRICS_SQL = with_ctes(
    *FACT_CHAIN, FCT_DAILY_METRICS_CTE,
    select="SELECT * FROM fct_daily_metrics ORDER BY order_date DESC NULLS FIRST",
)
