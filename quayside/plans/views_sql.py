"""DuckDB statements of the seventeen views and the dashboard
cards, built on the clean-table statements of `ods_sql`. Money is summed in
integer cents and rounded half up with integer arithmetic, as the Spark
jobs do; the as_of of the cards is 2024-01-30 23:59:59."""

from .ods_sql import (CUSTOMERS_CLEAN_SQL, ERROR_TABLES_SQL, ORDER_ITEMS_CLEAN_SQL,
                      ORDERS_CLEAN_SQL, PAYMENTS_CLEAN_SQL, PRODUCTS_CLEAN_SQL)

AS_OF = "TIMESTAMP '2024-01-30 23:59:59'"
TODAY = "DATE '2024-01-30'"

CLEAN_CTES = f"""
orders_c AS ({ORDERS_CLEAN_SQL}),
items_c AS ({ORDER_ITEMS_CLEAN_SQL}),
payments_c AS ({PAYMENTS_CLEAN_SQL}),
products_c AS ({PRODUCTS_CLEAN_SQL}),
customers_c AS ({CUSTOMERS_CLEAN_SQL}),
pairs AS (
  SELECT o.*, p.payment_type, p.payment_value,
         round(CAST(p.payment_value AS DECIMAL(38,10)) * 100)::BIGINT AS cents
  FROM orders_c o JOIN payments_c p ON o.order_id = p.order_id
  WHERE o.is_deleted = false AND p.is_deleted = false),
lines AS (
  SELECT i.order_id, i.product_id, i.price, i.freight_value, o.customer_id,
         o.order_purchase_timestamp, pr.product_category_name, pr.category_group,
         round(CAST(i.price AS DECIMAL(38,10)) * 100)::BIGINT AS price_cents,
         round(CAST(i.price AS DECIMAL(38,10)) * 100)::BIGINT + round(CAST(i.freight_value AS DECIMAL(38,10)) * 100)::BIGINT AS value_cents
  FROM items_c i JOIN orders_c o ON i.order_id = o.order_id
  JOIN products_c pr ON i.product_id = pr.product_id
  WHERE i.is_deleted = false AND o.is_deleted = false AND pr.is_deleted = false),
errors AS ({ERROR_TABLES_SQL})"""

DAILY_METRICS_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date,
  count(*) AS daily_orders,
  count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
  count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
  count(*) FILTER (WHERE order_status = 'shipped') AS shipped_orders,
  count(*) FILTER (WHERE order_status = 'processing') AS processing_orders,
  count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)
    AS late_delivery_orders,
  count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL
                   AND order_estimated_delivery_date IS NOT NULL) AS total_delivered_orders,
  sum(cents) / 100.0 AS daily_revenue,
  ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_order_value
FROM pairs GROUP BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {CLEAN_CTES}
SELECT product_category_name, category_group, CAST(order_purchase_timestamp AS DATE) AS order_date,
  count(*) AS order_count, sum(value_cents) / 100.0 AS total_value,
  count(DISTINCT product_id) AS unique_products,
  ((2 * sum(price_cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_item_price
FROM lines GROUP BY 1, 2, 3"""

CUSTOMER_LIFETIME_SQL = f"""
WITH {CLEAN_CTES}
SELECT customer_id, count(*) AS total_orders, sum(cents) / 100.0 AS total_spent,
  ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_order_value,
  min(order_purchase_timestamp) AS first_order_date,
  max(order_purchase_timestamp) AS last_order_date,
  CASE WHEN sum(cents) >= 100000 THEN 'VIP' WHEN sum(cents) >= 50000 THEN 'Premium'
       WHEN sum(cents) >= 20000 THEN 'Regular' ELSE 'Basic' END AS customer_segment
FROM pairs GROUP BY 1"""

BUSINESS_PATTERNS_SQL = f"""
WITH {CLEAN_CTES}
SELECT (dayofweek(order_purchase_timestamp) + 1)::INT AS day_of_week,
  ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']
    [dayofweek(order_purchase_timestamp) + 1] AS day_name,
  count(*) AS order_count,
  ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_order_value,
  payment_type, count(*) AS payment_count, sum(cents) / 100.0 AS payment_total
FROM pairs GROUP BY dayofweek(order_purchase_timestamp), payment_type"""

CATEGORY_REVENUE_SQL = f"""
WITH {CLEAN_CTES}
SELECT category_group, product_category_name, count(DISTINCT product_id) AS total_products,
  count(*) AS total_orders, sum(value_cents) / 100.0 AS total_revenue,
  ((2 * sum(price_cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_item_price,
  count(DISTINCT customer_id) AS unique_customers
FROM lines GROUP BY 1, 2"""

ERROR_TRENDS_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(error_timestamp AS DATE) AS error_date, table_name, count(*) AS error_count,
  error_type, error_message
FROM errors WHERE is_deleted = false GROUP BY 1, 2, 4, 5"""

ERROR_SUMMARY_SQL = f"""
WITH {CLEAN_CTES},
names(table_name) AS (VALUES ('orders'), ('order_items'), ('products'), ('reviews'),
                             ('payments'), ('customers')),
agg AS (
  SELECT table_name, count(*) AS total_errors,
    count(*) FILTER (WHERE error_timestamp >= {AS_OF} - INTERVAL 24 HOUR) AS errors_24h,
    count(*) FILTER (WHERE error_timestamp >= {AS_OF} - INTERVAL 2 HOUR) AS errors_2h,
    max(error_timestamp) AS last_error_time
  FROM errors WHERE is_deleted = false GROUP BY 1)
SELECT n.table_name, coalesce(total_errors, 0) AS total_errors,
  coalesce(errors_24h, 0) AS errors_24h, coalesce(errors_2h, 0) AS errors_2h, last_error_time
FROM names n LEFT JOIN agg a ON n.table_name = a.table_name"""

RECENT = f"DATE '2024-01-30' - INTERVAL 7 DAY"


def _over(view_sql: str, body: str) -> str:
    """A card over a view: the view as CTE `v`."""
    return f"WITH v AS ({view_sql}) {body}"


DASH_DAILY_ORDERS_SQL = _over(DAILY_METRICS_SQL, f"""
SELECT order_date, daily_orders FROM v WHERE order_date >= {RECENT}""")

DASH_DAILY_REVENUE_SQL = _over(DAILY_METRICS_SQL, f"""
SELECT order_date AS revenue_date, daily_revenue FROM v WHERE order_date >= {RECENT}""")

DASH_TOP_CATEGORIES_SQL = _over(PRODUCT_PERFORMANCE_SQL, f"""
SELECT product_category_name, category_group, sum(order_count)::BIGINT AS total_orders,
  sum(round(CAST(total_value AS DECIMAL(38,10)) * 100)::BIGINT) / 100.0 AS total_value
FROM v WHERE order_date >= {RECENT} GROUP BY 1, 2
ORDER BY total_orders DESC, product_category_name ASC NULLS LAST,
  category_group ASC NULLS LAST, total_value ASC NULLS LAST LIMIT 5""")

DASH_LATE_DELIVERY_RATE_SQL = _over(DAILY_METRICS_SQL, f"""
SELECT 'Late Delivery Rate' AS metric, sum(late_delivery_orders)::BIGINT AS late_orders,
  sum(total_delivered_orders)::BIGINT AS total_delivered_orders,
  coalesce(((2 * 10000 * sum(late_delivery_orders) + sum(total_delivered_orders))
            // nullif(2 * sum(total_delivered_orders), 0)) / 100.0, 0)
    AS late_delivery_rate_percent
FROM v WHERE order_date >= {RECENT}""")

DASH_CANCELLATION_RATE_SQL = _over(DAILY_METRICS_SQL, f"""
SELECT 'Cancellation Rate' AS metric, sum(cancelled_orders)::BIGINT AS cancelled_orders,
  sum(daily_orders)::BIGINT AS total_orders,
  coalesce(((2 * 10000 * sum(cancelled_orders) + sum(daily_orders))
            // nullif(2 * sum(daily_orders), 0)) / 100.0, 0) AS cancellation_rate_percent
FROM v WHERE order_date >= {RECENT}""")

DASH_STATUS_DISTRIBUTION_SQL = _over(DAILY_METRICS_SQL, f"""
, t AS (SELECT sum(delivered_orders) AS d, sum(cancelled_orders) AS c, sum(shipped_orders) AS s,
              sum(processing_orders) AS p, sum(daily_orders) AS a
       FROM v WHERE order_date >= {RECENT}),
u AS (SELECT 'delivered' AS order_status, d AS order_count, a FROM t
      UNION ALL SELECT 'cancelled', c, a FROM t
      UNION ALL SELECT 'shipped', s, a FROM t
      UNION ALL SELECT 'processing', p, a FROM t)
SELECT order_status, order_count::BIGINT AS order_count,
  ((2 * 1000 * order_count + a) // nullif(2 * a, 0)) / 10.0 AS percentage FROM u""")

DASH_CUSTOMER_SEGMENTS_SQL = _over(CUSTOMER_LIFETIME_SQL, """
, c AS (SELECT customer_segment, total_orders, round(CAST(total_spent AS DECIMAL(38,10)) * 100)::BIGINT AS cents FROM v)
SELECT customer_segment, count(*) AS customers,
  ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 AS avg_clv,
  ((2 * 100 * sum(total_orders) + count(*)) // (2 * count(*))) / 100.0 AS avg_orders,
  sum(cents) / 100.0 AS segment_total_revenue, min(cents) / 100.0 AS min_clv,
  max(cents) / 100.0 AS max_clv
FROM c GROUP BY 1""")

DASH_CATEGORY_REVENUE_SQL = _over(CATEGORY_REVENUE_SQL, """
SELECT category_group, sum(total_products)::BIGINT AS total_products,
  sum(total_orders)::BIGINT AS total_orders,
  sum(round(CAST(total_revenue AS DECIMAL(38,10)) * 100)::BIGINT) / 100.0 AS total_revenue,
  ((2 * sum(round(CAST(avg_item_price AS DECIMAL(38,10)) * 100)::BIGINT) + count(avg_item_price))
     // (2 * count(avg_item_price))) / 100.0 AS avg_item_price,
  sum(unique_customers)::BIGINT AS unique_customers,
  ((2 * sum(round(CAST(total_revenue AS DECIMAL(38,10)) * 100)::BIGINT) + sum(unique_customers))
     // nullif(2 * sum(unique_customers), 0)) / 100.0 AS revenue_per_customer
FROM v GROUP BY 1""")

DASH_WEEKDAY_PATTERN_SQL = _over(BUSINESS_PATTERNS_SQL, """
SELECT day_of_week, day_name, sum(order_count)::BIGINT AS total_orders,
  ((2 * sum(round(CAST(avg_order_value AS DECIMAL(38,10)) * 100)::BIGINT) + count(avg_order_value))
     // (2 * count(avg_order_value))) / 100.0 AS avg_order_value,
  sum(round(CAST(payment_total AS DECIMAL(38,10)) * 100)::BIGINT) / 100.0 AS total_revenue
FROM v GROUP BY 1, 2""")

DASH_PAYMENT_SHARE_SQL = _over(BUSINESS_PATTERNS_SQL, """
, g AS (SELECT sum(round(CAST(payment_total AS DECIMAL(38,10)) * 100)::BIGINT) AS grand FROM v)
SELECT payment_type, sum(payment_count)::BIGINT AS transaction_count,
  sum(round(CAST(payment_total AS DECIMAL(38,10)) * 100)::BIGINT) / 100.0 AS total_value,
  ((2 * sum(round(CAST(avg_order_value AS DECIMAL(38,10)) * 100)::BIGINT) + count(avg_order_value))
     // (2 * count(avg_order_value))) / 100.0 AS avg_transaction_value,
  ((2 * 10000 * sum(round(CAST(payment_total AS DECIMAL(38,10)) * 100)::BIGINT) + any_value(grand))
     // nullif(2 * any_value(grand), 0)) / 100.0 AS percentage_share
FROM v, g GROUP BY 1""")

DQ_DAILY_ERRORS_SQL = _over(ERROR_TRENDS_SQL, f"""
SELECT error_date, sum(error_count)::BIGINT AS total_errors FROM v WHERE error_date >= {RECENT}
GROUP BY 1""")

DQ_ERRORS_BY_TABLE_SQL = _over(ERROR_SUMMARY_SQL, """
SELECT table_name, errors_24h AS error_count FROM v WHERE errors_24h > 0""")

DQ_RECENT_MESSAGES_SQL = _over(ERROR_TRENDS_SQL, """
SELECT error_type, error_message, table_name, error_date, error_count AS frequency
FROM v WHERE error_date >= DATE '2024-01-30' - INTERVAL 1 DAY
ORDER BY error_date DESC, frequency DESC, error_type ASC NULLS LAST,
  error_message ASC NULLS LAST, table_name ASC NULLS LAST LIMIT 20""")

DQ_SUCCESS_RATE_SQL = f"""
WITH d AS ({DAILY_METRICS_SQL}), s AS ({ERROR_SUMMARY_SQL}),
c AS (SELECT max(daily_orders) AS clean_records FROM d WHERE order_date = {TODAY}),
e AS (SELECT sum(errors_24h)::BIGINT AS error_records FROM s)
SELECT CASE WHEN clean_records IS NOT NULL THEN
  ((2 * 10000 * clean_records + clean_records + error_records)
     // (2 * (clean_records + error_records))) / 100.0 END AS success_rate_percentage,
  clean_records, error_records
FROM c, e"""

DQ_CRITICAL_TABLES_SQL = f"""
WITH {CLEAN_CTES},
per AS (SELECT table_name, count(*) AS n FROM errors
        WHERE is_deleted = false AND error_timestamp >= {AS_OF} - INTERVAL 24 HOUR GROUP BY 1)
SELECT count(*) FILTER (WHERE n > 20) AS critical_tables_count FROM per"""
