"""DuckDB statements of the audits, analyst queries and
apply-order jobs whose results are exact. Used by the tests as independent
statements of what the Spark jobs return."""

from .ods_sql import (CUSTOMERS_CLEAN_SQL, CUSTOMERS_MESSAGE, CUSTOMERS_RULES,
                      ERROR_TABLES_SQL, ORDER_ITEMS_CLEAN_SQL, ORDER_ITEMS_MESSAGE,
                      ORDER_ITEMS_RULES, ORDERS_CLEAN_SQL, ORDERS_MESSAGE, ORDERS_RULES,
                      PAYMENTS_CLEAN_SQL, PAYMENTS_MESSAGE, PAYMENTS_RULES,
                      PRODUCTS_CLEAN_SQL, PRODUCTS_MESSAGE, PRODUCTS_RULES, REVIEWS_MESSAGE,
                      REVIEWS_RULES, _judged)


def _state(feed: str, key: str) -> str:
    """Source state: per source key the after image of the highest-seq
    change unless it is a delete; NULL keys dropped. Column `a` is the image."""
    k = f'CASE WHEN op = \'d\' THEN "before".{key} ELSE "after".{key} END'
    return f"""
    SELECT "after" AS a FROM (
      SELECT *, {k} AS skey FROM (SELECT DISTINCT ON (seq) * FROM {feed} ORDER BY seq)
      WHERE {k} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY skey ORDER BY seq DESC) = 1)
    WHERE op <> 'd'"""


STATE_CTES = f"""
s_orders AS ({_state('order_feed', 'order_id')}),
s_items AS ({_state('order_item_feed', 'id')}),
s_payments AS ({_state('payment_feed', 'id')}),
s_reviews AS ({_state('review_feed', 'review_id')}),
s_products AS ({_state('product_feed', 'product_id')}),
s_customers AS ({_state('customer_feed', 'customer_id')})"""


def _orphans(name: str, child: str, col: str, parent_sql: str) -> str:
    return f"""
    SELECT '{name}' AS reference, count(*) AS orphan_rows, count(DISTINCT v) AS orphan_values
    FROM (SELECT a.{col} AS v FROM {child}) c
    WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({parent_sql}) p WHERE p.k = c.v)"""


FOREIGN_KEY_ORPHANS_SQL = f"""
WITH {STATE_CTES}
{_orphans('orders.customer_id', 's_orders', 'customer_id', 'SELECT a.customer_id AS k FROM s_customers')}
UNION ALL
{_orphans('order_items.order_id', 's_items', 'order_id', 'SELECT a.order_id AS k FROM s_orders')}
UNION ALL
{_orphans('order_items.product_id', 's_items', 'product_id', 'SELECT a.product_id AS k FROM s_products')}
UNION ALL
{_orphans('order_items.seller_id', 's_items', 'seller_id', 'SELECT seller_id AS k FROM sellers')}
UNION ALL
{_orphans('payments.order_id', 's_payments', 'order_id', 'SELECT a.order_id AS k FROM s_orders')}
UNION ALL
{_orphans('reviews.order_id', 's_reviews', 'order_id', 'SELECT a.order_id AS k FROM s_orders')}"""


def _constraints(name: str, state: str, keys: list[str], limits: dict[str, int]) -> str:
    full = " AND ".join(f"a.{k} IS NOT NULL" for k in keys)
    long = " OR ".join(f"coalesce(length(a.{c}) > {n}, false)" for c, n in limits.items())
    cols = ", ".join(f"a.{k}" for k in keys)
    return f"""
    SELECT '{name}' AS table_name, c.constraint_name, c.violations FROM (
      SELECT count(*) FILTER (WHERE {full}) - (SELECT count(*) FROM
               (SELECT DISTINCT {cols} FROM {state} WHERE {full})) AS merged_key_collision,
             count(*) FILTER (WHERE NOT ({full})) AS null_key,
             count(*) FILTER (WHERE {long}) AS too_long
      FROM {state}) t,
    LATERAL (VALUES ('merged_key_collision', t.merged_key_collision),
                    ('null_key', t.null_key), ('too_long', t.too_long))
      AS c(constraint_name, violations)"""


CONSTRAINT_AUDIT_SQL = f"""
WITH {STATE_CTES}
{_constraints('orders', 's_orders', ['order_id'],
              {'order_id': 50, 'customer_id': 50, 'order_status': 20})}
UNION ALL
{_constraints('order_items', 's_items', ['order_id', 'product_id'],
              {'order_id': 50, 'product_id': 50, 'seller_id': 50})}
UNION ALL
{_constraints('products', 's_products', ['product_id'],
              {'product_id': 50, 'product_category_name': 100})}
UNION ALL
{_constraints('reviews', 's_reviews', ['order_id'],
              {'review_id': 50, 'order_id': 50, 'review_comment_title': 500})}
UNION ALL
{_constraints('payments', 's_payments', ['order_id', 'payment_type'],
              {'order_id': 50, 'payment_type': 20})}
UNION ALL
{_constraints('customers', 's_customers', ['customer_id'],
              {'customer_id': 50, 'customer_unique_id': 50, 'customer_zip_code_prefix': 10,
               'customer_city': 100, 'customer_state': 10})}"""

INGEST_THROUGHPUT_SQL = """
SELECT run_id, count(*) AS attempted, count(*) FILTER (WHERE succeeded) AS succeeded,
  (epoch_us(max(attempted_at)) - epoch_us(min(attempted_at))) / 1e6 AS seconds,
  CASE WHEN max(attempted_at) > min(attempted_at) THEN
    count(*) FILTER (WHERE succeeded)
      / ((epoch_us(max(attempted_at)) - epoch_us(min(attempted_at))) / 1e6) END AS rows_per_second
FROM ingest_attempts GROUP BY run_id"""

PROBE_LATENCY_SQL = """
WITH p AS (
  SELECT probe_id, min(order_id) AS order_id, min(inserted_at) AS inserted_at,
         min(polled_at) FILTER (WHERE found) AS first_seen
  FROM probe_polls GROUP BY probe_id),
l AS (
  SELECT *, CASE WHEN first_seen IS NOT NULL
                      AND first_seen <= inserted_at + INTERVAL 60 SECOND
                 THEN (epoch_us(first_seen) - epoch_us(inserted_at)) // 1000 ELSE -1 END
            AS latency_ms FROM p)
SELECT probe_id, order_id, inserted_at, latency_ms::BIGINT AS latency_ms,
  CASE WHEN latency_ms = -1 THEN 'FAILED' WHEN latency_ms < 1000 THEN 'EXCELLENT'
       WHEN latency_ms < 5000 THEN 'GOOD' WHEN latency_ms < 15000 THEN 'ACCEPTABLE'
       WHEN latency_ms < 30000 THEN 'SLOW' ELSE 'VERY SLOW' END AS grade
FROM l"""


def _lateness(name: str, feed: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, date_trunc('hour', arrived_at) AS arrival_hour,
      count(*) AS changes,
      count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(change_ts) > 3600000000)
        AS late_changes,
      max(epoch_us(arrived_at) - epoch_us(change_ts)) / 1e6 AS max_lag_seconds
    FROM (SELECT DISTINCT ON (seq) * FROM {feed} ORDER BY seq) GROUP BY 2"""


FEED_LATENESS_SQL = " UNION ALL ".join([
    _lateness("orders", "order_feed"), _lateness("order_items", "order_item_feed"),
    _lateness("payments", "payment_feed"), _lateness("reviews", "review_feed"),
    _lateness("products", "product_feed"), _lateness("customers", "customer_feed")])

DISTINCT_ROWS_SQL = "SELECT DISTINCT seller_state, seller_city FROM sellers"

LIVE_CTES = f"""
orders_c AS ({ORDERS_CLEAN_SQL}),
items_c AS ({ORDER_ITEMS_CLEAN_SQL}),
payments_c AS ({PAYMENTS_CLEAN_SQL}),
products_c AS ({PRODUCTS_CLEAN_SQL}),
customers_c AS ({CUSTOMERS_CLEAN_SQL}),
lo AS (SELECT * FROM orders_c WHERE is_deleted = false),
li AS (SELECT * FROM items_c WHERE is_deleted = false),
lp AS (SELECT * FROM products_c WHERE is_deleted = false),
lc AS (SELECT * FROM customers_c WHERE is_deleted = false)"""

TOP_PRODUCTS_DAILY_SQL = f"""
WITH {LIVE_CTES},
pp AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date, i.product_id,
              count(*) AS items
       FROM li i JOIN lo o ON i.order_id = o.order_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY items DESC, product_id)
                AS rank,
             sum(items) OVER (PARTITION BY order_date) AS day_items FROM pp)
SELECT order_date, rank::INT AS rank, product_id, items, items / day_items AS share
FROM r WHERE rank <= 10"""

CO_PURCHASE_PAIRS_SQL = f"""
WITH {LIVE_CTES},
b AS (SELECT DISTINCT order_id, product_id FROM li)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

ORDER_LINE_FACTS_SQL = f"""
WITH {LIVE_CTES}
SELECT i.order_id, i.product_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
  i.price, i.freight_value, i.total_item_value, p.product_category_name, p.category_group,
  c.customer_state, c.state_region
FROM li i JOIN lo o ON i.order_id = o.order_id
LEFT JOIN lp p ON i.product_id = p.product_id
LEFT JOIN lc c ON o.customer_id = c.customer_id"""

TOP2_PER_GROUP_SQL = f"""
WITH {LIVE_CTES},
r AS (SELECT product_id, price,
             row_number() OVER (PARTITION BY product_id ORDER BY price DESC, order_id) AS rank
      FROM li)
SELECT product_id, rank::INT AS rank, price FROM r WHERE rank <= 2 AND price <> 0"""

COLUMN_OPERATIONS_SQL = f"""
WITH {LIVE_CTES}
SELECT product_id, product_category_name AS category, upper(product_category_name)
  AS category_upper
FROM products_c WHERE category_group = 'Electronics'"""

RETRACTABLE_AGGREGATE_SQL = f"""
WITH {LIVE_CTES}
SELECT payment_type, count(*) AS cnt, sum(round(CAST(payment_value AS DECIMAL(38,10)) * 100)::BIGINT) / 100.0 AS total
FROM payments_c GROUP BY payment_type"""

TOUCH_UPDATED_AT_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) seq, op, change_ts, "after".customer_id AS customer_id
            FROM customer_feed WHERE "after" IS NOT NULL AND "after".customer_id IS NOT NULL
            ORDER BY seq),
c AS (SELECT *, last_value(CASE WHEN op IN ('r', 'c') THEN change_ts END IGNORE NULLS)
                  OVER (PARTITION BY customer_id ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS created_at
      FROM ch)
SELECT seq, customer_id, op, created_at,
  CASE WHEN op = 'u' THEN change_ts ELSE created_at END AS updated_at FROM c"""


def _apply_order(name: str, feed: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, seq, op,
      CASE WHEN op = 'r' THEN 'snapshot' ELSE 'stream' END AS phase,
      row_number() OVER (ORDER BY CASE WHEN op = 'r' THEN 0 ELSE 1 END, seq) AS applied_rank
    FROM (SELECT DISTINCT ON (seq) seq, op FROM {feed} ORDER BY seq)"""


SNAPSHOT_THEN_STREAM_SQL = " UNION ALL ".join([
    _apply_order("orders", "order_feed"), _apply_order("order_items", "order_item_feed"),
    _apply_order("payments", "payment_feed"), _apply_order("reviews", "review_feed"),
    _apply_order("products", "product_feed"), _apply_order("customers", "customer_feed")])


def _fixed(name: str, feed: str, rules: str, key: str) -> str:
    after = rules.format(i='"after"')
    return f"""
    SELECT '{name}' AS table_name, "after".{key} AS record_id, max(seq) AS last_valid
    FROM (SELECT DISTINCT ON (seq) * FROM {feed} ORDER BY seq)
    WHERE "after" IS NOT NULL AND op IN ('r', 'c', 'u') AND ({after}) GROUP BY 1, 2"""


def _keyed_errors(name: str, feed: str, rules: str, message: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, seq, "after".{key} AS record_id,
      'VALIDATION_ERROR' AS error_type, {message.format(i='"after"')} AS error_message,
      change_ts AS error_timestamp
    FROM ({_judged(feed, rules)}) WHERE av = 'error' AND op <> 'd'"""


ERROR_LOG_SQL = f"""
WITH k AS ({_keyed_errors('orders', 'order_feed', ORDERS_RULES, ORDERS_MESSAGE, 'order_id')}
      UNION ALL {_keyed_errors('order_items', 'order_item_feed', ORDER_ITEMS_RULES,
                               ORDER_ITEMS_MESSAGE, 'order_id')}
      UNION ALL {_keyed_errors('products', 'product_feed', PRODUCTS_RULES, PRODUCTS_MESSAGE,
                               'product_id')}
      UNION ALL {_keyed_errors('reviews', 'review_feed', REVIEWS_RULES, REVIEWS_MESSAGE,
                               'order_id')}
      UNION ALL {_keyed_errors('payments', 'payment_feed', PAYMENTS_RULES, PAYMENTS_MESSAGE,
                               'order_id')}
      UNION ALL {_keyed_errors('customers', 'customer_feed', CUSTOMERS_RULES, CUSTOMERS_MESSAGE,
                               'customer_id')}),
f AS ({_fixed('orders', 'order_feed', ORDERS_RULES, 'order_id')}
      UNION ALL {_fixed('order_items', 'order_item_feed', ORDER_ITEMS_RULES, 'order_id')}
      UNION ALL {_fixed('products', 'product_feed', PRODUCTS_RULES, 'product_id')}
      UNION ALL {_fixed('reviews', 'review_feed', REVIEWS_RULES, 'order_id')}
      UNION ALL {_fixed('payments', 'payment_feed', PAYMENTS_RULES, 'order_id')}
      UNION ALL {_fixed('customers', 'customer_feed', CUSTOMERS_RULES, 'customer_id')})
SELECT md5(k.table_name || ':' || coalesce(k.record_id, '') || ':' || CAST(k.seq AS VARCHAR))
    AS error_id,
  k.table_name, k.record_id, k.error_type, k.error_message, k.error_timestamp,
  (CASE WHEN k.record_id IS NULL THEN 0 ELSE
    row_number() OVER (PARTITION BY k.table_name, k.record_id ORDER BY k.seq) - 1 END)::INT
    AS retry_count,
  coalesce(f.last_valid > k.seq, false) AS is_resolved, false AS is_deleted,
  k.error_timestamp AS created_at, k.error_timestamp AS updated_at
FROM k LEFT JOIN f ON f.table_name = k.table_name AND f.record_id = k.record_id"""

ERROR_SPIKE_ALERTS_SQL = f"""
WITH e AS (SELECT table_name, error_timestamp FROM ({ERROR_TABLES_SQL}) WHERE is_deleted = false),
b AS (SELECT table_name, date_trunc('hour', min(error_timestamp)) AS h0,
             date_trunc('hour', max(error_timestamp)) + INTERVAL 1 HOUR AS h1 FROM e GROUP BY 1),
h AS (SELECT table_name, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS alert_hour FROM b),
c AS (SELECT h.table_name, h.alert_hour, count(e.error_timestamp) AS errors_24h
      FROM h LEFT JOIN e ON e.table_name = h.table_name
        AND e.error_timestamp >= h.alert_hour - INTERVAL 24 HOUR AND e.error_timestamp < h.alert_hour
      GROUP BY 1, 2)
SELECT table_name, alert_hour, errors_24h FROM c WHERE errors_24h > 20"""


DELIVERY_PERFORMANCE_SQL = f"""
WITH {LIVE_CTES},
d AS (SELECT o.customer_id, o.delivery_delay_days,
             o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
      FROM lo o WHERE o.order_delivered_customer_date IS NOT NULL
                  AND o.order_estimated_delivery_date IS NOT NULL)
SELECT c.state_region, count(*) AS delivered_orders,
  count(*) FILTER (WHERE late) AS late_orders,
  ((2 * 10000 * count(*) FILTER (WHERE late) + count(*)) // (2 * count(*))) / 100.0
    AS late_rate_percent,
  (CASE WHEN sum(delivery_delay_days) < 0
        THEN -((2 * 100 * -sum(delivery_delay_days) + count(*)) // (2 * count(*)))
        ELSE (2 * 100 * sum(delivery_delay_days) + count(*)) // (2 * count(*)) END) / 100.0
    AS avg_delay_days
FROM d LEFT JOIN lc c ON d.customer_id = c.customer_id GROUP BY c.state_region"""

CUSTOMER_REPEAT_RATE_SQL = f"""
WITH {LIVE_CTES},
b AS (SELECT c.customer_unique_id AS person, c.state_region
      FROM lo o JOIN lc c ON o.customer_id = c.customer_id),
t AS (SELECT person, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT DISTINCT b.person, b.state_region, t.n
      FROM b JOIN t ON b.person IS NOT DISTINCT FROM t.person)
SELECT state_region, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
  ((2 * 10000 * count(*) FILTER (WHERE n >= 2) + count(*)) // (2 * count(*))) / 100.0
    AS repeat_rate_percent
FROM p GROUP BY state_region"""


# Words: maximal runs of characters other than ASCII white space.
REVIEW_WORD_COUNT_SQL = r"""
WITH m AS (SELECT DISTINCT ON (seq) "after".review_comment_message AS msg FROM review_feed
           WHERE op IN ('c', 'r') AND "after".review_comment_message IS NOT NULL ORDER BY seq),
w AS (SELECT unnest(regexp_split_to_array(msg, '[ \t\n\r\f\x0B]+')) AS word FROM m)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"""

UDTF_LATERAL_JOIN_SQL = r"""
WITH t AS (SELECT DISTINCT ON (seq) seq, "after".review_id AS review_id,
                  "after".review_comment_title AS title
           FROM review_feed WHERE "after".review_comment_title IS NOT NULL ORDER BY seq),
parts AS (SELECT seq, review_id,
                 list_filter(regexp_split_to_array(title, '[ \t\n\r\f\x0B]+'), lambda x: x <> '')
                   AS words FROM t),
w AS (SELECT seq, review_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS position
      FROM parts)
SELECT seq, review_id, position::INT AS position, word FROM w"""


SELLER_ITEMS_SQL = ORDER_ITEMS_CLEAN_SQL.replace("SELECT img.order_id,", "SELECT img.seller_id, img.order_id,", 1)

SELLER_PERFORMANCE_SQL = f"""
WITH li AS (SELECT * FROM ({SELLER_ITEMS_SQL}) WHERE is_deleted = false), lo AS (SELECT * FROM ({ORDERS_CLEAN_SQL}) WHERE is_deleted = false)
SELECT i.seller_id, s.seller_id IS NOT NULL AS is_listed, any_value(s.seller_city) AS seller_city,
  any_value(s.seller_state) AS seller_state, count(*) AS items, sum(i.total_item_value) AS revenue,
  count(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_deliveries
FROM li i LEFT JOIN lo o ON i.order_id = o.order_id LEFT JOIN sellers s ON i.seller_id = s.seller_id GROUP BY 1, 2"""

ORDER_STATUS_DURATIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, op, change_ts, "after".order_id AS id, "after".order_status AS s FROM order_feed
           WHERE "after".order_id IS NOT NULL AND op <> 'd' ORDER BY seq),
m AS (SELECT *, row_number() OVER w = 1 OR lag(s) OVER w IS DISTINCT FROM s AS is_step FROM c WINDOW w AS (PARTITION BY id ORDER BY seq)),
n AS (SELECT *, lead(s) OVER w AS next_status, lead(change_ts) OVER w AS next_ts FROM m WHERE is_step WINDOW w AS (PARTITION BY id ORDER BY seq)),
h AS (SELECT s, next_status, date_diff('microsecond', change_ts, next_ts) / 3600000000 AS hours FROM n WHERE next_ts IS NOT NULL AND op <> 'r')
SELECT s AS order_status, next_status, count(*) AS steps, median(hours) AS median_hours,
  quantile_disc(hours, 0.95) AS p95_hours FROM h GROUP BY 1, 2"""
