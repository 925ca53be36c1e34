"""DuckDB statements of the clean, error and unrouted tables.

Each statement reads the change feeds as tables named after them and states
the result independently of the Spark plan: every change is replayed as a
tombstone for a valid before image and an upsert for a valid after image,
and the last event per key (by seq, tombstone first) decides the row. The
tests compare the Spark jobs with these statements.
"""

# Validation rules of one image, as SQL predicates over `{i}` (the image).
ORDERS_RULES = """
  ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50)
  AND ({i}.customer_id IS NOT NULL AND length({i}.customer_id) <= 50)
  AND ({i}.order_status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'))
  AND ({i}.order_purchase_timestamp IS NOT NULL)"""

ORDER_ITEMS_RULES = """
  ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50)
  AND ({i}.product_id IS NOT NULL AND length({i}.product_id) <= 50)
  AND ({i}.price IS NOT NULL AND {i}.price >= 0 AND {i}.price <= 10000)
  AND ({i}.freight_value IS NOT NULL AND {i}.freight_value >= 0 AND {i}.freight_value <= 10000)"""

PAYMENTS_RULES = """
  ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50)
  AND ({i}.payment_type IN ('credit_card', 'debit_card', 'voucher', 'boleto'))
  AND ({i}.payment_value IS NOT NULL AND {i}.payment_value > 0)
  AND ({i}.payment_value IS NOT NULL AND {i}.payment_value <= 50000)"""

REVIEWS_RULES = """
  ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50)
  AND ({i}.review_score IS NOT NULL AND {i}.review_score BETWEEN 1 AND 5)"""

PRODUCTS_RULES = """
  ({i}.product_id IS NOT NULL AND length({i}.product_id) <= 50)
  AND ({i}.product_category_name IS NOT NULL AND length({i}.product_category_name) <= 100)"""

CUSTOMERS_RULES = """
  ({i}.customer_id IS NOT NULL AND length({i}.customer_id) <= 50)
  AND ({i}.customer_unique_id IS NOT NULL AND length({i}.customer_unique_id) <= 50)
  AND ({i}.customer_city IS NOT NULL AND length({i}.customer_city) <= 100)
  AND ({i}.customer_state IS NOT NULL AND length({i}.customer_state) <= 10)"""

# Messages of the first false rule, in rule order (NULL rules are skipped).
ORDERS_MESSAGE = """CASE
  WHEN NOT ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50) THEN 'Invalid order ID'
  WHEN NOT ({i}.customer_id IS NOT NULL AND length({i}.customer_id) <= 50) THEN 'Invalid customer ID'
  WHEN NOT ({i}.order_status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'))
    THEN 'Invalid order status'
  WHEN NOT ({i}.order_purchase_timestamp IS NOT NULL) THEN 'Missing timestamp'
  ELSE 'Unknown validation error' END"""

ORDER_ITEMS_MESSAGE = """CASE
  WHEN NOT ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50) THEN 'Invalid order ID'
  WHEN NOT ({i}.product_id IS NOT NULL AND length({i}.product_id) <= 50) THEN 'Invalid product ID'
  WHEN NOT ({i}.price IS NOT NULL AND {i}.price >= 0 AND {i}.price <= 10000) THEN 'Invalid price'
  WHEN NOT ({i}.freight_value IS NOT NULL AND {i}.freight_value >= 0
            AND {i}.freight_value <= 10000) THEN 'Invalid freight value'
  ELSE 'Unknown validation error' END"""

PAYMENTS_MESSAGE = """CASE
  WHEN NOT ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50) THEN 'Invalid order ID'
  WHEN NOT ({i}.payment_type IN ('credit_card', 'debit_card', 'voucher', 'boleto'))
    THEN 'Invalid payment type'
  WHEN NOT ({i}.payment_value IS NOT NULL AND {i}.payment_value > 0) THEN 'Invalid payment value'
  WHEN NOT ({i}.payment_value IS NOT NULL AND {i}.payment_value <= 50000)
    THEN 'Payment value too high'
  ELSE 'Unknown validation error' END"""

REVIEWS_MESSAGE = """CASE
  WHEN NOT ({i}.order_id IS NOT NULL AND length({i}.order_id) <= 50) THEN 'Invalid order ID'
  WHEN NOT ({i}.review_score IS NOT NULL AND {i}.review_score BETWEEN 1 AND 5)
    THEN 'Invalid review score (must be 1-5)'
  ELSE 'Unknown validation error' END"""

PRODUCTS_MESSAGE = """CASE
  WHEN NOT ({i}.product_id IS NOT NULL AND length({i}.product_id) <= 50) THEN 'Invalid product ID'
  WHEN NOT ({i}.product_category_name IS NOT NULL AND length({i}.product_category_name) <= 100)
    THEN 'Invalid category name'
  ELSE 'Unknown validation error' END"""

CUSTOMERS_MESSAGE = """CASE
  WHEN NOT ({i}.customer_id IS NOT NULL AND length({i}.customer_id) <= 50) THEN 'Invalid customer ID'
  WHEN NOT ({i}.customer_unique_id IS NOT NULL AND length({i}.customer_unique_id) <= 50)
    THEN 'Invalid customer unique ID'
  WHEN NOT ({i}.customer_city IS NOT NULL AND length({i}.customer_city) <= 100)
    THEN 'Invalid customer city'
  WHEN NOT ({i}.customer_state IS NOT NULL AND length({i}.customer_state) <= 10)
    THEN 'Invalid customer state'
  ELSE 'Unknown validation error' END"""


def _judged(feed: str, rules: str) -> str:
    after, before = rules.format(i='"after"'), rules.format(i='"before"')
    return f"""
    SELECT *,
      CASE WHEN "after" IS NULL THEN NULL WHEN {after} THEN 'clean'
           WHEN NOT ({after}) THEN 'error' ELSE 'unrouted' END AS av,
      CASE WHEN "before" IS NULL THEN NULL WHEN {before} THEN 'clean'
           WHEN NOT ({before}) THEN 'error' ELSE 'unrouted' END AS bv
    FROM (SELECT DISTINCT ON (seq) * FROM {feed} ORDER BY seq)"""


def _last_upserts(feed: str, rules: str, keys: list[str]) -> str:
    """Winning upsert events: columns k (key parts), img (after image), ts."""
    kb = ", ".join(f'"before".{k} AS {k}' for k in keys)
    ka = ", ".join(f'"after".{k} AS {k}' for k in keys)
    part = ", ".join(keys)
    return f"""
    WITH j AS ({_judged(feed, rules)}),
    ev AS (
      SELECT {kb}, seq, 0 AS kind, NULL AS img, NULL::TIMESTAMP AS ts FROM j WHERE bv = 'clean'
      UNION ALL
      SELECT {ka}, seq, 1 AS kind, "after" AS img, change_ts AS ts FROM j
      WHERE av = 'clean' AND op IN ('r', 'c', 'u'))
    SELECT * FROM ev
    QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY seq DESC, kind DESC) = 1"""


ORDERS_CLEAN_SQL = f"""
SELECT img.order_id, img.customer_id, img.order_status, img.order_purchase_timestamp,
  img.order_delivered_customer_date, img.order_estimated_delivery_date,
  year(img.order_purchase_timestamp)::INT AS order_year,
  month(img.order_purchase_timestamp)::INT AS order_month,
  day(img.order_purchase_timestamp)::INT AS order_day,
  date_sub('day', img.order_estimated_delivery_date, img.order_delivered_customer_date)::INT
    AS delivery_delay_days,
  img.order_status = 'delivered' AS is_delivered,
  img.is_deleted, ts AS created_at, ts AS updated_at
FROM ({_last_upserts('order_feed', ORDERS_RULES, ['order_id'])}) WHERE kind = 1"""

ORDER_ITEMS_CLEAN_SQL = f"""
SELECT img.order_id, img.product_id, img.price, img.freight_value,
  img.price + img.freight_value AS total_item_value,
  CASE WHEN img.price > 500 THEN 'Premium' WHEN img.price > 100 THEN 'Standard'
       ELSE 'Budget' END AS price_category,
  img.is_deleted, ts AS created_at, ts AS updated_at
FROM ({_last_upserts('order_item_feed', ORDER_ITEMS_RULES, ['order_id', 'product_id'])})
WHERE kind = 1"""

PAYMENTS_CLEAN_SQL = f"""
SELECT img.order_id, img.payment_type, img.payment_value,
  CASE WHEN img.payment_value > 1000 THEN 'High Value Payment'
       WHEN img.payment_value > 100 THEN 'Medium Value Payment'
       ELSE 'Low Value Payment' END AS payment_category,
  img.payment_value > 1000 AS is_high_value,
  img.is_deleted, ts AS created_at, ts AS updated_at
FROM ({_last_upserts('payment_feed', PAYMENTS_RULES, ['order_id', 'payment_type'])})
WHERE kind = 1"""

REVIEWS_CLEAN_SQL = f"""
SELECT img.order_id, img.review_score,
  CASE WHEN img.review_score >= 4 THEN 'Excellent' WHEN img.review_score = 3 THEN 'Good'
       WHEN img.review_score = 2 THEN 'Fair' ELSE 'Poor' END AS review_category,
  img.review_score >= 3 AS is_positive_review,
  img.is_deleted, ts AS created_at, ts AS updated_at
FROM ({_last_upserts('review_feed', REVIEWS_RULES, ['order_id'])}) WHERE kind = 1"""

PRODUCTS_CLEAN_SQL = f"""
SELECT img.product_id, img.product_category_name,
  CASE WHEN lower(img.product_category_name) LIKE '%informatica%'
         OR lower(img.product_category_name) LIKE '%eletronic%' THEN 'Electronics'
       WHEN lower(img.product_category_name) LIKE '%fashion%'
         OR lower(img.product_category_name) LIKE '%moda%' THEN 'Fashion'
       WHEN lower(img.product_category_name) LIKE '%casa%'
         OR lower(img.product_category_name) LIKE '%home%' THEN 'Home'
       WHEN lower(img.product_category_name) LIKE '%esporte%'
         OR lower(img.product_category_name) LIKE '%sport%' THEN 'Sports'
       ELSE 'Other' END AS category_group,
  img.is_deleted, ts AS created_at, ts AS updated_at
FROM ({_last_upserts('product_feed', PRODUCTS_RULES, ['product_id'])}) WHERE kind = 1"""

CUSTOMERS_CLEAN_SQL = f"""
SELECT img.customer_id, img.customer_unique_id, img.customer_city, img.customer_state,
  CASE WHEN img.customer_state IN ('SP', 'RJ', 'MG') THEN 'Southeast'
       WHEN img.customer_state IN ('RS', 'SC', 'PR') THEN 'South'
       WHEN img.customer_state IN ('BA', 'SE', 'AL', 'PE', 'PB', 'RN', 'CE', 'PI', 'MA')
         THEN 'Northeast'
       WHEN img.customer_state IN ('GO', 'MT', 'MS', 'DF') THEN 'Central-West'
       ELSE 'North' END AS state_region,
  img.is_deleted, ts AS created_at, ts AS updated_at
FROM ({_last_upserts('customer_feed', CUSTOMERS_RULES, ['customer_id'])}) WHERE kind = 1"""


def _errors(name: str, feed: str, rules: str, message: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, seq, 'VALIDATION_ERROR' AS error_type,
      {message.format(i='"after"')} AS error_message, change_ts AS error_timestamp,
      json_object('{key}', coalesce("after".{key}, 'null'))::VARCHAR AS raw_data,
      false AS is_deleted
    FROM ({_judged(feed, rules)}) WHERE av = 'error' AND op <> 'd'"""


ERROR_TABLES_SQL = " UNION ALL ".join([
    _errors("orders", "order_feed", ORDERS_RULES, ORDERS_MESSAGE, "order_id"),
    _errors("order_items", "order_item_feed", ORDER_ITEMS_RULES, ORDER_ITEMS_MESSAGE, "order_id"),
    _errors("products", "product_feed", PRODUCTS_RULES, PRODUCTS_MESSAGE, "product_id"),
    _errors("reviews", "review_feed", REVIEWS_RULES, REVIEWS_MESSAGE, "order_id"),
    _errors("payments", "payment_feed", PAYMENTS_RULES, PAYMENTS_MESSAGE, "order_id"),
    _errors("customers", "customer_feed", CUSTOMERS_RULES, CUSTOMERS_MESSAGE, "customer_id"),
])

UNROUTED_SQL = f"""
SELECT 'orders' AS table_name, seq, op, change_ts FROM ({_judged('order_feed', ORDERS_RULES)})
WHERE av = 'unrouted' AND op <> 'd'
UNION ALL
SELECT 'payments', seq, op, change_ts FROM ({_judged('payment_feed', PAYMENTS_RULES)})
WHERE av = 'unrouted' AND op <> 'd'"""

CLEAN_SQL = {
    "orders": ORDERS_CLEAN_SQL, "order_items": ORDER_ITEMS_CLEAN_SQL,
    "payments": PAYMENTS_CLEAN_SQL, "reviews": REVIEWS_CLEAN_SQL,
    "products": PRODUCTS_CLEAN_SQL, "customers": CUSTOMERS_CLEAN_SQL,
}
