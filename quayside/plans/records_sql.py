"""DuckDB statements of order balances, traces of deleted customers, row versions
and recommendations, over the change feeds as tables named after them."""

from .ods_sql import (CUSTOMERS_RULES, ORDER_ITEMS_CLEAN_SQL, ORDER_ITEMS_RULES, ORDERS_CLEAN_SQL, ORDERS_RULES,
                      PAYMENTS_CLEAN_SQL, PAYMENTS_RULES, PRODUCTS_CLEAN_SQL, PRODUCTS_RULES, REVIEWS_RULES)


def _cents(amount: str) -> str:
    return f"round(CAST({amount} AS DECIMAL(38,10)) * 100)::BIGINT"


def _source_rows(feed: str, rules: str) -> str:
    return f"""
    SELECT image.* FROM (
      SELECT op, "after" AS image FROM {feed}
      WHERE CASE WHEN op = 'd' THEN "before".id ELSE "after".id END IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN "before".id ELSE "after".id END ORDER BY seq DESC) = 1)
    WHERE op <> 'd' AND image.is_deleted = false AND {rules.format(i='image')}"""


ORDER_BALANCE_SQL = f"""
WITH items AS (SELECT order_id, sum({_cents('price')} + {_cents('freight_value')}) AS cents
               FROM ({_source_rows('order_item_feed', ORDER_ITEMS_RULES)}) GROUP BY 1),
  paid AS (SELECT order_id, sum({_cents('payment_value')}) AS cents
           FROM ({_source_rows('payment_feed', PAYMENTS_RULES)}) GROUP BY 1),
  reported AS (SELECT order_id, sum({_cents('payment_value')}) AS cents
               FROM ({PAYMENTS_CLEAN_SQL}) WHERE is_deleted = false GROUP BY 1)
SELECT o.order_id, coalesce(i.cents, 0) / 100 AS items_total, coalesce(p.cents, 0) / 100 AS paid_total,
  (coalesce(i.cents, 0) - coalesce(p.cents, 0)) / 100 AS balance,
  (coalesce(p.cents, 0) - coalesce(r.cents, 0)) / 100 AS unreported_paid
FROM ({ORDERS_CLEAN_SQL}) o LEFT JOIN items i ON i.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id LEFT JOIN reported r ON r.order_id = o.order_id
WHERE o.is_deleted = false"""


def _named(feed: str, *fields: str) -> str:
    values = ", ".join(f'"{image}".{field}' for image in ("before", "after") for field in fields)
    return f"SELECT '{feed}' AS table_name, seq AS id, unnest([{values}]) AS word FROM {feed}"


DELETED_CUSTOMER_TRACES_SQL = f"""
WITH named AS (SELECT seq, op, "after", unnest(["before".customer_id, "after".customer_id]) AS customer_id FROM customer_feed),
  gone AS (
    SELECT customer_id FROM (
      SELECT * FROM named WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1)
    WHERE op = 'd' OR "after".is_deleted = true),
  marks AS (
    SELECT customer_id, customer_id AS mark FROM gone
    UNION SELECT customer_id, "before".order_id FROM order_feed JOIN gone ON "before".customer_id = customer_id
    UNION SELECT customer_id, "after".order_id FROM order_feed JOIN gone ON "after".customer_id = customer_id),
  words AS (
    {_named('customer_feed', 'customer_id')} UNION ALL {_named('order_feed', 'customer_id', 'order_id')}
    UNION ALL {_named('order_item_feed', 'order_id')} UNION ALL {_named('payment_feed', 'order_id')}
    UNION ALL {_named('review_feed', 'order_id')}
    UNION ALL SELECT 'shop_messages', msg_id, msg_key FROM shop_messages
    UNION ALL SELECT 'shop_messages', msg_id, unnest(regexp_extract_all(payload, '[A-Za-z0-9-]+')) FROM shop_messages
    UNION ALL SELECT 'change_lines', line_id, unnest(regexp_extract_all(line, '[A-Za-z0-9-]+')) FROM change_lines)
SELECT customer_id, table_name, count(DISTINCT id) AS traces
FROM words JOIN marks ON word = mark GROUP BY 1, 2"""


def _versions(name: str, feed: str, rules: str, *keys: str) -> str:
    """Each valid after image with the earliest later change of its key that has a valid image."""
    def events(image: str) -> str:
        return ", ".join(f'"{image}".{key} AS key_{n}' for n, key in enumerate(keys, 1))
    names = ", ".join(f"key_{n}" for n in range(1, len(keys) + 1))
    return f"""
    SELECT '{name}' AS table_name, seq, key_1, {'key_2' if len(keys) > 1 else 'NULL::VARCHAR AS key_2'},
      end_seq, valid_from, valid_to
    FROM (
      SELECT *, min(seq) OVER later AS end_seq, arg_min(valid_from, seq) OVER later AS valid_to
      FROM (SELECT {events('before')}, seq, change_ts AS valid_from, false AS written FROM {feed}
            WHERE {rules.format(i='"before"')}
            UNION SELECT {events('after')}, seq, change_ts, true FROM {feed}
            WHERE {rules.format(i='"after"')} AND op <> 'd')
      WINDOW later AS (PARTITION BY {names} ORDER BY seq RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    WHERE written"""


CLEAN_TABLE_HISTORY_SQL = " UNION ALL ".join([
    _versions("orders", "order_feed", ORDERS_RULES, "order_id"),
    _versions("order_items", "order_item_feed", ORDER_ITEMS_RULES, "order_id", "product_id"),
    _versions("payments", "payment_feed", PAYMENTS_RULES, "order_id", "payment_type"),
    _versions("reviews", "review_feed", REVIEWS_RULES, "order_id"),
    _versions("products", "product_feed", PRODUCTS_RULES, "product_id"),
    _versions("customers", "customer_feed", CUSTOMERS_RULES, "customer_id")])

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH bought AS (
    SELECT o.customer_id, i.order_id, i.product_id
    FROM ({ORDER_ITEMS_CLEAN_SQL}) i JOIN ({ORDERS_CLEAN_SQL}) o ON o.order_id = i.order_id
    WHERE i.is_deleted = false AND o.is_deleted = false),
  popular AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
  likeness AS (
    SELECT x.product_id AS has, y.product_id AS may_want,
      CAST(count(*) / sqrt(any_value(a.n)::DOUBLE * any_value(b.n)) AS DECIMAL(28,18)) AS likeness
    FROM bought x JOIN bought y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    JOIN popular a ON a.product_id = x.product_id JOIN popular b ON b.product_id = y.product_id
    GROUP BY 1, 2),
  scores AS (
    SELECT customer_id, may_want AS product_id, round(sum(likeness), 6)::DOUBLE AS score
    FROM (SELECT DISTINCT customer_id, product_id FROM bought) JOIN likeness ON has = product_id GROUP BY 1, 2)
SELECT customer_id, row_number() OVER best AS rank, product_id, score FROM scores s
WHERE score > 0 AND product_id IN (SELECT product_id FROM ({PRODUCTS_CLEAN_SQL}) WHERE is_deleted = false)
  AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id)
WINDOW best AS (PARTITION BY customer_id ORDER BY score DESC, product_id)
QUALIFY rank <= 5"""
