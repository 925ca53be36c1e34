"""DuckDB statements of the reconciliation, restatement and retry results.

Each reads the change feeds as tables named after them and states its result
without the shortcuts of the Spark jobs, which the tests compare with it.
"""

from .ods_sql import (CUSTOMERS_RULES, ORDER_ITEMS_RULES, ORDERS_RULES, PAYMENTS_RULES, PRODUCTS_RULES,
                      REVIEWS_RULES, _judged, _last_upserts)
from .views_sql import DAILY_METRICS_SQL

# Table name, feed, rules, source key and pipeline key of each entity.
ENTITIES = [
    ("orders", "order_feed", ORDERS_RULES, "order_id", ["order_id"]),
    ("order_items", "order_item_feed", ORDER_ITEMS_RULES, "id", ["order_id", "product_id"]),
    ("products", "product_feed", PRODUCTS_RULES, "product_id", ["product_id"]),
    ("reviews", "review_feed", REVIEWS_RULES, "review_id", ["order_id"]),
    ("payments", "payment_feed", PAYMENTS_RULES, "id", ["order_id", "payment_type"]),
    ("customers", "customer_feed", CUSTOMERS_RULES, "customer_id", ["customer_id"]),
]


def _reconciled(name: str, feed: str, rules: str, source_key: str, keys: list[str]) -> str:
    same_key = " AND ".join(f's."after".{k} = c.{k}' for k in keys)
    return f"""
    SELECT '{name}' AS table_name, unnest(['stored', 'overwritten', 'missing', 'rejected', 'unrouted',
        'unexplained']) AS outcome,
      unnest([count(*) FILTER (av = 'clean' AND seq = written),
              count(*) FILTER (av = 'clean' AND seq <> written),
              count(*) FILTER (av = 'clean' AND written IS NULL),
              count(*) FILTER (av = 'error'), count(*) FILTER (av = 'unrouted'),
              (SELECT count(*) FROM ({_last_upserts(feed, rules, keys)}) WHERE kind = 1)
                - count(*) FILTER (av = 'clean' AND seq = written)]) AS row_count
    FROM (
      SELECT s.av, s.seq, c.seq AS written
      FROM (SELECT * FROM (
              SELECT *, CASE WHEN op = 'd' THEN "before".{source_key} ELSE "after".{source_key} END AS source_key
              FROM ({_judged(feed, rules)}))
            WHERE source_key IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY seq DESC) = 1) s
      LEFT JOIN (SELECT * FROM ({_last_upserts(feed, rules, keys)}) WHERE kind = 1) c ON {same_key}
      WHERE s.op <> 'd')"""


RECONCILIATION_SQL = " UNION ALL ".join(_reconciled(*entity) for entity in ENTITIES)


def _closing(feed: str, rules: str, keys: list[str]) -> str:
    """The after image that holds at the end of each day of `days`, per key."""
    before, after = (", ".join(f'"{image}".{k} AS {k}' for k in keys) for image in ("before", "after"))
    return f"""
    SELECT * FROM (
      SELECT {before}, seq, 0 AS kind, NULL AS img, arrived_at FROM {feed}
      WHERE {rules.format(i='"before"')}
      UNION ALL
      SELECT {after}, seq, 1, "after", arrived_at FROM {feed}
      WHERE {rules.format(i='"after"')} AND op IN ('r', 'c', 'u')) e
    JOIN days ON e.arrived_at < days.d + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY d, {', '.join(keys)} ORDER BY seq DESC, kind DESC) = 1"""


RESTATEMENT_SQL = f"""
WITH days AS (SELECT DISTINCT "after".order_purchase_timestamp::DATE AS d FROM order_feed
              WHERE "after".order_purchase_timestamp IS NOT NULL),
closing AS (
  SELECT o.d AS order_date, count(*) AS n, sum(round(p.img.payment_value * 100)::BIGINT)::BIGINT AS cents
  FROM ({_closing('order_feed', ORDERS_RULES, ['order_id'])}) o
  JOIN ({_closing('payment_feed', PAYMENTS_RULES, ['order_id', 'payment_type'])}) p
    ON o.order_id = p.order_id AND o.d = p.d
  WHERE o.kind = 1 AND p.kind = 1 AND o.img.is_deleted = false AND p.img.is_deleted = false
    AND o.img.order_purchase_timestamp::DATE = o.d
  GROUP BY o.d)
SELECT coalesce(c.order_date, f.order_date) AS order_date, c.n AS closing_orders, c.cents / 100.0 AS closing_revenue,
  f.daily_orders AS final_orders, f.daily_revenue AS final_revenue,
  (coalesce(round(f.daily_revenue * 100)::BIGINT, 0) - coalesce(c.cents, 0)) / 100.0 AS restated_revenue
FROM closing c FULL JOIN ({DAILY_METRICS_SQL}) f ON c.order_date = f.order_date"""


def _retried(name: str, feed: str, rules: str, source_key: str, keys: list[str]) -> str:
    def fixed(image: str) -> str:
        if name == "orders":
            text = f"trim(lower({image}.order_status))"
            return f"struct_update({image}, order_status := CASE WHEN {text} = 'canceled' THEN 'cancelled' ELSE {text} END)"
        if name == "payments":
            return f"struct_update({image}, payment_type := trim(lower({image}.payment_type)))"
        return image

    later = " OR ".join("(" + " AND ".join(f"l.{image}.{k} = e.a.{k}" for k in keys) + ")" for image in ("b", "a"))
    return f"""
    SELECT '{name}' AS table_name, seq,
      CASE WHEN NOT coalesce({rules.format(i='a')}, false) THEN 'failed'
           WHEN EXISTS (SELECT 1 FROM (SELECT seq, {fixed('"before"')} AS b, {fixed('"after"')} AS a FROM {feed}) l
                        WHERE l.seq > e.seq AND ({later})) THEN 'superseded'
           ELSE 'applied' END AS outcome
    FROM (SELECT seq, {fixed('"after"')} AS a FROM ({_judged(feed, rules)}) WHERE av = 'error' AND op <> 'd') e"""


RETRY_SQL = " UNION ALL ".join(_retried(*entity) for entity in ENTITIES)
