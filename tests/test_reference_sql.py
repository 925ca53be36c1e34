"""The Spark jobs against independent DuckDB statements of the same results."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from quayside.plans import ( dashboards, ods,
                             views)
from quayside.plans import ods_sql as O
from quayside.plans import views_sql as V

FEEDS = ["order_feed", "order_item_feed", "payment_feed", "review_feed", "product_feed",
         "customer_feed", "sellers", "shop_messages", "probe_polls", "ingest_attempts", "change_lines"]

CASES = {
    "ods_orders_sync": (ods.ods_orders_sync, O.ORDERS_CLEAN_SQL),
    "ods_order_items_sync": (ods.ods_order_items_sync, O.ORDER_ITEMS_CLEAN_SQL),
    "ods_payments_sync": (ods.ods_payments_sync, O.PAYMENTS_CLEAN_SQL),
    "ods_reviews_sync": (ods.ods_reviews_sync, O.REVIEWS_CLEAN_SQL),
    "ods_products_sync": (ods.ods_products_sync, O.PRODUCTS_CLEAN_SQL),
    "ods_customers_sync": (ods.ods_customers_sync, O.CUSTOMERS_CLEAN_SQL),
    "ods_error_tables": (ods.ods_error_tables, O.ERROR_TABLES_SQL),
    "unrouted_changes": (ods.unrouted_changes, O.UNROUTED_SQL),
    "mv_realtime_daily_metrics": (views.mv_realtime_daily_metrics, V.DAILY_METRICS_SQL),
    "mv_realtime_product_performance": (views.mv_realtime_product_performance,
                                        V.PRODUCT_PERFORMANCE_SQL),
    "mv_customer_lifetime_analysis": (views.mv_customer_lifetime_analysis,
                                      V.CUSTOMER_LIFETIME_SQL),
    "mv_business_patterns": (views.mv_business_patterns, V.BUSINESS_PATTERNS_SQL),
    "mv_category_revenue_analysis": (views.mv_category_revenue_analysis, V.CATEGORY_REVENUE_SQL),
    "mv_error_trends": (views.mv_error_trends, V.ERROR_TRENDS_SQL),
    "mv_error_summary": (views.mv_error_summary, V.ERROR_SUMMARY_SQL),
    "dash_daily_orders": (dashboards.dash_daily_orders, V.DASH_DAILY_ORDERS_SQL),
    "dash_daily_revenue": (dashboards.dash_daily_revenue, V.DASH_DAILY_REVENUE_SQL),
    "dash_top_categories": (dashboards.dash_top_categories, V.DASH_TOP_CATEGORIES_SQL),
    "dash_late_delivery_rate": (dashboards.dash_late_delivery_rate,
                                V.DASH_LATE_DELIVERY_RATE_SQL),
    "dash_cancellation_rate": (dashboards.dash_cancellation_rate, V.DASH_CANCELLATION_RATE_SQL),
    "dash_status_distribution": (dashboards.dash_status_distribution,
                                 V.DASH_STATUS_DISTRIBUTION_SQL),
    "dash_customer_segments": (dashboards.dash_customer_segments, V.DASH_CUSTOMER_SEGMENTS_SQL),
    "dash_category_revenue": (dashboards.dash_category_revenue, V.DASH_CATEGORY_REVENUE_SQL),
    "dash_weekday_pattern": (dashboards.dash_weekday_pattern, V.DASH_WEEKDAY_PATTERN_SQL),
    "dash_payment_share": (dashboards.dash_payment_share, V.DASH_PAYMENT_SHARE_SQL),
    "dq_daily_errors": (dashboards.dq_daily_errors, V.DQ_DAILY_ERRORS_SQL),
    "dq_errors_by_table": (dashboards.dq_errors_by_table, V.DQ_ERRORS_BY_TABLE_SQL),
    "dq_recent_messages": (dashboards.dq_recent_messages, V.DQ_RECENT_MESSAGES_SQL),
    "dq_success_rate": (dashboards.dq_success_rate, V.DQ_SUCCESS_RATE_SQL),
    "dq_critical_tables": (dashboards.dq_critical_tables, V.DQ_CRITICAL_TABLES_SQL),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "is_integer") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    con = duck(folder)
    want = con.execute(sql)
    cols = [d[0] for d in want.description]
    assert got.columns == cols, (got.columns, cols)
    assert rows_of(got.collect()) == rows_of(want.fetchall())
