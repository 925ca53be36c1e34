"""The seventeen stored views: five business views and two per-entity error
views (trends and summary) for each of the six entities.

Business views read live clean rows only. "Orders" in them are joined rows:
an order counts once per clean payment type (daily metrics, lifetime value,
weekday patterns) or once per clean item (product and category views), and
orders without a match vanish. Money is summed in integer cents and rounded
half up.

Join layout: orders, items and payments are all reduced by a key that starts
with `order_id`, so the order-side joins are co-partitioned on `order_id`;
the product side joins on `product_id`, whose best seller holds a large share
of the items, so that join relies on adaptive skew splitting (or a runtime
broadcast when the product table is measured small).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..functions.money import r2_avg, r2_sum, to_cents
from .ods import all_errors, clean, live

DEFAULT_AS_OF = "2024-01-30 23:59:59"

DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Lifetime-value segments by unrounded spend in cents: at least this much.
SEGMENTS = [(100000, "VIP"), (50000, "Premium"), (20000, "Regular")]
SEGMENT_DEFAULT = "Basic"


class FeedSource:
    """Clean and error tables computed from the change feeds in `base`."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def clean(self, entity: E.Entity) -> DataFrame:
        return clean(self.spark, self.base, entity)

    def errors(self) -> DataFrame:
        return all_errors(self.spark, self.base)


class StoredSource:
    """Clean and error tables stored under `root` (`<root>/<entity>` and
    `<root>/errors`), as a refresh writes them once for all views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def clean(self, entity: E.Entity) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{entity.name}")

    def errors(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/errors")


def source_of(spark: SparkSession, base: str, src=None):
    return src if src is not None else FeedSource(spark, base)


def as_of_ts(as_of) -> F.Column:
    if isinstance(as_of, (dt.datetime, dt.date)):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def order_payment_pairs(src) -> DataFrame:
    """Live clean orders joined to their live clean payments on order_id."""
    orders = live(src.clean(E.ORDERS)).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    payments = live(src.clean(E.PAYMENTS)).select(
        "order_id", "payment_type", "payment_value")
    return orders.join(payments, "order_id", "inner")


def item_lines(src) -> DataFrame:
    """Live clean items joined to their live clean order and product."""
    items = live(src.clean(E.ORDER_ITEMS)).select(
        "order_id", "product_id", "price", "freight_value")
    orders = live(src.clean(E.ORDERS)).select(
        "order_id", "customer_id", "order_purchase_timestamp")
    products = live(src.clean(E.PRODUCTS)).select(
        "product_id", "product_category_name", "category_group")
    return items.join(orders, "order_id", "inner").join(products, "product_id", "inner")


def mv_realtime_daily_metrics(spark: SparkSession, base: str, src=None) -> DataFrame:
    """Orders, statuses, lateness and revenue per purchase date."""
    pairs = order_payment_pairs(source_of(spark, base, src))
    status = F.col("order_status")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    agg = (pairs.groupBy(F.to_date("order_purchase_timestamp").alias("order_date"))
           .agg(F.count(F.lit(1)).alias("daily_orders"),
                F.count_if(status == "delivered").alias("delivered_orders"),
                F.count_if(status == "cancelled").alias("cancelled_orders"),
                F.count_if(status == "shipped").alias("shipped_orders"),
                F.count_if(status == "processing").alias("processing_orders"),
                F.count_if(delivered > estimated).alias("late_delivery_orders"),
                F.count_if(delivered.isNotNull() & estimated.isNotNull())
                .alias("total_delivered_orders"),
                F.sum(to_cents(F.col("payment_value"))).alias("_cents")))
    return agg.select(
        "order_date", "daily_orders", "delivered_orders", "cancelled_orders",
        "shipped_orders", "processing_orders", "late_delivery_orders",
        "total_delivered_orders",
        r2_sum(F.col("_cents")).alias("daily_revenue"),
        r2_avg(F.col("_cents"), F.col("daily_orders")).alias("avg_order_value"))


def mv_realtime_product_performance(spark: SparkSession, base: str, src=None) -> DataFrame:
    """Item rows, value, distinct products and average price per category
    and purchase date."""
    lines = item_lines(source_of(spark, base, src))
    agg = (lines.groupBy("product_category_name", "category_group",
                         F.to_date("order_purchase_timestamp").alias("order_date"))
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum(to_cents(F.col("price")) + to_cents(F.col("freight_value")))
                .alias("_value"),
                F.count_distinct("product_id").alias("unique_products"),
                F.sum(to_cents(F.col("price"))).alias("_price")))
    return agg.select(
        "product_category_name", "category_group", "order_date", "order_count",
        r2_sum(F.col("_value")).alias("total_value"), "unique_products",
        r2_avg(F.col("_price"), F.col("order_count")).alias("avg_item_price"))


def segment(cents) -> F.Column:
    expr = None
    for bound, label in SEGMENTS:
        expr = F.when(cents >= bound, label) if expr is None else expr.when(cents >= bound, label)
    return expr.otherwise(SEGMENT_DEFAULT)


def mv_customer_lifetime_analysis(spark: SparkSession, base: str, src=None) -> DataFrame:
    """Lifetime orders, spend, first and last purchase and segment per customer id."""
    pairs = order_payment_pairs(source_of(spark, base, src))
    agg = (pairs.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum(to_cents(F.col("payment_value"))).alias("_cents"),
                F.min("order_purchase_timestamp").alias("first_order_date"),
                F.max("order_purchase_timestamp").alias("last_order_date")))
    return agg.select(
        "customer_id", "total_orders",
        r2_sum(F.col("_cents")).alias("total_spent"),
        r2_avg(F.col("_cents"), F.col("total_orders")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        segment(F.col("_cents")).alias("customer_segment"))


def mv_business_patterns(spark: SparkSession, base: str, src=None) -> DataFrame:
    """Order counts and payment totals per weekday of purchase and payment type."""
    pairs = order_payment_pairs(source_of(spark, base, src))
    agg = (pairs.groupBy(F.dayofweek("order_purchase_timestamp").alias("day_of_week"),
                         "payment_type")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum(to_cents(F.col("payment_value"))).alias("_cents")))
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return agg.select(
        "day_of_week", F.element_at(names, F.col("day_of_week")).alias("day_name"),
        "order_count",
        r2_avg(F.col("_cents"), F.col("order_count")).alias("avg_order_value"),
        "payment_type", F.col("order_count").alias("payment_count"),
        r2_sum(F.col("_cents")).alias("payment_total"))


def mv_category_revenue_analysis(spark: SparkSession, base: str, src=None) -> DataFrame:
    """Products, item rows, revenue, average price and distinct customers per
    category group and name."""
    lines = item_lines(source_of(spark, base, src))
    agg = (lines.groupBy("category_group", "product_category_name")
           .agg(F.count_distinct("product_id").alias("total_products"),
                F.count(F.lit(1)).alias("total_orders"),
                F.sum(to_cents(F.col("price")) + to_cents(F.col("freight_value")))
                .alias("_value"),
                F.sum(to_cents(F.col("price"))).alias("_price"),
                F.count_distinct("customer_id").alias("unique_customers")))
    return agg.select(
        "category_group", "product_category_name", "total_products", "total_orders",
        r2_sum(F.col("_value")).alias("total_revenue"),
        r2_avg(F.col("_price"), F.col("total_orders")).alias("avg_item_price"),
        "unique_customers")


def live_errors(spark: SparkSession, base: str, src=None) -> DataFrame:
    return source_of(spark, base, src).errors().where(F.col("is_deleted") == F.lit(False))


def error_trends(errors: DataFrame) -> DataFrame:
    return (errors.groupBy(F.to_date("error_timestamp").alias("error_date"), "table_name",
                           "error_type", "error_message")
            .agg(F.count(F.lit(1)).alias("error_count"))
            .select("error_date", "table_name", "error_count", "error_type",
                    "error_message"))


def mv_error_trends(spark: SparkSession, base: str, src=None) -> DataFrame:
    """Error counts per entity, error date, type and message."""
    return error_trends(live_errors(spark, base, src))


def entity_names(spark: SparkSession) -> DataFrame:
    """The six entity names, a fixed six-row table."""
    return spark.createDataFrame([(e.name,) for e in E.ALL], "table_name string")


def error_summary(spark: SparkSession, errors: DataFrame, as_of) -> DataFrame:
    now = as_of_ts(as_of)
    ts = F.col("error_timestamp")
    agg = (errors.groupBy("table_name")
           .agg(F.count(F.lit(1)).alias("total_errors"),
                F.count_if(ts >= now - F.expr("INTERVAL 24 HOURS")).alias("errors_24h"),
                F.count_if(ts >= now - F.expr("INTERVAL 2 HOURS")).alias("errors_2h"),
                F.max(ts).alias("last_error_time")))
    # Every entity gets a row, also without errors: the six names are a fixed,
    # tiny table, so it is broadcast.
    return (F.broadcast(entity_names(spark)).join(agg, "table_name", "left")
            .select("table_name",
                    F.coalesce("total_errors", F.lit(0).cast("long")).alias("total_errors"),
                    F.coalesce("errors_24h", F.lit(0).cast("long")).alias("errors_24h"),
                    F.coalesce("errors_2h", F.lit(0).cast("long")).alias("errors_2h"),
                    "last_error_time"))


def mv_error_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                     src=None) -> DataFrame:
    """Total, 24-hour and 2-hour error counts and latest error time per entity."""
    return error_summary(spark, live_errors(spark, base, src), as_of)


BUSINESS_VIEWS = {
    "mv_realtime_daily_metrics": mv_realtime_daily_metrics,
    "mv_realtime_product_performance": mv_realtime_product_performance,
    "mv_customer_lifetime_analysis": mv_customer_lifetime_analysis,
    "mv_business_patterns": mv_business_patterns,
    "mv_category_revenue_analysis": mv_category_revenue_analysis,
}


def error_view_frames(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, src=None) -> dict[str, DataFrame]:
    """Both error views of each entity, by stored view name."""
    errors = live_errors(spark, base, src)
    trends, summary = error_trends(errors), error_summary(spark, errors, as_of)
    frames = {}
    for e in E.ALL:
        frames[f"mv_{e.name}_error_trends"] = trends.where(F.col("table_name") == e.name)
        frames[f"mv_{e.name}_error_summary"] = summary.where(F.col("table_name") == e.name)
    return frames
