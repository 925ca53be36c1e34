"""Dashboard queries: real-time, periodic and data-quality cards.

Every card reads a view, never the base tables (except the critical-table
count, which reads the error tables). Cards are parameterised by `as_of`:
"recent" means a date on or after as_of's date minus 7 days, with no upper
bound, so eight past dates and any future date count. Averages of already
rounded view values are unweighted, exactly as the cards define them.

Views are small (one row per date, category or segment), so cards are cheap;
the one-row totals they combine are broadcast because their size is fixed.
A card reads its view from the `views` provider it is given, normally the
stored views of the last refresh (`refresh.StoredViews`); without one it
computes the view from the change feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import r2_avg, r2_sum, r_ratio, to_cents
from .views import (DEFAULT_AS_OF, as_of_ts, live_errors, mv_business_patterns,
                    mv_category_revenue_analysis, mv_customer_lifetime_analysis,
                    mv_error_summary, mv_error_trends, mv_realtime_daily_metrics,
                    mv_realtime_product_performance)

RECENT_DAYS = 7
CRITICAL_ABOVE = 20
TOP_CATEGORIES = 5
TOP_MESSAGES = 20

VIEW_FUNCTIONS = {
    "mv_realtime_daily_metrics": mv_realtime_daily_metrics,
    "mv_realtime_product_performance": mv_realtime_product_performance,
    "mv_customer_lifetime_analysis": mv_customer_lifetime_analysis,
    "mv_business_patterns": mv_business_patterns,
    "mv_category_revenue_analysis": mv_category_revenue_analysis,
    "mv_error_trends": mv_error_trends,
}


class ComputedViews:
    """Views computed from the change feeds in `base` when a card asks."""

    def __init__(self, spark: SparkSession, base: str, as_of=DEFAULT_AS_OF):
        self.spark, self.base, self.as_of = spark, base, as_of

    def view(self, name: str) -> DataFrame:
        if name == "mv_error_summary":
            return mv_error_summary(self.spark, self.base, self.as_of)
        return VIEW_FUNCTIONS[name](self.spark, self.base)


def views_of(spark: SparkSession, base: str, as_of, views):
    """The given view provider (for example the stored views of the last
    refresh, `refresh.StoredViews`), or views computed from the feeds."""
    return views if views is not None else ComputedViews(spark, base, as_of)


def recent(df: DataFrame, date_col: str, as_of, days: int = RECENT_DAYS) -> DataFrame:
    today = F.to_date(as_of_ts(as_of))
    return df.where(F.col(date_col) >= F.date_sub(today, days))


def dash_daily_orders(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                      views=None) -> DataFrame:
    """Orders per purchase date over the last seven days, newest first."""
    view = views_of(spark, base, as_of, views).view("mv_realtime_daily_metrics")
    daily = recent(view, "order_date", as_of)
    return daily.select("order_date", "daily_orders").orderBy(F.desc("order_date"))


def dash_daily_revenue(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       views=None) -> DataFrame:
    """Revenue per purchase date over the last seven days, newest first."""
    view = views_of(spark, base, as_of, views).view("mv_realtime_daily_metrics")
    daily = recent(view, "order_date", as_of)
    return (daily.select(F.col("order_date").alias("revenue_date"), "daily_revenue")
            .orderBy(F.desc("revenue_date")))


def dash_top_categories(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                        views=None) -> DataFrame:
    """The five categories with the most item rows over the last seven days."""
    view = views_of(spark, base, as_of, views).view("mv_realtime_product_performance")
    perf = recent(view, "order_date", as_of)
    agg = (perf.groupBy("product_category_name", "category_group")
           .agg(F.sum("order_count").alias("total_orders"),
                F.sum(to_cents(F.col("total_value"))).alias("_cents"))
           .select("product_category_name", "category_group", "total_orders",
                   r2_sum(F.col("_cents")).alias("total_value")))
    return (agg.orderBy(F.desc("total_orders"), F.asc_nulls_last("product_category_name"),
                        F.asc_nulls_last("category_group"), F.asc_nulls_last("total_value"))
            .limit(TOP_CATEGORIES))


def _rate_card(spark, base, as_of, views, label, num_col, den_col, num_name, den_name,
               rate_name):
    view = views_of(spark, base, as_of, views).view("mv_realtime_daily_metrics")
    daily = recent(view, "order_date", as_of)
    agg = daily.agg(F.sum(num_col).alias(num_name), F.sum(den_col).alias(den_name))
    return agg.select(
        F.lit(label).alias("metric"), num_name, den_name,
        F.coalesce(r_ratio(F.col(num_name), F.col(den_name), 100, 2),
                   F.lit(0.0)).alias(rate_name))


def dash_late_delivery_rate(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                            views=None) -> DataFrame:
    """Share of delivered orders that arrived after the estimate."""
    return _rate_card(spark, base, as_of, views, "Late Delivery Rate", "late_delivery_orders",
                      "total_delivered_orders", "late_orders", "total_delivered_orders",
                      "late_delivery_rate_percent")


def dash_cancellation_rate(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                           views=None) -> DataFrame:
    """Share of orders cancelled over the last seven days."""
    return _rate_card(spark, base, as_of, views, "Cancellation Rate", "cancelled_orders",
                      "daily_orders", "cancelled_orders", "total_orders",
                      "cancellation_rate_percent")


# The four statuses the card shows; pending is left out but still counts in
# the denominator.
STATUS_COLUMNS = [("delivered", "delivered_orders"), ("cancelled", "cancelled_orders"),
                  ("shipped", "shipped_orders"), ("processing", "processing_orders")]


def dash_status_distribution(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                             views=None) -> DataFrame:
    """Counts and shares of four order statuses over the last seven days."""
    view = views_of(spark, base, as_of, views).view("mv_realtime_daily_metrics")
    daily = recent(view, "order_date", as_of)
    totals = daily.agg(*[F.sum(c).alias(s) for s, c in STATUS_COLUMNS],
                       F.sum("daily_orders").alias("_all"))
    stack = ", ".join(f"'{s}', `{s}`" for s, _ in STATUS_COLUMNS)
    rows = totals.selectExpr(f"stack({len(STATUS_COLUMNS)}, {stack}) as (order_status, order_count)",
                             "_all")
    return (rows.select("order_status", F.col("order_count").cast("long").alias("order_count"),
                        r_ratio(F.col("order_count"), F.col("_all"), 100, 1).alias("percentage"))
            .orderBy(F.desc_nulls_last("order_count"), "order_status"))


def dash_customer_segments(spark: SparkSession, base: str, views=None) -> DataFrame:
    """Customers, value statistics and revenue per lifetime value segment."""
    clv = views_of(spark, base, DEFAULT_AS_OF, views).view("mv_customer_lifetime_analysis")
    cents = to_cents(F.col("total_spent"))
    agg = (clv.groupBy("customer_segment")
           .agg(F.count(F.lit(1)).alias("customers"), F.sum(cents).alias("_sum"),
                F.sum("total_orders").alias("_orders"), F.min(cents).alias("_min"),
                F.max(cents).alias("_max")))
    return (agg.select("customer_segment", "customers",
                       r2_avg(F.col("_sum"), F.col("customers")).alias("avg_clv"),
                       r_ratio(F.col("_orders"), F.col("customers"), 1, 2).alias("avg_orders"),
                       r2_sum(F.col("_sum")).alias("segment_total_revenue"),
                       r2_sum(F.col("_min")).alias("min_clv"),
                       r2_sum(F.col("_max")).alias("max_clv"))
            .orderBy(F.desc("avg_clv"), "customer_segment"))


def dash_category_revenue(spark: SparkSession, base: str, views=None) -> DataFrame:
    """Revenue, products, items and customers per category group."""
    cat = views_of(spark, base, DEFAULT_AS_OF, views).view("mv_category_revenue_analysis")
    agg = (cat.groupBy("category_group")
           .agg(F.sum("total_products").alias("total_products"),
                F.sum("total_orders").alias("total_orders"),
                F.sum(to_cents(F.col("total_revenue"))).alias("_rev"),
                F.sum(to_cents(F.col("avg_item_price"))).alias("_price"),
                F.count(F.col("avg_item_price")).alias("_n"),
                F.sum("unique_customers").alias("unique_customers")))
    return (agg.select("category_group", "total_products", "total_orders",
                       r2_sum(F.col("_rev")).alias("total_revenue"),
                       r2_avg(F.col("_price"), F.col("_n")).alias("avg_item_price"),
                       "unique_customers",
                       r2_avg(F.col("_rev"), F.col("unique_customers"))
                       .alias("revenue_per_customer"))
            .orderBy(F.desc("total_revenue"), "category_group"))


def dash_weekday_pattern(spark: SparkSession, base: str, views=None) -> DataFrame:
    """Orders, average order value and revenue per weekday of purchase."""
    bp = views_of(spark, base, DEFAULT_AS_OF, views).view("mv_business_patterns")
    agg = (bp.groupBy("day_of_week", "day_name")
           .agg(F.sum("order_count").alias("total_orders"),
                F.sum(to_cents(F.col("avg_order_value"))).alias("_avg"),
                F.count(F.col("avg_order_value")).alias("_n"),
                F.sum(to_cents(F.col("payment_total"))).alias("_rev")))
    return (agg.select("day_of_week", "day_name", "total_orders",
                       r2_avg(F.col("_avg"), F.col("_n")).alias("avg_order_value"),
                       r2_sum(F.col("_rev")).alias("total_revenue"))
            .orderBy("day_of_week"))


def dash_payment_share(spark: SparkSession, base: str, views=None) -> DataFrame:
    """Transactions, value, average and share of total value per payment type."""
    bp = (views_of(spark, base, DEFAULT_AS_OF, views).view("mv_business_patterns")
          .withColumn("_c", to_cents(F.col("payment_total"))))
    agg = (bp.groupBy("payment_type")
           .agg(F.sum("payment_count").alias("transaction_count"),
                F.sum("_c").alias("_rev"),
                F.sum(to_cents(F.col("avg_order_value"))).alias("_avg"),
                F.count(F.col("avg_order_value")).alias("_n")))
    grand = F.broadcast(bp.agg(F.sum("_c").alias("_grand")))
    return (agg.crossJoin(grand)
            .select("payment_type", "transaction_count",
                    r2_sum(F.col("_rev")).alias("total_value"),
                    r2_avg(F.col("_avg"), F.col("_n")).alias("avg_transaction_value"),
                    r_ratio(F.col("_rev"), F.col("_grand"), 100, 2).alias("percentage_share"))
            .orderBy(F.desc("total_value"), "payment_type"))


def dq_daily_errors(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    views=None) -> DataFrame:
    """Errors per day over all entities for the last seven days, newest first."""
    view = views_of(spark, base, as_of, views).view("mv_error_trends")
    trends = recent(view, "error_date", as_of)
    return (trends.groupBy("error_date").agg(F.sum("error_count").alias("total_errors"))
            .orderBy(F.desc("error_date")))


def dq_errors_by_table(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       views=None) -> DataFrame:
    """Entities with errors in the last 24 hours, most errors first."""
    summary = views_of(spark, base, as_of, views).view("mv_error_summary")
    return (summary.where(F.col("errors_24h") > 0)
            .select("table_name", F.col("errors_24h").alias("error_count"))
            .orderBy(F.desc("error_count"), "table_name"))


def dq_recent_messages(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       views=None) -> DataFrame:
    """The twenty most recent and frequent error messages since yesterday."""
    view = views_of(spark, base, as_of, views).view("mv_error_trends")
    trends = recent(view, "error_date", as_of, days=1)
    return (trends.select("error_type", "error_message", "table_name", "error_date",
                          F.col("error_count").alias("frequency"))
            .orderBy(F.desc("error_date"), F.desc("frequency"),
                     F.asc_nulls_last("error_type"), F.asc_nulls_last("error_message"),
                     F.asc_nulls_last("table_name"))
            .limit(TOP_MESSAGES))


def dq_success_rate(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    views=None) -> DataFrame:
    """Share of today's clean order rows against all errors of the last 24 hours."""
    today = F.to_date(as_of_ts(as_of))
    daily = views_of(spark, base, as_of, views).view("mv_realtime_daily_metrics")
    clean = daily.where(F.col("order_date") == today).agg(
        F.max("daily_orders").alias("clean_records"))
    errors = views_of(spark, base, as_of, views).view("mv_error_summary").agg(
        F.sum("errors_24h").alias("error_records"))
    both = clean.crossJoin(F.broadcast(errors))
    return both.select(
        F.when(F.col("clean_records").isNotNull(),
               r_ratio(F.col("clean_records"),
                       F.col("clean_records") + F.col("error_records"), 100, 2))
        .alias("success_rate_percentage"),
        "clean_records", "error_records")


def dq_critical_tables(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       views=None, src=None) -> DataFrame:
    """Number of entities with more than twenty live errors in 24 hours."""
    since = as_of_ts(as_of) - F.expr("INTERVAL 24 HOURS")
    per_table = (live_errors(spark, base, src).where(F.col("error_timestamp") >= since)
                 .groupBy("table_name").count())
    return per_table.agg(F.count_if(F.col("count") > CRITICAL_ABOVE)
                         .alias("critical_tables_count"))
