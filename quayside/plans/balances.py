"""What each order costs against what was paid for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..functions.money import r2_sum, to_cents
from ..operators import changelog as cl
from ..sources.feeds import read_feed, source_state
from .ods import live, live_clean


def valid_source_rows(spark: SparkSession, base: str, entity: E.Entity) -> DataFrame:
    """Live rows of the source table that pass the entity's rules. The clean table
    keeps one row per pipeline key, so it lacks some of them."""
    rows = live(source_state(read_feed(spark, base, entity), entity))
    return rows.select(F.struct("*").alias("after")).where(cl.verdict(entity, "after") == "clean").select("after.*")


def cents_per_order(rows: DataFrame, cents: Column, name: str) -> DataFrame:
    return rows.groupBy("order_id").agg(F.sum(cents).alias(name))


def order_balance(spark: SparkSession, base: str) -> DataFrame:
    """Items total, payments total and balance of every live order, and how much of
    what was paid the clean payments, and so the views, leave out.

    An order without items or payments has a total of 0. A balance above 0 is owed,
    one below 0 was paid too much."""
    items = cents_per_order(valid_source_rows(spark, base, E.ORDER_ITEMS),
                            to_cents(F.col("price")) + to_cents(F.col("freight_value")), "items")
    paid = cents_per_order(valid_source_rows(spark, base, E.PAYMENTS), to_cents(F.col("payment_value")), "paid")
    reported = cents_per_order(live_clean(spark, base, E.PAYMENTS), to_cents(F.col("payment_value")), "reported")
    orders = live_clean(spark, base, E.ORDERS).select("order_id")
    for totals in (items, paid, reported):
        orders = orders.join(totals, "order_id", "left")
    return orders.fillna(0, ["items", "paid", "reported"]).select(
        "order_id", r2_sum(F.col("items")).alias("items_total"), r2_sum(F.col("paid")).alias("paid_total"),
        r2_sum(F.col("items") - F.col("paid")).alias("balance"),
        r2_sum(F.col("paid") - F.col("reported")).alias("unreported_paid"))
