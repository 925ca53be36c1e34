"""How sellers and order handling perform."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import entities as E
from ..sources.feeds import read_feed, read_sellers
from .ods import live_clean

# The clean item table leaves out the seller, which is reported on here.
SELLER_ITEMS = replace(E.ORDER_ITEMS, captured=E.ORDER_ITEMS.captured + ("seller_id",))


def seller_performance(spark: SparkSession, base: str) -> DataFrame:
    """Live clean items, their value and late orders per seller of an item,
    with the seller's place if the seller list has it. Items are reduced to
    one row per seller and order before they meet other tables."""
    items = (live_clean(spark, base, SELLER_ITEMS).groupBy("seller_id", "order_id")
             .agg(F.count(F.lit(1)).alias("items"), F.sum("total_item_value").alias("revenue")))
    late = (live_clean(spark, base, E.ORDERS)
            .where(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
            .select("order_id", F.lit(1).alias("late")))
    sellers = (items.join(late, "order_id", "left").groupBy("seller_id")
               .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.count("late").alias("late_deliveries")))
    listed = read_sellers(spark, base).select("seller_id", "seller_city", "seller_state", F.lit(True).alias("is_listed"))
    return (sellers.join(listed, "seller_id", "left")
            .select("seller_id", F.coalesce("is_listed", F.lit(False)).alias("is_listed"), "seller_city", "seller_state",
                    "items", "revenue", "late_deliveries"))


def order_status_durations(spark: SparkSession, base: str) -> DataFrame:
    """Steps from one order status to the next, with the median and the 95th
    percentile of the hours spent before the change. Snapshot rows start no
    step, as their true start is unknown."""
    changes = (read_feed(spark, base, E.ORDERS).where(F.col("after.order_id").isNotNull() & (F.col("op") != "d"))
               .select("seq", "op", "change_ts", "after.order_id", "after.order_status").dropDuplicates(["seq"]))
    of_order = Window.partitionBy("order_id").orderBy("seq")
    steps = (changes.withColumn("first", F.row_number().over(of_order) == 1)
             .withColumn("before", F.lag("order_status").over(of_order))
             .where(F.col("first") | ~F.col("before").eqNullSafe(F.col("order_status")))
             .withColumns({"next_status": F.lead("order_status").over(of_order), "next_ts": F.lead("change_ts").over(of_order)})
             .where(F.col("next_ts").isNotNull() & (F.col("op") != "r")))
    hours = F.timestamp_diff("MICROSECOND", F.col("change_ts"), F.col("next_ts")) / 3_600_000_000
    counted = (steps.groupBy(F.to_json(F.struct("order_status", "next_status")).alias("pair"), "order_status", "next_status",
                             hours.alias("hours")).agg(F.count(F.lit(1)).alias("n")).withColumn("hour", F.floor("hours")))
    # Ranks come from running counts, first over whole hours and then within each hour.
    pair = Window.partitionBy("pair")
    upto = F.sum("n").over(pair.orderBy("hour"))
    by_hour = counted.groupBy("pair", "hour").agg(F.sum("n").alias("n")).select(
        "pair", "hour", (upto - F.col("n")).alias("earlier"), F.sum("n").over(pair).alias("steps"))
    within = Window.partitionBy("pair", "hour").orderBy("hours")
    ranked = counted.join(by_hour, ["pair", "hour"]).withColumn("upto", F.col("earlier") + F.sum("n").over(within))

    def at(rank):
        return F.min(F.when(F.col("upto") >= rank, F.col("hours")))

    return (ranked.groupBy("order_status", "next_status", "steps")
            .agg(at(F.floor((F.col("steps") + 1) / 2)).alias("low"), at(F.floor(F.col("steps") / 2) + 1).alias("high"),
                 at(F.ceil(F.col("steps") * 95 / 100)).alias("p95_hours"))
            .select("order_status", "next_status", "steps", ((F.col("low") + F.col("high")) / 2).alias("median_hours"), "p95_hours"))
