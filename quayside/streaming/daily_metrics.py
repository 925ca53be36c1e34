"""Daily order metrics kept current from the order and payment streams.

An order that changes status, date or validity, or a payment that is replaced, must
leave its old date's figures. So a batch brings signed deltas: what its orders
counted for before is taken back and what they count for now is added to the stored
counts and cents of the dates concerned. Only the orders that a batch names are
looked up, in a store of the latest order and payment events by order, and late
changes need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..functions.money import r2_avg, r2_sum, to_cents
from ..operators import changelog as cl
from ..sources.feeds import stream_feed
from .keyed_store import KeyedStore, follow, hashed

EVENTS = ("order_id string, payment_type string, seq long, kind int, live boolean, order_date date, order_status string, "
          "late boolean, compared boolean, cents long")
COUNTS = ["daily_orders", "delivered_orders", "cancelled_orders", "shipped_orders", "processing_orders",
          "late_delivery_orders", "total_delivered_orders"]
TOTALS = "order_date date, " + ", ".join(f"{name} long" for name in [*COUNTS, "cents"])


def order_events(changes: DataFrame) -> DataFrame:
    """Upserts and removals of clean orders, with what the metrics need; their payment_type is empty."""
    delivered, estimated = F.col("row.order_delivered_customer_date"), F.col("row.order_estimated_delivery_date")
    return cl.change_events(cl.judged(changes, E.ORDERS), E.ORDERS).select(
        "order_id", F.lit("").alias("payment_type"), "seq", "kind", (F.col("row.is_deleted") == F.lit(False)).alias("live"),
        F.to_date("row.order_purchase_timestamp").alias("order_date"), "row.order_status", (delivered > estimated).alias("late"),
        (delivered.isNotNull() & estimated.isNotNull()).alias("compared"), F.lit(None).cast("long").alias("cents"))


def payment_events(changes: DataFrame) -> DataFrame:
    """Upserts and removals of clean payments."""
    return cl.change_events(cl.judged(changes, E.PAYMENTS), E.PAYMENTS).select(
        "order_id", "payment_type", "seq", "kind", (F.col("row.is_deleted") == F.lit(False)).alias("live"),
        to_cents(F.col("row.payment_value")).alias("cents"))


def latest_events(events: DataFrame) -> DataFrame:
    """The last event of every order and of every payment."""
    rest = [name for name in events.columns if name not in ("order_id", "payment_type")]
    return (events.groupBy("order_id", "payment_type").agg(F.max_by(F.struct(*rest), F.struct("seq", "kind")).alias("e"))
            .select("order_id", "payment_type", "e.*"))


def date_totals(events: DataFrame, sign: int) -> DataFrame:
    """`sign` times what orders with latest `events` count for on their dates. An
    order counts once for each of its payments."""
    stands = (F.col("kind") == cl.UPSERT) & F.col("live")
    paid = stands & (F.col("payment_type") != "")
    order = F.max(F.when(stands & (F.col("payment_type") == ""), F.struct("order_date", "order_status", "late", "compared")))
    orders = (events.groupBy("order_id").agg(order.alias("o"), F.count_if(paid).alias("n"), F.sum(F.when(paid, F.col("cents"))).alias("cents"))
              .where("o is not null and n > 0").select("o.*", (sign * F.col("n")).alias("n"), (sign * F.col("cents")).alias("cents")))
    status = F.col("order_status")
    counted = [F.lit(True), status == "delivered", status == "cancelled", status == "shipped", status == "processing",
               F.col("late"), F.col("compared")]
    return orders.select("order_date", *[F.when(when, F.col("n")).otherwise(0).alias(name) for name, when in zip(COUNTS, counted)], "cents")


class DailyMetrics:
    """The stored metrics below `root` and the events they rest on."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.events = KeyedStore(spark, f"{root}/events", EVENTS, hashed("order_id", buckets=buckets))
        self.totals = KeyedStore(spark, f"{root}/totals", TOTALS, F.date_format("order_date", "yyyy-MM"))

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Updates the metrics by one batch of order and payment events."""
        named = events.select("order_id").distinct()
        old, new = self.events.update(batch_id, events, lambda stored: latest_events(stored.unionByName(events)))
        deltas = date_totals(old.join(named, "order_id", "left_semi"), -1).unionByName(
            date_totals(new.join(named, "order_id", "left_semi"), 1))
        sums = [F.sum(name).alias(name) for name in [*COUNTS, "cents"]]
        deltas = deltas.groupBy("order_date").agg(*sums).persist()
        self.totals.update(batch_id, deltas, lambda stored: stored.unionByName(deltas).groupBy("order_date").agg(*sums)
                           .where("daily_orders > 0"))
        deltas.unpersist()

    def start(self, orders: str, payments: str, checkpoint: str, processing_time: str | None = None):
        """Follows the change files that land in two folders, in one stream so that
        every batch sees settled figures."""
        events = order_events(stream_feed(self.spark, orders, E.ORDERS)).unionByName(
            payment_events(stream_feed(self.spark, payments, E.PAYMENTS)), allowMissingColumns=True)
        return follow(events, checkpoint, self.apply, processing_time)

    def current(self) -> DataFrame:
        return self.totals.read().select("order_date", *COUNTS, r2_sum(F.col("cents")).alias("daily_revenue"),
                                         r2_avg(F.col("cents"), F.col("daily_orders")).alias("avg_order_value"))
