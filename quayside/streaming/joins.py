"""Equi-join of the order and payment change streams within a bound on their times.

Changes are stored by day, and a batch meets only the stored changes of days within
reach of its own rows. So no change is ever too late for its partner, and neither
Spark's state nor the work of a batch grows with the streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .keyed_store import KeyedStore
from .pipeline import BatchStore, committed_rows
from .windows import day_of

CHANGES = ("side string, seq long, ts timestamp_ntz, order_id string, order_status string, payment_type string, "
           "payment_value double")
PAIRS = "order_seq long, payment_seq long, order_id string, order_status string, payment_type string, payment_value double"
SIDE_FIELDS = {"order": ["order_status"], "payment": ["payment_type", "payment_value"]}


def join_side(changes: DataFrame, side: str) -> DataFrame:
    """The changes of one feed that can be joined, in the columns CHANGES."""
    fields = [F.col(f"after.{name}").alias(name) if name in SIDE_FIELDS[side] else F.lit(None).cast(kind).alias(name)
              for name, kind in (("order_status", "string"), ("payment_type", "string"), ("payment_value", "double"))]
    return changes.where(F.col("after").isNotNull() & F.col("after.order_id").isNotNull()).select(
        F.lit(side).alias("side"), "seq", F.col("change_ts").alias("ts"), F.col("after.order_id").alias("order_id"), *fields)


def pairs_within(orders: DataFrame, payments: DataFrame, bound_hours: int) -> DataFrame:
    """Pairs of one order whose times differ by at most `bound_hours`."""
    bound = F.make_dt_interval(F.lit(0), F.lit(bound_hours))
    o = orders.where("side = 'order'").select("order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"), "order_status")
    p = payments.where("side = 'payment'").select("order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts"),
                                                  "payment_type", "payment_value")
    near = (F.col("order_ts") >= F.col("payment_ts") - bound) & (F.col("order_ts") <= F.col("payment_ts") + bound)
    return o.join(p, "order_id").where(near).select(*StructType.fromDDL(PAIRS).names)


def order_payment_join(orders: DataFrame, payments: DataFrame, bound_hours: int = 24) -> DataFrame:
    """All pairs of an order change and a payment change in two stored feeds."""
    return pairs_within(join_side(orders, "order").dropDuplicates(["seq"]), join_side(payments, "payment").dropDuplicates(["seq"]), bound_hours)


class OrderPaymentPairs:
    """The pairs found so far, and the changes that later ones may still meet."""

    def __init__(self, spark: SparkSession, root: str, bound_hours: int = 24):
        self.spark, self.bound_hours = spark, bound_hours
        self.changes = KeyedStore(spark, f"{root}/changes", CHANGES, day_of("ts"))
        self.pairs = BatchStore(f"{root}/pairs")

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Adds the pairs that a batch of CHANGES brings; copies bring none."""
        reach = dt.timedelta(days=-(-self.bound_hours // 24))
        days = {dt.date.fromisoformat(day) for day in self.changes.buckets_of(changes)}
        near = sorted({str(day + dt.timedelta(days=n)) for day in days for n in range(-reach.days, reach.days + 1)})
        stored = self.changes.read(near, before=batch_id)
        # A copy has the time of its first delivery, so that is among the stored rows.
        fresh = changes.dropDuplicates(["side", "seq"]).join(stored.select("side", "seq"), ["side", "seq"], "left_anti").persist()
        found = pairs_within(fresh, stored.unionByName(fresh), self.bound_hours).unionByName(pairs_within(stored, fresh, self.bound_hours))
        found.write.mode("overwrite").parquet(self.pairs.batch("rows", batch_id))
        self.changes.update(batch_id, fresh, lambda old: old.unionByName(fresh))
        self.pairs.commit(self.spark, batch_id)
        fresh.unpersist()

    def current(self) -> DataFrame:
        return committed_rows(self.spark, self.pairs, "rows", StructType.fromDDL(PAIRS))
