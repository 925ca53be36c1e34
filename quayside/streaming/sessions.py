"""Sessions and running totals that a stream keeps up to date, however late a row is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered_scan import joined_spans, running_sums
from ..session import run_folder
from .keyed_store import KeyedStore, hashed, seen_ids, unseen
from .windows import day_of, stream_amounts

SPANS = "msg_key string, session_start timestamp_ntz, session_end timestamp_ntz, cnt long, total decimal(38,10)"


def minutes(count: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), count.cast("int"), F.lit(0))


def joined_sessions(spans: DataFrame, scratch: str | None = None) -> DataFrame:
    """Sessions from spans that may overlap or touch. Sessions are spans too, so
    new spans can be joined to stored ones."""
    run = joined_spans(spans, ["msg_key"], "session_start", "session_end", "run", scratch)
    return (run.groupBy("msg_key", F.col("run").alias("session_start"))
            .agg(F.max("session_end").alias("session_end"), F.sum("cnt").alias("cnt"), F.sum("total").alias("total")))


class StoredSessions:
    """Sessions per message key. A late row can start one, extend one or join two;
    a batch reads only the buckets of its own keys."""

    def __init__(self, spark: SparkSession, root: str):
        self.sessions = KeyedStore(spark, f"{root}/sessions", SPANS, hashed("msg_key"))
        self.ids = seen_ids(spark, f"{root}/ids", "msg_id")
        self.scratch = run_folder(spark, "stored_sessions")

    def apply(self, batch_id: int, spans: DataFrame) -> None:
        """Adds rows of msg_id and SPANS; those seen before change nothing."""
        fresh = unseen(self.ids, batch_id, spans).drop("msg_id").persist()
        self.sessions.update(batch_id, fresh, lambda stored: joined_sessions(stored.unionByName(fresh), self.scratch))
        fresh.unpersist()


def session_spans(messages: DataFrame, gap_minutes: int | None = None) -> DataFrame:
    """The span for which each message keeps its key active: `gap_minutes`, or as
    many minutes as the message's quantity, if that is positive."""
    amounts = stream_amounts(messages)
    if gap_minutes is None:
        amounts = amounts.where("qty > 0")
    gap = F.col("qty") if gap_minutes is None else F.lit(gap_minutes)
    return amounts.select("msg_id", "msg_key", F.col("event_ts").alias("session_start"), (F.col("event_ts") + minutes(gap)).alias("session_end"),
                          F.lit(1).cast("long").alias("cnt"), F.col("value").cast("decimal(28,10)").cast("decimal(38,10)").alias("total"))


class StoredRunningTotals:
    """The running total of every message within its key's day. A late message
    rewrites the totals of its own day only; readers add the days before."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = KeyedStore(spark, f"{root}/rows", "msg_id long, msg_key string, event_ts timestamp_ntz, value double, upto decimal(28,10)",
                               day_of("event_ts"))
        self.scratch = run_folder(spark, "stored_running_totals")

    def apply(self, batch_id: int, amounts: DataFrame) -> None:
        """Adds rows of msg_id, msg_key, event_ts and value. A copy has the time of
        its first delivery, so it meets that in the store."""
        new = amounts.select("msg_id", "msg_key", "event_ts", "value")
        self.rows.update(batch_id, new, lambda stored: running_sums(
            stored.drop("upto").unionByName(new).dropDuplicates(["msg_id"]).withColumn("day", F.to_date("event_ts")),
            ["day", "msg_key"], ["event_ts", "msg_id"], {"upto": F.col("value")}, self.scratch))

    def current(self) -> DataFrame:
        """msg_id, msg_key and running_total of every message."""
        rows = self.rows.read().withColumn("day", F.to_date("event_ts"))
        days = rows.groupBy("msg_key", "day").agg(F.max_by("upto", F.struct("event_ts", "msg_id")).alias("total"))
        earlier = Window.partitionBy("msg_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        offsets = days.select("msg_key", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("decimal(28,10)").alias("before"))
        return rows.join(offsets, ["msg_key", "day"]).select(
            "msg_id", "msg_key", (F.col("upto") + F.col("before")).cast("double").alias("running_total"))
