"""Aggregates by key and event time that a stream keeps up to date, in which no
row is ever too late.

Distinct rows are folded into stored results by key. A batch reads and rewrites
only the days or keys it has rows for, and reading a result doesn't touch the rows
themselves any more. A watermark would bound the state too, but it would drop rows
that arrive after it without a trace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import floor_to
from ..sources.messages import JSON_TOPIC, json_number, parsed, usable_amounts
from .keyed_store import ID_BLOCK, KeyedStore, hashed, seen_ids, unseen

PANE = "15 minutes"


def day_of(column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd")


class StoredAggregate:
    """Measures by key of all distinct rows so far.

    `results` and `ids` are the stores of the results and of the ids seen;
    `combine` says how two values of each measure become one."""

    def __init__(self, results: KeyedStore, ids: KeyedStore, combine: dict[str, Callable[[str], Column]]):
        self.results, self.ids, self.combine = results, ids, combine
        self.keys = [name for name in results.schema.names if name not in combine]

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(name).alias(name) for name, how in self.combine.items()])

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        """Adds rows of the ids, keys and measures; those seen before change nothing."""
        fresh = self.merged(unseen(self.ids, batch_id, rows)).persist()
        self.results.update(batch_id, fresh, lambda stored: self.merged(stored.unionByName(fresh)))
        fresh.unpersist()


def stream_amounts(messages: DataFrame, carry=()) -> DataFrame:
    """The amounts of a message stream that event-time totals can use."""
    return usable_amounts(parsed(messages.where(F.col("topic") == JSON_TOPIC)), carry)


def window_totals(spark: SparkSession, root: str) -> StoredAggregate:
    """Count and exact sum per message key in panes of 15 minutes, by day."""
    panes = KeyedStore(spark, f"{root}/panes", "msg_key string, pane timestamp_ntz, cnt long, total decimal(38,10)", day_of("pane"))
    return StoredAggregate(panes, seen_ids(spark, f"{root}/ids", "msg_id"), {"cnt": F.sum, "total": F.sum})


def pane_rows(messages: DataFrame) -> DataFrame:
    return stream_amounts(messages).select("msg_id", "msg_key", F.window("event_ts", PANE)["start"].alias("pane"), F.lit(1).cast("long").alias("cnt"),
                                           F.col("value").cast("decimal(28,10)").cast("decimal(38,10)").alias("total"))


def windows_of_panes(panes: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Count and sum per key and window; size and slide are multiples of a pane."""
    window = F.window("pane", size, slide) if slide else F.window("pane", size)
    totals = panes.groupBy("msg_key", window.alias("w")).agg(F.sum("cnt").alias("cnt"), F.sum("total").cast("double").alias("total"))
    return totals.select("msg_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt", "total")


def key_counts(spark: SparkSession, root: str) -> StoredAggregate:
    """Message count and largest amount per message key."""
    counts = KeyedStore(spark, f"{root}/keys", "msg_key string, messages long, max_amount double", hashed("msg_key"))
    return StoredAggregate(counts, seen_ids(spark, f"{root}/ids", "msg_id"), {"messages": F.sum, "max_amount": F.max})


def key_rows(messages: DataFrame) -> DataFrame:
    keyed = parsed(messages.where((F.col("topic") == JSON_TOPIC) & F.col("msg_key").isNotNull()))
    return keyed.select("msg_id", "msg_key", F.lit(1).cast("long").alias("messages"), json_number(F.col("v"), "$.amount").alias("max_amount"))


def hourly_errors(spark: SparkSession, root: str) -> StoredAggregate:
    """Live errors per entity and hour, by day."""
    hours = KeyedStore(spark, f"{root}/hours", "table_name string, hour timestamp_ntz, errors long", day_of("hour"))
    ids = KeyedStore(spark, f"{root}/ids", "table_name string, seq long",
                     F.concat_ws("-", "table_name", F.floor(F.col("seq") / ID_BLOCK).cast("string")))
    return StoredAggregate(hours, ids, {"errors": F.sum})


def error_hours(errors: DataFrame) -> DataFrame:
    return errors.where(F.col("is_deleted") == F.lit(False)).select(
        "table_name", "seq", floor_to("hour", F.col("error_timestamp")).alias("hour"), F.lit(1).cast("long").alias("errors"))


def trailing_errors(hours: DataFrame) -> DataFrame:
    """Errors per entity in the 24 hours before every hour."""
    return (hours.groupBy("table_name", F.window("hour", "24 hours", "1 hour").alias("w")).agg(F.sum("errors").alias("errors_24h"))
            .select("table_name", F.col("w.end").alias("alert_hour"), "errors_24h"))
