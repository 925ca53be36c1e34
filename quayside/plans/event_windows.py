"""Event-time operators over order messages: fixed, sliding, session and
count windows, running totals, keyed state with expiry, timers, the
watermark of a disordered stream and a vectorized window aggregate.

Input rows are the usable amount messages (`amount_messages`): one per
msg_id, a well-formed JSON object with a numeric amount, a key and an event
time. A key's rows are ordered by (event_ts, msg_id). These batch forms give
the final results; `quayside.streaming.windows` runs the same aggregations as
streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.udfs import partial_sums
from ..operators.ordered_scan import joined_spans, preceding_values, running_max, running_sums, sums_since_gap
from ..sources.messages import amount_messages

ORDER = ["event_ts", "msg_id"]


def exact_sum(col: str) -> F.Column:
    """Sum of amounts in decimal, independent of the order of addition."""
    return F.sum(F.col(col).cast("decimal(38,10)")).cast("double")


def windowed_totals(m: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    return (m.groupBy("msg_key", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"), exact_sum("value").alias("total"))
            .select("msg_key", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "cnt", "total"))


def tumbling_window(spark: SparkSession, base: str, size: str = "1 hour") -> DataFrame:
    """Count and sum of amounts per key in fixed, half-open hourly windows."""
    return windowed_totals(amount_messages(spark, base), size)


def sliding_window(spark: SparkSession, base: str, size: str = "1 hour",
                   slide: str = "15 minutes") -> DataFrame:
    """Count and sum of amounts per key in one-hour windows every 15 minutes."""
    return windowed_totals(amount_messages(spark, base), size, slide)


def sessions(m: DataFrame, span_end: F.Column, with_total: bool) -> DataFrame:
    """Merge each key's spans [event_ts, span_end) that overlap or touch."""
    joined = joined_spans(m.withColumn("_end", span_end), ["msg_key"], "event_ts", "_end", "session_start")
    aggs = [F.max("_end").alias("session_end"), F.count(F.lit(1)).alias("cnt")]
    if with_total:
        aggs.append(exact_sum("value").alias("total"))
    return joined.groupBy("msg_key", "session_start").agg(*aggs)


def session_window(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Count and sum per key over runs of activity split by more than `gap`
    of silence; rows exactly one gap apart share a session."""
    m = amount_messages(spark, base)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))
    return sessions(m, F.col("event_ts") + gap, with_total=True)


def dynamic_session_window(spark: SparkSession, base: str) -> DataFrame:
    """Sessions in which each message keeps the key active for `qty` minutes."""
    m = amount_messages(spark, base).where(F.col("qty") > 0)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.col("qty").cast("int"), F.lit(0))
    return sessions(m, F.col("event_ts") + gap, with_total=False)


def keyed_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running total of amounts per key, one row per message."""
    out = running_sums(amount_messages(spark, base), ["msg_key"], ORDER, {"running": F.col("value")})
    return out.select("msg_id", "msg_key", F.col("running").cast("double").alias("running_total"))


def count_window(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Sum of each successive group of `n` messages of a key; an incomplete
    last group is not emitted."""
    numbered = running_sums(amount_messages(spark, base), ["msg_key"], ORDER, {"rn": F.lit(1)})
    grouped = numbered.withColumn("group_no", ((F.col("rn").cast("long") - 1) / n).cast("long") + 1)
    agg = (grouped.groupBy("msg_key", "group_no")
           .agg(F.count(F.lit(1)).alias("_n"), exact_sum("value").alias("total"),
                F.max_by("msg_id", "rn").alias("last_msg_id")))
    return agg.where(F.col("_n") == n).select("msg_key", "group_no", "total", "last_msg_id")


def over_rows_max(spark: SparkSession, base: str) -> DataFrame:
    """Largest amount over each message and the two before it of the same key."""
    out = preceding_values(amount_messages(spark, base), ["msg_key"], ORDER, "value", 2, "_two")
    return out.select("msg_id", "msg_key", "event_ts", F.col("value").alias("amount"),
                      F.greatest("value", F.array_max("_two")).alias("max_last3"))


def ttl_runs(m: DataFrame, ttl_seconds: int) -> DataFrame:
    """Adds `running_total`: the sum since the start of the row's run, where a
    run restarts at a key's first row or after more than `ttl_seconds` of
    event-time silence on the key."""
    out = sums_since_gap(m, ["msg_key"], ORDER, "value", ttl_seconds, "_total")
    return out.withColumn("running_total", F.col("_total").cast("double")).drop("_total")


def keyed_state_ttl(spark: SparkSession, base: str, ttl_seconds: int = 3600) -> DataFrame:
    """Running total per key that restarts after an hour without activity."""
    m = amount_messages(spark, base)
    return ttl_runs(m, ttl_seconds).select("msg_id", "msg_key", "running_total")


def event_time_timer(spark: SparkSession, base: str, delay_seconds: int = 60,
                     ttl_seconds: int = 3600) -> DataFrame:
    """Each message sets a timer `delay` later; a timer emits the key's total
    (in the run of its latest message at or before the timer) as it then
    stands. Timers of equal time fire once."""
    m = ttl_runs(amount_messages(spark, base), ttl_seconds)
    fire = F.col("event_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                  F.lit(delay_seconds))
    timers = m.select("msg_key", fire.alias("ts")).distinct() \
        .select("msg_key", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("msg_id"),
                F.lit(None).cast("double").alias("running_total"))
    rows = m.select("msg_key", F.col("event_ts").alias("ts"), F.lit(0).alias("_kind"),
                    "msg_id", "running_total")
    # As-of lookup: rows sort before timers of the same time, so a timer sees
    # every row with event_ts <= fire_ts; the latest such row carries the total.
    latest = F.when(F.col("_kind") == 0, F.struct("ts", "msg_id", "running_total"))
    both = running_max(rows.unionByName(timers), ["msg_key"], ["ts", "_kind", "msg_id"], latest, "_row", inclusive=True)
    return both.where(F.col("_kind") == 1).select(
        "msg_key", F.col("ts").alias("fire_ts"), F.col("_row.running_total").alias("total"))


def watermark_late_data(spark: SparkSession, base: str, delay_seconds: int = 3) -> DataFrame:
    """Watermark in publish order (largest event time seen so far minus the
    delay) and whether each message is later than it."""
    m = amount_messages(spark, base)
    scanned = running_max(m, [], ["published_at", "msg_id"], F.col("event_ts"), "_max_before")
    wm = F.col("_max_before") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                   F.lit(delay_seconds))
    return scanned.select("msg_id", "event_ts", wm.alias("watermark"),
                          F.coalesce(F.col("event_ts") < wm, F.lit(False)).alias("is_late"))


def vectorized_window_mean(spark: SparkSession, base: str, size: str = "1 hour") -> DataFrame:
    """Mean amount per key and hourly window by a vectorized user aggregate.

    Each Arrow batch gives sums and counts, which are then added up, so no
    worker sees a whole group."""
    m = amount_messages(spark, base).withColumn("w", F.window("event_ts", size))
    parts = partial_sums(m.select("msg_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                  F.col("value").cast("decimal(28,10)").alias("value")), ["msg_key", "window_start", "window_end"], "value")
    return (parts.groupBy("msg_key", "window_start", "window_end")
            .agg((F.sum("total").cast("double") / F.sum("n")).alias("mean_amount")))
