"""Stored tables read as streams, in bounded runs.

Each run cuts a table into ranges of arrival time and lands them one after the
other in the folder that a streaming job reads. The job takes in each range as
one batch, of as many files as Spark writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from .. import entities as E
from ..session import run_folder
from ..sources.feeds import read_feed, stream_feed
from ..sources.messages import read_messages
from . import pipeline as sp
from . import windows
from .daily_metrics import DailyMetrics
from .files import RollingLines, read_lines
from .joins import OrderPaymentPairs, join_side
from .keyed_store import follow
from .sessions import StoredRunningTotals, StoredSessions, session_spans

CHUNKS = 4


def arrival_chunks(df: DataFrame, time_col: str, chunks: int = CHUNKS) -> list[DataFrame]:
    """Split rows into `chunks` consecutive arrival-time ranges. Rows without a
    time are in the last one."""
    bounds = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:  # no row has a time
        return [df.where(F.lit(False))] * (chunks - 1) + [df]
    step = (hi - lo) / chunks
    cuts = [lo + step * i for i in range(1, chunks)]
    parts = []
    for i in range(chunks):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (F.col(time_col) >= F.lit(cuts[i - 1]).cast("timestamp_ntz"))
        if i < chunks - 1:
            cond = cond & (F.col(time_col) < F.lit(cuts[i]).cast("timestamp_ntz"))
        else:
            cond = cond | F.col(time_col).isNull()
        parts.append(df.where(cond))
    return parts


def deliver(chunk: DataFrame, source: str) -> None:
    """Land one chunk as new files in the source folder."""
    chunk.write.mode("append").parquet(source)


def crash_once(batch_id: int, stage: str):
    """A hook that fails the job once, right after `stage` of `batch_id`."""
    state = {"fired": False}

    def hook(bid, st):
        if bid == batch_id and st == stage and not state["fired"]:
            state["fired"] = True
            raise RuntimeError(f"simulated failure after {stage} of batch {bid}")
    return hook


def _run_all(spark, entities, root, hooks=None, on_commit=None):
    queries = [sp.start_entity_stream(
        spark, e, f"{root}/{e.name}/source", f"{root}/store", f"{root}/{e.name}/checkpoint",
        hook=(hooks or {}).get(e.name), on_commit=(on_commit or {}).get(e.name))
        for e in entities]
    failed = []
    for q in queries:
        try:
            q.awaitTermination()
        except StreamingQueryException:
            failed.append(q)
    return failed


def stream_restart_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the six feed jobs over chunked arrivals with a failure between the
    clean and the error write, restarts from the checkpoints and a chunk
    delivered twice; report the stored row counts."""
    root = run_folder(spark, "stream_restart_recovery")
    chunks = {e.name: arrival_chunks(read_feed(spark, sf_dir, e), "arrived_at") for e in E.ALL}

    def land(*numbers):
        for e in E.ALL:
            for number in numbers:
                deliver(chunks[e.name][number], f"{root}/{e.name}/source")

    land(0)
    _run_all(spark, E.ALL, root)
    land(1)
    _run_all(spark, E.ALL, root, {e.name: crash_once(1, "events") for e in E.ALL})  # fails inside batch 1
    _run_all(spark, E.ALL, root)                 # restart: replays batch 1
    for e in E.ALL:
        sp.compact(spark, f"{root}/store", e)    # later reads start from the snapshot
    land(2, 2, 3)                                # one chunk is delivered twice
    _run_all(spark, E.ALL, root)                 # restart: the remaining chunks
    parts = []
    for e in E.ALL:
        store = f"{root}/store"
        parts.append(
            sp.stored_clean(spark, store, e).agg(F.count(F.lit(1)).alias("clean_rows"))
            .crossJoin(sp.stored_errors(spark, store, e).agg(F.count(F.lit(1)).alias("error_rows")))
            .crossJoin(sp.stored_unrouted(spark, store, e)
                       .agg(F.count(F.lit(1)).alias("unrouted_rows")))
            .select(F.lit(e.name).alias("table_name"), "clean_rows", "error_rows",
                    "unrouted_rows"))
    return reduce(DataFrame.unionByName, parts)


def incremental_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the daily metrics current from the order and payment streams,
    chunk by chunk in arrival order; return the final stored metrics."""
    root = run_folder(spark, "incremental_daily_metrics")
    metrics = DailyMetrics(spark, f"{root}/metrics")
    chunks = {e.name: arrival_chunks(read_feed(spark, sf_dir, e), "arrived_at") for e in (E.ORDERS, E.PAYMENTS)}
    for i in range(CHUNKS):
        for name, parts in chunks.items():
            deliver(parts[i], f"{root}/{name}")
        metrics.start(f"{root}/orders", f"{root}/payments", f"{root}/checkpoint").awaitTermination()
    return metrics.current()


def stream_equi_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the order and payment change streams within a one-day bound, range
    by range in arrival order; return all pairs."""
    root = run_folder(spark, "stream_equi_join")
    pairs = OrderPaymentPairs(spark, f"{root}/store")
    feeds = {"order": E.ORDERS, "payment": E.PAYMENTS}
    chunks = {side: arrival_chunks(read_feed(spark, sf_dir, e), "arrived_at") for side, e in feeds.items()}
    for i in range(CHUNKS):
        for side, parts in chunks.items():
            deliver(parts[i], f"{root}/{side}")
        changes = [join_side(stream_feed(spark, f"{root}/{side}", e), side) for side, e in feeds.items()]
        follow(changes[0].unionByName(changes[1]), f"{root}/checkpoint", pairs.apply).awaitTermination()
    return pairs.current()


def text_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write review comments as UTF-8 text files (each message followed by a
    line feed, chunk by chunk in arrival order), then read them back as lines."""
    root = run_folder(spark, "text_file_scan")
    messages = (read_feed(spark, sf_dir, E.REVIEWS)
                .select("seq", "arrived_at", F.col("after.review_comment_message").alias("value"))
                .where(F.col("value").isNotNull()).dropDuplicates(["seq"]))
    for c in arrival_chunks(messages, "arrived_at"):
        c.select("value").write.mode("append").text(f"{root}/text")
    return read_lines(spark, f"{root}/text")


def _run_over_messages(spark: SparkSession, sf_dir: str, root: str, rows, apply) -> None:
    """Land the messages in publish order and, after each range, hand the new
    `rows(stream)` to `apply`, from the checkpoint of the run before."""
    messages = read_messages(spark, sf_dir)
    for chunk in arrival_chunks(messages, "published_at"):
        deliver(chunk, f"{root}/source")
        stream = spark.readStream.schema(messages.schema).parquet(f"{root}/source")
        follow(rows(stream), f"{root}/checkpoint", apply).awaitTermination()


def rolling_file_sink(spark: SparkSession, sf_dir: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Stream the messages into rolling text part files, stopping and
    restarting in between; read the committed lines."""
    root = run_folder(spark, "rolling_file_sink")
    sink = RollingLines(spark, f"{root}/store", max_records_per_file)
    _run_over_messages(spark, sf_dir, root, lambda stream: stream, sink.apply)
    return sink.lines()


def _window_panes(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    root = run_folder(spark, name)
    totals = windows.window_totals(spark, f"{root}/store")
    _run_over_messages(spark, sf_dir, root, windows.pane_rows, totals.apply)
    return totals.results.read()


def tumbling_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly counts and sums per key, the topic read as a stream in publish order."""
    return windows.windows_of_panes(_window_panes(spark, sf_dir, "tumbling_window"), "1 hour")


def sliding_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hour windows every 15 minutes, the topic read as a stream."""
    return windows.windows_of_panes(_window_panes(spark, sf_dir, "sliding_window"), "1 hour", "15 minutes")


def grouped_count_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Message count and largest amount per key, kept current while the topic
    is read as a stream in publish order."""
    root = run_folder(spark, "grouped_count_max")
    counts = windows.key_counts(spark, f"{root}/store")
    _run_over_messages(spark, sf_dir, root, windows.key_rows, counts.apply)
    return counts.results.read()


def _sessions(spark: SparkSession, sf_dir: str, name: str, gap_minutes: int | None) -> DataFrame:
    root = run_folder(spark, name)
    stored = StoredSessions(spark, f"{root}/store")
    _run_over_messages(spark, sf_dir, root, lambda stream: session_spans(stream, gap_minutes), stored.apply)
    return stored.sessions.read()


def session_window(spark: SparkSession, sf_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions split by more than `gap_minutes` of silence, the topic read as a stream."""
    return _sessions(spark, sf_dir, "session_window", gap_minutes).withColumn("total", F.col("total").cast("double"))


def dynamic_session_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions in which each message sets its own gap, the topic read as a stream."""
    return _sessions(spark, sf_dir, "dynamic_session_window", None).drop("total")


def keyed_running_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The running total of every message, kept right while the topic is read as a stream."""
    root = run_folder(spark, "keyed_running_sum")
    totals = StoredRunningTotals(spark, f"{root}/store")
    _run_over_messages(spark, sf_dir, root, windows.stream_amounts, totals.apply)
    return totals.current()


def error_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error spike alerts with the error rows read as a stream. The second
    quarter of the errors arrives last, days after its time."""
    from ..plans.alerts import alerts_from_counts
    from ..plans.ods import all_errors

    root = run_folder(spark, "error_spike_alerts")
    errors, hours = all_errors(spark, sf_dir), windows.hourly_errors(spark, f"{root}/store")
    chunks = arrival_chunks(errors, "error_timestamp")
    for number in (0, 2, 3, 1):
        deliver(chunks[number], f"{root}/source")
        stream = windows.error_hours(spark.readStream.schema(errors.schema).parquet(f"{root}/source"))
        follow(stream, f"{root}/checkpoint", hours.apply).awaitTermination()
    return alerts_from_counts(windows.trailing_errors(hours.results.read()))
