"""Jobs about the order in which changes apply: the cross-entity error log,
the snapshot-first apply order, and the day-by-day changelog of a grouped
count over the clean orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import entities as E
from ..operators import changelog as cl
from ..operators.ranking import global_rank
from ..session import run_folder
from ..sources.feeds import read_feed


def error_log_rows(spark: SparkSession, base: str) -> DataFrame:
    """One log row per quarantined change with a stable id, the number of
    earlier errors of the same record and whether a later valid image of the
    record exists."""
    parts = []
    for e in E.ALL:
        judged = cl.judged(read_feed(spark, base, e), e)
        errors = cl.error_rows(judged, e).select(
            "table_name", "seq", F.col(e.record_key).alias("record_id"), "error_type",
            "error_message", "error_timestamp")
        fixed = (judged.where((F.col("after_verdict") == "clean")
                              & F.col("op").isin(cl.UPSERT_OPS))
                 .groupBy(F.col(f"after.{e.record_key}").alias("record_id"))
                 .agg(F.max("seq").alias("_last_valid")))
        # Errors without a record id match nothing and would all meet in one task.
        named = errors.where(F.col("record_id").isNotNull())
        parts.append(named.join(fixed, "record_id", "left").unionByName(
            errors.where(F.col("record_id").isNull()).withColumn("_last_valid", F.lit(None).cast("long"))))
    rows = reduce(DataFrame.unionByName, parts)
    # Errors of a record are numbered per record; errors without a record id
    # all have retry count 0 and are kept out of the window (they would all
    # share one window partition).
    earlier = Window.partitionBy("table_name", "record_id").orderBy("seq")
    keyed = rows.where(F.col("record_id").isNotNull()).withColumn(
        "_retry", F.row_number().over(earlier) - 1)
    unkeyed = rows.where(F.col("record_id").isNull()).withColumn("_retry", F.lit(0))
    rows = keyed.unionByName(unkeyed)
    error_id = F.md5(F.concat_ws(":", "table_name", F.coalesce("record_id", F.lit("")),
                                 F.col("seq").cast("string")))
    return rows.select(
        error_id.alias("error_id"), "table_name", "record_id", "error_type", "error_message",
        "error_timestamp", F.col("_retry").cast("int").alias("retry_count"),
        F.coalesce(F.col("_last_valid") > F.col("seq"), F.lit(False)).alias("is_resolved"),
        F.lit(False).alias("is_deleted"), F.col("error_timestamp").alias("created_at"),
        F.col("error_timestamp").alias("updated_at"))


def error_log(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Stores the error log at `path` and returns the stored table."""
    path = path or run_folder(spark, "error_log")
    error_log_rows(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SEQ_BUCKET = 1 << 16


def apply_order(changes: DataFrame) -> DataFrame:
    """Snapshot rows first, then live changes, each phase in seq order,
    numbered from 1 (`applied_rank`). Ranks are computed per block of
    65,536 consecutive change numbers plus the count of earlier blocks."""
    phased = (changes.select("seq", "op").dropDuplicates(["seq"])
              .withColumn("_phase", F.when(F.col("op") == "r", 0).otherwise(1)))
    ranked = global_rank(phased, ["_phase", "seq"],
                         [F.col("_phase"), F.floor(F.col("seq") / SEQ_BUCKET)], "applied_rank")
    return ranked.select("seq", "op", F.when(F.col("_phase") == 0, "snapshot")
                         .otherwise("stream").alias("phase"), "applied_rank")


def changelog_output(spark: SparkSession, base: str) -> DataFrame:
    """Day-by-day changes of the count of clean orders per status, as +I, -U,
    +U and -D rows; a batch is the changes arrived on one date.

    Each key's state after a batch is its event with the largest (seq, kind)
    among all events arrived so far, so a key's state changes only on dates
    that bring it a newer event. Status transitions become signed deltas, and
    running sums per status give the count after each batch."""
    e = E.ORDERS
    raw = read_feed(spark, base, e).withColumn("batch_date", F.to_date("arrived_at"))
    events = cl.change_events(cl.judged(raw, e), e, carry=("batch_date",))
    ordering = F.struct("seq", "kind")
    per_day = (events.groupBy("order_id", "batch_date")
               .agg(F.max_by(F.struct("kind", F.col("row.order_status").alias("status")),
                             ordering).alias("_best"), F.max(ordering).alias("_ord")))
    # Running best event over the key's batches; the state after each batch.
    upto = Window.partitionBy("order_id").orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    state = per_day.withColumn("_state", F.max_by("_best", "_ord").over(upto))
    status = F.when(F.col("_state.kind") == cl.UPSERT, F.col("_state.status"))
    keyed = Window.partitionBy("order_id").orderBy("batch_date")
    moves = (state.withColumn("_now", status)
             .withColumn("_before", F.lag("_now").over(keyed))
             .where(~F.col("_now").eqNullSafe(F.col("_before"))))
    deltas = moves.select("batch_date", F.explode(F.filter(F.array(
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("s"),
                                                      F.lit(-1).alias("d"))),
        F.when(F.col("_now").isNotNull(), F.struct(F.col("_now").alias("s"),
                                                   F.lit(1).alias("d")))),
        lambda x: x.isNotNull())).alias("x"))
    net = (deltas.groupBy("batch_date", F.col("x.s").alias("order_status"))
           .agg(F.sum("x.d").alias("_delta")).where(F.col("_delta") != 0))
    run = Window.partitionBy("order_status").orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = (net.withColumn("_new", F.sum("_delta").over(run))
              .withColumn("_old", F.col("_new") - F.col("_delta")))
    rows = F.when(F.col("_old") == 0, F.array(F.struct(F.lit("+I").alias("kind"),
                                                       F.col("_new").alias("n")))) \
        .when(F.col("_new") == 0, F.array(F.struct(F.lit("-D").alias("kind"),
                                                   F.col("_old").alias("n")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("kind"), F.col("_old").alias("n")),
                           F.struct(F.lit("+U").alias("kind"), F.col("_new").alias("n"))))
    return (counts.select("batch_date", "order_status", F.explode(rows).alias("r"))
            .select("batch_date", F.col("r.kind").alias("kind"), "order_status",
                    F.col("r.n").cast("long").alias("order_count")))
