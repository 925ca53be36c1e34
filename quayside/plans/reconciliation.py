"""Checks and repairs of the clean tables against the changes they come from:
which source rows they hold, how late changes restate revenue, and which
quarantined changes pass once their spelling is repaired."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import entities as E
from ..functions.money import r2_sum, to_cents
from ..operators import changelog as cl
from ..session import run_folder
from ..sources.feeds import read_feed
from .views import mv_realtime_daily_metrics

OUTCOMES = ["stored", "overwritten", "missing", "rejected", "unrouted", "unexplained"]


def _source_rows_by_key(judged: DataFrame, entity: E.Entity) -> DataFrame:
    """Current source rows counted per verdict and pipeline key, with the
    newest of their changes. Rows that are not valid have a NULL key."""
    source_key = (F.when(F.col("op") == "d", F.col(f"before.{entity.source_key}"))
                  .otherwise(F.col(f"after.{entity.source_key}")))
    keys = [F.when(F.col("after_verdict") == "clean", F.col(f"after.{k}")).alias(k) for k in entity.pipeline_key]
    last = (judged.select(source_key.alias("source_key"), "seq", F.struct("op", "seq", "after_verdict", *keys).alias("change"))
            .where(F.col("source_key").isNotNull())
            .groupBy("source_key").agg(F.max_by("change", "seq").alias("last")))
    return (last.where(F.col("last.op") != "d").select("last.*")
            .groupBy(F.col("after_verdict").alias("verdict"), *entity.pipeline_key)
            .agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("newest")))


def reconcile(judged: DataFrame, entity: E.Entity) -> DataFrame:
    """Row counts of one entity by outcome.

    Every valid source row is also an event of its pipeline key, so only the
    newest of a key's source rows can be the one that wrote the clean row.
    """
    keys = list(entity.pipeline_key)
    clean = (cl.change_events(judged, entity).groupBy(*keys)
             .agg(F.max_by("kind", F.struct("seq", "kind")).alias("kind"), F.max("seq").alias("written"))
             .where(F.col("kind") == cl.UPSERT).drop("kind"))
    both = _source_rows_by_key(judged, entity).join(clean, keys, "full")
    stored = F.coalesce((F.col("newest") == F.col("written")).cast("long"), F.lit(0))
    valid, has_clean = F.col("verdict") == "clean", F.col("written").isNotNull()
    counts = {
        "stored": stored,
        "overwritten": F.when(valid & has_clean, F.col("n") - stored),
        "missing": F.when(valid & ~has_clean, F.col("n")),
        "rejected": F.when(F.col("verdict") == "error", F.col("n")),
        "unrouted": F.when(F.col("verdict") == "unrouted", F.col("n")),
        "unexplained": F.when(has_clean, 1 - stored),
    }
    totals = both.agg(*[F.coalesce(F.sum(counts[name]), F.lit(0)).cast("long").alias(name) for name in OUTCOMES])
    return totals.unpivot([], OUTCOMES, "outcome", "row_count").select(
        F.lit(entity.name).alias("table_name"), "outcome", "row_count")


def source_clean_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What became of every current source row, and clean rows without one."""
    return reduce(DataFrame.unionByName, [
        reconcile(cl.judged(read_feed(spark, base, e), e), e) for e in E.ALL])


def _state_on(events: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """The newest event of a key among those that arrived by a given day.

    `events` has the keys, seq, kind, arrival `day` and `value`, `asked` the keys
    and `day`. Events are reduced to one per key and day first, so that a key's
    window holds days, not changes.
    """
    order = F.struct("seq", "kind")
    daily = (events.groupBy(*keys, "day")
             .agg(F.max(order).alias("at"), F.max_by(F.struct("kind", "value"), order).alias("state")))
    both = daily.withColumn("asked", F.lit(False)).unionByName(
        asked.select(*keys, "day", F.lit(True).alias("asked")), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("state", F.max_by("state", "at").over(so_far))
            .where(F.col("asked") & (F.col("state.kind") == cl.UPSERT)).select(*keys, "day", "state.value"))


def _arrived_events(spark: SparkSession, base: str, entity: E.Entity, value: Column) -> DataFrame:
    feed = read_feed(spark, base, entity).withColumn("day", F.to_date("arrived_at"))
    events = cl.change_events(cl.judged(feed, entity), entity, carry=("day",))
    return events.select(*entity.pipeline_key, "seq", "kind", "day", value.alias("value"))


def closing_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue in cents per purchase date, from the changes that
    had arrived when that date ended."""
    live = F.col("row.is_deleted") == F.lit(False)
    orders = _arrived_events(spark, base, E.ORDERS, F.when(live, F.to_date("row.order_purchase_timestamp")))
    dates = orders.where(F.col("value").isNotNull()).select("order_id", F.col("value").alias("day")).distinct()
    closing = _state_on(orders, dates, ["order_id"]).where(F.col("value") == F.col("day"))
    payments = _arrived_events(spark, base, E.PAYMENTS, F.when(live, to_cents(F.col("row.payment_value"))))
    types = F.explode(F.array(*[F.lit(kind) for kind in E.PAYMENT_TYPES])).alias("payment_type")
    paid = _state_on(payments, closing.select("order_id", "day", types), ["order_id", "payment_type"])
    return (paid.where(F.col("value").isNotNull()).groupBy(F.col("day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("closing_orders"), F.sum("value").alias("closing_cents")))


def revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Each day's revenue as known when the day closed and as known in the end."""
    final = mv_realtime_daily_metrics(spark, base).select(
        "order_date", F.col("daily_orders").alias("final_orders"), F.col("daily_revenue").alias("final_revenue"))
    change = (F.coalesce(to_cents(F.col("final_revenue")), F.lit(0))
              - F.coalesce(F.col("closing_cents"), F.lit(0)))
    return closing_revenue(spark, base).join(final, "order_date", "full").select(
        "order_date", "closing_orders", r2_sum(F.col("closing_cents")).alias("closing_revenue"),
        "final_orders", "final_revenue", r2_sum(change).alias("restated_revenue"))


# The field of an entity whose spelling a retry repairs.
REPAIRED_FIELDS = {"orders": "order_status", "payments": "payment_type"}


def repaired(changes: DataFrame, entity: E.Entity) -> DataFrame:
    """Changes with the repaired field lower-cased and without outer spaces;
    the one-l spelling of cancelled becomes the accepted one."""
    name = REPAIRED_FIELDS[entity.name]
    for image in ("before", "after"):
        text = F.trim(F.lower(F.col(f"{image}.{name}")))
        if name == "order_status":
            text = F.when(text == "canceled", "cancelled").otherwise(text)
        changes = changes.withColumn(image, F.when(F.col(image).isNotNull(), F.col(image).withField(name, text)))
    return changes


def retried_errors(changes: DataFrame, entity: E.Entity) -> DataFrame:
    """Every quarantined change with its repaired image and the `outcome` of
    judging it again: failed, superseded by a later change of its key, or applied."""
    keys = list(entity.pipeline_key)
    fixed = repaired(changes.withColumn("was", cl.verdict(entity, "after")), entity)
    touched = (fixed.select("seq", F.explode(F.array(*[
        F.struct(*[F.col(f"{image}.{k}").alias(k) for k in keys]) for image in ("before", "after")])).alias("key"))
        .select("seq", "key.*").groupBy(*keys).agg(F.max("seq").alias("latest")))
    errors = (fixed.where((F.col("was") == "error") & (F.col("op") != "d")).dropDuplicates(["seq"])
              .withColumn("passes", F.coalesce(cl.verdict(entity, "after") == "clean", F.lit(False))))
    # Only changes that pass look for later ones, so no NULL key is joined.
    passing = (errors.where("passes").select("*", *[F.col(f"after.{k}").alias(k) for k in keys])
               .join(touched, keys)
               .withColumn("outcome", F.when(F.col("latest") > F.col("seq"), "superseded").otherwise("applied")))
    columns = ["seq", "op", "change_ts", "after", "outcome"]
    return passing.select(*columns).unionByName(
        errors.where("not passes").withColumn("outcome", F.lit("failed")).select(*columns))


def retry_entity(spark: SparkSession, base: str, entity: E.Entity, root: str) -> DataFrame:
    """Retries an entity's quarantined changes and stores, below `root`, their
    outcomes, the clean table with the applied images and the errors that stay."""
    changes = read_feed(spark, base, entity)
    retried_errors(changes, entity).write.mode("overwrite").parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    judged = cl.judged(changes, entity)
    applied = outcomes.where(F.col("outcome") == "applied").select(
        *[F.col(f"after.{k}").alias(k) for k in entity.pipeline_key], "seq", F.lit(cl.UPSERT).alias("kind"),
        cl.clean_row(entity).alias("row"))
    events = cl.change_events(judged, entity).unionByName(applied)
    cl.latest_state(events, entity).write.mode("overwrite").parquet(f"{root}/clean")
    failed = outcomes.where(F.col("outcome") == "failed").select("seq")
    cl.error_rows(judged, entity).join(failed, "seq", "left_semi").write.mode("overwrite").parquet(f"{root}/errors")
    return outcomes


def quarantine_retry(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The outcome of retrying every quarantined change. Entities without a
    repaired field keep all their errors, and their tables stay as they are."""
    root = root or run_folder(spark, "quarantine_retry")
    parts = []
    for e in E.ALL:
        if e.name in REPAIRED_FIELDS:
            rows = retry_entity(spark, base, e, f"{root}/{e.name}").select("seq", "outcome")
        else:
            rows = cl.error_rows(cl.judged(read_feed(spark, base, e), e), e).select("seq", F.lit("failed").alias("outcome"))
        parts.append(rows.select(F.lit(e.name).alias("table_name"), "seq", "outcome"))
    return reduce(DataFrame.unionByName, parts)
