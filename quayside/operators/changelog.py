"""Validation, routing and upsert of change feeds (one generic pipeline).

Every change is judged once per image:

* ``clean``    every rule is true;
* ``error``    some rule is false; the message is that of the first false rule;
* ``unrouted`` no rule is false but a membership rule is unknown because its
  value is NULL (a NULL order status or payment type). Such an image reaches
  neither the clean nor the error table and is kept as a third output.

The clean table is the result of applying the changes in ``seq`` order: a
clean ``before`` image removes its pipeline key's row, then a clean ``after``
image (op r, c or u) replaces its key's row. Because every event either sets
or removes the whole row of its key, the final row of a key is decided by its
last event alone. So instead of replaying, each change is expanded into at
most two events (a tombstone and an upsert, the tombstone ordered first
within a seq) and every key keeps its event with the largest ``(seq, kind)``.
This is one shuffle on the pipeline key with a map-side partial aggregate; it
is insensitive to arrival order, late changes and redelivered copies, and the
same reduction serves batch and streaming (events of each micro-batch are
stored, then reduced).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..entities import ERROR_TYPE, FALLBACK_MESSAGE, Entity

UPSERT_OPS = ["r", "c", "u"]
TOMBSTONE, UPSERT = 0, 1


def image_getter(image: str):
    return lambda name: F.col(f"{image}.{name}")


def rule_checks(entity: Entity, image: str) -> list[Column]:
    c = image_getter(image)
    return [rule.check(c) for rule in entity.rules]


def verdict(entity: Entity, image: str) -> Column:
    """'clean', 'error' or 'unrouted' for the named image (NULL image: NULL)."""
    checks = rule_checks(entity, image)
    all_true = reduce(lambda a, b: a & b, checks)
    return (F.when(F.col(image).isNull(), F.lit(None))
            .when(all_true, "clean")
            .when(~all_true, "error")
            .otherwise("unrouted"))


def first_failure(entity: Entity, image: str) -> Column:
    """Message of the first rule that is false; unknown rules are skipped."""
    checks = rule_checks(entity, image)
    expr = None
    for check, rule in zip(checks, entity.rules):
        expr = (F.when(~check, rule.message) if expr is None
                else expr.when(~check, rule.message))
    return F.coalesce(expr, F.lit(FALLBACK_MESSAGE))


def judged(changes: DataFrame, entity: Entity) -> DataFrame:
    """Adds `before_verdict` and `after_verdict` to raw changes."""
    return (changes
            .withColumn("before_verdict", verdict(entity, "before"))
            .withColumn("after_verdict", verdict(entity, "after")))


def clean_row(entity: Entity, image: str = "after") -> Column:
    """The clean-table row built from an image: captured columns, derived
    columns, the soft-delete flag as delivered, and both audit times set to
    the change time of the writing change."""
    c = image_getter(image)
    fields = [c(name).alias(name) for name in entity.captured]
    fields += [expr.alias(name) for name, expr in entity.derive(c)]
    fields += [c("is_deleted").alias("is_deleted"),
               F.col("change_ts").alias("created_at"),
               F.col("change_ts").alias("updated_at")]
    return F.struct(*fields)


def _key_struct(entity: Entity, image: str) -> Column:
    c = image_getter(image)
    return F.struct(*[c(k).alias(k) for k in entity.pipeline_key])


def change_events(judged_changes: DataFrame, entity: Entity, carry=()) -> DataFrame:
    """Expand judged changes into tombstone and upsert events in one pass.

    Columns: the pipeline key columns, `seq`, `kind` (0 tombstone, 1 upsert),
    `row` (the clean row for upserts, NULL for tombstones) and the `carry`
    columns of the change."""
    row_type = clean_row(entity)
    tomb = F.when(F.col("before_verdict") == "clean",
                  F.struct(_key_struct(entity, "before").alias("k"),
                           F.lit(TOMBSTONE).alias("kind"),
                           F.when(F.lit(False), row_type).alias("row")))
    ups = F.when((F.col("after_verdict") == "clean") & F.col("op").isin(UPSERT_OPS),
                 F.struct(_key_struct(entity, "after").alias("k"),
                          F.lit(UPSERT).alias("kind"),
                          row_type.alias("row")))
    events = (judged_changes
              .select("seq", *carry, F.explode(F.filter(F.array(tomb, ups),
                                                        lambda e: e.isNotNull())).alias("e"))
              .select(*[F.col(f"e.k.{k}").alias(k) for k in entity.pipeline_key],
                      "seq", F.col("e.kind").alias("kind"), F.col("e.row").alias("row"),
                      *carry))
    return events


def latest_state(events: DataFrame, entity: Entity) -> DataFrame:
    """Reduce events to the current table: per key, the event with the
    largest (seq, kind); keys whose last event is a tombstone have no row.

    The key columns are the grouping columns themselves, so the result keeps
    the aggregate's hash partitioning and a later join on the key needs no
    further shuffle. An entity with a `partition_key` is first distributed
    by that prefix of its key, so it lines up with tables keyed by it. An
    entity with `hot_references` takes its key from the row instead, which
    lets joins split a key with very many references."""
    keys = list(entity.pipeline_key)
    if entity.partition_key:
        events = events.repartition(*entity.partition_key)
    last = (events.groupBy(*keys)
            .agg(F.max_by(F.struct("kind", "row"), F.struct("seq", "kind")).alias("last")))
    return (last.where(F.col("last.kind") == UPSERT)
            .select(*[F.col(c) if c in keys and not entity.hot_references else F.col(f"last.row.{c}").alias(c)
                      for c in entity.clean_columns]))


def clean_table(changes: DataFrame, entity: Entity) -> DataFrame:
    """Current valid state of an entity from its raw change feed."""
    return latest_state(change_events(judged(changes, entity), entity), entity)


def error_rows(judged_changes: DataFrame, entity: Entity, distinct: bool = True) -> DataFrame:
    """Rejected after images as the entity's error table holds them: the
    captured columns plus error columns, one row per distinct seq (pass
    `distinct=False` when the caller de-duplicates a union of tables)."""
    c = image_getter("after")
    raw = F.to_json(F.struct(
        F.coalesce(c(entity.record_key), F.lit("null")).alias(entity.record_key)))
    rejected = judged_changes.where(
        (F.col("after_verdict") == "error") & (F.col("op") != "d"))
    rows = (rejected
            .select(F.lit(entity.name).alias("table_name"), "seq",
                    *[c(name).alias(name) for name in entity.captured],
                    F.lit(ERROR_TYPE).alias("error_type"),
                    first_failure(entity, "after").alias("error_message"),
                    F.col("change_ts").alias("error_timestamp"),
                    raw.alias("raw_data"),
                    F.lit(False).alias("is_deleted"),
                    F.col("change_ts").alias("created_at"),
                    F.col("change_ts").alias("updated_at")))
    return rows.dropDuplicates(["seq"]) if distinct else rows


def unrouted_rows(judged_changes: DataFrame, entity: Entity) -> DataFrame:
    """After images whose verdict is unknown, one row per distinct seq."""
    return (judged_changes
            .where((F.col("after_verdict") == "unrouted") & (F.col("op") != "d"))
            .select(F.lit(entity.name).alias("table_name"), "seq", "op", "change_ts")
            .dropDuplicates(["seq"]))


ERROR_COLUMNS = ["table_name", "seq", "error_type", "error_message",
                 "error_timestamp", "raw_data", "is_deleted"]
