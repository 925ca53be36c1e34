"""Load checks and operational audits.

Parquet enforces no keys, lengths or references, so these jobs count what a
database would have refused: dangling foreign keys, duplicate and NULL keys,
over-long text. They also profile the clean tables, measure ingest runs,
grade the end-to-end latency probe and report how late the feeds arrive.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, IntegerType)

from ..functions.timefns import floor_to
from .. import entities as E
from ..session import read_table, run_folder
from ..sources.feeds import read_feed, read_sellers, source_state
from .ods import clean

# Declared references of the source database: (child, column, parent, key).
REFERENCES = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "orders", "order_id"),
    ("reviews", "order_id", "orders", "order_id"),
]


def source_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    tables = {e.name: source_state(read_feed(spark, base, e), e) for e in E.ALL}
    tables["sellers"] = read_sellers(spark, base)
    return tables


def foreign_key_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct values of each reference that point to no parent.

    Child values are counted per value first, so a hot value (the best
    selling product) collapses map-side before the anti join."""
    tables = source_tables(spark, base)
    parts = []
    for child, column, parent, key in REFERENCES:
        per_value = (tables[child].where(F.col(column).isNotNull())
                     .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        parents = tables[parent].select(F.col(key).alias("_v")).where(F.col("_v").isNotNull())
        orphans = per_value.join(parents.distinct(), "_v", "left_anti")
        parts.append(orphans.agg(
            F.lit(f"{child}.{column}").alias("reference"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values")))
    return reduce(DataFrame.unionByName, parts)


def constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    """Key collisions, NULL keys and over-long strings per source table."""
    parts = []
    for e in E.ALL:
        state = source_state(read_feed(spark, base, e), e)
        keys = [F.col(k) for k in e.pipeline_key]
        full_key = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
        too_long = reduce(lambda a, b: a | b,
                          [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
                           for c, n in e.text_limits.items()])
        distinct_keys = (state.where(full_key).select(*keys).distinct()
                         .agg(F.count(F.lit(1)).alias("_k")))
        counts = state.agg(F.count_if(full_key).alias("_full"),
                           F.count_if(~full_key).alias("null_key"),
                           F.count_if(too_long).alias("too_long"))
        row = counts.crossJoin(distinct_keys).select(
            (F.col("_full") - F.col("_k")).alias("merged_key_collision"),
            "null_key", "too_long")
        parts.append(row.select(F.lit(e.name).alias("table_name"), F.expr(
            "stack(3, 'merged_key_collision', merged_key_collision, 'null_key', null_key, "
            "'too_long', too_long) as (constraint_name, violations)")))
    return reduce(DataFrame.unionByName, parts)


def column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """rows, nulls, minimum and maximum (as text) of every column, in one
    aggregate without distinct counts (so no row expansion)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count(F.col(c)).alias(f"{c}__nn"),
                 F.min(F.col(c)).cast("string").alias(f"{c}__min"),
                 F.max(F.col(c)).cast("string").alias(f"{c}__max")]
    entries = [F.struct(F.lit(c).alias("column_name"),
                        (F.col("_rows") - F.col(f"{c}__nn")).alias("nulls"),
                        F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value")) for c in df.columns]
    return (df.agg(*aggs).select("_rows", F.inline(F.array(*entries)))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("_rows").alias("rows"), "nulls", "min_value", "max_value"))


def column_values(df: DataFrame, table_name: str) -> DataFrame:
    """Every non-null cell as (table_name, column_name, value); values are
    compared in a type-preserving text form (floats normalised first)."""
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.col(c).cast("string").alias("value")) for c in df.columns]
    return (df.select(F.inline(F.array(*cells)))
            .where(F.col("value").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "column_name", "value"))


def table_profile(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Column statistics of the six clean tables.

    The clean tables are stored once in a fresh folder (written concurrently),
    so the two passes below read them instead of repeating the key
    reductions. Distinct counts come from one de-duplication of all (table,
    column, value) cells, counted per column; the other statistics from one
    plain aggregate per table."""
    store = store or run_folder(spark, "table_profile")
    with ThreadPoolExecutor(max_workers=len(E.ALL)) as pool:
        list(pool.map(lambda e: clean(spark, base, e).write.parquet(f"{store}/{e.name}"), E.ALL))
    tables = {e.name: spark.read.parquet(f"{store}/{e.name}") for e in E.ALL}
    stats = reduce(DataFrame.unionByName, [column_stats(df, n) for n, df in tables.items()])
    cells = reduce(DataFrame.unionByName, [column_values(df, n) for n, df in tables.items()])
    distinct = (cells.distinct().groupBy("table_name", "column_name")
                .agg(F.count(F.lit(1)).alias("distinct_values")))
    return (stats.join(distinct, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
                    "min_value", "max_value"))


INGEST_SCHEMA = StructType([
    StructField("attempt_id", LongType()), StructField("run_id", LongType()),
    StructField("entity", StringType()), StructField("record_key", StringType()),
    StructField("attempted_at", TimestampNTZType()), StructField("succeeded", BooleanType()),
    StructField("failure", StringType())])


def ingest_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Attempted and successful inserts, elapsed seconds and rate per run."""
    attempts = read_table(spark, base, "ingest_attempts", INGEST_SCHEMA)
    agg = (attempts.groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("attempted"),
                F.count_if(F.col("succeeded")).alias("succeeded"),
                F.min("attempted_at").alias("_t0"), F.max("attempted_at").alias("_t1")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("_t0"), F.col("_t1")) / F.lit(1e6)
    return agg.select("run_id", "attempted", "succeeded", seconds.alias("seconds"),
                      F.when(seconds > 0, F.col("succeeded") / seconds).alias("rows_per_second"))


PROBE_SCHEMA = StructType([
    StructField("probe_id", LongType()), StructField("order_id", StringType()),
    StructField("inserted_at", TimestampNTZType()), StructField("attempt", IntegerType()),
    StructField("polled_at", TimestampNTZType()), StructField("found", BooleanType())])

# Latency grades: (below this many milliseconds, grade); slower is VERY SLOW.
LATENCY_GRADES = [(1000, "EXCELLENT"), (5000, "GOOD"), (15000, "ACCEPTABLE"), (30000, "SLOW")]


def latency_grade(ms) -> F.Column:
    expr = F.when(ms == -1, "FAILED")
    for bound, label in LATENCY_GRADES:
        expr = expr.when(ms < bound, label)
    return expr.otherwise("VERY SLOW")


def probe_latency(spark: SparkSession, base: str) -> DataFrame:
    """Milliseconds from a probe's insert until first seen, graded."""
    polls = read_table(spark, base, "probe_polls", PROBE_SCHEMA)
    found_ms = F.when(F.col("found"), F.timestamp_diff("MILLISECOND", F.col("inserted_at"),
                                                       F.col("polled_at")))
    agg = (polls.groupBy("probe_id")
           .agg(F.min("order_id").alias("order_id"), F.min("inserted_at").alias("inserted_at"),
                F.min(found_ms).alias("_ms"),
                F.min(F.when(F.col("found"), F.col("polled_at"))).alias("_first")))
    within = F.col("_first") <= F.col("inserted_at") + F.expr("INTERVAL 60 SECONDS")
    latency = F.when(F.col("_ms").isNotNull() & within, F.col("_ms")).otherwise(F.lit(-1))
    return agg.select("probe_id", "order_id", "inserted_at",
                      latency.cast("long").alias("latency_ms"),
                      latency_grade(latency).alias("grade"))


def feed_lateness_report(spark: SparkSession, base: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per feed and arrival hour: changes, changes over an hour late, worst lag."""
    parts = []
    for e in E.ALL:
        ch = (read_feed(spark, base, e).select("seq", "change_ts", "arrived_at")
              .dropDuplicates(["seq"]))
        lag_s = F.timestamp_diff("MICROSECOND", F.col("change_ts"), F.col("arrived_at")) / F.lit(1e6)
        parts.append(ch.groupBy(F.lit(e.name).alias("table_name"),
                                floor_to("hour", F.col("arrived_at")).alias("arrival_hour"))
                     .agg(F.count(F.lit(1)).alias("changes"),
                          F.count_if(lag_s > late_after_seconds).alias("late_changes"),
                          F.max(lag_s).alias("max_lag_seconds")))
    return reduce(DataFrame.unionByName, parts)


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct seller locations exactly as stored."""
    return read_sellers(spark, base).select("seller_state", "seller_city").distinct()
