"""Every version of every clean row, so that the clean tables can be read as of any
past moment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import entities as E
from ..operators import changelog as cl
from ..operators.ordered_scan import preceding_values
from ..session import run_folder
from ..sources.feeds import read_feed

# Keys fall into `BUCKETS`; one with more than `BUSY` changes is spread over several tasks.
BUCKETS, BUSY = 4096, 1_000_000
VERSION_COLUMNS = ["seq", "end_seq", "valid_from", "valid_to"]


def busy_buckets(changes: DataFrame, keys: list[str]) -> list[int]:
    """Buckets of keys with more changes than one task should put in order."""
    def bucket(image: str):
        parts = [F.col(f"{image}.{key}") for key in keys]
        return F.when(F.greatest(*[part.isNull() for part in parts], F.lit(False)) == F.lit(False), key_bucket(parts))

    named = changes.select(F.explode(F.array(bucket("before"), bucket("after"))).alias("bucket")).where("bucket is not null")
    counts = named.groupBy("bucket").count().collect()  # at most one row per bucket
    most = max(BUSY, 4 * sum(row["count"] for row in counts) // BUCKETS)
    return [row["bucket"] for row in counts if row["count"] > most]


def key_bucket(parts: list):
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS))


def row_versions(changes: DataFrame, entity: E.Entity) -> DataFrame:
    """The clean columns of each version with the change that wrote it (`seq`), the
    one that removed or replaced it (`end_seq`) and the times of both.

    A version ends at the next event of its key. Whole rows are shuffled once, by key.
    Only keys with very many changes go through a scan from the newest event back, which
    spreads them but moves their rows several times."""
    keys = list(entity.pipeline_key)
    events = (cl.change_events(cl.judged(changes, entity), entity, carry=("change_ts",))
              .withColumn("_at", F.struct("seq", "change_ts")))
    busy = busy_buckets(changes, keys)
    in_busy = key_bucket(keys).isin(busy)
    ended = (events.where(~in_busy).repartition(*keys).dropDuplicates([*keys, "seq", "kind"])
             .withColumn("_next", F.lead("_at").over(Window.partitionBy(*keys).orderBy("seq", "kind"))))
    if busy:
        spread = (events.where(in_busy).dropDuplicates([*keys, "seq", "kind"])
                  .select("*", (-F.col("seq")).alias("_back"), (-F.col("kind")).alias("_kind_back")))
        spread = preceding_values(spread, keys, ["_back", "_kind_back"], "_at", 1, "_later")
        ended = ended.unionByName(spread.withColumn("_next", F.try_element_at("_later", F.lit(1))).select(*ended.columns))
    following = F.col("_next")
    return ended.where(F.col("kind") == cl.UPSERT).select(
        "row.*", "seq", following["seq"].alias("end_seq"), F.col("change_ts").alias("valid_from"), following["change_ts"].alias("valid_to"))


def table_after(history: DataFrame, seq: int) -> DataFrame:
    """The clean table as it stood after change `seq`."""
    held = (F.col("seq") <= seq) & (F.col("end_seq").isNull() | (F.col("end_seq") > seq))
    return history.where(held).drop(*VERSION_COLUMNS)


def table_as_of(history: DataFrame, moment) -> DataFrame:
    """The clean table after the last change made at or before `moment`; no rows if there is none.

    Change numbers decide what a change replaces, even where its time lies before that of an earlier one."""
    at = F.lit(moment).cast("timestamp_ntz")
    last = history.agg(F.greatest(F.max(F.when(F.col("valid_from") <= at, F.col("seq"))),
                                  F.max(F.when(F.col("valid_to") <= at, F.col("end_seq"))))).first()[0]
    return history.where(F.lit(False)).drop(*VERSION_COLUMNS) if last is None else table_after(history, last)


def store_history(spark: SparkSession, base: str, root: str) -> dict[str, DataFrame]:
    """Writes one history table per entity below `root` and returns them by entity name."""
    tables = {}
    for e in E.ALL:
        versions = row_versions(read_feed(spark, base, e), e)
        versions.write.mode("overwrite").parquet(f"{root}/{e.name}")
        tables[e.name] = spark.read.schema(versions.schema).parquet(f"{root}/{e.name}")
    return tables


def clean_table_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stores the history of all clean tables below `root`; returns when each version held."""
    tables = store_history(spark, base, root or run_folder(spark, "clean_table_history"))
    parts = []
    for e in E.ALL:
        first, second = (*e.pipeline_key, None)[:2]
        parts.append(tables[e.name].select(
            F.lit(e.name).alias("table_name"), "seq", F.col(first).alias("key_1"),
            (F.col(second) if second else F.lit(None).cast("string")).alias("key_2"), *VERSION_COLUMNS[1:]))
    return reduce(DataFrame.unionByName, parts)
