"""Intake of raw capture lines: damaged ones into a quarantine, sound ones into
the clean and error tables of their entity."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..entities import ALL
from ..operators import changelog as cl
from ..session import read_table, run_folder
from ..sources.capture import LINE_SCHEMA, captured_changes, read_capture
from .keyed_store import follow
from .pipeline import BatchStore, EntityStore, committed_rows, write_batch
from .replay import arrival_chunks, deliver

OUTCOME_SCHEMA = "line_id long, table_name string, seq long, outcome string"


def line_outcomes(read: DataFrame) -> DataFrame:
    """What becomes of each line that `read_capture` has read."""
    parts = [read.where(~F.col("sound")).select("line_id", F.lit(None).cast("string").alias("table_name"),
                                                F.lit(None).cast("long").alias("seq"), F.lit("malformed").alias("outcome"))]
    for e in ALL:
        outcome = F.when(F.col("op") == "d", "deleted").otherwise(cl.verdict(e, "after"))
        parts.append(captured_changes(read, e).select("line_id", F.lit(e.name).alias("table_name"), "seq", outcome.alias("outcome")))
    return reduce(DataFrame.unionByName, parts)


def take_in(lines: DataFrame, batch_id: int, root: str) -> None:
    """Stores one batch of lines below `root`. A repeated batch replaces itself,
    and readers see it only once all of it is stored."""
    spark, store = lines.sparkSession, BatchStore(f"{root}/lines")
    read = read_capture(lines).persist()
    try:
        with ThreadPoolExecutor(len(ALL)) as pool:
            jobs = [pool.submit(write_batch, captured_changes(read, e).drop("line_id"), batch_id, EntityStore(root, e)) for e in ALL]
            line_outcomes(read).write.mode("overwrite").parquet(store.batch("outcomes", batch_id))
            read.where(~F.col("sound")).select(*lines.columns).write.mode("overwrite").parquet(store.batch("quarantine", batch_id))
            for job in jobs:
                job.result()
        store.commit(spark, batch_id)
    finally:
        read.unpersist()


def start_intake(spark: SparkSession, source: str, root: str, checkpoint: str, processing_time: str | None = None):
    """Takes in the line files of the folder `source` as they land; without
    `processing_time`, those that are there now."""
    return follow(spark.readStream.schema(LINE_SCHEMA).parquet(source), checkpoint,
                  lambda batch_id, lines: take_in(lines, batch_id, root), processing_time)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Damaged lines as they came."""
    return committed_rows(spark, BatchStore(f"{root}/lines"), "quarantine", StructType.fromDDL(LINE_SCHEMA))


def stored_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return committed_rows(spark, BatchStore(f"{root}/lines"), "outcomes", StructType.fromDDL(OUTCOME_SCHEMA))


def take_in_table(spark: SparkSession, base: str, ranges: int = 2) -> str:
    """Streams the stored lines in `base` range by range; returns the store's path."""
    root = run_folder(spark, "raw_change_ingest")
    for lines in arrival_chunks(read_table(spark, base, "change_lines", LINE_SCHEMA), "received_at", ranges):
        deliver(lines, f"{root}/source")
        start_intake(spark, f"{root}/source", f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return f"{root}/store"


def raw_change_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Takes in all raw lines as a stream and tells what became of each."""
    return stored_outcomes(spark, take_in_table(spark, base))
