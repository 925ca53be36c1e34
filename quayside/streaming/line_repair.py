"""Brings changes on quarantined capture lines into the clean and error tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..entities import ALL, Entity
from ..operators import changelog as cl
from ..sources.capture import captured_changes
from ..sources.capture_repair import read_repaired
from .capture import quarantined_lines, stored_outcomes, take_in_table
from .pipeline import EntityStore, stored_errors, stored_events, write_batch

REPAIR_SCHEMA = "line_id long, outcome string, changes long"


def repair_outcomes(repaired: DataFrame, known: DataFrame) -> DataFrame:
    """What became of each line that `read_repaired` has read. `known` names the
    changes (table_name, seq) that came on sound lines as well."""
    known = known.select("table_name", "seq", F.lit(True).alias("known")).distinct()
    changes = repaired.groupBy("line_id", "table_name", "seq").agg(F.every("sound").alias("sound"))
    lines = changes.join(known, ["table_name", "seq"], "left").groupBy("line_id").agg(
        F.every("sound").alias("sound"), F.every(F.coalesce("known", F.lit(False))).alias("known"), F.count(F.lit(1)).alias("changes"))
    return lines.select("line_id", F.when(~F.col("sound"), "lost").when(F.col("known"), "known").otherwise("recovered").alias("outcome"),
                        F.when(F.col("sound"), F.col("changes")).otherwise(0).alias("changes"))


def repair_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Repairs the quarantined lines of the intake store `root`; returns their outcomes.

    Recovered changes are stored beside those of the stream, which may go on at the
    same time. A repeated repair replaces what the one before it stored."""
    read_repaired(quarantined_lines(spark, root)).write.mode("overwrite").parquet(f"{root}/repair/changes")
    repaired = spark.read.parquet(f"{root}/repair/changes")
    sound = stored_outcomes(spark, root).where(F.col("outcome") != "malformed")
    repair_outcomes(repaired, sound).write.mode("overwrite").parquet(f"{root}/repair/outcomes")
    outcomes = spark.read.schema(REPAIR_SCHEMA).parquet(f"{root}/repair/outcomes")
    kept = repaired.join(outcomes.where(F.col("outcome") == "recovered"), "line_id", "left_semi")
    for e in ALL:
        write_batch(captured_changes(kept, e).drop("line_id"), 0, EntityStore(f"{root}/repair", e))
    return outcomes


def repaired_clean(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """The clean table with recovered changes in their place among all others."""
    return cl.latest_state(stored_events(spark, root, entity).unionByName(stored_events(spark, f"{root}/repair", entity)), entity)


def repaired_errors(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """The error table with the recovered changes that break a rule."""
    return stored_errors(spark, root, entity).unionByName(stored_errors(spark, f"{root}/repair", entity)).dropDuplicates(["seq"])


def lost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines that no repair could read, as they came."""
    mended = spark.read.schema(REPAIR_SCHEMA).parquet(f"{root}/repair/outcomes").where(F.col("outcome") != "lost")
    return quarantined_lines(spark, root).join(mended, "line_id", "left_anti")


def malformed_line_repair(spark: SparkSession, base: str) -> DataFrame:
    """Takes in all raw lines, then repairs those that were quarantined."""
    return repair_quarantine(spark, take_in_table(spark, base))
