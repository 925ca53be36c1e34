"""File sinks: bounded JSON batches, predicate fan-out and per-index
document tables.

Each writer takes the destination folder as an argument and writes with one
Spark job; the output folders are readable tables. Callers pick a fresh
folder per run below the cluster's shared folder (`session.run_folder`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_batches(df: DataFrame, path: str, max_rows: int) -> None:
    """Write rows as JSON lines, no file holding more than `max_rows` rows.
    Times keep their microseconds."""
    (df.write.mode("errorifexists")
     .option("maxRecordsPerFile", max_rows)
     .option("timestampNTZFormat", ISO_MICROS)
     .option("ignoreNullFields", "false")
     .json(path))


def read_json_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("timestampNTZFormat", ISO_MICROS)
            .json(path))


def file_row_counts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows per written file of a JSON-lines folder."""
    return (read_json_batches(spark, path, schema)
            .groupBy(F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).alias("rows")))


def fan_out(df: DataFrame, sinks: dict[str, Column], path: str) -> None:
    """Write every row to each sink whose predicate accepts it, in one pass:
    rows are tagged with their sinks and written partitioned by sink, so each
    sink is its own folder `sink=<name>` and a row may reach several."""
    tags = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in sinks.items()]),
                    lambda s: s.isNotNull())
    (df.withColumn("sink", F.explode(tags))
     .write.mode("errorifexists").partitionBy("sink").parquet(path))


def route_documents(df: DataFrame, id_col: str, index: Column, path: str,
                    version: str | None = None) -> None:
    """Write documents into per-index folders `index_name=<name>`; within an
    index the latest write of an id (largest `version`) wins."""
    docs = df.withColumn("index_name", index)
    if version is not None:
        docs = (docs.groupBy("index_name", id_col)
                .agg(F.max_by(F.struct(*[c for c in docs.columns
                                         if c not in ("index_name", id_col)]),
                              F.col(version)).alias("_d"))
                .select("index_name", id_col, "_d.*"))
    docs.write.mode("errorifexists").partitionBy("index_name").parquet(path)
