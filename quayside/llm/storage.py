"""Intermediate tables of one job run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import run_folder


class Workspace:
    """Tables written and reread by one run of a job.

    Storing a table cuts its lineage, survives the loss of executors, and
    gives the next join a plain scan on either side, so that adaptive
    execution can pick a broadcast by the measured size or split a hot key.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def row_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """Adds `bucket`, an even split of the rows by their stored `row` number."""
    return df.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)).cast("int"))
