"""Bulk load of the source tables from CSV exports.

CSV files with a header are read by column position with the table's
declared columns (quoted fields may hold commas, quotes and line breaks).
Columns the files lack get their defaults (`is_deleted` false, both audit
times `as_of`), reviews keep one row per review id, and rows are inserted
only when their key is not in the target yet, so loading twice adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import entities as E
from ..session import path_exists
from ..sources.feeds import SELLER_SCHEMA
from .views import as_of_ts

# Target tables in load order (parents before children) with their keys.
LOAD_ORDER = [("customers", "customer_id"), ("orders", "order_id"),
              ("products", "product_id"), ("sellers", "seller_id"),
              ("order_items", "id"), ("payments", "id"), ("reviews", "review_id")]


def csv_schema(table: str) -> StructType:
    """Columns of a table's CSV export, in file order."""
    if table == "sellers":
        return SELLER_SCHEMA
    image = E.BY_NAME[table].image
    return StructType([f for f in image.fields if f.name != "is_deleted"])


# CSV convention of database exports: an unquoted empty field is NULL and a
# quoted empty field ("") is an empty string. Spark maps a field equal to
# `nullValue` to NULL and already reads unquoted empty fields as NULL, so the
# marker is set to a character that never occurs in the data.
NULL_MARKER = "\u0001"


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("enforceSchema", "true")
            .option("nullValue", NULL_MARKER)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .csv(path))


def with_defaults(rows: DataFrame, as_of) -> DataFrame:
    now = as_of_ts(as_of)
    return rows.withColumns({"is_deleted": F.lit(False), "created_at": now, "updated_at": now})


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per key; among copies the smallest row wins, so reruns agree."""
    w = Window.partitionBy(key).orderBy(*[F.asc_nulls_last(c) for c in rows.columns])
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def insert_if_absent(spark: SparkSession, target: str, rows: DataFrame, key: str) -> None:
    """Append rows whose key is not yet in `target`; existing rows win."""
    fresh = rows.dropDuplicates([key])
    if path_exists(spark, target):
        existing = spark.read.parquet(target).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    fresh.write.mode("append").parquet(target)


def bulk_load(spark: SparkSession, csv_root: str, target_root: str, as_of) -> None:
    """Load every exported table under `csv_root/<table>` into `target_root`."""
    for table, key in LOAD_ORDER:
        rows = with_defaults(read_csv_export(spark, f"{csv_root}/{table}", csv_schema(table)), as_of)
        rows = rows.where(F.col(key).isNotNull())
        if table == "reviews":
            rows = one_per_key(rows, key)
        insert_if_absent(spark, f"{target_root}/{table}", rows, key)


def loaded_row_counts(spark: SparkSession, target_root: str) -> DataFrame:
    """Row count of each loaded table."""
    parts = [spark.read.parquet(f"{target_root}/{t}")
             .agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("record_count"))
             for t, _ in LOAD_ORDER]
    return reduce(DataFrame.unionByName, parts)
