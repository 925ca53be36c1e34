"""Catalog bootstrap: the clean and error tables as named catalog tables.

Creates the two databases and one table per entity in each, if absent, as
Parquet tables stored below a given folder and filled from the change
feeds, then lists every column of every table. A table that already exists is
left as it is, whoever made it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from .. import entities as E
from ..operators import changelog as cl
from ..session import run_folder
from ..sources.feeds import read_feed

CLEAN_DB = "ods_clean"
ERROR_DB = "ods_error"


def ensure_table(spark: SparkSession, name: str, rows: DataFrame, path: str) -> None:
    """Create `name` from `rows` at `path` unless the catalog has such a table."""
    if not spark.catalog.tableExists(name):
        rows.write.format("parquet").option("path", path).saveAsTable(name)


def bootstrap_catalog(spark: SparkSession, base: str, root: str) -> None:
    for db in (CLEAN_DB, ERROR_DB):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for e in E.ALL:
        judged = cl.judged(read_feed(spark, base, e), e)
        ensure_table(spark, f"{CLEAN_DB}.ods_{e.name}", cl.latest_state(cl.change_events(judged, e), e),
                     f"{root}/{CLEAN_DB}/ods_{e.name}")
        ensure_table(spark, f"{ERROR_DB}.ods_{e.name}_error", cl.error_rows(judged, e), f"{root}/{ERROR_DB}/ods_{e.name}_error")


def describe_catalog(spark: SparkSession) -> DataFrame:
    """(database, table, column, type) of every table in the two databases."""
    parts = []
    for db in (CLEAN_DB, ERROR_DB):
        for t in spark.catalog.listTables(db):
            cols = spark.catalog.listColumns(f"{db}.{t.name}")
            parts.append(spark.createDataFrame(
                [(db, t.name, c.name, c.dataType) for c in cols],
                "database string, table string, column string, type string"))
    return reduce(DataFrame.unionByName, parts)


def catalog_bootstrap(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Create the databases and tables if absent and describe them."""
    bootstrap_catalog(spark, base, root or run_folder(spark, "catalog"))
    return describe_catalog(spark)
