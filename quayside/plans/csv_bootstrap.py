"""Bulk load of the source tables by way of CSV files.

The source state (per source key, the after image of its last change, unless
that is a delete) and the sellers are exported as CSV with a header and loaded
with defaults. A second load adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import entities as E
from .bootstrap import bulk_load, csv_schema, loaded_row_counts
from .views import DEFAULT_AS_OF
from ..session import run_folder
from ..sources.feeds import read_feed, read_sellers, source_state


def export_csv(df: DataFrame, path: str) -> None:
    (df.write.option("header", "true").option("escape", '"').option("quoteAll", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def bulk_load_bootstrap(spark: SparkSession, sf_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = run_folder(spark, "bulk_load_bootstrap")
    for e in E.ALL:
        state = source_state(read_feed(spark, sf_dir, e), e)
        export_csv(state.select(*csv_schema(e.name).fieldNames()), f"{root}/csv/{e.name}")
    export_csv(read_sellers(spark, sf_dir), f"{root}/csv/sellers")
    bulk_load(spark, f"{root}/csv", f"{root}/tables", as_of)
    bulk_load(spark, f"{root}/csv", f"{root}/tables", as_of)   # a second load adds nothing
    return loaded_row_counts(spark, f"{root}/tables")
