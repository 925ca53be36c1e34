"""Clean, error and unrouted tables of the six entities (batch form).

Each `*_sync` job reads one change feed and returns the entity's current
valid state. The error and unrouted jobs return the other two outputs of
the same routing. Streaming runs of the same logic live in
`quayside.streaming.pipeline`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..operators import changelog as cl
from ..session import run_folder
from ..sources.feeds import read_feed


def clean(spark: SparkSession, base: str, entity: E.Entity) -> DataFrame:
    """Current valid rows of `entity` (live and soft-deleted)."""
    return cl.clean_table(read_feed(spark, base, entity), entity)


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted; a NULL flag is not live."""
    return df.where(F.col("is_deleted") == F.lit(False))


def live_clean(spark: SparkSession, base: str, entity: E.Entity) -> DataFrame:
    return live(clean(spark, base, entity))


def ods_orders_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid orders with calendar parts, delivery delay and flag."""
    return clean(spark, base, E.ORDERS)


def ods_order_items_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid items keyed by (order_id, product_id) with value band."""
    return clean(spark, base, E.ORDER_ITEMS)


def ods_payments_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid payments keyed by (order_id, payment_type)."""
    return clean(spark, base, E.PAYMENTS)


def ods_reviews_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid review per order with score category."""
    return clean(spark, base, E.REVIEWS)


def ods_products_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid products with their category group."""
    return clean(spark, base, E.PRODUCTS)


def ods_customers_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid customers with the region of their state."""
    return clean(spark, base, E.CUSTOMERS)


def entity_errors(spark: SparkSession, base: str, entity: E.Entity) -> DataFrame:
    """The entity's error table: captured columns plus error columns."""
    return cl.error_rows(cl.judged(read_feed(spark, base, entity), entity), entity)


def all_errors(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the six error tables in the common error columns. Redelivered
    copies are removed once over the union (one shuffle, not six)."""
    parts = [cl.error_rows(cl.judged(read_feed(spark, base, e), e), e, distinct=False)
             .select(*cl.ERROR_COLUMNS) for e in E.ALL]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "seq"])


def ods_error_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stores the six error tables below `root`, partitioned by error date, and
    returns every rejected after image with its first failed rule from them."""
    root = root or run_folder(spark, "error_tables")

    def store(e: E.Entity) -> DataFrame:
        errors = entity_errors(spark, base, e).withColumn("error_date", F.to_date("error_timestamp"))
        errors.write.mode("overwrite").partitionBy("error_date").parquet(f"{root}/{e.name}")
        return spark.read.schema(errors.schema).parquet(f"{root}/{e.name}").select(*cl.ERROR_COLUMNS)

    with ThreadPoolExecutor(len(E.ALL)) as pool:  # the tables don't depend on each other
        return reduce(DataFrame.unionByName, list(pool.map(store, E.ALL)))


def unrouted_changes(spark: SparkSession, base: str) -> DataFrame:
    """After images with an unknown verdict (NULL order status or payment type)."""
    parts = [cl.unrouted_rows(cl.judged(read_feed(spark, base, e), e), e)
             for e in (E.ORDERS, E.PAYMENTS)]
    return reduce(DataFrame.unionByName, parts)
