"""Jobs that ship clean tables to files: bounded JSON batches, predicate
fan-out to several sinks and per-index document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..session import run_folder
from ..sinks.files import file_row_counts, fan_out, route_documents, write_json_batches
from .ods import clean

MAX_ROWS_PER_FILE = 64000


def json_batch_export(spark: SparkSession, base: str, max_rows: int = MAX_ROWS_PER_FILE,
                      path: str | None = None) -> DataFrame:
    """Write the clean orders as JSON-lines files of at most `max_rows` rows;
    return rows written, files and the largest file's row count."""
    orders = clean(spark, base, E.ORDERS)
    path = path or run_folder(spark, "json_batch_export")
    write_json_batches(orders, path, max_rows)
    per_file = file_row_counts(spark, path, orders.schema)
    return per_file.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
                        F.count(F.lit(1)).alias("files"),
                        F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("max_rows_in_file"))


def payment_sinks() -> dict:
    """Sink name -> predicate over the clean payment table (they may overlap)."""
    return {
        "all_payments": F.lit(True),
        "high_value": F.col("is_high_value") == F.lit(True),
        "vouchers": F.col("payment_type") == F.lit("voucher"),
        "deleted": F.col("is_deleted") == F.lit(True),
    }


def multi_sink(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Fan clean payments out to overlapping sinks in one pass, then read the
    sinks back."""
    payments = clean(spark, base, E.PAYMENTS)
    path = path or run_folder(spark, "multi_sink")
    fan_out(payments, payment_sinks(), path)
    # The schema is given, as no rows at all leave no file to take it from.
    schema = payments.select("order_id", "payment_type", "payment_value", F.lit("").alias("sink")).schema
    return spark.read.schema(schema).parquet(path).select("sink", "order_id", "payment_type", "payment_value")


def document_routing(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write clean reviews as documents keyed by order id into the index
    named after their category, then list the stored documents."""
    reviews = clean(spark, base, E.REVIEWS).select(
        F.col("order_id").alias("doc_id"), "review_score", "review_category", "updated_at")
    index = F.concat(F.lit("reviews_"), F.lower("review_category"))
    path = path or run_folder(spark, "document_routing")
    route_documents(reviews, "doc_id", index, path, version="updated_at")
    schema = reviews.select("doc_id", "review_score", "review_category", F.lit("").alias("index_name")).schema
    return spark.read.schema(schema).parquet(path).select("index_name", "doc_id", "review_score",
                                           "review_category")
