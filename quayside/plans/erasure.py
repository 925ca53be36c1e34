"""Where deleted customers still appear, to prepare and prove their erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..session import read_table
from ..sources.capture import LINE_SCHEMA
from ..sources.feeds import read_feed
from ..sources.messages import read_messages

# Ids stand in free text as the longest runs of these characters.
WORDS = "[A-Za-z0-9-]+"
REFERENCES = {"customer_id", "order_id"}


def image_fields(entity: E.Entity, names: set[str]) -> Column:
    """The values of some fields in both images of a change."""
    fields = [field.name for field in entity.image.fields if field.name in names]
    return F.array(*[F.col(f"{image}.{name}") for image in ("before", "after") for name in fields])


def deleted_customers(changes: DataFrame) -> DataFrame:
    """Customers whose last change deletes them or marks them as deleted."""
    gone = (F.col("op") == "d") | F.coalesce(F.col("after.is_deleted"), F.lit(False))
    return (changes.select("seq", gone.alias("gone"), F.explode(image_fields(E.CUSTOMERS, {"customer_id"})).alias("customer_id"))
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max_by("gone", "seq").alias("gone")).where("gone").select("customer_id"))


def customer_marks(customers: DataFrame, order_changes: DataFrame) -> DataFrame:
    """What points to each customer: the own id and the ids of all orders the customer ever had."""
    images = F.explode(F.array(*[F.struct(f"{image}.customer_id", f"{image}.order_id") for image in ("before", "after")]))
    orders = (order_changes.select(images.alias("image")).select("image.customer_id", F.col("image.order_id").alias("mark"))
              .where(F.col("mark").isNotNull()).distinct())
    return (customers.select("customer_id", F.col("customer_id").alias("mark"))
            .unionByName(orders.join(customers, "customer_id", "left_semi")).distinct())


def rows_with_words(spark: SparkSession, base: str) -> DataFrame:
    """Every table that may name a customer, as `table_name`, row number `id` and
    the distinct `word`s that an id could equal."""
    tables = [(e.feed, read_feed(spark, base, e), "seq", image_fields(e, REFERENCES))
              for e in E.ALL if REFERENCES & set(e.image.names)]
    said = F.coalesce(F.regexp_extract_all("payload", F.lit(WORDS), F.lit(0)), F.array().cast("array<string>"))
    tables += [("shop_messages", read_messages(spark, base), "msg_id", F.concat(said, F.array("msg_key"))),
               ("change_lines", read_table(spark, base, "change_lines", LINE_SCHEMA), "line_id",
                F.regexp_extract_all("line", F.lit(WORDS), F.lit(0)))]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(number).cast("long").alias("id"),
                    F.explode(F.array_distinct(words)).alias("word")) for name, rows, number, words in tables])


def deleted_customer_traces(spark: SparkSession, base: str) -> DataFrame:
    """Rows per table that still name a deleted customer or one of the customer's orders.

    Damaged messages and lines are searched as text like all others. A row that
    names several customers is a trace of each; redelivered copies count once."""
    customers = deleted_customers(read_feed(spark, base, E.CUSTOMERS))
    marks = customer_marks(customers, read_feed(spark, base, E.ORDERS))
    found = rows_with_words(spark, base).join(marks, F.col("word") == F.col("mark"))
    return found.groupBy("customer_id", "table_name").agg(F.count_distinct("id").alias("traces"))
