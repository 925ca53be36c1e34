"""The shop's order topic as a consumer reads it.

Messages carry JSON (`shop.orders.json`) or header-less CSV
(`shop.orders.csv`) payloads. A redelivered message repeats every column, so
one row per `msg_id` is kept. JSON payloads are parsed once into a VARIANT
with `try_parse_json` (NULL when the text is not well-formed), and typed
fields are taken from it only when the JSON value has the expected type, so a
quoted amount is not a number and a cut-off payload yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..session import read_table

JSON_TOPIC = "shop.orders.json"
CSV_TOPIC = "shop.orders.csv"

MESSAGE_SCHEMA = StructType([
    StructField("msg_id", LongType()),
    StructField("topic", StringType()),
    StructField("msg_key", StringType()),
    StructField("payload", StringType()),
    StructField("event_ts", TimestampNTZType()),
    StructField("published_at", TimestampNTZType()),
])

# Fields of a CSV payload, in order, without a header. The time is read as
# text and cast, because the CSV timestamp parser keeps only milliseconds.
CSV_PAYLOAD_SCHEMA = ("order_id string, customer_id string, event string, "
                      "amount double, qty int, ts string")
CSV_FIELDS = ["order_id", "customer_id", "event", "amount", "qty", "ts"]
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def decode_csv(line: Column) -> Column:
    """Typed struct of a CSV order line; empty fields are NULL."""
    r = F.from_csv(line, CSV_PAYLOAD_SCHEMA)
    return F.struct(*[r[f] for f in CSV_FIELDS[:-1]],
                    r["ts"].try_cast("timestamp_ntz").alias("ts"))


def encode_csv(row: Column) -> Column:
    """A CSV line of a decoded order row, the time in ISO form with micros."""
    return F.to_csv(F.struct(*[row[f] for f in CSV_FIELDS[:-1]],
                             F.date_format(row["ts"], ISO_MICROS).alias("ts")))

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shop_messages", MESSAGE_SCHEMA)


def distinct_messages(msgs: DataFrame) -> DataFrame:
    return msgs.dropDuplicates(["msg_id"])


def parsed(msgs: DataFrame) -> DataFrame:
    """Adds the parsed payload `v` (NULL when the payload is not well-formed
    JSON) and `is_object`."""
    return (msgs.withColumn("v", F.try_parse_json("payload"))
            .withColumn("is_object",
                        F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"),
                                   F.lit(False))))


def json_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct JSON-topic messages with the parsed payload `v` (NULL when the
    payload is not well-formed) and `is_object`."""
    msgs = read_messages(spark, base).where(F.col("topic") == JSON_TOPIC)
    return parsed(distinct_messages(msgs))


def json_type_of(value: Column) -> Column:
    """Type name of a JSON value, NULL where there is none."""
    return F.schema_of_variant(value)


def json_type(v: Column, path: str) -> Column:
    """Type name of the JSON value at `path` ('STRING', 'BIGINT', 'VOID' for
    JSON null ...), NULL when the path is missing."""
    return json_type_of(F.variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """Text of a JSON string at `path`, else NULL."""
    return F.when(json_type(v, path) == "STRING", F.variant_get(v, path, "string"))


def json_text(v: Column, path: str) -> Column:
    """A scalar at `path` as text: strings without quotes, numbers and
    booleans as written in canonical form; NULL for missing, null, objects
    and arrays."""
    t = json_type(v, path)
    return F.when(t.isNotNull() & (t != "VOID") & ~t.startswith("OBJECT")
                  & ~t.startswith("ARRAY"), F.try_variant_get(v, path, "string"))


def json_number(v: Column, path: str, to: str = "double") -> Column:
    """A JSON number at `path` cast to `to`, else NULL."""
    return F.when(json_type(v, path).rlike(NUMBER_TYPES), F.try_variant_get(v, path, to))


def json_integer(v: Column, path: str, to: str = "int") -> Column:
    return F.when(json_type(v, path).rlike(INTEGER_TYPES), F.try_variant_get(v, path, to))


def amount_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages usable by the event-time operators: JSON topic, one per
    msg_id, a well-formed object whose amount is a JSON number, non-null key
    and event time. Columns: msg_id, msg_key, event_ts, published_at, value,
    qty (a JSON integer or NULL)."""
    return usable_amounts(json_messages(spark, base))


def usable_amounts(m: DataFrame, carry=()) -> DataFrame:
    """The usable amount rows of parsed JSON messages (batch or stream),
    keeping the `carry` columns."""
    return (m.where(F.col("is_object") & F.col("msg_key").isNotNull()
                    & F.col("event_ts").isNotNull())
            .select("msg_id", "msg_key", "event_ts", "published_at", *carry,
                    json_number(F.col("v"), "$.amount").alias("value"),
                    json_integer(F.col("v"), "$.qty", "long").alias("qty"))
            .where(F.col("value").isNotNull()))


def csv_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct CSV-topic messages decoded into typed columns (empty is NULL)."""
    msgs = read_messages(spark, base).where(F.col("topic") == CSV_TOPIC)
    return (distinct_messages(msgs)
            .select("msg_id", decode_csv(F.col("payload")).alias("r"))
            .select("msg_id", "r.*"))
