"""Change-feed sources.

Each feed holds one row per delivered change: `seq`, `op` (`r` snapshot,
`c` insert, `u` update, `d` delete), `change_ts`, `arrived_at`, `tx_id` and the
`before` and `after` images. Feeds are read with the entity's declared
schema, so a file with extra or reordered columns still binds by name, and
Parquet prunes every image field a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..entities import Entity
from ..session import read_table


def read_feed(spark: SparkSession, base: str, entity: Entity) -> DataFrame:
    """Batch read of an entity's change feed with its declared schema."""
    return read_table(spark, base, entity.feed, entity.envelope_schema)


def stream_feed(spark: SparkSession, path: str, entity: Entity,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of change files (Parquet) with the declared schema."""
    reader = spark.readStream.schema(entity.envelope_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


CORRUPT = "_corrupt_record"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_feed_reader(spark: SparkSession, entity: Entity, streaming: bool = False):
    """Reader for change files in JSON lines with the declared envelope
    schema. A malformed line does not fail the job: its fields are NULL and
    its text is kept in `_corrupt_record`, so it can be quarantined."""
    schema = entity.envelope_schema.add(CORRUPT, StringType())
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("timestampNTZFormat", ISO_MICROS))


def read_json_feed(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Batch read of JSON-lines change files (see `json_feed_reader`)."""
    return json_feed_reader(spark, entity).json(path)


SELLER_SCHEMA = StructType([
    StructField("seller_id", StringType()),
    StructField("seller_zip_code_prefix", StringType()),
    StructField("seller_city", StringType()),
    StructField("seller_state", StringType()),
])


def read_sellers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sellers", SELLER_SCHEMA)


def source_state(changes: DataFrame, entity: Entity) -> DataFrame:
    """State of the source table itself: per source key, the after image of
    its highest-seq change unless that change is a delete. Images with a NULL
    source key are dropped. Unlike the clean tables, nothing is validated."""
    key = F.when(F.col("op") == "d", F.col("before." + entity.source_key)) \
        .otherwise(F.col("after." + entity.source_key))
    latest = (changes
              .select(key.alias("_skey"), "seq", "op", "after")
              .where(F.col("_skey").isNotNull())
              .groupBy("_skey")
              .agg(F.max_by(F.struct("op", "after"), F.col("seq")).alias("_last")))
    return latest.where(F.col("_last.op") != "d").select("_last.after.*")
