"""Stored results that a stream updates in place.

Rows lie in buckets. A batch reads and rewrites only the buckets that its own rows
fall into, and a small commit note then says which batch last wrote each bucket. A
batch that is repeated after a failure starts from the same earlier versions, so
sums can be kept as safely as latest values. Readers follow the newest note and
never see half a batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import delete_folder, names_in, read_note, write_note


def hashed(*columns: str, buckets: int = 32) -> Column:
    """Buckets for keys without any order. More of them make small batches cheaper."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


class KeyedStore:
    """Rows of `schema` below `root`, in the bucket that the expression `bucket`
    (never null) gives them; `slices` of a bucket are written side by side."""

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: Column, slices: int = 1):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema, self.bucket, self.slices = StructType.fromDDL(schema), bucket.cast("string"), slices
        self.made: set[tuple[str, int]] = set()  # bucket versions written by this object

    def versions(self, before: int | None = None) -> dict[str, int]:
        """The batch that last wrote each bucket, as of the newest commit (before a batch)."""
        batches = [int(name) for name in names_in(self.spark, f"{self.root}/commits") if name.isdigit()]
        batches = [batch for batch in batches if before is None or batch < before]
        return json.loads(read_note(self.spark, f"{self.root}/commits/{max(batches)}")) if batches else {}

    def _folder(self, bucket: str, batch: int) -> str:
        return f"{self.root}/rows/batch_id={batch}/bucket={bucket}"

    def read(self, buckets: list[str] | None = None, before: int | None = None) -> DataFrame:
        """All rows, or those in some buckets."""
        paths = [self._folder(bucket, batch) for bucket, batch in self.versions(before).items()
                 if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def buckets_of(self, rows: DataFrame) -> list[str]:
        return [row[0] for row in rows.select(self.bucket).distinct().collect()]

    def update(self, batch_id: int, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
        """Replaces the stored rows of the buckets that `changes` fall into by
        `merge(stored rows)`. Returns these buckets' rows before and after."""
        touched = self.buckets_of(changes)
        old = self.read(touched, before=batch_id)
        written = f"{self.root}/rows/batch_id={batch_id}"
        names = self.schema.names
        (merge(old).select(*names).withColumn("bucket", self.bucket)
         .repartition("bucket", F.pmod(F.xxhash64(*names), F.lit(self.slices)))
         .write.mode("overwrite").partitionBy("bucket").parquet(written))
        before = self.versions(before=batch_id)
        filled = [name.removeprefix("bucket=") for name in names_in(self.spark, written) if name.startswith("bucket=")]
        now = {bucket: batch for bucket, batch in before.items() if bucket not in touched} | dict.fromkeys(filled, batch_id)
        write_note(self.spark, f"{self.root}/commits/{batch_id}", json.dumps(now))
        self._drop_replaced(before, now, batch_id)
        self.made |= {(bucket, batch_id) for bucket in filled}
        return old, self.read(touched)

    def _drop_replaced(self, before: dict[str, int], now: dict[str, int], batch_id: int) -> None:
        """Deletes versions that this object wrote and that neither of the two newest commits needs."""
        for bucket, batch in sorted(self.made - set(before.items()) - set(now.items())):
            if batch < batch_id:
                delete_folder(self.spark, self._folder(bucket, batch))
                self.made.discard((bucket, batch))


ID_BLOCK = 1 << 20


def seen_ids(spark: SparkSession, root: str, column: str) -> KeyedStore:
    """Remembers the ascending numbers `column` in blocks of about a million, so a
    batch of new rows reads the newest blocks and a late copy the one it is in."""
    return KeyedStore(spark, root, f"{column} long", F.coalesce(F.floor(F.col(column) / ID_BLOCK), F.lit(-1)))


def unseen(ids: KeyedStore, batch_id: int, rows: DataFrame) -> DataFrame:
    """The rows of a batch whose id no earlier batch had, one for each id, however
    long ago that was; `ids` remembers them by its columns."""
    keys = ids.schema.names
    new = rows.dropDuplicates(keys)
    old, _ = ids.update(batch_id, new, lambda known: known.unionByName(new.select(keys)).distinct())
    return new.join(old, keys, "left_anti")


def follow(rows: DataFrame, checkpoint: str, apply: Callable[[int, DataFrame], None], processing_time: str | None = None):
    """Starts a stream that hands every batch of `rows` to `apply(batch_id, batch)`;
    without `processing_time`, those that wait now."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch_id, batch)
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
