"""The change-feed jobs as Structured Streaming queries.

One query per entity reads change files as they land, and `foreachBatch`
routes each micro-batch exactly as the batch pipeline does. A batch is
stored as three folders keyed by its batch id (upsert events, error rows,
unrouted rows), each written with overwrite, followed by a commit marker:

* a batch replayed after a failure rewrites the same folders, so every write
  is idempotent per batch id, even when the failure fell between the clean
  and the error write;
* readers take only batches with a marker, so a half-written batch is never
  visible;
* the clean table is the latest event per key over all committed batches
  (`changelog.latest_state`), so redelivered or late changes need no special
  handling and writes cost the size of the batch, not of the table.

A periodic `compact` folds committed batches into a snapshot (tombstones
kept, so a late change cannot revive a deleted row); readers then take the
newest snapshot plus the batches after it, which bounds read cost.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..entities import ALL, Entity
from ..operators import changelog as cl
from ..session import names_in, path_exists
from ..sources.feeds import stream_feed

# The rows from before capture began are stored as a batch ahead of the stream's own, which count from 0.
SNAPSHOT_BATCH = -1
NOTHING = -2

Hook = Callable[[int, str], None]
CommitHook = Callable[[int, DataFrame], None]


def _empty_changes(spark: SparkSession, entity: Entity) -> DataFrame:
    return spark.createDataFrame([], entity.envelope_schema)


def event_schema(spark: SparkSession, entity: Entity):
    return cl.change_events(cl.judged(_empty_changes(spark, entity), entity), entity).schema


def error_schema(spark: SparkSession, entity: Entity):
    return cl.error_rows(cl.judged(_empty_changes(spark, entity), entity), entity).schema


def unrouted_schema(spark: SparkSession, entity: Entity):
    return cl.unrouted_rows(cl.judged(_empty_changes(spark, entity), entity), entity).schema


class BatchStore:
    """Folders below `root` that hold what a stream wrote, batch by batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def folder(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def batch(self, kind: str, batch_id: int) -> str:
        return f"{self.folder(kind)}/batch_id={batch_id}"

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        """Makes a batch visible to readers."""
        spark.createDataFrame([(batch_id,)], "committed_batch long").write.mode("overwrite").parquet(
            self.batch("commits", batch_id))


    def committed(self, spark: SparkSession) -> list[int]:
        """The batches that readers can see."""
        names = [name.removeprefix("batch_id=") for name in names_in(spark, self.folder("commits"))]
        return sorted(int(name) for name in names if name.removeprefix("-").isdigit()
                      and "_SUCCESS" in names_in(spark, self.batch("commits", int(name))))


class EntityStore(BatchStore):
    """Folders of one entity's stored batches below `root`."""

    def __init__(self, root: str, entity: Entity):
        super().__init__(f"{root.rstrip('/')}/{entity.name}")
        self.entity = entity


def write_batch(batch: DataFrame, batch_id: int, store: EntityStore,
                hook: Hook | None = None, on_commit: CommitHook | None = None) -> None:
    """Route one micro-batch into the store (idempotent per batch id).
    `hook(batch_id, stage)` is called after each write; `on_commit(batch_id,
    judged_changes)` after the batch is committed, for dependent tables."""
    spark = batch.sparkSession
    e = store.entity
    judged = cl.judged(batch, e).persist()
    try:
        cl.change_events(judged, e).write.mode("overwrite").parquet(store.batch("events", batch_id))
        if hook:
            hook(batch_id, "events")
        (cl.error_rows(judged, e).withColumn("error_date", F.to_date("error_timestamp"))
         .write.mode("overwrite").partitionBy("error_date").parquet(store.batch("errors", batch_id)))
        if hook:
            hook(batch_id, "errors")
        cl.unrouted_rows(judged, e).write.mode("overwrite").parquet(
            store.batch("unrouted", batch_id))
        store.commit(spark, batch_id)
        if hook:
            hook(batch_id, "committed")
        if on_commit:
            on_commit(batch_id, judged)
    finally:
        judged.unpersist()


def start_entity_stream(spark: SparkSession, entity: Entity, source: str, store_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None, hook: Hook | None = None,
                        on_commit: CommitHook | None = None):
    """Start the streaming job of one entity. With no `processing_time` it
    processes what is available now and stops (a bounded catch-up run)."""
    store = EntityStore(store_root, entity)
    changes = stream_feed(spark, source, entity, max_files_per_trigger)
    writer = (changes.writeStream.queryName(f"ods_{entity.name}")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, store, hook,
                                                             on_commit)))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def start_all_entities(spark: SparkSession, source_root: str, store_root: str, checkpoint_root: str,
                       on_commit: dict[str, CommitHook] | None = None, **options) -> list:
    """Start the streaming jobs of all six entities. Each reads the folder of
    its name below `source_root`; `on_commit` has hooks by entity name and
    `options` are those of `start_entity_stream`."""
    return [start_entity_stream(spark, e, f"{source_root}/{e.name}", store_root, f"{checkpoint_root}/{e.name}",
                                on_commit=(on_commit or {}).get(e.name), **options) for e in ALL]


def _committed_ids(spark: SparkSession, store: BatchStore) -> DataFrame:
    return (spark.read.schema("committed_batch long, batch_id long")
            .parquet(store.folder("commits")).select("batch_id").distinct())


def committed_rows(spark: SparkSession, store: BatchStore, kind: str, schema,
                   after_batch: int = NOTHING) -> DataFrame:
    """Rows of `kind` that committed batches after `after_batch` hold."""
    if not path_exists(spark, store.folder("commits")):
        return spark.createDataFrame([], schema)
    names = schema.names.copy()
    commits = _committed_ids(spark, store).where(F.col("batch_id") > after_batch)
    rows = spark.read.schema(schema.add("batch_id", "long")).parquet(store.folder(kind))
    return rows.join(commits, "batch_id", "left_semi").select(*names)


def latest_snapshot(spark: SparkSession, store: EntityStore) -> int:
    """Last batch id folded into the newest committed snapshot, or NOTHING."""
    marks = store.folder("snapshot_commits")
    if not path_exists(spark, marks):
        return NOTHING
    row = spark.read.schema("folded long, upto long").parquet(marks).agg(F.max("upto")).first()
    return NOTHING if row[0] is None else int(row[0])


def stored_events(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Events of the newest committed snapshot plus all committed batches
    after it."""
    store = EntityStore(root, entity)
    upto = latest_snapshot(spark, store)
    events = committed_rows(spark, store, "events", event_schema(spark, entity), after_batch=upto)
    if upto > NOTHING:
        snapshot = spark.read.schema(event_schema(spark, entity)).parquet(
            f"{store.folder('snapshots')}/upto={upto}")
        events = events.unionByName(snapshot)
    return events


def all_stored_events(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Events of all committed batches, read without any snapshot."""
    return committed_rows(spark, EntityStore(root, entity), "events", event_schema(spark, entity))


def stored_clean(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """The entity's clean table as of the last committed batch."""
    return cl.latest_state(stored_events(spark, root, entity), entity)


class StreamStoreSource:
    """Clean and error tables as the streaming jobs have stored them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def versions(self) -> dict[str, str]:
        """What each entity's tables hold: the number of committed batches and the last of them."""
        stored = {e.name: EntityStore(self.root, e).committed(self.spark) for e in ALL}
        return {name: f"{len(batches)}:{batches[-1]}" if batches else "0" for name, batches in stored.items()}

    def clean(self, entity: Entity) -> DataFrame:
        return stored_clean(self.spark, self.root, entity)

    def errors(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            stored_errors(self.spark, self.root, e).select(*cl.ERROR_COLUMNS) for e in ALL])


def stored_errors(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    errors = committed_rows(spark, EntityStore(root, entity), "errors", error_schema(spark, entity))
    return errors.dropDuplicates(["seq"])


def stored_unrouted(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    rows = committed_rows(spark, EntityStore(root, entity), "unrouted",
                      unrouted_schema(spark, entity))
    return rows.dropDuplicates(["seq"])


def compact(spark: SparkSession, root: str, entity: Entity) -> int:
    """Fold the newest snapshot and all committed batches into a new snapshot
    holding one latest event per key (tombstones kept, so a late change cannot
    revive a deleted row). The snapshot becomes visible through its marker
    only once written; readers then skip the batches it folded. Returns the
    last folded batch id (NOTHING when no batch is committed)."""
    store = EntityStore(root, entity)
    if not path_exists(spark, store.folder("commits")):
        return NOTHING
    upto = _committed_ids(spark, store).agg(F.max("batch_id")).first()[0]
    if upto is None or upto <= latest_snapshot(spark, store):
        return latest_snapshot(spark, store)
    keys = list(entity.pipeline_key)
    events = _folded_events(spark, store, entity, latest_snapshot(spark, store), upto)
    last = (events.groupBy(*keys)
            .agg(F.max_by(F.struct("seq", "kind", "row"), F.struct("seq", "kind")).alias("e"))
            .select(*keys, "e.seq", "e.kind", "e.row"))
    last.write.mode("overwrite").parquet(f"{store.folder('snapshots')}/upto={upto}")
    spark.createDataFrame([(upto,)], "folded long").write.mode("overwrite").parquet(
        f"{store.folder('snapshot_commits')}/upto={upto}")
    return upto


def _folded_events(spark: SparkSession, store: EntityStore, entity: Entity,
                   after: int, upto: int) -> DataFrame:
    schema = event_schema(spark, entity)
    commits = _committed_ids(spark, store).where(
        (F.col("batch_id") > after) & (F.col("batch_id") <= upto))
    rows = spark.read.schema(schema.add("batch_id", "long")).parquet(store.folder("events"))
    batches = rows.join(commits, "batch_id", "left_semi").drop("batch_id")
    if after > NOTHING:
        batches = batches.unionByName(spark.read.schema(event_schema(spark, entity)).parquet(
            f"{store.folder('snapshots')}/upto={after}"))
    return batches
