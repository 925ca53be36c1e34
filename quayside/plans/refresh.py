"""Refresh and store all seventeen views at one as_of.

A refresh computes only the views whose inputs changed since the one before. Where
the source can tell the version of each table, as the store of the streaming jobs
can, a view whose tables have the same versions as last time keeps its stored
result. The tables that the others read are first stored once, so that no view
reduces the changes anew. Only after every view is written does the refresh
publish its manifest; readers take the newest one, so a stored view is replaced only
once the whole new result is complete, and a failed refresh leaves the previous one
in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..session import delete_folder, path_exists, run_folder
from .views import BUSINESS_VIEWS, DEFAULT_AS_OF, StoredSource, error_view_frames, source_of

MANIFEST_SCHEMA = "view_name string, row_count bigint, path string, as_of string, inputs string"


class NotedReads:
    """A source of tables that notes in `names` which of them are read."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables, self.names = tables, set()

    def clean(self, entity: E.Entity) -> DataFrame:
        self.names.add(entity.name)
        return self.tables[entity.name]


def view_inputs(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> dict[str, set[str]]:
    """The clean tables that each business view reads."""
    inputs = {}
    for name, view in BUSINESS_VIEWS.items():
        reads = NotedReads(tables)
        view(spark, base, reads)
        inputs[name] = reads.names
    return inputs


def input_marks(inputs: dict[str, set[str]], versions: dict[str, str], as_of) -> dict[str, str | None]:
    """What the result of each view depends on, as text; None if the versions are not known."""
    def mark(names) -> str | None:
        return ", ".join(f"{name} {versions[name]}" for name in sorted(names)) if versions else None

    marks = {view: mark(names) for view, names in inputs.items()}
    for e in E.ALL:
        marks[f"mv_{e.name}_error_trends"] = mark([e.name])
        marks[f"mv_{e.name}_error_summary"] = mark([e.name]) and f"{mark([e.name])}, as of {as_of}"
    return marks


def refresh_views(spark: SparkSession, base: str, store: str, as_of=DEFAULT_AS_OF,
                  parallelism: int = 8, src=None) -> DataFrame:
    """Store every view under `store` and publish a manifest; returns it.
    The tables come from `src`, for example those that the streaming jobs have
    stored, or else from the change feeds in `base`. Up to `parallelism` tables
    or views are written at the same time."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f") + "-" + uuid.uuid4().hex[:8]
    root = f"{store}/versions/{version}"
    given = source_of(spark, base, src)
    # Versions are taken before the tables are read: a batch that arrives in between is in
    # the views early, and the next refresh computes them again.
    versions = given.versions() if hasattr(given, "versions") else {}
    tables = {e.name: given.clean(e) for e in E.ALL}
    inputs = view_inputs(spark, base, tables)
    marks = input_marks(inputs, versions, as_of)
    before = ({row["view_name"]: row for row in latest_manifest(spark, store).collect()}
              if path_exists(spark, f"{store}/manifests") else {})
    kept = {name for name, mark in marks.items() if mark and name in before and before[name]["inputs"] == mark}
    business = [name for name in BUSINESS_VIEWS if name not in kept]
    needed = {name: tables[name] for name in set().union(*[inputs[view] for view in business])}
    if set(marks) - kept - set(business):
        needed["errors"] = given.errors()
    # Independent writes run as concurrent Spark jobs that share the cluster.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{root}/tables/{item[0]}"), needed.items()))
    stored = StoredSource(spark, f"{root}/tables")
    frames = {name: BUSINESS_VIEWS[name](spark, base, stored) for name in business}
    if "errors" in needed:
        frames |= {name: frame for name, frame in error_view_frames(spark, base, as_of, stored).items() if name not in kept}

    def store_view(item):
        name, frame = item
        path = f"{root}/views/{name}"
        frame.write.parquet(path)
        # Counting stored Parquet reads only file footers.
        return (name, spark.read.parquet(path).count(), path, str(as_of), marks[name])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        manifest = list(pool.map(store_view, frames.items()))
    manifest += [(name, before[name]["row_count"], before[name]["path"], str(as_of), marks[name]) for name in sorted(kept)]
    published = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    # The manifest is written last: a refresh is visible only once complete.
    published.coalesce(1).write.parquet(f"{store}/manifests/version={version}")
    if needed:  # written above, for this refresh alone
        delete_folder(spark, f"{root}/tables")
    return published.withColumn("version", F.lit(version))


def latest_manifest(spark: SparkSession, store: str) -> DataFrame:
    """The manifest of the newest complete refresh."""
    manifests = (spark.read.option("basePath", f"{store}/manifests")
                 .schema(f"{MANIFEST_SCHEMA}, version string")
                 .parquet(f"{store}/manifests"))
    newest = manifests.agg(F.max("version").alias("version"))
    return manifests.join(newest, "version")


def read_view(spark: SparkSession, store: str, view_name: str) -> DataFrame:
    row = latest_manifest(spark, store).where(F.col("view_name") == view_name).first()
    if row is None:
        raise KeyError(view_name)
    return spark.read.parquet(row["path"])


class StoredViews:
    """Views of the newest complete refresh in `store`, for the dashboard
    cards (`dashboards.*(..., views=StoredViews(spark, store))`). The error
    views are stored per entity and read back as their union. All reads use
    the refresh that was newest when the object was made."""

    PER_ENTITY = {"mv_error_trends": "error_trends", "mv_error_summary": "error_summary"}

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.paths = {row["view_name"]: row["path"] for row in latest_manifest(spark, store).collect()}

    def view(self, name: str) -> DataFrame:
        if name in self.PER_ENTITY:
            kind = self.PER_ENTITY[name]
            parts = [self.spark.read.parquet(self.paths[f"mv_{e.name}_{kind}"]) for e in E.ALL]
            return reduce(DataFrame.unionByName, parts)
        return self.spark.read.parquet(self.paths[name])


def view_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                 store: str | None = None) -> DataFrame:
    """Refresh all views at one as_of; one row per stored view and its rows."""
    store = store or run_folder(spark, "views")
    refresh_views(spark, base, store, as_of)
    return latest_manifest(spark, store).select("view_name", "row_count")
