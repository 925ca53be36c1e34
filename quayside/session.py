"""Spark session settings and shared folders."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the library is tuned for. Shuffle partitions are sized for
# a local run; on a cluster set them from the data volume (about 128-256 MB
# per partition after compression) and let adaptive execution coalesce.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quayside") -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def table_path(base: str, name: str) -> str:
    """Path of a Parquet table `name` inside the folder `base`."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write intermediate tables, stream checkpoints or exported files
    place them below this folder. It is read from `spark.checkpoint.dir`, the
    context's checkpoint directory or, with a local master only, the warehouse
    folder. On a cluster without either, this raises a ValueError.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:  # one machine, so its warehouse folder serves
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_quayside"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, below the shared root."""
    return f"{shared_root(spark)}/quayside/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """The path as its own file system (HDFS, object store or local) names it, and that file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, as the executors see it."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in `path`, none if it doesn't exist."""
    hpath, fs = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file, which appears under its name only once complete."""
    hpath, fs = _file_system(spark, path)
    draft = hpath.suffix(".draft")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    if fs.exists(hpath):  # the note of a repeated batch
        fs.delete(hpath, False)
    fs.rename(draft, hpath)


def read_note(spark: SparkSession, path: str) -> str:
    hpath, fs = _file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """For folders that the caller made itself in this run."""
    hpath, fs = _file_system(spark, path)
    fs.delete(hpath, True)
