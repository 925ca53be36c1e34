"""Text files in and out of streams.

* `read_lines` / `stream_lines` read UTF-8 text files as one row per line,
  lines ending at line feeds only (a carriage return stays in its line).
* `RollingLines` writes a stream of messages as text lines into part files, each
  message exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .keyed_store import seen_ids, unseen
from .pipeline import BatchStore


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("wholetext", "false").text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


class RollingLines:
    """Distinct messages as lines of text files that roll over by size and with
    every batch. A file counts once its batch is committed, and a message that is
    delivered again, however late, is not written again."""

    def __init__(self, spark: SparkSession, root: str, max_records_per_file: int):
        self.spark, self.most = spark, max_records_per_file
        self.ids, self.parts = seen_ids(spark, f"{root}/ids", "msg_id"), BatchStore(f"{root}/parts")

    def apply(self, batch_id: int, messages: DataFrame) -> None:
        fresh = unseen(self.ids, batch_id, messages.select("msg_id", "payload"))
        (fresh.select("payload").write.mode("overwrite").option("maxRecordsPerFile", self.most)
         .text(self.parts.batch("lines", batch_id)))
        self.parts.commit(self.spark, batch_id)

    def lines(self) -> DataFrame:
        """The lines of all committed files."""
        paths = [self.parts.batch("lines", batch) for batch in self.parts.committed(self.spark)]
        return self.spark.read.text(paths) if paths else self.spark.createDataFrame([], "value string")
