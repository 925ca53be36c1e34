"""From raw documents to packed training sequences.

Every stage works on all rows that the one before it kept, and its result is
stored as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.host_rules import documents_passing_rules
from quayside.llm.importance_sampling import drawn_documents
from quayside.llm.near_duplicates import one_per_group
from quayside.llm.packing import pack_documents
from quayside.llm.storage import Workspace
from quayside.llm.token_chunks import default_tokenizer
from quayside.session import read_table


def keep_batches_small(spark: SparkSession) -> None:
    """Hands texts to Python workers by the thousand. Workers live on from stage to
    stage, and so does the memory that larger batches once took."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def select_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good."""
    keep_batches_small(spark)
    return drawn_documents(spark, docs, read_table(spark, base, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that neither break a quality rule nor come from a failed host."""
    keep_batches_small(spark)
    return documents_passing_rules(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    keep_batches_small(spark)
    return one_per_group(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every document in the training sequences."""
    keep_batches_small(spark)
    return pack_documents(docs, default_tokenizer(), max_chunks=300_000)


STAGES = [
    ("quality classifier", select_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the table `documents` in the folder `base`."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, base), f"stage-{number}")
    return docs
