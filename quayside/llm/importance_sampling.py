"""Quality selection by importance resampling.

Two generative models count hashed word n-grams: one over documents that are
labelled good, one over all raw documents. A document's importance weight is
the ratio of its probabilities under both. Adding Gumbel noise to the log
weights and keeping the k largest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace
from quayside.llm.toxic_spans import labelled_sample
from quayside.session import read_table

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 10_000
STRETCH = 100
TARGET_SAMPLE = 20_000  # most labelled documents that the target model counts


class TokenHashes(dict):
    """Hashes of tokens, computed when first asked for."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 60_000:
            self.clear()
        self[token] = value = zlib.crc32(token.encode("utf-8", "replace"))
        return value


_hashes = TokenHashes()


def ngram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every word and pair of words. A word that repeats the one
    before it counts as a token of its own, the repetition."""
    tokens = TOKEN.findall(text or "")
    ids = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    if len(ids) > 1:
        ids[1:][ids[1:] == ids[:-1]] = 1
    pairs = (ids[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(33)
    return (np.concatenate([ids, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all n-grams of `docs` (text) by bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    # One row per bucket reaches the driver.
    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def log_weights(text, target: np.ndarray, raw: np.ndarray):
    """Column of log importance weights, from both models' smoothed counts.

    The weight is that of a stretch of STRETCH n-grams of the document, so that
    a long text is not decided by its length. A text without words weighs 0.
    """
    ratio = (np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())).astype(np.float64)

    @F.arrow_udf("double")
    def column(values: pa.Array) -> pa.Array:
        found = [ratio[ngram_buckets(value.as_py())] for value in values]
        return pa.array([STRETCH * float(part.mean()) if len(part) else 0.0 for part in found], pa.float64())

    return column(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest value of `column`; null if there are fewer rows.

    Counts the values in 1,024 ranges and goes on in the range with the k-th,
    so that nothing is sorted and at most 1,024 rows reach the driver at once.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        place = F.floor((F.col(column) - low) / F.lit(high - low) * 1023)
        ranges = (rows.where(F.col(column).between(low, high)).groupBy(place.alias("at"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                  .orderBy(F.desc("at")).collect())
        for part in ranges:
            if k <= part["n"]:
                low, high = part["low"], part["high"]
                break
            k -= part["n"]
        else:
            return None
    return low


def draw_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """`docs` as the struct `doc`, with `log_weight` and `kept`.

    `docs` has doc_id and text, `labels` doc_id and quality (1: good, 0: bad).
    k is the number of documents whose weight lies above the middle between
    the weakest good and the strongest bad labelled documents (both without
    the outermost hundredth). Without labels of both kinds, all are kept.
    Rows that repeat a document share its noise and its fate.
    """
    work = Workspace(spark, "importance_sampling")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    target = bucket_counts(labelled_sample(known, labels, {1: TARGET_SAMPLE}))
    raw = bucket_counts(docs.select(F.col("text").cast("string").alias("text")))
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weighed = work.store(docs.select(F.struct("*").alias("doc"), uniform.alias("uniform"),
                                     log_weights(F.col("text").cast("string"), target, raw).alias("log_weight"))
                         .withColumn("draw", F.col("log_weight") - F.log(-F.log("uniform"))), "weighed")
    sides = (weighed.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "log_weight").join(labels, "doc_id")
             .agg(F.percentile_approx(F.when(F.col("label") == 1, F.col("log_weight")), 0.01).alias("good"),
                  F.percentile_approx(F.when(F.col("label") == 0, F.col("log_weight")), 0.99).alias("bad")).first())
    least = None
    if sides["good"] is not None and sides["bad"] is not None:
        k = weighed.where(F.col("log_weight") >= (sides["good"] + sides["bad"]) / 2).count()
        least = kth_largest(weighed, "draw", k)
    return weighed.select("doc", "log_weight", (F.lit(True) if least is None else F.col("draw") >= least).alias("kept"))


def document_quality_draw(spark: SparkSession, base: str) -> DataFrame:
    """doc_id, log importance weight and whether it is drawn, for all documents."""
    docs = read_table(spark, base, "documents")
    drawn = draw_documents(spark, docs.select("doc_id", "text"), read_table(spark, base, "labels"))
    return drawn.select(F.col("doc.doc_id").cast("long").alias("doc_id"), "log_weight", "kept")


def drawn_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn rows of `docs`, with all their columns."""
    return draw_documents(spark, docs, labels).where("kept").select("doc.*")
