"""SimHash near-duplicates, found with covering locality-sensitive hashing.

A text's fingerprint has 64 bits; each tells whether that bit is set in over
half of the hashes of the text's word shingles. Texts whose fingerprints
differ in at most `radius` bits are linked.

Candidates come from 2^(radius+1) - 1 hash tables, each of which compares the
fingerprints under one bit mask. Bit i carries a non-zero vector of radius + 1
bits, and mask v keeps the bits whose vector has an odd overlap with v. Any
`radius` vectors leave some v that overlaps evenly with all of them, so each
pair within the radius agrees under at least one mask.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.storage import Workspace
from quayside.session import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint; 0 for null texts and texts without words.

    Letters A-Z are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    count = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 20):
        stop = min(count, start + (1 << 20))
        hashes = np.array([digest(join(tokens[i:i + words]), SEED) for i in range(start, stop)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text, words: int = SHINGLE_WORDS):
    """Column of fingerprints of the text column `text`."""

    @F.arrow_udf("long")
    def column(values: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(value.as_py(), words) for value in values], pa.int64())

    return column(text)


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask for each non-zero vector of radius + 1 bits."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(64) if (1 + bit % vectors & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_fingerprints(work: Workspace, distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the components of the fingerprints
    `fp` in `distinct` that differ in one or two bits.

    Members of a shared bucket agree on all kept bits. Each lists itself and
    its one-bit changes among the masked-out bits as meeting points. Two
    fingerprints have a common meeting point if and only if they differ in at
    most two bits, and at most 65 can meet in one point. So the work grows with
    a bucket's size, not with its pairs, and no bucket needs a cap.
    """
    masks = covering_masks(RADIUS)
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                               for n, mask in enumerate(masks)])).alias("at")
    tables = distinct.select("fp", keys).select("fp", "at.mask", "at.key")
    shared = work.store(tables.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    changes = F.array(*[F.array(*[F.lit(_signed(flip)).cast("long") for flip in
                                  [0, *(1 << bit for bit in range(64) if not mask >> bit & 1)]]) for mask in masks])
    meeting = (tables.join(shared, ["mask", "key"])
               .select("fp", F.explode(changes[F.col("mask")]).alias("flip"))
               .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")))
    met = meeting.groupBy("point").agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1)
    return met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b").distinct()


def _grouped(work: Workspace, docs: DataFrame) -> DataFrame:
    """`docs` with `text` replaced by its fingerprint `fp` and `component_id`."""
    others = [column for column in docs.columns if column != "text"]
    prints = work.store(docs.select(*others, fingerprints("text").alias("fp")), "prints")
    first = work.store(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = work.store(connected_components(work, linked_fingerprints(work, first.select("fp"))), "roots")
    rooted = work.store(first.join(roots, first.fp == roots.node, "left")
                        .select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    least = work.store(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    groups = work.store(rooted.join(least, "root").select("fp", "root", "component_id"), "groups")
    return prints.join(groups, "fp")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, text) with its `fingerprint` (16 hex
    digits) and `component_id`, the least doc_id that links lead to.

    Null texts count as texts without words. Rows without a doc_id take part;
    a group of only such rows has a null component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _grouped(Workspace(spark, "near_duplicates"), docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs`, with all its columns, reduced to one row of each near-duplicate
    group: the one with the least doc_id, or any if none has a doc_id."""
    work = Workspace(spark, "one_per_group")
    numbered = work.store(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                          "numbered")
    rows = work.store(_grouped(work, numbered.select(
        F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.text").cast("string").alias("text"), "row"))
        .select("root", "row", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id")), "rows")
    stay = rows.groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    gone = work.store(rows.select("row").join(work.store(stay, "stay"), "row", "left_anti"), "gone")
    return numbered.join(gone, "row", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark, read_table(spark, base, "documents"))
