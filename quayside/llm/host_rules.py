"""Quality rules for documents and for the hosts they come from.

Rules on single texts find short and repetitive documents, and those full of
symbols or copied lines, wherever they come from. Per host, the share
of documents that fail each rule is drawn towards the typical share of all
hosts by a beta prior that is fitted to the hosts themselves, so a host with
few documents is not judged by chance. A host fails when such a share is too
high, and then all its documents go. A host whose share stands out from what is
usual is suspect, and then its borderline documents go as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace
from quayside.session import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# A host fails if more than this share of its documents breaks the rule.
HOST_LIMITS = {"short": 0.6, "repetitive": 0.6, "symbols": 0.6, "copied_lines": 0.6}
# A host is suspect if a share lies this many standard deviations of the prior above its mean.
SUSPECT_DEVIATIONS = 3.0


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a `size`-word window found at least twice."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    if len(numbers) == len(words):
        return 0
    count = len(words) - size + 1
    windows = ids[:count]
    for shift in range(1, size):
        # Renumbering keeps the combined numbers exact for texts of any length.
        _, windows = np.unique(windows * len(numbers) + ids[shift:shift + count], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += twice
    edges[size:size + count] -= twice
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The MEASURES of one text; words end at ASCII white space."""
    text = text or ""
    words = text.encode().split()
    seen, copied = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            copied += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), copied,
            repeated_window_words(words))


def text_measures(text):
    """Struct column with the MEASURES of the text column `text`."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">")
    def column(values: pa.Array) -> pa.Array:
        rows = [measure_text(value.as_py()) for value in values]
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(len(MEASURES))],
                                          names=list(MEASURES))

    return column(text)


def broken_rules(m) -> dict:
    """Rule name -> whether a text with the measures `m` breaks it."""
    return {"short": m["n_words"] < 50,
            "repetitive": 100 * m["n_repeat_words"] > 50 * m["n_words"],
            "symbols": 10 * m["n_symbols"] > m["word_chars"],
            "copied_lines": 5 * m["n_dup_lines"] > m["n_words"]}


def borderline(m):
    """Whether a text comes within half or so of breaking a rule."""
    return ((m["n_words"] < 75) | (100 * m["n_repeat_words"] > 35 * m["n_words"]) | (20 * m["n_symbols"] > m["word_chars"])
            | (10 * m["n_dup_lines"] > m["n_words"]))


def host_verdicts(work: Workspace, judged: DataFrame) -> DataFrame:
    """`host`, `host_failed` and `host_suspect` from one row per document with
    `host` and a boolean column for each rule.

    The prior has the hosts' mean failure share and the strength that explains
    how far their shares spread beyond chance (method of moments).
    """
    hosts = work.store(judged.groupBy("host").agg(F.count("*").alias("n"), *[
        F.sum(F.col(rule).cast("long")).alias(rule) for rule in HOST_LIMITS]), "hosts")
    moments = []
    for rule in HOST_LIMITS:
        share = F.col(rule) / F.col("n")
        moments += [F.avg(share).alias(f"{rule}_mean"), F.var_pop(share).alias(f"{rule}_spread")]
    spread = hosts.agg(F.avg(1 / F.col("n")).alias("inverse"), *moments).first()  # one row
    failed = suspect = F.lit(False)
    for rule, limit in HOST_LIMITS.items():
        mean, chance = spread[f"{rule}_mean"] or 0.0, spread["inverse"] or 1.0
        by_chance = mean * (1 - mean)
        beyond = max((spread[f"{rule}_spread"] or 0.0) - by_chance * chance, 1e-6)
        strength = min(max(by_chance / beyond - 1, 2.0), 1000.0)
        share = (F.col(rule) + mean * strength) / (F.col("n") + strength)
        failed = failed | (share > limit)
        suspect = suspect | (share > mean + SUSPECT_DEVIATIONS * (by_chance / (strength + 1)) ** 0.5)
    return hosts.select("host", failed.alias("host_failed"), suspect.alias("host_suspect"))


def judge_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` as the struct `doc`, with its measures `m`, `base_failed` (short
    or repetitive) and `kept`: the document breaks no rule, its host does not fail
    and, if that is suspect, the document is not borderline.

    `docs` has text and source, the document's host. Null texts have no words.
    Documents without a source are judged on their own, and repeated rows stay separate.
    """
    measured = docs.select(F.struct("*").alias("doc"), text_measures(F.col("text").cast("string")).alias("m"),
                           F.col("source").cast("string").alias("host"))
    rules = broken_rules(F.col("m"))
    judged = measured.where("host is not null").select("host", *[broken.alias(rule) for rule, broken in rules.items()])
    verdicts = host_verdicts(Workspace(spark, "host_rules"), judged)
    base_failed = rules["short"] | rules["repetitive"]
    own_failed = base_failed | rules["symbols"] | rules["copied_lines"]
    return (measured.join(verdicts, "host", "left")
            .select("doc", "m", base_failed.alias("base_failed"),
                    (~own_failed & ~F.coalesce("host_failed", F.lit(False))
                     & ~(F.coalesce("host_suspect", F.lit(False)) & borderline(F.col("m")))).alias("kept")))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdicts of all documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    return judge_documents(spark, docs).select(F.col("doc.doc_id").cast("long").alias("doc_id"), "m.*", "base_failed", "kept")


def documents_passing_rules(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, with all their columns."""
    return judge_documents(spark, docs).where("kept").select("doc.*")
