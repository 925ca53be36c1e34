"""Language identification by compression.

A text compresses best with a dictionary of its own language. For every language
a zstandard dictionary holds raw excerpts of known texts. A text is encoded with
each of them, and the shortest code names its language, unless another language
comes almost as close.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import read_table

SAMPLE_TEXTS = 512  # known texts per language of which an excerpt is learned
EXCERPT_CHARS = 400
DICTIONARY_BYTES = 64_000
MOST_LANGUAGES = 1000
LEVEL = 6
PIECE_BYTES = 4096
NARROW = 0.01  # codes within this share of the shortest one leave the language open
GUESS_TYPE = "struct<closest: string, score: double, language: string>"

NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """The words of a text in lower case; empty if it has no letter."""
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def learn_dictionaries(known: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from `known` (text, language); rows with a null
    in either column teach nothing.

    Of each language, at most SAMPLE_TEXTS texts chosen by their hash give an
    excerpt of EXCERPT_CHARS characters from their inner part. More than
    MOST_LANGUAGES languages raise a ValueError, so what reaches the driver is bounded.
    """
    hashed = (known.select(F.col("language").cast("string").alias("language"), F.col("text").cast("string").alias("text"))
              .where("language is not null and text is not null").withColumn("h", F.xxhash64("text")))
    chosen = hashed.groupBy("language", F.pmod("h", F.lit(SAMPLE_TEXTS)).alias("slot")).agg(F.min("h").alias("h"))
    languages = hashed.select("language").distinct().limit(MOST_LANGUAGES + 1).count()
    if languages > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    inner = F.substring("text", F.floor(F.char_length("text") / 3).cast("int") + 1, F.lit(EXCERPT_CHARS))
    excerpts = (hashed.join(F.broadcast(chosen.select("language", "h")), ["language", "h"], "left_semi")
                .groupBy("language", "h").agg(F.min(inner).alias("excerpt")))
    parts: dict[str, list[bytes]] = {}
    for language, _, excerpt in sorted(map(tuple, excerpts.collect())):
        parts.setdefault(language, []).append(letters_only(excerpt))
    return {language: b"".join(texts)[:DICTIONARY_BYTES] for language, texts in parts.items()}


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for language, content in dictionaries:
        known = None
        if len(content) >= 8:  # shorter content cannot serve as a dictionary
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
        made.append((language, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                        write_checksum=False, write_dict_id=False)))
    return made


def guess(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str | None, float, str | None]:
    """(closest language, score, language or null if the margin is narrow).

    The whole text is encoded, piece by piece so that the dictionary stays near.
    Each byte by which a language's code is shorter doubles its odds in the score.
    Equal codes give the language that sorts first."""
    words = letters_only(text)
    if not words or not dictionaries:
        return None, 0.0, None
    pieces = [words[at:at + PIECE_BYTES] for at in range(0, len(words), PIECE_BYTES)]
    sizes = sorted((sum(len(encoder.compress(piece)) for piece in pieces), language)
                   for language, encoder in compressors(dictionaries))
    shortest, closest = sizes[0]
    score = 1 / sum(2.0 ** max(shortest - size, -1000) for size, _ in sizes)
    narrow = len(sizes) > 1 and sizes[1][0] - shortest < NARROW * shortest
    return closest, score, None if narrow else closest


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """`docs` (with a column text) as the struct `doc`, with `closest`, `score`
    (0 to 1) and `language`, which is null where the margin is narrow.

    Texts that are null or without a letter have null languages and score 0."""
    known = tuple(sorted(dictionaries.items()))

    @F.arrow_udf(GUESS_TYPE)
    def guessed(texts: pa.Array) -> pa.Array:
        rows = [guess(text.as_py(), known) for text in texts]
        kinds = {"closest": pa.string(), "score": pa.float64(), "language": pa.string()}
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())],
                                          names=list(kinds))

    return docs.select(F.struct("*").alias("doc"), guessed(F.col("text").cast("string")).alias("g")).select("doc", "g.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    `lang_pred` is the closest language, `und` for texts without a letter;
    `language` is null where another language is almost as close."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    dictionaries = learn_dictionaries(docs.where(~held_out).select("text", F.col("lang").alias("language")))
    guesses = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), dictionaries)
    return guesses.select("doc.doc_id", "doc.held_out", F.coalesce("closest", F.lit("und")).alias("lang_pred"), "score", "language")
