"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Documents are encoded in ascending doc_id order and stored in blocks. Within a
block, ids are replaced by their rank by frequency, so that common tokens take
one byte. A rank takes one to four data bytes; two bits per rank in a separate
stream of control bytes tell how many. Decoding looks every control byte up in
a table of byte positions and places all data bytes at once.

Blocks are rows of Parquet files, so writing is atomic and works on every
store that Spark reaches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace
from quayside.llm.token_chunks import default_tokenizer, shared_encoder, text_slices
from quayside.session import read_table

BLOCK_SCHEMA = ("part int, first_token long, doc_ids array<long>, lengths array<long>, "
                "ranked_ids binary, control binary, data binary")

# For each control byte: which of the 16 byte positions of four ranks are stored.
STORED_BYTES = np.array([[byte <= (control >> 2 * slot & 3) for slot in range(4) for byte in range(4)]
                         for control in range(256)])


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by descending frequency, control bytes, data bytes); equal
    frequencies are ordered by id."""
    if ids.max(initial=0) < 1 << 22:  # counting beats sorting for the ids of any usual vocabulary
        inverse, every = ids, np.bincount(ids)
        values = np.nonzero(every)[0]
        counts = every[values]
    else:
        values, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
        every = values
    order = np.lexsort((values, -counts))
    rank_of = np.zeros(len(every), "<u4")
    rank_of[values[order] if inverse is ids else order] = np.arange(len(values))
    ranks = rank_of[inverse]
    extra = (ranks >> 8 > 0).astype(np.uint8) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    slots = np.zeros(-len(ranks) % 4 + len(ranks), np.uint8)
    slots[:len(ranks)] = extra
    control = slots.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    kept = np.arange(4) <= extra[:, None]
    return values[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def decode_ids(ranked_ids: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` ids that encode_ids stored."""
    where = STORED_BYTES[np.frombuffer(control, np.uint8)].reshape(-1)[:4 * count]
    ranks = np.zeros(4 * count, np.uint8)
    ranks[where] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked_ids, "<u4")[ranks.view("<u4")]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      block_tokens: int = 1_000_000) -> None:
    """Encodes `docs` (doc_id, text) into block files below `path`.

    Null texts count as empty. Rows that share a doc_id, or have none, each
    stay a document of their own; rows without a doc_id come first.
    """
    schema = pa.schema([("part", pa.int32()), ("first_token", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("ranked_ids", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])

    def encode(batches):
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, written = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def block():
            ids = np.frombuffer(b"".join(coded), "<u4")
            ranked, control, data = encode_ids(ids)
            return pa.RecordBatch.from_pydict({
                "part": [part], "first_token": [written], "doc_ids": [doc_ids],
                "lengths": [[len(c) // 4 for c in coded]], "ranked_ids": [ranked],
                "control": [control], "data": [data]}, schema=schema)

        for batch in batches:
            names, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start, stop in text_slices(texts):
                for doc_id, ids in zip(names[start:stop], encoder.encode(texts[start:stop])):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= block_tokens:
                        yield block()
                        written, held, doc_ids, coded = written + held, 0, [], []
        if coded:
            yield block()

    # The row number only breaks up a doc_id that very many rows share.
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                 F.monotonically_increasing_id().alias("row"))
     .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .select("doc_id", "text").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 over its ids as little-endian uint32."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def decode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, ranked, control, data = (batch[c][row].as_py() for c in range(7))
                ends = np.cumsum(lengths)
                ids = decode_ids(ranked, control, data, int(ends[-1]))
                starts = ends - lengths
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "part": pa.array([part] * len(ends), pa.int32()),
                    "at": pa.array(first + starts), "n_tokens": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())})

    documents = blocks.mapInArrow(decode, "doc_id long, part int, at long, n_tokens long, ids_crc32 long")
    # One row per written partition, so this side stays small at every size.
    parts = (blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (documents.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, base: str, tokenizer: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Writes all documents as token files and returns each document's place
    in them, read back from the files."""
    path = f"{Workspace(spark, 'token_files').root}/blocks"
    write_token_files(read_table(spark, base, "documents"), path, tokenizer or default_tokenizer(), end_id)
    return read_token_files(spark, path)
