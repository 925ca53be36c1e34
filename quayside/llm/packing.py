"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.token_chunks import ChunkCounter, default_tokenizer, shared_encoder, text_slices
from quayside.session import read_table

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PACKED_SCHEMA = "doc_id long, piece int, start long, length int, bin long, capacity int, offset int"


# Attention costs as much as all other work on a token at this sequence length.
ATTENTION_LENGTH = 16_384
HANDLING_TOKENS = 256  # what starting one more sequence costs, in tokens


def sequence_cost(length: int) -> float:
    """Work on a sequence in tokens. Short sequences pay for being many and long
    ones for attention, which grows with the square of the length."""
    return length + length ** 2 / ATTENTION_LENGTH + HANDLING_TOKENS


def best_fit(lengths: Sequence[int], capacities: Sequence[int],
             cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int], list[int]]:
    """(bin, offset) of every piece and each bin's final capacity.

    Longest pieces first, each into the open bin that it fills best. If none
    has room, the bin size with the least cost per token that the remaining
    pieces can still put in it is opened. In the end every bin shrinks to the
    smallest permitted length that holds its contents. No length may exceed
    the largest capacity.
    """
    capacities = sorted(capacities)
    left = int(sum(lengths))
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    used: list[int] = []
    rooms: list[int] = []  # the distinct free rooms, ascending
    with_room: dict[int, list[int]] = {}
    for piece in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        length = int(lengths[piece])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            target = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: (cost(c) / min(c, left), c))
            target = len(used)
            used.append(0)
        bins[piece], offsets[piece] = target, used[target]
        used[target] += length
        left -= length
        if room > length:
            if room - length not in with_room:
                insort(rooms, room - length)
                with_room[room - length] = []
            with_room[room - length].append(target)
    return bins, offsets, [capacities[bisect_left(capacities, n)] for n in used]


def pack_documents(docs: DataFrame, tokenizer: str, capacities: Sequence[int] = SEQUENCE_LENGTHS,
                   pool: int = 100_000, max_chunks: int = 1_200_000) -> DataFrame:
    """Places every token of `docs` (doc_id, text) in one sequence.

    A document has its text's tokens and one end token, so null and empty
    texts have length 1. Longer documents than the largest permitted length
    are cut into pieces. Each task packs the rows it reads in pools of `pool`
    documents; nothing is shuffled, and the parts of a bin always come from
    one pool. Columns: the piece's first token (`start`) and `length` in its
    document, its `bin`, that bin's `capacity` and the `offset` in it. A worker
    remembers the lengths of up to `max_chunks` words.
    """
    most = max(capacities)

    def pack(batches):
        counter, task = shared_encoder(tokenizer, ChunkCounter, max_chunks), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        opened = 0

        def packed(opened):
            size = np.array(sizes, np.int64)
            pieces = -(-size // most)
            owner = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(size[owner] - piece * most, most)
            bins, offsets, final = best_fit(length.tolist(), capacities)
            bins = np.array(bins)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * most), "length": pa.array(length, pa.int32()),
                "bin": pa.array((task << 36) + opened + bins), "capacity": pa.array(np.array(final)[bins], pa.int32()),
                "offset": pa.array(offsets, pa.int32())}), len(final)

        for batch in batches:
            names, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start, stop in text_slices(texts):
                doc_ids += names[start:stop]
                sizes += [size + 1 for size in counter.encode(texts[start:stop])]
                if len(sizes) >= pool:
                    rows, count = packed(opened)
                    yield rows
                    doc_ids, sizes, opened = [], [], opened + count
        if sizes:
            yield packed(opened)[0]

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(pack, PACKED_SCHEMA))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer or default_tokenizer())
