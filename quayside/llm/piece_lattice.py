"""Unigram encoding and decoding with the pieces of a SentencePiece model.

The pieces lie in a double-array trie over bytes. For many distinct words at
once, a Viterbi search follows the trie from every reachable position and keeps
the segmentation with the highest sum of log scores. Characters without a
piece fall back to byte pieces. Spaces are written as a marker, with one more
in front of the text, so decoding restores every text without that marker.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.token_chunks import text_slices
from quayside.session import read_table

MARKER = "▁"
WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
UNKNOWN_PENALTY = 10.0


class DoubleArray:
    """A trie in two arrays: the child of state s over byte b is at
    base[s] + b + 1 if check there names s. `value` holds piece ids or -1."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        room = 3 * len(children) + 70_000
        base, check, value = [0] * room, [-1] * room, [-1] * room
        # Single children fill the first gap; families start near the last one placed.
        check[0], free, family, place, queue = -2, 257, 257, {0: 0}, [0]
        for node in queue:
            if not children[node]:
                continue
            labels = sorted(children[node])
            while check[free] != -1:
                free += 1
            at = (free if len(labels) == 1 else max(free, family)) - labels[0] - 1
            while any(check[at + label + 1] != -1 for label in labels):
                at += 1
            if len(labels) > 1:
                family = at + labels[0] + 1
            state = place[node]
            base[state] = at
            for label in labels:
                child, slot = children[node][label], at + label + 1
                check[slot], value[slot], place[child] = state, values[child], slot
                queue.append(child)
        self.base, self.check, self.value = (np.array(a + [fill] * 257, np.int32)
                                             for a, fill in ((base, 0), (check, -1), (value, -1)))
        self.depth = max(map(len, keys), default=0)


class PieceModel:
    """Pieces and log scores of a SentencePiece file.

    Unigram models store log scores. Models of merged pairs store the negated
    rank of each merge instead; by Zipf's law, a piece's log score is then
    taken as the negated logarithm of its rank.
    """

    def __init__(self, path: str):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_file=path)
        count = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(count)]
        scores = np.array([source.get_score(i) for i in range(count)])
        normal = [i for i in range(count) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        if all(scores[i] == round(scores[i]) for i in normal):
            scores = -np.log(1.0 - scores)
        self.scores = scores
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in range(count) if source.is_byte(i)}
        self.unknown = float(min(scores[normal])) - UNKNOWN_PENALTY
        self.trie = DoubleArray({self.pieces[i].encode(): i for i in normal})
        # Words can be encoded one by one if no piece runs into the next word.
        self.by_word = not any(re.search(f"[^{MARKER}]{MARKER}", self.pieces[i]) for i in normal)
        self.surface = [b"" if source.is_control(i) else self.pieces[i].encode() for i in range(count)]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])

    def best_pieces(self, words: list[bytes]) -> list[list[int]]:
        """The best segmentation of each UTF-8 word as piece ids."""
        lengths = np.array([len(word) for word in words], np.int64)
        out: list[list[int]] = [[] for _ in words]
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):  # words of similar length share a grid of bounded size
            longest = max(8, 2 * int(lengths[order[start]]))
            stop = min(int(np.searchsorted(lengths[order], longest, side="right")), start + max(1, 4_000_000 // longest))
            part = order[start:stop]
            for at, ids in zip(part.tolist(), self._search([words[i] for i in part])):
                out[at] = ids
            start = stop
        return out

    def _search(self, words: list[bytes]) -> list[list[int]]:
        lengths = np.array([len(word) for word in words], np.int64)
        steps = int(lengths.max(initial=0))
        text = np.zeros((len(words), steps + 1), np.int32)
        text[np.arange(steps + 1) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        best = np.full((len(words), steps + 1), -np.inf)
        best[:, 0] = 0
        came, piece = np.zeros((len(words), steps + 1), np.int32), np.full((len(words), steps + 1), -1, np.int32)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        for at in range(steps):
            rows = np.nonzero((best[:, at] > -np.inf) & (lengths > at))[0]
            if not len(rows):
                continue
            lead = text[rows, at]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(rows), bool)
            live, state = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for depth in range(1, min(self.trie.depth, steps - at) + 1):
                following = base[state] + text[rows[live], at + depth - 1] + 1
                onward = (check[following] == state) & (lengths[rows[live]] >= at + depth)
                live, state = live[onward], following[onward]
                if not len(live):
                    break
                ends = value[state] >= 0
                self._reach(rows[live[ends]], at, depth, value[state[ends]], self.scores[value[state[ends]]], best, came, piece)
                single[live[ends & (width[live] == depth)]] = True
            for size in (1, 2, 3, 4):
                lone = rows[~single & (width == size)]
                if len(lone):
                    self._reach(lone, at, size, -1, self.unknown, best, came, piece)
        out = []
        for row, (word, length) in enumerate(zip(words, lengths.tolist())):
            ids, before, chosen = [], came[row].tolist(), piece[row].tolist()
            while length:
                start = before[length]
                if chosen[length] >= 0:
                    ids.append(chosen[length])
                else:
                    ids += [self.bytes.get(byte, 0) for byte in reversed(word[start:length])]
                length = start
            out.append(ids[::-1])
        return out

    @staticmethod
    def _reach(rows, at, size, ids, scores, best, came, piece):
        total = best[rows, at] + scores
        better = total > best[rows, at + size]
        rows = rows[better]
        best[rows, at + size], came[rows, at + size] = total[better], at
        piece[rows, at + size] = ids if np.isscalar(ids) else ids[better]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(MARKER, " ")[1:]


class PieceEncoder:
    """Encodes texts word by word and remembers up to `most` words."""

    def __init__(self, model: PieceModel, most: int = 800_000):
        self.model, self.most = model, most
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        parts = []
        for text in texts:
            words = (text or "").split(" ")
            if not text:
                words = []
            elif not self.model.by_word:
                words = [text.replace(" ", MARKER)]
            elif "" in words or MARKER in text:  # runs of markers may be one piece
                words = [word[1:] for word in WORD.findall(MARKER + text.replace(" ", MARKER))]
            parts.append(words)
        fresh = set(chain.from_iterable(parts)).difference(self.known)
        if len(self.known) + len(fresh) > self.most:
            self.known = {}
            fresh = set(chain.from_iterable(parts))
        words = list(fresh)
        for word, ids in zip(words, self.model.best_pieces([(MARKER + word).encode() for word in words])):
            self.known[word] = np.array(ids, np.int32).tobytes()
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.int32) for words in parts]


_encoders: dict[str, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_pieces, n_bytes (pieces that stand for single bytes), restored
    (decoding gives the text back) and the piece ids of every row of `docs`
    (doc_id, text). A marker character inside a text is read back as a space."""

    def encode(batches):
        if model not in _encoders:
            _encoders[model] = PieceEncoder(PieceModel(model))
        encoder = _encoders[model]
        single = np.zeros(len(encoder.model.pieces), bool)
        single[list(encoder.model.bytes.values())] = True
        for batch in batches:
            doc_ids, texts = batch["doc_id"], batch["text"].to_pylist()
            for start, stop in text_slices(texts):
                coded = encoder.encode(texts[start:stop])
                ends = np.cumsum([0, *map(len, coded)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.slice(start, stop - start), "n_pieces": pa.array(np.diff(ends)),
                    "n_bytes": pa.array([int(single[ids].sum()) for ids in coded], pa.int64()),
                    "restored": [encoder.model.decode(ids) == (text or "") for ids, text in zip(coded, texts[start:stop])],
                    "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(coded), pa.int32()))})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, n_pieces long, n_bytes long, restored boolean, pieces array<int>"))


def document_pieces(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """All documents as piece ids of the model file in the folder that
    TOKENIZER_DIR names."""
    return encode_pieces(read_table(spark, base, "documents"),
                         model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
