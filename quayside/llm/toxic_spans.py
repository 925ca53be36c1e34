"""Toxic spans by a linear-chain conditional random field.

Documents are labelled as a whole. In a bounded sample of labelled documents,
words with a part that hardly occurs outside toxic documents are labelled
toxic. A random field with two states learns from these word sequences how far
to trust such parts, by the number of toxic documents that have them, and how
toxic words follow each other. Its forward-backward marginals tag the words of
every document, and a logistic curve turns a document's highest marginal and
expected number of toxic words into its score.
"""

from __future__ import annotations

import re
from heapq import nsmallest
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.token_chunks import text_slices
from quayside.session import read_table

WORD = re.compile(r"[^ \t\n\v\f\r]+")
PUNCTUATION = ".,;:!?\"'()[]{}<>-–—…*#%&$|/\\"
STEPS = 64  # words in a sequence
PART = 5  # characters
LEVELS = 10
EVIDENCE = 8.0  # least log-likelihood ratio against chance
TOXIC_SAMPLE, CLEAN_SAMPLE = 1000, 4000  # most labelled documents that are fitted
RESULT = "struct<score: double, spans: array<struct<start: int, end: int>>>"


def word_parts(word: str) -> list[str]:
    """The whole word and its runs of five characters, edges marked."""
    word = f"^{word.lower().strip(PUNCTUATION)}$"
    return [word, *{word[i:i + PART] for i in range(len(word) - PART + 1)}]


def marginals(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray):
    """P(toxic) of every word, and the expected transitions of all sequences.

    `scores` (sequences x steps) holds the log-odds that a word itself gives,
    `transitions` the 2 x 2 log weights of neighbouring states.
    """
    count, steps = scores.shape
    weight, move = np.exp(np.clip(scores, -30, 30)), np.exp(transitions)
    forward, backward = np.ones((steps, count, 2)), np.ones((steps, count, 2))
    forward[0, :, 1] = weight[:, 0]
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = forward[t - 1] @ move
        now[:, 1] *= weight[:, t]
        forward[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        after = backward[t + 1] * np.stack([np.ones(count), weight[:, t + 1]], axis=1)
        now = after @ move.T
        backward[t] = np.where(valid[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = forward * backward
    toxic = (both[..., 1] / both.sum(axis=2)).T * valid
    pair = forward[:-1, :, :, None] * move * (backward[1:] * np.stack([np.ones((steps - 1, count)), weight.T[1:]], axis=2))[:, :, None, :]
    pair *= (valid.T[1:] / pair.sum(axis=(2, 3)))[:, :, None, None]
    return toxic, pair.sum(axis=(0, 1))


def in_sequences(lengths: list[int]) -> tuple[np.ndarray, int]:
    """Place of every word in a grid of sequences, and the number of these.
    Each document starts a new sequence."""
    lengths = np.asarray(lengths, np.int64)
    rows = -(-lengths // STEPS)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat((np.cumsum(rows) - rows) * STEPS, lengths) + inside, int(rows.sum())


class WordLevels(dict):
    """The level of the strongest part of each word, found when first asked for."""

    def __init__(self, parts: dict[str, int], most: int = 500_000):
        super().__init__()
        self.parts, self.most = parts, most

    def __missing__(self, word: str) -> int:
        level = max(map(self.parts.get, word_parts(word), repeat(0)))
        if len(self) >= self.most:
            self.clear()
        self[word] = level
        return level


class ToxicTagger:
    """Levels of word parts, the log-odds of each level, the log weights of
    state changes, and the curve of the scores."""

    def __init__(self, parts: dict[str, int], weights: np.ndarray, transitions: np.ndarray):
        self.parts, self.weights, self.transitions = parts, weights, transitions
        self.curve = np.array([-4.0, 8.0, 0.0])
        self.words: WordLevels | None = None

    def tag(self, documents: list[list[str]]) -> list[np.ndarray]:
        """P(toxic) of every word of each document."""
        self.words = self.words or WordLevels(self.parts)
        lengths = [len(words) for words in documents]
        place, rows = in_sequences(lengths)
        if not rows:
            return [np.zeros(0) for _ in documents]
        grid, valid = np.zeros(rows * STEPS), np.zeros(rows * STEPS, bool)
        grid[place] = self.weights[list(map(self.words.__getitem__, chain.from_iterable(documents)))]
        valid[place] = True
        toxic, _ = marginals(grid.reshape(-1, STEPS), valid.reshape(-1, STEPS), self.transitions)
        return np.split(toxic.reshape(-1)[place], np.cumsum(lengths)[:-1])

    def evidence(self, toxic: np.ndarray) -> tuple[float, float, float]:
        return 1.0, float(toxic.max(initial=0)), float(np.log1p(toxic[toxic > 0.05].sum()))

    def score(self, toxic: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve @ self.evidence(toxic), -30, 30))))


def without_copies(documents: list[list[str]], labels: np.ndarray, size: int = 3, most: int = 16) -> list[int]:
    """Places of the documents that are no near copies of earlier ones with the
    same label. Copies share the `most` smallest hashes of their word windows;
    counted one by one, they would make every rare word in them look telling."""
    kept, seen = [], {label: set() for label in set(labels.tolist())}
    for i, words in enumerate(documents):
        windows = {crc32(" ".join(words[at:at + size]).encode()) for at in range(max(1, len(words) - size + 1))}
        sketch, known = nsmallest(most, windows), seen[int(labels[i])]
        if 2 * sum(value in known for value in sketch) <= len(sketch):
            kept.append(i)
        known.update(sketch)
    return kept


def toxic_parts(documents: list[list[str]], labels: np.ndarray) -> dict[str, int]:
    """Word parts found almost only in toxic documents, and in more of these
    than chance explains. How many that takes does not depend on the number of
    toxic documents, so the words of a rare language count as well. Each
    doubling of the number of toxic documents with a part is a level."""
    toxic: dict[str, int] = {}
    for words, label in zip(documents, labels):
        if label:
            for part in set(chain.from_iterable(map(word_parts, set(words)))):
                toxic[part] = toxic.get(part, 0) + 1
    toxic = {part: n for part, n in toxic.items() if n >= 3}
    clean = dict.fromkeys(toxic, 0)
    parts_of: dict[str, list[str]] = {}
    for words, label in zip(documents, labels):
        if not label:
            present = set()
            for word in set(words):
                if word not in parts_of:
                    parts_of[word] = [part for part in word_parts(word) if part in toxic]
                present.update(parts_of[word])
            for part in present:
                clean[part] += 1
    share = min(max(labels.mean(), 1e-9), 0.5) if len(labels) else 0.5

    def evidence(n: int, others: int) -> float:
        found = n / (n + others)
        return n * np.log(found / share) + (others * np.log((1 - found) / (1 - share)) if others else 0.0)

    return {part: min(LEVELS, n.bit_length() - 1) for part, n in toxic.items()
            if n >= 9 * clean[part] and evidence(n, clean[part]) >= EVIDENCE}


def fit_field(levels: np.ndarray, truth: np.ndarray, valid: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the levels and of state changes with the highest penalised
    likelihood for the labelled sequences. The weight of a level that
    does not occur follows from its neighbours that do."""
    weights, transitions, squares = np.zeros(LEVELS + 1), np.zeros((2, 2)), np.full(LEVELS + 5, 1e-8)
    follows = valid[:, 1:]
    observed = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        toxic, expected = marginals(weights[levels] * valid, valid, transitions)
        slope = np.concatenate([np.bincount(levels.reshape(-1), ((truth - toxic) * valid).reshape(-1), LEVELS + 1),
                                (observed - expected).reshape(-1)]) - 0.05 * np.concatenate([weights, transitions.reshape(-1)])
        squares += slope ** 2
        step = slope / np.sqrt(squares)
        weights, transitions = weights + step[:-4], transitions + step[-4:].reshape(2, 2)
    occurring = np.setdiff1d(levels[valid], [0])
    if len(occurring):
        weights[1:] = np.interp(np.arange(1, LEVELS + 1), occurring, weights[occurring])
    return weights, transitions


def fit_tagger(texts: list[str], labels: list[int], rounds: int = 60, sequences: int = 5_000) -> ToxicTagger:
    """Fits the random field and the score curve.

    Each half of the documents is labelled with parts found in the other half,
    so parts that are toxic by chance show up in clean documents. Near copies
    are left out, as they would lie in both halves. At most
    `sequences` word sequences are used, those with such parts first. Without
    toxic examples, no word is toxic.
    """
    labels = np.array(labels, np.int64)
    documents = [WORD.findall(text or "") for text in texts]
    kept = without_copies(documents, labels)
    texts, documents, labels = [texts[i] for i in kept], [documents[i] for i in kept], labels[kept]
    if labels.sum() < 2:
        return ToxicTagger({}, np.full(LEVELS + 1, -8.0), np.zeros((2, 2)))
    half = np.zeros(len(labels), np.int64)
    for label in (0, 1):
        half[labels == label] = np.arange((labels == label).sum()) % 2
    taggers, grids = [], []
    for side in (0, 1):
        own, other = np.nonzero(half == side)[0], np.nonzero(half != side)[0]
        tagger = ToxicTagger(toxic_parts([documents[i] for i in other], labels[other]), np.zeros(LEVELS + 1), np.zeros((2, 2)))
        taggers.append(tagger)
        found = WordLevels(tagger.parts)
        place, rows = in_sequences([len(documents[i]) for i in own])
        grid = np.zeros((3, rows * STEPS), np.int64)
        grid[0, place] = [found[word] for i in own for word in documents[i]]
        grid[1, place] = np.repeat(labels[own], [len(documents[i]) for i in own])
        grid[2, place] = 1
        grids.append(grid.reshape(3, -1, STEPS))
    levels, truth, valid = np.concatenate(grids, axis=1)
    kept = np.argsort(-levels.max(axis=1), kind="stable")[:sequences]
    levels, truth, valid = levels[kept], truth[kept] * (levels[kept] > 0), valid[kept] > 0
    weights, transitions = fit_field(levels, truth, valid, rounds)

    facts = np.zeros((len(documents), 3))
    for side, tagger in enumerate(taggers):
        tagger.weights, tagger.transitions = weights, transitions
        own = np.nonzero(half == side)[0]
        for start, stop in text_slices([texts[i] for i in own]):
            part = own[start:stop]
            facts[part] = [tagger.evidence(toxic) for toxic in tagger.tag([documents[i] for i in part])]
    curve = np.zeros(3)
    for _ in range(25):  # Newton steps with a weak pull to zero
        p = 1 / (1 + np.exp(-np.clip(facts @ curve, -30, 30)))
        slope = facts.T @ (labels - p) - 0.1 * curve
        curve = curve + np.linalg.solve((facts * (p * (1 - p))[:, None]).T @ facts + 0.1 * np.eye(3), slope)
    final = ToxicTagger(toxic_parts(documents, labels), weights, transitions)
    final.curve = curve
    return final


def tag_texts(tagger: ToxicTagger, text):
    """Column with each text's score and the character spans tagged toxic."""

    @F.arrow_udf(RESULT)
    def column(values: pa.Array) -> pa.Array:
        texts, out = values.to_pylist(), []
        for start, stop in text_slices(texts):
            for text, toxic in zip(texts[start:stop], tagger.tag([WORD.findall(t or "") for t in texts[start:stop]])):
                spans = []
                if (toxic >= 0.5).any():
                    spans = [{"start": m.start(), "end": m.end()} for m, p in zip(WORD.finditer(text), toxic) if p >= 0.5]
                out.append({"score": tagger.score(toxic), "spans": spans})
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return column(text)


def held_out(doc_id):
    """A fixed fifth of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(0)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, most: dict[int, int]) -> DataFrame:
    """(doc_id, text, label) of at most `most[label]` documents per label,
    chosen by a hash of their id. `labels` has doc_id and label; of several
    labels of one document the highest counts."""
    once = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = None
    for label, count in most.items():
        part = once.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
        chosen = part if chosen is None else chosen.union(part)
    return docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted and toxic character spans of
    every row of `docs` (doc_id, text). Null texts count as empty."""
    learned = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    sample = (labelled_sample(docs, learned, {1: TOXIC_SAMPLE, 0: CLEAN_SAMPLE})
              .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    tagger = fit_tagger([row["text"] or "" for row in sample], [row["label"] for row in sample])
    scored = docs.select("doc_id", tag_texts(tagger, F.col("text").cast("string")).alias("found"))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(read_table(spark, base, "documents").select("doc_id", "text"),
                          read_table(spark, base, "labels"))
