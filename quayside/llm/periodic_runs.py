"""Stretches of a text that repeat one passage over and over.

Words arrive in order and catchers watch for squares (a passage followed by
itself). A catcher stands over each completed block of 2^k words and looks for
that block 2 * 2^k to 4 * 2^k - 1 words later, which is where a square of such a
period must show it again. Every appended word completes one more suffix of each
block size to compare with. Fingerprints make a comparison take constant time,
and the words themselves confirm what they find. Neighbouring blocks that recur at
the same distance belong to squares that merge into one run.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
SPREAD = 0xD6E8FEB86659FD93
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"
COLLAPSED_TYPE = f"struct<runs: {RUN_TYPE}, text: string>"

_tables: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base` modulo 2^64."""
    if base not in _tables or len(_tables[base]) < count:
        factors = np.full(1 << count.bit_length(), base, np.uint64)
        factors[0] = 1
        _tables[base] = np.cumprod(factors)
    return _tables[base][:count]


class RunCatcher:
    """Runs of the words appended so far: stretches that keep their smallest
    period, are at least `exponent` (2 or more) periods and `least` words long and
    cannot be extended."""

    def __init__(self, exponent: int = 4, least: int = 6):
        self.exponent, self.least = exponent, least
        self.numbers: dict[bytes, int] = {}
        self.words = np.empty(0, np.int64)
        self.sums = np.zeros(1, np.uint64)
        self.watched: dict[int, int] = {}  # block size -> blocks compared with all their suffixes
        self.held: dict[int, dict[int, int]] = {}  # block size -> period -> first of the blocks that recur
        self.caught: dict[tuple[int, int], int] = {}  # (start, end) -> period

    def append(self, words: list[bytes]) -> None:
        numbers = self.numbers
        new = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
        values = (new.astype(np.uint64) + np.uint64(1)) * np.uint64(SPREAD)
        values = (values ^ (values >> np.uint64(31))) * np.uint64(SPREAD)
        weights = powers(BASE, len(self.words) + len(new))[len(self.words):]
        self.sums = np.append(self.sums, self.sums[-1] + np.cumsum(values * weights))
        self.words = np.append(self.words, new)
        for size in self._sizes():
            first, last = self.watched.get(size, 0), (len(self.words) + 1) // size - 4
            if last > first:
                ended, self.held[size] = self._compare(size, first, last, self.held.get(size, {}))
                self._confirm(size, ended, self.caught)
                self.watched[size] = last

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start and period."""
        caught = dict(self.caught)
        for size in self._sizes():
            first, last = self.watched.get(size, 0), len(self.words) // size
            ended, held = self._compare(size, first, last, self.held.get(size, {}))
            self._confirm(size, ended + [(period, start, last) for period, start in held.items()], caught)
        return sorted((start, end - start, period) for (start, end), period in caught.items())

    def _sizes(self):
        size = 1
        while size == 1 or 2 * size * self.exponent <= len(self.words):
            yield size
            size *= 2

    def _needed(self, period):
        """Words of a run that equal the one a period later."""
        return np.maximum(self.least, self.exponent * period) - period

    def _fingerprints(self, size: int, start: int, stop: int) -> np.ndarray:
        """Of the `size` words from each position in start..stop-1, 0 if the text ends before."""
        prints = np.zeros(stop - start, np.uint64)
        full = max(0, min(stop, len(self.words) - size + 1) - start)
        sums = self.sums[start + size:start + size + full] - self.sums[start:start + full]
        prints[:full] = sums * powers(INVERSE, start + full)[start:]
        return prints

    def _compare(self, size: int, first: int, last: int, held: dict[int, int]):
        """Looks for blocks first..last-1 among the suffixes that follow them.

        Returns (period, first block, end block) of the rows of neighbouring
        blocks that recurred at one distance and have ended, and the rows still
        going on at `last`."""
        count = last - first
        grid = self._fingerprints(size, first * size, (last + 3) * size).reshape(-1, size)
        periods, blocks = [], []
        for gap in (1, 2, 3) if size == 1 else (2, 3):
            same = grid[gap:gap + count] == grid[:count, :1]
            if same.any():
                column, row = np.nonzero(same.T)
                periods.append(gap * size + column)
                blocks.append(first + row)
        ended, going = [], {}
        if periods:
            period, block = np.concatenate(periods), np.concatenate(blocks)
            inside = block * size + period + size <= len(self.words)
            period, block = period[inside], block[inside]
            head = np.ones(len(block), bool)
            head[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1)
            start = np.flatnonzero(head)
            stop = np.append(start[1:], len(block)) - 1  # the last block of each row
            period, start, end = period[start], block[start], block[stop] + 1
            enough = (end - start) * size + 2 * (size - 1) >= self._needed(period)
            open_ends = (end == last) | (start == first)
            held = dict(held)
            for p, a, b in zip(*(part[enough | open_ends].tolist() for part in (period, start, end))):
                a = held.pop(p, a) if a == first else a
                if b == last:
                    going[p] = a
                else:
                    ended.append((p, a, b))
        return ended + [(p, a, first) for p, a in held.items()], going

    def _confirm(self, size: int, rows: list[tuple[int, int, int]], caught: dict[tuple[int, int], int]) -> None:
        """Adds the runs around rows of recurring blocks to `caught`."""
        if not rows:
            return
        # A multiple of a shorter period has the same run. Long runs of such periods hardly overlap.
        known = sorted((*run, period) for run, period in caught.items() if run[1] - run[0] >= 2 * size * self.exponent)
        for period, first, last in sorted(rows):
            needed = int(self._needed(period))
            if (last - first) * size + 2 * (size - 1) < needed:
                continue
            at = bisect_right(known, (first * size, len(self.words), len(self.words)))
            if any(last * size + period <= end and period % shorter == 0 for _, end, shorter in known[max(0, at - 2):at]):
                continue
            start, stop = max(0, (first - 1) * size), min(len(self.words) - period, (last + 1) * size)
            same = np.zeros(stop - start + 2, np.int8)
            same[1:-1] = self.words[start:stop] == self.words[start + period:stop + period]
            edges = np.flatnonzero(np.diff(same))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if b - a >= needed:
                    run = (start + a, start + b + period)
                    caught[run] = min(period, caught.get(run, period))


def collapse(text: str | None, exponent: int = 4, least: int = 6, block: int = 1 << 16):
    """The runs of a text, and its words joined by single spaces without the
    repeats: of each run only the first period stays."""
    words = (text or "").encode().split()
    catcher = RunCatcher(exponent, least)
    for at in range(0, len(words), block):
        catcher.append(words[at:at + block])
    runs = catcher.runs()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[at] for at in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """`docs` (with a column text) as the struct `doc`, with `runs` and the text
    without repeats as `collapsed`.

    A run is a stretch of words that keeps its smallest period, is at least
    `exponent` periods and `least` words long and cannot be extended. Words end at
    ASCII white space and compare exactly. Null and empty texts have no runs and an
    empty collapsed text. Every row is handled on its own, so repeated rows stay.
    """

    @F.arrow_udf(COLLAPSED_TYPE)
    def collapsed(texts: pa.Array) -> pa.Array:
        rows = [collapse(text.as_py(), exponent, least) for text in texts]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found, _ in rows]
        return pa.StructArray.from_arrays([
            pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
            pa.array([text for _, text in rows], pa.string())], names=["runs", "text"])

    return (docs.select(F.struct("*").alias("doc"), collapsed(F.col("text").cast("string")).alias("c"))
            .select("doc", F.col("c.runs").alias("runs"), F.col("c.text").alias("collapsed")))
