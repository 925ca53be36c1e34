"""Byte-level BPE ids of whole texts, with each distinct word encoded once.

A byte-level BPE splits a text before every single space that stands between
two visible characters, whatever surrounds it. So a text's ids are the ids of
its space-separated chunks in a row, and a worker may keep each chunk's ids.
"""

from __future__ import annotations

import os
import re

import numpy as np

INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = re.compile(r" (?:\s|(?<=\s ))")  # begins with a plain space, which is found fast


class ChunkEncoder:
    """Encodes texts with a tokenizers file; ids are little-endian uint32.

    `max_chunks` bounds the remembered chunks of a worker; beyond it the
    memory starts anew, which costs time but changes no id. As in the library,
    a special token spelled out in a text gives that token's id, unless
    `special_as_text` makes it ordinary text.
    """

    nothing = b""

    def __init__(self, path: str, max_chunks: int = 1_200_000, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocab.values()) + 1, np.int64)
        self.opens = np.zeros(len(self.widths), bool)
        for token, at in vocab.items():
            self.widths[at] = len(token)  # one character stands for one byte
            self.opens[at] = token.startswith("\u0120")  # stands for a space
        for at, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[at] = len(token.content.encode())
        self.max_chunks = max_chunks
        self.known: dict[str, bytes] = {}

    def _encode_alone(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Encodes unseen chunks (each follows a space) in joined runs."""
        for at in range(0, len(chunks), 2000):
            run = chunks[at:at + 2000]
            ids = np.array(self.tokenizer.encode(" " + " ".join(run), add_special_tokens=False).ids, "<u4")
            starts = np.nonzero(self.opens[ids])[0]
            if len(starts) == len(run):  # no chunk has a space inside
                self._keep(run, ids, np.append(starts[1:], len(ids)))
                continue
            ends = np.cumsum([len(chunk.encode()) + 1 for chunk in run])
            self._keep(run, ids, np.searchsorted(np.cumsum(self.widths[ids]), ends, side="left") + 1)

    def _keep(self, run: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        """Remembers the chunks of a run; the ids of each end before its cut."""
        data, start = ids.tobytes(), 0
        for chunk, cut in zip(run, cuts.tolist()):
            self.known[chunk] = data[4 * start:4 * cut]
            start = cut

    def _joined(self, first: bytes, rest) -> bytes:
        return first + b"".join(rest)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null and empty texts have none."""
        parts = [[] if not text else INNER_SPACE.split(text) if SPACE_RUN.search(text)
                 else text.split(" ") for text in texts]
        firsts = [part.pop(0) if part else None for part in parts]
        needed = set().union(*parts)
        fresh = needed.difference(self.known)
        if len(self.known) + len(fresh) > self.max_chunks:
            self.known = {chunk: self.known[chunk] for chunk in needed.difference(fresh)}
        # White space at an edge could merge with the next chunk's space.
        joined = [chunk for chunk in fresh if chunk and chunk.strip() == chunk]
        if len(joined) < len(fresh):
            for chunk in fresh.difference(joined):
                self.known[chunk] = self._encode_alone(" " + chunk)
        self._learn(joined)
        known = self.known.__getitem__
        return [self.nothing if first is None else self._joined(self._encode_alone(first), map(known, part))
                for first, part in zip(firsts, parts)]


class ChunkCounter(ChunkEncoder):
    """As ChunkEncoder, but gives and remembers only the number of ids."""

    nothing = 0

    def _encode_alone(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _keep(self, run: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        self.known.update(zip(run, np.diff(cuts, prepend=0).tolist()))

    def _joined(self, first: int, rest) -> int:
        return first + sum(rest)


_encoders: dict[tuple[type, str, int], ChunkEncoder] = {}


def shared_encoder(path: str, kind: type = ChunkEncoder, max_chunks: int = 1_200_000) -> ChunkEncoder:
    """One encoder of each kind and size per worker process and tokenizer file."""
    if (kind, path, max_chunks) not in _encoders:
        _encoders[kind, path, max_chunks] = kind(path, max_chunks)
    return _encoders[kind, path, max_chunks]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_slices(texts: list[str | None], most_chars: int = 2_000_000):
    """Ranges of neighbouring texts that hold about `most_chars` together."""
    start, held = 0, 0
    for at, text in enumerate(texts):
        held += len(text or "")
        if held >= most_chars:
            yield start, at + 1
            start, held = at + 1, 0
    if start < len(texts):
        yield start, len(texts)
