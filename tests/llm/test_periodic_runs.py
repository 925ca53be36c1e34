"""Runs against a plain search of all periods, and odd documents."""

from __future__ import annotations

import random

from llm.llm_rows import LONG, documents, empty

from quayside.llm.periodic_runs import RunCatcher, collapse, collapse_runs


def plain_runs(words, exponent=4, least=6):
    """Tries every period at every place; smallest period wins."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(least, exponent * period) and stop > start:
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def repetitive_words(rng, alphabet, length):
    words = []
    while len(words) < length:
        passage = [rng.choice(alphabet) for _ in range(rng.randint(1, 12))]
        words += passage * rng.choice([1, 1, 2, 4, 5, 9])
        words += passage[:rng.randrange(len(passage) + 1)]
    return words[:length]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for trial in range(600):
        words = repetitive_words(rng, [b"a", b"b", b"c"][:rng.randint(1, 3)], rng.randint(0, 90))
        exponent, least = rng.choice([(4, 6), (4, 6), (2, 2), (3, 5)])
        whole = RunCatcher(exponent, least)
        whole.append(words)
        assert whole.runs() == plain_runs(words, exponent, least), words


def test_runs_do_not_depend_on_how_words_arrive():
    rng = random.Random(6)
    for trial in range(15):
        words = repetitive_words(rng, [b"a", b"b", b"c"], rng.randint(1, 200))
        single, pieces = RunCatcher(), RunCatcher()
        for at, word in enumerate(words):
            single.append([word])
            if at % 37 == 0:
                assert single.runs() == plain_runs(words[:at + 1])
        for at in range(0, len(words), 23):
            pieces.append(words[at:at + 23])
        assert single.runs() == pieces.runs() == plain_runs(words)


def test_very_long_texts():
    assert collapse("x " * 300_000)[0] == [(0, 300_000, 1)]
    runs, text = collapse(" ".join(LONG.split()[:9000] * 5 + ["end"]))
    assert runs == [(0, 45_000, 9000)] and text == " ".join(LONG.split()[:9000] + ["end"])
    morse = ["ab"[bin(i).count("1") % 2] for i in range(1 << 15)]  # holds no passage three times in a row
    assert collapse(" ".join(morse))[0] == []


def test_documents_with_odd_rows(spark):
    docs = documents(spark)
    rows = collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row.doc.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        assert [tuple(run) for run in row.runs] == runs
        assert runs or row.collapsed == b" ".join(words).decode()
    assert {row.collapsed for row in rows if row.doc.text == "a b a b a b a b"} == {"a b"}
    assert collapse_runs(empty(docs)).collect() == []
