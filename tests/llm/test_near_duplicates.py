import random

import xxhash
from llm.llm_rows import TEXTS, documents, empty

from quayside.llm.near_duplicates import (RADIUS, covering_masks, near_duplicate_groups, one_per_group,
                                          text_fingerprint)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= RADIUS:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in prints}


def test_fingerprints():
    for text in TEXTS:
        assert text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_every_close_pair_shares_a_masked_value():
    masks = covering_masks(RADIUS)
    assert len(masks) == 7 and all(35 <= mask.bit_count() <= 37 for mask in masks)
    for a in range(64):
        for b in range(64):
            assert any(not mask & (1 << a | 1 << b) for mask in masks)


def test_groups_equal_those_of_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rng = random.Random(4)
    texts = {row["doc_id"]: row["text"] for row in docs}
    for n in range(60):  # made-up near copies of one long text
        words = docs[0]["text"].split() + docs[5]["text"].split()
        words[rng.randrange(len(words))] = f"changed{n}"
        texts[10_000 + n] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row for row in near_duplicate_groups(spark, frame).collect()}
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    groups = plain_groups(prints)
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    kept = one_per_group(spark, frame)
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(groups.values()))


def test_odd_rows(spark):
    docs = documents(spark)
    rows = near_duplicate_groups(spark, docs).collect()
    assert len(rows) == docs.count()
    assert {row["component_id"] for row in rows if row["doc_id"] in (0, 1, 2)} == {0}
    kept = one_per_group(spark, docs)
    assert kept.columns == docs.columns
    ids = [row["doc_id"] for row in kept.collect()]
    assert ids.count(3) == 1 and ids.count(None) == 1 and {12, 13, 14} & set(ids) == {12}
    assert near_duplicate_groups(spark, empty(docs)).count() == 0 and one_per_group(spark, empty(docs)).count() == 0
