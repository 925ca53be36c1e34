import zlib
from collections import Counter, defaultdict

from llm.llm_rows import documents, empty

from quayside.llm.sharding import balanced_shards, document_shards


def check_slots(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_documents_have_even_shards_and_copies_stay_together(spark, sf01):
    rows = document_shards(spark, sf01).collect()
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    load, groups = Counter(), defaultdict(set)
    for row in rows:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        load[row["shard"]] += row["size"]
        groups[data].add(row["shard"])
    check_slots(rows)
    assert len(load) == 16 and max(load.values()) < 1.03 * sum(load.values()) / 16
    assert sum(len(shards) > 1 for shards in groups.values()) == 0


def test_a_group_larger_than_a_shard_fills_few_shards(spark):
    rows = [(i, 10, "hot" if i % 3 == 0 else f"pair{i // 6}" if i % 3 == 1 else None) for i in range(6000)]
    nodes = spark.createDataFrame(rows, "id long, size long, link string")
    found = balanced_shards(spark, nodes, shards=8).collect()
    check_slots(found)
    load = Counter(row["shard"] for row in found)
    assert max(load.values()) - min(load.values()) <= 30
    hot = Counter(row["shard"] for row in found if row["link"] == "hot")
    assert sum(sorted(hot.values())[-3:]) > 1900
    pairs = defaultdict(set)
    for row in found:
        if row["link"] not in (None, "hot"):
            pairs[row["link"]].add(row["shard"])
    assert sum(len(shards) > 1 for shards in pairs.values()) < 0.05 * len(pairs)


def test_odd_rows(spark):
    nodes = documents(spark).selectExpr("doc_id", "coalesce(octet_length(text), 0) + 1L as size", "text as link", "row", "shard",
                                        "fp as bucket", "fp as bytes", "fp as members", "fp as level")
    for frame in (nodes, empty(nodes)):
        found = balanced_shards(spark, frame).collect()
        assert sorted(str(row["doc_id"]) for row in found) == sorted(str(row["doc_id"]) for row in frame.collect())
        check_slots(found)


def test_linked_documents_are_cut_less_than_by_chance(spark):
    """Cut links against a plain greedy pass that puts each group into the emptiest shard."""
    sizes = [3 + i % 7 for i in range(300)]
    rows = [(f"group{group}", 1 + member) for group, members in enumerate(sizes) for member in range(members)]
    found = balanced_shards(spark, spark.createDataFrame(rows, "link string, size long"), shards=8).collect()
    load, plain = Counter(), [0] * 8
    groups = defaultdict(Counter)
    for row in found:
        load[row["shard"]] += row["size"]
        groups[row["link"]][row["shard"]] += 1
    for members in sorted(sizes, reverse=True):
        plain[plain.index(min(plain))] += members * (members + 1) // 2
    apart = sum(sum(shards.values()) ** 2 - sum(n * n for n in shards.values()) for shards in groups.values()) / 2
    assert apart < 0.35 * sum(n * (n - 1) / 2 for n in sizes)  # the greedy pass cuts none, chance seven in eight
    assert max(load.values()) - min(load.values()) <= max(plain) - min(plain) + 30
