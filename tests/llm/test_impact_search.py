import math

import numpy as np

from quayside.llm.impact_search import ImpactIndex, embedding_matches, query_batches, top_matches


def plain_matches(rows, every, k=5):
    """(query_id, rank, vec_id, score) by scoring all pairs."""
    out = []
    for at, (query_id, query) in enumerate(rows):
        if query_id % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, vector)), vec_id)
                            for other, (vec_id, vector) in enumerate(rows) if other != at)
            out += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_embeddings(spark, sf001):
    rows = [(row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
            for row in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_matches(spark, sf001).collect())) == plain_matches(rows, 50)


def test_search_stops_early_and_stays_exact():
    rng = np.random.default_rng(2)
    centres = rng.integers(-100, 100, (20, 32))
    vectors = centres[rng.integers(0, 20, 4000)] + rng.integers(-9, 10, (4000, 32))
    vectors[100:1500] = vectors[100]  # many ties
    index = ImpactIndex(np.arange(4000), np.arange(4000)[::-1].copy(), vectors)
    for row in range(0, 4000, 97):
        scores = vectors @ vectors[row]
        expected = sorted((-s, 3999 - i) for i, s in enumerate(scores.tolist()) if i != row)[:5]
        assert index.search(vectors[row], row, 5) == [(-s, i) for s, i in expected]


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, []), (3, None), (4, [-5, -5, 7]), (None, [9])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    valid = [row for row in rows if None not in row]
    for blocks in (2, 100):
        found = top_matches(spark, frame, "vec_id % 2 = 0", block_rows=blocks, query_rows=2).collect()
        assert sorted(map(tuple, found)) == plain_matches(valid, 2)
    assert top_matches(spark, frame.where("false"), "vec_id % 2 = 0").count() == 0


def test_queries_repeated_for_each_block_are_not_broadcast(spark):
    frame = spark.range(200).selectExpr("id as vec_id", "array(id, 200 - id) as vector")
    found = top_matches(spark, frame, "vec_id % 2 = 0", block_rows=20, query_rows=10)
    assert found.count() == 500
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_batches_grow_with_the_number_of_blocks():
    assert query_batches(0, 1, 256, 16384) == 1
    assert query_batches(1000, 4, 256, 16384) == 4
    assert query_batches(12_000, 37, 256, 16384) == 14
    assert query_batches(600_000, 1850, 256, 16384) == 37  # none holds more than 16,384
