import re
from collections import Counter, defaultdict

import numpy as np
from llm.llm_rows import TEXTS, documents, empty

import corpus_pipeline
from quayside.llm.host_rules import documents_passing_rules, judge_documents, measure_text
from quayside.llm.importance_sampling import document_quality_draw, draw_documents, drawn_documents, kth_largest
from quayside.llm.toxic_spans import WORD, document_toxicity, fit_tagger, marginals, score_toxicity


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures():
    rng = np.random.default_rng(6)
    texts = TEXTS + ["".join(rng.choice(list("ab# \n\t|é"), 80)) for _ in range(300)]
    assert [measure_text(text) for text in texts] == [plain_measures(text) for text in texts]


def test_a_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "too short", "bad") for i in range(200)]
    rows += [(1000 + i, f"{good} {i}" if i % 20 else "too short", f"fine{i % 10}") for i in range(400)]
    rows += [(2000, "too short", "single"), (2001, good, "single"), (2002, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {row["doc_id"] for row in documents_passing_rules(spark, docs).collect()}
    assert kept == {i for i, text, host in rows if host != "bad" and text != "too short"}


def test_junk_on_a_mixed_host_goes_alone(spark):
    # Made-up texts: one full of symbols, one with the same short line over and over between other words.
    good = " ".join(f"word{i}" for i in range(60))
    symbols = " ".join(f"w{i}#$%" for i in range(60))
    copied = "\n".join(f"only{i} a{i}\nmore" for i in range(40))
    texts = {0: symbols, 1: copied}
    rows = [(i, texts.get(i % 10, good), "mixed" if i < 100 else None) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = judge_documents(spark, docs).select("doc.doc_id", "base_failed", "kept").collect()
    assert not any(row["base_failed"] for row in judged)
    assert {row["doc_id"] for row in judged if row["kept"]} == {i for i, text, _ in rows if text == good}


def test_a_host_that_stands_out_loses_its_borderline_documents(spark):
    """Of one host's documents a quarter is too short, elsewhere one in twenty."""
    good, middling = (" ".join(f"word{i}" for i in range(count)) for count in (100, 60))
    rows = [(host * 1000 + i, "too short" if i % (4 if host == 0 else 20) == 0 else middling if i % 3 == 0 else good, f"host{host}")
            for host in range(12) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {row["doc_id"] for row in documents_passing_rules(spark, docs).collect()}
    assert kept == {i for i, text, host in rows if text == good or (text == middling and host != "host0")}


def test_rules_on_odd_rows(spark):
    docs = documents(spark)
    assert judge_documents(spark, docs).count() == docs.count()
    assert documents_passing_rules(spark, docs).columns == docs.columns
    assert judge_documents(spark, empty(docs)).count() == 0


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    scores, move = rng.normal(size=(1, 6)), rng.normal(size=(2, 2))
    valid = np.array([[True] * 5 + [False]])
    total, toxic, pairs = 0.0, np.zeros(5), np.zeros((2, 2))
    for tagging in range(32):
        tags = [tagging >> i & 1 for i in range(5)]
        weight = np.exp(sum(scores[0, i] * tag for i, tag in enumerate(tags)) + sum(move[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        toxic += weight * np.array(tags)
        for a, b in zip(tags, tags[1:]):
            pairs[a, b] += weight
    found, moves = marginals(scores * valid, valid, move)
    assert np.allclose(found[0, :5], toxic / total) and np.allclose(moves, pairs / total)


def test_tagger_finds_the_offending_words():
    # Made-up texts; "grubl..." stands for an insult.
    rng = np.random.default_rng(8)
    texts, labels = [], []
    for i in range(400):
        words = [f"w{n}" for n in rng.integers(0, 300, 40)]
        if i % 5 == 0:
            words[int(rng.integers(40))] = f"grubl{rng.integers(50)},"
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    tagger = fit_tagger(texts, labels)
    text = "w1 w2 Grublish! w3"
    toxic = tagger.tag([WORD.findall(text)])[0]
    assert (toxic > 0.5).tolist() == [False, False, True, False]
    assert tagger.score(toxic) > 0.5 > tagger.score(tagger.tag([["w1", "w2"]])[0])


def test_tagger_learns_the_words_of_a_rare_language():
    # Made-up texts; "grubl" and "zworf..." stand for insults. Few toxic documents are in the second language.
    rng = np.random.default_rng(3)

    def text(i, toxic):
        rare = i % 67 == 0
        words = [f"{'v' if rare else 'w'}{n}" for n in rng.integers(0, 300, 40)]
        if toxic:
            words[int(rng.integers(40))] = f"zworf{rng.integers(9)}" if rare else "grubl"
        return " ".join(words)

    labels = [int(i % 5 == 0) for i in range(3000)]
    texts = [text(i // 5 if label else i, label) for i, label in enumerate(labels)]
    copied = "v1 " + " ".join(f"once{n}" for n in range(40))
    tagger = fit_tagger(texts + [f"{copied} {i}" for i in range(12)], labels + [1] * 12)

    def score(words):
        return tagger.score(tagger.tag([words.split()])[0])

    assert score("v1 v2 zworf3 v4") > 0.5 and score("w1 w2 grubl w4") > 0.5
    assert score("v1 v2 v3 v4") < 0.5 and score("w1 once7 w3 w4") < 0.5  # copies alone make no word toxic


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = {row["doc_id"]: row["toxic"] for row in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [row for row in document_toxicity(spark, sf01).collect() if row["held_out"] and row["doc_id"] in labels]
    right = Counter((labels[row["doc_id"]], row["predicted"]) for row in rows)
    assert right[0, 0] >= 0.97 * (right[0, 0] + right[0, 1])
    assert right[1, 1] >= 0.6 * (right[1, 0] + right[1, 1])


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1), (4, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, empty(labels)):
        rows = score_toxicity(docs, known).collect()
        assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert score_toxicity(empty(docs), labels).count() == 0


def test_draw_keeps_good_and_drops_bad_documents(spark, sf01):
    labels = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    found = Counter((labels[row["doc_id"]], row["kept"]) for row in document_quality_draw(spark, sf01).collect() if row["doc_id"] in labels)
    assert found[1, True] >= 0.99 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.95 * (found[0, True] + found[0, False])


def test_draw_of_documents_whose_labels_were_hidden(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    hidden = {row["doc_id"]: row["quality"] for row in labels.collect() if row["doc_id"] % 5 == 0}
    drawn = {row["doc_id"] for row in drawn_documents(spark, docs, labels.where("doc_id % 5 != 0")).select("doc_id").collect()}
    good, bad = ([doc_id for doc_id, quality in hidden.items() if quality == wanted] for wanted in (1, 0))
    assert len(drawn.intersection(good)) >= 0.97 * len(good) and len(drawn.intersection(bad)) <= 0.1 * len(bad)


def test_kth_largest(spark):
    values = [float(i % 700) ** 3 for i in range(3000)] + [-1e9]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 5, 1500, 3001):
        assert kth_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(frame.where("false"), "v", 1) is None


def test_draw_of_odd_rows(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(3, 1, None), (4, None, 1), (None, 1, 1), (5, 1, 0), (11, 0, 0)], "doc_id long, quality int, toxic int")
    assert draw_documents(spark, docs, labels).count() == docs.count()
    assert drawn_documents(spark, docs, empty(labels)).count() == docs.count()
    assert drawn_documents(spark, docs, labels).columns == docs.columns
    assert draw_documents(spark, empty(docs), labels).count() == 0


def test_pipeline_packs_what_every_stage_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, sf001)
        assert left.columns == docs.columns and 0 < left.count() <= before.count()
    packed = corpus_pipeline.run(spark, sf001)
    assert {row[0] for row in packed.select("doc_id").collect()} == {row["doc_id"] for row in left.collect()}
