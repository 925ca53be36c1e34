import os

import numpy as np
import pytest
import sentencepiece
from llm.llm_rows import TEXTS, documents, empty

from quayside.llm.host_trust import FOLLOW, URL_RULES, judge_urls, page_verdicts, propagate
from quayside.llm.piece_lattice import MARKER, DoubleArray, PieceEncoder, PieceModel, encode_pieces
from quayside.llm.storage import Workspace


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


def plain_best(model, pieces, text):
    """The highest sum of scores over all segmentations."""
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            if (at := pieces.get(text[start:end])) is not None:
                best[end] = max(best[end], best[start] + model.scores[at])
        if text[end - 1] not in pieces:
            best[end] = max(best[end], best[end - 1] + model.unknown)
    return best[-1]


def test_trie():
    keys = {b"a": 3, b"ab": 1, b"\xff\x00": 2, b"abc": 0}
    trie = DoubleArray(keys)

    def find(key):
        state = 0
        for byte in key:
            after = trie.base[state] + byte + 1
            if trie.check[after] != state:
                return -1
            state = after
        return trie.value[state]

    assert {key: find(key) for key in keys} == keys
    assert find(b"\xff") == find(b"b") == find(b"abcd") == -1


def test_segmentations_are_the_best_and_read_back(model):
    rng = np.random.default_rng(9)
    texts = TEXTS + ["".join(rng.choice(list("the ringaé漢🎉 \n1"), 25)) for _ in range(200)]
    pieces = {piece: i for i, piece in enumerate(model.pieces) if i not in model.bytes.values() and i > 2}
    for text, ids in zip(texts, PieceEncoder(model).encode(texts)):
        assert model.decode(ids) == (text or "")
        if text and len(text) < 200:
            score, at = 0.0, 0
            marked = (MARKER + text.replace(" ", MARKER))
            unknown = sum(char not in pieces for char in marked)
            score = sum(model.scores[i] for i in ids if i not in model.bytes.values()) + unknown * model.unknown
            assert np.isclose(score, plain_best(model, pieces, marked))


def test_pieces_of_odd_rows(spark, path):
    docs = documents(spark)
    rows = encode_pieces(docs, path).collect()
    assert len(rows) == docs.count() and all(row["restored"] and row["n_pieces"] == len(row["pieces"]) for row in rows)
    assert encode_pieces(empty(docs), path).count() == 0


def test_library_decodes_the_same_text(model, path):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, ids in zip(TEXTS, PieceEncoder(model).encode(TEXTS)):
        assert library.decode(ids.tolist()) == (text or "")


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(name + start), name + start, verdict) for verdict, name, start in URL_RULES
            if (host == name or host.endswith("." + name)) and path.startswith(start)]
    return host, path, max(fits)[1:] if fits else None


def test_rules_decide_first(spark, sf01):
    urls = {row["page_id"]: row["url"] for row in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = page_verdicts(spark, sf01).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule = plain_rule(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule and rule[0])
        assert row["verdict"] == rule[1] if rule else row["verdict"] in ("allow", "block")


def test_distrust_flows_back_over_links(spark):
    link = '<a class="x" href="{}">text</a>'.format
    urls = [("http://Bad.net/x", ""), ("http://farm.example/1", link("http://bad.net/x") * 3),
            ("http://good.org/fr/1", link("//friend.example/a") + link("/local")), ("http://friend.example/a", link("http://bad.net")),
            ("http://apart.example/?a://b", None), ("no host", link("http://bad.net")), (None, None), ("x://org/fr/", ""), ("http://NET?/", "")]
    pages = spark.createDataFrame([(i, url, html, "clash") for i, (url, html) in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    rows = {row["page_id"]: row for row in judge_urls(spark, pages).collect()}
    assert [rows[i]["verdict"] for i in range(len(urls))] == [
        "block", "block", "allow", "allow", "allow", "allow", "allow", "allow", "allow"]
    for i, (url, _) in enumerate(urls):
        host, path, rule = plain_rule(url)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule and rule[0])
    assert judge_urls(spark, pages.where("false")).count() == 0


def test_scores_equal_those_of_a_dense_matrix(spark):
    rng = np.random.default_rng(9)
    links = {(int(a), int(b)): int(n) for a, b, n in rng.integers(1, 12, (40, 3)) if a != b}
    seeds = [("trust", "1", 3.0), ("trust", "2", 1.0), ("distrust", "5", 2.0)]
    found = propagate(Workspace(spark, "test"), spark.createDataFrame([(str(a), str(b), n) for (a, b), n in links.items()],
                                                                      "source string, target string, links long"),
                      spark.createDataFrame(seeds, "kind string, host string, score double"), tolerance=1e-6)
    scores = {(row["kind"], int(row["host"])): row["score"] for row in found.collect()}
    for kind in ("trust", "distrust"):
        matrix, start = np.zeros((12, 12)), np.zeros(12)
        for (a, b), n in links.items():
            matrix[(b, a) if kind == "trust" else (a, b)] += n
        matrix /= np.maximum(matrix.sum(axis=0), 1)
        for name, host, score in seeds:
            start[int(host)] += score * (name == kind)
        exact = np.linalg.solve(np.eye(12) - FOLLOW * matrix, (1 - FOLLOW) * start)
        assert np.allclose([scores.get((kind, host), 0) for host in range(12)], exact, atol=1e-4)
