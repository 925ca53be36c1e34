import os
import zlib
from collections import Counter

import numpy as np
import pytest
from llm.llm_rows import TEXTS, documents, empty
from tokenizers import Tokenizer

from quayside.llm.packing import SEQUENCE_LENGTHS, best_fit, pack_documents, packed_documents, sequence_cost
from quayside.llm.storage import Workspace
from quayside.llm.token_chunks import ChunkEncoder, default_tokenizer
from quayside.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_chunks_give_the_ids_of_whole_texts(tokenizer):
    rng = np.random.default_rng(3)
    letters = list("ab'é漢 \n\t .1!  🎉") + [" ", " ", "'s"]
    texts = TEXTS + ["".join(rng.choice(letters, 40)) for _ in range(500)] + ["x <|endoftext|> y"]
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for most in (800_000, 50):
        encoder = ChunkEncoder(default_tokenizer(), most)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_spelled_special_tokens(tokenizer):
    text = "a <|endoftext|> b"
    end = tokenizer.token_to_id("<|endoftext|>")
    found = np.frombuffer(ChunkEncoder(default_tokenizer()).encode([text])[0], "<u4").tolist()
    assert found == tokenizer.encode(text, add_special_tokens=False).ids and end in found
    assert end not in np.frombuffer(ChunkEncoder(default_tokenizer(), special_as_text=True).encode([text])[0], "<u4")


@pytest.mark.parametrize("high", [3, 300, 70_000, 2 ** 32 - 1])
def test_code_is_exact_for_every_width(high):
    ids = np.random.default_rng(1).integers(0, high, 200_001, dtype=np.uint32)
    assert (decode_ids(*encode_ids(ids), len(ids)) == ids).all()


def test_common_ids_take_one_byte():
    ranked, control, data = encode_ids(np.array([50_000] * 1000 + list(range(300)), "<u4"))
    assert np.frombuffer(ranked, "<u4")[0] == 50_000
    assert len(control) == 325 and len(data) == 1300 + 45


def test_files_hold_all_documents_in_order(spark, tokenizer):
    for docs in (documents(spark), empty(documents(spark))):
        path = Workspace(spark, "test").root
        write_token_files(docs, path, default_tokenizer(), end_id=2, block_tokens=1000)
        rows = read_token_files(spark, path).orderBy("start").collect()
        texts = sorted(docs.select("doc_id", "text").collect(), key=lambda r: -1 if r[0] is None else r[0])
        assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in texts]
        start = 0
        for row, source in zip(rows, texts):
            ids = tokenizer.encode(source["text"] or "", add_special_tokens=False).ids + [2]
            assert (row["start"], row["n_tokens"]) == (start, len(ids))
            assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)


def test_best_fit_fills_and_shrinks_bins():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 1025, 5000).tolist()
    bins, offsets, capacity = best_fit(lengths, [128, 256, 512, 1024])
    ends = {}
    for target, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == ends.get(target, 0)
        ends[target] = offset + length
    for target, end in ends.items():
        assert capacity[target] == min(c for c in (128, 256, 512, 1024) if c >= end)
    assert sum(lengths) / sum(capacity) > 0.98
    assert best_fit([], [8]) == ([], [], []) and best_fit([3], [4, 8])[2] == [4]


def plain_best_fit(lengths, capacities):
    """The final capacities, looking through all bins for every piece."""
    rooms, used, left = [], [], sum(lengths)
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            at = len(rooms) - 1 - rooms[::-1].index(min(fitting))
        else:
            at = len(rooms)
            rooms.append(min((c for c in capacities if c >= length), key=lambda c: (sequence_cost(c) / min(c, left), c)))
            used.append(0)
        rooms[at] -= length
        used[at] += length
        left -= length
    return sorted(min(c for c in capacities if c >= n) for n in used)


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(8)
    for count in (1, 5, 40, 400):
        lengths = np.minimum(rng.lognormal(6, 1.5, count).astype(int) + 1, 8192).tolist()
        assert sorted(best_fit(lengths, SEQUENCE_LENGTHS)[2]) == plain_best_fit(lengths, SEQUENCE_LENGTHS)


def test_several_lengths_are_worth_their_cost(spark, sf01):
    bins = {(row.bin, row.capacity) for row in packed_documents(spark, sf01).collect()}
    counts = Counter(capacity for _, capacity in bins)
    assert sum(count >= 0.01 * len(bins) for count in counts.values()) >= 3
    assert sum(row.length for row in packed_documents(spark, sf01).collect()) > 0.97 * sum(capacity for _, capacity in bins)


def test_every_token_is_packed_once(spark, tokenizer):
    rows = pack_documents(documents(spark), default_tokenizer(), (64, 1024), pool=7).collect()
    pieces = {}
    for row in rows:
        assert row["offset"] + row["length"] <= row["capacity"]
        pieces.setdefault(row["doc_id"], []).append((row["start"], row["length"]))
    for doc_id, text in enumerate(TEXTS):
        if doc_id != 3:
            at = 0
            for start, length in sorted(pieces[doc_id]):
                assert start == at
                at += length
            assert at == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert len(pieces[3]) == 3
    assert pack_documents(empty(documents(spark)), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
