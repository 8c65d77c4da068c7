"""Packing into windows against plain best fit, the real tokenizer and an exact round trip. All texts are made up."""

import bisect
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quaywise.llm import window_packing
from quaywise.llm.byte_tokens import byte_encoder

SCHEMA = "doc_id bigint, text string, length string, task string, nth string, ids string"
SIGNS = [" ", "  ", "\n", "\t", "a", "B", "é", "東", "'s", "'ll", "1", "½", "_", "<|endoftext|>", " ", " ",
         "\x00", "\x1c", "\x85", "-", "👩‍👩‍👧", "don't", "Word", ".", "́", "　", " x"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], window_packing.VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def fills_one_by_one(lengths, capacity):
    """Room left in each window when pieces are packed singly, longest first, into the tightest window."""
    rooms, full = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = (rooms.pop(at) if at < len(rooms) else capacity) - length
        if room:
            bisect.insort(rooms, room)
        else:
            full += 1
    return [0] * full + rooms


def test_encoder_equals_the_tokenizer(vocabulary, tokenizer):
    rng = random.Random(2)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 12))) for _ in range(5000)]
    encode = byte_encoder(vocabulary)
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encode(text).tolist() == expected.ids, text


@pytest.mark.parametrize("seed", range(8))
def test_fills_equal_best_fit_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 400))] + [rng.randint(1, capacity)] * 150
    groups = window_packing.fill_windows(np.bincount(lengths, minlength=capacity + 1), capacity)
    assert sorted(room for _, n, room in groups for _ in range(n)) == fills_one_by_one(lengths, capacity)


def check_packed(rows, texts, tokenizer, capacity):
    """Every id lies in one piece, pieces fill sequences without gaps; returns the padding."""
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for doc_id, ids in enumerate(expected):
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], dtype="<u4")
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part.tobytes()), len(ids))
            at += r["length"]
        assert at == len(ids)
    padding = 0
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert 0 < at <= capacity
        padding += capacity - at if at & (at - 1) else 0
    return padding


def test_whole_texts_are_packed(spark, vocabulary, tokenizer):
    rng = random.Random(5)
    texts = ["", None, "one", " \n ", "word " * 3000, *["".join(rng.choices(SIGNS, k=rng.randint(1, 900))) for _ in range(300)]]
    docs = spark.createDataFrame([(i, t, "l", "t", "n", "i") for i, t in enumerate(texts)], SCHEMA)
    rows = window_packing.pack_windows(docs, vocabulary).collect()
    total = sum({r["doc_id"]: r["doc_tokens"] for r in rows}.values())
    assert check_packed(rows, texts, tokenizer, 1024) < total / 32


def test_lengths_that_do_not_fit_together_are_cut(spark, vocabulary, tokenizer):
    texts = ["word " * n for n in [40] * 50 + [37] * 21]  # two of them never fit a window of 64
    docs = spark.createDataFrame([(i, t, "l", "t", "n", "i") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = window_packing.pack_windows(docs, vocabulary, window_tokens=64).collect()
    assert check_packed(rows, texts, tokenizer, 64) == 0


def test_repeated_missing_and_no_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "same text")] * 3 + [(None, "no id"), (None, None)], "doc_id bigint, text string")
    rows = window_packing.pack_windows(docs, vocabulary).collect()
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) == 9
    assert sum(r["length"] for r in rows if r["doc_id"] is None) == 4
    assert window_packing.pack_windows(docs.limit(0), vocabulary).count() == 0
