"""Importance resampling against a plain version. All texts are made up."""

import collections
import hashlib
import math
import random
import re
import string
import zlib

import pytest
from pyspark.sql import functions as F

from quaywise.llm import resampling

SCHEMA = "doc_id bigint, text string, weight string, score string, row string, rank string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = ["Tea", "tea", "KÄSE", "käse", "42", "x-y", "東京", "a\x00b", "\u0085", "　", "l'eau", "z" * 300, "_", "\x7f"]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plainly_drawn(docs, target):
    everywhere, wanted = collections.Counter(), collections.Counter()
    for _, text in docs:
        everywhere.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    n, m = sum(everywhere.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 10000) / ((everywhere[b] + 1) * (m + 10000))))
            for b in everywhere}
    rows, eligible = {}, []
    for doc_id, text in docs:
        words, buckets = features(text)
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        if words >= 20:
            eligible.append((-rows[doc_id][2], doc_id))
    ranks = {d: i for i, (_, d) in enumerate(sorted(eligible)[:5 * len(eligible) // 100], start=1)}
    return sorted((d, *r, ranks.get(d)) for d, r in rows.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_plain_version(spark, seed):
    rng = random.Random(seed)
    docs = [(i * 7 - 300, " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 19, 20, 60])))) for i in range(600)]
    docs += [(9001, None), (9002, ""), (9003, "tea " * 30_000)]
    target = [" ".join(rng.choices(WORDS[:5], k=30)) for _ in range(5)] + [None]
    got = resampling.resample(spark.createDataFrame([(*d, "w", "s", "r", "k") for d in docs], SCHEMA),
                              spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(tuple(r) for r in got) == plainly_drawn(docs, target)


def test_ties_repeats_and_missing_ids(spark):
    text = "the same twenty words " * 5
    docs = spark.createDataFrame([(5, text)] * 60 + [(None, text)] * 20 + [(6, "short")], "doc_id bigint, text string")
    target = docs.limit(0)
    ranks = [r["rank"] for r in resampling.resample(docs, target).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 81
    assert resampling.resample(target, docs).count() == 0


def test_first_rows_breaks_ties_in_order(spark):
    rng = random.Random(4)
    rows = [(rng.randint(-3, 3), rng.randint(0, 4), i) for i in range(200)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint").cache()
    for n in (0, 1, 57, 199, 200):
        taken = df.where(resampling.first_rows(df, [F.col("a"), F.col("b"), F.col("c")], n))
        assert sorted(map(tuple, taken.collect())) == sorted(rows)[:n]
