"""Hard negatives against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywise.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, planes string, v string, row string"


def all_pairs(rows):
    """Anchors are ids divisible by 5."""
    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v)

    kept = [(i, [math.floor(256 * x) for x in v], n) for i, v, n in rows if i is not None and n is not None and usable(v)]
    out = []
    for i, v, label in kept:
        if i % 5:
            continue
        scored = [(-sum(a * b for a, b in zip(v, w, strict=False)), j, n) for j, w, n in kept if j != i]
        for positive, p, _ in sorted(s for s in scored if s[2] == label)[:5]:
            fitting = sorted(s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive)
            out += [(i, p, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(fitting[:3], start=1)]
    return sorted(out)


@pytest.mark.parametrize("dimensions,spread", [(3, 1), (16, 1), (21, 1e6)])
def test_equals_all_pairs(spark, monkeypatch, dimensions, spread):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 19)
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, spread) for _ in range(dimensions)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, spread / 3) for x in rng.choice(centres)], rng.randint(0, 3)) for i in range(300)]
    rows += [(400 + i, centres[0], i % 2) for i in range(60)]  # one very common vector
    rows += [(500, None, 1), (505, [], 1), (510, [1.0, None], 1), (515, [float("nan")], 0), (520, [float("inf")], 0),
             (525, centres[1], None), (None, centres[1], 1), (530, centres[1][:2], 9), (535, [0.0] * dimensions, 2)]
    df = spark.createDataFrame([(*r, "p", "v", "r") for r in rows], SCHEMA)
    got = hard_negatives.mine_hard_negatives(hard_negatives.labelled_vectors(df).cache(), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows)


def test_no_rows_and_repeated_ids(spark):
    df = spark.createDataFrame([(0, [1.0], 1)] * 3 + [(1, [1.0], 1), (2, [0.7], 2)] * 2, "vec_id bigint, embedding array<double>, label int")
    vectors = hard_negatives.labelled_vectors(df)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert {(r["positive_id"], r["negative_id"]) for r in got} == {(1, 2)}
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-900, 900, (9, 13)), rng.integers(-900, 900, (40, 13))
    planes = hard_negatives.bit_planes(b, int(b.min()), 11)
    assert (hard_negatives.looked_up_scores(hard_negatives.subset_sums(a), planes, int(b.min())) == b @ a.T).all()
