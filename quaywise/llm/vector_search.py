"""Exact search for the vectors with the highest inner products.

Vectors are given one more component that makes them all equally long; then a higher
inner product is the same as a smaller distance, and the triangle inequality holds.
Distances to a set of pivot vectors, computed once per vector, bound every distance from
below: two vectors are at least as far apart as their distances to any pivot differ.
Candidates are evaluated in the order of their greatest bound until the next bound rules
out all that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.common import stored
from quaywise.sources.tables import parquet_table

SCALE = 256
TOP = 5
PIVOTS = 24
PIVOT_SAMPLE = 2000
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
STEP = 256
EVERY = 50


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: components times ``scale``, rounded down (array<double>).

    Vectors that are NULL, empty, or hold a NULL, NaN or infinite component are left out.
    """
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next pivot is the one farthest from those chosen."""
    chosen = [int(np.argmax(((sample - sample.mean(axis=0)) ** 2).sum(axis=1)))]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def distances(vectors: np.ndarray, lengths: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to pivots whose added component is zero; ``lengths`` are squared full lengths."""
    squared = lengths[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, found: np.ndarray,
                 pivots: np.ndarray, longest: float, top: int = TOP) -> pd.DataFrame:
    """The ``top`` candidates of a block for each query, ties to the smaller id.

    Bounds are lowered a little before they rule anything out, to allow for rounding.
    """
    to_query = distances(queries, (queries ** 2).sum(axis=1), pivots)
    to_found = distances(found, np.full(len(found), longest), pivots)
    rows = []
    for query_id, query, near in zip(query_ids, queries, to_query, strict=True):
        bound = np.zeros(len(found))
        for p in range(len(pivots)):
            np.maximum(bound, np.abs(to_found[:, p] - near[p]), out=bound)
        order = np.argsort(bound)
        # distance² = |q|² + longest - 2 · score, so a bound on distance caps the score
        caps = (query @ query + longest - np.maximum(bound[order] * (1 - 1e-9) - 1e-3, 0) ** 2) / 2
        best_ids, best = np.empty(0, dtype=np.int64), np.empty(0)
        at = 0
        while at < len(order) and (len(best) < top or caps[at] >= best[-1]):
            some = order[at:at + STEP]
            some = some[ids[some] != query_id]
            best_ids, best = np.concatenate([best_ids, ids[some]]), np.concatenate([best, found[some] @ query])
            keep = np.lexsort((best_ids, -best))[:top]
            best_ids, best = best_ids[keep], best[keep]
            at += STEP
        rows.append((np.full(len(best), query_id), best_ids, best.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_inner_products(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """Each query's ``top`` highest inner products with all vectors but its own, exactly.

    Both tables have ``vec_id`` and ``v``. Queries and vectors are dealt into blocks of
    bounded size, and each pair of blocks is searched as one task unit. Rows with the
    query's id count as its own; queries that repeat an id are asked once, with the
    smallest vector. Returns query_id, rank (from 1), vec_id and score.
    """
    size = vectors.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)),
                       F.min(F.size("v")), F.max(F.size("v"))).first()
    n, longest = size[0], size[1] or 0.0
    if n and size[2] != size[3]:
        raise ValueError("vectors differ in their number of components")
    asked = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    vector_blocks = -(-n // CANDIDATE_BLOCK) or 1
    share = min(1.0, PIVOT_SAMPLE / max(n, 1))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("v")
    rows = [r["v"] for r in sample.collect()] or [r["v"] for r in vectors.select("v").limit(1).collect()]
    pivots = choose_pivots(np.array(rows)) if rows else np.zeros((0, 0))

    def blocked(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.select("vec_id", "v", F.pmod(F.xxhash64("vec_id", "v"), F.lit(own_blocks)).cast("int").alias(own),
                         copies.alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(left["vec_id"].to_numpy(), np.stack(left["v"]), right["vec_id"].to_numpy(),
                            np.stack(right["v"]), pivots, longest, top)

    pairs = (blocked(asked, "qb", query_blocks, "vb", vector_blocks).groupBy("qb", "vb")
             .cogroup(blocked(vectors, "vb", vector_blocks, "qb", query_blocks).groupBy("qb", "vb"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth of ``embeddings``, the five highest inner products with all others."""
    vectors = stored(whole_vectors(parquet_table(spark, source_dir, "embeddings")), "vectors")
    return top_inner_products(vectors.where(F.col("vec_id") % EVERY == 0), vectors)
