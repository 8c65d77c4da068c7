"""Find hard negatives: vectors of another label that score nearly as high as the true matches.

Inner products are looked up instead of multiplied. The dimensions are taken eight at a
time, and for each anchor a table holds the sums of all 256 subsets of its eight
components. A candidate's components are stored as bit planes: one byte says which of
eight components have a given bit set, so it picks the right subset sum. Adding these up
plane by plane, doubling in between, gives the exact inner product.

Anchors and candidates are dealt into blocks, and each pair of blocks is scored on its
own. Pairs of equal labels are scored first, to find each anchor's positives; pairs of
different labels then need to be looked at only within the limits the positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.common import stored
from quaywise.sources.tables import parquet_table

SCALE = 256
EVERY = 50
MOVED, LABELS = 7, 10
POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95  # per cent of the positive's score
ANCHOR_BLOCK = 4096
CANDIDATE_BLOCK = 32_768
ANCHORS_AT_ONCE = 64  # their tables fit a processor's cache
CANDIDATES_AT_ONCE = 4096


def labelled_vectors(rows: DataFrame, label: str | Column = "label", scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``v``: components times ``scale``, rounded down to whole numbers.

    Rows without an id or label, and vectors that are NULL, empty, or hold a NULL, NaN or
    infinite component are left out.
    """
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = rows.select(F.col("vec_id").cast("bigint"), (F.col(label) if isinstance(label, str) else label)
                        .cast("bigint").alias("label"), "embedding")
    return named.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))) \
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def bit_planes(vectors: np.ndarray, lowest: int, planes: int) -> np.ndarray:
    """Bits of ``vectors - lowest``, highest plane first: vectors by planes by one byte for each eight dimensions."""
    raised = vectors - lowest
    bits = np.stack([raised >> p & 1 for p in reversed(range(planes))], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each subset of them, the anchors' sums of these components."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups * 8, len(anchors)), dtype=anchors.dtype)
    parts[:anchors.shape[1]] = anchors.T
    parts = parts.reshape(groups, 8, len(anchors))
    sums = np.zeros((groups, 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        low = 1 << bit
        sums[:, low:2 * low] = sums[:, :low] + parts[:, bit:bit + 1]
    return sums


def looked_up_scores(sums: np.ndarray, planes: np.ndarray, lowest: int) -> np.ndarray:
    """Inner products, candidates by anchors. Sums wrap on the way, so scores that fit the number type are exact."""
    scores = np.zeros((len(planes), sums.shape[2]), dtype=sums.dtype)
    for plane in planes.transpose(1, 2, 0):
        scores += scores
        for group, members in enumerate(plane):
            scores += sums[group].take(members, axis=0)
    return scores + sums[:, 255].sum(axis=0, dtype=sums.dtype) * sums.dtype.type(lowest)


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -scores, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order))) < count]


@dataclass
class Packing:
    """How vectors are packed into bit planes."""

    lowest: int
    planes: int
    dimensions: int

    def unpack(self, found: pd.DataFrame) -> np.ndarray:
        flat = np.frombuffer(b"".join(found["planes"]), dtype=np.uint8)
        return flat.reshape(len(found), self.planes, -1)

    def anchors(self, found: pd.DataFrame) -> np.ndarray:
        """Anchor vectors, in 32-bit numbers if no score can exceed them."""
        vectors = padded(found["v"], self.dimensions)
        greatest = max(abs(self.lowest), abs(self.lowest + (1 << self.planes)))
        small = np.abs(vectors).astype(float).sum(axis=1).max() * greatest < 1 << 31
        return vectors.astype(np.int32) if small else vectors


def padded(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """One row per vector; missing components count as zero."""
    out = np.zeros((len(vectors), dimensions), dtype=np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


@dataclass
class Candidates:
    rows: DataFrame  # row, vec_id, label, planes
    count: int
    packing: Packing


def packed_candidates(vectors: DataFrame) -> Candidates:
    """Store the bit planes of ``vectors`` (``vec_id``, ``label``, ``v``)."""
    count, low, high, dimensions = vectors.agg(
        F.count("*"), F.min(F.array_min("v")), F.max(F.array_max("v")), F.max(F.size("v"))).first()
    low, high = min(low or 0, 0), max(high or 0, 0)
    planes = max((high - low).bit_length(), 1)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = bit_planes(padded(batch["v"], dimensions), low, planes)
            yield batch.drop(columns="v").assign(planes=[b.tobytes() for b in bits])

    rows = vectors.mapInPandas(pack, "vec_id bigint, label bigint, planes binary")
    return Candidates(stored(rows.withColumn("row", F.monotonically_increasing_id()), "planes"),
                      count, Packing(low, planes, dimensions or 1))


def block_pairs(anchors: DataFrame, candidates: Candidates, search: Callable, schema: str) -> DataFrame:
    """``search(anchors, candidates)`` for each pair of blocks; rows are dealt evenly, whatever they hold."""
    spark = anchors.sparkSession
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    blocks = max(-(-candidates.count // CANDIDATE_BLOCK), spark.sparkContext.defaultParallelism)

    def copied(df: DataFrame, own: str, key: Column, count: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(key, F.lit(count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = copied(anchors, "ab", F.xxhash64("vec_id"), anchor_blocks, "cb", blocks)
    right = copied(candidates.rows, "cb", F.col("row"), blocks, "ab", anchor_blocks).drop("row")

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        parts = list(search(some, others)) if len(some) and len(others) else []
        names = [field.split()[0] for field in schema.split(", ")]
        columns = zip(*parts, strict=True) if parts else [[np.empty(0, dtype=np.int64)]] * len(names)
        return pd.DataFrame({name: np.concatenate(c) for name, c in zip(names, columns, strict=True)})

    return left.groupBy("ab", "cb").cogroup(right.groupBy("ab", "cb")).applyInPandas(run, schema)


def nearest_of_label(anchors: DataFrame, candidates: Candidates, count: int = POSITIVES) -> DataFrame:
    """Each anchor's ``count`` highest-scoring other rows of its label: vec_id, positive_id and score."""
    packing = candidates.packing

    def search(some: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        others = others.sort_values("label", kind="stable")
        planes, labels, ids = packing.unpack(others), others["label"].to_numpy(), others["vec_id"].to_numpy()
        vectors, own_labels, own_ids = packing.anchors(some), some["label"].to_numpy(), some["vec_id"].to_numpy()
        for label in np.unique(own_labels):
            low, high = np.searchsorted(labels, [label, label + 1])
            alike = np.flatnonzero(own_labels == label)
            for at in range(0, len(alike), ANCHORS_AT_ONCE):
                asked = alike[at:at + ANCHORS_AT_ONCE]
                sums = subset_sums(vectors[asked])
                for start in range(low, high, CANDIDATES_AT_ONCE):
                    part = slice(start, min(start + CANDIDATES_AT_ONCE, high))
                    scores = looked_up_scores(sums, planes[part], packing.lowest)
                    other = ids[part, None] != own_ids[asked]
                    scores[~other] = np.iinfo(scores.dtype).min
                    if len(scores) > count:  # leave out what cannot be among the highest before sorting
                        other &= scores >= np.partition(scores, -count, axis=0)[-count]
                    c, a = np.nonzero(other)
                    first = first_of_each(a, scores[c, a].astype(np.int64), ids[part][c], count)
                    c, a = c[first], a[first]
                    yield own_ids[asked][a], ids[part][c], scores[c, a].astype(np.int64)

    pairs = block_pairs(anchors, candidates, search, "vec_id bigint, positive_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id"))
    return pairs.withColumn("nth", rank).where(F.col("nth") <= count)


def mine_hard_negatives(vectors: DataFrame, anchor_ids: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """The highest-scoring rows of other labels for each anchor and each of its positives.

    ``vectors`` comes from ``labelled_vectors`` and is stored; ``anchor_ids`` says which rows
    are anchors. A negative scores between ``lowest`` and ``highest`` per cent of the positive.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Ties go to the smaller id. Repeated rows count as rows of their own, but rows with the
    anchor's id are never its positives or negatives, and an anchor that occurs twice is asked
    once, with its smallest label and vector. Shorter vectors count as ending in zeros. Scores
    must fit 64 bits.
    """
    candidates = packed_candidates(vectors)
    chosen = vectors.where(anchor_ids).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
    anchors = stored(chosen.select("vec_id", "row.label", "row.v"), "anchors")
    matched = nearest_of_label(anchors, candidates, positives).groupBy("vec_id").agg(
        F.sort_array(F.collect_list(F.struct("nth", "positive_id", "score"))).alias("found"))
    matched = stored(anchors.join(matched, "vec_id").select(
        "vec_id", "label", "v", "found.positive_id", F.col("found.score").alias("positive_score")), "positives")

    packing = candidates.packing

    def search(some: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        planes, labels, ids = packing.unpack(others), others["label"].to_numpy(), others["vec_id"].to_numpy()
        vectors, own_labels, own_ids = packing.anchors(some), some["label"].to_numpy(), some["vec_id"].to_numpy()
        matches, reached = padded(some["positive_id"], positives), padded(some["positive_score"], positives)
        missing = np.arange(positives) >= some["positive_id"].map(len).to_numpy()[:, None]
        hundreds, rest = np.divmod(reached, 100)
        least, most = lowest * hundreds - (-lowest * rest // 100), highest * hundreds + highest * rest // 100
        least[missing], most[missing] = 1, 0
        for at in range(0, len(some), ANCHORS_AT_ONCE):
            asked = slice(at, at + ANCHORS_AT_ONCE)
            sums = subset_sums(vectors[asked])
            fits = least[asked] <= most[asked]
            floor = np.where(fits, least[asked], np.iinfo(np.int64).max).min(axis=1)
            cap = np.where(fits, most[asked], np.iinfo(np.int64).min).max(axis=1)
            for start in range(0, len(others), CANDIDATES_AT_ONCE):
                part = slice(start, start + CANDIDATES_AT_ONCE)
                scores = looked_up_scores(sums, planes[part], packing.lowest)
                c, a = np.nonzero((scores >= floor) & (scores <= cap) & (labels[part, None] != own_labels[asked])
                                  & (ids[part, None] != own_ids[asked]))
                score, found = scores[c, a].astype(np.int64), ids[part][c]
                for nth in range(positives):
                    own = a + at
                    fit = np.flatnonzero((score >= least[own, nth]) & (score <= most[own, nth]))
                    fit = fit[first_of_each(own[fit], score[fit], found[fit], negatives)]
                    own = own[fit]
                    yield own_ids[own], matches[own, nth], found[fit], reached[own, nth], score[fit]

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    pairs = block_pairs(matched, candidates, search, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth of ``embeddings``.

    Every seventh row is moved to the next label first, so that close matches of other labels exist.
    """
    moved = F.when(F.col("vec_id") % MOVED == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    vectors = stored(labelled_vectors(parquet_table(spark, source_dir, "embeddings"), moved), "vectors")
    return mine_hard_negatives(vectors, F.col("vec_id") % EVERY == 0)
