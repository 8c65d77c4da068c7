"""Near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints link when they differ in few bits. To find links without comparing
all pairs, the 64 bits are cut into parts: if the parts' thresholds add up to the
allowed distance less the number of parts plus one, every linked pair is within the
threshold in at least one part. Bits that tend to agree with each other are put in
the same part, and a small dynamic programme picks the thresholds (and the number
of parts) that promise the least work, from bit statistics of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.common import rows_with_ids, stored
from quaywise.llm.components import connected_components
from quaywise.sources.tables import parquet_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64
PART_COUNTS = (2, 3, 4)
#: Work of comparing one candidate, as a share of the work of sending one key.
COMPARE_COST = 0.2


def simhash(text: str | None, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The fingerprint of one text; a text without words has fingerprint 0."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    count = max(len(tokens) - words + 1, 1)
    shingles = map(b" ".join, zip(*[tokens[i:] for i in range(words)])) if len(tokens) >= words \
        else [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype=">u8", count=count)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, 8192):
        block = hashes[at:at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_simhash(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint holding the 64 bits) of every text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, fingerprint bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bits set for every pair of bits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy(dtype=np.int64).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            together += bits.T @ bits
            n += len(batch)
        yield pd.DataFrame({"bit": range(BITS), "n": n, "ones": list(together)})

    per_task = prints.select("fingerprint").mapInPandas(run, "bit int, n bigint, ones array<double>")
    sums = per_task.groupBy("bit").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.col("ones")[i]) for i in range(BITS)]).alias("ones")).orderBy("bit").collect()
    if not sums:
        return 0, np.zeros((BITS, BITS))
    return int(sums[0]["n"]), np.array([r["ones"] for r in sums])


def _agreement(n: int, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that two random fingerprints agree in a bit, and in both of two bits."""
    p11 = ones / max(n, 1)
    p = np.diag(p11)
    p10 = p[:, None] - p11
    p01 = p[None, :] - p11
    p00 = 1 - p[:, None] - p[None, :] + p11
    return p ** 2 + (1 - p) ** 2, p11 ** 2 + p10 ** 2 + p01 ** 2 + p00 ** 2


def grouped_bits(single: np.ndarray, double: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts so that bits of a part tend to agree together."""
    tie = double - np.outer(single, single)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - k)
        group = [max(left, key=lambda b: (single[b], -b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (tie[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def _part_costs(n: int, group: list[int], single: np.ndarray, double: np.ndarray, most: int) -> list[float]:
    """Estimated work of a part for thresholds -1 (unused), 0, 1, ... ``most``.

    The chance that two fingerprints agree in the whole part follows a chain of
    neighbouring bits; each further differing bit multiplies it by that bit's odds.
    """
    chance = single[group[0]]
    for a, b in zip(group, group[1:]):
        chance *= double[a, b] / max(single[a], 1e-12)
    odds = (1 - single[group]) / np.maximum(single[group], 1e-12)
    series = [1.0] + [0.0] * most
    for o in odds:
        for k in range(most, 0, -1):
            series[k] += series[k - 1] * o
    costs, keys, near = [0.0], 0.0, 0.0
    for t in range(most + 1):
        keys += sum(1 for _ in combinations(range(len(group)), t))
        near += series[t]
        costs.append(n * (1 + keys) + COMPARE_COST * n * n / 2 * chance * near)
    return costs


def plan_parts(n: int, ones: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds; unused groups are left out."""
    single, double = _agreement(n, ones)
    best_cost, best = float("inf"), []
    for parts in PART_COUNTS:
        total = distance - parts + 1
        groups = grouped_bits(single, double, parts)
        # reach[s]: least cost of the groups so far whose thresholds, each plus one, add up to s
        reach: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            costs = _part_costs(n, group, single, double, min(distance, 2))
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (cost, chosen) in reach.items():
                for t, extra in enumerate(costs):
                    new = (cost + extra, [*chosen, t - 1])
                    if s + t not in step or new[0] < step[s + t][0]:
                        step[s + t] = new
            reach = step
        if total + parts in reach and reach[total + parts][0] < best_cost:
            best_cost, chosen = reach[total + parts]
            best = [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]
    return best


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits (counted from the highest) as a signed 64-bit number."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_links(prints: DataFrame, node: str = "node", distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose distinct fingerprints differ in at most ``distance`` bits."""
    plan = plan_parts(*bit_statistics(prints), distance)
    value = F.col("fingerprint")

    def keys(near: bool) -> Column:
        """(part, key) pairs: the part's bits alone, or also with up to its threshold flipped."""
        found = []
        for part, (group, threshold) in enumerate(plan):
            own = value.bitwiseAND(F.lit(_mask(group)))
            flips = [_mask(c) for t in range(threshold + 1 if near else 1) for c in combinations(group, t)]
            found += [F.struct(F.lit(part).alias("part"), own.bitwiseXOR(F.lit(f)).alias("key")) for f in flips]
        return F.explode(F.array(*found)).alias("k")

    probe = prints.select(F.col(node).alias("a"), value.alias("fa"), keys(True)).select("a", "fa", "k.*")
    index = prints.select(F.col(node).alias("b"), value.alias("fb"), keys(False)).select("b", "fb", "k.*")
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    return probe.join(index, ["part", "key"]).where(close & (F.col("fa") < F.col("fb"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The component is
    the smallest id that links reach. Copies share a fingerprint, so only distinct
    fingerprints are searched, however many copies there are. Texts without words
    (NULL, blank) have fingerprint zero and link like any other. Rows with a NULL id
    take part; a component of such rows only has a NULL id.
    """
    rows = stored(with_simhash(docs, words), "simhash")
    groups = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-groups")
    linked = connected_components(near_links(groups.where("node IS NOT NULL"), "node", distance))
    named = groups.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id are told apart by their text and come after all ids. Of rows that
    repeat an id and stay, one is taken.
    """
    late = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    columns = [c for c in docs.columns if c != "doc_id"]
    keyed = docs.select(F.coalesce("doc_id", late).alias("doc_id"), *[F.col(f"`{c}`") for c in columns])
    firsts = stored(near_duplicate_groups(keyed, words, distance).where("doc_id = component_id")
                    .groupBy("doc_id").count(), "firsts")
    kept = rows_with_ids(keyed, firsts.where("count = 1").select("doc_id"))
    repeated = firsts.where("count > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows_with_ids(keyed, repeated.select("doc_id")).dropDuplicates(["doc_id"]))
    own_id = F.when(F.col("doc_id") < 1 << 62, F.col("doc_id")).alias("doc_id")
    return kept.select(*[own_id if c == "doc_id" else F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(parquet_table(spark, source_dir, "documents"))
