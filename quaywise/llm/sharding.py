"""Deal rows into shards of near-equal size with a single exchange.

Each row has a sort key and a size. The keys at which shards should end are found
from outside: all rows below a set of candidate keys are summed exactly, the gap that
holds each wanted end is probed again more finely, and so on until every end is close
enough. Only the sums reach the driver. Rows then move once, to their final place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.common import constant_longs, count_below, stored
from quaywise.sources.tables import parquet_table

SHARDS = 8
TOLERANCE = 0.002  # of a shard's size
WHOLE_GROUP = 0.02  # groups smaller than this share of a shard are never split
PROBES = 128
GROUP_BITS = 24
LOW, HIGH = -(1 << 63), (1 << 63) - 1


def grouped_key(group: Column, member: Column) -> Column:
    """A 64-bit key that keeps equal groups together and spreads their members."""
    mask = (1 << GROUP_BITS) - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~mask)).bitwiseOR(F.xxhash64(member).bitwiseAND(F.lit(mask)))


@dataclass
class _End:
    """A wanted shard end: ``target`` units lie below it; it is in (low, high]."""

    target: float
    low: int = LOW
    high: int = HIGH
    below_low: int = 0
    below_high: int = 0
    found: int | None = None

    def probes(self) -> list[int]:
        step = 1 << GROUP_BITS
        whole = (self.high - self.low) // step
        if whole > 1:  # probe between groups first
            first = -(-(self.low + 1) // step)
            last = self.high // step
            some = range(first, last + 1, max(1, -(-(last - first + 1) // PROBES)))
            return [k * step for k in some if self.low < k * step < self.high]
        return list(range(self.low + 1, self.high, max(1, (self.high - self.low) // PROBES)))

    def narrow(self, sums: dict[int, int], tolerance: float, whole_group: float) -> None:
        for key in sorted(k for k in sums if self.low < k < self.high):
            if sums[key] <= self.target:
                self.low, self.below_low = key, sums[key]
            else:
                self.high, self.below_high = key, sums[key]
                break
        nearest = min((abs(self.below_low - self.target), self.low), (abs(self.below_high - self.target), self.high))
        one_group = self.high - self.low <= 1 << GROUP_BITS
        if (nearest[0] <= tolerance or self.high - self.low <= 1
                or (one_group and self.below_high - self.below_low <= whole_group)):
            self.found = nearest[1]


def shard_ends(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """Ascending keys; a row's shard is the number of ends that are not above its key.

    ``rows`` has ``key`` and ``size`` and is read several times, so it should be stored.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    ends = [_End(total * i / shards, below_high=total) for i in range(1, shards)]
    share = total / shards
    while open_ends := [e for e in ends if e.found is None]:
        probes = sorted({p for e in open_ends for p in e.probes()})
        gaps = dict(rows.groupBy(_at_or_below(probes, F.col("key")).alias("gap"))
                    .agg(F.sum("size")).collect())
        sums, running = {}, 0
        for i, probe in enumerate(probes):
            running += gaps.get(i, 0)
            sums[probe] = running
        for e in open_ends:
            e.narrow(sums, tolerance * share, WHOLE_GROUP * share)
    return sorted(e.found for e in ends)


def _at_or_below(bounds: Sequence[int], key: Column) -> Column:
    """How many ascending bounds (all above the lowest long) are at or below ``key``."""
    return count_below([b - 1 for b in bounds], key)


def with_shards(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` and ``slot`` (the place in the shard, from 0 without gaps).

    ``rows`` has ``key`` (bigint) and ``size``, any other columns, and is stored. Slots
    are numbered in many key ranges at once, cut so that each holds few rows; the
    ranges' exact counts say where each begins.
    """
    ends = shard_ends(rows, shards, tolerance)
    pieces = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / pieces) for i in range(1, pieces)])
    middles = rows.agg(F.percentile_approx("key", shares, 10 * pieces)).first()[0] or []
    cuts = sorted({*ends, *middles} - {LOW})
    piece = _at_or_below(cuts, F.col("key"))
    counts = dict(rows.groupBy(piece.alias("piece")).count().collect())
    first_shard = [sum(e <= c for e in ends) for c in [LOW, *cuts]]
    slots, running = [], 0
    for i, shard in enumerate(first_shard):
        running = running if i and shard == first_shard[i - 1] else 0
        slots.append(running)
        running += counts.get(i, 0)
    order = Window.partitionBy("_piece").orderBy("key", F.xxhash64(*[c for c in rows.columns if c != "key"]))
    numbered = rows.withColumn("_piece", piece).withColumn("_nth", F.row_number().over(order))
    return numbered.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.get(constant_longs(first_shard), F.col("_piece")).cast("int").alias("shard"),
        (F.get(constant_longs(slots), F.col("_piece")) + F.col("_nth") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards of near-equal bytes; equal texts share a shard unless they fill much of one.

    ``docs`` has ``doc_id`` and ``text``; others are ignored. A row's size is its text's
    UTF-8 bytes plus one; a NULL text has none. Repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        grouped_key(text, F.col("doc_id")).alias("key")), "sharding")
    return with_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in eight shards."""
    return shard_documents(parquet_table(spark, source_dir, "documents"))
