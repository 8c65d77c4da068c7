"""Judge texts by how surprising they are to a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of up to five characters,
counted over all trusted texts, so it knows spelling, endings and which words follow each
other. Counts, contexts and shorter runs are joined by key, whatever their number. A text
is scored where it lies: the model, which grows far more slowly than the texts it was
counted from, is dealt into shards of bounded size by the character before the predicted
one, and each shard scores the characters that follow its own. A text is refused if its
perplexity, or the share of it that repeats its own words, is above what nearly all trusted
texts of its language stay below; a quarter of these is kept from the model to tell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.common import rows_with_ids, stored
from quaywise.sources.tables import parquet_table

ORDER = 5
BITS = 10  # a run of characters is one number of ORDER times BITS bits, with its length on top
SYMBOLS = 1021  # characters beyond share numbers with earlier ones; texts seldom mix scripts
END, START = 1021, 1022
TRUSTED_SHARE = 0.999
HELD_OUT = 4  # one trusted text in so many sets the limits instead of teaching the model
BLOCK_CHARACTERS = 250_000
SHARD_RUNS = 4_000_000  # 64 MB


def _blocks(texts: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts in blocks: all characters as numbers, each text padded, and where texts start."""
    held, size = [], 0
    front, back = np.full(ORDER - 1, START, dtype=np.int64), np.array([END])
    for text in texts:
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4") % SYMBOLS
        held.append(np.concatenate([front, codes, back]))
        size += len(codes)
        if size >= BLOCK_CHARACTERS:
            yield np.concatenate(held), np.cumsum([0, *map(len, held)])
            held, size = [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held)])


def _runs(codes: np.ndarray) -> list[np.ndarray]:
    """For each length, the runs of characters that end at each place."""
    runs, ending = [], np.zeros(len(codes), dtype=np.int64)
    for n in range(ORDER):
        ending = ending | np.concatenate([np.zeros(n, dtype=np.int64), codes[:len(codes) - n]]) << BITS * n
        runs.append(ending | (n + 1) << BITS * ORDER)
    return runs


def _places(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places of characters that are predicted: all but the padding before a text."""
    predicted = np.ones(len(codes), dtype=bool)
    predicted[(starts[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
    return np.flatnonzero(predicted)


def count_runs(texts: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` characters occurs in ``texts``: ``run`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, n = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for codes, starts in _blocks(t for b in batches for t in b.column("text").to_pylist()):
            new = np.unique(_runs(codes)[-1][_places(codes, starts)], return_counts=True)
            runs, where = np.unique(np.concatenate([runs, new[0]]), return_inverse=True)
            n = np.bincount(where, np.concatenate([n, new[1]]), minlength=len(runs)).astype(np.int64)
            if len(runs) > SHARD_RUNS:
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n)], names=["run", "n"])
                runs, n = runs[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n)], names=["run", "n"])

    return texts.where("text <> ''").select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(
        F.sum("n").alias("n"))


def _shorter(run: str, order: int, drop_last: bool) -> Column:
    """A run of ``order`` characters without its last or its first one."""
    bits = F.col(run).bitwiseAND(F.lit((1 << BITS * order) - 1))
    bits = F.shiftright(bits, BITS) if drop_last else bits.bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
    return bits.bitwiseOR(F.lit((order - 1) << BITS * ORDER))


def _discount(n: Column, by_count: dict[int, int]) -> Column:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more."""
    n1, n2, n3, n4 = (by_count.get(k, 0) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    off = [k - (k + 1) * share * b / a if a and b else 0.5 * k
           for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    one, two, more = (min(max(d, 0.1), 0.9 * k) for d, k in zip(off, (1, 2, 3), strict=True))
    return F.when(n == 1, one).when(n == 2, two).otherwise(more)


@dataclass
class Shard:
    """Part of the model: runs sorted by a hash, so that each is found within a few steps."""

    symbols: np.ndarray  # whether this shard scores what follows a character
    runs: np.ndarray
    first: np.ndarray  # where the runs of each hash start
    chance: np.ndarray  # logarithm of the last character's chance after the others; NaN if unseen
    spare: np.ndarray  # logarithm of what is left for characters unseen after the run
    unknown: float

    @staticmethod
    def hashed(runs: np.ndarray, bits: int) -> np.ndarray:
        return (runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """The place of each run in this shard, -1 for unknown ones."""
        hashed = self.hashed(runs, (len(self.first) - 1).bit_length() - 1)
        at, end = self.first[hashed], self.first[hashed + 1]
        found, left = np.full(len(runs), -1), np.flatnonzero(at < end)
        while len(left):
            hit = self.runs[at[left]] == runs[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found

    def score(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum of the logarithms of this shard's characters, for each text."""
        places = _places(codes, starts)
        places = places[self.symbols[codes[places - 1]]]
        runs, total, left = _runs(codes), np.zeros(len(codes)), places
        for order in range(ORDER, 0, -1):
            at = self.find(runs[order - 1][left])
            chance = np.where(at >= 0, self.chance[at], np.nan) if len(self.runs) else np.full(len(left), np.nan)
            seen = ~np.isnan(chance)
            total[left[seen]] += chance[seen]
            left = left[~seen]
            if order > 1 and len(self.runs):
                at = self.find(runs[order - 2][left - 1])
                total[left] += np.where(at >= 0, self.spare[at], 0)
        total[left] += self.unknown
        return np.add.reduceat(total, starts[:-1])


def fit_language_model(trusted: DataFrame) -> list[Shard]:
    """Count the runs of all ``trusted`` texts and turn the counts into chances."""
    levels = [stored(count_runs(trusted), "runs")]
    for order in range(ORDER, 1, -1):  # shorter ones count the distinct characters before them
        levels.append(stored(levels[-1].groupBy(_shorter("run", order, False).alias("run")).agg(
            F.count("*").alias("n")), "runs"))
    parts, below, unknown = [], None, 0.0
    for order, level in enumerate(reversed(levels), start=1):
        by_count = dict(level.where("n <= 4").groupBy("n").count().collect())
        cut = level.withColumn("off", _discount(F.col("n"), by_count))
        totals = [F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("spare")]
        if order == 1:
            total, spare, known = cut.agg(*totals, F.count("*")).first()
            rest = spare / (known + 1) if known else 1.0  # each known character and the unknown one
            unknown = math.log(rest)
            chances = cut.withColumn("p", (F.col("n") - F.col("off")) / F.lit(total or 1) + F.lit(rest))
        else:
            cut = cut.withColumns({"context": _shorter("run", order, True), "end": _shorter("run", order, False)})
            contexts = stored(cut.groupBy("context").agg(*totals), "contexts")
            chances = cut.join(contexts, "context").join(below, "end").withColumn(
                "p", (F.col("n") - F.col("off")) / F.col("total") + F.col("spare") * F.col("below"))
            none = F.lit(None).cast("double")
            last = F.col("context").bitwiseAND(F.lit((1 << BITS) - 1)).alias("after")
            parts.append(contexts.select(F.col("context").alias("run"), last, none.alias("chance"), F.log("spare").alias("spare")))
        chances = stored(chances.select("run", "p"), "chances")
        below = chances.select(F.col("run").alias("end"), F.col("p").alias("below"))
        before = F.shiftright("run", BITS).bitwiseAND(F.lit((1 << BITS) - 1)) if order > 1 else F.lit(-1).cast("bigint")
        parts.append(chances.select("run", before.alias("after"), F.log("p").alias("chance"), F.lit(None).cast("double").alias("spare")))
    return _shards(stored(reduce(DataFrame.unionAll, parts), "model"), unknown)


def _shards(model: DataFrame, unknown: float) -> list[Shard]:
    """Deal the model by the character before the predicted one; each shard is read on its own."""
    groups, size = [[]], 0
    for after, n in sorted(model.where("after >= 0").groupBy("after").count().collect()):
        if size and size + n > SHARD_RUNS:
            groups, size = [*groups, []], 0
        groups[-1].append(after)
        size += n
    shards, dealt = [], {a for group in groups for a in group}
    for number, group in enumerate(groups):
        members = group if number else [*group, *set(range(1 << BITS)).difference(dealt)]
        found = model.where(F.col("after").isin([-1, *group])).groupBy("run").agg(
            *[F.max(c).cast("float").alias(c) for c in ("chance", "spare")]).toArrow()
        runs = found.column("run").to_numpy()
        bits = max(len(runs), 2).bit_length()
        hashed = Shard.hashed(runs, bits)
        order = np.argsort(hashed, kind="stable")
        chance, spare = (found.column(c).to_numpy()[order] for c in ("chance", "spare"))
        symbols = np.zeros(1 << BITS, dtype=bool)
        symbols[members] = True
        shards.append(Shard(symbols, runs[order], np.searchsorted(hashed[order], np.arange((1 << bits) + 1)),
                            chance, np.nan_to_num(spare), unknown))
    return shards


def repeated_share(text: str) -> float:
    """The share of a text's runs of three words that it has said before."""
    words = text.split()
    runs = max(len(words) - 2, 0)
    return 1 - len(set(zip(words, words[1:], words[2:], strict=False))) / runs if runs else 0.0


def with_perplexity(docs: DataFrame, model: list[Shard]) -> DataFrame:
    """Add ``perplexity``, the inverse mean chance per character, and the ``repeated`` share; NULL without text.

    Columns of these names are replaced. Texts stay in their rows; each shard adds its part.
    """
    docs = docs.drop("perplexity", "repeated").withColumns({
        "perplexity": F.lit(0.0), "repeated": F.lit(None).cast("double")})
    names, schema = docs.columns, docs.schema
    for number, shard in enumerate(model):
        def run(batches: Iterator[pa.RecordBatch], shard: Shard = shard, first: bool = number == 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                filled = [i for i, t in enumerate(texts) if t]
                sums = np.array(batch.column("perplexity").to_numpy(zero_copy_only=False))
                scores = [shard.score(*block) for block in _blocks(texts[i] for i in filled)]
                sums[filled] += np.concatenate(scores) if scores else 0
                columns = {n: batch.column(n) for n in names} | {"perplexity": pa.array(sums)}
                if first:
                    columns["repeated"] = pa.array([repeated_share(t) if t else None for t in texts], pa.float64())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

        docs = docs.mapInArrow(run, schema)
    mean = -F.col("perplexity") / (F.char_length("text") + 1)
    return docs.withColumn("perplexity", F.when(F.col("text") != "", F.round(F.exp(mean), 6)))


@dataclass
class QualityModel:
    characters: list[Shard]
    #: Perplexity and repeated share, by language; None for languages without trusted text.
    limits: dict[str | None, tuple[float, float]]


def fit_quality_model(trusted: DataFrame, share: float = TRUSTED_SHARE) -> QualityModel:
    """Fit on trusted texts (``text``, ``lang``), and set the limits that ``share`` of the held-out ones keep.

    Few texts seldom hold one as unusual as that, so a limit is at least where a normal
    distribution with their median and ninth decile would have it.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0  # copies of a text are on the same side
    texts = trusted.where("text <> ''").select("text", "lang")
    characters = fit_language_model(texts.where(~held_out))
    scored = stored(with_perplexity(texts.where(held_out), characters).select("lang", "perplexity", "repeated"), "perplexity")
    tail = NormalDist().inv_cdf(share) / NormalDist().inv_cdf(0.9)

    def upper(value: Column) -> Column:
        middle, decile, found = (F.percentile_approx(value, q, 10_000) for q in (0.5, 0.9, share))
        return F.greatest(found, middle + (decile - middle) * tail)

    limit = F.when(F.count("perplexity") > 0, F.array(F.exp(upper(F.log("perplexity"))), upper(F.col("repeated"))))
    limits = {r[0]: r[1] for r in scored.where("lang IS NOT NULL").groupBy("lang").agg(limit).collect()}
    limits[None] = scored.agg(limit).first()[0]
    return QualityModel(characters, {k: tuple(v) for k, v in limits.items() if v is not None})


def judged(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``perplexity`` and ``repeated``, their limits and ``accepted`` to ``docs`` (``text``, ``lang``, ...).

    Texts that are NULL or empty are refused. Without any trusted text all others are accepted.
    """
    def limit(of: int) -> Column:
        rest = F.lit(model.limits[None][of] if None in model.limits else None).cast("double")
        own = {k: v[of] for k, v in model.limits.items() if k is not None}
        return F.coalesce(F.create_map(*[F.lit(x) for kv in own.items() for x in kv])[F.col("lang")], rest) \
            if own else rest

    within = (F.col("perplexity") <= F.col("perplexity_limit")) & (F.col("repeated") <= F.col("repeated_limit"))
    return with_perplexity(docs, model.characters).withColumns(
        {"perplexity_limit": limit(0), "repeated_limit": limit(1)}).withColumn(
        "accepted", F.col("perplexity").isNotNull() & F.coalesce(within, F.lit(True)))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``labels`` (doc_id, quality) calls good."""
    return rows_with_ids(docs, labels.where("quality = 1").select("doc_id"))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity and verdict for every text of ``documents``."""
    docs = parquet_table(spark, source_dir, "documents")
    model = fit_quality_model(trusted_texts(docs, parquet_table(spark, source_dir, "labels")))
    return judged(docs.select("doc_id", "text", "lang"), model).drop("text")
