"""Draw the documents that read most like a target collection, by importance weights.

Runs of one to three words are hashed into a fixed number of buckets. What a bucket says
for the target is the logarithm of how much more often it is hit there than in all
documents, and a document weighs as much as its runs together. Adding Gumbel noise to the
weights and keeping the highest scores draws documents without replacement, in proportion
to their weights. The lowest score to keep is found by bisection: each step counts stored
scores, so no sort of all documents is needed, and only the drawn ones are put in order.

The hash of a run is put together from the hashes of its words: appending bytes to a text
changes its CRC-32 by a linear map, which four table lookups apply to whole arrays.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.common import stored
from quaywise.operators.numbering import global_row_number
from quaywise.sources.tables import parquet_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
TEXTS_AT_ONCE = 512
PROBES = 31  # thresholds counted in one pass; each pass does five halvings
#: ASCII letters in lower case and digits stay, other ASCII signs part words. All bytes of other characters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@functools.cache
def appended(count: int) -> np.ndarray:
    """Tables that say how ``count`` more bytes change a checksum, for each of its four bytes."""
    zeros = bytes(count)
    tables = np.zeros((4, 256), dtype=np.uint32)
    for bit in range(32):
        byte, low = bit // 8, 1 << bit % 8
        change = np.uint32(zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros))
        tables[byte, low:2 * low] = tables[byte, :low] ^ change
    return tables


def run_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, the text (UTF-8) it belongs to, and the number of words per text."""
    split = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    counts = np.array([len(words) for words in split], dtype=np.int64)
    own = np.fromiter(map(zlib.crc32, chain.from_iterable(split)), dtype=np.uint32, count=counts.sum())
    sizes = np.fromiter(map(len, chain.from_iterable(split)), dtype=np.int64, count=counts.sum()) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths, which = np.unique(sizes, return_inverse=True)
    tables = np.stack([appended(int(n)) for n in lengths]) if len(lengths) else np.zeros((0, 4, 256), np.uint32)
    blank = np.array([zlib.crc32(b" " + bytes(int(n) - 1)) ^ zlib.crc32(bytes(int(n) - 1)) for n in lengths], np.uint32)
    spaced = own ^ blank[which] if len(own) else own  # checksum of a blank and the word
    runs, texts_of, longer = [own], [text], own
    for size in range(2, LONGEST_RUN + 1):
        before = np.concatenate([longer[:1], longer[:-1]])
        longer = spaced.copy()
        for byte in range(4):
            longer ^= tables[which, byte, before >> np.uint32(8 * byte) & np.uint32(255)]
        whole = place >= size - 1
        runs.append(longer[whole])
        texts_of.append(text[whole])
    return np.concatenate(runs) % BUCKETS, np.concatenate(texts_of), counts


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield part, part.column("text").cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, some in _texts(batches):
            total += np.bincount(run_buckets(some)[0], minlength=BUCKETS)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(
            F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    ratio = (target + 1.0) * (everywhere.sum() + float(BUCKETS)) / ((everywhere + 1.0) * (target.sum() + float(BUCKETS)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, its numbers of words and runs (``n_words``, ``n_features``), and ``weight``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in _texts(batches):
            buckets, text, words = run_buckets(some)
            weight = np.zeros(len(some), dtype=np.int64)
            np.add.at(weight, text, gains[buckets])
            features = np.bincount(text, minlength=len(some))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def nth_smallest(rows: DataFrame, key: Column, n: int) -> int:
    """The ``n``-th smallest whole number ``key``, by counting rows up to ever closer thresholds."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        probes = sorted({low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)} - {high})
        counts = rows.agg(*[F.count_if(key <= F.lit(p)) for p in probes]).first()
        enough = sum(count < n for count in counts)  # counts rise, so this is the first probe that suffices
        low, high = (probes[enough - 1] + 1 if enough else low), (probes[enough] if enough < len(probes) else high)
    return low


def first_rows(rows: DataFrame, keys: list[Column], n: int) -> Column:
    """A condition that holds for the first ``n`` rows in order of ``keys``, of which the last is unique."""
    taken, tied = F.lit(False), F.lit(True)
    for key in keys:
        if n <= 0:
            return taken
        cut = nth_smallest(rows.where(tied), key, n)
        below, equal = rows.where(tied).agg(F.count_if(key < F.lit(cut)), F.count_if(key == F.lit(cut))).first()
        taken, tied, n = taken | (tied & (key < F.lit(cut))), tied & (key == F.lit(cut)), n - below
        if equal == n:
            break
    return taken | tied


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``LEAST_WORDS`` words, likest to ``target`` first.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored. Returns
    every document's doc_id, n_features (runs of words), weight, score, and its rank if it was drawn,
    else NULL. The noise depends on ``seed`` and doc_id alone. NULL and empty texts weigh 0 and are
    never drawn. Ties go to the smaller doc_id, with NULL last; repeated rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(chance))).cast("bigint")
    scored = stored(weighted(docs, gains).withColumns(
        {"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}), "scores")
    eligible = scored.where(F.col("n_words") >= LEAST_WORDS)
    keys = [-F.col("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.col("row")]
    drawn = (F.col("n_words") >= LEAST_WORDS) & first_rows(eligible, keys, eligible.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = global_row_number(scored.where(drawn), [F.desc("score"), F.asc_nulls_last("doc_id"), "row"], "rank",
                               keep=columns)
    return scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")).unionAll(
        ranked.select(*columns, "rank"))


def resample_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a twentieth of ``documents``, those most like the ``benchmark`` texts first."""
    return resample(parquet_table(spark, source_dir, "documents"), parquet_table(spark, source_dir, "benchmark"))
