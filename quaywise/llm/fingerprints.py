"""Text fingerprints that estimate likeness and containment between any two texts.

A text's fingerprint keeps every word-shingle hash below a fixed fraction of the
hash range. Two texts of very different length are therefore sampled at the same
rate, so overlaps of their fingerprints estimate overlaps of the texts, and the
fingerprint of a union is the union of fingerprints. The smallest hash is kept
even when it lies above the fraction, so that short texts have a fingerprint too.

Everything here is a DataFrame expression and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.llm.common import bind, constant_longs, count_below
from quaywise.sources.tables import parquet_table

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 2
HASH_RANGE = 1 << 32
LOWEST_ID = -(1 << 63)


def _kept(hashes: Column, fraction: float) -> Column:
    limit = int(HASH_RANGE * fraction)
    below = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
    return bind(below, lambda b: F.when((F.size(b) > 0) | (F.size(hashes) == 0), b)
                .otherwise(F.array(F.array_min(hashes))))


def sketch(text: Column, words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """The sorted 32-bit shingle hashes kept for ``text`` (array<bigint>).

    Words are runs of non-blank characters in lower case. A text of fewer words
    than a shingle counts as one shingle; NULL or blank texts keep nothing.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def shingles(h: Column) -> Column:
        several = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
        return F.when(F.size(h) > 0, several).otherwise(F.array().cast("array<bigint>"))

    word_hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    top_bits = F.transform(bind(word_hashes, shingles), lambda h: F.shiftrightunsigned(h, 32))
    return bind(top_bits, lambda hashes: _kept(hashes, fraction))


def merged(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The sketch of two texts' shingles taken together."""
    return bind(F.array_union(a, b), lambda both: _kept(both, fraction))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the two texts' distinct shingles that both have (0 to 1).

    Two sketches without any shingle are alike (1.0).
    """
    shared = F.size(F.array_intersect(a, b))
    return bind(shared, lambda n: F.when(F.size(a) + F.size(b) == 0, F.lit(1.0))
                .otherwise(n / (F.size(a) + F.size(b) - n)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too (0 to 1)."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(kept: Column) -> Column:
    """A sketch as a string of eight hex digits per hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def with_following(df: DataFrame, id_column: str, columns: list[str],
                   buckets: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the values of the row that follows in descending id order.

    The last row is followed by the first. Rows are dealt into id ranges that end
    at ids the table holds; the row with such an id also visits the neighbouring
    range, so each range finds all its followers by itself and rows move once.
    Rows with equal ids follow each other by the hash of ``columns``; NULL ids
    come last.
    """
    n = buckets or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(LOWEST_ID))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)]) if n > 1 else F.array(F.lit(1.0))
    found = df.select(key.alias("k")).agg(
        F.percentile_approx("k", shares, 10 * n).alias("cuts"), F.max("k").alias("top")).first()
    ends = sorted({*(found["cuts"] or []), found["top"]} - {None}) or [0]
    place = df.withColumn("_key", key).withColumn("_range", count_below(ends, F.col("_key")))
    here = F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest"))
    there = F.struct(((F.col("_range") + 1) % len(ends)).alias("r"), F.lit(True).alias("guest"))
    ends_range = F.get(constant_longs(ends), F.col("_range")) == F.col("_key")
    visits = F.when(ends_range, F.array(here, there)).otherwise(F.array(here))
    order = Window.partitionBy("_visit.r").orderBy(
        F.col("_visit.guest"), F.col("_key").desc(), F.col("_tie"))
    return (place.withColumn("_tie", F.xxhash64(*columns))
            .withColumn("_visit", F.explode(visits))
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_visit.guest"))
            .drop("_key", "_range", "_tie", "_visit"))


def fingerprint_documents(docs: DataFrame, words: int = SHINGLE_WORDS,
                          fraction: float = KEPT_FRACTION) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare it with the next text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The edited copy
    replaces the last third of the characters by the start of the following text
    (descending ``doc_id``), which shows how likeness falls with a real edit.
    NULL texts count as empty; repeated rows are kept; equal texts have equal
    fingerprints. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = texts.withColumn("kept", sketch(F.col("text"), words, fraction))
    pairs = with_following(sketched, "doc_id", ["text", "kept"])
    n = F.char_length("text")
    swapped = F.floor(n / 3).cast("int")
    edited = pairs.select(
        "doc_id", "kept", "next_kept", n.cast("long").alias("n_chars"),
        F.concat(F.left("text", n - swapped), F.left("next_text", swapped)).alias("edited"))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "kept", "next_kept",
        sketch(F.col("edited"), words, fraction).alias("edited_kept"),
    ).select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def fingerprint_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``."""
    return fingerprint_documents(parquet_table(spark, source_dir, "documents"))
