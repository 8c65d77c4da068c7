"""Predict a text's language from the short character sequences it contains.

Two texts are compared by the n-grams (up to four characters) that both contain,
relative to how many each has. A sample of labelled texts is described by this kernel
against a few landmark texts (the Nystroem method), and one ridge regression per language
separates it from the others. Since the kernel is a product of presence vectors, the
landmarks and the regressions fold into one matrix; scoring a batch is one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.sources.tables import parquet_table

NGRAMS = 4
HASH_BITS = 15
TEXTS_PER_LANGUAGE = 800
LANDMARKS = 256
RIDGE = 1e-3
SHARPNESS = 4.0
BATCH = 128
UNKNOWN = "und"
SPREAD = np.uint32(2654435761)


def presence(text: str, out: np.ndarray) -> None:
    """Set ``out`` to 1 at the hashes of all n-grams of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    code = np.zeros(len(chars), dtype=np.uint32)
    for n in range(1, NGRAMS + 1):
        if len(chars) < n:
            break
        code = (code[:len(chars) - n + 1] * np.uint32(1000003)) + chars[n - 1:] + np.uint32(n)
        out[(code * SPREAD) >> np.uint32(32 - HASH_BITS)] = 1


def presence_matrix(texts: list[str]) -> np.ndarray:
    found = np.zeros((len(texts), 1 << HASH_BITS), dtype=np.float32)
    for row, text in zip(found, texts, strict=True):
        presence(text, row)
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram hash x language
    offsets: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; texts without a letter are unknown."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        for at in range(0, len(known) if self.languages else 0, BATCH):
            rows = known[at:at + BATCH]
            found = presence_matrix([texts[i] for i in rows])
            margins = found @ self.weights / np.sqrt(found.sum(axis=1, keepdims=True)) + self.offsets
            odds = np.exp(SHARPNESS * (margins - margins.max(axis=1, keepdims=True)))
            for i, best, total in zip(rows, margins.argmax(axis=1), odds.sum(axis=1), strict=True):
                names[i], scores[i] = self.languages[best], 1 / total
        return names, scores


def fit_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE,
                       landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language in ``labelled`` (text, lang).

    The sample is chosen by a hash of the text; its n-grams, as bits, are all that
    reaches the driver. Rows with a NULL language or text are ignored.
    """
    usable = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    distinct = usable.select("lang", F.xxhash64("text").alias("text_key")).distinct()
    counts = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), dtype=np.float32), np.zeros(0))
    limit = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, int(min(1.0, per_language / n) * (1 << 30)))])
    # All copies of a text share its hash, so a text taken counts once however often it occurs.
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < limit[F.col("lang")]) \
        .dropDuplicates(["lang", "text"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                bits = np.packbits(presence_matrix(part["text"].tolist()).astype(bool), axis=1)
                yield pd.DataFrame({"lang": part["lang"].to_numpy(), "bits": [b.tobytes() for b in bits]})

    rows = sorted(map(tuple, sample.mapInPandas(run, "lang string, bits binary").collect()))
    bits = np.array([np.frombuffer(b, dtype=np.uint8) for _, b in rows])

    def scaled(part: np.ndarray) -> np.ndarray:
        """Presence vectors of length one; unpacked in small parts, since they are wide."""
        found = np.unpackbits(part, axis=1).astype(np.float32)
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    languages = sorted(counts)
    of = np.array([languages.index(lang) for lang, _ in rows])
    each = max(1, landmarks // len(languages))
    marks = scaled(bits[np.concatenate([np.flatnonzero(of == k)[:each] for k in range(len(languages))])])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = np.concatenate(
        [scaled(bits[at:at + BATCH]) @ marks.T for at in range(0, len(bits), BATCH)]) @ whiten
    centre = features.mean(axis=0)
    target = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    level = target.mean(axis=0)
    centred = features - centre
    ridge = centred.T @ centred + RIDGE * len(rows) * np.eye(centred.shape[1])
    solution = np.linalg.solve(ridge, centred.T @ (target - level))
    return LanguageModel(languages, (marks.T @ (whiten @ solution)).astype(np.float32), level - centre @ solution)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs``; only ``text`` is looked at.

    NULL texts and texts without a letter get ``und`` and score 0.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = model.predict([t if isinstance(t, str) else None for t in batch["text"]])
            yield batch.assign(lang_pred=names, lang_score=scores)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInPandas(run, f"{schema}, lang_pred string, lang_score double")


def held_out(doc_id) -> object:
    """Every fifth document, by the checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learned from those not held out."""
    docs = parquet_table(spark, source_dir, "documents")
    apart = F.coalesce(held_out(F.col("doc_id")), F.lit(True))
    model = fit_language_model(docs.where(~apart))
    rows = docs.select("doc_id", "text", apart.alias("held_out"))
    return predict_languages(rows, model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
