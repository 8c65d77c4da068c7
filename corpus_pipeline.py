"""Turn raw documents into packed training sequences.

Five stages run in order: texts that read unlike trusted text go, texts in no known
language go, one text of each near-duplicate group stays, personal data is masked, and
what remains is tokenized and packed. Each stage's result is written to the shared
folder and read back, so a failure repeats one stage only.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm import language, packing, personal_data, quality, simhash
from quaywise.llm.common import stored
from quaywise.sources.tables import parquet_table

KNOWN = ("doc_id", "text", "lang", "source", "n_chars")
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Below this confidence no language stands out.
LANGUAGE_CONFIDENCE = 0.4


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def apart(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give columns that no stage knows other names while ``stage`` runs, so that its own cannot clash."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        others = {c: f"_carried_{n}" for n, c in enumerate(docs.columns) if c not in KNOWN}
        return stage(spark, docs.withColumnsRenamed(others), source_dir).withColumnsRenamed(
            {new: old for old, new in others.items()})
    return run


@apart
def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that surprise a model of the texts that ``labels`` calls good."""
    trusted = quality.trusted_texts(docs, parquet_table(spark, source_dir, "labels"))
    return quality.judged(docs, quality.fit_quality_model(trusted)).where("accepted").select(*_columns(docs))


@apart
def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told; fill in missing languages of the others."""
    named = language.predict_languages(docs, language.fit_language_model(docs))
    clear = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LANGUAGE_CONFIDENCE)
    return named.where(clear).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*_columns(docs))


@apart
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.one_of_each_group(docs, SHINGLE_WORDS, MAX_DISTANCE)


@apart
def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return (personal_data.find_personal_data(docs)
            .withColumn("text", personal_data.masked(F.col("text"), F.col("spans")))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*_columns(docs)))


@apart
def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return where each text's tokens went."""
    docs = parquet_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
