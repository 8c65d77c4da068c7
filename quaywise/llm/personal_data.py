"""Find and mask personal data: email addresses, IP addresses, card and phone numbers.

Exact rules find well-formed items first. Looser generators then propose further,
overlapping spans (numbers without a country code, addresses with a spelled-out
"at"), and boosted trees decide on them from their format and the words before
them. The trees learn from the proposals that the exact rules settle; what those
rules look at (a leading plus, a checksum) is kept from the trees, so that they
can carry the judgement over to other spellings. A threshold per kind is set on
held-out proposals.

All work on texts is done by DataFrame expressions: the trees are turned into
expressions too, so scoring moves no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm.common import bind
from quaywise.sources.tables import parquet_table

KINDS = ("email", "ip", "card", "phone")

# Formats of the exact rules. Possessive quantifiers and the look-behinds only
# keep long runs of letters or digits from being searched again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Looser formats: long digit groups with any usual separator, spelled-out addresses.
LOOSE_NUMBER = r"(?<![A-Za-z0-9])\(?[0-9](?:[\x20()./_-]{0,2}[0-9]){7,24}+(?![A-Za-z0-9])"
LOOSE_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[\[(]at[\])]\x20?|@)"
               r"[A-Za-z0-9-]{1,63}+(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[A-Za-z0-9-]{1,63}+){1,8}+")
WORTH_A_LOOK = r"[0-9@]|[\[(]at[\])]"  # texts without any of these hold neither exact nor loose spans
CONTEXT_WORDS = {
    "email": "mail|contact|write", "ip": "ip|host|server|address",
    "card": "card|visa|credit|payment", "phone": "phone|tel|call|fax|mobile",
}
CONTEXT_CHARS = 24
FEATURES = ("is_email", "is_ip", "is_card", "is_phone", "digits", "groups", "last_group",
            "longest_group", "spaces", "dashes", "dots", "brackets", "words_before")
HELD_OUT_PRECISION = 0.98

HITS = "array<struct<start:int,end:int,hit:string>>"
SPANS = "array<struct<start:int,kind:int,end:int>>"
PROPOSALS = ("array<struct<start:int,kind:int,end:int,"
             + ",".join(f"{f}:double" for f in FEATURES) + ">>")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, hit), end exclusive.

    Positions count code points. They come from the lengths of the hits and of
    the text between them.
    """
    def placed(hits: Column) -> Column:
        def step(gaps: Column) -> Callable[[Column, Column], Column]:
            def add(done: Column, i: Column) -> Column:
                start = done["at"] + F.char_length(F.get(gaps, i))
                end = start + F.char_length(F.get(hits, i))
                return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(
                    start.alias("start"), end.alias("end"), F.get(hits, i).alias("hit")))).alias("found"))
            return add

        empty = F.struct(F.lit(0).alias("at"), F.array().cast(HITS).alias("found"))
        found = bind(F.split(text, pattern, -1), lambda gaps: F.aggregate(
            F.sequence(F.lit(0), F.size(hits) - 1), empty, step(gaps), lambda done: done["found"]))
        return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(HITS))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def passes_luhn(digits: Column) -> Column:
    """Whether a digit string's last digit is its Luhn checksum."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 0, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        small = lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255
        return F.forall(F.split(hit, r"\."), small)
    if kind == "card":
        return bind(_digits(hit), lambda d: F.when(
            F.char_length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.char_length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _tagged(spans: Column, kind: str) -> Column:
    """Spans as (start, position of the kind in KINDS, end), which sort as reported."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"))).cast(SPANS)


def exact_spans(text: Column) -> Column:
    """Spans that the exact rules accept, by start, then kind."""
    def of(kind: str) -> Column:
        return _tagged(F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["hit"])), kind)

    found = [of(k) for k in KINDS]
    return F.when(text.rlike("[0-9@]"), F.array_sort(F.concat(*found))).otherwise(
        F.array().cast(SPANS))


def proposals(text: Column) -> Column:
    """Loosely formed spans, each proposed for every kind it could be, with features."""
    def count(hit: Column, chars: str) -> Column:
        return F.char_length(hit) - F.char_length(F.translate(hit, chars, ""))

    def described(kind: str) -> Callable[[Column], Column]:
        def describe(s: Column) -> Column:
            hit = s["hit"]
            sizes = lambda h: F.transform(F.filter(F.split(h, "[^0-9]+"), lambda g: g != ""), F.char_length)
            before = F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                         F.least(s["start"], F.lit(CONTEXT_CHARS))))
            values = {f"is_{k}": F.lit(float(k == kind)) for k in KINDS} | {
                "digits": count(hit, "0123456789"), "groups": F.size(sizes(hit)),
                "last_group": F.coalesce(F.try_element_at(sizes(hit), F.lit(-1)), F.lit(0)),
                "longest_group": F.coalesce(F.array_max(sizes(hit)), F.lit(0)),
                "spaces": count(hit, " "), "dashes": count(hit, "-"), "dots": count(hit, "."),
                "brackets": count(hit, "()[]"),
                "words_before": before.rlike(CONTEXT_WORDS[kind])}
            return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                            s["end"].alias("end"),
                            *[values[f].cast("double").alias(f) for f in FEATURES])
        return describe

    numbers = bind(matches(text, LOOSE_NUMBER), lambda spans: F.concat(
        *[F.transform(spans, described(k)).cast(PROPOSALS) for k in ("ip", "card", "phone")]))
    addresses = F.transform(matches(text, LOOSE_EMAIL), described("email")).cast(PROPOSALS)
    return F.concat(numbers, addresses)


def _meets(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _tree(node, features: dict[str, Column]) -> Column:
    """A fitted regression tree as an expression."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction())
    split = node.split()
    return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(),
                  _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def training_rows(docs: DataFrame) -> DataFrame:
    """The proposals of all texts, equal ones counted: ``FEATURES``, ``kind``, ``label``, ``held_out``, ``n``."""
    spans = docs.where(F.col("text").rlike(WORTH_A_LOOK)).select(
        exact_spans(F.col("text")).alias("exact"), F.explode(proposals(F.col("text"))).alias("p"))
    right = F.exists("exact", lambda e: (e["kind"] == F.col("p.kind")) & _meets(e, F.col("p")))
    return spans.select(*[F.col(f"p.{f}") for f in FEATURES], "p.kind", right.cast("double").alias("label"),
                        (F.pmod(F.xxhash64("p"), F.lit(3)) == 0).alias("held_out")).groupBy(
        *FEATURES, "kind", "label", "held_out").agg(F.count("*").cast("double").alias("n"))


def train_span_scorer(docs: DataFrame, precision: float = HELD_OUT_PRECISION) -> Callable[[Column], Column]:
    """Fit the trees and return an expression that accepts or refuses a proposal.

    Every text takes part. Proposals that look alike are one row, weighted by their
    number, so the trees see few rows however many texts there are.
    A proposal counts as right if an exact span of its kind covers it. A kind gets
    the lowest threshold at which ``precision`` of the held-out proposals above it
    are right; without one, or without examples of both sorts, nothing is added.
    """
    rows = training_rows(docs).coalesce(4).cache()
    refuse = lambda p: F.lit(False)
    try:
        if rows.where("not held_out").select("label").distinct().count() < 2:
            return refuse
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=5, weightCol="n").fit(
            vectors.transform(rows.where("not held_out")))
        trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees, strict=True)]

        def score(features: dict[str, Column]) -> Column:
            return F.round(sum((w * _tree(t, features) for w, t in trees), F.lit(0.0)), 6)

        judged = (rows.where("held_out")
                  .select("kind", "label", "n", score({f: F.col(f) for f in FEATURES}).alias("score"))
                  .groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
                  .collect())
    finally:
        rows.unpersist()
    thresholds = {}
    for kind in range(len(KINDS)):
        good = seen = 0
        for r in sorted((r for r in judged if r["kind"] == kind), key=lambda r: -r["score"]):
            good, seen = good + r["right"], seen + r["n"]
            if good >= precision * seen:
                thresholds[kind] = r["score"]
    if not thresholds:
        return refuse
    limit = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    return lambda p: F.coalesce(score({f: p[f] for f in FEATURES}) >= limit[p["kind"]], F.lit(False))


def find_personal_data(docs: DataFrame, accept: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``exact`` and ``spans`` to texts: arrays of (start, kind, end), end exclusive.

    ``docs`` has ``text`` and any other columns except these two. ``spans`` holds
    the exact spans and the accepted proposals that meet none of them. NULL texts
    count as empty. ``accept`` is fitted on ``docs`` unless given.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    accept = accept or train_span_scorer(docs.select(text.alias("text")))

    def combined(exact: Column) -> Column:
        fresh = F.filter(proposals(text), lambda p: ~F.exists(exact, lambda e: _meets(e, p)) & accept(p))
        plain = F.transform(fresh, lambda p: F.struct(
            p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"))).cast(SPANS)
        return F.struct(exact.alias("exact"), F.array_sort(F.concat(exact, plain)).alias("spans"))

    found = F.when(text.rlike(WORTH_A_LOOK), bind(exact_spans(text), combined)).otherwise(
        bind(F.array().cast(SPANS),
             lambda none: F.struct(none.alias("exact"), none.alias("spans"))))
    return docs.withColumn("_found", found).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_found.exact", "_found.spans")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or each run of overlapping spans, replaced by ``[KIND]``."""
    def cut(done: Column, s: Column) -> Column:
        name = F.get(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS]), s["kind"])
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.when(s["start"] >= done["at"], F.array(gap, name)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["parts"], more).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts, spans and a digest of the exact ones."""
    docs = parquet_table(spark, source_dir, "documents").select("doc_id", "text")

    def counted(i: int) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")

    counts = [counted(i) for i in range(len(KINDS))]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(as_text(F.col("exact")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"))
