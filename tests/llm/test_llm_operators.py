"""The training-data operators against brute force, round trips and held-out accuracy.

All texts, addresses and numbers below are made up for these tests.
"""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from quaywise.llm import (
    fingerprints,
    language,
    packing,
    page_text,
    personal_data,
    quality,
    segmentation,
    sharding,
    simhash,
    tokens,
    vector_search,
)
from quaywise.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, _key string, size string, component string"
ODD_TEXTS = [
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    "", None, "   \n\t ", "one", "Grüße aus Köln — 東京 👩‍👩‍👧 ▁ don't", "word " * 3000,
    "mail bob.smith@mail.example.com or a@b.com_x@y.org; call +1 (555) 010-4477 or 555 010 4477",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, host 10.0.0.255, 10.0.0.256, 1.2.3.4.5.6.7.8",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en", "k", "s", "c") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[0], (None, "no id here at all", None, None, None, None), (12, None, None, "k", "s", "c")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_edit_and_compare(odd_docs, no_docs):
    got = fingerprints.fingerprint_documents(odd_docs).collect()
    rows = sorted(((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in odd_docs.collect()),
                  reverse=True)
    expected = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        k = len(text) // 3
        edited = text[:len(text) - k] + after[:k]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_chars"], r["edited_sha256"])
                  for r in got) == sorted(expected)
    prints = {r["doc_id"]: r["fingerprint"] for r in got}
    assert prints[0] == prints[1] != "" and prints[3] == ""
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_fingerprint_likeness_estimates_shared_shingles(spark):
    rng = random.Random(3)
    words = [str(rng.random()) for _ in range(6000)]
    a, b = " ".join(words[:4000]), " ".join(words[2000:])
    kept = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.sketch(F.col("b")).alias("b"))
    r = kept.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
                    F.size(fingerprints.merged(F.col("a"), F.col("b"))) == F.size(F.array_union("a", "b"))).first()
    assert abs(r[0] - 1 / 3) < 0.1 and abs(r[1] - 1 / 2) < 0.1 and r[2]


def test_fingerprints_of_short_texts_estimate_likeness(spark):
    rng = random.Random(9)
    pairs = []
    for _ in range(400):
        words = [str(rng.random()) for _ in range(rng.randint(30, 60))]
        pairs.append((" ".join(words), " ".join(words[:-4] + ["x", "y", "z", "v"]), (len(words) - 8) / len(words)))
    rows = spark.createDataFrame(pairs, "a string, b string, true double").select(
        fingerprints.likeness(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))), "true").collect()
    assert sum(abs(got - true) > 0.2 for got, true in rows) < 0.02 * len(rows)


def brute_spans(text):
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), personal_data.KINDS.index(kind), m.end()))
    return sorted(found)


def test_span_scorer_learns_from_every_text(spark):
    # Made-up numbers: card-like in every text, with a country code in every fifth.
    texts = spark.range(9000).select(F.concat(F.lit("call "), F.when(F.col("id") % 5 == 0, "+").otherwise(""),
                                              F.lit("49 30 1234"), F.lpad("id", 5, "0")).alias("text"))
    seen = personal_data.training_rows(texts).groupBy("kind").agg(F.sum("n").alias("n")).collect()
    assert {personal_data.KINDS[r["kind"]]: r["n"] for r in seen} == {"ip": 9000, "card": 9000, "phone": 9000}


def test_personal_data_keeps_exact_spans(spark, odd_docs, no_docs):
    rng = random.Random(5)
    made = ["".join(rng.choice("+1234567890 .-()@ab_é👩\n") for _ in range(120)) for _ in range(300)]
    made += ["+" + "1 " * 20_000, "1" * 30_000, "a" * 30_000, "a@" + "b." * 15_000 + "c"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in made], "text string"))
    refuse = lambda p: F.lit(False)
    for r in personal_data.find_personal_data(docs, refuse).collect():
        assert [tuple(s) for s in r["exact"]] == brute_spans(r["text"] or "") == [tuple(s) for s in r["spans"]]
    fitted = personal_data.find_personal_data(odd_docs).select(
        "doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("masked"))
    masked = by_id(fitted)
    assert "@" not in masked[8]["masked"] and "[PHONE]" in masked[8]["masked"]
    assert masked[0]["masked"] == ODD_TEXTS[0] and masked[3]["masked"] is None
    assert personal_data.find_personal_data(no_docs).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    for text in ODD_TEXTS:
        assert simhash.simhash(text) == plain_simhash(text)


def test_near_links_find_every_close_pair(spark):
    rng = random.Random(11)
    values = [rng.getrandbits(64) for _ in range(150)]
    for v in values[:100]:
        values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)]
    values = sorted(set(values))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    expected = {(i, j) for i, j in itertools.combinations(range(len(values)), 2)
                if bin(values[i] ^ values[j]).count("1") <= 3}
    prints = spark.createDataFrame(signed, "node bigint, fingerprint bigint")
    got = {tuple(sorted(r)) for r in simhash.near_links(prints).collect()}
    assert got == expected
    ones = np.eye(64) * 500
    for distance, n in itertools.product((1, 2, 3, 5), (10, 10_000, 10**9)):
        plan = simhash.plan_parts(n, ones / 1000 * n, distance)
        assert plan, (distance, n)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3), (5, 4), (None, 2)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 7 for k in range(7, 40)}, 4: 4, 5: 4}


def test_near_duplicate_groups_and_one_of_each(odd_docs, no_docs):
    got = by_id(simhash.near_duplicate_groups(odd_docs))
    assert got[1]["component_id"] == 0 and got[2]["component_id"] == got[12]["component_id"] == 2
    assert got[2]["fingerprint"] == "0" * 16
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(0) == 1 and ids.count(None) == 1 and not {1, 3, 4, 12} & set(ids)
    assert simhash.near_duplicate_groups(no_docs).count() == 0 == simhash.one_of_each_group(no_docs).count()


def test_vector_search_against_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(900, 8)).round(1))]
    odd = [(9000, None), (9001, [None] + [1.0] * 7), (9002, [float("nan")] * 8), (9003, [float("inf")] * 8), rows[7]]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"))
    got = vector_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors).collect()
    whole = [(i, np.floor(np.float32(v).astype(float) * 256)) for i, v in rows + [rows[7]]]
    for q in range(0, 900, 50):
        best = sorted((-int(v @ whole[q][1]), i) for i, v in whole if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    assert vector_search.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_packing_places_every_token_once(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    got = packing.pack_documents(odd_docs, packing.default_tokenizer(), sequence_tokens=64, keep_ids=True).toPandas()
    for i, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = got[got.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert [x for part in own.ids for x in part] == ids
        assert list(own.ids_crc32) == [zlib.crc32(np.array(ids[a:a + 64], "<u4").tobytes())
                                       for a in range(0, len(ids), 64)]
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert list(one.offset) == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 64
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def test_packing_plans_reach_the_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 257, 5000), minlength=257)
    places = packing.plan_places(counts, 256)
    length, rank = np.repeat(np.arange(257), counts), np.concatenate([np.arange(n) for n in counts])
    sequence, _ = places.find(length, rank)
    assert sequence.max() + 1 <= 1.005 * math.ceil(length.sum() / 256)


def test_most_sequences_come_from_the_configuration_programme():
    lengths = np.minimum(np.random.default_rng(2).lognormal(5, 1, 60_000).astype(int) + 1, 1024)
    counts = np.bincount(lengths, minlength=1025)
    fillings = packing.programmed_fillings(counts, 1024)
    used = np.zeros(1025, dtype=int)
    for filling, times in fillings:
        assert sum(length * each for length, each in filling) == 1024
        for length, each in filling:
            used[length] += each * times
    assert (used <= counts).all()
    bound = math.ceil((lengths[lengths < 1024]).sum() / 1024)
    assert sum(times for _, times in fillings) > bound / 2
    places = packing.plan_places(counts, 1024)
    taken = places.find(lengths, np.array(pd.Series(lengths).groupby(lengths).cumcount()))[0]
    assert taken.max() <= math.ceil(lengths.sum() / 1024)  # one sequence more than the bound at most


def test_word_ids_equal_those_of_the_tokenizer(monkeypatch):
    from tokenizers import Tokenizer

    parts = [chr(c) for c in range(256)] + [
        "'s", "'ll", "'re", "'ve", "'", " ", "\n", "the", "ing", "eightlet", "sixteenlettersss", "x" * 40, "東",
        "<|endoftext|>"] * 10
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts if i % 4 == 0 else parts[:-2], k=draw.randint(0, 40))) for i in range(4000)]
    exact = [e.ids for e in Tokenizer.from_file(packing.default_tokenizer()).encode_batch(
        texts, add_special_tokens=False)]
    for block in (tokens.BLOCK_BYTES, 50):  # the small one cuts texts into parts
        monkeypatch.setattr(tokens, "BLOCK_BYTES", block)
        got = tokens.text_encoder(packing.default_tokenizer())(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == exact


def test_shards_are_even_whole_and_gapless(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = ["same text " * 20] * 900 + [str(rng.random()) * rng.randint(1, 60) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sharding.shard_documents(docs).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean()
    for part in (got, sharding.shard_documents(odd_docs).toPandas()):
        for _, one in part.groupby("shard"):
            assert sorted(one.slot) == list(range(len(one)))
    assert sharding.shard_documents(no_docs).count() == 0


def plain_kneser_ney(texts, order):
    """The probability of a run's last character, and all characters; other characters are unknown."""
    lines = [[""] * (order - 1) + [*t, "END"] for t in texts]
    levels = [collections.Counter(tuple(x[i:i + order]) for x in lines for i in range(len(x) - order + 1))]
    for _ in range(order - 1):
        levels.append(collections.Counter(g[1:] for g in levels[-1]))
    vocabulary = {g[0] for g in levels[-1]}

    def off(level, n):
        n1, n2, n3, n4 = (sum(c == k for c in level.values()) for k in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2) if n1 else 0.5
        k, a, b = ((1, n1, n2), (2, n2, n3), (3, n3, n4))[min(n, 3) - 1]
        return min(max(k - (k + 1) * share * b / a if a and b else 0.5 * k, 0.1), 0.9 * k)

    def chance(gram):
        if not gram:
            return 1 / (len(vocabulary) + 1)
        level = levels[order - len(gram)]
        same = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
        if not same:
            return chance(gram[1:])
        own = level[gram] - off(level, level[gram]) if gram in level else 0
        return (own + sum(off(level, n) for n in same.values()) * chance(gram[1:])) / sum(same.values())

    return chance, vocabulary


def test_quality_sees_word_order_repetition_and_any_script(spark):
    words, rng = "мама мыла раму и папа читал книгу вслух пока дети спали".split(), random.Random(6)
    starts = [(rng.randrange(11), rng.randint(20, 60)) for _ in range(300)]
    good = [" ".join(words[(a + i) % 11] for i in range(n)) for a, n in starts]
    good = [t + " " + "".join(rng.choices("абвгд", k=6)) for t in good]
    model = quality.fit_quality_model(spark.createDataFrame([(t, "ru") for t in good], "text string, lang string"))
    # Deliberately spoiled texts, made up for this test.
    bad = [" ".join(reversed(good[0].split())), "книгу " * 40,
           " ".join("".join(rng.choices("абвгдежзиклмн", k=5)) for _ in range(40))]
    got = quality.judged(spark.createDataFrame([(t, "ru") for t in [*good[:50], *bad]], "text string, lang string"), model)
    verdicts = {r["text"]: r["accepted"] for r in got.collect()}
    assert all(verdicts[t] for t in good[:50]) and not any(verdicts[t] for t in bad)


def test_quality_model_is_a_distribution_and_equals_a_plain_one(spark, monkeypatch):
    taught = ["a b c a b d", "a b c", "b c a, b c a", "d a b e", "Grüße c a b", "東京 a b c"]
    order = quality.ORDER
    chance, vocabulary = plain_kneser_ney(taught, order)
    for before in ("", "a", "a b", "b c a", "zz"):
        context = ([""] * order + [*before])[-(order - 1):]
        assert math.isclose(sum(chance((*context, c)) for c in (*vocabulary, None)), 1)
    texts = [*taught, "c b a", "zz a b c", "zz zz", " "]
    docs = spark.createDataFrame([(t, "old", 7) for t in texts], "text string, perplexity string, weight int")
    for runs_at_once in (quality.SHARD_RUNS, 40):
        monkeypatch.setattr(quality, "SHARD_RUNS", runs_at_once)
        shards = quality.fit_language_model(spark.createDataFrame([(t,) for t in taught], "text string"))
        assert (len(shards) == 1) == (runs_at_once > 40)
        for r in quality.with_perplexity(docs, shards).collect():
            line = [""] * (order - 1) + [*r["text"], "END"]
            logs = [math.log(chance(tuple(line[i - order + 1:i + 1]))) for i in range(order - 1, len(line))]
            assert math.isclose(r["perplexity"], math.exp(-sum(logs) / len(logs)), rel_tol=1e-5), r["text"]


def test_quality_refuses_noise_and_keeps_good_texts(spark, sf_small, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    model = quality.fit_quality_model(quality.trusted_texts(docs, labels))
    seen = quality.judged(docs, model).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("accepted").cast("int")))
    share = dict(seen.collect())
    assert share[1] > 0.98 and share[0] < 0.1
    assert quality.judged(odd_docs, model).where("accepted AND text IS NULL").count() == 0
    untaught = quality.fit_quality_model(no_docs)
    assert quality.judged(odd_docs, untaught).where("accepted").count() == 10


def test_language_accuracy_on_held_out_texts(spark, sf_small, odd_docs, no_docs):
    got = language.document_languages_job(spark, sf_small).where("held_out")
    known = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang").dropna()
    assert got.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = by_id(language.predict_languages(odd_docs, language.fit_language_model(odd_docs)))
    assert odd[3]["lang_pred"] == odd[4]["lang_pred"] == "und" and odd[0]["lang_pred"] == "en"
    nothing = language.predict_languages(odd_docs, language.fit_language_model(no_docs))
    assert nothing.where("lang_pred <> 'und'").count() == 0


def test_language_with_a_dominant_copy_is_still_learned(spark):
    rng = random.Random(8)
    made = {lang: [" ".join("".join(rng.choices(letters, k=5)) for _ in range(12)) for _ in range(20)]
            for lang, letters in (("aa", "abcdefg"), ("bb", "mnopqrs"))}
    docs = spark.createDataFrame([(t, lang) for lang, texts in made.items() for t in texts], "text string, lang string")
    copies = spark.range(3_000_000).select(F.lit("mmm nnn").alias("text"), F.lit("bb").alias("lang"))
    got = language.predict_languages(docs, language.fit_language_model(docs.union(copies)))
    assert got.where("lang <> lang_pred").count() == 0


def test_segmentations_are_distinct_and_decode(odd_docs, no_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], segmentation.VOCABULARY)
    got = segmentation.sample_segmentations(odd_docs, model, samples=3).toPandas()
    assert got.restored.all() and (got.log_inclusion <= 1e-9).all()
    apart = got.assign(ids=got.ids.map(tuple)).drop_duplicates(["doc_id", "sample"])
    assert not apart.duplicated(["doc_id", "ids"]).any()
    assert segmentation.sample_segmentations(no_docs, model).count() == 0


def test_segmentations_follow_the_lattice_weights():
    model = os.path.join(os.environ["TOKENIZER_DIR"], segmentation.VOCABULARY)
    n = 4000
    got = segmentation.segmented(["then"] * n, pd.Series(range(n), dtype="Int64"),
                                 segmentation.Vocabulary(model), 2)
    first = got[got["sample"] == 1]
    counts = first.ids.map(tuple).value_counts()
    chance = {tuple(i): math.exp(p) for i, p in zip(got.ids, got.log_probability, strict=True)}
    assert all(abs(counts[k] / n - chance[k]) < 0.03 for k in counts.index)
    weights = np.exp(got.log_probability - got.log_inclusion)
    assert abs(weights.sum() / n - 1) < 0.05  # inclusion scores make sums unbiased


def test_page_text_keeps_the_article_only(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul>
      <li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div><main><h2>A &amp; B</h2>
      <p>First paragraph,   with <b>bold</b>&nbsp;text that is long enough to count as content.<p>Short.
      <script>var x = "<p>no</p>";</script><ul><li>one<li>two</ul></main><aside>Related</aside>
      <section id="comments"><p>Great article, thank you so much for writing all of this down!</p></section>
      <form><label>Name</label></form><footer>&copy; Site</footer></body>"""
    assert page_text.main_text(page) == ("A & B\n\nFirst paragraph, with bold text that is long enough to count as "
                                         "content.\n\nShort.\n\none\n\ntwo")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    assert [r["n_chars"] for r in page_text.extract_pages(pages).orderBy("page_id").collect()][1:] == [0, 0]


def test_page_text_follows_the_content_not_the_names():
    long = "<p>This paragraph is long enough to be taken for the content of the page by its length alone.</p>" * 6
    teaser = "<article><p>A teaser that is just long enough to count as some content here.</p></article>"
    assert page_text.main_text(f"<body><div>{long}</div>{teaser}</body>").count("This paragraph") == 6
    wrapped = f'<body><div class="layout has-sidebar"><div>{long}</div><div class="sidebar">Other news</div></div></body>'
    text = page_text.main_text(wrapped)
    assert text.count("This paragraph") == 6 and "Other news" not in text
