"""Operators that fit models, mix and shard, against invariants, brute force and held-out rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from estateflow.llm import curve_sharding, language_id, nearest_neighbours, quality_classifier, source_mixing

DOCS = "doc_id long, text string, lang string, source string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents of sources of very different size, with null, empty and repeated rows."""
    rng = random.Random(5)
    rows = [(k, "w " * rng.randint(1, 60), "en", "big" if k % 3 else f"s{k % 7}", "x") for k in range(600)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None), (900, "", "de", None, None), (901, "w " * 5, "de", None, None)], DOCS)


def test_mix_reaches_its_targets(spark, docs):
    weights = source_mixing.cyclic_weights(docs)
    names = [r.source for r in sorted(weights.collect(), key=lambda r: (r.source is None, r.source or ""))]
    assert {r.source: r.weight for r in weights.collect()} == {n: k % 3 + 1 for k, n in enumerate(names)}
    taken = source_mixing.mix_sources(docs, weights).collect()
    assert len(taken) == docs.count() and all(r.taken == r.copies * r.size <= 3 * r.size for r in taken)
    sources: dict = {}
    for r in taken:
        sources.setdefault((r.source_size, r.target), []).append(r)
    assert all(abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows) for (_, target), rows in sources.items())
    assert sum(t for _, t in sources) == pytest.approx(sum(s for s, _ in sources))
    assert Counter(taken) == Counter(source_mixing.mix_sources(docs, weights).collect())
    mixed = source_mixing.apply_mix(docs, weights)
    assert mixed.columns == docs.columns


def test_mix_is_the_same_with_too_many_sources_to_broadcast(docs, monkeypatch):
    weights = source_mixing.cyclic_weights(docs)
    small = Counter(source_mixing.mix_sources(docs, weights).collect())
    monkeypatch.setattr(source_mixing, "BROADCAST_BYTES", 0)
    assert Counter(source_mixing.mix_sources(docs, weights).collect()) == small


def test_targets_share_the_words_by_weight_up_to_the_limit(docs):
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight, total, full = {n: k % 3 + 1 for k, n in enumerate(names)}, sum(sizes.values()), set()
    while True:
        level = (total - sum(3 * sizes[n] for n in full)) / sum(weight[n] for n in names if n not in full)
        above = {n for n in names if n not in full and weight[n] * level > 3 * sizes[n]}
        if not above:
            break
        full |= above
    want = sorted((sizes[n], 3.0 * sizes[n] if n in full else weight[n] * level) for n in names)
    got = sorted(set(map(tuple, source_mixing.mix_sources(docs, source_mixing.cyclic_weights(docs)).select("source_size", "target").collect())))
    assert got == [(s, pytest.approx(t)) for s, t in sorted(set(want))]


def test_hilbert_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 3), (3, 3)):
        cells = sorted(product(range(1 << bits), repeat=dimensions), key=lambda c: curve_sharding.hilbert_index(c, bits))
        assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for x, y in pairwise(cells))


def test_shards_are_even_gapless_and_free_of_python(docs):
    cut = curve_sharding.shard_by_curve(docs.withColumn("size", curve_sharding.text_size(F.col("text"))),
                                        curve_sharding.document_dimensions(), ["size", "doc_id"], shards=7)
    assert "Python" not in cut._jdf.queryExecution().toString() and "Arrow" not in cut._jdf.queryExecution().toString()
    slots: dict[int, list[int]] = {}
    for r in cut.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sources_that_begin_alike_lie_in_different_ranges(spark):
    rows = [(k, f"https://www.example.org/{k % 16:02}") for k in range(320)]
    placed = spark.createDataFrame([*rows, (None, None)], "doc_id long, source string")
    places = placed.withColumn("place", curve_sharding.curve_position(placed, [F.col("source")])).groupBy("source").agg(F.collect_set("place").alias("places")).collect()
    assert all(len(r.places) == 1 for r in places)
    assert len({r.places[0] for r in places}) == 16


def test_language_needs_more_than_a_wrong_declaration(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["zwe", "trü", "gst"]}
    text = lambda lang, n=40: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(n))
    rows = [(k, text(lang), lang, f"{lang}.example.org") for k in range(60) for lang in syllables]
    odd = [(100, text("aa"), "bb", None), (101, None, "bb", "bb.example.org"), (102, "", None, "aa.example.org"), (103, text("bb"), "xx-??", "new.host"),
           (104, "qqq xxx jjj qxj " * 30, None, "aa.example.org")]
    found = language_id.identify_languages(spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, source string"))
    language = {r.doc_id: (r.language, r.accepted) for r in found.collect() if r.doc_id >= 100}
    assert language == {100: ("aa", True), 101: ("bb", True), 102: ("aa", True), 103: ("bb", True), 104: ("und", False)}
    undeclared = language_id.identify_languages(found.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "source"))
    assert undeclared.filter("accepted").count() == 0


def test_rare_languages_are_known_and_rare_wrong_declarations_are_not(spark):
    # Words and declarations are made up for this test.
    rng = random.Random(4)
    syllables = {"en": ["ka", "lo", "mi"], "el": ["λό", "γος", "και"], "ceb": ["ngà", "ug", "sâ"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(60))
    common = [(k, text("en"), "en", f"h{k % 50}.example.org") for k in range(5000)]
    rare = [(10_000 + k, text(lang), lang, None) for k, lang in enumerate(["el", "ceb"] * 3)]
    wrong = [(20_000, text("en"), "la", None)]
    found = language_id.identify_languages(spark.createDataFrame([*common, *rare, *wrong], "doc_id long, text string, lang string, source string"))
    language = {r.doc_id: (r.language, r.accepted) for r in found.filter("doc_id >= 10000").collect()}
    assert language == {**{r[0]: (r[2], True) for r in rare}, 20_000: ("en", True)}


@pytest.mark.parametrize("others", [300, 9000])
def test_languages_without_short_codes_are_known_in_a_corpus_of_any_size(spark, others):
    # Made-up words of two languages.
    rng = random.Random(9)
    text = lambda words: " ".join(rng.choices(words, k=30))
    rows = [(k, text(["the", "and", "house", "street"]), "en", "a.example") for k in range(others)]
    rows += [(100_000 + k, text(["ngo", "dei", "keoi", "hai"]), "yue", "b.example") for k in range(10)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [(r.language, r.accepted) for r in found.filter("doc_id >= 100000").collect()] == [("yue", True)] * 10


def test_country_suffixes_decide_where_nothing_else_does(spark):
    # Words and hosts are made up for this test.
    rows = [(k, text * 20, lang, None) for k in range(20) for lang, text in (("cs", "kalo mika "), ("pl", "zwetu gstu "))]
    bare = [(100, None, None, "new.cz"), (101, None, None, "new.pl")]
    found = language_id.identify_languages(spark.createDataFrame([*rows, *bare], "doc_id long, text string, lang string, source string"))
    assert {r.doc_id: r.language for r in found.filter("doc_id >= 100").collect()} == {100: "cs", 101: "pl"}


def test_quality_model_ranks_held_out_texts(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(["plain", "words", "of", "a", "text,"], k=50)) + "."
    bad = lambda: " ".join(rng.choices(["WIN!!", "BUY$$$", "NOW!!"], k=50))
    rows = [(k, bad() if k % 4 == 0 else good()) for k in range(800)]
    docs = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 800, 3)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels)).withColumn("out", quality_classifier.held_out("doc_id")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == int(r.doc_id % 4 > 0) for r in scored if r.out and r.doc_id < 800)
    assert quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels.limit(0))).agg(F.max("score")).first()[0] == 0.5


def test_neighbours_found_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:900] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0]), (None, rows[3][1])]
    frame = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(nearest_neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    exact = {q: sorted((k for k in range(1500) if k != q), key=lambda k: (-round(vectors[q] @ vectors[k], 9), k))[:20] for q in range(0, 1500, 20)}
    assert found.keys() == exact.keys() and all(len(v) == 20 for v in found.values())
    assert np.mean([len(set(found[q]) & set(exact[q])) / 20 for q in exact]) >= 0.9
    few = nearest_neighbours.nearest_neighbours(frame.filter("vec_id < 6"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4, 5]
    assert nearest_neighbours.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert source_mixing.mix_sources(none, source_mixing.cyclic_weights(none)).count() == 0
    assert language_id.identify_languages(none).count() == 0
    assert curve_sharding.shard_by_curve(none, curve_sharding.document_dimensions(size="doc_id"), ["doc_id"]).count() == 0
