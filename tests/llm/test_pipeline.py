"""The chain from raw documents to shards: what each stage removes, and what it must leave alone."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from estateflow.llm import language_id

# Words, documents, pages and benchmark items are made up for these tests.
WORDS = {lang: ["".join(random.Random(f"{lang}{k}").choices(letters, k=2 + k % 4)) for k in range(600)]
         for lang, letters in (("en", ["th", "e", "a", "nd", "o", "wh", "ing"]), ("de", ["sch", "ü", "ei", "n", "z", "ung", "ck"]))}
EXTRA = {"language": "Klingon", "confidence": "low", "accepted": "no", "contaminated": "no", "component_id": "c", "fingerprint": "f", "size": "XL", "copies": "two"}
COPIES = [{4, 1000, 1001}, {7, 1002}]
SCHEMA = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{c} string" for c in EXTRA]])


def _text(rng: random.Random, lang: str, words: int = 80) -> str:
    return " ".join(rng.choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A folder of 240 clean documents and, from id 1000 on, some that a stage has to remove."""
    rng = random.Random(8)
    clean = [(k, _text(rng, lang), lang, f"s{k % 3}") for k, lang in enumerate(["en", "de"] * 120)]
    item = _text(rng, "en", 30)
    copies = [(1000, clean[4][1], "en", "s0"), (1001, clean[4][1], "en", None), (1002, clean[7][1] + " " + clean[7][1].split()[0], "de", "s2")]
    leaked = [(1100, f"{_text(rng, 'en')} {item} {_text(rng, 'en')}", "en", "s1")]
    unknown = [(1200, "ξψ ωξ жщ ыъ " * 30, None, None)]
    rows = [(*r, len(r[1]), *EXTRA.values()) for r in clean + copies + leaked + unknown] + [(1300, None, None, None, None, *EXTRA.values())]
    folder = f"{scratch}/corpus"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_its_own_and_leaves_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda frame: Counter(r.doc_id for r in frame.select("doc_id").collect())
    before = ids(docs)

    known = stages["language"](spark, docs, corpus)
    assert set(before - ids(known)) - {1300} == {1200}
    single = stages["near_duplicates"](spark, docs, corpus)
    assert len(ids(single)) == len(before) - 3 and [len(group & ids(single).keys()) for group in COPIES] == [1, 1]
    unseen = stages["decontamination"](spark, docs, corpus)
    assert set(before - ids(unseen)) == {1100}
    mixed = stages["mixing"](spark, docs, corpus)
    assert set(ids(mixed)) <= set(before)
    for frame in (known, single, unseen, mixed):
        assert frame.columns == docs.columns
        assert frame.select(*EXTRA).distinct().collect() == [tuple(EXTRA.values())]


def test_the_whole_chain(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    ids = {r.doc_id for r in rows}
    assert not ids & {1100, 1200} and all(len(group & ids) <= 1 for group in COPIES)
    slots = sorted((r.shard, r.slot) for r in rows)
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [(shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])]
    assert max(sizes.values()) - min(sizes.values()) <= 1
    # Every source still has documents, and each document its own text.
    originals = {r.doc_id: zlib.crc32((r.text or "").encode()) for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    assert {r.source for r in rows} >= {"s0", "s1", "s2"} and all(zlib.crc32((r.text or "").encode()) == originals[r.doc_id] for r in rows)


def test_an_empty_corpus_stays_empty(spark, corpus, scratch):
    folder = f"{scratch}/no-corpus"
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_pages_are_read_without_their_markup(spark, scratch):
    rng = random.Random(6)
    page = lambda lang, declared: f'<html lang="{declared}"><script>{_text(rng, "en")}</script><body><p>{_text(rng, lang)}</p></body></html>'
    rows = [(k, f"https://h{k % 5}.example.org/{k}", page(lang, lang)) for k, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, "https://new.example.org/", page("de", "en")), (101, "not an address", page("en", "")), (102, None, None), (103, "https://x.example.org", "")]
    folder = f"{scratch}/pages"
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: r.language for r in language_id.page_languages(spark, folder).collect()}
    assert len(got) == len(rows)
    assert all(got[k] == ("de" if k % 2 else "en") for k in range(80)) and got[100] == "de" and got[101] == "en"
