"""Vector clustering, lexical search and toxicity against plain Python versions and held-out texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from estateflow.llm import centroid_clustering, lexical_search, toxicity

# All texts and vectors are made up for these tests.
VECTORS = "vec_id long, embedding array<float>, cluster string"


def _plain_clusters(rows, clusters, rounds, dimensions, scale=1024):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]
    apart = lambda a, b: sum((x - y)**2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (apart(v, centroids[k]), k))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        centroids = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else old for k, old in enumerate(centroids)]
    found = [(i, nearest(v), apart(v, centroids[nearest(v)])) for i, v in kept]
    inertia = Counter()
    for _, k, d in found:
        inertia[k] += d
    return Counter((i, k, d, inertia[k], sum(inertia.values()), tuple(centroids[k])) for i, k, d in found)


@pytest.mark.parametrize("clusters", [1, 5])
def test_clusters_equal_plain_lloyd(spark, clusters):
    rng = random.Random(5)
    rows = [(k, [rng.gauss(k % 4, 0.7) for _ in range(6)]) for k in range(300)]
    # Ties, repeated rows and ids, a row without id, and vectors that can't take part.
    rows += [rows[3], rows[3], (3, rows[8][1]), (None, rows[9][1]), (900, [0.0] * 6), (901, [0.0] * 6), (902, None), (903, []), (904, [1.0] * 5),
             (905, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (906, [float("nan")] * 6), (907, [float("inf")] * 6), (908, [3e38] * 6)]
    table = spark.createDataFrame([(i, v, "own") for i, v in rows], VECTORS)
    found = centroid_clustering.cluster_vectors(table, clusters=clusters, rounds=6, dimensions=6)
    assert Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found.collect()) == _plain_clusters(rows, clusters, 6, 6)


def test_clusters_of_few_and_no_vectors(spark):
    same = spark.createDataFrame([(k, [0.5, -0.5], None) for k in range(3)], VECTORS)
    found = centroid_clustering.cluster_vectors(same, dimensions=2).collect()
    assert [(r.cluster, r.distance, r.centroid) for r in found] == [(0, 0, [512, -512])] * 3
    assert centroid_clustering.cluster_vectors(same.limit(0), dimensions=2).count() == 0


def test_bounds_never_lose_the_nearest_centroid():
    rng = np.random.default_rng(1)
    rows, pivots = rng.integers(-500, 500, (400, 12)), rng.integers(-500, 500, (5, 12))
    simplex = centroid_clustering.Simplex.over(pivots)
    for centroids in (pivots, pivots + rng.integers(-20, 20, pivots.shape), np.vstack([pivots[:1]] * 4)):
        nearest, distance, compared = centroid_clustering.nearest_centroids(rows, simplex.apexes(rows), centroids, simplex.apexes(centroids))
        squared = ((rows[:, None] - centroids)**2).sum(axis=2)
        assert (nearest == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()
        assert compared <= squared.size
    assert centroid_clustering.nearest_centroids(rows, simplex.apexes(rows), pivots, simplex.apexes(pivots))[2] == len(rows)


def _plain_ranks(docs, items, best):
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    texts = [(i, Counter(split(t))) for i, t in docs]
    n, total = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    df = Counter(w for _, t in texts for w in t)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, tf in texts:
            norm = 25 + 75 * tf.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * tf[w] // (1000 * tf[w] + 8 * norm)) for w in split(text) if tf[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:best], 1)]
    return Counter(out)


def test_ranks_equal_plain_scores(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: rng.choice(["Ka", "ka", "é", "mi", "x1", "LO", "zu", "the", "and", "fo o", "日本"]) + rng.choice(["", "", "na", "ra", "'s", "-to"])
    text = lambda n: rng.choice([" ", ", ", "  "]).join(word() for _ in range(n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(120)]
    docs += [(200, None), (201, ""), (202, " .,"), (203, docs[5][1]), (4, docs[4][1]), (None, docs[6][1]), (204, text(20000))]
    items = [(k, text(12)) for k in range(9)] + [(20, None), (21, "..."), (22, "absent"), (0, "ka mi mi")]
    items += [items[1], (None, "ka zu")]
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    monkeypatch.setattr(lexical_search, "CHUNK_SCORES", 40)
    found = lexical_search.rank_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3),
                                          spark.createDataFrame(items, "item_id long, text string"), best=4)
    assert Counter((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()) == _plain_ranks(docs, items, 4)


def test_ranks_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "ka")], "doc_id long, text string"), spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


# Invented insults stand for real ones.
INSULTS = ["grublok", "snivvard", "drotnik"]


def _sentences(rng, n):
    return [" ".join("".join(rng.choices(["ka", "lo", "mi", "ta", "ru", "gro", "sni"], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 9))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def toxic_model(spark):
    rng = random.Random(7)
    docs, labels = [], []
    for k in range(500):
        lines, toxic = _sentences(rng, rng.randint(2, 12)), k % 4 == 0
        for _ in range(3 * toxic):
            at = rng.randrange(len(lines))
            lines[at] = f"{rng.choice(INSULTS)} {lines[at]}"
        docs.append((k, " ".join(lines), 5.0))
        labels.append((k, None if k % 50 == 1 else int(toxic)))
    # Repeated rows, an id without text and a label without document.
    docs, labels = [*docs, docs[0], (900, None, None), (None, "ka", None)], [*labels, labels[0], (900, 0), (901, 1), (None, 1)]
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.fit_toxicity_model(docs, labels), docs, labels


def test_toxicity_of_held_out_documents(toxic_model):
    model, docs, labels = toxic_model
    found = toxicity.score_toxicity(docs, model)
    assert found.columns == ["doc_id", "text", "score", "predicted"] and found.filter("score between 0 and 1").count() == docs.count()
    held = found.join(labels.dropna().distinct(), "doc_id").filter(toxicity.held_out("doc_id")).select("toxic", "predicted").collect()
    assert len(held) > 60 and np.mean([r.toxic == r.predicted for r in held]) > 0.97


def test_toxicity_sees_through_gaps_and_inserted_characters(toxic_model):
    model, clean = toxic_model[0], "kalo mita ru lomi."
    hidden = ["g.r.u.b.l.o.k", "snivxvard", "drot-nik", "GRUBL0OK", "drötnik"]
    scores = model.score([clean, "", "karu grolo", *(f"you {w} {clean} such a {w}." for w in hidden)])
    assert scores[:3].max() < 0.5 < scores[3:].min()
    # Where a long text hides an insult makes no difference.
    long = " ".join(_sentences(random.Random(1), 3000))
    assert model.score([long])[0] < 0.5 < model.score([f"{long} you grublok. mi drotnik ka."])[0]


def test_toxicity_without_examples(spark, toxic_model):
    _, docs, labels = toxic_model
    for known in (labels.limit(0), labels.filter("toxic = 0"), labels.filter("toxic = 1")):
        model = toxicity.fit_toxicity_model(docs, known)
        assert toxicity.score_toxicity(docs, model).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.score_toxicity(docs.limit(0), toxic_model[0]).count() == 0
