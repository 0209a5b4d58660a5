"""Lexical search, clustering and language identification against plain Python."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlake.llm import clustering, language_id, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOC_SCHEMA = "doc_id bigint, text string, lang string, score double, rank string, m int, vector string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))


def ranked(docs, items, k):
    """docs: (id, text); items: id -> set of terms."""
    bags = [(i, collections.Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    df = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item, asked in items.items():
        scores = []
        for i, b in bags:
            m = 50 + 50 * sum(b.values()) * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * b[t] // (1000 * b[t] + 20 * m)) for t in asked if b[t])
            if s > 0:
                scores.append((-s, math.inf if i is None else i))
        out += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def made_up_documents():
    rng = np.random.default_rng(4)
    words = ["pump", "Valve", "über", "ÜBER", "7", "motor", "the", "the", "the", "axis", "drive"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 12)))) for i in range(300)]
    docs += [(i, "the pump, the VALVE!") for i in range(400, 480)]  # a class with more members than are asked for
    return docs + [(500, None), (501, ""), (502, "--- \x00 _"), (None, "drive-motor"), (None, "drive-motor"), (503, "axis " * 30_000), (7, "pump")]


@pytest.mark.parametrize("k", [3, 50])
def test_ranked_documents(spark, k):
    docs = made_up_documents()
    items = [(1, "The pump and the valve"), (2, "über 7 drive?"), (2, "axis"), (3, None), (4, "unknown words"), (None, "motor"), (1, "The pump and the valve")]
    asked = {1: {"the", "pump", "and", "valve"}, 2: {"über", "7", "drive", "axis"}, None: {"motor"}}
    frame = spark.createDataFrame([(*d, None, None, "x", 3, None) for d in docs], DOC_SCHEMA).repartition(5)
    got = lexical_search.ranked_documents(frame, spark.createDataFrame(items, "item_id bigint, text string"), k)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect()), key=repr) == ranked(docs, asked, k)


def test_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 3)
    monkeypatch.setattr(lexical_search, "CELLS", 64)
    docs, texts = made_up_documents(), {1: "the pump", 2: "valve motor", 3: "axis 7 über", 4: "drive"}
    got = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(list(texts.items()), "item_id bigint, text string"), 5)
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(docs, {i: set(terms(t)) for i, t in texts.items()}, 5)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame(made_up_documents(), "doc_id bigint, text string"), spark.createDataFrame([(1, "pump")], "item_id bigint, text string")
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0


def clusters(rows, k, rounds, seed):
    """Every vector against every centroid."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    key = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=key)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = collections.defaultdict(list)
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own[j]) for x in zip(*own[j])] if own[j] else c for j, c in enumerate(centroids)]
    placed = [(i, *nearest(v)) for i, v in kept]
    inertia = collections.Counter()
    for _, d, j in placed:
        inertia[j] += d
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, j, d, inertia[j], sum(inertia.values()), sha[j]) for i, d, j in placed), key=repr)


def test_clusters(spark):
    rng = np.random.default_rng(2)
    # coarse steps make many ties; repeated rows and null ids count like others
    rows = [(i, (rng.integers(-3, 4, 4) / 4).tolist(), i % 3) for i in range(400)] + [(5, [0.25] * 4, None)] * 3 + [(None, [0.5] * 4, 1)]
    odd = [(900, [1.0] * 3, 0), (901, None, 0), (902, [1.0, None, 1.0, 1.0], 0), (903, [float("nan")] * 4, 0), (904, [float("inf")] * 4, 0), (905, [], 0), (906, [1e30] * 4, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, cluster int").repartition(4)
    for k in (12, 1):
        got = clustering.clustered(frame, k=k, rounds=3, seed=2, dims=4)
        assert sorted(map(tuple, got.collect()), key=repr) == clusters([r[:2] for r in rows], k, 3, 2)
    few = clustering.clustered(frame.filter("vec_id in (1, 2)"), k=12, rounds=2, seed=2, dims=4).collect()
    assert [r.distance for r in few] == [0, 0]
    assert clustering.clustered(frame.limit(0), k=3, rounds=2, seed=2, dims=4).count() == 0


def test_neighbour_walk_computes_fewer_distances():
    rng = np.random.default_rng(0)
    centres = rng.integers(-5000, 5000, (40, 8))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-50, 50, (2000, 8))
    cluster, distance = clustering.Neighbours(centres).nearest(vectors)
    apart = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


#: Endings that tell four made-up languages apart.
ENDINGS = {"aa": ["tion", "ing"], "bb": ["ung", "keit"], "cc": ["eaux", "ère"], "dd": ["ción", "ñez"]}


def prose(seed, lang, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 3)) + rng.choice(ENDINGS[lang]) for _ in range(n))


def test_languages(spark):
    langs = list(ENDINGS)
    rows = [(i, prose(i, langs[i % 4], 3 + i % 40), langs[i % 4], "x") for i in range(600)]
    odd = [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "123 -- 7", None, "x"), (None, prose(9, "dd", 30), None, "x"), (1003, prose(10, "cc", 50_000).upper(), None, "x"), (1003, prose(10, "cc", 50), None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score string").repartition(3)
    out = language_id.languages(docs, docs.filter(~language_id.held_out() | F.col("doc_id").isNull())).collect()
    got = collections.defaultdict(list)
    for r in out:
        got[r.doc_id].append(r)
    assert len(out) == len(rows) + len(odd)
    unseen = [r[0] for r in docs.filter(language_id.held_out() & (F.col("doc_id") < 600)).select("doc_id").collect()]
    right = np.mean([got[i][0].lang_pred == langs[i % 4] for i in unseen])
    assert len(unseen) > 100 and right > 0.97
    assert abs(np.mean([got[i][0].score for i in unseen]) - right) < 0.05  # calibrated
    assert all((got[i][0].lang_pred, got[i][0].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert got[None][0].lang_pred == "dd" and [r.lang_pred for r in got[1003]] == ["cc", "cc"]


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id bigint, text string, lang string")
    assert [r.lang_pred for r in language_id.languages(docs, docs).collect()] == ["und", "und"]
    assert language_id.languages(docs.limit(0), docs.limit(0)).count() == 0
    one = docs.select("doc_id", "text", F.lit("en").alias("lang"))
    assert {r.lang_pred for r in language_id.languages(one, one).collect()} == {"en", "und"}


def test_elastic_net_leaves_most_weights_at_zero():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 400)
    rows = [(np.array([y, *rng.integers(10, 2000, 5)]), np.full(6, 0.4)) for y in labels]
    weights = language_id.fit_weights(rows, labels, 2, l1=0.5)
    assert weights[0, 0] > 0 > weights[1, 0] and np.mean(weights[10:2000] == 0) > 0.9
