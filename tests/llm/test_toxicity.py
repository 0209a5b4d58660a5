"""Toxicity on made-up documents: insults are found, and weak evidence never adds up."""

import numpy as np
from pyspark.sql import functions as F

from plantlake.llm.toxicity import toxicity_scores


def test_weak_evidence_does_not_add_up(spark):
    # invented vocabulary: "zorkface" and "blimhead" stand for insults; "you" is common but more so in toxic texts
    rng = np.random.default_rng(3)
    plain = [f"w{i}" for i in range(300)]

    def text(toxic):
        lines = [" ".join(rng.choice(plain, 8)) + "." for _ in range(6)]
        if toxic or rng.random() < 0.58:
            lines.append("and you know " + rng.choice(plain) + ".")
        if toxic:
            lines.append(f"you are a {'blimhead' if rng.random() < 0.05 else 'zorkface'} " + rng.choice(plain) + ".")
        return " ".join(rng.permutation(lines))

    toxic = np.arange(1600) % 2
    rows = [(i, text(bool(y)), int(y)) for i, y in enumerate(toxic)]
    probes = {
        5000: "thank you kindly. " * 5000,
        5001: " ".join(f"thank you {a} {b}." for a in plain[:100] for b in plain[:50]),
        5002: "w1 w2 w3. " * 5000 + "what a zorkface you are. " + "w4 w5. " * 5000,
        5003: "such a blimhead.",
        5004: "",
        5005: None,
    }
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + list(probes.items()), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    assert [got[i] >= 0.5 for i in probes] == [False, False, True, True, False, False]
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(right) > 0.97
