"""Toxic documents and their offending sentences, learnt from document labels.

Labels say only that some sentence of a document is toxic.  A linear model
scores each sentence, noisy-or combines these scores into the document's, and
the weights are trained on the document labels through that combination.
Features are whole words, their beginnings and inner letter groups, so that
unseen inflections of a toxic word count too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.words import Words, slices, split_words
from plantlake.sources import table_path

BITS = 18
PREFIXES = (4, 5, 6)
# log-odds up to which a sentence is taken as clean (5%), so that doubts about many sentences never add up
DOUBT = -3.0


def features(w: Words) -> np.ndarray:
    """Feature numbers of each distinct word: itself and its first letters, without case and outer punctuation."""
    plain = pd.Series(pc.utf8_trim(pc.utf8_lower(w.vocab), characters=".,;:!?\"'()[]").to_numpy(zero_copy_only=False), dtype=object)
    forms = ["w" + plain] + [f"{n}" + plain.str.slice(0, n) for n in PREFIXES]
    hashed = [pd.util.hash_array(f.to_numpy(dtype=object), categorize=False) for f in forms]
    return np.stack([(h >> np.uint64(64 - BITS)).astype("i4") for h in hashed], axis=1) if len(plain) else np.empty((0, len(forms)), "i4")


def sentences(w: Words) -> np.ndarray:
    """Start of each sentence as a word position: after a word that ends in ``.``, ``!`` or ``?``, and at each text."""
    ends = pc.match_substring_regex(w.vocab, r"[.!?]$").to_numpy(zero_copy_only=False)[w.codes] if len(w.codes) else np.empty(0, bool)
    starts = np.concatenate([w.starts[:-1], np.flatnonzero(ends) + 1])
    return np.unique(starts[starts < len(w.codes)])


def sentence_scores(w: Words, starts: np.ndarray, feats: np.ndarray, weights: np.ndarray, bias: float, telling: np.ndarray) -> np.ndarray:
    """Log-odds of each sentence; minus infinity without a ``telling`` feature, so plain sentences never add up."""
    if not len(starts):
        return np.empty(0)
    z = np.add.reduceat(weights[feats].sum(axis=1)[w.codes], starts) + bias
    return np.where(np.logical_or.reduceat(telling[feats].any(axis=1)[w.codes], starts), z, -np.inf)


def distinct_evidence(w: Words, starts: np.ndarray, feats: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """One sentence per text and set of telling words: saying the same again is no new evidence."""
    if not len(starts):
        return starts
    mark = np.where(telling[feats].any(axis=1), pd.util.hash_array(feats[:, 0].astype("u8")), np.uint64(0))
    doc = np.searchsorted(w.starts, starts, side="right") - 1
    found = pd.DataFrame({"doc": doc, "evidence": np.add.reduceat(mark[w.codes], starts)})
    return np.flatnonzero(~found.duplicated().to_numpy())


def text_evidence(w: Words, starts: np.ndarray, feats: np.ndarray, telling: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Noisy-or of each text's sentences, as minus the logarithm of the chance that none is toxic."""
    doc = np.searchsorted(w.starts, starts, side="right") - 1
    new = distinct_evidence(w, starts, feats, telling)
    return np.bincount(doc[new], weights=_softplus(np.where(z > DOUBT, z, -np.inf))[new], minlength=len(w.starts) - 1)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def telling_features(w: Words, feats: np.ndarray, toxic: np.ndarray, least: float = 4.5) -> np.ndarray:
    """Which features occur in toxic documents more often than chance allows (``least`` standard errors)."""
    pairs = np.unique(w.text_of_word() * max(1, len(w.vocab)) + w.codes)
    text, word = pairs // max(1, len(w.vocab)), pairs % max(1, len(w.vocab))
    seen = np.unique(np.concatenate([text * (1 << BITS) + feats[word, c] for c in range(feats.shape[1])]))
    is_toxic = toxic[seen >> BITS]
    a, b = (np.bincount(seen[side] & ((1 << BITS) - 1), minlength=1 << BITS) for side in (is_toxic, ~is_toxic))
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    p = (a + b) / len(toxic)
    error = np.sqrt(np.maximum(p * (1 - p), 1 / len(toxic)) * (1 / n_toxic + 1 / n_clean))
    return a / n_toxic - b / n_clean > least * error


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -z))


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 60, rate: float = 0.2, bias: float = -9.0) -> tuple[np.ndarray, float]:
    """Weights that maximise the likelihood of the labels under noisy-or (Adam, fixed start).

    The bias is given: so low that a sentence needs clear evidence.
    """
    w = split_words(pa.array(texts, pa.string()))
    starts, feats = sentences(w), features(w)
    doc = np.searchsorted(w.starts, starts, side="right") - 1
    sentence = np.repeat(np.arange(len(starts)), np.diff([*starts, len(w.codes)]))
    useful = telling_features(w, feats, toxic)
    weights, m, v = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(1 << BITS)
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for t in range(1, rounds + 1):
        z = sentence_scores(w, starts, feats, weights, bias, useful)
        total = np.bincount(doc, weights=_softplus(z), minlength=len(texts))
        slope = balance * np.where(toxic, -np.exp(-total) / np.maximum(-np.expm1(-total), 1e-9), 1.0)
        g = slope[doc] * sigmoid(z)
        per_word = np.bincount(w.codes, weights=g[sentence], minlength=len(w.vocab))
        grad = sum(np.bincount(feats[:, c], weights=per_word, minlength=1 << BITS) for c in range(feats.shape[1])) * useful + 1e-5 * weights
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        weights = weights - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
    return weights.astype("f4"), bias


def training_sample(docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents of each label, chosen by a hash of the id."""
    known = labels.filter(allowed & F.col("doc_id").isNotNull())
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    picked = chosen[0].union(chosen[1]).select(F.col("doc_id").alias("_id"), "toxic")
    # two times per_class rows at most
    rows = docs.filter("text is not null").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic").toPandas().sort_values("doc_id", kind="stable")
    return rows["text"].tolist(), rows["toxic"].to_numpy() == 1


def toxicity_scores(docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int = 1500) -> DataFrame:
    """(doc_id, score, sentence, sentence_score): noisy-or score of each text and its most toxic sentence.

    The model is fitted on a sample of ``per_class`` labelled documents per
    label, for which the condition ``allowed`` on ``labels`` holds; the scores
    cover every document.  Sentences that are probably clean, and those that only
    repeat the telling words of another, add nothing to a text's score.  Without
    labels of both kinds every score is 0.  Empty and null texts score 0 and have
    no sentence.
    """
    texts, toxic = training_sample(docs, labels, allowed, per_class)
    model = fit(texts, toxic) if toxic.any() and not toxic.all() else (np.zeros(1 << BITS, "f4"), -9.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for part in slices(batch):
                w = split_words(part.column("text"))
                starts = sentences(w)
                feats, doc = features(w), np.searchsorted(w.starts, starts, side="right") - 1
                z = sentence_scores(w, starts, feats, weights, bias, weights != 0)
                total = text_evidence(w, starts, feats, weights != 0, z)
                order = np.lexsort((z, doc))
                worst = order[np.flatnonzero(np.diff([*doc[order], -1]))] if len(order) else order
                text, p = [None] * part.num_rows, np.full(part.num_rows, np.nan)
                for s in worst:
                    p[doc[s]] = sigmoid(z[s])
                    if z[s] > 0:
                        end = starts[s + 1] if s + 1 < len(starts) else len(w.codes)
                        text[doc[s]] = " ".join(w.vocab.take(pa.array(w.codes[starts[s] : end])).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(-np.expm1(-total)), pa.array(text, pa.string()), pa.array(p, from_pandas=True)], names=["doc_id", "score", "sentence", "sentence_score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, sentence string, sentence_score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by hash, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    out = toxicity_scores(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")), ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence", "sentence_score")
