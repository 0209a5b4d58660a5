"""Language of texts, learnt from labelled documents.

A text becomes the TF-IDF weights of its runs of one to three letters.  A
sparse multinomial logistic regression on them is trained with
follow-the-regularised-leader under an elastic-net penalty, and a temperature
fitted on documents kept aside turns its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.llm.words import slices
from plantlake.sources import table_path

#: Letter groups are hashed to this many features.
FEATURES = 1 << 15
#: Texts whose dense feature rows a task holds at once.
ROWS = 64
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of each code point of the basic plane; a space for what is no letter."""
    chars = [chr(i) for i in range(1 << 16)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], "u4")


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """How often each feature occurs in each text, in blocks of at most ``ROWS`` texts."""
    for at in range(0, len(texts), ROWS):
        part = pc.fill_null(texts.slice(at, ROWS), "")
        points = np.frombuffer(" ".join(["", *part.to_pylist(), ""]).encode("utf-32-le"), "<u4")
        chars = np.where(points < 1 << 16, _letters()[np.minimum(points, 0xFFFF)], points)
        text = np.repeat(np.arange(len(part)), pc.utf8_length(part).to_numpy() + 1)
        a, b, c = chars[:-2], chars[1:-1], chars[2:]
        total = np.zeros(len(part) * FEATURES, "i8")
        # runs that end in a text's letter: the letter, with the one before, with the next too
        for run, whole in ((b, b != 32), (b + a * np.uint32(0x9E3779B1) + np.uint32(1), (a != 32) | (b != 32)), (b + a * np.uint32(0x9E3779B1) + c * np.uint32(0x85EBCA77) + np.uint32(2), b != 32)):
            feature = (run * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
            total += np.bincount(text[: len(b)][whole] * FEATURES + feature[whole], minlength=len(total))
        yield total.reshape(len(part), FEATURES)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight of each feature by the share of all ``docs`` that hold it."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES + 1, "i8"), 0
        for batch in batches:
            for part in slices(batch):
                for counts in term_counts(part.column("text")):
                    total[:-1] += np.count_nonzero(counts, axis=0)
                    total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], names=["feature", "n"])

    # one row per feature, and one for the number of documents
    rows = docs.select("text").mapInArrow(held, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(FEATURES + 1)
    n[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return (np.log((1 + n[-1]) / (1 + n[:-1])) + 1).astype("f4")


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one, repeats damped by their logarithm."""
    x = np.log1p(counts, dtype="f4") * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def training_rows(docs: DataFrame, per_language: int, most: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Languages and sparse feature counts of a sample, in an order set by a hash of the id.

    At most ``per_language`` documents of each language and ``most`` in all;
    texts stay in their tasks, only bounded feature counts are collected.
    """
    order = F.xxhash64("doc_id")
    turn = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(order, "doc_id"))
    # first within 64 parts of each language, so that no task sees all candidates of a common one
    ids = docs.filter("doc_id is not null").select("doc_id", "lang", F.pmod(order, F.lit(64)).alias("_part"))
    ids = ids.withColumn("_turn", turn("lang", "_part")).filter(F.col("_turn") <= per_language)
    ids = ids.withColumn("_turn", turn("lang")).filter(F.col("_turn") <= per_language)
    chosen = ids.orderBy("_turn", "lang").limit(most).select(F.col("doc_id").alias("_id"), "_turn")

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [r for counts in term_counts(part.column("text")) for r in counts]
                found = [np.flatnonzero(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_turn"), part.column("lang"), pa.array(found, pa.list_(pa.int64())), pa.array([r[f] for r, f in zip(rows, found, strict=True)], pa.list_(pa.int64()))],
                    names=["turn", "lang", "features", "counts"],
                )

    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_turn", "lang", "text")
    rows = sample.mapInArrow(sparse, "turn int, lang string, features array<bigint>, counts array<bigint>").toPandas()
    rows = rows.sort_values(["turn", "lang"], kind="stable")
    rows = rows[rows["features"].str.len() > 0]
    return rows["lang"].to_numpy(dtype=object), list(zip(rows["features"], rows["counts"], strict=True))


@dataclass
class Model:
    """Weights by feature and language, and the temperature that calibrates them."""

    languages: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return weighted(counts, self.idf) @ self.weights + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.logits(counts) / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, epochs: int = 5, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights of features and, last, the bias, by follow-the-regularised-leader.

    ``rows`` hold feature numbers and values.  ``l1`` keeps weights at zero
    until the evidence for them exceeds it; ``l2`` shrinks the others.
    """
    pull, squares = np.zeros((FEATURES + 1, n_labels)), np.zeros((FEATURES + 1, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for (features, values), label in zip(rows, labels, strict=True):
            at, x = np.append(features, FEATURES), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate
            pull[at] += slope - step * w
            squares[at] += slope**2
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Temperature at which the labels are likeliest, of 81 between 0.01 and 100."""
    if not len(labels):
        return 1.0
    steps = np.geomspace(0.01, 100, 81)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def fit(docs: DataFrame, per_language: int = 500, most: int = 20_000) -> Model | None:
    """Model of the languages of ``docs`` (doc_id, text, lang); None without labelled documents.

    Feature frequencies cover all of ``docs``.  The regression is fitted on a
    sample of ``per_language`` documents per language and ``most`` in all; a
    fifth of it is kept aside for the temperature.
    """
    known = docs.filter("text is not null and lang is not null")
    names, rows = training_rows(known, per_language, most)
    if not len(names):
        return None
    idf = inverse_frequencies(known)
    languages, labels = np.unique(names.astype(str), return_inverse=True)
    scaled = []
    for features, counts in rows:
        x = np.log1p(counts) * idf[features]
        scaled.append((features, x / max(np.linalg.norm(x), 1e-9)))
    aside = np.arange(len(rows)) % (5 * len(languages)) < len(languages) if len(rows) >= 10 * len(languages) else np.zeros(len(rows), bool)
    fitted = fit_weights([x for x, a in zip(scaled, aside, strict=True) if not a], labels[~aside], len(languages))
    model = Model(languages, idf, fitted[:-1].astype("f4"), fitted[-1].astype("f4"))
    logits = np.array([x @ model.weights[f] + model.bias for (f, x), a in zip(scaled, aside, strict=True) if a]).reshape(-1, len(languages))
    model.temperature = fit_temperature(logits, labels[aside])
    return model


def languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score): language of every text of ``docs`` and its probability, learnt from ``labelled``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when ``labelled`` holds no document with text and language.  Repeated
    rows are judged one by one, and a null id is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(labelled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                names, scores = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model:
                    p = np.concatenate([model.probabilities(counts) for counts in term_counts(texts)])
                    seen = lettered.to_numpy(zero_copy_only=False)
                    names[seen], scores[seen] = model.languages[p.argmax(axis=1)][seen], p.max(axis=1)[seen]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores.astype("f8"))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def held_out(fold: int = 2, folds: int = 4) -> Column:
    """Whether a document is kept out of the training, by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them, by a hash of the id, is held out of the training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return languages(docs, docs.filter(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
