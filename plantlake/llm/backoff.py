"""Stupid-backoff scores of documents under a trigram model of the whole corpus.

Each slice of the documents sends its distinct words, word pairs and triples with
their counts to parts of the hash space.  There the corpus counts are summed, and
each slice gets back those of its own n-grams, to be joined to the words of its
documents.  Slices send n-grams in the order of their hashes, as gaps, and get
bare counts back in the same order.  A document is scored by the counts of all
other documents, so repeating itself does not make it likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.words import from_planes, hash_part, mixed, planes, slices, split_words, window_hashes
from plantlake.sources import table_path

BACKOFF = 0.4
SLICE = 6 << 20
TOKENS_PER_PART = 1_000_000
TOTAL = np.uint64(0x5A5A_0000_1234_5678)
NO_ID = -(1 << 63)

#: Bits of a hash that tell the n-grams of one part apart.
LOW = np.uint64((1 << 48) - 1)

COUNTS = pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("gaps", pa.binary()), ("counts", pa.binary())])
TOTALS = pa.schema([("slice", pa.int64()), ("part", pa.int32()), ("totals", pa.binary())])
TEXTS = pa.schema([("slice", pa.int64()), ("words", pa.binary()), ("codes", pa.binary()), ("sizes", pa.binary()), ("ids", pa.binary())])
SECOND_READ = "the documents were read differently the second time; store them as a table first"
SCORES = "doc_id bigint, n_words bigint, n_backed_off bigint, log_score double"


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _runs(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``width`` words of the same text begin, and the hashes of these runs."""
    at = np.flatnonzero(text[: 1 - width] == text[width - 1 :])
    return at, window_hashes(words, width)[at]


def _slices(batches: Iterator[pa.RecordBatch]):
    """Numbered slices; the number also holds the slice's rows and bytes, so other slices never pass for the same."""
    k = 0
    for batch in batches:
        for piece in slices(batch, limit=SLICE):
            size = pa.compute.sum(pa.compute.binary_length(piece.column("text"))).as_py() or 0
            stamp = mixed(np.array([(TaskContext.get().partitionId() << 32) + k, piece.num_rows, size], "u8"))
            yield int((stamp * np.array([1, 3, 5], "u8")).sum(dtype="u8").astype("i8")), piece
            k += 1


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(planes(values), 1)


def _unpacked(blobs: list[bytes], dtype: str) -> np.ndarray:
    return from_planes([zstandard.decompress(b) for b in blobs], dtype)


def _grams(hashes: np.ndarray, codes: np.ndarray, text: np.ndarray, parts: int):
    """Distinct n-grams of a slice, their counts, their parts and the order they are sent in; also where pairs and triples occur.

    N-grams are numbered: the words first, then pairs and triples, last the
    total.  ``places`` has, for pairs and triples, the positions where they
    begin and their numbers.
    """
    grams, counts, places = [hashes], [np.bincount(codes, minlength=len(hashes))], []
    for width in (2, 3):
        at, runs = _runs(hashes[codes], text, width)
        distinct, which, n = np.unique(runs, return_inverse=True, return_counts=True)
        places.append((at, which + sum(map(len, grams))))
        grams.append(distinct)
        counts.append(n)
    grams, counts = np.concatenate([*grams, [TOTAL]]).astype("u8"), np.concatenate([*counts, [len(codes)]])
    part = hash_part(grams, parts)
    return grams, counts, part, np.lexsort((grams & LOW, part)), places


def _counted(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, piece in _slices(batches):
            w = split_words(piece.column("text"), lower=True)
            grams, counts, part, order, _ = _grams(w.hashes(), w.codes, w.text_of_word(), parts)
            low, counts = (grams & LOW)[order], counts[order].astype("u4")
            ends = np.cumsum(np.bincount(part, minlength=parts))
            yield _batch([(p, at, _packed(np.diff(low[a:b], prepend=np.uint64(0))), _packed(counts[a:b])) for p, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if b > a], COUNTS)

    return run


def _summed(table: pa.Table) -> pa.Table:
    """The corpus counts of each slice's n-grams in one part, in the order the slice sent them."""
    low = [np.cumsum(_unpacked([b], "u8")) for b in table.column("gaps").to_pylist()]
    ends = np.cumsum([len(x) for x in low])
    grams, counts = np.concatenate(low), _unpacked(table.column("counts").to_pylist(), "u4")
    order = np.argsort(grams)
    ordered = grams[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total = np.empty(len(grams), "u8")
    total[order] = np.repeat(np.add.reduceat(counts[order].astype("u8"), first), np.diff([*first, len(ordered)]))
    part = table.column("part")[0].as_py()
    return pa.Table.from_batches([_batch([(at, part, _packed(x)) for at, x in zip(table.column("slice").to_pylist(), np.split(total, ends[:-1]), strict=True)], TOTALS)])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for at, piece in _slices(batches):
        w = split_words(piece.column("text"), lower=True)
        ids = piece.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("i8")
        yield _batch([(at, _packed(w.hashes()), _packed(w.codes.astype("u4")), _packed(np.diff(w.starts).astype("u4")), _packed(ids))], TEXTS)


def _own(text: np.ndarray, gram: np.ndarray, n: int) -> np.ndarray:
    """For each position, how often its own text holds the same n-gram; ``gram`` numbers n-grams below ``n``."""
    _, which, counts = np.unique(text.astype("i8") * n + gram, return_inverse=True, return_counts=True)
    return counts[which]


def _scorer(parts: int):
    return lambda known, texts: _scored(known, texts, parts)


def _scored(known: pa.Table, texts: pa.Table, parts: int) -> pa.Table:
    if texts.num_rows != 1:
        raise ValueError(SECOND_READ)
    head = texts.to_pylist()[0]
    hashes, codes, sizes, ids = (_unpacked([head[c]], t) for c, t in (("words", "u8"), ("codes", "u4"), ("sizes", "u4"), ("ids", "i8")))
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, _, _, order, places = _grams(hashes, codes, text, parts)
    totals = _unpacked(known.sort_by("part").column("totals").to_pylist(), "u8").astype("i8")
    if len(totals) != len(order):
        raise ValueError(SECOND_READ)
    corpus = np.empty(len(order), "i8")
    corpus[order] = totals
    n_total = corpus[-1] - sizes[text].astype("i8")
    single = corpus[codes] - _own(text, codes, max(1, len(hashes)))
    log = np.log(np.maximum(single, 1)) - np.log(np.maximum(n_total, 1))
    backed = np.zeros(len(codes), bool)  # a first word has nothing to back off from
    context = single
    for width, (at, which) in zip((2, 3), places, strict=True):
        seen = corpus[which] - _own(text[at], which, len(corpus))
        last = at + width - 1
        log[last] = np.where(seen > 0, np.log(np.maximum(seen, 1)) - np.log(np.maximum(context[at], 1)), math.log(BACKOFF) + log[last])
        backed[last] = seen <= 0
        context = np.zeros(len(codes), "i8")
        context[at] = seen
    add = lambda x: np.bincount(text, weights=x, minlength=len(sizes)).astype("f8")
    return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), "n_words": sizes.astype("i8"), "n_backed_off": add(backed).astype("i8"), "log_score": add(log)})


def language_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_backed_off, log_score, mean_log_score) for every row of ``docs``.

    ``log_score`` sums over the words the natural logarithm of
    c(u v w) / c(u v), or where no other document has the triple, of
    0.4 c(v w) / c(v), or without the pair too, of 0.16 c(w) / N.  Second words
    start with the pair and first words count c(w) / N.  ``n_backed_off``
    counts the words whose longest run no other document has.  Words compare without case of A-Z; a word that no other
    document has counts as one occurrence.  Texts without words score 0 and
    have a null mean.  Two scans must see the same rows in the same files, so
    ``docs`` should be a stored table.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // 5 // TOKENS_PER_PART)
    totals = rows.mapInArrow(_counted(parts), _ddl(COUNTS)).groupBy("part").applyInArrow(_summed, _ddl(TOTALS))
    texts = rows.mapInArrow(_texts, _ddl(TEXTS))
    scored = totals.groupBy("slice").cogroup(texts.groupBy("slice")).applyInArrow(_scorer(parts), SCORES)
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document under the corpus itself."""
    return language_scores(spark.read.parquet(table_path(root, "documents")))
