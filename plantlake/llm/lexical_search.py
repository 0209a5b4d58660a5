"""Ranked search of documents by the words of short query items.

Only terms that some item asks for can change a score, so each document is
reduced to the counts of those terms and to its length norm.  Documents that
agree in both score alike for every item: they form a class, each class is
scored once, and its members are listed by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.llm.order import with_running_totals
from plantlake.llm.words import Words, from_lists, slices
from plantlake.sources import table_path

#: Item terms that are searched for in one pass over the documents; also bounds what each task holds of the items.
TERMS_PER_PASS = 1 << 20
#: Cells of the score matrix that a task fills at once.
CELLS = 1 << 22
LAST_ID = (1 << 63) - 1
#: Byte by byte: what is neither an ASCII letter or digit nor part of a non-ASCII character becomes a space.
SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def text_terms(texts: pa.Array) -> Words:
    """Terms of each text: runs of ASCII letters, digits and all non-ASCII characters; a null text has none."""
    plain = pc.ascii_lower(pc.fill_null(texts, ""))
    _, ends, data = plain.buffers()
    spaced = pa.py_buffer(data.to_pybytes().translate(SPACED) if data else b"")
    return from_lists(pc.ascii_split_whitespace(pa.Array.from_buffers(plain.type, len(plain), [None, ends, spaced], offset=plain.offset)))


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term); rows that share an id make up one item."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w = text_terms(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(w.text_of_word())), w.vocab.take(pa.array(w.codes))], names=["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(terms, f"item_id {dict(items.dtypes)['item_id']}, term string").distinct()


def term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n, vector) of every document with a term.

    ``n`` counts all its terms; ``vector`` holds pairs of 32-bit integers, the
    place of a term in ``vocabulary`` and its occurrences, by ascending place.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w = text_terms(part.column("text"))
                place = pc.fill_null(pc.index_in(w.vocab, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)[w.codes]
                known = place >= 0
                pairs, tf = np.unique(w.text_of_word()[known] * len(vocabulary) + place[known], return_counts=True)
                data = np.stack([pairs % len(vocabulary), tf], axis=1).astype("<i4")
                ends = 8 * np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(vocabulary))
                vector = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends.astype("i4")), pa.py_buffer(data)])
                rows = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(w.starts)), vector], names=["doc_id", "n", "vector"])
                yield rows.filter(pc.greater(rows.column("n"), 0))

    # a document without id comes last among equal scores
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id"), "text")
    return rows.mapInArrow(vectors, "doc_id bigint, n bigint, vector binary")


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (place, occurrences) of a batch of vectors, and the row that each belongs to."""
    sizes = pc.binary_length(vectors).to_numpy(zero_copy_only=False) // 8
    data = np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(-1, 2).astype("i8")
    return data, np.repeat(np.arange(len(vectors)), sizes)


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms of the vocabulary."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, "i8")
        for batch in batches:
            total += np.bincount(_entries(batch.column("vector"))[0][:, 0], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "df"])

    rows = vectors.select("vector").mapInArrow(counts, "place bigint, df bigint").groupBy("place").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size, "i8")
    df[rows["place"].to_numpy()] = rows["df"].to_numpy()
    return df


def bag_classes(vectors: DataFrame, k: int) -> DataFrame:
    """(m, vector, members): documents with equal norm and equal term counts, by their ``k`` smallest ids.

    Copies meet inside each batch first, so a text with millions of copies
    sends one short list per batch.  The grouping hashes norm and vector and
    compares both in full.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).sort_by("doc_id").group_by(["m", "vector"], use_threads=False).aggregate([("doc_id", "list")])
            members = pc.list_slice(rows["doc_id_list"].combine_chunks(), 0, k)
            yield from pa.table({"m": rows["m"], "vector": rows["vector"], "members": members}).combine_chunks().to_batches()

    lists = vectors.select("doc_id", "m", "vector").mapInArrow(gathered, "m bigint, vector binary, members array<bigint>")
    return lists.groupBy("m", "vector").agg(F.slice(F.sort_array(F.flatten(F.collect_list("members"))), 1, k).alias("members"))


def best_classes(classes: DataFrame, item_ids: pa.Array, starts: np.ndarray, places: np.ndarray, weights: np.ndarray, k: int) -> DataFrame:
    """(item_id, score, members): per task, the ``k`` best classes of each item with a score above 0.

    Item ``i`` asks for the terms ``places[starts[i]:starts[i + 1]]``.  Equal
    scores rank by the smallest id, so the ``k`` best documents are always
    among the members of the ``k`` best classes.
    """
    width = max(1, CELLS // len(places))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, first, members = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, object)
        least = np.ones(len(item_ids), "i8")
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                (place, tf), row = (x := _entries(part.column("vector")))[0].T, x[1]
                parts = np.zeros((len(weights), part.num_rows), "i8")
                parts[place, row] = weights[place] * (1_000_000_000 * tf // (1000 * tf + 20 * part.column("m").to_numpy()[row]))
                scores = np.add.reduceat(parts[places], starts, axis=0)
                i, c = np.nonzero(scores >= least[:, None])
                lists = part.column("members")
                firsts = pc.list_element(lists, 0).to_numpy()
                order = np.lexsort((firsts[c], -scores[i, c], i))
                order = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < k]
                i, c = i[order], c[order]
                used, which = np.unique(c, return_inverse=True)
                own = np.fromiter(lists.take(pa.array(used)).to_pylist(), object, len(used))[which]
                item, score, first, members = (np.concatenate(x) for x in ((item, i), (score, scores[i, c]), (first, firsts[c]), (members, own)))
                order = np.lexsort((first, -score, item))
                rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
                least[item[order[rank == k - 1]]] = score[order[rank == k - 1]]
                item, score, first, members = (x[order[rank < k]] for x in (item, score, first, members))
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(item)), pa.array(score), pa.array(members.tolist(), pa.list_(pa.int64()))], names=["item_id", "score", "members"])

    kind = {pa.int32(): "int", pa.int64(): "bigint"}.get(item_ids.type, "string")
    return classes.mapInArrow(best, f"item_id {kind}, score bigint, members array<bigint>")


def _ranked(docs: DataFrame, pairs: pa.Table, k: int) -> DataFrame:
    """The ``k`` best documents for the items whose (item_id, term) are ``pairs``, sorted by item."""
    vocabulary = pc.unique(pairs["term"].combine_chunks())
    coded = pairs["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    starts = np.flatnonzero(np.diff(coded.indices.to_numpy(), prepend=-1))
    places = pc.index_in(pairs["term"].combine_chunks(), value_set=vocabulary).to_numpy()
    vectors = term_vectors(docs, vocabulary).checkpoint()
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * document_frequencies(vectors, len(vocabulary)) + 1))).astype("i8")
    normed = vectors.filter(F.length("vector") > 0).withColumn("m", F.expr(f"50L + (50L * n * {n_docs}L) div {n_terms}L"))
    found = best_classes(bag_classes(normed, k), coded.dictionary, starts, places, weights, k).select("item_id", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", F.expr(f"nullif(doc_id, {LAST_ID}L)").alias("doc_id"), "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best, with a score above 0.

    A term's weight falls with the number of documents that hold it; its
    repeats in a document count less and less, and the less the longer the
    document is.  All arithmetic on scores is exact.  Documents with equal
    scores rank by ascending id, one without id last; repeated rows count one
    by one.  Rows of ``items`` that share an id are one item with the terms of
    all.  Items and documents without terms match nothing.

    Documents are read once per ``TERMS_PER_PASS`` terms of the items.
    """
    pairs = item_terms(items).checkpoint()
    sizes = pairs.groupBy("item_id").agg(F.count("*").alias("_n"))
    passes = with_running_totals(sizes, ["item_id"], {"_before": "_n"}).select(F.col("item_id").alias("_item"), F.expr(f"_before div {TERMS_PER_PASS}").alias("_pass")).checkpoint()
    numbers = [r[0] for r in passes.select("_pass").distinct().orderBy("_pass").collect()]
    placed = pairs.join(passes, F.col("item_id").eqNullSafe(F.col("_item")))
    results = [_ranked(docs, placed.filter(F.col("_pass") == p).select("item_id", "term").orderBy("item_id", "term").toArrow(), k) for p in numbers]
    nothing = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    return reduce(DataFrame.union, results) if results else nothing


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to see what the corpus says about it."""
    return ranked_documents(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
