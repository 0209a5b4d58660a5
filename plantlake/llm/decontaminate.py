"""Benchmark passages found in documents by greedy string tiling.

Word windows shared with a test item seed a comparison.  Seeds in a row form
matches; the longest match is marked as a tile, again and again, with no word
used twice.  A document is contaminated when tiles cover enough of an item,
in whatever order its parts appear.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.llm.words import slices, split_words, window_hashes
from plantlake.sources import table_path

BLOCK_BYTES = 16 << 20


def tiles(matches: list[tuple[int, int, int]], shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of maximal matches (document word, item word, length), longest first, ties by position."""
    heap = [(-n, i, j) for i, j, n in matches]
    heapq.heapify(heap)
    used_doc, used_item, out = set(), set(), []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [k for k in range(-n) if i + k not in used_doc and j + k not in used_item]
        if len(free) == -n:
            out.append((i, j, -n))
            used_doc.update(range(i, i - n))
            used_item.update(range(j, j - n))
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what earlier tiles have left comes back as shorter matches
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= shortest:
                    heapq.heappush(heap, (start - k, i + free[start], j + free[start]))
                start = k
    return out


def _matches(pairs: list[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Maximal matches from equal windows (document position, item position)."""
    out, runs = [], defaultdict(list)
    for i, j in pairs:
        runs[i - j].append(i)
    for shift, at in runs.items():
        at.sort()
        start = at[0]
        for a, b in zip(at, [*at[1:], None], strict=True):
            if b != a + 1:
                out.append((start, start - shift, a - start + width))
                start = b
    return out


def contaminated(docs: DataFrame, items: DataFrame, width: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Pairs of document and test item: (doc_id, item_id, covered_words, item_words, coverage).

    ``items`` has ``item_id`` and ``text``; words are compared without case
    of A-Z.  Items shorter than ``width`` words, null and empty texts match
    nothing.  The items are held in blocks of bounded size, and each block
    meets all documents.  Equal rows of documents give equal rows here.
    """
    spark = docs.sparkSession
    size = F.octet_length("text") + 64
    at = Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0)  # over the test set
    blocked = items.filter("text is not null").select("item_id", "text", F.floor(F.sum(size).over(at) / BLOCK_BYTES).alias("_block")).checkpoint()
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, covered_words int, item_words int, coverage double"
    found = spark.createDataFrame([], schema)
    for (block,) in blocked.select("_block").distinct().orderBy("_block").collect():
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in blocked.filter(F.col("_block") == block).collect()])
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_tiler(shared, width, min_coverage), schema))
    return found


def _tiler(shared, width: int, min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = zip(*shared.value, strict=True)
        w = split_words(pa.array(texts, pa.string()), lower=True)
        seeds, seed_item = window_hashes(w.hashes()[w.codes], width), w.text_of_word()
        whole = seed_item[: len(seeds)] == seed_item[width - 1 :] if len(seeds) else np.empty(0, bool)
        where = defaultdict(list)
        for p in np.flatnonzero(whole):
            where[int(seeds[p])].append((int(seed_item[p]), int(p - w.starts[seed_item[p]])))
        known = np.sort(seeds[whole])
        marks = np.zeros(1 << 22, bool)
        marks[known & np.uint64((1 << 22) - 1)] = True
        lengths = np.diff(w.starts)
        for batch in batches:
            for part in slices(batch):
                d = split_words(part.column("text"), lower=True)
                h, text = window_hashes(d.hashes()[d.codes], width), d.text_of_word()
                hits = np.flatnonzero(marks[h & np.uint64((1 << 22) - 1)])
                hits = hits[text[hits] == text[hits + width - 1]] if len(hits) else hits
                pairs = defaultdict(list)
                for p in hits:
                    for item, j in where.get(int(h[p]), ()):
                        pairs[int(text[p]), item].append((int(p - d.starts[text[p]]), j))
                rows = []
                for (k, item), same in pairs.items():
                    # tiles cover at most the item's words that stand in some seed
                    if len({j + o for j in {j for _, j in same} for o in range(width)}) < min_coverage * lengths[item]:
                        continue
                    covered = sum(n for *_, n in tiles(_matches(same, width), width))
                    if covered >= min_coverage * lengths[item]:
                        rows.append((k, ids[item], covered, int(lengths[item]), covered / float(lengths[item])))
                if rows:
                    k, *columns = zip(*rows, strict=True)
                    types = [None, pa.int32(), pa.int32(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(k)), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], names=["doc_id", "item_id", "covered_words", "item_words", "coverage"])

    return run


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; documents with a null id are kept."""
    return docs.join(contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and their coverage."""
    return contaminated(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
