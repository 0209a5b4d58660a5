"""Sources mixed to target weights from fixed-length blocks of words.

The words of each source, in document order, are packed into blocks.  Each
output shard gets a multinomial number of blocks from every source; these
slots run through pseudorandom permutations of the source's block numbers, so
no block repeats before all of its source have been used.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.order import with_running_totals
from plantlake.sources import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str = "text") -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("bigint")


def shared_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Targets in proportion to the weights; none above ``most`` times its size, the excess goes to the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        per = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else per * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def mixed_blocks(sized: DataFrame, share: float = 1.5, block_words: int = 256, shard_blocks: int = 4096, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The mix of documents given as (doc_id, source, size).

    Returns the pieces (``doc_id``, ``source``, ``size``, the ``start`` of the
    document in its source, ``block``, ``words`` and, per piece, how often the
    mix ``takes`` its block, with the output ``shards``) and the sources with
    ``source_size`` and ``target``.  The driver handles one row per source and
    output shard.  Documents without words have no piece.  The result depends
    on the data, the parameters and the seed only.
    """
    spark = sized.sparkSession
    placed = with_running_totals(sized, ["doc_id", "size"], {"start": "size"}, ["source"])
    sources = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, [*map(ord, r["source"] or "")]))
    sizes = [int(r["n"]) for r in sources]
    targets = shared_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], share * sum(sizes))
    rng = np.random.default_rng(seed)
    slots = [min(2 * (b := math.ceil(n / block_words)), round(t * b / n)) if n else 0 for n, t in zip(sizes, targets, strict=True)]
    n_shards = max(1, round(sum(slots) / shard_blocks))
    table, draws = [], []
    for r, n, target, k in zip(sources, sizes, targets, slots, strict=True):
        table.append((r["source"], n, float(target)))
        blocks = max(1, math.ceil(n / block_words))
        steps = []
        for _ in range(2):  # one permutation j -> step * j + first for each pass over the source
            step = int(rng.integers(1, min(blocks, 2**62 // blocks) + 1))  # step * j stays a 64-bit number
            while math.gcd(step, blocks) != 1:
                step = step % blocks + 1
            steps += [step, int(rng.integers(0, blocks))]
        first = 0
        for shard, count in enumerate(rng.multinomial(k, np.full(n_shards, 1 / n_shards))):
            if count:
                draws.append((r["source"], shard, first, int(first + count - 1), blocks, *steps))
            first += int(count)
    drawn = spark.createDataFrame(draws, "source string, shard int, a long, b long, blocks long, s0 long, f0 long, s1 long, f1 long")
    slot = drawn.repartition(max(1, min(len(draws), 4 * spark.sparkContext.defaultParallelism))).select("*", F.explode(F.sequence("a", "b")).alias("slot"))
    j = F.col("slot") % F.col("blocks")
    again = F.col("slot") >= F.col("blocks")
    block = (F.when(again, F.col("s1")).otherwise(F.col("s0")) * j + F.when(again, F.col("f1")).otherwise(F.col("f0"))) % F.col("blocks")
    taken = slot.select(F.col("source").alias("_s"), block.alias("_b"), "shard").groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("takes"), F.array_sort(F.collect_list("shard")).alias("shards"))
    length = F.lit(block_words)
    end = F.col("start") + F.col("size")
    spans = placed.filter("size > 0").select("doc_id", "source", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))).alias("block"))
    words = F.least(end, (F.col("block") + 1) * length) - F.greatest(F.col("start"), F.col("block") * length)
    pieces = spans.select("doc_id", "source", "size", "start", "block", words.alias("words"))
    # the slots come from a tiny table, but are as many as the blocks: never a side to broadcast
    joined = pieces.join(taken.hint("merge"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left")
    return joined.select("doc_id", "source", "size", "start", "block", "words", F.coalesce("takes", F.lit(0)).alias("takes"), "shards"), spark.createDataFrame(table, "source string, source_size long, target double")


def taken_words(sized: DataFrame, **options) -> DataFrame:
    """(doc_id, source, size) with ``source_size``, ``target`` and ``taken``, the words the mix takes of each document.

    One row per input row: rows with a null or repeated id are mixed on their own.
    """
    sized = sized.select("doc_id", "source", "size").checkpoint()
    pieces, sources = mixed_blocks(sized, **options)
    # a document with words is known by its start in its source
    taken = pieces.groupBy("doc_id", "source", "size", "start").agg(F.sum(F.col("words") * F.col("takes")).alias("_taken")).drop("start")
    out = taken.union(sized.filter("size = 0").withColumn("_taken", F.lit(0)))
    # one row per source, as the driver already held them
    out = out.join(F.broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
    return out.select("doc_id", "source", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` repeated or left out as the mix takes them: 0, 1 or 2 rows each, whole texts.

    A document of which the mix takes a fraction is kept with that
    probability, by a hash of its id, source and text.  Rows equal in all three
    share what is taken of them; null ids need no care.  Documents without
    words are left out.
    """
    row = F.xxhash64("doc_id", "source", "text")
    counts = taken_words(docs.select(row.alias("doc_id"), "source", word_count().alias("size")), **options)
    share = counts.filter("size > 0").groupBy(F.col("doc_id").alias("_row")).agg((F.sum("taken") / F.sum("size")).alias("_share"))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "_row"), F.lit(1 << 20)) / float(1 << 20)
    counted = share.select("_row", F.floor(F.col("_share") + chance).cast("int").alias("n")).filter("n > 0")
    copies = counted.select("_row", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    return docs.join(copies, row == copies["_row"]).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of all documents takes from each of them."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return taken_words(docs.select("doc_id", "source", word_count().alias("size"))).select("doc_id", "size", "source_size", "target", "taken", "source")
