"""Documents dealt into shards of near-equal bytes by sampled splitters.

Keys are sampled in proportion to size, their quantiles split the key space
into many fine ranges, and exact totals per range place every document in one
global order.  A range that runs over the end of a shard is divided there.
Equal texts share a key prefix and stay in one shard, unless their group is
too large for that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.sources import table_path

ID_BITS = 20


def shard_key(text: str = "text", doc_id: str = "doc_id"):
    """Sort key: hash of the text, with a few low bits of the id's hash to tell its copies apart."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(F.col(text)).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.col(doc_id)).bitwiseAND(F.lit(low)))


def range_shards(rows: DataFrame, n_shards: int, size: str, key: str, tie: str, ranges_per_shard: int = 32, samples_per_range: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, gapless per shard, in key order) to ``rows``.

    Sizes are positive longs, keys longs.  The driver sees the sampled keys
    (about shards x ranges x samples of them) and totals per range only.  An
    empty table stays empty.  Rows equal in key and ``tie`` take neighbouring
    slots in any order.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    n_ranges = n_shards * ranges_per_shard
    chance = F.col(size) * (n_ranges * samples_per_range / max(total, 1))
    uniform = F.pmod(F.xxhash64(F.lit("sample"), key, tie), F.lit(1 << 30)) / float(1 << 30)
    sample = np.sort(rows.filter(uniform < chance).select(key).toPandas()[key].to_numpy("i8"))
    splitters = np.unique(sample[np.arange(1, n_ranges) * len(sample) // n_ranges]) if len(sample) else sample

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy("i8"), side="right").astype("i4"))

    w = Window.partitionBy("_range").orderBy(key, tie)
    placed = rows.withColumn("_range", range_of(key)).withColumns({"_row": F.row_number().over(w) - 1, "_from": F.sum(size).over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)}).checkpoint()
    sums = placed.groupBy("_range").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    offsets = sums.select(F.col("_range"), F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes0"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row0"))
    at = placed.join(F.broadcast(offsets), "_range").withColumns({"_from": F.col("_from") + F.col("_bytes0"), "_row": F.col("_row") + F.col("_row0"), "_group": F.shiftright(key, ID_BITS)})

    ends = [k * total // n_shards for k in range(1, n_shards)]
    crossed = F.lit(False)
    for e in ends:
        crossed = crossed | ((F.col("_from") <= e) & (F.col("_from") + F.col(size) > e))
    groups = at.filter(crossed).select("_group").distinct()  # one per shard end at most
    spans = at.join(F.broadcast(groups), "_group").groupBy("_group").agg(F.min("_from").alias("a"), F.max(F.col("_from") + F.col(size)).alias("b")).collect()
    cuts = []
    for e in ends:
        a, b = next(((s.a, s.b) for s in spans if s.a <= e < s.b), (e, e))
        cuts.append(e if b - a > total / n_shards / 2 and a != e else (a if e - a <= b - e else b))
    shard = sum((F.when(F.col("_from") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    at = at.withColumn("shard", shard)
    firsts = F.broadcast(at.groupBy("shard").agg(F.min("_row").alias("_first")))  # one row per shard
    return at.join(firsts, "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).cast("bigint").alias("slot"))


def sharded_documents(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (columns of these names are replaced).

    Only ids, sizes and keys are ordered; the texts move once, to meet their
    place.  Repeated rows each get a slot of their own; null ids and texts
    are placed like any other.
    """
    base = docs.drop("shard", "slot")
    keyed = base.withColumn("_key", shard_key())
    copy = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.lit(0)))
    narrow = keyed.select(F.col("doc_id").alias("_id"), F.col("_key").alias("_at"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("_size"))
    placed = range_shards(narrow, n_shards, "_size", "_at", "_id").select("*", copy("_id", "_at").alias("_nth"))
    own = keyed.withColumn("_copy", copy("doc_id", "_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_at")) & (F.col("_copy") == F.col("_nth"))
    return own.join(placed, same).select(*base.columns, "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of near-equal bytes."""
    docs = spark.read.parquet(table_path(root, "documents"))
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_key().alias("_key"),
    )
    out = range_shards(rows, 16, "size", "_key", "doc_id")
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
